"""Find benchmark items inside training documents.

The test items form a BM25 inverted index. Every document is cut into overlapping passages, and each
passage is a query: it retrieves all items whose score reaches a share of the score that the item's own
text gets, by block-max WAND, which skips items that can't reach it. An item counts as leaked if the
passage also holds most of the word sequences of both its question and its answer.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from math import ceil, log

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.common import cut
from orderlens.sources.tables import read_table

K1, B = 1.2, 0.75
#: Share of an item's own score that a passage must reach to be compared with it.
MIN_SCORE = 0.6
#: Words in a sequence, and the share of an item's sequences that must recur.
SHINGLE_WORDS, MIN_OVERLAP = 5, 0.8
#: Postings that share one upper bound.
BLOCK = 16
#: Items in one index. It is sent to every executor; more items take further passes over the documents.
INDEX_ITEMS = 10_000
#: Parts of an index that a passage is checked against before it is searched.
PARTS = 64

_words = regex.compile(r"\w+")
_sentence = regex.compile(r"[.!?\n]+")


def words(text: str) -> list[str]:
    """Runs of letters and digits, without regard to case."""
    return _words.findall(text.casefold())


def question_and_answer(text: str) -> tuple[list[str], list[str]]:
    """An item's words before its last sentence and in it. A single sentence is both."""
    parts = [w for part in _sentence.split(text) if (w := words(part))]
    question = [w for part in parts[:-1] for w in part]
    return (question or parts[-1], parts[-1]) if parts else ([], [])


def shingles(sequence: list[str]) -> set[tuple[str, ...]]:
    """All sequences of ``SHINGLE_WORDS`` words; a shorter text is one sequence."""
    size = min(SHINGLE_WORDS, len(sequence))
    return {tuple(sequence[i : i + size]) for i in range(len(sequence) - size + 1)} if sequence else set()


@dataclass
class Statistics:
    """What BM25 weights depend on besides an item itself."""

    items: int
    mean_words: float
    having: dict[str, int]  # how many items have each word


def statistics_of(items: Iterable[str]) -> Statistics:
    bags = [bag for text in items if (bag := Counter(words(text)))]
    return Statistics(len(bags), sum(bag.total() for bag in bags) / max(len(bags), 1), Counter(word for bag in bags for word in bag))


class Index:
    """BM25 postings of test items. An item's weights are scaled so that its own text scores 1.

    ``statistics`` are those of all items, if these are only a part of them.
    """

    def __init__(self, items: list[tuple[int, str]], min_score: float = MIN_SCORE, statistics: Statistics | None = None):
        statistics = statistics or statistics_of(text for _, text in items)
        bags = [(item, Counter(words(text)), question_and_answer(text)) for item, text in items]
        bags = [bag for bag in bags if bag[1]]
        self.min_score = min_score
        self.items = [item for item, _, _ in bags]
        self.parts = [(shingles(question), shingles(answer)) for _, _, (question, answer) in bags]
        self.longest = max((bag.total() for _, bag, _ in bags), default=0)
        count, mean, having = statistics.items, statistics.mean_words, statistics.having
        self.terms = {word: i for i, word in enumerate(dict.fromkeys(word for _, bag, _ in bags for word in bag))}
        self.postings: list[tuple[list[int], list[float]]] = [([], []) for _ in self.terms]
        for at, (_, bag, _) in enumerate(bags):
            weights = {
                w: log(1 + (count - having[w] + 0.5) / (having[w] + 0.5)) * n * (K1 + 1) / (n + K1 * (1 - B + B * bag.total() / mean))
                for w, n in bag.items()
            }
            own = sum(weights.values())
            for word, weight in weights.items():
                places, scores = self.postings[self.terms[word]]
                places.append(at)
                scores.append(weight / own)
        self.tops = [max(scores) for _, scores in self.postings]
        self.block_tops = [[max(scores[i : i + BLOCK]) for i in range(0, len(scores), BLOCK)] for _, scores in self.postings]
        # The most that each word adds to any item of each part; the last row stands for all other words.
        self.part_tops = np.zeros((len(self.terms) + 1, PARTS), np.float32)
        for term, (places, scores) in enumerate(self.postings):
            np.maximum.at(self.part_tops[term], np.array(places) * PARTS // len(bags), np.array(scores, np.float32))

    def search(self, terms: Iterable[int]) -> Iterator[tuple[int, float]]:
        """Every item, by its place, that scores ``min_score`` or more for the distinct ``terms``."""
        least = self.min_score - 1e-9
        cursors = [[self.postings[t][0][0], 0, t] for t in terms]  # item, position in the postings, term

        def move(cursor: list[int], item: int) -> None:
            places = self.postings[cursor[2]][0]
            cursor[1] = bisect_left(places, item, cursor[1])
            cursor[0] = places[cursor[1]] if cursor[1] < len(places) else len(self.items)

        while cursors:
            cursors.sort()
            bound, last = 0.0, 0
            for last, cursor in enumerate(cursors):
                bound += self.tops[cursor[2]]
                if bound >= least:
                    break
            pivot = cursors[last][0]
            if bound < least or pivot == len(self.items):
                return
            while last + 1 < len(cursors) and cursors[last + 1][0] == pivot:
                last += 1
            ahead, following = cursors[: last + 1], cursors[last + 1][0] if last + 1 < len(cursors) else len(self.items)
            bound = 0.0
            for cursor in ahead:  # the blocks where the pivot would be
                places = self.postings[cursor[2]][0]
                at = bisect_left(places, pivot, cursor[1])
                if at < len(places):
                    bound += self.block_tops[cursor[2]][at // BLOCK]
                    end = min((at // BLOCK + 1) * BLOCK, len(places)) - 1
                    following = min(following, places[end] + 1)
            if bound < least:
                for cursor in ahead:
                    move(cursor, max(following, pivot + 1))
                continue
            for cursor in ahead:
                move(cursor, pivot)
            score = sum(self.postings[t][1][at] for item, at, t in ahead if item == pivot)
            if score >= least:
                yield pivot, score
            for cursor in ahead:
                move(cursor, pivot + 1)

    def leaks(self, text: str) -> dict[int, tuple[float, float, float]]:
        """Score, question overlap and answer overlap of each item found in ``text``, from the passage with the best score.

        A passage is twice as long as the longest item and starts that item's length after the one
        before, so every copy of an item lies within one passage.
        """
        sequence = words(text)
        other = len(self.terms)
        terms = np.fromiter((self.terms.get(w, other) for w in sequence), np.int64, len(sequence))
        starts = np.arange(0, max(len(sequence) - self.longest, 1), max(self.longest, 1))
        ends = np.minimum(starts + 2 * self.longest, len(sequence))
        found: dict[int, tuple[float, float, float]] = {}
        for i in range(len(starts)):
            held, distinct = None, np.unique(terms[starts[i] : ends[i]])
            if self.part_tops[distinct].sum(0).max() < self.min_score - 1e-4:  # no part holds an item that could reach it
                continue
            for at, score in self.search(distinct[distinct != other].tolist()):
                held = held or {n: _sequences(sequence[starts[i] : ends[i]], n) for n in range(1, SHINGLE_WORDS + 1)}
                overlaps = [sum(s in held[len(s)] for s in part) / len(part) for part in self.parts[at]]
                if min(overlaps) >= MIN_OVERLAP:
                    found[at] = max(found.get(at, (0.0,)), (score, *overlaps))
        return {self.items[at]: values for at, values in found.items()}


def _sequences(sequence: list[str], size: int) -> set[tuple[str, ...]]:
    return set(zip(*(sequence[i:] for i in range(size))))


def find_leaks(docs: DataFrame, items: DataFrame, index_items: int = INDEX_ITEMS) -> DataFrame:
    """One row ``(doc_id, item_id, score, question_overlap, answer_overlap)`` per item that a document holds.

    ``items`` has the columns ``item_id`` and ``text``. Items and documents without words, empty or null, match
    nothing. Repeated rows of ``docs`` each have their own result.
    """

    @F.arrow_udf("array<string>")
    def words_of(texts: pa.Array) -> pa.Array:
        return pa.array([words(text.as_py()) for text in texts], pa.list_(pa.string()))

    items = items.select("item_id", "text").dropna().distinct()
    parts = max(1, ceil(items.count() / index_items))
    items = cut(items.select("item_id", "text", words_of("text").alias("words"), F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)).alias("part")))
    count, mean = items.where(F.size("words") > 0).agg(F.count("*"), F.avg(F.size("words"))).first()
    word = F.explode(F.array_distinct("words")).alias("word")
    having = items.select(word).groupBy("word").agg(F.count("*").alias("items"))
    found = []
    for i in range(parts):
        part = items.where(F.col("part") == i)
        own = dict(map(tuple, having.join(part.select(word).distinct(), "word").collect()))
        rows = sorted(map(tuple, part.select("item_id", "text").collect()))
        found.append(_find_in_part(docs, Index(rows, statistics=Statistics(count, mean or 0.0, own))))
    return reduce(DataFrame.union, found)


def _find_in_part(docs: DataFrame, index: Index) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(index)
    fields = ["item_id", "score", "question_overlap", "answer_overlap"]
    kind = pa.list_(pa.struct([(fields[0], pa.int64()), *((name, pa.float64()) for name in fields[1:])]))

    @F.arrow_udf("array<struct<item_id:bigint,score:double,question_overlap:double,answer_overlap:double>>")
    def search(texts: pa.Array) -> pa.Array:
        found = (shared.value.leaks(text.as_py() or "") for text in texts)
        return pa.array([[dict(zip(fields, (item, *values))) for item, values in sorted(row.items())] for row in found], kind)

    return docs.select("doc_id", F.inline(search("text")))


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which items of ``benchmark`` each of the ``documents`` holds."""
    return find_leaks(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
