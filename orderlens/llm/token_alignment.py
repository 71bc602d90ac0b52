"""Align the tokens of two tokenizers on the same texts.

Where tokens of both end at the same byte, they close a group: ``12,7|98`` says that two tokens of the
first cover what one of the second does. Tokens of a group whose bytes overlap are linked, and links that many
documents have tell which token of one vocabulary stands for which of the other.

A range of bytes has an open start, closed groups and an open end. Two neighbouring ranges make one of the same kind,
in whatever order ranges are put together. So very long documents are cut into ranges of equal size, which
different tasks encode and a tree of small groups joins.
"""

from __future__ import annotations

import os
import pickle
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache, reduce
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from orderlens.llm.common import cut, spaced_words
from orderlens.llm.token_files import Encoder
from orderlens.sources.tables import read_table

FIRST_FILE, SECOND_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: Longer texts are cut into ranges of so many bytes.
RANGE_BYTES = 1 << 16
#: Neighbouring ranges that one step of the tree joins.
FAN = 16
#: Links whose counts are sent to every task at a time; more of them take further passes over the documents' links.
PART_LINKS = 4_000_000
#: Documents whose links a task holds at a time.
STEP = 150
#: What a process may take to keep the alignments of words, and the first vocabulary's tokens of words and their parts.
KNOWN_BYTES, TOKEN_BYTES = 100 << 20, 32 << 20
#: Marks those links of a word after which a token of the first vocabulary ends.
FIRST_ENDS = np.int64(1 << 62)

#: Steps are rows of two tokens that end at the same byte, -1 for one that goes on.
Steps = np.ndarray
Closed = tuple[bytes, np.ndarray, int]  # groups, links as 64-bit numbers, tokens of the first
Fragment = tuple[Steps, Closed | None, Steps]  # open start, groups (None if nothing closes), open end
NO_STEPS = np.empty((0, 2), np.int64)
NOTHING: Closed = (b"", np.empty(0, np.int64), 0)
_COLUMNS = ["doc_id", "groups", "n_a", "n_b", "n_groups", "n_links", "a", "b", "times"]


def merge(first: np.ndarray, first_ends: np.ndarray, second: np.ndarray, second_ends: np.ndarray) -> tuple[Steps, np.ndarray]:
    """The steps of the tokens of two vocabularies and where they are, from where each token ends."""
    ends = np.sort(np.concatenate([first_ends, second_ends]), kind="stable")
    ends = ends[np.append(True, ends[1:] != ends[:-1])] if len(ends) else ends
    steps = np.full((len(ends), 2), -1, np.int64)
    steps[np.searchsorted(ends, first_ends), 0] = first
    steps[np.searchsorted(ends, second_ends), 1] = second
    return steps, ends


def close(steps: Steps) -> Closed:
    """The groups and links of steps of which the last one closes a group."""
    if not len(steps):
        return NOTHING
    held = steps >= 0
    after = np.where(held, np.arange(len(steps))[:, None], len(steps))
    after = np.minimum.accumulate(after[::-1])[::-1]  # a token covers all steps from its own back to the one before
    links = steps[after[:, 0], 0] << 32 | steps[after[:, 1], 1]
    group = np.cumsum(held.all(1)) - held.all(1)
    place = np.concatenate([2 * group[held[:, 0]], 2 * group[held[:, 1]] + 1])
    order = np.argsort(place, kind="stable")
    place, ids = place[order], np.concatenate([steps[held[:, 0], 0], steps[held[:, 1], 1]])[order]
    digits = len(str(ids.max()))
    text = np.full((len(ids), digits + 1), ord(","), np.uint8)  # the digits of an id and what follows them
    shown = np.ones(text.shape, bool)
    left = ids.astype(np.uint32)
    for i in range(digits - 1, -1, -1):
        shown[:, i] = (left > 0) | (i == digits - 1)
        left, text[:, i] = left // 10, left % 10 + ord("0")
    last = np.append(place[1:] != place[:-1], True)
    text[last, -1] = np.where(place[last] % 2, ord(";"), ord("|"))
    return text[shown][:-1].tobytes(), links, int(held[:, 0].sum())


def together(parts: list[Closed]) -> Closed:
    groups, links, counts = zip(*parts)
    return b";".join(filter(None, groups)), np.concatenate(links), sum(counts)


def fragment(steps: Steps) -> Fragment:
    """The fragment of a range of bytes from the steps in it."""
    closing = np.flatnonzero((steps >= 0).all(1))
    if not len(closing):
        return steps, None, NO_STEPS
    return steps[: closing[0] + 1], close(steps[closing[0] + 1 : closing[-1] + 1]), steps[closing[-1] + 1 :]


def join(left: Fragment | None, right: Fragment | None) -> Fragment | None:
    """The fragment of two ranges that follow each other; None stands for text that tokens don't give back."""
    if left is None or right is None:
        return None
    if left[1] is None:
        return np.concatenate([left[0], right[0]]), right[1], right[2]
    between = np.concatenate([left[2], right[0]])
    if right[1] is None:
        return left[0], left[1], between
    return left[0], together([left[1], close(between), right[1]]), right[2]


def ranges(text: bytes, size: int = RANGE_BYTES) -> list[tuple[bytes, int, int]]:
    """Ranges of a space and ``text``, each as the words that it touches, the bytes of these before it, and its size.

    A range begins after every ``size`` bytes, unless it would begin in the same word as the one before.
    """
    data = np.frombuffer(b" " + text, np.uint8)
    space = (data == 32) | ((data >= 9) & (data <= 13))
    begins = np.flatnonzero(space[1:] & (data[:-1] > 32) & (data[:-1] < 127)) + 1
    begins = np.concatenate([[0], begins, [len(data)]])
    bounds = [0]
    for bound in range(size, len(data), size):
        if begins[np.searchsorted(begins, bound, "right") - 1] > bounds[-1]:
            bounds.append(bound)
    found = []
    for low, high in zip(bounds, [*bounds[1:], len(data)]):
        begin, end = begins[np.searchsorted(begins, low, "right") - 1], begins[np.searchsorted(begins, high)]
        found.append((data[begin:end].tobytes(), int(low - begin), int(high - low)))
    return found


class Aligner:
    """Aligns a byte-level BPE vocabulary of the tokenizers library with a sentencepiece model, which puts a space before a text."""

    def __init__(self, first: str, second: bytes):
        self.encoder, self.pieces = Encoder(first, TOKEN_BYTES), SentencePieceProcessor(model_proto=second)
        name = self.pieces.id_to_piece
        self.second_bytes = [
            bytes([int(name(i)[1:-1], 16)]) if self.pieces.is_byte(i) else name(i).replace("▁", " ").encode() for i in range(self.pieces.get_piece_size())
        ]
        names = Tokenizer.from_str(first).get_vocab()
        self.sizes = [np.zeros(max(names.values()) + 1, np.int64), np.array(list(map(len, self.second_bytes)))]
        self.sizes[0][list(names.values())] = list(map(len, names))  # byte-level names have a letter for each byte
        self.known: dict[str, tuple[bytes, bytes] | None] = {}
        self.used = 0

    def _second(self, words: list[str]) -> list[list[int] | None]:
        """The ids of each word by the second vocabulary; None for one that its tokens don't give back. White space comes first in each."""
        found = self.pieces.encode(["\n" + word for word in words], num_threads=1)  # no piece has a line end, so these are encoded as inside a text
        return [ids[2:] if b"".join(map(self.second_bytes.__getitem__, ids[2:])) == word.encode() else None for word, ids in zip(words, found)]

    def _steps(self, words: list[str], second: list[list[int]]) -> tuple[Steps, np.ndarray]:
        """The steps of words that follow each other and the bytes after which they are."""
        ids = np.frombuffer(b"".join(map(self.encoder.known.__getitem__, words)), np.uint32), np.array(list(chain.from_iterable(second)), np.int64)
        ends = [np.cumsum(sizes[x]) for sizes, x in zip(self.sizes, ids)]
        return merge(ids[0], ends[0], ids[1], ends[1])

    def _learn(self, words: Iterable[str]) -> None:
        """Align new words. Tokens of both end where a word does, so its groups and links are the same in every text."""
        if self.used > KNOWN_BYTES:
            self.known.clear()
            self.used = 0
        new = list({word for word in words if word not in self.known})
        found = dict(zip(new, self._second(new)))
        self.known.update(dict.fromkeys(new))
        new = [word for word in new if found[word] is not None]
        steps, ends = self._steps(new, [found[word] for word in new])
        groups, links, _ = close(steps)
        groups = groups.split(b";")
        links = links | (steps[:, 0] >= 0) * FIRST_ENDS
        last = np.searchsorted(ends, np.cumsum([len(word.encode()) for word in new], dtype=np.int64))
        step_ends, group_ends = (last + 1).tolist(), np.cumsum((steps >= 0).all(1))[last].tolist()
        for word, i, k, first, end in zip(new, [0, *step_ends], step_ends, [0, *group_ends], group_ends):
            self.known[word] = found = b";".join(groups[first:end]), links[i:k].tobytes()
            self.used += 300 + len(word) + len(found[0]) + len(found[1])

    def align(self, texts: list[str]) -> list[Closed | None]:
        """The groups and links of whole texts; None for one that its tokens don't give back."""
        rows = [spaced_words(" " + text) if text else [] for text in texts]
        self._learn(chain.from_iterable(rows))
        return [self._joined(list(map(self.known.__getitem__, row))) for row in rows]

    def _joined(self, words: list[tuple[bytes, bytes] | None]) -> Closed | None:
        if None in words:
            return None
        if not words:
            return NOTHING
        groups, links = zip(*words)
        links = np.frombuffer(b"".join(links), np.int64)
        return b";".join(groups), links & ~FIRST_ENDS, int(np.count_nonzero(links & FIRST_ENDS))

    def range_fragment(self, words: str, before: int, size: int) -> Fragment | None:
        """The fragment of one of the ``ranges`` of a text."""
        row = spaced_words(words)
        new = list(set(row))
        second = list(map(dict(zip(new, self._second(new))).__getitem__, row))
        if None in second:
            return None
        steps, ends = self._steps(row, second)
        return fragment(steps[(ends > before) & (ends <= before + size)])


@lru_cache(maxsize=1)
def _aligner(first: str, second: bytes) -> Aligner:
    """One for all tasks of a Python process, as each would otherwise encode the same words again."""
    return Aligner(first, second)


def _table(ids: pa.Array, found: list[Closed | None], of: Callable[[str], str]) -> pa.RecordBatch:
    """A row for each document: its groups and counts, and its distinct links with how often it has each."""
    rows, links = [], []
    for closed in found:
        groups, pairs, n_a = closed or NOTHING
        n_groups, n_links = groups.count(b"|"), len(pairs)
        rows.append((of(groups.decode()) if groups else "", n_a, n_links + n_groups - n_a, n_groups, n_links))
        links.append(np.unique(pairs, return_counts=True))
    ends = np.cumsum([0, *(len(pairs) for pairs, _ in links)], dtype=np.int32)
    pairs, times = (np.concatenate(column) for column in zip(*links))
    lists = [pa.ListArray.from_arrays(ends, column.astype(np.int32)) for column in (pairs >> 32, pairs & 0xFFFFFFFF, times)]
    groups, *counts = zip(*rows)
    return pa.RecordBatch.from_arrays([ids, pa.array(groups), *(pa.array(c, pa.int64()) for c in counts), *lists], _COLUMNS)


def align_documents(docs: DataFrame, first: str, second: bytes, of: Callable[[str], str] = str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """One row ``(doc_id, groups, n_a, n_b, n_groups, n_links, a, b, times)`` per row of ``docs``.

    ``first`` is the text of a vocabulary file of the tokenizers library, ``second`` a sentencepiece model. ``a`` and ``b`` are
    the ids of distinct linked tokens, and ``times`` says how often the document has each link. Groups are
    given as ``of`` makes them, for instance a digest. A text that is null or empty, or that the tokens of either
    don't give back, has no tokens.
    """
    shared = docs.sparkSession.sparkContext.broadcast((first, second))
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, groups string, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, a array<int>, b array<int>, times array<int>"

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*shared.value)
        for batch in batches:
            for i in range(0, len(batch), STEP):
                part = batch.slice(i, STEP)
                yield _table(part["doc_id"], aligner.align([text.as_py() or "" for text in part["text"]]), of)

    texts, size = docs.select("doc_id", "text"), F.coalesce(F.octet_length("text"), F.lit(0))
    short = texts.where(size <= range_bytes).mapInArrow(align, schema)
    return short.union(_align_by_ranges(texts.where(size > range_bytes), shared, of, schema, range_bytes))


def _align_by_ranges(docs: DataFrame, shared, of: Callable[[str], str], schema: str, range_bytes: int) -> DataFrame:
    """What ``align_documents`` returns, for texts of which several tasks each encode a range."""

    @F.arrow_udf("array<struct<place:int,words:string,before:int,size:int>>")
    def split(texts: pa.Array) -> pa.Array:
        kind = pa.struct([("place", pa.int32()), ("words", pa.string()), ("before", pa.int32()), ("size", pa.int32())])
        rows = ([(i, words.decode(), *rest) for i, (words, *rest) in enumerate(ranges(text.as_py(), range_bytes))] for text in texts)
        return pa.array([[dict(zip(kind.names, part)) for part in row] for row in rows], pa.list_(kind))

    @F.arrow_udf("binary")
    def encode(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        aligner = _aligner(*shared.value)
        for columns in batches:
            yield pa.array([pickle.dumps(aligner.range_fragment(*row)) for row in zip(*(c.to_pylist() for c in columns))], pa.binary())

    @F.arrow_udf("binary")
    def joined(rows: pa.Array) -> pa.Array:
        return pa.array([pickle.dumps(reduce(join, (pickle.loads(x["found"]) for x in row.as_py()))) for row in rows], pa.binary())

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                whole = join((NO_STEPS, NOTHING, NO_STEPS), pickle.loads(batch["found"][i].as_py()))
                yield _table(batch["doc_id"].slice(i, 1), [whole and whole[1]], of)

    numbered = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", split(F.col("text").cast("binary")).alias("parts"))
    numbered = cut(numbered.select("row", "doc_id", F.inline("parts")))
    places = numbered.agg(F.max("place")).first()[0] or 0
    found = numbered.repartition("row", "place").select("row", "doc_id", "place", encode("words", "before", "size").alias("found"))
    while places:
        group = F.sort_array(F.collect_list(F.struct("place", "found")))
        found = found.groupBy("row", "doc_id", F.floor(F.col("place") / FAN).alias("place")).agg(group.alias("found"))
        found = found.withColumn("found", joined("found"))
        places //= FAN
    return found.select("doc_id", "found").mapInArrow(finish, schema)


def count_links(aligned: DataFrame) -> DataFrame:
    """``(a, b, documents)``: how many of the documents of ``align_documents`` have each link."""
    return aligned.select(F.inline(F.arrays_zip("a", "b"))).groupBy("a", "b").agg(F.count("*").alias("documents"))


def rate_links(aligned: DataFrame, part_links: int = PART_LINKS) -> DataFrame:
    """The rows of ``align_documents`` with ``n_best`` and ``count_sum`` instead of their links.

    A link counts as many documents as have it. ``count_sum`` adds that up over a document's links, and ``n_best``
    tells how many of them no other link of the same first token surpasses.
    """
    aligned = cut(aligned.withColumn("row", F.monotonically_increasing_id()))
    counts = cut(count_links(aligned))
    parts = max(1, -(-counts.count() // part_links))
    rated = [_rate(aligned, counts.where(F.pmod("a", F.lit(parts)) == i)) for i in range(parts)]
    kept = [c for c in aligned.columns if c not in ("a", "b", "times")]
    sums = [F.sum(c).alias(c) for c in ("n_best", "count_sum")]
    return reduce(DataFrame.union, rated).groupBy(*kept).agg(*sums).drop("row")


def _rate(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """What the links in ``counts`` add to each row."""
    table = counts.orderBy("a", "b").toArrow()
    a, b, documents = (table[c].to_numpy().astype(np.int64) for c in ("a", "b", "documents"))
    most = np.zeros(a.max(initial=0) + 1, np.int64)
    np.maximum.at(most, a, documents)
    keys = np.append(a << 32 | b, np.iinfo(np.int64).max)  # the last one is no link
    shared = aligned.sparkSession.sparkContext.broadcast((keys, np.append(documents, 0), np.append(documents == most[a], False)))

    @F.arrow_udf("struct<n_best:bigint,count_sum:bigint>")
    def rate(a: pa.Array, b: pa.Array, times: pa.Array) -> pa.Array:
        keys, documents, best = shared.value
        ends = a.offsets.to_numpy() - a.offsets[0].as_py()
        a, b, times = (column.flatten().to_numpy().astype(np.int64) for column in (a, b, times))
        links = a << 32 | b
        at = np.searchsorted(keys, links)
        times = times * (keys[at] == links)  # links of other parts count in theirs
        sums = [np.append(0, np.cumsum(column)) for column in (times * best[at], times * documents[at])]
        return pa.StructArray.from_arrays([pa.array(column[ends[1:]] - column[ends[:-1]]) for column in sums], ["n_best", "count_sum"])

    kept = [c for c in aligned.columns if c not in ("a", "b", "times")]
    return aligned.select(*kept, rate("a", "b", "times").alias("rated")).select(*kept, "rated.*")


def document_alignments(spark: SparkSession, base_dir: str, vocabulary_dir: str | None = None) -> DataFrame:
    """Token and link counts of all ``documents`` under two tokenizers, and a digest of the groups that their tokens form.

    The vocabularies' folder defaults to the environment's ``TOKENIZER_DIR``.
    """
    folder = vocabulary_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, FIRST_FILE), encoding="utf-8") as first, open(os.path.join(folder, SECOND_FILE), "rb") as second:
        vocabularies = first.read(), second.read()
    aligned = align_documents(read_table(spark, base_dir, "documents"), *vocabularies, of=lambda groups: sha256(groups.encode()).hexdigest())
    return rate_links(aligned).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256"))
