"""Find the documents that match each of many search texts best, by term weights and exact scores.

A document is a vector of impacts: for each term, how much its occurrences count in a document of that
length. A search text is a vector of term weights, and the score is their product. The documents are put in
order of their vectors' lengths and searched by buckets. By the Cauchy-Schwarz inequality no score in a
bucket exceeds the product of the two longest vectors, which rules out whole buckets once enough
better documents are known. Inside a bucket the heaviest terms are added up, and what the
others could add at most, by their largest impacts and by the length that is left, rules out most
documents. The rest are scored again in whole numbers, so results are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import repeat
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.llm.common import cut
from orderlens.sources.tables import read_table

#: Documents returned for each search text.
TOP = 50
#: Search texts are handled in blocks of so many terms, or one longer text; each block takes a pass over the documents.
BLOCK_TERMS = 500_000

#: ASCII letters in lower case, other ASCII characters but digits as spaces, and everything beyond ASCII as it is.
_LETTERS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms_of(text: bytes | None) -> list[bytes]:
    """Runs of ASCII letters, digits and characters beyond ASCII, with A-Z in lower case."""
    return (text or b"").translate(_LETTERS).split()


class Searches:
    """A block of search texts: a number for each distinct term, and the terms of each text."""

    def __init__(self, texts: list[tuple[int | None, set[bytes]]]):
        self.ids = [item for item, _ in texts]
        self.vocabulary = {term: i for i, term in enumerate(sorted(set().union(*(terms for _, terms in texts))))}
        self.terms = [np.array(sorted(self.vocabulary[t] for t in terms), np.int64) for _, terms in texts]


class Bucket:
    """Documents of similar vector length, as rows of impacts and as postings of each term.

    The terms and impacts of document ``i`` are those from ``ends[i]`` to ``ends[i + 1]``.
    """

    def __init__(self, ids: np.ndarray, lengths: np.ndarray, ends: np.ndarray, terms: np.ndarray, impacts: np.ndarray, vocabulary: int):
        self.ids, self.lengths, self.longest = ids, lengths, lengths.max()
        self.ends, self.terms, self.impacts = ends, terms, impacts
        order = np.argsort(terms, kind="stable")
        self.places = np.repeat(np.arange(len(ids)), np.diff(ends))[order]
        self.values = impacts[order].astype(float)
        self.starts = np.searchsorted(terms[order], np.arange(vocabulary + 1))
        self.tops = np.zeros(vocabulary)
        held = np.flatnonzero(np.diff(self.starts))
        self.tops[held] = np.maximum.reduceat(self.values, self.starts[held])

    def candidates(self, terms: np.ndarray, weights: np.ndarray, least: int) -> np.ndarray:
        """The documents whose score may reach ``least``; ``weights`` descend."""
        left = np.sqrt(np.append(np.cumsum((weights**2)[::-1])[::-1], 0))
        if left[0] * self.longest * (1 + 1e-9) < least:
            return np.empty(0, np.int64)
        rest = np.append(np.cumsum((weights * self.tops[terms])[::-1])[::-1], 0)
        heavy = int(np.argmax(rest <= least / 2))
        sums, squares = np.zeros(len(self.ids)), np.zeros(len(self.ids))
        for term, weight in zip(terms[:heavy], weights[:heavy]):
            part = slice(self.starts[term], self.starts[term + 1])
            sums[self.places[part]] += weight * self.values[part]
            squares[self.places[part]] += self.values[part] ** 2
        more = np.minimum(rest[heavy], left[heavy] * np.sqrt(np.maximum(self.lengths**2 * (1 + 1e-9) - squares, 0)))
        return np.flatnonzero((sums + more) * (1 + 1e-9) >= max(least, 1))

    def scores(self, documents: np.ndarray, weight_of: np.ndarray) -> np.ndarray:
        """The exact scores of ``documents``; ``weight_of`` has a whole number for each term of the vocabulary."""
        starts, sizes = self.ends[documents], self.ends[documents + 1] - self.ends[documents]
        firsts = np.cumsum(sizes) - sizes
        at = np.repeat(starts - firsts, sizes) + np.arange(sizes.sum())
        return np.add.reduceat(weight_of[self.terms[at]] * self.impacts[at], firsts)


def _count_terms(docs: DataFrame, searches: Searches) -> DataFrame:
    """``(doc_id, n, terms, counts)``: how many terms a document has, and how often it has those that are searched for."""
    shared = docs.sparkSession.sparkContext.broadcast(searches.vocabulary)
    kind = pa.struct([("n", pa.int64()), ("terms", pa.list_(pa.int32())), ("counts", pa.list_(pa.int32()))])

    @F.arrow_udf("struct<n:bigint,terms:array<int>,counts:array<int>>")
    def count(texts: pa.Array) -> pa.Array:
        number, rows = shared.value.get, []
        for text in texts:
            words = terms_of(text.as_py())
            found, counts = np.unique(np.fromiter(map(number, words, repeat(-1)), np.int32, len(words)), return_counts=True)
            known = found >= 0
            rows.append({"n": len(words), "terms": found[known], "counts": counts[known].astype(np.int32)})
        return pa.array(rows, kind)

    return docs.select(F.col("doc_id").cast("bigint"), count(F.col("text").cast("binary")).alias("found")).select("doc_id", "found.*")


def _weights(counted: DataFrame, documents: int, size: int) -> np.ndarray:
    """The weight of every term of the vocabulary; rare ones weigh more."""
    having = np.zeros(size, np.int64)
    for term, rows in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        having[term] = rows
    return np.array([floor(1000 * log((2 * documents + 2) / (2 * df + 1))) for df in having.tolist()], np.int64)


def _vectors(counted: DataFrame, documents: int, total: int) -> DataFrame:
    """``(doc_id, terms, impacts, length, bucket)``, the longest vectors first; ``total`` is the number of terms of all documents."""

    @F.arrow_udf("struct<impacts:array<int>,length:double>")
    def weigh(sizes: pa.Array, counts: pa.Array) -> pa.Array:
        ends = counts.offsets.to_numpy() - counts.offsets[0].as_py()
        of = np.repeat(np.arange(len(counts)), np.diff(ends))
        relative = np.array([50 + 50 * n * documents // total for n in sizes.to_pylist()], np.int64)
        times = counts.flatten().to_numpy().astype(np.int64)
        impacts = 1_000_000_000 * times // (1000 * times + 20 * relative[of])
        lengths = np.sqrt(np.bincount(of, impacts.astype(float) ** 2, len(counts)))
        return pa.StructArray.from_arrays([pa.ListArray.from_arrays(ends, impacts.astype(np.int32)), lengths], ["impacts", "length"])

    found = counted.where("doc_id IS NOT NULL AND size(terms) > 0").select("doc_id", "terms", weigh("n", "counts").alias("found"))
    found = found.select("doc_id", "terms", "found.*").orderBy(F.desc("length"), F.xxhash64("doc_id"))
    return found.withColumn("bucket", F.spark_partition_id())


def _best(vectors: DataFrame, searches: Searches, weights: np.ndarray, least: dict[int | None, int], top: int) -> DataFrame:
    """``(item_id, doc_id, score, rank)`` of the ``top`` documents for each search text, if they score what ``least`` says or more."""
    queries = []
    for item, terms in zip(searches.ids, searches.terms):
        terms = terms[np.argsort(-weights[terms], kind="stable")]
        queries.append((item, terms, weights[terms], least.get(item, 1)))
    shared = vectors.sparkSession.sparkContext.broadcast((queries, len(weights)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, vocabulary = shared.value
        weight_of = np.zeros(vocabulary, np.int64)
        best = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(queries)  # scores and documents
        for batch in filter(len, batches):
            ends = batch["terms"].offsets.to_numpy().astype(np.int64)
            terms, impacts = (batch[c].flatten().to_numpy().astype(np.int64) for c in ("terms", "impacts"))
            bucket = Bucket(batch["doc_id"].to_numpy(), batch["length"].to_numpy(), ends - ends[0], terms, impacts, vocabulary)
            for i, (_, terms, weights, least) in enumerate(queries):
                scores, ids = best[i]
                least = max(least, int(scores[-1])) if len(scores) == top else least
                found = bucket.candidates(terms, weights.astype(float), least)
                if len(found):
                    weight_of[terms] = weights
                    new = bucket.scores(found, weight_of)
                    weight_of[terms] = 0
                    scores, ids = np.concatenate([scores, new[new >= least]]), np.concatenate([ids, bucket.ids[found[new >= least]]])
                    order = np.lexsort((ids, -scores))[:top]
                    best[i] = scores[order], ids[order]
        for (item, *_), (scores, ids) in zip(queries, best):
            if len(ids):
                yield pa.RecordBatch.from_arrays([pa.array([item] * len(ids), pa.int64()), pa.array(ids), pa.array(scores)], ["item_id", "doc_id", "score"])

    found = vectors.select("doc_id", "length", "terms", "impacts").mapInArrow(search, "item_id bigint, doc_id bigint, score bigint")
    place = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= top)


def _blocks(items: DataFrame, most: int) -> Iterator[Searches]:
    """The search texts in blocks of up to ``most`` terms."""
    block, size = [], 0
    for item, texts in items.groupBy(F.col("item_id").cast("bigint")).agg(F.collect_set("text")).toLocalIterator():
        terms = {term for text in texts for term in terms_of(text.encode())}
        if block and size + len(terms) > most:
            yield Searches(block)
            block, size = [], 0
        if terms:
            block.append((item, terms))
            size += len(terms)
    if block:
        yield Searches(block)


def rank_documents(docs: DataFrame, items: DataFrame, top: int = TOP, block_terms: int = BLOCK_TERMS) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``top`` documents for each of ``items``, of equal ones those with the smallest ids.

    ``items`` has the columns ``item_id`` and ``text``; rows that share an ``item_id`` are one search for all their
    terms. Only documents that have a term of the search and score above 0 are returned. A null text has no terms. Rows without
    a ``doc_id`` count in the term statistics and are never returned; rows that share one are ranked one by one.
    """
    found = [docs.sparkSession.createDataFrame([], "item_id bigint, rank int, doc_id bigint, score bigint")]
    for searches in _blocks(items, block_terms):
        counted = cut(_count_terms(docs, searches))
        documents, total = counted.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(1))).first()
        weights = _weights(counted, documents, len(searches.vocabulary))
        vectors = cut(_vectors(counted, documents, total))
        longest = _best(vectors.where("bucket = 0"), searches, weights, {}, top)
        least = {row.item_id: row.score for row in longest.where(F.col("rank") == top).collect()}
        found.append(_best(vectors, searches, weights, least, top).select("item_id", "rank", "doc_id", "score"))
    return reduce(DataFrame.union, found)


def best_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ``documents`` that match each text of ``benchmark`` best."""
    return rank_documents(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
