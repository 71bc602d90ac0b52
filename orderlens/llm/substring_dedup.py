"""Remove passages that an earlier document already has.

A passage of ``WINDOW`` words counts as repeated if the same words stand in a document with a
smaller id. Comparing every window of the corpus would shuffle a row per word, so short windows
are hashed only at some positions: those whose remainder modulo the period is in a difference
cover. For any two positions, some offset below the period puts both on the cover, so two equal
passages share an aligned anchor within them, wherever each starts. Anchors that occur in more than
one document mark where whole windows are compared; everything else is done with after the
first step.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.common import cut, stored
from orderlens.sources.tables import read_table

WINDOW = 50
#: Every remainder modulo ``PERIOD`` is the difference of two members of ``COVER``.
PERIOD, COVER = 31, (1, 5, 11, 24, 25, 27)

_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD6E8FEB86659FD93
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, np.uint64)
    factors[:1] = 1
    return np.cumprod(factors)


def _range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Hash of ``values[start:end]`` for each pair: a polynomial modulo 2^64, then mixed."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * _powers(base, len(values)))])
    hashes = (sums[ends] - sums[starts]) * _powers(pow(base, -1, 2**64), len(values) + 1)[starts]
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    return hashes ^ (hashes >> np.uint64(29))


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of each word; words are what ASCII white space separates."""
    data = np.frombuffer(text, np.uint8)
    edges = np.flatnonzero(np.diff(np.concatenate([[True], _SPACE[data], [True]]).astype(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    return _range_hashes(data.astype(np.uint64) + np.uint64(1), starts, ends, _BYTE_BASE)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every ``size`` consecutive words."""
    starts = np.arange(max(len(words) - size + 1, 0))
    return _range_hashes(words, starts, starts + size, _WORD_BASE)


def _starts_near(anchors: np.ndarray, count: int, reach: int) -> np.ndarray:
    """Those of the first ``count`` positions from which an anchor is at most ``reach`` positions ahead."""
    change = np.zeros(count + 1, np.int64)
    np.add.at(change, np.clip(anchors - reach, 0, count), 1)
    np.add.at(change, np.clip(anchors + 1, 0, count), -1)
    return np.flatnonzero(np.cumsum(change)[:count])


def _listed(rows: list[tuple[np.ndarray, np.ndarray]]) -> pa.Array:
    """An array of ``(at, hash)`` for each row."""
    ends = np.cumsum([0, *(len(at) for at, _ in rows)], dtype=np.int32)
    at = np.concatenate([np.empty(0, np.int32), *(at for at, _ in rows)]).astype(np.int32)
    hashes = np.concatenate([np.empty(0, np.uint64), *(h for _, h in rows)]).view(np.int64)
    return pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays([pa.array(at), pa.array(hashes)], ["at", "hash"]))


def repeated_windows(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``(doc_id, version, starts)``: where a window begins that a document with a smaller id has too.

    ``version`` tells rows apart that share a ``doc_id`` but not their text.
    """
    size = window - PERIOD + 1
    if size < 1:
        raise ValueError(f"a window needs at least {PERIOD} words")
    hashed = "array<struct<at:int,hash:bigint>>"

    @F.arrow_udf(hashed)
    def anchors(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            words = word_hashes(text.as_py() or b"")
            found = window_hashes(words, size) if len(words) >= window else np.empty(0, np.uint64)
            at = np.flatnonzero(np.isin(np.arange(len(found)) % PERIOD, COVER))
            rows.append((at, found[at]))
        return _listed(rows)

    @F.arrow_udf(hashed)
    def windows(texts: pa.Array, shared: pa.Array) -> pa.Array:
        rows = []
        for text, at in zip(texts, shared):
            found = window_hashes(word_hashes(text.as_py() or b""), window)
            starts = _starts_near(at.values.to_numpy(), len(found), window - size)
            rows.append((starts, found[starts]))
        return _listed(rows)

    def in_several(rows: DataFrame) -> DataFrame:
        """Rows whose hash occurs in more than one document, with the smallest of these. Equal hashes are combined before the shuffle."""
        first = rows.groupBy("hash").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
        return rows.join(first.select("hash", "first"), "hash")

    texts = docs.select("doc_id", F.xxhash64("text").alias("version"), F.col("text").cast("binary").alias("text"))
    anchored = texts.select("doc_id", F.inline(anchors("text")))
    shared = cut(in_several(anchored).groupBy("doc_id").agg(F.collect_list("at").alias("shared")))
    compared = texts.join(shared, "doc_id").select("doc_id", "version", F.inline(windows("text", "shared")))
    with stored(compared) as compared:  # else both sides of the join would hash all windows, with the shuffled texts still on disk
        return cut(in_several(compared).where("first < doc_id").groupBy("doc_id", "version").agg(F.collect_list("at").alias("starts")))


def _covered(starts: np.ndarray, count: int, window: int) -> np.ndarray:
    change = np.zeros(count + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + window, -1)
    return np.cumsum(change)[:count] > 0


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row ``(doc_id, n_words, n_removed, kept)`` per row of ``docs``.

    ``kept`` holds the words outside repeated windows, joined by one space, as bytes. Windows are
    compared by 64-bit hashes. Texts of fewer than ``window`` words, empty and null ones lose nothing. Rows
    that share a ``doc_id`` aren't compared with each other, and neither is a row without one.
    """

    @F.arrow_udf("struct<n_words:bigint,n_removed:bigint,kept:binary>")
    def remove(texts: pa.Array, starts: pa.Array) -> pa.Array:
        rows = []
        for text, begin in zip(texts, starts):
            words = (text.as_py() or b"").split()
            gone = 0
            kept = words
            if begin.is_valid:
                covered = _covered(begin.values.to_numpy(), len(words), window)
                gone = int(covered.sum())
                kept = compress(words, ~covered)
            rows.append((len(words), gone, b" ".join(kept)))
        n_words, n_removed, kept = zip(*rows) if rows else ((), (), ())
        return pa.StructArray.from_arrays([pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.binary())], ["n_words", "n_removed", "kept"])

    texts = docs.select("doc_id", F.xxhash64("text").alias("version"), F.col("text").cast("binary").alias("text"))
    found = texts.join(repeated_windows(docs, window), ["doc_id", "version"], "left")
    return found.select("doc_id", remove("text", "starts").alias("found")).select("doc_id", "found.*")


def document_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each of the ``documents`` repeat an earlier one, and a digest of the rest."""
    found = remove_repeated_passages(read_table(spark, base_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
