"""Near-duplicate documents by SimHash fingerprints and covering locality-sensitive hashing.

Fingerprints are masked in several ways and grouped by what is left. The masks are built so
that any two fingerprints within the radius agree under at least one of them: each bit
position gets a vector of ``radius + 1`` bits, each non-zero vector ``v`` of that length gives
a mask with the positions whose vector has an odd product with ``v``, and the at most
``radius`` positions where two fingerprints differ always leave some ``v`` that is orthogonal to
all of theirs. So no link is missed and, as every candidate pair is compared, none is made up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from orderlens.llm.common import connected_components, cut
from orderlens.sources.tables import read_table

BITS = 64
SHINGLE_WORDS = 4
RADIUS = 4
HASH_SEED = 42
#: Fingerprints under one mask that are compared with each other directly. Larger groups take
#: the way of ``_dense_links``, whose work grows in proportion to the group.
DIRECT_GROUP = 4096
#: Shingles that are counted at a time.
STEP = 1 << 16


def text_fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Fingerprint of a text, as an unsigned number.

    A-Z are lower-cased, and words are what ASCII white space separates. A bit is 1 if more than
    half of the shingles' hashes have it. A text shorter than a shingle is one shingle; one without
    words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts, ends = [0, *(gaps + 1).tolist()], [*gaps.tolist(), len(joined)]
    ends = ends[shingle_words - 1 :] or ends[-1:]
    ones = np.zeros(BITS, np.int64)
    for i in range(0, len(ends), STEP):
        hashes = [xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in zip(starts[i : i + STEP], ends[i : i + STEP])]
        ones += np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(ends), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """``text_fingerprint`` of a column, as a signed long with the same bits; a null text counts as empty."""

    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        found = np.array([text_fingerprint(x.as_py() or b"", shingle_words) for x in texts], np.uint64)
        return pa.array(found.view(np.int64))

    return of(text.cast("binary"))


def covering_masks(radius: int) -> list[int]:
    """Masks of which one, at least, hides every set of up to ``radius`` bit positions."""
    vectors = [1 + position % (2 ** (radius + 1) - 1) for position in range(BITS)]
    return [
        sum(1 << position for position, vector in enumerate(vectors) if (vector & v).bit_count() % 2)
        for v in range(1, 2 ** (radius + 1))
    ]


def _signed(bits: int) -> int:
    return bits - 2**BITS if bits >> (BITS - 1) else bits


def group_links(prints: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that connect the fingerprints of one group as all its pairs within ``radius`` would, without listing those pairs."""
    links, left = [], prints
    while len(left):
        seed, left = left[:1], left[1:]
        while len(seed) and len(left):  # everything reachable from the first, one fingerprint after another
            near = np.bitwise_count((left ^ seed[0]).view(np.uint64)) <= radius
            links += [(int(seed[0]), int(x)) for x in left[near]]
            seed, left = np.concatenate([seed[1:], left[near]]), left[~near]
    return links


def _direct_links(groups: DataFrame, radius: int) -> DataFrame:
    @F.arrow_udf("array<struct<a:bigint,b:bigint>>")
    def link(rows: pa.Array) -> pa.Array:
        found = [[{"a": a, "b": b} for a, b in group_links(row.values.to_numpy(), radius)] for row in rows]
        return pa.array(found, pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))

    return groups.select(F.inline(link("prints")))


def _dense_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links among fingerprints of very large groups, through what lies between them.

    Two fingerprints are within an even radius exactly if some third one is within half of it from
    both. Each is listed under all such neighbours; under each neighbour, all link to the smallest.
    An odd radius is served by the even one above it, and the links are compared afterwards.
    """
    flips = [0]
    for _ in range((radius + 1) // 2):
        flips = sorted({f ^ (1 << bit) for f in flips for bit in range(BITS)} | set(flips))
    around = prints.select("print", F.explode(F.transform(F.lit(np.array([_signed(f) for f in flips])), lambda f: F.col("print").bitwiseXOR(f))).alias("between"))
    lowest = around.groupBy("between").agg(F.min("print").alias("a"))
    return around.join(lowest.hint("merge"), "between").where(F.col("a") != F.col("print")).select("a", F.col("print").alias("b")).distinct()


def print_links(prints: DataFrame, radius: int = RADIUS, direct_group: int = DIRECT_GROUP) -> DataFrame:
    """Links ``(a, b)`` that connect the distinct fingerprints in column ``print`` as all pairs within an even ``radius`` do."""
    if radius % 2:
        raise ValueError("the radius must be even")
    masks = F.array(*(F.struct(F.lit(i).alias("mask"), F.lit(_signed(m)).alias("bits")) for i, m in enumerate(covering_masks(radius))))
    masked = prints.select("print", F.explode(masks).alias("m")).select("print", "m.mask", F.col("print").bitwiseAND(F.col("m.bits")).alias("rest"))
    sizes = masked.groupBy("mask", "rest").agg(F.count("*").alias("size")).where("size > 1")
    # Spark takes the exploded masks for no larger than the fingerprints, and would send all of them through the driver.
    shared = cut(masked.join(sizes.hint("merge"), ["mask", "rest"]))
    groups = shared.where(F.col("size") <= direct_group).groupBy("mask", "rest").agg(F.collect_list("print").alias("prints"))
    dense = shared.where(F.col("size") > direct_group).select("print").distinct()
    return _direct_links(groups, radius).union(_dense_links(dense, radius))


def group_near_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """One row ``(doc_id, fingerprint, component_id)`` per row of ``docs``.

    ``fingerprint`` is a signed long. Documents link if their fingerprints differ in ``radius`` bits or
    fewer, texts without words among them; ``component_id`` is the smallest ``doc_id`` that links lead
    to. Rows that share a ``doc_id`` are judged by their own texts. A null ``doc_id`` is never the
    smallest unless it is alone.
    """
    prints = cut(docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("print")))
    first = prints.groupBy("print").agg(F.min("doc_id").alias("first"))
    parts = connected_components(print_links(first.select("print"), radius))
    named = cut(first.join(parts, first["print"] == parts["node"], "left").select("print", "first", F.coalesce("component", "print").alias("component")))
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    found = named.join(smallest, "component").select("print", "component_id")
    return prints.join(found, "print").select("doc_id", F.col("print").alias("fingerprint"), "component_id")


def document_near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of all ``documents``."""
    found = group_near_copies(read_table(spark, base_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
