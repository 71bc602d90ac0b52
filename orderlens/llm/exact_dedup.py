"""Exact deduplication with a stream whose keyed state never expires.

Documents flow through a streaming aggregation keyed by the digest of their text. For each
digest, the state on disk (RocksDB) retains how many documents had it, the one that stays, and
where that one's content is stored. Documents added later are compared with all earlier ones
by running the same stream again. A digest that several documents share is a hit, and their full
texts are compared before any of them is called a copy.
"""

from __future__ import annotations

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.common import cut, settings, shared_dir
from orderlens.sources.tables import table_path

#: Input that one micro-batch takes at most; a stopped run continues after the last full one.
BATCH_BYTES = 2**40
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",  # each partition's state would reserve megabytes of disk
}


def content(text: Column) -> Column:
    """``text`` without ASCII white space; a null text is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", "")


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def _located(docs: DataFrame, digest: Callable[[Column], Column]) -> DataFrame:
    """Digest and content of each document, and ``rank``: the largest of equal documents stays. It ends with the content's file and row."""
    return docs.select(
        "doc_id",
        content(F.col("text")).alias("content"),
        F.struct(
            F.coalesce(F.length("text"), F.lit(0)).alias("size"),
            F.bitwise_not("doc_id").alias("id"),  # the smaller id ranks higher
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.row_index").alias("row"),
        ).alias("rank"),
    ).withColumn("digest", digest(F.col("content")))


def index_documents(spark: SparkSession, path: str, index_dir: str, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Add the documents stored under ``path`` that ``index_dir`` hasn't seen; return its ``(digest, best, copies)``.

    ``index_dir`` is the stream's checkpoint, in a folder that all executors share.
    """
    schema = spark.read.parquet(path).schema
    # A stream takes a single file only by a pattern, so the last letter is written as one.
    source = spark.readStream.schema(schema).option("maxBytesPerTrigger", BATCH_BYTES).parquet(f"{path[:-1]}[{path[-1]}]")
    found = _located(source, digest).groupBy("digest").agg(F.max("rank"), F.count("*"))
    with settings(spark, STATE_SETTINGS):
        stream = found.writeStream.outputMode("update").format("noop").option("checkpointLocation", index_dir).trigger(availableNow=True)
        stream.start().awaitTermination()
        state = spark.read.format("statestore").load(index_dir)
        return cut(state.select("key.digest", F.col("value.max").alias("best"), F.col("value.count").alias("copies")))


def find_copies(spark: SparkSession, path: str, index_dir: str | None = None, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """One row ``(doc_id, keep_id, group_size, kept, digest)`` per document stored under ``path``.

    Texts are equal if they are so without ASCII white space; empty and null ones equal each other. Of
    equal documents, the one with the most characters stays, then the one with the smallest ``doc_id``, a
    null one last; of repeated rows, one stays. Documents that share a digest but not their text form
    groups by text.
    """
    state = index_documents(spark, path, index_dir or f"{shared_dir(spark)}/{uuid4()}", digest)
    single = state.where("copies = 1").select(
        F.bitwise_not("best.id").alias("doc_id"), F.bitwise_not("best.id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "digest"
    )
    hits = cut(_located(spark.read.parquet(path), digest).join(state.where("copies > 1").select("digest", "best"), "digest"))
    stored = hits.where(F.col("rank") == F.col("best")).select("digest", F.col("content").alias("stored"))
    checked = hits.join(stored, "digest").select(
        "doc_id", "digest", "rank", F.when(F.col("content") == F.col("stored"), "").otherwise(F.col("content")).alias("other")
    )
    groups = checked.groupBy("digest", "other").agg(F.max("rank").alias("best"), F.count("*").alias("group_size"))
    copies = checked.join(groups, ["digest", "other"]).select(
        "doc_id", F.bitwise_not("best.id").alias("keep_id"), "group_size", (F.col("rank") == F.col("best")).alias("kept"), "digest"
    )
    return single.union(copies)


def document_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each of the ``documents``, which equal one stays, and the digest of its text without white space."""
    return find_copies(spark, table_path(base_dir, "documents")).withColumnRenamed("digest", "text_sha256")
