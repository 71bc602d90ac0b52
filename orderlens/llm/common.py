"""Helpers that several corpus operators share."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.sources.sinks import settings


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for intermediate data.

    It is the one that ``spark.checkpoint.dir`` names. Where that is unset, a local session gets a
    new temporary folder; on a cluster that is an error, as executors don't see each other's disks.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        if not context.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="orderlens-"))
    return context.getCheckpointDir()


def cut(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``df`` to a new table, at ``path`` or else in the shared folder, and read it back.

    Later steps neither recompute it nor lose it with an executor. Unlike ``checkpoint()``, this runs
    the last stage of ``df`` once, and later steps read only the columns that they need. What was
    shuffled to make it is removed from the executors' disks at once.
    """
    path = path or f"{shared_dir(df.sparkSession)}/{uuid4()}"
    with settings(df.sparkSession, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def stored(df: DataFrame) -> Iterator[DataFrame]:
    """``cut(df)`` for use inside a ``with`` block, after which its files are removed. Write what is made from it before."""
    path = f"{shared_dir(df.sparkSession)}/{uuid4()}"
    try:
        yield cut(df, path)
    finally:
        folder = df.sparkSession._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(df.sparkSession._jsparkSession.sessionState().newHadoopConf()).delete(folder, True)


_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Cuts a text into its words, each with the white space before it. No token of the usual vocabularies spans two of them.
spaced_words = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+").findall


class Remembered(dict):
    """What ``find`` returns for a text, kept until all that is kept takes more than ``limit`` bytes."""

    def __init__(self, find: Callable[[str], bytes], limit: int):
        super().__init__()
        self.find, self.limit, self.used = find, limit, 0

    def __missing__(self, text: str) -> bytes:
        found = self.find(text)
        size = len(text) + len(found) + 200
        if self.used + size > self.limit:
            self.clear()
            self.used = 0
        self.used += size
        self[text] = found
        return found


def connected_components(links: DataFrame) -> DataFrame:
    """The connected component of every node that has a link.

    ``links`` has the columns ``a`` and ``b``, of one ordered type. The result has one row
    ``(node, component)`` per linked node; a component is named by its smallest node. Links
    to itself, repeated links and links with a null are ignored.

    Every round points each node's larger neighbours at its smallest neighbour, then each
    node's smaller ones. Rounds grow with the logarithm of the longest path. Rows travel
    through aggregates and joins only, so a node with very many links is never gathered.
    """
    edges = cut(
        links.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )
    state = None
    while True:
        found = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state or not found[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select(F.col("b"), F.col("b")).distinct()
            )
        state = found
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = both.where(F.col("b") > F.col("a")).join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").where(F.col("b") != F.col("low")).select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = cut(small.union(lowest).distinct())
