"""Writing result tables.

A job writes its tables into a new folder and, once all of them are complete, adds that folder's name to a
small table of published versions. Nothing is ever overwritten: a job that stops halfway leaves the version before it
as it was, and is simply run again. Versions that nobody reads any more can be removed at any time.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PUBLISHED = "published"


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings that hold inside a ``with`` block."""
    before = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def write_table(df: DataFrame, path: str, partition_by: Iterable[str] = ()) -> str:
    """Write ``df`` as Parquet to the new folder ``path``."""
    df.write.partitionBy(*partition_by).parquet(path)
    return path


@contextmanager
def new_version(spark: SparkSession, out_dir: str) -> Iterator[str]:
    """A new folder under ``out_dir``, which becomes its current version when the block ends without an error."""
    out_dir, name = out_dir.rstrip("/"), str(uuid4())
    yield f"{out_dir}/{name}"
    row = spark.range(1).select(F.lit(name).alias("version"), F.current_timestamp().alias("at"))
    row.write.mode("append").parquet(f"{out_dir}/{PUBLISHED}")


def current_version(spark: SparkSession, out_dir: str) -> str:
    """The folder of the version of ``out_dir`` that was completed last."""
    out_dir = out_dir.rstrip("/")
    return f"{out_dir}/{spark.read.parquet(f'{out_dir}/{PUBLISHED}').agg(F.max_by('version', 'at')).first()[0]}"


def scratch_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for intermediate data, which ``spark.checkpoint.dir`` names.

    Where that is unset, a local session gets a new temporary folder. On a cluster it is an error, as executors
    don't see each other's disks.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        if not context.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="orderlens-"))
    return context.getCheckpointDir()


def checkpoint_or_persist(df: DataFrame) -> DataFrame:
    """Cut the lineage of a table that several reports reuse.

    With a checkpoint directory configured on the cluster (``spark.checkpoint.dir``
    / ``SparkContext.setCheckpointDir``), the table is checkpointed there, so a
    lost executor does not force recomputation from the source scans. Without
    one, the table is persisted (memory and disk) and lost blocks are recomputed
    from lineage.
    """
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        conf_dir = df.sparkSession.conf.get("spark.checkpoint.dir", None)
        if conf_dir:
            sc.setCheckpointDir(conf_dir)
    if sc.getCheckpointDir() is not None:
        return df.checkpoint(eager=True)
    from pyspark import StorageLevel
    return df.persist(StorageLevel.MEMORY_AND_DISK)
