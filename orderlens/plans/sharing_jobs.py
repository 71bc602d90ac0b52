"""Jobs that write tables for outside partners."""

from __future__ import annotations

from secrets import token_hex
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators import sharing
from orderlens.sources.sinks import new_version, scratch_dir, write_table
from orderlens.sources.tables import items


def share_order_items_job(spark: SparkSession, base_dir: str, out_dir: str, secret: str | None = None) -> str:
    """Write the order items without personal data as a new version of ``out_dir``, and return the table's path.

    Give the same ``secret`` each time if partners should recognise customers in later copies. By default each copy has
    one of its own, which nobody keeps.
    """
    shared = sharing.shareable_order_items(items(spark, base_dir, sharing.shareable_order_items.columns), secret or token_hex(32))
    with new_version(spark, out_dir) as folder:
        return write_table(shared, f"{folder}/order_items")


def shareable_order_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """The order items as partners get them, written to a new shared folder and read from there."""
    return spark.read.parquet(share_order_items_job(spark, base_dir, f"{scratch_dir(spark)}/{uuid4()}"))
