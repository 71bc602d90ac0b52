"""Locating and reading the order tables.

Tables are Parquet folders or files named ``<table>.parquet`` under one base
directory; every reader takes that directory as an argument.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from orderlens.schema import ITEM_KEY

ORDER_ITEMS = "order_items"
ORDER_EXPORT = "order_export"
PRODUCT_CATALOG = "product_catalog"


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def read_order_items(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, ORDER_ITEMS)


def read_order_export(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, ORDER_EXPORT)


def read_product_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, PRODUCT_CATALOG)


def unique_items(df: DataFrame, columns: Iterable[str] | None = None, key: str = ITEM_KEY) -> DataFrame:
    """Keep one copy of each repeated order-item row.

    Rows that share an ``order_item_id`` are exact copies, so the distinct rows of
    the projection ``key + columns`` are one row per item. Projecting first keeps
    the shuffle to the columns a report needs; ``distinct`` plans as a hash
    aggregate with a map-side partial step, so even a copy group holding a large
    share of the table collapses before the exchange.
    """
    if columns is None:
        return df.distinct()
    cols = [key] + [c for c in dict.fromkeys(columns) if c != key]
    return df.select(*cols).distinct()


def items(spark: SparkSession, base_dir: str, columns: Iterable[str] | None = None) -> DataFrame:
    """The order items of ``base_dir`` with repeated rows kept once."""
    return unique_items(read_order_items(spark, base_dir), columns)
