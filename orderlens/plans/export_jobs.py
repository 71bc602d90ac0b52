"""Jobs over the raw text export: loading, type coercion, cleaning and merging.

``clean_export_job`` and ``merge_export_job`` write their tables as a new version of an output folder. The functions of
``(spark, base_dir)`` return their results as DataFrames; those of the two jobs run them in the shared folder.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators import cleaning, merge, profiling
from orderlens.operators.catalog import item_catalog_check as _catalog_check
from orderlens.functions.features import order_item_features
from orderlens.schema import FEATURE_NAMES, ITEM_KEY, ITEM_NAMES
from orderlens.sources import csv_files, export
from orderlens.sources.sinks import new_version, scratch_dir, settings, write_table
from orderlens.sources.tables import (ORDER_ITEMS, items, read_order_export, read_order_items,
                                      read_product_catalog, table_path)

#: Parquet that one task of the merge reads. It keeps the distinct rows of its share in memory, where they take some twenty times as much.
MERGE_READ_BYTES = "16m"


def normalise_column_names(spark: SparkSession, base_dir: str) -> DataFrame:
    return export.normalise_column_names(read_order_export(spark, base_dir))


def coerce_types_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return export.coerce_types_report(read_order_export(spark, base_dir))


def load_export_typed(spark: SparkSession, base_dir: str) -> DataFrame:
    return export.load_export_typed(read_order_export(spark, base_dir))


def export_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    return export.export_quarantine(read_order_export(spark, base_dir))


def drop_sparse_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.missing_pct_report(export.parse_export_keep_all(read_order_export(spark, base_dir)))


def fill_missing_values(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.fill_missing_values(read_order_items(spark, base_dir))


def drop_duplicate_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.drop_duplicate_rows(read_order_items(spark, base_dir))


def drop_duplicate_rows_report(spark: SparkSession, base_dir: str) -> DataFrame:
    df = read_order_items(spark, base_dir)
    return cleaning.duplicate_report(df, cleaning.drop_duplicate_rows(df))


def clean_export_steps(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """The tables of ``clean_export_job``, written to a new shared folder and read from there."""
    written = clean_export_job(spark, base_dir, f"{scratch_dir(spark)}/{uuid4()}")
    return {name: read_clean(spark, path) if name == "clean" else spark.read.parquet(path) for name, path in written.items()}


def clean_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """The export as a typed, de-duplicated, gap-filled table with the nine features."""
    return clean_export_steps(spark, base_dir)["clean"]


def clean_export_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """What cleaning the export did: missing values, dropped columns and repeated rows."""
    return cleaning.cleaning_report(export.parse_export_keep_all(read_order_export(spark, base_dir)))


def write_clean_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the clean export as CSV to a new shared folder, and read it back from there."""
    clean = clean_export(spark, base_dir)
    return csv_files.read_csv(spark, csv_files.write_csv(clean, f"{scratch_dir(spark)}/{uuid4()}"), clean.schema)


def validate_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_export_steps(spark, base_dir)["validation"]


def dtype_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Columns of each type before and after cleaning. Only the sparse columns take a look at the data."""
    raw = read_order_export(spark, base_dir)
    kept, _ = cleaning.drop_sparse_columns(export.parse_export_keep_all(raw))
    return profiling.dtype_histogram({"raw": raw, "clean": order_item_features(kept)})


def read_clean(spark: SparkSession, path: str) -> DataFrame:
    """A written clean table, with its columns in the order of the order items and their features."""
    table = spark.read.parquet(path)
    return table.select(*(c for c in (*ITEM_NAMES, *FEATURE_NAMES) if c in table.columns))


def clean_export_job(spark: SparkSession, base_dir: str, out_dir: str) -> dict[str, str]:
    """Clean the export, and write the clean table (partitioned by order year) and a report of every step.

    The table is written first; what counts and checks it reads the written one. Returns the paths in the new
    version of ``out_dir``.
    """
    typed = export.parse_export_keep_all(read_order_export(spark, base_dir))
    steps = cleaning.clean_order_items(typed)
    with new_version(spark, out_dir) as folder:
        written = {"clean": write_table(steps.pop("clean"), f"{folder}/clean", ["order_year"])}
        clean = read_clean(spark, written["clean"])
        steps |= {"duplicates": cleaning.duplicate_report(typed, clean), "validation": cleaning.validate_clean(clean)}
        return written | {name: write_table(df, f"{folder}/{name}") for name, df in steps.items()}


def item_catalog_check(spark: SparkSession, base_dir: str) -> DataFrame:
    return _catalog_check(items(spark, base_dir, _catalog_check.columns), read_product_catalog(spark, base_dir))


def merge_export_into_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """order_items with the good export rows upserted by order_item_id, as ``merge_export_job`` writes them."""
    return spark.read.parquet(merge_export_job(spark, base_dir, f"{scratch_dir(spark)}/{uuid4()}")["order_items"])


def export_upsert_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many order items the export upsert replaces, inserts and leaves unchanged."""
    return merge.upsert_counts(read_order_items(spark, base_dir).select(ITEM_KEY),
                               export.load_export_typed(read_order_export(spark, base_dir)).select(ITEM_KEY))


def restated_months(spark: SparkSession, base_dir: str) -> DataFrame:
    """Months that change when the export is merged into the order items."""
    return merge.restated_months(read_order_items(spark, base_dir), export.load_export_typed(read_order_export(spark, base_dir)))


def merge_export_job(spark: SparkSession, base_dir: str, out_dir: str) -> dict[str, str]:
    """Write the merged table, the upsert counts and the export quarantine as a new version of ``out_dir``.

    The version's folder can be the base of the next merge. A stopped run is simply run again and yields the same tables.
    """
    current = read_order_items(spark, base_dir)
    raw = read_order_export(spark, base_dir)
    incoming = export.load_export_typed(raw)
    with new_version(spark, out_dir) as folder:
        quarantine = write_table(export.export_quarantine(raw), f"{folder}/quarantine")
        with settings(spark, {"spark.sql.files.maxPartitionBytes": MERGE_READ_BYTES}):
            merged = write_table(merge.upsert_items(current, incoming), table_path(folder, ORDER_ITEMS))
        return {
            "order_items": merged,
            "counts": write_table(merge.upsert_counts(current, incoming), f"{folder}/upsert_counts"),
            "quarantine": quarantine,
            "bad_rows_per_column": write_table(export.bad_rows_per_column(spark.read.parquet(quarantine)), f"{folder}/bad_rows_per_column"),
        }
