"""Export parsing, sparse-column decisions, gap filling and validation."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F
from orderlens.plans import export_jobs
from orderlens.sources import export
from tests.helpers import duck


def test_parse_rules(spark):
    # Invented text values covering good and bad spellings of each type.
    df = spark.createDataFrame([
        ("6", "63.99", "12/31/2023 23:59", "1"),
        ("-3", "0", "1/2/2021 5:07", "0"),
        ("one", "n/a", "not a date", "7"),
        ("6.0", "1e3", "2/30/2023 1:00", "300"),
        (None, None, None, None),
        ("12\n", "1.5\n", "1/2/2021 5:07\n", "1\n"),
    ], "i string, d string, t string, b string")
    out = df.select(export.parse_text(F.col("i"), "bigint").alias("i"),
                    export.parse_text(F.col("d"), "double").alias("d"),
                    export.parse_text(F.col("t"), "timestamp_ntz").alias("t"),
                    export.parse_text(F.col("b"), "tinyint").alias("b")).collect()
    assert [tuple(r) for r in out] == [
        (6, 63.99, dt.datetime(2023, 12, 31, 23, 59), 1),
        (-3, 0.0, dt.datetime(2021, 1, 2, 5, 7), 0),
        (None, None, None, 7),
        (None, None, None, None),
        (None, None, None, None),
        (None, None, None, None),
    ]


def test_load_export_typed_and_quarantine_partition_the_rows(spark, sf_dir):
    raw = spark.read.parquet(f"{sf_dir}/order_export.parquet")
    good = export.load_export_typed(raw)
    bad = export.export_quarantine(raw)
    assert good.count() + bad.count() == raw.count()
    assert bad.filter(F.size("failing_columns") == 0).count() == 0
    assert good.schema.simpleString() == spark.read.parquet(f"{sf_dir}/order_items.parquet").schema.simpleString()
    counts = {r.column_name: r.bad_rows for r in export.bad_rows_per_column(bad).collect()}
    assert counts.get("order_item_quantity", 0) >= 1


def test_coerce_report_counts_match_duckdb(spark, sf_dir):
    got = {r.column_name: (r.non_null_text, r.unparseable, r.null_after)
           for r in export_jobs.coerce_types_report(spark, sf_dir).collect()}
    con = duck(sf_dir)
    sales = con.sql("""SELECT count(sales), count(*) FILTER (WHERE sales IS NOT NULL
                         AND NOT regexp_full_match(sales, '-?[0-9]+(\\.[0-9]+)?')),
                       count(*) FILTER (WHERE NOT coalesce(regexp_full_match(sales, '-?[0-9]+(\\.[0-9]+)?'), false))
                       FROM order_export""").fetchall()[0]
    assert got["sales"] == tuple(sales)
    assert "type" not in got and got["order_item_id"][1] == 0


def test_clean_export_shape_and_validation(spark, sf_dir):
    steps = export_jobs.clean_export_steps(spark, sf_dir)
    clean = steps["clean"]
    assert "order_zipcode" not in clean.columns and "product_description" not in clean.columns
    assert clean.count() == clean.select("order_item_id").distinct().count()
    assert clean.filter(F.col("sales").isNull() | F.col("customer_segment").isNull()).count() == 0
    checks = {r.check: r for r in steps["validation"].collect()}
    assert checks["row_count"].value == clean.count()
    assert checks["column_count"].value == len(clean.columns)
    missing = sum(clean.filter(F.col(c).isNull()).count() for c in ("order_date_dateorders", "order_year", "profit_margin_pct"))
    assert checks["total_missing"].value >= missing > 0 and checks["total_missing"].status == "WARN"
    dup = steps["duplicates"].collect()[0]
    assert (dup.rows_before, dup.rows_after) == (spark.read.parquet(f"{sf_dir}/order_export.parquet").count(), clean.count())
    assert dup.rows_before - dup.rows_after == dup.rows_removed > 0


def test_clean_export_job_writes_tables(spark, sf_dir, tmp_path):
    paths = export_jobs.clean_export_job(spark, sf_dir, str(tmp_path / "clean"))
    back = spark.read.parquet(paths["clean"])
    assert back.count() == export_jobs.clean_export(spark, sf_dir).count()
    assert set(paths) >= {"clean", "sparse_columns", "missing_before", "missing_after", "duplicates", "validation"}
