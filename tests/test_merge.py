"""Upsert semantics and restart safety of the merge job."""

from pyspark.sql import functions as F

from orderlens.operators.merge import upsert_counts, upsert_items
from orderlens.plans import export_jobs
from orderlens.sources.export import load_export_typed
from tests.helpers import rows_of


def test_upsert_replaces_inserts_and_keeps(spark):
    cur = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b"), (3, "c")], "order_item_id bigint, v string")
    inc = spark.createDataFrame([(2, "B"), (4, "d"), (4, "d")], "order_item_id bigint, v string")
    out = sorted(rows_of(upsert_items(cur, inc)))
    assert out == [(1, "a"), (2, "B"), (3, "c"), (4, "d")]
    again = sorted(rows_of(upsert_items(upsert_items(cur, inc), inc)))
    assert again == out
    c = upsert_counts(cur, inc).collect()[0]
    assert (c.replaced, c.inserted, c.unchanged) == (1, 1, 2)


def test_merge_of_export_has_one_row_per_item(spark, sf_dir):
    merged = export_jobs.merge_export_into_items(spark, sf_dir)
    assert merged.count() == merged.select("order_item_id").distinct().count()
    raw = spark.read.parquet(f"{sf_dir}/order_export.parquet")
    good = load_export_typed(raw).distinct()
    resent = good.subtract(merged)
    assert resent.count() == 0


def test_merge_job_rerun_gives_same_table(spark, sf_dir, tmp_path):
    out = str(tmp_path / "merged")
    first = export_jobs.merge_export_job(spark, sf_dir, out)
    def fingerprint():
        t = spark.read.parquet(first["order_items"])
        return t.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*t.columns).cast("decimal(38,0)"))).collect()[0]
    n, digest = fingerprint()
    export_jobs.merge_export_job(spark, sf_dir, out)
    assert tuple(fingerprint()) == (n, digest)
    counts = spark.read.parquet(first["counts"]).collect()[0]
    assert counts.replaced + counts.inserted + counts.unchanged == n


def test_merge_gives_each_task_a_small_share_of_the_table(spark, sf_dir, tmp_path, monkeypatch):
    """A task keeps the distinct rows of its share in memory, so the share must not grow with the table."""
    limit, limits, write = "spark.sql.files.maxPartitionBytes", {}, export_jobs.write_table
    before = spark.conf.get(limit)
    monkeypatch.setattr(export_jobs, "write_table", lambda df, path: limits.update({path: spark.conf.get(limit)}) or write(df, path))
    merged = export_jobs.merge_export_job(spark, sf_dir, str(tmp_path / "merged"))["order_items"]
    assert limits[merged] == "16m" and spark.conf.get(limit) == before
