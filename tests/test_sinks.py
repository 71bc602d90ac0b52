"""Versions of written tables: complete ones become current, stopped ones change nothing."""

from types import SimpleNamespace

import pytest

from orderlens.plans import export_jobs
from orderlens.sources.sinks import current_version, new_version, scratch_dir, write_table


def test_a_job_that_stops_leaves_the_version_before_it(spark, tmp_path):
    out = str(tmp_path / "out")

    def job(n, stops=False):
        with new_version(spark, out) as folder:
            write_table(spark.range(n), f"{folder}/numbers")
            if stops:
                raise RuntimeError("stopped")

    job(3)
    with pytest.raises(RuntimeError):
        job(4, stops=True)
    assert spark.read.parquet(f"{current_version(spark, out)}/numbers").count() == 3
    job(5)
    assert spark.read.parquet(f"{current_version(spark, out)}/numbers").count() == 5


def test_a_merge_continues_from_the_current_version(spark, sf_dir, tmp_path):
    out = str(tmp_path / "merged")
    first = export_jobs.merge_export_job(spark, sf_dir, out)
    base = current_version(spark, out)
    assert first["order_items"].startswith(base)
    spark.read.parquet(f"{sf_dir}/order_export.parquet").write.parquet(f"{base}/order_export.parquet")
    again = export_jobs.merge_export_job(spark, base, out)
    assert spark.read.parquet(again["order_items"]).exceptAll(spark.read.parquet(first["order_items"])).count() == 0
    assert spark.read.parquet(again["counts"]).first().inserted == 0


def test_a_cluster_without_a_shared_folder_is_an_error():
    context = SimpleNamespace(master="spark://host:7077", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch_dir(SimpleNamespace(sparkContext=context))
