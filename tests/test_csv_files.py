"""Reading the export from CSV, and writing tables as CSV without loss."""

import datetime as dt
from orderlens.plans import export_jobs
from orderlens.schema import ITEM_NAMES
from orderlens.sources import csv_files


def test_latin1_export_with_a_malformed_record(spark, tmp_path):
    # Made-up records: one good, one that ends early, one with text for a number.
    def record(**fields):
        return ",".join(fields.get(c, "") for c in ITEM_NAMES)

    good = record(order_item_id="1", product_name='" Café, 10"" wide\nnew "', sales="3.50", customer_city='""')
    lines = [",".join(ITEM_NAMES), good, "CASH,3,4", record(order_item_id="2", sales="much"), ""]
    (tmp_path / "export.csv").write_bytes("\n".join(lines).encode("latin-1"))
    records = csv_files.read_export_csv(spark, str(tmp_path / "export.csv"))
    row, = csv_files.load_csv_export(records).collect()
    assert (row.order_item_id, row.product_name, row.sales, row.customer_city) == (1, ' Café, 10" wide\nnew ', 3.5, None)
    assert csv_files.load_csv_export(records).count() == 1
    bad = {(r.malformed_record and r.malformed_record.strip(), tuple(r.failing_columns or ())) for r in csv_files.csv_quarantine(records).collect()}
    assert bad == {("CASH,3,4", ()), (None, ("sales",))}


def test_csv_round_trip(spark, tmp_path):
    # Made-up text with everything that CSV could garble.
    texts = [None, "", " ", '"', '""', "a,b", "a\nb", "a\r\nb", "a\rb", "\\", '\\"', "é 漢 😀", "\t x ", "null", "#", "\\N", "'"]
    rows = [(t, i / 3, i, dt.datetime(2023, 1, 1, 0, i), t) for i, t in enumerate(texts)] + [(None, None, None, None, "x"), ("x", 1e-300, 2**62, None, "")]
    df = spark.createDataFrame(rows, "a string, b double, c long, d timestamp_ntz, e string")
    back = csv_files.read_csv(spark, csv_files.write_csv(df, str(tmp_path / "out")), df.schema)
    assert sorted(map(repr, back.collect())) == sorted(map(repr, df.collect()))


def test_clean_csv_equals_the_clean_table(spark, sf_dir):
    clean, back = export_jobs.clean_export(spark, sf_dir), export_jobs.write_clean_csv(spark, sf_dir)
    assert back.schema.simpleString() == clean.schema.simpleString()
    assert clean.exceptAll(back).count() == 0 and back.exceptAll(clean).count() == 0


def test_many_tasks_share_one_file(spark, tmp_path):
    # Made-up text whose quotes and line breaks fall on every side of a block's borders.
    texts = ["x", 'a "b"', "one\ntwo", '"\n"\n\n', "", None, "é,\n", "word " * 30, "\n" * 40]
    df = spark.createDataFrame([(i, texts[i % len(texts)], texts[i * 7 % 5]) for i in range(2000)], "n int, a string, b string")
    path = csv_files.write_csv(df.coalesce(1), str(tmp_path / "one"))
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "1000")
    try:
        back = csv_files.read_csv(spark, path, df.schema).collect()
        assert spark.read.text(path).rdd.getNumPartitions() > 50
    finally:
        spark.conf.set(key, before)
    assert sorted(map(repr, back)) == sorted(map(repr, df.collect()))


def test_csv_without_records(spark, tmp_path):
    (tmp_path / "head.csv").write_text("a,b\n")
    (tmp_path / "none.csv").write_text("")
    assert csv_files.read_csv(spark, str(tmp_path), spark.createDataFrame([], "a int, b string").schema).count() == 0
