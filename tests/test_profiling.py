"""Shape, gaps and repeated rows of small tables, with the expected rows written out."""

from orderlens.operators import profiling

SCHEMA = "id long, city string, `unit price` double"
ROWS = [(1, "Graz", 2.5), (1, "Graz", 2.5), (2, None, None), (2, None, None), (3, None, 0.0), (4, "", 1.0)]


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_schema_report(spark):
    tables = {"items": spark.createDataFrame(ROWS, SCHEMA), "none": spark.createDataFrame([], "a int")}
    report = profiling.schema_report(tables)
    assert report.columns == ["table_name", "column_name", "position", "data_type", "non_null", "row_count"]
    assert sorted(rows(report)) == [
        ("items", "city", 2, "string", 3, 6),
        ("items", "id", 1, "bigint", 6, 6),
        ("items", "unit price", 3, "double", 4, 6),
        ("none", "a", 1, "int", 0, 0),
    ]


def test_missing_report_lists_the_worst_first(spark):
    table = spark.createDataFrame(ROWS, SCHEMA)
    assert rows(profiling.missing_report(table)) == [("city", 3, 50.0), ("unit price", 2, 33.33)]
    assert rows(profiling.missing_report(table.limit(0))) == []


def test_duplicate_count_takes_nulls_as_equal(spark):
    table = spark.createDataFrame(ROWS, SCHEMA)
    report = profiling.duplicate_count({"items": table, "none": table.limit(0)})
    assert report.columns == ["table_name", "total_rows", "distinct_rows", "duplicate_rows", "duplicate_pct"]
    assert rows(report) == [("items", 6, 4, 2, 33.33), ("none", 0, 0, 0, None)]


def test_column_presence_ignores_case(spark):
    table = spark.createDataFrame(ROWS, SCHEMA)
    assert rows(profiling.column_presence(table, ["City", "zip", "id"])) == [
        (1, "City", True, "string"), (2, "zip", False, "NOT FOUND"), (3, "id", True, "bigint"),
    ]


def test_dtype_histogram(spark):
    stages = {"raw": spark.createDataFrame([], "a string, b string"), "clean": spark.createDataFrame([], "a int, b string, c int")}
    assert sorted(rows(profiling.dtype_histogram(stages))) == [("clean", "int", 2), ("clean", "string", 1), ("raw", "string", 2)]


def test_digests_tell_rows_apart_as_distinct_does(spark):
    nan = float("nan")
    rows = [(0.0, None, "a", 1), (-0.0, None, "a", 1), (nan, "", "a", 1), (nan, "", "a", 1), (None, "null", None, 1), (None, None, "null", 1), (1.0, '","', "", 1), (1.0, "", '","', 1)]
    df = spark.createDataFrame(rows, "x double, `a.b` string, c string, n long")
    row, = profiling.duplicate_count_of(df, "t").collect()
    assert tuple(row) == ("t", 8, df.distinct().count(), 2, 25.0)
    assert tuple(profiling.duplicate_count_of(df.limit(0), "t").first())[:4] == ("t", 0, 0, 0)
