"""Reading the raw text export into the typed order-item schema.

Every export field is text. Headers are normalised to snake_case, then each field
is parsed to the type of the same-named order-item column with strict rules:
integers and decimals as plain numbers (``-12``, ``63.99``), timestamps as
``M/d/yyyy H:mm``. Parsing is row-local Spark expressions (regex checks and
``try_`` casts), so it runs inside the scan stage with no Python.

A row is *bad* when any non-null field fails to parse. Bad rows go to a
quarantine together with their raw text and the names of the failing columns.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.schema import INTEGRAL_TYPES, ITEM_TYPES

INTEGER_TEXT = r"^-?[0-9]+\z"
DECIMAL_TEXT = r"^-?[0-9]+(\.[0-9]+)?\z"
TIMESTAMP_TEXT = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})\z"
BAD_COLUMNS = "failing_columns"


def normalise_column_name(name: str) -> str:
    """snake_case a source header by fixed literal steps, in this order: lower case;
    trim; space to '_'; drop '(' and ')'; '/' to '_'; '-' to '_'; drop '.'; then one
    left-to-right pass replacing '__' by '_' (so '___' becomes '__')."""
    out = name.lower().strip().replace(" ", "_").replace("(", "").replace(")", "")
    out = out.replace("/", "_").replace("-", "_").replace(".", "")
    return out.replace("__", "_")


def normalised_names(columns: Iterable[str]) -> list[str]:
    """Normalised names of ``columns``; fails if two columns get the same name."""
    names = [normalise_column_name(c) for c in columns]
    seen: dict[str, str] = {}
    for src, dst in zip(columns, names):
        if dst in seen:
            raise ValueError(f"columns {seen[dst]!r} and {src!r} both normalise to {dst!r}")
        seen[dst] = src
    return names


def normalise_column_names(df: DataFrame) -> DataFrame:
    """(position, source_name, column_name) for every column of ``df``."""
    rows = [(i + 1, src, dst) for i, (src, dst) in enumerate(zip(df.columns, normalised_names(df.columns)))]
    return df.sparkSession.createDataFrame(rows, "position int, source_name string, column_name string")


def rename_columns(df: DataFrame) -> DataFrame:
    return df.toDF(*normalised_names(df.columns))


def parse_text(text: Column, target: str) -> Column:
    """Parse a text column to ``target`` (a Spark simple type name); text that is not
    a valid value of the type gives null."""
    if target == "string":
        return text
    if target in INTEGRAL_TYPES:
        return F.when(text.rlike(INTEGER_TEXT), text.try_cast(target))
    if target in ("double", "float") or target.startswith("decimal"):
        return F.when(text.rlike(DECIMAL_TEXT), text.try_cast(target))
    if target in ("timestamp_ntz", "timestamp"):
        part = [F.regexp_extract(text, TIMESTAMP_TEXT, i).cast("int") for i in range(1, 6)]
        ts = F.try_make_timestamp_ntz(part[2], part[0], part[1], part[3], part[4], F.lit(0))
        return F.when(text.rlike(TIMESTAMP_TEXT), ts if target == "timestamp_ntz" else ts.cast(target))
    raise ValueError(f"no parse rule for type {target}")


def _typed_columns(df: DataFrame, types: dict[str, str]) -> list[tuple[str, str]]:
    return [(c, types.get(c, "string")) for c in df.columns]


def parse_export(raw: DataFrame, types: dict[str, str] = ITEM_TYPES) -> DataFrame:
    """Typed export rows, every row kept, unparseable fields as null, plus the array
    column ``failing_columns`` naming the fields that failed to parse."""
    df = rename_columns(raw)
    cols = _typed_columns(df, types)
    parsed = [parse_text(F.col(c), t).alias(c) for c, t in cols]
    failing = F.filter(F.array(*[F.when(F.col(c).isNotNull() & parse_text(F.col(c), t).isNull(), F.lit(c))
                                 for c, t in cols if t != "string"]), lambda x: x.isNotNull())
    return df.select(*parsed, failing.alias(BAD_COLUMNS))


def parse_export_keep_all(raw: DataFrame, types: dict[str, str] = ITEM_TYPES) -> DataFrame:
    """The export parsed with bad fields as null, every row kept, repeats included."""
    return parse_export(raw, types).drop(BAD_COLUMNS)


def load_export_typed(raw: DataFrame, types: dict[str, str] = ITEM_TYPES) -> DataFrame:
    """The good export rows in the typed schema (rows with any unparseable field left out)."""
    return parse_export(raw, types).filter(F.size(BAD_COLUMNS) == 0).drop(BAD_COLUMNS)


def export_quarantine(raw: DataFrame, types: dict[str, str] = ITEM_TYPES) -> DataFrame:
    """Bad export rows with their raw text and the names of their failing columns."""
    df = rename_columns(raw)
    cols = _typed_columns(df, types)
    failing = F.filter(F.array(*[F.when(F.col(c).isNotNull() & parse_text(F.col(c), t).isNull(), F.lit(c))
                                 for c, t in cols if t != "string"]), lambda x: x.isNotNull())
    return df.withColumn(BAD_COLUMNS, failing).filter(F.size(BAD_COLUMNS) > 0)


def bad_rows_per_column(quarantine: DataFrame) -> DataFrame:
    """Number of quarantined rows per failing column."""
    return (quarantine.select(F.explode(BAD_COLUMNS).alias("column_name"))
            .groupBy("column_name").agg(F.count(F.lit(1)).alias("bad_rows")))


def coerce_types_report(raw: DataFrame, types: dict[str, str] = ITEM_TYPES) -> DataFrame:
    """Per non-text column: non-null raw values, values that fail to parse, and nulls
    after parsing. One aggregate pass over the export."""
    df = rename_columns(raw)
    cols = [(c, t) for c, t in _typed_columns(df, types) if t != "string"]
    aggs = []
    for i, (c, t) in enumerate(cols):
        p = parse_text(F.col(c), t)
        aggs += [F.count(F.col(c)).alias(f"_nn{i}"),
                 F.count(F.when(F.col(c).isNotNull() & p.isNull(), 1)).alias(f"_bad{i}"),
                 F.count(F.when(p.isNull(), 1)).alias(f"_null{i}")]
    agg = df.agg(*aggs)
    structs = [F.struct(F.lit(c).alias("column_name"), F.lit(t).alias("target_type"),
                        F.col(f"_nn{i}").alias("non_null_text"), F.col(f"_bad{i}").alias("unparseable"),
                        F.col(f"_null{i}").alias("null_after")) for i, (c, t) in enumerate(cols)]
    return agg.select(F.inline(F.array(*structs)))


# ----------------------------------------------------------- reference SQL (DuckDB)

_DUCK_TYPES = {"tinyint": "TINYINT", "smallint": "SMALLINT", "int": "INTEGER", "bigint": "BIGINT",
               "double": "DOUBLE", "timestamp_ntz": "TIMESTAMP"}


def _duck_parse(c: str, t: str) -> str:
    if t == "string":
        return c
    if t in INTEGRAL_TYPES:
        return f"CASE WHEN regexp_full_match({c}, '-?[0-9]+') THEN TRY_CAST({c} AS {_DUCK_TYPES[t]}) END"
    if t == "double":
        return f"CASE WHEN regexp_full_match({c}, '-?[0-9]+(\\.[0-9]+)?') THEN TRY_CAST({c} AS DOUBLE) END"
    return (f"CASE WHEN regexp_full_match({c}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}} [0-9]{{1,2}}:[0-9]{{2}}') "
            f"THEN try_strptime({c}, '%m/%d/%Y %H:%M') END")


def typed_export_sql(types: dict[str, str] = ITEM_TYPES) -> str:
    """DuckDB SELECT of the export parsed to the typed schema (every row), with a
    ``_bad`` flag for rows holding an unparseable field."""
    cols = [f"{_duck_parse(c, t)} AS {c}" for c, t in types.items()]
    bad = " OR ".join(f"({c} IS NOT NULL AND ({_duck_parse(c, t)}) IS NULL)" for c, t in types.items()
                      if t != "string")
    return f"SELECT {', '.join(cols)}, ({bad}) AS _bad FROM order_export"


LOAD_EXPORT_TYPED_SQL = (f"SELECT * EXCLUDE (_bad) FROM ({typed_export_sql()}) WHERE NOT _bad")

COERCE_TYPES_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, '{t}' AS target_type, count({c}) AS non_null_text,
       count(*) FILTER (WHERE {c} IS NOT NULL AND ({_duck_parse(c, t)}) IS NULL) AS unparseable,
       count(*) FILTER (WHERE ({_duck_parse(c, t)}) IS NULL) AS null_after FROM order_export"""
    for c, t in ITEM_TYPES.items() if t != "string")
