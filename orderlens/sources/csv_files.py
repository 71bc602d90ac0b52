"""CSV files: the raw export as it arrives, and tables written for other tools.

Fields that hold commas, quotes or line breaks stand in double quotes, with inner quotes doubled. So a line
starts a record if an even number of quotes precedes it in its file. These are counted per block of a file,
which lets many tasks share a large one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.schema import ITEM_NAMES
from orderlens.sources import export
from orderlens.sources.sinks import checkpoint_or_persist

MALFORMED = "malformed_record"
#: Stands for null while a file is read, so that an empty field and an empty text in quotes stay apart.
NULL_MARK = "\x00null\x00"
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
FORMAT = {
    "header": True, "quote": '"', "escape": '"', "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
    "timestampFormat": TIMESTAMP_FORMAT, "timestampNTZFormat": TIMESTAMP_FORMAT,
}


def write_csv(df: DataFrame, path: str, encoding: str = "UTF-8") -> str:
    """Write ``df`` to the new folder ``path``. Null is an empty field, empty text is ``""``."""
    df.write.options(**FORMAT, encoding=encoding).csv(path)
    return path


def read_records(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """The text of each ``record`` in the CSV files at ``path``, without their header lines and empty lines.

    Only records with line breaks are put together from several lines; all others are lines as they are.
    ``encoding`` must write line breaks and quotes as ASCII does.
    """
    value = F.col("value") if encoding.upper() == "UTF-8" else F.decode(F.col("value").cast("binary"), encoding)
    quotes = F.octet_length("value") - F.octet_length(F.replace("value", F.lit('"'), F.lit("")))
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("at"), (quotes % 2).alias("odd"), value.alias("line"),
    )
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy("file", "block").agg(F.sum("odd").alias("odd"))
    blocks = blocks.select("file", "block", F.coalesce(F.sum("odd").over(earlier), F.lit(0)).alias("before"))

    ordered = Window.partitionBy("file", "block").orderBy("at")
    placed = lines.join(blocks, ["file", "block"]).select(
        "file", "block", "at", "odd", "line",
        (F.col("before") + F.sum("odd").over(ordered) - F.col("odd")).alias("before"),
        ((F.col("block") == 0) & (F.row_number().over(ordered) == 1)).alias("header"),
    ).where("NOT header")
    whole = (F.col("odd") == 0) & (F.col("before") % 2 == 0)
    parts = placed.where(~whole).groupBy("file", F.floor(F.col("before") / 2)).agg(F.sort_array(F.collect_list(F.struct("block", "at", "line"))).alias("lines"))
    return placed.where(whole & (F.col("line") != "")).select(F.col("line").alias("record")).union(parts.select(F.array_join("lines.line", "\n")))


def _parsed(record: Column, schema: T.StructType, **options) -> Column:
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    return F.from_csv(record, columns, {k: str(v) for k, v in (FORMAT | options).items()})


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read what ``write_csv`` wrote from a table of ``schema``, unchanged."""
    row = _parsed(F.col("record"), schema, nullValue=NULL_MARK, emptyValue="", mode="FAILFAST")
    return read_records(spark, path).select(row.alias("row")).select("row.*")


def read_export_csv(spark: SparkSession, path: str, columns: Sequence[str] = ITEM_NAMES, encoding: str = "ISO-8859-1") -> DataFrame:
    """Every record as text ``columns``, empty fields as null. The files are parsed once and the records stored.

    A record with more or fewer fields has its raw text in ``malformed_record``, which is null for others.
    """
    schema = T.StructType([T.StructField(c, T.StringType()) for c in (*columns, MALFORMED)])
    row = _parsed(F.col("record"), schema, mode="PERMISSIVE", columnNameOfCorruptRecord=MALFORMED)
    records = read_records(spark, path, encoding).select(row.alias("row")).select("row.*")
    return checkpoint_or_persist(records.select(*(F.nullif(c, F.lit("")).alias(c) for c in columns), MALFORMED))


def load_csv_export(records: DataFrame) -> DataFrame:
    """The good ones of ``read_export_csv``'s records in the typed order-item schema, repeats included."""
    return export.load_export_typed(records.where(F.col(MALFORMED).isNull()).drop(MALFORMED))


def csv_quarantine(records: DataFrame) -> DataFrame:
    """The other records: malformed ones with their raw text, unparseable ones with the columns that fail."""
    whole = export.export_quarantine(records.where(F.col(MALFORMED).isNull()))
    return whole.unionByName(records.where(F.col(MALFORMED).isNotNull()), allowMissingColumns=True)
