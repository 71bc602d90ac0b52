"""Table profiling and univariate distribution statistics.

Per-column statistics are computed in one pass: the columns are turned into
(name, value) rows by a generator inside the scan stage and aggregated with a
partial (map-side) aggregate, so only one small row per column and task is
shuffled. Exact quantiles use ``orderlens.operators.quantiles``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.functions.columns import count_pct, round_half_up
from orderlens.functions.features import delivery_gap, profit_margin_pct
from orderlens.operators import uses
from orderlens.operators.kpis import ITEMS_CTE, sql_half_up
from orderlens.operators.quantiles import moments, pivot_quantiles, quantiles, sample_std, value_counts

# The five key metrics of the distribution reports, in report order.
METRICS = ("sales", "order_profit_per_order", "profit_margin_pct", "days_for_shipping_real", "delivery_gap_days")
METRIC_SOURCE_COLUMNS = ("sales", "order_profit_per_order", "days_for_shipping_real", "days_for_shipment_scheduled")

# The categorical columns profiled by category_counts.
CATEGORY_COLUMNS = ("shipping_mode", "customer_segment", "market", "delivery_status")

# Bandwidths from a value beyond which its Gaussian kernel is zero in double precision.
KERNEL_REACH = 38.7
# Approximate percentiles reported by metric_quantiles_approx.
APPROX_QUANTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)

# Columns whose distinct counts distinct_counts_approx estimates.
DISTINCT_COLUMNS = ("customer_id", "order_id", "product_card_id", "order_city", "customer_city")


def _long(df: DataFrame, columns: Sequence[str], name: str = "column_name", value: str = "value",
          cast: str | None = "double") -> DataFrame:
    """Unpivot ``columns`` into (name, value) rows with a generator (no shuffle)."""
    structs = [F.struct(F.lit(c).alias(name), (F.col(c).cast(cast) if cast else F.col(c)).alias(value))
               for c in columns]
    return df.select(F.inline(F.array(*structs)))


def _inline_rows(df: DataFrame, rows: Sequence[dict]) -> DataFrame:
    """Turn a one-row aggregate into one output row per entry of ``rows``; each
    entry maps output names to Columns over that aggregate row."""
    structs = [F.struct(*[c.alias(k) for k, c in r.items()]) for r in rows]
    return df.select(F.inline(F.array(*structs)))


# ------------------------------------------------------------------ table shape

def schema_report_of(df: DataFrame, table_name: str) -> DataFrame:
    """Columns, types and non-null counts of one table, from one aggregate pass."""
    fields = df.schema.fields
    agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count(F.col(f"`{f.name}`")).alias(f"_nn{i}") for i, f in enumerate(fields)])
    return _inline_rows(agg, [{
        "table_name": F.lit(table_name),
        "column_name": F.lit(f.name),
        "position": F.lit(i + 1),
        "data_type": F.lit(f.dataType.simpleString()),
        "non_null": F.col(f"_nn{i}"),
        "row_count": F.col("_rows"),
    } for i, f in enumerate(fields)])


def schema_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Shape of each named table: one row per column."""
    out = None
    for name, df in tables.items():
        part = schema_report_of(df, name)
        out = part if out is None else out.unionByName(part)
    return out


def missing_report(df: DataFrame) -> DataFrame:
    """Null count and percent of every column with at least one null, worst first."""
    names = df.columns
    agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count(F.when(F.col(f"`{c}`").isNull(), 1)).alias(f"_m{i}") for i, c in enumerate(names)])
    long = _inline_rows(agg, [{
        "column_name": F.lit(c), "missing_count": F.col(f"_m{i}"), "_rows": F.col("_rows"), "_pos": F.lit(i),
    } for i, c in enumerate(names)])
    return (long.filter(F.col("missing_count") > 0)
            .select("column_name", "missing_count",
                    round_half_up(count_pct(F.col("missing_count"), F.col("_rows"))).alias("missing_pct"), "_pos")
            .orderBy(F.col("missing_count").desc(), "_pos").drop("_pos"))


def row_digest(df: DataFrame) -> Column:
    """SHA-256 of all values of a row, in binary. Rows of simple types have equal digests if ``distinct`` takes them as equal."""
    fractional = {f.name for f in df.schema.fields if isinstance(f.dataType, (T.FloatType, T.DoubleType))}
    values = [F.col(f"`{c}`") + F.lit(0.0) if c in fractional else F.col(f"`{c}`") for c in df.columns]  # makes -0.0 zero
    return F.unhex(F.sha2(F.to_json(F.array(*(v.cast("string") for v in values))), 256))


def duplicate_count_of(df: DataFrame, table_name: str) -> DataFrame:
    """Total, distinct and repeated rows of one table (null equals null).

    One pass that shuffles a digest of each row instead of the row.
    """
    copies = df.groupBy(row_digest(df).alias("digest")).agg(F.count(F.lit(1)).alias("copies"))
    return (copies.agg(F.coalesce(F.sum("copies"), F.lit(0)).alias("total_rows"), F.count(F.lit(1)).alias("distinct_rows"))
            .select(F.lit(table_name).alias("table_name"), "total_rows", "distinct_rows",
                    (F.col("total_rows") - F.col("distinct_rows")).alias("duplicate_rows"))
            .withColumn("duplicate_pct",
                        round_half_up(count_pct(F.col("duplicate_rows"), F.col("total_rows")))))


def duplicate_count(tables: dict[str, DataFrame]) -> DataFrame:
    out = None
    for name, df in tables.items():
        part = duplicate_count_of(df, name)
        out = part if out is None else out.unionByName(part)
    return out


def load_sanity_checks(df: DataFrame) -> DataFrame:
    """Row count, valid order dates, order-date range and profit range of a loaded table."""
    return df.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count("order_date_dateorders").alias("valid_order_dates"),
        F.min("order_date_dateorders").alias("first_order_date"),
        F.max("order_date_dateorders").alias("last_order_date"),
        F.min("order_profit_per_order").cast("double").alias("min_profit"),
        F.max("order_profit_per_order").cast("double").alias("max_profit"),
    )


LOAD_SANITY_CHECKS_SQL = """SELECT count(*) AS total_rows, count(order_date_dateorders) AS valid_order_dates,
       min(order_date_dateorders) AS first_order_date, max(order_date_dateorders) AS last_order_date,
       min(order_profit_per_order) AS min_profit, max(order_profit_per_order) AS max_profit
FROM order_items"""


@uses("order_id", "order_date_dateorders", "shipping_date_dateorders")
def rows_missing_dates(items: DataFrame) -> DataFrame:
    """Items whose order date or shipping date is missing, and which one."""
    o = F.col("order_date_dateorders").isNull()
    s = F.col("shipping_date_dateorders").isNull()
    return (items.filter(o | s)
            .select("order_item_id", "order_id", "order_date_dateorders", "shipping_date_dateorders",
                    F.when(o & s, "both").when(o, "order_date").otherwise("shipping_date").alias("missing")))


ROWS_MISSING_DATES_SQL = f"""{ITEMS_CTE}
SELECT order_item_id, order_id, order_date_dateorders, shipping_date_dateorders,
       CASE WHEN order_date_dateorders IS NULL AND shipping_date_dateorders IS NULL THEN 'both'
            WHEN order_date_dateorders IS NULL THEN 'order_date' ELSE 'shipping_date' END AS missing
FROM items WHERE order_date_dateorders IS NULL OR shipping_date_dateorders IS NULL"""


def distinct_counts_approx(df: DataFrame, columns: Sequence[str] = DISTINCT_COLUMNS,
                           rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct non-null values per column.

    One pass: values are unpivoted to (column, text) inside the scan stage and one
    fixed-size sketch per column is merged map-side, so only sketches are shuffled.
    Values are compared as text (a bigint's text is unique to it).
    """
    long = _long(df, columns, value="v", cast="string")
    return (long.groupBy("column_name").agg(F.approx_count_distinct("v", rsd).alias("approx_distinct"))
            .orderBy(F.create_map(*[x for i, c in enumerate(columns) for x in (F.lit(c), F.lit(i))])
                     [F.col("column_name")]))


# --------------------------------------------------------- numeric description

def numeric_columns(df: DataFrame) -> list[str]:
    """Integer and floating-point columns, in table order."""
    ok = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
    return [f.name for f in df.schema.fields if isinstance(f.dataType, ok)]


def describe_numeric(items: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """count, mean, sample std, min, exact quartiles and max of every numeric column.

    All of them come from one table of distinct values, so ``items`` is read once. NaN counts as missing; a
    column without values has a count of 0 and no statistics.
    """
    columns = list(columns) if columns is not None else numeric_columns(items)
    counts = value_counts(items, columns)
    quartiles = pivot_quantiles(quantiles(counts, "column_name", [0.25, 0.5, 0.75]), "column_name", [0.25, 0.5, 0.75], ["p25", "p50", "p75"])
    names = items.sparkSession.createDataFrame([(i, c) for i, c in enumerate(columns)], "_pos int, column_name string")
    return (names.join(moments(counts, "column_name"), "column_name", "left").join(quartiles, "column_name", "left")
            .orderBy("_pos")
            .select("column_name", F.coalesce("n", F.lit(0)).alias("count"), "mean", sample_std(F.col("n"), F.col("m2")).alias("std"),
                    "min", "p25", "p50", "p75", "max"))


def describe_numeric_sql(columns: Sequence[str]) -> str:
    parts = [f"""SELECT '{c}' AS column_name, count({c}) AS count, avg({c})::DOUBLE AS mean,
       stddev_samp({c})::DOUBLE AS std, min({c})::DOUBLE AS min,
       quantile_cont({c}::DOUBLE, 0.25) AS p25, quantile_cont({c}::DOUBLE, 0.5) AS p50,
       quantile_cont({c}::DOUBLE, 0.75) AS p75, max({c})::DOUBLE AS max FROM items""" for c in columns]
    return ITEMS_CTE + "\n" + "\nUNION ALL\n".join(parts)


# ------------------------------------------------------------ categorical counts

def category_counts(items: DataFrame, columns: Sequence[str] = CATEGORY_COLUMNS) -> DataFrame:
    """Frequency, share, distinct count and rank of each value of categorical columns."""
    long = _long(items, columns, cast=None).filter(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("item_count"))
    per_col = Window.partitionBy("column_name")
    ranked = per_col.orderBy(F.col("item_count").desc(), F.col("value").asc())
    return counts.select(
        "column_name", "value", "item_count",
        round_half_up(count_pct(F.col("item_count"), F.sum("item_count").over(per_col)), 1).alias("share_pct"),
        F.count(F.lit(1)).over(per_col).alias("n_distinct"),
        F.row_number().over(ranked).cast("int").alias("rank"))


CATEGORY_COUNTS_SQL = ITEMS_CTE + f""", long AS (
  SELECT 'shipping_mode' AS column_name, shipping_mode AS value FROM items
  UNION ALL SELECT 'customer_segment', customer_segment FROM items
  UNION ALL SELECT 'market', market FROM items
  UNION ALL SELECT 'delivery_status', delivery_status FROM items),
c AS (SELECT column_name, value, count(*) AS item_count FROM long WHERE value IS NOT NULL GROUP BY 1, 2)
SELECT column_name, value, item_count,
       {sql_half_up("item_count * 100", "sum(item_count) OVER (PARTITION BY column_name)", 1)} AS share_pct,
       count(*) OVER (PARTITION BY column_name) AS n_distinct,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY item_count DESC, value) AS INTEGER) AS rank
FROM c"""


# --------------------------------------------------------------- key metrics

def metric_frame(items: DataFrame) -> DataFrame:
    """The five key metrics as DOUBLE columns; derived metrics are computed as in
    the order-item features."""
    return items.select(F.col("sales").cast("double"), F.col("order_profit_per_order").cast("double"),
                        profit_margin_pct().alias("profit_margin_pct"),
                        F.col("days_for_shipping_real").cast("double"),
                        delivery_gap().cast("double").alias("delivery_gap_days"))


def metric_values(items: DataFrame) -> DataFrame:
    """(metric, value) rows of the five key metrics, nulls left out."""
    return _long(metric_frame(items), METRICS, name="metric").filter(F.col("value").isNotNull())


def metric_counts(items: DataFrame) -> DataFrame:
    """The distinct values of the five key metrics with their numbers of rows."""
    return value_counts(metric_frame(items), METRICS, key="metric")


def _metric_order():
    return F.create_map(*[x for i, m in enumerate(METRICS) for x in (F.lit(m), F.lit(i))])[F.col("metric")]

METRIC_VALUES_CTE = ITEMS_CTE + """, f AS (
  SELECT sales, order_profit_per_order,
         CAST(round(CAST(order_profit_per_order AS DECIMAL(18,2)) * 100
                    / nullif(CAST(sales AS DECIMAL(18,2)), 0), 2) AS DOUBLE) AS profit_margin_pct,
         days_for_shipping_real, days_for_shipment_scheduled, order_item_discount_rate,
         days_for_shipping_real - days_for_shipment_scheduled AS delivery_gap_days FROM items),
mv AS (
  SELECT 'sales' AS metric, sales::DOUBLE AS value FROM f
  UNION ALL SELECT 'order_profit_per_order', order_profit_per_order::DOUBLE FROM f
  UNION ALL SELECT 'profit_margin_pct', profit_margin_pct FROM f
  UNION ALL SELECT 'days_for_shipping_real', days_for_shipping_real::DOUBLE FROM f
  UNION ALL SELECT 'delivery_gap_days', delivery_gap_days::DOUBLE FROM f),
m AS (SELECT * FROM mv WHERE value IS NOT NULL)"""


@uses(*METRIC_SOURCE_COLUMNS)
def metric_distribution(items: DataFrame) -> DataFrame:
    """Mean, median, spread, range, bias-corrected skewness G1 and excess kurtosis G2
    of the key metrics, with a skew label."""
    counts = metric_counts(items)
    basic = moments(counts, "metric").withColumn("std", sample_std(F.col("n"), F.col("m2")))
    med = quantiles(counts, "metric", [0.5]).select("metric", F.col("value").alias("median"))
    n = F.col("n").cast("double")
    spread = F.nullif(F.col("m2") / n, F.lit(0.0))
    g1 = F.when(n > 2, F.col("m3") / n / F.pow(spread, F.lit(1.5)) * F.sqrt(n * (n - 1)) / (n - 2))
    g2 = F.when(n > 3, ((n + 1) * (F.col("m4") / n / spread / spread - 3) + 6) * (n - 1) / ((n - 2) * (n - 3)))
    return (basic.join(med, "metric", "left")
            .select("metric", "n", "mean", "median", "std", "min", "max",
                    g1.alias("skewness"), g2.alias("kurtosis"))
            .withColumn("shape", F.when(F.col("skewness") > 0.5, "Right-skewed")
                        .when(F.col("skewness") < -0.5, "Left-skewed").otherwise("Approx Normal"))
            .orderBy(_metric_order()))


METRIC_DISTRIBUTION_SQL = METRIC_VALUES_CTE + """,
s AS (SELECT metric, count(*) AS n, avg(value) AS mean, quantile_cont(value, 0.5) AS median,
             stddev_samp(value) AS std, min(value) AS min, max(value) AS max FROM m GROUP BY metric),
mo AS (SELECT m.metric, avg(power(value - mean, 2)) AS m2, avg(power(value - mean, 3)) AS m3,
              avg(power(value - mean, 4)) AS m4 FROM m JOIN s USING (metric) GROUP BY m.metric),
g AS (SELECT s.*, CASE WHEN m2 > 0 THEN m3 / power(m2, 1.5) END AS g1,
             CASE WHEN m2 > 0 THEN m4 / (m2 * m2) - 3 END AS g2 FROM s JOIN mo USING (metric))
SELECT metric, n, mean, median, std, min, max,
       CASE WHEN n > 2 THEN g1 * sqrt(n * (n - 1.0)) / (n - 2) END AS skewness,
       CASE WHEN n > 3 THEN ((n + 1) * g2 + 6) * (n - 1.0) / ((n - 2.0) * (n - 3)) END AS kurtosis,
       CASE WHEN g1 * sqrt(n * (n - 1.0)) / (n - 2) > 0.5 AND n > 2 THEN 'Right-skewed'
            WHEN g1 * sqrt(n * (n - 1.0)) / (n - 2) < -0.5 AND n > 2 THEN 'Left-skewed' ELSE 'Approx Normal' END AS shape
FROM g"""


@uses(*METRIC_SOURCE_COLUMNS)
def metric_histogram(items: DataFrame, bins: int = 30) -> DataFrame:
    """Equal-width histograms of the key metrics, empty bins included.

    Bin k covers [lower, upper); the last bin also holds the maximum. Edges are
    lo + k·(hi − lo)/bins with the last edge exactly hi; a value is moved to the
    neighbouring bin when rounding in the index computation disagrees with the
    edges. A constant metric uses [lo − 0.5, hi + 0.5].
    """
    long = metric_values(items)
    rng = (long.groupBy("metric").agg(F.min("value").alias("_mn"), F.max("value").alias("_mx"))
           .select("metric",
                   F.when(F.col("_mn") == F.col("_mx"), F.col("_mn") - 0.5).otherwise(F.col("_mn")).alias("_lo"),
                   F.when(F.col("_mn") == F.col("_mx"), F.col("_mx") + 0.5).otherwise(F.col("_mx")).alias("_hi")))

    def edge(k):
        return F.when(k >= bins, F.col("_hi")).otherwise(k * ((F.col("_hi") - F.col("_lo")) / bins) + F.col("_lo"))

    idx0 = F.least(F.floor((F.col("value") - F.col("_lo")) * (F.lit(bins) / (F.col("_hi") - F.col("_lo")))),
                   F.lit(bins - 1))
    binned = (long.join(F.broadcast(rng), "metric")
              .withColumn("_i", idx0)
              .withColumn("_i", F.col("_i") - F.when(F.col("value") < edge(F.col("_i")), 1).otherwise(0)
                          + F.when((F.col("value") >= edge(F.col("_i") + 1)) & (F.col("_i") != bins - 1), 1)
                          .otherwise(0))
              .groupBy("metric", (F.col("_i") + 1).cast("int").alias("bin"))
              .agg(F.count(F.lit(1)).alias("count")))
    grid = rng.select("metric", "_lo", "_hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return (grid.join(binned, ["metric", "bin"], "left")
            .select("metric", "bin", edge(F.col("bin") - 1).alias("lower"), edge(F.col("bin")).alias("upper"),
                    F.coalesce(F.col("count"), F.lit(0)).alias("count"))
            .orderBy(_metric_order(), "bin"))


@uses(*METRIC_SOURCE_COLUMNS)
def metric_box_stats(items: DataFrame) -> DataFrame:
    """Quartiles, 1.5·IQR whiskers and outlier counts of the key metrics."""
    counts = metric_counts(items)
    q = pivot_quantiles(quantiles(counts, "metric", [0.25, 0.5, 0.75]), "metric", [0.25, 0.5, 0.75], ["q1", "median", "q3"])
    q = q.withColumn("iqr", F.col("q3") - F.col("q1"))
    value, rows = F.col("value"), F.col("rows")
    low, high = value < F.col("q1") - 1.5 * F.col("iqr"), value > F.col("q3") + 1.5 * F.col("iqr")
    return (counts.join(q, "metric").groupBy("metric", "q1", "median", "q3", "iqr")
            .agg(F.min(F.when(~low, value)).alias("whisker_low"), F.max(F.when(~high, value)).alias("whisker_high"),
                 F.sum(F.when(low, rows).otherwise(0)).alias("outliers_low"), F.sum(F.when(high, rows).otherwise(0)).alias("outliers_high"))
            .orderBy(_metric_order()))


METRIC_BOX_STATS_SQL = METRIC_VALUES_CTE + """,
q AS (SELECT metric, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
             quantile_cont(value, 0.75) AS q3 FROM m GROUP BY metric),
w AS (SELECT q.metric, q1, median, q3, q3 - q1 AS iqr,
             min(value) FILTER (WHERE value >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
             max(value) FILTER (WHERE value <= q3 + 1.5 * (q3 - q1)) AS whisker_high
      FROM m JOIN q USING (metric) GROUP BY q.metric, q1, median, q3)
SELECT w.metric, q1, median, q3, iqr, whisker_low, whisker_high,
       count(*) FILTER (WHERE value < whisker_low) AS outliers_low,
       count(*) FILTER (WHERE value > whisker_high) AS outliers_high
FROM m JOIN w USING (metric)
GROUP BY w.metric, q1, median, q3, iqr, whisker_low, whisker_high"""


@uses(*METRIC_SOURCE_COLUMNS)
def metric_kde(items: DataFrame, points: int = 200) -> DataFrame:
    """Gaussian kernel density of each key metric on a fixed grid (Scott bandwidth
    h = s·n^(−1/5), grid from min − 3h to max + 3h).

    Exact: each distinct value adds to the grid points that are near enough for its kernel to be above
    zero in double precision. The work grows with the distinct values, never with pairs of rows.
    """
    counts = metric_counts(items)
    spread = sample_std(F.col("n"), F.col("m2"))
    stats = (moments(counts, "metric").filter(spread > 0)
             .withColumn("_h", spread * F.pow(F.col("n").cast("double"), -0.2))
             .select("metric", "n", "_h", (F.col("min") - 3 * F.col("_h")).alias("_g0"), (F.col("max") + 3 * F.col("_h")).alias("_g1"))
             .withColumn("_step", (F.col("_g1") - F.col("_g0")) / (points - 1)))
    grid = stats.withColumn("point", F.explode(F.sequence(F.lit(1), F.lit(points))))
    x = F.when(F.col("point") == points, F.col("_g1")).otherwise(F.col("_g0") + (F.col("point") - 1) * F.col("_step"))
    place = lambda value: (value - F.col("_g0")) / F.col("_step") + 1
    first = F.greatest(F.ceil(place(F.col("value") - KERNEL_REACH * F.col("_h"))), F.lit(1)).cast("int")
    last = F.least(F.floor(place(F.col("value") + KERNEL_REACH * F.col("_h"))), F.lit(points)).cast("int")
    added = (counts.join(stats, "metric").withColumn("point", F.explode(F.sequence(first, last)))
             .groupBy("metric", "point").agg(F.sum(F.col("rows") * F.exp(-F.pow((x - F.col("value")) / F.col("_h"), F.lit(2)) / 2)).alias("_k")))
    density = F.coalesce("_k", F.lit(0.0)) / (F.col("n") * F.col("_h") * math.sqrt(2 * math.pi))
    return (grid.join(added, ["metric", "point"], "left")
            .select("metric", "point", x.alias("x"), density.alias("density"))
            .orderBy(_metric_order(), "point"))


@uses(*METRIC_SOURCE_COLUMNS)
def metric_quantiles_approx(items: DataFrame, qs: Sequence[float] = APPROX_QUANTILES,
                            accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles of the key metrics from fixed-size sketches
    (rank error at most n/accuracy)."""
    long = metric_values(items)
    agg = long.groupBy("metric").agg(F.percentile_approx("value", list(qs), accuracy).alias("_v"))
    return (agg.select("metric", F.inline(F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"),
                                                       F.col("_v").alias("value"))))
            .orderBy(_metric_order(), "q"))


# ----------------------------------------------------------- schema metadata

def column_presence(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Whether each required column exists (case-insensitive) and its type."""
    spark = df.sparkSession
    types = {f.name.lower(): f.dataType.simpleString() for f in df.schema.fields}
    rows = [(i + 1, c, c.lower() in types, types.get(c.lower(), "NOT FOUND")) for i, c in enumerate(required)]
    return spark.createDataFrame(rows, "position int, column_name string, present boolean, data_type string")


def dtype_histogram(stages: dict[str, DataFrame]) -> DataFrame:
    """Number of columns per Spark type name for each named stage."""
    spark = next(iter(stages.values())).sparkSession
    rows = []
    for stage, df in stages.items():
        counts: dict[str, int] = {}
        for f in df.schema.fields:
            counts[f.dataType.simpleString()] = counts.get(f.dataType.simpleString(), 0) + 1
        rows += [(stage, t, n) for t, n in counts.items()]
    return spark.createDataFrame(rows, "stage string, data_type string, columns bigint")



# ----------------------------------------------------------- reference SQL (DuckDB)

def _missing_sql() -> str:
    from orderlens.schema import ITEM_NAMES
    parts = [f"""SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS missing_count,
       {sql_half_up(f"count(*) FILTER (WHERE {c} IS NULL) * 100", "count(*)", 2)} AS missing_pct FROM order_items"""
             for c in ITEM_NAMES]
    return "SELECT * FROM (" + "\nUNION ALL\n".join(parts) + ") WHERE missing_count > 0"


def _describe_sql() -> str:
    from orderlens.schema import FRACTIONAL_TYPES, INTEGRAL_TYPES, ITEM_COLUMNS
    return describe_numeric_sql([c for c, t in ITEM_COLUMNS if t in INTEGRAL_TYPES or t in FRACTIONAL_TYPES])


MISSING_REPORT_SQL = _missing_sql()
DESCRIBE_NUMERIC_SQL = _describe_sql()
DUPLICATE_COUNT_SQL = """SELECT 'order_items' AS table_name, count(*) AS total_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM order_items)) AS distinct_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_items)) AS duplicate_rows,
       round((count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_items))) * 100.0 / count(*), 2)
         AS duplicate_pct FROM order_items
UNION ALL
SELECT 'order_export', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM order_export)),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_export)),
       round((count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_export))) * 100.0 / count(*), 2)
FROM order_export"""
