"""Bivariate statistics of profit margin against discount rate.

The regression runs on *all* pairs with Spark's one-pass ``regr_*`` and ``corr``
aggregates (partial aggregation, no sampling). Sampling is only for drawing a
readable scatter plot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.features import profit_margin_pct
from orderlens.operators import uses
from orderlens.operators.profiling import METRIC_VALUES_CTE

PAIR_COLUMNS = ("order_item_discount_rate", "sales", "order_profit_per_order")
SAMPLE_SIZE = 8000
SAMPLE_SEED = 42


def discount_margin_pairs(items: DataFrame) -> DataFrame:
    """(order_item_id, x = discount rate, y = profit margin percent), both non-null."""
    return (items.select("order_item_id", F.col("order_item_discount_rate").cast("double").alias("x"),
                         profit_margin_pct().alias("y"))
            .filter(F.col("x").isNotNull() & F.col("y").isNotNull()))


def _line(pairs: DataFrame) -> DataFrame:
    ok = F.var_pop("x") > 0
    return pairs.agg(F.count(F.lit(1)).alias("n"),
                     F.when(ok, F.regr_slope("y", "x")).alias("slope"),
                     F.when(ok, F.regr_intercept("y", "x")).alias("intercept"),
                     F.when(ok & (F.var_pop("y") > 0), F.corr("x", "y")).alias("r"),
                     F.min("x").alias("_lo"), F.max("x").alias("_hi"))


@uses(*PAIR_COLUMNS)
def discount_margin_regression(items: DataFrame) -> DataFrame:
    """Least-squares line of margin on discount, correlation, R² and break-even discount."""
    line = _line(discount_margin_pairs(items))
    return line.select("n", "slope", "intercept", "r", (F.col("r") * F.col("r")).alias("r2"),
                       F.when(F.col("slope") != 0, -F.col("intercept") / F.col("slope")).alias("break_even_discount"))


DISCOUNT_MARGIN_REGRESSION_SQL = METRIC_VALUES_CTE + """,
p AS (SELECT order_item_discount_rate AS x, profit_margin_pct AS y FROM f
      WHERE order_item_discount_rate IS NOT NULL AND profit_margin_pct IS NOT NULL),
s AS (SELECT count(*) AS n,
             CASE WHEN var_pop(x) > 0 THEN regr_slope(y, x) END AS slope,
             CASE WHEN var_pop(x) > 0 THEN regr_intercept(y, x) END AS intercept,
             CASE WHEN var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(x, y) END AS r FROM p)
SELECT n, slope, intercept, r, r * r AS r2, CASE WHEN slope <> 0 THEN -intercept / slope END AS break_even_discount
FROM s"""


@uses(*PAIR_COLUMNS)
def discount_margin_trend_line(items: DataFrame, points: int = 100) -> DataFrame:
    """Fitted margin at ``points`` evenly spaced discount rates over the observed range."""
    line = _line(discount_margin_pairs(items)).filter(F.col("slope").isNotNull())
    k = F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point")
    x = F.when(F.col("_hi") == F.col("_lo"), F.col("_lo")).otherwise(
        F.col("_lo") + F.col("point") * (F.col("_hi") - F.col("_lo")) / (points - 1))
    return (line.select("slope", "intercept", "_lo", "_hi", k)
            .withColumn("x", x)
            .select(F.col("point").cast("int"), "x", (F.col("intercept") + F.col("slope") * F.col("x")).alias("y_fit")))


@uses(*PAIR_COLUMNS)
def discount_margin_sample(items: DataFrame, size: int = SAMPLE_SIZE, seed: int = SAMPLE_SEED) -> DataFrame:
    """A reproducible uniform sample of ``min(size, pairs)`` items, each marked as
    profit or loss zone.

    Every pair gets a key hashed from its item id and the seed, so the draw does not
    depend on partitioning, and the ``size`` smallest keys are taken.
    """
    key = F.xxhash64("order_item_id", F.lit(seed))
    chosen = discount_margin_pairs(items).orderBy(key, "order_item_id").limit(size)
    return chosen.select("order_item_id", F.col("x").alias("discount_rate"), F.col("y").alias("margin_pct"),
                         F.when(F.col("y") < 0, "loss").otherwise("profit").alias("zone"))
