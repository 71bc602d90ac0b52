"""How many units of each product will be ordered in the coming weeks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.operators import uses
from orderlens.operators.kpis import ITEMS_CTE

#: Weeks at the end whose demand is known and tests the forecasts, and weeks after them.
TEST_WEEKS, FUTURE_WEEKS = 8, 4
#: What a week counts compared with the following one: a week counts half of one a year later.
FADE = 0.5 ** (1 / 52)


def _level(start: int) -> Column:
    """Mean units a week up to ``start`` weeks ago, since the product's first order and with ``FADE``; 0 without orders."""
    age = F.when(F.col("ago") >= start, F.col("ago") - start)
    return F.coalesce(F.greatest(F.sum(F.col("units") * F.pow(F.lit(FADE), age)), F.lit(0)) * (1 - FADE) / (1 - F.pow(F.lit(FADE), F.max(age) + 1)), F.lit(0.0))


def _forecasts(items: DataFrame) -> DataFrame:
    """``(product_card_id, week_start, demand, forecast, year_mean)``; the last is the mean of the 52 weeks before the test weeks."""
    dated = items.where("order_date_dateorders IS NOT NULL").withColumn("day", F.to_date("order_date_dateorders"))
    last = dated.agg(F.max("day")).scalar()
    ago = F.floor(F.date_diff(last, "day") / 7).cast("int")
    weeks = dated.groupBy("product_card_id", ago.alias("ago")).agg(F.sum("order_item_quantity").alias("units"))
    known = F.map_from_entries(F.collect_list(F.when(F.col("ago") < TEST_WEEKS, F.struct("ago", "units"))))
    year = F.col("ago").between(TEST_WEEKS, TEST_WEEKS + 51)
    products = weeks.groupBy("product_card_id").agg(
        known.alias("known"), _level(TEST_WEEKS).alias("before"), _level(0).alias("now"), (F.coalesce(F.sum(F.when(year, F.col("units"))), F.lit(0)) / 52).alias("year_mean")
    )
    rows = products.withColumn("ago", F.explode(F.sequence(F.lit(-FUTURE_WEEKS), F.lit(TEST_WEEKS - 1))))
    tests = F.col("ago") >= 0
    return rows.select(
        "product_card_id",
        F.date_sub(last, F.col("ago") * 7 + 6).alias("week_start"),
        F.when(tests, F.coalesce(F.try_element_at("known", "ago"), F.lit(0))).alias("demand"),
        F.when(tests, F.col("before")).otherwise(F.col("now")).alias("forecast"),
        "year_mean",
    )


@uses("product_card_id", "order_date_dateorders", "order_item_quantity")
def product_demand_forecast(items: DataFrame) -> DataFrame:
    """Units of each product in each of the last eight weeks and the four after them, and what was to be expected.

    Weeks end on the weekday of the latest order. The forecast is the product's mean weekly demand since its first
    order, in which recent weeks count more; for the last eight weeks it is learned from the time before them.
    A product first ordered in those weeks has a forecast of 0 there. Items without an order date are left out.
    """
    return _forecasts(items).drop("year_mean")


@uses("product_card_id", "order_date_dateorders", "order_item_quantity")
def product_demand_quality(items: DataFrame) -> DataFrame:
    """Mean squared error of the forecasts for the last eight weeks, beside that of each product's mean over the year before; one row."""
    error = lambda column: F.avg((F.col(column) - F.col("demand")) ** 2)
    return _forecasts(items).where("demand IS NOT NULL").agg(F.count("*").alias("weeks"), error("forecast").alias("squared_error"), error("year_mean").alias("year_squared_error"))


PRODUCT_DEMAND_FORECAST_SQL = f"""{ITEMS_CTE},
days AS (
  SELECT product_card_id, order_item_quantity AS units,
         date_diff('day', CAST(order_date_dateorders AS DATE), max(CAST(order_date_dateorders AS DATE)) OVER ()) // 7 AS ago
  FROM items WHERE order_date_dateorders IS NOT NULL),
rows AS (SELECT * FROM (SELECT DISTINCT product_card_id FROM days), (SELECT unnest(range(-4, 8)) AS week)),
shares AS (
  SELECT product_card_id, week, sum(CASE WHEN ago = week THEN units ELSE 0 END) AS demand,
         sum(CASE WHEN ago >= start THEN units * power(0.5, (ago - start) / 52) END) AS faded,
         max(CASE WHEN ago >= start THEN ago - start END) AS oldest
  FROM (SELECT *, CASE WHEN week >= 0 THEN 8 ELSE 0 END AS start FROM rows) JOIN days USING (product_card_id)
  GROUP BY product_card_id, week)
SELECT product_card_id,
       (SELECT max(CAST(order_date_dateorders AS DATE)) FROM items) - CAST(week * 7 + 6 AS INTEGER) AS week_start,
       CAST(CASE WHEN week >= 0 THEN demand END AS BIGINT) AS demand,
       coalesce(faded / list_sum(list_transform(range(0, oldest + 1), lambda age: power(0.5, age / 52))), 0) AS forecast
FROM shares"""
