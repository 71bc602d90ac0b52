"""Delivery promises learned from past deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.columns import count_pct, round_half_up
from orderlens.operators import uses
from orderlens.operators.kpis import ITEMS_CTE, sql_half_up

GROUP = ["shipping_mode", "order_region"]


@uses(*GROUP, "order_date_dateorders", "days_for_shipping_real", "days_for_shipment_scheduled")
def delivery_promises(items: DataFrame, kept_pct: int = 90, learn_pct: int = 80) -> DataFrame:
    """The fewest days that ``kept_pct`` percent of a group's deliveries took, and how later ones would have kept to them.

    The first ``learn_pct`` percent of the months with orders set the promises of each shipping mode and region;
    the others test them, beside the days that are promised now. Items without an order date are left out.
    Items are counted by month and days first, so windows and joins only see those counts.
    """
    days = {"days_for_shipping_real": "took", "days_for_shipment_scheduled": "promised"}
    dated = items.where("order_date_dateorders IS NOT NULL").withColumn("month", F.trunc("order_date_dateorders", "month"))
    counts = dated.withColumnsRenamed(days).groupBy(*GROUP, "month", "took", "promised").agg(F.count("*").alias("n"))
    months = counts.select("month").distinct().select(
        "month", (F.row_number().over(Window.orderBy("month")) <= F.floor(F.count("*").over(Window.partitionBy()) * learn_pct / 100)).alias("learns")
    )
    marked = counts.join(months, "month")

    learned = marked.where("learns").groupBy(*GROUP, "took").agg(F.sum("n").alias("n"))
    group = Window.partitionBy(*GROUP)
    reached = F.sum("n").over(group.orderBy("took")) * 100 >= F.sum("n").over(group) * kept_pct
    promises = learned.withColumn("reached", reached).where("reached").groupBy(*GROUP).agg(F.greatest(F.min("took"), F.lit(0)).alias("promise_days"))

    tests = marked.where("NOT learns").groupBy(*GROUP, "took").agg(F.sum("n").alias("n"), F.sum(F.when(F.col("took") <= F.col("promised"), F.col("n"))).alias("now"))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0))
    tested = promises.join(tests, GROUP, "left").groupBy(*GROUP, "promise_days").agg(
        total("n").alias("test_items"), total("now").alias("now"), total(F.when(F.col("took") <= F.col("promise_days"), F.col("n"))).alias("new")
    )
    pct = lambda c: round_half_up(count_pct(F.col(c), F.col("test_items")))
    return tested.select(*GROUP, "promise_days", "test_items", pct("now").alias("kept_now_pct"), pct("new").alias("kept_new_pct"))


# ----------------------------------------------------------- reference SQL (DuckDB)

DELIVERY_PROMISES_SQL = f"""{ITEMS_CTE}, dated AS (
  SELECT *, date_trunc('month', order_date_dateorders) AS m FROM items WHERE order_date_dateorders IS NOT NULL),
months AS (SELECT m, row_number() OVER (ORDER BY m) <= count(*) OVER () * 4 // 5 AS learns FROM (SELECT DISTINCT m FROM dated)),
p AS (SELECT shipping_mode, order_region, greatest(quantile_disc(days_for_shipping_real, 0.9), 0)::INTEGER AS promise_days
      FROM dated JOIN months USING (m) WHERE learns GROUP BY ALL),
t AS (SELECT p.*, d.order_item_id, days_for_shipping_real AS took, days_for_shipment_scheduled AS promised
      FROM p LEFT JOIN (SELECT * FROM dated JOIN months USING (m) WHERE NOT learns) d USING (shipping_mode, order_region))
SELECT shipping_mode, order_region, promise_days, count(order_item_id) AS test_items,
       {sql_half_up("count(*) FILTER (WHERE took <= promised) * 100", "nullif(count(order_item_id), 0)", 2)} AS kept_now_pct,
       {sql_half_up("count(*) FILTER (WHERE took <= promise_days) * 100", "nullif(count(order_item_id), 0)", 2)} AS kept_new_pct
FROM t GROUP BY ALL"""
