"""How soon customers order again."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.operators import uses


@uses("customer_id", "order_id", "order_date_dateorders", "delivery_status", "days_for_shipping_real")
def repeat_purchase_curves(items: DataFrame) -> DataFrame:
    """The share of orders after which the customer has ordered again within so many ``days`` of the delivery.

    Late (``late`` = 1) and other deliveries have a curve each. Customers who haven't come back yet count for
    as long as they could be watched, up to the last order of all, as in a survival analysis (Kaplan-Meier).
    Orders without a date are left out; repeated rows don't matter.
    """
    orders = items.groupBy("customer_id", "order_id").agg(
        F.unix_date(F.min(F.to_date("order_date_dateorders"))).alias("day"),
        F.coalesce(F.max(F.lower("delivery_status").contains("late").cast("int")), F.lit(0)).alias("late"),
        F.max("days_for_shipping_real").alias("took"),
    ).where("day IS NOT NULL")

    # One row per customer and day for all that happened on it, so that no customer has more rows than the calendar allows.
    ordered = F.struct("day", F.lit(None).cast("int").alias("late"), F.col("day").alias("ordered"))
    delivered = F.struct((F.col("day") + F.col("took")).alias("day"), "late", F.lit(None).cast("int").alias("ordered"))
    days = orders.select("customer_id", F.inline(F.array(ordered, delivered)))
    days = days.groupBy("customer_id", "day", "late", "ordered").agg(F.count("*").alias("n"))
    later = Window.partitionBy("customer_id").orderBy(F.desc("day")).rangeBetween(Window.unboundedPreceding, -1)
    waits = days.withColumn("gap", F.min("ordered").over(later) - F.col("day")).where("late IS NOT NULL")

    watched = orders.agg(F.max("day")).scalar() - F.col("day")
    waits = waits.groupBy("late", F.coalesce("gap", watched).alias("days")).agg(
        F.sum("n").alias("n"), F.sum(F.when(F.col("gap").isNotNull(), F.col("n")).otherwise(0)).alias("returned")
    )
    longer = Window.partitionBy("late").orderBy(F.desc("days"))
    waits = waits.withColumn("at_risk", F.sum("n").over(longer)).where("returned > 0")
    away = F.product(1 - F.col("returned") / F.col("at_risk")).over(Window.partitionBy("late").orderBy("days"))
    return waits.select("late", "days", "at_risk", "returned", (100 * (1 - away)).alias("returned_pct"))


REPEAT_PURCHASE_CURVES_SQL = """WITH orders AS (
  SELECT customer_id, order_id, min(CAST(order_date_dateorders AS DATE)) AS day,
         max(CASE WHEN lower(delivery_status) LIKE '%late%' THEN 1 ELSE 0 END) AS late, max(days_for_shipping_real) AS took
  FROM order_items GROUP BY customer_id, order_id),
waits AS (
  SELECT a.late, min(date_diff('day', a.day + a.took, b.day)) AS gap,
         any_value(date_diff('day', a.day + a.took, (SELECT max(day) FROM orders))) AS watched
  FROM orders a LEFT JOIN orders b ON a.customer_id = b.customer_id AND b.day > a.day + a.took
  WHERE a.day IS NOT NULL GROUP BY a.customer_id, a.order_id, a.late),
gaps AS (SELECT late, gap AS days, count(*) AS returned FROM waits WHERE gap IS NOT NULL GROUP BY late, gap),
risks AS (
  SELECT g.late, g.days, count(*) AS at_risk, g.returned
  FROM gaps g JOIN waits w ON g.late = w.late AND coalesce(w.gap, w.watched) >= g.days GROUP BY g.late, g.days, g.returned)
SELECT late, days, at_risk, returned,
       100 * (1 - product(1 - returned / at_risk) OVER (PARTITION BY late ORDER BY days)) AS returned_pct
FROM risks"""
