"""Customer value scores and products bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.columns import money
from orderlens.operators import uses

SCORES = 5
#: Values are ranked in ranges of this width, so that no task ranks all of them.
RANGE = 1000


def _scored(df: DataFrame, value: str, name: str) -> DataFrame:
    """``df`` with a score ``name`` of 1 to ``SCORES`` by the share of rows with a smaller ``value``.

    Only distinct values are ranked: within ranges of values, after the counts of all lower ranges.
    """
    counts = df.groupBy(F.col(value).alias("_value")).agg(F.count("*").alias("_n")).withColumn("_range", F.floor(F.col("_value") / RANGE))
    below = lambda window: F.coalesce(F.sum("_n").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranges = counts.groupBy("_range").agg(F.sum("_n").alias("_n"))
    ranges = ranges.select("_range", below(Window.orderBy("_range")).alias("_lower"), F.sum("_n").over(Window.partitionBy()).alias("_all"))
    ranked = counts.withColumn("_within", below(Window.partitionBy("_range").orderBy("_value"))).join(ranges, "_range")
    worse = F.col("_lower") + F.col("_within")
    scores = ranked.select("_value", (F.call_function("div", worse * SCORES, F.col("_all")) + 1).cast("int").alias(name))
    return df.join(scores, F.col(value) == F.col("_value")).drop("_value")


@uses("customer_id", "order_id", "order_date_dateorders", "sales")
def customer_rfm(items: DataFrame) -> DataFrame:
    """Recency, number of orders and revenue of every customer, each scored from 1 (worst) to 5 (best).

    Items without an order date are left out. Customers with equal values get equal scores.
    """
    dated = items.where("order_date_dateorders IS NOT NULL").withColumn("day", F.to_date("order_date_dateorders"))
    # One row per order first, which spreads the items of very large customers.
    orders = dated.groupBy("customer_id", "order_id").agg(F.max("day").alias("day"), F.sum(money("sales")).alias("sales"))
    customers = orders.groupBy("customer_id").agg(
        F.max("day").alias("day"),
        F.count("order_id").alias("orders"),
        F.coalesce(F.sum("sales"), F.lit(0)).cast("decimal(28,2)").alias("revenue"),
    )
    customers = customers.withColumn("age", F.date_diff("day", dated.agg(F.max("day")).scalar()))  # 0 for the latest, else negative
    for value, name in (("age", "r_score"), ("orders", "f_score"), ("revenue", "m_score")):
        customers = _scored(customers, value, name)
    return customers.select(
        "customer_id", (-F.col("age")).alias("recency_days"), "orders", F.col("revenue").cast("double").alias("revenue"), "r_score", "f_score", "m_score"
    )


def cross_sell_pairs(items: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every pair of products that some order holds both of, with how often and how much more than by chance.

    A product counts once per order. No order has more products than the catalog, which bounds its pairs.
    """
    held = items.select("order_id", F.col("product_card_id").alias("product")).distinct()
    sold = held.groupBy("product").agg(F.count("order_id").alias("orders"))
    names = catalog.groupBy(F.col("product_card_id").alias("product")).agg(F.min("product_name").alias("name"))
    known = sold.join(names, "product", "left")
    side = lambda s: known.select(F.col("product").alias(f"product_{s}"), F.col("name").alias(f"name_{s}"), F.col("orders").alias(f"orders_{s}"))
    pairs = (
        held.select("order_id", F.col("product").alias("product_a"))
        .join(held.select("order_id", F.col("product").alias("product_b")), "order_id")
        .where("product_a < product_b")
        .groupBy("product_a", "product_b").agg(F.count("*").alias("orders_together"))
    )
    together, a, b = (F.col(c).cast("double") for c in ("orders_together", "orders_a", "orders_b"))
    everything = items.select("order_id").distinct().agg(F.count("order_id")).scalar()
    return pairs.join(side("a"), "product_a").join(side("b"), "product_b").select(
        "product_a", "product_b", "name_a", "name_b", "orders_together", "orders_a", "orders_b",
        (together / a).alias("confidence_ab"), (together / b).alias("confidence_ba"), (together * everything / (a * b)).alias("lift"),
    )


# ----------------------------------------------------------- reference SQL (DuckDB)

CUSTOMER_RFM_SQL = """
WITH items AS (SELECT DISTINCT * FROM order_items WHERE order_date_dateorders IS NOT NULL),
c AS (SELECT customer_id, (SELECT max(order_date_dateorders::DATE) FROM items) - max(order_date_dateorders::DATE) AS recency_days,
             count(DISTINCT order_id) AS orders, coalesce(sum(sales::DECIMAL(18,2)), 0) AS revenue
      FROM items GROUP BY customer_id)
SELECT customer_id, recency_days::INTEGER AS recency_days, orders, revenue::DOUBLE AS revenue,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER ())::INTEGER AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER ())::INTEGER AS m_score
FROM c"""

CROSS_SELL_PAIRS_SQL = """
WITH held AS (SELECT DISTINCT order_id, product_card_id AS p FROM order_items),
sold AS (SELECT p, count(*) AS n FROM held GROUP BY p),
pairs AS (SELECT a.p AS pa, b.p AS pb, count(*) AS n FROM held a JOIN held b ON a.order_id = b.order_id AND a.p < b.p GROUP BY a.p, b.p)
SELECT pa AS product_a, pb AS product_b, ca.product_name AS name_a, cb.product_name AS name_b,
       pairs.n AS orders_together, sa.n AS orders_a, sb.n AS orders_b,
       pairs.n / sa.n AS confidence_ab, pairs.n / sb.n AS confidence_ba,
       pairs.n::DOUBLE * (SELECT count(DISTINCT order_id) FROM order_items) / (sa.n::DOUBLE * sb.n) AS lift
FROM pairs JOIN sold sa ON sa.p = pa JOIN sold sb ON sb.p = pb
LEFT JOIN product_catalog ca ON ca.product_card_id = pa LEFT JOIN product_catalog cb ON cb.product_card_id = pb"""
