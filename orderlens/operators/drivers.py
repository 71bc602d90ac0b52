"""What changed a market's revenue against the year before."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.columns import money
from orderlens.operators import uses
from orderlens.operators.kpis import ITEMS_CTE


@uses("market", "order_date_dateorders", "product_card_id", "order_item_quantity", "order_item_total")
def revenue_change_drivers(items: DataFrame) -> DataFrame:
    """Splits each market's change in monthly revenue into effects of units, prices and products.

    Volume is the change in units at the earlier revenue per unit, price the change in revenue per unit of products
    sold in both months, and mix the rest. Only months with sales a year earlier too have a row, and the latest month has
    none, as it may be incomplete. Items without a date or units are left out. Each product's month counts
    both for itself and as the year before of a later one, which takes a second grouping and no join.
    """
    sold = items.where("order_date_dateorders IS NOT NULL AND order_item_quantity >= 1")
    products = sold.groupBy("market", F.trunc("order_date_dateorders", "month").alias("month"), "product_card_id").agg(
        F.sum(money("order_item_total")).alias("revenue"), F.sum("order_item_quantity").alias("units")
    )
    roles = F.explode(F.array(F.struct(F.lit(0).alias("years")), F.struct(F.lit(1).alias("years")))).alias("role")
    both = products.select("*", roles).withColumn("month", F.add_months("month", F.col("role.years") * 12).cast("date"))
    part = lambda value, years: F.sum(F.when(F.col("role.years") == years, F.col(value)))
    compared = both.groupBy("market", "month", "product_card_id").agg(
        part("revenue", 0).alias("r1"), part("units", 0).alias("q1"), part("revenue", 1).alias("r0"), part("units", 1).alias("q0")
    )
    r1, q1, r0, q0 = (F.col(c).cast("double") for c in ("r1", "q1", "r0", "q0"))
    price = F.coalesce(F.sum(r1 - q1 * r0 / q0), F.lit(0.0))  # null, and so not in the sum, for products of one month only
    markets = compared.groupBy("market", "month").agg(price.alias("price"), *(F.sum(c).alias(c) for c in ("r1", "q1", "r0", "q0")))
    latest = sold.agg(F.trunc(F.max("order_date_dateorders"), "month")).scalar()
    markets = markets.where(F.col("q1").isNotNull() & F.col("q0").isNotNull() & (F.col("month") < latest))
    volume = (q1 - q0) * r0 / q0
    return markets.select(
        "market", "month", r1.alias("revenue"), r0.alias("revenue_before"), F.round(volume, 6).alias("volume_effect"),
        F.round("price", 6).alias("price_effect"), F.round((F.col("r1") - F.col("r0")).cast("double") - volume - F.col("price"), 6).alias("mix_effect"),
    )


# ----------------------------------------------------------- reference SQL (DuckDB)

REVENUE_CHANGE_DRIVERS_SQL = f"""{ITEMS_CTE}, sold AS (
  SELECT market, date_trunc('month', order_date_dateorders)::DATE AS month, product_card_id AS p,
         order_item_total::DECIMAL(18,2) AS r, order_item_quantity AS q
  FROM items WHERE order_date_dateorders IS NOT NULL AND order_item_quantity >= 1),
product AS (SELECT market, month, p, sum(r)::DOUBLE AS r, sum(q)::DOUBLE AS q FROM sold GROUP BY ALL),
total AS (SELECT market, month, sum(r)::DOUBLE AS r, sum(q)::DOUBLE AS q FROM sold GROUP BY ALL),
price AS (SELECT b.market, b.month, sum(b.q * (b.r / b.q - a.r / a.q)) AS effect
          FROM product b JOIN product a ON a.market = b.market AND a.p = b.p AND a.month + INTERVAL 1 YEAR = b.month GROUP BY ALL),
e AS (SELECT b.market, b.month, b.r AS r1, a.r AS r0, (b.q - a.q) * a.r / a.q AS volume, coalesce(effect, 0) AS price
      FROM total b JOIN total a ON a.market = b.market AND a.month + INTERVAL 1 YEAR = b.month
      LEFT JOIN price ON price.market = b.market AND price.month = b.month
      WHERE b.month < (SELECT max(month) FROM sold))
SELECT market, month, r1 AS revenue, r0 AS revenue_before, round(volume, 6) AS volume_effect, round(price, 6) AS price_effect,
       round(r1 - r0 - volume - price, 6) AS mix_effect FROM e"""
