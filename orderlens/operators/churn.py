"""Customer churn between order years.

Items are first reduced to one row per customer and year (or order) by partial
aggregation, so a customer with a huge share of the items costs no more than others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.columns import count_pct, round_half_up
from orderlens.operators import uses
from orderlens.operators.kpis import ITEMS_CTE, sql_half_up

ORDER_DATE = "order_date_dateorders"


@uses("customer_id", "order_id", ORDER_DATE)
def churned_customers(items: DataFrame, year_a: int = 2022, year_b: int = 2023) -> DataFrame:
    """Customers with items in ``year_a`` but none in ``year_b``, with their ``year_a`` orders.

    Follows NOT IN semantics: if any ``year_b`` item has a null customer, nothing
    qualifies; a null customer in ``year_a`` never qualifies. The null check is a
    scalar subquery, and the membership test a plain
    left-anti join that needs no broadcast of the customer set.
    """
    def within(year: int) -> Column:  # a range of dates, which the Parquet scan can skip by
        first, following = (F.lit(f"{y:04}-01-01").cast("timestamp_ntz") for y in (year, year + 1))
        return (F.col(ORDER_DATE) >= first) & (F.col(ORDER_DATE) < following)

    a = (items.filter(within(year_a))
         .select("customer_id", "order_id", F.lit(year_a).alias("order_year"))
         .filter(F.col("customer_id").isNotNull()).distinct())
    b_items = items.filter(within(year_b)).select("customer_id")
    b_customers = b_items.filter(F.col("customer_id").isNotNull()).distinct()
    b_nulls = b_items.agg(F.count(F.when(F.col("customer_id").isNull(), 1))).scalar()
    return (a.join(b_customers, "customer_id", "left_anti")
            .filter(b_nulls == 0)
            .select("customer_id", "order_id", "order_year"))


CHURNED_CUSTOMERS_SQL = f"""{ITEMS_CTE}
SELECT DISTINCT customer_id, order_id, CAST(year(order_date_dateorders) AS INTEGER) AS order_year
FROM items
WHERE year(order_date_dateorders) = 2022
  AND customer_id NOT IN (SELECT customer_id FROM items WHERE year(order_date_dateorders) = 2023)"""


@uses("customer_id", ORDER_DATE)
def churn_by_year(items: DataFrame) -> DataFrame:
    """Churn for every pair of consecutive order years present: customers active in
    year Y, those of them with no item in Y + 1, and the churn percent.

    Each item counts for its own year as active and for the year before as a return, so
    both are known per customer and year after one aggregate, without joining years.
    """
    year = F.year(ORDER_DATE)
    mark = lambda of, active: F.struct(of.alias("order_year"), F.lit(active).alias("active"), F.lit(not active).alias("returned"))
    marks = (items.filter(F.col("customer_id").isNotNull() & F.col(ORDER_DATE).isNotNull())
             .select("customer_id", F.inline(F.array(mark(year, True), mark(year - 1, False)))))
    customers = (marks.groupBy("customer_id", "order_year")
                 .agg(F.bool_or("active").alias("active"), F.bool_or("returned").alias("returned")))
    years = (customers.groupBy("order_year")
             .agg(F.count_if("active").alias("active_customers"),
                  F.count_if(F.col("active") & ~F.col("returned")).alias("churned_customers"),
                  F.bool_or("returned").alias("followed"))
             .filter(F.col("followed") & (F.col("active_customers") > 0)))
    return years.select("order_year", "active_customers", "churned_customers",
                        round_half_up(count_pct(F.col("churned_customers"), F.col("active_customers")))
                        .alias("churn_pct"))


CHURN_BY_YEAR_SQL = f"""{ITEMS_CTE}, cy AS (
  SELECT DISTINCT customer_id, CAST(year(order_date_dateorders) AS INTEGER) AS y
  FROM items WHERE customer_id IS NOT NULL AND order_date_dateorders IS NOT NULL)
SELECT a.y AS order_year, count(*) AS active_customers,
       count(*) FILTER (WHERE b.customer_id IS NULL) AS churned_customers,
       {sql_half_up("count(*) FILTER (WHERE b.customer_id IS NULL) * 100", "count(*)", 2)} AS churn_pct
FROM cy a LEFT JOIN cy b ON a.customer_id = b.customer_id AND b.y = a.y + 1
WHERE a.y + 1 IN (SELECT y FROM cy)
GROUP BY a.y"""
