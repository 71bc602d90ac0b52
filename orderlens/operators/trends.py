"""Monthly and yearly trend reports.

Items are first aggregated to one row per calendar month (or year) with a hash
aggregate; running totals, lags and moving averages are windows over those few
aggregated rows, never over raw items.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.columns import (ci_equals, count_pct, count_where, money_sum, quotient, ratio,
                                         round_half_up, to_double)
from orderlens.functions.features import is_late, month_name
from orderlens.operators import uses
from orderlens.operators.kpis import ITEMS_CTE, PROFIT, SALES, STATUS, sql_half_up

ORDER_DATE = "order_date_dateorders"


def _dated(items: DataFrame) -> DataFrame:
    return items.filter(F.col(ORDER_DATE).isNotNull())


def _month_name_of_keys():
    """Month name from the (order_year, order_month) group keys, so that grouping
    needs no string aggregate."""
    return month_name(F.make_date("order_year", "order_month", F.lit(1)))


def _year_month(items: DataFrame, *extra_keys: str) -> list:
    ts = F.col(ORDER_DATE)
    return [*extra_keys, F.year(ts).alias("order_year"), F.month(ts).alias("order_month")]


@uses(ORDER_DATE, SALES)
def monthly_revenue(items: DataFrame) -> DataFrame:
    """Revenue per calendar month of order date; months without items are absent."""
    month = F.trunc(F.col(ORDER_DATE).cast("date"), "month")
    return (_dated(items).groupBy(month.alias("month"))
            .agg(F.coalesce(money_sum(SALES), F.lit(0).cast("decimal(28,2)")).alias("_rev"))
            .select("month", F.date_format("month", "yyyy-MM").alias("month_label"),
                    F.year("month").alias("year"), to_double(F.col("_rev")).alias("revenue")))


MONTHLY_REVENUE_SQL = f"""{ITEMS_CTE}
SELECT CAST(date_trunc('month', order_date_dateorders) AS DATE) AS month,
       strftime(date_trunc('month', order_date_dateorders), '%Y-%m') AS month_label,
       CAST(year(order_date_dateorders) AS INTEGER) AS year,
       CAST(coalesce(sum(CAST(sales AS DECIMAL(18,2))), 0) AS DOUBLE) AS revenue
FROM items WHERE order_date_dateorders IS NOT NULL GROUP BY 1, 2, 3"""


def monthly_extremes_of(monthly: DataFrame) -> DataFrame:
    """Mean monthly revenue and the best and worst months of a monthly_revenue table
    (ties go to the earliest month)."""
    day = F.datediff("month", F.lit("1970-01-01").cast("date"))
    return monthly.agg(
        F.avg("revenue").alias("avg_monthly_revenue"),
        F.max_by("month_label", F.struct(F.col("revenue"), -day)).alias("best_month"),
        F.max("revenue").alias("best_revenue"),
        F.min_by("month_label", F.struct(F.col("revenue"), day)).alias("worst_month"),
        F.min("revenue").alias("worst_revenue"),
    )


@uses(ORDER_DATE, SALES)
def monthly_extremes(items: DataFrame) -> DataFrame:
    """Mean monthly revenue and the best and worst months."""
    return monthly_extremes_of(monthly_revenue(items))


MONTHLY_EXTREMES_SQL = f"""{ITEMS_CTE}, m AS (
  SELECT CAST(date_trunc('month', order_date_dateorders) AS DATE) AS month,
         strftime(date_trunc('month', order_date_dateorders), '%Y-%m') AS month_label,
         CAST(coalesce(sum(CAST(sales AS DECIMAL(18,2))), 0) AS DOUBLE) AS revenue
  FROM items WHERE order_date_dateorders IS NOT NULL GROUP BY 1, 2)
SELECT avg(revenue) AS avg_monthly_revenue,
       (SELECT month_label FROM m ORDER BY revenue DESC, month LIMIT 1) AS best_month,
       max(revenue) AS best_revenue,
       (SELECT month_label FROM m ORDER BY revenue ASC, month LIMIT 1) AS worst_month,
       min(revenue) AS worst_revenue
FROM m"""


@uses(ORDER_DATE, SALES, PROFIT)
def monthly_trend(items: DataFrame) -> DataFrame:
    """Item count, revenue and profit per (year, month) of order date."""
    return (_dated(items).groupBy(*_year_month(items))
            .agg(F.count(F.lit(1)).alias("total_orders"),
                 round_half_up(money_sum(SALES)).alias("total_revenue"),
                 round_half_up(money_sum(PROFIT)).alias("total_profit"))
            .select("order_year", "order_month", _month_name_of_keys().alias("order_month_name"),
                    "total_orders", "total_revenue", "total_profit"))


_MONTH_KEYS = """CAST(year(order_date_dateorders) AS INTEGER) AS order_year,
       CAST(month(order_date_dateorders) AS INTEGER) AS order_month"""
MONTHLY_TREND_SQL = f"""{ITEMS_CTE}
SELECT {_MONTH_KEYS}, any_value(strftime(order_date_dateorders, '%b')) AS order_month_name, count(*) AS total_orders,
       CAST(round(sum(CAST(sales AS DECIMAL(18,2))), 2) AS DOUBLE) AS total_revenue,
       CAST(round(sum(CAST(order_profit_per_order AS DECIMAL(18,2))), 2) AS DOUBLE) AS total_profit
FROM items WHERE order_date_dateorders IS NOT NULL GROUP BY 1, 2"""


@uses(ORDER_DATE, SALES)
def running_revenue(items: DataFrame) -> DataFrame:
    """Monthly revenue with its running total from the first month."""
    agg = (_dated(items).groupBy(*_year_month(items))
           .agg(money_sum(SALES).alias("_s"))
           .withColumn("order_month_name", _month_name_of_keys()))
    w = Window.orderBy("order_year", "order_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return agg.select("order_year", "order_month", "order_month_name",
                      round_half_up(F.col("_s")).alias("total_revenue"),
                      round_half_up(F.sum("_s").over(w)).alias("cumulative_revenue"))


RUNNING_REVENUE_SQL = f"""{ITEMS_CTE}, m AS (
  SELECT {_MONTH_KEYS}, any_value(strftime(order_date_dateorders, '%b')) AS order_month_name,
         sum(CAST(sales AS DECIMAL(18,2))) AS s
  FROM items WHERE order_date_dateorders IS NOT NULL GROUP BY 1, 2)
SELECT order_year, order_month, order_month_name, CAST(round(s, 2) AS DOUBLE) AS total_revenue,
       CAST(round(sum(s) OVER (ORDER BY order_year, order_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 2)
            AS DOUBLE) AS cumulative_revenue
FROM m"""


@uses(ORDER_DATE, SALES, PROFIT)
def mom_revenue(items: DataFrame) -> DataFrame:
    """Month-over-month revenue change labelled Growing, Flat or Declining (the first
    month, having no previous month, is labelled Declining)."""
    agg = (_dated(items).groupBy(*_year_month(items))
           .agg(F.round(money_sum(SALES), 2).alias("_r"), F.round(money_sum(PROFIT), 2).alias("_p"))
           .withColumn("order_month_name", _month_name_of_keys()))
    w = Window.orderBy("order_year", "order_month")
    prev = F.lag("_r").over(w)
    return (agg.withColumn("_prev", prev)
            .select("order_year", "order_month", "order_month_name",
                    to_double(F.col("_r")).alias("total_revenue"), to_double(F.col("_p")).alias("total_profit"),
                    to_double(F.col("_prev")).alias("previous_revenue"),
                    to_double(F.col("_r") - F.col("_prev")).alias("difference_in_revenue"),
                    F.when(F.col("_r") > F.col("_prev"), "Growing")
                    .when(F.col("_r") == F.col("_prev"), "Flat").otherwise("Declining").alias("trend")))


MOM_REVENUE_SQL = f"""{ITEMS_CTE}, m AS (
  SELECT {_MONTH_KEYS}, any_value(strftime(order_date_dateorders, '%b')) AS order_month_name,
         round(sum(CAST(sales AS DECIMAL(18,2))), 2) AS r, round(sum(CAST(order_profit_per_order AS DECIMAL(18,2))), 2) AS p
  FROM items WHERE order_date_dateorders IS NOT NULL GROUP BY 1, 2),
l AS (SELECT *, lag(r) OVER (ORDER BY order_year, order_month) AS prev FROM m)
SELECT order_year, order_month, order_month_name, CAST(r AS DOUBLE) AS total_revenue, CAST(p AS DOUBLE) AS total_profit,
       CAST(prev AS DOUBLE) AS previous_revenue, CAST(r - prev AS DOUBLE) AS difference_in_revenue,
       CASE WHEN r > prev THEN 'Growing' WHEN r = prev THEN 'Flat' ELSE 'Declining' END AS trend
FROM l"""


@uses(ORDER_DATE, SALES)
def moving_avg_3m(items: DataFrame) -> DataFrame:
    """Three-row moving average of monthly revenue with rows ordered by month number
    before year, as written (all Januaries first); the column keeps its original
    name ``previous_revenue``."""
    agg = (_dated(items).groupBy(*_year_month(items))
           .agg(money_sum(SALES).alias("_s"))
           .withColumn("order_month_name", _month_name_of_keys()))
    w = Window.orderBy("order_month", "order_year").rowsBetween(-2, Window.currentRow)
    return agg.select("order_month", "order_year", "order_month_name",
                      to_double(F.col("_s")).alias("total_revenue"),
                      to_double(F.avg("_s").over(w)).alias("previous_revenue"))


MOVING_AVG_3M_SQL = f"""{ITEMS_CTE}, m AS (
  SELECT {_MONTH_KEYS}, any_value(strftime(order_date_dateorders, '%b')) AS order_month_name,
         sum(CAST(sales AS DECIMAL(18,2))) AS s
  FROM items WHERE order_date_dateorders IS NOT NULL GROUP BY 1, 2)
SELECT order_month, order_year, order_month_name, CAST(s AS DOUBLE) AS total_revenue,
       avg(CAST(s AS DOUBLE)) OVER (ORDER BY order_month, order_year ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
         AS previous_revenue
FROM m"""


@uses(ORDER_DATE, SALES)
def moving_avg_3m_fixed(items: DataFrame) -> DataFrame:
    """Three-month moving average of monthly revenue in calendar order (absent
    months are skipped, not counted as 0)."""
    agg = _dated(items).groupBy(*_year_month(items)).agg(money_sum(SALES).alias("_s"))
    w = Window.orderBy("order_year", "order_month").rowsBetween(-2, Window.currentRow)
    return agg.select("order_year", "order_month", to_double(F.col("_s")).alias("total_revenue"),
                      to_double(F.avg("_s").over(w)).alias("moving_avg_revenue"))


MOVING_AVG_3M_FIXED_SQL = f"""{ITEMS_CTE}, m AS (
  SELECT {_MONTH_KEYS}, sum(CAST(sales AS DECIMAL(18,2))) AS s
  FROM items WHERE order_date_dateorders IS NOT NULL GROUP BY 1, 2)
SELECT order_year, order_month, CAST(s AS DOUBLE) AS total_revenue,
       avg(CAST(s AS DOUBLE)) OVER (ORDER BY order_year, order_month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
         AS moving_avg_revenue
FROM m"""


@uses(ORDER_DATE, "days_for_shipping_real", STATUS)
def yoy_delivery(items: DataFrame) -> DataFrame:
    """Year-over-year delivery performance with the change of the late rate and a
    trend label (the first year is 'No Change')."""
    ts = F.col(ORDER_DATE)
    agg = (_dated(items).groupBy(F.year(ts).alias("order_year"))
           .agg(F.count(F.lit(1)).alias("total_orders"),
                quotient(F.sum("days_for_shipping_real"), F.count("days_for_shipping_real")).alias("_days"),
                count_where(ci_equals(STATUS, "late delivery")).alias("_late")))
    agg = agg.withColumn("_rate", F.round(count_pct(F.col("_late"), F.col("total_orders")), 2))
    w = Window.orderBy("order_year")
    agg = agg.withColumn("_prev", F.lag("_rate").over(w))
    return agg.select("order_year", "total_orders",
                      F.col("_days").alias("avg_actual_days"),
                      to_double(F.col("_rate")).alias("late_rate_pct"),
                      to_double(F.col("_prev")).alias("prev_year_late_rate"),
                      round_half_up(F.col("_rate") - F.col("_prev")).alias("late_rate_change"),
                      F.when(F.col("_rate") < F.col("_prev"), "Improving")
                      .when(F.col("_rate") > F.col("_prev"), "Getting Worse").otherwise("No Change").alias("trend"))


YOY_DELIVERY_SQL = f"""{ITEMS_CTE}, y AS (
  SELECT CAST(year(order_date_dateorders) AS INTEGER) AS order_year, count(*) AS total_orders,
         {sql_half_up("sum(days_for_shipping_real)", "count(days_for_shipping_real)", 2)} AS avg_actual_days,
         {sql_half_up("count(*) FILTER (WHERE lower(delivery_status) = 'late delivery') * 100", "count(*)", 2)} AS rate
  FROM items WHERE order_date_dateorders IS NOT NULL GROUP BY 1),
l AS (SELECT *, lag(rate) OVER (ORDER BY order_year) AS prev FROM y)
SELECT order_year, total_orders, avg_actual_days, rate AS late_rate_pct, prev AS prev_year_late_rate,
       round(rate - prev, 2) AS late_rate_change,
       CASE WHEN rate < prev THEN 'Improving' WHEN rate > prev THEN 'Getting Worse' ELSE 'No Change' END AS trend
FROM l"""


@uses("market", ORDER_DATE, SALES, PROFIT, STATUS)
def monthly_market_kpis(items: DataFrame) -> DataFrame:
    """Monthly revenue, profit, item count and late rate per market."""
    return (_dated(items).groupBy(*_year_month(items, "market"))
            .agg(F.count(F.lit(1)).alias("total_orders"),
                 round_half_up(money_sum(SALES)).alias("total_revenue"),
                 round_half_up(money_sum(PROFIT)).alias("total_profit"),
                 F.sum(is_late(STATUS)).alias("_late"))
            .withColumn("late_pct", round_half_up(count_pct(F.col("_late"), F.col("total_orders"))))
            .drop("_late"))


MONTHLY_MARKET_KPIS_SQL = f"""{ITEMS_CTE}
SELECT market, {_MONTH_KEYS}, count(*) AS total_orders,
       CAST(round(sum(CAST(sales AS DECIMAL(18,2))), 2) AS DOUBLE) AS total_revenue,
       CAST(round(sum(CAST(order_profit_per_order AS DECIMAL(18,2))), 2) AS DOUBLE) AS total_profit,
       {sql_half_up("sum(CAST(coalesce(contains(lower(delivery_status), 'late'), false) AS INTEGER)) * 100", "count(*)", 2)}
         AS late_pct
FROM items WHERE order_date_dateorders IS NOT NULL GROUP BY 1, 2, 3"""
