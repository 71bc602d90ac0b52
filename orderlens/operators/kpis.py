"""Grouped business aggregates over order items.

Every report is one or two hash aggregates (partial aggregation before the
exchange, so hot group keys are combined map-side) followed, where a report needs
it, by a window or top-k over the *aggregated* groups only. Windows without a
partition key never run over raw item rows.

Inputs are order items with repeated rows kept once. Money sums are exact
DECIMAL sums, rounding is half up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.columns import (ci_equals, count_pct, count_where, money, money_mean,
                                         money_sum, quotient, ratio, round_half_up, sum_flag, to_double)
from orderlens.functions.features import delivery_gap, is_late
from orderlens.operators import uses

SALES = "sales"
PROFIT = "order_profit_per_order"
STATUS = "delivery_status"

# Discount-rate buckets: label and inclusive upper bound; the last bucket takes
# everything above 0.20 and null rates.
DISCOUNT_BUCKETS = (
    ("1. No Discount", 0.0),
    ("2. Low (1-5%)", 0.05),
    ("3. Medium (6-10%)", 0.10),
    ("4. High (11-20%)", 0.20),
)
DISCOUNT_TOP_BUCKET = "5. Very High (20%)"

# Delivery-gap bands (label, inclusive upper bound of the gap; None = no bound).
DELIVERY_BANDS_4 = (
    ("Early_Delivery", -1),
    ("Ontime", 0),
    ("slightly_delayed", 2),
    ("very_delayed", None),
)
DELIVERY_BANDS_5 = (
    ("1. Early", -1),
    ("2. Exactly On Time", 0),
    ("3. Slightly Late (1-2 days)", 2),
    ("4. Moderately Late (3-5 days)", 5),
    ("5. Very Late (6+ days)", None),
)

ITEMS_CTE = "WITH items AS (SELECT DISTINCT * FROM order_items)"

def sql_half_up(num: str, den: str, digits: int = 2) -> str:
    """DuckDB SQL for num / den rounded half away from zero, exact when num and den
    are integers (DuckDB divides decimals in floating point)."""
    p = 10 ** digits
    return (f"(CASE WHEN ({den}) = 0 THEN NULL ELSE sign({num}) * sign({den}) * "
            f"((2 * abs(CAST({num} AS HUGEINT)) * {p} + abs({den})) // (2 * abs({den}))) / {p}.0 END)")


def sql_money_mean(col: str, digits: int = 2) -> str:
    """DuckDB SQL for the mean of a two-decimal money column, rounded half up exactly."""
    cents = f"sum(CAST(CAST({col} AS DECIMAL(18,2)) * 100 AS HUGEINT))"
    return sql_half_up(cents, f"(count({col}) * 100)", digits)



def _margin_pct(profit_sum, sales_sum, digits=2):
    return quotient(profit_sum, sales_sum, digits, 100)


# --------------------------------------------------------------------------- totals

@uses(SALES, PROFIT)
def business_totals(items: DataFrame) -> DataFrame:
    """Item count, revenue, profit, mean sales and profit and the overall margin."""
    return items.agg(
        F.count(F.lit(1)).alias("total_orders"),
        round_half_up(money_sum(SALES)).alias("total_revenue"),
        round_half_up(money_sum(PROFIT)).alias("total_profit"),
        round_half_up(money_mean(SALES)).alias("avg_order_value"),
        round_half_up(money_mean(PROFIT)).alias("avg_profit"),
        _margin_pct(money_sum(PROFIT), money_sum(SALES)).alias("margin_pct"),
    )


BUSINESS_TOTALS_SQL = f"""{ITEMS_CTE}
SELECT count(*) AS total_orders,
       CAST(round(sum(CAST(sales AS DECIMAL(18,2))), 2) AS DOUBLE) AS total_revenue,
       CAST(round(sum(CAST(order_profit_per_order AS DECIMAL(18,2))), 2) AS DOUBLE) AS total_profit,
       {sql_money_mean('sales')} AS avg_order_value,
       {sql_money_mean('order_profit_per_order')} AS avg_profit,
       round(sum(CAST(order_profit_per_order AS DECIMAL(18,2))) * 100
             / nullif(sum(CAST(sales AS DECIMAL(18,2))), 0), 2) AS margin_pct
FROM items"""


@uses(SALES)
def above_avg_sales_orders(items: DataFrame) -> DataFrame:
    """Share of items whose sales exceed the mean sales."""
    avg = items.agg(money_mean(SALES)).scalar()
    return (items
            .agg(F.count(F.lit(1)).alias("total_orders"),
                 count_where(money(SALES) > avg).alias("above_avg_orders"),
                 F.max(avg).alias("_avg"))
            .select("total_orders", "above_avg_orders",
                    round_half_up(count_pct(F.col("above_avg_orders"), F.col("total_orders"))).alias("above_avg_pct"),
                    round_half_up(F.col("_avg")).alias("average_order_value")))


ABOVE_AVG_SALES_ORDERS_SQL = f"""{ITEMS_CTE}, a AS (SELECT avg(CAST(sales AS DECIMAL(18,2))) AS a FROM items)
SELECT count(*) AS total_orders,
       count(*) FILTER (WHERE CAST(sales AS DECIMAL(18,2)) > a.a) AS above_avg_orders,
       {sql_half_up("count(*) FILTER (WHERE CAST(sales AS DECIMAL(18,2)) > a.a) * 100", "count(*)", 2)} AS above_avg_pct,
       round(any_value(a.a), 2) AS average_order_value
FROM items, a"""


@uses(PROFIT)
def above_avg_profit_orders(items: DataFrame) -> DataFrame:
    """Share of items whose profit exceeds the mean profit."""
    avg = items.agg(money_mean(PROFIT)).scalar()
    return (items
            .agg(F.count(F.lit(1)).alias("total_orders"),
                 sum_flag(money(PROFIT) > avg).cast("bigint").alias("above_avg_profit"))
            .select("total_orders", "above_avg_profit",
                    round_half_up(count_pct(F.col("above_avg_profit"), F.col("total_orders"))).alias("above_avg_profit_pct")))


ABOVE_AVG_PROFIT_ORDERS_SQL = f"""{ITEMS_CTE}, a AS (SELECT avg(CAST(order_profit_per_order AS DECIMAL(18,2))) AS a FROM items)
SELECT count(*) AS total_orders,
       CAST(sum(CAST(CAST(order_profit_per_order AS DECIMAL(18,2)) > a.a AS INTEGER)) AS BIGINT) AS above_avg_profit,
       {sql_half_up("sum(CAST(CAST(order_profit_per_order AS DECIMAL(18,2)) > a.a AS INTEGER)) * 100", "count(*)", 2)} AS above_avg_profit_pct
FROM items, a"""


@uses(PROFIT)
def loss_orders(items: DataFrame) -> DataFrame:
    """Number and share of items with negative profit."""
    return (items.agg(F.count(F.lit(1)).alias("total_orders"),
                      sum_flag(F.col(PROFIT) < 0).cast("bigint").alias("loss_orders"))
            .withColumn("loss_pct", round_half_up(count_pct(F.col("loss_orders"), F.col("total_orders")))))


LOSS_ORDERS_SQL = f"""{ITEMS_CTE}
SELECT count(*) AS total_orders,
       CAST(sum(CAST(order_profit_per_order < 0 AS INTEGER)) AS BIGINT) AS loss_orders,
       {sql_half_up("sum(CAST(order_profit_per_order < 0 AS INTEGER)) * 100", "count(*)", 2)} AS loss_pct
FROM items"""


@uses(SALES)
def top_decile_orders(items: DataFrame, q: float = 0.9) -> DataFrame:
    """Items at or above the exact q-th percentile of sales, their count and revenue share."""
    from orderlens.operators.quantiles import quantiles, value_counts

    counts = value_counts(items, [SALES])
    revenue = F.sum(money("value") * F.col("rows"))
    above = F.col("value") >= F.col("threshold")
    return (counts.join(quantiles(counts, "column_name", [q]).select("column_name", F.col("value").alias("threshold")), "column_name")
            .groupBy("threshold")
            .agg(F.sum(F.when(above, F.col("rows")).otherwise(0)).alias("top_orders"),
                 F.sum(F.when(above, money("value") * F.col("rows"))).alias("_top"), revenue.alias("_total"))
            .select("threshold", "top_orders", round_half_up(F.col("_top")).alias("top_revenue"),
                    round_half_up(F.col("_total")).alias("total_revenue"),
                    _margin_pct(F.col("_top"), F.col("_total")).alias("revenue_share_pct")))


TOP_DECILE_ORDERS_SQL = f"""{ITEMS_CTE}, p AS (SELECT quantile_cont(sales, 0.9) AS thr FROM items)
SELECT any_value(p.thr) AS threshold,
       count(*) FILTER (WHERE sales >= p.thr) AS top_orders,
       CAST(round(sum(CAST(sales AS DECIMAL(18,2))) FILTER (WHERE sales >= p.thr), 2) AS DOUBLE) AS top_revenue,
       CAST(round(sum(CAST(sales AS DECIMAL(18,2))), 2) AS DOUBLE) AS total_revenue,
       round(sum(CAST(sales AS DECIMAL(18,2))) FILTER (WHERE sales >= p.thr) * 100
             / sum(CAST(sales AS DECIMAL(18,2))), 2) AS revenue_share_pct
FROM items, p"""


# ------------------------------------------------------------------- by category

def _category_value(items: DataFrame, ascending: bool, limit: int) -> DataFrame:
    agg = (items.groupBy("category_name")
           .agg(F.count(F.lit(1)).alias("total_orders"),
                money_sum(SALES).alias("_rev"), money_sum(PROFIT).alias("_prof")))
    order = F.col("_rev").asc_nulls_first() if ascending else F.col("_rev").desc_nulls_last()
    return (agg.orderBy(order, F.col("category_name").asc_nulls_first()).limit(limit)
            .select("category_name", "total_orders",
                    round_half_up(F.col("_rev")).alias("total_revenue"),
                    round_half_up(F.col("_prof")).alias("total_profit"),
                    _margin_pct(F.col("_prof"), F.col("_rev")).alias("margin_pct")))


@uses("category_name", SALES, PROFIT)
def category_value(items: DataFrame, limit: int = 10) -> DataFrame:
    """Revenue, profit and margin of the ``limit`` categories with the *lowest* revenue
    (the ascending order of the original report, kept as written)."""
    return _category_value(items, ascending=True, limit=limit)


@uses("category_name", SALES, PROFIT)
def category_value_fixed(items: DataFrame, limit: int = 10) -> DataFrame:
    """Revenue, profit and margin of the ``limit`` categories with the highest revenue."""
    return _category_value(items, ascending=False, limit=limit)


_CATEGORY_VALUE_SELECT = """SELECT category_name, count(*) AS total_orders,
       CAST(round(sum(CAST(sales AS DECIMAL(18,2))), 2) AS DOUBLE) AS total_revenue,
       CAST(round(sum(CAST(order_profit_per_order AS DECIMAL(18,2))), 2) AS DOUBLE) AS total_profit,
       round(sum(CAST(order_profit_per_order AS DECIMAL(18,2))) * 100
             / nullif(sum(CAST(sales AS DECIMAL(18,2))), 0), 2) AS margin_pct
FROM items GROUP BY category_name"""
CATEGORY_VALUE_SQL = f"""{ITEMS_CTE}
{_CATEGORY_VALUE_SELECT}
ORDER BY total_revenue ASC NULLS FIRST, category_name ASC NULLS FIRST LIMIT 10"""
CATEGORY_VALUE_FIXED_SQL = f"""{ITEMS_CTE}
{_CATEGORY_VALUE_SELECT}
ORDER BY total_revenue DESC NULLS LAST, category_name ASC NULLS FIRST LIMIT 10"""


@uses("category_name", SALES, PROFIT)
def category_revenue_margin(items: DataFrame, limit: int = 12) -> DataFrame:
    """Top categories by revenue with profit, margin (1 decimal) and a profit flag."""
    agg = (items.filter(F.col("category_name").isNotNull()).groupBy("category_name")
           .agg(F.coalesce(money_sum(SALES), F.lit(0).cast("decimal(28,2)")).alias("_rev"),
                F.coalesce(money_sum(PROFIT), F.lit(0).cast("decimal(28,2)")).alias("_prof")))
    top = agg.orderBy(F.col("_rev").desc(), F.col("category_name").asc()).limit(limit)
    margin = _margin_pct(F.col("_prof"), F.col("_rev"), 1)
    w = Window.orderBy(F.col("_rev").desc(), F.col("category_name").asc())
    return (top.withColumn("margin_pct", margin)
            .select("category_name", to_double(F.col("_rev")).alias("total_revenue"),
                    to_double(F.col("_prof")).alias("total_profit"), "margin_pct",
                    (F.col("margin_pct") >= 0).alias("profitable"),
                    F.row_number().over(w).cast("int").alias("rank")))


CATEGORY_REVENUE_MARGIN_SQL = f"""{ITEMS_CTE}, g AS (
  SELECT category_name, coalesce(sum(CAST(sales AS DECIMAL(18,2))), 0) AS rev,
         coalesce(sum(CAST(order_profit_per_order AS DECIMAL(18,2))), 0) AS prof
  FROM items WHERE category_name IS NOT NULL GROUP BY category_name)
SELECT category_name, CAST(rev AS DOUBLE) AS total_revenue, CAST(prof AS DOUBLE) AS total_profit,
       round(prof * 100 / nullif(rev, 0), 1) AS margin_pct,
       round(prof * 100 / nullif(rev, 0), 1) >= 0 AS profitable,
       CAST(row_number() OVER (ORDER BY rev DESC, category_name) AS INTEGER) AS rank
FROM g ORDER BY rev DESC, category_name LIMIT 12"""


@uses("category_name", PROFIT)
def category_profit_per_order(items: DataFrame) -> DataFrame:
    """Per category: item count and total profit per item × 100 (labelled margin, as written)."""
    return (items.groupBy("category_name")
            .agg(F.count(F.lit(1)).alias("total_orders"), money_sum(PROFIT).alias("_p"))
            .select("category_name", "total_orders",
                    quotient(F.col("_p"), F.col("total_orders"), 2, 100).alias("profit_margin_pct")))


CATEGORY_PROFIT_PER_ORDER_SQL = f"""{ITEMS_CTE}
SELECT category_name, count(*) AS total_orders,
       round(sum(CAST(order_profit_per_order AS DECIMAL(18,2))) * 100 / count(*), 2) AS profit_margin_pct
FROM items GROUP BY category_name"""


@uses("category_name", SALES, PROFIT)
def category_margin_fixed(items: DataFrame) -> DataFrame:
    """Per category: item count and margin = total profit / total sales × 100."""
    return (items.groupBy("category_name")
            .agg(F.count(F.lit(1)).alias("total_orders"),
                 _margin_pct(money_sum(PROFIT), money_sum(SALES)).alias("profit_margin_pct")))


CATEGORY_MARGIN_FIXED_SQL = f"""{ITEMS_CTE}
SELECT category_name, count(*) AS total_orders,
       round(sum(CAST(order_profit_per_order AS DECIMAL(18,2))) * 100
             / nullif(sum(CAST(sales AS DECIMAL(18,2))), 0), 2) AS profit_margin_pct
FROM items GROUP BY category_name"""


@uses("category_name", SALES)
def highest_avg_sales_category(items: DataFrame) -> DataFrame:
    """The category with the highest mean sales per item (ties: smallest name)."""
    return (items.groupBy("category_name")
            .agg(to_double(money_mean(SALES)).alias("avg_sales"))
            .orderBy(F.col("avg_sales").desc_nulls_last(), F.col("category_name").asc_nulls_first())
            .limit(1))


HIGHEST_AVG_SALES_CATEGORY_SQL = f"""{ITEMS_CTE}
SELECT category_name, avg(CAST(sales AS DECIMAL(18,2)))::DOUBLE AS avg_sales
FROM items GROUP BY category_name
ORDER BY avg_sales DESC NULLS LAST, category_name ASC NULLS FIRST LIMIT 1"""


@uses("category_name", "order_status", SALES)
def fraud_by_category(items: DataFrame) -> DataFrame:
    """Suspected-fraud items per category: count, rate and revenue at risk."""
    suspect = ci_equals("order_status", "suspected_fraud")
    return (items.groupBy("category_name")
            .agg(F.count(F.lit(1)).alias("total_orders"),
                 count_where(suspect).alias("fraud_count"),
                 F.sum(F.when(suspect, money(SALES))).alias("_risk"))
            .filter(F.col("fraud_count") > 0)
            .select("category_name", "total_orders", "fraud_count",
                    round_half_up(count_pct(F.col("fraud_count"), F.col("total_orders"))).alias("fraud_count_pct"),
                    round_half_up(F.col("_risk")).alias("revenue_at_risk")))


FRAUD_BY_CATEGORY_SQL = f"""{ITEMS_CTE}
SELECT category_name, count(*) AS total_orders,
       count(*) FILTER (WHERE lower(order_status) = 'suspected_fraud') AS fraud_count,
       {sql_half_up("count(*) FILTER (WHERE lower(order_status) = 'suspected_fraud') * 100", "count(*)", 2)} AS fraud_count_pct,
       CAST(round(sum(CAST(sales AS DECIMAL(18,2))) FILTER (WHERE lower(order_status) = 'suspected_fraud'), 2) AS DOUBLE)
         AS revenue_at_risk
FROM items GROUP BY category_name
HAVING count(*) FILTER (WHERE lower(order_status) = 'suspected_fraud') > 0"""


# -------------------------------------------------------------------- products

@uses("product_name", SALES)
def top_five_products_by_sales(items: DataFrame, limit: int = 5) -> DataFrame:
    """The products with the highest total sales, ranked 1..limit."""
    agg = items.groupBy("product_name").agg(money_sum(SALES).alias("_rev"))
    order = [F.col("_rev").desc_nulls_last(), F.col("product_name").asc_nulls_first()]
    top = agg.orderBy(*order).limit(limit)
    return top.select("product_name", to_double(F.col("_rev")).alias("total_revenue"),
                      F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"))


TOP_FIVE_PRODUCTS_BY_SALES_SQL = f"""{ITEMS_CTE}
SELECT product_name, CAST(sum(CAST(sales AS DECIMAL(18,2))) AS DOUBLE) AS total_revenue,
       CAST(row_number() OVER (ORDER BY sum(CAST(sales AS DECIMAL(18,2))) DESC NULLS LAST,
                                        product_name ASC NULLS FIRST) AS INTEGER) AS rank
FROM items GROUP BY product_name ORDER BY rank LIMIT 5"""


@uses("product_name", SALES, PROFIT)
def top_products_by_profit(items: DataFrame, limit: int = 10) -> DataFrame:
    """The products with the highest total profit, with revenue, count and rank band."""
    agg = (items.filter(F.col("product_name").isNotNull()).groupBy("product_name")
           .agg(money_sum(PROFIT).alias("_p"), money_sum(SALES).alias("_s"),
                F.count(F.lit(1)).alias("order_count")))
    order = [F.col("_p").desc_nulls_last(), F.col("product_name").asc()]
    top = agg.orderBy(*order).limit(limit)
    rank = F.row_number().over(Window.orderBy(*order)).cast("int")
    return (top.select("product_name", to_double(F.col("_p")).alias("total_profit"),
                       to_double(F.col("_s")).alias("total_revenue"), "order_count", rank.alias("rank"))
            .withColumn("band", F.when(F.col("rank") <= 3, "1-3").when(F.col("rank") <= 6, "4-6")
                        .otherwise("7-10")))


TOP_PRODUCTS_BY_PROFIT_SQL = f"""{ITEMS_CTE}, g AS (
  SELECT product_name, sum(CAST(order_profit_per_order AS DECIMAL(18,2))) AS p,
         sum(CAST(sales AS DECIMAL(18,2))) AS s, count(*) AS order_count
  FROM items WHERE product_name IS NOT NULL GROUP BY product_name),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY p DESC NULLS LAST, product_name) AS INTEGER) AS rank FROM g)
SELECT product_name, CAST(p AS DOUBLE) AS total_profit, CAST(s AS DOUBLE) AS total_revenue, order_count, rank,
       CASE WHEN rank <= 3 THEN '1-3' WHEN rank <= 6 THEN '4-6' ELSE '7-10' END AS band
FROM r WHERE rank <= 10"""


@uses("category_name", "product_name", SALES, PROFIT)
def product_profit_ranked(items: DataFrame) -> DataFrame:
    """Every (category, product) pair with count, revenue and profit, most profitable first.

    The global position is a row_number over the aggregated pairs, whose number
    is bounded by the product catalog, not by the item count.
    """
    agg = (items.groupBy("category_name", "product_name")
           .agg(F.count(F.lit(1)).alias("total_orders"), money_sum(SALES).alias("_s"),
                money_sum(PROFIT).alias("_p")))
    w = Window.orderBy(F.col("_p").desc_nulls_last(), F.col("category_name").asc_nulls_first(),
                       F.col("product_name").asc_nulls_first())
    return agg.select("category_name", "product_name", "total_orders",
                      round_half_up(F.col("_s")).alias("total_revenue"),
                      round_half_up(F.col("_p")).alias("total_profit"),
                      F.row_number().over(w).cast("bigint").alias("profit_rank"))


PRODUCT_PROFIT_RANKED_SQL = f"""{ITEMS_CTE}
SELECT category_name, product_name, count(*) AS total_orders,
       CAST(round(sum(CAST(sales AS DECIMAL(18,2))), 2) AS DOUBLE) AS total_revenue,
       CAST(round(sum(CAST(order_profit_per_order AS DECIMAL(18,2))), 2) AS DOUBLE) AS total_profit,
       row_number() OVER (ORDER BY sum(CAST(order_profit_per_order AS DECIMAL(18,2))) DESC NULLS LAST,
                          category_name ASC NULLS FIRST, product_name ASC NULLS FIRST) AS profit_rank
FROM items GROUP BY category_name, product_name"""


@uses("product_name", "category_name", SALES, PROFIT)
def always_profitable_products(items: DataFrame, limit: int = 10) -> DataFrame:
    """The most profitable products that never lost money and sold more than once."""
    agg = (items.groupBy("product_name", "category_name")
           .agg(F.count(F.lit(1)).alias("total_orders"), money_sum(SALES).alias("_s"),
                F.max(money(PROFIT)).alias("_max"), F.min(money(PROFIT)).alias("_min"),
                money_mean(PROFIT).alias("_avg"), money_sum(PROFIT).alias("_p"))
           .filter((F.col("_min") > 0) & (F.col("total_orders") > 1)))
    return (agg.orderBy(F.col("_p").desc_nulls_last(), F.col("product_name").asc_nulls_first(),
                        F.col("category_name").asc_nulls_first()).limit(limit)
            .select("product_name", "category_name", "total_orders",
                    to_double(F.col("_s")).alias("total_revenue"),
                    round_half_up(F.col("_max")).alias("max_profit"),
                    round_half_up(F.col("_min")).alias("min_profit"),
                    round_half_up(F.col("_avg")).alias("avg_profit"),
                    round_half_up(F.col("_p")).alias("total_profit")))


ALWAYS_PROFITABLE_PRODUCTS_SQL = f"""{ITEMS_CTE}
SELECT product_name, category_name, count(*) AS total_orders,
       CAST(sum(CAST(sales AS DECIMAL(18,2))) AS DOUBLE) AS total_revenue,
       CAST(round(max(CAST(order_profit_per_order AS DECIMAL(18,2))), 2) AS DOUBLE) AS max_profit,
       CAST(round(min(CAST(order_profit_per_order AS DECIMAL(18,2))), 2) AS DOUBLE) AS min_profit,
       {sql_money_mean('order_profit_per_order')} AS avg_profit,
       CAST(round(sum(CAST(order_profit_per_order AS DECIMAL(18,2))), 2) AS DOUBLE) AS total_profit
FROM items GROUP BY product_name, category_name
HAVING min(order_profit_per_order) > 0 AND count(*) > 1
ORDER BY sum(CAST(order_profit_per_order AS DECIMAL(18,2))) DESC NULLS LAST,
         product_name ASC NULLS FIRST, category_name ASC NULLS FIRST LIMIT 10"""


@uses("category_name", "product_name", SALES)
def top_three_products_per_category(items: DataFrame, top: int = 3) -> DataFrame:
    """Top products by revenue within each category; equal sums share a rank.

    Ranked per category after aggregation (window partitioned by category); the
    rank filter plans as a WindowGroupLimit so only the leading rows are kept.
    """
    agg = items.groupBy("category_name", "product_name").agg(money_sum(SALES).alias("_s"))
    w = Window.partitionBy("category_name").orderBy(F.col("_s").desc_nulls_last())
    return (agg.withColumn("ranking_product", F.rank().over(w).cast("int"))
            .filter(F.col("ranking_product") <= top)
            .select("category_name", "ranking_product", "product_name",
                    to_double(F.col("_s")).alias("total_revenue")))


TOP_THREE_PRODUCTS_PER_CATEGORY_SQL = f"""{ITEMS_CTE}, g AS (
  SELECT category_name, product_name, sum(CAST(sales AS DECIMAL(18,2))) AS s
  FROM items GROUP BY category_name, product_name),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY category_name ORDER BY s DESC NULLS LAST) AS INTEGER) AS rk FROM g)
SELECT category_name, rk AS ranking_product, product_name, CAST(s AS DOUBLE) AS total_revenue
FROM r WHERE rk <= 3"""


@uses("category_name", SALES)
def second_category(items: DataFrame) -> DataFrame:
    """The category or categories ranked second by rounded total revenue."""
    agg = items.groupBy("category_name").agg(F.round(money_sum(SALES), 2).alias("_r"))
    w = Window.orderBy(F.col("_r").desc_nulls_last())
    return (agg.withColumn("_rank", F.rank().over(w)).filter(F.col("_rank") == 2)
            .select("category_name", to_double(F.col("_r")).alias("total_revenue")))


SECOND_CATEGORY_SQL = f"""{ITEMS_CTE}, g AS (
  SELECT category_name, round(sum(CAST(sales AS DECIMAL(18,2))), 2) AS r FROM items GROUP BY category_name),
k AS (SELECT *, rank() OVER (ORDER BY r DESC NULLS LAST) AS rk FROM g)
SELECT category_name, CAST(r AS DOUBLE) AS total_revenue FROM k WHERE rk = 2"""


# ----------------------------------------------------------- segments and markets

@uses("customer_segment", SALES, PROFIT)
def segment_value(items: DataFrame) -> DataFrame:
    """Revenue, mean sales, profit and item count per customer segment."""
    return (items.filter(F.col("customer_segment").isNotNull()).groupBy("customer_segment")
            .agg(to_double(money_sum(SALES)).alias("total_revenue"),
                 to_double(money_mean(SALES)).alias("avg_order_value"),
                 to_double(money_sum(PROFIT)).alias("total_profit"),
                 F.count(F.lit(1)).alias("order_count")))


SEGMENT_VALUE_SQL = f"""{ITEMS_CTE}
SELECT customer_segment, CAST(sum(CAST(sales AS DECIMAL(18,2))) AS DOUBLE) AS total_revenue,
       avg(CAST(sales AS DECIMAL(18,2)))::DOUBLE AS avg_order_value,
       CAST(sum(CAST(order_profit_per_order AS DECIMAL(18,2))) AS DOUBLE) AS total_profit,
       count(*) AS order_count
FROM items WHERE customer_segment IS NOT NULL GROUP BY customer_segment"""


@uses("customer_segment", SALES, PROFIT)
def segment_share(items: DataFrame) -> DataFrame:
    """Per segment: items, revenue, profit and their percent shares of the totals."""
    agg = (items.groupBy("customer_segment")
           .agg(F.count(F.lit(1)).alias("total_orders"), money_sum(SALES).alias("_s"),
                money_sum(PROFIT).alias("_p")))
    everything = Window.partitionBy()
    return agg.select("customer_segment", "total_orders",
                      to_double(F.col("_s")).alias("total_revenue"),
                      to_double(F.col("_p")).alias("total_profit"),
                      _margin_pct(F.col("_s"), F.sum("_s").over(everything)).alias("revenue_share_pct"),
                      _margin_pct(F.col("_p"), F.sum("_p").over(everything)).alias("profit_share_pct"))


SEGMENT_SHARE_SQL = f"""{ITEMS_CTE}, g AS (
  SELECT customer_segment, count(*) AS total_orders, sum(CAST(sales AS DECIMAL(18,2))) AS s,
         sum(CAST(order_profit_per_order AS DECIMAL(18,2))) AS p
  FROM items GROUP BY customer_segment)
SELECT customer_segment, total_orders, CAST(s AS DOUBLE) AS total_revenue, CAST(p AS DOUBLE) AS total_profit,
       round(s * 100 / nullif(sum(s) OVER (), 0), 2) AS revenue_share_pct,
       round(p * 100 / nullif(sum(p) OVER (), 0), 2) AS profit_share_pct
FROM g"""


def _market_scorecard(items: DataFrame, late_literal: str) -> DataFrame:
    agg = (items.groupBy("market")
           .agg(F.count(F.lit(1)).alias("total_orders"), money_sum(SALES).alias("_s"),
                money_mean(SALES).alias("_avg"), money_sum(PROFIT).alias("_p"),
                quotient(F.sum("days_for_shipping_real"), F.count("days_for_shipping_real")).alias("_days"),
                count_where(ci_equals(STATUS, late_literal)).alias("_late")))
    w = Window.orderBy(F.col("_s").desc_nulls_last())
    return agg.select("market", "total_orders",
                      round_half_up(F.col("_s")).alias("total_revenue"),
                      round_half_up(F.col("_avg")).alias("avg_revenue"),
                      round_half_up(F.col("_p")).alias("total_margin"),
                      F.col("_days").alias("avg_shipping_days"),
                      round_half_up(count_pct(F.col("_late"), F.col("total_orders"))).alias("late_rate_pct"),
                      F.rank().over(w).cast("int").alias("revenue_rank"))


@uses("market", SALES, PROFIT, "days_for_shipping_real", STATUS)
def market_scorecard(items: DataFrame) -> DataFrame:
    """Per-market scorecard whose late rate matches the literal 'late_delivery' as
    written (an underscore: real status values never match, so the rate is 0)."""
    return _market_scorecard(items, "late_delivery")


@uses("market", SALES, PROFIT, "days_for_shipping_real", STATUS)
def market_scorecard_fixed(items: DataFrame) -> DataFrame:
    """Per-market scorecard with the late rate counting status 'late delivery' in any case."""
    return _market_scorecard(items, "late delivery")


def _market_scorecard_sql(literal: str) -> str:
    return f"""{ITEMS_CTE}
SELECT market, count(*) AS total_orders,
       CAST(round(sum(CAST(sales AS DECIMAL(18,2))), 2) AS DOUBLE) AS total_revenue,
       {sql_money_mean('sales')} AS avg_revenue,
       CAST(round(sum(CAST(order_profit_per_order AS DECIMAL(18,2))), 2) AS DOUBLE) AS total_margin,
       {sql_half_up("sum(days_for_shipping_real)", "count(days_for_shipping_real)", 2)} AS avg_shipping_days,
       {sql_half_up(f"count(*) FILTER (WHERE lower(delivery_status) = '{literal}') * 100", "count(*)", 2)} AS late_rate_pct,
       CAST(rank() OVER (ORDER BY sum(CAST(sales AS DECIMAL(18,2))) DESC NULLS LAST) AS INTEGER) AS revenue_rank
FROM items GROUP BY market"""


MARKET_SCORECARD_SQL = _market_scorecard_sql("late_delivery")
MARKET_SCORECARD_FIXED_SQL = _market_scorecard_sql("late delivery")


# --------------------------------------------------------------------- delivery

def _late_rate(items: DataFrame, dim: str, red: float, orange: float) -> DataFrame:
    return (items.filter(F.col(dim).isNotNull()).groupBy(dim)
            .agg(F.count(F.lit(1)).alias("total"), F.sum(is_late(STATUS)).cast("bigint").alias("late"))
            .withColumn("late_pct", round_half_up(count_pct(F.col("late"), F.col("total")), 1))
            .withColumn("band", F.when(F.col("late_pct") > red, "red")
                        .when(F.col("late_pct") > orange, "orange").otherwise("green")))


@uses("shipping_mode", STATUS)
def late_rate_by_ship_mode(items: DataFrame, red: float = 50.0, orange: float = 30.0) -> DataFrame:
    """Late-delivery rate per shipping mode with a red/orange/green band."""
    return _late_rate(items, "shipping_mode", red, orange)


@uses("market", STATUS)
def late_rate_by_market(items: DataFrame, red: float = 55.0, orange: float = 45.0) -> DataFrame:
    """Late-delivery rate per market with a red/orange/green band."""
    return _late_rate(items, "market", red, orange)


def _late_rate_sql(dim: str, red: float, orange: float) -> str:
    return f"""{ITEMS_CTE}, g AS (
  SELECT {dim}, count(*) AS total,
         CAST(sum(CASE WHEN coalesce(contains(lower(delivery_status), 'late'), false) THEN 1 ELSE 0 END) AS BIGINT) AS late
  FROM items WHERE {dim} IS NOT NULL GROUP BY {dim})
SELECT {dim}, total, late, {sql_half_up("late * 100", "total", 1)} AS late_pct,
       CASE WHEN {sql_half_up("late * 100", "total", 1)} > {red} THEN 'red'
            WHEN {sql_half_up("late * 100", "total", 1)} > {orange} THEN 'orange' ELSE 'green' END AS band
FROM g"""


LATE_RATE_BY_SHIP_MODE_SQL = _late_rate_sql("shipping_mode", 50, 30)
LATE_RATE_BY_MARKET_SQL = _late_rate_sql("market", 55, 45)


@uses("shipping_mode", STATUS)
def late_by_mode_sql(items: DataFrame) -> DataFrame:
    """Item count, late items (status equal to 'late delivery', any case) and late percent per mode."""
    return (items.groupBy("shipping_mode")
            .agg(F.count(F.lit(1)).alias("total_orders"),
                 count_where(ci_equals(STATUS, "late delivery")).alias("late_orders"))
            .withColumn("late_orders_pct", round_half_up(count_pct(F.col("late_orders"), F.col("total_orders")))))


LATE_BY_MODE_SQL_SQL = f"""{ITEMS_CTE}
SELECT shipping_mode, count(*) AS total_orders,
       count(*) FILTER (WHERE lower(delivery_status) = 'late delivery') AS late_orders,
       {sql_half_up("count(*) FILTER (WHERE lower(delivery_status) = 'late delivery') * 100", "count(*)", 2)} AS late_orders_pct
FROM items GROUP BY shipping_mode"""


@uses(STATUS)
def late_vs_on_time(items: DataFrame) -> DataFrame:
    """Number of items delivered late versus not late."""
    return items.groupBy(is_late(STATUS).alias("is_late_delivery")).agg(F.count(F.lit(1)).alias("item_count"))


LATE_VS_ON_TIME_SQL = f"""{ITEMS_CTE}
SELECT CAST(coalesce(contains(lower(delivery_status), 'late'), false) AS INTEGER) AS is_late_delivery,
       count(*) AS item_count
FROM items GROUP BY 1"""


@uses("order_region", STATUS)
def region_delays(items: DataFrame) -> DataFrame:
    """Items and late items per order region, most delays first."""
    agg = (items.groupBy("order_region")
           .agg(F.count(F.lit(1)).alias("total_orders"),
                F.sum(is_late(STATUS)).cast("bigint").alias("delayed_orders")))
    w = Window.orderBy(F.col("delayed_orders").desc_nulls_last(), F.col("order_region").asc_nulls_first())
    return agg.withColumn("delay_rank", F.row_number().over(w).cast("int"))


REGION_DELAYS_SQL = f"""{ITEMS_CTE}
SELECT order_region, count(*) AS total_orders,
       CAST(sum(CAST(coalesce(contains(lower(delivery_status), 'late'), false) AS INTEGER)) AS BIGINT) AS delayed_orders,
       CAST(row_number() OVER (ORDER BY sum(CAST(coalesce(contains(lower(delivery_status), 'late'), false) AS INTEGER))
                                 DESC NULLS LAST, order_region ASC NULLS FIRST) AS INTEGER) AS delay_rank
FROM items GROUP BY order_region"""


@uses(STATUS)
def delivery_status_split(items: DataFrame) -> DataFrame:
    """Item count and percent share (1 decimal) per delivery status."""
    agg = (items.filter(F.col(STATUS).isNotNull()).groupBy(STATUS)
           .agg(F.count(F.lit(1)).alias("item_count")))
    return agg.withColumn("share_pct", round_half_up(
        count_pct(F.col("item_count"), F.sum("item_count").over(Window.partitionBy())), 1))


DELIVERY_STATUS_SPLIT_SQL = f"""{ITEMS_CTE}
SELECT delivery_status, count(*) AS item_count,
       {sql_half_up("count(*) * 100", "sum(count(*)) OVER ()", 1)} AS share_pct
FROM items WHERE delivery_status IS NOT NULL GROUP BY delivery_status"""


@uses("shipping_mode", "order_date_dateorders", "shipping_date_dateorders")
def lead_time_by_mode(items: DataFrame) -> DataFrame:
    """Mean order-to-ship lead time in whole calendar days per shipping mode."""
    lead = F.datediff(F.to_date("shipping_date_dateorders"), F.to_date("order_date_dateorders"))
    return items.groupBy("shipping_mode").agg(F.avg(lead).cast("double").alias("avg_lead_time"))


LEAD_TIME_BY_MODE_SQL = f"""{ITEMS_CTE}
SELECT shipping_mode,
       avg(date_diff('day', CAST(order_date_dateorders AS DATE), CAST(shipping_date_dateorders AS DATE)))::DOUBLE
         AS avg_lead_time
FROM items GROUP BY shipping_mode"""


def _delivery_performance(items: DataFrame, bands) -> DataFrame:
    gap = F.col("_gap")
    label = None
    for name, upper in bands:
        if upper is None:
            label = label.otherwise(name)
        elif label is None:
            label = F.when(gap <= upper, name)
        else:
            label = label.when(gap <= upper, name)
    agg = (items.select(delivery_gap().alias("_gap")).filter(F.col("_gap").isNotNull())
           .select(label.alias("delivery_performance"), F.abs("_gap").alias("_abs"))
           .groupBy("delivery_performance")
           .agg(F.count(F.lit(1)).alias("order_count"),
                F.sum("_abs").cast("decimal(20,0)").alias("_abs_sum")))
    return agg.select("delivery_performance", "order_count",
                      round_half_up(count_pct(F.col("order_count"),
                                              F.sum("order_count").over(Window.partitionBy()))).alias("pct_of_total"),
                      round_half_up(ratio(F.col("_abs_sum"), F.col("order_count").cast("decimal(20,0)")), 1)
                      .alias("avg_days_variance"))


@uses("days_for_shipping_real", "days_for_shipment_scheduled")
def delivery_performance_4(items: DataFrame) -> DataFrame:
    """Delivery-gap distribution over early / on time / slightly / very delayed."""
    return _delivery_performance(items, DELIVERY_BANDS_4)


@uses("days_for_shipping_real", "days_for_shipment_scheduled")
def delivery_performance_5(items: DataFrame) -> DataFrame:
    """Delivery-gap distribution over five numbered bands from early to very late."""
    return _delivery_performance(items, DELIVERY_BANDS_5)


def _delivery_performance_sql(bands) -> str:
    cases = " ".join(f"WHEN gap <= {u} THEN '{n}'" for n, u in bands if u is not None)
    last = [n for n, u in bands if u is None][0]
    return f"""{ITEMS_CTE}, g AS (
  SELECT days_for_shipping_real - days_for_shipment_scheduled AS gap FROM items)
SELECT CASE {cases} ELSE '{last}' END AS delivery_performance, count(*) AS order_count,
       {sql_half_up("count(*) * 100", "sum(count(*)) OVER ()", 2)} AS pct_of_total,
       round(CAST(sum(abs(gap)) AS DECIMAL(20,0)) / count(*), 1) AS avg_days_variance
FROM g WHERE gap IS NOT NULL GROUP BY 1"""


DELIVERY_PERFORMANCE_4_SQL = _delivery_performance_sql(DELIVERY_BANDS_4)
DELIVERY_PERFORMANCE_5_SQL = _delivery_performance_sql(DELIVERY_BANDS_5)


# --------------------------------------------------------------------- discounts

def _discount_bucket(rate):
    e = None
    for name, upper in DISCOUNT_BUCKETS:
        cond = rate == upper if upper == 0.0 else rate <= upper
        e = F.when(cond, name) if e is None else e.when(cond, name)
    return e.otherwise(DISCOUNT_TOP_BUCKET)


def _discount_impact(items: DataFrame, as_written: bool) -> DataFrame:
    agg = (items.groupBy(_discount_bucket(F.col("order_item_discount_rate")).alias("discount_bucket"))
           .agg(F.count(F.lit(1)).alias("total_orders"), money_mean(SALES).alias("_avg_s"),
                money_mean(PROFIT).alias("_avg_p"), money_sum(SALES).alias("_s"),
                money_sum(PROFIT).alias("_p"), F.count(PROFIT).cast("decimal(12,0)").alias("_n_p"),
                count_where(F.col(PROFIT) < 0).alias("loss_orders")))
    # The mean profit is the sum over the number of profits, which goes below the line.
    margin = _margin_pct(F.col("_p"), F.col("_s") * F.col("_n_p") if as_written else F.col("_s"))
    return agg.select("discount_bucket", "total_orders",
                      round_half_up(F.col("_avg_s")).alias("avg_revenue"),
                      round_half_up(F.col("_avg_p")).alias("avg_profit"),
                      margin.alias("avg_margin_pct"), "loss_orders",
                      round_half_up(count_pct(F.col("loss_orders"), F.col("total_orders"))).alias("loss_order_pct"))


@uses("order_item_discount_rate", SALES, PROFIT)
def discount_impact(items: DataFrame) -> DataFrame:
    """Per discount bucket: revenue, profit and loss share, with the margin ratio as
    written (mean profit over total sales)."""
    return _discount_impact(items, as_written=True)


@uses("order_item_discount_rate", SALES, PROFIT)
def discount_impact_fixed(items: DataFrame) -> DataFrame:
    """Per discount bucket, with margin = total profit / total sales × 100."""
    return _discount_impact(items, as_written=False)


def _discount_impact_sql(as_written: bool) -> str:
    num = ("avg(CAST(order_profit_per_order AS DECIMAL(18,2)))" if as_written
           else "sum(CAST(order_profit_per_order AS DECIMAL(18,2)))")
    return f"""{ITEMS_CTE}
SELECT CASE WHEN order_item_discount_rate = 0 THEN '1. No Discount'
            WHEN order_item_discount_rate <= 0.05 THEN '2. Low (1-5%)'
            WHEN order_item_discount_rate <= 0.10 THEN '3. Medium (6-10%)'
            WHEN order_item_discount_rate <= 0.20 THEN '4. High (11-20%)'
            ELSE '5. Very High (20%)' END AS discount_bucket,
       count(*) AS total_orders,
       {sql_money_mean('sales')} AS avg_revenue,
       {sql_money_mean('order_profit_per_order')} AS avg_profit,
       round({num} * 100 / nullif(sum(CAST(sales AS DECIMAL(18,2))), 0), 2) AS avg_margin_pct,
       count(*) FILTER (WHERE order_profit_per_order < 0) AS loss_orders,
       {sql_half_up("count(*) FILTER (WHERE order_profit_per_order < 0) * 100", "count(*)", 2)} AS loss_order_pct
FROM items GROUP BY 1"""


DISCOUNT_IMPACT_SQL = _discount_impact_sql(True)
DISCOUNT_IMPACT_FIXED_SQL = _discount_impact_sql(False)
