"""Report jobs: ``job(spark, base_dir) -> DataFrame`` for every report.

Each job reads ``order_items`` under ``base_dir``, projects the columns its
operator uses, keeps one copy of repeated rows and runs the operator. Catalyst
pushes the projection into the Parquet scan, so a report reads only its columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.functions.features import order_item_features as _features
from orderlens.operators import churn, churn_risk, customers, demand, drivers, kpis, margins, profiling, promises, retention, risk, trends
from orderlens.sources.tables import items, read_order_export, read_order_items, read_product_catalog


def _run(op, spark: SparkSession, base_dir: str, **kwargs) -> DataFrame:
    return op(items(spark, base_dir, op.columns), **kwargs)


def business_totals(spark, base_dir): return _run(kpis.business_totals, spark, base_dir)
def above_avg_sales_orders(spark, base_dir): return _run(kpis.above_avg_sales_orders, spark, base_dir)
def above_avg_profit_orders(spark, base_dir): return _run(kpis.above_avg_profit_orders, spark, base_dir)
def loss_orders(spark, base_dir): return _run(kpis.loss_orders, spark, base_dir)
def top_decile_orders(spark, base_dir): return _run(kpis.top_decile_orders, spark, base_dir)
def category_value(spark, base_dir): return _run(kpis.category_value, spark, base_dir)
def category_value_fixed(spark, base_dir): return _run(kpis.category_value_fixed, spark, base_dir)
def category_revenue_margin(spark, base_dir): return _run(kpis.category_revenue_margin, spark, base_dir)
def category_profit_per_order(spark, base_dir): return _run(kpis.category_profit_per_order, spark, base_dir)
def category_margin_fixed(spark, base_dir): return _run(kpis.category_margin_fixed, spark, base_dir)
def highest_avg_sales_category(spark, base_dir): return _run(kpis.highest_avg_sales_category, spark, base_dir)
def fraud_by_category(spark, base_dir): return _run(kpis.fraud_by_category, spark, base_dir)
def top_five_products_by_sales(spark, base_dir): return _run(kpis.top_five_products_by_sales, spark, base_dir)
def top_products_by_profit(spark, base_dir): return _run(kpis.top_products_by_profit, spark, base_dir)
def product_profit_ranked(spark, base_dir): return _run(kpis.product_profit_ranked, spark, base_dir)
def always_profitable_products(spark, base_dir): return _run(kpis.always_profitable_products, spark, base_dir)
def top_three_products_per_category(spark, base_dir):
    return _run(kpis.top_three_products_per_category, spark, base_dir)
def second_category(spark, base_dir): return _run(kpis.second_category, spark, base_dir)
def segment_value(spark, base_dir): return _run(kpis.segment_value, spark, base_dir)
def segment_share(spark, base_dir): return _run(kpis.segment_share, spark, base_dir)
def market_scorecard(spark, base_dir): return _run(kpis.market_scorecard, spark, base_dir)
def market_scorecard_fixed(spark, base_dir): return _run(kpis.market_scorecard_fixed, spark, base_dir)
def late_rate_by_ship_mode(spark, base_dir): return _run(kpis.late_rate_by_ship_mode, spark, base_dir)
def late_rate_by_market(spark, base_dir): return _run(kpis.late_rate_by_market, spark, base_dir)
def late_by_mode_sql(spark, base_dir): return _run(kpis.late_by_mode_sql, spark, base_dir)
def late_vs_on_time(spark, base_dir): return _run(kpis.late_vs_on_time, spark, base_dir)
def region_delays(spark, base_dir): return _run(kpis.region_delays, spark, base_dir)
def delivery_status_split(spark, base_dir): return _run(kpis.delivery_status_split, spark, base_dir)
def lead_time_by_mode(spark, base_dir): return _run(kpis.lead_time_by_mode, spark, base_dir)
def delivery_promises(spark, base_dir): return _run(promises.delivery_promises, spark, base_dir)
def delivery_performance_4(spark, base_dir): return _run(kpis.delivery_performance_4, spark, base_dir)
def delivery_performance_5(spark, base_dir): return _run(kpis.delivery_performance_5, spark, base_dir)
def discount_impact(spark, base_dir): return _run(kpis.discount_impact, spark, base_dir)
def discount_impact_fixed(spark, base_dir): return _run(kpis.discount_impact_fixed, spark, base_dir)

def monthly_revenue(spark, base_dir): return _run(trends.monthly_revenue, spark, base_dir)
def monthly_extremes(spark, base_dir): return _run(trends.monthly_extremes, spark, base_dir)
def monthly_trend(spark, base_dir): return _run(trends.monthly_trend, spark, base_dir)
def running_revenue(spark, base_dir): return _run(trends.running_revenue, spark, base_dir)
def mom_revenue(spark, base_dir): return _run(trends.mom_revenue, spark, base_dir)
def revenue_change_drivers(spark, base_dir): return _run(drivers.revenue_change_drivers, spark, base_dir)
def moving_avg_3m(spark, base_dir): return _run(trends.moving_avg_3m, spark, base_dir)
def moving_avg_3m_fixed(spark, base_dir): return _run(trends.moving_avg_3m_fixed, spark, base_dir)
def yoy_delivery(spark, base_dir): return _run(trends.yoy_delivery, spark, base_dir)
def monthly_market_kpis(spark, base_dir): return _run(trends.monthly_market_kpis, spark, base_dir)

def customer_rfm(spark, base_dir): return _run(customers.customer_rfm, spark, base_dir)
def cross_sell_pairs(spark, base_dir):
    return customers.cross_sell_pairs(read_order_items(spark, base_dir), read_product_catalog(spark, base_dir))
def margin_drivers(spark, base_dir): return _run(margins.margin_drivers, spark, base_dir)
def churned_customers(spark, base_dir): return _run(churn.churned_customers, spark, base_dir)
def churn_by_year(spark, base_dir): return _run(churn.churn_by_year, spark, base_dir)
def customer_churn_scores(spark, base_dir): return churn_risk.customer_churn_scores(read_order_items(spark, base_dir))
def customer_churn_quality(spark, base_dir): return churn_risk.customer_churn_quality(read_order_items(spark, base_dir))
def product_demand_forecast(spark, base_dir): return _run(demand.product_demand_forecast, spark, base_dir)
def product_demand_quality(spark, base_dir): return _run(demand.product_demand_quality, spark, base_dir)
def repeat_purchase_curves(spark, base_dir): return retention.repeat_purchase_curves(read_order_items(spark, base_dir))


# ------------------------------------------------------------------ profiling

def late_delivery_risk_scores(spark, base_dir): return _run(risk.late_delivery_risk_scores, spark, base_dir)
def late_delivery_risk_quality(spark, base_dir): return _run(risk.late_delivery_risk_quality, spark, base_dir)


def schema_report(spark, base_dir):
    return profiling.schema_report({"order_items": read_order_items(spark, base_dir),
                                    "order_export": read_order_export(spark, base_dir)})


def missing_report(spark, base_dir): return profiling.missing_report(read_order_items(spark, base_dir))


def duplicate_count(spark, base_dir):
    return profiling.duplicate_count({"order_items": read_order_items(spark, base_dir),
                                      "order_export": read_order_export(spark, base_dir)})


def load_sanity_checks(spark, base_dir): return profiling.load_sanity_checks(read_order_items(spark, base_dir))
def rows_missing_dates(spark, base_dir): return _run(profiling.rows_missing_dates, spark, base_dir)
def distinct_counts_approx(spark, base_dir):
    return profiling.distinct_counts_approx(read_order_items(spark, base_dir))


def describe_numeric(spark, base_dir):
    df = read_order_items(spark, base_dir)
    return profiling.describe_numeric(items(spark, base_dir, profiling.numeric_columns(df)),
                                      profiling.numeric_columns(df))


def category_counts(spark, base_dir):
    return profiling.category_counts(items(spark, base_dir, profiling.CATEGORY_COLUMNS))


def metric_distribution(spark, base_dir): return _run(profiling.metric_distribution, spark, base_dir)
def metric_histogram(spark, base_dir): return _run(profiling.metric_histogram, spark, base_dir)
def metric_box_stats(spark, base_dir): return _run(profiling.metric_box_stats, spark, base_dir)
def metric_kde(spark, base_dir): return _run(profiling.metric_kde, spark, base_dir)
def metric_quantiles_approx(spark, base_dir): return _run(profiling.metric_quantiles_approx, spark, base_dir)

# The analysis columns the reports expect in the feature table, in check order.
ANALYSIS_COLUMNS = ("sales", "order_profit_per_order", "profit_margin_pct", "is_late_delivery",
                    "delivery_gap_days", "order_year", "order_month", "category_name", "shipping_mode",
                    "customer_segment", "market", "order_size_tier")


def column_presence(spark, base_dir):
    return profiling.column_presence(_features(read_order_items(spark, base_dir)), ANALYSIS_COLUMNS)


def order_item_features(spark, base_dir):
    """The de-duplicated order items with the nine derived feature columns."""
    return _features(items(spark, base_dir))
