"""Report suites: every exploratory or SQL-style report from one clean item table.

The clean table (order items with repeated rows kept once) is built once and its
lineage cut (checkpoint in the cluster's checkpoint directory, else persisted),
so the thirty-odd reports read it instead of each re-scanning and re-shuffling the
source. ``*_job`` variants write every report under an output directory.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators import churn, kpis, profiling, stats, trends
from orderlens.sources.sinks import checkpoint_or_persist, new_version, write_table
from orderlens.sources.tables import read_order_items, unique_items

EDA_REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "metric_distribution": profiling.metric_distribution,
    "metric_histogram": profiling.metric_histogram,
    "metric_box_stats": profiling.metric_box_stats,
    "metric_kde": profiling.metric_kde,
    "category_counts": profiling.category_counts,
    "category_revenue_margin": kpis.category_revenue_margin,
    "late_rate_by_ship_mode": kpis.late_rate_by_ship_mode,
    "monthly_revenue": trends.monthly_revenue,
    "monthly_extremes": trends.monthly_extremes,
    "top_products_by_profit": kpis.top_products_by_profit,
    "segment_value": kpis.segment_value,
    "delivery_status_split": kpis.delivery_status_split,
    "late_rate_by_market": kpis.late_rate_by_market,
    "discount_margin_regression": stats.discount_margin_regression,
    "discount_margin_trend_line": stats.discount_margin_trend_line,
    "discount_margin_sample": stats.discount_margin_sample,
}

SQL_REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "rows_missing_dates": profiling.rows_missing_dates,
    "business_totals": kpis.business_totals,
    "category_value": kpis.category_value,
    "category_value_fixed": kpis.category_value_fixed,
    "top_five_products_by_sales": kpis.top_five_products_by_sales,
    "lead_time_by_mode": kpis.lead_time_by_mode,
    "late_by_mode_sql": kpis.late_by_mode_sql,
    "monthly_trend": trends.monthly_trend,
    "product_profit_ranked": kpis.product_profit_ranked,
    "discount_impact": kpis.discount_impact,
    "discount_impact_fixed": kpis.discount_impact_fixed,
    "market_scorecard": kpis.market_scorecard,
    "market_scorecard_fixed": kpis.market_scorecard_fixed,
    "above_avg_sales_orders": kpis.above_avg_sales_orders,
    "above_avg_profit_orders": kpis.above_avg_profit_orders,
    "category_profit_per_order": kpis.category_profit_per_order,
    "category_margin_fixed": kpis.category_margin_fixed,
    "late_vs_on_time": kpis.late_vs_on_time,
    "region_delays": kpis.region_delays,
    "highest_avg_sales_category": kpis.highest_avg_sales_category,
    "top_decile_orders": kpis.top_decile_orders,
    "loss_orders": kpis.loss_orders,
    "segment_share": kpis.segment_share,
    "fraud_by_category": kpis.fraud_by_category,
    "running_revenue": trends.running_revenue,
    "delivery_performance_4": kpis.delivery_performance_4,
    "delivery_performance_5": kpis.delivery_performance_5,
    "top_three_products_per_category": kpis.top_three_products_per_category,
    "mom_revenue": trends.mom_revenue,
    "yoy_delivery": trends.yoy_delivery,
    "churned_customers": churn.churned_customers,
    "churn_by_year": churn.churn_by_year,
    "moving_avg_3m": trends.moving_avg_3m,
    "moving_avg_3m_fixed": trends.moving_avg_3m_fixed,
    "second_category": kpis.second_category,
    "always_profitable_products": kpis.always_profitable_products,
    "monthly_market_kpis": trends.monthly_market_kpis,
}


def _needed(reports: dict[str, Callable]) -> list[str]:
    cols: dict[str, None] = {}
    for op in reports.values():
        for c in getattr(op, "columns", ()):
            cols[c] = None
    cols.update({c: None for c in profiling.CATEGORY_COLUMNS if "category_counts" in reports})
    return list(cols)


def clean_items(spark: SparkSession, base_dir: str, reports: dict[str, Callable]) -> DataFrame:
    """The de-duplicated items, projected to the columns the reports read, with
    lineage cut so that every report reuses them."""
    raw = read_order_items(spark, base_dir)
    return checkpoint_or_persist(unique_items(raw, _needed(reports)))


def run_reports(items: DataFrame, reports: dict[str, Callable]) -> dict[str, DataFrame]:
    return {name: op(items) for name, op in reports.items()}


def _together(results: dict[str, DataFrame]) -> DataFrame:
    """All rows of all reports: the report's name and the row as a JSON object, nulls included."""
    parts = [df.select(F.lit(name).alias("report"), F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("row"))
             for name, df in results.items()]
    return functools.reduce(DataFrame.union, parts)


def eda_reports(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    return run_reports(clean_items(spark, base_dir, EDA_REPORTS), EDA_REPORTS)


def sql_reports(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    results = run_reports(clean_items(spark, base_dir, SQL_REPORTS), SQL_REPORTS)
    results["load_sanity_checks"] = profiling.load_sanity_checks(read_order_items(spark, base_dir))
    return results


def eda_report_suite(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every exploratory report; returns (report, row), each row as JSON."""
    return _together(eda_reports(spark, base_dir))


def sql_report_suite(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every SQL-style report; returns (report, row), each row as JSON."""
    return _together(sql_reports(spark, base_dir))


def write_reports(spark: SparkSession, results: dict[str, DataFrame], out_dir: str) -> dict[str, str]:
    """Write every report as a table of a new version of ``out_dir``; returns their paths."""
    with new_version(spark, out_dir) as folder:
        return {name: write_table(df, f"{folder}/{name}") for name, df in results.items()}


def eda_report_job(spark: SparkSession, base_dir: str, out_dir: str) -> dict[str, str]:
    return write_reports(spark, eda_reports(spark, base_dir), out_dir)


def sql_report_job(spark: SparkSession, base_dir: str, out_dir: str) -> dict[str, str]:
    return write_reports(spark, sql_reports(spark, base_dir), out_dir)
