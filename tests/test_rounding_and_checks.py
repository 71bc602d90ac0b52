"""Results worked out by hand: rounding, catalog faults, missed ranks, report suites and pushed filters."""

import datetime
import json

import pytest
from pyspark.sql import functions as F

from orderlens.operators import catalog, churn, kpis
from orderlens.plans import reports, suites
from orderlens.functions.columns import quotient


@pytest.mark.parametrize("num, den, digits, scale, expected", [
    (1234499.96, 10000000.00, 2, 100, 12.34), (300496, 100000, 2, 1, 3.0), (-1, 8, 2, 1, -0.13), (1, 8, 2, 1, 0.13), (5, 0, 2, 1, None), (0, 3, 1, 100, 0.0)])
def test_quotients_are_rounded_once(spark, num, den, digits, scale, expected):
    money = lambda x: F.lit(x).cast("decimal(28,2)")
    assert spark.range(1).select(quotient(money(num), money(den), digits, scale)).first()[0] == expected


def test_margin_just_below_half_a_cent_is_rounded_down(spark):
    items = spark.createDataFrame([(10000000.0, 1234499.96, "a", "EU", 3, "x")],
                                  "sales double, order_profit_per_order double, category_name string, market string, days_for_shipping_real int, delivery_status string")
    assert kpis.business_totals(items).first().margin_pct == 12.34
    assert kpis.category_value(items).first().margin_pct == 12.34
    assert kpis.market_scorecard(items).first().avg_shipping_days == 3.0


def test_catalog_check_reports_unknown_products_and_changed_prices(spark):
    item = "order_item_id long, product_card_id long, category_id long, category_name string, department_id long, department_name string, product_name string, product_price double"
    items = spark.createDataFrame([(1, 7, 1, "c", 2, "d", "p", 9.5), (2, 8, 1, "c", 2, "d", "p", 9.5), (3, 9, 1, "c", 2, "d", "p", 9.5)], item)
    products = spark.createDataFrame([(7, 1, "c", 2, "d", "p", 9.5), (8, 1, "c", 2, "d", "p", 10.0)], item.replace("order_item_id long, ", "").replace("category_id", "product_category_id"))
    rows = sorted(tuple(r)[:3] for r in catalog.item_catalog_check(items, products).collect())
    assert rows == [(2, 8, "product_price"), (3, 9, "unknown_product")]


def test_suites_hold_the_rows_of_each_report(spark, sf_dir):
    found = {}
    for row in suites.sql_report_suite(spark, sf_dir).collect():
        found.setdefault(row.report, []).append(json.loads(row.row))
    assert len(found) > 30
    assert found["business_totals"] == [reports.business_totals(spark, sf_dir).first().asDict()]
    by_market = lambda rows: sorted(rows, key=lambda r: r["market"])
    assert by_market(found["market_scorecard"]) == by_market([r.asDict() for r in reports.market_scorecard(spark, sf_dir).collect()])


def test_churn_reads_only_the_years_it_needs(spark, tmp_path):
    spark.conf.set("spark.sql.maxMetadataStringLength", 1000)
    at = datetime.datetime
    rows = [(1, 10, at(2022, 1, 1)), (2, 11, at(2022, 12, 31, 23, 59)), (2, 12, at(2023, 1, 1)), (3, 13, at(2021, 12, 31, 23, 59)), (4, 14, None)]
    spark.createDataFrame(rows, "customer_id long, order_id long, order_date_dateorders timestamp_ntz").write.parquet(str(tmp_path / "items"))
    found = churn.churned_customers(spark.read.parquet(str(tmp_path / "items")))
    assert [tuple(r) for r in found.collect()] == [(1, 10, 2022)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(order_date_dateorders,2022-01-01" in plan and "LessThan(order_date_dateorders,2023-01-01" in plan
