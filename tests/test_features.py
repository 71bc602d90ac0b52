"""Derived features, literals and edge rows of the reports, on small built rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from orderlens.functions.columns import ci_equals
from orderlens.functions.features import is_late, order_item_features, profit_margin_pct, size_tier
from orderlens.operators import churn, kpis, trends
from orderlens.sources.export import normalise_column_name, normalised_names

ITEM_DDL = ("order_item_id bigint, order_id bigint, customer_id bigint, category_name string, "
            "product_name string, sales double, order_profit_per_order double, "
            "order_item_discount_rate double, delivery_status string, order_status string, "
            "days_for_shipping_real int, days_for_shipment_scheduled int, order_date_dateorders timestamp_ntz")
FIELDS = [f.split()[0] for f in ITEM_DDL.split(", ")]


def make_items(spark, rows):
    """Rows as dicts; missing fields are null. Ids default to the row position."""
    out = []
    for i, r in enumerate(rows):
        r = {"order_item_id": i + 1, **r}
        out.append(tuple(r.get(f) for f in FIELDS))
    return spark.createDataFrame(out, ITEM_DDL)


def test_size_tier_bounds_are_right_closed(spark):
    vals = [-1.0, 0.0, 50.0, 50.01, 200.0, 500.0, 500.01, None]
    df = spark.createDataFrame([(v,) for v in vals], "sales double")
    got = [r[0] for r in df.select(size_tier("sales")).collect()]
    assert got == [None, "Small (<$50)", "Small (<$50)", "Medium ($50-200)", "Medium ($50-200)",
                   "Large ($200-500)", "Enterprise ($500+)", None]


def test_profit_margin_is_null_for_zero_sales_and_rounds_half_up(spark):
    df = spark.createDataFrame([(5.0, 0.0), (100.0, 200.0), (0.01, 8.0), (-0.01, 8.0), (1.0, None)],
                               "order_profit_per_order double, sales double")
    got = [r[0] for r in df.select(profit_margin_pct()).collect()]
    assert got == [None, 50.0, 0.13, -0.13, None]


def test_late_flag_and_case_insensitive_literal(spark):
    vals = ["Late delivery", "LATE DELIVERY", "Late_delivery", " Late delivery", None, "Shipping on time"]
    df = spark.createDataFrame([(v,) for v in vals], "delivery_status string")
    rows = df.select(is_late().alias("late"), ci_equals("delivery_status", "late delivery").alias("eq")).collect()
    assert [r.late for r in rows] == [1, 1, 1, 1, 0, 0]
    assert [r.eq for r in rows] == [True, True, False, False, None, False]


def test_calendar_features(spark):
    df = spark.createDataFrame([(dt.datetime(2023, 1, 4, 15, 42), 6, 4, "Late delivery", 10.0, 200.0)],
                               "order_date_dateorders timestamp_ntz, days_for_shipping_real int, "
                               "days_for_shipment_scheduled int, delivery_status string, "
                               "order_profit_per_order double, sales double")
    r = order_item_features(df).collect()[0]
    assert (r.order_year, r.order_month, r.order_month_name, r.order_quarter, r.order_dayofweek) == \
        (2023, 1, "Jan", 1, "Wednesday")
    assert (r.delivery_gap_days, r.profit_margin_pct, r.is_late_delivery, r.order_size_tier) == \
        (2, 5.0, 1, "Medium ($50-200)")


@pytest.mark.parametrize("src,dst", [
    ("a   b", "a__b"), ("X (Y)", "x_y"), (" p/q-r.s ", "p_q_rs"),
    ("Days for shipping (real)", "days_for_shipping_real"), ("order date (DateOrders)", "order_date_dateorders"),
    ("a___b", "a__b"),
])
def test_normalise_column_name(src, dst):
    assert normalise_column_name(src) == dst


def test_normalised_names_fail_on_collision():
    with pytest.raises(ValueError):
        normalised_names(["Order Id", "order_id"])


def test_discount_buckets(spark):
    rates = [0.0, 0.05, 0.0501, 0.10, 0.20, 0.21, None]
    df = make_items(spark, [{"order_item_discount_rate": r, "sales": 10.0, "order_profit_per_order": 1.0}
                            for r in rates])
    got = {r.discount_bucket: r.total_orders for r in kpis.discount_impact(df).collect()}
    assert got == {"1. No Discount": 1, "2. Low (1-5%)": 1, "3. Medium (6-10%)": 2, "4. High (11-20%)": 1,
                   "5. Very High (20%)": 2}


def test_delivery_bands(spark):
    pairs = [(3, 4), (4, 4), (6, 4), (7, 4), (9, 4), (10, 4), (None, 4)]
    df = make_items(spark, [{"days_for_shipping_real": a, "days_for_shipment_scheduled": b} for a, b in pairs])
    got = {r.delivery_performance: r.order_count for r in kpis.delivery_performance_5(df).collect()}
    assert got == {"1. Early": 1, "2. Exactly On Time": 1, "3. Slightly Late (1-2 days)": 1,
                   "4. Moderately Late (3-5 days)": 2, "5. Very Late (6+ days)": 1}
    four = {r.delivery_performance: (r.order_count, r.pct_of_total) for r in kpis.delivery_performance_4(df).collect()}
    assert sum(c for c, _ in four.values()) == 6
    assert four["very_delayed"] == (3, 50.0)


def test_mom_first_month_declining_and_equal_months_flat(spark):
    d = dt.datetime
    df = make_items(spark, [{"order_date_dateorders": d(2022, 1, 5), "sales": 10.0, "order_profit_per_order": 1.0},
                            {"order_date_dateorders": d(2022, 2, 5), "sales": 10.0, "order_profit_per_order": 1.0},
                            {"order_date_dateorders": d(2022, 3, 5), "sales": 12.0, "order_profit_per_order": 1.0},
                            {"order_date_dateorders": None, "sales": 99.0, "order_profit_per_order": 1.0}])
    got = [r.trend for r in trends.mom_revenue(df).orderBy("order_year", "order_month").collect()]
    assert got == ["Declining", "Flat", "Growing"]


def test_churn_not_in_semantics(spark):
    d = dt.datetime
    rows = [{"customer_id": 1, "order_id": 10, "order_date_dateorders": d(2022, 3, 1)},
            {"customer_id": 2, "order_id": 11, "order_date_dateorders": d(2022, 3, 1)},
            {"customer_id": None, "order_id": 12, "order_date_dateorders": d(2022, 3, 1)},
            {"customer_id": 2, "order_id": 13, "order_date_dateorders": d(2023, 3, 1)}]
    got = [tuple(r) for r in churn.churned_customers(make_items(spark, rows)).collect()]
    assert got == [(1, 10, 2022)]
    with_null = rows + [{"customer_id": None, "order_id": 14, "order_date_dateorders": d(2023, 5, 1)}]
    assert churn.churned_customers(make_items(spark, with_null)).count() == 0
    by_year = churn.churn_by_year(make_items(spark, rows)).collect()
    assert [(r.order_year, r.active_customers, r.churned_customers, r.churn_pct) for r in by_year] == \
        [(2022, 2, 1, 50.0)]


def test_second_category_ties(spark):
    tie_first = make_items(spark, [{"category_name": c, "sales": s} for c, s in [("a", 5.0), ("b", 5.0), ("c", 1.0)]])
    assert kpis.second_category(tie_first).count() == 0
    tie_second = make_items(spark, [{"category_name": c, "sales": s}
                                    for c, s in [("a", 9.0), ("b", 5.0), ("c", 5.0), ("d", 1.0)]])
    assert sorted(r.category_name for r in kpis.second_category(tie_second).collect()) == ["b", "c"]


def test_top_three_per_category_keeps_ties(spark):
    rows = [{"category_name": "x", "product_name": p, "sales": s}
            for p, s in [("p1", 9.0), ("p2", 8.0), ("p3", 7.0), ("p4", 7.0), ("p5", 1.0)]]
    got = kpis.top_three_products_per_category(make_items(spark, rows)).collect()
    assert sorted((r.product_name, r.ranking_product) for r in got) == [("p1", 1), ("p2", 2), ("p3", 3), ("p4", 3)]


def test_market_scorecard_literal_as_written_never_matches(spark):
    rows = [{"sales": 10.0, "order_profit_per_order": 1.0, "delivery_status": s, "days_for_shipping_real": 2}
            for s in ["Late delivery", "late delivery", "Shipping on time"]]
    df = make_items(spark, rows).withColumn("market", F.lit("Europe"))
    assert kpis.market_scorecard(df).collect()[0].late_rate_pct == 0.0
    assert kpis.market_scorecard_fixed(df).collect()[0].late_rate_pct == 66.67


def test_null_group_is_its_own_group(spark):
    df = make_items(spark, [{"category_name": None, "sales": 10.0, "order_profit_per_order": 2.0},
                            {"category_name": "a", "sales": 5.0, "order_profit_per_order": 1.0}])
    got = {r.category_name: r.profit_margin_pct for r in kpis.category_margin_fixed(df).collect()}
    assert got == {None: 20.0, "a": 20.0}
    assert {r.category_name for r in kpis.category_revenue_margin(df).collect()} == {"a"}
