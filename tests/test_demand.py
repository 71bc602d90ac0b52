"""Forecasts of product demand on hand-written weeks, against SQL and against last year's mean."""

import datetime as dt

import pytest

from orderlens.operators import demand
from orderlens.plans import reports
from tests.helpers import assert_matches_sql, duck

SCHEMA = "order_item_id long, product_card_id long, order_date_dateorders timestamp_ntz, order_item_quantity long"
LAST = dt.datetime(2024, 1, 10, 22)


def rows_of(spark, items):
    found = demand.product_demand_forecast(spark.createDataFrame(items, SCHEMA)).collect()
    return {(r["product_card_id"], (LAST.date() - r["week_start"]).days // 7): (r["demand"], r["forecast"]) for r in found}


def test_forecasts_are_means_of_earlier_weeks(spark):
    week = lambda ago: LAST - dt.timedelta(days=7 * ago)
    items = [(1, 1, LAST, 3), (2, 1, week(1) + dt.timedelta(hours=1), 2), (3, 1, week(8), 4), (4, 1, week(9), 2), (5, 2, week(0), 5), (6, 2, None, 9)]
    got = rows_of(spark, items)
    assert sorted(got) == [(product, ago) for product in (1, 2) for ago in range(-4, 8)]
    assert [got[1, ago][0] for ago in range(-4, 8)] == [None] * 4 + [3, 2] + [0] * 6
    assert got[1, 7][1] == got[1, 0][1] == pytest.approx((4 + 2 * demand.FADE) / (1 + demand.FADE))
    assert got[2, 3] == (0, 0.0) and got[2, -1] == (None, 5.0)

    later = rows_of(spark, [(i, product, day, 99 if day and day > week(8) else units) for i, product, day, units in items])
    assert all(later[key][1] == got[key][1] for key in got if key[1] >= 0)


def test_week_starts_and_no_items(spark):
    items = spark.createDataFrame([(1, 1, LAST, 1)], SCHEMA)
    starts = sorted(r["week_start"] for r in demand.product_demand_forecast(items).collect())
    assert starts[7] == dt.date(2024, 1, 4) and starts[8] == dt.date(2024, 1, 11)
    assert demand.product_demand_forecast(items.limit(0)).collect() == []


def test_agrees_with_sql(spark, sf_dir, odd_dir):
    for folder in (sf_dir, odd_dir):
        assert_matches_sql(reports.product_demand_forecast(spark, folder), duck(folder), demand.PRODUCT_DEMAND_FORECAST_SQL)


def test_forecasts_are_as_good_as_the_mean_of_a_year(spark, sf_dir):
    quality = reports.product_demand_quality(spark, sf_dir).first()
    assert quality["weeks"] > 0 and quality["squared_error"] <= 1.1 * quality["year_squared_error"]
