"""Scores of how likely items are to arrive late."""

import datetime as dt

import pytest

from orderlens.operators import risk
from orderlens.plans import reports

SCHEMA = "order_item_id long, order_date_dateorders timestamp_ntz, delivery_status string, shipping_mode string, order_region string"


def test_scores_come_from_earlier_months(spark):
    day = lambda month: dt.datetime(2023, month, 5)
    rows = [(1, day(1), "LATE delivery", "A", "x"), (2, day(2), "Shipping on time", "A", "x"), (3, day(3), "Late delivery", None, "x"), (4, day(4), "Late delivery", "A", "y")]
    rows += [(5, day(5), "Late delivery", "A", "x"), (6, day(5), "Advance shipping", "new", "x"), (7, day(5), "Advance shipping", None, None)]
    rows += [(8, day(5), None, "A", "x"), (9, None, "Late delivery", "A", "x")]
    got = {r[0]: tuple(r[1:]) for r in risk.late_delivery_risk_scores(spark.createDataFrame(rows, SCHEMA)).collect()}
    # Of mode A, 2 of 3 were late; of those to region x, 1 of 2. Of all items, 3 of 4 were.
    assert got == {5: (1, pytest.approx((1 + 100 * 2 / 3) / 102)), 6: (0, 0.75), 7: (0, 1.0)}


def test_without_earlier_items(spark):
    rows = [(1, dt.datetime(2023, 1, 5), "Late delivery", "A", "x")]
    items = spark.createDataFrame(rows, SCHEMA)
    assert [tuple(r) for r in risk.late_delivery_risk_scores(items).collect()] == [(1, 1, 0.5)]
    assert risk.late_delivery_risk_scores(items.limit(0)).collect() == []


def test_scores_are_as_good_as_those_of_the_mode(spark, sf_dir):
    quality = reports.late_delivery_risk_quality(spark, sf_dir).first()
    assert quality["items"] > 0 and quality["squared_error"] <= 1.1 * quality["mode_squared_error"]
