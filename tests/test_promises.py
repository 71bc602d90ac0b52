"""Delivery promises on hand-written months and against SQL."""

import datetime as dt

from orderlens.operators import promises
from orderlens.plans import reports
from tests.helpers import assert_matches_sql, duck


def test_promises_come_from_the_first_months(spark):
    rows = [("Air", "West", dt.datetime(2023, m, 5), took, 2) for m, took in [(1, 1)] * 8 + [(2, 3), (3, 9), (4, 1), (5, 2), (5, 3), (5, 4)]]
    rows += [("Sea", "West", dt.datetime(2023, 1, 1), 6, 4), ("Sea", "East", dt.datetime(2023, 5, 1), 1, 4), ("Air", "West", None, 99, 2)]
    names = "shipping_mode string, order_region string, order_date_dateorders timestamp_ntz, days_for_shipping_real int, days_for_shipment_scheduled int"
    items = spark.createDataFrame(rows, names)
    # Air: of eleven deliveries in January to April, ten took 3 days or fewer.
    got = sorted(map(tuple, promises.delivery_promises(items).collect()))
    assert got == [("Air", "West", 3, 3, 33.33, 66.67), ("Sea", "West", 6, 0, None, None)]
    assert promises.delivery_promises(items.limit(0)).collect() == []


def test_agrees_with_sql(spark, sf_dir, odd_dir):
    for folder in (sf_dir, odd_dir):
        assert_matches_sql(reports.delivery_promises(spark, folder), duck(folder), promises.DELIVERY_PROMISES_SQL)
