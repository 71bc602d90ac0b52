"""Drivers of revenue changes on hand-written sales and against SQL."""

import datetime as dt

from orderlens.operators import drivers
from orderlens.plans import reports
from tests.helpers import assert_matches_sql, duck


def test_effects_add_up(spark):
    day = lambda y, m: dt.datetime(y, m, 28)
    rows = [
        ("EU", day(2022, 2), 1, 10, 100.0), ("EU", day(2022, 2), 2, 10, 300.0),
        ("EU", day(2023, 2), 1, 20, 240.0), ("EU", day(2023, 2), 3, 5, 50.0), ("EU", day(2023, 2), 3, 0, 7.0),
        ("US", day(2022, 2), 1, 1, 8.0), ("US", day(2023, 2), 2, 1, 9.5), ("US", day(2023, 1), 1, 1, 1.0),
        ("EU", day(2022, 3), 1, 1, 1.0), ("EU", day(2023, 3), 1, 1, 1.0), ("EU", None, 1, 1, 1.0),
    ]
    names = "market string, order_date_dateorders timestamp_ntz, product_card_id long, order_item_quantity long, order_item_total double"
    items = spark.createDataFrame(rows, names)
    # EU: 5 more units at 20 each; product 1 costs 2 more on 20 units; March is the latest month.
    month = dt.date(2023, 2, 1)
    assert sorted(map(tuple, drivers.revenue_change_drivers(items).collect())) == [
        ("EU", month, 290.0, 400.0, 100.0, 40.0, -250.0), ("US", month, 9.5, 8.0, 0.0, 0.0, 1.5),
    ]
    assert drivers.revenue_change_drivers(items.limit(0)).collect() == []


def test_agrees_with_sql(spark, sf_dir, odd_dir):
    for folder in (sf_dir, odd_dir):
        assert_matches_sql(reports.revenue_change_drivers(spark, folder), duck(folder), drivers.REVENUE_CHANGE_DRIVERS_SQL, abs_tol=1e-5)
