"""Customer scores and products bought together."""

import datetime as dt

import pytest

from orderlens.operators import customers
from orderlens.plans import export_jobs, reports
from tests.helpers import assert_matches_sql, duck
from orderlens.operators.merge import RESTATED_MONTHS_SQL, restated_months


def test_customer_scores(spark):
    day = lambda d: dt.datetime(2023, 1, d, 12)
    rows = [(1, 10, day(31), 5.0), (1, 11, day(1), 2000.5), (2, 12, day(30), None), (3, 13, day(30), 7.25), (3, 13, day(30), -9.0), (4, 14, None, 1.0)]
    items = spark.createDataFrame(rows, "customer_id long, order_id long, order_date_dateorders timestamp_ntz, sales double")
    got = sorted(tuple(r) for r in customers.customer_rfm(items).collect())
    # Three customers: one worse than one has 1 + 5 // 3 = 2, than two 1 + 10 // 3 = 4.
    assert got == [(1, 0, 2, 2005.5, 4, 4, 4), (2, 1, 1, 0.0, 1, 1, 2), (3, 1, 1, -1.75, 1, 1, 1)]
    assert customers.customer_rfm(items.limit(0)).collect() == []


def test_cross_sell_pairs(spark):
    items = spark.createDataFrame([(1, 7), (1, 7), (1, 8), (2, 7), (2, 8), (2, 9), (3, 7), (4, 5)], "order_id long, product_card_id long")
    catalog = spark.createDataFrame([(7, "tent"), (8, "lamp")], "product_card_id long, product_name string")
    got = sorted(tuple(r) for r in customers.cross_sell_pairs(items, catalog).collect())
    assert got == [
        (7, 8, "tent", "lamp", 2, 3, 2, pytest.approx(2 / 3), 1.0, pytest.approx(8 / 6)),
        (7, 9, "tent", None, 1, 3, 1, pytest.approx(1 / 3), 1.0, pytest.approx(4 / 3)),
        (8, 9, "lamp", None, 1, 2, 1, 0.5, 1.0, 2.0),
    ]


def test_restated_months(spark):
    day = lambda m: dt.datetime(2023, m, 9)
    schema = "order_item_id long, order_date_dateorders timestamp_ntz, sales double, delivery_status string"
    current = spark.createDataFrame([(1, day(1), 5.0, "Late delivery"), (1, day(1), 5.0, "Late delivery"), (2, day(2), 1.0, None)], schema)
    incoming = spark.createDataFrame([(1, day(1), 6.5, "Shipping on time"), (3, day(3), None, "LATE"), (4, None, 9.0, "x")], schema)
    got = sorted(tuple(r) for r in restated_months(current, incoming).collect())
    assert got == [(dt.date(2023, 1, 1), 1, 1, 5.0, 6.5, 1, 0), (dt.date(2023, 3, 1), 0, 1, 0.0, 0.0, 0, 1)]


@pytest.mark.parametrize("job, sql", [
    (reports.customer_rfm, customers.CUSTOMER_RFM_SQL),
    (reports.cross_sell_pairs, customers.CROSS_SELL_PAIRS_SQL),
    (export_jobs.restated_months, RESTATED_MONTHS_SQL),
])
def test_agrees_with_sql(spark, sf_dir, job, sql):
    assert_matches_sql(job(spark, sf_dir), duck(sf_dir), sql)
