"""Scores of how likely customers are not to order again."""

import datetime as dt

import pytest

from orderlens.operators import churn_risk
from orderlens.plans import reports

SCHEMA = "customer_id long, order_id long, order_date_dateorders timestamp_ntz"


def scores(spark, rows):
    found = churn_risk.customer_churn_scores(spark.createDataFrame(rows, SCHEMA)).collect()
    return {(r["customer_id"], r["active_year"]): (r["lost"], r["churn_probability"]) for r in found}


def test_scores_come_from_the_year_before(spark):
    day = lambda year, month=2: dt.datetime(year, month, 5)
    rows = [(1, 1, day(2021)), (2, 2, day(2021)), (1, 3, day(2022)), (1, 3, day(2022)), (3, 4, day(2022, 8)), (3, 5, day(2022, 9)), (3, 6, day(2023))]
    rows += [(1, 7, day(2024)), (None, 8, day(2022)), (4, 9, None)]
    got = scores(spark, rows)
    prior = churn_risk.PRIOR_CUSTOMERS
    # In 2021 two customers had one order each, in the first quarter, and one was lost. So was one of two in 2022.
    few = (1 + prior * 0.5) / (1 + prior)
    assert got == {
        (1, 2022): (1, pytest.approx(0.5)),
        (3, 2022): (0, pytest.approx(0.5)),
        (3, 2023): (None, pytest.approx((1 + prior * few) / (1 + prior))),
    }


def test_later_years_change_no_score(spark, sf_dir):
    items = reports.read_order_items(spark, sf_dir).select("customer_id", "order_id", "order_date_dateorders")
    latest = items.selectExpr("max(year(order_date_dateorders))").first()[0]
    first = items.where(f"year(order_date_dateorders) = {latest}").limit(1)
    before = {tuple(r) for r in churn_risk.customer_churn_scores(items).collect()}
    assert before == {tuple(r) for r in churn_risk.customer_churn_scores(items.where(f"year(order_date_dateorders) < {latest}").union(first)).collect()}


def test_nothing_to_learn_from(spark):
    assert scores(spark, [(1, 1, dt.datetime(2022, 1, 1)), (1, 2, dt.datetime(2023, 1, 1)), (1, 3, dt.datetime(2024, 1, 1))]) == {}
    assert scores(spark, []) == {}
    # Nobody ordered in 2022, so nothing is known for 2023.
    assert scores(spark, [(1, 1, dt.datetime(2021, 1, 1)), (1, 2, dt.datetime(2023, 1, 1)), (1, 3, dt.datetime(2024, 1, 1))]) == {(1, 2023): (None, 0.5)}


def test_scores_are_as_good_as_the_share_by_orders(spark, sf_dir):
    quality = reports.customer_churn_quality(spark, sf_dir).first()
    assert quality["customers"] > 0 and quality["squared_error"] <= 1.03 * quality["orders_squared_error"]
