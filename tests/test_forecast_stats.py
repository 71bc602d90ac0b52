"""Forecast model, regression and sample against NumPy on the same monthly series."""

import math

import numpy as np
import pytest

from orderlens.operators import stats
from orderlens.sources.tables import items
from tests.helpers import duck

SERIES_SQL = """WITH items AS (SELECT DISTINCT * FROM order_items)
SELECT CAST(date_trunc('month', order_date_dateorders) AS DATE) AS month,
       CAST(coalesce(sum(CAST(sales AS DECIMAL(18,2))), 0) AS DOUBLE) AS revenue
FROM items WHERE order_date_dateorders IS NOT NULL {where} GROUP BY 1 ORDER BY 1"""


def numpy_model(con, where=""):
    rows = con.sql(SERIES_SQL.format(where=where)).fetchall()
    months = [r[0] for r in rows]
    y = np.array([r[1] for r in rows])
    n = len(y)
    t = np.arange(1, n + 1, dtype=float)
    m = np.array([d.month for d in months], dtype=float)
    x = np.column_stack([np.ones(n), t, np.sin(2 * np.pi * m / 12), np.cos(2 * np.pi * m / 12)])
    k = int(math.floor(0.8 * n))
    coef = np.linalg.lstsq(x[:k], y[:k], rcond=None)[0]
    return months, y, x, k, coef


@pytest.fixture(scope="module")
def model(sf_dir):
    return numpy_model(duck(sf_dir))


@pytest.fixture(scope="module")
def its(spark, sf_dir):
    return items(spark, sf_dir, ["order_date_dateorders", "sales", "order_profit_per_order", "category_name",
                                 "order_item_discount_rate", "market"])


def test_regression_matches_numpy(its):
    pdf = stats.discount_margin_pairs(its).toPandas()
    x, y = pdf["x"].to_numpy(float), pdf["y"].to_numpy(float)
    slope, intercept = np.polyfit(x, y, 1)
    r = stats.discount_margin_regression(its).collect()[0]
    assert r.n == len(x)
    assert (r.slope, r.intercept) == pytest.approx((slope, intercept), rel=1e-7)
    assert r.r == pytest.approx(np.corrcoef(x, y)[0, 1], rel=1e-7)
    assert r.break_even_discount == pytest.approx(-intercept / slope, rel=1e-7)
    line = stats.discount_margin_trend_line(its).orderBy("point").toPandas()
    assert len(line) == 100
    assert np.allclose(line["x"], np.linspace(x.min(), x.max(), 100))
    assert np.allclose(line["y_fit"], intercept + slope * line["x"], rtol=1e-7)


def test_sample_is_reproducible_and_sized(its):
    a = stats.discount_margin_sample(its)
    ids = sorted(r.order_item_id for r in a.collect())
    assert len(ids) == min(8000, stats.discount_margin_pairs(its).count())
    assert len(set(ids)) == len(ids)
    assert ids == sorted(r.order_item_id for r in stats.discount_margin_sample(its).collect())
    small = stats.discount_margin_sample(its, size=50).collect()
    assert len(small) == 50
    assert all((r.zone == "loss") == (r.margin_pct < 0) for r in small)
