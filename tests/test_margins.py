"""How much of the differences in margin each factor explains."""

import random

import numpy as np
import pytest

from orderlens.operators import margins
from orderlens.plans import reports

NAMES = (margins.RATE, *margins.GROUPS)
SCHEMA = "order_profit_per_order double, sales double, order_item_discount_rate double, category_name string, shipping_mode string, market string, customer_segment string"


def plain_share(rows, used):
    """R squared of a fit to the single items."""
    y = np.array([r[0] for r in rows])
    columns = [np.ones(len(rows))]
    for name in used:
        values = [r[1 + NAMES.index(name)] for r in rows]
        columns += [np.array(values)] if name == margins.RATE else [np.array([v == g for v in values], float) for g in set(values)]
    x = np.column_stack(columns)
    rest = y - x @ np.linalg.lstsq(x, y, rcond=None)[0]
    return 1 - rest @ rest / ((y - y.mean()) @ (y - y.mean()))


def test_shares_equal_fits_to_single_items(spark):
    rng = random.Random(4)
    rows = []
    for _ in range(600):
        category, rate = rng.choice("abcdefgh"), rng.choice([0.0, 0.05, 0.1, 0.25])
        mode = rng.choice(["First", "Same Day"] if category < "d" else ["First", "Second"])
        profit = 1000 + 30 * ord(category) - 900 * rate + rng.randrange(900)
        rows.append((profit / 100, 100.0, rate, category, mode, rng.choice(["EU", "US"]), rng.choice(["Home", "Work"])))
    odd = [(5.0, 0.0, 0.1, "a", "First", "EU", "Home"), (5.0, None, 0.1, "a", "First", "EU", "Home"), (500.0, 9.0, None, "a", "First", "EU", "Home"), (500.0, 9.0, 0.1, "a", "First", "EU", None)]
    got = {r[0]: tuple(r)[1:] for r in margins.margin_drivers(spark.createDataFrame(rows + odd, SCHEMA)).collect()}
    plain = [(r[0], *r[2:]) for r in rows]
    assert got == {name: pytest.approx((plain_share(plain, [name]), plain_share(plain, [n for n in NAMES if n != name]), plain_share(plain, NAMES)), abs=1e-9) for name in NAMES}


def test_equal_margins_and_no_items(spark):
    same = spark.createDataFrame([(3.33, 10.0, 0.1 * i, "a", "b", "c", "d") for i in range(7)], SCHEMA)
    assert margins.margin_drivers(same).count() == margins.margin_drivers(same.limit(0)).count() == 0


def test_no_factor_explains_more_than_all(spark, sf_dir, odd_dir):
    for folder in (sf_dir, odd_dir):
        rows = reports.margin_drivers(spark, folder).collect()
        assert {r.factor for r in rows} == set(NAMES)
        assert all(0 <= share <= r.r2_all <= 1 for r in rows for share in (r.r2_alone, r.r2_without))
