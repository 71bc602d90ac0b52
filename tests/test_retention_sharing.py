"""Repeat purchases after late deliveries, and copies of the order items for others."""

import datetime as dt
import random
from collections import Counter

from orderlens.operators import retention, sharing
from orderlens.plans import reports, sharing_jobs
from orderlens.sources.sinks import current_version
from tests.helpers import assert_matches_sql, duck


def test_curves_of_a_few_orders(spark):
    day = lambda n: dt.datetime(2023, 1, n, 15)
    rows = [
        (1, 1, day(1), "LATE delivery", 2), (1, 1, day(1), None, 1),  # delivered on the 3rd, next order on the 5th
        (1, 2, day(2), "Shipping on time", 1), (1, 3, day(5), "Shipping on time", 0), (1, 4, None, "Late delivery", 0),
        (2, 5, day(1), "Late delivery", 1), (2, 6, day(2), None, 9),  # the order on the day of delivery doesn't count
        (3, 7, day(9), "Late delivery", 0),
    ]
    items = spark.createDataFrame(rows + rows[:3], "customer_id long, order_id long, order_date_dateorders timestamp_ntz, delivery_status string, days_for_shipping_real int")
    got = sorted(map(tuple, retention.repeat_purchase_curves(items).collect()))
    assert got == [(0, 2, 2, 1, 50.0), (1, 2, 2, 1, 50.0)]
    assert retention.repeat_purchase_curves(items.limit(0)).count() == 0


def test_curves_match_sql(spark, sf_dir, odd_dir):
    for folder in (sf_dir, odd_dir):
        assert_matches_sql(reports.repeat_purchase_curves(spark, folder), duck(folder), retention.REPEAT_PURCHASE_CURVES_SQL)


def plain_traits(customers):
    """Takes the finest trait from all customers that too few others are like, again and again."""
    kept, rest = {}, dict(customers)
    for size in range(4, 0, -1):
        counts = Counter(traits[:size] for traits in rest.values())
        kept |= {c: t[:size] + (None,) * (4 - size) for c, t in rest.items() if counts[t[:size]] >= 10}
        rest = {c: t for c, t in rest.items() if c not in kept}
    return kept | dict.fromkeys(rest, (None,) * 4)


def test_rare_traits_are_given_up(spark):
    rng = random.Random(8)
    pick = lambda n: rng.choice([None, *"abcdefghijkl"[:n]])
    customers = {i: (pick(2), pick(3), pick(4), pick(rng.choice([1, 12]))) for i in range(700)} | {i: ("z", "z", "z", str(i)) for i in range(700, 705)}
    df = spark.createDataFrame([(i, *t) for i, t in customers.items()], "customer_id long, " + ", ".join(f"{c} string" for c in sharing.TRAITS))
    expected = plain_traits(customers)
    assert {r[0]: tuple(r)[1:] for r in sharing.blurred_traits(df).collect()} == expected
    assert len({sum(x is None for x in t) for t in expected.values()}) > 3


def test_shared_copy_of_the_order_items(spark, sf_dir, tmp_path):
    written = sharing_jobs.share_order_items_job(spark, sf_dir, str(tmp_path), secret="made up for the test")
    assert written.startswith(current_version(spark, str(tmp_path)))
    shared = spark.read.parquet(written)
    con = duck(sf_dir)
    ids = dict(con.sql("SELECT order_item_id, any_value(customer_id) FROM order_items GROUP BY 1").fetchall())
    rows = shared.collect()
    assert len(rows) == len(ids) == len({r.order_item_id for r in rows})
    pairs = {(ids[r.order_item_id], r.customer_token) for r in rows}
    assert len(pairs) == len({a for a, _ in pairs}) == len({b for _, b in pairs})
    traits = con.sql(f"SELECT customer_id, {', '.join(f'min({c})' for c in sharing.TRAITS)} FROM order_items GROUP BY 1").fetchall()
    expected = plain_traits({i: tuple(t) for i, *t in traits})
    assert all(tuple(r[c] for c in sharing.TRAITS) == expected[ids[r.order_item_id]] for r in rows)
    again = sharing_jobs.shareable_order_items(spark, sf_dir)
    assert again.columns == shared.columns and not {r.customer_token for r in again.collect()} & {b for _, b in pairs}
