"""Upserting a batch of typed order items into the order-item table.

Both sides are first reduced to one row per ``order_item_id`` (map-side combined,
so a large copy group is one row before any exchange). The upsert is then a
left-anti join (current items whose id is not incoming) unioned with the incoming
items: every key is unique on both sides, so the join has no hot keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.columns import count_where, money
from orderlens.schema import ITEM_KEY


def upsert_items(current: DataFrame, incoming: DataFrame, key: str = ITEM_KEY) -> DataFrame:
    """Incoming rows replace current rows with the same key; new keys are added;
    other current rows stay. One row per distinct key, current's column order."""
    cur = current.distinct()
    inc = incoming.select(*current.columns).distinct()
    return cur.join(inc.select(key), key, "left_anti").select(*current.columns).unionByName(inc)


def upsert_counts(current: DataFrame, incoming: DataFrame, key: str = ITEM_KEY) -> DataFrame:
    """Number of replaced, inserted and unchanged keys of an upsert."""
    cur = current.select(key).distinct().withColumn("_c", F.lit(1))
    inc = incoming.select(key).distinct().withColumn("_i", F.lit(1))
    j = cur.join(inc, key, "full")
    return j.agg(F.count(F.when(F.col("_c").isNotNull() & F.col("_i").isNotNull(), 1)).alias("replaced"),
                 F.count(F.when(F.col("_c").isNull(), 1)).alias("inserted"),
                 F.count(F.when(F.col("_i").isNull(), 1)).alias("unchanged"))


#: What ``restated_months`` reads of each item.
RESTATED_COLUMNS = (ITEM_KEY, "order_date_dateorders", "sales", "delivery_status")


def restated_months(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Months whose items, revenue or late items change when ``incoming`` is merged into ``current``.

    Items without an order date are left out. Both sides are summed in one aggregate.
    """
    current, incoming = current.select(*RESTATED_COLUMNS), incoming.select(*RESTATED_COLUMNS)
    both = current.distinct().withColumn("side", F.lit("before")).unionByName(upsert_items(current, incoming).withColumn("side", F.lit("after")))
    late = F.lower("delivery_status").contains("late")
    sides = ("before", "after")
    on = lambda side: F.col("side") == side
    months = both.where("order_date_dateorders IS NOT NULL").groupBy(F.trunc("order_date_dateorders", "month").alias("month")).agg(
        *(count_where(on(s)).alias(f"items_{s}") for s in sides),
        *(F.coalesce(F.sum(F.when(on(s), money("sales"))), F.lit(0)).cast("decimal(28,2)").alias(f"revenue_{s}") for s in sides),
        *(count_where(on(s) & late).alias(f"late_items_{s}") for s in sides),
    )
    changed = months.where("items_before != items_after OR revenue_before != revenue_after OR late_items_before != late_items_after")
    return changed.withColumns({f"revenue_{s}": F.col(f"revenue_{s}").cast("double") for s in sides})


def _merge_sql() -> str:
    from orderlens.sources.export import LOAD_EXPORT_TYPED_SQL
    return f"""WITH inc AS (SELECT DISTINCT * FROM ({LOAD_EXPORT_TYPED_SQL})),
cur AS (SELECT DISTINCT * FROM order_items)
SELECT * FROM cur WHERE order_item_id NOT IN (SELECT order_item_id FROM inc)
UNION ALL SELECT * FROM inc"""


MERGE_EXPORT_INTO_ITEMS_SQL = _merge_sql()


def _upsert_counts_sql() -> str:
    from orderlens.sources.export import LOAD_EXPORT_TYPED_SQL
    return f"""WITH inc AS (SELECT DISTINCT order_item_id FROM ({LOAD_EXPORT_TYPED_SQL})),
cur AS (SELECT DISTINCT order_item_id FROM order_items)
SELECT count(*) FILTER (WHERE c.order_item_id IS NOT NULL AND i.order_item_id IS NOT NULL) AS replaced,
       count(*) FILTER (WHERE c.order_item_id IS NULL) AS inserted,
       count(*) FILTER (WHERE i.order_item_id IS NULL) AS unchanged
FROM cur c FULL JOIN inc i ON c.order_item_id = i.order_item_id"""


# Replaced / inserted / unchanged key counts of upserting the good export rows.
UPSERT_COUNTS_SQL = _upsert_counts_sql()


def _restated_sql() -> str:
    side = """SELECT date_trunc('month', order_date_dateorders)::DATE AS month, count(*) AS items,
       coalesce(sum(sales::DECIMAL(18,2)), 0)::DOUBLE AS revenue,
       count(*) FILTER (WHERE lower(delivery_status) LIKE '%late%') AS late_items
FROM {} WHERE order_date_dateorders IS NOT NULL GROUP BY 1"""
    names = [f"coalesce({s}.{c}, 0) AS {c}_{name}" for c in ("items", "revenue", "late_items") for s, name in (("b", "before"), ("a", "after"))]
    return f"""WITH merged AS ({MERGE_EXPORT_INTO_ITEMS_SQL}),
b AS ({side.format("(SELECT DISTINCT * FROM order_items)")}), a AS ({side.format("merged")}),
m AS (SELECT coalesce(b.month, a.month) AS month, {", ".join(names)} FROM b FULL JOIN a ON b.month = a.month)
SELECT * FROM m WHERE items_before <> items_after OR revenue_before <> revenue_after OR late_items_before <> late_items_after"""


# Months that change when the good export rows are merged.
RESTATED_MONTHS_SQL = _restated_sql()
