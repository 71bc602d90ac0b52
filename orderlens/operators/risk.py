"""How likely items are to arrive late, as far as one can tell when the order is placed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.operators import uses

#: Items of its shipping mode that a region's late share is mixed with, so that few items don't make extreme shares.
PRIOR_ITEMS = 100


def _scored(items: DataFrame) -> DataFrame:
    """``(order_item_id, late, late_probability, mode_share)`` of the items in the last fifth of the months.

    ``mode_share`` is the late share of the item's shipping mode alone. Both are learned from the earlier months.
    Items without an order date or delivery status are left out.
    """
    known = items.where("order_date_dateorders IS NOT NULL AND delivery_status IS NOT NULL").select(
        "order_item_id",
        "shipping_mode",
        "order_region",
        F.trunc("order_date_dateorders", "month").alias("month"),
        F.lower("delivery_status").contains("late").cast("int").alias("late"),
    )
    months = known.agg(F.sort_array(F.collect_set("month")).alias("months"))  # a few dozen values
    start = months.select(F.get("months", F.floor(F.size("months") * 4 / 5).cast("int"))).scalar()

    groups = known.where(F.col("month") < start).groupBy("shipping_mode", "order_region").agg(F.count("*").alias("n"), F.sum("late").alias("n_late"))
    share = F.sum("n_late") / F.sum("n")
    modes = groups.groupBy(F.col("shipping_mode").alias("mode")).agg(share.alias("mode_share"))
    same = lambda a, b: F.col(a).eqNullSafe(F.col(b))
    regions = groups.join(modes, same("shipping_mode", "mode")).select(
        "mode", F.col("order_region").alias("region"), ((F.col("n_late") + PRIOR_ITEMS * F.col("mode_share")) / (F.col("n") + PRIOR_ITEMS)).alias("region_share")
    )
    found = known.where(F.col("month") >= start).join(modes, same("shipping_mode", "mode"), "left").drop("mode")
    found = found.join(regions, same("shipping_mode", "mode") & same("order_region", "region"), "left")
    mode_share = F.coalesce("mode_share", groups.agg(share).scalar(), F.lit(0.5))
    return found.select("order_item_id", "late", F.coalesce("region_share", mode_share).alias("late_probability"), mode_share.alias("mode_share"))


@uses("order_date_dateorders", "delivery_status", "shipping_mode", "order_region")
def late_delivery_risk_scores(items: DataFrame) -> DataFrame:
    """Probability that an item arrives late, for the items of the last fifth of the months, and whether it did.

    It is the late share of earlier items with the same shipping mode and region. A region without earlier items
    gets its mode's share, a new mode that of all items, and 0.5 stands in where there are no earlier items.
    """
    return _scored(items).drop("mode_share")


@uses("order_date_dateorders", "delivery_status", "shipping_mode", "order_region")
def late_delivery_risk_quality(items: DataFrame) -> DataFrame:
    """Mean squared error of the scores, beside that of the late share of each shipping mode alone; one row."""
    error = lambda column: F.avg((F.col(column) - F.col("late")) ** 2)
    return _scored(items).agg(F.count("*").alias("items"), error("late_probability").alias("squared_error"), error("mode_share").alias("mode_squared_error"))
