"""The nine derived order-item features.

calendar parts of the order date, the delivery gap, the profit margin, a late flag
and an order-size tier. All are row-local expressions (no shuffle) and stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.columns import col, money, round_half_up

# Order-size tier labels, smallest first, and the upper bounds of the first three
# tiers (right-closed bins [0, 50], (50, 200], (200, 500], (500, inf)).
SIZE_TIER_LABELS = ("Small (<$50)", "Medium ($50-200)", "Large ($200-500)", "Enterprise ($500+)")
SIZE_TIER_BOUNDS = (50.0, 200.0, 500.0)


def delivery_gap(real: str | Column = "days_for_shipping_real",
                 scheduled: str | Column = "days_for_shipment_scheduled") -> Column:
    """Actual minus scheduled shipping days: positive late, negative early."""
    return (col(real) - col(scheduled)).cast("int")


def profit_margin_pct(profit: str | Column = "order_profit_per_order",
                      sales: str | Column = "sales") -> Column:
    """round(profit / sales × 100, 2) half up; null when sales is 0 or null."""
    s = money(sales)
    return round_half_up(F.try_divide(money(profit) * F.lit(100), F.when(s != 0, s)), 2)


def is_late(status: str | Column = "delivery_status") -> Column:
    """1 when the lower-cased status contains 'late', else 0 (null status gives 0)."""
    return F.coalesce(F.lower(col(status)).contains("late"), F.lit(False)).cast("int")


def size_tier(sales: str | Column = "sales", bounds=SIZE_TIER_BOUNDS, labels=SIZE_TIER_LABELS) -> Column:
    """Right-closed order-size tier of the sales value; negative or null sales give null."""
    s = col(sales)
    b1, b2, b3 = bounds
    return (F.when(s.isNull() | (s < 0), F.lit(None).cast("string"))
            .when(s <= b1, labels[0])
            .when(s <= b2, labels[1])
            .when(s <= b3, labels[2])
            .otherwise(labels[3]))


def month_name(ts: str | Column) -> Column:
    """English three-letter month name ('Jan')."""
    return F.date_format(col(ts), "MMM")


def order_item_features(df: DataFrame, *, order_date: str = "order_date_dateorders",
                        real: str = "days_for_shipping_real",
                        scheduled: str = "days_for_shipment_scheduled",
                        profit: str = "order_profit_per_order", sales: str = "sales",
                        status: str = "delivery_status") -> DataFrame:
    """Append order_year, order_month, order_month_name, order_quarter,
    order_dayofweek, delivery_gap_days, profit_margin_pct, is_late_delivery and
    order_size_tier to an order-item DataFrame."""
    ts = F.col(order_date)
    return df.withColumns({
        "order_year": F.year(ts),
        "order_month": F.month(ts),
        "order_month_name": month_name(ts),
        "order_quarter": F.quarter(ts),
        "order_dayofweek": F.date_format(ts, "EEEE"),
        "delivery_gap_days": delivery_gap(real, scheduled),
        "profit_margin_pct": profit_margin_pct(profit, sales),
        "is_late_delivery": is_late(status),
        "order_size_tier": size_tier(sales),
    })
