"""The order-item data model.

One row per order *item* (not per order). ``ITEM_COLUMNS`` lists the 53 source
columns in their source order with their Spark types; the raw text export carries
the same names in the same order, every field as text.
"""

from __future__ import annotations

from pyspark.sql import types as T

ITEM_COLUMNS: list[tuple[str, str]] = [
    ("type", "string"),
    ("days_for_shipping_real", "int"),
    ("days_for_shipment_scheduled", "int"),
    ("benefit_per_order", "double"),
    ("sales_per_customer", "double"),
    ("delivery_status", "string"),
    ("late_delivery_risk", "tinyint"),
    ("category_id", "bigint"),
    ("category_name", "string"),
    ("customer_city", "string"),
    ("customer_country", "string"),
    ("customer_email", "string"),
    ("customer_fname", "string"),
    ("customer_id", "bigint"),
    ("customer_lname", "string"),
    ("customer_password", "string"),
    ("customer_segment", "string"),
    ("customer_state", "string"),
    ("customer_street", "string"),
    ("customer_zipcode", "string"),
    ("department_id", "bigint"),
    ("department_name", "string"),
    ("latitude", "double"),
    ("longitude", "double"),
    ("market", "string"),
    ("order_city", "string"),
    ("order_country", "string"),
    ("order_customer_id", "bigint"),
    ("order_date_dateorders", "timestamp_ntz"),
    ("order_id", "bigint"),
    ("order_item_cardprod_id", "bigint"),
    ("order_item_discount", "double"),
    ("order_item_discount_rate", "double"),
    ("order_item_id", "bigint"),
    ("order_item_product_price", "double"),
    ("order_item_profit_ratio", "double"),
    ("order_item_quantity", "bigint"),
    ("sales", "double"),
    ("order_item_total", "double"),
    ("order_profit_per_order", "double"),
    ("order_region", "string"),
    ("order_state", "string"),
    ("order_status", "string"),
    ("order_zipcode", "string"),
    ("product_card_id", "bigint"),
    ("product_category_id", "bigint"),
    ("product_description", "string"),
    ("product_image", "string"),
    ("product_name", "string"),
    ("product_price", "double"),
    ("product_status", "int"),
    ("shipping_date_dateorders", "timestamp_ntz"),
    ("shipping_mode", "string"),
]

ITEM_TYPES: dict[str, str] = dict(ITEM_COLUMNS)
ITEM_NAMES: list[str] = [n for n, _ in ITEM_COLUMNS]

# The nine derived feature columns appended by order_item_features, with their types.
FEATURE_COLUMNS: list[tuple[str, str]] = [
    ("order_year", "int"),
    ("order_month", "int"),
    ("order_month_name", "string"),
    ("order_quarter", "int"),
    ("order_dayofweek", "string"),
    ("delivery_gap_days", "int"),
    ("profit_margin_pct", "double"),
    ("is_late_delivery", "int"),
    ("order_size_tier", "string"),
]

FEATURE_NAMES: list[str] = [n for n, _ in FEATURE_COLUMNS]

ITEM_KEY = "order_item_id"

INTEGRAL_TYPES = {"tinyint", "smallint", "int", "bigint"}
FRACTIONAL_TYPES = {"float", "double"}


def item_schema() -> T.StructType:
    """The typed order-item schema as a StructType."""
    return T.StructType.fromDDL(", ".join(f"`{n}` {t}" for n, t in ITEM_COLUMNS))


def is_numeric_type(simple: str) -> bool:
    return simple in INTEGRAL_TYPES or simple in FRACTIONAL_TYPES or simple.startswith("decimal")
