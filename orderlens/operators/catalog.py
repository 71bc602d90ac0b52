"""Validating order items against the product catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.operators import uses
from orderlens.operators.kpis import ITEMS_CTE

# Item column → catalog column compared by item_catalog_check, in check order.
CATALOG_CHECKS = (
    ("category_id", "product_category_id"),
    ("category_name", "category_name"),
    ("department_id", "department_id"),
    ("department_name", "department_name"),
    ("product_name", "product_name"),
    ("product_price", "product_price"),
)


@uses("product_card_id", *[i for i, _ in CATALOG_CHECKS])
def item_catalog_check(items: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per failing item and check: unknown product, or an attribute that
    differs from the catalog (exact, null-safe comparison). Empty output passes.
    """
    cat = catalog.select(F.col("product_card_id").alias("_cat_id"),
                         *[F.col(c).alias(f"_cat_{c}") for _, c in CATALOG_CHECKS])
    j = items.join(cat, items["product_card_id"] == cat["_cat_id"], "left")
    unknown = F.col("_cat_id").isNull()
    checks = [F.struct(F.lit("unknown_product").alias("check"),
                       F.col("product_card_id").cast("string").alias("item_value"),
                       F.lit(None).cast("string").alias("catalog_value"),
                       unknown.alias("_fail"))]
    for item_col, cat_col in CATALOG_CHECKS:
        checks.append(F.struct(F.lit(item_col).alias("check"),
                               F.col(item_col).cast("string").alias("item_value"),
                               F.col(f"_cat_{cat_col}").cast("string").alias("catalog_value"),
                               (~unknown & ~F.col(item_col).eqNullSafe(F.col(f"_cat_{cat_col}"))).alias("_fail")))
    return (j.select("order_item_id", "product_card_id", F.inline(F.array(*checks)))
            .filter("_fail").drop("_fail"))


ITEM_CATALOG_CHECK_SQL = ITEMS_CTE + """, j AS (
  SELECT i.*, c.product_card_id AS c_id, c.product_category_id AS c_category_id, c.category_name AS c_category_name,
         c.department_id AS c_department_id, c.department_name AS c_department_name,
         c.product_name AS c_product_name, c.product_price AS c_product_price
  FROM items i LEFT JOIN product_catalog c ON i.product_card_id = c.product_card_id)
SELECT order_item_id, product_card_id, 'unknown_product' AS "check", CAST(product_card_id AS VARCHAR) AS item_value,
       CAST(NULL AS VARCHAR) AS catalog_value FROM j WHERE c_id IS NULL
UNION ALL SELECT order_item_id, product_card_id, 'category_id', CAST(category_id AS VARCHAR), CAST(c_category_id AS VARCHAR)
  FROM j WHERE c_id IS NOT NULL AND category_id IS DISTINCT FROM c_category_id
UNION ALL SELECT order_item_id, product_card_id, 'category_name', category_name, c_category_name
  FROM j WHERE c_id IS NOT NULL AND category_name IS DISTINCT FROM c_category_name
UNION ALL SELECT order_item_id, product_card_id, 'department_id', CAST(department_id AS VARCHAR), CAST(c_department_id AS VARCHAR)
  FROM j WHERE c_id IS NOT NULL AND department_id IS DISTINCT FROM c_department_id
UNION ALL SELECT order_item_id, product_card_id, 'department_name', department_name, c_department_name
  FROM j WHERE c_id IS NOT NULL AND department_name IS DISTINCT FROM c_department_name
UNION ALL SELECT order_item_id, product_card_id, 'product_name', product_name, c_product_name
  FROM j WHERE c_id IS NOT NULL AND product_name IS DISTINCT FROM c_product_name
UNION ALL SELECT order_item_id, product_card_id, 'product_price', CAST(product_price AS VARCHAR), CAST(c_product_price AS VARCHAR)
  FROM j WHERE c_id IS NOT NULL AND product_price IS DISTINCT FROM c_product_price"""
