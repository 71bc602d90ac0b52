"""Copies of the order items that can be given to others."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.operators import uses

#: What a customer could be recognised by, from the coarsest to the finest. The finest is given up first.
TRAITS = ("customer_segment", "customer_country", "customer_state", "customer_city")
#: Customers who must have the same traits.
MIN_CUSTOMERS = 10
SHARED = ("order_date_dateorders", "market", "product_card_id", "order_item_quantity", "sales", "order_profit_per_order")


def blurred_traits(customers: DataFrame, least: int = MIN_CUSTOMERS) -> DataFrame:
    """``customers`` with traits set to null until each combination belongs to at least ``least`` of them, or all are null.

    Customers whose combination is too rare lose their finest trait and are then compared with each other again.
    Only the combinations are compared, which are as many as there are places and segments.
    """
    combinations = customers.groupBy(*TRAITS).agg(F.count("*").alias("n")).withColumn("left", F.when(F.col("n") < least, len(TRAITS) - 1).otherwise(len(TRAITS)))
    for size in range(len(TRAITS) - 1, 0, -1):
        alike = F.sum("n").over(Window.partitionBy(*TRAITS[:size], "left"))
        combinations = combinations.withColumn("left", F.when((F.col("left") == size) & (alike < least), size - 1).otherwise(F.col("left")))
    own, kept = customers.alias("own"), combinations.alias("kept")
    same = [F.col(f"own.{c}").eqNullSafe(F.col(f"kept.{c}")) for c in TRAITS]
    traits = {c: F.when(F.col("kept.left") > i, F.col(f"own.{c}")) for i, c in enumerate(TRAITS)}
    return own.join(kept, same).select(*(traits[c].alias(c) if c in traits else F.col(f"own.{c}") for c in customers.columns))


@uses("order_id", "customer_id", *TRAITS, *SHARED)
def shareable_order_items(items: DataFrame, secret: str) -> DataFrame:
    """``items`` without personal data: customers have tokens instead of ids, and share their traits with others.

    Who doesn't know ``secret`` can't tell whose token it is. Copies made with the same one have the same tokens. It
    stands in the query's plan, so Spark's logs of this job are as secret as it is. A customer has the same traits in all items.
    """
    digest = lambda text: F.sha2(F.concat(F.lit(secret), text), 256)
    customers = items.groupBy("customer_id").agg(*(F.min(c).alias(c) for c in TRAITS))
    customers = blurred_traits(customers).withColumnRenamed("customer_id", "id")
    return items.drop(*TRAITS).join(customers, F.col("customer_id").eqNullSafe(F.col("id"))).select(
        "order_item_id", "order_id", digest(digest(F.col("customer_id").cast("string"))).alias("customer_token"), *TRAITS, *SHARED
    )
