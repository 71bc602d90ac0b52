"""How likely customers are not to order again in the year to come."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.operators import uses

#: Customers with so many orders in a year are alike.
MOST_ORDERS = 10
#: Customers of the wider group that a group's lost share is mixed with, so that few customers don't make extreme shares.
PRIOR_CUSTOMERS = 10


def active_customers(items: DataFrame) -> DataFrame:
    """``(customer_id, year, latest, orders, quarter, lost)`` for each of the three years before the ``latest`` one.

    ``orders`` are distinct ones and ``quarter`` is that of the last. ``lost`` is null for the year before the latest.
    """
    dated = items.where("order_date_dateorders IS NOT NULL").withColumn("year", F.year("order_date_dateorders"))
    latest = dated.agg(F.max("year")).scalar()
    years = dated.where(F.col("customer_id").isNotNull() & F.col("year").between(latest - 3, latest - 1)).groupBy("customer_id", "year").agg(
        F.count_distinct("order_id").alias("orders"), F.quarter(F.max("order_date_dateorders")).alias("quarter")
    )
    following = F.lead("year").over(Window.partitionBy("customer_id").orderBy("year"))
    lost = F.when(F.col("year") < latest - 1, (~following.eqNullSafe(F.col("year") + 1)).cast("int"))
    return years.select("customer_id", "year", latest.alias("latest"), "orders", "quarter", lost.alias("lost"))


def _scored(items: DataFrame) -> DataFrame:
    """``(customer_id, active_year, lost, churn_probability, orders_share)``; the last is the lost share by number of orders alone."""
    active = active_customers(items)
    group = ["year", "few", "orders", "quarter"]
    active = active.withColumn("few", F.least("orders", F.lit(MOST_ORDERS)))
    # A customer makes its group known in its own year, and counts there in the next.
    own = F.struct("year", F.lit(0).alias("n"), F.lit(0).alias("n_lost"))
    later = F.struct((F.col("year") + 1).alias("year"), F.lit(1).alias("n"), F.col("lost").alias("n_lost"))
    counts = active.select("latest", "few", "orders", "quarter", F.inline(F.array(own, later))).where(F.col("year") < F.col("latest"))
    counts = counts.groupBy("latest", *group).agg(F.sum("n").alias("n"), F.sum("n_lost").alias("n_lost"))

    total = lambda column, *by: F.sum(column).over(Window.partitionBy(*by))
    mixed = lambda wider, *by: (total("n_lost", *by) + PRIOR_CUSTOMERS * F.col(wider)) / (total("n", *by) + PRIOR_CUSTOMERS)
    shares = counts.withColumn("share", F.coalesce(F.try_divide(total("n_lost", "year"), total("n", "year")), F.lit(0.5)))
    shares = shares.withColumn("few_share", mixed("share", "year", "few"))
    shares = shares.withColumn("churn_probability", mixed("few_share", "year", "few", "quarter"))
    shares = shares.withColumn("orders_share", F.coalesce(F.try_divide(total("n_lost", "year", "orders"), total("n", "year", "orders")), "share"))
    learned = F.sum(F.when(F.col("year") == F.col("latest") - 2, F.col("n"))).over(Window.partitionBy("latest"))
    shares = shares.withColumn("learned", learned).where((F.col("learned") > 0) & (F.col("year") >= F.col("latest") - 2))
    return active.join(shares.select(*group, "churn_probability", "orders_share"), group).select(
        "customer_id", F.col("year").alias("active_year"), "lost", "churn_probability", "orders_share"
    )


@uses("customer_id", "order_id", "order_date_dateorders")
def customer_churn_scores(items: DataFrame) -> DataFrame:
    """Probability that a customer who ordered in a year doesn't in the next, for the last two complete years, and whether it was so.

    The latest year counts as incomplete. The probability is the lost share of the customers of the year before who
    had as many orders and whose last one was in the same quarter. Small groups are mixed with larger ones. Without
    orders in the third year before the latest there is nothing to learn from, and no rows. Items without a customer
    or an order date are left out; repeated rows don't matter.
    """
    return _scored(items).drop("orders_share")


@uses("customer_id", "order_id", "order_date_dateorders")
def customer_churn_quality(items: DataFrame) -> DataFrame:
    """Mean squared error of the scores of the customers whose next year is known, beside that of the lost share by number of orders; one row."""
    error = lambda column: F.avg((F.col(column) - F.col("lost")) ** 2)
    known = _scored(items).where("lost IS NOT NULL")
    return known.agg(F.count("*").alias("customers"), error("churn_probability").alias("squared_error"), error("orders_share").alias("orders_squared_error"))
