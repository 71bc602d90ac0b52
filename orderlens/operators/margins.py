"""What explains the differences in profit margin."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.features import profit_margin_pct
from orderlens.operators import uses

RATE = "order_item_discount_rate"
GROUPS = ("category_name", "shipping_mode", "market", "customer_segment")


def _explained(gram: np.ndarray, products: np.ndarray, used: np.ndarray) -> float:
    """The sum of squares that the best fit by the ``used`` columns explains, from the columns' products with each other and with the margin."""
    return float(products[used] @ np.linalg.pinv(gram[np.ix_(used, used)], rcond=1e-11, hermitian=True) @ products[used])


@uses("order_profit_per_order", "sales", RATE, *GROUPS)
def margin_drivers(items: DataFrame) -> DataFrame:
    """For each factor, the share of the variance of item margins that it explains alone, and the others without it.

    Fits margins by least squares, with a slope for the discount rate and an amount for each group of the other
    factors. Spark sums up the items per combination of groups; only these sums, of which there are a few thousand
    however many items there are, are read to solve the equations. Items without sales, discount rate or segment
    are left out. There are no rows if all margins are equal.
    """
    margins = items.where(f"sales <> 0 AND {RATE} IS NOT NULL AND customer_segment IS NOT NULL").select(
        *GROUPS, F.col(RATE).alias("x"), profit_margin_pct().alias("y")
    ).where("y IS NOT NULL")
    means = margins.agg(F.avg("x").alias("x"), F.avg("y").alias("y"), (F.min("y") < F.max("y")).alias("differ")).first()
    schema = "factor string, r2_alone double, r2_without double, r2_all double"
    if not means["differ"]:
        return items.sparkSession.createDataFrame([], schema)
    x, y = F.col("x") - F.lit(means["x"]), F.col("y") - F.lit(means["y"])  # sums of squares of large numbers would lose digits
    sums = margins.groupBy(*GROUPS).agg(F.count("*").alias("n"), *(F.sum(v).alias(k) for k, v in {"x": x, "y": y, "xx": x * x, "xy": x * y, "yy": y * y}.items()))
    cells = sums.toPandas()
    total = float(cells["yy"].sum())

    # Columns: the constant, the discount rate, and one for each group, which is 1 for its items.
    codes = [cells[c].factorize(use_na_sentinel=False)[0] for c in GROUPS]
    marks = np.hstack([np.ones((len(cells), 1)), *(np.eye(c.max() + 1)[c] for c in codes)])
    owner = np.array(["", *(name for name, c in zip(GROUPS, codes) for _ in range(c.max() + 1)), RATE])
    rates = marks.T @ cells["x"].to_numpy()
    gram = np.block([[marks.T @ (marks * cells[["n"]].to_numpy()), rates[:, None]], [rates[None, :], np.array([[cells["xx"].sum()]])]])
    products = np.append(marks.T @ cells["y"].to_numpy(), cells["xy"].sum())

    share = lambda used: _explained(gram, products, used | (owner == "")) / total
    every = min(share(owner != ""), 1.0)
    rows = [(name, *(min(max(share(used), 0.0), every) for used in (owner == name, owner != name)), every) for name in (RATE, *GROUPS)]
    return items.sparkSession.createDataFrame(rows, schema)
