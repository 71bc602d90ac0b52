"""Column-level helpers.

Money columns are stored as doubles but carry two decimals. Sums and ratios are
computed on DECIMAL values so that totals are exact and independent of the order in
which partitions are combined; rounding is HALF_UP (Spark's ``round``), and results
are cast back to DOUBLE at the end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c: str | Column) -> Column:
    """A two-decimal money value as an exact DECIMAL."""
    return col(c).cast(MONEY)


def money_sum(c: str | Column) -> Column:
    """Exact sum of a money column (null when it has no values)."""
    return F.sum(money(c))


def money_mean(c: str | Column) -> Column:
    """Mean of a money column as a DECIMAL with enough scale to round exactly."""
    return F.try_divide(
        F.sum(money(c)).cast("decimal(22,2)"), F.count(col(c)).cast("decimal(14,0)")
    )


def ratio(num: Column, den: Column, scale: float = 1.0) -> Column:
    """num / den × scale, null when den is 0 or null; exact for DECIMAL inputs."""
    n = num * F.lit(scale).cast("decimal(10,0)") if scale != 1.0 else num
    return F.try_divide(n, F.when(den != 0, den))


def quotient(num: Column, den: Column, digits: int = 2, scale: int = 1) -> Column:
    """num / den × scale, rounded half up once; null when den is 0 or null.

    Both are counts or exact sums of money. The division runs on whole cents, as a
    DECIMAL quotient would already be rounded to a few decimals.
    """
    def cents(c: Column) -> Column:
        return (c.cast("decimal(36,2)") * F.lit(100).cast("decimal(3,0)")).cast("decimal(30,0)")

    n, d = cents(num), cents(den)
    doubled = F.abs(n) * F.lit(2 * scale * 10 ** digits).cast("decimal(8,0)")
    units = F.call_function("div", doubled + F.abs(d), F.abs(d) * F.lit(2).cast("decimal(1,0)"))
    return F.when(d != 0, F.when((n < 0) != (d < 0), -units).otherwise(units) / F.lit(10.0 ** digits))


def count_pct(part: Column, whole: Column) -> Column:
    """part × 100 / whole for counts, exact (DECIMAL), null when whole is 0."""
    return F.try_divide(
        part.cast("decimal(20,0)") * F.lit(100), F.when(whole != 0, whole).cast("decimal(20,0)")
    )


def round_half_up(c: Column, digits: int = 2) -> Column:
    """Round half away from zero and return a DOUBLE."""
    return F.round(c, digits).cast("double")


def to_double(c: Column) -> Column:
    return c.cast("double")


def ci_equals(c: str | Column, literal: str) -> Column:
    """Case-insensitive equality with a text literal, without trimming.

    Stands in for a case-insensitive collation: ``'Late delivery'`` and
    ``'LATE DELIVERY'`` match ``'late delivery'``, ``' Late delivery'`` does not.
    """
    return F.lower(col(c)) == F.lit(literal.lower())


def count_where(cond: Column) -> Column:
    """Number of rows where ``cond`` is true (null counts as false)."""
    return F.count(F.when(cond, F.lit(1)))


def sum_flag(cond: Column) -> Column:
    """SUM over a boolean as 0/1; null when every row's condition is null."""
    return F.sum(cond.cast("int"))
