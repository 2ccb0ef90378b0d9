"""Money and ratio expressions.

Money is ``decimal(18,2)`` everywhere, so sums do not depend on how rows are
partitioned.  Averages and percentages are computed from exact integers and
rounded once, half away from zero, to two places.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(18, 2)
_WIDE_INT = DecimalType(38, 0)

# Order statuses that carry revenue: completed adds it, returned takes it back.
COMPLETED = "completed"
RETURNED = "returned"
CANCELLED = "cancelled"
STATUSES = (COMPLETED, RETURNED, CANCELLED)


def as_money(col: Column) -> Column:
    return col.cast(MONEY)


def round_money(col: Column) -> Column:
    """Round an exact decimal to cents, half away from zero."""
    return F.round(col, 2).cast(MONEY)


def net_amount(status: Column, revenue: Column) -> Column:
    """Revenue when completed, minus revenue when returned, else 0."""
    return (F.when(status == COMPLETED, revenue)
            .when(status == RETURNED, -revenue)
            .otherwise(F.lit(0).cast(MONEY)))


def _hundredths(col: Column) -> Column:
    """An amount with at most two decimals (or a count) as a whole number of hundredths."""
    return (col.cast(DecimalType(36, 2)) * F.lit(100)).cast(_WIDE_INT)


def rounded_ratio(numer: Column, denom: Column, times: int = 1) -> Column:
    """``round(times * numer / denom, 2)``, half away from zero, as decimal(18,2).

    Both operands hold at most two decimals.  The quotient is formed from whole
    numbers with Spark's exact integral division (``div``), so nothing is
    rounded before the final step.  A zero or null denominator gives null.
    """
    n = _hundredths(numer) * F.lit(100 * times)
    d = _hundredths(denom)
    magnitude = F.call_function("div", F.lit(2) * F.abs(n) + F.abs(d), F.lit(2) * F.abs(d))
    hundredths = F.signum(n).cast("bigint") * F.signum(d).cast("bigint") * magnitude
    return F.when(d != 0, (hundredths.cast(_WIDE_INT) / F.lit(100)).cast(MONEY))


def mean_money(total: Column, count: Column) -> Column:
    """Exact mean of amounts rounded to cents; null when ``count`` is 0."""
    return rounded_ratio(total, count)


def percent(part: Column, whole: Column) -> Column:
    """``100 * part / whole`` rounded to two places; null when ``whole`` is 0."""
    return rounded_ratio(part, whole, times=100)
