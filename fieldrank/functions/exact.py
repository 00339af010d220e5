"""Order-independent sums and means of readings.

Floating-point sums depend on the order rows meet in a shuffle, so the same
input could give different last digits on different runs or partitionings.
Readings are therefore summed as decimals, which is exact, and converted back
to double at the end. Rounding "halves to even" is then done on the exact
decimal value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

READING_DECIMAL = "decimal(28,8)"
# Readings are also counted in integer units of 1e-8 for means reported unrounded.
UNITS_PER_ONE = 100_000_000


def as_decimal(c: str | Column) -> Column:
    """A double reading as an exact decimal (NaN must already be null)."""
    col = F.col(c) if isinstance(c, str) else c
    return col.cast(READING_DECIMAL)


def exact_sum(c: str | Column) -> Column:
    """Decimal sum of the non-null values, null when there are none."""
    return F.sum(as_decimal(c))


def exact_mean(c: str | Column) -> Column:
    """Decimal mean of the non-null values, null when there are none (for rounding)."""
    return F.avg(as_decimal(c))


def mean_double(c: str | Column) -> Column:
    """The mean of the non-null values as a double, null when there are none.

    Values are summed exactly as integer units of 1e-8 and divided once by the
    count, so the result is the double nearest the exact mean whatever the row
    order (for sums below about 9e7).
    """
    col = F.col(c) if isinstance(c, str) else c
    units = F.round(col * F.lit(float(UNITS_PER_ONE))).cast("decimal(38,0)")
    return F.sum(units).cast("double") / (F.count(col).cast("double") * F.lit(float(UNITS_PER_ONE)))


def round_half_even(c: Column, digits: int) -> Column:
    """Round an exact decimal to ``digits`` places, ties to even, as a double."""
    return F.bround(c, digits).cast("double")
