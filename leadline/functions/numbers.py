"""Rounding, division and aggregation helpers that follow the marts' rules for ties, zeros and nulls."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, lit, pmod, rint

TICKS_PER_DAY = 10_000
"""Time in status has four decimal places and is summed as integer ticks, so sums do not depend on row order."""


def as_column(value: Column | str) -> Column:
    """Return a `Column` for a column or column name."""
    return col(value) if isinstance(value, str) else value


def round_scaled(value: Column, decimals: int) -> Column:
    """Round a double by scaling it, rounding half to even and scaling it back.

    Spark's `round` and `bround` use the decimal representation instead, and give different results
    for values such as 1.015.
    """
    scale = float(10**decimals)
    return rint(value * scale) / scale


def to_ticks(days: Column | str) -> Column:
    """Convert days to integer ticks (ten-thousandths of a day)."""
    return rint(as_column(days) * float(TICKS_PER_DAY)).cast("long")


def sum_days(days: Column | str) -> Column:
    """Sum days exactly at four decimal places, returning 0 if there are no non-null values."""
    return sum_or_zero(to_ticks(days)) / TICKS_PER_DAY


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null if there are no non-null values."""
    return coalesce(F.sum(value), lit(0))


def floor_divide(value: Column, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity. Exact over the full range of a long."""
    divisor_col = lit(divisor)
    return call_function("div", value - pmod(value, divisor_col), divisor_col)
