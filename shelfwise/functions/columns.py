"""Column expressions shared by the operators.

All of them are built from Spark's own functions, so they stay inside
whole-stage code generation. They pin down the numeric rules the plan
depends on: half-to-even rounding, truncation toward zero, null-propagating
maxima, and "exactly zero means one" divisors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def half_even(c: Column | str) -> Column:
    """Round to a whole number, halves to the even neighbour (72.5 -> 72)."""
    return F.bround(col(c), 0)


def trunc_long(c: Column | str) -> Column:
    """Drop the fraction, toward zero (10.9 -> 10, -10.9 -> -10)."""
    return col(c).cast("long")


def zero_as_one(c: Column | str) -> Column:
    """A divisor of exactly zero counts as one; nulls and other values stay."""
    c = col(c)
    return F.when(c == 0, F.lit(1)).otherwise(c)


def flag(cond: Column) -> Column:
    """1 when the condition holds, 0 when it fails or is null."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0)).cast("int")


def max_or_null(a: Column, b: Column) -> Column:
    """greatest(a, b) that stays null when either side is null."""
    return F.when(a.isNull() | b.isNull(), F.lit(None)).otherwise(F.greatest(a, b))


def min_or_null(a: Column, b: Column) -> Column:
    """least(a, b) that stays null when either side is null."""
    return F.when(a.isNull() | b.isNull(), F.lit(None)).otherwise(F.least(a, b))


def utc_date(c: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    days = F.floor(F.unix_micros(col(c)) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def hours_between(later: Column, earlier: Column) -> Column:
    """(later - earlier) in hours, as a fraction."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(float(MICROS_PER_HOUR))


def sum_or_zero(c: Column | str) -> Column:
    """Sum that reads an empty (or all-null) input as 0."""
    return F.coalesce(F.sum(col(c)), F.lit(0))


def money(c: Column | str) -> Column:
    """Money as text with thousands separators and two decimals: $1,234.12."""
    return F.concat(F.lit("$"), F.format_number(col(c), 2))
