"""Guarded arithmetic with the feature conventions for undefined values.

Feature values never hold NaN or infinity: a non-zero amount over zero is
stored as +/-999999999 by sign and 0/0 as NULL.  Spark's ANSI mode raises on
division by zero, so every ratio goes through :func:`ratio`.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

LIMIT = 999999999.0
MICROS_PER_DAY = 86_400_000_000


def ratio(num: Column, den: Column) -> Column:
    """``num / den`` as double; +/-LIMIT for a non-zero over zero, NULL for 0/0."""
    num = num.cast("double")
    den = den.cast("double")
    return (F.when(den != 0, num / den)
            .when(num > 0, F.lit(LIMIT))
            .when(num < 0, F.lit(-LIMIT)))


def clamp(value: Column) -> Column:
    """Replace +/-infinity by +/-LIMIT and NaN by NULL; finite values pass."""
    v = value.cast("double")
    return (F.when(F.isnan(v), F.lit(None).cast("double"))
            .when(v == float("inf"), F.lit(LIMIT))
            .when(v == float("-inf"), F.lit(-LIMIT))
            .otherwise(v))


def floor_days(start: Column, end: Column) -> Column:
    """Whole elapsed days from ``start`` to ``end``, floored (23 hours is 0, -1 hour is -1)."""
    micros = F.timestamp_diff("MICROSECOND", start, end)
    return F.floor(micros / F.lit(MICROS_PER_DAY)).cast("bigint")


# Decimals of more than 18 digits are slow to add up, so sums of amounts are taken over two integers instead.
HIGH = 10_000_000


def split_amount(amount: Column) -> tuple[Column, Column]:
    """An amount with two decimals as two integers: its whole multiples of ``HIGH``, and the rest in hundredths."""
    unit = F.lit(Decimal(HIGH))
    return F.call_function("div", amount, unit), ((amount % unit) * 100).cast("bigint")


def sum_split(high: Column, low: Column) -> Column:
    """The exact sum of amounts given by :func:`split_amount`; NULL when all are NULL."""
    return (F.sum(high) * F.lit(Decimal(HIGH)) + F.sum(low) * F.lit(Decimal("0.01"))).cast("decimal(38,2)")


def nz(value: Column) -> Column:
    """NULL as 0."""
    return F.coalesce(value, F.lit(0))
