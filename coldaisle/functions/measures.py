"""Efficiency metrics and null-safe arithmetic helpers."""

from collections.abc import Iterable
from functools import reduce
from operator import add, and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, try_divide, when

from coldaisle.schemas import FAULT, OFFLINE, WARNING

# The last digits of a floating-point sum depend on summation order. Values are compared
# at this precision so that results do not depend on partitioning.
DECIMALS = 9
TOLERANCE = 1e-9
# A sum this small relative to the magnitude of its terms is rounding error and counts as zero.
CANCELLATION_TOLERANCE = 1e-13


def round_for_comparison(value: Column | str) -> Column:
    """Round off floating-point error before comparing a value with a threshold."""
    return F.round(value, DECIMALS)


def snap_to_zero(value: Column) -> Column:
    """Replace values within ``TOLERANCE`` of zero with 0."""
    return when(F.abs(value) <= TOLERANCE, 0.0).otherwise(value)


def net_sum(terms: Column | str) -> Column:
    """Sum the terms, returning exactly 0 if they cancel out, regardless of summation order."""
    raw_sum = F.sum(terms)
    return when(
        F.abs(raw_sum) < F.sum(F.abs(terms) * CANCELLATION_TOLERANCE), 0.0
    ).otherwise(raw_sum)


def net_mean(terms: Column | str) -> Column:
    """Compute the mean using :func:`net_sum`."""
    return try_divide(net_sum(terms), count(terms))


def safe_ratio(dividend: Column | str, divisor: Column | str) -> Column:
    """Divide, returning null if the divisor is zero. Aggregate divisors with :func:`net_sum`."""
    return try_divide(dividend, divisor)


def value_when(condition: Column, value: Column | str) -> Column:
    """Return the value where the condition is true, otherwise null so that aggregates skip it."""
    return when(condition, _to_column(value))


def null_to_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null if it has no non-null values."""
    return null_to_zero(F.sum(value))


def finite_or_null(value: Column | str) -> Column:
    """Replace non-finite values, such as overflows caused by extreme readings, with null."""
    return value_when(F.abs(value) < float("inf"), value)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to ``[low, high]``, preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def it_load(power: Column, cooling: Column) -> Column:
    """Compute the IT load: power minus cooling."""
    return power - cooling


def pue(power: Column, cooling: Column) -> Column:
    """Compute power usage effectiveness: ``(power + cooling) / power``. Lower is better."""
    return safe_ratio(power + cooling, power)


def efficiency(power: Column, cooling: Column) -> Column:
    """Compute the IT load as a fraction of power. This equals 2 minus :func:`pue`."""
    return safe_ratio(it_load(power, cooling), power)


def fault_counts() -> list[Column]:
    """Return aggregates that count readings by status: ``warnings``, ``faults`` and ``offline``."""
    statuses = {"warnings": WARNING, "faults": FAULT, "offline": OFFLINE}
    return [
        count_if(col("status") == status).alias(name)
        for name, status in statuses.items()
    ]


def all_not_null(*columns: str) -> Column:
    """Return true where all of the given columns are non-null."""
    return reduce(and_, (col(column).isNotNull() for column in columns))


def null_to_false(condition: Column) -> Column:
    """Treat a null condition as false."""
    return coalesce(condition, lit(False))


def any_of(conditions: Iterable[Column]) -> Column:
    """Return true where at least one condition is true, otherwise false (never null)."""
    return null_to_false(reduce(or_, conditions))


def total(terms: Iterable[Column]) -> Column:
    """Return the row-wise sum of several expressions."""
    return reduce(add, terms)


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value
