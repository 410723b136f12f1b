"""Arithmetic with explicit handling of nulls, zeros and NaN."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    expr,
    isnull,
    lit,
    pmod,
    try_divide,
    when,
    xxhash64,
)


def as_column(value: Column | str) -> Column:
    """Convert a column name to a ``Column``, returning an existing ``Column`` unchanged."""
    return col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Return true for a finite number, false for NaN or infinity, and null for null."""
    return F.abs(value) < float("inf")


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null if ``denominator`` is 0."""
    return try_divide(as_column(numerator) * 100.0, denominator)


def floor_divide(value: Column | str, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity. Exact over the full ``bigint`` range."""
    return call_function("div", as_column(value) - pmod(value, divisor), lit(divisor))


def bit_mask(position: Column) -> Column:
    """Return a ``bigint`` with only the bit at ``position`` (0 to 63) set."""
    return call_function("shiftleft", lit(1).cast("bigint"), position.cast("int"))


def clip_lower(value: Column | str, lower_bound: Column | str) -> Column:
    """Clip ``value`` to a minimum of ``lower_bound``.

    Unlike ``greatest``, this preserves a null value: an object that was never recovered must not be assigned
    a recovery time. NaN compares greater than any number.
    """
    value = as_column(value)
    lower_bound = as_column(lower_bound)
    return when(value < lower_bound, lower_bound).otherwise(value)


def sum_or_zero(value: Column | str) -> Column:
    """Sum ``value``, returning 0 instead of null if there are no non-null values."""
    return coalesce(F.sum(value), lit(0))


def sum_if(condition: Column, value: Column | str) -> Column:
    """Sum ``value`` over the rows that match ``condition``, returning 0 if there are none."""
    return sum_or_zero(when(condition, as_column(value)))


def row_hash(*columns: str) -> Column:
    """Return a 64-bit hash of the columns. Unlike plain ``xxhash64``, it accounts for which of them are null."""
    return xxhash64(*columns, *map(isnull, columns))


def bigint_array(values: Iterable[int]) -> Column:
    """Build an array literal of any length, passed to Spark as one expression instead of element by element."""
    return expr(f"array({', '.join(f'{value:d}L' for value in values)})")
