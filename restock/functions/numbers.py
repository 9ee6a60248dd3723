"""Arithmetic on quantities and monetary amounts."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, lit, rint, signum, when


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with a 0 of the same type."""
    return coalesce(value, lit(0))


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return coalesce_zero(F.sum(value))


def sum_columns(columns: Iterable[Column]) -> Column:
    """Sum columns row-wise, from left to right."""
    return reduce(operator.add, columns)


def units_to_cover(monthly_rate: Column, months: int | Column) -> Column:
    """Return the units needed to cover ``months`` of sales at a monthly rate, rounded up.

    The rate must be a double: as a decimal, 2/3 rounds up to 0.666667, so three months need 3 units instead of 2.
    """
    return ceil(monthly_rate * months)


def nearest_whole(value: Column) -> Column:
    """Round to the nearest integer, ties away from zero. Avoids ``round``, which allocates a decimal per row."""
    half_even = rint(value)
    return when(F.abs(value - half_even) == 0.5, value + signum(value) / 2).otherwise(
        half_even
    )


def round_amount(amount: Column | str) -> Column:
    """Round to six decimal places to remove floating-point summation error before ranking or display."""
    return F.round(amount, 6)
