"""Display formatting for the dashboard."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, floor, format_number, lit, when

from restock.functions.numbers import nearest_whole, coalesce_zero, round_amount


def format_currency(amount: Column | str, currency: str) -> Column:
    """Format an amount in whole currency units with thousands separators, e.g. ``AED 1,235``. Null shows as 0."""
    rounded = nearest_whole(round_amount(coalesce_zero(amount)))
    sign = when(rounded < 0, "-").otherwise("")
    return concat(
        sign, lit(f"{currency}\N{NO-BREAK SPACE}"), format_number(F.abs(rounded), 0)
    )


def quantity_label(quantity: Column) -> Column:
    """Format a quantity as an integer with an explicit sign. Ties round toward +inf, so -2.5 shows as ``-2``."""
    rounded = floor(quantity + 0.5)
    return concat(when(rounded >= 0, "+").otherwise(""), rounded.cast("string"))


def count_label(count: Column | str) -> Column:
    """Format a count with thousands separators."""
    return format_number(count, 0)
