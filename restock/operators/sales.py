"""Sales filters and reshaping helpers shared by the planning calculations."""

from collections.abc import Callable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct

from restock.functions.dates import day, month_start, timestamp_ntz_literal
from restock.functions.rules import channel_filter, market_filter, market_of
from restock.settings import Settings

# Key columns that identify a demand time series and its forecast.
SERIES_KEYS = ["market", "item_code"]


def filter_posted_since(sales: DataFrame, start: datetime) -> DataFrame:
    """Return the lines posted at or after ``start``. There is no upper bound, so future-dated lines are included.

    A table partitioned by ``posting_month`` is also filtered on that column to enable partition
    pruning; Spark does not derive that filter from the timestamp.
    """
    if "posting_month" in sales.columns:
        sales = sales.filter(col("posting_month") >= day(month_start(start)))
    return sales.filter(col("posting_date") >= timestamp_ntz_literal(start))


def filter_booked_as_of(sales: DataFrame, as_of: datetime) -> DataFrame:
    """Return the lines booked at or before ``as_of``."""
    return sales.filter(col("entered_at") <= timestamp_ntz_literal(as_of))


def filter_item_lines(sales: DataFrame) -> DataFrame:
    """Return the lines with a non-null ``item_code``."""
    return sales.filter(col("item_code").isNotNull())


def market_lines(sales: DataFrame, settings: Settings) -> DataFrame:
    """Return the item lines that belong to a configured market, with a ``market`` column added."""
    return (
        filter_item_lines(sales)
        .filter(market_filter(settings))
        .withColumn("market", market_of(settings))
    )


def filter_demand_lines(sales: DataFrame, settings: Settings) -> DataFrame:
    """Return the market lines that count as demand: those sold through a configured channel."""
    return market_lines(sales, settings).filter(channel_filter(settings))


def unpivot_markets(
    df: DataFrame,
    settings: Settings,
    id_columns: Sequence[str],
    get_market_columns: Callable[[str], Mapping[str, Column]],
) -> DataFrame:
    """Unpivot per-market columns into rows per ``market``; ``get_market_columns`` returns a market's columns by output name."""
    market_structs = [
        struct(
            lit(market).alias("market"),
            *(value.alias(name) for name, value in get_market_columns(market).items())
        )
        for market in settings.market_codes
    ]
    return df.select(*id_columns, inline(array(*market_structs)))
