"""Monthly demand history per market and item, and backtesting of run-rate forecasts."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_size,
    avg,
    col,
    count,
    expr,
    get,
    posexplode,
    sqrt,
)

from restock.functions.dates import (
    day,
    month_start,
    subtract_months,
    posting_month,
    timestamp_ntz_literal,
)
from restock.functions.numbers import sum_columns, coalesce_zero, total
from restock.functions.text import brand_code
from restock.operators.sales import SERIES_KEYS, filter_demand_lines, market_lines
from restock.session import with_computed
from restock.settings import Settings

MONTHLY_KEYS = [*SERIES_KEYS, "posting_month"]

_BLOCK_MONTHS = 48


def last_full_month(settings: Settings) -> datetime:
    """Return the start of the last full month as of the planning time."""
    return subtract_months(month_start(settings.as_of), 1)


def offset_from_last_full_month(months: Column, settings: Settings) -> Column:
    """Return the first day of the month ``months`` after the last full month."""
    return add_months(day(last_full_month(settings)), months)


def demand_months(sales: DataFrame, settings: Settings) -> DataFrame:
    """Sum net ``units`` per market, item and full month with sales. The last full month has ``age`` 0.

    Lines are aggregated by month before repartitioning by series, so each series has at most one row
    per month regardless of sales volume. Downstream per-series aggregations need no further shuffle.
    """
    last_month = last_full_month(settings)
    age = expr(
        f"({last_month.year} - year(posting_date)) * 12 + {last_month.month} - month(posting_date)"
    )
    return (
        filter_demand_lines(sales, settings)
        .filter(
            col("posting_date") < timestamp_ntz_literal(month_start(settings.as_of))
        )
        .groupBy(*SERIES_KEYS, age.alias("age"))
        .agg(total("stock_qty").alias("units"))
        .repartition(*SERIES_KEYS)
    )


def demand_series(monthly_demand: DataFrame) -> DataFrame:
    """Return one row per series in ``demand_months``, with ``units`` as a dense, zero-filled array.

    The array runs from the month of the first sale to the last full month. Months are pivoted in
    fixed-size blocks, which compiles to a hash aggregate and is several times faster than collecting them.
    """
    pivot_exprs = ", ".join(
        f"coalesce(sum(units) FILTER (WHERE place = {n}), 0)"
        for n in reversed(range(_BLOCK_MONTHS))
    )
    blocks = (
        monthly_demand.selectExpr(
            "*", f"age div {_BLOCK_MONTHS} AS block", f"age % {_BLOCK_MONTHS} AS place"
        )
        .groupBy(*SERIES_KEYS, "block")
        .agg(F.max("age").alias("age"), expr(f"array({pivot_exprs}) AS units"))
    )
    series = blocks.groupBy(*SERIES_KEYS).agg(
        F.max("age").alias("oldest"),
        expr("map_from_entries(collect_list(struct(block, units))) AS blocks"),
    )
    block_or_zeros = (
        f"coalesce(try_element_at(blocks, block), array_repeat(0D, {_BLOCK_MONTHS}))"
    )
    all_months = f"flatten(transform(sequence(oldest div {_BLOCK_MONTHS}, 0), block -> {block_or_zeros}))"
    units = expr(f"slice({all_months}, -oldest - 1, oldest + 1)")
    return with_computed(series, "units", units).select(*SERIES_KEYS, "units")


def monthly_demand(series: DataFrame, settings: Settings) -> DataFrame:
    """Explode ``demand_series`` into one row per series and month, with moving averages for both windows."""
    return _explode_months(series).select(
        "market",
        "item_code",
        offset_from_last_full_month(
            col("index") + 1 - array_size("units"), settings
        ).alias("posting_month"),
        col("actual").alias("units"),
        *(
            _moving_average(col("index"), window).alias(f"moving_avg_{window}m")
            for window in _window_lengths(settings)
        ),
    )


def backtest(series: DataFrame, settings: Settings) -> DataFrame:
    """Compute MAE and RMSE of one-month-ahead moving-average forecasts per market and brand."""
    windows = _window_lengths(settings)
    errors = {
        f"error_{window}": _moving_average(col("index") - 1, window) - col("actual")
        for window in windows
    }
    monthly_errors = (
        _explode_months(series).filter(col("index") > 0).withColumns(errors)
    )
    return monthly_errors.groupBy("market", brand_code().alias("brand_code")).agg(
        count("*").alias("case_count"),
        F.sum("actual").alias("actual_units"),
        *(avg(F.abs(f"error_{window}")).alias(f"mae_{window}m") for window in windows),
        *(
            sqrt(avg(col(f"error_{window}") * col(f"error_{window}"))).alias(
                f"rmse_{window}m"
            )
            for window in windows
        ),
    )


def aggregate_monthly_sales(sales: DataFrame, settings: Settings) -> DataFrame:
    """Aggregate line count, net units and latest entry time per market, item and month, across all customer groups."""
    lines = market_lines(sales, settings).filter(col("posting_date").isNotNull())
    return lines.groupBy(*SERIES_KEYS, posting_month().alias("posting_month")).agg(
        count("*").alias("line_count"),
        total("stock_qty").alias("units"),
        F.max("entered_at").alias("last_entered_at"),
    )


def add_monthly_sales(existing: DataFrame, increment: DataFrame) -> DataFrame:
    """Add ``increment`` to existing ``aggregate_monthly_sales`` totals, returning only new and updated rows."""
    earliest_month = increment.agg(F.min("posting_month")).scalar()
    matched = existing.filter(col("posting_month") >= earliest_month).join(
        increment, MONTHLY_KEYS, "left_semi"
    )
    return (
        matched.unionByName(increment)
        .groupBy(*MONTHLY_KEYS)
        .agg(
            F.sum("line_count").alias("line_count"),
            F.sum("units").alias("units"),
            F.max("last_entered_at").alias("last_entered_at"),
        )
    )


def _window_lengths(settings: Settings) -> list[int]:
    return sorted({settings.recent_months, settings.long_months})


def _explode_months(series: DataFrame) -> DataFrame:
    return series.select("*", posexplode("units").alias("index", "actual"))


def _moving_average(index: Column, window: int) -> Column:
    """Return the mean of the ``window`` months ending at ``index``. Months before the series starts count as 0."""
    return (
        sum_columns(
            coalesce_zero(get("units", index - lag)) for lag in reversed(range(window))
        )
        / window
    )
