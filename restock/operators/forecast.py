"""Run-rate forecasts that project average monthly sales over a horizon."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, inline, struct, when

from restock.functions.dates import timestamp_ntz_literal
from restock.functions.numbers import coalesce_zero, units_to_cover
from restock.operators.sales import (
    SERIES_KEYS,
    filter_demand_lines,
    filter_item_lines,
    filter_booked_as_of,
    filter_posted_since,
)
from restock.settings import Settings


def compute_item_forecasts(sales: DataFrame, settings: Settings) -> DataFrame:
    """Compute per-market units and run rates for each item sold by any company in the long window.

    All markets, channels and both windows are conditional sums in a single aggregation. Sales are
    scanned once and partially aggregated before the shuffle, so high-volume items cause no skew, and
    Spark prunes unused aggregates. ``sales`` may be a streaming DataFrame.

    Each market gets ``<market>_units_sold``, ``<market>_<channel>_sales`` and
    ``<market>_monthly_forecast``, the same columns with the long-window suffix, and ``<market>_selling``.
    Recent units are null, not 0, for items with no lines in the recent window.
    """
    lines = filter_posted_since(filter_item_lines(sales), settings.long_start).select(
        "item_code",
        "stock_qty",
        (col("posting_date") >= timestamp_ntz_literal(settings.recent_start)).alias(
            "recent"
        ),
        *(
            col("company").isin(*market.companies).alias(f"in_{market.code}")
            for market in settings.markets
        ),
        *(
            col("customer_group").isin(*groups).alias(f"via_{name}")
            for name, groups in settings.channels.items()
        ),
    )
    agg_exprs, run_rates = [], {}
    for market in settings.market_codes:
        conditions = {f"{market}_units_sold": f"in_{market}"}
        conditions |= {
            f"{market}_{channel}_sales": f"in_{market} AND via_{channel}"
            for channel in settings.channels
        }
        for name, condition in conditions.items():
            units = f"sum(if({condition}, stock_qty, 0))"
            agg_exprs += [
                f"{units} FILTER (WHERE recent) AS {name}",
                f"{units} AS {name}{settings.long_suffix}",
            ]
        agg_exprs.append(
            f"count_if(in_{market} AND stock_qty > 0) > 0 AS {market}_selling"
        )
        for suffix, months in [
            ("", settings.recent_months),
            (settings.long_suffix, settings.long_months),
        ]:
            run_rates[f"{market}_monthly_forecast{suffix}"] = (
                channel_units(market, settings, suffix) / months
            )
    return lines.groupBy("item_code").agg(*map(expr, agg_exprs)).withColumns(run_rates)


def channel_units(market: str, settings: Settings, suffix: str = "") -> Column:
    """Sum a market's channel columns from ``compute_item_forecasts`` for the window selected by ``suffix``."""
    return expr(
        " + ".join(
            f"coalesce({market}_{channel}_sales{suffix}, 0)"
            for channel in settings.channels
        )
    )


def unit_columns(market: str, settings: Settings) -> list[Column | str]:
    """Return a market report's total and per-channel unit columns for both windows."""
    columns: list[Column | str] = []
    for suffix in ("", settings.long_suffix):
        columns.append(col(f"{market}_units_sold{suffix}").alias(f"units_sold{suffix}"))
        columns.extend(
            f"{market}_{channel}_sales{suffix}" for channel in settings.channels
        )
    return columns


def horizon_forecast(market: str, months: int) -> Column:
    """Return a market's forecast over ``months``, in whole units."""
    return units_to_cover(col(f"{market}_monthly_forecast"), months).alias(
        f"{market}_{months}_month_forecast"
    )


def slow_mover_forecast(market: str, settings: Settings) -> Column:
    """Project the long-window run rate over the slow-mover horizon, in whole units."""
    units = units_to_cover(
        col(f"{market}_monthly_forecast{settings.long_suffix}"), settings.slow_horizon
    )
    return units.alias(f"slow_{market}_forecast_{settings.slow_horizon}_months")


def build_market_forecast(
    forecasts: DataFrame, market: str, settings: Settings
) -> DataFrame:
    """Build one market's forecast report from the output of ``compute_item_forecasts``."""
    return forecasts.select(
        "item_code",
        *unit_columns(market, settings),
        f"{market}_monthly_forecast",
        horizon_forecast(market, settings.forecast_horizon),
        f"{market}_monthly_forecast{settings.long_suffix}",
        slow_mover_forecast(market, settings),
    )


def aggregate_recent_units(sales: DataFrame, settings: Settings) -> DataFrame:
    """Sum net ``units`` per item in the recent window, across all companies and customer groups."""
    lines = filter_posted_since(filter_item_lines(sales), settings.recent_start)
    return lines.groupBy("item_code").agg(F.sum("stock_qty").alias("units"))


def reorder_points(recent_units: DataFrame, settings: Settings) -> DataFrame:
    """Compute reorder points for items from ``aggregate_recent_units`` that meet the sales threshold.

    Forecast columns use the home-market prefix that buyers are familiar with, but include all companies.
    """
    run_rate = col("units") / settings.recent_months
    home_market = settings.home_market
    horizon = settings.forecast_horizon
    return recent_units.filter(col("units") >= settings.min_reorder_units).select(
        "item_code",
        col("units").alias("units_sold"),
        run_rate.alias(f"{home_market}_monthly_forecast"),
        (run_rate * horizon).alias(f"{home_market}_{horizon}_month_forecast"),
        units_to_cover(run_rate, settings.order_horizon).alias("reorder_point"),
    )


def aggregate_units_per_run(
    lines: DataFrame, keys: list[str], run_times: Sequence[datetime], settings: Settings
) -> DataFrame:
    """Sum recent ``units`` per key as of each ``run_at``, in a single scan.

    Each run includes only lines booked by its run time, so late-arriving data never changes an earlier run.
    """
    window_starts = {run_at: settings.at(run_at).recent_start for run_at in run_times}
    run_structs = []
    for run_at, start in window_starts.items():
        in_run = (col("entered_at") <= timestamp_ntz_literal(run_at)) & (
            col("posting_date") >= timestamp_ntz_literal(start)
        )
        units = F.sum(when(in_run, coalesce_zero("stock_qty")))
        run_structs.append(
            struct(timestamp_ntz_literal(run_at).alias("run_at"), units.alias("units"))
        )
    candidate_lines = filter_posted_since(
        filter_booked_as_of(lines, max(window_starts)), min(window_starts.values())
    )
    runs_by_key = candidate_lines.groupBy(*keys).agg(array(*run_structs).alias("runs"))
    return (
        runs_by_key.select(*keys, inline("runs"))
        .filter(col("units").isNotNull())
        .select("run_at", *keys, "units")
    )


def with_run_rate(recent_units: DataFrame, settings: Settings) -> DataFrame:
    """Add monthly and horizon forecast columns derived from recent ``units``."""
    run_rate = col("units") / settings.recent_months
    horizon = settings.forecast_horizon
    return recent_units.withColumns(
        {
            "monthly_forecast": run_rate,
            f"forecast_{horizon}_month": units_to_cover(run_rate, horizon),
        }
    )


def compute_point_in_time_forecasts(
    sales: DataFrame, run_times: Sequence[datetime], settings: Settings
) -> DataFrame:
    """Compute the forecast per market and item as of each timestamp in ``run_times``."""
    units_per_run = aggregate_units_per_run(
        filter_demand_lines(sales, settings), SERIES_KEYS, run_times, settings
    )
    return with_run_rate(units_per_run, settings)
