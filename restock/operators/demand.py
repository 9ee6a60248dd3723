"""Demand calculations (forecast minus stock) and demand reports.

Values are not clamped: negative demand is a surplus, and negative stock increases demand.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, col, desc_nulls_last, when

from restock.functions.numbers import coalesce_zero, units_to_cover
from restock.functions.rules import any_of
from restock.functions.text import brand_code
from restock.operators.forecast import (
    horizon_forecast,
    slow_mover_forecast,
    unit_columns,
)
from restock.operators.inventory import is_reported, with_item_details
from restock.operators.ranking import with_row_number
from restock.operators.sales import unpivot_markets
from restock.settings import Settings


def with_stock(
    forecasts: DataFrame, positions: DataFrame, settings: Settings
) -> DataFrame:
    """Left join stock positions to the output of ``compute_item_forecasts``.

    Adds a ``<market>_stock`` column per market, with the same values as ``build_market_stock_report``.
    """
    reported = is_reported(settings)
    stock_columns = {
        f"{market}_stock": when(reported, col(f"{market}_total_qty"))
        for market in settings.market_codes
    }
    return forecasts.join(positions, "item_code", "left").withColumns(stock_columns)


def planning_base(
    forecasts: DataFrame, positions: DataFrame, items: DataFrame, settings: Settings
) -> DataFrame:
    """Return one row per planned item with its forecasts, stock and details.

    All three inputs have one row per item, so the joins cannot be skewed, and the two aggregates
    are already partitioned by the join key. Every demand and order report is a projection of this result.
    """
    return with_item_details(
        with_stock(forecasts, positions, settings), items
    ).withColumn("brand_code", brand_code())


def demand_column_name(market: str, months: int) -> str:
    return f"{market}_{months}_month_demand"


def nullable_shortage(market: str, months: int) -> Column:
    """Return a market's stock shortage over ``months``, or null if its stock is null."""
    return units_to_cover(col(f"{market}_monthly_forecast"), months) - col(
        f"{market}_stock"
    )


def shortage(market: str, months: int | Column) -> Column:
    """Return a market's stock shortage over ``months``, treating null stock as zero."""
    return units_to_cover(col(f"{market}_monthly_forecast"), months) - coalesce_zero(
        f"{market}_stock"
    )


def market_demand(planning_df: DataFrame, market: str, settings: Settings) -> DataFrame:
    """Return one market's demand at every horizon, for items present in the item master."""
    return planning_df.filter(col("in_master")).select(
        "item_code",
        "brand_code",
        *unit_columns(market, settings),
        f"{market}_monthly_forecast",
        f"{market}_monthly_forecast{settings.long_suffix}",
        slow_mover_forecast(market, settings),
        "item_name",
        "brand",
        "valuation_rate",
        *(
            nullable_shortage(market, months).alias(demand_column_name(market, months))
            for months in settings.demand_horizons
        ),
        *(f"{code}_stock" for code in settings.market_codes),
    )


def demand_sort_order(demand_column: str) -> list[Column]:
    """Return the sort order for the buyers' demand reports: brand, then descending demand, then item code."""
    return [asc("brand_code"), desc_nulls_last(demand_column), asc("item_code")]


def rank_market_demand(planning_df: DataFrame, settings: Settings) -> DataFrame:
    """Number the rows of each market's demand report in ``demand_sort_order``."""
    months = settings.review_horizon
    demand_column = f"demand_{months}_month"
    market_demand = unpivot_markets(
        planning_df.filter(col("in_master")),
        settings,
        ["item_code", "brand_code"],
        lambda market: {demand_column: nullable_shortage(market, months)},
    ).select("market", "item_code", "brand_code", demand_column)
    return with_row_number(
        market_demand, "report_row", demand_sort_order(demand_column), within=["market"]
    )


def combined_forecast(planning_df: DataFrame, settings: Settings) -> DataFrame:
    """Combine all markets' forecasts and stock in one report, preserving null stock and items not in the master."""
    markets = settings.market_codes
    near_term_columns = [
        (
            f"{market}_monthly_forecast",
            horizon_forecast(market, settings.forecast_horizon),
        )
        for market in markets
    ]
    return planning_df.select(
        "item_code",
        *(column for pair in near_term_columns for column in pair),
        "item_name",
        "brand",
        "valuation_rate",
        *(horizon_forecast(market, settings.review_horizon) for market in markets),
        *(f"{market}_stock" for market in markets),
    )


def order_demand_expressions(settings: Settings) -> dict[str, Column]:
    """Return each market's shortage over the order horizon, keyed by its report column name."""
    months = settings.order_horizon
    return {
        demand_column_name(market, months): shortage(market, months)
        for market in settings.market_codes
    }


def danger_zone(planning_df: DataFrame, settings: Settings) -> DataFrame:
    """Return items forecast to stock out in any market within the order horizon, regardless of other markets' stock."""
    demand_exprs = order_demand_expressions(settings)
    at_risk_items = planning_df.withColumns(demand_exprs).filter(
        any_of(col(name) > 0 for name in demand_exprs)
    )
    return at_risk_items.select(
        "item_code",
        "brand_code",
        "item_name",
        "valuation_rate",
        "brand",
        *(f"{market}_monthly_forecast" for market in settings.market_codes),
        *demand_exprs,
        *(
            coalesce_zero(f"{market}_stock").alias(f"{market}_stock")
            for market in settings.market_codes
        ),
    )


def compute_market_coverage(
    forecasts_with_stock: DataFrame, settings: Settings
) -> DataFrame:
    """Unpivot ``with_stock`` output to one row per market and item, with run rate, stock and order-horizon demand."""

    def build_metrics(market: str) -> dict[str, Column]:
        return {
            "monthly_forecast": col(f"{market}_monthly_forecast"),
            "stock": coalesce_zero(f"{market}_stock"),
            "demand": shortage(market, settings.order_horizon),
        }

    coverage = unpivot_markets(
        forecasts_with_stock, settings, ["item_code"], build_metrics
    )
    return coverage.select("market", "item_code", "monthly_forecast", "stock", "demand")
