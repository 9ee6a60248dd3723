"""Replenishment beyond the standard order: transfers, reorder alerts, slow movers, excess stock and purchase plans."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    greatest,
    inline,
    least,
    lit,
    struct,
    try_divide,
    when,
)

from restock.functions.numbers import sum_columns, coalesce_zero, total, units_to_cover
from restock.functions.text import brand_code
from restock.operators.demand import shortage
from restock.operators.forecast import channel_units, slow_mover_forecast
from restock.operators.inventory import with_item_details
from restock.operators.sales import unpivot_markets
from restock.settings import Settings


def build_stock_base(
    forecasts: DataFrame, positions: DataFrame, items: DataFrame
) -> DataFrame:
    """Return one row per stocked item with its forecasts and details, including items with no sales."""
    return with_item_details(positions.join(forecasts, "item_code", "left"), items)


def plan_stock_transfers(
    base: DataFrame, first_market: str, second_market: str, settings: Settings
) -> DataFrame:
    """Plan the transfers between two markets that cover one's shortage from the other's surplus."""

    def build_transfer(source: str, target: str) -> Column:
        return struct(
            lit(source).alias("from_market"),
            lit(target).alias("to_market"),
            least(
                -shortage(source, settings.order_horizon),
                coalesce_zero(f"{source}_stock"),
            ).alias("spare"),
            shortage(target, settings.order_horizon).alias("need"),
        )

    transfers = base.select(
        "item_code",
        "valuation_rate",
        inline(
            array(
                build_transfer(first_market, second_market),
                build_transfer(second_market, first_market),
            )
        ),
    )
    transfer_qty = least("spare", "need")
    return transfers.filter(transfer_qty > 0).select(
        "item_code",
        "from_market",
        "to_market",
        transfer_qty.alias("transfer_qty"),
        (col("need") - transfer_qty).alias("still_short"),
        (transfer_qty * col("valuation_rate")).alias("transfer_value"),
    )


def reorder_alerts(
    reorder_points: DataFrame, positions: DataFrame, settings: Settings
) -> DataFrame:
    """Return the items whose unreserved stock across all markets is at or below their reorder point."""
    available = coalesce_zero("on_hand") - coalesce_zero("reserved")
    low_stock = reorder_points.join(positions, "item_code", "left").filter(
        available <= col("reorder_point")
    )
    return low_stock.select(
        "item_code",
        "reorder_point",
        coalesce_zero("on_hand").alias("on_hand"),
        coalesce_zero("reserved").alias("reserved"),
        available.alias("available"),
        (col("reorder_point") - available).alias("shortfall"),
        try_divide(available, f"{settings.home_market}_monthly_forecast").alias(
            "months_of_cover"
        ),
    )


def slow_mover_demand(base: DataFrame, settings: Settings) -> DataFrame:
    """Compute each market's shortage over the slow-mover horizon, for items with long-window sales but few recent ones."""

    def get_market_columns(market: str) -> dict[str, Column]:
        return {
            "recent_units": channel_units(market, settings),
            "long_units": channel_units(market, settings, settings.long_suffix),
            "forecast": slow_mover_forecast(market, settings),
            "stock": coalesce_zero(f"{market}_stock"),
        }

    demand = col("forecast") - col("stock")
    is_slow_mover = (col("recent_units") < settings.min_reorder_units) & (
        col("long_units") > 0
    )
    unpivoted = unpivot_markets(
        base, settings, ["item_code", "valuation_rate"], get_market_columns
    )
    return unpivoted.filter(
        is_slow_mover & (demand >= settings.min_order_units)
    ).select(
        "market",
        "item_code",
        col("long_units").alias(f"units{settings.long_suffix}"),
        col("forecast").alias(f"forecast_{settings.slow_horizon}_months"),
        "stock",
        demand.alias("demand"),
        (demand * col("valuation_rate")).alias("order_value"),
    )


def excess_stock(stock_base: DataFrame, settings: Settings) -> DataFrame:
    """Return the stock in ``stock_base`` exceeding demand over the longest horizon, flagged as dead if it no longer sells."""

    def get_market_columns(market: str) -> dict[str, Column]:
        required_qty = units_to_cover(
            col(f"{market}_monthly_forecast"), max(settings.demand_horizons)
        )
        return {
            "stock": coalesce_zero(f"{market}_total_qty"),
            "need": greatest(required_qty, lit(0)),
            "dead": ~col(f"{market}_selling").eqNullSafe(True),
        }

    excess_qty = col("stock") - col("need")
    unpivoted = unpivot_markets(
        stock_base, settings, ["item_code", "valuation_rate"], get_market_columns
    )
    return unpivoted.filter(excess_qty > 0).select(
        "market",
        "item_code",
        "stock",
        "need",
        excess_qty.alias("excess_qty"),
        (excess_qty * col("valuation_rate")).alias("excess_value"),
        "dead",
    )


def stock_turnover(stock_base: DataFrame, settings: Settings) -> DataFrame:
    """Compute stock value and annual inventory turnover per market and brand in ``stock_base``.

    Stock and sales are both valued at average cost. Sales are annualized from the long-window run rate.
    """

    def get_market_columns(market: str) -> dict[str, Column]:
        run_rate = col(f"{market}_monthly_forecast{settings.long_suffix}")
        return {
            "held": greatest(f"{market}_total_qty", lit(0.0)),
            "sold_per_year": run_rate * 12,
        }

    costed_items = stock_base.filter(col("average_cost").isNotNull())
    unpivoted = unpivot_markets(
        costed_items, settings, ["item_code", "average_cost"], get_market_columns
    )
    brand_totals = unpivoted.groupBy("market", brand_code().alias("brand_code")).agg(
        total(col("held") * col("average_cost")).alias("stock_value"),
        total(col("sold_per_year") * col("average_cost")).alias("yearly_cost_of_sales"),
    )
    turnover = col("yearly_cost_of_sales") / col("stock_value")
    return brand_totals.filter(col("stock_value") > 0).withColumn(
        "turns_per_year", turnover
    )


def measure_excluded_stock_impact(
    stock_base: DataFrame, market: str, settings: Settings
) -> DataFrame:
    """Measure over-ordering for the items in ``stock_base`` with bins in ``market`` but none in the home market.

    Under ``require_home_bin`` the order lines treat such items as out of stock everywhere.
    """

    def apply_order_minimum(units: Column) -> Column:
        return when(units >= settings.min_order_units, units).otherwise(0.0)

    stock = coalesce_zero(f"{market}_total_qty")
    required_qty = sum_columns(
        units_to_cover(col(f"{code}_monthly_forecast"), settings.order_horizon)
        for code in settings.market_codes
    )
    reported_qty = apply_order_minimum(required_qty)
    corrected_qty = apply_order_minimum(required_qty - stock)
    return stock_base.filter(
        col(f"{market}_stocked") & ~col(f"{settings.home_market}_stocked")
    ).select(
        "item_code",
        stock.alias(f"{market}_stock"),
        reported_qty.alias("reported_qty"),
        corrected_qty.alias("corrected_qty"),
        ((reported_qty - corrected_qty) * col("valuation_rate")).alias("excess_value"),
    )


def build_purchase_plan(coverage: DataFrame, settings: Settings) -> DataFrame:
    """Build a monthly schedule up to the longest horizon for each ``compute_market_coverage`` row with a positive forecast.

    Stock that covers at most the order horizon is replenished to cover the forecast horizon. Each month
    depends on the previous one, so the months are chained projections and need no shuffle.
    """

    def forecast_cumulative_sales(months: int) -> Column:
        return units_to_cover(col("monthly_forecast"), months)

    stock = col("stock")
    replenishment_qty = ceil(
        forecast_cumulative_sales(settings.forecast_horizon) - stock
    )
    order_qty = when(
        stock <= forecast_cumulative_sales(settings.order_horizon), replenishment_qty
    ).otherwise(0)
    plan = coverage.filter(col("monthly_forecast") > 0)
    month_columns = []
    for month_no in range(1, max(settings.demand_horizons) + 1):
        expected_sales = forecast_cumulative_sales(
            month_no
        ) - forecast_cumulative_sales(month_no - 1)
        closing_stock = stock + order_qty - expected_sales
        month_struct = struct(
            lit(month_no).alias("month_no"),
            stock.alias("opening_stock"),
            order_qty.alias("order_qty"),
            expected_sales.alias("expected_sales"),
            closing_stock.alias("closing_stock"),
        )
        month_columns.append(f"month_{month_no}")
        plan = plan.withColumns(
            {month_columns[-1]: month_struct, "stock": closing_stock}
        )
    return plan.select("market", "item_code", inline(array(*month_columns)))
