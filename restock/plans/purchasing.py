"""Jobs for purchase planning, stock transfers and inventory analysis."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from restock.operators import (
    demand,
    market_rules,
    orders,
    purchasing,
    receipts,
    replenishment,
    suppliers,
)
from restock.settings import DEFAULTS, Settings
from restock.workspace import Workspace


def open_purchase_orders(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate open purchase orders by market and item."""
    return purchasing.aggregate_open_orders(
        Workspace(spark, data_dir, settings).input("purchase_lines"), settings
    )


def orders_net_of_purchases(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Subtract on-order quantities from the order lines to avoid duplicate purchases."""
    order_lines = Workspace(spark, data_dir, settings).order_lines()
    return purchasing.subtract_open_orders(
        order_lines, open_purchase_orders(spark, data_dir, settings), settings
    )


def supplier_orders(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Assign a supplier and unit price to each line that still needs a purchase order."""
    purchases = Workspace(spark, data_dir, settings).input("purchase_lines")
    return suppliers.assign_suppliers(
        orders_net_of_purchases(spark, data_dir, settings), purchases
    )


def supplier_performance(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each supplier's on-time delivery rate and fill rate."""
    return suppliers.compute_delivery_performance(
        Workspace(spark, data_dir, settings).input("purchase_lines"), settings
    )


def deliveries_to_expedite(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List items projected to run out of stock before their next delivery, with estimated lost sales."""
    # Stockout alerts must account for all stock, including items without a bin in the home market.
    coverage = _compute_market_cover(
        Workspace(spark, data_dir, replace(settings, require_home_bin=False))
    )
    return suppliers.deliveries_to_expedite(
        coverage, open_purchase_orders(spark, data_dir, settings), settings
    )


def order_value_by_horizon(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the order value per brand at each planning horizon."""
    return orders.compute_order_value_by_horizon(
        Workspace(spark, data_dir, settings).planning_base(), settings
    )


def demand_by_market_rules(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute demand for the markets defined in the ``market_rules`` table."""
    workspace = Workspace(spark, data_dir, settings)
    rules = workspace.input("market_rules")
    return market_rules.compute_demand_by_rules(
        workspace.sales.read(), workspace.stock.read(), rules, settings
    )


def market_transfers(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    market: str | None = None,
) -> DataFrame:
    """List the stock transfers that demand netting assumes between the home market and ``market``.

    ``market`` defaults to the last configured market.
    """
    base = Workspace(spark, data_dir, settings).planning_base()
    return replenishment.plan_stock_transfers(
        base, settings.home_market, market or settings.market_codes[-1], settings
    )


def reorder_alerts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List items whose unreserved stock is at or below their reorder point."""
    workspace = Workspace(spark, data_dir, settings)
    return replenishment.reorder_alerts(
        workspace.reorder_points(), workspace.positions(), settings
    )


def slow_mover_demand(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute long-horizon demand for slow movers, whose sales are too sparse for the recent run rate."""
    return replenishment.slow_mover_demand(
        Workspace(spark, data_dir, settings).planning_base(), settings
    )


def excess_stock(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find stock exceeding the longest horizon's forecast, including dead stock absent from sales reports."""
    return replenishment.excess_stock(
        _build_stock_base(Workspace(spark, data_dir, settings)), settings
    )


def stock_turnover(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute stock value and annual stock turnover by market and brand."""
    return replenishment.stock_turnover(
        _build_stock_base(Workspace(spark, data_dir, settings)), settings
    )


def stock_ageing(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Break down each market's stock quantity and value into age bands based on receipt dates."""
    workspace = Workspace(spark, data_dir, settings)
    purchases = workspace.input("purchase_lines")
    return receipts.compute_stock_ageing(
        workspace.positions(), workspace.items.read(), purchases, settings
    )


def brand_margin(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute gross margin by market, brand and month, using the purchase price as of each sale date."""
    workspace = Workspace(spark, data_dir, settings)
    return receipts.compute_gross_margins(
        workspace.sales.read(), workspace.input("purchase_lines"), settings
    )


def qat_only_stock(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    market: str = "qat",
) -> DataFrame:
    """Correct orders for stock in ``market`` that the reports exclude because the item has no home market bin."""
    return replenishment.measure_excluded_stock_impact(
        _build_stock_base(Workspace(spark, data_dir, settings)), market, settings
    )


def safety_stock(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute safety stock and reorder levels from item demand variability and brand lead times."""
    workspace = Workspace(spark, data_dir, settings)
    lead_times = purchasing.compute_brand_lead_times(workspace.input("purchase_lines"))
    return purchasing.safety_stock(workspace.demand_months(), lead_times)


def monthly_purchase_plan(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build a monthly purchase schedule per market and item from forecasts and stock."""
    return replenishment.build_purchase_plan(
        _compute_market_cover(Workspace(spark, data_dir, settings)), settings
    )


def _compute_market_cover(workspace: Workspace) -> DataFrame:
    settings = workspace.settings
    return demand.compute_market_coverage(
        demand.with_stock(workspace.forecasts(), workspace.positions(), settings),
        settings,
    )


def _build_stock_base(workspace: Workspace) -> DataFrame:
    return replenishment.build_stock_base(
        workspace.forecasts(), workspace.positions(), workspace.items.read()
    )
