"""Data quality audit jobs for the replenishment plan."""

from pyspark.sql import DataFrame, SparkSession

from restock.operators import orders, quality, snapshot
from restock.settings import DEFAULTS, Settings
from restock.workspace import Workspace


def unknown_items(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find codes that are sold or stocked but missing from the item table, and suggest likely matches."""
    workspace = Workspace(spark, data_dir, settings)
    return quality.unknown_items(
        workspace.sales.read(), workspace.stock.read(), workspace.items.read()
    )


def document_key_collisions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find item codes that would overwrite each other when published."""
    workspace = Workspace(spark, data_dir, settings)
    return snapshot.find_key_collisions(workspace.items.read(), workspace.sales.read())


def sales_rule_coverage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Show how companies and customer groups map to markets and channels, and which sales the forecasts exclude."""
    return quality.sales_rule_coverage(
        Workspace(spark, data_dir, settings).sales.read(), settings
    )


def warehouse_rule_coverage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Show how warehouses map to markets, to identify double-counted or unmapped stock."""
    return quality.warehouse_rule_coverage(
        Workspace(spark, data_dir, settings).stock.read(), settings
    )


def repeated_sales_impact(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure the impact of duplicate invoice lines on each item's reorder point."""
    return quality.measure_duplicate_sales_impact(
        Workspace(spark, data_dir, settings).sales.read(), settings
    )


def invoice_total_check(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the invoices whose amounts, tax or totals do not reconcile."""
    return quality.find_invalid_invoices(
        Workspace(spark, data_dir, settings).sales.read()
    )


def weighted_cost_gap(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare brand order values at quantity-weighted cost with the simple average cost they currently use."""
    return orders.weighted_cost_gap(
        Workspace(spark, data_dir, settings).planning_base(), settings
    )
