"""Order quantities and costs per item and per brand."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    min_by,
    when,
)

from restock.functions.numbers import sum_columns, total
from restock.operators.demand import (
    demand_column_name,
    order_demand_expressions,
    shortage,
)
from restock.settings import Settings


def demand_columns(settings: Settings) -> list[str]:
    """Return the names of an order line's per-market demand columns."""
    return [
        demand_column_name(market, settings.order_horizon)
        for market in settings.market_codes
    ]


def order_units(settings: Settings) -> Column:
    """Return an order line's net quantity. A surplus in one market offsets a shortage in another."""
    return sum_columns(col(name) for name in demand_columns(settings))


def needs_order(settings: Settings) -> Column:
    """Return whether a ``compute_priced_demand`` row meets the minimum order quantity."""
    return order_units(settings) >= settings.min_order_units


def compute_priced_demand(
    base: DataFrame, settings: Settings, *extra_columns: str
) -> DataFrame:
    """Compute per-market demand and its total cost for every item in the planning base."""
    demand_exprs = [
        demand.alias(name)
        for name, demand in order_demand_expressions(settings).items()
    ]
    item_demand = base.select(
        "item_code",
        "brand_code",
        "item_name",
        "brand",
        "valuation_rate",
        *demand_exprs,
        *extra_columns
    )
    return item_demand.withColumn(
        "total_value", order_units(settings) * col("valuation_rate")
    )


def order_lines(base: DataFrame, settings: Settings) -> DataFrame:
    """Return a priced order line for each item whose net demand meets the minimum order quantity.

    Items missing from the item master are still ordered, with a null price.
    """
    return compute_priced_demand(base, settings).filter(needs_order(settings))


def summarise_brands(lines: DataFrame, settings: Settings) -> DataFrame:
    """Aggregate ``order_lines`` into brand name, line count, units and value per brand code.

    Brand spellings vary, so the name comes from the lowest item code with a non-null brand.
    """
    return lines.groupBy("brand_code").agg(
        min_by("brand", when(col("brand").isNotNull(), col("item_code"))).alias(
            "brand"
        ),
        count("*").alias("sku_count"),
        F.sum(order_units(settings)).alias("order_units"),
        total("total_value").alias("total_value"),
    )


def aggregate_brand_orders(lines: DataFrame, settings: Settings) -> DataFrame:
    """Return the total order value per brand."""
    return summarise_brands(lines, settings).select(
        "brand_code", "brand", "total_value"
    )


def compute_order_value_by_horizon(base: DataFrame, settings: Settings) -> DataFrame:
    """Compute each brand's order totals for the order horizon and every demand horizon."""
    horizons = sorted({settings.order_horizon, *settings.demand_horizons})
    units = sum_columns(
        shortage(market, col("horizon_months")) for market in settings.market_codes
    )
    return (
        base.withColumn("horizon_months", explode(lit(horizons)))
        .withColumn("units", units)
        .filter(col("units") >= settings.min_order_units)
        .groupBy("horizon_months", "brand_code")
        .agg(
            count("*").alias("sku_count"),
            F.sum("units").alias("order_units"),
            total(col("units") * col("valuation_rate")).alias("total_value"),
        )
    )


def weighted_cost_gap(base: DataFrame, settings: Settings) -> DataFrame:
    """Compare each brand's order value at simple average cost and at cost weighted by quantity on hand."""
    unit_cost = coalesce("weighted_cost", "valuation_rate")
    return (
        compute_priced_demand(base.filter(col("in_master")), settings, "weighted_cost")
        .filter(needs_order(settings))
        .groupBy("brand_code")
        .agg(
            count("*").alias("sku_count"),
            count_if(col("weighted_cost").isNull()).alias("fallback_skus"),
            F.sum("total_value").alias("plain_value"),
            F.sum(order_units(settings) * unit_cost).alias("weighted_value"),
        )
    )
