"""Data quality and business rule coverage checks for issues that distort the plan."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
    lower,
    trim,
    when,
)

from restock.functions.numbers import total, units_to_cover
from restock.functions.rules import channel_of, market_of, is_market_warehouse
from restock.operators.sales import filter_item_lines, filter_posted_since
from restock.schemas import SALE
from restock.settings import Settings

# Amounts are rounded to cents, so allow a one-cent difference.
AMOUNT_TOLERANCE = 0.011


def unknown_items(sales: DataFrame, stock: DataFrame, items: DataFrame) -> DataFrame:
    """Find sold or stocked item codes missing from the item master, and suggest matches by normalized code."""
    lines = filter_item_lines(sales).select(
        "item_code", lit(1).alias("line"), "stock_qty"
    )
    bins = stock.select("item_code", lit(1).alias("bin"), "actual_qty")
    referenced_items = (
        lines.unionByName(bins, allowMissingColumns=True)
        .groupBy("item_code")
        .agg(
            count("line").alias("line_count"),
            total("stock_qty").alias("units"),
            count("bin").alias("bin_count"),
            total("actual_qty").alias("on_hand"),
        )
    )
    normalized_code = lower(trim("item_code"))
    suggestions = items.groupBy(normalized_code.alias("loose_code")).agg(
        F.min("item_code").alias("suggested_code")
    )
    unknown_items = referenced_items.join(items, "item_code", "left_anti").withColumn(
        "loose_code", normalized_code
    )
    return unknown_items.join(suggestions, "loose_code", "left").drop("loose_code")


def sales_rule_coverage(sales: DataFrame, settings: Settings) -> DataFrame:
    """Report long-window sales per company and customer group, and whether any forecast includes them."""
    groups = filter_posted_since(sales, settings.long_start).groupBy(
        "company", "customer_group"
    )
    group_totals = groups.agg(
        count("*").alias("line_count"),
        total("stock_qty").alias("units"),
        count_distinct("item_code").alias("item_count"),
    )
    market = market_of(settings)
    channel = channel_of(settings)
    return group_totals.select(
        "company",
        "customer_group",
        market.alias("market"),
        channel.alias("channel"),
        (market.isNotNull() & channel.isNotNull()).alias("in_forecast"),
        "line_count",
        "units",
        "item_count",
    )


def warehouse_rule_coverage(stock: DataFrame, settings: Settings) -> DataFrame:
    """Report each warehouse's stock totals and the markets it belongs to."""
    warehouse_totals = stock.groupBy("warehouse").agg(
        count("*").alias("bin_count"),
        count_if(col("actual_qty") < 0).alias("negative_bins"),
        total("actual_qty").alias("on_hand"),
        total("reserved_qty").alias("reserved"),
        total("stock_value").alias("stock_value"),
    )
    market_flags = [
        is_market_warehouse(market).alias(f"in_{market.code}")
        for market in settings.markets
    ]
    return warehouse_totals.select(
        "warehouse", *market_flags, *warehouse_totals.columns[1:]
    )


def measure_duplicate_sales_impact(sales: DataFrame, settings: Settings) -> DataFrame:
    """Compare reorder points before and after deduplication for items with exact duplicates in recent sales."""

    def compute_reorder_point(units: Column) -> Column:
        reorder_point = units_to_cover(
            units / settings.recent_months, settings.order_horizon
        )
        return when(units >= settings.min_reorder_units, reorder_point)

    lines = filter_posted_since(filter_item_lines(sales), settings.recent_start)
    distinct_lines = lines.groupBy(*SALE.names).agg(count("*").alias("copies"))
    item_totals = distinct_lines.groupBy("item_code").agg(
        F.sum(col("copies") - 1).alias("extra_lines"),
        total(col("stock_qty") * col("copies")).alias("units"),
        total("stock_qty").alias("distinct_units"),
    )
    reorder_points = {
        f"{prefix}reorder_point": compute_reorder_point(col(f"{prefix}units"))
        for prefix in ("", "distinct_")
    }
    return item_totals.filter(col("extra_lines") > 0).withColumns(reorder_points)


def find_invalid_invoices(sales: DataFrame) -> DataFrame:
    """Find invoices with a line whose amount, tax or total does not reconcile with its other columns."""
    discrepancies = {
        "bad_amounts": F.abs(col("amount") - col("stock_qty") * col("rate")),
        "bad_vat": F.abs(col("vat_5_amount") - col("amount") * col("vat_5_rate") / 100),
        "bad_totals": F.abs(
            col("total")
            - (col("amount") + col("total_tax") + col("total_other_charges"))
        ),
    }
    return (
        sales.filter(col("invoice").isNotNull())
        .groupBy("invoice")
        .agg(
            count("*").alias("line_count"),
            *(
                count_if(diff > AMOUNT_TOLERANCE).alias(name)
                for name, diff in discrepancies.items()
            ),
            F.max(greatest(*discrepancies.values())).alias("largest_gap"),
        )
        .filter(col("largest_gap") > AMOUNT_TOLERANCE)
    )
