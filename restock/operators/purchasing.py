"""Purchase order planning: open orders, lead times and safety stock."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_distinct,
    datediff,
    expr,
    lit,
    sqrt,
    when,
)

from restock.functions.dates import day
from restock.functions.numbers import coalesce_zero, total
from restock.functions.text import brand_code
from restock.operators.orders import order_units
from restock.operators.sales import SERIES_KEYS, market_lines
from restock.session import staged
from restock.settings import Settings

# Safety stock z-score, for a cycle service level of about 95%.
SERVICE_FACTOR = 1.65
DEFAULT_LEAD_DAYS = 60.0
DAYS_PER_MONTH = 30


def aggregate_open_orders(purchases: DataFrame, settings: Settings) -> DataFrame:
    """Aggregate outstanding and overdue quantities on open purchase orders per market and item."""
    today = day(settings.as_of)
    open_qty = col("qty") - coalesce_zero("received_qty")
    outstanding = market_lines(purchases, settings).filter(
        (col("status") == "Open") & (open_qty > 0)
    )
    return outstanding.groupBy(*SERIES_KEYS).agg(
        count_distinct("purchase_order").alias("open_orders"),
        F.sum(open_qty).alias("on_order_qty"),
        total(open_qty * col("rate")).alias("on_order_value"),
        total(when(col("due_on") < today, open_qty)).alias("overdue_qty"),
        F.min(when(col("due_on") >= today, col("due_on"))).alias("next_due_on"),
    )


def subtract_open_orders(
    lines: DataFrame, open_orders: DataFrame, settings: Settings
) -> DataFrame:
    """Subtract the ``aggregate_open_orders`` quantities, summed across markets, from the order lines."""
    on_order_by_item = open_orders.groupBy("item_code").agg(
        F.sum("on_order_qty").alias("on_order_qty")
    )
    net_demand = order_units(settings) - coalesce_zero("on_order_qty")
    still_to_order = net_demand >= settings.min_order_units
    return lines.join(on_order_by_item, "item_code", "left").select(
        "item_code",
        "brand_code",
        order_units(settings).alias("demand"),
        coalesce_zero("on_order_qty").alias("on_order_qty"),
        net_demand.alias("net_demand"),
        still_to_order.alias("still_to_order"),
        when(still_to_order, net_demand * col("valuation_rate"))
        .otherwise(0.0)
        .alias("net_value"),
    )


def compute_brand_lead_times(purchases: DataFrame) -> DataFrame:
    """Compute mean ``lead_days`` from order to receipt per brand, excluding invalid receipts dated before the order."""
    lead_days = datediff("received_on", "ordered_on")
    return (
        purchases.filter(lead_days >= 0)
        .groupBy(brand_code().alias("brand_code"))
        .agg(avg(lead_days).alias("lead_days"))
    )


def safety_stock(monthly_demand: DataFrame, lead_times: DataFrame) -> DataFrame:
    """Compute safety stock and reorder level per series in ``demand_months``.

    Only series with at least a year of history and positive net sales in the last year are included.
    The reorder level is expected demand during the brand's lead time, plus safety stock for demand variability.
    """
    demand_stats = (
        monthly_demand.withColumn("units", when(col("age") < 12, col("units")))
        .groupBy(*SERIES_KEYS)
        .agg(
            F.max("age").alias("oldest"),
            expr("sum(units) / 12 AS mean_units"),
            # Missing months have zero sales, so add a between-group term to the observed months' sum of squares.
            expr(
                "count(units) * (var_pop(units) + (12 - count(units)) / 12 * pow(avg(units), 2)) AS squares"
            ),
        )
        .filter("oldest >= 11 AND mean_units > 0")
        .withColumns(
            {"stddev_units": sqrt(col("squares") / 11), "brand_code": brand_code()}
        )
    )
    lead_days = coalesce("lead_days", lit(DEFAULT_LEAD_DAYS))
    safety_stock = (
        SERVICE_FACTOR * col("stddev_units") * sqrt(lead_days / DAYS_PER_MONTH)
    )
    # Materialize the lead times so Spark knows their size and can broadcast them or split skewed partitions.
    return demand_stats.join(staged(lead_times), "brand_code", "left").select(
        *SERIES_KEYS,
        "mean_units",
        "stddev_units",
        lead_days.alias("lead_days"),
        safety_stock.alias("safety_stock"),
        (col("mean_units") * lead_days / DAYS_PER_MONTH + safety_stock).alias(
            "reorder_level"
        ),
    )
