"""Supplier assignment, delivery performance metrics and deliveries to expedite."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    floor,
    greatest,
    least,
    lit,
    max_by,
    struct,
    try_divide,
    when,
)

from restock.functions.dates import day
from restock.functions.numbers import coalesce_zero, total
from restock.functions.text import brand_code
from restock.operators.purchasing import DAYS_PER_MONTH
from restock.operators.sales import SERIES_KEYS
from restock.session import staged
from restock.settings import Settings

# Purchase orders with these statuses are not binding on the supplier.
UNPLACED_STATUSES = ("Draft", "Cancelled")


def compute_delivery_performance(purchases: DataFrame, settings: Settings) -> DataFrame:
    """Compute each supplier's spend and lead time, plus the on-time share and fill rate of lines already due.

    Over-delivery on one line does not offset a shortfall on another.
    """
    is_due = col("due_on") < day(settings.as_of)
    is_on_time = col("received_on").between(col("ordered_on"), col("due_on"))
    fulfilled_qty = least(coalesce_zero("received_qty"), col("qty"))
    lead_days = datediff("received_on", "ordered_on")
    by_supplier = _filter_placed_orders(purchases).groupBy("supplier_name")
    return by_supplier.agg(
        count("*").alias("line_count"),
        total(col("qty") * col("rate")).alias("spend"),
        count_if(is_due).alias("due_lines"),
        try_divide(count_if(is_due & is_on_time), count_if(is_due)).alias(
            "on_time_share"
        ),
        try_divide(
            F.sum(when(is_due, fulfilled_qty)), F.sum(when(is_due, col("qty")))
        ).alias("fill_rate"),
        avg(when(lead_days >= 0, lead_days)).alias("lead_days"),
    )


def assign_suppliers(net_lines: DataFrame, purchases: DataFrame) -> DataFrame:
    """Assign a supplier and price to the demand left after ``subtract_open_orders``, rounded up to whole units.

    Both come from the item's latest purchase. Items with no purchase history fall back to their brand's
    latest supplier, and lines without a purchase price fall back to the average cost of their stock.
    """
    placed_orders = _filter_placed_orders(purchases)
    latest_by_item = placed_orders.groupBy("item_code").agg(
        _latest_by_order_date(struct("supplier_name", "rate")).alias("last")
    )
    # Materialize the brand lookup so that Spark knows its size and can broadcast it if it is small enough.
    latest_by_brand = staged(
        placed_orders.groupBy(brand_code().alias("brand_code")).agg(
            _latest_by_order_date("supplier_name").alias("of_brand")
        )
    )
    lines = (
        net_lines.filter("still_to_order")
        .join(latest_by_item, "item_code", "left")
        .join(latest_by_brand, "brand_code", "left")
    )
    order_qty = ceil("net_demand")
    unit_price = when(col("last.rate") > 0, col("last.rate")).otherwise(
        try_divide("net_value", "net_demand")
    )
    return lines.select(
        "item_code",
        coalesce("last.supplier_name", "of_brand").alias("supplier_name"),
        col("last").isNotNull().alias("bought_before"),
        order_qty.alias("order_qty"),
        unit_price.alias("unit_price"),
        (order_qty * unit_price).alias("order_value"),
    )


def deliveries_to_expedite(
    coverage: DataFrame, open_orders: DataFrame, settings: Settings
) -> DataFrame:
    """Return the ``compute_market_coverage`` rows forecast to stock out before the next ``aggregate_open_orders`` delivery.

    Overdue deliveries may never arrive, so they are not assumed to prevent a stockout. If no delivery has an
    upcoming due date, an item is listed if its stock will not last the order horizon, with a null stockout duration.
    """
    today = day(settings.as_of)
    run_rate = col("monthly_forecast")
    days_covered = floor(
        try_divide(greatest("stock", lit(0.0)) * DAYS_PER_MONTH, run_rate)
    )
    stockout_days = datediff("next_due_on", today) - days_covered
    has_stockout_risk = coalesce(
        stockout_days > 0, days_covered < settings.order_horizon * DAYS_PER_MONTH
    )
    at_risk_items = (
        coverage.filter(run_rate > 0)
        .join(open_orders, SERIES_KEYS)
        .filter(has_stockout_risk)
    )
    return at_risk_items.select(
        *SERIES_KEYS,
        "stock",
        date_add(today, days_covered.cast("int")).alias("runs_out_on"),
        "next_due_on",
        "overdue_qty",
        stockout_days.alias("days_without_stock"),
        (stockout_days * run_rate / DAYS_PER_MONTH).alias("lost_units"),
    )


def _filter_placed_orders(purchases: DataFrame) -> DataFrame:
    return purchases.filter(~col("status").isin(*UNPLACED_STATUSES))


def _latest_by_order_date(value: Column | str) -> Column:
    return max_by(value, struct("ordered_on", "po_line_id"))
