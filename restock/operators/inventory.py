"""Stock and unit cost per item."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, when

from restock.functions.numbers import coalesce_zero
from restock.functions.rules import any_of, is_market_warehouse
from restock.settings import Settings


def compute_stock_positions(stock: DataFrame, settings: Settings) -> DataFrame:
    """Aggregate stock bins into per-item quantities and costs, in one scan and one shuffle.

    ``<market>_total_qty``, ``<market>_stocked``
        Total quantity in the market's bins, and whether the item has any bin in that market.
    ``on_hand``, ``reserved``
        Totals across all markets' bins, counting shared bins once.
    ``average_cost``, ``weighted_cost``
        Simple and quantity-weighted averages of positive valuation rates across all warehouses.
    """
    market_flags = {
        f"for_{market.code}": is_market_warehouse(market) for market in settings.markets
    }
    in_any_market = " OR ".join(market_flags)
    has_valued_stock = "actual_qty > 0 AND valuation_rate > 0"
    agg_exprs = [
        f"sum(actual_qty) FILTER (WHERE {in_any_market}) AS on_hand",
        f"sum(reserved_qty) FILTER (WHERE {in_any_market}) AS reserved",
        "avg(valuation_rate) FILTER (WHERE valuation_rate > 0) AS average_cost",
        f"""sum(actual_qty * valuation_rate) FILTER (WHERE {has_valued_stock})
            / sum(actual_qty) FILTER (WHERE {has_valued_stock}) AS weighted_cost""",
    ]
    for market in settings.market_codes:
        agg_exprs.append(
            f"sum(actual_qty) FILTER (WHERE for_{market}) AS {market}_total_qty"
        )
        agg_exprs.append(f"bool_or(for_{market}) AS {market}_stocked")
    return (
        stock.withColumns(market_flags).groupBy("item_code").agg(*map(expr, agg_exprs))
    )


def is_reported(settings: Settings) -> Column:
    """Return whether reports include the stock of a ``compute_stock_positions`` row; see ``require_home_bin``."""
    markets = (
        [settings.home_market] if settings.require_home_bin else settings.market_codes
    )
    return any_of(col(f"{market}_stocked") for market in markets)


def build_market_stock_report(positions: DataFrame, settings: Settings) -> DataFrame:
    """Report each item's stock with one column per market. Reservations are not subtracted."""
    qty_columns = [f"{market}_total_qty" for market in settings.market_codes]
    return positions.filter(is_reported(settings)).select("item_code", *qty_columns)


def build_item_details(items: DataFrame, positions: DataFrame) -> DataFrame:
    """Enrich the item master with average unit cost, defaulting to 0 if no bin has a positive rate."""
    items_with_cost = items.join(positions, "item_code", "left")
    return items_with_cost.select(
        "item_code",
        "item_name",
        "brand",
        coalesce_zero("average_cost").alias("valuation_rate"),
    )


def with_item_details(df: DataFrame, items: DataFrame) -> DataFrame:
    """Add the ``build_item_details`` columns to a DataFrame that has an ``average_cost`` column.

    Items missing from the item master are retained, with ``in_master`` false and null details.
    """
    in_master = col("in_master").isNotNull()
    joined = df.join(items.withColumn("in_master", lit(True)), "item_code", "left")
    return joined.withColumns(
        {
            "in_master": in_master,
            "valuation_rate": when(in_master, coalesce_zero("average_cost")),
        }
    )
