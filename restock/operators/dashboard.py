"""Rank, nest and format order lines for the buyers' dashboard."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc,
    ceil,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    lit,
    sort_array,
    struct,
)

from restock.functions.labels import count_label, format_currency, quantity_label
from restock.functions.numbers import round_amount, total
from restock.operators.orders import summarise_brands, demand_columns, order_units
from restock.operators.ranking import with_row_number, with_running_sums
from restock.session import checkpoint_dataframe
from restock.settings import Settings

LINES_PER_PAGE = 100

_BRAND_CARD_COLUMNS = ["brand_code", "brand", "brand_rank", "total_value", "sku_count"]


def compute_summary_totals(lines: DataFrame, settings: Settings) -> DataFrame:
    """Return a single row with the total order value, brand count, line count and display labels."""
    totals = lines.agg(
        total("total_value").alias("total_value"),
        count_distinct("brand_code").alias("brand_count"),
        count("*").alias("sku_count"),
    )
    labels = {
        "value_label": format_currency("total_value", settings.currency),
        "sku_label": count_label("sku_count"),
    }
    return totals.withColumns(labels)


def brand_cards(lines: DataFrame, settings: Settings) -> DataFrame:
    """Return each brand's order value and line count, ranked by value."""
    return with_row_number(
        summarise_brands(lines, settings),
        "brand_rank",
        _order_by_value_desc("brand_code"),
    ).select(*_BRAND_CARD_COLUMNS)


def format_order_lines(lines: DataFrame, settings: Settings) -> DataFrame:
    """Rank lines by value within each brand, and format their quantities and amounts for display."""
    demand_by_market = dict(
        zip(settings.market_codes, map(col, demand_columns(settings)))
    )
    return _rank_within_brand(lines.drop("item_name", "brand")).select(
        "item_code",
        "brand_code",
        "sku_rank",
        *(
            quantity_label(demand).alias(f"{market}_label")
            for market, demand in demand_by_market.items()
        ),
        *(
            (demand < 0).alias(f"{market}_surplus")
            for market, demand in demand_by_market.items()
        ),
        format_currency("valuation_rate", settings.currency).alias("cost_label"),
        format_currency("total_value", settings.currency).alias("value_label"),
    )


def rank_lines_by_demand(lines: DataFrame, settings: Settings) -> DataFrame:
    """Rank lines by quantity, both globally and within each brand."""
    sort_order = [desc("demand"), asc("item_code")]
    line_demand = lines.select(
        "item_code", "brand_code", order_units(settings).alias("demand"), "total_value"
    )
    ranked = with_row_number(line_demand, "demand_rank", sort_order)
    brand_ranked = with_running_sums(
        ranked, sort_order, ["brand_code"], rank_in_brand=lit(1), units=col("demand")
    )
    return brand_ranked.select(
        *ranked.columns, "rank_in_brand", col("units_total").alias("brand_demand")
    )


def build_paginated_feed(
    lines: DataFrame, settings: Settings, lines_per_page: int = LINES_PER_PAGE
) -> DataFrame:
    """Return the brand cards with their lines sorted by descending value, in pages of at most ``lines_per_page``."""
    ranked = _rank_within_brand(lines)
    page_no = ceil(col("sku_rank") / lines_per_page).alias("page_no")
    pages = ranked.groupBy("brand_code", page_no).agg(
        _collect_sorted_lines(settings, col("sku_rank"))
    )
    page_count = ceil(col("sku_count") / lines_per_page).alias("page_count")
    return pages.join(brand_cards(ranked, settings), "brand_code").select(
        *_BRAND_CARD_COLUMNS, "page_no", page_count, "skus"
    )


def build_feed(lines: DataFrame, settings: Settings) -> DataFrame:
    """Return the brand cards, each with all its lines in one array sorted by descending value.

    All of a brand's lines must fit in a single row. If they might not, use ``build_paginated_feed``.
    """
    lines = checkpoint_dataframe(lines)
    value_desc_keys = [
        col("total_value").isNull(),
        -round_amount("total_value"),
        col("item_code"),
    ]
    nested = lines.groupBy("brand_code").agg(
        _collect_sorted_lines(settings, *value_desc_keys)
    )
    return nested.join(brand_cards(lines, settings), "brand_code").select(
        *_BRAND_CARD_COLUMNS, "skus"
    )


def _order_by_value_desc(tie_breaker: str) -> list[Column]:
    return [round_amount("total_value").desc_nulls_last(), asc(tie_breaker)]


def _rank_within_brand(lines: DataFrame) -> DataFrame:
    return with_row_number(
        lines, "sku_rank", _order_by_value_desc("item_code"), within=["brand_code"]
    )


def _collect_sorted_lines(settings: Settings, *sort_keys: Column) -> Column:
    line = struct(
        col("item_code").alias("code"),
        col("item_name").alias("name"),
        *(
            col(name).alias(market)
            for market, name in zip(settings.market_codes, demand_columns(settings))
        ),
        col("valuation_rate").alias("cost"),
        col("total_value").alias("value"),
    )
    return sort_array(collect_list(struct(*sort_keys, line.alias("line"))))[
        "line"
    ].alias("skus")
