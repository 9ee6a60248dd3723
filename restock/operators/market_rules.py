"""Demand for markets defined by a rules table instead of the settings.

Rules stay in a DataFrame and are resolved with equi-joins, so they scale to any number. Rules may
overlap: a company or warehouse is counted once in each market it belongs to.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    collect_list,
    explode,
    left,
    length,
    lit,
    map_from_entries,
    pmod,
    sequence,
    struct,
    try_element_at,
    when,
)

from restock.functions.dates import timestamp_ntz_literal
from restock.functions.numbers import total, units_to_cover
from restock.functions.rules import channel_filter
from restock.operators.sales import filter_item_lines, filter_posted_since
from restock.session import staged
from restock.settings import Settings


def compute_demand_by_rules(
    sales: DataFrame, stock: DataFrame, rules: DataFrame, settings: Settings
) -> DataFrame:
    """Compute run rate, stock and demand per market in ``rules`` for each item sold in the long window."""
    has_allow_rule = bool_or(col("rule_kind").isin("allow_name", "allow_prefix"))
    markets = rules.groupBy("market").agg(has_allow_rule.alias("has_allow_rule"))
    is_recent_demand = (
        col("posting_date") >= timestamp_ntz_literal(settings.recent_start)
    ) & channel_filter(settings)
    company_units = (
        filter_posted_since(filter_item_lines(sales), settings.long_start)
        .groupBy("item_code", "company")
        .agg(F.sum(when(is_recent_demand, col("stock_qty"))).alias("units"))
    )
    companies = rules.filter(col("rule_kind") == "company").select(
        "market", col("rule_value").alias("company")
    )
    # Left join to retain items sold only by companies that belong to no market.
    market_units = (
        company_units.join(companies.distinct(), "company", "left")
        .groupBy("item_code", "market")
        .agg(F.sum("units").alias("units"))
    )
    market_entry = when(col("market").isNotNull(), struct("market", "units"))
    items = market_units.groupBy("item_code").agg(
        map_from_entries(collect_list(market_entry)).alias("units")
    )
    run_rates = _cross_join_markets(items, "item_code", markets).withColumn(
        "units", try_element_at("units", "market")
    )
    # Materialize the market-warehouse pairs so Spark knows their size and can broadcast them if small enough.
    bins = stock.join(
        staged(match_market_warehouses(stock, rules, markets)), "warehouse"
    )
    on_hand = bins.groupBy("market", "item_code").agg(
        total("actual_qty").alias("stock")
    )
    run_rate = col("units") / settings.recent_months
    return (
        run_rates.join(on_hand, ["market", "item_code"], "left")
        .fillna(0.0, ["units", "stock"])
        .select(
            "market",
            "item_code",
            run_rate.alias("monthly_forecast"),
            "stock",
            *(
                (units_to_cover(run_rate, months) - col("stock")).alias(
                    f"demand_{months}_month"
                )
                for months in (settings.order_horizon, settings.review_horizon)
            ),
        )
    )


def match_market_warehouses(
    stock: DataFrame, rules: DataFrame, markets: DataFrame
) -> DataFrame:
    """Return the (``market``, ``warehouse``) pairs allowed by the rules.

    Each warehouse name is exploded into all its prefixes, so prefix rules can be matched with an equi-join.
    """
    warehouses = (
        stock.select("warehouse").filter(col("warehouse").isNotNull()).distinct()
    )
    prefixes = warehouses.withColumn(
        "length", explode(sequence(lit(0), length("warehouse")))
    ).select("warehouse", left("warehouse", "length").alias("rule_value"))
    kind = col("rule_kind")
    is_exact_match = col("rule_value") == col("warehouse")
    matches = (
        prefixes.join(rules, "rule_value")
        .filter(
            kind.isin("allow_prefix", "deny_prefix")
            | (kind.isin("allow_name", "deny_name") & is_exact_match)
        )
        .select("market", "warehouse", kind.startswith("allow").alias("allows"))
    )
    unrestricted = _cross_join_markets(
        warehouses, "warehouse", markets.filter("NOT has_allow_rule")
    )
    defaults = unrestricted.select("market", "warehouse", lit(True))
    rule_results = (
        matches.union(defaults)
        .groupBy("market", "warehouse")
        .agg(bool_and("allows").alias("allowed"))
    )
    return rule_results.filter(col("allowed")).drop("allowed")


def _cross_join_markets(df: DataFrame, key: str, markets: DataFrame) -> DataFrame:
    """Cross join ``df`` with ``markets`` by hashing ``key`` into buckets and replicating the markets to each."""
    num_buckets = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    replicated_markets = markets.select(
        "market", explode(sequence(lit(0), lit(num_buckets - 1))).alias("block")
    )
    return (
        df.withColumn("block", pmod(F.hash(key), lit(num_buckets)))
        .join(replicated_markets, "block")
        .drop("block")
    )
