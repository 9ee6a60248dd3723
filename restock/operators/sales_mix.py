"""Sales mix analysis: ABC classification, channel aggregates and outlier detection."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    bit_count,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    grouping_id,
    lit,
    when,
)

from restock.functions.dates import timestamp_ntz_literal
from restock.functions.numbers import nearest_whole, total
from restock.functions.rules import channel_of, channel_filter, market_filter, market_of
from restock.functions.text import brand_code
from restock.operators.ranking import with_running_sums
from restock.operators.sales import (
    SERIES_KEYS,
    filter_demand_lines,
    filter_item_lines,
    market_lines,
    filter_posted_since,
)
from restock.session import checkpoint_dataframe, staged
from restock.settings import Settings

# An item is in class A, or else B, if higher-ranked items account for less than this percentage of revenue.
CLASS_A_PERCENT, CLASS_B_PERCENT = 80, 95

LINE_SIZE_PERCENTILES = (50, 90, 99)

# A line is a spike if its quantity exceeds this multiple of the item's median line quantity.
SPIKE_FACTOR = 10


def abc_classes(sales: DataFrame, settings: Settings) -> DataFrame:
    """Rank each market's items by revenue in the long window and classify them by cumulative share.

    Revenue is summed in integer cents, so classes do not depend on floating-point summation order.
    """
    revenue = (
        filter_posted_since(market_lines(sales, settings), settings.long_start)
        .groupBy(*SERIES_KEYS)
        .agg(
            F.sum(nearest_whole(col("amount") * 100).cast("long")).alias(
                "revenue_cents"
            )
        )
        .filter(col("revenue_cents") > 0)
    )
    sort_order = [desc("revenue_cents"), asc("item_code")]
    ranked = with_running_sums(
        revenue, sort_order, ["market"], revenue_rank=lit(1), cents=col("revenue_cents")
    )

    def is_preceding_share_below(percent: int) -> Column:
        preceding_cents = (col("cents") - col("revenue_cents")).cast("decimal(20)")
        return preceding_cents * 100 < col("cents_total").cast("decimal(20)") * percent

    abc_class = (
        when(is_preceding_share_below(CLASS_A_PERCENT), "A")
        .when(is_preceding_share_below(CLASS_B_PERCENT), "B")
        .otherwise("C")
    )
    cumulative_share = (col("cents") / col("cents_total")).alias("cumulative_share")
    return ranked.select(
        *revenue.columns, "revenue_rank", cumulative_share, abc_class.alias("abc_class")
    )


def build_channel_rollup(sales: DataFrame, settings: Settings) -> DataFrame:
    """Roll up units, returns, revenue and item counts in the long window by market, channel and brand.

    Lines are pre-aggregated per item, so the rollup expands item totals rather than individual lines.
    """
    quantity = col("stock_qty")
    measures = {
        "units_sold": when(quantity > 0, quantity),
        "units_returned": when(quantity < 0, -quantity),
        "revenue": col("amount"),
    }
    market, channel = (
        coalesce(label, lit("other"))
        for label in (market_of(settings), channel_of(settings))
    )
    item_totals = (
        filter_posted_since(filter_item_lines(sales), settings.long_start)
        .groupBy(market.alias("market"), channel.alias("channel"), "item_code")
        .agg(*(total(value).alias(name) for name, value in measures.items()))
        .withColumn("brand_code", brand_code())
    )
    dimensions = ["market", "channel", "brand_code"]
    totals = item_totals.rollup(*dimensions).agg(
        (len(dimensions) - bit_count(grouping_id())).alias("depth"),
        *(F.sum(name).alias(name) for name in measures),
        count_distinct("item_code").alias("item_count"),
    )
    return totals.select("depth", *dimensions, *measures, "item_count")


def aggregate_daily_channel_sales(sales: DataFrame, settings: Settings) -> DataFrame:
    """Aggregate lines and units per posting day, market and channel, overall and for lines booked on a later day.

    ``sales`` may be a streaming DataFrame.
    """
    posting_day = col("posting_date").cast("date")
    is_late = col("entered_at").cast("date") > posting_day
    lines = sales.filter(
        col("posting_date").isNotNull()
        & market_filter(settings)
        & channel_filter(settings)
    )
    group_keys = [
        posting_day.alias("posting_day"),
        market_of(settings).alias("market"),
        channel_of(settings).alias("channel"),
    ]
    return lines.groupBy(*group_keys).agg(
        count("*").alias("line_count"),
        total("stock_qty").alias("units"),
        count_if(is_late).alias("late_lines"),
        total(when(is_late, col("stock_qty"))).alias("late_units"),
    )


def compute_line_size_quantiles(sales: DataFrame, settings: Settings) -> DataFrame:
    """Compute the p50, p90 and p99 line quantity per brand and channel.

    Quantities have low cardinality, so a frequency count is both exact and cheaper than a quantile sketch.
    """
    group_keys = ["brand_code", "channel"]
    counts = (
        filter_item_lines(sales)
        .filter((col("stock_qty") > 0) & channel_filter(settings))
        .groupBy(
            brand_code().alias("brand_code"),
            channel_of(settings).alias("channel"),
            "stock_qty",
        )
        .agg(count("*").alias("lines"))
    )
    quantiles = [
        expr(
            f"min(stock_qty) FILTER (WHERE rank * 100 >= rank_total * {percentile}) AS qty_p{percentile}"
        )
        for percentile in LINE_SIZE_PERCENTILES
    ]
    cumulative_counts = with_running_sums(
        counts, ["stock_qty"], group_keys, rank=col("lines")
    )
    return cumulative_counts.groupBy(*group_keys).agg(
        F.sum("lines").alias("line_count"), *quantiles
    )


def demand_spikes(sales: DataFrame, settings: Settings) -> DataFrame:
    """Return the series with recent spikes, and their forecast before and after replacing spikes with the median.

    All results derive from line counts per series and quantity, so computing the exact median
    never requires shuffling a series' lines into one partition.
    """
    quantity = col("stock_qty")
    recent_lines = col("recent_lines")
    is_recent = col("posting_date") >= timestamp_ntz_literal(settings.recent_start)
    counts = checkpoint_dataframe(
        filter_demand_lines(sales, settings)
        .filter(col("posting_date").isNotNull() & quantity.isNotNull())
        .groupBy(*SERIES_KEYS, "stock_qty")
        .agg(count("*").alias("lines"), count_if(is_recent).alias("recent_lines"))
    )
    # The smallest sale is a lower bound on the median, which prunes most series before sorting.
    could_spike = F.max(when(recent_lines > 0, quantity)) > SPIKE_FACTOR * F.min(
        when(quantity > 0, quantity)
    )
    candidates = staged(
        counts.groupBy(*SERIES_KEYS)
        .agg(
            F.sum(quantity * recent_lines).alias("recent_units"),
            could_spike.alias("could_spike"),
        )
        .filter(col("could_spike"))
    )
    cumulative_counts = with_running_sums(
        counts.filter(quantity > 0).join(candidates, SERIES_KEYS),
        ["stock_qty"],
        SERIES_KEYS,
        rank=col("lines"),
    )
    spikes = (
        counts.join(staged(_compute_medians(cumulative_counts)), SERIES_KEYS)
        .filter((recent_lines > 0) & (quantity > SPIKE_FACTOR * col("median_qty")))
        .groupBy(*SERIES_KEYS, "median_qty", "recent_units")
        .agg(
            F.sum(recent_lines).alias("spike_lines"),
            F.sum(quantity * recent_lines).alias("spike_units"),
        )
    )
    adjusted_units = (
        col("recent_units")
        - col("spike_units")
        + col("spike_lines") * col("median_qty")
    )
    return spikes.select(
        *SERIES_KEYS,
        "median_qty",
        "spike_lines",
        "spike_units",
        (col("recent_units") / settings.recent_months).alias("monthly_forecast"),
        (adjusted_units / settings.recent_months).alias("calm_forecast"),
    )


def _compute_medians(cumulative_counts: DataFrame) -> DataFrame:
    """Compute each series' median by averaging the one or two quantities whose rank range includes the midpoint."""
    includes_midpoint = (col("rank_total") / 2).between(
        col("rank") - col("lines"), col("rank")
    )
    return (
        cumulative_counts.filter(includes_midpoint)
        .groupBy(*SERIES_KEYS, "recent_units")
        .agg(avg("stock_qty").alias("median_qty"))
    )
