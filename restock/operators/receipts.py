"""Inventory ageing and gross margin calculations based on purchase receipts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    datediff,
    element_at,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    isnull,
    last,
    least,
    lit,
    max_by,
    rank,
    row_number,
    struct,
    trunc,
    when,
    xxhash64,
)

from restock.functions.dates import day
from restock.functions.numbers import coalesce_zero, total
from restock.functions.text import brand_code
from restock.operators.inventory import with_item_details
from restock.operators.sales import SERIES_KEYS, market_lines, unpivot_markets
from restock.settings import Settings

# Inclusive upper bound of each age bucket, in days. A final bucket holds everything older.
AGE_BUCKET_DAYS = (90, 180, 365)

_DAILY_SUM_COLUMNS = ("lines", "units", "amount")

# Minimum share of all sales lines for a best seller, which bounds their number at any data volume.
_BEST_SELLER_SHARE = 0.001

# Limits for sorting lines without pre-aggregation: lines per item, and average lines per item, market and day.
_MAX_LINES_PER_ITEM = 2_000_000
_MAX_LINES_PER_DAY = 1.25


def compute_stock_ageing(
    positions: DataFrame, items: DataFrame, purchases: DataFrame, settings: Settings
) -> DataFrame:
    """Split the stock of each market and item into age buckets by receipt date.

    Under FIFO, the stock up to a given age is the quantity received in that period, capped at total stock.
    This needs one sum per bucket and no sort. Stock in excess of all receipts is labelled ``unknown``.
    """
    age_days = datediff(day(settings.as_of), "received_on")
    age_filters = [*(age_days <= limit for limit in AGE_BUCKET_DAYS), lit(True)]
    receipts = market_lines(purchases, settings).filter(
        (col("received_qty") > 0) & (age_days >= 0)
    )
    cumulative_receipts = receipts.groupBy(*SERIES_KEYS).agg(
        array(
            *(
                total(when(age_filter, col("received_qty")))
                for age_filter in age_filters
            )
        ).alias("received")
    )
    lower_bounds = [0, *(limit + 1 for limit in AGE_BUCKET_DAYS)]
    labels = [
        *(f"{lower}-{upper}" for lower, upper in zip(lower_bounds, AGE_BUCKET_DAYS)),
        f"{lower_bounds[-1]}+",
        "unknown",
    ]
    cumulative_stock = [
        least("stock", coalesce_zero(get("received", index)))
        for index in range(len(age_filters))
    ]
    buckets = [
        struct(
            lit(label).alias("age_band"), (cumulative_qty - previous_qty).alias("qty")
        )
        for label, previous_qty, cumulative_qty in zip(
            labels, [lit(0.0), *cumulative_stock], [*cumulative_stock, col("stock")]
        )
    ]
    stock = unpivot_markets(
        with_item_details(positions, items),
        settings,
        ["item_code", "valuation_rate"],
        lambda market: {"stock": col(f"{market}_total_qty")},
    )
    return (
        stock.filter(col("stock") > 0)
        .join(cumulative_receipts, SERIES_KEYS, "left")
        .select(*SERIES_KEYS, "valuation_rate", inline(array(*buckets)))
        .filter(col("qty") > 0)
        .select(
            *SERIES_KEYS,
            "age_band",
            "qty",
            (col("qty") * col("valuation_rate")).alias("stock_value"),
        )
    )


def compute_gross_margins(
    sales: DataFrame, purchases: DataFrame, settings: Settings
) -> DataFrame:
    """Compute revenue, cost and margin per market, brand and month, costing each sale at its item's latest receipt to date.

    Lines sold before any receipt are uncosted: they count in revenue but not in cost or margin. To limit skew,
    receipts and best-seller sales are pre-aggregated by day, so the number of days bounds their rows per task.
    Other lines skip that shuffle if it would barely reduce them. This call eagerly scans the sales to decide.
    """
    lines = (
        market_lines(sales, settings)
        .dropna(subset=["posting_date", "stock_qty", "amount"])
        .selectExpr(
            *SERIES_KEYS,
            "CAST(posting_date AS date) AS day",
            "1 AS lines",
            "stock_qty AS units",
            "amount",
        )
    )
    needs_preaggregation = _should_preaggregate(lines)
    preaggregated = (
        lines.filter(needs_preaggregation)
        .groupBy(*SERIES_KEYS, "day")
        .agg(*(F.sum(name).alias(name) for name in _DAILY_SUM_COLUMNS))
    )
    prices = (
        purchases.filter(
            col("received_on").isNotNull()
            & (col("received_qty") > 0)
            & (col("rate") > 0)
        )
        .groupBy("item_code", col("received_on").alias("day"))
        .agg(max_by("rate", "po_line_id").alias("rate"))
    )
    cost = total(col("units") * col("unit_cost"))
    has_cost = col("unit_cost").isNotNull()
    return (
        _aggregate_daily_sales_with_cost(
            lines.filter(~needs_preaggregation).unionByName(preaggregated),
            prices,
            settings,
        )
        .groupBy(
            "market",
            brand_code().alias("brand_code"),
            trunc("day", "month").alias("posting_month"),
        )
        .agg(
            F.sum("lines").alias("line_count"),
            total(when(~has_cost, col("lines"))).alias("uncosted_lines"),
            F.sum("amount").alias("revenue"),
            cost.alias("cost"),
            (total(when(has_cost, col("amount"))) - cost).alias("margin"),
        )
    )


def _aggregate_daily_sales_with_cost(
    sales: DataFrame, prices: DataFrame, settings: Settings
) -> DataFrame:
    """Aggregate sales per market, item and day, and as-of join the item's latest price as ``unit_cost``.

    Both steps share one shuffle and one sort. To keep rows narrow, markets are encoded by index and prices
    are stored in ``amount`` with a null market, which sorts them before the same day's sales.
    """
    markets = lit(list(settings.market_codes))
    timeline = (
        prices.withColumnRenamed("rate", "amount")
        .unionByName(sales, allowMissingColumns=True)
        .select(
            "item_code",
            "day",
            array_position(markets, col("market")).alias("market_no"),
            *_DAILY_SUM_COLUMNS,
        )
        .repartition("item_code")
        .sortWithinPartitions("item_code", "day", "market_no")
    )
    item_window = Window.partitionBy("item_code").orderBy("day", "market_no")
    market_day_window = item_window.rangeBetween(0, 0)
    running_window = item_window.rowsBetween(Window.unboundedPreceding, 0)
    price = when(isnull("market_no"), col("amount"))
    with_daily_totals = timeline.select(
        "item_code",
        "day",
        "market_no",
        *(
            F.sum(name).over(market_day_window).alias(name)
            for name in _DAILY_SUM_COLUMNS
        ),
        last(price, ignorenulls=True).over(running_window).alias("unit_cost"),
        (row_number().over(item_window) == rank().over(item_window)).alias("opens_day"),
    )
    daily_sales = with_daily_totals.filter(
        col("opens_day") & col("market_no").isNotNull()
    )
    return daily_sales.withColumn(
        "market", element_at(markets, col("market_no").cast("int"))
    )


def _should_preaggregate(lines: DataFrame) -> Column:
    """Return a predicate for the lines to pre-aggregate by day: best sellers, or all if the rest exceed the limits.

    The estimates only select the execution strategy, so their errors cannot affect results. As in
    ``sketches.find_best_sellers``, a sketch that tracks 8 / share items has no false negatives at that share.
    """
    max_items_tracked = round(8 / _BEST_SELLER_SHARE)
    top_k = round(2 / _BEST_SELLER_SHARE)
    line_count, series_day_count, frequent_items = lines.agg(
        F.count("*"),
        hll_sketch_estimate(hll_sketch_agg(xxhash64(*SERIES_KEYS, "day"))),
        expr(f"approx_top_k(item_code, {top_k}, {max_items_tracked})"),
    ).first()
    best_seller_threshold = line_count * _BEST_SELLER_SHARE
    best_sellers = {
        code: count for code, count in frequent_items if count >= best_seller_threshold
    }
    if (
        best_seller_threshold > _MAX_LINES_PER_ITEM
        or line_count - sum(best_sellers.values())
        > _MAX_LINES_PER_DAY * series_day_count
    ):
        return lit(True)
    return col("item_code").isin(list(best_sellers))
