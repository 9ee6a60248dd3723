"""Approximate aggregates over the full sales history, using mergeable sketches to avoid shuffling raw rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from restock.functions.dates import posting_month
from restock.functions.text import brand_code
from restock.operators.sales import filter_item_lines, market_lines
from restock.settings import Settings

# 2^13 HyperLogLog buckets give a standard error of about 1.2%.
HLL_BUCKET_BITS = 13

BEST_SELLER_SHARE = 0.0005

# Every scan task produces a partial sketch for a hot key. These are first merged in this many groups,
# so that no single task has to merge them all.
_NUM_MERGE_GROUPS = 256


def estimate_brand_reach(sales: DataFrame, settings: Settings) -> DataFrame:
    """Estimate distinct customers and items per brand and month over a trailing ``recent_months`` window.

    Each month is sketched once, and its sketch is reused in every window that includes it.
    """
    lines = _filter_positive_sales(filter_item_lines(sales)).filter(
        col("posting_date").isNotNull()
    )
    # Hash the values first, because HLL sketches ignore empty strings.
    hashed_columns = {
        name: when(col(column).isNotNull(), xxhash64(column))
        for name, column in [
            ("customer_count", "customer"),
            ("item_count", "item_code"),
        ]
    }
    monthly_sketches = lines.groupBy(
        brand_code().alias("brand_code"), posting_month().alias("month"), _merge_group()
    ).agg(
        *(
            hll_sketch_agg(value, HLL_BUCKET_BITS).alias(name)
            for name, value in hashed_columns.items()
        )
    )
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in hashed_columns
    ]
    rolling_estimates = (
        monthly_sketches.withColumn(
            "later", explode(sequence(lit(0), lit(settings.recent_months - 1)))
        )
        .groupBy("brand_code", add_months("month", "later").alias("posting_month"))
        .agg(F.min("later").alias("idle"), *estimates)
    )
    return rolling_estimates.filter(col("idle") == 0).drop("idle")


def find_best_sellers(
    sales: DataFrame, settings: Settings, min_share: float = BEST_SELLER_SHARE
) -> DataFrame:
    """Return every item on at least ``min_share`` of its market's lines, and none below half that share.

    A frequent-items sketch that tracks k items never undercounts, and overcounts by less than
    3.5 / k of all lines. With k = 8 / min_share, the error is less than half of ``min_share``.
    """
    max_items_tracked = round(8 / min_share)
    top_k = round(2 / min_share)
    partial_sketches = (
        _filter_positive_sales(market_lines(sales, settings))
        .groupBy("market", _merge_group())
        .agg(
            count("*").alias("lines"),
            expr(f"approx_top_k_accumulate(item_code, {max_items_tracked})").alias(
                "sketch"
            ),
        )
    )
    market_sketches = partial_sketches.groupBy("market").agg(
        F.sum("lines").alias("market_lines"),
        expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
    )
    frequent_items = market_sketches.select(
        "market",
        "market_lines",
        inline(expr(f"approx_top_k_estimate(sketch, {top_k})")),
    )
    return frequent_items.filter(
        col("count") >= col("market_lines") * min_share
    ).select(
        "market",
        col("item").alias("item_code"),
        col("count").alias("estimated_lines"),
        "market_lines",
    )


def _merge_group() -> Column:
    return (spark_partition_id() % _NUM_MERGE_GROUPS).alias("merge_group")


def _filter_positive_sales(lines: DataFrame) -> DataFrame:
    return lines.filter(col("stock_qty") > 0)
