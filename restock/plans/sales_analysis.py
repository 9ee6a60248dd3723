"""Jobs that analyze sales by item, brand, market and channel."""

from pyspark.sql import DataFrame, SparkSession

from restock.operators import sales_mix, sketches
from restock.settings import DEFAULTS, Settings
from restock.workspace import Workspace


def abc_classes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Classify items as A, B or C by their share of each market's revenue, to help buyers prioritize."""
    return sales_mix.abc_classes(
        Workspace(spark, data_dir, settings).sales.read(), settings
    )


def channel_sales_rollup(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate units, returns and revenue by market, channel and brand, with subtotals."""
    return sales_mix.build_channel_rollup(
        Workspace(spark, data_dir, settings).sales.read(), settings
    )


def demand_spikes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Detect outlier bulk sales and recompute the forecast with their quantities replaced by the median."""
    return sales_mix.demand_spikes(
        Workspace(spark, data_dir, settings).sales.read(), settings
    )


def approx_brand_reach(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate distinct customer and item counts per brand over a rolling sales window."""
    return sketches.estimate_brand_reach(
        Workspace(spark, data_dir, settings).sales.read(), settings
    )


def approx_line_size_quantiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate line quantity quantiles per brand and channel, to help choose pack sizes."""
    return sales_mix.compute_line_size_quantiles(
        Workspace(spark, data_dir, settings).sales.read(), settings
    )


def approx_best_sellers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find the most frequent items in each market's sales history, with a bounded count error."""
    return sketches.find_best_sellers(
        Workspace(spark, data_dir, settings).sales.read(), settings
    )
