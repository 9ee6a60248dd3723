"""Jobs that forecast from the full monthly history rather than from a run rate."""

from pyspark.sql import DataFrame, SparkSession

from restock.operators import history, learning, policy_replay, purchasing, smoothing
from restock.settings import DEFAULTS, Settings
from restock.workspace import Workspace


def monthly_demand(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build gap-filled monthly demand and moving averages per market and item."""
    return history.monthly_demand(
        Workspace(spark, data_dir, settings).demand_series(), settings
    )


def forecast_backtest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backtest one-month-ahead moving average forecasts and return error metrics per market and brand."""
    return history.backtest(
        Workspace(spark, data_dir, settings).demand_series(), settings
    )


def order_policy_replay(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Simulate the order policy over the full sales history and return results per brand and horizon."""
    workspace = Workspace(spark, data_dir, settings)
    lead_times = purchasing.compute_brand_lead_times(workspace.input("purchase_lines"))
    return policy_replay.simulate_order_policies(
        workspace.demand_series(), lead_times, settings
    )


def holt_winters_forecast(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Forecast nine months of seasonal demand per market and item."""
    return smoothing.forecast_holt_winters(
        Workspace(spark, data_dir, settings).demand_series(), settings
    )


def holt_winters_tuned(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Tune the smoothing parameters for each series and forecast the next three months."""
    return smoothing.tune_holt_winters(
        Workspace(spark, data_dir, settings).demand_series()
    )


def intermittent_forecast(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Forecast intermittent demand from demand sizes and intervals (Croston's method)."""
    return smoothing.forecast_intermittent_demand(
        Workspace(spark, data_dir, settings).demand_series()
    )


def learned_demand_forecast(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Train one demand model across all items and compare it with the run-rate baseline on the last quarter."""
    return learning.forecast_demand(
        Workspace(spark, data_dir, settings).demand_months()
    )


def learned_sale_chance(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict the probability that an inactive item sells again, alongside last quarter's actual outcomes."""
    return learning.sale_chance(Workspace(spark, data_dir, settings).demand_months())


def season_clusters(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cluster items by seasonal sales profile."""
    sales = Workspace(spark, data_dir, settings).sales.read()
    return learning.cluster_seasonal_profiles(
        learning.build_seasonal_profiles(sales, settings)
    )
