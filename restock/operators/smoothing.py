"""Exponential smoothing of each ``demand_series``: seasonal (Holt-Winters) and intermittent (Croston)."""

from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_size,
    coalesce,
    col,
    get,
    lit,
    posexplode,
    sequence,
    transform,
)

from restock.functions.series import apply_per_series
from restock.operators.history import offset_from_last_full_month
from restock.settings import Settings

SEASON_LENGTH = 12

# Smoothing parameters for level, trend and seasonality: the defaults, and the grid search values.
DEFAULT_SMOOTHING_PARAMS = (0.3, 0.05, 0.2)
SMOOTHING_PARAM_GRID = (0.05, 0.2, 0.5)

INTERMITTENT_ALPHA = 0.1


def forecast_holt_winters(
    series: DataFrame,
    settings: Settings,
    horizon: int = 9,
    smoothing_params: tuple[float, float, float] = DEFAULT_SMOOTHING_PARAMS,
) -> DataFrame:
    """Forecast each month ahead with additive Holt-Winters, for series with at least one full season of history."""

    def forecast(history: np.ndarray) -> np.ndarray:
        return _run_holt_winters(history, smoothing_params, horizon)[1]

    months_ahead = col("index") + 1
    forecasts = series.filter(array_size("units") >= SEASON_LENGTH).select(
        "market",
        "item_code",
        posexplode(apply_per_series(forecast, horizon)).alias(
            "index", "forecast_units"
        ),
    )
    forecast_month = offset_from_last_full_month(months_ahead, settings).alias(
        "forecast_month"
    )
    return forecasts.select(
        "market",
        "item_code",
        months_ahead.alias("months_ahead"),
        forecast_month,
        "forecast_units",
    )


def tune_holt_winters(
    series: DataFrame,
    horizon: int = 3,
    param_grid: tuple[float, ...] = SMOOTHING_PARAM_GRID,
) -> DataFrame:
    """Return the parameters with the lowest one-step SSE and their forecast, for series with at least two full seasons."""
    output_columns = ["alpha", "beta", "gamma", "sse", f"forecast_{horizon}_months"]

    def run_grid_search(history: np.ndarray) -> np.ndarray:
        best_fit = np.full((len(output_columns), history.shape[1]), np.inf)
        for smoothing_params in product(param_grid, repeat=3):
            sse, forecasts = _run_holt_winters(history, smoothing_params, horizon)
            candidate_fit = np.vstack(
                np.broadcast_arrays(*smoothing_params, sse, forecasts.sum(axis=0))
            )
            best_fit = np.where(
                sse < best_fit[output_columns.index("sse")], candidate_fit, best_fit
            )
        return best_fit

    fitted = series.filter(array_size("units") >= 2 * SEASON_LENGTH).withColumn(
        "fit", apply_per_series(run_grid_search, len(output_columns))
    )
    return fitted.select(
        "market",
        "item_code",
        array_size("units").alias("month_count"),
        *(get("fit", index).alias(name) for index, name in enumerate(output_columns)),
    )


def forecast_intermittent_demand(
    series: DataFrame, alpha: float = INTERMITTENT_ALPHA
) -> DataFrame:
    """Apply Croston's method (smoothed demand size / smoothed interval) to series that sell in at most half their months."""

    def smooth(values: Column) -> Column:
        def update_estimate(estimate: Column, value: Column) -> Column:
            return coalesce((1 - alpha) * estimate + alpha * value, value)

        return aggregate(values, lit(None).cast("double"), update_estimate)

    month_count = array_size("units")
    demand_month_count = array_size("sold_in")
    demand_month_indices = F.filter(
        sequence(lit(0), month_count - 1), lambda month: get("units", month) > 0
    )
    demand_sizes = transform("sold_in", lambda month: get("units", month))
    demand_intervals = transform(
        F.slice("sold_in", 2, demand_month_count),
        lambda month, index: month - get("sold_in", index),
    )
    intermittent_series = series.withColumn("sold_in", demand_month_indices).filter(
        demand_month_count.between(2, month_count / 2)
    )
    return intermittent_series.withColumns(
        {"demand_size": smooth(demand_sizes), "demand_gap": smooth(demand_intervals)}
    ).select(
        "market",
        "item_code",
        demand_month_count.alias("demand_months"),
        "demand_size",
        "demand_gap",
        (col("demand_size") / col("demand_gap")).alias("monthly_forecast"),
        (month_count - 1 - array_max("sold_in")).alias("months_idle"),
    )


def _run_holt_winters(
    history: np.ndarray, smoothing_params: tuple[float, ...], horizon: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the one-step sum of squared errors (SSE) and the forecasts for a months-by-series matrix."""
    alpha, beta, gamma = smoothing_params
    level = history[:SEASON_LENGTH].mean(axis=0)
    trend = np.zeros_like(level)
    sse = np.zeros_like(level)
    seasonal = history[:SEASON_LENGTH] - level
    for month in range(SEASON_LENGTH, len(history)):
        # Error-correction form of the recurrence: update each component by a fraction of the forecast error.
        error = history[month] - (level + trend + seasonal[month % SEASON_LENGTH])
        level += trend + alpha * error
        trend += alpha * beta * error
        seasonal[month % SEASON_LENGTH] += gamma * (1 - alpha) * error
        sse += error * error
    months_ahead = np.arange(1, horizon + 1)
    return (
        sse,
        level
        + np.outer(months_ahead, trend)
        + seasonal[(len(history) + months_ahead - 1) % SEASON_LENGTH],
    )
