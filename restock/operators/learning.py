"""MLlib models trained across all items, since a single item's history is too sparse to train on.

The demand models hold out the last quarter of every series. They train on all earlier months, with
features built only from preceding data, so holdout sales cannot leak into predictions.
"""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    array_size,
    col,
    count_if,
    exp,
    expr,
    get,
    greatest,
    lit,
    log,
    transform,
    when,
)

from restock.functions.dates import month_start, timestamp_ntz_literal
from restock.functions.numbers import sum_columns, coalesce_zero
from restock.operators.history import demand_series
from restock.operators.sales import SERIES_KEYS, filter_item_lines
from restock.session import checkpoint_dataframe, staged
from restock.settings import Settings

# Feature lookback windows, as inclusive ranges of months before the target quarter.
_FEATURE_WINDOWS = {
    "quarter": (1, 3),
    "year": (1, 12),
    "two_years": (1, 24),
    "a_year_ago": (10, 12),
}

# Ridge (L2) penalty. Short histories make the window features collinear, so it is needed for a unique fit.
REG_PARAM = 0.03

NUM_SEASONAL_CLUSTERS = 4
MIN_LINES_FOR_SEASONALITY = 24


def build_monthly_examples(monthly_demand: DataFrame) -> DataFrame:
    """Build one example per ``demand_months`` series and month with prior history, up to the holdout quarter.

    ``origin`` is the number of months until that quarter, so 0 marks the holdout row. ``actual_units`` is the
    total for the next ``horizon`` months: three, or fewer to avoid overlapping the holdout. ``run_rate_units``
    is the previous quarter's total, and ``features`` describes past sales volume and frequency.

    Examples far outnumber months with sales. They are generated row by row from each series' array,
    avoiding a grouping or sort that would make a task buffer them.
    """
    series = staged(demand_series(monthly_demand))
    # The recorded history starts at the earliest month of any series.
    recorded_months = (
        series.agg(F.max(array_size("units"))).scalar() - 3 - col("origin")
    )
    future_units = (
        when(col("horizon") > step, _units(-step)).otherwise(0.0) for step in range(3)
    )
    return (
        series.filter("array_size(units) > 3")
        .selectExpr("*", "explode(sequence(0, array_size(units) - 4)) AS origin")
        .selectExpr(
            "*",
            "array_size(units) - 3 - origin AS known_months",
            "if(origin IN (1, 2), origin, 3) AS horizon",
        )
        .withColumns(
            {
                "actual_units": sum_columns(future_units),
                "run_rate_units": sum_columns(map(_units, (3, 2, 1))),
            }
        )
        .withColumns(_feature_window_aggregates())
        .withColumn("recorded_months", recorded_months)
        .withColumn("features", array(*map(expr, _feature_expressions())))
        .select(
            *SERIES_KEYS,
            "origin",
            "horizon",
            "actual_units",
            "run_rate_units",
            "features",
        )
    )


def forecast_demand(monthly_demand: DataFrame) -> DataFrame:
    """Return Poisson regression forecasts for the holdout quarter, with the run-rate baseline and actuals."""
    examples = staged(build_monthly_examples(monthly_demand))
    score = _fit_linear_predictor(
        examples, greatest("actual_units", lit(0.0)), "poisson", "log"
    )
    return _filter_holdout(examples).select(
        *SERIES_KEYS,
        "actual_units",
        "run_rate_units",
        exp(score).alias("predicted_units"),
    )


def sale_chance(monthly_demand: DataFrame) -> DataFrame:
    """Predict the probability of a holdout-quarter sale for series that were inactive the quarter before.

    The model estimates the rate at which sales occur, so it can also train on active series and short horizons.
    """
    examples = staged(build_monthly_examples(monthly_demand))
    sold_again = col("actual_units") > 0
    score = _fit_linear_predictor(
        examples, sold_again.cast("double"), "binomial", "cloglog"
    )
    inactive = _filter_holdout(examples).filter(col("run_rate_units") <= 0)
    return inactive.select(
        *SERIES_KEYS,
        sold_again.alias("sold_again"),
        (1 - exp(-exp(score))).alias("sale_chance"),
    )


def build_seasonal_profiles(sales: DataFrame, settings: Settings) -> DataFrame:
    """Compute ``shares`` of sales lines by calendar month for items that meet the minimum line count."""
    in_full_months = col("posting_date") < timestamp_ntz_literal(
        month_start(settings.as_of)
    )
    lines = filter_item_lines(sales).filter((col("stock_qty") > 0) & in_full_months)
    monthly_counts = array(*(count_if(col("month") == month) for month in range(1, 13)))
    item_counts = (
        lines.withColumn("month", F.month("posting_date"))
        .groupBy("item_code")
        .agg(F.count("*").alias("line_count"), monthly_counts.alias("lines"))
    )
    return item_counts.filter(col("line_count") >= MIN_LINES_FOR_SEASONALITY).select(
        "item_code",
        "line_count",
        array_position("lines", array_max("lines")).cast("int").alias("peak_month"),
        transform("lines", lambda count: count / col("line_count")).alias("shares"),
    )


def cluster_seasonal_profiles(
    profiles: DataFrame, num_clusters: int = NUM_SEASONAL_CLUSTERS
) -> DataFrame:
    """Cluster ``build_seasonal_profiles`` output with k-means, so items with similar seasonality can share a plan."""
    points = checkpoint_dataframe(profiles).withColumn(
        "features", array_to_vector(col("shares"))
    )
    if points.isEmpty():
        clustered = points.withColumn("cluster_id", lit(0))
    else:
        # MLlib may auto-select the block solver, which fails with fewer distinct profiles than clusters.
        clustered = (
            KMeans(k=num_clusters, seed=1, solver="row", predictionCol="cluster_id")
            .fit(points)
            .transform(points)
        )
    return clustered.select("item_code", "line_count", "peak_month", "cluster_id")


def _units(before: int) -> Column:
    """Return net units ``before`` months before the origin, or 0 if that precedes the series.

    Lags 0, -1 and -2 select the target quarter.
    """
    return coalesce_zero(get("units", col("known_months") - before))


def _feature_window_aggregates() -> dict[str, Column]:
    """Return the sum, maximum and count of positive monthly sales for each lookback window."""
    aggregates = {}
    for window, (min_lag, max_lag) in _FEATURE_WINDOWS.items():
        monthly_units = [
            greatest(_units(lag), lit(0.0)) for lag in range(min_lag, max_lag + 1)
        ]
        aggregates[f"sold_{window}"] = sum_columns(monthly_units)
        aggregates[f"best_{window}"] = greatest(*monthly_units)
        aggregates[f"selling_{window}"] = sum_columns(
            (units > 0).cast("double") for units in monthly_units
        )
    return aggregates


def _feature_expressions() -> list[str]:
    """Return SQL for log-scaled quarterly volume and sales frequency features, normalized by available history."""
    features = ["ln(known_months / recorded_months)"]
    for window, (min_lag, max_lag) in _FEATURE_WINDOWS.items():
        months = f"least(greatest(known_months, least(recorded_months, 3)), {max_lag - min_lag + 1})"
        features += [
            f"log1p(3 * sold_{window} / {months})",
            f"selling_{window} / {months}",
        ]
        if max_lag - min_lag >= 3:
            # Exclude the peak month, unless it is the only one, so a one-off bulk sale does not inflate the level.
            features.append(
                f"log1p(3 * coalesce(try_divide(sold_{window} - best_{window}, {months} - 1), sold_{window}))"
            )
    return features


def _filter_holdout(examples: DataFrame) -> DataFrame:
    return examples.filter(col("origin") == 0)


def _fit_linear_predictor(
    examples: DataFrame, label: Column, family: str, link: str
) -> Column:
    """Fit a generalized linear model on the training examples and return its linear predictor for a full quarter."""
    num_features = len(_feature_expressions())
    training_data = examples.filter(col("origin") > 0).select(
        label.alias("label"),
        "features",
        log(col("horizon") / 3).alias("offset"),
        lit(1.0).alias("weight"),
    )
    # Pseudo-observations with a total weight of 1 vary every feature, ensuring a finite fit for any history.
    prior = examples.sparkSession.range(num_features + 1, numPartitions=1).selectExpr(
        "0.5D",
        f"transform(sequence(1, {num_features}), place -> double(place = id))",
        "0D",
        f"1D / {num_features + 1}",
    )
    regression = GeneralizedLinearRegression(
        family=family,
        link=link,
        regParam=REG_PARAM,
        tol=1e-4,
        offsetCol="offset",
        weightCol="weight",
    )
    model = regression.fit(
        training_data.union(prior).withColumn(
            "features", array_to_vector(col("features"))
        )
    )
    # Round for reproducibility: the trailing digits depend on the order in which partitions are summed.
    weights = [round(float(weight), 6) for weight in model.coefficients]
    return round(model.intercept, 6) + sum_columns(
        get("features", index) * weight for index, weight in enumerate(weights)
    )
