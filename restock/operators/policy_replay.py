"""Simulation of the ordering policy over the full sales history."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, floor, get, lit

from restock.functions.series import apply_per_series
from restock.functions.text import brand_code
from restock.operators.purchasing import DAYS_PER_MONTH, DEFAULT_LEAD_DAYS
from restock.session import staged
from restock.settings import Settings

_OUTCOME_COLUMNS = [
    "demand_units",
    "served_units",
    "ordered_units",
    "short_months",
    "stock_unit_months",
]


def simulate_order_policies(
    series: DataFrame, lead_times: DataFrame, settings: Settings
) -> DataFrame:
    """Simulate fulfilled demand, stockouts and inventory held per market, brand and order horizon.

    Each series from ``demand_series`` starts with zero stock. Every month, due orders are received, demand
    is fulfilled from stock, and unmet demand is lost. An order is then placed for the horizon's run-rate forecast,
    net of stock and open orders. It arrives after one month plus the brand's lead time in whole months.
    """

    def simulate(
        history: np.ndarray, horizon: np.ndarray, lead_months: np.ndarray
    ) -> np.ndarray:
        num_months, num_series = history.shape
        # The extra row of receipts collects orders that arrive after the history ends.
        receipts = np.zeros((num_months + 1, num_series))
        outcomes = np.zeros((len(_OUTCOME_COLUMNS), num_series))
        stock = np.zeros(num_series)
        for month, demand in enumerate(np.maximum(history, 0)):
            stock += receipts[month]
            fulfilled = np.minimum(demand, stock)
            stock -= fulfilled
            recent_units = history[
                max(0, month + 1 - settings.recent_months) : month + 1
            ].sum(axis=0)
            net_demand = (
                np.ceil(recent_units / settings.recent_months * horizon)
                - stock
                - receipts[month + 1 :].sum(axis=0)
            )
            ordered = np.where(net_demand >= settings.min_order_units, net_demand, 0)
            receipts[
                np.minimum(month + 1 + lead_months, num_months), np.arange(num_series)
            ] += ordered
            outcomes += [demand, fulfilled, ordered, fulfilled < demand, stock]
        return outcomes

    horizons = sorted({settings.order_horizon, *settings.demand_horizons})
    lead_months = floor(coalesce("lead_days", lit(DEFAULT_LEAD_DAYS)) / DAYS_PER_MONTH)
    # Materialize the lead times so Spark knows their size and can broadcast them or split skewed partitions.
    return (
        series.withColumn("brand_code", brand_code())
        .join(staged(lead_times), "brand_code", "left")
        .withColumn("horizon_months", explode(lit(horizons)))
        .withColumn(
            "outcomes",
            apply_per_series(
                simulate, len(_OUTCOME_COLUMNS), "horizon_months", lead_months
            ),
        )
        .groupBy("market", "brand_code", "horizon_months")
        .agg(
            *(
                F.sum(get("outcomes", index)).alias(name)
                for index, name in enumerate(_OUTCOME_COLUMNS)
            )
        )
        .withColumn("short_months", col("short_months").cast("long"))
    )
