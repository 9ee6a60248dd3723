"""Business rules that map sales to markets and channels, and warehouses to markets."""

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

from restock.settings import Market, Settings


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. Evaluates to false if there are none."""
    return reduce(operator.or_, conditions, lit(False))


def market_of(settings: Settings) -> Column:
    """Map ``company`` to its market code, or null if unmapped."""
    return _map_values_to_label(
        "company", {market.code: market.companies for market in settings.markets}
    )


def channel_of(settings: Settings) -> Column:
    """Map ``customer_group`` to its channel, or null if unmapped."""
    return _map_values_to_label("customer_group", settings.channels)


def market_filter(settings: Settings) -> Column:
    """Match rows where ``market_of`` is non-null, in a form that supports predicate pushdown."""
    return col("company").isin(
        [company for market in settings.markets for company in market.companies]
    )


def channel_filter(settings: Settings) -> Column:
    """Match rows where ``channel_of`` is non-null, in a form that supports predicate pushdown."""
    return col("customer_group").isin(
        [group for groups in settings.channels.values() for group in groups]
    )


def is_market_warehouse(market: Market) -> Column:
    """Check whether ``warehouse`` holds stock for the market. The result is never null."""
    is_eligible = col("warehouse").isNotNull() & ~_warehouse_matches(
        market.deny_names, market.deny_prefixes
    )
    if market.allow_names or market.allow_prefixes:
        return is_eligible & _warehouse_matches(
            market.allow_names, market.allow_prefixes
        )
    return is_eligible


def _map_values_to_label(
    column: str, values_by_label: Mapping[str, Sequence[str]]
) -> Column:
    return coalesce(
        *(
            when(col(column).isin(list(values)), label)
            for label, values in values_by_label.items()
        )
    )


def _warehouse_matches(names: Sequence[str], prefixes: Sequence[str]) -> Column:
    warehouse = col("warehouse")
    name_conditions = [warehouse.isin(list(names))] if names else []
    return any_of(
        [*name_conditions, *(warehouse.startswith(prefix) for prefix in prefixes)]
    )
