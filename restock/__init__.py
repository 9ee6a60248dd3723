"""Purchase planning on Spark: from sales, stock and an item master to forecasts and priced orders."""

from restock.settings import DEFAULTS, Market, Settings

__all__ = ["DEFAULTS", "Market", "Settings"]
