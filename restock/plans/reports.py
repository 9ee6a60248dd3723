"""The standard reports: forecasts, stock, demand and orders."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import desc

from restock.operators import demand, forecast, inventory, orders
from restock.session import run_concurrently, staged
from restock.settings import DEFAULTS, Settings
from restock.workspace import Workspace


@dataclass
class Report:
    """A CSV report definition: its DataFrame builder, sort order and control total column."""

    build: Callable[[], DataFrame]
    control: str
    order_by: Sequence[Column | str] = ()
    dated: bool = True
    summed: bool = False

    @cached_property
    def rows(self) -> DataFrame:
        return self.build()


class ReportSet:
    """The CSV reports for one run, all derived from ``positions`` and ``base``.

    Jobs that write multiple reports first set both attributes to materialized DataFrames, so the
    inputs are scanned only once.
    """

    def __init__(self, workspace: Workspace) -> None:
        self.workspace = workspace
        settings = workspace.settings
        home_market = settings.home_market
        review_months = settings.review_horizon

        def build_demand_report(market: str) -> Report:
            demand_col = demand.demand_column_name(market, review_months)
            return Report(
                lambda: demand.market_demand(self.base, market, settings),
                demand_col,
                demand.demand_sort_order(demand_col),
            )

        self.reports = {
            "item_details": Report(
                lambda: inventory.build_item_details(
                    workspace.items.read(), self.positions
                ),
                "valuation_rate",
                dated=False,
            ),
            "actual_stock": Report(
                lambda: inventory.build_market_stock_report(self.positions, settings),
                f"{home_market}_total_qty",
                ["item_code"],
            ),
            **{
                f"demand_{market}": build_demand_report(market)
                for market in settings.market_codes
            },
            "combined_forecast": Report(
                lambda: demand.combined_forecast(self.base, settings),
                f"{home_market}_{review_months}_month_forecast",
            ),
            "danger_zone": Report(
                lambda: demand.danger_zone(self.base, settings),
                demand.demand_column_name(home_market, settings.order_horizon),
                ["item_code"],
            ),
            "sku_orders": Report(
                lambda: self.lines, "total_value", ["item_code"], dated=False
            ),
            "brand_orders": Report(
                lambda: orders.aggregate_brand_orders(self.lines, settings),
                "total_value",
                [desc("total_value"), "brand_code"],
                dated=False,
                summed=True,
            ),
        }

    @cached_property
    def positions(self) -> DataFrame:
        return self.workspace.positions()

    @cached_property
    def base(self) -> DataFrame:
        workspace = self.workspace
        return demand.planning_base(
            workspace.forecasts(),
            self.positions,
            workspace.items.read(),
            workspace.settings,
        )

    @cached_property
    def lines(self) -> DataFrame:
        return orders.order_lines(self.base, self.workspace.settings)

    def write(self, name: str) -> DataFrame:
        """Write a report and return its rows."""
        report = self.reports[name]
        return self.workspace.reports.write(
            name, report.rows, report.order_by, self._day(report)
        )

    def export(self, name: str) -> None:
        """Write a report, assuming ``positions`` and ``base`` are already materialized.

        Only reports that compute new aggregates need further materialization.
        """
        report = self.reports[name]
        report_store = self.workspace.reports
        (report_store.write if report.summed else report_store.export)(
            name, report.rows, report.order_by, self._day(report)
        )

    def read(self, name: str) -> DataFrame:
        report = self.reports[name]
        return self.workspace.reports.read(name, report.rows.schema, self._day(report))

    def _day(self, report: Report) -> date | None:
        return self.workspace.settings.as_of.date() if report.dated else None


def item_details(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List every item with its average unit cost, and overwrite the CSV."""
    return ReportSet(Workspace(spark, data_dir, settings)).write("item_details")


def actual_stock(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute stock on hand per item and market, and write the dated CSV."""
    return ReportSet(Workspace(spark, data_dir, settings)).write("actual_stock")


def market_forecast(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    market: str | None = None,
) -> DataFrame:
    """Forecast each item's sales in one market, by default the home market."""
    forecasts = Workspace(spark, data_dir, settings).forecasts()
    return forecast.build_market_forecast(
        forecasts, market or settings.home_market, settings
    )


def forecast_uae(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Forecast each item's sales in the ``uae`` market."""
    return market_forecast(spark, data_dir, settings, "uae")


def forecast_qat(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Forecast each item's sales in the ``qat`` market."""
    return market_forecast(spark, data_dir, settings, "qat")


def reorder_point(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the reorder point for each actively selling item, and write the dated CSV."""
    workspace = Workspace(spark, data_dir, settings)
    return workspace.reports.write(
        "reorder_point",
        workspace.reorder_points(),
        ["item_code"],
        settings.as_of.date(),
    )


def market_demand(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    markets: Sequence[str] = (),
) -> DataFrame:
    """Write a dated demand CSV for each of ``markets`` (default: all), and return the first market's report."""
    reports = ReportSet(Workspace(spark, data_dir, settings))
    markets = markets or settings.market_codes
    if len(markets) > 1:
        reports.base = staged(reports.base)
    return run_concurrently(
        spark, [partial(reports.write, f"demand_{market}") for market in markets]
    )[0]


def demand_uae(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute ``uae`` demand net of stock per item and horizon, and write the dated CSV."""
    return market_demand(spark, data_dir, settings, ["uae"])


def demand_qat(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute ``qat`` demand net of stock per item and horizon, and write the dated CSV."""
    return market_demand(spark, data_dir, settings, ["qat"])


def demand_report_order(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Assign row numbers within each market using the demand report's sort order."""
    return demand.rank_market_demand(
        Workspace(spark, data_dir, settings).planning_base(), settings
    )


def combined_forecast(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Combine forecasts, stock and item details for all markets, and write the dated CSV."""
    return ReportSet(Workspace(spark, data_dir, settings)).write("combined_forecast")


def danger_zone(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List items at risk of a stockout in any market, and write the dated CSV."""
    return ReportSet(Workspace(spark, data_dir, settings)).write("danger_zone")


def sku_orders(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Price the order lines remaining after netting demand across markets, and overwrite the CSV."""
    return ReportSet(Workspace(spark, data_dir, settings)).write("sku_orders")


def brand_orders(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate order value by brand, and overwrite the CSV."""
    return ReportSet(Workspace(spark, data_dir, settings)).write("brand_orders")
