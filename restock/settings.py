"""Business rules and connection settings for a planning run."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace
from datetime import datetime
from typing import TYPE_CHECKING

from restock.functions.dates import subtract_months

if TYPE_CHECKING:
    from restock.sources.database import Database
    from restock.sources.paged_api import Transport
    from restock.storage.documents import DocumentStore


@dataclass(frozen=True)
class Market:
    """A sales territory: the companies that invoice for it and the warehouses that supply it.

    A warehouse supplies the market if it matches an allow rule and no deny rule. A market
    without allow rules includes every warehouse that is not denied, so markets may share warehouses.
    """

    code: str
    companies: tuple[str, ...]
    allow_names: tuple[str, ...] = ()
    allow_prefixes: tuple[str, ...] = ()
    deny_names: tuple[str, ...] = ()
    deny_prefixes: tuple[str, ...] = ()


# Default markets, with company and warehouse names as they appear in the ERP.
MARKETS = (
    Market(
        "uae",
        ("UAE Co",),
        deny_names=("DHS", "Qatar Receiving", "Returned Items"),
        deny_prefixes=("DHW",),
    ),
    Market(
        "qat",
        ("QAT Co",),
        allow_names=("DHS", "Qatar Receiving", "QAT-TO-DXB"),
        allow_prefixes=("DHW",),
    ),
)

# Default mapping of sales channels to customer groups.
CHANNELS = {
    "showroom": ("Individual", "VIP", "Customers", "Walk-In Customers"),
    "ecommerce": ("Market Place", "Amazon", "Web Shop"),
    "distribution": ("Dealers and Distribution", "B2B"),
}


@dataclass(frozen=True)
class Settings:
    """Job configuration. Lookback windows and horizons are in months.

    Attributes:
        as_of: Timezone-naive planning timestamp, fixed so that runs are reproducible.
        markets: Markets to plan. The first is the home market.
        channels: Customer groups per channel. Sales to other groups are excluded from forecasts.
        recent_months: Sales lookback window for the monthly forecast.
        long_months: Sales lookback window for the slow-mover forecast. Items sold within it are planned.
        order_horizon: Target stock cover for orders, shortages and reorder points.
        forecast_horizon: Stock cover shown with the monthly forecast, also used as the restock target.
        review_horizon: Stock cover by which buyers sort the demand reports.
        demand_horizons: Cover periods shown in the demand reports. Stock beyond the longest is excess.
        slow_horizon: Stock cover to purchase for slow movers.
        min_reorder_units: Items with fewer recent units sold are slow movers and get no reorder point.
        min_order_units: Minimum shortage that produces an order line.
        require_home_bin: Whether the reports ignore the stock of items without a home-market bin.
        currency: Currency code for dashboard labels.
        output_dir: Shared directory for tables, reports and progress. Jobs using the same directory
            share state. If unset, each job gets a new directory under ``spark.checkpoint.dir``.
        export_files: Directory or glob pattern of sales CSV files to read instead of ``sales_exports``.
        erp: Transport for pulling from a live ERP. If unset, the responses in ``erp_pages`` are used.
        erp_connections: Maximum number of concurrent requests per job to a live ERP.
        document_store: Store to publish to. If unset, documents are written under ``output_dir``.
        database: Relational database for the jobs that use one.
        tables_in_database: Whether ``items``, ``stock`` and ``sales`` are stored as tables of the same
            names in ``database``. If so, reports read those tables and reloads replace them.
        files_per_batch: Maximum number of input files per streaming micro-batch.
        stream_buckets: Number of bucket directories in a stream's tables. A batch reads only the affected
            buckets, so use more for a larger catalogue. A restarted stream keeps its original value.
        poll_interval: Streaming trigger interval, such as ``"1 minute"``. If unset, a
            stream processes the available files and stops.
    """

    as_of: datetime = datetime(2026, 5, 31, 8, 30)
    markets: tuple[Market, ...] = MARKETS
    channels: Mapping[str, tuple[str, ...]] = field(default_factory=CHANNELS.copy)
    recent_months: int = 3
    long_months: int = 6
    order_horizon: int = 2
    forecast_horizon: int = 4
    review_horizon: int = 6
    demand_horizons: tuple[int, ...] = (3, 4, 5, 6, 9)
    slow_horizon: int = 10
    min_reorder_units: float = 2
    min_order_units: float = 1
    require_home_bin: bool = True
    currency: str = "AED"
    output_dir: str | None = None
    export_files: str | None = None
    erp: Transport | None = None
    erp_connections: int = 4
    document_store: DocumentStore | None = None
    database: Database | None = None
    tables_in_database: bool = False
    files_per_batch: int = 1000
    stream_buckets: int = 16
    poll_interval: str | None = None

    def __post_init__(self) -> None:
        if self.as_of.tzinfo is not None:
            raise ValueError(
                "as_of must have no time zone, like the posting dates it is compared with"
            )
        if not self.markets or not self.channels:
            raise ValueError("at least one market and one channel are needed")
        if not 0 < self.recent_months <= self.long_months:
            raise ValueError("recent_months must be at least 1 and at most long_months")
        if (
            self.review_horizon not in self.demand_horizons
            or self.review_horizon == self.forecast_horizon
        ):
            raise ValueError(
                "review_horizon must be one of demand_horizons and differ from forecast_horizon"
            )
        if min(self.erp_connections, self.stream_buckets) < 1:
            raise ValueError("erp_connections and stream_buckets must be at least 1")
        if self.tables_in_database and not self.database:
            raise ValueError("tables_in_database needs a database")
        for name in [*self.market_codes, *self.channels]:
            if not re.fullmatch(r"[a-z][a-z0-9_]*", name):
                raise ValueError(
                    f"{name!r} becomes part of column names: use a-z, 0-9 and '_'"
                )
        _validate_unique("market code", self.market_codes)
        _validate_unique(
            "company",
            (company for market in self.markets for company in market.companies),
        )
        _validate_unique(
            "customer group",
            (group for groups in self.channels.values() for group in groups),
        )

    @property
    def market_codes(self) -> list[str]:
        return [market.code for market in self.markets]

    @property
    def home_market(self) -> str:
        return self.markets[0].code

    @property
    def recent_start(self) -> datetime:
        return subtract_months(self.as_of, self.recent_months)

    @property
    def long_start(self) -> datetime:
        return subtract_months(self.as_of, self.long_months)

    @property
    def long_suffix(self) -> str:
        """Column name suffix for the long lookback window."""
        return f"_{self.long_months}m"

    def at(self, as_of: datetime) -> Settings:
        """Return a copy of these settings with a different planning timestamp."""
        return replace(self, as_of=as_of)


def _validate_unique(label: str, values: Iterable[str]) -> None:
    duplicates = [value for value, count in Counter(values).items() if count > 1]
    if duplicates:
        raise ValueError(f"{label} {duplicates[0]!r} is listed more than once")


DEFAULTS = Settings()
