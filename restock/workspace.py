"""Access to a job's input sources and output locations."""

from dataclasses import replace
from datetime import datetime
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from restock import schemas
from restock.functions.dates import posting_month
from restock.operators import demand, forecast, history, inventory, orders
from restock.session import new_scratch_path
from restock.settings import DEFAULTS, Settings
from restock.sources.database import DatabaseTable
from restock.sources.erp_pages import BINS, ITEMS
from restock.sources.sales_exports import read_export_files, stream_export_files
from restock.sources.tables import has_table, read_table, stream_table
from restock.storage.csv_reports import CsvReports
from restock.storage.documents import DocumentStore, FolderStore
from restock.storage.tables import KeyedTable, StoredTable


class Workspace:
    """Provides the read-only input tables in ``data_dir`` and the outputs in ``settings.output_dir``.

    Reports use the stored ``items``, ``stock`` and ``sales`` tables. Each is seeded from its input table,
    if one exists, until a job reloads it. With ``tables_in_database`` they are database tables instead,
    which support reads and full reloads, but not merges or streaming writes.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
    ) -> None:
        self.spark = spark
        self.data_dir = data_dir
        self.root = settings.output_dir or new_scratch_path(spark, "run")
        self.settings = replace(settings, output_dir=self.root)
        self.reports = CsvReports(spark, f"{self.root}/reports")
        self.documents: DocumentStore = settings.document_store or FolderStore(
            f"{self.root}/documents"
        )

    def at(self, as_of: datetime) -> "Workspace":
        """Return a workspace with the same directories and a different as-of time."""
        return Workspace(self.spark, self.data_dir, self.settings.at(as_of))

    def input(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def exports(self) -> DataFrame:
        """Read the raw sales exports from ``settings.export_files`` if set, otherwise from the input table."""
        files = self.settings.export_files
        return (
            read_export_files(self.spark, files)
            if files
            else self.input("sales_exports")
        )

    def arrivals(self, name: str) -> DataFrame:
        """Read an input table as a stream."""
        return stream_table(
            self.spark, self.data_dir, name, self.settings.files_per_batch
        )

    def arriving_exports(self) -> DataFrame:
        """Read the same source as ``exports`` as a stream."""
        files = self.settings.export_files
        files_per_batch = self.settings.files_per_batch
        return (
            stream_export_files(self.spark, files, files_per_batch)
            if files
            else self.arrivals("sales_exports")
        )

    def table_path(self, name: str) -> str:
        return f"{self.root}/tables/{name}"

    def table(self, name: str, schema: StructType, **options: Any) -> StoredTable:
        return StoredTable(self.spark, self.table_path(name), schema, **options)

    def keyed_table(
        self, name: str, schema: StructType, *keys: str, **options: Any
    ) -> KeyedTable:
        return KeyedTable(self.spark, self.table_path(name), schema, keys, **options)

    def quarantine(self, name: str, schema: StructType) -> StoredTable:
        """Return a quarantine table that stores rejected input for manual review."""
        return StoredTable(self.spark, f"{self.root}/quarantine/{name}", schema)

    @cached_property
    def sales(self) -> StoredTable | DatabaseTable:
        """The sales table. Writes are partitioned by month so reports can prune partitions outside their window."""
        if self.settings.tables_in_database:
            return DatabaseTable(
                self.spark,
                self.settings.database,
                "sales",
                schemas.INVOICE_LINE,
                "invoice",
            )
        seed = self._seed("invoice_lines")
        partition_columns = {"posting_month": posting_month()}
        return self.table(
            "sales",
            schemas.INVOICE_LINE,
            seed=seed,
            partition_by=partition_columns,
            required=True,
        )

    @cached_property
    def imported_files(self) -> StoredTable:
        """The table of export files already loaded into the sales table."""
        return self.table("imported_files", schemas.IMPORTED_FILE)

    @cached_property
    def items(self) -> KeyedTable | DatabaseTable:
        if self.settings.tables_in_database:
            return DatabaseTable(
                self.spark, self.settings.database, "items", schemas.ITEM, "item_code"
            )
        seed = self._seed("item_master")
        return KeyedTable(
            self.spark,
            self.table_path("items"),
            schemas.ITEM,
            ITEMS.keys,
            seed,
            required=True,
        )

    @cached_property
    def stock(self) -> KeyedTable | DatabaseTable:
        if self.settings.tables_in_database:
            return DatabaseTable(
                self.spark, self.settings.database, "stock", schemas.BIN, "item_code"
            )
        seed = self._seed("stock_bins", "CAST(NULL AS bigint) AS response_id")
        return KeyedTable(
            self.spark,
            self.table_path("stock"),
            schemas.STORED_BIN,
            BINS.keys,
            seed,
            required=True,
        )

    def forecasts(self) -> DataFrame:
        return forecast.compute_item_forecasts(self.sales.read(), self.settings)

    def positions(self) -> DataFrame:
        return inventory.compute_stock_positions(self.stock.read(), self.settings)

    def planning_base(self) -> DataFrame:
        return demand.planning_base(
            self.forecasts(), self.positions(), self.items.read(), self.settings
        )

    def order_lines(self) -> DataFrame:
        return orders.order_lines(self.planning_base(), self.settings)

    def reorder_points(self) -> DataFrame:
        return forecast.reorder_points(
            forecast.aggregate_recent_units(self.sales.read(), self.settings),
            self.settings,
        )

    def demand_months(self) -> DataFrame:
        return history.demand_months(self.sales.read(), self.settings)

    def demand_series(self) -> DataFrame:
        return history.demand_series(self.demand_months())

    def _seed(self, name: str, *extra_exprs: str) -> DataFrame | None:
        if not has_table(self.spark, self.data_dir, name):
            return None
        return self.input(name).selectExpr("*", *extra_exprs)
