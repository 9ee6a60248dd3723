"""Incrementally publish order lines as sales exports and ERP stock responses arrive."""

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    inline,
    lit,
    struct,
    when,
)

from restock.functions.numbers import coalesce_zero
from restock.operators import demand, forecast, inventory, orders
from restock.plans.publishing import (
    LINES,
    build_line_documents,
    publish_lines,
    published,
    write_refresh_marker,
)
from restock.session import checkpoint_dataframe
from restock.settings import DEFAULTS, Settings
from restock.storage.documents import apply_operations, diff_documents
from restock.streaming.batches import (
    pin_stream_settings,
    doc_id_partitioning,
    is_batch_committed,
    read_rows_by_doc_id,
    run_streams,
)
from restock.streaming.ingest import build_sales_feed, build_stock_feeds
from restock.workspace import Workspace


class LiveOrders:
    """Maintains a per-item state table of order line inputs and the documents derived from it.

    Each row holds the item's details, recent units per market and bins (at most one per warehouse).
    A micro-batch reads and rewrites only the affected items. On startup, the table is rebuilt from the
    sales and stock tables and published in full, which also recovers from a partially applied batch.
    """

    def __init__(self, workspace: Workspace) -> None:
        self._workspace = workspace
        self._settings = workspace.settings
        self._unit_columns = [
            f"{market}_units" for market in self._settings.market_codes
        ]
        self._one_batch = threading.Lock()
        items = (
            workspace.items.read()
            .withColumn("in_master", lit(True))
            .join(self._units(workspace.sales.read()), "item_code", "full")
            .join(_collect_bins_per_item(workspace.stock.read()), "item_code", "full")
        )
        partition_spec = doc_id_partitioning("item_code", self._settings)
        self._items = workspace.keyed_table(
            "live_items", items.schema, "item_code", partition_by=partition_spec
        )
        self._items.replace(
            items, last_batch=workspace.sales.notes.get("last_batch", -1)
        )
        publish_lines(workspace, self._lines(self._items.read()), keeps_changing=True)
        write_refresh_marker(workspace)

    def add_sales(self, sales: DataFrame, batch_id: int) -> None:
        increments_df = self._units(sales).select(
            "item_code", struct(*self._unit_columns).alias("change")
        )
        update_exprs = {
            name: coalesce_zero(name) + col("change")[name]
            for name in self._unit_columns
        }
        with self._one_batch:
            if not is_batch_committed(self._items, batch_id):
                self._apply(increments_df, update_exprs, last_batch=batch_id)

    def set_bins(self, bins: DataFrame, _: int) -> None:
        unchanged_bins = F.expr(
            "filter(bins, old -> NOT exists(change, new -> new.warehouse <=> old.warehouse))"
        )
        update_exprs = {"bins": coalesce(concat(unchanged_bins, "change"), "change")}
        with self._one_batch:
            self._apply(
                _collect_bins_per_item(bins).withColumnRenamed("bins", "change"),
                update_exprs,
            )

    def _apply(self, changes: DataFrame, update_exprs: dict, **notes: int) -> None:
        """Apply ``update_exprs`` to items with a non-null ``change`` and publish the changed documents."""
        changes = checkpoint_dataframe(changes)
        is_changed = col("change").isNotNull()
        if changes.isEmpty():
            return
        before_df = checkpoint_dataframe(
            read_rows_by_doc_id(self._items, changes, "item_code", self._settings)
        )
        updates = {
            name: when(is_changed, expr).otherwise(col(name))
            for name, expr in update_exprs.items()
        }
        after_df = checkpoint_dataframe(
            before_df.join(changes, "item_code", "full").withColumns(updates)
        )
        self._items.merge(after_df.filter(is_changed), **notes)
        operations_df = diff_documents(
            *(
                build_line_documents(self._lines(items))
                for items in (before_df, after_df)
            )
        )
        apply_operations(self._workspace.documents, LINES, operations_df)
        write_refresh_marker(self._workspace)

    def _units(self, sales: DataFrame) -> DataFrame:
        unit_exprs = (
            forecast.channel_units(market, self._settings)
            for market in self._settings.market_codes
        )
        forecasts_df = forecast.compute_item_forecasts(sales, self._settings)
        return forecasts_df.select("item_code", *unit_exprs).toDF(
            "item_code", *self._unit_columns
        )

    def _lines(self, items: DataFrame) -> DataFrame:
        settings = self._settings
        run_rates = [
            (col(units_col) / settings.recent_months).alias(
                f"{market}_monthly_forecast"
            )
            for market, units_col in zip(settings.market_codes, self._unit_columns)
        ]
        forecasts_df = items.dropna(subset=self._unit_columns).select(
            "item_code", *run_rates
        )
        positions_df = inventory.compute_stock_positions(
            items.select("item_code", inline("bins")), settings
        )
        details_df = items.filter("in_master").select("item_code", "item_name", "brand")
        return orders.order_lines(
            demand.planning_base(forecasts_df, positions_df, details_df, settings),
            settings,
        )


def stream_live_orders(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Update published order lines as exports and stock pages arrive, then read them back from the store.

    Also runs the ingestion of ``stream_sales_import`` and ``stream_stock_upsert``, sharing their checkpoints.
    Restarts reuse the planning time of the first run.
    """
    workspace = pin_stream_settings(Workspace(spark, data_dir, settings), "live_orders")
    live = LiveOrders(workspace)
    run_streams(
        workspace,
        build_sales_feed(workspace, live.add_sales),
        *build_stock_feeds(workspace, live.set_bins),
    )
    return published(workspace, LINES).drop("collection", "item_code", "refreshed_at")


def _collect_bins_per_item(bins: DataFrame) -> DataFrame:
    bin_struct = struct("warehouse", "actual_qty", "reserved_qty", "valuation_rate")
    return bins.groupBy("item_code").agg(collect_list(bin_struct).alias("bins"))
