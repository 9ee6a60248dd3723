"""Jobs that feed the buyers' dashboard, through the document store or as tables."""

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from restock.functions.dates import subtract_months
from restock.operators import dashboard, demand, forecast, orders, snapshot
from restock.operators.changes import REMOVED
from restock.operators.sales import filter_booked_as_of
from restock.session import checkpoint_dataframe, run_concurrently
from restock.settings import DEFAULTS, Settings
from restock.storage.documents import (
    apply_operations,
    to_documents,
    parse_document_fields,
    set_document,
    sync_collection,
)
from restock.storage.tables import StoredTable
from restock.workspace import Workspace

LINES = "demand_items"
BRANDS = "brands"
META = "meta"
COLLECTIONS = (LINES, BRANDS)
REFRESH_MARKER = "last_updated"


def build_line_documents(lines: DataFrame) -> DataFrame:
    return _build_keyed_line_documents(
        snapshot.deduplicate_by_doc_id(lines, "item_code")
    )


def build_brand_documents(lines: DataFrame, settings: Settings) -> DataFrame:
    return to_documents(
        snapshot.deduplicate_by_doc_id(
            orders.aggregate_brand_orders(lines, settings), "brand_code"
        )
    )


def publish_lines(
    workspace: Workspace,
    lines: DataFrame,
    with_brands: bool = False,
    keeps_changing: bool = False,
) -> None:
    """Sync the order lines to their collection and save a snapshot for later runs to diff against.

    Set ``keeps_changing`` if the caller will modify the collection afterwards, so that later runs
    do not assume it matches the snapshot.
    """
    snapshot_table = _get_published_lines_table(workspace, lines)
    snapshot_table.replace(lines, published=False)
    lines = snapshot_table.read()
    sync_tasks = [
        lambda: sync_collection(workspace.documents, LINES, build_line_documents(lines))
    ]
    if with_brands:
        sync_tasks.append(lambda: publish_brands(workspace, lines))
    run_concurrently(workspace.spark, sync_tasks)
    snapshot_table.note(published=not keeps_changing)


def publish_brands(workspace: Workspace, lines: DataFrame) -> None:
    """Aggregate the order lines by brand and sync the totals to the brands collection."""
    sync_collection(
        workspace.documents, BRANDS, build_brand_documents(lines, workspace.settings)
    )


def write_refresh_marker(workspace: Workspace) -> None:
    """Mark the collections as complete as of the planning time. Must be called after all other writes."""
    marker = {"timestamp": workspace.settings.as_of.isoformat()}
    set_document(workspace.spark, workspace.documents, META, REFRESH_MARKER, marker)


def publish(
    workspace: Workspace, lines: DataFrame, collections: Sequence[str] = COLLECTIONS
) -> None:
    """Publish the order lines, their brand totals or both, then write the refresh marker."""
    validate_collections(collections)
    if LINES in collections:
        publish_lines(workspace, lines, with_brands=BRANDS in collections)
    elif BRANDS in collections:
        publish_brands(workspace, lines)
    if collections:
        write_refresh_marker(workspace)


def validate_collections(collections: Sequence[str]) -> None:
    if not set(collections) <= set(COLLECTIONS):
        raise ValueError(
            f"collections must be among {COLLECTIONS}, not {collections!r}"
        )


def published(workspace: Workspace, *collections: str) -> DataFrame:
    """Read the given collections into a DataFrame with one row per document. Missing fields are null."""
    string_fields = ["item_code", "brand_code", "item_name", "brand"]
    numeric_fields = [
        "valuation_rate",
        *orders.demand_columns(workspace.settings),
        "total_value",
    ]
    fields = [
        *(f"{name} string" for name in string_fields),
        *(f"{name} double" for name in numeric_fields),
        "timestamp string",
    ]
    collection_dfs = (
        workspace.documents.read(workspace.spark, name).select(
            lit(name).alias("collection"), "*"
        )
        for name in collections
    )
    parsed_df = parse_document_fields(
        reduce(DataFrame.unionByName, collection_dfs), ", ".join(fields)
    )
    return parsed_df.withColumnRenamed("timestamp", "refreshed_at")


def publish_orders(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    collections: Sequence[str] = COLLECTIONS,
) -> DataFrame:
    """Publish the current order lines and brand totals, then return the documents read back from the store."""
    workspace = Workspace(spark, data_dir, settings)
    publish(workspace, workspace.order_lines(), collections)
    return published(workspace, LINES, BRANDS, META)


def publish_snapshot(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    previous: datetime | None = None,
) -> DataFrame:
    """Publish the orders as of ``previous`` (default: one month ago), then overwrite them with the current orders.

    Demonstrates that no stale documents remain from an old snapshot. Use ``publish_orders`` for routine runs.
    """
    workspace = Workspace(spark, data_dir, settings)
    previous_workspace = workspace.at(previous or subtract_months(settings.as_of, 1))
    publish(previous_workspace, previous_workspace.order_lines())
    return publish_orders(spark, data_dir, workspace.settings)


def publish_changes(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    previous: datetime | None = None,
) -> DataFrame:
    """Incrementally publish the order lines that changed since the last publish and return the changes.

    The diff is computed against the saved snapshot to avoid reading the large collection. If nothing has
    been published yet, the orders as of ``previous`` (default: one week ago) are published first.
    """
    workspace = Workspace(spark, data_dir, settings)
    lines = workspace.order_lines()
    snapshot_table = _get_published_lines_table(workspace, lines)
    if not snapshot_table.exists():
        previous_workspace = workspace.at(
            previous or settings.as_of - timedelta(weeks=1)
        )
        publish(previous_workspace, _get_point_in_time_order_lines(previous_workspace))
    elif not snapshot_table.notes["published"]:
        publish_lines(workspace, snapshot_table.read())
    old_lines = snapshot_table.read()
    snapshot_table.replace(lines, published=False)
    changes = checkpoint_dataframe(
        snapshot.diff_order_lines(old_lines, snapshot_table.read(), settings)
    )
    is_removed = col("change_kind") == REMOVED
    upserts = _build_keyed_line_documents(
        changes.filter(~is_removed).select("doc_id", "new.*")
    )
    deletes = changes.filter(is_removed).select("doc_id")
    apply_operations(
        workspace.documents,
        LINES,
        upserts.unionByName(deletes, allowMissingColumns=True),
    )
    snapshot_table.note(published=True)
    publish_brands(workspace, snapshot_table.read())
    write_refresh_marker(workspace)
    return snapshot.get_line_change_details(changes, settings)


def dashboard_totals(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the dashboard's summary totals and their display labels."""
    return dashboard.compute_summary_totals(
        Workspace(spark, data_dir, settings).order_lines(), settings
    )


def brand_cards(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return brands ranked by order value, with line counts, for the dashboard's landing page."""
    return dashboard.brand_cards(
        Workspace(spark, data_dir, settings).order_lines(), settings
    )


def dashboard_feed(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the nested feed with one ranked row per brand, containing all of its order lines."""
    return dashboard.build_feed(
        Workspace(spark, data_dir, settings).order_lines(), settings
    )


def dashboard_feed_pages(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build a paginated nested feed for brands with too many lines to fit in one row."""
    return dashboard.build_paginated_feed(
        Workspace(spark, data_dir, settings).order_lines(), settings
    )


def dashboard_sku_rows(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank the order lines within their brand, and format their quantities and amounts."""
    return dashboard.format_order_lines(
        Workspace(spark, data_dir, settings).order_lines(), settings
    )


def dashboard_by_demand(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank the order lines by quantity, overall and within their brand."""
    return dashboard.rank_lines_by_demand(
        Workspace(spark, data_dir, settings).order_lines(), settings
    )


def _get_published_lines_table(workspace: Workspace, lines: DataFrame) -> StoredTable:
    return workspace.table("published_lines", lines.schema)


def _build_keyed_line_documents(keyed_lines: DataFrame) -> DataFrame:
    return to_documents(keyed_lines.withColumn("item_code", col("doc_id")))


def _get_point_in_time_order_lines(workspace: Workspace) -> DataFrame:
    """Compute order lines using only the sales booked as of the planning time."""
    settings = workspace.settings
    forecasts = forecast.compute_item_forecasts(
        filter_booked_as_of(workspace.sales.read(), settings.as_of), settings
    )
    base = demand.planning_base(
        forecasts, workspace.positions(), workspace.items.read(), settings
    )
    return orders.order_lines(base, settings)
