"""Streaming ingestion of raw input into the sales and stock tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from restock.functions.numbers import total
from restock.operators.changes import filter_newer_rows
from restock.schemas import ERP_RESPONSE
from restock.session import cached, checkpoint_dataframe
from restock.settings import DEFAULTS, Settings
from restock.sources import erp_pages, sales_exports
from restock.sources.erp_pages import BINS
from restock.storage.tables import KeyedTable
from restock.streaming.batches import Feed, append_idempotent, run_streams
from restock.workspace import Workspace

# Every micro-batch reads the imported files table, so compact its small files periodically.
_BATCHES_PER_COMPACTION = 30

# Callback invoked with each micro-batch's rows and ID after they are committed, and again on replay.
Listener = Callable[[DataFrame, int], None]


def build_sales_feed(workspace: Workspace, listener: Listener | None = None) -> Feed:
    """Build a feed that deduplicates exports, appends valid records to the sales table and quarantines the rest."""
    sales = workspace.sales
    imported_files = workspace.imported_files

    def ingest_batch(exports_df: DataFrame, batch_id: int) -> None:
        new_df = sales_exports.deduplicate_exports(exports_df).join(
            imported_files.read(), "digest", "left_anti"
        )
        with cached(new_df), cached(
            sales_exports.validate_records(exports_df.join(new_df, "export_id", "semi"))
        ) as records_df:
            valid_df = sales_exports.get_valid_records(records_df)
            rejected_df = sales_exports.get_rejected_records(records_df)
            append_idempotent(sales, valid_df, batch_id)
            append_idempotent(
                workspace.quarantine("sales_rejects", rejected_df.schema),
                rejected_df,
                batch_id,
            )
            if listener:
                listener(valid_df, batch_id)
            # Mark the files as imported last, so a replay of a partial batch still treats them as new.
            append_idempotent(imported_files, new_df, batch_id)
        if (batch_id + 1) % _BATCHES_PER_COMPACTION == 0:
            imported_files.compact()

    return Feed("sales_import", workspace.arriving_exports(), ingest_batch)


def build_stock_feeds(
    workspace: Workspace, listener: Listener | None = None
) -> list[Feed]:
    """Build feeds that upsert each bin's latest record into the stock table and quarantine invalid responses.

    The latest record per bin is held in streaming state, so each micro-batch emits only the updated bins.
    They are compared with the table only when a record may be older than data loaded by a batch job.
    """
    stock = workspace.stock
    quarantine = workspace.quarantine("bad_responses", ERP_RESPONSE)
    responses_df = workspace.arrivals("erp_pages").filter(col("resource") == BINS.name)

    def upsert_batch(latest_df: DataFrame, batch_id: int) -> None:
        latest_df = checkpoint_dataframe(latest_df)
        high_water_mark = _get_response_high_water_mark(stock)
        if (
            high_water_mark is not None
            and not latest_df.filter(col("response_id") < high_water_mark).isEmpty()
        ):
            latest_df = checkpoint_dataframe(
                filter_newer_rows(latest_df, stock.read(), stock.keys, "response_id")
            )
        stock.merge(latest_df)
        if listener:
            listener(latest_df, batch_id)

    invalid_df = erp_pages.with_record_count(responses_df).filter(
        col("record_count").isNull()
    )
    bins_df = erp_pages.get_latest_records(
        erp_pages.parse_pages(responses_df, BINS.schema), BINS
    )
    return [
        Feed("newest_bins", bins_df, upsert_batch, "update"),
        Feed(
            "bad_responses",
            invalid_df,
            lambda df, batch_id: append_idempotent(quarantine, df, batch_id),
        ),
    ]


def stream_sales_import(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Stream deduplicated exports into the sales table and return the imported totals per item.

    Historical rows in ``invoice_lines`` remain available to all reports but are excluded from these totals.
    """
    workspace = Workspace(spark, data_dir, settings)
    run_streams(workspace, build_sales_feed(workspace))
    sales_by_item = workspace.sales.read_added().groupBy("item_code")
    return sales_by_item.agg(
        count("*").alias("line_count"),
        total("stock_qty").alias("units"),
        F.min("posting_date").alias("first_posted"),
        F.max("posting_date").alias("last_posted"),
    )


def stream_stock_upsert(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Upsert ERP stock pages into the stock table, handling out-of-order arrival, and return the table."""
    workspace = Workspace(spark, data_dir, settings)
    run_streams(workspace, *build_stock_feeds(workspace))
    return workspace.stock.read()


def _get_response_high_water_mark(stock: KeyedTable) -> int | None:
    """Return the highest response ID a batch job may have stored, recomputed once after each such job."""
    if stock.notes.get("pulled"):
        stock.note(
            pulled=False, pulled_up_to=stock.read().agg(F.max("response_id")).first()[0]
        )
    return stock.notes.get("pulled_up_to")
