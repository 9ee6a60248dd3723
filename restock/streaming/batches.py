"""Helpers for streaming into stored tables with exactly-once processing of input files.

On restart, Spark replays the micro-batch that was in progress. Merges of final values are idempotent;
appends commit the batch ID with their data and skip batches that are already committed.
"""

from collections.abc import Callable
from dataclasses import replace
from datetime import datetime
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from restock.functions.text import sanitize_document_id
from restock.settings import Settings
from restock.storage.journal import Journal
from restock.storage.tables import KeyedTable, StoredTable
from restock.workspace import Workspace


class Feed(NamedTuple):
    """A streaming query definition: checkpoint name, input stream, micro-batch handler and output mode."""

    name: str
    stream: DataFrame
    on_batch: Callable[[DataFrame, int], None]
    mode: str = "append"


def run_streams(workspace: Workspace, *feeds: Feed) -> None:
    """Run the feeds concurrently from their checkpoints until input is exhausted or a query fails or is stopped."""
    interval = workspace.settings.poll_interval
    queries = []
    try:
        for feed in feeds:
            writer = feed.stream.writeStream.outputMode(feed.mode).foreachBatch(
                feed.on_batch
            )
            writer = (
                writer.trigger(processingTime=interval)
                if interval
                else writer.trigger(availableNow=True)
            )
            queries.append(
                writer.start(
                    checkpointLocation=f"{workspace.root}/progress/{feed.name}"
                )
            )
        should_stop = any if interval else all
        while not should_stop([query.awaitTermination(1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()


def pin_stream_settings(workspace: Workspace, name: str) -> Workspace:
    """Return a workspace pinned to the first run's planning time and bucket count, which stream state depends on."""
    settings = workspace.settings
    journal = Journal(workspace.spark, f"{workspace.root}/progress/{name}_settings")
    if not journal.latest():
        journal.commit(
            as_of=settings.as_of.isoformat(), buckets=settings.stream_buckets
        )
    pinned = journal.latest()
    settings = replace(
        settings,
        as_of=datetime.fromisoformat(pinned["as_of"]),
        stream_buckets=pinned["buckets"],
    )
    return Workspace(workspace.spark, workspace.data_dir, settings)


def doc_id_partitioning(key_col: str, settings: Settings) -> dict[str, Column]:
    """Return a partition spec that hash-buckets rows by the document ID derived from ``key_col``."""
    return {
        "bucket": pmod(
            F.hash(sanitize_document_id(key_col)), lit(settings.stream_buckets)
        )
    }


def read_rows_by_doc_id(
    table: KeyedTable, changed_df: DataFrame, key_col: str, settings: Settings
) -> DataFrame:
    """Read rows whose document ID appears in ``changed_df``. The table must use ``doc_id_partitioning``."""
    buckets = [
        row[0]
        for row in changed_df.select(doc_id_partitioning(key_col, settings)["bucket"])
        .distinct()
        .collect()
    ]
    doc_ids_df = changed_df.select(
        sanitize_document_id(key_col).alias("touched")
    ).distinct()
    return table.read(col("bucket").isin(buckets)).join(
        doc_ids_df, sanitize_document_id(key_col) == col("touched"), "left_semi"
    )


def is_batch_committed(table: StoredTable, batch_id: int) -> bool:
    """Return whether the table's committed ``last_batch`` is at least ``batch_id``."""
    return table.notes.get("last_batch", -1) >= batch_id


def append_idempotent(
    table: StoredTable, df: DataFrame, batch_id: int, **notes: Any
) -> None:
    """Append a micro-batch unless it has already been committed to the table."""
    if not is_batch_committed(table, batch_id):
        table.append(df, last_batch=batch_id, **notes)
