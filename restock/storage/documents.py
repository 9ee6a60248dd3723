"""Publish rows as keyed JSON documents.

Documents are represented as ``(doc_id, document)`` rows. Each row also describes a store operation:
an upsert, or a delete if ``document`` is null. Both operations are idempotent, so task retries
are safe.
"""

import json
import logging
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched
from typing import Protocol

import pyarrow as pa
import pyarrow.parquet
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    from_json,
    greatest,
    inline,
    lit,
    map_values,
    map_zip_with,
    struct,
    to_json,
)
from pyspark.sql.types import StructType

from restock.operators.changes import diff_by_key
from restock.session import checkpoint_dataframe
from restock.storage.files import resolve_arrow_path
from restock.storage.tables import DELETED, KeyedTable

log = logging.getLogger(__name__)

# Maximum number of operations that document databases accept in one atomic commit.
COMMIT_SIZE = 500

# Floating-point sums vary slightly between runs. Numbers within this tolerance are treated as unchanged.
TOLERANCE = 1e-9

# A file-backed collection is compacted once it has more than this many commit files.
MAX_COMMIT_FILES = 200

DOCUMENT_SCHEMA = StructType().add("doc_id", "string").add("document", "string")

Operation = tuple[str, str | None]
Commit = Callable[[Sequence[Operation]], None]


class DocumentStore(Protocol):
    """Named collections of JSON documents."""

    def read(self, spark: SparkSession, collection: str) -> DataFrame:
        """Read all documents in a collection in parallel."""

    def committer(self, spark: SparkSession, collection: str) -> Commit:
        """Return a function that atomically commits a batch of operations. It is pickled and run on executors."""

    def tidy(self, spark: SparkSession, collection: str) -> None:
        """Run any maintenance needed after a full collection sync, such as compaction."""


@dataclass(frozen=True)
class FolderStore:
    """A document store in a shared directory, with one keyed table per collection and one file per commit."""

    path: str

    def read(self, spark: SparkSession, collection: str) -> DataFrame:
        return self._table(spark, collection).read()

    def committer(self, spark: SparkSession, collection: str) -> Commit:
        return partial(_commit_to_folder, self._table(spark, collection).open_changes())

    def tidy(self, spark: SparkSession, collection: str) -> None:
        table = self._table(spark, collection)
        if table.change_files() > MAX_COMMIT_FILES:
            table.compact()

    def _table(self, spark: SparkSession, collection: str) -> KeyedTable:
        return KeyedTable(
            spark, f"{self.path}/{collection}", DOCUMENT_SCHEMA, ["doc_id"]
        )


def to_documents(df: DataFrame) -> DataFrame:
    """Serialize each row to a deterministic JSON document keyed by ``doc_id``, preserving null fields."""
    fields = sorted(name for name in df.columns if name != "doc_id")
    return df.select(
        "doc_id",
        to_json(struct(*fields), {"ignoreNullFields": "false"}).alias("document"),
    )


def parse_document_fields(
    documents_df: DataFrame, schema: StructType | str
) -> DataFrame:
    """Parse the ``document`` JSON into the columns of ``schema``. Missing fields become null."""
    other_columns = [name for name in documents_df.columns if name != "document"]
    return documents_df.select(
        *other_columns, inline(array(from_json("document", schema)))
    )


def apply_operations(
    store: DocumentStore, collection: str, operations_df: DataFrame
) -> int:
    """Commit operations from the executors and return their count. Expects at most one per ``doc_id``."""
    operations_df = checkpoint_dataframe(operations_df.select("doc_id", "document"))
    if operations_df.isEmpty():
        return 0
    commit = store.committer(operations_df.sparkSession, collection)

    def commit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["doc_id"].to_pylist(), batch["document"].to_pylist())
        )
        sent_count = 0
        for chunk in batched(rows, COMMIT_SIZE):
            commit(chunk)
            sent_count += len(chunk)
        yield pa.record_batch({"sent": [sent_count]})

    partition_counts = operations_df.mapInArrow(commit_partition, "sent long").collect()
    applied_count = sum(row.sent for row in partition_counts)
    log.info("applied %d operations to collection %s", applied_count, collection)
    return applied_count


def set_document(
    spark: SparkSession,
    store: DocumentStore,
    collection: str,
    doc_id: str,
    fields: Mapping[str, object],
) -> None:
    """Upsert a single document from the driver, without a Spark job."""
    store.committer(spark, collection)([(doc_id, json.dumps(fields))])


def sync_collection(
    store: DocumentStore, collection: str, documents_df: DataFrame
) -> int:
    """Sync a collection to match ``documents_df`` and return the number of operations applied.

    Only new and changed documents are written and only stale ones are deleted, so readers never see a
    truncated collection, and an interrupted sync is completed by the next run.
    """
    spark = documents_df.sparkSession
    if applied_count := apply_operations(
        store, collection, diff_documents(store.read(spark, collection), documents_df)
    ):
        store.tidy(spark, collection)
    return applied_count


def diff_documents(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the operations that turn ``old_df`` into ``new_df``, ignoring numeric changes within ``TOLERANCE``."""

    def values_match(_: Column, before: Column, after: Column) -> Column:
        # JSON encoding keeps strings quoted, so they are not mistaken for numbers.
        before = to_json(before)
        after = to_json(after)
        diff = F.abs(before.try_cast("double") - after.try_cast("double"))
        scale = F.abs(before.try_cast("double"))
        return (
            (before == after) | (diff <= TOLERANCE * greatest(scale, lit(1)))
        ).eqNullSafe(True)

    field_maps = (
        from_json(f"{side}.document", "map<string, variant>") for side in ("old", "new")
    )
    all_fields_match = ~array_contains(
        map_values(map_zip_with(*field_maps, values_match)), False
    )
    is_changed = (
        col("old.document") != col("new.document")
    ) & ~all_fields_match.eqNullSafe(True)
    return diff_by_key(old_df, new_df, ["doc_id"], is_changed).select(
        "doc_id", "new.document"
    )


def _commit_to_folder(folder: str, operations: Sequence[Operation]) -> None:
    doc_ids, documents = zip(*operations)
    payloads = pa.array(documents, pa.string())
    changes = pa.table(
        {
            "doc_id": pa.array(doc_ids, pa.string()),
            "document": payloads,
            DELETED: payloads.is_null(),
        }
    )
    fs, path = resolve_arrow_path(folder)
    file_name = f"{uuid.uuid4().hex}.parquet"
    # Spark ignores dot-prefixed files, so the commit becomes visible only after it is fully written and renamed.
    pyarrow.parquet.write_table(changes, f"{path}/.{file_name}", filesystem=fs)
    fs.move(f"{path}/.{file_name}", f"{path}/{file_name}")
