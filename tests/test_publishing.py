"""Tests for publishing: bounded commit sizes, no stale or duplicate documents, and the marker written last."""

import json
import time
from dataclasses import dataclass, replace
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PythonException

from restock.plans import publishing, publishing_sql
from restock.plans.publishing import BRANDS, LINES, META
from restock.schemas import INPUT_TABLES
from restock.storage.documents import (
    FolderStore,
    to_documents,
    diff_documents,
    sync_collection,
)
from restock.storage.firestore import FirestoreStore
from restock.workspace import Workspace
from tests.helpers import (
    append_parquet_file,
    assert_matches_sql,
    assert_same_rows,
    read_input,
)
from tests.watched_store import SpyStore


def documents(spark, start, end):
    ids_df = spark.range(start, end, numPartitions=1)
    return to_documents(ids_df.selectExpr("string(id) AS doc_id", "id", "null AS note"))


def test_sync_commits_only_changes_in_batches_of_at_most_500(spark, tmp_path):
    store = SpyStore(tmp_path)
    assert sync_collection(store, "numbers", documents(spark, 0, 1201)) == 1201
    assert max(len(operations) for _, operations in store.commits()) == 500
    assert sync_collection(store, "numbers", documents(spark, 0, 1201)) == 0
    assert sync_collection(store, "numbers", documents(spark, 1200, 1202)) == 1201
    expected = [
        ("1200", '{"id":1200,"note":null}'),
        ("1201", '{"id":1201,"note":null}'),
    ]
    assert_same_rows(store.read(spark, "numbers"), expected)


def test_diff_ignores_only_floating_point_noise(spark):
    pairs = {
        "noise": (
            '{"a":0.3,"b":null,"c":0.0}',
            '{"b":null,"a":0.30000000000000004,"c":1e-17}',
        ),
        "number": ('{"a":100.0}', '{"a":100.001}'),
        "text": ('{"a":"007"}', '{"a":"7"}'),
        "null": ('{"a":null}', '{"a":0.0}'),
        "field": ('{"a":1}', '{"a":1,"b":null}'),
        "unreadable": ("{", '{"a":1}'),
    }
    old_df, new_df = (
        spark.createDataFrame(zip(pairs, docs), ["doc_id", "document"])
        for docs in zip(*pairs.values())
    )
    assert {
        row.doc_id for row in diff_documents(old_df, new_df).collect()
    } == pairs.keys() - {"noise"}


def test_reordered_and_repartitioned_input_publishes_no_changes(
    spark, sample_dir, tmp_path, settings
):
    for name in INPUT_TABLES:
        table = read_input(sample_dir, name)
        for start in range(4):
            append_parquet_file(
                tmp_path, name, table.take(list(range(len(table) - 1 - start, -1, -4)))
            )

    def publish_and_list_files(data_dir):
        publishing.publish_orders(spark, data_dir, settings)
        return {
            path
            for name in (LINES, BRANDS)
            for path in Path(settings.output_dir, "documents", name).rglob("*")
        }

    assert publish_and_list_files(sample_dir) == publish_and_list_files(str(tmp_path))


def test_sync_compacts_small_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("restock.storage.documents.MAX_COMMIT_FILES", 3)
    store = FolderStore(str(tmp_path))
    sync_collection(store, "numbers", documents(spark, 0, 2000))
    assert len(store.read(spark, "numbers").inputFiles()) == 1
    assert_same_rows(store.read(spark, "numbers"), documents(spark, 0, 2000))


def test_task_retry_does_not_create_duplicates(spark, tmp_path):
    store = SpyStore(tmp_path, fail_once_after_commit=True)
    sync_collection(store, "numbers", documents(spark, 0, 700))
    assert sum(len(operations) for _, operations in store.commits()) > 700
    assert_same_rows(store.read(spark, "numbers"), documents(spark, 0, 700))


def test_publish_marker_is_written_last(spark, odd_dir, tmp_path, settings):
    store = SpyStore(tmp_path)
    publishing.publish_orders(spark, odd_dir, replace(settings, document_store=store))
    *earlier_commits, last_commit = store.commits()
    assert {collection for collection, _ in earlier_commits} == {LINES, BRANDS}
    assert last_commit == [
        META,
        [["last_updated", '{"timestamp": "2026-05-31T08:30:00"}']],
    ]


def test_publishes_only_selected_collections(spark, odd_dir, settings):
    published_df = publishing.publish_orders(
        spark, odd_dir, settings, collections=[BRANDS]
    )
    assert {row.collection for row in published_df.collect()} == {BRANDS, META}
    with pytest.raises(ValueError, match="collections"):
        publishing.publish_orders(spark, odd_dir, settings, collections=["brand"])


def test_incremental_publish_writes_only_changes_and_matches_full_publish(
    spark, odd_dir, tmp_path, settings
):
    store = SpyStore(tmp_path)
    settings = replace(settings, document_store=store)
    publishing.publish_orders(spark, odd_dir, settings.at(datetime(2026, 5, 10)))
    commits_before = len(store.commits())
    changes = publishing.publish_changes(spark, odd_dir, settings).collect()
    writes = [
        op
        for name, operations in store.commits()[commits_before:]
        if name == LINES
        for op in operations
    ]
    assert changes
    assert_same_rows(
        [(doc_id, document is None) for doc_id, document in writes],
        [(row.doc_id, row.change_kind == "removed") for row in changes],
    )
    published_df = publishing.published(
        Workspace(spark, odd_dir, settings), LINES, BRANDS, META
    )
    assert_matches_sql(published_df, odd_dir, publishing_sql.PUBLISH_SNAPSHOT)
    assert publishing.publish_changes(spark, odd_dir, settings).isEmpty()


def test_incremental_publish_recovers_from_failed_publish(
    spark, odd_dir, tmp_path, settings
):
    failing_settings = replace(
        settings, document_store=SpyStore(tmp_path, unreachable=LINES)
    )
    with pytest.raises(PythonException, match="unreachable"):
        publishing.publish_orders(
            spark, odd_dir, failing_settings.at(datetime(2026, 5, 10))
        )
    settings = replace(settings, document_store=SpyStore(tmp_path))
    assert META not in {
        collection for collection, _ in settings.document_store.commits()
    }
    publishing.publish_changes(spark, odd_dir, settings)
    published_df = publishing.published(
        Workspace(spark, odd_dir, settings), LINES, BRANDS, META
    )
    assert_matches_sql(published_df, odd_dir, publishing_sql.PUBLISH_SNAPSHOT)


@dataclass
class FakeFirestore:
    """Minimal fake Firestore client that serves documents 0 to 9 and records writes in a log folder."""

    log_folder: str
    ids: tuple[str, ...] = tuple("0123456789")

    def collection(self, name):
        return self

    collection_group = order_by = collection

    def get_partitions(self, count):
        return [
            SimpleNamespace(end_at=end and SimpleNamespace(id=end))
            for end in ("3", "7", None)
        ]

    def start_at(self, cursor):
        return replace(
            self,
            ids=tuple(doc_id for doc_id in self.ids if doc_id >= cursor["__name__"]),
        )

    def end_before(self, cursor):
        return replace(
            self,
            ids=tuple(doc_id for doc_id in self.ids if doc_id < cursor["__name__"]),
        )

    def stream(self):
        return [
            SimpleNamespace(id=doc_id, to_dict={"note": None, "id": int(doc_id)}.copy)
            for doc_id in self.ids
        ]

    def document(self, *path):
        return "/".join(path)

    def batch(self):
        writes = {}
        log_file = Path(self.log_folder) / f"{time.time_ns()}.json"
        return SimpleNamespace(
            set=writes.__setitem__,
            delete=writes.setdefault,
            commit=lambda: log_file.write_text(json.dumps(writes)),
        )


def test_firestore_reads_key_ranges_and_writes_only_changes(spark, tmp_path):
    store = FirestoreStore(str(tmp_path), connect=FakeFirestore)
    assert_same_rows(store.read(spark, "numbers"), documents(spark, 0, 10))
    sync_collection(store, "numbers", documents(spark, 1, 11))
    writes = {
        path: fields
        for log_file in tmp_path.iterdir()
        for path, fields in json.loads(log_file.read_text()).items()
    }
    assert writes == {"numbers/0": None, "numbers/10": {"id": 10, "note": None}}
