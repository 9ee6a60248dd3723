"""Cloud Firestore document store. Requires the optional ``google-cloud-firestore`` package."""

import json
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache, partial
from itertools import batched
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from restock.storage.documents import COMMIT_SIZE, DOCUMENT_SCHEMA, Commit, Operation

_DOCUMENT_ID = "__name__"


@cache
def default_client(project: str) -> Any:
    """Return a client authenticated with application default credentials, cached per process."""
    try:
        from google.cloud import firestore
    except ImportError as error:
        raise RuntimeError(
            "publishing to Firestore needs google-cloud-firestore on every node"
        ) from error
    return firestore.Client(project=project)


@dataclass(frozen=True)
class FirestoreStore:
    """A store backed by a project's top-level collections. ``connect`` creates clients on the driver and executors."""

    project: str
    connect: Callable[[str], Any] = default_client

    def read(self, spark: SparkSession, collection: str) -> DataFrame:
        """Request balanced document ID ranges from Firestore and read each range in its own task."""
        collection_group = self.connect(self.project).collection_group(collection)
        cursors = [
            part.end_at
            for part in collection_group.get_partitions(
                spark.sparkContext.defaultParallelism
            )
        ]
        bounds = [
            None,
            *sorted({cursor.id for cursor in cursors if cursor is not None}),
            None,
        ]
        ranges_df = spark.range(len(bounds) - 1, numPartitions=len(bounds) - 1)
        return ranges_df.mapInArrow(
            partial(self._read_ranges, collection, bounds), DOCUMENT_SCHEMA
        )

    def committer(self, spark: SparkSession, collection: str) -> Commit:
        return partial(self._commit, collection)

    def tidy(self, spark: SparkSession, collection: str) -> None:
        """No-op: Firestore handles its own maintenance."""

    def _read_ranges(
        self,
        collection: str,
        bounds: Sequence[str | None],
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for index in (index for batch in batches for index in batch["id"].to_pylist()):
            query = (
                self.connect(self.project).collection(collection).order_by(_DOCUMENT_ID)
            )
            if bounds[index] is not None:
                query = query.start_at({_DOCUMENT_ID: bounds[index]})
            if bounds[index + 1] is not None:
                query = query.end_before({_DOCUMENT_ID: bounds[index + 1]})
            for snapshots in batched(query.stream(), COMMIT_SIZE):
                documents = [
                    _to_compact_json(snapshot.to_dict()) for snapshot in snapshots
                ]
                yield pa.record_batch(
                    {
                        "doc_id": [snapshot.id for snapshot in snapshots],
                        "document": documents,
                    }
                )

    def _commit(self, collection: str, operations: Sequence[Operation]) -> None:
        client = self.connect(self.project)
        write_batch = client.batch()
        for doc_id, document in operations:
            doc_ref = client.document(collection, doc_id)
            if document is None:
                write_batch.delete(doc_ref)
            else:
                write_batch.set(doc_ref, json.loads(document))
        write_batch.commit()


def _to_compact_json(fields: dict[str, Any]) -> str:
    """Serialize fields in the same format as ``to_documents``, so unchanged documents are not rewritten."""
    return json.dumps(
        fields, ensure_ascii=False, separators=(",", ":"), sort_keys=True, default=str
    )
