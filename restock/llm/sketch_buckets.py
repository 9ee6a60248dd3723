"""Pigeonhole similarity join: bucket documents that share a parity sketch segment.

There is about one key for every two words of the corpus, and nearly all are unique. Keys are shuffled
as packed arrays, and only repeated keys are expanded into rows.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit
from xxhash import xxh3_64_intdigest

from restock.llm.corpus import binary_array_from_offsets
from restock.llm.groups import with_group_aggregates
from restock.llm.parity_sketch import BAND_MASK
from restock.session import staged

# Approximate number of keys a task sorts at a time.
KEYS_PER_SHARD = 1 << 19
# A key with at least this many occurrences in a batch is hot. It is known to repeat, so it is salted across shards.
_HOT_KEY_THRESHOLD = 8
_PACKED_SHARD_SCHEMA = "shard long, keys binary, owners binary, frequent binary"


def assign_buckets(
    sketches: DataFrame, keys_per_shard: int = KEYS_PER_SHARD
) -> DataFrame:
    """Return ``bucket, band, doc_id, centrality`` such that any two similar documents share a bucket.

    ``sketches`` is a materialised table of ``doc_id, band, spare, keys``. Each document's ``spare`` most
    frequent keys are dropped to keep shared boilerplate out of the join. ``centrality`` is the mean number
    of other documents per key: among near-duplicates it is highest for the original.
    """
    total_keys = sketches.agg(F.sum("n_keys")).first()[0] or 0
    n_partitions = int(sketches.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pack_keys = partial(
        _partition_batches,
        shards=max(n_partitions, total_keys // keys_per_shard),
        keys_at_once=keys_per_shard,
    )
    packed_shards = sketches.select("doc_id", "keys").mapInArrow(
        pack_keys, _PACKED_SHARD_SCHEMA
    )
    repeated_keys = packed_shards.groupBy("shard").applyInArrow(
        _bucket_repeated_keys, "bucket long, doc_id long"
    )
    memberships = staged(
        repeated_keys.groupBy("bucket", "doc_id").agg(count("*").alias("shared_keys"))
    )

    with_bucket_sizes = with_group_aggregates(
        memberships, ["bucket"], "doc_id", members=(F.sum, lit(1))
    )
    window = Window.partitionBy("doc_id", "band")
    return (
        with_bucket_sizes.withColumn(
            "band", col("bucket").bitwiseAND(BAND_MASK).cast("int")
        )
        .join(sketches.select("doc_id", "band", "spare", "n_keys"), ["doc_id", "band"])
        .withColumn(
            "as_common",
            F.sum("shared_keys").over(window.orderBy(desc("members"), "bucket")),
        )
        .withColumn(
            "centrality",
            F.sum(col("shared_keys") * (col("members") - 1)).over(window)
            / col("n_keys"),
        )
        .filter(col("as_common") > col("spare"))
        .select("bucket", "band", "doc_id", "centrality")
    )


def _partition_batches(
    batches: Iterator[pa.RecordBatch], shards: int, keys_at_once: int
) -> Iterator[pa.RecordBatch]:
    """Pack keys and their document ids by shard, in batches of ``keys_at_once`` keys."""
    keys = doc_ids = np.empty(0, np.int64)
    for batch in batches:
        counts = pc.binary_length(batch["keys"]).to_numpy() // 8
        keys = np.concatenate([keys, _unpack_array(batch["keys"], np.int64)])
        doc_ids = np.concatenate(
            [doc_ids, np.repeat(batch["doc_id"].to_numpy(), counts)]
        )
        while len(keys) >= keys_at_once:
            yield _pack_by_shard(keys[:keys_at_once], doc_ids[:keys_at_once], shards)
            keys = keys[keys_at_once:]
            doc_ids = doc_ids[keys_at_once:]
    if len(keys):
        yield _pack_by_shard(keys, doc_ids, shards)


def _pack_by_shard(
    keys: np.ndarray, doc_ids: np.ndarray, shards: int
) -> pa.RecordBatch:
    """Hash-partition keys into packed shards, salting all but the first occurrence of each hot key."""
    _, first_indices, key_indices, counts = np.unique(
        keys, return_index=True, return_inverse=True, return_counts=True
    )
    is_hot = counts[key_indices] >= _HOT_KEY_THRESHOLD
    salt = np.where(is_hot, np.arange(len(keys)) + doc_ids, 0)
    salt[first_indices] = 0
    shard_ids = ((keys >> BAND_MASK.bit_length()) + salt) % shards
    order = np.argsort(shard_ids.astype(np.min_scalar_type(shards)), kind="stable")
    offsets = np.flatnonzero(np.diff(shard_ids[order], prepend=-1, append=-1))
    columns = {"keys": keys, "owners": doc_ids, "frequent": is_hot}
    packed = {
        name: binary_array_from_offsets(values[order], offsets).cast(pa.binary())
        for name, values in columns.items()
    }
    return pa.record_batch({"shard": shard_ids[order[offsets[:-1]]], **packed})


def _bucket_repeated_keys(shard: pa.Table) -> pa.Table:
    """Assign the shard's repeated keys to buckets. Non-hot keys with identical document sets share a bucket."""
    keys = _unpack_array(shard["keys"], np.int64)
    doc_ids = _unpack_array(shard["owners"], np.int64)
    unique_keys, key_indices, counts = np.unique(
        keys, return_inverse=True, return_counts=True
    )
    is_hot = np.zeros(len(unique_keys), bool)
    is_hot[key_indices[_unpack_array(shard["frequent"], bool)]] = True
    is_repeated = ((counts > 1) | is_hot)[key_indices]
    key_indices = key_indices[is_repeated]
    doc_ids = doc_ids[is_repeated]

    unique_ids, doc_indices = np.unique(doc_ids, return_inverse=True)
    id_hashes = np.fromiter(
        (xxh3_64_intdigest(doc_id.tobytes()) for doc_id in unique_ids), np.uint64
    ).view(np.int64)
    doc_set_hashes = np.zeros(len(unique_keys), np.int64)
    np.add.at(doc_set_hashes, key_indices, id_hashes[doc_indices])
    buckets = np.where(
        is_hot, unique_keys, doc_set_hashes & ~BAND_MASK | unique_keys & BAND_MASK
    )
    return pa.table({"bucket": buckets[key_indices], "doc_id": doc_ids})


def _unpack_array(packed: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_pylist()), dtype)
