"""Near-duplicate detection: an exact Jaccard self-join on word shingles, using parity sketches.

1. Deduplicate identical texts.
2. Sketch each text for its size bands (``parity_sketch``). Similar texts differ in so few segments that,
   by the pigeonhole principle, they match on at least one and share a bucket (``sketch_buckets``).
3. Verify each document against the most central document in its buckets. This connects a cluster of
   near duplicates with one comparison per member.
4. In buckets that still span multiple components, prune most pairs by Hamming distance, block by block.
   Verify the remaining candidates, nearest first, until none are left.

``find_similar_components`` runs these steps. ``find_similar_pairs`` returns every edge, so it also
compares documents that are already connected.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    expr,
    inline,
    lit,
    pmod,
    sequence,
    sha2,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from restock.llm.components import merge_components, with_component_id
from restock.llm.corpus import (
    NON_WHITESPACE_PATTERN,
    map_texts,
    read_corpus_table,
    row_identity_columns,
)
from restock.llm.groups import with_group_aggregates
from restock.llm.parity_sketch import JaccardSimilarity
from restock.llm.selection import (
    filter_kept_rows,
    prefilter_by_keys,
    split_by_bloom_filter,
)
from restock.llm.sketch_buckets import KEYS_PER_SHARD, assign_buckets
from restock.session import staged

_KEY_SKETCH_SCHEMA = (
    "n_shingles long, own_band boolean, band int, spare int, n_keys int, keys binary"
)
_BIT_SKETCH_SCHEMA = "n_shingles long, band int, parity binary"
_CANDIDATE_SCHEMA = "doc_id long, partner long, more boolean"
_EDGE_SCHEMA = "doc_id long, partner long, jaccard double"


@dataclass(frozen=True)
class SimilarityGraph:
    """All similarity edges in a corpus. Identical texts are represented by their smallest id, not expanded into pairs."""

    # doc_id, partner, jaccard: one row per pair of similar canonical documents, larger id first.
    pairs: DataFrame
    # doc_id, original, copies: each id, its canonical id, and the number of ids sharing that canonical id.
    membership: DataFrame

    def counts(self) -> DataFrame:
        """Return ``doc_id, original, n_links``: each document's neighbour count, including exact duplicates."""
        canonical_docs = self.membership.filter(col("doc_id") == col("original"))
        symmetric_edges = self.pairs.select("doc_id", "partner").union(
            self.pairs.select("partner", "doc_id")
        )
        neighbour_counts = (
            symmetric_edges.join(
                canonical_docs.select(col("original").alias("partner"), "copies"),
                "partner",
            )
            .groupBy(col("doc_id").alias("original"))
            .agg(F.sum("copies").alias("similar"))
        )
        n_links = (col("copies") - 1 + coalesce("similar", lit(0))).alias("n_links")
        return self.membership.join(
            staged(neighbour_counts), "original", "left"
        ).select("doc_id", "original", n_links)


class _BucketedCorpus(NamedTuple):
    """Materialised results of deduplication and bucketing. ``texts`` covers all ``members`` plus a few false positives."""

    rows: DataFrame
    sketches: DataFrame
    members: DataFrame
    texts: DataFrame


def find_similar_components(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    keys_per_shard: int = KEYS_PER_SHARD,
    block_size: int = 1024,
    first_partners: int = 64,
) -> DataFrame:
    """Find the connected components of the similarity graph. No pair is missed, and every edge is verified.

    Each task sorts ``keys_per_shard`` sketch keys at a time, at about 100 bytes per key. Increase it for
    terabyte-scale inputs so that keys are still shuffled in well-filled arrays. ``block_size`` is the number
    of sketches on each side of a block comparison, and ``first_partners`` limits the candidates verified
    for a document in the first round. These settings do not affect the result.

    Returns one row per input row: ``doc_id, n_shingles, component_id`` (the smallest id in the component),
    ``kept`` (true for one row with that id) and ``row_key``. Texts that are null or have no words never
    match. Rows sharing an id count as one document, represented by the text with the smallest SHA-256.
    Rows with a null id never match and are kept, with a null size and component. Other columns are
    ignored, and empty input produces empty output.
    """
    rows, sketches, members, texts = _bucket_documents(docs, similarity, keys_per_shard)
    components = merge_components(
        _verify_pairs(_pair_with_leaders(members), texts, similarity)
    )
    max_partners = first_partners
    while not (
        members := staged(_filter_unresolved_buckets(members, components))
    ).isEmpty():
        candidates = staged(
            _generate_candidate_pairs(
                members, texts, similarity, block_size, max_partners
            )
        )
        pairs = candidates.select("doc_id", "partner").distinct()
        components = merge_components(
            _verify_pairs(pairs, texts, similarity), components
        )
        truncated = candidates.filter("more")
        if truncated.isEmpty():
            break
        pending_buckets = (
            members.join(truncated, "doc_id", "left_semi").select("bucket").distinct()
        )
        members = members.join(staged(pending_buckets), "bucket", "left_semi")
        max_partners = max_partners * 8

    doc_components = with_component_id(
        sketches.filter("own_band").select("doc_id", "n_shingles"), components
    )
    component_id = coalesce("component_id", "original")
    return rows.join(
        staged(doc_components.withColumnRenamed("doc_id", "original")),
        "original",
        "left",
    ).select(
        "doc_id",
        when(col("doc_id").isNotNull(), coalesce("n_shingles", lit(0))).alias(
            "n_shingles"
        ),
        component_id.alias("component_id"),
        coalesce(col("stands") & (component_id == col("doc_id")), lit(True)).alias(
            "kept"
        ),
        "row_key",
    )


def find_similar_pairs(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    keys_per_shard: int = KEYS_PER_SHARD,
    block_size: int = 512,
) -> SimilarityGraph:
    """Find all similar pairs of distinct texts with their Jaccard index, for auditing and threshold tuning.

    The work is distributed in blocks, but the output is quadratic in the size of a near-duplicate cluster.
    To deduplicate, use ``find_similar_components``, which also documents the edge cases. Rows with a null
    id are excluded here.
    """
    rows, _, members, texts = _bucket_documents(docs, similarity, keys_per_shard)
    # Put each document in its own component so that no comparison is skipped.
    singletons = with_group_aggregates(
        members, ["bucket"], "doc_id", members=(F.sum, lit(1))
    ).withColumns(
        {
            "component_id": col("doc_id"),
            "outsider": lit(True),
            "outsiders": col("members"),
        }
    )
    candidates = _generate_candidate_pairs(
        staged(singletons), texts, similarity, block_size, partners=None
    )
    pairs = _verify_pairs(
        staged(candidates.select("doc_id", "partner").distinct()), texts, similarity
    )
    membership = with_group_aggregates(
        rows.filter("stands"), ["original"], "doc_id", copies=(F.sum, lit(1))
    )
    return SimilarityGraph(
        staged(pairs), staged(membership.select("doc_id", "original", "copies"))
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity()
) -> DataFrame:
    """Keep one row per component found by ``find_similar_components``, preserving all columns."""
    return filter_kept_rows(docs, staged(find_similar_components(docs, similarity)))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, linking texts that share at least 80% of their five-word shingles."""
    return find_similar_components(read_corpus_table(spark, data_dir)).drop("row_key")


def _bucket_documents(
    docs: DataFrame, similarity: JaccardSimilarity, keys_per_shard: int
) -> _BucketedCorpus:
    docs = docs.select("doc_id", "text")
    rows = staged(_with_canonical_ids(docs))
    canonical_flags = rows.withColumn(
        "kept", expr("(stands AND original = doc_id) IS TRUE")
    )

    def select_canonical_texts(df: DataFrame) -> DataFrame:
        return filter_kept_rows(df, canonical_flags).select(
            col("doc_id").cast("long"), "text"
        )

    sketches = staged(
        map_texts(
            select_canonical_texts(docs),
            partial(_compute_key_sketches, similarity=similarity),
            _KEY_SKETCH_SCHEMA,
        )
    )
    members = staged(
        _merge_buckets_by_leader(staged(assign_buckets(sketches, keys_per_shard)))
    )
    return _BucketedCorpus(
        rows,
        sketches,
        members,
        staged(select_canonical_texts(prefilter_by_keys(docs, members, "doc_id"))),
    )


def _with_canonical_ids(docs: DataFrame) -> DataFrame:
    """Compute ``original`` (the smallest id with the same text) and ``stands`` (whether the row represents its own id)."""
    content_hash = when(
        col("text").rlike(NON_WHITESPACE_PATTERN), unhex(sha2("text", 256))
    )
    digest = coalesce(content_hash, col("doc_id").cast("string").cast("binary")).alias(
        "digest"
    )
    rows = staged(docs.select("doc_id", *row_identity_columns(), digest))
    documents = rows.groupBy("doc_id").agg(
        F.min(struct("digest", "row")).alias("first")
    )
    documents = documents.select(
        "doc_id", "first.digest", col("first.row").alias("first_row")
    )
    documents = with_group_aggregates(
        documents, ["digest"], "doc_id", original=(F.min, col("doc_id").cast("long"))
    )
    is_representative = (col("row") == col("first_row")).alias("stands")
    return (
        rows.drop("digest")
        .join(documents, "doc_id", "left")
        .select("doc_id", "row_key", "original", is_representative)
    )


def _compute_key_sketches(
    texts: list[bytes], similarity: JaccardSimilarity
) -> Iterator[tuple]:
    for index, hashes in enumerate(map(similarity.hashes, texts)):
        sketches = list(similarity.key_sketches(hashes))
        for band, spare, keys in sketches:
            yield index, len(hashes), band == sketches[-1][0], band, spare, len(
                keys
            ), keys.tobytes()


def _compute_bit_sketches(
    texts: list[bytes], similarity: JaccardSimilarity
) -> Iterator[tuple]:
    for index, hashes in enumerate(map(similarity.hashes, texts)):
        for band, parity in similarity.bit_sketches(hashes):
            yield index, len(hashes), band, parity


def _merge_buckets_by_leader(members: DataFrame) -> DataFrame:
    """Re-key each bucket by its band and its leader (the most central member).

    Near duplicates share dozens of buckets with the same leader, which this merges into one.
    """
    leader = struct("centrality", col("doc_id").alias("leader"), "band")
    members_with_leader = with_group_aggregates(
        members, ["bucket"], "doc_id", led_by=(F.max, leader)
    )
    return members_with_leader.select(
        col("led_by").alias("bucket"), "doc_id"
    ).distinct()


def _pair_with_leaders(members: DataFrame) -> DataFrame:
    """Pair each document with the most central leader across its buckets."""
    pairs = members.groupBy("doc_id").agg(F.max("bucket")["leader"].alias("partner"))
    return pairs.filter(col("doc_id") != col("partner"))


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return the pairs that meet the similarity threshold, with their ``jaccard`` index."""

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [
                similarity.verified(left.as_py(), right.as_py())
                for left, right in zip(batch["text"], batch["other"])
            ]
            edges = batch.select(["doc_id", "partner"]).append_column(
                "jaccard", pa.array(scores, pa.float64())
            )
            yield edges.drop_null()

    def select_texts(id_col: str) -> DataFrame:
        candidate_texts, _ = split_by_bloom_filter(
            texts, pairs.select(col(id_col).alias("doc_id")), "doc_id"
        )
        return candidate_texts.select(
            col("doc_id").alias(id_col), col("text").cast("binary")
        )

    with_partner_text = pairs.join(
        select_texts("partner").withColumnRenamed("text", "other"), "partner"
    )
    return with_partner_text.join(select_texts("doc_id"), "doc_id").mapInArrow(
        verify_batches, _EDGE_SCHEMA
    )


def _filter_unresolved_buckets(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the members of buckets that still have ``outsiders`` (documents outside the leader's component)."""
    labelled = with_component_id(members.select("bucket", "doc_id"), components)
    labelled = with_component_id(labelled, components, "bucket.leader", "leading")
    with_counts = with_group_aggregates(
        labelled.withColumn("outsider", col("component_id") != col("leading")),
        ["bucket"],
        "doc_id",
        members=(F.sum, lit(1)),
        outsiders=(F.sum, col("outsider").cast("long")),
    )
    return with_counts.filter(col("outsiders") > 0)


def _generate_candidate_pairs(
    members: DataFrame,
    texts: DataFrame,
    similarity: JaccardSimilarity,
    block_size: int,
    partners: int | None,
) -> DataFrame:
    """Generate cross-component pairs within the Hamming bound. ``more`` flags that further candidates were deferred.

    Within a bucket, each block of outsiders is compared with each block of members in a separate task, which
    keeps the nearest ``partners`` candidates per outsider, or all of them if ``partners`` is None.
    """
    member_texts = prefilter_by_keys(texts, members, "doc_id")
    sketches = map_texts(
        member_texts,
        partial(_compute_bit_sketches, similarity=similarity),
        _BIT_SKETCH_SCHEMA,
    )
    n_rows = ceil(col("outsiders") / block_size)
    n_columns = ceil(col("members") / block_size)
    block_row, block_column = (
        pmod(xxhash64("doc_id"), n_blocks) for n_blocks in (n_rows, n_columns)
    )

    def build_cell(row: Column, column: Column, is_probe: bool) -> Column:
        return struct(
            row.alias("row"), column.alias("column"), lit(is_probe).alias("asks")
        )

    member_cells = transform(
        sequence(lit(0), n_rows - 1), lambda row: build_cell(row, block_column, False)
    )
    probe_cells = transform(
        sequence(lit(0), n_columns - 1),
        lambda column: build_cell(block_row, column, True),
    )
    cells = inline(
        when(col("outsider"), concat(member_cells, probe_cells)).otherwise(member_cells)
    )
    return (
        members.withColumn("band", col("bucket.band"))
        .join(sketches, ["doc_id", "band"])
        .select(
            "bucket",
            "doc_id",
            "component_id",
            "outsider",
            "n_shingles",
            "parity",
            cells,
        )
        .groupBy("bucket", "row", "column")
        .applyInArrow(
            lambda block: _compare_block(block, similarity, partners), _CANDIDATE_SCHEMA
        )
    )


def _compare_block(
    block: pa.Table, similarity: JaccardSimilarity, partners: int | None
) -> pa.Table:
    column_names = ("doc_id", "component_id", "outsider", "n_shingles", "asks")
    ids, component_ids, is_outsider, sizes, is_probe = (
        block[name].to_numpy() for name in column_names
    )
    parity = np.frombuffer(b"".join(block["parity"].to_pylist()), np.uint64).reshape(
        len(block), -1
    )
    pairs = []
    for probe in np.flatnonzero(is_probe):
        candidates = np.flatnonzero(
            ~is_probe
            & (component_ids != component_ids[probe])
            & (~is_outsider | (ids < ids[probe]))
        )
        distance = np.bitwise_count(parity[candidates] ^ parity[probe]).sum(
            axis=1, dtype=np.int64
        )
        distance = np.maximum(distance, np.abs(sizes[candidates] - sizes[probe]))
        within_bound = distance <= similarity.max_difference(
            sizes[probe], sizes[candidates]
        )
        nearest_ids = ids[candidates[within_bound]][
            np.argsort(distance[within_bound])
        ].tolist()
        selected_ids = nearest_ids[:partners]
        pairs += [
            (ids[probe], partner, len(selected_ids) < len(nearest_ids))
            for partner in selected_ids
        ]
    pair_type = pa.struct(
        {"doc_id": pa.int64(), "partner": pa.int64(), "more": pa.bool_()}
    )
    return pa.Table.from_struct_array(pa.array(pairs, pair_type))
