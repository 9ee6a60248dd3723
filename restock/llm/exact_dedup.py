"""Exact deduplication by progressive refinement: length, then prefix hash, then full hash."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    length,
    lit,
    octet_length,
    replace,
    sha2,
    struct,
    substring,
    unhex,
    xxhash64,
)

from restock.llm.corpus import (
    WHITESPACE,
    read_corpus_table,
    row_identity_columns,
    row_key,
    text_or_empty,
)
from restock.llm.groups import with_group_aggregates
from restock.llm.selection import filter_kept_rows, split_by_bloom_filter
from restock.session import staged

DUPLICATE_GROUPS_SQL = r"""
WITH normalised AS (
    SELECT doc_id, length(coalesce(text, '')) AS code_points,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id, first(doc_id) OVER (PARTITION BY text_sha256 ORDER BY code_points DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY text_sha256) AS group_size, doc_id = keep_id AS kept, text_sha256
FROM normalised
"""


def without_whitespace(text: Column) -> Column:
    for character in WHITESPACE:
        text = replace(text, lit(character))
    return text


def find_duplicates(
    docs: DataFrame,
    normalize: Callable[[Column], Column] = without_whitespace,
    prefix_chars: int = 256,
    **extra_cols: Column,
) -> DataFrame:
    """Group documents by normalized text and select the canonical row of each group.

    The first pass computes each text's length and the hash of its first ``prefix_chars`` characters. A
    document with a unique length, or a unique length and prefix, has no duplicates. Only the remaining
    candidates are re-read and compared by SHA-256. No text is shuffled.

    Returns one row per input row: ``doc_id, keep_id, group_size, kept``, the ``extra_cols`` expressions,
    ``settled_by`` (length, prefix or content) and ``row_key``. The row with the most code points is kept,
    with ties broken by smallest ``doc_id``, nulls last. Null text is treated as empty. Identical rows all
    count toward ``group_size``, and at most one is kept. Other columns are ignored, and empty input
    returns an empty result.
    """
    normalized_text = normalize(text_or_empty())
    fingerprints_df = staged(
        docs.select(
            "doc_id",
            *row_identity_columns(),
            length(text_or_empty()).alias("code_points"),
            octet_length(normalized_text).alias("length"),
            xxhash64(substring(normalized_text, 1, prefix_chars)).alias("prefix"),
            *(column.alias(name) for name, column in extra_cols.items()),
        )
    )
    unique_length_df, same_length_df = _split_unique_and_candidates(
        fingerprints_df, "length"
    )
    unique_prefix_df, same_prefix_df = _split_unique_and_candidates(
        same_length_df, "length", "prefix"
    )

    candidates_df, _ = split_by_bloom_filter(
        docs.select("doc_id", "text"), same_prefix_df, "doc_id"
    )
    digests_df = candidates_df.select(
        row_key().alias("row_key"), unhex(sha2(normalized_text, 256)).alias("digest")
    ).distinct()
    sort_key = struct(
        -col("code_points"), col("doc_id").isNull(), "doc_id", "row_key", "row"
    )
    digest_groups_df = with_group_aggregates(
        same_prefix_df.join(staged(digests_df), "row_key"),
        ["digest"],
        "row",
        group_size=(F.sum, lit(1)),
        keeper=(F.min, sort_key),
    )

    def select_results(df: DataFrame, canonical: Column, stage: str) -> DataFrame:
        return df.select(
            "doc_id",
            canonical["doc_id"].alias("keep_id"),
            "group_size",
            (canonical["row"] == col("row")).alias("kept"),
            *extra_cols,
            lit(stage).alias("settled_by"),
            "row_key",
        )

    return (
        select_results(unique_length_df, sort_key, "length")
        .union(select_results(unique_prefix_df, sort_key, "prefix"))
        .union(select_results(digest_groups_df, col("keeper"), "content"))
    )


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """Keep only the canonical rows selected by ``find_duplicates``, preserving all columns."""
    return filter_kept_rows(
        docs, staged(find_duplicates(docs).filter(col("settled_by") == "content"))
    )


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's duplicate group and the SHA-256 digest of its text, ignoring whitespace."""
    digest = sha2(without_whitespace(text_or_empty()), 256)
    return find_duplicates(read_corpus_table(spark, data_dir), text_sha256=digest).drop(
        "row_key", "settled_by"
    )


def _split_unique_and_candidates(
    df: DataFrame, *keys: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that are unique by ``keys`` and candidate duplicates."""
    counted_df = staged(
        with_group_aggregates(df, keys, "row", group_size=(F.sum, lit(1)))
    )
    return counted_df.filter(col("group_size") == 1), counted_df.filter(
        col("group_size") > 1
    ).drop("group_size")
