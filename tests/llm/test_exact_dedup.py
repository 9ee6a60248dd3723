"""Tests for exact deduplication."""

from restock.llm import exact_dedup
from tests.llm.corpora import (
    assert_documents,
    assert_leading_columns_match_sql,
    make_doc,
    make_documents_df,
    prose,
)

LONG_TEXT = prose(1, 60_000)
EDGE_CASE_DOCS = [
    make_doc(1, "one two"),
    make_doc(2, "one \t two\r\n"),
    make_doc(3, "o n e  t wo"),
    make_doc(4, "One two"),
    make_doc(5, None, None, None),
    make_doc(6, ""),
    make_doc(7, " \v\f"),
    make_doc(8, LONG_TEXT + "a"),
    make_doc(9, LONG_TEXT + "b"),
    make_doc(10, "twice over"),
    make_doc(10, "twice over"),
    make_doc(None, "no id"),
    make_doc(11, "no id"),
    make_doc(12, "one two"),
    make_doc(12, "the same id again"),
]


def test_duplicate_groups_match_sql(spark, sample_dir):
    groups = exact_dedup.duplicate_groups(spark, sample_dir)
    assert_leading_columns_match_sql(
        groups, sample_dir, exact_dedup.DUPLICATE_GROUPS_SQL
    )


def test_documents_are_resolved_at_first_distinguishing_stage(spark):
    rows = (
        exact_dedup.find_duplicates(make_documents_df(spark, EDGE_CASE_DOCS))
        .drop("row_key")
        .collect()
    )
    assert sorted(map(tuple, rows), key=lambda row: (row[0] or 0, row[3])) == [
        (None, 11, 2, False, "content"),
        (1, 2, 3, False, "content"),
        (2, 2, 3, True, "content"),
        (3, 2, 3, False, "content"),
        (4, 4, 1, True, "prefix"),
        (5, 7, 3, False, "content"),
        (6, 7, 3, False, "content"),
        (7, 7, 3, True, "content"),
        (8, 8, 1, True, "content"),
        (9, 9, 1, True, "content"),
        (10, 10, 2, False, "content"),
        (10, 10, 2, True, "content"),
        (11, 11, 2, True, "content"),
        (12, 12, 1, True, "length"),
        (12, 12, 1, True, "length"),
    ]


def test_drop_duplicates_keeps_one_row_per_text(spark):
    deduplicated_docs = assert_documents(
        exact_dedup.drop_duplicates(make_documents_df(spark, EDGE_CASE_DOCS))
    )
    assert sorted(deduplicated_docs, key=EDGE_CASE_DOCS.index) == [
        EDGE_CASE_DOCS[index] for index in (1, 3, 6, 7, 8, 9, 12, 13, 14)
    ]
