"""Tests for quality metrics, boilerplate removal and filtering of mostly boilerplate documents."""

import pytest

from restock.llm import quality_rules
from restock.llm.quality_rules import QualityThresholds
from tests.llm.corpora import (
    assert_documents,
    assert_leading_columns_match_sql,
    make_doc,
    make_documents_df,
    prose,
    write_documents,
)

MENU = prose(900, 60)


def test_quality_metrics_match_sql(spark, sample_dir):
    results = quality_rules.quality_verdicts(spark, sample_dir)
    assert_leading_columns_match_sql(
        results, sample_dir, quality_rules.QUALITY_MEASURES_SQL
    )


def test_quality_metrics_match_sql_on_edge_cases(spark, tmp_path):
    texts = [
        None,
        "",
        " \n\n \n ",
        "a a a a",
        "a b c x a b c",
        "x\nx\r\nx\n\n",
        "#*$%&|<>! é 😀",
        prose(1, 50_000),
    ]
    half_repeated = [
        f"{prose(2, 15)} {prose(3, length)} {prose(2, 15)}" for length in (29, 30)
    ]
    data_dir = write_documents(
        tmp_path,
        [make_doc(*pair) for pair in enumerate([*texts, *half_repeated, prose(4, 49)])],
    )
    results = quality_rules.quality_verdicts(spark, data_dir)
    assert_leading_columns_match_sql(
        results, data_dir, quality_rules.QUALITY_MEASURES_SQL
    )


def test_removes_boilerplate_per_host_and_drops_mostly_boilerplate_documents(spark):
    articles = [
        make_doc(n, f"Page {n}  OF 9\n{prose(n)}\n\n{MENU}", None) for n in range(6)
    ]
    mostly_boilerplate = make_doc(6, f"{prose(6, 59)}\n{MENU}", None)
    other_host_doc = make_doc(7, f"{prose(7, 10)}\n{MENU}", "blog")
    duplicates = [
        make_doc(doc_id, prose(8), None) for doc_id in (*range(10, 20), 19, None)
    ]
    docs = [
        *articles,
        mostly_boilerplate,
        other_host_doc,
        *duplicates,
        make_doc(30, None),
        make_doc(31, prose(9, 49)),
    ]
    cleaned = assert_documents(
        quality_rules.clean_documents(make_documents_df(spark, docs))
    )
    expected = [
        *(make_doc(n, f"{prose(n)}\n", None) for n in range(6)),
        other_host_doc,
        *duplicates,
    ]
    assert sorted(cleaned, key=repr) == sorted(expected, key=repr)


def test_boilerplate_line_must_exceed_both_thresholds(spark):
    def make_host_docs(
        host: str, first_id: int, n_shared: int, n_other: int
    ) -> list[dict]:
        texts = [
            f"{prose(n)}\nshared\nshared" if n < n_shared else prose(n)
            for n in range(n_shared + n_other)
        ]
        return [make_doc(first_id + n, text, host) for n, text in enumerate(texts)]

    docs = [
        *make_host_docs("few", 0, 2, 0),
        *make_host_docs("rare", 100, 3, 3),
        *make_host_docs("common", 200, 3, 2),
    ]
    thresholds = QualityThresholds(max_line_documents=2, max_line_share=0.5)
    results = quality_rules.evaluate_documents(
        make_documents_df(spark, docs), limits=thresholds
    ).collect()
    removed = {row.doc_id: row.removed_lines for row in results if row.removed_words}
    assert removed == dict.fromkeys(range(200, 203), [1, 2])
    assert all(row.kept for row in results)


def test_removes_same_boilerplate_from_small_and_large_hosts(spark):
    footers = [
        *["\nAll rights reserved."] * 31,
        *["\nAccept all cookies"] * 6,
        *["\nSee you soon"] * 5,
    ]
    texts = [f"{prose(0, 10)}\n{MENU}", *(f"{prose(n)}\n{MENU}" for n in range(1, 6))]
    texts += [prose(n) + footer for n, footer in enumerate(footers, 6)]
    small_host_docs = [make_doc(n, text, "small") for n, text in enumerate(texts)]
    large_host_docs = [
        make_doc(n, text, "hot")
        for n, text in enumerate([*texts, *map(prose, range(100, 3600))], 100)
    ]
    results = quality_rules.evaluate_documents(
        make_documents_df(spark, [*small_host_docs, *large_host_docs])
    ).collect()
    removed = {row.doc_id: row.removed_lines for row in results if row.removed_words}
    assert removed == dict.fromkeys([*range(43), *range(100, 143)], [1])
    assert {row.doc_id for row in results if not row.kept} == {0, 100}


@pytest.mark.parametrize("copies", [8, 2500])
def test_removes_boilerplate_from_near_duplicates_but_preserves_content(spark, copies):
    def make_near_duplicate(n: int) -> str:
        lines = [prose(line, 30).split() for line in range(4)]
        for line in (n % 4, n // 4 % 4):
            lines[line][n % 30] = prose(1000 + n, 1)
        return "\n".join(map(" ".join, lines))

    original = "\n".join(prose(line, 30) for line in range(4))
    text_with_quote = f"{prose(10)}\n{prose(0, 30)}"
    texts = [
        original,
        *map(make_near_duplicate, range(copies)),
        text_with_quote,
        *map(prose, range(11, 15)),
    ]
    docs = make_documents_df(
        spark,
        [make_doc(n, f"{text}\nAccept all cookies") for n, text in enumerate(texts)],
    )
    cleaned = assert_documents(quality_rules.clean_documents(docs))
    assert {doc["doc_id"]: doc["text"] for doc in cleaned} == dict(enumerate(texts))
