"""Tests for the near-duplicate join against a brute-force pairwise reference."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from restock.llm import jaccard_join
from restock.llm.components import merge_components
from restock.llm.parity_sketch import JaccardSimilarity
from tests.llm.corpora import (
    assert_documents,
    make_doc,
    make_documents_df,
    prose,
    read_rows,
    split_words,
)


def reference_shingles(docs: list[dict], width: int = 5) -> dict[int, set[str]]:
    shingles = {}
    for doc in docs:
        words = split_words(
            re.sub("[A-Z]", lambda match: match[0].lower(), doc["text"] or "")
        )
        starts = range(max(1, len(words) - width + 1) if words else 0)
        shingles[doc["doc_id"]] = {
            " ".join(words[start : start + width]) for start in starts
        }
    return shingles


def reference_components(
    docs: list[dict], width: int = 5, percent: int = 80
) -> list[tuple[int, int, int]]:
    shingles = reference_shingles(docs, width)
    components = {doc_id: {doc_id} for doc_id in shingles}
    for left_id, right_id in combinations(
        sorted(shingles, key=lambda doc_id: len(shingles[doc_id])), 2
    ):
        if shingles[left_id] and 100 * len(shingles[left_id]) >= percent * len(
            shingles[right_id]
        ):
            intersection_size = len(shingles[left_id] & shingles[right_id])
            if 100 * intersection_size >= percent * (
                len(shingles[left_id]) + len(shingles[right_id]) - intersection_size
            ):
                components |= dict.fromkeys(
                    merged := components[left_id] | components[right_id], merged
                )
    return sorted(
        (doc_id, len(shingles[doc_id]), min(components[doc_id])) for doc_id in shingles
    )


def make_borderline_documents() -> list[dict]:
    """Build edited variants on both sides of the threshold, a long near-duplicate chain, and texts sharing a passage."""
    rng, texts = random.Random(0), []
    for base_seed, length in enumerate((3, 8, 14, 20, 28, 41, 60, 85, 130)):
        for variant in range(25):
            words = split_words(prose(base_seed, length))
            for _ in range(rng.randrange(3)):
                index = rng.randrange(len(words))
                words[index : index + rng.randrange(2)] = split_words(
                    prose(rng.randrange(50, 55), rng.randrange(4))
                )
            texts.append(
                " ".join(
                    words
                    + split_words(prose(1000 + variant, rng.randrange(length // 4 + 1)))
                )
            )
    chain_words = split_words(prose(77, 500))
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 400, 9)]
    texts += [f"{prose(88, 70)} {prose(2000 + n, 5 + n % 20)}" for n in range(60)]
    rng.shuffle(texts)
    return [make_doc(index - 100, text) for index, text in enumerate(texts)]


def test_sample_groups_match_brute_force(spark, sample_dir):
    rows = jaccard_join.near_duplicate_groups(spark, sample_dir).collect()
    assert sorted(tuple(row)[:3] for row in rows) == reference_components(
        read_rows(sample_dir)
    )


@pytest.mark.parametrize(("width", "percent"), [(5, 80), (2, 55)])
def test_borderline_components_match_brute_force_with_small_blocks(
    spark, width, percent
):
    docs = make_borderline_documents()
    similarity = JaccardSimilarity(width, percent)
    join_options = {"keys_per_shard": 2000, "block_size": 7, "first_partners": 1}
    components = jaccard_join.find_similar_components(
        make_documents_df(spark, docs).coalesce(2), similarity, **join_options
    )
    assert sorted(
        tuple(row)[:3] for row in components.collect()
    ) == reference_components(docs, width, percent)


def test_pairs_and_link_counts_match_brute_force(spark):
    docs = make_borderline_documents()
    docs += [
        *(make_doc(1000 + n, doc["text"]) for n, doc in enumerate(docs[:30])),
        docs[0],
        make_doc(900, None),
        make_doc(901, ""),
    ]
    shingles = reference_shingles(docs)
    expected = {
        (right_id, left_id): intersection_size / union_size
        for left_id, right_id in combinations(sorted(shingles), 2)
        for intersection_size, union_size in [
            (
                len(shingles[left_id] & shingles[right_id]),
                len(shingles[left_id] | shingles[right_id]),
            )
        ]
        if intersection_size and 100 * intersection_size >= 80 * union_size
    }
    links = jaccard_join.find_similar_pairs(
        make_documents_df(spark, [*docs, make_doc(None, docs[0]["text"])]).coalesce(2),
        block_size=7,
    )
    counts = links.counts().collect()
    canonical_ids = {row.original for row in counts}
    canonical_pairs = [
        (*pair, jaccard)
        for pair, jaccard in expected.items()
        if canonical_ids >= set(pair)
    ]
    assert sorted(map(tuple, links.pairs.collect())) == sorted(canonical_pairs)
    expected_counts = [
        (doc_id, sum(doc_id in pair for pair in expected))
        for doc_id in sorted(shingles)
    ]
    assert sorted((row.doc_id, row.n_links) for row in counts) == expected_counts


def test_empty_input_produces_no_links(spark):
    links = jaccard_join.find_similar_pairs(make_documents_df(spark, []))
    assert links.pairs.isEmpty() and links.counts().isEmpty()


def test_keeps_one_document_per_group_for_edge_cases(spark):
    long_text = prose(1, 40_000)
    expected_docs = [
        make_doc(1, None),
        make_doc(2, ""),
        make_doc(3, ""),
        make_doc(4, "Two words"),
        make_doc(5, "É"),
        make_doc(6, "é"),
        make_doc(7, long_text),
    ]
    expected_docs += [
        make_doc(8, prose(2, 8)),
        make_doc(9, "repeated"),
        make_doc(None, "Two words"),
        make_doc(None, "Two words"),
    ]
    duplicate_docs = [
        make_doc(10, "two\tWORDS\n"),
        make_doc(11, long_text + " more"),
        make_doc(12, prose(2, 9)),
        make_doc(9, "repeated"),
    ]
    deduplicated_docs = assert_documents(
        jaccard_join.drop_near_duplicates(
            make_documents_df(spark, expected_docs + duplicate_docs)
        )
    )
    assert sorted(deduplicated_docs, key=expected_docs.index) == expected_docs


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.integers(1, 600),
    st.integers(0, 100),
    st.integers(30, 100),
    st.integers(0, 2**32),
)
def test_sets_at_threshold_share_a_key_and_satisfy_hamming_bound(
    intersection_size, split_percent, percent, seed
):
    similarity = JaccardSimilarity(percent=percent)
    symmetric_diff_size = intersection_size * 100 // percent - intersection_size
    hashes = np.random.default_rng(seed).integers(
        0, 2**64, intersection_size + symmetric_diff_size, np.uint64
    )
    split_index = symmetric_diff_size * split_percent // 100
    hash_sets = hashes[: intersection_size + split_index], hashes[split_index:]
    left_sketches, right_sketches = (
        {band: rest for band, *rest in similarity.key_sketches(values)}
        for values in hash_sets
    )
    band = min(max(left_sketches), max(right_sketches))
    assert len(np.intersect1d(left_sketches[band][1], right_sketches[band][1])) > max(
        left_sketches[band][0], right_sketches[band][0]
    )
    left_bits, right_bits = (
        int.from_bytes(dict(similarity.bit_sketches(values))[band])
        for values in hash_sets
    )
    hamming_distance = (left_bits ^ right_bits).bit_count()
    assert (
        hamming_distance
        <= symmetric_diff_size
        <= similarity.max_difference(*map(len, hash_sets))
    )


def test_connected_components_of_long_shuffled_path(spark):
    nodes = random.Random(0).sample(range(60), 60)
    edges = spark.createDataFrame(
        [*zip(nodes, nodes[1:]), (70, 70), (81, 80), (80, 81)],
        "doc_id long, partner long",
    )
    assert dict(merge_components(edges).collect()) == {
        **dict.fromkeys(range(1, 60), 0),
        81: 80,
    }
