"""Tests for tokenization, the least-squares packing plan and sequence packing."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from restock.llm import packing, packing_plan
from restock.llm.tokens import Vocabulary, tokenize_into_pieces, load_word_vocabulary
from tests.llm.corpora import make_doc, make_documents_df, prose, read_rows


def reference_token_ids(vocabulary: Vocabulary, docs: list[dict]) -> list[list[int]]:
    texts = [doc["text"] or "" for doc in docs]
    encodings = Tokenizer.from_file(vocabulary.path).encode_batch(
        texts, add_special_tokens=False
    )
    return [[*encoding.ids, vocabulary.end_id] for encoding in encodings]


def assert_packed(rows: list, docs: list[dict], window: int = 2048) -> float:
    """Assert that pieces cover every token exactly once and are packed contiguously; return the padding ratio."""
    expected = Counter(
        (
            doc["doc_id"],
            start,
            len(piece),
            zlib.crc32(np.array(piece, "<u4").tobytes()),
            len(ids),
        )
        for doc, ids in zip(docs, reference_token_ids(load_word_vocabulary(), docs))
        for start in range(0, len(ids), window)
        for piece in [ids[start : start + window]]
    )
    assert Counter(tuple(row)[:5] for row in rows) == expected
    token_counts = Counter()
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == token_counts[row.sequence_id]
        token_counts[row.sequence_id] += row.length
    assert (
        sorted(token_counts) == list(range(len(token_counts)))
        and max(token_counts.values()) <= window
    )
    return 1 - token_counts.total() / (window * len(token_counts))


def test_sample_packs_with_under_one_percent_padding(spark, sample_dir):
    assert (
        assert_packed(
            packing.packed_pieces(spark, sample_dir).collect(), read_rows(sample_dir)
        )
        < 0.01
    )


def test_edge_case_token_ids_match_reference_tokenizer(spark):
    texts = [
        None,
        "",
        " \n",
        "  \x1c",
        "e ́é ΟΔΟΣ İ",
        "it 's it's<|endoftext|>x 😀",
        prose(1, 3000),
    ]
    docs = [
        *(make_doc(*pair) for pair in enumerate(texts)),
        make_doc(9, "twice"),
        make_doc(9, "twice"),
        make_doc(None, "nameless"),
    ]
    assert_packed(
        packing.build_packing_manifest(
            make_documents_df(spark, docs), load_word_vocabulary(), 100
        ).collect(),
        docs,
        100,
    )


def test_per_word_encoding_matches_full_text_encoding_on_random_input(spark):
    rng = random.Random(0)
    alphabet = [
        *map(chr, range(256)),
        *"aAeEjJsSt' ,." * 9,
        *"\u0301\u030cΣİ漢\u2003",
        "'re",
        "<|endoftext|>",
    ]
    docs = [
        make_doc(n, "".join(rng.choices(alphabet, k=rng.randrange(60))))
        for n in range(5000)
    ]
    rows = (
        tokenize_into_pieces(
            make_documents_df(spark, docs), load_word_vocabulary(), 2048
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [
        np.frombuffer(row.ids, "<u4").tolist() for row in rows
    ] == reference_token_ids(load_word_vocabulary(), docs)


def test_token_ids_are_correct_when_task_word_cache_overflows(spark):
    docs = [make_doc(n, prose(n % 50, 4000)) for n in range(80)]
    rows = tokenize_into_pieces(
        make_documents_df(spark, docs).coalesce(1), load_word_vocabulary(), 100_000
    ).collect()
    assert [
        np.frombuffer(row.ids, "<u4").tolist() for row in rows
    ] == reference_token_ids(load_word_vocabulary(), docs)


def test_documents_can_be_reconstructed_from_sequences(spark):
    vocabulary = Vocabulary(
        f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json", end_id=50256
    )
    docs = [make_doc(n, prose(n, n) + "\n\n") for n in range(40)]
    packed = packing.pack_pieces(
        tokenize_into_pieces(make_documents_df(spark, docs), vocabulary, 48), 48
    )
    pieces = defaultdict(dict)
    for row in packing.build_sequences(packed, pad_id=70_000, window=48).collect():
        ids = np.frombuffer(row.ids, "<u4").tolist()
        for piece in row.pieces:
            pieces[piece.doc_id][piece.start] = ids[
                piece.offset : piece.offset + piece.length
            ]
        assert ids[row.tokens :] == [70_000] * (
            0 if row.tokens.bit_count() == 1 else 48 - row.tokens
        )
    reconstructed = [
        sum((pieces[n][start] for start in sorted(pieces[n])), []) for n in range(40)
    ]
    assert reconstructed == reference_token_ids(vocabulary, docs)


@pytest.mark.parametrize("seed", range(5))
def test_least_squares_solution_satisfies_kkt_conditions(seed):
    rng = np.random.default_rng(seed)
    matrix = rng.integers(0, 3, (12, 30)).astype(float)
    target = rng.normal(5, 10, 12)
    solution = packing_plan.non_negative_least_squares(matrix, target)
    neg_grad = (target - matrix @ solution) @ matrix
    assert (
        (solution >= 0).all()
        and (neg_grad < 1e-6).all()
        and np.allclose(neg_grad[solution > 0], 0, atol=1e-6)
    )


def test_plan_finds_perfect_packing_missed_by_greedy_longest_first():
    patterns = packing_plan.plan_patterns({4: 1000, 3: 2000}, 10)
    assert patterns == [({4: 1, 3: 2}, 1000)]


@settings(max_examples=40, deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 10**11)))
def test_plan_assigns_every_piece_exactly_once(histogram):
    assigned = Counter()
    for pieces, repeats in packing_plan.plan_patterns(histogram, 30):
        assert (
            repeats > 0
            and sum(length * count for length, count in pieces.items()) <= 30
        )
        assigned.update({length: count * repeats for length, count in pieces.items()})
    assert assigned == histogram


def test_plan_rejects_piece_longer_than_window():
    with pytest.raises(ValueError, match="between 1 and 10"):
        packing_plan.plan_patterns({11: 1}, 10)
