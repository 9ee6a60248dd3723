"""Tests for source targets, block apportionment and document sampling."""

import re
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, create_map, lit

from restock.llm import mixing
from restock.llm.corpus import read_corpus_table
from restock.llm.mixing import MixSettings
from tests.llm.corpora import (
    assert_documents,
    make_doc,
    make_documents_df,
    prose,
    read_rows,
    split_words,
)


def reference_targets(docs: list[dict]) -> tuple[Counter, dict]:
    sizes = Counter()
    for doc in docs:
        sizes[doc["source"]] += len(split_words(doc["text"]))
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights, targets = {name: index % 3 + 1 for index, name in enumerate(names)}, {}
    while weights:
        words_per_weight = (sizes.total() - sum(targets.values())) / sum(
            weights.values()
        )
        capped = {
            name: 3 * sizes[name]
            for name in weights
            if words_per_weight * weights[name] > 3 * sizes[name]
        }
        targets |= capped or {
            name: words_per_weight * weight for name, weight in weights.items()
        }
        weights = {
            name: weight for name, weight in weights.items() if name not in targets
        }
    return sizes, targets


def test_sampled_word_counts_approximate_source_targets(spark, sample_dir):
    docs = read_rows(sample_dir)
    sizes, targets = reference_targets(docs)
    rows = mixing.source_mix(spark, sample_dir).collect()
    sampled_words = Counter()
    assert {row.doc_id: row["size"] for row in rows} == {
        doc["doc_id"]: len(split_words(doc["text"])) for doc in docs
    }
    for row in rows:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert 0 <= row.taken <= 3 * row["size"]
        sampled_words[row.source] += row.taken
    assert sampled_words == pytest.approx(targets, rel=0.01)


def test_text_column_is_shuffled_once(spark, sample_dir, capsys):
    docs = read_corpus_table(spark, sample_dir)
    mixed = mixing.apply_mix(docs, mixing.mix_sources(docs))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    mixed.explain("formatted")
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    exchange_inputs = re.findall(r"\) Exchange\nInput(.*)", capsys.readouterr().out)
    assert (
        sum("text#" in columns or "valueSet#" in columns for columns in exchange_inputs)
        == 1
    ), exchange_inputs


def test_shard_quotas_match_sequential_sainte_lague_apportionment(spark):
    weights = {"a": 5, "b": 3, "c": 1, "d": 7}
    doc_counts = {"a": 20, "b": 20, "c": 20, "d": 1}
    docs = [
        make_doc(100 * weights[name] + n, prose(n, 25), name)
        for name in weights
        for n in range(doc_counts[name])
    ]
    lookup = create_map(*(lit(value) for pair in weights.items() for value in pair))
    settings = MixSettings(block_words=10, min_blocks=1, blocks_per_shard=16)
    unweighted_doc = make_doc(1, prose(1, 25), "unweighted")
    mix = mixing.mix_sources(
        make_documents_df(spark, [*docs, unweighted_doc]),
        lambda sources: sources.withColumn("weight", lookup[col("source")]),
        settings,
    )
    # Source d is exhausted after 75 words, in its eighth block. The remaining 1,475 words take 148 blocks.
    allocated, expected = Counter(), Counter()
    for block_index in range(8 + 148):
        eligible = [
            name for name in weights if allocated[name] * 10 < 75 * doc_counts[name]
        ]
        selected = max(
            eligible, key=lambda name: Fraction(weights[name], 2 * allocated[name] + 1)
        )
        allocated[selected] += 1
        expected[block_index // 16, selected] += 1
    assert {
        (row.shard, row.source): row.blocks for row in mix.shard_quotas().collect()
    } == expected
    assert Counter(
        words for _, words in mix.spans.groupBy("seat").sum("words").collect()
    ) == {10: 155, 5: 1}


def test_mix_repeats_drops_and_truncates_documents_independently_of_row_order(spark):
    docs = [make_doc(n, "\t" + prose(n, 40), "big") for n in range(30)]
    docs += [
        make_doc(40, prose(40, 5000), "é"),
        make_doc(41, "just  three\nwords", None),
        make_doc(42, None, "silent"),
    ]
    docs += [
        make_doc(43, "", "é"),
        make_doc(44, "said twice", "Z"),
        make_doc(44, "said twice", "Z"),
        make_doc(None, "nameless", "Z"),
    ]
    mixed, mixed_reordered = (
        assert_documents(mixing.apply_mix(df, mixing.mix_sources(df)))
        for df in (
            make_documents_df(spark, docs),
            make_documents_df(spark, docs[::-1]).repartition(3),
        )
    )
    assert sorted(mixed, key=repr) == sorted(mixed_reordered, key=repr)
    targets = {
        name: target for name, target in reference_targets(docs)[1].items() if target
    }
    assert reference_targets(mixed)[0] == pytest.approx(targets, rel=0.01)
    copies = Counter(doc["doc_id"] for doc in mixed)
    assert [copies[doc_id] for doc_id in (41, 42, 43, 44, None)] == [3, 0, 0, 6, 3]
    texts = {doc["doc_id"]: doc["text"] for doc in docs}
    assert all(
        texts[doc["doc_id"]].startswith(doc["text"])
        and doc["n_chars"] == len(doc["text"])
        for doc in mixed
    )
    assert max(Counter(doc["source"] for doc in mixed if doc not in docs).values()) == 1


def test_document_in_multiple_sources_is_sampled_per_source(spark):
    sources = ["a", "b", None]
    docs = make_documents_df(
        spark,
        [
            make_doc(doc_id, prose(1, 10), source)
            for doc_id in (1, None)
            for source in sources
        ],
    )
    mixed = assert_documents(mixing.apply_mix(docs, mixing.mix_sources(docs)))
    sampled_words = [
        sum(len(split_words(doc["text"])) for doc in mixed if doc["source"] == source)
        for source in sources
    ]
    assert sampled_words == [10, 20, 30]
