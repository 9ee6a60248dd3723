"""End-to-end tests for the corpus pipeline stages."""

import corpus_pipeline
from restock.session import staged
from tests.llm.corpora import (
    assert_documents,
    make_doc,
    make_documents_df,
    prose,
    write_documents,
)
from tests.llm.test_packing import assert_packed


def test_each_stage_consumes_previous_stage_output(spark):
    base_docs = [
        make_doc(n, f"{prose(n, 100)}\nAccept all cookies", "ab"[n % 2])
        for n in range(20)
    ]
    short_doc = make_doc(20, "Too short")
    exact_dup = make_doc(21, prose(0, 100), None)
    near_dup = make_doc(22, prose(1, 104), "b")
    docs = make_documents_df(
        spark,
        [
            *base_docs,
            base_docs[2],
            short_doc,
            exact_dup,
            near_dup,
            make_doc(23, None, None, None),
        ],
    )
    outputs = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = staged(stage(spark, docs, "unused"))
        outputs[name] = assert_documents(docs)
    ids = {
        name: sorted(doc["doc_id"] for doc in rows) for name, rows in outputs.items()
    }
    assert ids["quality_rules"] == sorted([*range(20), 2, 21, 22])
    assert ids["exact_dedup"] == [*range(20), 22]
    assert ids["jaccard_join"] == list(range(20))
    assert [
        sum(doc["source"] == name for doc in outputs["source_mixing"]) for name in "ab"
    ] == [7, 14]
    assert_packed(
        corpus_pipeline.pack_sequences(spark, docs, "unused").collect(),
        outputs["source_mixing"],
    )


def test_pipeline_handles_empty_input(spark, tmp_path):
    packed = corpus_pipeline.run(spark, write_documents(tmp_path, []))
    assert packed.columns == [
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    ]
    assert packed.isEmpty()
