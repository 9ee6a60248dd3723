"""Tests for the language and quality networks: numerical correctness, held-out accuracy and edge cases."""

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from restock.llm import language_id, quality_classifier
from restock.llm.byte_network import ByteConvEncoder, iter_window_batches
from restock.llm.corpus import fold_index, read_corpus_table
from restock.llm.training_sample import draw_sample
from tests.llm.corpora import make_doc, make_documents_df, prose, read_rows

LABEL_SCHEMA = "doc_id long, quality int"


def test_forward_passes_match_reference_convolution_and_max_pooling():
    rng = np.random.default_rng(0)
    encoder = ByteConvEncoder(rng, (2, 5), 3)
    windows = rng.integers(0, 256, (4, 40), np.uint8)
    expected = [
        [
            max(
                weights @ encoder.embedding[window[offset : offset + width]].ravel()
                for offset in range(41 - width)
            )
            for width, kernel in zip((2, 5), encoder.kernels)
            for weights in kernel
        ]
        for window in windows
    ]
    assert np.allclose(encoder.pooled(windows), expected, atol=1e-5)
    assert np.allclose(encoder.pooled(windows[:1]), expected[:1], atol=1e-5)
    assert np.allclose(encoder.pooled_for_training(windows)[0], expected, atol=1e-5)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    model = quality_classifier.QualityModel(2, rng)
    texts = [rng.bytes(300), b"short"]
    model.weights[-2][:] = rng.normal(size=model.weights[-2].shape)
    for weight, gradient in zip(
        model.weights, model.gradients(texts, np.ones(2), np.ones(2))
    ):
        index = np.unravel_index(np.abs(gradient).argmax(), weight.shape)
        losses = []
        for step in (1e-3, -2e-3, 1e-3):
            weight[index] += step
            losses.append(-np.log(model.probabilities(texts)).sum())
        assert (losses[0] - losses[1]) / 2e-3 == pytest.approx(
            gradient[index], rel=0.02
        )


@pytest.mark.parametrize("stride", [5, 8])
def test_windows_cover_every_byte(stride):
    texts = [bytes(range(1, size + 1)) for size in range(100)]
    windows, text_indices, window_weights = map(
        np.concatenate, zip(*iter_window_batches(texts, 8, stride))
    )
    for index, text in enumerate(texts):
        text_windows = windows[text_indices == index]
        assert (
            text_windows[:-1, :stride].tobytes() + text_windows[-1].tobytes()
        ).rstrip(b"\0") == text
    assert np.allclose(np.bincount(text_indices, window_weights), 1)


def test_training_sample_is_bounded_balanced_and_deterministic(spark):
    docs = make_documents_df(
        spark,
        [
            make_doc(n, f"<{prose(n)}>", lang="de" if n < 15 else "en")
            for n in range(300)
        ],
    )
    sample, repeated_sample = (
        draw_sample(
            df, df.select("doc_id", col("lang").alias("label")), 40, 3, 10, seed=0
        )
        for df in (docs, docs.union(docs).repartition(5))
    )
    assert (
        sample.labels,
        sample.counts.tolist(),
        np.bincount(sample.targets).tolist(),
    ) == (["de", "en"], [15, 285], [15, 20])
    assert sample.texts == repeated_sample.texts and {
        (len(text), text[:1], text[-1:]) for text in sample.texts
    } == {(30, b"<", b">")}


def test_language_id_is_accurate_on_held_out_rows_without_label_leakage(
    spark, sample_dir, tmp_path
):
    masked_lang = when(fold_index(3) == 1, "leaked").otherwise(col("lang"))
    read_corpus_table(spark, sample_dir).withColumn("lang", masked_lang).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    true_labels = {doc["doc_id"]: doc["lang"] for doc in read_rows(sample_dir)}
    rows = language_id.predicted_languages(spark, str(tmp_path)).collect()
    assert len(rows) == len(true_labels) and all(
        0 <= row.score <= 1 and row.lang_pred != "leaked" for row in rows
    )
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        > 0.98
    )


def test_language_id_handles_edge_cases(spark):
    training_docs = [
        make_doc(1, "the cat and the dog " * 9),
        make_doc(2, "ο σκύλος και η γάτα " * 9, lang="el"),
        make_doc(3, "x", lang=None),
    ]
    model = language_id.fit_language_model(
        make_documents_df(spark, [*training_docs, make_doc(4, "123", lang="digits")]),
        steps=100,
    )
    texts = [
        None,
        "",
        "12 + 34 😀",
        "the dog",
        "the dog",
        "the cat " * 500 + "η γάτα " * 300_000,
    ]
    edge_case_df = make_documents_df(
        spark, [make_doc(None, text, None, None) for text in texts]
    )
    predictions = language_id.identify_languages(edge_case_df, model).collect()
    assert [row.lang_pred for row in predictions] == [
        "und",
        "und",
        "und",
        "en",
        "en",
        "el",
    ]
    untrained_model = language_id.fit_language_model(make_documents_df(spark, []))
    assert {
        row[1:]
        for row in language_id.identify_languages(
            edge_case_df, untrained_model
        ).collect()
    } == {("und", 0.0)}
    assert language_id.identify_languages(make_documents_df(spark, []), model).isEmpty()


def test_quality_classifier_is_accurate_on_held_out_rows_without_label_leakage(
    spark, sample_dir, tmp_path
):
    flipped_quality = when(fold_index(5) == 0, 1 - col("quality")).otherwise(
        col("quality")
    )
    labels = read_corpus_table(spark, sample_dir, "labels")
    labels.withColumn("quality", flipped_quality).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    rows, flipped_label_rows = (
        sorted(quality_classifier.quality_scores(spark, str(path)).collect())
        for path in (sample_dir, tmp_path)
    )
    assert rows == flipped_label_rows and all(
        row.predicted == (row.score >= 0.3) for row in rows
    )
    true_labels = {row.doc_id: row.quality for row in labels.collect()}
    assert (
        np.mean(
            [
                row.predicted == true_labels[row.doc_id]
                for row in rows
                if row.held_out and row.doc_id in true_labels
            ]
        )
        > 0.95
    )


def test_quality_classifier_handles_edge_cases(spark):
    noise = "$$$ | ### " * 30
    docs = make_documents_df(
        spark,
        [
            *(make_doc(n, noise if n % 2 else prose(n)) for n in range(10)),
            make_doc(10, None),
            make_doc(0, prose(0)),
        ],
    )
    labels = [
        *((n, 1 - n % 2) for n in range(10)),
        (0, 1),
        (10, 0),
        (3, None),
        (None, 1),
        (99, 1),
        (5, 7),
    ]
    model = quality_classifier.fit_quality_model(
        docs, spark.createDataFrame(labels, LABEL_SCHEMA), steps=60
    )
    texts = [None, "", prose(20), prose(20), prose(21) + noise * 9000]
    edge_case_df = make_documents_df(
        spark, [make_doc(None, text, None, None) for text in texts]
    )
    assert [
        row.predicted
        for row in quality_classifier.score_quality(edge_case_df, model).collect()
    ] == [0, 0, 1, 1, 0]
    untrained_model = quality_classifier.fit_quality_model(
        docs, spark.createDataFrame([], LABEL_SCHEMA)
    )
    assert {
        row.score
        for row in quality_classifier.score_quality(
            edge_case_df, untrained_model
        ).collect()
    } == {0.5}
    assert quality_classifier.score_quality(
        make_documents_df(spark, []), model
    ).isEmpty()


def test_quality_classifier_learns_from_span_at_arbitrary_offset(spark):
    clean_text = "the cat and the dog " * 300
    # The injected noise is synthetic.
    noisy_text = clean_text[:200] + "$$$ | ### " * 90 + clean_text[1100:]
    docs = make_documents_df(spark, [make_doc(0, noisy_text), make_doc(1, clean_text)])
    labels = spark.createDataFrame([(0, 0), (1, 1)], LABEL_SCHEMA)
    noisy_score, clean_score = quality_classifier.fit_quality_model(
        docs, labels
    ).probabilities([noisy_text.encode(), clean_text.encode()])
    assert noisy_score < 0.3 and clean_score > 0.6


def test_language_id_learns_from_span_at_arbitrary_offset(spark):
    digit_padding = "1234 5678 "
    text_by_lang = {
        "el": "ο σκύλος και η γάτα " * 30,
        "en": "the cat and the dog " * 54,
        "ru": "кошка и собака тут " * 32,
    }
    docs = [
        make_doc(n, digit_padding * 20 + text + digit_padding * 400, lang=lang)
        for n, (lang, text) in enumerate(text_by_lang.items())
    ]
    model = language_id.fit_language_model(make_documents_df(spark, docs))
    assert (
        model.probabilities([text.encode() for text in text_by_lang.values()])
        .diagonal()
        .min()
        > 0.9
    )
