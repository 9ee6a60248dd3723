"""Score document quality with a convolutional network over overlapping byte chunks."""

from collections.abc import Iterator
from itertools import islice

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from restock.llm.byte_network import (
    ByteConvEncoder,
    Dense,
    add_segment_sums,
    train,
    iter_window_batches,
)
from restock.llm.corpus import fold_index, map_texts, read_corpus_table
from restock.llm.training_sample import StoredSample, store_sample

# Chunks overlap by more than the widest filter, so no byte n-gram is lost at a chunk boundary.
CHUNK_BYTES, CHUNK_STRIDE = 128, 120


class QualityModel:
    """A CNN with 3- and 5-byte filters, per-chunk max pooling, a hidden layer, mean pooling and a sigmoid output.

    Averaging over chunks prevents a single outlier line from dominating the score of a long document.
    """

    def __init__(self, n_filters: int, rng: np.random.Generator) -> None:
        self._filters = ByteConvEncoder(rng, (3, 5), n_filters)
        self._hidden = Dense(rng, self._filters.outputs, self._filters.outputs)
        self._output = Dense(rng, self._filters.outputs, 1)
        # Zero the output weights so that an untrained model always predicts 0.5.
        self._output.weights[0][:] = 0
        self.weights = [
            *self._filters.weights,
            *self._hidden.weights,
            *self._output.weights,
        ]

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        """Return the probability of label 1 for each text."""
        means = np.zeros((len(texts), self._filters.outputs))
        for codes, text_ids, weights in iter_window_batches(
            texts, CHUNK_BYTES, CHUNK_STRIDE
        ):
            add_segment_sums(
                means,
                text_ids,
                np.maximum(self._hidden(self._filters.pooled(codes)), 0)
                * weights[:, None],
            )
        return _sigmoid(self._output(means))[:, 0]

    def gradients(
        self, texts: list[bytes], labels: np.ndarray, sample_weights: np.ndarray
    ) -> list[np.ndarray]:
        """Compute the gradients of the cross-entropy loss, summed over the texts with ``sample_weights``."""
        codes, text_ids, weights = map(
            np.concatenate, zip(*iter_window_batches(texts, CHUNK_BYTES, CHUNK_STRIDE))
        )
        features, backward = self._filters.pooled_for_training(codes)
        hidden = np.maximum(self._hidden(features), 0)
        means = np.zeros((len(texts), hidden.shape[1]))
        add_segment_sums(means, text_ids, hidden * weights[:, None])
        d_logits = (_sigmoid(self._output(means)) - labels[:, None]) * sample_weights[
            :, None
        ]
        d_means, output_grads = self._output.backward(means, d_logits)
        d_features, hidden_grads = self._hidden.backward(
            features, d_means[text_ids] * weights[:, None] * (hidden > 0)
        )
        return [*backward(d_features), *hidden_grads, *output_grads]


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 8000,
    chunks_per_row: int = 6,
    n_filters: int = 16,
    steps: int = 400,
    seed: int = 0,
) -> QualityModel:
    """Train a model to predict ``labels.quality`` from text, using a sample of at most ``max_rows`` documents.

    Each time a training step uses a text, it resamples ``chunks_per_row`` chunks from the full text.

    Only labels 0 and 1 of existing documents are used, and a document with both belongs to both classes. Each
    label has the same sampling quota, and sample weights restore the true class proportions. If there are no
    labels, the model always predicts 0.5.
    """
    valid_labels = labels.filter(col("quality").isin(0, 1)).select(
        "doc_id", col("quality").alias("label")
    )
    sample = store_sample(docs, valid_labels, max_rows, seed)
    rng = np.random.default_rng(seed)
    model = QualityModel(n_filters, rng)
    if len(sample.sizes):
        targets = np.array(sample.labels)[sample.targets]
        sample_weights = (
            sample.counts[sample.targets] / np.bincount(sample.targets)[sample.targets]
        )
        batch_indices = rng.integers(len(targets), size=(steps, 32))
        batches = iter(batch_indices)
        texts = _sample_chunks(sample, batch_indices.ravel(), chunks_per_row, rng)

        def compute_batch_gradients() -> list[np.ndarray]:
            rows = next(batches)
            batch_weights = sample_weights[rows] / sample_weights.mean() / len(rows)
            return model.gradients(
                list(islice(texts, len(rows))), targets[rows], batch_weights
            )

        train(model.weights, compute_batch_gradients, steps, rate=0.01)
    return model


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.3
) -> DataFrame:
    """Return ``doc_id, score, predicted`` for each row, based only on its full text. No shuffle is needed.

    ``predicted`` is 1 when ``score >= threshold``. A null or empty text is scored as one chunk of padding.
    Duplicate rows and rows with a null id are scored like any other, and other columns are ignored.
    """

    def score_batch(texts: list[bytes]) -> Iterator[tuple]:
        return enumerate(model.probabilities(texts).round(6).tolist())

    scored = map_texts(docs.select("doc_id", "text"), score_batch, "score double")
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model trained on four of five folds. ``held_out`` marks the excluded fold."""
    docs = read_corpus_table(spark, data_dir)
    held_out = fold_index(5).eqNullSafe(0)
    model = fit_quality_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def _sample_chunks(
    sample: StoredSample, rows: np.ndarray, max_chunks: int, rng: np.random.Generator
) -> Iterator[bytes]:
    """Yield up to ``max_chunks`` random chunks of each row's text, concatenated in their original order."""
    totals = np.maximum(1, -(-sample.sizes[rows] // CHUNK_STRIDE))
    counts = np.minimum(max_chunks, totals)
    chunk_indices = [
        np.sort(rng.choice(total, count, replace=False))
        for total, count in zip(totals, counts)
    ]
    chunks = iter(
        sample.read(
            np.repeat(rows, counts),
            np.concatenate(chunk_indices) * CHUNK_STRIDE,
            CHUNK_STRIDE,
        )
    )
    for count in counts.tolist():
        yield b"".join(islice(chunks, count))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
