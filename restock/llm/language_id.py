"""Language identification with a byte-level convolutional network."""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from restock.llm.byte_network import (
    ByteConvEncoder,
    Dense,
    add_segment_sums,
    train,
    iter_window_batches,
)
from restock.llm.corpus import fold_index, map_texts, read_corpus_table
from restock.llm.training_sample import StoredSample, store_sample

UNDETERMINED = "und"
WINDOW_BYTES = 128

_LETTER_PATTERN = r"\p{L}"
# Train on a mix of crop lengths so that the network also learns to classify texts of only a word or two.
_CROP_BYTES = (12, 24, 48, WINDOW_BYTES)
_BATCH_BYTES = 4096


class LanguageModel:
    """A classifier with 2-, 3- and 5-byte convolutions, max pooling per window and a softmax over ``languages``."""

    def __init__(
        self, languages: list[str], filters: int, rng: np.random.Generator
    ) -> None:
        self.languages = languages
        self._filters = ByteConvEncoder(rng, (2, 3, 5), filters)
        self._output = Dense(rng, self._filters.outputs, len(languages))
        self.weights = [*self._filters.weights, *self._output.weights]

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        """Return one row of language probabilities per text: the mean over its windows, weighted by byte count."""
        totals = np.zeros((len(texts), len(self.languages)))
        for codes, text_indices, window_weights in iter_window_batches(
            texts, WINDOW_BYTES, WINDOW_BYTES
        ):
            add_segment_sums(
                totals,
                text_indices,
                _softmax(self._output(self._filters.pooled(codes)))
                * window_weights[:, None],
            )
        return totals

    def gradients(self, codes: np.ndarray, targets: np.ndarray) -> list[np.ndarray]:
        """Compute the gradients of the mean cross-entropy loss over a batch of windows."""
        features, backward = self._filters.pooled_for_training(codes)
        logit_grads = _softmax(self._output(features))
        logit_grads[np.arange(len(targets)), targets] -= 1
        feature_grads, output_layer_grads = self._output.backward(
            features, logit_grads / len(targets)
        )
        return [*backward(feature_grads), *output_layer_grads]


def fit_language_model(
    docs: DataFrame,
    max_rows: int = 8000,
    *,
    filters: int = 16,
    steps: int = 1200,
    seed: int = 0
) -> LanguageModel:
    """Train a model on ``text`` and ``lang``, using random crops from a sample of at most ``max_rows`` documents.

    ``filters`` is the number of filters per kernel width; increase it for many languages. Rows with no
    label or no letters are ignored. If no rows remain, the model has no languages.
    """
    labels = docs.filter(col("text").rlike(_LETTER_PATTERN)).select(
        "doc_id", col("lang").alias("label")
    )
    sample = store_sample(docs, labels, max_rows, seed)
    rng = np.random.default_rng(seed)
    model = LanguageModel(sample.labels, filters, rng)
    if len(sample.sizes):
        batches = _sample_crops(sample, steps, rng)
        train(model.weights, lambda: model.gradients(*next(batches)), steps, rate=0.02)
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id, lang_pred, score`` for each row, predicted from its full text alone. Requires no shuffle.

    The score is the probability of the predicted language. Texts that are null or have no letters get ``und``
    with score 0, as do all texts if the model has no languages. Ties go to the first language by name.
    Duplicate rows and rows with a null id are scored normally, and other columns are ignored.
    """

    def predict(texts: list[bytes]) -> Iterator[tuple]:
        for index, probs in enumerate(model.probabilities(texts)):
            yield index, model.languages[probs.argmax()], min(
                1.0, round(probs.max(), 5)
            )

    if not model.languages:
        return docs.select(
            "doc_id", lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score")
        )
    texts = docs.select(
        "doc_id", col("text").rlike(_LETTER_PATTERN).alias("has_letter"), "text"
    )
    return map_texts(texts, predict, "lang_pred string, score double").select(
        "doc_id",
        when(col("has_letter"), col("lang_pred"))
        .otherwise(UNDETERMINED)
        .alias("lang_pred"),
        when(col("has_letter"), col("score")).otherwise(0.0).alias("score"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, excluding the ``held_out`` third of the corpus from training."""
    docs = read_corpus_table(spark, data_dir)
    held_out = fold_index(3).eqNullSafe(1)
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def _sample_crops(
    sample: StoredSample, steps: int, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the byte codes and targets of one batch of random crops per step. All crops are read up front."""
    crop_lengths = rng.choice(_CROP_BYTES, steps)
    batch_sizes = _BATCH_BYTES // crop_lengths
    rows = rng.integers(len(sample.sizes), size=batch_sizes.sum())
    row_lengths = np.repeat(crop_lengths, batch_sizes)
    starts = rng.integers(np.maximum(1, sample.sizes[rows] - row_lengths + 1))
    raw_crops = iter(sample.read(rows, starts, row_lengths))
    for length, batch in zip(crop_lengths, np.split(rows, np.cumsum(batch_sizes))):
        # The widest filter spans five bytes, so five trailing zeros are equivalent to padding the full window.
        padded_length = min(length + 5, WINDOW_BYTES)
        crops = b"".join(next(raw_crops).ljust(padded_length, b"\0") for _ in batch)
        yield np.frombuffer(crops, np.uint8).reshape(len(batch), -1), sample.targets[
            batch
        ]


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
