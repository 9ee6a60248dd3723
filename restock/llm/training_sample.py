"""Deterministic, size-bounded sampling of labelled texts for models trained in a single process."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    create_map,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    substring,
    when,
    xxhash64,
)

from restock.llm.corpus import text_or_empty
from restock.session import staged


@dataclass(frozen=True)
class TrainingSample:
    """``texts[i]`` has the label ``labels[targets[i]]``, whose document count before sampling is ``counts[targets[i]]``."""

    texts: list[bytes]
    targets: np.ndarray
    labels: list
    counts: np.ndarray


@dataclass(frozen=True)
class StoredSample:
    """Like ``TrainingSample``, but full texts stay in Spark. Text ``i`` has key ``keys[i]`` and ``sizes[i]`` bytes."""

    texts: DataFrame
    keys: np.ndarray
    sizes: np.ndarray
    targets: np.ndarray
    labels: list
    counts: np.ndarray

    def read(
        self, rows: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int
    ) -> list[bytes]:
        """Read a byte range from the text of each of the ``rows``, truncated at the end of the text."""
        ranges = {
            "key": self.keys[rows],
            "start": starts + 1,
            "length": np.full(len(rows), lengths),
        }
        ranges = self.texts.sparkSession.createDataFrame(
            pa.table({**ranges, "place": np.arange(len(rows))})
        )
        chunk = substring("text", col("start").cast("int"), col("length").cast("int"))
        chunks = self.texts.join(broadcast(ranges), "key").select(
            "place", chunk.alias("piece")
        )
        return [bytes(chunk) for _, chunk in sorted(chunks.collect())]


def store_sample(
    docs: DataFrame, labels: DataFrame, max_rows: int, seed: int
) -> StoredSample:
    """Materialise the full texts of the documents ``draw_sample`` selects, for random access during training."""
    texts, counts = _sample_labelled_texts(docs, labels, max_rows, seed)
    stored = staged(texts.withColumn("key", monotonically_increasing_id()))
    rows = sorted(stored.select("label", "doc_id", "key", F.length("text")).collect())
    label_to_index = {label: index for index, label in enumerate(counts)}
    metadata = np.array(
        [(key, size, label_to_index[label]) for label, _, key, size in rows], np.int64
    ).reshape(-1, 3)
    return StoredSample(
        stored, *metadata.T, list(counts), np.array(list(counts.values()))
    )


def draw_sample(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int,
    n_excerpts: int,
    excerpt_bytes: int,
    seed: int,
) -> TrainingSample:
    """Collect a stratified sample of texts for at most ``max_rows`` ``doc_id, label`` pairs, with equal label quotas.

    A long text is reduced to ``n_excerpts`` excerpts, evenly spaced from start to end. Pairs containing
    a null are dropped, and the rest are deduplicated. The result does not depend on input row order.
    """
    texts, counts = _sample_labelled_texts(docs, labels, max_rows, seed)
    rows = sorted(
        texts.select(
            "label", "doc_id", _extract_excerpts(n_excerpts, excerpt_bytes)
        ).collect()
    )
    label_to_index = {label: index for index, label in enumerate(counts)}
    targets = np.array([label_to_index[label] for label, _, _ in rows], np.int64)
    return TrainingSample(
        [bytes(text) for _, _, text in rows],
        targets,
        list(counts),
        np.array(list(counts.values())),
    )


def _sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_rows: int, seed: int
) -> tuple[DataFrame, dict]:
    """Return the sampled ``label, doc_id, text`` rows and the document count per label before sampling."""
    pairs = labels.select("doc_id", "label").dropna().distinct()
    counts = dict(sorted(pairs.groupBy("label").count().take(max_rows + 1)))
    if len(counts) > max_rows:
        raise ValueError(f"a sample of {max_rows} rows cannot hold every label")
    sampled = (
        _sample_per_label(pairs, counts, max_rows // len(counts), seed)
        if counts
        else pairs.limit(0)
    )
    texts = docs.select("doc_id", text_or_empty().cast("binary").alias("text")).join(
        broadcast(sampled), "doc_id"
    )
    return texts.groupBy("label", "doc_id").agg(F.min("text").alias("text")), counts


def _sample_per_label(
    pairs: DataFrame, counts: dict, quota: int, seed: int
) -> DataFrame:
    """Sample at most ``quota`` pairs per label, downsampling to about that many before a single task ranks them."""
    rand = pmod(xxhash64(lit(seed), "doc_id"), lit(1 << 53)) / (1 << 53)
    rates = create_map(
        *(
            lit(value)
            for label, count in counts.items()
            for value in (label, (quota + 30) / count)
        )
    )
    rank = row_number().over(Window.partitionBy("label").orderBy(rand, "doc_id"))
    return (
        pairs.filter(rand < rates[col("label")])
        .withColumn("rank", rank)
        .filter(col("rank") <= quota)
        .drop("rank")
    )


def _extract_excerpts(n_excerpts: int, length: int) -> Column:
    stride = (F.length("text") - length) / max(1, n_excerpts - 1)
    excerpts = [
        substring("text", (stride * index).cast("int") + 1, length)
        for index in range(n_excerpts)
    ]
    return when(F.length("text") > n_excerpts * length, concat(*excerpts)).otherwise(
        col("text")
    )
