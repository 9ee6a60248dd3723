"""Rule-based quality filtering: remove per-host boilerplate lines and reject documents with too little content."""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_distinct,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    exists,
    explode,
    first,
    flatten,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    when,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from restock.llm.corpus import (
    map_texts,
    read_corpus_table,
    row_key,
    unique_column_name,
    replace_text,
)
from restock.session import staged

QUALITY_MEASURES_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), places AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), triples AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER onward || ' ' || lead(word, 2) OVER onward AS triple
    FROM places WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
), repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS covered
    FROM (FROM triples WHERE triple IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, triple) > 1),
         range(3) AS steps(step)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(covered, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN repeats USING (doc_id)
"""

_SYMBOLS = b"#*$%&|<>"
_DIGITS_TO_ZERO = bytes.maketrans(b"123456789", b"000000000")
_METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]
_LINES_SCHEMA = "lines array<struct<place: int, hash: long, words: int>>"
_SKETCH_BYTES = 256
# Documents containing a line are compared in shards of about this size, to avoid skew from very common lines.
_DOCUMENTS_PER_SHARD = 100


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for per-document checks, boilerplate detection and content loss after cleaning."""

    min_words: int = 50
    # Maximum percentage of a text's words that are part of a repeated word trigram.
    max_repeat_percent: int = 50
    # A line is removed when its document frequency within a host exceeds both this count and this fraction.
    max_line_documents: int = 5
    max_line_share: float = 0.01
    # A document is rejected if more than this percentage of its words is removed.
    max_removed_percent: int = 50
    # A line in more of a host's documents than this is always removed. Raise it for max_line_share to take effect.
    always_remove_above: int = 5


def evaluate_documents(
    docs: DataFrame,
    host: Column | str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Compute each document's quality metrics, find its boilerplate lines, and decide whether to keep it.

    Lines are compared after lowercasing, collapsing whitespace and replacing digits with 0. Documents with the
    same lines count once, as do near-duplicates (two thirds of their word bigrams in common, estimated by MinHash),
    so that duplicated documents are not mistaken for boilerplate.

    Returns one row per input row: ``doc_id``, the metrics ``n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words``, then ``base_failed`` (too short or too repetitive), ``kept``, ``removed_words``,
    ``removed_lines`` (zero-based indices) and ``row_key``. A null or empty text has no words and fails.
    Documents with a null host are grouped as one host. Duplicate rows get the same result, other columns are
    ignored, and empty input gives empty output. Texts are shuffled only as hashes.
    """
    schema = ", ".join(
        [*(f"{name} long" for name in _METRIC_COLUMNS), _LINES_SCHEMA, "sketch binary"]
    )
    metrics = staged(
        map_texts(
            docs.select(_row_key_with_host(host).alias("row_key"), "text"),
            _compute_text_metrics,
            schema,
        )
    )
    metrics = metrics.withColumns(
        {"host": col("row_key.host"), "content": xxhash64("lines.hash")}
    )
    lines = metrics.select("row_key", "host", "content", inline("lines"))
    # Both sides of this join are plain scans, which lets Spark split partitions skewed by a very common line.
    removals = (
        lines.join(
            staged(_find_boilerplate_lines(metrics, limits)),
            ["host", "hash"],
            "left_semi",
        )
        .groupBy("row_key")
        .agg(sort_array(collect_set(struct("place", "words"))).alias("removed"))
    )
    n_words = col("n_words")
    removed_words = coalesce(
        aggregate("removed.words", lit(0).cast("long"), lambda acc, x: acc + x), lit(0)
    )
    base_failed = (n_words < limits.min_words) | (
        100 * col("n_repeat_words") > limits.max_repeat_percent * n_words
    )
    exceeds_removal_limit = 100 * removed_words > limits.max_removed_percent * n_words
    return metrics.join(removals, "row_key", "left").select(
        col("row_key.doc_id").alias("doc_id"),
        *_METRIC_COLUMNS,
        base_failed.alias("base_failed"),
        (~base_failed & ~exceeds_removal_limit).alias("kept"),
        removed_words.alias("removed_words"),
        coalesce("removed.place", array()).alias("removed_lines"),
        "row_key",
    )


def clean_documents(
    docs: DataFrame,
    host: Column | str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the rows that pass ``evaluate_documents``, with boilerplate lines removed and all columns preserved."""
    key_col = unique_column_name(docs, "row_key")
    removed_col = unique_column_name(docs, "removed_lines")
    passed = evaluate_documents(docs, host, limits).filter("kept")
    verdicts = passed.select(
        col("row_key").alias(key_col), col("removed_lines").alias(removed_col)
    ).dropDuplicates([key_col])
    clean_lines = F.filter(
        split("text", "\n"), lambda _, index: ~array_contains(removed_col, index)
    )
    text = when(size(removed_col) > 0, array_join(clean_lines, "\n")).otherwise(
        col("text")
    )
    return replace_text(
        docs.join(verdicts, _row_key_with_host(host) == col(key_col)), text
    ).drop(key_col, removed_col)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quality metrics and verdict for every document, using ``source`` as the host."""
    return evaluate_documents(read_corpus_table(spark, data_dir)).drop("row_key")


def _row_key_with_host(host: Column | str) -> Column:
    return row_key().withField("host", xxhash64(host))


def _find_boilerplate_lines(metrics: DataFrame, limits: QualityThresholds) -> DataFrame:
    """Return ``host, hash`` for lines above their host's document frequency limit, counting near-duplicates once."""
    by_content = metrics.groupBy("host", "content")
    distinct_docs = staged(
        by_content.agg(first(array_distinct("lines.hash")).alias("hashes"))
    )
    lines = distinct_docs.select("host", "content", explode("hashes").alias("hash"))
    scaled_limit = greatest(
        lit(limits.max_line_documents), limits.max_line_share * count("*")
    )
    host_limits = distinct_docs.groupBy("host").agg(
        least(scaled_limit, lit(limits.always_remove_above)).alias("allowed")
    )
    counts = lines.groupBy("host", "hash").count()
    frequent_lines = staged(
        counts.filter(
            col("count") > min(limits.max_line_documents, limits.always_remove_above)
        )
    )
    # Join each sketch once per document, then replicate it only for that document's frequent lines.
    lines_by_doc = lines.join(frequent_lines, ["host", "hash"]).groupBy(
        "host", "content"
    )
    line_docs = (
        lines_by_doc.agg(collect_list(struct("hash", "count")).alias("common"))
        .join(by_content.agg(first("sketch").alias("sketch")), ["host", "content"])
        .select("host", "content", "sketch", inline("common"))
    )
    doc_counts = staged(
        _count_dissimilar_documents(line_docs, limits.always_remove_above + 1)
    )
    return (
        doc_counts.join(staged(host_limits), "host")
        .filter(col("unrelated") > col("allowed"))
        .select("host", "hash")
    )


def _count_dissimilar_documents(line_docs: DataFrame, limit: int) -> DataFrame:
    """Count the documents containing each line, up to ``limit``, counting near-duplicates once."""
    shard = pmod("content", ceil(col("count") / _DOCUMENTS_PER_SHARD))
    shards = line_docs.groupBy("host", "hash", shard).agg(
        _deduplicate_sketches(collect_list("sketch"), limit).alias("found")
    )
    merged = _deduplicate_sketches(flatten(collect_list("found")), limit)
    return shards.groupBy("host", "hash").agg(
        greatest(size(merged), F.max(size("found"))).alias("unrelated")
    )


def _deduplicate_sketches(sketches: Column, limit: int) -> Column:
    """Select up to ``limit`` sketches in sorted order, skipping near-duplicates of those already selected."""

    def append_if_distinct(acc: Column, sketch: Column) -> Column:
        should_skip = (size(acc) >= limit) | exists(
            acc, lambda other: _is_near_duplicate(sketch, other)
        )
        return when(should_skip, acc).otherwise(array_append(acc, sketch))

    return aggregate(
        sort_array(sketches), array().cast("array<binary>"), append_if_distinct
    )


def _is_near_duplicate(left: Column, right: Column) -> Column:
    """Check whether two sketches match in at least two thirds of the bins that are non-empty in either."""

    def add_bin_score(acc: Column, position: Column) -> Column:
        left_byte = substring(left, position, 1)
        right_byte = substring(right, position, 1)
        return acc + when(left_byte != right_byte, -2).when(
            left_byte != lit(b"\0"), 1
        ).otherwise(0)

    return aggregate(sequence(lit(1), lit(_SKETCH_BYTES)), lit(0), add_bin_score) >= 0


def _compute_text_metrics(texts: list[bytes]) -> Iterator[tuple]:
    for index, text in enumerate(texts):
        words, lines, distinct_lines = [], [], set()
        for line_index, line in enumerate(text.split(b"\n")):
            if line_words := line.split():
                words += line_words
                distinct_lines.add(line)
                lines.append((line_index, _line_hash(line_words), len(line_words)))
        word_chars = len(b"".join(words).decode(errors="replace"))
        n_symbols = len(text) - len(text.translate(None, _SYMBOLS))
        n_dup_lines = len(lines) - len(distinct_lines)
        yield index, len(
            words
        ), word_chars, n_symbols, n_dup_lines, _count_repeated_words(
            words
        ), lines, _compute_minhash(
            text
        )


def _normalise_text(text: bytes) -> bytes:
    return text.decode(errors="replace").lower().encode().translate(_DIGITS_TO_ZERO)


def _line_hash(words: list[bytes]) -> int:
    return xxh3_64_intdigest(_normalise_text(b" ".join(words))) - (1 << 63)


def _compute_minhash(text: bytes) -> bytes:
    """Compute a one-permutation MinHash of word bigrams. Each bin holds one byte of its minimum hash, or 0 if empty."""
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, _normalise_text(text).split()), np.uint64
    )
    hashes, bins = np.divmod(
        word_hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + word_hashes[1:],
        np.uint64(_SKETCH_BYTES),
    )
    sentinel = np.iinfo(np.uint64).max
    min_hashes = np.full(_SKETCH_BYTES, sentinel, np.uint64)
    np.minimum.at(min_hashes, bins.astype(np.intp), hashes)
    return (
        np.where(min_hashes == sentinel, 0, min_hashes % 255 + 1)
        .astype(np.uint8)
        .tobytes()
    )


def _count_repeated_words(words: list[bytes]) -> int:
    """Count the words covered by a trigram that occurs at least twice."""
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    if len(counts) == len(trigrams):
        return 0
    starts = [start for start, trigram in enumerate(trigrams) if counts[trigram] > 1]
    return 3 + sum(
        min(3, next_start - start) for start, next_start in zip(starts, starts[1:])
    )
