"""Shared helpers for the text operators: table loading, word splitting and batched text processing with Arrow."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    monotonically_increasing_id,
    regexp_count,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# The six ASCII whitespace characters that delimit words, matching Python's ``bytes.split``.
WHITESPACE = " \t\n\v\f\r"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]"

_ARROW_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read all columns of ``<data_dir>/<table_name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def text_or_empty() -> Column:
    return coalesce(col("text"), lit(""))


def word_count(text: Column) -> Column:
    return regexp_count(text, lit(f"{NON_WHITESPACE_PATTERN}+")).cast("long")


def row_key() -> Column:
    """Build the key for joining results back to input rows. Unlike ``doc_id``, it handles null or duplicate ids."""
    # Keep the hash nullable to match the materialized schema. Otherwise a join would cast the key and reshuffle.
    return struct(
        "doc_id", when(col("text").isNotNull(), xxhash64("text")).alias("text_hash")
    )


def row_identity_columns() -> list[Column]:
    """Return ``row_key`` and a ``row`` id that is unique even for duplicate rows. Materialize them before use."""
    return [row_key().alias("row_key"), monotonically_increasing_id().alias("row")]


def fold_index(num_folds: int) -> Column:
    """Assign a zero-based fold from the CRC32 of ``doc_id``, so other systems can reproduce the split."""
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def replace_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace the ``text`` column and update ``n_chars``, if present, for rows whose text changed."""
    updates = {"text": text}
    if "n_chars" in docs.columns:
        length = F.length(text).cast(docs.schema["n_chars"].dataType)
        updates["n_chars"] = when(text != col("text"), length).otherwise(col("n_chars"))
    return docs.withColumns(updates)


def map_texts(
    df: DataFrame,
    func: Callable[[list[bytes]], Iterable[tuple]],
    result_ddl: str,
    slice_bytes: int = 2 << 20,
) -> DataFrame:
    """Replace the ``text`` column with the fields computed by ``func``, as declared in ``result_ddl``.

    ``func`` receives about ``slice_bytes`` of complete UTF-8 texts per call, with nulls as empty bytes. It
    yields zero or more tuples per text: the text's index in the list, followed by the field values.

    Spark's default batch of 10,000 texts is held in memory several times during transfer to Python, so
    this sets a byte limit on Arrow batches unless the session already has one.
    """
    if df.sparkSession.conf.get(_ARROW_MAX_BATCH_BYTES_CONF, None) is None:
        df.sparkSession.conf.set(_ARROW_MAX_BATCH_BYTES_CONF, "8m")
    result_schema = StructType.fromDDL(result_ddl)
    passthrough_df = df.drop("text")
    arrow_types = to_arrow_schema(result_schema).types
    output_names = [*passthrough_df.columns, *result_schema.names]

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _release_unused_memory()
        for batch in batches:
            for chunk in _split_batch(batch, slice_bytes):
                if results := list(func(chunk["text"].to_pylist())):
                    row_indices, *values = zip(*results)
                    passthrough_arrays = [
                        column.take(pa.array(row_indices))
                        for column in chunk.drop_columns("text").columns
                    ]
                    yield pa.record_batch(
                        [*passthrough_arrays, *map(pa.array, values, arrow_types)],
                        names=output_names,
                    )
            _release_unused_memory()

    encoded_df = df.withColumn("text", text_or_empty().cast("binary"))
    return encoded_df.mapInArrow(
        process_batches, StructType([*passthrough_df.schema, *result_schema])
    )


def binary_array_from_offsets(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array by slicing ``values`` between consecutive element ``offsets``."""
    byte_offsets = pa.py_buffer((offsets * values.itemsize).astype(np.int64))
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(values)]
    )


def _release_unused_memory() -> None:
    """Release unused Arrow and system allocator memory, so reused Python workers don't retain earlier jobs' peaks."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _split_batch(batch: pa.RecordBatch, target_bytes: int) -> Iterator[pa.RecordBatch]:
    cumulative_bytes = np.cumsum(
        pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64
    )
    boundaries = [
        0,
        *(np.flatnonzero(np.diff(cumulative_bytes // target_bytes)) + 1),
        len(batch),
    ]
    for start, stop in zip(boundaries, boundaries[1:]):
        yield batch.slice(start, stop - start)
