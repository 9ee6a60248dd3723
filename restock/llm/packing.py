"""Pack token pieces into fixed-length sequences with little padding, using a non-negative least squares plan."""

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    crc32,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    rpad,
    sort_array,
    struct,
    transform,
    when,
)

from restock.llm.corpus import read_corpus_table, unique_column_name
from restock.llm.packing_plan import PackingPattern, plan_patterns
from restock.llm.tokens import (
    TOKEN_ID_DTYPE,
    Vocabulary,
    tokenize_into_pieces,
    load_word_vocabulary,
)
from restock.operators.ranking import with_row_number
from restock.session import staged

CONTEXT_LENGTH = 2048

_SLOT_COLUMNS = [
    "length",
    "first_rank",
    "last_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
]


def pack_pieces(pieces: DataFrame, window: int = CONTEXT_LENGTH) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within that sequence, both zero-based and without gaps.

    ``pieces`` must have ``doc_id, start, length``, as returned by ``tokenize_into_pieces``; other columns are
    preserved. Only the length histogram is collected to the driver. The resulting plan maps the n-th piece
    of each length to a slot, so each task packs only its own rows. Pieces of equal length are assigned in
    ``doc_id, start`` order, duplicate rows get separate slots, and empty input produces empty output.
    """
    row_id_col = unique_column_name(pieces, "row")
    staged_pieces = staged(
        pieces.drop("sequence_id", "offset").withColumn(
            row_id_col, monotonically_increasing_id()
        )
    )
    # Clamp out-of-range lengths so that the collected histogram is bounded by the window size, even for invalid input.
    clamped_length = least(greatest("length", lit(0)), lit(window + 1))
    patterns = plan_patterns(
        dict(staged_pieces.groupBy(clamped_length).count().collect()), window
    )
    # Each pattern exhausts a length or a combination, so the slot count is also bounded by the window size.
    slots_pdf = pd.DataFrame(
        list(_iter_slots(patterns)), columns=_SLOT_COLUMNS, dtype="int64"
    )
    slots = pieces.sparkSession.createDataFrame(
        slots_pdf, ", ".join(f"{name} long" for name in _SLOT_COLUMNS)
    )

    ranked = with_row_number(
        staged_pieces.select(row_id_col, "doc_id", "start", "length"),
        "rank",
        ["doc_id", "start", row_id_col],
        ["length"],
    )
    assignments = (
        ranked.join(broadcast(slots), "length")
        .where(col("rank").between(col("first_rank"), col("last_rank")))
        .selectExpr(
            row_id_col,
            "first_sequence + (rank - first_rank) div per_sequence AS sequence_id",
            "first_offset + (rank - first_rank) % per_sequence * length AS `offset`",
        )
    )
    return staged_pieces.join(assignments, row_id_col).drop(row_id_col)


def build_sequences(
    packed: DataFrame, pad_id: int, window: int = CONTEXT_LENGTH
) -> DataFrame:
    """Assemble packed pieces into one row per sequence: ``sequence_id``, ``tokens``, ``pieces`` and padded ``ids``.

    Each sequence is padded to ``window`` unless its length is already a power of two.
    """
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "start", "length", "ids"))
    )
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("tokens"), sorted_pieces.alias("parts")
    )
    token_ids = aggregate(
        "parts.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    padded_length = (
        when(bit_count("tokens") == 1, col("tokens")).otherwise(window).cast("int")
    )
    padding = lit(np.array([pad_id], TOKEN_ID_DTYPE).tobytes())
    return sequences.select(
        "sequence_id",
        "tokens",
        transform("parts", lambda piece: piece.dropFields("ids")).alias("pieces"),
        rpad(token_ids, padded_length * TOKEN_ID_DTYPE.itemsize, padding).alias("ids"),
    )


def build_packing_manifest(
    docs: DataFrame, vocabulary: Vocabulary, window: int = CONTEXT_LENGTH
) -> DataFrame:
    """Return the sequence and offset of every document piece, with a checksum in place of its token ids."""
    pieces = tokenize_into_pieces(docs, vocabulary, window)
    checksummed_pieces = pieces.select(
        "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return pack_pieces(checksummed_pieces, window)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 2,048 tokens and return the manifest."""
    return build_packing_manifest(
        read_corpus_table(spark, data_dir), load_word_vocabulary()
    )


def _iter_slots(patterns: Iterable[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield a ``_SLOT_COLUMNS`` row per pattern and piece length, mapping a 1-based rank range to sequence positions."""
    assigned_counts, sequence_id = Counter(), 0
    for length_counts, repeats in patterns:
        offset = 0
        for length, count in length_counts.items():
            yield length, assigned_counts[length] + 1, assigned_counts[
                length
            ] + count * repeats, count, sequence_id, offset
            assigned_counts[length] += count * repeats
            offset += count * length
        sequence_id += repeats
