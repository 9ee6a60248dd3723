"""Mix sources to target weights by apportioning fixed-size word blocks with the Sainte-Laguë method.

``mix_sources`` runs three steps: ``compute_source_targets``, ``apportion_blocks`` and ``select_spans``.
Sources, blocks and documents all stay in DataFrames, and ranks and running sums are computed over
balanced partitions, so neither one huge source nor millions of small ones end up in a single task.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    split,
    struct,
    try_divide,
    when,
    xxhash64,
)

from restock.llm.corpus import (
    NON_WHITESPACE_PATTERN,
    WHITESPACE_PATTERN,
    read_corpus_table,
    row_identity_columns,
    row_key,
    text_or_empty,
    unique_column_name,
    replace_text,
    word_count,
)
from restock.operators.ranking import with_row_number, with_running_sums
from restock.session import staged

_QUOTIENTS_PER_ROW = 1024


@dataclass(frozen=True)
class MixSettings:
    """Settings for the size of the mix and its division into blocks and shards."""

    # Size of the mix as a multiple of the total input word count.
    total_share: float = 1.0
    # Maximum number of passes over each source.
    max_epochs: int = 3
    # Words per block, reduced if the lowest-weight source would otherwise get fewer than ``min_blocks``.
    block_words: int = 2048
    min_blocks: int = 100
    blocks_per_shard: int = 1024
    seed: int = 0


@dataclass(frozen=True)
class MixPlan:
    """A planned mix. ``stream`` wraps the source in a struct to make it a null-safe join key."""

    # row_key, row, stream, size: one row per input row.
    documents: DataFrame
    # stream, source_size, weight, cap, target.
    sources: DataFrame
    # stream, block, first_word, last_word, seat, shard: one row per block of the mix.
    blocks: DataFrame
    # row_key, row, stream, size, epoch, start, words, seat, shard: the word range each block takes from a document.
    spans: DataFrame

    def shard_quotas(self) -> DataFrame:
        """Count the blocks per shard and source."""
        return self.blocks.groupBy("shard", col("stream.source").alias("source")).agg(
            count("*").alias("blocks")
        )


def rotating_weights(sources: DataFrame) -> DataFrame:
    """Assign weights 1, 2, 3, 1, ... to the sources in name order, nulls last."""
    ranked = with_row_number(sources, "rank", [asc_nulls_last("source")])
    return ranked.withColumn("weight", (col("rank") - 1) % 3 + 1)


def mix_sources(
    docs: DataFrame,
    weight_fn: Callable[[DataFrame], DataFrame] = rotating_weights,
    settings: MixSettings = MixSettings(),
) -> MixPlan:
    """Plan a mix of ``docs``. ``weight_fn`` adds a ``weight`` column to a DataFrame of ``source, source_size``.

    A null text counts as zero words, and documents with no words are never selected. A null source is
    treated as a regular source. Sources with a null or non-positive weight get no allocation. Duplicate
    rows count as separate documents, ties go to the first source by name, and other columns are ignored.
    Empty input produces an empty mix. The result is deterministic for a given input and seed.
    """
    size = word_count(text_or_empty()).alias("size")
    documents = staged(
        docs.select(*row_identity_columns(), struct("source").alias("stream"), size)
    )
    source_sizes = documents.groupBy(col("stream.source").alias("source")).agg(
        F.sum("size").alias("source_size")
    )
    sources = staged(compute_source_targets(weight_fn(source_sizes), settings))
    blocks, block_words = apportion_blocks(sources, settings)
    return MixPlan(
        documents,
        sources,
        blocks,
        select_spans(documents, blocks, block_words, settings),
    )


def compute_source_targets(
    weighted_sources: DataFrame, settings: MixSettings
) -> DataFrame:
    """Allocate the word budget by weight, redistributing what a source cannot supply within ``max_epochs``.

    This is water-filling: sources are exhausted in order of ``cap / weight``. For each source, assuming all
    earlier ones are exhausted gives a rate in words per unit weight for the rest. The true rate is the largest.
    """
    sources = staged(
        weighted_sources.select(
            struct("source").alias("stream"),
            "source_size",
            greatest(col("weight").cast("double"), lit(0.0)).alias("weight"),
            (col("source_size") * settings.max_epochs).alias("cap"),
        )
    )
    cap, weight = col("cap"), col("weight")
    running_sums = with_running_sums(
        sources.withColumn("all", lit(0)),
        [try_divide(cap, weight).asc_nulls_last(), "stream"],
        ["all"],
        caps=cap,
        weights=weight,
        words=col("source_size"),
    )
    remaining_words = settings.total_share * col("words_total") - (col("caps") - cap)
    remaining_weight = col("weights_total") - (col("weights") - weight)
    words_per_weight = (
        running_sums.filter(weight > 0)
        .agg(F.max(try_divide(remaining_words, remaining_weight)))
        .first()[0]
    )
    return sources.withColumn(
        "target", least(cap.cast("double"), weight * (words_per_weight or 0.0))
    )


def apportion_blocks(
    sources: DataFrame, settings: MixSettings
) -> tuple[DataFrame, int]:
    """Return the blocks of the mix, numbered in allocation order (``seat``), and the block size in words.

    A source's successive blocks have quotients equal to its weight divided by 1, 3, 5, ..., and the highest
    quotients are allocated first. Consecutive seats form a shard, so the mix is proportional at every shard
    boundary. Only the block that exhausts a source can be partial.
    """
    cap = col("cap")
    weight = col("weight")
    target = col("target")
    active_sources = sources.filter(target > 0)
    words_per_weight, min_weight = (
        value or 1.0
        for value in active_sources.agg(F.max(target / weight), F.min(weight)).first()
    )
    block_words = max(
        1,
        min(
            settings.block_words,
            math.floor(words_per_weight * min_weight / settings.min_blocks),
        ),
    )
    available_blocks = ceil(cap / block_words)
    total_blocks = round(
        active_sources.agg(
            F.sum(when(target < cap, target / block_words).otherwise(available_blocks))
        ).first()[0]
        or 0
    )
    # The quotients up to this block index fill the entire allocation, so later blocks can never be selected.
    last_block = (
        least(
            available_blocks,
            ceil(weight * (words_per_weight / block_words + 1 / min_weight)),
        )
        - 1
    )
    quotients = (
        active_sources.withColumn(
            "first_bid", explode(sequence(lit(0), last_block, lit(_QUOTIENTS_PER_ROW)))
        )
        .repartition(
            int(sources.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            "stream",
            "first_bid",
        )
        .withColumn(
            "block",
            _explode_range(
                col("first_bid"),
                least(col("first_bid") + _QUOTIENTS_PER_ROW - 1, last_block),
            ),
        )
        .select(
            "stream",
            "block",
            "cap",
            (weight / (2 * col("block") + 1)).alias("quotient"),
        )
    )
    ranked = with_row_number(
        quotients, "rank", [desc("quotient"), asc_nulls_last("stream.source"), "block"]
    )
    blocks = ranked.filter(col("rank") <= total_blocks).select(
        "stream",
        "block",
        (col("block") * block_words).alias("first_word"),
        (least((col("block") + 1) * block_words, cap) - 1).alias("last_word"),
        (col("rank") - 1).alias("seat"),
        expr(f"(rank - 1) div {settings.blocks_per_shard}").alias("shard"),
    )
    # Materialise the blocks. Otherwise Spark estimates their row count from the sources and broadcasts them.
    return staged(blocks), block_words


def select_spans(
    documents: DataFrame, blocks: DataFrame, block_words: int, settings: MixSettings
) -> DataFrame:
    """Concatenate each source's documents in seeded order, once per epoch, and split them at block boundaries.

    No document repeats until its source has been fully used, and only a source's last document can be truncated.
    """
    order_by = [xxhash64(lit(settings.seed), "row_key"), "row_key", "row"]
    doc_offsets = with_running_sums(
        documents.filter(col("size") > 0), order_by, ["stream"], end=col("size")
    )
    doc_start = col("epoch") * col("end_total") + col("end") - col("size")
    candidate_spans = (
        doc_offsets.withColumn(
            "epoch", _explode_range(lit(0), lit(settings.max_epochs - 1))
        )
        .withColumns({"first": doc_start, "last": doc_start + col("size") - 1})
        .withColumn(
            "block",
            _explode_range(
                expr(f"first div {block_words}"), expr(f"last div {block_words}")
            ),
        )
    )
    span_start = greatest("first", "first_word")
    span_end = least("last", "last_word")
    return candidate_spans.join(blocks, ["stream", "block"]).select(
        "row_key",
        "row",
        "stream",
        "size",
        "epoch",
        (span_start - col("first")).alias("start"),
        (span_end - span_start + 1).alias("words"),
        "seat",
        "shard",
    )


def apply_mix(docs: DataFrame, mix: MixPlan) -> DataFrame:
    """Return each row of ``docs`` as many times as ``mix`` selects it, preserving ids and all columns.

    If the mix selects only a prefix of a document, that copy's text is truncated to the selected words.
    """
    key_col, lengths_col, length_col = (
        unique_column_name(docs, name) for name in ("row_key", "cuts", "cut")
    )
    copies = mix.spans.groupBy("row_key", "row", "stream", "size", "epoch").agg(
        F.sum("words").alias("words")
    )
    length = struct("words", (col("words") < col("size")).alias("short"))
    # The plan distinguishes duplicate rows by a row number that ``docs`` lacks, so deduplicate per source before joining.
    join_key = col("row_key").withField("source", col("stream.source"))
    copy_lengths = (
        copies.groupBy(join_key.alias(key_col), "row")
        .agg(collect_list(length).alias(lengths_col))
        .drop("row")
    )
    distinct_docs = docs.withColumn(
        key_col, row_key().withField("source", col("source"))
    ).dropDuplicates([key_col])
    selected = distinct_docs.join(copy_lengths, key_col).withColumn(
        length_col, explode(lengths_col)
    )
    words_with_whitespace = split(
        "text", f"(?<={NON_WHITESPACE_PATTERN})(?={WHITESPACE_PATTERN})"
    )
    truncated = array_join(
        F.slice(words_with_whitespace, 1, col(length_col)["words"].cast("int")), ""
    )
    return replace_text(
        selected, when(col(length_col)["short"], truncated).otherwise(col("text"))
    ).drop(key_col, lengths_col, length_col)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's selected word count and its source's target for a mix with rotating weights 1, 2, 3."""
    mix = mix_sources(read_corpus_table(spark, data_dir))
    selected_word_counts = mix.spans.groupBy("row").agg(F.sum("words").alias("taken"))
    return (
        mix.documents.join(selected_word_counts, "row", "left")
        .join(mix.sources, "stream")
        .select(
            col("row_key.doc_id").alias("doc_id"),
            "size",
            "source_size",
            "target",
            coalesce("taken", lit(0)).alias("taken"),
            col("stream.source").alias("source"),
        )
    )


def _explode_range(first: Column, last: Column) -> Column:
    return explode(sequence(first, last))
