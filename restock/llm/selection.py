"""Select or drop a small subset of rows without shuffling the text of the remaining rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from restock.llm.corpus import row_key, unique_column_name

# Maximum Bloom filter size in 64-bit words (one per row), regardless of input size.
BLOOM_FILTER_WORDS = 1 << 20
# At this many keys per word, the false positive rate is about 5%.
_KEYS_PER_WORD = 10


def split_by_bloom_filter(
    df: DataFrame, keys: DataFrame, key_col: str, n_words: int = BLOOM_FILTER_WORDS
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``key_col`` may occur in ``keys`` and rows where it definitely does not.

    A fixed-size Bloom filter is applied map-side. False positives in the first DataFrame increase as the
    filter fills up, so callers must follow up with an exact join on it.
    """
    word_col = unique_column_name(df, "filter_word")
    bits_col = unique_column_name(df, "filter_bits")
    word_index, mask = _bloom_word_and_mask(
        col(key_col).cast(df.schema[key_col].dataType), n_words
    )
    bloom_filter = keys.groupBy(word_index.alias(word_col)).agg(
        bit_or(mask).alias(bits_col)
    )
    probed = df.join(broadcast(bloom_filter), word_index == col(word_col), "left")
    might_match = coalesce(col(bits_col), lit(0)).bitwiseAND(mask) == mask
    return probed.filter(might_match).drop(word_col, bits_col), probed.filter(
        ~might_match
    ).drop(word_col, bits_col)


def prefilter_by_keys(
    df: DataFrame, keys: DataFrame, key_col: str, n_words: int = BLOOM_FILTER_WORDS
) -> DataFrame:
    """Return rows whose ``key_col`` occurs in the materialised ``keys``, plus a few false positives.

    Falls back to a semi join when there are too many keys for the Bloom filter.
    """
    if keys.count() > _KEYS_PER_WORD * n_words:
        return df.join(keys.select(key_col), key_col, "left_semi")
    return split_by_bloom_filter(df, keys, key_col, n_words)[0]


def filter_kept_rows(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Filter ``docs`` using a materialised ``verdicts`` table of ``doc_id, row_key, kept``.

    Rows without a verdict are kept. If duplicate rows have conflicting verdicts, one copy is kept.
    """
    key_col = unique_column_name(docs, "row_key")
    rejected = verdicts.filter(~col("kept"))
    candidates, unmatched = split_by_bloom_filter(docs, rejected, "doc_id")
    keyed = candidates.withColumn(key_col, row_key())
    rejected_keys = rejected.select(col("row_key").alias(key_col))
    retained = unmatched.unionByName(
        keyed.join(rejected_keys, key_col, "left_anti").drop(key_col)
    )
    conflicts = (
        verdicts.filter("kept")
        .select(col("row_key").alias(key_col))
        .join(rejected_keys, key_col, "left_semi")
    )
    if conflicts.isEmpty():
        return retained
    return retained.unionByName(
        keyed.dropDuplicates([key_col])
        .join(conflicts, key_col, "left_semi")
        .drop(key_col)
    )


def _bloom_word_and_mask(key: Column, n_words: int) -> tuple[Column, Column]:
    """Return a key's Bloom filter word index and the mask of its three bits within that word."""
    key_hash = xxhash64(key)
    bit1, bit2, bit3 = (
        call_function(
            "shiftleft",
            lit(1).cast("long"),
            shiftright(key_hash, shift).bitwiseAND(63).cast("int"),
        )
        for shift in (40, 46, 52)
    )
    return pmod(key_hash, lit(n_words)), bit1.bitwiseOR(bit2).bitwiseOR(bit3)
