"""From raw documents to packed training sequences: quality filtering, exact and fuzzy dedup, mixing and packing.

Every stage is a function of ``(spark, docs, sf_dir)``. All but the last preserve the input columns.
See the operators in ``restock.llm`` for how nulls, ties and duplicate rows are handled.
"""

from pyspark.sql import DataFrame, SparkSession

from restock.llm import exact_dedup, jaccard_join, mixing, packing, quality_rules
from restock.llm.corpus import read_corpus_table
from restock.llm.tokens import load_word_vocabulary
from restock.session import staged


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines, and drop documents that are short, repetitive or left with too little content."""
    return quality_rules.clean_documents(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (Jaccard threshold 0.8 on five-word shingles)."""
    return jaccard_join.drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of words. Upsampled rows keep their original id."""
    return mixing.apply_mix(docs, mixing.mix_sources(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of every row into sequences of 2,048 tokens."""
    return packing.build_packing_manifest(docs, load_word_vocabulary())


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("source_mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``<sf_dir>/documents.parquet``. Each result is stored as Parquet for the next to read."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir))
    return docs
