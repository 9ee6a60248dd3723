"""Rule-based licence detection using only built-in Spark functions: a single pass with no shuffle or Python UDFs."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    coalesce,
    col,
    concat_ws,
    get,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    replace,
    rpad,
    split,
    substring_index,
    transform,
    trim,
    when,
)

from restock.llm.corpus import read_corpus_table
from restock.llm.licence_rules import (
    CATEGORIES,
    LICENCE_KEYWORDS,
    OTHER_GRANT,
    RULES,
    SENTENCE_PATTERNS,
    LicenceRule,
)

# Split on terminal punctuation (except in "v."), a colon (unless it introduces a licence name) or a blank line.
# A single line break is not a boundary, because licence texts are often hard-wrapped.
_SENTENCE_END_PATTERN = (
    r"""[.!?](?<!\bv\.)["')]*\s|:(?<!licen[cs]e:)(?<!identifier:)\s|\n[\s#*/;-]*\n"""
)
_UNKNOWN_SENTENCE_ID = "?"


def scan_licences(
    docs: DataFrame,
    sentence_patterns: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[LicenceRule] = RULES,
    cues: Sequence[str] | None = None,
) -> DataFrame:
    """Detect the licences declared anywhere in each text.

    Each sentence is normalised and mapped to the ids of the ``sentence_patterns`` it matches. The ``rules``
    are then applied in order to that sequence of ids. Licences use SPDX names, including the version if
    the text specifies one. A grant that does not fully match any rule is reported as ``Unknown``.

    ``cues`` are prefilter keywords used only for speed: sentences without one are skipped, so every possible
    match must contain one. The built-in patterns default to ``LICENCE_KEYWORDS``. With custom
    ``sentence_patterns`` and no ``cues``, the prefilter is disabled.

    Returns ``doc_id, licence, category`` (for the most restrictive licence, with ties going to the last by
    name), ``licences`` and ``sentence_ids`` (both in text order). A text that is null, empty or declares no
    licence gets a null ``licence``, the category ``none`` and empty ``licences``. Rows are scanned
    independently, including duplicates and rows with a null id. Other columns are ignored.
    """
    if cues is None and sentence_patterns == SENTENCE_PATTERNS:
        cues = LICENCE_KEYWORDS

    def contains_keyword(text: Column) -> Column:
        return (
            reduce(or_, (text.contains(keyword) for keyword in cues))
            if cues
            else lit(True)
        )

    sentences = F.filter(
        split("text", _SENTENCE_END_PATTERN),
        lambda sentence: sentence.rlike(r"\p{L}{2}"),
    )
    normalised = transform(
        sentences,
        lambda sentence: when(
            contains_keyword(sentence), _normalise_sentence(sentence)
        ),
    )
    sentence_ids = transform(
        normalised,
        lambda sentence: when(sentence.isNull(), _UNKNOWN_SENTENCE_ID).otherwise(
            _match_sentence_ids(sentence, sentence_patterns)
        ),
    )
    sequence = when(
        contains_keyword(col("text")), array_join(sentence_ids, " ")
    ).otherwise("")
    # Each rule match is encoded in the sequence as "=<category index>:<licence>".
    matches = regexp_extract_all(
        reduce(_apply_rule, rules, col("sequence")), lit(r"=(\S+)")
    )
    most_restrictive = array_max("matches")
    category = get(
        lit(CATEGORIES), substring_index(most_restrictive, ":", 1).cast("int")
    )
    return (
        docs.select("doc_id", lower("text").alias("text"))
        .select("doc_id", sequence.alias("sequence"))
        .withColumn("matches", array_distinct(matches))
        .select(
            "doc_id",
            substring_index(most_restrictive, ":", -1).alias("licence"),
            coalesce(category, lit("none")).alias("category"),
            transform("matches", lambda match: substring_index(match, ":", -1)).alias(
                "licences"
            ),
            regexp_extract_all("sequence", lit(r"(\w\S*)")).alias("sentence_ids"),
        )
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences of every document in the corpus."""
    return scan_licences(read_corpus_table(spark, data_dir))


def _normalise_sentence(sentence: Column) -> Column:
    cleaned = regexp_replace(
        replace(sentence, lit("licence"), lit("license")), r"(?<!\d)\.|\.(?!\d)", " "
    )
    return trim(regexp_replace(cleaned, r"[^\p{L}\d.]+", " "))


def _match_sentence_ids(
    sentence: Column, sentence_patterns: Mapping[str, str]
) -> Column:
    """Return the ids of the matching patterns, each suffixed with any captured version, e.g. ``gpl-3.0``."""

    def match_pattern(name: str, pattern: str) -> Column:
        # Append an empty group so that group 1 exists even if the pattern has no capturing group.
        version = regexp_extract(sentence, f"(?:{pattern})()", 1)
        suffix = when(version != "", rpad(version, 3, ".0"))
        return when(sentence.rlike(pattern), concat_ws("-", lit(name), suffix))

    matched_ids = concat_ws(
        " ", *(match_pattern(*item) for item in sentence_patterns.items())
    )
    return coalesce(
        regexp_substr(matched_ids, lit(".+")),
        match_pattern(*OTHER_GRANT),
        lit(_UNKNOWN_SENTENCE_ID),
    )


def _apply_rule(sequence: Column, rule: LicenceRule) -> Column:
    """Replace the rule's sentence ids with its licence.

    After the first required sentence, one unknown sentence is allowed before each subsequent one.
    """
    pattern, seen_required = r"(?<!\S)", False
    for item in rule.sentences.split():
        name = item.removesuffix("?")
        is_optional = item.endswith("?")
        if seen_required:
            pattern += (
                rf"(?:(?: \{_UNKNOWN_SENTENCE_ID})? {name}(?!\S))" + "?" * is_optional
            )
        else:
            pattern += f"(?:{name} )?" if is_optional else rf"{name}((?:-\S+)?)(?!\S)"
            seen_required = not is_optional
    return regexp_replace(
        sequence, pattern, f"={CATEGORIES.index(rule.category)}:{rule.licence}$1"
    )
