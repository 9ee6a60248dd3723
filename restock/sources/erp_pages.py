"""Parse raw responses from the ERP's paginated API into records.

A pull paginates through a resource from offset 0 to the first empty page. Responses can be invalid, duplicated
or missing, so a pull is complete only if it has a valid page at every offset up to an empty one.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    desc,
    expr,
    from_json,
    get,
    lit,
    max_by,
    posexplode_outer,
    row_number,
    schema_of_variant,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType, StructType

from restock import schemas
from restock.session import checkpoint_dataframe, staged, with_computed

PAGE_SIZE = 500

# Pages are joined to their pull in offset buckets of this many records, to avoid join skew on large pulls.
_OFFSET_BUCKET_SIZE = 10_000 * PAGE_SIZE

_PULL_KEYS = ["resource", "pull_id"]
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged",
}


@dataclass(frozen=True)
class Resource:
    """An ERP record type: its API name, its schema of string and numeric fields, and its key columns.

    The first key column must be non-null. In the other key columns, null is a valid value.
    """

    name: str
    schema: StructType
    keys: tuple[str, ...]


ITEMS = Resource("Item", schemas.ITEM, ("item_code",))
BINS = Resource("Bin", schemas.BIN, ("item_code", "warehouse"))


def with_record_count(responses: DataFrame) -> DataFrame:
    """Add ``record_count``, which is null unless the body is a JSON object with a ``data`` array."""
    return responses.withColumn("record_count", array_size(_parse_data_array("string")))


class PaginatedPulls:
    """Groups responses by pull and finds each pull's stop offset, the first page offset without records.

    The stop offset is either 0 or one page after some response, so each response also generates those two
    candidate offsets (``slot``). The lowest candidate without records is then found using only aggregations.

    Args:
        responses: One row per response, with its ``record_count``.

    Attributes:
        stops: One row per pull, with its response counts, stop offset and whether it ends on an empty page.
        counted: The valid response with the highest id at each offset before the stop offset.
    """

    def __init__(self, responses: DataFrame) -> None:
        offsets = checkpoint_dataframe(_build_page_offsets(responses))
        is_page_boundary = f"slot >= 0 AND slot % {PAGE_SIZE} = 0"
        no_records_filter = (
            f"FILTER (WHERE {is_page_boundary} AND coalesce(record_count, 0) = 0)"
        )
        self.stops = offsets.groupBy(*_PULL_KEYS).agg(
            expr("sum(responses) AS responses"),
            expr("sum(bad_responses) AS bad_responses"),
            expr(f"min(slot) {no_records_filter} AS stop_offset"),
            expr(
                f"min_by(record_count IS NOT NULL, slot) {no_records_filter} AS complete"
            ),
        )
        bucket_expr = (
            f"explode(sequence(0, stop_offset div {_OFFSET_BUCKET_SIZE})) AS stretch"
        )
        offset_buckets = self.stops.selectExpr(
            *_PULL_KEYS, "stop_offset", "complete", bucket_expr
        )
        pages = offsets.filter(is_page_boundary).selectExpr(
            "*", f"slot div {_OFFSET_BUCKET_SIZE} AS stretch"
        )
        self.counted = pages.join(offset_buckets, [*_PULL_KEYS, "stretch"]).filter(
            "slot < stop_offset"
        )

    def audit(self) -> DataFrame:
        """Return ``stops`` with the total number of records in each pull's ``counted`` pages."""
        record_counts = self.counted.groupBy(*_PULL_KEYS).agg(
            F.sum("record_count").alias("record_count")
        )
        audit_df = self.stops.join(record_counts, _PULL_KEYS, "left").fillna(
            {"record_count": 0}
        )
        return audit_df.select(
            *_PULL_KEYS,
            "responses",
            "bad_responses",
            "stop_offset",
            "record_count",
            "complete",
        )

    def trusted(self, records: DataFrame) -> DataFrame:
        """Filter ``parse_pages`` output to the records from the ``counted`` responses of complete pulls.

        The excluded response ids, usually few, are materialized first. Spark then knows their size when it
        plans the anti join, and shuffles the records only if there are too many ids to broadcast.
        """
        records = records.dropna(subset=["response_id", "record_no"])
        page_ids = records.filter("record_no = 1").select("response_id")
        excluded_ids = page_ids.join(
            self.counted.filter("complete").select("response_id"),
            "response_id",
            "left_anti",
        )
        return records.join(staged(excluded_ids), "response_id", "left_anti")


def parse_pages(responses: DataFrame, schema: StructType) -> DataFrame:
    """Explode each ``body`` into records, with their ``record_no`` in the page and the page's ``record_count``.

    An empty response yields one row with a null ``record_no``; an invalid one also has a null ``record_count``.
    Fields that are missing or whose JSON type does not match ``schema`` are null.
    """
    string_cols = {field.name for field in schema if field.dataType == StringType()}

    def parse_element(element: Column) -> Column:
        raw = from_json(element, ", ".join(f"{name} variant" for name in schema.names))
        return struct(
            *(
                (raw[name] if name in string_cols else _number(raw[name])).alias(name)
                for name in schema.names
            )
        )

    # Parse string fields as variants first, because the JSON reader would coerce numbers to strings.
    record_type = ", ".join(
        f"{name}: {'variant' if name in string_cols else 'double'}"
        for name in schema.names
    )
    # A single type mismatch fails the whole page, so fall back to parsing each element separately.
    data = coalesce(
        _parse_data_array(f"struct<{record_type}>"),
        transform(_parse_data_array("string"), parse_element),
    )
    passthrough_cols = responses.drop("body").columns
    pages = with_computed(responses, "data", data).withColumn(
        "record_count", array_size("data")
    )
    return (
        pages.select(
            *passthrough_cols,
            "record_count",
            posexplode_outer("data").alias("position", "record"),
        )
        .selectExpr(
            *passthrough_cols, "record_count", "position + 1L AS record_no", "record.*"
        )
        .withColumns({name: _variant_to_string(col(name)) for name in string_cols})
    )


def explode_page_records(responses: DataFrame, schema: StructType) -> DataFrame:
    """Return one row per record of each valid response, with its ``record_no`` in the page."""
    records = parse_pages(responses, schema).filter("record_no IS NOT NULL")
    return records.select("response_id", "limit_start", "record_no", *schema.names)


def get_latest_records(records: DataFrame, resource: Resource) -> DataFrame:
    """Return the latest full record per key with its ``response_id``, breaking ties by highest ``record_no``.

    ``records`` is ``parse_pages`` output. Streaming input requires an aggregation. Batch input uses a window
    rank, which shuffles smaller rows and also deduplicates within each task before the shuffle.
    """
    value_cols = [name for name in resource.schema.names if name not in resource.keys]
    records = records.filter(col(resource.keys[0]).isNotNull())
    if records.isStreaming:
        latest = max_by(
            struct(*value_cols, "response_id"), struct("response_id", "record_no")
        )
        return (
            records.groupBy(*resource.keys)
            .agg(latest.alias("newest"))
            .select(*resource.keys, "newest.*")
        )
    window = Window.partitionBy(*resource.keys).orderBy(
        desc("response_id"), desc("record_no")
    )
    ranked = records.withColumn("rank", row_number().over(window))
    return ranked.filter("rank = 1").select(*resource.keys, *value_cols, "response_id")


def _build_page_offsets(responses: DataFrame) -> DataFrame:
    """Return one row per pull and observed or expected offset, with response counts and the latest valid response."""
    offsets_expr = f"explode(array_distinct(array(0, limit_start, try_add(limit_start, {PAGE_SIZE})))) AS slot"
    matches_offset = "slot = limit_start"
    is_valid = f"{matches_offset} AND record_count IS NOT NULL"
    return (
        responses.selectExpr("*", offsets_expr)
        .groupBy(*_PULL_KEYS, "slot")
        .agg(
            expr(f"count_if({matches_offset}) AS responses"),
            expr(f"count_if({matches_offset}) - count_if({is_valid}) AS bad_responses"),
            expr(f"max(response_id) FILTER (WHERE {is_valid}) AS response_id"),
            expr(
                f"max_by(record_count, response_id) FILTER (WHERE {is_valid}) AS record_count"
            ),
        )
    )


def _parse_data_array(element_type: str) -> Column:
    """Parse the body's ``data`` array, returning null on malformed JSON or an element type mismatch.

    The JSON reader ignores trailing content after the first value. To detect it, the body is wrapped in
    an envelope and accepted only if the end marker immediately follows it. The marker is a hash of
    the body, so the body cannot contain it.
    """
    end_marker = xxhash64("body").cast("string")
    envelope = concat(
        lit('{"parts":['), "body", lit(',{"end_mark":"'), end_marker, lit('"}]}')
    )
    schema = f"parts array<struct<data: array<{element_type}>, end_mark: string>>, damaged string"

    def extract_data(parsed: Column) -> Column:
        is_valid = parsed["damaged"].isNull() & (
            get(parsed["parts"], 1)["end_mark"] == end_marker
        )
        return when(is_valid, parsed["parts"][0]["data"])

    # Bind the result to a lambda variable so that the JSON is parsed only once.
    return transform(
        array(from_json(envelope, schema, _STRICT_JSON_OPTIONS)), extract_data
    )[0]


def _variant_to_string(variant: Column) -> Column:
    """Return a JSON string's value, otherwise null. Only strings cast to binary, so this is the cheapest type check."""
    return variant.try_cast("binary").cast("string")


def _number(variant: Column) -> Column:
    return when(
        ~schema_of_variant(variant).isin("STRING", "BOOLEAN"),
        variant.try_cast("double"),
    )
