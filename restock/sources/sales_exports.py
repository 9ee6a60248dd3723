"""Parse raw CSV exports of the sales register into typed sales rows.

Each export is a Latin-1 file stored as a single binary value. Column order varies by file, and
rejected records must be reported by record number. Spark's CSV reader supports neither, so the files are
parsed with regular expressions, which keeps the work in the JVM.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    decode,
    expr,
    length,
    lit,
    posexplode_outer,
    raise_error,
    regexp_extract,
    regexp_extract_all,
    replace,
    sha2,
    split,
    transform,
    trim,
    when,
    xxhash64,
)
from pyspark.sql.types import DoubleType, StructField, TimestampNTZType

from restock.functions.text import normalized_header, parse_day_first, parse_number
from restock.schemas import SALE
from restock.session import with_computed

# Required CSV header for each sales column. Headers must match exactly.
REQUIRED_HEADERS = {
    "item_code": "Item Code",
    "invoice": "Invoice",
    "posting_date": "Posting Date",
    "customer_group": "Customer Group",
    "customer": "Customer",
    "mode_of_payment": "Mode Of Payment",
    "company": "Company",
    "stock_qty": "Stock Qty",
    "rate": "Rate",
    "amount": "Amount",
    "vat_5_rate": "VAT 5% Rate",
    "vat_5_amount": "VAT 5% Amount",
    "total_tax": "Total Tax",
    "total_other_charges": "Total Other Charges",
    "total": "Total",
}

_ENCODING = "ISO-8859-1"
_PARSERS = {TimestampNTZType(): parse_day_first, DoubleType(): parse_number}
_ERROR_COLUMNS = ["reason", "column_name", "raw_value"]

# Possessive quantifiers prevent backtracking, so long fields cannot overflow the stack.
_FIELD = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n))*+'
_LINE_END = r"\r?\n|\z"
_LINE_WITHOUT_QUOTES = rf'[^"\r\n]++(?={_LINE_END})'
_RECORD = rf"{_LINE_WITHOUT_QUOTES}|(?!{_LINE_END}){_FIELD}(?:,{_FIELD})*+"
_CHUNK_RECORDS = 256
_CHUNK = rf"(?:(?:{_RECORD})(?:\r?\n)*+){{1,{_CHUNK_RECORDS}}}+"


def read_export_files(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files from a directory or glob pattern into the ``sales_exports`` schema."""
    return _files_to_exports(spark.read.load(path, format="binaryFile"))


def stream_export_files(
    spark: SparkSession, path: str, files_per_batch: int
) -> DataFrame:
    """Stream CSV files into the ``sales_exports`` schema, processing each file once."""
    reader = spark.readStream.schema(
        "path string, modificationTime timestamp, length long, content binary"
    )
    return _files_to_exports(
        reader.load(path, format="binaryFile", maxFilesPerTrigger=files_per_batch)
    )


def read_register(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Read typed sales rows from CSV files of any size with a common header, such as a full register dump.

    Spark's CSV reader splits large files across tasks unless ``multiline`` is set to allow quoted line breaks.
    It provides no record numbers for quarantining, so an invalid record fails the read.
    """
    csv_options = {"encoding": _ENCODING, "escape": '"', "multiLine": multiline}
    raw_df = spark.read.csv(
        path, header=True, enforceSchema=False, mode="FAILFAST", **csv_options
    )
    missing = [
        header for header in REQUIRED_HEADERS.values() if header not in raw_df.columns
    ]
    if missing:
        raise ValueError(f"{path} lacks the headers {missing}")

    def parse_field(field: StructField) -> Column:
        text = col(REQUIRED_HEADERS[field.name])
        if field.dataType not in _PARSERS:
            return text.alias(field.name)
        parse_error = when(
            trim(text) != "",
            raise_error(concat(lit(f"unreadable {field.name}: "), text)),
        )
        return coalesce(_PARSERS[field.dataType](text), parse_error).alias(field.name)

    modified_at = col("_metadata.file_modification_time").cast("timestamp_ntz")
    return raw_df.select(*map(parse_field, SALE), modified_at.alias("entered_at"))


def deduplicate_exports(exports: DataFrame) -> DataFrame:
    """Deduplicate exports by content, returning each SHA-256 ``digest`` with its lowest ``export_id``.

    Only digests are shuffled, so duplicates of a large file add little shuffle cost.
    """
    return exports.groupBy(sha2("csv_bytes", 256).alias("digest")).agg(
        F.min("export_id").alias("export_id")
    )


def parse_export_headers(exports: DataFrame) -> DataFrame:
    """Return one row per header field of each file, with its normalized name and a name collision flag."""
    fields = _with_header(exports).select(
        "export_id", posexplode_outer("header").alias("position", "raw_name")
    )
    headers = fields.filter("position IS NOT NULL").select(
        "export_id",
        (col("position") + 1).alias("column_no"),
        "raw_name",
        normalized_header("raw_name").alias("normalized_name"),
        col("raw_name").isin(*REQUIRED_HEADERS.values()).alias("required"),
    )
    return headers.withColumn(
        "collides",
        count("*").over(Window.partitionBy("export_id", "normalized_name")) > 1,
    )


def parse_export_records(exports: DataFrame) -> DataFrame:
    """Return the required fields as strings for every record whose field count matches its header."""
    return (
        _parse_text_records(exports)
        .filter("aligned")
        .select("export_id", "record_no", *SALE.names)
    )


def validate_records(exports: DataFrame) -> DataFrame:
    """Return every record with typed fields and, if invalid, its first validation failure in ``reason``.

    A file missing a required header yields a single rejected row with ``record_no`` 0.
    """
    parsed = {
        field.name: _PARSERS[field.dataType](col(field.name))
        for field in SALE
        if field.dataType in _PARSERS
    }
    error_cases = " ".join(
        f"WHEN typed_{name} IS NULL AND trim({name}) != '' THEN '{name}'"
        for name in parsed
    )
    raw_value_cases = " ".join(f"WHEN '{name}' THEN {name}" for name in parsed)
    records = (
        _parse_text_records(exports)
        .withColumns({f"typed_{name}": value for name, value in parsed.items()})
        .transform(
            with_computed,
            "bad_column",
            expr(f"CASE WHEN NOT aligned THEN NULL {error_cases} END"),
        )
    )
    return records.selectExpr(
        "export_id",
        "record_no",
        *(f"typed_{name} AS {name}" if name in parsed else name for name in SALE.names),
        "exported_at AS entered_at",
        """CASE
            WHEN record_no = 0 THEN 'missing_header'
            WHEN NOT aligned THEN 'field_count'
            WHEN bad_column = 'posting_date' THEN 'bad_date'
            WHEN bad_column IS NOT NULL THEN 'bad_number'
        END AS reason""",
        "coalesce(missing_column, bad_column) AS column_name",
        f"CASE bad_column {raw_value_cases} END AS raw_value",
    )


def get_valid_records(validated_df: DataFrame) -> DataFrame:
    """Return the valid sales rows from ``validate_records``. A row's ``entered_at`` is its file's export time."""
    return validated_df.filter("reason IS NULL").drop(*_ERROR_COLUMNS)


def get_rejected_records(validated_df: DataFrame) -> DataFrame:
    """Return the rejected files and records from ``validate_records``, each with its reason."""
    return validated_df.filter("reason IS NOT NULL").select(
        "export_id", "record_no", *_ERROR_COLUMNS
    )


def _files_to_exports(files: DataFrame) -> DataFrame:
    return files.select(
        xxhash64("path").alias("export_id"),
        col("path").alias("file_name"),
        col("modificationTime").cast("timestamp_ntz").alias("exported_at"),
        col("content").alias("csv_bytes"),
    )


def _parse_text_records(exports: DataFrame) -> DataFrame:
    """Parse each record's required fields as strings. ``aligned`` is true if its field count matches the header."""
    positions = ", ".join(
        f"int(array_position(header, '{header}')) - 1"
        for header in REQUIRED_HEADERS.values()
    )
    missing_cases = " ".join(
        f"WHEN places[{index}] < 0 THEN '{name}'"
        for index, name in enumerate(REQUIRED_HEADERS)
    )
    file_cols = ["export_id", "exported_at", "missing_column"]
    chunks = when(
        col("missing_column").isNull(), regexp_extract_all("text", lit(_CHUNK), 0)
    )
    records = (
        _with_header(exports)
        .selectExpr("*", f"array({positions}) AS places", "array_size(header) AS width")
        .selectExpr("*", f"CASE {missing_cases} END AS missing_column")
        .select(
            *file_cols,
            "places",
            "width",
            posexplode_outer(chunks).alias("chunk_no", "chunk"),
        )
        # The task that reads a file only splits it into chunks. Rebalance them to parallelize the parsing.
        .hint("rebalance", "export_id", "chunk_no")
        .select(
            "*",
            posexplode_outer(regexp_extract_all("chunk", lit(_RECORD), 0)).alias(
                "position", "record"
            ),
        )
        .selectExpr("*", f"chunk_no * {_CHUNK_RECORDS}L + position AS record_no")
        .filter("record_no IS DISTINCT FROM 0")
        .transform(with_computed, "fields", _split_fields(col("record")))
    )
    return records.selectExpr(
        *file_cols,
        "coalesce(record_no, 0) AS record_no",
        "array_size(fields) = width AS aligned",
        *(
            f"nullif(get(fields, get(places, {index})), '') AS {name}"
            for index, name in enumerate(REQUIRED_HEADERS)
        ),
    )


def _with_header(exports: DataFrame) -> DataFrame:
    """Add each file's decoded ``text`` and its ``header`` fields (an empty array for an empty file)."""
    first_record = col("first_record")
    return (
        exports.withColumn("text", decode("csv_bytes", _ENCODING))
        .withColumn("first_record", regexp_extract("text", _RECORD, 0))
        .withColumn(
            "header",
            when(first_record != "", _split_fields(first_record)).otherwise(array()),
        )
    )


def _split_fields(record: Column) -> Column:
    quoted_fields = regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD})"), 1)
    return when(record.contains('"'), transform(quoted_fields, _unquote)).otherwise(
        split(record, ",")
    )


def _unquote(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.like('"%"'), unquoted).otherwise(field)
