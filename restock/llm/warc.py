"""Write pages as WARC 1.1 archives with revisit records, and read archives with recovery from corrupt data."""

import io
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    format_string,
    greatest,
    length,
    lit,
    octet_length,
    regexp_substr,
    replace,
    sequence,
    sha2,
    split_part,
    struct,
    substring_index,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from restock.llm.corpus import read_corpus_table, row_identity_columns
from restock.llm.groups import with_group_aggregates
from restock.llm.selection import filter_kept_rows
from restock.llm.warc_salvage import ArchiveEntry, recover_records
from restock.session import new_scratch_path, staged
from restock.storage.files import Folder, resolve_arrow_path

ARCHIVED_PAGES_SQL = """
SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, digest AS payload_digest,
       if(payload_bytes >= 100 AND page_id > first_id, 'revisit', 'response') AS record_type,
       if(record_type = 'revisit', first_id, NULL) AS refers_to
FROM (
    SELECT page_id, html, sha256(coalesce(html, '')) AS digest,
           min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_id
    FROM pages
)
"""

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_ENTRY_SCHEMA = (
    "file string, offset long, length long, problem string, "
    "headers map<string, string>, http_head string, payload binary"
)
_BATCH_BYTES, _TASK_BYTES = 4 << 20, 128 << 20


def build_page_records(
    pages: DataFrame, captured_at: datetime, min_revisit_bytes: int = 100
) -> DataFrame:
    """Serialize each row of ``page_id, url, html`` as a binary WARC ``record``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the smallest id gets the response record and
    the rest get revisit records. Null html becomes an empty payload, a null URL becomes ``about:blank``, and
    whitespace in a URL is percent-encoded. Null ids sort last. A duplicate row becomes a revisit of its first
    occurrence. Other columns are ignored.
    """
    # The URL is part of the row key, because the same id may have been captured at two URLs.
    captures = pages.select(
        struct("page_id", "url").alias("doc_id"),
        coalesce("html", lit("")).alias("text"),
    )
    metadata_columns = [
        octet_length("text").alias("size"),
        sha2("text", 256).alias("digest"),
    ]
    metadata = staged(
        captures.select("doc_id", *row_identity_columns(), *metadata_columns)
    )
    sort_key = struct(col("doc_id.page_id").isNull(), "doc_id", "row")
    candidates = metadata.where(col("size") >= min_revisit_bytes)
    grouped = with_group_aggregates(
        candidates, ["digest"], "row", first=(F.min, sort_key)
    )
    dedup_flags = staged(grouped.withColumn("kept", col("row") == col("first.row")))

    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    responses = filter_kept_rows(captures, dedup_flags).select("*", *metadata_columns)
    revisit_headers = {
        "WARC-Profile": lit(_REVISIT_PROFILE),
        "WARC-Refers-To": _record_id(col("first.doc_id")),
        "WARC-Refers-To-Target-URI": _target_uri(col("first.doc_id")),
        "WARC-Refers-To-Date": lit(date),
    }
    revisits = _serialize_records(
        dedup_flags.where(~col("kept")), "revisit", date, lit(""), revisit_headers
    )
    return _serialize_records(responses, "response", date, col("text"), {}).union(
        revisits
    )


def write_archives(records: DataFrame, folder: str, compression_level: int = 3) -> int:
    """Write each partition as a ``.warc.gz`` file with one gzip member per record, and return the record count.

    The folder must be empty or new, and on a file system that ``pyarrow.fs`` can access. Each file is renamed
    into place once complete, and a retried task overwrites it, so executor loss does not create duplicates.
    """
    target = Folder(records.sparkSession, folder)
    if target.names():
        raise FileExistsError(f"{folder} is not empty")
    target.create()
    uri = target.uri

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        (fs, path), task_context, record_count = (
            resolve_arrow_path(uri),
            TaskContext.get(),
            0,
        )
        temp_path = f"{path}/.draft-{task_context.taskAttemptId()}"
        with fs.open_output_stream(temp_path, compression=None) as archive:
            for batch in chain([first_batch], batches):
                for record in batch["record"]:
                    archive.write(
                        zlib.compress(record.as_buffer(), compression_level, wbits=31)
                    )
                record_count += len(batch)
        fs.move(temp_path, f"{path}/part-{task_context.partitionId():06d}.warc.gz")
        yield pa.record_batch({"records": [record_count]})

    return (
        records.select("record")
        .mapInArrow(write_partition, "records long")
        .agg(F.sum("records"))
        .first()[0]
        or 0
    )


def read_archives(
    spark: SparkSession,
    folder: str,
    max_block_bytes: int = 1 << 28,
    range_bytes: int = 2 << 30,
) -> DataFrame:
    """Read all valid records in the folder's ``.warc`` and ``.warc.gz`` files, and the unreadable gaps between them.

    Returns ``file, offset, length, problem, headers, http_head, payload``. A gap has a non-null ``problem``;
    a block larger than ``max_block_bytes`` is also reported as a gap. ``payload`` is the body of an HTTP
    message, or otherwise the whole block. Empty files and folders produce no rows.

    Files are read in splits of ``range_bytes``, which should be several times ``max_block_bytes``. A file
    gzipped as a whole rather than per record is not splittable: set ``range_bytes`` to cover its full size.
    """
    schema = StructType.fromDDL(_ENTRY_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for split in chain.from_iterable(batch.to_pylist() for batch in batches):
            fs, path = resolve_arrow_path(split["path"])
            with io.BufferedReader(fs.open_input_file(path), 1 << 20) as file:
                for entry in recover_records(
                    file, max_block_bytes, split["start"], split["start"] + range_bytes
                ):
                    rows.append(_entry_to_row(split["path"], entry))
                    buffered_bytes += len(entry.block or b"") + entry.length
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    listing = spark.read.load(
        folder,
        "binaryFile",
        pathGlobFilter="*.{warc,warc.gz}",
        recursiveFileLookup=True,
    )
    split_offsets = sequence(
        lit(0), greatest(col("length") - 1, lit(0)), lit(range_bytes)
    )
    splits = listing.select("path", explode(split_offsets).alias("start"))
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        (listing.agg(F.sum("length")).first()[0] or 0) // _TASK_BYTES,
    )
    return splits.repartitionByRange(num_partitions, "path", "start").mapInArrow(
        read_splits, schema
    )


def quarantine_gaps(entries: DataFrame, log_folder: str) -> DataFrame:
    """Append the gaps in ``entries`` to a Parquet log of ``file, offset, length, problem``, and return valid records.

    The entries are materialized first so the archives are read only once. Drop unneeded columns before calling.
    """
    staged_entries = staged(entries)
    is_gap = col("problem").isNotNull()
    staged_entries.where(is_gap).select(
        "file", "offset", "length", "problem"
    ).write.parquet(log_folder, mode="append")
    return staged_entries.where(~is_gap).drop("problem")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to new archives in the shared scratch folder, read them back, and return record metadata."""
    folder = new_scratch_path(spark, "warc")
    pages = read_corpus_table(spark, data_dir, "pages")
    written_count = write_archives(
        build_page_records(pages, datetime.now(UTC)), f"{folder}/archives"
    )

    headers = col("headers")
    payload = col("payload")
    is_revisit = headers["warc-type"] == "revisit"
    declared_bytes = regexp_substr("http_head", lit(r"(?<=Content-Length: )\d+")).cast(
        "long"
    )
    declared_digest = substring_index(headers["warc-payload-digest"], ":", -1)
    entries = read_archives(spark, f"{folder}/archives").select(
        _parse_page_id(headers["warc-record-id"]).alias("page_id"),
        when(is_revisit, declared_bytes)
        .otherwise(length(payload))
        .alias("payload_bytes"),
        when(is_revisit, declared_digest)
        .otherwise(sha2(payload, 256))
        .alias("payload_digest"),
        headers["warc-type"].alias("record_type"),
        _parse_page_id(headers["warc-refers-to"]).alias("refers_to"),
        *("file", "offset", "length", "problem"),
    )
    records = quarantine_gaps(entries, f"{folder}/quarantine")
    if (read_count := records.count()) != written_count:
        raise OSError(
            f"{written_count} records were written, but {read_count} read back; see {folder}/quarantine"
        )
    return records.drop("file", "offset", "length")


def _serialize_records(
    df: DataFrame,
    record_type: str,
    date: str,
    payload: Column,
    extra_headers: dict[str, Column],
) -> DataFrame:
    http_head = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
    headers = {
        "WARC-Type": lit(record_type),
        "WARC-Record-ID": _record_id(col("doc_id"), record_type),
        "WARC-Date": lit(date),
        "WARC-Target-URI": _target_uri(col("doc_id")),
        **extra_headers,
        "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
        "WARC-Block-Digest": concat(lit("sha256:"), sha2("block", 256)),
        "Content-Type": lit("application/http;msgtype=response"),
        "Content-Length": octet_length("block").cast("string"),
    }
    lines = [
        lit("WARC/1.1"),
        *(concat(lit(f"{name}: "), value) for name, value in headers.items()),
    ]
    record = concat_ws("\r\n", *lines, lit(""), "block", lit("\r\n"))
    blocks = df.withColumn("block", concat(format_string(http_head, "size"), payload))
    return blocks.select(record.cast("binary").alias("record"))


def _record_id(capture: Column, record_type: str = "response") -> Column:
    return format_string(
        "<urn:page:%s:%x>",
        capture["page_id"],
        xxhash64(capture["url"], "digest", lit(record_type)),
    )


def _parse_page_id(record_id: Column) -> Column:
    return split_part(record_id, lit(":"), lit(3)).try_cast("long")


def _target_uri(capture: Column) -> Column:
    url = coalesce(capture["url"], lit("about:blank"))
    for character in " \t\r\n":
        url = replace(url, lit(character), lit(f"%{ord(character):02X}"))
    return url


def _entry_to_row(file_path: str, entry: ArchiveEntry) -> dict:
    row = {"file": file_path, **entry._asdict(), "payload": entry.block}
    if entry.headers and entry.headers.get("content-type", "").startswith(
        "application/http"
    ):
        http_head, _, row["payload"] = entry.block.partition(b"\r\n\r\n")
        row["http_head"] = http_head.decode("latin-1")
    return row
