"""Tests for writing WARC archives and reading intact or corrupt ones. All pages and corruption are synthetic."""

import base64
import gzip
import hashlib
import io
import random
from datetime import UTC, datetime
from functools import partial
from itertools import chain

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from restock.llm import warc, warc_salvage
from restock.llm.warc_salvage import recover_records
from tests.llm.corpora import assert_leading_columns_match_sql, prose

PAGE_SCHEMA = "page_id long, url string, html string, text string, digest string"
CAPTURED_AT = datetime(2026, 1, 2, tzinfo=UTC)
EDGE_CASE_PAGES = [
    (5, "http://a.example/x y\r\nWARC-Type: forged", "é" * 50),
    (-3, None, "é" * 50),
    (6, "http://a.example/", "x" * 99),
    (7, "http://a.example/", "x" * 99),
    (8, "http://a.example/", None),
    (9, "", ""),
    (10, "http://a.example/long", "\r\n\r\nWARC/1.1\r\n" + prose(1, 300_000)),
]


def make_warc_record(record_id: int, block: bytes = b"") -> bytes:
    block = block or prose(record_id, 30).encode()
    digest = base64.b32encode(hashlib.sha1(block).digest())
    header = (
        b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:x:%d>\r\nNote: one\r\n two\r\n"
        % record_id
    )
    return (
        header
        + b"WARC-Block-Digest: sha1:%s\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n"
        % (digest, len(block), block)
    )


def read(data: bytes) -> list:
    entries = list(recover_records(io.BytesIO(data), 10_000))
    boundaries = [0, *(entry.offset + entry.length for entry in entries)]
    assert boundaries == [*(entry.offset for entry in entries), len(data)]
    return entries


def test_round_trip_matches_sql(spark, sample_dir):
    assert_leading_columns_match_sql(
        warc.archived_pages(spark, sample_dir), sample_dir, warc.ARCHIVED_PAGES_SQL
    )


def test_edge_case_pages_round_trip_byte_for_byte(spark, tmp_path):
    pages = [
        *EDGE_CASE_PAGES,
        EDGE_CASE_PAGES[1],
        (None, "http://b.example/", "é" * 50),
    ]
    archive_dir = str(tmp_path / "web archives")
    records = warc.build_page_records(
        spark.createDataFrame(
            [(*page, "extra", "extra") for page in pages], PAGE_SCHEMA
        ),
        CAPTURED_AT,
    )
    assert warc.write_archives(records, archive_dir) == len(pages)
    rows = warc.read_archives(spark, archive_dir).collect()
    keyed_rows = [(row.headers["warc-record-id"].split(":")[2], row) for row in rows]
    responses = {
        int(page_id): row.payload
        for page_id, row in keyed_rows
        if row.headers["warc-type"] == "response"
    }
    assert responses == {
        page_id: (html or "").encode() for page_id, _, html in EDGE_CASE_PAGES[1:]
    }
    [original_id] = [
        row.headers["warc-record-id"]
        for row in rows
        if row.payload == "é".encode() * 50
    ]
    revisits = [
        page_id
        for page_id, row in keyed_rows
        if row.headers.get("warc-refers-to") == original_id
    ]
    assert sorted(revisits) == ["-3", "5", "null"]
    assert all(
        gzip.decompress(path.read_bytes()).startswith(b"WARC/1.1\r\n")
        for path in tmp_path.glob("*/*")
    )
    with pytest.raises(FileExistsError):
        warc.write_archives(records, archive_dir)


@pytest.mark.parametrize("pages", [EDGE_CASE_PAGES, []], ids=["odd", "none"])
def test_round_trip_matches_sql_on_edge_cases_and_empty_input(spark, tmp_path, pages):
    pages_df = spark.createDataFrame(
        [(*page, "extra", "extra") for page in pages], PAGE_SCHEMA
    )
    pq.write_table(pages_df.toArrow(), tmp_path / "pages.parquet")
    assert_leading_columns_match_sql(
        warc.archived_pages(spark, str(tmp_path)),
        str(tmp_path),
        warc.ARCHIVED_PAGES_SQL,
    )


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_corrupt_record_does_not_affect_other_records(pack):
    rng = random.Random(0)
    records = [pack(make_warc_record(record_id)) for record_id in range(4)]
    blocks = [prose(record_id, 30).encode() for record_id in range(4)]
    for _ in range(600):
        index = rng.randrange(4)
        start = rng.randrange(len(records[index]))
        noise = rng.choice(
            [b"", rng.randbytes(3), b"\x1f\x8b\x08", b"WARC/1.0\r\n", bytes(20_000)]
        )
        corrupted = (
            records[index][:start]
            + noise
            + records[index][start + rng.choice([0, 1, 40, 9999]) :]
        )
        entries = read(b"".join([*records[:index], corrupted, *records[index + 1 :]]))
        recovered = [entry.block for entry in entries if not entry.problem]
        assert recovered in (blocks, blocks[:index] + blocks[index + 1 :])


@pytest.mark.parametrize(
    ("damaged", "problem"),
    [
        (b"junk", "no version line"),
        (make_warc_record(1).replace(b"Note:", b"Note"), "malformed header"),
        (
            make_warc_record(1).replace(b"WARC-Type", b"Type"),
            "mandatory header missing",
        ),
        (make_warc_record(1).replace(b"Length: ", b"Length: 999"), "block too large"),
        (
            make_warc_record(1).replace(b"Length: ", b"Length: 1"),
            "block does not end at its stated length",
        ),
        (make_warc_record(1)[:-9] + b"XXXXX\r\n\r\n", "block digest differs"),
        (gzip.compress(make_warc_record(1))[:-8] + bytes(8), "incorrect data check"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_gap_reports_validation_error(damaged, problem):
    first, gap, last = read(
        make_warc_record(0) + damaged + gzip.compress(make_warc_record(2))
    )
    assert problem in gap.problem and gap.length == len(damaged)
    assert (first.headers["note"], last.headers["warc-record-id"]) == (
        "one two",
        "<urn:x:2>",
    )


@pytest.mark.parametrize(
    "pack", [bytes, gzip.compress, partial(gzip.compress, compresslevel=0)]
)
def test_range_reads_match_full_read_with_corruption_and_nested_archives(
    monkeypatch, pack
):
    monkeypatch.setattr(warc_salvage, "_MAX_HEADER_BYTES", 300)
    nested = pack(
        make_warc_record(
            1, make_warc_record(2) + gzip.compress(make_warc_record(3)) + b"end"
        )
    )
    rng = random.Random(0)
    parts = [
        pack(make_warc_record(0)),
        nested,
        nested[:-30],
        pack(make_warc_record(4))[9:],
        bytes(3000),
    ]
    for _ in range(60):
        data, step = b"".join(rng.choices(parts, k=20)), rng.choice(
            [97, len(parts[0]), 1500, 4000]
        )
        ranges = [
            recover_records(io.BytesIO(data), 1000, start, start + step)
            for start in range(0, len(data), step)
        ]
        assert list(chain(*ranges)) == list(recover_records(io.BytesIO(data), 1000))


def test_large_file_is_split_across_tasks(spark, tmp_path):
    data = b"".join(
        gzip.compress(make_warc_record(n))[: None if n % 7 else 60] for n in range(100)
    )
    (tmp_path / "large.warc.gz").write_bytes(data)
    entries = warc.read_archives(spark, str(tmp_path), range_bytes=2000)
    rows = entries.select(
        "offset", "length", "problem", spark_partition_id().alias("task")
    ).collect()
    assert sorted(row[:3] for row in rows) == [entry[:3] for entry in read(data)]
    assert len({row.task for row in rows}) >= min(
        2, spark.sparkContext.defaultParallelism
    )


def test_quarantine_logs_gaps_and_returns_valid_records(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(make_warc_record(0) + make_warc_record(1)[:50])
    (tmp_path / "one-member.warc.gz").write_bytes(
        gzip.compress(make_warc_record(2) + make_warc_record(3))
    )
    (tmp_path / "empty.warc").touch()
    log_path = str(tmp_path / "log")
    records = warc.quarantine_gaps(warc.read_archives(spark, str(tmp_path)), log_path)
    assert {row.payload.decode() for row in records.collect()} == {
        prose(record_id, 30) for record_id in (0, 2, 3)
    }
    [gap] = spark.read.parquet(log_path).collect()
    assert gap.file.endswith("cut.warc") and (gap.offset, gap.length) == (
        len(make_warc_record(0)),
        50,
    )
