"""Simple, unoptimized reference parser for sales exports, using the stdlib ``csv`` module to verify the Spark one."""

import csv
import io
import re
from collections.abc import Iterable, Iterator
from datetime import datetime

from restock.sources.sales_exports import REQUIRED_HEADERS
from tests.helpers import read_input

COLUMNS = list(REQUIRED_HEADERS)
NUMBER_COLUMNS = COLUMNS[COLUMNS.index("stock_qty") :]


def read_exports(data_dir: str) -> list[dict]:
    return read_input(data_dir, "sales_exports").to_pylist()


def headers(exports: Iterable[dict]) -> Iterator[tuple]:
    for export in exports:
        header, *_ = _rows(export)
        names = [
            re.sub("[^a-z0-9_]", "", "_".join(raw.strip().lower().split(" ")))
            for raw in header
        ]
        for position, (raw, name) in enumerate(zip(header, names), 1):
            yield export[
                "export_id"
            ], position, raw, name, raw in REQUIRED_HEADERS.values(), names.count(
                name
            ) > 1


def validate_exports(
    exports: Iterable[dict],
) -> tuple[list[dict], list[dict], list[tuple]]:
    """Validate the exports and return the raw string records, typed records and rejects."""
    raw_records, typed_records, rejects = [], [], []
    for export in exports:
        header, *records = _rows(export)
        missing = [
            column for column, name in REQUIRED_HEADERS.items() if name not in header
        ]
        if missing:
            rejects.append((export["export_id"], 0, "missing_header", missing[0], None))
            continue
        for record_no, record in enumerate(records, 1):
            key = {"export_id": export["export_id"], "record_no": record_no}
            if len(record) != len(header):
                rejects.append((*key.values(), "field_count", None, None))
                continue
            fields = {
                column: record[header.index(name)] or None
                for column, name in REQUIRED_HEADERS.items()
            }
            raw_records.append(key | fields)
            try:
                typed_records.append(
                    key
                    | {
                        column: _parse_value(column, text)
                        for column, text in fields.items()
                    }
                )
            except ValueError as error:
                rejects.append((*key.values(), *error.args))
    return raw_records, typed_records, rejects


def reference_imported_sales(data_dir: str) -> list[dict]:
    """Return the typed records after deduplicating exports by file content."""
    return validate_exports(
        {export["csv_bytes"]: export for export in read_exports(data_dir)}.values()
    )[1]


def _rows(export: dict) -> list[list[str]]:
    return [
        row
        for row in csv.reader(
            io.StringIO(export["csv_bytes"].decode("latin-1"), newline="")
        )
        if row
    ] or [[]]


def _parse_value(column: str, text: str | None) -> object:
    if column != "posting_date" and column not in NUMBER_COLUMNS:
        return text
    trimmed = (text or "").strip(" ")
    if not trimmed:
        return None
    value = _parse_date(trimmed) if column == "posting_date" else _number(trimmed)
    if value is None:
        raise ValueError(
            "bad_date" if column == "posting_date" else "bad_number", column, text
        )
    return value


def _number(text: str) -> float | None:
    return float(text) if re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", text) else None


def _parse_date(text: str) -> datetime | None:
    date_text, _, time_text = text.partition(" ")
    if match := re.fullmatch(
        r"([0-9]{1,2})([-/.])([0-9]{1,2})\2([0-9]{2}|[0-9]{4})", date_text
    ):
        date_parts = [("20" + match[4])[-4:], match[3], match[1]]
    elif re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", date_text):
        date_parts = date_text.split("-")
    else:
        return None
    if time_text and not re.fullmatch(r"[0-9]{1,2}(:[0-9]{2}){1,2}", time_text):
        return None
    try:
        return datetime(*map(int, date_parts + (time_text or "0").split(":")))
    except ValueError:
        return None
