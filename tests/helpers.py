"""Building small input tables, and comparing results."""

import csv
import io
import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from restock.schemas import INPUT_TABLES


def make_sale(
    item_code: str | None, posted: str | None, stock_qty: float | None, **others: Any
) -> dict[str, Any]:
    """A showroom sale in the home market, booked when it was posted, unless ``others`` say otherwise."""
    posting_date = datetime.fromisoformat(posted) if posted else None
    usual = {
        "company": "UAE Co",
        "customer_group": "Individual",
        "entered_at": posting_date or datetime(2026, 1, 1),
    }
    quantity = None if stock_qty is None else float(stock_qty)
    return {
        **usual,
        "item_code": item_code,
        "posting_date": posting_date,
        "stock_qty": quantity,
        **others,
    }


def make_stock_bin(
    item_code: str,
    warehouse: str | None,
    actual_qty: float | None,
    rate: float | None = None,
) -> dict:
    return {
        "item_code": item_code,
        "warehouse": warehouse,
        "actual_qty": actual_qty,
        "valuation_rate": rate,
    }


def make_item(
    item_code: str, item_name: str | None = None, brand: str | None = None
) -> dict[str, Any]:
    return {"item_code": item_code, "item_name": item_name, "brand": brand}


def append_parquet_file(
    data_dir: Path | str, table: str, rows: Sequence[Mapping[str, Any]] | pa.Table
) -> None:
    """Add one more Parquet file to an input table. Columns that a row leaves out are null."""
    folder = Path(data_dir) / f"{table}.parquet"
    folder.mkdir(parents=True, exist_ok=True)
    if not isinstance(rows, pa.Table):
        rows = pa.Table.from_pylist(list(rows), to_arrow_schema(INPUT_TABLES[table]))
    pq.write_table(rows, folder / f"{len(list(folder.iterdir())):04d}.parquet")


def write_tables(
    data_dir: Path, **tables: Sequence[Mapping[str, Any]] | pa.Table
) -> str:
    """A data folder with the given rows, in which all other input tables are empty."""
    for name in INPUT_TABLES:
        append_parquet_file(data_dir, name, tables.get(name, []))
    return str(data_dir)


def read_input(data_dir: str, table: str) -> pa.Table:
    return pq.read_table(f"{data_dir}/{table}.parquet")


def read_csv_rows(folder: str) -> list[dict[str, str]]:
    """The rows of a CSV report as another program reads them, file after file."""
    files = sorted(Path(folder).glob("*.csv"))
    assert files, f"no report in {folder}"
    return [
        row
        for path in files
        for row in csv.DictReader(io.StringIO(path.read_bytes().decode(), newline=""))
    ]


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """The column names and rows of a DuckDB query over the input tables."""
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            path = Path(data_dir) / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{files}', can_have_nan = true)"
            )
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    columns, expected = run_sql(data_dir, sql)
    assert result.columns == columns
    assert_same_rows(result, expected)


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """The same rows in any order, with numbers equal up to floating-point noise."""
    got, wanted = (
        sorted(
            map(
                _normalize_value,
                rows.collect() if isinstance(rows, DataFrame) else rows,
            ),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for one, other in zip(got, wanted):
        assert _is_close(one, other), f"{one} != {other}"
    assert len(got) == len(wanted)


def column_by_key(rows: DataFrame, column: str, key: str = "item_code") -> dict:
    return dict(rows.select(key, column).collect())


def _normalize_value(value: Any) -> Any:
    if isinstance(value, dict):
        value = tuple(value.values())
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, tuple | list)
        else value
    )


def _sort_key(row: tuple) -> tuple:
    exact = [repr(value) for value in row if not isinstance(value, float | tuple)]
    return exact, [f"{value + 0.0:.6g}" for value in row if isinstance(value, float)]


def _is_close(one: Any, other: Any) -> bool:
    if isinstance(one, tuple) and isinstance(other, tuple):
        return len(one) == len(other) and all(map(_is_close, one, other))
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return type(one) is type(other) and one == other
