"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Column names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = [
    "row_key",
    "row",
    "kept",
    "size",
    "length",
    "cut",
    "Cuts",
    "removed_lines",
    "filter_word",
    "a.b",
]


def prose(seed: int, words: int = 80) -> str:
    """Generate a text of random words. Texts with different seeds have almost no words in common."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzéß", k=6)) for _ in range(words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_doc(
    doc_id: int | None,
    text: str | None,
    source: str | None = "web",
    lang: str | None = "en",
) -> dict:
    n_chars = None if text is None else len(text)
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": n_chars,
    }


def make_documents_df(spark: SparkSession, docs: Iterable[dict]) -> DataFrame:
    """Build a documents DataFrame with ``CONFLICTING_COLUMNS`` added to expose name collisions."""
    table = pa.Table.from_pylist(list(docs), DOCUMENT_SCHEMA)
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.array(["extra"] * len(table), pa.string()))
    return spark.createDataFrame(table)


def assert_documents(result: DataFrame) -> list[dict]:
    """Assert that a stage preserved the columns from ``make_documents_df``, and return its documents."""
    assert result.columns == [*DOCUMENT_SCHEMA.names, *CONFLICTING_COLUMNS]
    rows = result.toArrow().to_pylist()
    assert all(row[name] == "extra" for row in rows for name in CONFLICTING_COLUMNS)
    return [{name: row[name] for name in DOCUMENT_SCHEMA.names} for row in rows]


def write_documents(data_dir: Path, docs: Sequence[dict]) -> str:
    pq.write_table(
        pa.Table.from_pylist(list(docs), DOCUMENT_SCHEMA),
        data_dir / "documents.parquet",
    )
    return str(data_dir)


def read_rows(data_dir: str, table: str = "documents") -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def assert_leading_columns_match_sql(
    result: DataFrame, data_dir: str, sql: str
) -> None:
    """Assert that the leading columns of ``result`` exactly match the DuckDB query, ignoring row order."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        expected = connection.sql(sql)
        assert result.columns[: len(expected.columns)] == expected.columns
        rows = map(tuple, result.select(expected.columns).collect())
        assert sorted(rows, key=repr) == sorted(expected.fetchall(), key=repr)
