"""Tests for stored tables, their journal, CSV reports and the relational database."""

import random
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, date_add, expr, length, lit
from pyspark.sql.types import StructType

from restock.storage import tables
from restock.storage.csv_reports import CsvReports
from restock.storage.journal import Folder, Journal
from restock.storage.tables import KeyedTable, LoadReport, StoredTable
from tests.helpers import assert_same_rows

SCHEMA = StructType().add("code", "string").add("units", "long")


def rows(spark, count):
    return spark.range(count).selectExpr("string(id) AS code", "id AS units")


def test_load_modes(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), SCHEMA)
    assert table.load(rows(spark, 0), "fail") == LoadReport(0, 0, 0, refused=False)
    assert table.load(rows(spark, 2), "fail") == LoadReport(0, 2, 0, refused=True)
    assert table.load(rows(spark, 2), "append") == LoadReport(0, 2, 2, refused=False)
    assert table.load(rows(spark, 2), "append") == LoadReport(2, 2, 4, refused=False)
    assert table.load(rows(spark, 0), refuse_empty=True) == LoadReport(
        4, 0, 4, refused=True
    )
    assert table.load(rows(spark, 3)) == LoadReport(4, 3, 3, refused=False)
    assert_same_rows(StoredTable(spark, str(tmp_path), SCHEMA).read(), rows(spark, 3))
    assert len(table.unused_folders()) == 4
    with pytest.raises(ValueError, match="mode"):
        table.load(rows(spark, 1), "merge")


def test_seed_data_is_preserved_on_append_and_dropped_on_replace(spark, tmp_path):
    day_partitioning = {
        "day": date_add(lit(date(2026, 1, 1)), col("units").cast("int"))
    }
    table = StoredTable(
        spark, str(tmp_path), SCHEMA, seed=rows(spark, 1), partition_by=day_partitioning
    )
    table.append(rows(spark, 2))
    assert_same_rows(
        table.read(), [("0", 0, date(2026, 1, 1))] * 2 + [("1", 1, date(2026, 1, 2))]
    )
    table.replace(rows(spark, 0))
    assert table.read().isEmpty()


@pytest.mark.parametrize("write", [KeyedTable.load, KeyedTable.merge])
def test_failed_write_leaves_previous_version_readable(spark, tmp_path, write):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["code"])
    table.replace(rows(spark, 3))
    with pytest.raises(SparkRuntimeException, match="half-way"):
        write(
            table,
            rows(spark, 100).withColumn(
                "units", expr("if(units = 99, raise_error('half-way'), 7)")
            ),
        )
    assert_same_rows(
        KeyedTable(spark, str(tmp_path), SCHEMA, ["code"]).read(), rows(spark, 3)
    )


def test_merge_upserts_and_deletes_by_key_across_compactions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_CHANGE_SETS", 3)
    rng, expected = random.Random(5), {"0": 0, "1": 1, "2": 2}
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["code"], seed=rows(spark, 3))
    for step in range(8):
        changes = {
            code: rng.choice([None, -1, step])
            for code in rng.sample([None, "", "0", "1", "a", "b"], 3)
        }
        table.merge(
            spark.createDataFrame(changes.items(), SCHEMA),
            deleted=col("units") < 0,
            step=step,
        )
        expected = {
            code: units for code, units in (expected | changes).items() if units != -1
        }
        assert_same_rows(table.read(), expected.items())
    assert table.notes == {"step": 7}
    assert len({Path(file_path).parent for file_path in table.read().inputFiles()}) <= 4


def test_merge_does_not_rewrite_unchanged_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "MAX_CHANGE_SETS", 2)
    table = KeyedTable(
        spark, str(tmp_path), SCHEMA, ["code"], partition_by={"digits": length("code")}
    )
    table.replace(rows(spark, 1000))
    for step in range(5):
        table.merge(rows(spark, 1).withColumn("units", lit(step + 1)))
    assert (
        sum(pq.read_metadata(path).num_rows for path in tmp_path.rglob("*.parquet"))
        == 1000 + 5 + 3
    )
    assert_same_rows(
        table.read(col("digits") == 1), [("0", 5), *((str(n), n) for n in range(1, 10))]
    )
    table.compact()
    assert (table.change_files(), table.read().count()) == (0, 1000)


def test_journal_reads_latest_entry_from_any_writer(spark, tmp_path):
    reader = Journal(spark, str(tmp_path))
    assert reader.latest() == {}
    Journal(spark, str(tmp_path)).commit(kept="é")
    for number in range(13):
        Journal(spark, str(tmp_path)).commit(number=number)
    assert reader.latest() == {"kept": "é", "number": 12}


def test_folder_add_does_not_overwrite_existing_file(spark, tmp_path):
    folder = Folder(spark, tmp_path.as_uri())
    folder.add("entry", b"first")
    with pytest.raises(FileExistsError):
        folder.add("entry", b"second")
    assert folder.read("entry") == b"first"


def test_csv_reports_round_trip_losslessly(spark, tmp_path):
    rng = random.Random(3)
    texts = [None, "", "NA", "001", "null", "\uffffnull\uffff", "x" * 70_000]
    texts += [
        "".join(rng.choices('a"",\\\n\r\t #\0\ufeffé漢', k=rng.randrange(6)))
        for _ in range(2000)
    ]
    numbers = [None, 0.1 + 0.2, -1e-300, 1e22, 2 / 3]
    expected = [(text, rng.choice(numbers), rng.choice(texts)) for text in texts]
    report_df = spark.createDataFrame(
        expected, "first string, number double, last string"
    )
    reports = CsvReports(spark, str(tmp_path))
    reports.write("odd", report_df)
    assert sorted(
        map(tuple, reports.read("odd", report_df.schema).collect()), key=repr
    ) == sorted(expected, key=repr)
