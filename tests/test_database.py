"""Tests for loading a relational database and building planning reports from its tables."""

from dataclasses import replace

import pytest
from py4j.protocol import Py4JJavaError

from restock.plans import reports, reports_sql, sales_analysis, sales_analysis_sql
from restock.sources.database import JdbcPartitionSpec, create_embedded_database
from restock.storage.tables import LoadReport
from restock.workspace import Workspace
from tests.helpers import assert_matches_sql, assert_same_rows
from tests.test_storage import rows


@pytest.fixture
def database(spark, tmp_path):
    return create_embedded_database(spark, f"{tmp_path}/database")


def test_load_modes_and_reads(spark, database):
    def load(count, **options):
        return database.load(rows(spark, count), "numbers", key="code", **options)

    assert load(5, mode="fail") == LoadReport(0, 5, 5, refused=False)
    assert load(6, mode="fail") == LoadReport(5, 6, 5, refused=True)
    assert load(0, refuse_empty=True) == LoadReport(5, 0, 5, refused=True)
    assert load(40) == LoadReport(5, 40, 40, refused=False)
    assert load(2, mode="append") == LoadReport(40, 2, 42, refused=False)
    table_df = database.read_table(spark, "numbers")
    assert_same_rows(table_df, rows(spark, 40).union(rows(spark, 2)))
    assert (
        table_df.selectExpr("spark_partition_id()").distinct().count()
        == database.connections
    )
    assert_same_rows(
        database.read_query(
            spark, 'SELECT MAX("units") AS most FROM numbers', split=None
        ),
        [(39,)],
    )
    assert_same_rows(
        database.read_table(spark, "numbers", JdbcPartitionSpec("units", 10, 30)),
        table_df,
    )


def test_failed_replace_leaves_only_original_table(spark, database):
    database.load(rows(spark, 3), "numbers", key="code")
    oversized_df = rows(spark, 50).selectExpr(
        "if(units = 49, repeat('x', 5000), code) AS code", "units"
    )
    with pytest.raises(Py4JJavaError, match="truncation"):
        database.load(oversized_df, "numbers", key="code")
    assert_same_rows(database.read_table(spark, "numbers"), rows(spark, 3))
    tables = database.read_query(
        spark, "SELECT tablename FROM sys.systables WHERE tabletype = 'T'", split=None
    )
    assert_same_rows(tables, [("NUMBERS",)])


def test_database_backed_reports_match_file_backed_reports(
    spark, odd_dir, tmp_path, settings, database
):
    settings = replace(settings, database=database, tables_in_database=True)
    workspace = Workspace(spark, odd_dir, settings)
    workspace.items.load(workspace.input("item_master"))
    workspace.stock.load(workspace.input("stock_bins"))
    workspace.sales.load(workspace.input("invoice_lines"))
    assert_matches_sql(
        reports.demand_uae(spark, str(tmp_path), settings),
        odd_dir,
        reports_sql.DEMAND_UAE,
    )
    classes = sales_analysis.abc_classes(spark, str(tmp_path), settings)
    assert_matches_sql(classes, odd_dir, sales_analysis_sql.ABC_CLASSES)
