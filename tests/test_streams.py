"""Test that streams reach the same final state regardless of input order, batching and failures."""

import random
import time
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark import SparkContext
from pyspark.errors import StreamingQueryException
from restock.plans.publishing import META, published
from restock.plans.publishing_sql import deduplicate_by_doc_id_sql
from restock.plans.reports import sku_orders
from restock.plans.reports_sql import sku_orders_sql
from restock.plans.sales_import import import_sales
from restock.schemas import INPUT_TABLES
from restock.sources.sales_exports import REQUIRED_HEADERS
from restock.storage.journal import Journal
from restock.streaming import (
    ingest,
    live_orders,
    live_reports,
    moving_forecast,
    streams_sql,
)
from restock.workspace import Workspace
from tests import plain_exports
from tests.helpers import (
    append_parquet_file,
    assert_matches_sql,
    assert_same_rows,
    column_by_key,
    make_item,
    read_input,
    make_sale,
    make_stock_bin,
    write_tables,
)
from tests.test_erp import page, make_responses


@pytest.fixture(autouse=True)
def two_state_stores(spark):
    """Use two shuffle partitions: each state store writes several files per batch, and eight add no coverage."""
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


@contextmanager
def crash_after_first_commit():
    """Fail a micro-batch after its first table commit, forcing Spark to replay it."""
    original_commit = Journal.commit

    def commit_and_crash(journal, **changes):
        original_commit(journal, **changes)
        if SparkContext.getOrCreate().getLocalProperty("sql.streaming.queryId"):
            raise ConnectionError("lost in mid-batch")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="mid-batch"
    ):
        patch.setattr(Journal, "commit", commit_and_crash)
        yield


def run_stream_with_restarts(spark, job, source_dir, table, target_dir, settings):
    """Stream a table in random order as three files, stopping after the first and crashing during the second."""
    rows = read_input(source_dir, table)
    shuffled_indices = random.Random(2).sample(range(len(rows)), len(rows))
    first_batch, *remaining_batches = (
        rows.take(shuffled_indices[start::3]) for start in range(3)
    )
    data_dir = write_tables(
        target_dir,
        **{name: read_input(source_dir, name) for name in INPUT_TABLES}
        | {table: first_batch},
    )
    settings = replace(settings, files_per_batch=1)
    job(spark, data_dir, settings)
    for batch in remaining_batches:
        append_parquet_file(data_dir, table, batch)
    with crash_after_first_commit():
        job(spark, data_dir, settings)
    return job(spark, data_dir, settings)


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        pytest.param(
            live_reports.stream_daily_channel_sales,
            streams_sql.STREAM_DAILY_CHANNEL_SALES,
            id="days",
        ),
        pytest.param(
            live_reports.stream_danger_zone, streams_sql.STREAM_DANGER_ZONE, id="alerts"
        ),
        pytest.param(
            live_reports.stream_brand_publish,
            streams_sql.STREAM_BRAND_PUBLISH,
            id="brands",
        ),
        pytest.param(
            moving_forecast.stream_market_forecast,
            streams_sql.STREAM_MARKET_FORECAST,
            id="forecast",
        ),
    ],
)
def test_sales_streams_recover_from_stops_and_crashes(
    spark, odd_dir, tmp_path, settings, job, sql
):
    assert_matches_sql(
        run_stream_with_restarts(
            spark, job, odd_dir, "invoice_lines", tmp_path, settings
        ),
        odd_dir,
        sql,
    )


def reference_item_totals(data_dir):
    rows_by_item = defaultdict(list)
    for row in plain_exports.reference_imported_sales(data_dir):
        rows_by_item[row["item_code"]].append(row)
    for code, rows in rows_by_item.items():
        dates = [row["posting_date"] for row in rows if row["posting_date"]]
        units = sum(row["stock_qty"] or 0.0 for row in rows)
        yield code, len(rows), units, min(dates, default=None), max(dates, default=None)


def test_each_export_is_appended_exactly_once(spark, data_dir, tmp_path, settings):
    totals = run_stream_with_restarts(
        spark, ingest.stream_sales_import, data_dir, "sales_exports", tmp_path, settings
    )
    assert_same_rows(totals, reference_item_totals(data_dir))


def test_stream_skips_exports_loaded_by_batch_import(spark, odd_dir, settings):
    import_sales(spark, odd_dir, settings)
    assert_same_rows(
        ingest.stream_sales_import(spark, odd_dir, settings),
        reference_item_totals(odd_dir),
    )


def test_csv_files_can_be_streamed_across_compaction(
    spark, odd_dir, tmp_path, settings, monkeypatch
):
    monkeypatch.setattr(ingest, "_BATCHES_PER_COMPACTION", 2)
    for export in plain_exports.read_exports(odd_dir):
        (tmp_path / export["file_name"]).write_bytes(export["csv_bytes"])
    csv_settings = replace(
        settings, export_files=f"{tmp_path}/*.csv", files_per_batch=7
    )
    assert_same_rows(
        ingest.stream_sales_import(spark, str(tmp_path), csv_settings),
        reference_item_totals(odd_dir),
    )


def test_sales_return_clears_alert_and_removes_brand(spark, tmp_path, settings):
    data_dir = write_tables(
        tmp_path,
        invoice_lines=[
            make_sale("AAAA-1", "2026-05-01", 9),
            make_sale("BBBB-1", "2026-05-01", 3),
        ],
        stock_bins=[make_stock_bin("AAAA-1", "Store A", 2, 10)],
        item_master=[make_item("AAAA-1")],
    )

    def run_streams():
        alerts = live_reports.stream_danger_zone(spark, data_dir, settings)
        brands = live_reports.stream_brand_publish(spark, data_dir, settings)
        return column_by_key(alerts, "demand"), column_by_key(
            brands, "total_value", "doc_id"
        )

    assert run_streams() == ({"AAAA-1": 4, "BBBB-1": 2}, {"AAAA": 40, "BBBB": 0})
    append_parquet_file(
        data_dir, "invoice_lines", [make_sale("AAAA-1", "2026-03-01", -6)]
    )
    assert run_streams() == ({"BBBB-1": 2}, {"BBBB": 0})
    assert published(Workspace(spark, data_dir, settings), META).count() == 1


def export(export_id, **units):
    """Build an export with one recent home-market sale per item."""
    defaults = {
        "posting_date": "01-05-2026",
        "customer_group": "VIP",
        "company": "UAE Co",
    }
    records = [
        REQUIRED_HEADERS,
        *(
            {**defaults, "item_code": code, "stock_qty": qty}
            for code, qty in units.items()
        ),
    ]
    csv_text = "\n".join(
        ",".join(str(record.get(name, "")) for name in REQUIRED_HEADERS)
        for record in records
    )
    return {
        "export_id": export_id,
        "exported_at": datetime(2026, 5, 2),
        "csv_bytes": csv_text.encode(),
    }


def test_streamed_exports_append_to_sales_history(spark, tmp_path, settings):
    data_dir = write_tables(tmp_path, invoice_lines=[make_sale("A", "2026-05-01", 9)])

    def ingest_export(record):
        append_parquet_file(data_dir, "sales_exports", [record])
        imported_units = column_by_key(
            ingest.stream_sales_import(spark, data_dir, settings), "units"
        )
        return imported_units, column_by_key(
            sku_orders(spark, data_dir, settings), "uae_2_month_demand"
        )

    assert ingest_export(export(1) | {"csv_bytes": b""}) == ({}, {"A": 6})
    assert ingest_export(export(2, A=3, B=6)) == ({"A": 3, "B": 6}, {"A": 8, "B": 4})


def test_restart_preserves_initial_planning_time(spark, tmp_path, settings):
    data_dir = write_tables(
        tmp_path,
        invoice_lines=[make_sale("AAAA", "2026-03-05", 30)],
        stock_bins=[make_stock_bin("AAAA", "Store", 0, 1)],
        item_master=[make_item("AAAA")],
    )
    for as_of, expected in [(settings.as_of, 20), (datetime(2026, 6, 30), 22)]:
        alerts = live_reports.stream_danger_zone(spark, data_dir, settings.at(as_of))
        brands = live_reports.stream_brand_publish(spark, data_dir, settings.at(as_of))
        assert alerts.first().demand == brands.first().total_value == expected
        append_parquet_file(
            data_dir, "invoice_lines", [make_sale("AAAA", "2026-03-06", 3)]
        )
    assert (
        published(Workspace(spark, data_dir, settings), META).first().refreshed_at
        == "2026-05-31T08:30:00"
    )


@contextmanager
def unreadable(files):
    """Temporarily corrupt Parquet files so that any job that reads them fails."""
    original_contents = {path: path.read_bytes() for path in files}
    assert original_contents
    for path, content in original_contents.items():
        path.write_bytes(bytes(len(content)))
    yield
    for path, content in original_contents.items():
        path.write_bytes(content)


def test_brand_batch_does_not_read_lines_of_other_brands(spark, tmp_path, settings):
    data_dir = write_tables(
        tmp_path, invoice_lines=[make_sale("AAAA-1", "2026-05-01", 9)]
    )
    live_reports.stream_brand_publish(spark, data_dir, settings)
    append_parquet_file(
        data_dir, "invoice_lines", [make_sale("BBBB-1", "2026-05-01", 9)]
    )
    with unreadable(Path(settings.output_dir, "tables/brand_lines").rglob("*.parquet")):
        brands = live_reports.stream_brand_publish(spark, data_dir, settings)
    assert {row.doc_id for row in brands.collect()} == {"AAAA", "BBBB"}


@pytest.mark.parametrize("table", ["sales_exports", "erp_pages"])
def test_live_orders_match_full_recomputation(
    spark, odd_dir, tmp_path, settings, table
):
    documents = run_stream_with_restarts(
        spark,
        live_orders.stream_live_orders,
        odd_dir,
        table,
        tmp_path / "pieces",
        settings,
    )
    full_input_dir = write_tables(
        tmp_path / "whole", **{name: read_input(odd_dir, name) for name in INPUT_TABLES}
    )
    append_parquet_file(
        full_input_dir,
        "invoice_lines",
        list(plain_exports.reference_imported_sales(odd_dir)),
    )
    lines_sql = deduplicate_by_doc_id_sql(sku_orders_sql(stock="stock"), "item_code")
    sql = f"WITH stock AS MATERIALIZED ({streams_sql.STREAM_STOCK_UPSERT}) SELECT * EXCLUDE (item_code) FROM ({lines_sql})"
    assert_matches_sql(documents, full_input_dir, sql)


def test_live_order_line_is_inserted_repriced_and_replaced_by_colliding_item(
    spark, tmp_path, settings
):
    data_dir = write_tables(
        tmp_path,
        invoice_lines=[make_sale("A-1", "2026-03-05", 3)],
        item_master=[make_item("A-1"), make_item("A/1")],
        stock_bins=[
            make_stock_bin("A-1", "Store", 0, 5),
            make_stock_bin("A/1", "Store", 1, 10),
        ],
    )
    bodies = [
        page(make_stock_bin("A/1", None, 0, 4)),
        page(make_stock_bin("A/1", "Store", 6)),
    ]
    lower_cost_response, restocked_response = make_responses(
        "Bin", list(enumerate(bodies))
    )

    def ingest_and_get_values(table, record, as_of=datetime(2026, 7, 1)):
        append_parquet_file(data_dir, table, [record])
        documents = live_orders.stream_live_orders(spark, data_dir, settings.at(as_of))
        return column_by_key(documents, "total_value", "doc_id")

    assert ingest_and_get_values(
        "sales_exports", export(1, **{"A/1": 9}), settings.as_of
    ) == {"A-1": 50}
    assert ingest_and_get_values("erp_pages", lower_cost_response) == {"A-1": 35}
    assert ingest_and_get_values("erp_pages", restocked_response) == {"A-1": 10}


def test_polling_stream_processes_new_files_until_stopped(spark, tmp_path, settings):
    data_dir = write_tables(
        tmp_path / "data", invoice_lines=[make_sale("A", "2026-05-01", 2)]
    )
    append_parquet_file(
        tmp_path,
        "invoice_lines",
        [make_sale("B", "2026-05-01", 3, entered_at=datetime(2026, 5, 9))],
    )
    polling_settings = replace(settings, poll_interval="1 second")
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            live_reports.stream_daily_channel_sales, spark, data_dir, polling_settings
        )
        while not (future.done() or spark.streams.active):
            time.sleep(0.1)
        for query in spark.streams.active:
            query.processAllAvailable()
            (tmp_path / "invoice_lines.parquet/0000.parquet").rename(
                f"{data_dir}/invoice_lines.parquet/late.parquet"
            )
            query.processAllAvailable()
            query.stop()
    assert_same_rows(
        future.result(), [(date(2026, 5, 1), "uae", "showroom", 2, 5.0, 1, 3.0)]
    )


def test_forecast_window_slides_forward_and_backward(spark, tmp_path, settings):
    data_dir = write_tables(
        tmp_path,
        invoice_lines=[
            make_sale("A", "2026-02-28 12:00", 3),
            make_sale("B", "2026-03-01", 6),
        ],
    )

    def get_units_at(as_of):
        append_parquet_file(
            data_dir, "invoice_lines", [make_sale(None, None, 1, entered_at=as_of)]
        )
        forecast = moving_forecast.stream_market_forecast(
            spark, data_dir, settings
        ).collect()
        assert all(row.as_of == as_of for row in forecast)
        return {row.item_code: row.units for row in forecast}

    assert get_units_at(datetime(2026, 5, 28, 12)) == {"A": 3, "B": 6}
    assert get_units_at(datetime(2026, 5, 30, 23)) == {"B": 6}
    assert get_units_at(datetime(2026, 5, 31, 1)) == {"A": 3, "B": 6}
    assert get_units_at(datetime(2026, 6, 1)) == {"B": 6}
    assert get_units_at(datetime(2026, 6, 1, 0, 1)) == {}
