"""Tests for forecast backfills, monthly sales totals and stock history."""

from datetime import date, datetime

from restock.plans import history, history_sql
from restock.schemas import INVOICE_LINE
from restock.workspace import Workspace
from tests.helpers import (
    append_parquet_file,
    assert_matches_sql,
    assert_same_rows,
    make_sale,
    make_stock_bin,
    write_tables,
)
from tests.test_erp import page, make_responses


def test_backfill_adds_only_missing_runs(spark, odd_dir, settings):
    initial_files = set(
        history.backfill_forecasts(
            spark, odd_dir, settings.at(datetime(2026, 2, 10, 8, 30)), 4
        ).inputFiles()
    )
    backfill_df = history.backfill_forecasts(spark, odd_dir, settings)
    assert_matches_sql(backfill_df, odd_dir, history_sql.FORECAST_BACKFILL)
    assert any("run_date=2026-01-31" in path for path in initial_files)
    assert not any(
        "run_date=2026-01-31" in path
        for path in set(backfill_df.inputFiles()) - initial_files
    )
    assert set(
        history.backfill_forecasts(spark, odd_dir, settings).inputFiles()
    ) == set(backfill_df.inputFiles())


def test_monthly_merge_applies_late_arriving_lines_and_is_idempotent(
    spark, odd_dir, settings
):
    late_entry_time = datetime(2026, 5, 2)
    batches = {
        "march": [
            make_sale("A", "2026-03-01", 2),
            make_sale("A", "2026-03-01", 2),
            make_sale("B", "2026-03-09", None),
        ],
        "empty": [
            make_sale(None, "2026-04-01", 1),
            make_sale("A", None, 1),
            make_sale("A", "2026-04-01", 1, company="Other Co"),
        ],
        "may": [
            make_sale(
                "A",
                "2026-03-31 23:59",
                -1,
                entered_at=late_entry_time,
                customer_group=None,
            ),
            make_sale("A", "2026-05-02", 5),
        ],
    }
    for batch_id in ("march", "empty", "may", "march", "may"):
        batch_df = spark.createDataFrame(batches[batch_id], INVOICE_LINE)
        totals_df = history.merge_monthly_sales(
            Workspace(spark, odd_dir, settings), batch_id, batch_df
        )
    assert_same_rows(
        totals_df,
        [
            ("uae", "A", date(2026, 3, 1), 3, 3.0, late_entry_time),
            ("uae", "A", date(2026, 5, 1), 1, 5.0, late_entry_time),
            ("uae", "B", date(2026, 3, 1), 1, 0.0, datetime(2026, 3, 9)),
        ],
    )


def test_incremental_updates_match_single_update(spark, odd_dir, settings):
    for as_of in (datetime(2026, 1, 15), datetime(2026, 5, 1), datetime(2026, 3, 1)):
        history.update_monthly_sales(spark, odd_dir, settings.at(as_of))
    incremental_df = history.update_monthly_sales(spark, odd_dir, settings)
    assert_same_rows(incremental_df, history.update_monthly_sales(spark, odd_dir))


def test_stock_history_orders_late_arriving_response_chronologically(
    spark, tmp_path, settings
):
    bodies = [
        page(make_stock_bin("A", None, 9), make_stock_bin("A", None, 0)),
        page(make_stock_bin("A", None, None)),
    ]
    late_response, unchanged_response = (
        response | {"fetched_at": datetime(2026, 5, 1 + response["response_id"])}
        for response in make_responses("Bin", list(enumerate(bodies)))
    )
    bins = [make_stock_bin("A", None, float("nan")), make_stock_bin("B", "W", 2)]
    data_dir = write_tables(tmp_path, stock_bins=bins, erp_pages=[unchanged_response])

    def get_versions():
        history_df = history.stock_history(spark, data_dir, settings)
        return history_df.select(
            "item_code", "version_no", "actual_qty", "response_id", "valid_to"
        )

    assert_same_rows(
        get_versions(), [("A", 1, None, None, None), ("B", 1, 2.0, None, None)]
    )
    append_parquet_file(
        data_dir, "erp_pages", [late_response, late_response, unchanged_response]
    )
    assert_same_rows(
        get_versions(),
        [
            ("A", 1, None, None, datetime(2026, 5, 1)),
            ("A", 2, 0.0, 0, datetime(2026, 5, 2)),
            ("A", 3, None, 1, None),
            ("B", 1, 2.0, None, None),
        ],
    )
