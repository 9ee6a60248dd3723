"""Tests for interrupting, resuming and rerunning the purchasing cycle."""

from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from restock.plans import cycle, cycle_sql
from restock.plans.publishing import BRANDS, LINES, META, published
from restock.workspace import Workspace
from tests.helpers import assert_matches_sql, column_by_key
from tests.watched_store import SpyStore


def list_output_files(settings, *subdirs):
    return {
        path
        for subdir in subdirs
        for path in Path(settings.output_dir, subdir).rglob("*")
    }


def refreshed_at(spark, data_dir, settings):
    return [
        row.refreshed_at
        for row in published(Workspace(spark, data_dir, settings), META).collect()
    ]


def test_failed_cycle_resumes_with_original_as_of_and_skips_completed_steps(
    spark, odd_dir, tmp_path, settings
):
    with pytest.raises(PythonException, match="unreachable"):
        cycle.run_full_cycle(
            spark,
            odd_dir,
            replace(settings, document_store=SpyStore(tmp_path, unreachable=BRANDS)),
        )
    store = SpyStore(tmp_path)
    retry_settings = replace(settings, document_store=store, as_of=datetime(2026, 7, 1))
    assert refreshed_at(spark, odd_dir, retry_settings) == []
    files_before = list_output_files(settings, "tables", "reports")
    commits_before = len(store.commits())

    assert_matches_sql(
        cycle.run_full_cycle(spark, odd_dir, retry_settings),
        odd_dir,
        cycle_sql.FULL_CYCLE,
    )
    assert list_output_files(settings, "tables", "reports") == files_before
    assert [collection for collection, _ in store.commits()[commits_before:]] == [
        BRANDS,
        META,
    ]
    assert refreshed_at(spark, odd_dir, retry_settings) == ["2026-05-31T08:30:00"]


def test_run_after_completed_cycle_starts_new_cycle(spark, odd_dir, settings):
    manifest = cycle.run_full_cycle(
        spark, odd_dir, settings.at(datetime(2026, 4, 30)), collections=[LINES]
    )
    counts = column_by_key(manifest, "row_count", "output_name")
    assert (counts[BRANDS], counts[META]) == (0, 1)

    assert_matches_sql(
        cycle.run_full_cycle(spark, odd_dir, settings), odd_dir, cycle_sql.FULL_CYCLE
    )
    assert refreshed_at(spark, odd_dir, settings) == ["2026-05-31T08:30:00"]
    reports = [
        "actual_stock",
        "demand_uae",
        "demand_qat",
        "combined_forecast",
        "danger_zone",
    ]
    snapshots = {
        (path.parent.name, path.name)
        for path in Path(settings.output_dir).glob("reports/*/snapshot_date=*")
    }
    assert snapshots == {
        (name, f"snapshot_date={day}")
        for name in reports
        for day in ("2026-04-30", "2026-05-31")
    }


def test_resume_false_abandons_incomplete_cycle(spark, odd_dir, settings):
    cycle.PurchasingCycle(Workspace(spark, odd_dir, settings))
    later_workspace = Workspace(spark, odd_dir, settings.at(datetime(2026, 7, 1)))
    assert (
        cycle.PurchasingCycle(later_workspace).workspace.settings.as_of
        == settings.as_of
    )
    assert cycle.PurchasingCycle(
        later_workspace, resume=False
    ).workspace.settings.as_of == datetime(2026, 7, 1)
