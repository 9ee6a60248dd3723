"""Jobs that maintain historical data: forecast runs, report snapshots, monthly totals and stock history."""

import logging
from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from restock.functions.dates import (
    day_start,
    get_month_end_run_times,
    timestamp_ntz_literal,
)
from restock.operators import bin_versions, forecast, history
from restock.operators.bin_versions import BIN_KEYS
from restock.operators.changes import semi_join
from restock.operators.sales import filter_item_lines, filter_booked_as_of
from restock.session import cached, checkpoint_dataframe, staged
from restock.settings import DEFAULTS, Settings
from restock.sources.erp_pages import BINS, parse_pages
from restock.storage.tables import KeyedTable
from restock.workspace import Workspace

log = logging.getLogger(__name__)

# Shop closing time, when the daily reports are rerun to include that day's sales.
CLOSING_TIME = timedelta(hours=18)

_BOOKING_CUTOFF_PREFIX = "booked by "


def merge_monthly_sales(
    workspace: Workspace, batch_name: str, lines: DataFrame
) -> DataFrame:
    """Merge a batch of newly booked lines into the stored monthly totals and return the updated totals.

    Only the affected months are written. The batch name is committed atomically with the data,
    which makes the merge idempotent: a redelivered batch is skipped.
    """
    batch_totals = history.aggregate_monthly_sales(lines, workspace.settings)
    table = _get_monthly_sales_table(workspace, batch_totals)
    applied_batches = table.notes.get("batches", [])
    if batch_name in applied_batches:
        log.info("batch %s was merged earlier", batch_name)
    elif not applied_batches:
        table.replace(batch_totals, batches=[batch_name])
    else:
        with cached(batch_totals):
            table.merge(
                history.add_monthly_sales(table.read(), batch_totals),
                batches=[*applied_batches, batch_name],
            )
    return table.read()


def update_monthly_sales(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Merge the lines booked since the last update, up to the planning time, into the stored monthly totals.

    Assumes that sales are appended in booking order and that the table is not overwritten between runs.
    """
    workspace = Workspace(spark, data_dir, settings)
    lines = filter_booked_as_of(workspace.sales.read(), settings.as_of)
    applied_batches = _get_monthly_sales_table(
        workspace, history.aggregate_monthly_sales(lines, settings)
    ).notes.get("batches", [])
    cutoffs = [
        datetime.fromisoformat(name.removeprefix(_BOOKING_CUTOFF_PREFIX))
        for name in applied_batches
        if name.startswith(_BOOKING_CUTOFF_PREFIX)
    ]
    if cutoffs:
        lines = lines.filter(col("entered_at") > timestamp_ntz_literal(max(cutoffs)))
    return merge_monthly_sales(
        workspace, _BOOKING_CUTOFF_PREFIX + settings.as_of.isoformat(), lines
    )


def backfill_forecasts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS, months: int = 12
) -> DataFrame:
    """Backfill missing month-end forecasts from point-in-time data and return all stored forecasts."""
    workspace = Workspace(spark, data_dir, settings)
    sales = workspace.sales.read()
    run_times = get_month_end_run_times(settings.as_of, months)
    schema = forecast.compute_point_in_time_forecasts(
        sales, [settings.as_of], settings
    ).schema
    partition_columns = {"run_date": col("run_at").cast("date")}
    table = workspace.table("forecast_runs", schema, partition_by=partition_columns)
    stored_run_dates = table.notes.get("runs", [])
    missing_run_times = [
        run_at
        for run_at in run_times
        if run_at.date().isoformat() not in stored_run_dates
    ]
    if missing_run_times:
        run_dates = [
            *stored_run_dates,
            *(run_at.date().isoformat() for run_at in missing_run_times),
        ]
        table.append(
            forecast.compute_point_in_time_forecasts(
                sales, missing_run_times, settings
            ),
            runs=run_dates,
        )
    return table.read().drop(*partition_columns)


def dated_report_history(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    run_times: Sequence[datetime] = (),
) -> DataFrame:
    """Write a reorder point snapshot for each of ``run_times`` in order and return all daily snapshots.

    A later run on the same day overwrites the earlier one. ``run_times`` defaults to the last
    three mornings and yesterday's closing time.
    """
    workspace = Workspace(spark, data_dir, settings)
    now, day = settings.as_of, timedelta(days=1)
    run_times = run_times or [
        now - 2 * day,
        now - day,
        day_start(now - day) + CLOSING_TIME,
        now,
    ]
    units = checkpoint_dataframe(
        forecast.aggregate_units_per_run(
            filter_item_lines(workspace.sales.read()),
            ["item_code"],
            run_times,
            settings,
        )
    )
    for run_at in run_times:
        reorder_points = forecast.reorder_points(
            units.filter(col("run_at") == timestamp_ntz_literal(run_at)), settings
        )
        workspace.reports.export(
            "reorder_point", reorder_points, ["item_code"], run_at.date()
        )
    snapshots = workspace.reports.history("reorder_point", reorder_points.schema)
    return snapshots.select("snapshot_date", "item_code", "units_sold", "reorder_point")


def stock_history(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Merge new ERP stock responses into the bin version history (SCD Type 2) and return that history.

    The history is seeded from ``stock_bins``. Unchanged observations are also stored, because a late-arriving
    response can turn them into changes. Only unprocessed responses are parsed, and only their bins are rewritten.
    """
    workspace = Workspace(spark, data_dir, settings)

    def parse_observations(responses: DataFrame) -> DataFrame:
        return bin_versions.get_bin_observations(parse_pages(responses, BINS.schema))

    responses = workspace.input("erp_pages").filter(col("resource") == BINS.name)
    observations_table = workspace.table(
        "stock_observations", parse_observations(responses).schema
    )
    new_observations = parse_observations(
        responses.join(
            observations_table.read().select("response_id").distinct(),
            "response_id",
            "left_anti",
        )
    )
    if not observations_table.exists():
        new_observations = new_observations.unionByName(
            workspace.input("stock_bins"), allowMissingColumns=True
        )
    new_observations = staged(new_observations)
    versions = bin_versions.build_version_history(
        semi_join(observations_table.read(), new_observations, BIN_KEYS).unionByName(
            new_observations
        )
    )
    history_table = workspace.keyed_table(
        "stock_history", versions.schema, *BIN_KEYS, "version_no"
    )
    # New observations never reduce the version count. Append them last so that a failed run can be retried.
    history_table.merge(versions)
    observations_table.append(new_observations)
    return history_table.read()


def _get_monthly_sales_table(workspace: Workspace, totals: DataFrame) -> KeyedTable:
    return workspace.keyed_table("monthly_sales", totals.schema, *history.MONTHLY_KEYS)
