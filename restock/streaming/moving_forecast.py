"""A sliding-window forecast that is updated incrementally as sales arrive.

The as-of time (``clock``) is the latest ``entered_at`` seen. When month arithmetic clamps to the end of a
shorter month, the window start can move back by some hours, but never into an earlier day. Sales are
therefore retained, aggregated by posting time, from midnight of the window's first day, and older ones
are evicted. Spark's event-time windows cannot do this: they have fixed durations and drop late rows.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from restock.functions.dates import day_start, timestamp_ntz_literal
from restock.functions.numbers import total
from restock.operators.forecast import with_run_rate
from restock.operators.sales import (
    SERIES_KEYS,
    filter_demand_lines,
    filter_posted_since,
)
from restock.settings import DEFAULTS, Settings
from restock.storage.tables import StoredTable
from restock.streaming.batches import Feed, is_batch_committed, run_streams
from restock.workspace import Workspace


class RollingForecast:
    """Maintains the windowed sales and forecast tables, each with its as-of time in the table metadata."""

    def __init__(self, workspace: Workspace) -> None:
        self._settings = workspace.settings
        postings = _aggregate_by_posting_time(
            filter_demand_lines(workspace.input("invoice_lines"), self._settings)
        )
        self._window = workspace.table("moving_window", postings.schema)
        self._forecast = workspace.keyed_table(
            "moving_forecast", self._forecast_of(postings).schema, *SERIES_KEYS
        )

    def take(self, batch_df: DataFrame, batch_id: int) -> None:
        """Advance the as-of time to the latest ``entered_at`` in ``batch_df`` and update both tables."""
        timestamps = [
            batch_df.agg(F.max("entered_at")).first()[0],
            _get_as_of_time(self._window),
        ]
        if not any(timestamps):
            return
        clock = max(filter(None, timestamps))
        postings = _aggregate_by_posting_time(
            filter_posted_since(
                filter_demand_lines(batch_df, self._settings), self._first_day(clock)
            )
        )
        if not is_batch_committed(self._window, batch_id):
            self._extend_window(postings, clock, batch_id)
        self._update_forecast(postings, clock)

    def read(self) -> DataFrame:
        as_of = timestamp_ntz_literal(
            _get_as_of_time(self._forecast) or self._settings.as_of
        ).alias("as_of")
        forecast_df = self._forecast.read()
        return forecast_df.select(
            *SERIES_KEYS, as_of, *forecast_df.drop(*SERIES_KEYS).columns
        )

    def _extend_window(
        self, postings: DataFrame, clock: datetime, batch_id: int
    ) -> None:
        metadata = {"clock": clock.isoformat(), "last_batch": batch_id}
        if self._on_same_day(self._window, clock):
            self._window.append(postings, **metadata)
        else:
            retained_postings = filter_posted_since(
                self._window.read(), self._first_day(clock)
            )
            self._window.replace(
                _aggregate_by_posting_time(retained_postings.unionByName(postings)),
                **metadata
            )

    def _update_forecast(self, postings: DataFrame, clock: datetime) -> None:
        """Update the forecast, recomputing it in full when the window's start day changes.

        Otherwise, recompute only the series with new sales or with sales between the old and new window start.
        """
        window_start = self._start(clock)
        stored_postings = self._window.read()
        window_postings = filter_posted_since(stored_postings, window_start)
        if not self._on_same_day(self._forecast, clock):
            self._forecast.replace(
                self._forecast_of(window_postings), clock=clock.isoformat()
            )
            return
        lower_bound, upper_bound = sorted(
            [window_start, self._start(_get_as_of_time(self._forecast))]
        )
        boundary_postings = stored_postings.filter(
            col("posting_date").between(
                timestamp_ntz_literal(lower_bound), timestamp_ntz_literal(upper_bound)
            )
        )
        affected_keys = (
            boundary_postings.unionByName(postings).select(*SERIES_KEYS).distinct()
        )
        changes = affected_keys.join(
            self._forecast_of(
                window_postings.join(affected_keys, SERIES_KEYS, "left_semi")
            ),
            SERIES_KEYS,
            "left",
        )
        self._forecast.merge(
            changes, deleted=col("units").isNull(), clock=clock.isoformat()
        )

    def _forecast_of(self, postings: DataFrame) -> DataFrame:
        return with_run_rate(
            postings.groupBy(*SERIES_KEYS).agg(F.sum("stock_qty").alias("units")),
            self._settings,
        )

    def _start(self, clock: datetime) -> datetime:
        return self._settings.at(clock).recent_start

    def _first_day(self, clock: datetime) -> datetime:
        return day_start(self._start(clock))

    def _on_same_day(self, table: StoredTable, clock: datetime) -> bool:
        """Return whether the window's start day is unchanged since the table was last written."""
        last_as_of = _get_as_of_time(table)
        return last_as_of is not None and self._first_day(
            last_as_of
        ) == self._first_day(clock)


def stream_market_forecast(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Maintain and return the sliding-window forecast per item and market from the sales stream."""
    workspace = Workspace(spark, data_dir, settings)
    forecast = RollingForecast(workspace)
    # Spark cannot prune columns through foreachBatch, so select the required columns here.
    required_columns = [
        "item_code",
        "posting_date",
        "customer_group",
        "company",
        "stock_qty",
        "entered_at",
    ]
    run_streams(
        workspace,
        Feed(
            "market_forecast",
            workspace.arrivals("invoice_lines").select(*required_columns),
            forecast.take,
        ),
    )
    return forecast.read()


def _aggregate_by_posting_time(lines: DataFrame) -> DataFrame:
    return lines.groupBy(*SERIES_KEYS, "posting_date").agg(
        total("stock_qty").alias("stock_qty")
    )


def _get_as_of_time(table: StoredTable) -> datetime | None:
    iso_timestamp = table.notes.get("clock")
    return datetime.fromisoformat(iso_timestamp) if iso_timestamp else None
