"""Streaming jobs that incrementally update reports as sales lines arrive.

Each is a stateful aggregation without a watermark, since a line must be counted however late it is booked.
State holds one row per item or per day, and each micro-batch emits only the updated rows.
Stock and item data must not change for the lifetime of a stream's checkpoint. Restarts reuse the
planning time of the first run; to change it, use a new output directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from restock.functions.text import sanitize_document_id
from restock.operators import demand, forecast, orders, sales_mix
from restock.plans.publishing import (
    BRANDS,
    build_brand_documents,
    published,
    write_refresh_marker,
)
from restock.session import cached, checkpoint_dataframe
from restock.settings import DEFAULTS, Settings
from restock.storage.documents import apply_operations, diff_documents, sync_collection
from restock.streaming.batches import (
    Feed,
    pin_stream_settings,
    doc_id_partitioning,
    read_rows_by_doc_id,
    run_streams,
)
from restock.workspace import Workspace


def stream_daily_channel_sales(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Maintain and return sales totals per posting day, market and channel, including late-booking metrics."""
    workspace = Workspace(spark, data_dir, settings)
    daily_df = sales_mix.aggregate_daily_channel_sales(
        workspace.arrivals("invoice_lines"), settings
    )
    table = workspace.keyed_table(
        "daily_channel_sales", daily_df.schema, "posting_day", "market", "channel"
    )
    run_streams(
        workspace,
        Feed(
            "daily_channel_sales",
            daily_df,
            lambda batch_df, _: table.merge(batch_df),
            "update",
        ),
    )
    return table.read()


def stream_danger_zone(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Raise and clear shortage alerts per market and item as sales and returns arrive; return the open alerts."""
    workspace = pin_stream_settings(Workspace(spark, data_dir, settings), "danger_zone")
    run_rates_df = _compute_run_rates(workspace)
    with cached(workspace.positions()) as positions_df:

        def compute_coverage(rates_df: DataFrame) -> DataFrame:
            return demand.compute_market_coverage(
                demand.with_stock(rates_df, positions_df, settings), settings
            )

        def merge_alerts(batch_df: DataFrame, _: int) -> None:
            alerts.merge(compute_coverage(batch_df), deleted=col("demand") <= 0)

        alerts = workspace.keyed_table(
            "shortage_alerts",
            compute_coverage(run_rates_df).schema,
            "market",
            "item_code",
        )
        run_streams(
            workspace, Feed("danger_zone", run_rates_df, merge_alerts, "update")
        )
    return alerts.read()


def stream_brand_publish(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Update the dashboard's brand documents as sales arrive, then read them back from the store.

    Live order lines are hash-partitioned by brand, and each micro-batch aggregates only the affected brands.
    """
    workspace = pin_stream_settings(
        Workspace(spark, data_dir, settings), "brand_totals"
    )
    store, settings = workspace.documents, workspace.settings
    # Both cached DataFrames stay partitioned by item, so only changed items are shuffled after the first batch.
    with cached(workspace.positions()) as positions_df, cached(
        workspace.items.read().repartition("item_code")
    ) as items_df:

        def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
            base_df = demand.planning_base(batch_df, positions_df, items_df, settings)
            priced_df = checkpoint_dataframe(
                orders.compute_priced_demand(base_df, settings)
            )
            partition_spec = doc_id_partitioning("brand_code", settings)
            lines = workspace.keyed_table(
                "brand_lines",
                priced_df.schema,
                "brand_code",
                "item_code",
                partition_by=partition_spec,
            )
            lines.merge(priced_df, deleted=~orders.needs_order(settings))
            new_docs_df = build_brand_documents(
                read_rows_by_doc_id(lines, priced_df, "brand_code", settings), settings
            )
            if batch_id == 0:
                sync_collection(store, BRANDS, new_docs_df)
            else:
                doc_ids_df = priced_df.select(
                    sanitize_document_id("brand_code").alias("doc_id")
                ).distinct()
                old_docs_df = store.read(spark, BRANDS).join(
                    doc_ids_df, "doc_id", "left_semi"
                )
                apply_operations(
                    store, BRANDS, diff_documents(old_docs_df, new_docs_df)
                )
            write_refresh_marker(workspace)

        run_streams(
            workspace,
            Feed(
                "brand_totals", _compute_run_rates(workspace), publish_batch, "update"
            ),
        )
    return published(workspace, BRANDS).select(
        "doc_id", "brand_code", "brand", "total_value"
    )


def _compute_run_rates(workspace: Workspace) -> DataFrame:
    """Compute each item's monthly forecasts from the sales lines received so far."""
    settings = workspace.settings
    forecasts_df = forecast.compute_item_forecasts(
        workspace.arrivals("invoice_lines"), settings
    )
    return forecasts_df.select(
        "item_code", *(f"{market}_monthly_forecast" for market in settings.market_codes)
    )
