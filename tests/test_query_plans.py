"""Tests that physical query plans scale to large inputs."""

import re

import pytest

from restock.functions.dates import posting_month
from restock.operators import learning
from restock.plans import (
    audits,
    forecasting,
    maintenance,
    purchasing,
    reports,
    sales_analysis,
    sales_import,
)
from restock.session import staged
from restock.streaming import live_reports
from restock.workspace import Workspace
from tests.helpers import assert_same_rows

MONTH_PRUNING_PATTERN = r"PartitionFilters: \[[^\]]*posting_month#\d+ >= 2025-11-01"


@pytest.fixture
def plan_of(spark, capsys):
    """Yield a function that returns a DataFrame's physical plan with automatic broadcast joins disabled."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "2000",
    }
    for key, value in overrides.items():
        spark.conf.set(key, value)

    def get_physical_plan(df):
        df.explain()
        return capsys.readouterr().out

    yield get_physical_plan
    for key in overrides:
        spark.conf.unset(key)


def test_order_lines_scan_and_shuffle_each_table_once(spark, sample_dir, plan_of):
    plan = plan_of(Workspace(spark, sample_dir).order_lines())
    assert plan.count("FileScan") == plan.count("Exchange") == 3
    [sales_scan] = [line for line in plan.splitlines() if "invoice_lines" in line]
    assert "GreaterThanOrEqual(posting_date,2025-11-30T08:30)" in sales_scan
    columns = re.findall(r"(\w+):", sales_scan.partition("ReadSchema: ")[2])
    assert columns == [
        "item_code",
        "posting_date",
        "customer_group",
        "company",
        "stock_qty",
    ]


def test_reports_prune_month_partitions_of_imported_sales(spark, odd_dir, plan_of):
    workspace = Workspace(spark, odd_dir)
    sales_import.reload_sales(workspace)
    assert re.search(MONTH_PRUNING_PATTERN, plan_of(workspace.forecasts()))


def test_reports_prune_partitions_after_partitioning_sales_by_month(
    spark, odd_dir, settings, plan_of
):
    original_df = Workspace(spark, odd_dir, settings).sales.read()
    for _ in range(2):
        maintenance.partition_sales_by_month(spark, odd_dir, settings)
    workspace = Workspace(spark, odd_dir, settings)
    assert re.search(MONTH_PRUNING_PATTERN, plan_of(workspace.forecasts()))
    assert_same_rows(workspace.sales.read().select(original_df.columns), original_df)
    assert_same_rows(
        reports.sku_orders(spark, odd_dir, settings), reports.sku_orders(spark, odd_dir)
    )


def test_month_partitioned_input_is_pruned_and_matches_unpartitioned_results(
    spark, odd_dir, tmp_path, plan_of
):
    sales_df = (
        Workspace(spark, odd_dir)
        .input("invoice_lines")
        .withColumn("posting_month", posting_month())
    )
    sales_df.write.parquet(
        f"{tmp_path}/invoice_lines.parquet", partitionBy="posting_month"
    )
    assert re.search(
        MONTH_PRUNING_PATTERN, plan_of(Workspace(spark, str(tmp_path)).forecasts())
    )
    for job in (reports.forecast_uae, live_reports.stream_daily_channel_sales):
        assert_same_rows(job(spark, str(tmp_path)), job(spark, odd_dir))


@pytest.mark.parametrize(
    "job",
    [
        audits.document_key_collisions,
        audits.unknown_items,
        forecasting.monthly_demand,
        purchasing.demand_by_market_rules,
        purchasing.monthly_purchase_plan,
        purchasing.order_value_by_horizon,
        purchasing.safety_stock,
        sales_analysis.abc_classes,
        sales_analysis.approx_best_sellers,
        sales_analysis.demand_spikes,
    ],
    ids=lambda job: job.__name__,
)
def test_plan_has_no_cross_join_forced_broadcast_single_partition_or_python_udf(
    spark, sample_dir, plan_of, job
):
    assert not re.search(
        "Cartesian|Broadcast|SinglePartition|Python|Arrow",
        plan_of(job(spark, sample_dir)),
    )


@pytest.mark.parametrize(
    "job", [forecasting.learned_demand_forecast, forecasting.learned_sale_chance]
)
def test_training_examples_are_pipelined_without_buffering(
    spark, odd_dir, plan_of, monkeypatch, job
):
    plans = []

    def spy_on_staged(df):
        if "features" in df.columns:
            plans.append(plan_of(df))
        return staged(df)

    monkeypatch.setattr(learning, "staged", spy_on_staged)
    job(spark, odd_dir)
    [plan] = plans
    post_explode_plan, explode_node, _ = plan.partition("Generate explode")
    assert explode_node and not re.search(
        "Aggregate|Sort|Window", _strip_subqueries(post_explode_plan)
    )


def _strip_subqueries(plan):
    return re.sub(r"(?m)^ *:.*$", "", plan)
