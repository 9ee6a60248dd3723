"""Tests for the standard reports, using a dataset small enough to verify by hand."""

from dataclasses import replace
from datetime import datetime

import pytest

from restock import DEFAULTS, Market
from restock.plans import publishing, purchasing, reports
from tests.helpers import (
    column_by_key,
    read_csv_rows,
    make_item,
    make_sale,
    make_stock_bin,
    write_tables,
)


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("shop"),
        item_master=[
            make_item("AAAA-1", "Helmet"),
            make_item("AAAA/2", "Visor", "Acme"),
            make_item("BBBB-1", "Boot", "Bolt"),
            make_item("BBBB-2", "Glove", "Bolt"),
            make_item("CCCC-1", "Jacket", "Crest"),
            make_item("DDDD-1", "Strap", "Dune"),
        ],
        stock_bins=[
            make_stock_bin("AAAA-1", "Store A", 2, 100),
            make_stock_bin("AAAA-1", "DHS", 1, 120),
            make_stock_bin("AAAA-1", "Returned Items", 9, 140),
            make_stock_bin("AAAA-1", None, 50, 0),
            make_stock_bin("AAAA/2", "QAT-TO-DXB", 1, 10),
            make_stock_bin("BBBB-1", "DHW-1", 7, 50),
            make_stock_bin("BBBB-2", "Store A", 0, 20),
            make_stock_bin("BBBB-2", "DHS", 10, 20),
            make_stock_bin("CCCC-1", "Store A", -2, 0),
        ],
        invoice_lines=[
            make_sale("AAAA-1", "2026-05-01", 10),
            make_sale("AAAA-1", "2026-04-01", 2, customer_group="Amazon"),
            make_sale("AAAA-1", "2026-04-02", -1, customer_group="Amazon"),
            make_sale("AAAA-1", "2026-04-03", 5, customer_group="Staff"),
            make_sale(
                "AAAA-1", "2026-03-01", 4, customer_group="B2B", company="QAT Co"
            ),
            make_sale("AAAA-1", "2026-02-28", 6),
            make_sale("AAAA/2", "2026-06-15", 6),
            make_sale("BBBB-1", "2026-05-10", 3, company="QAT Co"),
            make_sale("BBBB-2", "2026-05-10", 2, customer_group="B2B"),
            make_sale("CCCC-1", "2026-01-15", 3),
            make_sale("CCCC-1", "2025-11-30", 99),
            make_sale("ZZZZ-1", "2026-05-20", 1),
            make_sale("ZZZZ-1", "2026-05-21", float("nan")),
        ],
    )


def test_cost_is_unweighted_mean_of_positive_rates_across_warehouses(spark, shop):
    costs = column_by_key(reports.item_details(spark, shop), "valuation_rate")
    assert costs == {
        "AAAA-1": 120,
        "AAAA/2": 10,
        "BBBB-1": 50,
        "BBBB-2": 20,
        "CCCC-1": 0,
        "DDDD-1": 0,
    }


def test_forecast_counts_only_channel_sales_and_distinguishes_no_sales_from_older_sales(
    spark, shop
):
    rows = reports.forecast_uae(spark, shop).collect()
    assert {
        r.item_code: (
            r.units_sold,
            r.uae_4_month_forecast,
            r.slow_uae_forecast_10_months,
        )
        for r in rows
    } == {
        "AAAA-1": (16, 15, 29),
        "AAAA/2": (6, 8, 10),
        "BBBB-1": (0, 0, 0),
        "BBBB-2": (2, 3, 4),
        "CCCC-1": (None, 0, 5),
        "ZZZZ-1": (1, 2, 2),
    }


def test_reorder_point_includes_all_companies_and_customer_groups(spark, shop):
    reorder_points = column_by_key(reports.reorder_point(spark, shop), "reorder_point")
    assert reorder_points == {"AAAA-1": 14, "AAAA/2": 4, "BBBB-1": 2, "BBBB-2": 2}


def test_stock_without_home_market_bin_is_included_only_when_configured(spark, shop):
    expected = {"AAAA-1": 1, "AAAA/2": 1, "BBBB-2": 10, "CCCC-1": None}
    assert column_by_key(reports.actual_stock(spark, shop), "qat_total_qty") == expected
    lenient_settings = replace(DEFAULTS, require_home_bin=False)
    assert column_by_key(
        reports.actual_stock(spark, shop, lenient_settings), "qat_total_qty"
    ) == expected | {"BBBB-1": 7}
    assert "BBBB-1" not in column_by_key(
        reports.sku_orders(spark, shop, lenient_settings), "total_value"
    )


def test_demand_is_null_without_stock_and_excludes_unknown_items(spark, shop):
    demand = column_by_key(reports.demand_uae(spark, shop), "uae_3_month_demand")
    assert demand == {
        "AAAA-1": 9,
        "AAAA/2": 5,
        "BBBB-1": None,
        "BBBB-2": 2,
        "CCCC-1": 2,
    }


def test_surplus_offsets_order_but_not_stockout_risk(spark, shop):
    shortages = column_by_key(reports.danger_zone(spark, shop), "qat_2_month_demand")
    assert shortages == {
        "AAAA-1": 2,
        "AAAA/2": -1,
        "BBBB-1": 2,
        "BBBB-2": -10,
        "CCCC-1": 0,
        "ZZZZ-1": 0,
    }
    order_values = column_by_key(reports.sku_orders(spark, shop), "total_value")
    assert order_values == {
        "AAAA-1": 960,
        "AAAA/2": 20,
        "BBBB-1": 100,
        "CCCC-1": 0,
        "ZZZZ-1": None,
    }


def test_brand_and_dashboard_totals(spark, shop):
    brands = sorted(map(tuple, reports.brand_orders(spark, shop).collect()))
    assert brands == [
        ("AAAA", "Acme", 980),
        ("BBBB", "Bolt", 100),
        ("CCCC", "Crest", 0),
        ("ZZZZ", None, 0),
    ]
    assert tuple(publishing.dashboard_totals(spark, shop).first()) == (
        1080,
        4,
        5,
        "AED\xa01,080",
        "5",
    )


def test_markets_and_order_horizon_are_configurable(spark, shop):
    outlet = Market("outlet", ("Outlet's \\ Co",), allow_names=("Returned Items",))
    settings = replace(DEFAULTS, markets=(*DEFAULTS.markets, outlet), order_horizon=3)
    line = (
        reports.sku_orders(spark, shop, settings).filter("item_code = 'AAAA-1'").first()
    )
    assert (
        line.uae_3_month_demand,
        line.qat_3_month_demand,
        line.outlet_3_month_demand,
    ) == (9, 3, -9)
    assert line.total_value == 360


def test_demand_files_follow_report_row_order_for_each_market(
    spark, sample_dir, settings, many_partitions
):
    columns = reports.market_demand(spark, sample_dir, settings).columns
    ordered_rows = (
        reports.demand_report_order(spark, sample_dir).orderBy("report_row").collect()
    )
    for market in ("qat", "uae"):
        rows = read_csv_rows(
            f"{settings.output_dir}/reports/demand_{market}/snapshot_date=2026-05-31"
        )
        assert [row["item_code"] for row in rows] == [
            row.item_code for row in ordered_rows if row.market == market
        ]
    assert list(rows[0]) == columns


def test_order_files_are_sorted(spark, sample_dir, settings, many_partitions):
    reports.sku_orders(spark, sample_dir, settings)
    reports.brand_orders(spark, sample_dir, settings)
    report_dir = f"{settings.output_dir}/reports"
    item_codes = [row["item_code"] for row in read_csv_rows(f"{report_dir}/sku_orders")]
    brands = [
        (-float(row["total_value"]), row["brand_code"])
        for row in read_csv_rows(f"{report_dir}/brand_orders")
    ]
    assert item_codes and item_codes == sorted(item_codes)
    assert brands and brands == sorted(brands)


def test_rerun_overwrites_snapshot_partition_even_with_empty_result(
    spark, shop, settings, tmp_path
):
    reports.danger_zone(spark, shop, settings.at(datetime(2026, 5, 30, 8, 30)))
    reports.danger_zone(spark, shop, settings)
    reports.danger_zone(spark, write_tables(tmp_path), settings)
    report_dir = f"{settings.output_dir}/reports/danger_zone"
    assert len(read_csv_rows(f"{report_dir}/snapshot_date=2026-05-30")) == 6
    assert read_csv_rows(f"{report_dir}/snapshot_date=2026-05-31") == []


def test_rules_table_supports_any_number_of_markets(spark, tmp_path):
    rules = [
        {"market": f"m{n}", "rule_kind": "company", "rule_value": f"Co {n}"}
        for n in range(10_001)
    ]
    data_dir = write_tables(
        tmp_path,
        market_rules=rules,
        invoice_lines=[make_sale("A", "2026-05-01", 9, company="Co 7")],
        stock_bins=[make_stock_bin("A", "Store", 2)],
    )
    demand_by_market = column_by_key(
        purchasing.demand_by_market_rules(spark, data_dir), "demand_2_month", "market"
    )
    assert demand_by_market == {rule["market"]: -2 for rule in rules} | {"m7": 4}
