"""Tests that sketch estimates match exact results within their error bounds."""

from datetime import datetime

import numpy as np
import pyarrow as pa
import pytest

from restock.plans import sales_analysis
from restock.plans.reports_sql import CHANNEL, MARKET
from tests.helpers import append_parquet_file, run_sql, write_tables

POSITIVE_SALES_SQL = "(FROM invoice_lines WHERE item_code IS NOT NULL AND stock_qty > 0 AND NOT isnan(stock_qty))"


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write several files whose item, customer and quantity cardinalities are far too high for exact sketches."""
    rng, num_rows = np.random.default_rng(4), 100_000

    def generate_invoice_lines():
        codes = np.where(
            rng.random(num_rows) < 0.33, 1, rng.zipf(1.05, num_rows) % 1_000_003
        )
        return pa.table(
            {
                "item_code": [f"BRN{code % 2}-{code}" for code in codes],
                "posting_date": [
                    datetime(2026, month, 5)
                    for month in rng.choice([1, 2, 4, 5], num_rows)
                ],
                "customer": rng.integers(150_000, size=num_rows).astype(str),
                "customer_group": ["VIP"] * num_rows,
                "company": ["UAE Co"] * num_rows,
                "stock_qty": rng.lognormal(size=num_rows),
            }
        )

    data_dir = write_tables(
        tmp_path_factory.mktemp("crowded"), invoice_lines=generate_invoice_lines()
    )
    for _ in range(3):
        append_parquet_file(data_dir, "invoice_lines", generate_invoice_lines())
    return data_dir


@pytest.fixture(params=["sample_dir", "odd_dir", "crowded_dir"])
def sales_dir(request):
    return request.getfixturevalue(request.param)


def test_brand_reach(spark, sales_dir):
    sql = f"""
        WITH lines AS (
            SELECT left(item_code, 4) AS brand, date_trunc('month', posting_date)::DATE AS month, customer, item_code
            FROM {POSITIVE_SALES_SQL})
        SELECT m.brand, m.month, count(DISTINCT customer), count(DISTINCT item_code)
        FROM (SELECT DISTINCT brand, month FROM lines) m
        JOIN lines ON lines.brand = m.brand AND lines.month BETWEEN m.month - to_months(2) AND m.month GROUP BY ALL"""
    exact = sorted(run_sql(sales_dir, sql)[1])
    estimated = sorted(sales_analysis.approx_brand_reach(spark, sales_dir).collect())
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    for estimate, expected in zip(estimated, exact):
        assert estimate[2:] == pytest.approx(expected[2:], rel=0.05)


def test_line_size_quantiles(spark, sales_dir):
    sql = f"""
        SELECT left(item_code, 4), {CHANNEL} AS channel, list(stock_qty)
        FROM {POSITIVE_SALES_SQL} WHERE channel IS NOT NULL GROUP BY ALL"""
    groups = {
        (brand, channel): np.array(sizes)
        for brand, channel, sizes in run_sql(sales_dir, sql)[1]
    }
    estimated = sales_analysis.approx_line_size_quantiles(spark, sales_dir).collect()
    assert sorted(row[:3] for row in estimated) == sorted(
        (*key, len(sizes)) for key, sizes in groups.items()
    )
    for row in estimated:
        sizes = groups[row[:2]]
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:], strict=True):
            assert estimate in sizes
            assert (sizes < estimate).mean() <= quantile + 0.005 and (
                sizes <= estimate
            ).mean() >= quantile - 0.005


def test_best_sellers(spark, sales_dir):
    sql = f"""
        SELECT market, item_code, count(*), sum(count(*)) OVER (PARTITION BY market)
        FROM (SELECT *, {MARKET} AS market FROM {POSITIVE_SALES_SQL}) WHERE market IS NOT NULL GROUP BY market, item_code"""
    estimates_by_key = {
        row[:2]: row
        for row in sales_analysis.approx_best_sellers(spark, sales_dir).collect()
    }
    for market, item_code, item_lines, market_lines in run_sql(sales_dir, sql)[1]:
        row = estimates_by_key.pop((market, item_code), None)
        if row is None:
            assert item_lines < 0.0005 * market_lines
        else:
            assert (
                item_lines >= 0.00025 * market_lines
                and row.market_lines == market_lines
            )
            assert abs(row.estimated_lines - item_lines) <= 0.00025 * market_lines
    assert not estimates_by_key
