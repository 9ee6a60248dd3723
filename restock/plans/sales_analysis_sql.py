"""Exact DuckDB reference queries that the tests use to verify the sales analysis jobs."""

from restock.plans.reports_sql import CHANNEL, MARKET, NOW, SALES

ABC_CLASSES = f"""
    SELECT market, item_code, revenue_cents, revenue_rank, so_far / whole AS cumulative_share, CASE
        WHEN (so_far - revenue_cents) * 100 < whole * 80 THEN 'A'
        WHEN (so_far - revenue_cents) * 100 < whole * 95 THEN 'B' ELSE 'C' END AS abc_class
    FROM (
        SELECT *, row_number() OVER best_first AS revenue_rank, sum(revenue_cents) OVER best_first AS so_far,
            sum(revenue_cents) OVER (PARTITION BY market) AS whole
        FROM (
            SELECT {MARKET} AS market, item_code, sum(round(amount * 100)::BIGINT)::BIGINT AS revenue_cents
            FROM {SALES} WHERE posting_date >= {NOW} - to_months(6) AND item_code IS NOT NULL AND market IS NOT NULL
            GROUP BY ALL HAVING revenue_cents > 0)
        WINDOW best_first AS (PARTITION BY market ORDER BY revenue_cents DESC, item_code))"""

CHANNEL_SALES_ROLLUP = f"""
    SELECT (3 - grouping(market) - grouping(channel) - grouping(brand_code))::INT AS depth, market, channel, brand_code,
        sum(if(stock_qty > 0, stock_qty, 0)) AS units_sold, sum(if(stock_qty < 0, -stock_qty, 0)) AS units_returned,
        sum(coalesce(amount, 0)) AS revenue, count(DISTINCT item_code) AS item_count
    FROM (
        SELECT *, coalesce({MARKET}, 'other') AS market, coalesce({CHANNEL}, 'other') AS channel,
            left(item_code, 4) AS brand_code
        FROM {SALES} WHERE posting_date >= {NOW} - to_months(6) AND item_code IS NOT NULL)
    GROUP BY ROLLUP (market, channel, brand_code) HAVING count(*) > 0"""

DEMAND_SPIKES = f"""
    WITH lines AS (
        SELECT {MARKET} AS market, item_code, posting_date, stock_qty,
            median(stock_qty) FILTER (stock_qty > 0) OVER (PARTITION BY market, item_code) AS median_qty
        FROM {SALES}
        WHERE item_code IS NOT NULL AND posting_date IS NOT NULL AND market IS NOT NULL AND {CHANNEL} IS NOT NULL
    )
    SELECT market, item_code, median_qty, count(*) FILTER (spike) AS spike_lines,
        sum(stock_qty) FILTER (spike) AS spike_units, sum(stock_qty) / 3 AS monthly_forecast,
        sum(if(spike, median_qty, stock_qty)) / 3 AS calm_forecast
    FROM (SELECT *, stock_qty > 10 * median_qty AS spike FROM lines WHERE posting_date >= {NOW} - to_months(3))
    GROUP BY market, item_code, median_qty HAVING spike_lines > 0"""

LINE_SIZE_QUANTILES = f"""
    SELECT brand_code, channel, n AS line_count, sizes[(50 * n + 99) // 100] AS qty_p50,
        sizes[(90 * n + 99) // 100] AS qty_p90, sizes[(99 * n + 99) // 100] AS qty_p99
    FROM (
        SELECT left(item_code, 4) AS brand_code, {CHANNEL} AS channel, count(*) AS n,
            list(stock_qty ORDER BY stock_qty) AS sizes
        FROM {SALES} WHERE item_code IS NOT NULL AND stock_qty > 0 AND channel IS NOT NULL GROUP BY ALL)"""
