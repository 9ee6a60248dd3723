"""DuckDB reference query that gives the expected result for the maintenance job tests."""

from restock.plans.reports_sql import SALES

SALES_MONTH_TOTALS = f"""
    SELECT date_trunc('month', posting_date)::DATE AS posting_month, count(*) AS line_count,
        count(DISTINCT invoice) AS invoice_count, count(DISTINCT item_code) AS item_count,
        sum(coalesce(stock_qty, 0)) AS units, sum(coalesce(amount, 0)) AS amount, max(entered_at) AS last_entered_at
    FROM {SALES} GROUP BY 1"""
