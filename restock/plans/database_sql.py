"""DuckDB reference query that gives the expected result for the database job tests."""

from restock.plans.reports_sql import STOCK

DATABASE_ROUND_TRIP = f"""
    SELECT *, avg(valuation_rate) FILTER (valuation_rate > 0) OVER (PARTITION BY item_code) AS avg_valuation_rate
    FROM {STOCK}"""
