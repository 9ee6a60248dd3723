"""DuckDB reference queries that give the expected results for the history job tests."""

from restock.plans.erp_sql import VALID_RESPONSES, latest_bins_sql
from restock.plans.reports_sql import CHANNEL, MARKET, SALES, STOCK, reorder_point_sql


def _snapshot_sql(run_at: str) -> str:
    as_of = f"TIMESTAMP '{run_at}'"
    reorder_points = reorder_point_sql(
        f"(FROM {SALES} WHERE entered_at <= {as_of})", as_of
    )
    return f"SELECT ({as_of})::DATE AS snapshot_date, item_code, units_sold, reorder_point FROM ({reorder_points})"


DATED_REPORT_HISTORY = " UNION ALL ".join(
    map(
        _snapshot_sql,
        ["2026-05-29 08:30:00", "2026-05-30 18:00:00", "2026-05-31 08:30:00"],
    )
)

FORECAST_BACKFILL = f"""
    WITH runs AS (
        SELECT last_day(DATE '2025-06-01' + to_months(n::INT)) + TIME '08:30:00' AS run_at FROM range(12) t(n))
    SELECT run_at, {MARKET} AS market, item_code, coalesce(sum(stock_qty), 0) AS units,
        units / 3 AS monthly_forecast, ceil(monthly_forecast * 4)::BIGINT AS forecast_4_month
    FROM runs JOIN {SALES} ON entered_at <= run_at AND posting_date >= run_at - to_months(3)
    WHERE item_code IS NOT NULL AND market IS NOT NULL AND {CHANNEL} IS NOT NULL
    GROUP BY run_at, market, item_code"""

STOCK_HISTORY = f"""
    WITH observed AS (
        SELECT bins.*, fetched_at
        FROM ({latest_bins_sql(VALID_RESPONSES, "item_code, warehouse, response_id")}) bins
        JOIN erp_pages USING (response_id)
        UNION ALL BY NAME SELECT * FROM {STOCK}
    ), changes AS (
        SELECT *, [actual_qty, reserved_qty, valuation_rate, stock_value] AS figures FROM observed
        QUALIFY figures IS DISTINCT FROM lag(figures) OVER (
            PARTITION BY item_code, warehouse ORDER BY response_id NULLS FIRST)
    )
    SELECT item_code, warehouse, row_number() OVER bin AS version_no, actual_qty, reserved_qty, valuation_rate,
        stock_value, response_id, fetched_at AS valid_from, lead(fetched_at) OVER bin AS valid_to
    FROM changes WINDOW bin AS (PARTITION BY item_code, warehouse ORDER BY response_id NULLS FIRST)"""
