"""DuckDB reference queries used by the tests: each stream's expected output after processing all input."""

from restock.plans.erp_sql import VALID_RESPONSES, latest_bins_sql
from restock.plans.publishing_sql import deduplicate_by_doc_id_sql
from restock.plans.reports_sql import (
    BRAND_ORDERS,
    CHANNEL,
    DANGER_ZONE,
    MARKET,
    SALES,
    STOCK,
    union_markets_sql,
)

STREAM_STOCK_UPSERT = f"""
    SELECT * FROM (({latest_bins_sql(VALID_RESPONSES)}) UNION ALL BY NAME SELECT * FROM {STOCK})
    QUALIFY row_number() OVER (PARTITION BY item_code, warehouse ORDER BY response_id DESC NULLS LAST) = 1"""

STREAM_MARKET_FORECAST = f"""
    SELECT {MARKET} AS market, item_code, as_of, sum(coalesce(stock_qty, 0)) AS units, units / 3 AS monthly_forecast,
        ceil(monthly_forecast * 4)::BIGINT AS forecast_4_month
    FROM (SELECT *, max(entered_at) OVER () AS as_of FROM {SALES})
    WHERE posting_date >= as_of - to_months(3)
        AND item_code IS NOT NULL AND market IS NOT NULL AND {CHANNEL} IS NOT NULL
    GROUP BY market, item_code, as_of"""

STREAM_DANGER_ZONE = f"WITH danger_zone AS ({DANGER_ZONE}) " + union_markets_sql("""
    SELECT '<m>' AS market, item_code, <m>_monthly_forecast AS monthly_forecast, <m>_stock AS stock,
        <m>_2_month_demand AS demand
    FROM danger_zone WHERE demand > 0""")

STREAM_BRAND_PUBLISH = deduplicate_by_doc_id_sql(BRAND_ORDERS, "brand_code")

STREAM_DAILY_CHANNEL_SALES = f"""
    SELECT posting_day, market, channel, count(*) AS line_count, sum(quantity) AS units,
        count(*) FILTER (late) AS late_lines, sum(if(late, quantity, 0)) AS late_units
    FROM (
        SELECT posting_date::DATE AS posting_day, {MARKET} AS market, {CHANNEL} AS channel,
            coalesce(stock_qty, 0) AS quantity, entered_at::DATE > posting_day AS late
        FROM {SALES})
    WHERE posting_day IS NOT NULL AND market IS NOT NULL AND channel IS NOT NULL GROUP BY ALL"""
