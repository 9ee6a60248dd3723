"""DuckDB reference queries that give the expected results for the publishing and dashboard job tests."""

from restock.plans.reports_sql import BRAND_ORDERS, SALES, SKU_ORDERS, sku_orders_sql

REFRESHED_AT = "'2026-05-31T08:30:00'"

_DEMAND = "uae_2_month_demand + qat_2_month_demand"
_ORDER_BY_VALUE_DESC = "round(total_value, 6) DESC NULLS LAST"
_SKU_RANK = f"row_number() OVER (PARTITION BY brand_code ORDER BY {_ORDER_BY_VALUE_DESC}, item_code)"
_SKUS = f"""list(struct_pack(
    code := item_code, name := item_name, uae := uae_2_month_demand, qat := qat_2_month_demand,
    cost := valuation_rate, value := total_value) ORDER BY {_ORDER_BY_VALUE_DESC}, item_code) AS skus"""


def deduplicate_by_doc_id_sql(query: str, key_column: str) -> str:
    return f"""
        SELECT * FROM (SELECT replace({key_column}, '/', '-') AS doc_id, * FROM ({query}))
        QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY {key_column} DESC) = 1"""


def _format_currency_sql(amount: str) -> str:
    return f"'AED' || chr(160) || format('{{:,}}', round(round(coalesce({amount}, 0), 6))::BIGINT)"


PUBLISH_SNAPSHOT = f"""
    SELECT 'demand_items' AS collection, * REPLACE (doc_id AS item_code) FROM ({deduplicate_by_doc_id_sql(SKU_ORDERS, "item_code")})
    UNION ALL BY NAME SELECT 'brands' AS collection, * FROM ({deduplicate_by_doc_id_sql(BRAND_ORDERS, "brand_code")})
    UNION ALL BY NAME SELECT 'meta' AS collection, 'last_updated' AS doc_id, {REFRESHED_AT} AS refreshed_at"""

_LAST_WEEK = "TIMESTAMP '2026-05-24 08:30:00'"
_LAST_WEEKS_ORDERS = sku_orders_sql(
    sales=f"(FROM {SALES} WHERE entered_at <= {_LAST_WEEK})", now=_LAST_WEEK
)

PUBLISH_CHANGES = f"""
    WITH o AS ({deduplicate_by_doc_id_sql(_LAST_WEEKS_ORDERS, "item_code")}), n AS ({deduplicate_by_doc_id_sql(SKU_ORDERS, "item_code")})
    SELECT doc_id,
        CASE WHEN o.item_code IS NULL THEN 'added' WHEN n.item_code IS NULL THEN 'removed' ELSE 'changed' END
            AS change_kind,
        o.uae_2_month_demand + o.qat_2_month_demand AS old_demand,
        n.uae_2_month_demand + n.qat_2_month_demand AS new_demand,
        o.total_value AS old_value, n.total_value AS new_value
    FROM o FULL JOIN n USING (doc_id)
    WHERE o.item_code IS DISTINCT FROM n.item_code
        OR o.uae_2_month_demand <> n.uae_2_month_demand OR o.qat_2_month_demand <> n.qat_2_month_demand"""

DASHBOARD_TOTALS = f"""
    SELECT *, {_format_currency_sql("total_value")} AS value_label, format('{{:,}}', sku_count) AS sku_label
    FROM (
        SELECT coalesce(sum(total_value), 0) AS total_value, count(DISTINCT brand_code) AS brand_count,
            count(*) AS sku_count
        FROM ({SKU_ORDERS}))"""

BRAND_CARDS = f"""
    SELECT brand_code, brand, row_number() OVER (ORDER BY {_ORDER_BY_VALUE_DESC}, brand_code) AS brand_rank,
        total_value, sku_count
    FROM ({BRAND_ORDERS})
    JOIN (SELECT brand_code, count(*) AS sku_count FROM ({SKU_ORDERS}) GROUP BY ALL) USING (brand_code)"""

DASHBOARD_FEED = f"""
    SELECT * FROM ({BRAND_CARDS})
    JOIN (SELECT brand_code, {_SKUS} FROM ({SKU_ORDERS}) GROUP BY brand_code) USING (brand_code)"""

DASHBOARD_FEED_PAGES = f"""
    SELECT * FROM ({BRAND_CARDS})
    JOIN (
        SELECT brand_code, page_no, count(*) OVER (PARTITION BY brand_code) AS page_count, {_SKUS}
        FROM (SELECT *, ({_SKU_RANK} + 99) // 100 AS page_no FROM ({SKU_ORDERS}))
        GROUP BY brand_code, page_no
    ) USING (brand_code)"""

DASHBOARD_SKU_ROWS = f"""
    SELECT item_code, brand_code, {_SKU_RANK} AS sku_rank,
        printf('%+d', floor(uae_2_month_demand + 0.5)::BIGINT) AS uae_label,
        printf('%+d', floor(qat_2_month_demand + 0.5)::BIGINT) AS qat_label,
        uae_2_month_demand < 0 AS uae_surplus, qat_2_month_demand < 0 AS qat_surplus,
        {_format_currency_sql("valuation_rate")} AS cost_label, {_format_currency_sql("total_value")} AS value_label
    FROM ({SKU_ORDERS})"""

DASHBOARD_BY_DEMAND = f"""
    SELECT item_code, brand_code, {_DEMAND} AS demand, total_value,
        row_number() OVER (ORDER BY demand DESC, item_code) AS demand_rank,
        row_number() OVER (PARTITION BY brand_code ORDER BY demand DESC, item_code) AS rank_in_brand,
        sum(demand) OVER (PARTITION BY brand_code) AS brand_demand
    FROM ({SKU_ORDERS})"""
