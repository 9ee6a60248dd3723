"""DuckDB reference queries that give the expected results for the purchasing cycle tests."""

from restock.plans import reports_sql
from restock.plans.erp_sql import REFRESH_ITEMS, REFRESH_STOCK
from restock.plans.publishing_sql import REFRESHED_AT, deduplicate_by_doc_id_sql

_RELOAD_CTES = f"WITH items AS MATERIALIZED ({REFRESH_ITEMS}), stock AS MATERIALIZED ({REFRESH_STOCK})"
_TABLES = {"items": "items", "stock": "stock"}
_LINES = reports_sql.sku_orders_sql(**_TABLES)
_BRANDS = reports_sql.brand_orders_sql(**_TABLES)

_MANIFEST_OUTPUTS = [
    ("stock_table", "FROM stock", "actual_qty"),
    ("item_details", reports_sql.item_details_sql(**_TABLES), "valuation_rate"),
    ("actual_stock", reports_sql.actual_stock_sql("stock"), "uae_total_qty"),
    ("demand_uae", reports_sql.demand_sql("uae", **_TABLES), "uae_6_month_demand"),
    ("demand_qat", reports_sql.demand_sql("qat", **_TABLES), "qat_6_month_demand"),
    (
        "combined_forecast",
        reports_sql.combined_forecast_sql(**_TABLES),
        "uae_6_month_forecast",
    ),
    ("danger_zone", reports_sql.danger_zone_sql(**_TABLES), "uae_2_month_demand"),
    ("sku_orders", _LINES, "total_value"),
    ("brand_orders", _BRANDS, "total_value"),
    ("demand_items", deduplicate_by_doc_id_sql(_LINES, "item_code"), "total_value"),
    ("brands", deduplicate_by_doc_id_sql(_BRANDS, "brand_code"), "total_value"),
]

FULL_CYCLE = f"""
    {_RELOAD_CTES}
    SELECT 'item_table' AS output_name, count(*) AS row_count, NULL::DOUBLE AS control_total FROM items
    UNION ALL SELECT 'meta', 1, NULL""" + "".join(
    f" UNION ALL SELECT '{name}', count(*), coalesce(sum({control_column}), 0) FROM ({query})"
    for name, query, control_column in _MANIFEST_OUTPUTS
)

FULL_CYCLE_RESTART = f"""
    {_RELOAD_CTES}
    SELECT doc_id, brand_code, uae_2_month_demand, qat_2_month_demand, total_value, {REFRESHED_AT} AS refreshed_at
    FROM ({deduplicate_by_doc_id_sql(_LINES, "item_code")})"""
