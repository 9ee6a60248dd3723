"""DuckDB reference queries that give the expected results for the ERP job tests."""

from restock.plans.reports_sql import STOCK, actual_stock_sql

_RESPONSES = """(
    SELECT *, CASE WHEN json_type(page, '$.data') = 'ARRAY' THEN json_array_length(page, '$.data')::BIGINT END AS size
    FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS page FROM erp_pages))"""

_PAGES = f"""(
    SELECT * FROM {_RESPONSES} WHERE size IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY resource, pull_id, limit_start ORDER BY response_id DESC) = 1)"""

_VALID_PAGES = f"""(
    SELECT * FROM {_PAGES} WHERE size > 0 AND limit_start >= 0 AND limit_start % 500 = 0
    QUALIFY limit_start = 500 * (row_number() OVER (PARTITION BY resource, pull_id ORDER BY limit_start) - 1))"""

ERP_PULL_AUDIT = f"""
    WITH pulls AS (
        SELECT resource, pull_id, count(*) AS responses, count(*) - count(size) AS bad_responses
        FROM {_RESPONSES} GROUP BY ALL
    ), walks AS (
        SELECT pulls.*, 500 * count(size) AS stop_offset, coalesce(sum(size), 0)::BIGINT AS record_count
        FROM pulls LEFT JOIN {_VALID_PAGES} USING (resource, pull_id) GROUP BY ALL
    )
    SELECT w.*, p.size IS NOT NULL AS complete
    FROM walks w LEFT JOIN {_PAGES} p
        ON (p.resource, p.pull_id, p.limit_start) = (w.resource, w.pull_id, w.stop_offset)"""

VALID_RESPONSES = f"(SELECT * FROM {_RESPONSES} WHERE size IS NOT NULL)"

_COMPLETE_PULL_RESPONSES = f"""(
    SELECT * FROM {_VALID_PAGES} JOIN ({ERP_PULL_AUDIT}) USING (resource, pull_id) WHERE complete)"""


def _latest_records_sql(
    responses: str,
    resource: str,
    keys: str,
    string_fields: str,
    numeric_fields: str = "",
) -> str:
    select_exprs = [
        *(
            f"CASE WHEN json_type(record, '{n}') = 'VARCHAR' THEN record ->> '{n}' END AS {n}"
            for n in string_fields.split()
        ),
        *(
            f"try_cast(CASE WHEN json_type(record, '{n}') <> 'VARCHAR' THEN record ->> '{n}' END AS DOUBLE) AS {n}"
            for n in numeric_fields.split()
        ),
    ]
    return f"""
        SELECT * EXCLUDE (place) FROM (
            SELECT {", ".join(select_exprs)}, response_id, place
            FROM (
                SELECT response_id, unnest(json_extract(page, '$.data[*]')) AS record, unnest(range(size)) AS place
                FROM {responses} WHERE resource = '{resource}'))
        WHERE item_code IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY response_id DESC, place DESC) = 1"""


def latest_bins_sql(responses: str, keys: str = "item_code, warehouse") -> str:
    numeric_fields = "actual_qty reserved_qty valuation_rate stock_value"
    return _latest_records_sql(
        responses, "Bin", keys, "item_code warehouse", numeric_fields
    )


def _full_refresh_sql(source_query: str, target_table: str) -> str:
    return f"""
        WITH pulled AS (SELECT * EXCLUDE (response_id) FROM ({source_query}))
        SELECT * FROM pulled UNION ALL SELECT * FROM {target_table} WHERE NOT EXISTS (FROM pulled)"""


_PULLED_ITEMS = _latest_records_sql(
    _COMPLETE_PULL_RESPONSES, "Item", "item_code", "item_code item_name brand"
)

REFRESH_ITEMS = _full_refresh_sql(_PULLED_ITEMS, "item_master")
REFRESH_STOCK = _full_refresh_sql(latest_bins_sql(_COMPLETE_PULL_RESPONSES), STOCK)
REFRESH_MARKET_STOCK = (
    f"WITH reloaded AS ({REFRESH_STOCK}) {actual_stock_sql('reloaded')}"
)

UPSERT_ITEMS = f"""
    WITH pulled AS ({_PULLED_ITEMS})
    SELECT p.item_code, p.item_name, p.brand, CASE
        WHEN m.item_code IS NULL THEN 'inserted'
        WHEN p.item_name IS DISTINCT FROM m.item_name OR p.brand IS DISTINCT FROM m.brand THEN 'updated'
        ELSE 'unchanged' END AS merge_action
    FROM pulled p LEFT JOIN item_master m ON p.item_code = m.item_code
    UNION ALL
    SELECT *, 'kept' FROM item_master ANTI JOIN pulled USING (item_code)"""

MERGE_STOCK_CHANGES = f"""
    SELECT coalesce(o.item_code, n.item_code) AS item_code, coalesce(o.warehouse, n.warehouse) AS warehouse,
        CASE WHEN o.item_code IS NULL THEN 'added' WHEN n.item_code IS NULL THEN 'removed' ELSE 'changed' END
            AS change_kind,
        o.actual_qty AS old_qty, n.actual_qty AS new_qty,
        coalesce(n.actual_qty, 0) - coalesce(o.actual_qty, 0) AS qty_change,
        o.valuation_rate AS old_rate, n.valuation_rate AS new_rate
    FROM {STOCK} o
    FULL JOIN ({REFRESH_STOCK}) n ON o.item_code = n.item_code AND o.warehouse IS NOT DISTINCT FROM n.warehouse
    WHERE o.item_code IS DISTINCT FROM n.item_code
        OR o.actual_qty IS DISTINCT FROM n.actual_qty OR o.reserved_qty IS DISTINCT FROM n.reserved_qty
        OR o.valuation_rate IS DISTINCT FROM n.valuation_rate OR o.stock_value IS DISTINCT FROM n.stock_value"""
