"""DuckDB reference queries that the tests use to verify the audit jobs' results."""

from restock.plans.reports_sql import (
    BIN_FILTERS,
    CHANNEL,
    MARKET,
    NOW,
    SALES,
    SKU_ORDERS,
    STOCK,
)

UNKNOWN_ITEMS = f"""
    SELECT item_code, coalesce(lines, 0) AS line_count, coalesce(sold, 0) AS units,
        coalesce(bins, 0) AS bin_count, coalesce(held, 0) AS on_hand,
        (SELECT min(m.item_code) FROM item_master m
            WHERE lower(trim(m.item_code, ' ')) = lower(trim(used.item_code, ' '))) AS suggested_code
    FROM (
        FROM (SELECT item_code, count(*) AS lines, sum(stock_qty) AS sold FROM {SALES} GROUP BY ALL)
        FULL JOIN (SELECT item_code, count(*) AS bins, sum(actual_qty) AS held FROM {STOCK} GROUP BY ALL)
            USING (item_code)
    ) used ANTI JOIN item_master USING (item_code)
    WHERE item_code IS NOT NULL"""

DOCUMENT_KEY_COLLISIONS = """
    SELECT item_code, replace(item_code, '/', '-') AS doc_id, count(*) OVER (PARTITION BY doc_id) AS code_count,
        item_code = max(item_code) OVER (PARTITION BY doc_id) AS wins
    FROM (SELECT item_code FROM item_master UNION SELECT item_code FROM invoice_lines WHERE item_code IS NOT NULL)
    QUALIFY code_count > 1"""

SALES_RULE_COVERAGE = f"""
    SELECT company, customer_group, {MARKET} AS market, {CHANNEL} AS channel,
        market IS NOT NULL AND channel IS NOT NULL AS in_forecast,
        count(*) AS line_count, sum(coalesce(stock_qty, 0)) AS units, count(DISTINCT item_code) AS item_count
    FROM {SALES} WHERE posting_date >= {NOW} - to_months(6) GROUP BY company, customer_group"""

WAREHOUSE_RULE_COVERAGE = f"""
    SELECT warehouse, {BIN_FILTERS["uae"]} IS TRUE AS in_uae, {BIN_FILTERS["qat"]} IS TRUE AS in_qat, count(*) AS bin_count,
        count(*) FILTER (actual_qty < 0) AS negative_bins, sum(coalesce(actual_qty, 0)) AS on_hand,
        sum(coalesce(reserved_qty, 0)) AS reserved, sum(coalesce(stock_value, 0)) AS stock_value
    FROM {STOCK} GROUP BY warehouse"""

REPEATED_SALES_IMPACT = f"""
    WITH lines AS (SELECT * EXCLUDE (entered_at) FROM {SALES} WHERE posting_date >= {NOW} - to_months(3))
    SELECT item_code, all_lines - distinct_lines AS extra_lines, units, distinct_units,
        CASE WHEN units >= 2 THEN ceil(units / 3 * 2)::BIGINT END AS reorder_point,
        CASE WHEN distinct_units >= 2 THEN ceil(distinct_units / 3 * 2)::BIGINT END AS distinct_reorder_point
    FROM (SELECT item_code, count(*) AS all_lines, sum(coalesce(stock_qty, 0)) AS units FROM lines GROUP BY ALL)
    JOIN (
        SELECT item_code, count(*) AS distinct_lines, sum(coalesce(stock_qty, 0)) AS distinct_units
        FROM (SELECT DISTINCT * FROM lines) GROUP BY ALL
    ) USING (item_code)
    WHERE extra_lines > 0"""

INVOICE_TOTAL_CHECK = f"""
    SELECT invoice, count(*) AS line_count, count(*) FILTER (amount_gap > 0.011) AS bad_amounts,
        count(*) FILTER (vat_gap > 0.011) AS bad_vat, count(*) FILTER (total_gap > 0.011) AS bad_totals,
        max(list_max([gap FOR gap IN [amount_gap, vat_gap, total_gap] IF gap > 0.011])) AS largest_gap
    FROM (
        SELECT invoice, abs(amount - stock_qty * rate) AS amount_gap,
            abs(vat_5_amount - amount * vat_5_rate / 100) AS vat_gap,
            abs(total - (amount + total_tax + total_other_charges)) AS total_gap
        FROM {SALES} WHERE invoice IS NOT NULL)
    GROUP BY invoice HAVING bad_amounts + bad_vat + bad_totals > 0"""

WEIGHTED_COST_GAP = f"""
    SELECT brand_code, count(*) AS sku_count, count(*) - count(weighted) AS fallback_skus,
        sum(total_value) AS plain_value,
        sum((uae_2_month_demand + qat_2_month_demand) * coalesce(weighted, valuation_rate)) AS weighted_value
    FROM ({SKU_ORDERS})
    SEMI JOIN item_master USING (item_code)
    LEFT JOIN (
        SELECT item_code, sum(actual_qty * valuation_rate) / sum(actual_qty) AS weighted
        FROM {STOCK} WHERE actual_qty > 0 AND valuation_rate > 0 GROUP BY ALL
    ) USING (item_code)
    GROUP BY brand_code"""
