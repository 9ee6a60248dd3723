"""DuckDB reference queries that the tests use to verify the purchasing jobs."""

from restock.plans.forecasting_sql import MONTHLY_DEMAND
from restock.plans.reports_sql import (
    ACTUAL_STOCK,
    BIN_FILTERS,
    CHANNEL,
    COMBINED_FORECAST,
    DANGER_ZONE,
    FORECAST_QAT,
    FORECAST_UAE,
    ITEM_DETAILS,
    MARKET,
    NOW,
    PURCHASES,
    REORDER_POINT,
    SALES,
    SKU_ORDERS,
    STOCK,
    union_markets_sql,
)

_REPORT_CTES = f"""
    forecast_uae AS ({FORECAST_UAE}), forecast_qat AS ({FORECAST_QAT}), actual_stock AS ({ACTUAL_STOCK}),
    item_details AS ({ITEM_DETAILS}), combined_forecast AS ({COMBINED_FORECAST}),
    uae_bins AS (FROM {STOCK} WHERE {BIN_FILTERS["uae"]}), qat_bins AS (FROM {STOCK} WHERE {BIN_FILTERS["qat"]})"""

OPEN_PURCHASE_ORDERS = f"""
    SELECT market, item_code, count(DISTINCT purchase_order) AS open_orders, sum(open_qty) AS on_order_qty,
        sum(open_qty * coalesce(rate, 0)) AS on_order_value,
        sum(if(due_on < '2026-05-31', open_qty, 0)) AS overdue_qty,
        min(due_on) FILTER (due_on >= '2026-05-31') AS next_due_on
    FROM (SELECT *, {MARKET} AS market, qty - coalesce(received_qty, 0) AS open_qty FROM {PURCHASES})
    WHERE status = 'Open' AND open_qty > 0 AND market IS NOT NULL GROUP BY ALL"""

ORDERS_NET_OF_PURCHASES = f"""
    SELECT item_code, brand_code, uae_2_month_demand + qat_2_month_demand AS demand,
        coalesce(coming, 0) AS on_order_qty, demand - on_order_qty AS net_demand, net_demand >= 1 AS still_to_order,
        if(still_to_order, net_demand * valuation_rate, 0) AS net_value
    FROM ({SKU_ORDERS})
    LEFT JOIN (SELECT item_code, sum(on_order_qty) AS coming FROM ({OPEN_PURCHASE_ORDERS}) GROUP BY ALL)
        USING (item_code)"""

ORDER_VALUE_BY_HORIZON = f"""
    SELECT h AS horizon_months, left(item_code, 4) AS brand_code, count(*) AS sku_count, sum(units) AS order_units,
        sum(units * coalesce(valuation_rate, 0)) AS total_value
    FROM (
        SELECT *, (ceil(uae_monthly_forecast * h) - coalesce(uae_stock, 0))
            + (ceil(qat_monthly_forecast * h) - coalesce(qat_stock, 0)) AS units
        FROM (SELECT *, unnest([2, 3, 4, 5, 6, 9]) AS h FROM ({COMBINED_FORECAST})))
    WHERE units >= 1 GROUP BY ALL"""

DEMAND_BY_MARKET_RULES = f"""
    WITH pairs AS (
        SELECT item_code, unnest((SELECT list(DISTINCT market) FROM market_rules)) AS market
        FROM {SALES} WHERE item_code IS NOT NULL AND posting_date >= {NOW} - to_months(6) GROUP BY item_code
    ), sold AS (
        SELECT market, item_code, sum(stock_qty) AS units
        FROM {SALES}
        JOIN (SELECT DISTINCT market, rule_value FROM market_rules WHERE rule_kind = 'company') ON company = rule_value
        WHERE posting_date >= {NOW} - to_months(3) AND {CHANNEL} IS NOT NULL GROUP BY ALL
    ), bins AS (
        SELECT market, item_code, warehouse, any_value(actual_qty) AS actual_qty
        FROM pairs JOIN {STOCK} USING (item_code) JOIN market_rules USING (market)
        WHERE warehouse IS NOT NULL GROUP BY market, item_code, warehouse
        HAVING NOT bool_or(rule_kind = 'deny_name' AND warehouse = rule_value
                OR rule_kind = 'deny_prefix' AND starts_with(warehouse, rule_value))
            AND (bool_or(rule_kind = 'allow_name' AND warehouse = rule_value
                    OR rule_kind = 'allow_prefix' AND starts_with(warehouse, rule_value))
                OR NOT bool_or(rule_kind IN ('allow_name', 'allow_prefix')))
    )
    SELECT market, item_code, coalesce(units, 0) / 3 AS monthly_forecast, coalesce(held, 0) AS stock,
        ceil(monthly_forecast * 2)::BIGINT - stock AS demand_2_month,
        ceil(monthly_forecast * 6)::BIGINT - stock AS demand_6_month
    FROM pairs
    LEFT JOIN sold USING (market, item_code)
    LEFT JOIN (SELECT market, item_code, sum(actual_qty) AS held FROM bins GROUP BY ALL) USING (market, item_code)"""

MARKET_TRANSFERS = " UNION ALL ".join(
    f"""
    SELECT item_code, '{source}' AS from_market, '{target}' AS to_market,
        least({target}_2_month_demand, -{source}_2_month_demand, {source}_stock) AS transfer_qty,
        {target}_2_month_demand - transfer_qty AS still_short, transfer_qty * valuation_rate AS transfer_value
    FROM ({DANGER_ZONE}) WHERE {target}_2_month_demand > 0 AND {source}_2_month_demand < 0 AND {source}_stock > 0"""
    for source, target in [("uae", "qat"), ("qat", "uae")]
)

REORDER_ALERTS = f"""
    SELECT item_code, reorder_point, coalesce(held, 0) AS on_hand, coalesce(promised, 0) AS reserved,
        on_hand - reserved AS available, reorder_point - available AS shortfall,
        available / uae_monthly_forecast AS months_of_cover
    FROM ({REORDER_POINT})
    LEFT JOIN (
        SELECT item_code, sum(actual_qty) AS held, sum(reserved_qty) AS promised
        FROM {STOCK} WHERE {BIN_FILTERS["uae"]} OR {BIN_FILTERS["qat"]} GROUP BY ALL
    ) USING (item_code)
    WHERE available <= reorder_point"""

SLOW_MOVER_DEMAND = f"WITH {_REPORT_CTES} " + union_markets_sql("""
    SELECT '<m>' AS market, item_code,
        list_sum([0, <m>_showroom_sales_6m, <m>_ecommerce_sales_6m, <m>_distribution_sales_6m]) AS units_6m,
        slow_<m>_forecast_10_months AS forecast_10_months, coalesce(<m>_total_qty, 0) AS stock,
        forecast_10_months - stock AS demand, demand * valuation_rate AS order_value
    FROM forecast_<m> LEFT JOIN actual_stock USING (item_code) LEFT JOIN item_details USING (item_code)
    WHERE list_sum([0, <m>_showroom_sales, <m>_ecommerce_sales, <m>_distribution_sales]) < 2
        AND units_6m > 0 AND demand >= 1""")

EXCESS_STOCK = f"WITH {_REPORT_CTES} " + union_markets_sql(f"""
    SELECT '<m>' AS market, item_code, stock, greatest(ceil(coalesce(<m>_monthly_forecast, 0) * 9), 0)::BIGINT AS need,
        stock - need AS excess_qty, excess_qty * valuation_rate AS excess_value,
        NOT EXISTS (
            FROM {SALES} line WHERE line.item_code = held.item_code
                AND {MARKET} = '<m>' AND stock_qty > 0 AND posting_date >= {NOW} - to_months(6)
        ) AS dead
    FROM (SELECT item_code, sum(coalesce(actual_qty, 0)) AS stock FROM <m>_bins GROUP BY ALL) held
    LEFT JOIN forecast_<m> USING (item_code) LEFT JOIN item_details USING (item_code)
    WHERE stock > need""")

QAT_ONLY_STOCK = f"""
    WITH {_REPORT_CTES}
    SELECT item_code, qat_stock, if(need >= 1, need, 0) AS reported_qty,
        if(need - qat_stock >= 1, need - qat_stock, 0) AS corrected_qty,
        (reported_qty - corrected_qty) * valuation_rate AS excess_value
    FROM (
        SELECT item_code, sum(coalesce(actual_qty, 0)) AS qat_stock
        FROM qat_bins ANTI JOIN uae_bins USING (item_code) GROUP BY ALL)
    LEFT JOIN (
        SELECT item_code, ceil(uae_monthly_forecast * 2) + ceil(qat_monthly_forecast * 2) AS need FROM combined_forecast
    ) USING (item_code)
    LEFT JOIN item_details USING (item_code)"""

SAFETY_STOCK = f"""
    SELECT market, item_code, mean_units, stddev_units, coalesce(brand_days, 60) AS lead_days,
        1.65 * stddev_units * sqrt(lead_days / 30) AS safety_stock,
        mean_units * lead_days / 30 + safety_stock AS reorder_level
    FROM (
        SELECT market, item_code, avg(units) AS mean_units, stddev_samp(units) AS stddev_units
        FROM ({MONTHLY_DEMAND}) WHERE posting_month >= '2025-05-01'
        GROUP BY ALL HAVING count(*) = 12 AND sum(units) > 0)
    LEFT JOIN (
        SELECT left(item_code, 4) AS brand_code, avg(received_on - ordered_on) AS brand_days
        FROM purchase_lines WHERE received_on >= ordered_on GROUP BY ALL
    ) ON brand_code = left(item_code, 4)"""

_ITEMS_WITH_DEMAND = union_markets_sql("""
    SELECT '<m>' AS market, item_code, <m>_monthly_forecast AS f, coalesce(<m>_stock, 0) AS stock
    FROM combined_forecast WHERE f > 0""")

_PLACED_PURCHASES = f"(FROM {PURCHASES} WHERE status NOT IN ('Draft', 'Cancelled'))"

SUPPLIER_PERFORMANCE = f"""
    SELECT supplier_name, count(*) AS line_count, sum(qty * coalesce(rate, 0)) AS spend,
        count(*) FILTER (due) AS due_lines,
        avg(if(received_on BETWEEN ordered_on AND due_on, 1, 0)) FILTER (due) AS on_time_share,
        sum(least(coalesce(received_qty, 0), qty)) FILTER (due) / nullif(sum(qty) FILTER (due), 0) AS fill_rate,
        avg(received_on - ordered_on) FILTER (received_on >= ordered_on) AS lead_days
    FROM (SELECT *, due_on < '2026-05-31' AS due FROM {_PLACED_PURCHASES}) GROUP BY supplier_name"""

SUPPLIER_ORDERS = f"""
    WITH of_item AS (
        SELECT DISTINCT ON (item_code) * FROM {_PLACED_PURCHASES} ORDER BY ordered_on DESC, po_line_id DESC
    ), of_brand AS (
        SELECT DISTINCT ON (brand_code) left(item_code, 4) AS brand_code, supplier_name
        FROM {_PLACED_PURCHASES} ORDER BY ordered_on DESC, po_line_id DESC
    )
    SELECT item_code, coalesce(of_item.supplier_name, of_brand.supplier_name) AS supplier_name,
        po_line_id IS NOT NULL AS bought_before, ceil(net_demand)::BIGINT AS order_qty,
        if(rate > 0, rate, valuation_rate) AS unit_price, order_qty * unit_price AS order_value
    FROM ({ORDERS_NET_OF_PURCHASES})
    LEFT JOIN ({ITEM_DETAILS}) USING (item_code)
    LEFT JOIN of_item USING (item_code)
    LEFT JOIN of_brand USING (brand_code)
    WHERE still_to_order"""

DELIVERIES_TO_EXPEDITE = f"WITH {_REPORT_CTES}, on_order AS ({OPEN_PURCHASE_ORDERS}) " + union_markets_sql(
    """
    SELECT market, item_code, coalesce(held, 0) AS stock,
        DATE '2026-05-31' + floor(greatest(stock, 0) * 30 / f)::INT AS runs_out_on, next_due_on, overdue_qty,
        next_due_on - runs_out_on AS days_without_stock, days_without_stock * f / 30 AS lost_units
    FROM (SELECT '<m>' AS market, item_code, <m>_monthly_forecast AS f FROM forecast_<m> WHERE f > 0)
    JOIN on_order USING (market, item_code)
    LEFT JOIN (SELECT item_code, sum(actual_qty) AS held FROM <m>_bins GROUP BY ALL) USING (item_code)
    WHERE runs_out_on < coalesce(next_due_on, DATE '2026-05-31' + 60)"""
)

STOCK_TURNOVER = f"WITH {_REPORT_CTES} " + union_markets_sql(f"""
    SELECT '<m>' AS market, left(item_code, 4) AS brand_code, sum(if(held > 0, held, 0) * cost) AS stock_value,
        sum(coalesce(<m>_monthly_forecast_6m, 0) * 12 * cost) AS yearly_cost_of_sales,
        yearly_cost_of_sales / stock_value AS turns_per_year
    FROM (SELECT item_code, avg(valuation_rate) AS cost FROM {STOCK} WHERE valuation_rate > 0 GROUP BY ALL)
    LEFT JOIN (SELECT item_code, sum(actual_qty) AS held FROM <m>_bins GROUP BY ALL) USING (item_code)
    LEFT JOIN forecast_<m> USING (item_code)
    GROUP BY brand_code HAVING stock_value > 0""")

MONTHLY_PURCHASE_PLAN = f"""
    WITH RECURSIVE combined_forecast AS ({COMBINED_FORECAST}),
    months(market, item_code, f, month_no, opening_stock, order_qty, expected_sales, closing_stock) AS (
        SELECT market, item_code, f, 0, 0::DOUBLE, 0::BIGINT, 0::BIGINT, stock FROM ({_ITEMS_WITH_DEMAND})
        UNION ALL
        SELECT market, item_code, f, month_no + 1, closing_stock,
            if(closing_stock <= ceil(f * 2), ceil(ceil(f * 4) - closing_stock), 0)::BIGINT AS bought,
            (ceil(f * (month_no + 1)) - ceil(f * month_no))::BIGINT AS sold, closing_stock + bought - sold
        FROM months WHERE month_no < 9
    )
    SELECT * EXCLUDE (f) FROM months WHERE month_no > 0"""

_ON_HAND_STOCK = union_markets_sql(
    """
    SELECT '<m>' AS market, item_code, sum(actual_qty) AS stock FROM <m>_bins GROUP BY item_code HAVING stock > 0"""
)

STOCK_AGEING = f"""
    WITH {_REPORT_CTES}, held AS ({_ON_HAND_STOCK}), receipts AS (
        SELECT {MARKET} AS market, item_code, DATE '2026-05-31' - received_on AS age, received_qty
        FROM {PURCHASES} WHERE received_qty > 0 AND age >= 0
        UNION ALL SELECT market, item_code, NULL, stock FROM held
    ), supplied AS (
        SELECT *, least(received_qty, stock + received_qty - sum(received_qty) OVER (
            PARTITION BY market, item_code ORDER BY age NULLS LAST ROWS UNBOUNDED PRECEDING)) AS units
        FROM receipts JOIN held USING (market, item_code)
    )
    SELECT market, item_code, CASE WHEN age <= 90 THEN '0-90' WHEN age <= 180 THEN '91-180'
            WHEN age <= 365 THEN '181-365' WHEN age > 365 THEN '366+' ELSE 'unknown' END AS age_band,
        sum(units) AS qty, sum(units * valuation_rate) AS stock_value
    FROM supplied LEFT JOIN item_details USING (item_code) WHERE units > 0 GROUP BY ALL"""

BRAND_MARGIN = f"""
    WITH lines AS (
        SELECT *, {MARKET} AS market, posting_date::DATE AS sold_on FROM {SALES}
        WHERE market IS NOT NULL AND item_code IS NOT NULL AND sold_on IS NOT NULL AND stock_qty + amount IS NOT NULL
    ), prices AS (
        SELECT DISTINCT ON (item_code, received_on) item_code AS bought, received_on, rate AS unit_cost
        FROM {PURCHASES} WHERE received_on IS NOT NULL AND received_qty > 0 AND rate > 0 ORDER BY po_line_id DESC
    )
    SELECT market, left(item_code, 4) AS brand_code, date_trunc('month', sold_on)::DATE AS posting_month,
        count(*) AS line_count, count(*) - count(unit_cost) AS uncosted_lines, sum(amount) AS revenue,
        coalesce(sum(stock_qty * unit_cost), 0) AS cost, coalesce(sum(amount - stock_qty * unit_cost), 0) AS margin
    FROM lines ASOF LEFT JOIN prices ON item_code = bought AND sold_on >= received_on GROUP BY ALL"""
