"""DuckDB reference queries for the standard reports, using the default settings.

The tests compare Spark job output with these queries. Each market and time window is computed
separately to provide an independent check on the Spark plans, which compute them together.
"""

NOW = "TIMESTAMP '2026-05-31 08:30:00'"

COMPANIES = {"uae": "'UAE Co'", "qat": "'QAT Co'"}
CUSTOMER_GROUPS = {
    "showroom": "'Individual', 'VIP', 'Customers', 'Walk-In Customers'",
    "ecommerce": "'Market Place', 'Amazon', 'Web Shop'",
    "distribution": "'Dealers and Distribution', 'B2B'",
}
BIN_FILTERS = {
    "uae": "(warehouse NOT IN ('DHS', 'Qatar Receiving', 'Returned Items') AND NOT starts_with(warehouse, 'DHW'))",
    "qat": "(warehouse IN ('DHS', 'Qatar Receiving', 'QAT-TO-DXB') OR starts_with(warehouse, 'DHW'))",
}
MARKET = (
    "CASE company "
    + " ".join(
        f"WHEN {company} THEN '{market}'" for market, company in COMPANIES.items()
    )
    + " END"
)
CHANNEL = (
    "CASE "
    + " ".join(
        f"WHEN customer_group IN ({groups}) THEN '{channel}'"
        for channel, groups in CUSTOMER_GROUPS.items()
    )
    + " END"
)


def _nan_to_null_sql(table: str, columns: str) -> str:
    replacements = ", ".join(
        f"if(isnan({name}), NULL, {name}) AS {name}" for name in columns.split()
    )
    return f"(SELECT * REPLACE ({replacements}) FROM {table})"


SALES = _nan_to_null_sql(
    "invoice_lines",
    "stock_qty rate amount vat_5_rate vat_5_amount total_tax total_other_charges total",
)
STOCK = _nan_to_null_sql(
    "stock_bins", "actual_qty reserved_qty valuation_rate stock_value"
)
PURCHASES = _nan_to_null_sql("purchase_lines", "qty received_qty rate")
ITEMS = "item_master"


def union_markets_sql(template: str) -> str:
    """Substitute each market code for ``<m>`` in ``template`` and combine the queries with UNION ALL."""
    return " UNION ALL ".join(
        f"({template.replace('<m>', market)})" for market in COMPANIES
    )


def item_details_sql(items: str = ITEMS, stock: str = STOCK) -> str:
    return f"""
        SELECT item.*, coalesce((
            SELECT avg(bin.valuation_rate) FROM {stock} bin
            WHERE bin.item_code = item.item_code AND bin.valuation_rate > 0
        ), 0) AS valuation_rate
        FROM {items} item"""


def forecast_sql(market: str, sales: str = SALES, now: str = NOW) -> str:
    def sales_window_sql(months: int, suffix: str) -> str:
        channel_sums = ", ".join(
            f"sum(if(market = '{market}' AND channel = '{channel}', stock_qty, 0)) AS {market}_{channel}_sales{suffix}"
            for channel in CUSTOMER_GROUPS
        )
        return f"""(
            SELECT item_code, sum(if(market = '{market}', stock_qty, 0)) AS units_sold{suffix}, {channel_sums}
            FROM (SELECT *, {MARKET} AS market, {CHANNEL} AS channel FROM {sales})
            WHERE item_code IS NOT NULL AND posting_date >= {now} - to_months({months}) GROUP BY ALL)"""

    def run_rate_sql(months: int, suffix: str) -> str:
        return (
            "("
            + " + ".join(
                f"coalesce({market}_{channel}_sales{suffix}, 0)"
                for channel in CUSTOMER_GROUPS
            )
            + f") / {months}"
        )

    return f"""
        SELECT item_code, recent.* EXCLUDE (item_code), long.* EXCLUDE (item_code),
            {run_rate_sql(3, "")} AS {market}_monthly_forecast,
            ceil({market}_monthly_forecast * 4)::BIGINT AS {market}_4_month_forecast,
            {run_rate_sql(6, "_6m")} AS {market}_monthly_forecast_6m,
            ceil({market}_monthly_forecast_6m * 10)::BIGINT AS slow_{market}_forecast_10_months
        FROM {sales_window_sql(6, "_6m")} long LEFT JOIN {sales_window_sql(3, "")} recent USING (item_code)"""


def reorder_point_sql(sales: str = SALES, now: str = NOW) -> str:
    return f"""
        SELECT item_code, sum(stock_qty) AS units_sold, units_sold / 3 AS uae_monthly_forecast,
            uae_monthly_forecast * 4 AS uae_4_month_forecast, ceil(uae_monthly_forecast * 2)::BIGINT AS reorder_point
        FROM {sales} WHERE item_code IS NOT NULL AND posting_date >= {now} - to_months(3)
        GROUP BY item_code HAVING units_sold >= 2"""


def actual_stock_sql(stock: str = STOCK) -> str:
    uae_sql, qat_sql = (
        f"(SELECT item_code, sum(actual_qty) AS {market}_total_qty FROM {stock} WHERE {bin_filter} GROUP BY ALL)"
        for market, bin_filter in BIN_FILTERS.items()
    )
    return f"SELECT * FROM {uae_sql} LEFT JOIN {qat_sql} USING (item_code)"


def demand_sql(market: str, items: str = ITEMS, stock: str = STOCK) -> str:
    sales_columns = ", ".join(
        f"units_sold{suffix}, "
        + ", ".join(f"{market}_{channel}_sales{suffix}" for channel in CUSTOMER_GROUPS)
        for suffix in ("", "_6m")
    )
    demand_columns = ", ".join(
        f"ceil({market}_monthly_forecast * {horizon})::BIGINT - {market}_total_qty AS {market}_{horizon}_month_demand"
        for horizon in (3, 4, 5, 6, 9)
    )
    return f"""
        SELECT item_code, left(item_code, 4) AS brand_code, {sales_columns}, {market}_monthly_forecast, {market}_monthly_forecast_6m,
            slow_{market}_forecast_10_months, item_name, brand, valuation_rate, {demand_columns},
            uae_total_qty AS uae_stock, qat_total_qty AS qat_stock
        FROM ({forecast_sql(market)})
        JOIN ({item_details_sql(items, stock)}) USING (item_code)
        LEFT JOIN ({actual_stock_sql(stock)}) USING (item_code)"""


def combined_forecast_sql(
    items: str = ITEMS, stock: str = STOCK, sales: str = SALES, now: str = NOW
) -> str:
    return f"""
        SELECT item_code, uae_monthly_forecast, uae_4_month_forecast, qat_monthly_forecast, qat_4_month_forecast,
            item_name, brand, valuation_rate,
            ceil(uae_monthly_forecast * 6)::BIGINT AS uae_6_month_forecast,
            ceil(qat_monthly_forecast * 6)::BIGINT AS qat_6_month_forecast,
            uae_total_qty AS uae_stock, qat_total_qty AS qat_stock
        FROM ({forecast_sql("uae", sales, now)})
        JOIN ({forecast_sql("qat", sales, now)}) USING (item_code)
        LEFT JOIN ({actual_stock_sql(stock)}) USING (item_code)
        LEFT JOIN ({item_details_sql(items, stock)}) USING (item_code)"""


def danger_zone_sql(**tables: str) -> str:
    return f"""
        SELECT * FROM (
            SELECT item_code, left(item_code, 4) AS brand_code, item_name, valuation_rate, brand,
                uae_monthly_forecast, qat_monthly_forecast,
                ceil(uae_monthly_forecast * 2)::BIGINT - coalesce(c.uae_stock, 0) AS uae_2_month_demand,
                ceil(qat_monthly_forecast * 2)::BIGINT - coalesce(c.qat_stock, 0) AS qat_2_month_demand,
                coalesce(c.uae_stock, 0) AS uae_stock, coalesce(c.qat_stock, 0) AS qat_stock
            FROM ({combined_forecast_sql(**tables)}) c)
        WHERE greatest(uae_2_month_demand, qat_2_month_demand) > 0"""


def sku_orders_sql(**tables: str) -> str:
    return f"""
        SELECT item_code, brand_code, item_name, brand, valuation_rate, uae_2_month_demand, qat_2_month_demand,
            (uae_2_month_demand + qat_2_month_demand) * valuation_rate AS total_value
        FROM ({danger_zone_sql(**tables)}) WHERE uae_2_month_demand + qat_2_month_demand >= 1"""


def brand_orders_sql(**tables: str) -> str:
    return f"""
        SELECT brand_code, first(brand ORDER BY item_code) FILTER (brand IS NOT NULL) AS brand,
            sum(coalesce(total_value, 0)) AS total_value
        FROM ({sku_orders_sql(**tables)}) GROUP BY brand_code"""


ITEM_DETAILS = item_details_sql()
FORECAST_UAE = forecast_sql("uae")
FORECAST_QAT = forecast_sql("qat")
REORDER_POINT = reorder_point_sql()
ACTUAL_STOCK = actual_stock_sql()
DEMAND_UAE = demand_sql("uae")
DEMAND_QAT = demand_sql("qat")
COMBINED_FORECAST = combined_forecast_sql()
DANGER_ZONE = danger_zone_sql()
SKU_ORDERS = sku_orders_sql()
BRAND_ORDERS = brand_orders_sql()

DEMAND_REPORT_ORDER = f"""
    WITH uae AS ({DEMAND_UAE}), qat AS ({DEMAND_QAT})
    SELECT *, row_number() OVER (
        PARTITION BY market ORDER BY brand_code, demand_6_month DESC NULLS LAST, item_code) AS report_row
    FROM ({union_markets_sql(
        "SELECT '<m>' AS market, item_code, brand_code, <m>_6_month_demand AS demand_6_month FROM <m>")})"""
