"""DuckDB reference queries that give the expected results for tests of the deterministic forecasting jobs."""

from restock.plans.reports_sql import CHANNEL, MARKET, SALES

MONTHLY_DEMAND = f"""
    WITH sold AS (
        SELECT {MARKET} AS market, item_code, date_trunc('month', posting_date)::DATE AS posting_month,
            sum(stock_qty) AS net
        FROM {SALES}
        WHERE posting_date < '2026-05-01' AND item_code IS NOT NULL AND market IS NOT NULL AND {CHANNEL} IS NOT NULL
        GROUP BY ALL
    ), calendar AS (
        SELECT market, item_code,
            unnest(generate_series(min(posting_month), DATE '2026-04-01', INTERVAL 1 MONTH))::DATE AS posting_month
        FROM sold GROUP BY market, item_code
    )
    SELECT market, item_code, posting_month, coalesce(net, 0) AS units,
        sum(units) OVER (series ROWS 2 PRECEDING) / 3 AS moving_avg_3m,
        sum(units) OVER (series ROWS 5 PRECEDING) / 6 AS moving_avg_6m
    FROM calendar LEFT JOIN sold USING (market, item_code, posting_month)
    WINDOW series AS (PARTITION BY market, item_code ORDER BY posting_month)"""

FORECAST_BACKTEST = f"""
    SELECT market, left(item_code, 4) AS brand_code, count(*) AS case_count, sum(units) AS actual_units,
        avg(abs(error_3m)) AS mae_3m, avg(abs(error_6m)) AS mae_6m,
        sqrt(avg(error_3m ** 2)) AS rmse_3m, sqrt(avg(error_6m ** 2)) AS rmse_6m
    FROM (
        SELECT *, lag(moving_avg_3m) OVER series - units AS error_3m, lag(moving_avg_6m) OVER series - units AS error_6m
        FROM ({MONTHLY_DEMAND}) WINDOW series AS (PARTITION BY market, item_code ORDER BY posting_month))
    WHERE error_3m IS NOT NULL GROUP BY ALL"""

HOLT_WINTERS_FORECAST = f"""
    WITH RECURSIVE series AS (
        SELECT market, item_code, list(units ORDER BY posting_month) AS y
        FROM ({MONTHLY_DEMAND}) GROUP BY ALL HAVING count(*) >= 12
    ), steps(market, item_code, y, t, level, trend, seasons) AS (
        SELECT market, item_code, y, 12, mean, 0::DOUBLE, [units - mean FOR units IN y[1:12]]
        FROM (SELECT *, list_avg(y[1:12]) AS mean FROM series)
        UNION ALL
        SELECT market, item_code, y, t + 1, next_level, 0.05 * (next_level - level) + 0.95 * trend,
            list_append(seasons, 0.2 * (y[t + 1] - next_level) + 0.8 * seasons[t - 11])
        FROM (SELECT *, 0.3 * (y[t + 1] - seasons[t - 11]) + 0.7 * (level + trend) AS next_level FROM steps)
        WHERE t < len(y)
    )
    SELECT market, item_code, months_ahead, (DATE '2026-04-01' + to_months(months_ahead))::DATE AS forecast_month,
        level + months_ahead * trend + seasons[t + months_ahead - 12] AS forecast_units
    FROM (SELECT *, unnest(range(1, 10))::INT AS months_ahead FROM steps WHERE t = len(y))"""

INTERMITTENT_FORECAST = f"""
    SELECT market, item_code, count(*)::INT AS demand_months,
        list_reduce(list(units ORDER BY posting_month), lambda e, v: 0.9 * e + 0.1 * v) AS demand_size,
        list_reduce(list(gap ORDER BY posting_month) FILTER (gap > 0), lambda e, v: 0.9 * e + 0.1 * v) AS demand_gap,
        demand_size / demand_gap AS monthly_forecast,
        date_diff('month', max(posting_month), DATE '2026-04-01')::INT AS months_idle
    FROM (
        SELECT *, date_diff('month', lag(posting_month) OVER series, posting_month)::DOUBLE AS gap
        FROM (SELECT *, count(*) OVER (PARTITION BY market, item_code) AS month_count FROM ({MONTHLY_DEMAND}))
        WHERE units > 0 WINDOW series AS (PARTITION BY market, item_code ORDER BY posting_month))
    GROUP BY market, item_code, month_count HAVING count(*) >= 2 AND 2 * count(*) <= month_count"""

ORDER_POLICY_REPLAY = f"""
    WITH RECURSIVE months AS MATERIALIZED (
        SELECT *, row_number() OVER (PARTITION BY market, item_code ORDER BY posting_month) AS t FROM ({MONTHLY_DEMAND})
    ), leads AS (
        SELECT left(item_code, 4) AS brand_code, floor(avg(received_on - ordered_on) / 30)::INT AS lead_months
        FROM purchase_lines WHERE received_on >= ordered_on GROUP BY ALL
    ), replay(market, item_code, horizon_months, t, demand, served, stock, ordered, on_the_way) AS (
        SELECT market, item_code, unnest([2, 3, 4, 5, 6, 9]), 0::BIGINT, 0::DOUBLE, 0::DOUBLE, 0::DOUBLE, 0::DOUBLE,
            repeat([0::DOUBLE], coalesce(lead_months, 2) + 1)
        FROM months LEFT JOIN leads ON brand_code = left(item_code, 4) WHERE t = 1
        UNION ALL
        SELECT * EXCLUDE (need) FROM (
            SELECT m.market, m.item_code, horizon_months, m.t, greatest(units, 0) AS wanted,
                least(wanted, stock + on_the_way[1]) AS sold, stock + on_the_way[1] - sold AS remaining,
                ceil(moving_avg_3m * horizon_months) - remaining - coalesce(list_sum(on_the_way[2:]), 0) AS need,
                if(need >= 1, need, 0) AS bought, list_append(on_the_way[2:], bought)
            FROM replay r JOIN months m ON m.market = r.market AND m.item_code = r.item_code AND m.t = r.t + 1)
    )
    SELECT market, left(item_code, 4) AS brand_code, horizon_months, sum(demand) AS demand_units,
        sum(served) AS served_units, sum(ordered) AS ordered_units, count(*) FILTER (served < demand) AS short_months,
        sum(stock) AS stock_unit_months
    FROM replay GROUP BY ALL"""
