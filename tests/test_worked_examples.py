"""Two tiny shops, with every expected figure worked out by hand. It is 2026-05-31 08:30.

The first shop has four items. Per market, the monthly forecast and the stock give the two-month demand:

    item     uae            qat            cost   order
    AAAA-1   6, 4 ->   8    1, 5 ->  -3    15     5 for 75
    AAAA-2   0, - ->   0    3, - ->   6     8     6 for 48, because its 30 units in qat are overlooked
    BBBB-1   1, 50 -> -48   0, 0 ->   0     2     none
    aaaa-1   2, - ->   4    0, - ->   0     -     4 without a price, because the master lacks it

The second shop has the longer or odder sales histories.
"""

import math
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

import pytest

from restock.cli import jobs
from tests.helpers import (
    assert_same_rows,
    make_item,
    make_sale,
    make_stock_bin,
    write_tables,
)

QAT = {"company": "QAT Co"}
HORIZONS = (2, 3, 4, 5, 6, 9)


def make_purchase(
    number,
    code,
    supplier,
    status,
    qty,
    rate,
    ordered_on,
    due_on,
    received_on=None,
    received_qty=None,
    **overrides,
):
    dates = {"ordered_on": ordered_on, "due_on": due_on, "received_on": received_on}
    return {
        "po_line_id": number,
        "purchase_order": f"PO-{number}",
        "item_code": code,
        "supplier_name": supplier,
        "company": "UAE Co",
        "status": status,
        "qty": qty,
        "rate": rate,
        "received_qty": received_qty,
        **{
            name: month_day and date.fromisoformat(f"2026-{month_day}")
            for name, month_day in dates.items()
        },
        **overrides,
    }


SHOP_TABLES = {
    "item_master": [
        make_item("AAAA-1", "Helmet", "Acme"),
        make_item("AAAA-2", "Visor", "ACME"),
        make_item("BBBB-1", "Bolt", "Bee"),
    ],
    "invoice_lines": [
        make_sale("AAAA-1", "2026-05-01", 18, amount=800),
        make_sale("AAAA-1", "2026-05-02", 3, amount=90, **QAT),
        make_sale("AAAA-2", "2026-05-03", 9, amount=110, **QAT),
        make_sale(
            "BBBB-1", "2026-05-04", 3, amount=150, entered_at=datetime(2026, 5, 30, 12)
        ),
        make_sale("BBBB-1", "2026-01-10", 3, **QAT),
        make_sale(
            "aaaa-1", "2026-05-05", 6, amount=50, entered_at=datetime(2026, 5, 31)
        ),
    ],
    "stock_bins": [
        make_stock_bin("AAAA-1", "Store", 4, 10)
        | {"reserved_qty": 2, "stock_value": 40},
        make_stock_bin("AAAA-1", "DHS", 5, 20),
        make_stock_bin("AAAA-2", "DHS", 30, 8),
        make_stock_bin("BBBB-1", "Store", 50, 2),
        make_stock_bin("BBBB-1", None, -1),
    ],
    "purchase_lines": [
        make_purchase(
            1, "AAAA-1", "Old", "Completed", 2, 11, "01-01", "01-20", "01-31", 1
        ),
        make_purchase(2, "AAAA-1", "New", "Open", 4, 12, "04-01", "06-30", "05-02", 2),
        make_purchase(3, "AAAA-2", "Old", "Open", 10, 7, "03-01", "06-10", **QAT),
        make_purchase(4, "aaaa-1", "Old", "Open", 1, 9, "03-01", "04-01"),
        make_purchase(5, "AAAA-1", "Never", "Draft", 99, 1, "05-01", "06-01"),
    ],
    "market_rules": [
        {"market": "north", "rule_kind": "company", "rule_value": "QAT Co"},
        {"market": "north", "rule_kind": "deny_prefix", "rule_value": "St"},
    ],
}

HELMET_ORDER_LINE = ("AAAA-1", "Helmet", 8.0, -3.0, 15.0, 75.0)
VISOR_ORDER_LINE = ("AAAA-2", "Visor", 0.0, 6.0, 8.0, 48.0)
UNKNOWN_ITEM_ROW = ("aaaa-1", None, 4.0, 0.0, None, None)
ACME_CARD = ("AAAA", "Acme", 1, 123.0, 2)
UNKNOWN_CARD = ("aaaa", None, 2, 0.0, 1)

EXPECTED_SHOP_OUTPUTS = {
    "combined_forecast": [
        ("AAAA-1", 6.0, 24, 1.0, 4, "Helmet", "Acme", 15.0, 36, 6, 4.0, 5.0),
        ("AAAA-2", 0.0, 0, 3.0, 12, "Visor", "ACME", 8.0, 0, 18, None, None),
        ("BBBB-1", 1.0, 4, 0.0, 0, "Bolt", "Bee", 2.0, 6, 0, 50.0, None),
        ("aaaa-1", 2.0, 8, 0.0, 0, None, None, None, 12, 0, None, None),
    ],
    "brand_cards": [ACME_CARD, UNKNOWN_CARD],
    "dashboard_feed": [
        (*ACME_CARD, [HELMET_ORDER_LINE, VISOR_ORDER_LINE]),
        (*UNKNOWN_CARD, [UNKNOWN_ITEM_ROW]),
    ],
    "dashboard_feed_pages": [
        (*ACME_CARD, 1, 1, [HELMET_ORDER_LINE, VISOR_ORDER_LINE]),
        (*UNKNOWN_CARD, 1, 1, [UNKNOWN_ITEM_ROW]),
    ],
    "dashboard_by_demand": [
        ("AAAA-2", "AAAA", 6.0, 48.0, 1, 1, 11.0),
        ("AAAA-1", "AAAA", 5.0, 75.0, 2, 2, 11.0),
        ("aaaa-1", "aaaa", 4.0, None, 3, 1, 4.0),
    ],
    "open_purchase_orders": [
        ("uae", "AAAA-1", 1, 2.0, 24.0, 0.0, date(2026, 6, 30)),
        ("qat", "AAAA-2", 1, 10.0, 70.0, 0.0, date(2026, 6, 10)),
        ("uae", "aaaa-1", 1, 1.0, 9.0, 1.0, None),
    ],
    "orders_net_of_purchases": [
        ("AAAA-1", "AAAA", 5.0, 2.0, 3.0, True, 45.0),
        ("AAAA-2", "AAAA", 6.0, 10.0, -4.0, False, 0.0),
        ("aaaa-1", "aaaa", 4.0, 1.0, 3.0, True, None),
    ],
    "supplier_orders": [
        ("AAAA-1", "New", True, 3, 12.0, 36.0),
        ("aaaa-1", "Old", True, 3, 9.0, 27.0),
    ],
    # Supplier "Old" delivered one of the three units due. It arrived late, with a 30-day lead time.
    "supplier_performance": [
        ("Old", 3, 22.0 + 70 + 9, 2, 0.0, 1 / 3, 30.0),
        ("New", 1, 48.0, 0, None, None, 31.0),
    ],
    # Stock cover is 20 days for the four helmets and ten months for visors in qat. The unknown item's only order is overdue.
    "deliveries_to_expedite": [
        ("uae", "AAAA-1", 4.0, date(2026, 6, 20), date(2026, 6, 30), 0.0, 10, 2.0),
        ("uae", "aaaa-1", 0.0, date(2026, 5, 31), None, 1.0, None, None),
    ],
    "stock_turnover": [
        ("uae", "AAAA", 4.0 * 15, 36.0 * 15, 9.0),
        ("qat", "AAAA", 5.0 * 15 + 30 * 8, 6.0 * 15 + 18 * 8, 234 / 315),
        ("uae", "BBBB", 100.0, 12.0, 0.12),
    ],
    "stock_ageing": [
        ("uae", "AAAA-1", "0-90", 2.0, 30.0),
        ("uae", "AAAA-1", "91-180", 1.0, 15.0),
        ("uae", "AAAA-1", "unknown", 1.0, 15.0),
        ("qat", "AAAA-1", "unknown", 5.0, 75.0),
        ("qat", "AAAA-2", "unknown", 30.0, 240.0),
        ("uae", "BBBB-1", "unknown", 50.0, 100.0),
    ],
    # The helmet unit cost is 11 through 1 May and 12 from 2 May.
    "brand_margin": [
        ("uae", "AAAA", date(2026, 5, 1), 1, 0, 800.0, 198.0, 602.0),
        ("qat", "AAAA", date(2026, 5, 1), 2, 1, 200.0, 36.0, 54.0),
        ("uae", "BBBB", date(2026, 5, 1), 1, 1, 150.0, 0.0, 0.0),
        ("uae", "aaaa", date(2026, 5, 1), 1, 1, 50.0, 0.0, 0.0),
    ],
    "order_value_by_horizon": [
        *(
            (
                months,
                "AAAA",
                2,
                10.0 * months - 9,
                (7.0 * months - 9) * 15 + 3 * months * 8,
            )
            for months in HORIZONS
        ),
        *((months, "aaaa", 1, 2.0 * months, 0.0) for months in HORIZONS),
    ],
    "demand_by_market_rules": [
        ("north", "AAAA-1", 1.0, 5.0, -3.0, 1.0),
        ("north", "AAAA-2", 3.0, 30.0, -24.0, -12.0),
        ("north", "BBBB-1", 0.0, 0.0, 0.0, 0.0),
        ("north", "aaaa-1", 0.0, 0.0, 0.0, 0.0),
    ],
    "market_transfers": [("AAAA-1", "qat", "uae", 3.0, 5.0, 45.0)],
    "reorder_alerts": [
        ("AAAA-1", 14, 9.0, 2.0, 7.0, 7.0, 1.0),
        ("aaaa-1", 4, 0.0, 0.0, 0.0, 4.0, 0.0),
    ],
    "slow_mover_demand": [("qat", "BBBB-1", 3.0, 5, 0.0, 5.0, 10.0)],
    "excess_stock": [
        ("qat", "AAAA-2", 30.0, 27, 3.0, 24.0, False),
        ("uae", "BBBB-1", 50.0, 9, 41.0, 82.0, False),
    ],
    "qat_only_stock": [("AAAA-2", 30.0, 6.0, 0.0, 48.0)],
    # Helmets in uae have a reorder point of 12 (inclusive) and an order-up-to level of 24.
    "monthly_purchase_plan": [
        ("uae", "AAAA-1", 1, 4.0, 20, 6, 18.0),
        *(("uae", "AAAA-1", month, 18.0, 0, 6, 12.0) for month in (2, 4, 6, 8)),
        *(("uae", "AAAA-1", month, 12.0, 12, 6, 18.0) for month in (3, 5, 7, 9)),
    ],
    "unknown_items": [("aaaa-1", 1, 6.0, 0, 0.0, "AAAA-1")],
    "warehouse_rule_coverage": [
        ("Store", True, False, 2, 0, 54.0, 2.0, 40.0),
        ("DHS", False, True, 2, 0, 35.0, 0.0, 0.0),
        (None, False, False, 1, 1, -1.0, 0.0, 0.0),
    ],
    "weighted_cost_gap": [("AAAA", 2, 0, 123.0, 5 * 140 / 9 + 48)],
    "abc_classes": [
        ("uae", "AAAA-1", 80_000, 1, 0.8, "A"),
        ("uae", "BBBB-1", 15_000, 2, 0.95, "B"),
        ("uae", "aaaa-1", 5_000, 3, 1.0, "C"),
        ("qat", "AAAA-2", 11_000, 1, 0.55, "A"),
        ("qat", "AAAA-1", 9_000, 2, 1.0, "A"),
    ],
    # The bolt sale was entered at noon on 30 May, and the unknown item's sale on 31 May.
    "dated_report_history": [
        *((date(2026, 5, day), "AAAA-1", 21.0, 14) for day in (29, 30, 31)),
        *((date(2026, 5, day), "AAAA-2", 9.0, 6) for day in (29, 30, 31)),
        *((date(2026, 5, day), "BBBB-1", 3.0, 2) for day in (30, 31)),
        (date(2026, 5, 31), "aaaa-1", 6.0, 4),
    ],
}

# SLOW sells 6 units in month 1 and 18 units in month 11 of its 12-month history.
HISTORY_INPUTS = {
    "item_master": [make_item("A-1")],
    "invoice_lines": [
        make_sale("SLOW", "2025-05-15", 6),
        make_sale("SLOW", "2026-03-15", 18, amount=36),
        *[make_sale("A/1", "2026-05-01", 1, invoice="I-1", rate=5, amount=5, **QAT)]
        * 2,
        make_sale(
            "A/1",
            "2026-05-02",
            13,
            invoice="I-1",
            rate=5,
            amount=60,
            vat_5_rate=5,
            vat_5_amount=3.01,
            **QAT,
        ),
        make_sale("A/1", "2026-05-03", -2, customer_group="vip", amount=-10, **QAT),
    ],
}

SLOW_ITEM_STDDEV = math.sqrt((4**2 + 16**2 + 10 * 2**2) / 11)

EXPECTED_HISTORY_OUTPUTS = {
    "monthly_demand": [
        ("uae", "SLOW", date(2025, 5, 1), 6.0, 2.0, 1.0),
        *(("uae", "SLOW", date(2025, month, 1), 0.0, 2.0, 1.0) for month in (6, 7)),
        *(("uae", "SLOW", date(2025, month, 1), 0.0, 0.0, 1.0) for month in (8, 9, 10)),
        *(
            ("uae", "SLOW", date(*year_month, 1), 0.0, 0.0, 0.0)
            for year_month in ((2025, 11), (2025, 12), (2026, 1), (2026, 2))
        ),
        ("uae", "SLOW", date(2026, 3, 1), 18.0, 6.0, 3.0),
        ("uae", "SLOW", date(2026, 4, 1), 0.0, 6.0, 3.0),
    ],
    # Nonzero absolute errors: 2, 2, 2, 18 and 6 for the short moving average; 1 (six times), 18 and 3 for the long one.
    "forecast_backtest": [
        (
            "uae",
            "SLOW",
            11,
            18.0,
            30 / 11,
            27 / 11,
            math.sqrt(372 / 11),
            math.sqrt(339 / 11),
        )
    ],
    "intermittent_forecast": [("uae", "SLOW", 2, 7.2, 10.0, 0.72, 1)],
    "safety_stock": [
        (
            "uae",
            "SLOW",
            2.0,
            SLOW_ITEM_STDDEV,
            60.0,
            1.65 * SLOW_ITEM_STDDEV * 2**0.5,
            4 + 1.65 * SLOW_ITEM_STDDEV * 2**0.5,
        )
    ],
    # 2 * horizon units arrive in August and are held for seven months. Another 6 * horizon units are ordered in March.
    "order_policy_replay": [
        (
            "uae",
            "SLOW",
            months,
            24.0,
            2.0 * months,
            8.0 * months,
            1 if months == 9 else 2,
            14.0 * months,
        )
        for months in HORIZONS
    ],
    "demand_spikes": [("qat", "A/1", 1.0, 1, 13.0, 5.0, 1.0)],
    "document_key_collisions": [("A-1", "A-1", 2, False), ("A/1", "A-1", 2, True)],
    "repeated_sales_impact": [("A/1", 1, 13.0, 12.0, 9, 8)],
    "invoice_total_check": [("I-1", 3, 1, 0, 0, 5.0)],
    "sales_rule_coverage": [
        ("UAE Co", "Individual", "uae", "showroom", True, 1, 18.0, 1),
        ("QAT Co", "Individual", "qat", "showroom", True, 3, 15.0, 1),
        ("QAT Co", "vip", "qat", None, False, 1, -2.0, 1),
    ],
    "channel_sales_rollup": [
        (0, None, None, None, 33.0, 2.0, 96.0, 2),
        (1, "uae", None, None, 18.0, 0.0, 36.0, 1),
        (2, "uae", "showroom", None, 18.0, 0.0, 36.0, 1),
        (3, "uae", "showroom", "SLOW", 18.0, 0.0, 36.0, 1),
        (1, "qat", None, None, 15.0, 2.0, 60.0, 1),
        (2, "qat", "showroom", None, 15.0, 0.0, 70.0, 1),
        (3, "qat", "showroom", "A/1", 15.0, 0.0, 70.0, 1),
        (2, "qat", "other", None, 0.0, 2.0, -10.0, 1),
        (3, "qat", "other", "A/1", 0.0, 2.0, -10.0, 1),
    ],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Return a future of each job's output rows. Small jobs spend most of their time waiting, so run them concurrently."""
    shop_dir, history_dir = (
        write_tables(tmp_path_factory.mktemp("shop"), **tables)
        for tables in (SHOP_TABLES, HISTORY_INPUTS)
    )

    def collect_job_rows(name):
        rows = jobs()[name](
            spark, shop_dir if name in EXPECTED_SHOP_OUTPUTS else history_dir
        ).collect()
        return [
            row
            for row in rows
            if name != "monthly_purchase_plan" or row[:2] == ("uae", "AAAA-1")
        ]

    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(collect_job_rows, name)
            for name in EXPECTED_SHOP_OUTPUTS | EXPECTED_HISTORY_OUTPUTS
        }


@pytest.mark.parametrize("name", EXPECTED_SHOP_OUTPUTS | EXPECTED_HISTORY_OUTPUTS)
def test_job_output_matches_hand_calculated_results(results, name):
    assert_same_rows(
        results[name].result(), (EXPECTED_SHOP_OUTPUTS | EXPECTED_HISTORY_OUTPUTS)[name]
    )
