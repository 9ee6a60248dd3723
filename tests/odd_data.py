"""Generators for small input tables with many edge cases.

All data is synthetic, including the malformed JSON and CSV.
"""

import csv
import io
import json
import math
import random
from datetime import date, datetime, timedelta
from typing import Any

from restock.settings import CHANNELS
from restock.sources.sales_exports import REQUIRED_HEADERS

NOW = datetime(2026, 5, 31, 8, 30)

CODES = [
    *(
        "AAAA-1",
        "AAAA/1",
        "AAAA-1 ",
        " AAAA-1",
        "aaaa-1",
        "A/B-1",
        "A-B/1",
        "A-B-1",
        "A/B/2",
        "A-B-3",
    ),
    *(
        "ÉLAN-1",
        "élan-1",
        "0012",
        "12",
        "NA",
        "X",
        "",
        'Q"T,-1',
        "L\nB-1",
        "\U0001f3cd-bike",
        "Ａ-wide",
    ),
    *(
        f"{brand}-{number}"
        for brand in ("BOLT", "CRST", "DUNE")
        for number in range(12)
    ),
]
NAMES = [None, "", "Helmet", ' "Pro", visor\\ ', "two\r\nlines", "خوذة", "long " * 2000]
BRANDS = [None, None, "", "Acme", "ACME", "Bolt "]
WAREHOUSES = [
    None,
    "",
    "Store A",
    "Store B",
    "DHS",
    "DHS ",
    "DHW-1",
    "dhw-3",
    "QAT-TO-DXB",
    "Returned Items",
    "K%A_1",
]
COMPANIES = [*["UAE Co"] * 5, *["QAT Co"] * 4, "KSA Co", "uae co", None]
GROUPS = [
    *(group for groups in CHANNELS.values() for group in groups),
    "vip",
    "Staff",
    None,
]
QUANTITIES = [
    *[1.0] * 12,
    *[2.0] * 4,
    0.25,
    0.5,
    3.0,
    0.0,
    -1.0,
    -2.5,
    40.0,
    None,
    math.nan,
]
ON_HAND = [0.0, 0.0, 0.5, 1.0, 1.0, 2.5, 7.0, 60.0, -2.0, None, math.nan]
RATES = [12.5, 99.99, 617.25, 1234.5, 0.0, -3.0, None, math.nan]
BOUNDARY_TIMESTAMPS = [
    datetime(*day, 8, 30) + timedelta(microseconds=step)
    for day in [(2026, 2, 28), (2025, 11, 30)]
    for step in (-1, 0)
] + [datetime(2026, 5, 1), datetime(2026, 3, 8, 2, 30), datetime(2015, 1, 1), None]

BAD_BODIES = [
    None,
    "",
    "<html>oops</html>",
    '{"error":"busy"}',
    '{"data":null}',
    '{"data":{}}',
    '[{"data":[]}]',
]
BAD_BODIES += [
    '{"data":[{"item_code":"CUT',
    '{"data":[]}junk',
    "{'data':[]}",
    '{"Data":[]}',
    '{"data":"[]"}',
]
DATE_TEXTS = [
    "03-04-2026",
    "3/4/26",
    "2026-04-03",
    " 9.3.2026 7:05 ",
    "28/2/26 08:30:00",
    "2026-05-03 23:59:59",
    "",
]
BAD_DATE_TEXTS = [
    "31-02-2026",
    "3-4/2026",
    "2026-4-3",
    "3/4/2026 24:00",
    "3/4/2026 1:00:60",
    "soon",
    "1/1/0000",
]
NUMBER_TEXTS = ["1", "2", " 3 ", "+4", "-1", "0.25", "007", "", " "]
BAD_NUMBER_TEXTS = ["NaN", "1,200.5", "1e3", ".5", "5.", "two", "1\n", "\t1"]


def make_edge_case_tables(seed: int = 1) -> dict[str, list[dict[str, Any]]]:
    rng = random.Random(seed)
    return {
        "invoice_lines": _make_invoice_lines(rng),
        "item_master": [_make_item(rng, code) for code in CODES if rng.random() < 0.8],
        "stock_bins": [
            _make_bin(rng, code, warehouse)
            for code in CODES
            for warehouse in rng.sample(WAREHOUSES, rng.randrange(4))
        ],
        "erp_pages": _make_erp_pages(rng),
        "sales_exports": _make_sales_exports(rng),
        "purchase_lines": [_make_purchase_line(rng, line_id) for line_id in range(200)],
        "market_rules": _make_market_rules(),
    }


def _make_item(rng: random.Random, code: Any) -> dict[str, Any]:
    return {
        "item_code": code,
        "item_name": rng.choice(NAMES),
        "brand": rng.choice(BRANDS),
    }


def _make_bin(rng: random.Random, code: Any, warehouse: str | None) -> dict[str, Any]:
    quantities = {
        name: rng.choice(ON_HAND)
        for name in ("actual_qty", "reserved_qty", "stock_value")
    }
    return {
        "item_code": code,
        "warehouse": warehouse,
        "valuation_rate": rng.choice(RATES),
        **quantities,
    }


def _make_invoice_lines(rng: random.Random) -> list[dict[str, Any]]:
    lines = []
    for index in range(1500):
        day = datetime(2026, 6, 10) - timedelta(days=int(rng.expovariate(1 / 250)))
        posting_date = rng.choice(BOUNDARY_TIMESTAMPS) if rng.random() < 0.08 else day
        quantity = rng.choice(QUANTITIES)
        rate = rng.choice([10.0, 0.125, 19.99, 2.675])
        amount = rng.choice([*[(quantity or 0) * rate] * 12, 5.0, None, math.nan])
        tax = rng.choice([*[(amount or 0) / 20] * 12, 1.0, None])
        line = {
            "item_code": (
                rng.choice([None, *CODES]) if rng.random() < 0.67 else "BOLT-0"
            ),
            "invoice": rng.choice([*[f"INV-{index // 3}"] * 20, None]),
            "posting_date": posting_date,
            "customer_group": rng.choice(GROUPS),
            "customer": rng.choice([None, "", *(f"Customer {n}" for n in range(40))]),
            "company": rng.choice(COMPANIES),
            "stock_qty": quantity,
            "rate": rate,
            "amount": amount,
            "vat_5_rate": 5.0,
            "vat_5_amount": tax,
            "total_tax": tax,
            "total_other_charges": 0.0,
            "total": (amount or 0) + (tax or 0) + rng.choice([*[0] * 12, 0.01, 0.02]),
        }
        for _ in range(rng.choice([*[1] * 12, 2, 3])):
            entered_at = (posting_date or day) + timedelta(
                hours=rng.choice([0, 9, 9, 9, 30, 2000])
            )
            lines.append(
                {
                    **line,
                    "entered_at": min(
                        entered_at, NOW - timedelta(minutes=rng.randrange(4000))
                    ),
                }
            )
    return lines


def _make_erp_pages(rng: random.Random) -> list[dict[str, Any]]:
    def make_record(resource: str) -> Any:
        code = rng.choice([None, 12, "NEW-1", "NEW/2", *CODES])
        fields = (
            _make_item(rng, code)
            if resource == "Item"
            else _make_bin(rng, code, rng.choice(WAREHOUSES))
        )
        fields = {
            name: value for name, value in fields.items() if value is not math.nan
        }
        if rng.random() < 0.2:
            fields[rng.choice([*fields, "extra"])] = rng.choice(
                [7, "7", True, [1], {"a": 1}]
            )
        return fields if rng.random() < 0.97 else rng.choice([None, 5, "text", []])

    responses = []
    for pull_id in range(40):
        resource, n_pages = rng.choice(["Item", "Bin", "Bin"]), rng.randrange(4)
        for page in [
            *range(n_pages + 1),
            *rng.choices([-1, 0, 0.5, n_pages + 1, n_pages + 3], k=rng.randrange(3)),
        ]:
            for _ in range(rng.choice([0, *[1] * 10, 2, 2])):
                data = (
                    []
                    if page == n_pages
                    else [make_record(resource) for _ in range(rng.randint(1, 9))]
                )
                body = (
                    json.dumps({"data": data})
                    if rng.random() < 0.87
                    else rng.choice(BAD_BODIES)
                )
                page_key = {
                    "pull_id": pull_id % 30,
                    "resource": resource,
                    "limit_start": int(page * 500),
                }
                responses.append(
                    {**page_key, "fetched_at": NOW, "http_status": 200, "body": body}
                )
    rng.shuffle(responses)
    return [
        {**response, "response_id": index} for index, response in enumerate(responses)
    ]


def _make_sales_exports(rng: random.Random) -> list[dict[str, Any]]:
    def make_field(header: str) -> str:
        choices = {
            "Item Code": [
                code for code in CODES if all(ord(char) < 256 for char in code)
            ],
            "Company": COMPANIES,
            "Customer Group": GROUPS,
            "Posting Date": DATE_TEXTS if rng.random() < 0.9 else BAD_DATE_TEXTS,
        }
        texts = [
            "",
            " ",
            '"',
            '""',
            "a,b",
            'say "é"',
            "back\\",
            "x\r\ny",
            "x\n\ny",
            "\x85\xa0",
            "#1",
        ]
        choices |= dict.fromkeys(
            ["Invoice", "Customer", "Mode Of Payment", "Note,\n2", "", " Sr  Né. "],
            texts,
        )
        return (
            rng.choice(
                choices.get(
                    header, NUMBER_TEXTS if rng.random() < 0.98 else BAD_NUMBER_TEXTS
                )
            )
            or ""
        )

    files = [b"", b"\r\n\n", ",".join(REQUIRED_HEADERS.values()).encode()]
    for index in range(14):
        extra_headers = rng.sample(
            ["Note,\n2", "", " Sr  Né. ", "rate ", "Rate"], index % 4
        )
        header = [*REQUIRED_HEADERS.values(), *extra_headers]
        rng.shuffle(header)
        header = header[2:] if index % 6 == 5 else header
        buffer = io.StringIO()
        line_end = rng.choice(["\n", "\r\n"])
        writer = csv.writer(
            buffer,
            lineterminator=line_end,
            quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
        )
        writer.writerows([[]] * (index % 2) + [header])
        for _ in range(600 if index == 7 else 40):
            row = [make_field(name) for name in header]
            writer.writerow(rng.choice([*[row] * 20, [], [""], row[1:], [*row, ""]]))
        files.append(
            buffer.getvalue()
            .removesuffix(line_end if index % 3 else "")
            .encode("latin-1")
        )
    files += files[3:6]
    return [
        {
            "export_id": 100 - index,
            "file_name": f"{index}.csv",
            "exported_at": NOW,
            "csv_bytes": content,
        }
        for index, content in enumerate(files)
    ]


def _make_purchase_line(rng: random.Random, line_id: int) -> dict[str, Any]:
    ordered_on = date(2026, 5, 30) - timedelta(days=rng.randrange(200))
    return {
        "po_line_id": line_id,
        "purchase_order": f"PO-{line_id // 40}",
        "supplier_name": rng.choice(["North Supply", "South Supply", ""]),
        "company": rng.choice(["UAE Co", "QAT Co", "KSA Co"]),
        "status": rng.choice(
            ["Open", "Open", "Open", "open", "Draft", "Completed", "Cancelled"]
        ),
        "item_code": rng.choice(CODES[5:40]),
        "ordered_on": ordered_on,
        "due_on": rng.choice(
            [None, date(2026, 5, 30), date(2026, 5, 31), date(2026, 7, 1)]
        ),
        "received_on": rng.choice(
            [None, *(ordered_on + timedelta(days=days) for days in (-3, 0, 20, 75))]
        ),
        "qty": rng.choice([0.5, 2.0, 10.0]),
        "received_qty": rng.choice([None, math.nan, 0.0, 2.0, 12.0]),
        "rate": rng.choice(RATES),
    }


def _make_market_rules() -> list[dict[str, Any]]:
    rules = [
        *[("north", "company", "UAE Co")] * 2,
        *[
            ("north", "deny_prefix", "DH"),
            ("north", "deny_name", "Store"),
            ("north", "deny_name", "Store B"),
        ],
        *[
            ("both", "company", "UAE Co"),
            ("both", "company", "QAT Co"),
            ("both", "allow_prefix", ""),
        ],
        *[("both", "allow_name", "DHS"), ("both", "deny_name", "DHS")],
        *[
            ("literal", "allow_prefix", "K%A_"),
            ("literal", "allow_prefix", "S%"),
            ("literal", "allow_name", "DHS"),
        ],
        *[("it's", "colour", "Store A"), ("it's", "allow_other", "DHS")],
    ]
    return [
        dict(zip(["rule_id", "market", "rule_kind", "rule_value"], (n, *rule)))
        for n, rule in enumerate(rules)
    ]
