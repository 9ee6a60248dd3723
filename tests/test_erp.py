"""Tests for parsing ERP responses and reloading or merging stored tables from them.

All responses, including the malformed ones, are synthetic.
"""

import json
import logging
import random

import pytest

from restock.plans import reports
from restock.schemas import BIN
from restock.sources.erp_pages import BINS, explode_page_records, with_record_count
from tests.helpers import assert_same_rows, make_stock_bin


def page(*records):
    return json.dumps({"data": records})


def make_responses(resource, *pulls):
    """Build ``erp_pages`` rows from pulls given as lists of (offset, body), oldest response first."""
    responses = [
        (pull_id, *response) for pull_id, pull in enumerate(pulls) for response in pull
    ]
    return [
        {
            "response_id": response_id,
            "pull_id": pull_id,
            "resource": resource,
            "limit_start": offset,
            "body": body,
        }
        for response_id, (pull_id, offset, body) in enumerate(responses)
    ]


def test_response_body_cannot_spoof_end_marker(spark):
    bodies = [
        ('{"data":[]},{"end_mark":true}',),
        ('{"data":[],"end_mark":"x"}',),
        ('{"data":[1],"end_mark":{}}',),
    ]
    counts_df = with_record_count(spark.createDataFrame(bodies, ["body"]))
    assert [row.record_count for row in counts_df.collect()] == [None, 0, 1]


def plain_records(body):
    """Parse a body's records with Python's JSON parser, returning None if it is not a valid page."""
    try:
        data = json.loads(body)["data"]
    except (ValueError, KeyError, TypeError):
        return None

    def parse_field(record, name):
        value = record.get(name) if isinstance(record, dict) else None
        if name in BINS.keys:
            return value if isinstance(value, str) else None
        return float(value) if type(value) in (int, float) else None

    return (
        [[parse_field(record, name) for name in BIN.names] for record in data]
        if isinstance(data, list)
        else None
    )


def test_parsing_corrupted_bodies_matches_strict_json_parser(spark):
    rng, bodies = random.Random(8), []
    valid_body = page(
        make_stock_bin("A", "W", 1.5, 20),
        {"item_code": "B", "actual_qty": [1, {}], "stock_value": "7"},
        {},
    )
    for _ in range(6000):
        chars = list(valid_body)
        for _ in range(rng.randint(1, 2)):
            index = rng.randrange(len(chars) + 1)
            chars[index : index + rng.randrange(3)] = rng.choices(
                '{}[]",:\\ 0-.e\t', k=rng.randrange(3)
            )
        bodies.append("".join(chars))
    pages_df = spark.createDataFrame(
        enumerate(bodies), ["response_id", "body"]
    ).selectExpr("*", "0 AS limit_start")
    expected = list(enumerate(map(plain_records, bodies)))
    counts_df = with_record_count(pages_df).select("response_id", "record_count")
    assert_same_rows(
        counts_df,
        [(n, None if records is None else len(records)) for n, records in expected],
    )
    expected_rows = [
        (n, 0, pos, *record)
        for n, records in expected
        for pos, record in enumerate(records or [], 1)
    ]
    assert_same_rows(explode_page_records(pages_df, BIN), expected_rows)
