"""Tests for paginated API extraction. The service, its error bodies and the credentials are fake."""

import email.message
import io
import json
import time
import urllib.request
import urllib.response
from dataclasses import dataclass, replace
from urllib.parse import parse_qs, urlparse

import pytest
from pyspark.errors import PythonException

from restock.plans.cycle import PurchasingCycle
from restock.sources.erp_pages import ITEMS
from restock.sources.paged_api import (
    ExtractError,
    HttpTransport,
    PageRequest,
    extract_records,
)
from restock.workspace import Workspace
from tests.helpers import assert_same_rows, write_tables


@dataclass
class FakeCatalogueTransport:
    size: int
    page_limit: int = 500

    def __call__(self, request):
        record_ids = range(
            request.offset,
            min(request.offset + min(request.size, self.page_limit), self.size),
        )
        return json.dumps(
            {
                "data": [
                    dict.fromkeys(request.fields, f"{record_id:05d}")
                    for record_id in record_ids
                ]
            }
        )


@pytest.mark.parametrize(
    ("size", "connections"), [(0, 2), (1, 8), (500, 1), (501, 2), (1250, 8), (5200, 3)]
)
def test_extracts_each_record_exactly_once(spark, tmp_path, size, connections):
    records_df = extract_records(
        spark, FakeCatalogueTransport(size), ITEMS, f"{tmp_path}/landing", connections
    )
    assert_same_rows(
        records_df,
        [(n // 500 * 500, n % 500 + 1, *[f"{n:05d}"] * 3) for n in range(size)],
    )


@pytest.mark.parametrize(
    "body", [None, '{"message": "session expired"}', '{"data": null}', '{"data": [']
)
def test_error_body_is_not_treated_as_last_page(spark, tmp_path, body):
    def transport(request):
        return body if request.offset == 1000 else FakeCatalogueTransport(2000)(request)

    with pytest.raises(PythonException, match="error body for Item at offset 1000"):
        extract_records(spark, transport, ITEMS, f"{tmp_path}/landing", connections=2)


def test_detects_server_side_page_size_limit(spark, tmp_path):
    with pytest.raises(ExtractError, match="hold 300 records"):
        extract_records(
            spark,
            FakeCatalogueTransport(1500, page_limit=100),
            ITEMS,
            f"{tmp_path}/landing",
        )


def test_hanging_request_times_out(spark, tmp_path):
    with pytest.raises(PythonException, match="no answer for Item at offset 0"):
        extract_records(
            spark,
            lambda request: time.sleep(60),
            ITEMS,
            f"{tmp_path}/landing",
            1,
            timeout=0.1,
        )


@pytest.mark.parametrize(
    "error", [ConnectionError, MemoryError], ids=["request retry", "task retry"]
)
def test_retries_transient_failure_without_data_loss_or_duplicates(
    spark, tmp_path, error
):
    failed_marker = tmp_path / "failed"
    closed_marker = tmp_path / "closed"

    def transport(request):
        assert not closed_marker.exists()
        if request.offset == 1000 and not failed_marker.exists():
            failed_marker.touch()
            raise error
        return FakeCatalogueTransport(1700)(request)

    records_df = extract_records(
        spark, transport, ITEMS, f"{tmp_path}/landing", connections=2
    )
    closed_marker.touch()
    assert failed_marker.exists()
    assert sorted(row.item_code for row in records_df.collect()) == [
        f"{record_id:05d}" for record_id in range(1700)
    ]


def test_cycle_respects_erp_connection_limit(spark, tmp_path, settings):
    def transport(request):
        start_ns = time.time_ns()
        time.sleep(0.2)
        (tmp_path / f"{start_ns}-{time.time_ns()}.request").touch()
        return FakeCatalogueTransport(1200)(request)

    PurchasingCycle(
        Workspace(
            spark,
            write_tables(tmp_path),
            replace(settings, erp=transport, erp_connections=1),
        )
    ).run("reload")
    timestamps = [
        int(ts)
        for path in sorted(tmp_path.glob("*.request"))
        for ts in path.stem.split("-")
    ]
    assert len(timestamps) == 2 * 8 and timestamps == sorted(timestamps)


def test_http_transport_logs_in_once_and_requests_ordered_pages(monkeypatch):
    sent_requests = []

    def fake_https_open(handler, request):
        sent_requests.append(request)
        headers = email.message.Message()
        headers["Set-Cookie"] = "sid=made-up; Path=/"
        response = urllib.response.addinfourl(
            io.BytesIO(b'{"data": []}'), headers, request.full_url, 200
        )
        response.msg = "OK"
        return response

    monkeypatch.setattr(urllib.request.HTTPSHandler, "https_open", fake_https_open)
    transport = HttpTransport(
        "https://erp.example.com", "planner", "not-a-real-password"
    )
    for offset in (0, 500):
        assert (
            transport(
                PageRequest(
                    "Item", ["item_code", "brand"], ["item_code"], offset, 500, 30
                )
            )
            == '{"data": []}'
        )
    login_request, _, second_page_request = sent_requests
    assert parse_qs(login_request.data.decode()) == {
        "usr": ["planner"],
        "pwd": ["not-a-real-password"],
    }
    assert (second_page_request.get_header("Cookie"), second_page_request.timeout) == (
        "sid=made-up",
        30,
    )
    assert urlparse(second_page_request.full_url).path == "/api/resource/Item"
    assert parse_qs(urlparse(second_page_request.full_url).query) == {
        "fields": ['["item_code", "brand"]'],
        "order_by": ["item_code asc"],
        "limit_start": ["500"],
        "limit_page_length": ["500"],
    }
    assert "not-a-real-password" not in repr(transport)
