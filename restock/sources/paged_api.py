"""Parallel extraction from an offset-paginated API that does not report a total record count."""

import json
import threading
import time
import urllib.parse
import urllib.request
from collections.abc import Iterator, Sequence
from concurrent.futures import Future
from dataclasses import dataclass, field
from functools import cached_property
from itertools import count
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, localtimestamp

from restock.schemas import ERP_RESPONSE
from restock.sources.erp_pages import PAGE_SIZE, Resource, explode_page_records

REQUEST_TIMEOUT_SECONDS = 30.0
REQUEST_ATTEMPTS = 3


class ExtractError(RuntimeError):
    """Raised when a resource cannot be fully extracted from the API."""


@dataclass(frozen=True)
class PageRequest:
    """A request for one page of a resource. The sort order must be stable so that concurrent pages do not overlap."""

    resource: str
    fields: Sequence[str]
    order_by: Sequence[str]
    offset: int
    size: int
    timeout: float


class Transport(Protocol):
    """A callable that fetches the body of one page. It is pickled and called on the executors."""

    def __call__(self, request: PageRequest) -> str: ...


@dataclass
class HttpTransport:
    """Transport for the ERP's REST API with session authentication. Each task logs in on its first request."""

    base_url: str
    user: str
    password: str = field(repr=False)

    def __call__(self, request: PageRequest) -> str:
        query = {
            "fields": json.dumps(list(request.fields)),
            "order_by": ", ".join(f"{key} asc" for key in request.order_by),
            "limit_start": request.offset,
            "limit_page_length": request.size,
        }
        url = f"{self.base_url}/api/resource/{urllib.parse.quote(request.resource)}?{urllib.parse.urlencode(query)}"
        with self._session.open(url, timeout=request.timeout) as response:
            return response.read().decode()

    @cached_property
    def _session(self) -> urllib.request.OpenerDirector:
        session = urllib.request.build_opener(urllib.request.HTTPCookieProcessor())
        form = urllib.parse.urlencode({"usr": self.user, "pwd": self.password}).encode()
        session.open(
            f"{self.base_url}/api/method/login", form, REQUEST_TIMEOUT_SECONDS
        ).close()
        return session


def pull_responses(
    spark: SparkSession,
    transport: Transport,
    resource: Resource,
    landing_dir: str,
    connections: int | None = None,
    timeout: float = REQUEST_TIMEOUT_SECONDS,
) -> DataFrame:
    """Fetch all pages of a resource into a new ``landing_dir`` and return them with the ``erp_pages`` schema.

    With n ``connections`` (one per core by default), connection k fetches pages k, k + n, k + 2n and so
    on until one is empty. Responses are persisted first so that downstream retries do not call the API
    again and get different data.
    """
    connections = connections or spark.sparkContext.defaultParallelism

    def fetch_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first_page in (
            page for batch in batches for page in batch["id"].to_pylist()
        ):
            for offset in count(first_page * PAGE_SIZE, connections * PAGE_SIZE):
                request = PageRequest(
                    resource.name,
                    resource.schema.names,
                    resource.keys,
                    offset,
                    PAGE_SIZE,
                    timeout,
                )
                body = _fetch_with_retry(transport, request)
                record_count = _count_records(body, request)
                yield pa.record_batch(
                    {"limit_start": [offset], "records": [record_count], "body": [body]}
                )
                if not record_count:
                    break

    first_pages = spark.range(connections, numPartitions=connections)
    first_pages.mapInArrow(
        fetch_pages, "limit_start long, records long, body string"
    ).withColumns(
        {
            "response_id": expr(f"limit_start div {PAGE_SIZE}"),
            "pull_id": lit(time.time_ns()),
            "resource": lit(resource.name),
            "fetched_at": localtimestamp(),
        }
    ).write.parquet(
        landing_dir
    )
    _validate_no_page_gaps(
        spark.read.schema("limit_start long, records long").parquet(landing_dir),
        resource,
    )
    return spark.read.schema(ERP_RESPONSE).parquet(landing_dir)


def extract_records(
    spark: SparkSession,
    transport: Transport,
    resource: Resource,
    landing_dir: str,
    connections: int | None = None,
    timeout: float = REQUEST_TIMEOUT_SECONDS,
) -> DataFrame:
    """Return every record of a resource exactly once, with its page offset and position in the page."""
    responses = pull_responses(
        spark, transport, resource, landing_dir, connections, timeout
    )
    return explode_page_records(responses, resource.schema).drop("response_id")


def _fetch_with_retry(transport: Transport, request: PageRequest) -> str:
    """Fetch a page, retrying on timeouts and connection errors. This is cheaper than a Spark task retry."""
    for attempt in count(1):
        try:
            return _call_with_timeout(transport, request)
        except OSError as error:
            if attempt == REQUEST_ATTEMPTS:
                raise ExtractError(
                    f"no answer for {request.resource} at offset {request.offset}"
                ) from error
            time.sleep(attempt * request.timeout / 30)


def _call_with_timeout(transport: Transport, request: PageRequest) -> str:
    """Call the transport and time out after ``request.timeout`` seconds, even if it has no timeout of its own."""
    future: Future[str] = Future()

    def call() -> None:
        try:
            future.set_result(transport(request))
        except Exception as error:
            future.set_exception(error)

    threading.Thread(target=call, daemon=True).start()
    return future.result(request.timeout)


def _count_records(body: str, request: PageRequest) -> int:
    try:
        page = json.loads(body)
    except (TypeError, ValueError):
        page = None
    if not isinstance(page, dict) or not isinstance(page.get("data"), list):
        raise ExtractError(
            f"error body for {request.resource} at offset {request.offset}: {body!r:.200}"
        )
    return len(page["data"])


def _validate_no_page_gaps(pages: DataFrame, resource: Resource) -> None:
    """Raise if records follow a partial or empty page, for example when the API caps the page size."""
    non_empty = pages.filter(col("records") > 0)
    record_count, end_offset = non_empty.agg(
        F.sum("records"), F.max(col("limit_start") + col("records"))
    ).first()
    if record_count != end_offset:
        raise ExtractError(
            f"the pages of {resource.name} hold {record_count} records but end at offset {end_offset}"
        )
