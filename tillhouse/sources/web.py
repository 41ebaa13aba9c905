"""Fetch JSON from HTTP services, distributing the requests across Spark tasks.

A retried task resends its requests, so they must be idempotent, as GET requests are.
"""

import json
import random
import sys
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from http.client import HTTPException
from itertools import islice
from typing import Any
from urllib.parse import parse_qsl, urlencode, urljoin, urlsplit

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_ATTEMPTS = 4
TOO_MANY_REQUESTS = 429
INVALID_URL = "InvalidUrl"
OTHER_HOST = "OtherHost"

_RESULT_SCHEMA = """url string, page_no int, outcome string, attempts int, status_code int, error_type string,
    body string"""
_PAGES_PER_BATCH = 500


@dataclass(frozen=True)
class FetchResponse:
    """The result of one attempt: an HTTP response, or an ``error_type`` if none was received."""

    status_code: int | None = None
    body: str | None = None
    error_type: str | None = None
    retry_after: float | None = None
    may_retry: bool = True
    """False if the transport knows that the request cannot be retried."""

    @property
    def is_transient(self) -> bool:
        if self.status_code is None:
            return self.error_type not in (INVALID_URL, OTHER_HOST)
        return self.status_code == TOO_MANY_REQUESTS or self.status_code >= 500


@dataclass(frozen=True)
class FetchPolicy:
    """Rate limit and retry settings. ``requests_per_second`` is the total across all ``connections``."""

    connections: int = 8
    requests_per_second: float = 10.0
    attempts: int = MAX_ATTEMPTS
    backoff_seconds: float = 1.0
    longest_backoff_seconds: float = 300.0

    def wait_after(self, response: FetchResponse, attempt: int) -> float:
        """Return the retry delay in seconds.

        ``Retry-After`` is honored in full. Otherwise, use capped exponential backoff with jitter so that
        tasks don't retry at the same time.
        """
        backoff = self.backoff_seconds * 2 ** (attempt - 1) * random.uniform(1, 1.5)
        return (
            min(backoff, self.longest_backoff_seconds)
            if response.retry_after is None
            else response.retry_after
        )


Transport = Callable[[Mapping[str, Any], int], FetchResponse]
"""Makes one attempt, given the request row and the 1-based attempt number."""

Paginator = Callable[[str, Any], str | None]
"""Returns the next page's URL given the current URL and parsed body, or None on the last page."""


@dataclass(frozen=True)
class HttpTransport:
    """Transport that sends real HTTP requests. ``headers`` are never forwarded on redirects."""

    headers: Sequence[tuple[str, str]] = field(default=(), repr=False)
    timeout_seconds: float = 10.0

    def __call__(self, request: Mapping[str, Any], attempt: int) -> FetchResponse:
        try:
            http_request = urllib.request.Request(request["url"] or "")
            if http_request.type not in ("http", "https"):
                return FetchResponse(error_type=INVALID_URL)
            for name, value in self.headers:
                http_request.add_unredirected_header(name, value)
            with urllib.request.urlopen(
                http_request, timeout=self.timeout_seconds
            ) as response:
                return FetchResponse(
                    response.status, response.read().decode("utf-8", errors="replace")
                )
        except urllib.error.HTTPError as error:
            delay = error.headers.get("Retry-After", "")
            return FetchResponse(
                error.code, retry_after=float(delay) if delay.isdecimal() else None
            )
        except ValueError:
            return FetchResponse(error_type=INVALID_URL)
        except (OSError, HTTPException) as error:
            timed_out = isinstance(getattr(error, "reason", error), TimeoutError)
            return FetchResponse(
                error_type="Timeout" if timed_out else "ConnectionError"
            )


def _set_query_parameter(url: str, name: str, value: object) -> str:
    parts = urlsplit(url)
    other_params = [
        pair
        for pair in parse_qsl(parts.query, keep_blank_values=True)
        if pair[0] != name
    ]
    return parts._replace(query=urlencode([*other_params, (name, value)])).geturl()


def _get_field(page: Any, name: str) -> Any:
    return page.get(name) if isinstance(page, dict) else None


def paginate_by_number(parameter: str = "page", step: int = 1) -> Paginator:
    """Increment the query ``parameter`` by ``step`` until a page is an empty array."""

    def get_next_url(url: str, page: Any) -> str | None:
        page_number = int(dict(parse_qsl(urlsplit(url).query)).get(parameter, 1))
        return (
            _set_query_parameter(url, parameter, page_number + step)
            if isinstance(page, list) and page
            else None
        )

    return get_next_url


def paginate_by_cursor(
    parameter: str = "cursor", next_field: str = "next"
) -> Paginator:
    """Pass the cursor in each page's ``next_field`` as the query ``parameter`` of the next request."""

    def get_next_url(url: str, page: Any) -> str | None:
        cursor = _get_field(page, next_field)
        return None if cursor is None else _set_query_parameter(url, parameter, cursor)

    return get_next_url


def paginate_by_link(next_field: str = "next") -> Paginator:
    """Follow the link in each page's ``next_field``."""

    def get_next_url(url: str, page: Any) -> str | None:
        link = _get_field(page, next_field)
        return urljoin(url, link) if isinstance(link, str) else None

    return get_next_url


def _reject_json_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _classify_response(response: FetchResponse) -> tuple[str, Any]:
    """Return the outcome of a request's final attempt, and the parsed body if the outcome is 'ok'."""
    if response.is_transient:
        return "exhausted", None
    if response.status_code is None or response.status_code >= 400:
        return "client_error", None
    try:
        return "ok", json.loads(
            response.body or "", parse_constant=_reject_json_constant
        )
    except (ValueError, RecursionError):
        return "bad_body", None


class RateLimitedConnection:
    """Sends one task's requests sequentially, within its share of the rate limit."""

    def __init__(self, transport: Transport, policy: FetchPolicy) -> None:
        self._transport = transport
        self._policy = policy
        self._free_at = time.monotonic()

    def _send(self, request: Mapping[str, Any]) -> tuple[FetchResponse, int]:
        policy = self._policy
        for attempt in range(1, policy.attempts + 1):
            if (delay := self._free_at - time.monotonic()) > 0:
                time.sleep(delay)
            self._free_at = (
                time.monotonic() + policy.connections / policy.requests_per_second
            )
            response = self._transport(request, attempt)
            if not (response.is_transient and response.may_retry):
                break
            self._free_at = max(
                self._free_at, time.monotonic() + policy.wait_after(response, attempt)
            )
        return response, attempt

    def pages(
        self, request: Mapping[str, Any], paging: Paginator | None = None
    ) -> Iterator[dict[str, Any]]:
        """Yield the request's pages until pagination ends, a page fails, or a URL repeats.

        To avoid leaking credentials, a cross-origin link is not followed and is reported as a failed page.
        """
        url, visited_urls = request["url"], set()
        while True:
            visited_urls.add(url)
            is_cross_origin = (
                len(visited_urls) > 1
                and urlsplit(url)[:2] != urlsplit(request["url"])[:2]
            )
            response, attempts = (
                (FetchResponse(error_type=OTHER_HOST), 0)
                if is_cross_origin
                else self._send({**request, "url": url})
            )
            outcome, page = _classify_response(response)
            yield {
                **request,
                **vars(response),
                "url": url,
                "page_no": len(visited_urls),
                "outcome": outcome,
                "attempts": attempts,
            }
            url = paging(url, page) if paging and outcome == "ok" else None
            if url is None or url in visited_urls:
                return


@dataclass(frozen=True)
class HttpService:
    """An HTTP service client, configured with a transport and a rate limit and retry policy."""

    transport: Transport = HttpTransport()
    policy: FetchPolicy = FetchPolicy()

    def fetch(
        self, requests: DataFrame, key: Sequence[str], paging: Paginator | None = None
    ) -> DataFrame:
        """Fetch each row's ``url`` and, if ``paging`` is given, its subsequent pages.

        Returns one row per page with the request's ``key`` columns and an ``outcome``: ok, client_error,
        bad_body or exhausted. Failures are returned as rows rather than raised. Every action on the result
        resends the requests, so materialize it before reuse.
        """
        schema = StructType(
            [*requests.select(*key).schema, *StructType.fromDDL(_RESULT_SCHEMA)]
        )
        arrow_schema = to_arrow_schema(schema)

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            connection = RateLimitedConnection(self.transport, self.policy)
            pages = (
                page
                for batch in batches
                for row in batch.to_pylist()
                for page in connection.pages(row, paging)
            )
            while page_batch := list(islice(pages, _PAGES_PER_BATCH)):
                yield pa.RecordBatch.from_pylist(page_batch, arrow_schema)

        return requests.repartition(self.policy.connections).mapInArrow(
            fetch_partition, schema
        )
