"""Tests for HTTP fetching. All services, URLs and responses are fake; no network requests are sent."""

import io
import json
import math
import urllib.error
import urllib.response
from types import SimpleNamespace

import pytest

from tests.support import rows
from tillhouse import Load
from tillhouse.frames import create_small_df
from tillhouse.plans.ingest.live import ingest_numbered_feeds, ingest_requests
from tillhouse.sources import web
from tillhouse.sources.web import (
    RateLimitedConnection,
    FetchPolicy,
    HttpTransport,
    FetchResponse,
    HttpService,
)

URL = "https://api.invalid/feed"
NO_DELAY_POLICY = FetchPolicy(
    connections=2, requests_per_second=math.inf, backoff_seconds=0
)


@pytest.fixture
def pauses(monkeypatch):
    """Record sleep durations using a fake clock that advances only during sleep."""
    durations = []
    monkeypatch.setattr(
        web,
        "time",
        SimpleNamespace(monotonic=lambda: sum(durations), sleep=durations.append),
    )
    return durations


def fetch_one(responses, policy=NO_DELAY_POLICY):
    (page,) = RateLimitedConnection(
        lambda request, attempt: responses[attempt - 1], policy
    ).pages({"url": URL})
    return page["outcome"], page["attempts"]


@pytest.mark.parametrize(
    ("replies", "expected"),
    [
        ([FetchResponse(200, "[]")], ("ok", 1)),
        (
            [
                FetchResponse(error_type="Timeout"),
                FetchResponse(429),
                FetchResponse(503),
                FetchResponse(200, "{}"),
            ],
            ("ok", 4),
        ),
        ([FetchResponse(500), FetchResponse(404)], ("client_error", 2)),
        ([FetchResponse(200, '{"cut": ')], ("bad_body", 1)),
        ([FetchResponse(200, "NaN")], ("bad_body", 1)),
        ([FetchResponse(503, may_retry=False)], ("exhausted", 1)),
        ([FetchResponse(204)], ("bad_body", 1)),
        ([*[FetchResponse(500)] * 4, FetchResponse(200, "{}")], ("exhausted", 4)),
    ],
)
def test_only_transient_failures_are_retried(replies, expected):
    assert fetch_one(replies) == expected


def test_backoff_is_exponential_unless_retry_after_is_set(pauses):
    responses = [
        FetchResponse(500),
        FetchResponse(500),
        FetchResponse(429, retry_after=9999),
        FetchResponse(200, "1"),
    ]
    fetch_one(
        responses, FetchPolicy(requests_per_second=math.inf, longest_backoff_seconds=60)
    )
    first, second, third = pauses
    assert 1 <= first <= 1.5
    assert 2 <= second <= 3
    assert third == pytest.approx(9999)


def test_exponential_backoff_is_capped(pauses):
    fetch_one(
        [FetchResponse(500)] * 4,
        FetchPolicy(requests_per_second=math.inf, longest_backoff_seconds=2),
    )
    assert pauses[1:] == pytest.approx([2, 2])


def test_cross_host_link_fails_without_sending_request():
    def fake_transport(request, attempt):
        assert request["url"] == URL
        return FetchResponse(200, '{"next": "https://other.invalid/"}')

    _, rejected_page = RateLimitedConnection(fake_transport, NO_DELAY_POLICY).pages(
        {"url": URL}, web.paginate_by_link()
    )
    assert (
        rejected_page["outcome"],
        rejected_page["attempts"],
        rejected_page["error_type"],
    ) == ("client_error", 0, web.OTHER_HOST)


def test_rate_limit_is_divided_across_connections(pauses):
    connection = RateLimitedConnection(
        lambda request, attempt: FetchResponse(200, "1"),
        FetchPolicy(connections=4, requests_per_second=8),
    )
    for _ in range(3):
        list(connection.pages({"url": URL}))
    assert pauses == [0.5, 0.5]


FEEDS = {
    "numbered": (web.paginate_by_number(), {"": [1], "?page=2": [2], "?page=3": []}),
    "cursor that loops": (
        web.paginate_by_cursor(),
        {"": {"next": "a b"}, "?cursor=a+b": {"next": "a b"}},
    ),
    "relative link": (
        web.paginate_by_link(),
        {"": {"next": "feed/2"}, "/2": {"next": None}},
    ),
}


@pytest.mark.parametrize(("paging", "feed"), FEEDS.values(), ids=FEEDS)
def test_pagination_fetches_all_pages(paging, feed):
    def fake_transport(request, attempt):
        return FetchResponse(200, json.dumps(feed[request["url"].removeprefix(URL)]))

    pages = RateLimitedConnection(fake_transport, NO_DELAY_POLICY).pages(
        {"url": URL}, paging
    )
    assert [(page["page_no"], page["url"]) for page in pages] == [
        (n, URL + suffix) for n, suffix in enumerate(feed, 1)
    ]


@pytest.mark.parametrize(
    ("failure", "expected"),
    [
        (
            urllib.error.HTTPError(URL, 429, "", {"Retry-After": "7"}, io.BytesIO()),
            FetchResponse(429, retry_after=7),
        ),
        (urllib.error.URLError(TimeoutError()), FetchResponse(error_type="Timeout")),
        (ConnectionResetError(), FetchResponse(error_type="ConnectionError")),
    ],
)
def test_transport_converts_exceptions_to_responses(monkeypatch, failure, expected):
    def fake_urlopen(request, timeout):
        raise failure

    monkeypatch.setattr("urllib.request.urlopen", fake_urlopen)
    assert HttpTransport()({"url": URL}, 1) == expected


def test_response_is_decoded_and_headers_are_not_forwarded_on_redirect(monkeypatch):
    def fake_urlopen(request, timeout):
        assert (request.full_url, request.headers, timeout) == (URL, {}, 3)
        assert request.unredirected_hdrs == {"Authorization": "made-up"}
        return urllib.response.addinfourl(io.BytesIO('"é"'.encode()), {}, URL, 200)

    monkeypatch.setattr("urllib.request.urlopen", fake_urlopen)
    transport = HttpTransport([("Authorization", "made-up")], timeout_seconds=3)
    assert transport({"url": URL}, 1) == FetchResponse(200, '"é"')
    assert "made-up" not in repr(transport)


@pytest.mark.parametrize("url", [None, "feed", "file:///etc/hostname"])
def test_non_http_urls_are_rejected(url):
    assert HttpTransport()({"url": url}, 1) == FetchResponse(error_type="InvalidUrl")


def test_invalid_url_is_not_retried():
    assert fetch_one([FetchResponse(error_type="InvalidUrl")]) == ("client_error", 1)


def test_each_page_is_fetched_once_and_routed_to_bronze_or_dead_letter_table(
    spark, warehouse
):
    request_count = spark.sparkContext.accumulator(0)

    def fake_transport(request, attempt):
        request_count.add(1)
        if request["feed"] == "down":
            return FetchResponse(503)
        return FetchResponse(200, "[]" if "page=2" in request["url"] else "[1]")

    requests_df = create_small_df(
        spark, [("up", f"{URL}/up"), ("down", f"{URL}/down")], "feed string, url string"
    )
    load = Load(spark, warehouse)
    outcomes_df = ingest_requests(
        load,
        "feeds",
        HttpService(fake_transport, NO_DELAY_POLICY),
        requests_df,
        ["feed"],
        web.paginate_by_number(),
    )
    assert rows(outcomes_df, "feed", "page_no", "outcome") == [
        ("down", 1, "exhausted"),
        ("up", 1, "ok"),
        ("up", 2, "ok"),
    ]
    assert rows(warehouse.read("bronze.feeds"), "page_no", "body") == [
        (1, "[1]"),
        (2, "[]"),
    ]
    assert rows(
        warehouse.read("audit.dead_feeds"), "feed", "status_code", "attempts"
    ) == [("down", 503, 4)]
    assert request_count.value == 6


@pytest.mark.parametrize("lanes", [1, 3])
def test_numbered_pagination_stops_at_same_page_regardless_of_parallelism(
    spark, warehouse, lanes
):
    feeds = {
        "long": ["[1]"] * 7,
        "stale after its end": ["[1]", "[]", "[1]"],
        None: ["[1]"] * 3 + ["cut", "[1]"],
    }

    def fake_transport(request, attempt):
        pages = feeds[request["feed"]]
        page_no = int(request["url"].removeprefix(f"{URL}?size=1&page="))
        return FetchResponse(200, pages[page_no - 1] if page_no <= len(pages) else "[]")

    requests_df = create_small_df(
        spark, [(feed, f"{URL}?size=1") for feed in feeds], "feed string, url string"
    )
    service = HttpService(fake_transport, NO_DELAY_POLICY)
    outcomes_df = ingest_numbered_feeds(
        Load(spark, warehouse), "feeds", service, requests_df, ["feed"], lanes
    )
    last_pages = {None: 4, "long": 8, "stale after its end": 2}
    expected = [
        (feed, page_no)
        for feed, last_page in last_pages.items()
        for page_no in range(1, last_page + 1)
    ]
    assert rows(outcomes_df, "feed", "page_no") == expected
    assert rows(warehouse.read("audit.dead_feeds"), "feed", "page_no", "outcome") == [
        (None, 4, "bad_body")
    ]
