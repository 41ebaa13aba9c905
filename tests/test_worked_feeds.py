"""File, log, event and API job tests with hand-computed results. Inputs are synthetic, some deliberately truncated."""

import json
from datetime import date

from tests.examples import LOGGED_AT, calls, log, orders


def make_response_envelope(*readings, **fields):
    return json.dumps(
        {
            **fields,
            "data": [
                dict(zip(("city", "date", "temp_c"), reading)) for reading in readings
            ],
        }
    )


def request(ip, time, method_and_path, status, size="-"):
    return f'{ip} - - [01/Dec/2024:{time}] "{method_and_path} HTTP/1.1" {status} {size} "-" "-"'


def test_first_valid_records_reports_skipped_count(run):
    changes = [
        {
            "change_id": change_id,
            "batch_no": 1,
            "arrived_at": LOGGED_AT,
            "total_amount": amount,
        }
        for change_id, amount in enumerate([None, -1, None, None, 0, 5, 6])
    ]
    expected = [(1, 1, 1, None, -1, 1), (1, 2, 4, None, 0, 3), (1, 3, 5, None, 5, 3)]
    assert run("first_valid_records", order_batches=changes * 2) == expected


def test_cursor_pagination_counts_empty_pages_and_stops_on_cycle(run):
    responses = calls(
        ("comments", "t", '{"results": [{"id": 9}]}', "start"),
        (
            "comments",
            "t",
            '{"results": [{"id": 1, "body": "a"}, {"id": "2"}], "next": "b"}',
            "start",
        ),
        ("comments", "t", '{"next": "c"}', "b"),
        ("comments", "t", '{"results": [{"id": 3}], "next": "b"}', "c"),
        ("comments", "t", '{"results": [{"id": 4}]}', "unreached"),
    )
    expected = [("t", 1, 1, 1, "a"), ("t", 1, 2, None, None), ("t", 3, 1, 3, None)]
    assert run("api_cursor_comments", api_responses=responses) == expected


def test_latest_post_version_is_enriched_with_author_or_defaults(run):
    responses = calls(
        (
            "posts",
            "b",
            '[{"id": 1, "title": "old"}, {"id": 2, "userId": 8}, {"id": "3"}]',
        ),
        (
            "posts",
            "b",
            '[{"id": 1, "title": "new"}, {"id": 1, "title": "last", "userId": 7}]',
        ),
        ("users", "7", '{"name": "Ann", "email": null, "company": {"name": ""}}'),
        ("users", "08", '{"name": "Bo"}'),
    )
    expected = [(1, "last", 7, "Ann", "N/A", "", "N/A"), (2, None, 8, *["N/A"] * 4)]
    assert run("api_posts_enriched", api_responses=responses) == expected


def test_monthly_net_includes_only_successful_credits_and_debits(run):
    suffixes = [
        "credit|A| 10.50|success",
        "DEBIT|A|4|SUCCESS|extra",
        "fee|A|1|SUCCESS",
        "CREDIT|A|1.234|SUCCESS",
    ]
    suffixes += ["CREDIT|A|99|FAILED", "CREDIT|A|99|", "CREDIT|short"]
    entries = log(
        "txn",
        *[f"2024-02-29|T|{suffix}" for suffix in suffixes],
        "2024-02-30|T|CREDIT|A|1|SUCCESS",
    )
    assert run("transaction_monthly_net", service_log=entries) == [
        ("2024-02", 6, 4, 66.67, 15.5, 6.5)
    ]


def test_event_runs_skip_null_types_and_status_periods_split_on_date_gaps(run):
    event_types = {1: "view", 2: None, 3: "view", 5: "view", 6: "error", 7: "error"}
    events = [
        (day, f"2024-01-0{day} 23:59:59", 7, event_type)
        for day, event_type in event_types.items()
    ] * 2
    assert run("repeated_event_runs", events=events) == [(1, "view", 5, 3)]
    assert run("user_status_periods", events=events) == [
        (7, date(2024, 1, 1), date(2024, 1, 3), "succeeded", 3),
        (7, date(2024, 1, 5), date(2024, 1, 5), "succeeded", 1),
        (7, date(2024, 1, 6), date(2024, 1, 7), "failed", 2),
    ]
