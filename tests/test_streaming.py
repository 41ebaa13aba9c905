"""Streaming results match batch results regardless of arrival order, including after crash recovery."""

from collections import defaultdict
from datetime import date, datetime
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from tests.support import crash_in, sort_rows, read_records, rows, build_source_table
from tillhouse import Load, Warehouse
from tillhouse.frames import format_output
from tillhouse.plans.layers.bronze import land_export_table
from tillhouse.plans.layers.silver import rebuild_orders
from tillhouse.plans.silver import order_table
from tillhouse.sources.tables import read_source
from tillhouse.streaming.counters import (
    follow_daily_active_users,
    follow_hourly_traffic,
    hourly_traffic,
)
from tillhouse.streaming.inbox import FileStreamSource
from tillhouse.streaming.orders import follow_order_changes


def run_stream_with_crash(
    start_stream, warehouse, source_file, input_dir, last_write_method
):
    """Stream shuffled rows in three files, crashing and restarting after batch two is written but not committed."""
    table = pq.read_table(source_file)
    shuffled_indices = Random(0).sample(range(len(table)), len(table))
    source = FileStreamSource(str(input_dir), files_per_batch=1)

    def write_input_file(index):
        pq.write_table(
            table.take(shuffled_indices[index::3]), input_dir / f"{index}.parquet"
        )

    write_input_file(0)
    write_input_file(1)
    with crash_in(Warehouse, last_write_method, call_no=2, after=True):
        start_stream(warehouse, source).awaitTermination()
    write_input_file(2)
    start_stream(warehouse, source).awaitTermination()


def test_hourly_traffic_matches_batch_after_crash(spark, odd_dir, warehouse, tmp_path):
    run_stream_with_crash(
        follow_hourly_traffic,
        warehouse,
        f"{odd_dir}/access_log.parquet",
        tmp_path,
        "replace",
    )
    batch_df = hourly_traffic(read_source(spark, odd_dir, "access_log"))
    assert (
        rows(format_output(warehouse.read("gold.hourly_traffic")))
        == rows(batch_df)
        != []
    )


def test_hourly_traffic_matches_known_values(spark, warehouse, tmp_path):
    requests = [
        ("01/Dec/2024:10:59:59 +0000", "399 100"),
        ("01/Dec/2024:16:00:00 +0530", "400 20"),
        ("01/Dec/2024:16:00:00 +0530", "400 20"),
        ("30/Nov/2024:23:00:00 -0800", "- -"),
        ("31/Nov/2024:10:00:00 +0000", "500 1"),
    ]
    # Synthetic log lines.
    lines = [
        f'192.0.2.1 - - [{timestamp}] "GET /" {response} "-" "-"'
        for timestamp, response in requests
    ] + [None, "cut"]
    log_table = build_source_table(
        "access_log", [(i, "a", line) for i, line in enumerate(lines)]
    )
    pq.write_table(log_table, tmp_path / "0.parquet")
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    follow_hourly_traffic(warehouse, FileStreamSource(str(tmp_path))).awaitTermination()
    expected = [
        (datetime(2024, 12, 1, 7), 1, 0, 0),
        (datetime(2024, 12, 1, 10), 3, 2, 140),
    ]
    assert rows(format_output(warehouse.read("gold.hourly_traffic"))) == expected
    assert spark.conf.get("spark.sql.shuffle.partitions") == original_partitions


def test_micro_batch_reads_seen_keys_only_from_affected_day_partitions(
    warehouse, tmp_path
):
    def run_micro_batch(index, *events):
        pq.write_table(
            build_source_table("events", events), tmp_path / f"{index}.parquet"
        )
        query = follow_daily_active_users(warehouse, FileStreamSource(str(tmp_path)))
        query.awaitTermination()
        assert not query.lastProgress["stateOperators"]

    run_micro_batch(0, (1, "1970-01-01 10:00:00", 7), (2, "1970-01-02 10:00:00", 7))
    seen_keys_dir = Path(
        warehouse.folder("streams", "daily_active_users_seen").removeprefix("file:")
    )
    (first_day_file,) = (seen_keys_dir / "day_no=0").rglob("*.parquet")
    first_day_file.write_text("corrupted on purpose, so that reading it would fail")
    run_micro_batch(
        1, (2, "1970-01-02 10:00:00", 7), (3, "1970-01-02 11:00:00", 7, "purchase")
    )
    expected = [(date(1970, 1, 1), 1, 0, 1), (date(1970, 1, 2), 1, 1, 2)]
    assert rows(format_output(warehouse.read("gold.daily_active_users"))) == expected


def test_daily_active_users_match_batch_after_crash(odd_dir, warehouse, tmp_path):
    run_stream_with_crash(
        follow_daily_active_users,
        warehouse,
        f"{odd_dir}/events.parquet",
        tmp_path,
        "replace",
    )
    events_by_day = defaultdict(list)
    for event in read_records(odd_dir, "events"):
        if event["ts"]:
            events_by_day[event["ts"].date()].append(event)

    def count_distinct(events, column):
        return len({event[column] for event in events} - {None})

    def compute_metrics(events):
        purchases = [event for event in events if event["event_type"] == "purchase"]
        return (
            count_distinct(events, "user_id"),
            count_distinct(purchases, "user_id"),
            count_distinct(events, "event_id"),
        )

    expected = sort_rows(
        (day, *compute_metrics(events)) for day, events in events_by_day.items()
    )
    assert rows(format_output(warehouse.read("gold.daily_active_users"))) == expected


def test_order_upserts_match_batch_after_crash_and_rebuild(
    spark, odd_dir, warehouse, tmp_path
):
    load = Load(spark, warehouse)
    land_export_table(load, "orders", f"{odd_dir}/raw_orders.parquet")
    rebuild_orders(load)
    changes_path = f"{odd_dir}/order_batches.parquet"
    run_stream_with_crash(
        follow_order_changes, warehouse, changes_path, tmp_path, "replace_partitions"
    )

    orders = {
        order["order_id"]: {**order, "change_id": None}
        for order in read_records(odd_dir, "raw_orders")
    }
    for change in sorted(
        read_records(odd_dir, "order_batches"), key=lambda change: change["change_id"]
    ):
        order = orders.setdefault(change["order_id"], change)
        order.update(
            {name: change[name] for name in ("change_id", *order_table.MUTABLE_COLUMNS)}
        )
    del orders[None]

    def normalize_mutable_fields(order):
        status = order["status"]
        amount = order["total_amount"]
        return (
            status and status.strip(" ").lower(),
            amount and float(amount),
            order["change_id"],
        )

    immutable_columns = ("order_id", *order_table.IMMUTABLE_COLUMNS)
    expected = sort_rows(
        (*[order[name] for name in immutable_columns], *normalize_mutable_fields(order))
        for order in orders.values()
    )
    columns = (*immutable_columns, *order_table.MUTABLE_COLUMNS, "last_change_id")
    assert rows(warehouse.read(order_table.TABLE), *columns) == expected
    rebuild_orders(load)
    assert rows(warehouse.read(order_table.TABLE), *columns) == expected
