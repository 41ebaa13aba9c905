"""Tests that incremental loads are idempotent and resume without losing or duplicating rows."""

from datetime import date

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from tests.support import (
    assert_table_matches_sql,
    crash_in,
    get_executed_plan,
    read_records,
    rows,
)
from tillhouse import Load, Warehouse
from tillhouse.plans.incremental import gold, orders
from tillhouse.plans.incremental.batches import gated_batch_load
from tillhouse.plans.incremental.files import (
    LEDGER_TABLE,
    REJECTS_TABLE,
    landed_file_load,
)
from tillhouse.plans.layers.silver import rebuild_orders
from tillhouse.plans.shop import ShopTables
from tillhouse.plans.silver import order_table
from tillhouse.session import overridden
from tillhouse.sources.tables import ORDER_COLUMNS, read_source

ARRIVED_AT = "2025-01-05 00:00:00Z"
HISTORY = [
    ("O1", "C1", "2024-11-30", "Pending", "cash", 50, "Oslo"),
    ("O2", "C2", "2024-12-31", "pending", "cash", 50, "Oslo"),
    ("O3", "C3", "2024-12-01", "pending", "cash", 50, "Oslo"),
]
CHANGES = [
    (1, 1, ARRIVED_AT, "N1", "C4", "2025-01-01", "pending", "paypal", 150, "Bergen"),
    (2, 1, ARRIVED_AT, "O1", "C1", "2024-12-31", "shipped", "cash", 60, "Oslo"),
    (3, 1, ARRIVED_AT, None, "C5", "2025-01-01", "pending", "cash", 1, "Oslo"),
    (4, 2, ARRIVED_AT, "O2", "C9", "2025-01-02", " CANCELLED", "paypal", 200, "Tromsø"),
    (5, 2, ARRIVED_AT, "N1", "C9", "2025-02-01", "shipped", "cash", None, "Tromsø"),
]
FINAL_ORDERS = [
    (
        "N1",
        "C4",
        date(2025, 1, 1),
        "shipped",
        "paypal",
        None,
        "Bergen",
        False,
        "low",
        "inserted",
    ),
    (
        "O1",
        "C1",
        date(2024, 11, 30),
        "pending",
        "cash",
        50,
        "Oslo",
        False,
        "low",
        "kept",
    ),
    (
        "O2",
        "C2",
        date(2024, 12, 31),
        "cancelled",
        "cash",
        200,
        "Oslo",
        True,
        "high",
        "updated",
    ),
    (
        "O3",
        "C3",
        date(2024, 12, 1),
        "pending",
        "cash",
        50,
        "Oslo",
        False,
        "low",
        "kept",
    ),
]


@pytest.fixture(scope="module")
def shop_dir(sources):
    return sources(raw_orders=HISTORY * 2, order_batches=CHANGES * 2)


def read_bronze_change_ids(warehouse):
    return [
        change_id
        for (change_id,) in rows(warehouse.read(orders.BRONZE_TABLE), "change_id")
        if change_id is not None
    ]


def test_upsert_is_idempotent(spark, shop_dir, warehouse):
    def read_bronze_and_silver():
        return [
            rows(warehouse.read(table))
            for table in (orders.BRONZE_TABLE, order_table.TABLE)
        ]

    assert (
        rows(orders.incremental_order_upsert(spark, shop_dir, warehouse))
        == FINAL_ORDERS
    )
    before = read_bronze_and_silver()
    assert (
        rows(orders.incremental_order_upsert(spark, shop_dir, warehouse))
        == FINAL_ORDERS
    )
    assert read_bronze_and_silver() == before


def test_upsert_modifies_only_changed_rows_and_partitions(
    spark, sources, shop_dir, warehouse
):
    def read_load_metadata():
        silver_df = warehouse.read(order_table.TABLE).select(
            "order_id", "_silver_loaded_at", "_metadata.file_path"
        )
        return {
            order_id: (loaded_at, file_path)
            for order_id, loaded_at, file_path in rows(silver_df)
        }

    orders.incremental_order_upsert(spark, sources(raw_orders=HISTORY), warehouse)
    before = read_load_metadata()
    orders.incremental_order_upsert(spark, shop_dir, warehouse)
    after = read_load_metadata()
    assert after["O1"] == before["O1"]
    assert after["O3"][0] == before["O3"][0]
    assert after["N1"][0] == after["O2"][0] > before["O2"][0]


def test_single_order_update_rewrites_one_file_in_partition(spark, sources, warehouse):
    def list_data_files():
        return set(warehouse.read(order_table.TABLE).inputFiles())

    history = [(f"O{n}", "C1", "2024-12-01", "pending", "cash", n) for n in range(2000)]
    changes = [
        (n, 1, ARRIVED_AT, order_id, "C1", "2024-12-02", "shipped")
        for n, order_id in enumerate(["O7", "N1"])
    ]
    input_dir = sources(raw_orders=history, order_batches=changes)
    with overridden(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k"}):
        order_table.write_orders(
            Load(spark, warehouse), ShopTables(spark, input_dir).orders().repartition(8)
        )
    before = list_data_files()
    order_table.upsert_orders(
        Load(spark, warehouse), read_source(spark, input_dir, "order_batches")
    )
    assert len(before) >= 4
    assert (len(before - list_data_files()), len(list_data_files() - before)) == (1, 2)
    assert rows(warehouse.read(order_table.TABLE).groupBy("status").count()) == [
        ("pending", 1999),
        ("shipped", 2),
    ]


@pytest.fixture
def scattered_changes(spark, sources, warehouse, monkeypatch):
    """Write five monthly partitions of 50 orders each and return a batch of changes.

    The batch inserts one order and updates 1, 1, 2, 3 and 50 orders in the respective partitions.
    The broadcast limit is lowered to two changes.
    """
    update_counts = {1: 1, 2: 1, 3: 2, 4: 3, 5: 50}
    history = [
        (f"O{month}-{n}", "C1", f"2024-0{month}-01", "pending")
        for month in update_counts
        for n in range(50)
    ]
    order_ids = [
        "N1",
        *[
            f"O{month}-{n}"
            for month, count in update_counts.items()
            for n in range(count)
        ],
    ]
    changes = [
        (n, 1, ARRIVED_AT, order_id, "C2", "2024-06-01", "shipped")
        for n, order_id in enumerate(order_ids)
    ]
    input_dir = sources(raw_orders=history, order_batches=changes * 2)
    order_table.write_orders(
        Load(spark, warehouse), ShopTables(spark, input_dir).orders()
    )
    monkeypatch.setattr(order_table, "MAX_BROADCAST_CHANGES", 2)
    return read_source(spark, input_dir, "order_batches")


def count_shipped_per_month(warehouse):
    orders_by_month = order_table.read_orders(warehouse).groupBy(F.month("order_date"))
    return rows(orders_by_month.agg(F.count("*"), count_if(col("status") == "shipped")))


SHIPPED_PER_MONTH = [
    (1, 50, 1),
    (2, 50, 1),
    (3, 50, 2),
    (4, 50, 3),
    (5, 50, 50),
    (6, 1, 1),
]


def test_files_with_few_changes_are_not_shuffled(
    spark, warehouse, scattered_changes, as_if_large, monkeypatch
):
    staging_writes = []
    original_parquet = DataFrameWriter.parquet

    def spy_on_parquet(writer, path, *args, **options):
        if "_staging" in path:
            staging_writes.append(
                (
                    writer._df.count(),
                    "Exchange hashpartitioning" in get_executed_plan(writer._df),
                )
            )
        original_parquet(writer, path, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_on_parquet)
    order_table.upsert_orders(Load(spark, warehouse), scattered_changes)
    assert staging_writes == [(101, True), (100, False), (50, False)]
    assert count_shipped_per_month(warehouse) == SHIPPED_PER_MONTH
    assert len(warehouse.read(order_table.TABLE).inputFiles()) == 6


def test_crash_between_broadcasts_leaves_table_unchanged(
    spark, warehouse, scattered_changes
):
    with crash_in(order_table, "_parts_with_few_changes", call_no=2):
        order_table.upsert_orders(Load(spark, warehouse), scattered_changes)
    assert count_shipped_per_month(warehouse) == [
        (month, 50, 0) for month in range(1, 6)
    ]
    order_table.upsert_orders(Load(spark, warehouse), scattered_changes)
    assert count_shipped_per_month(warehouse) == SHIPPED_PER_MONTH


@pytest.mark.parametrize(
    "call_no", [1, 2], ids=["between append and upsert", "between staging and swap"]
)
def test_upsert_recovers_after_crash(spark, shop_dir, warehouse, call_no):
    with crash_in(Warehouse, "finish_replacement", call_no=call_no):
        orders.incremental_order_upsert(spark, shop_dir, warehouse)
    assert (
        rows(orders.incremental_order_upsert(spark, shop_dir, warehouse))
        == FINAL_ORDERS
    )
    assert read_bronze_change_ids(warehouse) == [1, 4, 5]


def test_partial_append_resumes_with_same_batch_id(spark, sources, shop_dir, warehouse):
    orders.incremental_order_upsert(
        spark, sources(raw_orders=HISTORY, order_batches=CHANGES[-1:]), warehouse, "b1"
    )
    assert (
        rows(orders.incremental_order_upsert(spark, shop_dir, warehouse, "b1"))
        == FINAL_ORDERS
    )
    assert read_bronze_change_ids(warehouse) == [1, 4, 5]


def test_partial_append_resumes_without_explicit_batch_id(
    spark, sources, shop_dir, warehouse
):
    with crash_in(Warehouse, "append", after=True):
        orders.incremental_order_upsert(
            spark, sources(raw_orders=HISTORY, order_batches=CHANGES[-1:]), warehouse
        )
    assert (
        rows(orders.incremental_order_upsert(spark, shop_dir, warehouse))
        == FINAL_ORDERS
    )
    assert read_bronze_change_ids(warehouse) == [1, 4, 5]


def test_silver_rebuild_from_bronze_matches_upsert_result(spark, shop_dir, warehouse):
    orders.incremental_order_upsert(spark, shop_dir, warehouse)
    upserted_rows = rows(
        warehouse.read(order_table.TABLE).drop("_silver_loaded_at", order_table.PART)
    )
    rebuild_orders(Load(spark, warehouse))
    assert (
        rows(
            warehouse.read(order_table.TABLE).drop(
                "_silver_loaded_at", order_table.PART
            )
        )
        == upserted_rows
    )


def test_dropped_silver_table_is_restored_with_earlier_batches(
    spark, sources, shop_dir, warehouse
):
    orders.incremental_order_upsert(spark, shop_dir, warehouse)
    warehouse.drop_layer("silver")
    assert (
        rows(
            orders.incremental_order_upsert(
                spark, sources(raw_orders=HISTORY), warehouse
            )
        )
        == FINAL_ORDERS
    )


def test_new_orders_are_appended_once(spark, shop_dir, warehouse):
    assert rows(
        orders.incremental_new_order_append(spark, shop_dir, warehouse), "change_id"
    ) == [(1,), (5,)]
    assert rows(
        warehouse.read("audit.new_order_append"),
        "batch_rows",
        "past_watermark",
        "to_append",
    ) == [(5, 4, 2)]
    assert rows(orders.incremental_new_order_append(spark, shop_dir, warehouse)) == []
    assert warehouse.read(orders.BRONZE_TABLE).count() == 2 * len(HISTORY) + 2


def test_rerun_with_same_batch_id_reports_nothing_to_append(spark, shop_dir, warehouse):
    orders.incremental_new_order_append(spark, shop_dir, warehouse, "b1")
    assert (
        rows(orders.incremental_new_order_append(spark, shop_dir, warehouse, "b1"))
        == []
    )
    assert rows(warehouse.read("audit.new_order_append"), "to_append") == [(0,)]


def test_gold_refresh_updates_only_affected_days_and_recovers_after_crash(
    spark, sources, warehouse
):
    history = [
        (f"O{day}", "C1", f"2024-12-{day:02}", "pending", "cash", 10)
        for day in (1, 3, 9, 10, 20)
    ]
    # The later batch takes precedence even though its change_id is lower.
    changes = [
        (9, 1, ARRIVED_AT, "O20", None, None, "cancelled"),
        (5, 2, ARRIVED_AT, "O20", None, None, "shipped", None, 7),
    ]
    input_dir = sources(
        raw_orders=history,
        order_batches=[*changes, (1, 1, ARRIVED_AT, "O3", None, None, "cancelled")],
    )
    gold.incremental_gold_refresh(spark, sources(raw_orders=history), warehouse)
    before = set(rows(warehouse.read(gold.TABLE), "order_day", gold.LOADED_AT_COLUMN))
    with crash_in(gold, "refresh_days"):
        gold.incremental_gold_refresh(spark, input_dir, warehouse)
    daily_df = gold.incremental_gold_refresh(spark, input_dir, warehouse, runs=1)
    metrics = rows(
        daily_df.select(
            F.day("order_day"), "total_revenue", "revenue_7day_sum", "last_batch_no"
        )
    )
    assert metrics == [
        (1, 10, 10, None),
        (9, 10, 10, None),
        (10, 10, 20, None),
        (20, 7, 7, 2),
    ]
    after = set(rows(warehouse.read(gold.TABLE), "order_day", gold.LOADED_AT_COLUMN))
    assert sorted(day.day for day, _ in after - before) == [9, 20]
    gold.incremental_gold_refresh(spark, input_dir, warehouse)
    assert (
        set(rows(warehouse.read(gold.TABLE), "order_day", gold.LOADED_AT_COLUMN))
        == after
    )


def test_landed_files_are_loaded_exactly_once_despite_crash(spark, sources, warehouse):
    # Synthetic files, two of which are intentionally corrupt.
    early_files = {
        "orders/a.json": "[1, {}]",
        "orders/cut.json": "[{",
        "stores/none.xml": "",
        "note.txt": "x" * 1536,
    }
    late_files = {
        "orders/b.csv": ",".join(ORDER_COLUMNS) + "\nO1,,,,,,\nO1,,,,,,\nshort",
        "orders/c.csv": "order_id\nO1",
        "stores/d.xml": "<stores><store><city>Oslo</city></store></stores>",
        "weather/e.json": '{"data": []}',
    }
    files = [
        (name, ARRIVED_AT, content)
        for name, content in (early_files | late_files).items()
    ]
    early_dir = sources(landing_files=files[: len(early_files)])
    full_dir = sources(landing_files=files)
    landed_file_load(spark, early_dir, warehouse)
    with crash_in(Warehouse, "append", call_no=6):
        landed_file_load(spark, full_dir, warehouse)
    assert len(rows(warehouse.read(LEDGER_TABLE))) == len(early_files)
    for _ in range(2):
        assert rows(landed_file_load(spark, full_dir, warehouse)) == [
            ("note.txt", 1, None, 1.5, "ignored", 0),
            ("orders/a.json", 1, "order_json", 0.01, "loaded", 2),
            ("orders/b.csv", 2, "order_csv", 0.1, "loaded", 2),
            ("orders/c.csv", 2, "order_csv", 0.01, "rejected", 0),
            ("orders/cut.json", 1, "order_json", 0, "rejected", 0),
            ("stores/d.xml", 2, "store_xml", 0.05, "loaded", 1),
            ("stores/none.xml", 1, "store_xml", 0, "empty", 0),
            ("weather/e.json", 2, "weather_json", 0.01, "loaded", 0),
        ]
    assert rows(
        warehouse.read("bronze.landed_order_csv"), "line_num", "_file_size_kb"
    ) == [(2, 0.1), (3, 0.1)]
    assert rows(
        warehouse.read(REJECTS_TABLE).filter("line_num IS NOT NULL"), "line"
    ) == [("short",)]


def test_batch_replay_resumes_after_partial_run_and_crash(
    spark, sources, sample_dir, warehouse
):
    early_changes = [
        change
        for change in read_records(sample_dir, "order_batches")
        if change["batch_no"] <= 7
    ]
    early_dir = sources(
        raw_orders=read_records(sample_dir, "raw_orders"), order_batches=early_changes
    )
    orders.watermark_batch_replay(spark, early_dir, warehouse)
    with crash_in(Warehouse, "append", after=True):
        orders.watermark_batch_replay(spark, sample_dir, warehouse)
    log_df = orders.watermark_batch_replay(spark, sample_dir, warehouse)
    assert_table_matches_sql(log_df, orders.watermark_batch_replay, sample_dir)
    assert rows(log_df.agg(F.max("bronze_rows"))) == [
        (warehouse.read(orders.BRONZE_TABLE).count(),)
    ]


def test_quality_gate_loads_only_valid_records_from_passing_batches(
    spark, sources, warehouse
):
    amounts_by_batch = {1: [-1, -1, 5, None, 7], 2: [-1, 9], 3: [4]}
    changes = [
        {
            "change_id": 10 * batch_no + n,
            "batch_no": batch_no,
            "arrived_at": ARRIVED_AT,
            "total_amount": amount,
        }
        for batch_no, amounts in amounts_by_batch.items()
        for n, amount in enumerate(amounts)
    ]
    batch_status_df = gated_batch_load(spark, sources(order_batches=changes), warehouse)
    expected = [(1, "PASS", 40), (2, "FAIL", 50), (3, "SKIPPED", None)]
    assert rows(batch_status_df, "batch_no", "status", "corrupt_pct") == expected
    assert rows(warehouse.read("bronze.gated_orders"), "change_id") == [
        (12,),
        (13,),
        (14,),
    ]
    assert rows(
        warehouse.read("audit.batch_gate"), "failed_batch", "processed", "skipped"
    ) == [(2, 2, 1)]
