"""Tests for the physical plan properties that keep jobs efficient on large tables."""

import re
import shutil
from random import Random

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support import get_executed_plan
from tillhouse import Load, Warehouse
from tillhouse.jobs import find_jobs
from tillhouse.operators.ordered import SLICE_ROWS_SETTING
from tillhouse.plans.shop import ShopTables
from tillhouse.plans.silver.order_table import read_orders, write_orders
from tillhouse.session import TASK_BYTES_SETTING, overridden
from tillhouse.sources.tables import SCHEMAS, read_for_parsing
from tillhouse.storage import ScratchDirectory
from tillhouse.streaming.inbox import FileStreamSource
from tillhouse.streaming.orders import follow_order_changes

JOBS = find_jobs()


@pytest.fixture(scope="module")
def folders_dir(sample_dir, tmp_path_factory):
    """Copy each sample table into its own directory to mimic the layout of a large table."""
    root = tmp_path_factory.mktemp("folders")
    for name in SCHEMAS:
        (root / f"{name}.parquet").mkdir()
        shutil.copyfile(
            f"{sample_dir}/{name}.parquet", root / f"{name}.parquet" / "part-0.parquet"
        )
    return str(root)


@pytest.fixture
def plan_of(spark, folders_dir):
    """Yield a function that returns a job's physical plan as if no table were small enough to broadcast."""
    with overridden(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.maxMetadataStringLength": 10_000,
        },
    ):
        yield lambda name: get_executed_plan(JOBS[name](spark, folders_dir))


@pytest.fixture
def stored_plans(monkeypatch):
    """Capture the physical plan of every materialized intermediate result."""
    plans, original_store = [], ScratchDirectory.store

    def store_spy(scratch, df):
        plans.append(df._jdf.queryExecution().sparkPlan().toString())
        return original_store(scratch, df)

    monkeypatch.setattr(ScratchDirectory, "store", store_spy)
    return plans


def extract_shuffle_keys(plan):
    """Return the partitioning columns of each hash shuffle, in reverse execution order."""
    return [
        re.findall(r"(\w+)#", keys)
        for keys in re.findall(r"Exchange hashpartitioning\((.*)\)", plan)
    ]


def test_date_and_amount_filters_are_pushed_down(plan_of):
    pushed_filters = re.search(
        r"PushedFilters: \[(.*?)\]", plan_of("discount_eligible_orders")
    )[1]
    assert "GreaterThanOrEqual(order_date,2024-01-01)" in pushed_filters
    assert "LessThanOrEqual(total_amount,5000.00)" in pushed_filters


def test_conforming_preserves_column_pruning(plan_of):
    assert (
        "ReadSchema: struct<customer_id:string,signup_date:string,export_no:int>"
        in plan_of("customer_acquisition")
    )


@pytest.mark.parametrize(
    "job", ["sales_cube", "category_amount_tiers", "first_year_product_sales"]
)
def test_line_item_deduplication_reuses_order_join_shuffle(plan_of, job):
    assert not [
        keys
        for keys in extract_shuffle_keys(plan_of(job))
        if "order_id" in keys and set(keys) != {"order_id"}
    ]


def test_running_spend_needs_one_shuffle(plan_of):
    assert extract_shuffle_keys(plan_of("customer_running_spend")) == [["customer_id"]]


def test_rollup_deduplicates_orders_in_customer_join(plan_of):
    keys = extract_shuffle_keys(plan_of("sales_rollup"))
    assert keys.count(["order_id"]) == 2 and ["customer_id", "order_id"] not in keys


@pytest.mark.parametrize("job", ["customer_running_spend"])
def test_first_window_over_hot_key_is_computed_once(spark, sources, stored_plans, job):
    orders = [(f"O{i}", "C1", "2024-01-01", "", "", 1) for i in range(500)]
    line_items = [(f"I{i}", "O1", "P1", i, 1) for i in range(500)]
    with overridden(spark, {SLICE_ROWS_SETTING: 16}):
        plan = get_executed_plan(
            JOBS[job](spark, sources(raw_orders=orders, raw_order_items=line_items))
        )
    assert sum("_carry_running" in stored_plan for stored_plan in stored_plans) == 1
    assert "_carry_running" not in plan


def test_quality_report_scans_each_source_once(plan_of, stored_plans):
    plan_of("quality_report")
    scanned_tables = re.findall(
        r"Location: .*?/(raw_\w+)\.parquet", "\n".join(stored_plans)
    )
    assert len(scanned_tables) == len(set(scanned_tables)) == 5


def test_days_until_warmer_avoids_python_udfs(plan_of):
    assert not re.search("Python|Arrow", plan_of("days_until_warmer"))


def test_largest_orders_avoids_global_sort(plan_of):
    plan = plan_of("largest_orders")
    assert "TakeOrderedAndProject" in plan
    assert "rangepartitioning" not in plan


@pytest.mark.parametrize(
    "job",
    [
        "app_log_fields",
        "transaction_log_success",
        "api_countries_flat",
        "api_forecast_days",
        "most_frequent_word",
    ],
)
def test_parsers_avoid_shuffles_and_python_udfs(plan_of, job):
    assert not re.search("Exchange|Python|Arrow", plan_of(job))


def test_single_small_file_is_parsed_on_all_cores(spark, sample_dir):
    partition_ids_df = (
        read_for_parsing(spark, sample_dir, "access_log")
        .select(spark_partition_id())
        .distinct()
    )
    assert partition_ids_df.count() == spark.sparkContext.defaultParallelism


def extract_aggregates(plan):
    """Return the grouping keys and aggregate functions of each aggregation."""
    matches = re.findall(r"Aggregate\(keys?=\[(.*?)\], functions=\[(.*?)\]", plan)
    return [(re.findall(r"(\w+)#", keys), functions) for keys, functions in matches]


def test_repeat_purchases_aggregate_only_by_customer_and_product(plan_of):
    assert {
        tuple(keys) for keys, _ in extract_aggregates(plan_of("repeat_purchase_pairs"))
    } == {("customer_id", "product_id")}


def test_40_mb_join_of_line_items_and_orders_uses_multiple_tasks(
    spark, sources, monkeypatch
):
    # Synthetic IDs are long and random so that a few rows produce a large shuffle.
    order_ids = [Random(seed).randbytes(650).hex() for seed in range(10_000)]
    source_dir = sources(
        raw_orders=[(order_id, "C1", "2024-01-01") for order_id in order_ids],
        raw_order_items=[(order_id[::-1], order_id, "P1", 1) for order_id in order_ids],
    )
    session = spark.newSession()
    files = []
    original_store = ScratchDirectory.store

    def store_spy(scratch, df):
        stored_df = original_store(scratch, df)
        files.extend(stored_df.inputFiles())
        return stored_df

    monkeypatch.setattr(ScratchDirectory, "store", store_spy)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.parallelismFirst", False)
    (row,) = JOBS["daily_capacity_cutoff"](session, source_dir).collect()
    assert row[1:] == (sorted(order_ids)[999], 1000, 1000, 9000)
    assert len(files) >= 3


def test_order_sizes_use_sort_aggregate(plan_of, stored_plans):
    plan_of("daily_capacity_cutoff")
    assert "SortAggregate" in stored_plans[0] and "HashAggregate" not in stored_plans[0]


def test_order_size_parallelism_scales_with_row_count_regardless_of_task_bytes(
    spark, sources, monkeypatch
):
    num_tasks = 2 * spark.sparkContext.defaultParallelism + 4
    order_ids = [f"O{i:06}" for i in range(100 * num_tasks)]
    source_dir = sources(
        raw_orders=[(order_id, "C1", "2024-01-01") for order_id in order_ids],
        raw_order_items=[(f"I{order_id}", order_id, "P1", 4) for order_id in order_ids]
        * 2,
    )
    monkeypatch.setattr("tillhouse.session.TASK_ROWS", 300)
    with overridden(spark, {TASK_BYTES_SETTING: "1g"}):
        original_conf = spark.conf.getAll
        daily_df = JOBS["daily_capacity_cutoff"](spark, source_dir)
        assert spark.conf.getAll == original_conf
    assert [row[1:] for row in daily_df.collect()] == [
        (order_ids[249], 250, 1000, len(order_ids) - 250)
    ]
    assert len(daily_df.inputFiles()) == num_tasks


def test_business_report_does_not_aggregate_amounts_per_order_and_category(
    plan_of, stored_plans
):
    plan_of("business_report")
    assert {
        functions
        for keys, functions in extract_aggregates(stored_plans[0])
        if "order_id" in keys
    } == {""}


def test_category_order_count_reads_only_id_columns(plan_of, stored_plans):
    plan_of("category_revenue")
    read_schemas = re.findall(r"ReadSchema: struct<(.*order_id.*)>", stored_plans[0])
    assert read_schemas == ["order_id:string,product_id:string"]


def test_category_revenue_keeps_categories_with_null_order_id_amount_or_name(run):
    products = [
        ("P1", "a", "toys"),
        ("P2", "b", " Toys"),
        ("P3", "c", None),
        ("P4", "d", "food"),
    ]
    line_items = [
        ("I1", "O1", "P1", 1, 10),
        ("I2", "O1", "P2", 2, 10),
        ("I3", None, "P3", 1, 10),
        ("I4", "O1", "P4"),
    ]
    assert run(
        "category_revenue", raw_products=products * 2, raw_order_items=line_items * 2
    ) == [
        (None, 0, 1, 10, 25, 2),
        ("FOOD", 1, None, None, None, 3),
        ("TOYS", 1, 3, 30, 75, 1),
    ]


def capture_write_plans(monkeypatch, method_name):
    """Patch a Warehouse write method to record the table name and physical plan of each call."""
    plans = []
    original_write = getattr(Warehouse, method_name)

    def write_spy(warehouse, table, df, *args):
        plans.append((table, df._jdf.queryExecution().executedPlan().toString()))
        return original_write(warehouse, table, df, *args)

    monkeypatch.setattr(Warehouse, method_name, write_spy)
    return plans


def test_gold_joins_line_items_to_orders_once_and_derives_order_columns_after_shuffle(
    plan_of, stored_plans, monkeypatch
):
    write_plans = capture_write_plans(monkeypatch, "replace")
    plan_of("gold_build")
    plans = [*stored_plans, *dict(write_plans).values()]
    assert (
        sum("silver.order_items" in plan and "silver.orders" in plan for plan in plans)
        == 1
    )
    after_shuffles, _, up_to_shuffles = dict(write_plans)["silver.orders"].partition(
        "Exchange"
    )
    assert (
        "order_value_tier" in after_shuffles
        and "order_value_tier" not in up_to_shuffles
    )


@pytest.mark.parametrize(
    "settings, codec",
    [({}, "zstd"), ({"spark.sql.parquet.compression.codec": "gzip"}, "gz")],
)
def test_tables_are_compressed_with_zstd_unless_codec_is_configured(
    spark, settings, codec
):
    with overridden(spark, settings):
        warehouse = Warehouse.scratch(spark)
        warehouse.replace("silver.t", spark.range(3))
        files = warehouse.append("silver.t", spark.range(3)).inputFiles()
    assert {file.split(".")[-2] for file in files} == {codec}


@pytest.fixture
def changed_shop_dir(sources):
    """Source data with one unchanged order, two updated orders from different months, and one new order."""
    order_dates = {"O1": "2024-11-01", "O2": "2024-11-01", "O3": "2024-12-01"}
    existing_orders = [
        (order_id, "C1", order_date, "pending", "cash", 1)
        for order_id, order_date in order_dates.items()
    ]
    changes = [
        (
            change_id,
            1,
            "2025-01-05 00:00:00Z",
            order_id,
            "C1",
            "2024-12-01",
            "shipped",
            "cash",
            10,
        )
        for change_id, order_id in enumerate(["O2", "O3", "O4"])
    ]
    return sources(raw_orders=existing_orders, order_batches=changes)


def test_incremental_refresh_shuffles_existing_orders_once(
    spark, changed_shop_dir, as_if_large, monkeypatch
):
    write_plans = capture_write_plans(monkeypatch, "replace_partitions")
    daily_rows = (
        JOBS["incremental_gold_refresh"](spark, changed_shop_dir)
        .orderBy("order_day")
        .collect()
    )
    assert [(row.total_revenue, row.order_count) for row in daily_rows] == [
        (11, 2),
        (20, 2),
    ]
    assert [extract_shuffle_keys(plan) for _, plan in write_plans] == [
        [["stored_part"], ["stored_month"]]
    ]


def test_streaming_upsert_shuffles_existing_orders_once(
    spark, changed_shop_dir, as_if_large, monkeypatch, tmp_path
):
    load = Load(spark)
    write_plans = capture_write_plans(monkeypatch, "replace_partitions")
    write_orders(load, ShopTables(spark, changed_shop_dir).orders())
    shutil.copyfile(f"{changed_shop_dir}/order_batches.parquet", tmp_path / "0.parquet")
    follow_order_changes(
        load.warehouse, FileStreamSource(str(tmp_path))
    ).awaitTermination()
    statuses = dict(read_orders(load.warehouse).select("order_id", "status").collect())
    assert statuses == {
        "O1": "pending",
        "O2": "shipped",
        "O3": "shipped",
        "O4": "shipped",
    }
    assert [extract_shuffle_keys(plan) for _, plan in write_plans] == [
        [["stored_part"], ["stored_month"]]
    ]
