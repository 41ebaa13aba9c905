"""Tests that full layer builds match the individual job outputs, including after reruns and failures."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_table_matches_sql,
    assert_same_rows,
    get_expected_rows,
    read_records,
    rows,
)
from tillhouse import Load, Warehouse
from tillhouse.jobs import find_jobs
from tillhouse.plans.layers.bronze import (
    EXPORT_READERS,
    FEED_LOADERS,
    land_export_files,
)
from tillhouse.plans.layers.gold import gold_build
from tillhouse.plans.layers.report import business_report
from tillhouse.plans.layers.silver import silver_build
from tillhouse.plans.layers.stages import RUN_LOG_TABLE, run_layers

JOBS = find_jobs()

# Maps each view to the job that produces its result. Tables share the name of their job.
VIEW_JOBS = {
    "v_order_summary": "order_summary_view",
    "v_product_stock": "product_stock_view",
    "v_top_endpoints": "endpoint_stats",
    "v_daily_orders": "daily_orders_view",
    "v_mom_growth": "monthly_growth",
    "v_acquisition_cohort": "customer_acquisition",
}


@pytest.fixture(scope="module")
def built(spark, sample_dir, odd_dir):
    """Build bronze and silver from the sample data, then rebuild them from the edge-case data.

    Return the warehouse and the result rows of the second build.
    """
    warehouse = Warehouse.scratch(spark)
    silver_build(spark, sample_dir, warehouse)
    warehouse.replace("silver.stray", spark.range(1))
    return warehouse, rows(silver_build(spark, odd_dir, warehouse))


def test_bronze_loads_all_rows_in_single_batch(built, odd_dir):
    warehouse, _ = built
    for name in EXPORT_READERS:
        source = pq.read_table(f"{odd_dir}/raw_{name}.parquet")
        assert rows(warehouse.read(f"bronze.{name}"), *source.column_names) == rows(
            source
        )
    lineage = [
        rows(warehouse.read(f"bronze.{name}"), "_batch_id", "_ingested_at")
        for name in (*EXPORT_READERS, *FEED_LOADERS)
    ]
    assert len(set().union(*lineage)) == 1


def test_gold_build_handles_empty_sources(spark, empty_dir):
    assert set(rows(gold_build(spark, empty_dir), "row_count", "control_total")) == {
        (0, None)
    }


def test_corrupt_export_files_are_rejected_and_valid_files_are_loaded(
    spark, warehouse, tmp_path
):
    # The second file of each export is intentionally corrupt.
    header = "item_id,order_id,product_id,quantity,unit_price,discount_pct\n"
    inventory_record = {
        "product_id": "P1",
        "warehouse_id": "W1",
        "stock_qty": 3,
        "last_updated": "2024-12-31",
    }
    exports = {
        "order_items": [f"{header}I1,O1,P1,2,1.50,\n", f"{header}I2,O1,P1,two,1.50,\n"],
        "inventory": [json.dumps([inventory_record]), '[{"product_id": "P2"'],
    }
    for name, file_contents in exports.items():
        (tmp_path / name).mkdir()
        for file_name, content in zip(("sound", "broken"), file_contents, strict=True):
            (tmp_path / name / file_name).write_text(content)
        land_export_files(Load(spark, warehouse), name, str(tmp_path / name))
        loaded_df, rejected_df = warehouse.read(f"bronze.{name}"), warehouse.read(
            f"audit.rejected_{name}"
        )
        assert rows(loaded_df, "product_id", "_source_bytes") == [
            ("P1", len(file_contents[0]))
        ]
        assert [
            Path(file_path).name for (file_path,) in rows(rejected_df, "_source_file")
        ] == ["broken"]


def test_stage_failure_is_isolated_and_recovers_on_rerun(spark, odd_dir, warehouse):
    invalid_source_override = {"raw_inventory": f"{odd_dir}/raw_products.parquet"}
    first_run_df = run_layers(spark, odd_dir, warehouse, invalid_source_override)
    ((table, row_count, error),) = rows(
        first_run_df.filter("status = 'FAIL'"), "table_name", "row_count", "error"
    )
    assert (table, row_count) == ("bronze.inventory", None)
    assert "stock_qty" in error

    row_counts = dict(rows(first_run_df, "table_name", "row_count"))
    row_counts["bronze.inventory"] = len(read_records(odd_dir, "raw_inventory"))
    second_run_df = run_layers(spark, odd_dir, warehouse)
    assert (
        dict(
            rows(
                second_run_df.filter("status = 'PASS' AND seconds >= 0"),
                "table_name",
                "row_count",
            )
        )
        == row_counts
    )
    assert rows(warehouse.read(RUN_LOG_TABLE).groupBy("run_no").count()) == [
        (1, 8),
        (2, 8),
    ]
    assert_table_matches_sql(
        warehouse.read("gold.daily_sales"), JOBS["daily_sales"], odd_dir
    )


def test_dry_run_writes_nothing(spark, odd_dir, tmp_path):
    plan_df = run_layers(
        spark, odd_dir, Warehouse(spark, str(tmp_path), "dry_"), dry_run=True
    )
    stages = [
        stage for _, stage in rows(plan_df.select("stage_no", "stage").distinct())
    ]
    assert stages == [
        "bronze_exports",
        "bronze_inventory",
        "bronze_logs",
        "silver",
        "gold",
    ]
    assert not list(tmp_path.iterdir())


def test_business_report_writes_all_sections(spark, sample_dir, warehouse):
    business_report(spark, sample_dir, warehouse)
    full_sections = {
        "headline": "business_report",
        "customer_acquisition": "customer_acquisition",
        "low_stock": "low_stock_products",
        "web_traffic": "web_traffic_summary",
    }
    for section, job in full_sections.items():
        assert_table_matches_sql(
            warehouse.read(f"gold.report_{section}"), JOBS[job], sample_dir
        )
    top_n_sections = [
        ("top_categories", "category_revenue", "revenue", 3),
        ("top_endpoints", "endpoint_stats", "total_hits", 5),
    ]
    for section, job, metric, top_n in top_n_sections:
        expected = get_expected_rows(JOBS[job], sample_dir, metric)[-top_n:]
        assert_same_rows(
            rows(warehouse.read(f"gold.report_{section}"), metric), expected
        )
