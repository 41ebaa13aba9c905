"""Data quality checks for incoming batches."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, when

from tillhouse.frames import format_output
from tillhouse.functions.numbers import null_to_zero, percent
from tillhouse.load import Load
from tillhouse.operators.dedup import first_rows
from tillhouse.operators.joins import join_dimension
from tillhouse.plans.incremental.orders import BATCH_SOURCE
from tillhouse.plans.shop import ShopTables
from tillhouse.session import run_concurrently
from tillhouse.warehouse import Warehouse

# Sentinel amount that the source system uses to flag a corrupt record.
CORRUPT_AMOUNT = -1


def _is_corrupt() -> Column:
    return col("total_amount").eqNullSafe(CORRUPT_AMOUNT)


def validate_batches(changes: DataFrame, max_corrupt_pct: int) -> DataFrame:
    """Return one row per batch: FAIL for the first above ``max_corrupt_pct``, PASS before it, SKIPPED after it."""
    batch_stats = changes.groupBy("batch_no").agg(
        F.count("*").alias("total"),
        count_if(_is_corrupt()).alias("corrupted"),
        percent(count_if(_is_corrupt()), F.count("*")).alias("corrupt_pct"),
        null_to_zero(F.sum(when(~_is_corrupt(), col("total_amount")))).alias(
            "valid_sum"
        ),
    )
    exceeds_threshold = col("corrupted") * 100 > col("total") * max_corrupt_pct
    preceding_window = Window.orderBy("batch_no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    status = (
        when(F.max(exceeds_threshold).over(preceding_window), "SKIPPED")
        .when(exceeds_threshold, "FAIL")
        .otherwise("PASS")
    )
    metrics = [
        when(col("status") != "SKIPPED", col(name)).alias(name)
        for name in batch_stats.columns[1:]
    ]
    return batch_stats.withColumn("status", status).select(
        "batch_no", "status", *metrics
    )


def gated_batch_load(
    spark: SparkSession,
    source_dir: str,
    warehouse: Warehouse | None = None,
    max_corrupt_pct: int = 40,
) -> DataFrame:
    """Load batches in order until one exceeds ``max_corrupt_pct``, and return each batch's validation result.

    ``bronze.gated_orders`` is overwritten with the valid records from the batches that passed.
    """
    load = Load(spark, warehouse)
    changes = ShopTables(spark, source_dir).order_changes()
    batch_results = load.report(
        "batch_verdicts", validate_batches(changes, max_corrupt_pct)
    )
    status = col("status")
    valid_records = changes.filter(~_is_corrupt()).join(
        batch_results.filter(status == "PASS"), "batch_no", "left_semi"
    )
    summary = batch_results.agg(
        F.min(when(status == "FAIL", col("batch_no"))).alias("failed_batch"),
        count_if(status != "SKIPPED").alias("processed"),
        count_if(status == "SKIPPED").alias("skipped"),
    )
    run_concurrently(
        spark,
        lambda: load.bronze("gated_orders", valid_records, BATCH_SOURCE),
        lambda: load.report("batch_gate", summary),
    )
    return format_output(batch_results)


def first_valid_records(
    spark: SparkSession, source_dir: str, count: int = 3
) -> DataFrame:
    """Preview each batch's first ``count`` records with a non-null amount, with the number skipped before each."""
    changes = ShopTables(spark, source_dir).order_changes()
    is_valid = isnotnull("total_amount")
    preview = first_rows(
        changes.filter(is_valid), ["batch_no"], ["change_id"], count, "valid_no"
    )
    invalid_records = changes.filter(~is_valid).select(
        "batch_no", col("change_id").alias("invalid_id")
    )
    skipped_counts = (
        join_dimension(
            invalid_records, preview.select("batch_no", "change_id"), "batch_no"
        )
        .filter(col("invalid_id") < col("change_id"))
        .groupBy("change_id")
        .count()
    )
    result = preview.join(skipped_counts, "change_id", "left").withColumn(
        "skipped_before", null_to_zero("count")
    )
    return format_output(
        result,
        "batch_no",
        "valid_no",
        "change_id",
        "order_id",
        "total_amount",
        "skipped_before",
    )
