"""File exports. Each job overwrites its own directory under the warehouse's ``exports`` directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    inline,
    lit,
    translate,
)

from tillhouse.frames import format_output
from tillhouse.functions.dates import format_year_month
from tillhouse.functions.text import strip_white_space
from tillhouse.load import Load
from tillhouse.operators.dedup import deduplicate
from tillhouse.session import run_concurrently
from tillhouse.sources.files import (
    write_json_lines,
    write_partitioned,
    write_text_lines,
)
from tillhouse.sources.landing import marketplace_files, unparsed_files
from tillhouse.sources.logs import read_service_log
from tillhouse.sources.tables import read_for_parsing, read_source
from tillhouse.warehouse import Warehouse


def completed_orders_export(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Export completed marketplace orders as JSON Lines and return the exported rows."""
    load = Load(spark, warehouse)
    files = read_for_parsing(spark, source_dir, "landing_files")
    completed_orders = (
        marketplace_files(files)
        .select(inline("doc"))
        .filter(col("status") == "completed")
    )
    exported, _ = run_concurrently(
        spark,
        lambda: write_json_lines(
            completed_orders,
            load.warehouse.folder("exports", "completed_orders"),
            "overwrite",
        ),
        lambda: load.report(
            "rejected_marketplace_files", unparsed_files(files, "order_json")
        ),
    )
    load.report("completed_orders_export", exported.agg(count("*").alias("written")))
    return exported


def error_line_export(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Export application log lines containing ERROR as text and return the exported rows."""
    load = Load(spark, warehouse)
    errors = read_service_log(spark, source_dir, "app").filter(
        col("log_line").contains("ERROR")
    )
    # Replace embedded line breaks, which would split one record across several output lines.
    lines = errors.select(
        translate(strip_white_space("log_line"), "\r\n", "  ").alias("error_line")
    )
    exported = write_text_lines(
        lines, load.warehouse.folder("exports", "error_lines"), "overwrite"
    )
    load.report("error_line_export", exported.agg(count("*").alias("written")))
    return exported


def monthly_order_export(
    spark: SparkSession,
    source_dir: str,
    warehouse: Warehouse | None = None,
    files_per_month: int | None = None,
) -> DataFrame:
    """Export deduplicated raw orders as Parquet partitioned by month and return totals per partition.

    Each partition is split into ``files_per_month`` files; by default, as few as its size allows.
    """
    orders = deduplicate(read_source(spark, source_dir, "raw_orders"), "order_id")
    orders_with_month = orders.withColumn(
        "order_month", coalesce(format_year_month("order_date"), lit("unknown"))
    )
    output_dir = Load(spark, warehouse).warehouse.folder("exports", "orders_by_month")
    exported = write_partitioned(
        orders_with_month, output_dir, "order_month", "overwrite", files_per_month
    )
    monthly_totals = exported.groupBy("order_month").agg(
        count("*").alias("order_count"),
        F.sum("total_amount").alias("total_amount"),
        count_distinct("_metadata.file_name").alias("file_count"),
    )
    return format_output(monthly_totals)
