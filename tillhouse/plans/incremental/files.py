"""Exactly-once ingestion of landed files into bronze, with a ledger that tracks every file."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    isnull,
    lit,
    nullif,
    octet_length,
    struct,
    when,
)

from tillhouse.frames import format_output, union_all
from tillhouse.functions.numbers import bytes_to_kilobytes, null_to_zero
from tillhouse.load import Load, resumable_load
from tillhouse.session import run_concurrently
from tillhouse.sources import landing
from tillhouse.sources.tables import read_for_parsing
from tillhouse.storage import ScratchDirectory
from tillhouse.warehouse import Warehouse

LEDGER_TABLE = "audit.file_ledger"
# A null line number means that the entire file was rejected.
REJECTS_TABLE = "audit.rejected_landed_files"


def load_new_files(
    warehouse: Warehouse, files: DataFrame, run_no: int | None = None
) -> DataFrame:
    """Append records from files not yet in the ledger to ``bronze.landed_<loader>``, and return the ledger.

    The ledger is written last. A run interrupted before then leaves its batch open, so the next run
    reprocesses those files and appends only the missing records. ``run_no`` defaults to the highest
    run number in the ledger plus one.
    """
    spark, last_run_no = warehouse.spark, 0
    if warehouse.exists(LEDGER_TABLE):
        files = files.join(warehouse.read(LEDGER_TABLE), "file_path", "left_anti")
        last_run_no = (
            warehouse.read(LEDGER_TABLE).agg(null_to_zero(F.max("run_no"))).first()[0]
        )
    with resumable_load(spark, warehouse, "landed_files") as load, ScratchDirectory(
        spark
    ) as scratch:
        new_files = scratch.store(
            files.withColumn(
                "file_size_kb", bytes_to_kilobytes(octet_length("file_text"))
            )
        )
        row_counts, rejected_files = _ingest_files(load, new_files)
        outcome = (
            when(landing.loader_of().isNull(), "ignored")
            .when(col("is_empty"), "empty")
            .when(isnotnull("problem"), "rejected")
            .otherwise("loaded")
        )
        ledger_entries = (
            new_files.withColumn("is_empty", col("file_text") == "")
            .join(row_counts, "file_path", "left")
            .join(rejected_files, "file_path", "left")
            .select(
                "file_path",
                lit(run_no or last_run_no + 1).alias("run_no"),
                landing.loader_of().alias("loader"),
                "file_size_kb",
                outcome.alias("outcome"),
                null_to_zero("count").alias("row_count"),
                lit(load.batch_id).alias("_batch_id"),
            )
        )
        return warehouse.append(LEDGER_TABLE, ledger_entries)


def _ingest_files(load: Load, files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Append records and rejects. Return the stored row ``count`` per file and the ``problem`` per rejected file."""
    kiosk_orders, malformed_lines = landing.kiosk_orders(files)
    records_by_loader = {
        "store_xml": (landing.store_records(landing.store_files(files)), "record_no"),
        "weather_json": (
            landing.weather_readings(landing.weather_files(files)),
            "reading_no",
        ),
        "order_json": (
            landing.marketplace_orders(landing.marketplace_files(files)),
            "record_no",
        ),
        "order_csv": (kiosk_orders, "line_num"),
    }
    file_sizes = files.select("file_path", col("file_size_kb").alias("_file_size_kb"))

    def append_records(loader: str) -> DataFrame:
        rows, position_col = records_by_loader[loader]
        bronze_rows = load.with_lineage(
            rows.join(file_sizes, "file_path"), col("file_path")
        )
        return _append_missing(
            load, f"bronze.landed_{loader}", bronze_rows, ["file_path", position_col]
        ).select("file_path")

    unparsed = union_all(
        landing.unparsed_files(files, loader)
        for loader in records_by_loader
        if loader != "order_csv"
    )
    malformed_lines = malformed_lines.withColumn("line_num", nullif("line_num", lit(1)))
    rejects = malformed_lines.unionByName(
        unparsed, allowMissingColumns=True
    ).withColumn("_batch_id", lit(load.batch_id))
    stored_rejects, *stored_records = run_concurrently(
        load.spark,
        partial(
            _append_missing, load, REJECTS_TABLE, rejects, ["file_path", "line_num"]
        ),
        *[partial(append_records, loader) for loader in records_by_loader],
    )
    rejected_files = stored_rejects.filter(isnull("line_num")).select(
        "file_path", "problem"
    )
    return union_all(stored_records).groupBy("file_path").count(), rejected_files


def _append_missing(
    load: Load, table: str, rows: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Append rows not written by an earlier attempt at this batch, and return all of the batch's stored rows."""
    in_batch = col("_batch_id") == load.batch_id
    if load.is_resumed and load.warehouse.exists(table):
        existing_keys = (
            load.warehouse.read(table)
            .filter(in_batch)
            .select(struct(*key).alias("_done"))
        )
        rows = rows.join(existing_keys, struct(*key) == col("_done"), "left_anti")
    return load.warehouse.append(table, rows).filter(in_batch)


def landed_file_load(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the files that have landed since the last run, and return the full file ledger."""
    files = read_for_parsing(spark, source_dir, "landing_files")
    return format_output(load_new_files(warehouse or Warehouse.of(spark), files))
