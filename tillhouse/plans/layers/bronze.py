"""The bronze layer: raw data from every source, with lineage columns."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, count_if, isnull, lit
from pyspark.sql.types import AtomicType, StructType

from tillhouse.frames import require_columns, union_all
from tillhouse.load import BRONZE_LINEAGE_COLUMNS, Load
from tillhouse.plans.incremental.orders import to_bronze_orders
from tillhouse.plans.ingest.api import land_live_weather
from tillhouse.plans.ingest.files import land_stores, land_weather_files
from tillhouse.plans.ingest.logs import land_web_logs
from tillhouse.plans.shop import all_not_null
from tillhouse.session import run_concurrently
from tillhouse.sources.files import CORRUPT_RECORD, read_csv, read_json_arrays
from tillhouse.sources.tables import (
    SCHEMAS,
    read_for_parsing,
    read_source_at,
    source_path,
)
from tillhouse.warehouse import Warehouse

# Maps each table exported by the shop's systems to its file reader.
EXPORT_READERS = {
    "customers": read_csv,
    "orders": read_csv,
    "order_items": read_csv,
    "products": read_csv,
    "inventory": read_json_arrays,
}

# Maps each table parsed from another source to its (source name, loader function).
FEED_LOADERS = {
    "store_locations": ("landing_files", land_stores),
    "weather_file": ("landing_files", land_weather_files),
    "web_logs": ("access_log", land_web_logs),
    "weather_live": ("api_responses", land_live_weather),
}


def _write_bronze_table(load: Load, name: str, df: DataFrame, source: Column) -> None:
    load.bronze(name, to_bronze_orders(df) if name == "orders" else df, source)


def land_export_table(load: Load, name: str, path: str) -> None:
    """Overwrite a bronze table from its Parquet export. Fails if the export is missing a column."""
    df = read_source_at(load.spark, path, f"raw_{name}")
    require_columns(load.spark.read.parquet(path), df.columns)
    _write_bronze_table(load, name, df, col("_metadata.file_path"))


def land_export_files(
    load: Load, name: str, path: str, single_line_csv: bool = False
) -> None:
    """Overwrite a bronze table from its CSV or JSON export, which has no array columns.

    Records and files that don't match the schema go to ``audit.rejected_<name>``. The files are
    parsed a second time only if there are rejects.
    """
    fields = [
        field
        for field in StructType.fromDDL(SCHEMAS[f"raw_{name}"])
        if isinstance(field.dataType, AtomicType)
    ]
    options = (
        {"line_breaks": False}
        if single_line_csv and EXPORT_READERS[name] is read_csv
        else {}
    )
    records = EXPORT_READERS[name](load.spark, path, StructType(fields), **options)
    is_valid = isnull(CORRUPT_RECORD)
    observation = Observation()
    observed = records.observe(observation, count_if(~is_valid).alias("rejects"))
    _write_bronze_table(
        load, name, observed.filter(is_valid).drop(CORRUPT_RECORD), col("_source_file")
    )
    load.report(
        f"rejected_{name}",
        records.filter(~is_valid) if observation.get["rejects"] else records.limit(0),
    )


def _build_feed_steps(load: Load, source_dir: str) -> list[Callable[[], object]]:
    return [
        partial(loader, load, read_for_parsing(load.spark, source_dir, source))
        for source, loader in FEED_LOADERS.values()
    ]


def load_bronze(
    load: Load,
    source_dir: str,
    export_dir: str | None = None,
    single_line_csv: bool = False,
) -> DataFrame:
    """Overwrite all nine bronze tables under one batch id, and return their stored row counts.

    If ``export_dir`` is given, each exported table is read from the files in ``<export_dir>/<name>``
    instead of Parquet. ``lineage_rows`` counts the rows with all lineage columns populated.
    """
    if export_dir:
        export_steps = [
            partial(
                land_export_files, load, name, f"{export_dir}/{name}", single_line_csv
            )
            for name in EXPORT_READERS
        ]
    else:
        export_steps = [
            partial(
                land_export_table, load, name, source_path(source_dir, f"raw_{name}")
            )
            for name in EXPORT_READERS
        ]
    run_concurrently(load.spark, *export_steps, *_build_feed_steps(load, source_dir))
    return union_all(
        load.warehouse.read(f"bronze.{name}").agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            count_if(all_not_null(*BRONZE_LINEAGE_COLUMNS)).alias("lineage_rows"),
        )
        for name in (*EXPORT_READERS, *FEED_LOADERS)
    )


def bronze_build(
    spark: SparkSession,
    source_dir: str,
    warehouse: Warehouse | None = None,
    export_dir: str | None = None,
    single_line_csv: bool = False,
) -> DataFrame:
    """Load all nine sources unchanged into bronze with lineage columns, and return the stored row counts.

    The five exported tables are read as CSV and JSON from ``export_dir`` if given, otherwise as Parquet.
    Set ``single_line_csv`` to skip multiline detection when no value contains a line break.
    """
    return load_bronze(Load(spark, warehouse), source_dir, export_dir, single_line_csv)
