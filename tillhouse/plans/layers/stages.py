"""Entry point for running the pipeline across all layers. A failed stage doesn't stop the remaining stages."""

import logging
import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillhouse.frames import create_small_df
from tillhouse.load import Load
from tillhouse.plans.ingest.logs import land_web_logs
from tillhouse.plans.layers.bronze import land_export_table
from tillhouse.plans.layers.silver import rebuild_orders
from tillhouse.plans.sales.periods import summarise_days
from tillhouse.plans.shop import is_not_cancelled
from tillhouse.session import run_concurrently
from tillhouse.sources.tables import read_source_at, source_path
from tillhouse.warehouse import Warehouse

log = logging.getLogger(__name__)

RUN_LOG_TABLE = "audit.stage_runs"


@dataclass(frozen=True)
class Stage:
    name: str
    tables: Sequence[str]
    run: Callable[[Load], object]


def daily_sales_stages(source_dir: str, locations: Mapping[str, str]) -> list[Stage]:
    """The stages from the sources to ``gold.daily_sales``. ``locations`` names sources that lie elsewhere."""

    def resolve_path(source: str) -> str:
        return locations.get(source) or source_path(source_dir, source)

    def build_ingest_stage(stage_name: str, *table_names: str) -> Stage:
        def ingest_exports(load: Load) -> None:
            tasks = [
                partial(land_export_table, load, name, resolve_path(f"raw_{name}"))
                for name in table_names
            ]
            run_concurrently(load.spark, *tasks)

        return Stage(
            stage_name, [f"bronze.{name}" for name in table_names], ingest_exports
        )

    def ingest_logs(load: Load) -> None:
        land_web_logs(
            load, read_source_at(load.spark, resolve_path("access_log"), "access_log")
        )

    def build_daily_sales(load: Load) -> None:
        load.gold(
            "daily_sales",
            summarise_days(
                load.warehouse.read("silver.orders").filter(is_not_cancelled())
            ),
        )

    return [
        build_ingest_stage(
            "bronze_exports", "customers", "orders", "order_items", "products"
        ),
        build_ingest_stage("bronze_inventory", "inventory"),
        Stage("bronze_logs", ["bronze.web_logs"], ingest_logs),
        Stage("silver", ["silver.orders"], rebuild_orders),
        Stage("gold", ["gold.daily_sales"], build_daily_sales),
    ]


def _run_stage(load: Load, stage: Stage) -> tuple[str, float, str | None]:
    """Run a stage and return its status, duration in seconds and error message, if any."""
    start_time = time.monotonic()
    try:
        stage.run(load)
    except Exception as error:
        log.exception("Stage %s failed", stage.name)
        return "FAIL", time.monotonic() - start_time, f"{type(error).__name__}: {error}"
    return "PASS", time.monotonic() - start_time, None


def run_stages(load: Load, stages: Sequence[Stage]) -> DataFrame:
    """Run the stages in order, append one row per table to ``audit.stage_runs``, and return those rows."""
    warehouse = load.warehouse
    last_run_no = (
        warehouse.read(RUN_LOG_TABLE).agg(F.max("run_no")).first()[0]
        if warehouse.exists(RUN_LOG_TABLE)
        else None
    )
    run_no = (last_run_no or 0) + 1
    log_rows = []
    for stage in stages:
        result = _run_stage(load, stage)
        log_rows += [
            (run_no, load.batch_id, table, stage.name, *result)
            for table in stage.tables
        ]
    run_log = create_small_df(
        load.spark,
        log_rows,
        "run_no int, batch_id string, table_name string, stage string, status string, seconds double, error string",
    )
    row_counts = warehouse.row_counts(
        {table for stage in stages for table in stage.tables}
    )
    history = warehouse.append(
        RUN_LOG_TABLE, run_log.join(row_counts, "table_name").coalesce(1)
    )
    return history.filter(col("run_no") == run_no)


def run_layers(
    spark: SparkSession,
    source_dir: str,
    warehouse: Warehouse | None = None,
    locations: Mapping[str, str] | None = None,
    dry_run: bool = False,
) -> DataFrame:
    """Run the daily sales pipeline from bronze to gold and return each table's status, duration and row count.

    Every stage overwrites its tables, so the whole pipeline can be rerun after a failure. A dry run
    lists the stages and their tables without accessing storage.
    """
    stages = daily_sales_stages(source_dir, locations or {})
    if dry_run:
        plan_rows = [
            (n, stage.name, table)
            for n, stage in enumerate(stages, 1)
            for table in stage.tables
        ]
        return create_small_df(
            spark, plan_rows, "stage_no int, stage string, table_name string"
        )
    return run_stages(Load(spark, warehouse), stages)
