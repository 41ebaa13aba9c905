"""Warehouse writes for a single run, sharing one batch id and load timestamp."""

import logging
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillhouse.frames import drop_lineage_columns
from tillhouse.storage import SharedPath
from tillhouse.warehouse import Warehouse

log = logging.getLogger(__name__)

BRONZE_LINEAGE_COLUMNS = ("_source_file", "_ingested_at", "_batch_id")
LOGGED_REPORT_ROWS = 30


class Load:
    """Writes tables to ``warehouse``, which defaults to the session's warehouse.

    Pass the ``batch_id`` of an interrupted run to resume it under the same lineage.
    """

    def __init__(
        self,
        spark: SparkSession,
        warehouse: Warehouse | None = None,
        batch_id: str | None = None,
    ) -> None:
        self.spark = spark
        self.warehouse = warehouse or Warehouse.of(spark)
        self.is_resumed = bool(batch_id)
        self.batch_id = batch_id or str(uuid.uuid4())
        self.started_at = datetime.now(UTC)

    def with_lineage(self, df: DataFrame, source: Column | str) -> DataFrame:
        """Add the bronze lineage columns; ``source`` is a column of file names or a literal name."""
        values = (lit(source), lit(self.started_at), lit(self.batch_id))
        return df.withColumns(dict(zip(BRONZE_LINEAGE_COLUMNS, values, strict=True)))

    def bronze(self, name: str, df: DataFrame, source: Column | str) -> DataFrame:
        """Overwrite a bronze table and return the stored table."""
        return self.warehouse.replace(f"bronze.{name}", self.with_lineage(df, source))

    def silver(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a silver table, replacing bronze lineage with a load timestamp, and return the stored table."""
        silver_df = drop_lineage_columns(df).withColumn(
            "_silver_loaded_at", lit(self.started_at)
        )
        return self.warehouse.replace(f"silver.{name}", silver_df, partition_by)

    def gold(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a gold table and return the stored table."""
        gold_df = drop_lineage_columns(df).withColumn(
            "_gold_loaded_at", lit(self.started_at)
        )
        return self.warehouse.replace(f"gold.{name}", gold_df)

    def set_aside(self, name: str, df: DataFrame) -> DataFrame:
        """Write records that need manual review, such as rejected input, to ``audit.<name>``."""
        return self.warehouse.replace(
            f"audit.{name}", df.withColumn("_batch_id", lit(self.batch_id))
        )

    def report(self, name: str, metrics_df: DataFrame) -> DataFrame:
        """Write run metrics to ``audit.<name>`` and log the first rows."""
        stored_df = self.set_aside(name, metrics_df)
        if log.isEnabledFor(logging.INFO):
            for row in drop_lineage_columns(stored_df).head(LOGGED_REPORT_ROWS):
                log.info("audit.%s: %s", name, row.asDict())
        return stored_df


@contextmanager
def resumable_load(
    spark: SparkSession,
    warehouse: Warehouse | None,
    name: str,
    batch_id: str | None = None,
) -> Iterator[Load]:
    """Yield a load that reuses the batch id of the previous load with this ``name`` if it did not complete."""
    warehouse = warehouse or Warehouse.of(spark)
    batch_marker = SharedPath(spark, warehouse.folder("open_batches", name))
    load = Load(spark, warehouse, batch_id or batch_marker.read_text())
    batch_marker.write_text(load.batch_id)
    yield load
    batch_marker.write_text("")
