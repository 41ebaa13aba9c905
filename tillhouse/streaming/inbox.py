"""Read an inbox directory as a streaming source."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillhouse.sources.tables import SCHEMAS
from tillhouse.warehouse import Warehouse


@dataclass(frozen=True)
class FileStreamSource:
    """A directory into which fully written Parquet files are moved, with its batch size and trigger settings.

    ``interval``, such as '5 minutes', is how often a running query polls for new files.
    """

    path: str
    files_per_batch: int | None = None
    interval: str | None = None

    def read(self, spark: SparkSession, source: str) -> DataFrame:
        """Return a streaming DataFrame of incoming rows, using the source table's declared schema."""
        reader = spark.readStream.schema(SCHEMAS[source])
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(self.path)

    def start(
        self,
        warehouse: Warehouse,
        name: str,
        df: DataFrame,
        mode: str,
        write_batch: Callable[[DataFrame, int], None],
    ) -> StreamingQuery:
        """Start a query that passes each micro-batch of ``df`` and its 0-based ID to ``write_batch``.

        ``write_batch`` must be idempotent. The checkpoint is stored in the warehouse, alongside the target tables.
        """
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            df.writeStream.outputMode(mode)
            .option("checkpointLocation", warehouse.folder("streams", name))
            .foreachBatch(write_batch)
            .trigger(**trigger)
            .start()
        )
