"""Warehouse layers: Parquet tables under one root directory, registered in the session's catalog."""

import re
import secrets
import threading
import uuid
from collections.abc import Collection, Iterable, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tillhouse.frames import create_small_df, union_all
from tillhouse.session import overridden, configure_session
from tillhouse.storage import ScratchDirectory, SharedPath

LAYERS = ("bronze", "silver", "gold", "audit")

# Session config key for the root directory of the warehouse that jobs use by default.
ROOT_SETTING = "spark.tillhouse.warehouse"

# Marker file indicating that the data in its directory belongs to a dropped table.
DROPPED_MARKER = "_DROPPED"

# Compression codec used unless the session sets one. Decimal amounts compress poorly with Spark's default.
DEFAULT_CODEC = "zstd"

# Staged rows are already grouped by partition. Concurrent output writers let tasks skip sorting them again.
SWAP_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": 32}


def get_unqualified_name(table: str) -> str:
    """Return a table or view name without its layer prefix."""
    return table.partition(".")[2]


def _validate_identifier(name: str) -> str:
    """Reject names that could allow path traversal or need quoting in SQL."""
    if not re.fullmatch(r"[a-z][a-z0-9_]*", name):
        raise ValueError(f"Not a plain lower-case name: {name!r}")
    return name


class Warehouse:
    """Tables named ``layer.table`` and stored in ``root/layer/table``.

    Each layer maps to the SQL namespace ``prefix + layer``, so several warehouses can share a catalog.
    Concurrent writes to the same table are not supported.
    """

    # The lock is class-level because concurrent jobs have separate instances but share the catalog.
    _opening = threading.Lock()

    def __init__(self, spark: SparkSession, root: str, prefix: str = "") -> None:
        configure_session(spark)
        self.spark = spark
        self.root = SharedPath(spark, root).uri()
        self.prefix = prefix
        self._open_layers: set[str] = set()
        self._codec = spark.conf.get(
            "spark.sql.parquet.compression.codec", DEFAULT_CODEC
        )

    @classmethod
    def of(cls, spark: SparkSession) -> "Warehouse":
        """Return the warehouse configured in ``spark.tillhouse.warehouse``, or a scratch warehouse if unset."""
        root = spark.conf.get(ROOT_SETTING, None)
        return cls(spark, root) if root else cls.scratch(spark)

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse for a trial run. Its files are deleted when the application exits."""
        return cls(
            spark,
            ScratchDirectory(spark).uri(),
            prefix=f"trial_{uuid.uuid4().hex[:12]}_",
        )

    def namespace(self, layer: str) -> str:
        """Return the layer's SQL namespace, creating it on first use."""
        if layer not in LAYERS:
            raise ValueError(f"Unknown layer {layer!r}; expected one of {LAYERS}")
        namespace = _validate_identifier(self.prefix + layer)
        with self._opening:
            if layer not in self._open_layers:
                self._open(namespace, f"{self.root}/{layer}")
                self._open_layers.add(layer)
        return namespace

    def _open(self, namespace: str, layer_dir: str) -> None:
        """Create the namespace if missing, and register the tables written by earlier sessions."""
        catalog = self.spark.catalog
        if catalog.databaseExists(namespace):
            location = catalog.getDatabase(namespace).locationUri
            if layer_dir not in (location, unquote(location)):
                raise ValueError(
                    f"Namespace {namespace} belongs to {location}; choose another prefix."
                )
            return
        self.spark.sql(
            f"CREATE NAMESPACE {namespace} LOCATION {{folder}}", folder=layer_dir
        )
        for name in SharedPath(self.spark, layer_dir).children():
            if self._holds_table(f"{layer_dir}/{name}"):
                table = f"{namespace}.{name}"
                catalog.createTable(table, path=f"{layer_dir}/{name}", source="parquet")
                if any(column.isPartition for column in catalog.listColumns(table)):
                    catalog.recoverPartitions(table)

    def _holds_table(self, table_dir: str) -> bool:
        """Return whether the directory holds a committed, non-dropped table whose schema can be inferred.

        An empty partitioned table has no data files to infer a schema from.
        """
        is_complete = SharedPath(
            self.spark, f"{table_dir}/_SUCCESS"
        ).exists() and not self._is_dropped(table_dir)
        return is_complete and any(
            name[0] not in "_." for name in SharedPath(self.spark, table_dir).children()
        )

    def _is_dropped(self, table_dir: str) -> bool:
        return SharedPath(self.spark, f"{table_dir}/{DROPPED_MARKER}").exists()

    def sql_name(self, table: str) -> str:
        """Return the qualified SQL name of a table or view."""
        layer, _, name = table.partition(".")
        return f"{self.namespace(layer)}.{_validate_identifier(name)}"

    def folder(self, area: str, name: str) -> str:
        """Return the directory of a table, export or streaming checkpoint."""
        return f"{self.root}/{_validate_identifier(area)}/{_validate_identifier(name)}"

    def _table_folder(self, table: str) -> str:
        return self.folder(*table.split(".", 1))

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self.sql_name(table))

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self.sql_name(table))

    def write(
        self, table: str, rows: DataFrame, mode: str, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write in mode ``error``, ``append``, ``ignore`` or ``overwrite``; return the stored table."""
        qualified_name = self.sql_name(table)
        table_dir = self._table_folder(table)
        partition_columns = list(partition_by) or None
        if mode == "append" and self.exists(table):
            # Writers with the same attempt ID share a temporary directory. Use a random ID to avoid
            # committing files left there by a crashed writer.
            attempt_options = {
                "mapreduce.job.application.attempt.id": secrets.randbelow(2**31)
            }
            rows.to(self.read(table).schema).write.options(**attempt_options).parquet(
                table_dir, mode, partition_columns, self._codec
            )
            if partition_columns:
                self.spark.catalog.recoverPartitions(qualified_name)
        else:
            mode = "overwrite" if self._is_dropped(table_dir) else mode
            writer = rows.write.options(
                path=table_dir, partitionOverwriteMode="static", compression=self._codec
            )
            writer.saveAsTable(
                qualified_name,
                format="parquet",
                mode=mode,
                partitionBy=partition_columns,
            )
        # Neither an append nor a streaming query, which has its own session, refreshes this session's file listing.
        self.spark.catalog.refreshTable(qualified_name)
        return self.spark.table(qualified_name)

    def replace(
        self, table: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        return self.write(table, rows, "overwrite", partition_by)

    def append(self, table: str, rows: DataFrame) -> DataFrame:
        """Append rows, matching columns by name and filling missing columns with null."""
        return self.write(table, rows, "append")

    def replace_partitions(
        self,
        table: str,
        rows: DataFrame,
        partition_by: Sequence[str],
        extra_dfs: Iterable[DataFrame] = (),
    ) -> None:
        """Overwrite the partitions present in ``rows``, which may be read from the table itself.

        The DataFrames in ``extra_dfs`` are part of the same overwrite, but are computed sequentially.

        Parquet can't overwrite several partitions atomically, so all rows are staged first. If the overwrite
        is interrupted, ``finish_replacement`` must complete it before the table is used again.
        Only in that case is the staged data left behind, until the whole table is replaced.
        """
        staging_root, pending_marker = self._staging(table)
        staging_dir = ScratchDirectory(self.spark, lasting_parent=staging_root)
        rows.write.parquet(f"{staging_dir.uri()}/rows", compression=self._codec)
        for df in extra_dfs:
            df.write.parquet(
                f"{staging_dir.uri()}/rows", mode="append", compression=self._codec
            )
        pending_marker.write_text(staging_dir.name)
        self.finish_replacement(table, partition_by)
        staging_dir.remove()

    def finish_replacement(self, table: str, partition_by: Sequence[str]) -> None:
        """Complete the pending partition overwrite, if one has been fully staged."""
        staging_root, pending_marker = self._staging(table)
        if not (staging_name := pending_marker.read_text()):
            return
        staged_df = self.spark.read.schema(self.read(table).schema).parquet(
            f"{staging_root}/{staging_name}/rows"
        )
        writer = staged_df.write.options(
            partitionOverwriteMode="dynamic", compression=self._codec
        )
        with overridden(self.spark, SWAP_SETTINGS):
            writer.parquet(
                self._table_folder(table),
                mode="overwrite",
                partitionBy=list(partition_by),
            )
        self.spark.catalog.recoverPartitions(self.sql_name(table))
        pending_marker.write_text("")

    def _staging(self, table: str) -> tuple[str, SharedPath]:
        """Return the staging root and the marker file that names the pending overwrite's subdirectory.

        Both are hidden inside the table's directory, so replacing the table also discards any staged data.
        """
        staging_root = f"{self._table_folder(table)}/_staging"
        return staging_root, SharedPath(self.spark, f"{staging_root}/pending")

    def define_view(self, view: str, query: str) -> DataFrame:
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.sql_name(view)} AS {query}")
        return self.read(view)

    def contents(self, layer: str) -> dict[str, str]:
        """Map the name of each object in the layer to its type: TABLE or VIEW."""
        return {
            f"{layer}.{entry.name}": "VIEW" if entry.tableType == "VIEW" else "TABLE"
            for entry in self.spark.catalog.listTables(self.namespace(layer))
            if not entry.isTemporary
        }

    def drop_layer(self, layer: str) -> None:
        """Drop all views and tables in the layer, for this and future sessions.

        Tables are soft-deleted: their files are never read again, but remain until the table is recreated.
        """
        for name, object_type in self.contents(layer).items():
            if object_type == "TABLE":
                SharedPath(
                    self.spark, f"{self._table_folder(name)}/{DROPPED_MARKER}"
                ).write_text("This table was dropped.")
            self.spark.sql(f"DROP {object_type} IF EXISTS {self.sql_name(name)}")

    def row_counts(self, tables: Collection[str]) -> DataFrame:
        """Return ``table_name`` and ``row_count`` for each table or view, with a null count if it doesn't exist."""
        missing = [(table, None) for table in tables if not self.exists(table)]
        counts = [
            self.read(table).agg(
                lit(table).alias("table_name"), count("*").alias("row_count")
            )
            for table in tables
            if self.exists(table)
        ]
        return union_all(
            [
                create_small_df(
                    self.spark, missing, "table_name string, row_count bigint"
                ),
                *counts,
            ]
        )
