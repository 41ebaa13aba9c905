"""Spark session configuration and helpers for running independent Spark jobs concurrently."""

import math
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# Config key for the target shuffle partition size under adaptive query execution (AQE).
TASK_BYTES_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
# Upper bound on the average rows per task when tasks are sized by row count instead of bytes.
TASK_ROWS = 1_000_000

# Settings that the jobs rely on in any session.
REQUIRED_SETTINGS = {
    # Optimize skewed joins even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Base broadcast decisions on a table's estimated in-memory size, not its compressed file size.
    "spark.sql.sources.fileCompressionFactor": "10",
    # Spark sizes tasks by compressed bytes, but narrow rows expand up to 35x in sorts and hash tables.
    TASK_BYTES_SETTING: "16m",
    # Deduplication sorts each task's entire input partition, which expands by a similar factor.
    "spark.sql.files.maxPartitionBytes": "16m",
    # A JSON object with duplicate keys is still well-formed; the last value is kept.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Use the JVM's case mappings; initializing ICU's takes several seconds per executor.
    "spark.sql.icu.caseMappings.enabled": "false",
}

# Static settings that can only be set at session startup.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The jobs share most of their generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Additional defaults for sessions created by this library.
PREFERRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Keep all cores busy on inputs of a few megabytes; larger ones are split by the usual limits.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Prefer a shuffled hash join to a sort-merge join when every partition of one side fits this size at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Cluster configuration overrides the defaults, and ``settings`` overrides both."""
    builder = SparkSession.builder.appName("tillhouse")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    configure_session(spark, REQUIRED_SETTINGS | PREFERRED_SETTINGS)
    return spark


def configure_session(
    spark: SparkSession, defaults: Mapping[str, str] = REQUIRED_SETTINGS
) -> None:
    """Apply ``defaults`` to the session without overriding settings that are already set."""
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def use_default_file_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that sizes partitions, and so output files, by Spark's default instead of ours."""
    uses_library_default = (
        spark.conf.get(TASK_BYTES_SETTING, None)
        == REQUIRED_SETTINGS[TASK_BYTES_SETTING]
    )
    return overridden(
        spark, {TASK_BYTES_SETTING: "64m"} if uses_library_default else {}
    )


def size_tasks_by_rows(
    spark: SparkSession, row_count: int
) -> AbstractContextManager[None]:
    """Return a context manager that ensures a shuffle partition per ``TASK_ROWS`` rows, regardless of compression.

    Spark already runs one task per core, so this is a no-op when that is enough for ``row_count``.
    """
    num_partitions = math.ceil(row_count / TASK_ROWS)
    settings = {
        "spark.sql.shuffle.partitions": max(
            num_partitions, get_shuffle_partitions(spark)
        ),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    return overridden(
        spark,
        settings if num_partitions > spark.sparkContext.defaultParallelism else {},
    )


def create_isolated_session(
    spark: SparkSession, settings: Mapping[str, object]
) -> SparkSession:
    """Create a session that inherits the config of ``spark`` and applies ``settings`` without affecting other jobs."""
    session = spark.newSession()
    inherited = {
        key: value
        for key, value in spark.conf.getAll.items()
        if spark.conf.isModifiable(key)
    }
    for key, value in {**inherited, **settings}.items():
        session.conf.set(key, str(value))
    return session


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(spark: SparkSession, *steps: Callable[[], T]) -> list[T]:
    """Run independent steps concurrently so that a small write doesn't leave the cluster idle.

    All steps run to completion before the first failure, if any, is raised.
    """
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]
