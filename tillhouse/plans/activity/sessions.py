"""Sessionization of web shop requests."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    floor,
    isnotnull,
    lag,
    lit,
    struct,
    unix_seconds,
)

from tillhouse.frames import with_column_evaluated_once
from tillhouse.functions import is_true
from tillhouse.plans.shop import ShopTables

PAYMENT_ENDPOINT = "/pay"


def _merge_partial_sessions(partial_sessions: DataFrame, key: str) -> DataFrame:
    """Merge partial sessions into one row per ``ip`` and ``key``."""
    return partial_sessions.groupBy("ip", key).agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.sum("requests").alias("requests"),
        F.sum("errors").alias("errors"),
        F.max("has_payment").alias("has_payment"),
    )


def web_sessions(
    spark: SparkSession, source_dir: str, gap_minutes: int = 30
) -> DataFrame:
    """Sessionize requests by IP, returning each session's entry and exit, error count and payment flag.

    A session ends after more than ``gap_minutes`` of inactivity. Requests in the same time bucket of that
    length always share a session, so they are pre-aggregated before the shuffle. Each IP's window
    partition is then bounded by the number of buckets, even for a crawler.
    """
    gap_seconds = 60 * gap_minutes
    logs = ShopTables(spark, source_dir).web_logs()
    requests = with_column_evaluated_once(
        logs, "request", struct(*logs.columns)
    ).select("request.*")
    request = struct("request_time", "line_id", "endpoint")
    is_payment = (col("method") == "POST") & (col("endpoint") == PAYMENT_ENDPOINT)
    partial_sessions = requests.filter(
        isnotnull("request_time") & (col("ip") != "-")
    ).select(
        "ip",
        floor(unix_seconds("request_time") / max(gap_seconds, 1)).alias("interval_no"),
        request.alias("first"),
        request.alias("last"),
        lit(1).alias("requests"),
        col("is_error").cast("int").alias("errors"),
        is_true(is_payment & col("status_code").between(200, 299)).alias("has_payment"),
    )
    ip_window = Window.partitionBy("ip").orderBy("interval_no")
    idle_seconds = unix_seconds("first.request_time") - lag(
        unix_seconds("last.request_time")
    ).over(ip_window)
    numbered = _merge_partial_sessions(partial_sessions, "interval_no").withColumn(
        "session_no", count_if(idle_seconds > gap_seconds).over(ip_window) + 1
    )
    return _merge_partial_sessions(numbered, "session_no").select(
        "ip",
        "session_no",
        col("first.request_time").alias("session_start"),
        col("last.request_time").alias("session_end"),
        col("first.endpoint").alias("entry_endpoint"),
        col("last.endpoint").alias("exit_endpoint"),
        "requests",
        "errors",
        "has_payment",
    )
