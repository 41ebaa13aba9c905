"""Log-based health metrics for the web shop, the back office and external services."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    percentile_approx,
    trim,
    when,
)

from tillhouse.frames import format_output
from tillhouse.functions.dates import iso_date, month_start, format_year_month
from tillhouse.functions.numbers import null_to_zero, parse_money, percent, rounded_mean
from tillhouse.functions.text import trim_upper
from tillhouse.plans.shop import ShopTables
from tillhouse.sources import logs
from tillhouse.sources.tables import read_source

# HTTP status codes that get their own count column in the traffic summary.
MONITORED_STATUS_CODES = {
    "ok_200": 200,
    "forbidden_403": 403,
    "not_found_404": 404,
    "error_500": 500,
}
LATENCY_PERCENTILES = (50, 95, 99)


def web_traffic_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarise web traffic in one row: request count, distinct IPs, status code counts and error rate."""
    requests = ShopTables(spark, source_dir).web_logs()
    summary = requests.agg(
        count("*").alias("total_requests"),
        count_distinct("ip").alias("unique_ips"),
        *[
            count_if(col("status_code") == code).alias(name)
            for name, code in MONITORED_STATUS_CODES.items()
        ],
        count_if("is_error").alias("errors"),
    )
    return format_output(
        summary.withColumn("error_rate_pct", percent("errors", "total_requests"))
    )


def log_message_frequency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count application log entries by level and error entries by message."""
    entries = logs.parse_app_log(logs.read_service_log(spark, source_dir, "app"))
    error_message = when(col("log_level") == "ERROR", array_join("words", " "))
    labels = entries.select(
        col("log_level").alias("level"), error_message.alias("error_message")
    )
    return (
        labels.unpivot([], labels.columns, "kind", "label")
        .filter(isnotnull("label"))
        .groupBy("kind", "label")
        .agg(count("*").alias("entries"))
    )


def transaction_monthly_net(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the monthly transaction count, success rate and net amount of successful credits and debits."""
    succeeded = col("succeeded")
    amount = col("amount")
    txn_type = col("txn_type")
    signed_amount = when(txn_type == "CREDIT", amount).when(
        txn_type == "DEBIT", -amount
    )
    monthly_totals = (
        logs.parse_transaction_log(logs.read_service_log(spark, source_dir, "txn"))
        .select(
            month_start(iso_date(trim("txn_date"))).alias("txn_month"),
            trim_upper("txn_type").alias("txn_type"),
            parse_money(trim("amount")).alias("amount"),
            (trim_upper("status") == "SUCCESS").alias("succeeded"),
        )
        .filter(isnotnull("txn_month"))
        .groupBy("txn_month")
        .agg(
            count("*").alias("txn_count"),
            count_if(succeeded).alias("success_count"),
            percent(count_if(succeeded), count("*"), 2).alias("success_pct"),
            null_to_zero(F.sum(when(succeeded, amount))).alias("success_amount"),
            null_to_zero(F.sum(when(succeeded, signed_amount))).alias("net_amount"),
        )
    )
    return format_output(
        monthly_totals.withColumn("txn_month", format_year_month("txn_month"))
    )


def api_latency_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarise calls, errors and latency per API endpoint; percentiles have a rank error of at most 1/10,000."""
    status = col("status_code")
    quantiles = percentile_approx(
        "response_ms", [percentile / 100 for percentile in LATENCY_PERCENTILES], 10_000
    )
    calls = read_source(spark, source_dir, "api_responses")
    endpoint_stats = calls.groupBy("endpoint").agg(
        count("*").alias("calls"),
        count_if(status.isNull() | (status >= 400)).alias("errors"),
        rounded_mean("response_ms", 2).alias("avg_ms"),
        F.max("response_ms").alias("max_ms"),
        *[
            quantiles[i].alias(f"p{percentile}_ms")
            for i, percentile in enumerate(LATENCY_PERCENTILES)
        ],
    )
    return format_output(endpoint_stats)
