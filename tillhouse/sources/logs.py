"""Parsers for web server and back-office logs.

Each parser takes a DataFrame with a ``log_line`` column, filters to the lines matching its format,
and replaces that column with the parsed fields. Malformed lines never raise an error.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    get,
    lit,
    ltrim,
    nullif,
    regexp_extract,
    size,
    split,
    trim,
    when,
)

from tillhouse.frames import with_column_evaluated_once
from tillhouse.functions.numbers import parse_count
from tillhouse.functions.text import tokens
from tillhouse.sources.tables import read_for_parsing

TRANSACTION_FIELDS = (
    "txn_date",
    "txn_id",
    "txn_type",
    "customer_name",
    "amount",
    "status",
)
CONTACT_KEYS = ("id", "name", "email", "phone", "city")

_FOUR_QUOTES_PATTERN = r'\A(?:[^"]*+"){4}'


def read_service_log(spark: SparkSession, source_dir: str, log_name: str) -> DataFrame:
    """Read ``line_id`` and ``log_line`` from one back-office log: app, txn, contact or event."""
    lines_df = read_for_parsing(spark, source_dir, "service_log")
    return lines_df.filter(col("log_name") == log_name).select("line_id", "log_line")


def parse_access_log(lines_df: DataFrame) -> DataFrame:
    """Parse ``ip - user [time zone] "method endpoint protocol" status size "referrer" "agent"``.

    A line needs at least four double quotes; backslashes are not escape characters. Missing values are null.
    ``log_time`` is the local time as logged, and ``zoned_time`` is the full bracketed timestamp with its offset.
    """
    segments = col("_pieces")
    client = col("_client")
    request = col("_request")
    response = col("_response")
    null_marker = lit("-")
    return (
        lines_df.filter(col("log_line").rlike(_FOUR_QUOTES_PATTERN))
        .withColumn("_pieces", split("log_line", '"', 7))
        .withColumns(
            {
                "_client": tokens(segments[0]),
                "_request": tokens(segments[1]),
                "_response": tokens(segments[2]),
            }
        )
        .select(
            *lines_df.drop("log_line").columns,
            get(client, 0).alias("ip"),
            nullif(get(client, 2), null_marker).alias("user_name"),
            ltrim(get(client, 3), lit("[")).alias("log_time"),
            concat(get(client, 3), lit(" "), get(client, 4)).alias("zoned_time"),
            get(request, 0).alias("method"),
            get(request, 1).alias("endpoint"),
            parse_count(get(response, 0)).alias("status_code"),
            parse_count(get(response, 1)).alias("response_size"),
            nullif(segments[3], null_marker).alias("referrer"),
            get(segments, 5).alias("user_agent"),
        )
    )


def parse_app_log(lines_df: DataFrame) -> DataFrame:
    """Parse ``date [time] LEVEL ...`` into ``log_date``, ``log_time``, ``log_level`` and the remaining ``words``."""
    words = col("words")
    has_time = get(words, 1).rlike(r"\A[0-9]{2}:[0-9]{2}:[0-9]{2}\z")
    level_index = col("_level_index")
    return (
        with_column_evaluated_once(lines_df, "words", tokens("log_line"))
        .filter(get(words, 0).rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"))
        .withColumn("_level_index", when(has_time, 2).otherwise(1))
        .filter(size(words) > level_index)
        .withColumns(
            {
                "log_date": get(words, 0),
                "log_time": when(level_index == 2, get(words, 1)),
                "log_level": get(words, level_index),
                "words": F.slice(words, level_index + 2, size(words)),
            }
        )
        .drop("log_line", "_level_index")
    )


def parse_transaction_log(lines_df: DataFrame) -> DataFrame:
    """Parse ``date|id|type|name|amount|status`` into raw string columns, ignoring extra fields."""
    num_fields = len(TRANSACTION_FIELDS)
    return (
        with_column_evaluated_once(
            lines_df, "_fields", split("log_line", r"\|", num_fields + 1)
        )
        .filter(size("_fields") >= num_fields)
        .withColumns(
            {name: get("_fields", i) for i, name in enumerate(TRANSACTION_FIELDS)}
        )
        .drop("log_line", "_fields")
    )


def parse_contact_log(lines_df: DataFrame) -> DataFrame:
    """Parse ``id=... name=... email=... phone=... city=...`` into trimmed values, which may contain spaces.

    Each value ends at the first occurrence of the next key; the last runs to the end of the line.
    """
    first_key, *remaining_keys = CONTACT_KEYS
    pattern = (
        rf"(?s)\A{first_key}="
        + "".join(f"(?>(.*?) {key}=)" for key in remaining_keys)
        + "(.*)"
    )
    values = {
        key: trim(regexp_extract("log_line", pattern, i))
        for i, key in enumerate(CONTACT_KEYS, 1)
    }
    return (
        lines_df.filter(col("log_line").rlike(pattern))
        .withColumns(values)
        .drop("log_line")
    )
