"""Jobs that parse log lines into typed rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_size,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    explode_outer,
    get,
    initcap,
    isnotnull,
    lit,
    lower,
    regexp_replace,
    sort_array,
    split,
    struct,
    substring,
    transform,
    trim,
    when,
)

from tillhouse.frames import format_output
from tillhouse.functions import is_true
from tillhouse.functions.contacts import contact_status
from tillhouse.functions.numbers import null_to_zero, parse_number
from tillhouse.functions.text import extract_digits, trim_title, trim_upper
from tillhouse.load import Load
from tillhouse.operators import ordered
from tillhouse.session import run_concurrently
from tillhouse.sources import logs
from tillhouse.sources.files import write_json_lines
from tillhouse.sources.json_text import find_unparseable_rows, with_parsed_json
from tillhouse.sources.tables import read_source
from tillhouse.warehouse import Warehouse

SHOP_EVENT_SCHEMA = """event string, amount double, product_id string, tags array<string>,
    address struct<city: string, pin: string>"""


def land_web_logs(load: Load, lines: DataFrame) -> DataFrame:
    """Overwrite ``bronze.web_logs``. ``line_num`` is the physical line number in the file, counting dropped lines."""
    numbered_lines = ordered.with_window_columns(
        lines, {"line_num": ordered.position()}, by=["log_file"], order=["line_id"]
    )
    return load.bronze(
        "web_logs", logs.parse_access_log(numbered_lines), col("log_file")
    )


def access_log_ingest(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load web server access logs into bronze, recording each request's line number in its source file."""
    load = Load(spark, warehouse)
    web_logs = land_web_logs(load, read_source(spark, source_dir, "access_log"))
    load.report("web_status_codes", web_logs.groupBy("status_code").count())
    return format_output(web_logs.drop("line_id", "zoned_time"))


def app_log_fields(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one row per ``key=value`` field of each application log entry, keeping the last value of duplicate keys.

    An entry without fields still produces one row, with a null name and value.
    """
    entries = logs.parse_app_log(logs.read_service_log(spark, source_dir, "app"))

    def parse_field(token: Column, position: Column) -> Column:
        parts = split(token, "=", 2)
        return struct(
            parts[0].alias("field_name"),
            position.alias("place"),
            parts[1].alias("field_value"),
        )

    def is_last_occurrence(field: Column, index: Column) -> Column:
        return ~field["field_name"].eqNullSafe(get("fields", index + 1)["field_name"])

    key_value_tokens = F.filter("words", lambda token: token.contains("="))
    return (
        entries.withColumn(
            "fields", sort_array(transform(key_value_tokens, parse_field))
        )
        .withColumn("field", explode_outer(F.filter("fields", is_last_occurrence)))
        .select(
            "line_id",
            "field.field_name",
            "field.field_value",
            "log_date",
            "log_time",
            "log_level",
        )
    )


def contact_log_records(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return cleaned contact log records, flagging those with an invalid phone or email."""
    full_name = initcap("name")
    name_parts = split(full_name, " ", 2)
    records = logs.parse_contact_log(
        logs.read_service_log(spark, source_dir, "contact")
    ).select(
        "line_id",
        col("id").alias("contact_id"),
        full_name.alias("full_name"),
        get(name_parts, 0).alias("first_name"),
        get(name_parts, 1).alias("last_name"),
        lower("email").alias("email"),
        extract_digits("phone").alias("phone"),
        "city",
        contact_status("phone", "email").alias("status"),
    )
    is_clean = col("status") == "clean"
    counts = records.agg(
        count("*").alias("total"),
        count_if(is_clean).alias("clean"),
        count_if(~is_clean).alias("needs_fix"),
    )
    Load(spark, warehouse).report("contact_records", counts)
    return records


def _normalise_decimal_string(number_text: Column) -> Column:
    """Strip zero padding and ensure a fractional part (075 becomes 75.0), without using scientific notation."""
    with_fraction = when(number_text.contains("."), number_text).otherwise(
        concat(number_text, lit(".0"))
    )
    return regexp_replace(
        with_fraction, r"\A(-?)0*([0-9]+\.(?:[0-9]*[1-9]|0))0*\z", "$1$2"
    )


def transaction_log_success(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return successful transactions from the pipe-delimited log as typed rows, each with a one-line summary."""
    amount_text = trim("amount")
    amount = parse_number(amount_text)
    txn_id = trim_upper("txn_id")
    customer = trim_title("customer_name")
    status = trim_upper("status")
    formatted_amount = when(amount.isNotNull(), _normalise_decimal_string(amount_text))
    transactions = logs.parse_transaction_log(
        logs.read_service_log(spark, source_dir, "txn")
    )
    return transactions.filter(status == "SUCCESS").select(
        "line_id",
        "txn_date",
        txn_id.alias("txn_id"),
        trim_upper("txn_type").alias("txn_type"),
        customer.alias("customer_name"),
        amount.alias("amount"),
        status.alias("status"),
        substring("txn_date", 1, 7).alias("txn_month"),
        concat_ws(" | ", txn_id, customer, formatted_amount, status).alias(
            "row_summary"
        ),
    )


def json_event_fields(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Flatten the JSON shop events, export them as JSON Lines, and return the exported rows.

    Lines that aren't JSON objects go to ``audit.rejected_shop_events``.
    """
    load = Load(spark, warehouse)
    lines = logs.read_service_log(spark, source_dir, "event")
    events = with_parsed_json(lines, "log_line", SHOP_EVENT_SCHEMA).filter(
        isnotnull("doc")
    )
    tags = col("doc.tags")
    flattened = events.select(
        "line_id",
        "doc.event",
        "doc.amount",
        "doc.product_id",
        "doc.address.*",
        null_to_zero(array_size(tags)).alias("tag_count"),
        get(tags, 0).alias("first_tag"),
        is_true(array_contains(tags, "fragile")).alias("is_fragile"),
    )
    exported, _ = run_concurrently(
        spark,
        lambda: write_json_lines(
            flattened, load.warehouse.folder("exports", "shop_events"), "overwrite"
        ),
        lambda: load.set_aside(
            "rejected_shop_events",
            find_unparseable_rows(lines, "log_line", SHOP_EVENT_SCHEMA),
        ),
    )
    return exported
