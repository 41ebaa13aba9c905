"""Transformations from raw or bronze rows to silver rows. Monetary values use exact decimal arithmetic."""

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    initcap,
    lit,
    map_from_arrays,
    trim,
    upper,
    when,
)

from tillhouse.frames import drop_lineage_columns
from tillhouse.functions import is_true
from tillhouse.functions.contacts import email_domain
from tillhouse.functions.dates import parse_access_log_timestamp, days_before, iso_date
from tillhouse.functions.numbers import bytes_to_kilobytes, null_to_zero, parse_number
from tillhouse.functions.text import (
    clean_string_array,
    is_one_of,
    trim_lower,
    trim_title,
    trim_to_null,
    trim_upper,
)
from tillhouse.operators import ordered
from tillhouse.operators.dedup import deduplicate, get_latest_records
from tillhouse.sources.landing import STORE_FIELDS
from tillhouse.storage import materialize

# Default reference date for age and recency calculations.
AS_OF = date(2025, 1, 1)

# Maps payment codes to their display names in reports.
PAYMENT_NAMES = {
    "credit_card": "Credit Card",
    "debit_card": "Debit Card",
    "paypal": "PayPal",
    "bank_transfer": "Bank Transfer",
    "cash": "Cash",
}

# Minimum order amount (inclusive) for each value tier.
MEDIUM_VALUE_THRESHOLD = 100
HIGH_VALUE_THRESHOLD = 200

# Flag values treated as true in the customer master and the product catalogue.
ACTIVE_FLAG_VALUES = ("true", "1", "yes")
AVAILABLE_FLAG_VALUES = ("true", "1")

# Maximum stock quantity (inclusive) for the LOW status.
LOW_STOCK_UNITS = 10


def get_latest_customers(raw: DataFrame) -> DataFrame:
    """Return the latest exported record for each customer, without cleaning it."""
    return get_latest_records(raw, ["customer_id"], ["export_no"])


def full_name() -> Column:
    """Concatenate the first and last names, skipping nulls. Return an empty string if both are null."""
    return concat_ws(" ", trim("first_name"), trim("last_name"))


def customers(raw: DataFrame) -> DataFrame:
    return clean_customers(get_latest_customers(raw))


def clean_customers(raw: DataFrame, *passthrough_columns: str) -> DataFrame:
    return raw.select(
        "customer_id",
        *passthrough_columns,
        trim("first_name").alias("first_name"),
        trim("last_name").alias("last_name"),
        full_name().alias("full_name"),
        trim_lower("email").alias("email"),
        email_domain(trim_lower("email")).alias("email_domain"),
        "phone",
        trim_title("city").alias("city"),
        trim_upper("state").alias("state"),
        "country",
        iso_date("signup_date").alias("signup_date"),
        is_one_of("is_active", ACTIVE_FLAG_VALUES).alias("is_active"),
    )


def clean_orders(df: DataFrame) -> DataFrame:
    """Normalize the order status and add row-level derived columns. This operation is idempotent."""
    amount = col("total_amount")
    method = col("payment_method")
    tier = when(amount >= HIGH_VALUE_THRESHOLD, "high").when(
        amount >= MEDIUM_VALUE_THRESHOLD, "medium"
    )
    payment_names = map_from_arrays(
        lit(list(PAYMENT_NAMES)), lit(list(PAYMENT_NAMES.values()))
    )
    return df.withColumns(
        {
            "status": trim_lower("status"),
            "is_cancelled": trim_lower("status").eqNullSafe("cancelled"),
            "order_value_tier": tier.otherwise("low"),
            "payment_method_clean": coalesce(payment_names[method], method),
        }
    )


def orders(raw: DataFrame) -> DataFrame:
    return deduplicate(clean_orders(raw), "order_id")


def line_total() -> Column:
    """Compute quantity times discounted unit price, rounded to the cent. A null discount is treated as zero."""
    discount_multiplier = (
        100 - null_to_zero("discount_pct").cast("decimal(5,2)")
    ) * lit(Decimal("0.01"))
    return F.round(col("quantity") * col("unit_price") * discount_multiplier, 2).cast(
        "decimal(23,2)"
    )


def with_line_totals(lines: DataFrame) -> DataFrame:
    return lines.withColumns(
        {"discount_pct": null_to_zero("discount_pct"), "line_total": line_total()}
    )


def order_items(raw: DataFrame) -> DataFrame:
    return with_line_totals(deduplicate(raw, "item_id"))


def placed_order_items(raw: DataFrame) -> DataFrame:
    """Rank each order's lines by ``line_total``, and add its running total, lag and lead in ``item_id`` order.

    Lines with a null ``order_id`` share one window partition, which may be very large.
    """
    return ordered.apply_by_group_size(
        drop_lineage_columns(raw), ["order_id"], _rank_order_items
    )


def _rank_order_items(raw: DataFrame, all_small: bool) -> DataFrame:
    rank_columns = {
        "rank_in_order": ordered.rank(),
        "dense_rank_in_order": ordered.dense_rank(),
    }
    window_columns = {
        "running_order_total": ordered.total("line_total"),
        "prev_item_total": ordered.previous("line_total"),
        "next_item_total": ordered.following("line_total"),
    }
    window_kwargs = {"by": ["order_id"], "row_id": ["item_id"], "all_small": all_small}
    items = with_line_totals(deduplicate(raw, "order_id", "item_id"))
    windowed_items = ordered.with_window_columns(
        items, window_columns, order=["item_id"], **window_kwargs
    )
    # Materialize for large groups, since a sliced window scans its input three times.
    windowed_items = windowed_items if all_small else materialize(windowed_items)
    return ordered.with_descending_ranks(
        windowed_items, rank_columns, score="line_total", **window_kwargs
    ).select(
        *items.columns,
        *[col(name).cast("int") for name in rank_columns],
        *window_columns,
        (col("line_total") - col("prev_item_total")).alias("diff_from_prev"),
    )


def products(raw: DataFrame) -> DataFrame:
    return deduplicate(raw, "product_id").select(
        "product_id",
        trim("product_name").alias("product_name"),
        trim_title("product_name").alias("display_name"),
        trim_upper("category").alias("category"),
        trim("brand").alias("brand"),
        "unit_price",
        is_one_of("is_available", AVAILABLE_FLAG_VALUES).alias("is_available"),
        clean_string_array("tags", trim_title).alias("tags"),
    )


def inventory(raw: DataFrame, as_of: date) -> DataFrame:
    stock = col("stock_qty")
    status = (
        when(stock > LOW_STOCK_UNITS, "OK")
        .when(stock > 0, "LOW")
        .when(stock <= 0, "OUT OF STOCK")
    )
    return get_latest_records(
        raw, ["product_id", "warehouse_id"], ["last_updated"]
    ).withColumns(
        {
            "is_low_stock": is_true(stock <= col("reorder_level")),
            "days_since_update": days_before(as_of, "last_updated"),
            "stock_status": status,
        }
    )


def store_locations(records: DataFrame) -> DataFrame:
    """Return the latest record for each store, by file landing time and then position in the file."""
    trimmed_records = records.withColumns(
        {name: trim_to_null(name) for name in STORE_FIELDS}
    )
    valid_records = trimmed_records.filter(col("store_id").isNotNull())
    return get_latest_records(
        valid_records, ["store_id"], ["landed_at", "file_path", "record_no"]
    ).select(
        "store_id",
        "store_name",
        initcap("city").alias("city"),
        upper("state").alias("state"),
        parse_number("lat").alias("lat"),
        parse_number("lon").alias("lon"),
        iso_date("opened_date").alias("opened_date"),
    )


def web_logs(requests: DataFrame) -> DataFrame:
    return requests.select(
        "line_id",
        "ip",
        parse_access_log_timestamp("zoned_time").alias("request_time"),
        upper("method").alias("method"),
        "endpoint",
        "status_code",
        col("response_size").cast("double"),
        is_true(col("status_code") >= 400).alias("is_error"),
        bytes_to_kilobytes("response_size").alias("response_kb"),
    )


def weather_file(readings: DataFrame) -> DataFrame:
    """Return the latest reading for each city, by API fetch time and then position in the response."""
    valid_readings = readings.withColumn("city", trim_title("city")).filter(
        col("city") != ""
    )
    latest_readings = get_latest_records(
        valid_readings, ["city"], ["_api_fetched_at", "file_path", "reading_no"]
    )
    return latest_readings.select(
        "city", "state", "reading_date", "temp_c", "humidity_pct", "condition"
    )


def weather_live(readings: DataFrame) -> DataFrame:
    """Return each city's reading from its latest successful API call."""
    latest_readings = get_latest_records(
        readings.withColumn("city", trim_title("city")),
        ["city"],
        ["logged_at", "call_id"],
    )
    return latest_readings.drop("call_id", "logged_at")
