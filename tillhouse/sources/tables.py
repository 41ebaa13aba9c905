"""Schemas and readers for the raw source tables."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.session import configure_session
from tillhouse.sources.files import read_landing_folder, read_log_lines, read_named_logs
from tillhouse.storage import SharedPath

# Columns shared by the order history, the change batches and the kiosk files.
ORDER_COLUMNS = (
    "order_id",
    "customer_id",
    "order_date",
    "status",
    "payment_method",
    "total_amount",
    "shipping_city",
)

_ORDER_FIELDS = """order_id string, customer_id string, order_date date, status string,
    payment_method string, total_amount decimal(12,2), shipping_city string"""

SCHEMAS = {
    "raw_customers": """customer_id string, first_name string, last_name string, email string, phone string,
        city string, state string, country string, signup_date string, is_active string, export_no int""",
    "raw_orders": f"{_ORDER_FIELDS}, ship_date date, emp_id bigint",
    "raw_order_items": """item_id string, order_id string, product_id string, quantity int,
        unit_price decimal(12,2), discount_pct decimal(5,2)""",
    "raw_products": """product_id string, product_name string, category string, brand string,
        unit_price decimal(12,2), is_available string, tags array<string>""",
    "raw_inventory": """product_id string, warehouse_id string, stock_qty int, reorder_level int,
        last_updated date""",
    "order_batches": f"change_id bigint, batch_no int, arrived_at timestamp, {_ORDER_FIELDS}",
    "price_periods": "product_id string, start_date date, end_date date, price decimal(12,2)",
    "employees": """emp_id bigint, emp_name string, dept string, job_title string, salary decimal(12,2),
        manager_id bigint, hire_date date, status string, age int, months_worked int""",
    "access_log": "line_id bigint, log_file string, log_line string",
    "service_log": "line_id bigint, log_name string, log_line string",
    "landing_files": "file_path string, landed_at timestamp, file_text string",
    "api_responses": """call_id bigint, request_id bigint, logged_at timestamp, endpoint string,
        resource_key string, page_token string, status_code int, error_type string, response_ms int,
        body string""",
    "events": "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, props string",
    "documents": "doc_id bigint, text string, lang string, source string",
}

# Readers for the sources that may be a directory of raw files instead of Parquet.
FILE_SOURCES = {
    "access_log": read_log_lines,
    "service_log": read_named_logs,
    "landing_files": read_landing_folder,
}

# Default Parquet row group size. A row group can't be split across tasks.
ROW_GROUP_BYTES = 128 * 2**20


def source_path(source_dir: str, table_name: str) -> str:
    return f"{str(source_dir).rstrip('/')}/{table_name}.parquet"


def read_source_at(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read a source table from a Parquet file or directory using its declared schema."""
    configure_session(spark)
    return spark.read.schema(SCHEMAS[table_name]).parquet(path)


def read_source(spark: SparkSession, source_dir: str, table_name: str) -> DataFrame:
    """Read a source table from ``<source_dir>/<table_name>.parquet``.

    If that path doesn't exist, logs and landing files fall back to the raw files in ``<source_dir>/<table_name>``.
    """
    path = source_path(source_dir, table_name)
    if table_name in FILE_SOURCES and not SharedPath(spark, path).exists():
        configure_session(spark)
        return FILE_SOURCES[table_name](spark, path.removesuffix(".parquet"))
    return read_source_at(spark, path, table_name)


def read_for_parsing(
    spark: SparkSession, source_dir: str, table_name: str
) -> DataFrame:
    """Read a source table, repartitioning if needed. Use when parsing costs far more than a shuffle."""
    return repartition_for_parallelism(
        read_source(spark, source_dir, table_name), source_path(source_dir, table_name)
    )


def repartition_for_parallelism(df: DataFrame, path: str) -> DataFrame:
    """Return ``df``, read from ``path``, with enough partitions to use every core.

    A single file too small to contain one row group per core would leave most cores idle, so it is
    repartitioned. A larger source already has enough partitions and isn't shuffled.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    file_size = SharedPath(df.sparkSession, path).file_size()
    return (
        df.repartition(num_cores, df.columns[0])
        if file_size and file_size < ROW_GROUP_BYTES * num_cores
        else df
    )


def register_sources(spark: SparkSession, source_dir: str) -> None:
    """Register each source table in ``source_dir`` as a temporary view with the same name."""
    available_tables = {
        entry.removesuffix(".parquet")
        for entry in SharedPath(spark, source_dir).children()
    }
    for table_name in available_tables & SCHEMAS.keys():
        read_source(spark, source_dir, table_name).createOrReplaceTempView(table_name)
