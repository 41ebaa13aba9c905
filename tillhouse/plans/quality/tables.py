"""Table-level data quality checks: profiling, rule validation, outlier detection and reconciliation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    stddev_samp,
    struct,
    when,
)

from tillhouse.frames import format_output, union_all
from tillhouse.functions.numbers import null_to_zero, precise_mean
from tillhouse.load import Load
from tillhouse.operators.checks import (
    ForeignKeyCheck,
    NotNegative,
    NotNull,
    Positive,
    Table,
    UniqueCheck,
    run_checks,
    verdict,
)
from tillhouse.operators.dedup import deduplicate
from tillhouse.operators.joins import find_orphans
from tillhouse.operators.profile import profile_partitions, profile_columns
from tillhouse.plans.shop import ShopTables, all_not_null, is_not_cancelled
from tillhouse.plans.silver.conform import full_name, line_total, order_items
from tillhouse.sources.tables import read_source
from tillhouse.storage import short_lived_results
from tillhouse.warehouse import Warehouse

EXPORTED_SOURCES = (
    "raw_customers",
    "raw_orders",
    "raw_order_items",
    "raw_products",
    "raw_inventory",
)
JOIN_KEYS = (
    ("raw_orders", "customer_id"),
    ("raw_order_items", "order_id"),
    ("raw_order_items", "product_id"),
)
RESULTS_TABLE = "gold.dq_results"

RULES = (
    *(NotNull("customers", name) for name in ("customer_id", "email", "full_name")),
    *(
        NotNull("orders", name)
        for name in ("order_id", "customer_id", "order_date", "total_amount")
    ),
    *(
        NotNull("order_items", name)
        for name in ("item_id", "order_id", "product_id", "line_total")
    ),
    UniqueCheck("customers", "customer_id"),
    UniqueCheck("orders", "order_id"),
    UniqueCheck("products", "product_id"),
    UniqueCheck("order_items", "item_id"),
    ForeignKeyCheck("orders", "customer_id", parent="customers"),
    ForeignKeyCheck("order_items", "order_id", parent="orders"),
    ForeignKeyCheck("order_items", "product_id", parent="products"),
    Positive("orders", "total_amount"),
    Positive("order_items", "quantity"),
    NotNegative("order_items", "line_total"),
    NotNegative("inventory", "stock_qty"),
)


def source_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile every column of the exported sources: row, null and distinct counts, string lengths and padding."""
    return profile_columns(
        {name: read_source(spark, source_dir, name) for name in EXPORTED_SOURCES}
    )


def partition_balance(
    spark: SparkSession, source_dir: str, num_partitions: int = 200
) -> DataFrame:
    """Report the expected shuffle partition skew and the most frequent values for each join key."""
    reports = [
        profile_partitions(
            read_source(spark, source_dir, table), key, num_partitions
        ).select(lit(table).alias("table_name"), lit(key).alias("key_column"), "*")
        for table, key in JOIN_KEYS
    ]
    return format_output(union_all(reports))


def quality_report(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Count violations of each rule in both the raw rows and the deduplicated rows retained in silver.

    Each run's results are appended to ``gold.dq_results`` with its batch ID.
    """
    read_raw = ShopTables(spark, source_dir).raw
    load = Load(spark, warehouse)
    tables = {
        "customers": Table(
            read_raw("raw_customers").withColumn("full_name", full_name()),
            ["customer_id"],
            "export_no",
        ),
        "orders": Table(read_raw("raw_orders"), ["order_id"]),
        "order_items": Table(
            read_raw("raw_order_items").withColumn("line_total", line_total()),
            ["item_id"],
        ),
        "products": Table(read_raw("raw_products"), ["product_id"]),
        "inventory": Table(
            read_raw("raw_inventory"), ["product_id", "warehouse_id"], "last_updated"
        ),
    }
    with short_lived_results():
        results = (
            run_checks(tables, RULES)
            .withColumnsRenamed({"all_rows": "bronze", "kept_rows": "silver"})
            .unpivot(
                ["check_type", "target"], ["bronze", "silver"], "layer", "violations"
            )
            .select(
                "layer",
                "check_type",
                "target",
                "violations",
                verdict(col("violations")).alias("status"),
            )
            .withColumns(
                {"_batch_id": lit(load.batch_id), "_checked_at": lit(load.started_at)}
            )
        )
        history = load.warehouse.append(RESULTS_TABLE, results.repartition(1))
    batch_results = history.filter(col("_batch_id") == load.batch_id)
    passed = col("status") == "PASS"
    load.report(
        "dq_summary",
        batch_results.agg(
            count_if(passed).alias("passed"), count_if(~passed).alias("failed")
        ),
    )
    return format_output(batch_results)


def order_amount_outliers(
    spark: SparkSession,
    source_dir: str,
    warehouse: Warehouse | None = None,
    num_stddevs: float = 3.0,
) -> DataFrame:
    """Return uncancelled orders with amounts more than ``num_stddevs`` sample standard deviations above the mean."""
    shop = ShopTables(spark, source_dir)
    mean = precise_mean("total_amount")
    stddev = stddev_samp("total_amount")
    stats_struct = struct(
        mean.alias("mean_amount"),
        stddev.alias("std_amount"),
        (mean + num_stddevs * stddev).alias("threshold"),
    )
    amount_stats = (
        shop.orders(is_not_cancelled(), all_not_null("total_amount"))
        .agg(stats_struct)
        .scalar()
    )
    outliers = shop.orders(
        is_not_cancelled(), col("total_amount") > amount_stats["threshold"]
    )
    outliers = outliers.withColumn("figures", amount_stats).select(
        "order_id", "total_amount", "figures.*"
    )

    load = Load(spark, warehouse)
    stored = load.set_aside("order_amount_outliers", outliers)
    load.report(
        "outlier_check",
        stored.agg(verdict(count("*")).alias("status"), count("*").alias("outliers")),
    )
    return format_output(stored)


def customer_order_mismatches(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return customers with no orders and orphan orders with no matching customer."""
    shop = ShopTables(spark, source_dir)
    customers = shop.customer_ids()
    orders = shop.order_rows().select("customer_id", "order_id", "total_amount")
    # Use two anti-joins because Spark can neither broadcast a full outer join nor split its skewed partitions.
    customers_without_orders = customers.join(
        orders.select("customer_id").distinct(), "customer_id", "left_anti"
    )
    orphan_orders = deduplicate(
        find_orphans(orders, customers, "customer_id"), "order_id"
    )
    mismatches = orphan_orders.withColumn("reason", lit("Orphan order")).unionByName(
        customers_without_orders.withColumn("reason", lit("No orders")),
        allowMissingColumns=True,
    )

    load = Load(spark, warehouse)
    stored = load.set_aside("customer_order_mismatches", mismatches)
    total_orders = orders.agg(count_distinct("order_id")).scalar()
    counts = stored.agg(
        count("order_id").alias("orphan_orders"),
        count_if(isnull("order_id")).alias("customers_without_orders"),
    )
    load.report(
        "order_matching",
        counts.withColumn("matched_orders", total_orders - col("orphan_orders")),
    )
    return format_output(stored)


def order_total_mismatches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return orders with no lines, orders whose total differs from the sum of their lines, and orphan lines."""
    shop = ShopTables(spark, source_dir)
    line_totals = (
        shop.order_items()
        .groupBy("order_id")
        .agg(count("*").alias("line_count"), F.sum("line_total").alias("lines_total"))
    )
    totals_differ = ~col("total_amount").eqNullSafe(col("lines_total"))
    reason = when(isnull("line_count"), "No lines").when(totals_differ, "Totals differ")
    orders = (
        shop.orders()
        .select("order_id", "total_amount")
        .join(line_totals, "order_id", "left")
    )
    orphan_lines = order_items(
        find_orphans(shop.raw("raw_order_items"), shop.raw("raw_orders"), "order_id")
    ).selectExpr(
        "order_id",
        "item_id",
        "1 AS line_count",
        "line_total AS lines_total",
        "'No order' AS reason",
    )
    mismatches = (
        orders.withColumn("reason", reason)
        .filter(all_not_null("reason"))
        .unionByName(orphan_lines, allowMissingColumns=True)
    )
    metrics = {
        "line_count": null_to_zero("line_count"),
        "difference": col("total_amount") - col("lines_total"),
    }
    columns = (
        "order_id",
        "item_id",
        "total_amount",
        "line_count",
        "lines_total",
        "difference",
        "reason",
    )
    return format_output(mismatches.withColumns(metrics), *columns)
