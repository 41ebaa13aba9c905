"""Seller performance reports, covering orders of any status."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, count, count_if, desc, lit

from tillhouse.frames import format_output
from tillhouse.functions import is_true
from tillhouse.functions.dates import month_start
from tillhouse.functions.numbers import safe_divide
from tillhouse.operators.dedup import get_first_records, get_top_records_with_ties
from tillhouse.plans.shop import AS_OF, CONFIRMED_STATUSES, ShopTables, all_not_null

RECENT_HIRE_MONTHS = 36

_SALE_COLUMNS = ("emp_id", "order_date", "total_amount")


def top_seller_per_dept_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the seller with the highest sales total per department and month, including ties."""
    shop = ShopTables(spark, source_dir)
    monthly_totals = (
        shop.orders(all_not_null(*_SALE_COLUMNS))
        .groupBy("emp_id", month_start("order_date").alias("month_start"))
        .agg(F.sum("total_amount").alias("total_amount"))
    )
    top_sellers = get_top_records_with_ties(
        monthly_totals.join(shop.raw("employees"), "emp_id"),
        ["dept", "month_start"],
        "total_amount",
    )
    return format_output(
        top_sellers, "month_start", "emp_id", "dept", "emp_name", "total_amount"
    )


def best_order_per_employee_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the largest order per seller and month, breaking ties by lowest ``order_id``."""
    shop = ShopTables(spark, source_dir)
    orders = shop.order_rows(all_not_null(*_SALE_COLUMNS)).withColumn(
        "month_start", month_start("order_date")
    )
    top_orders = get_first_records(
        orders, ["emp_id", "month_start"], [desc("total_amount"), "order_id"]
    )
    return format_output(
        top_orders.join(shop.raw("employees"), "emp_id"),
        "emp_id",
        "month_start",
        "dept",
        "emp_name",
        "order_id",
        "order_date",
        "total_amount",
        "customer_id",
    )


def seller_confirmation_rates(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the fraction of each active employee's orders that are confirmed or delivered, or 0 if they have none.

    Employees hired in the last three years are flagged, since they are still building their customer base.
    """
    shop = ShopTables(spark, source_dir)
    confirmed_count = count_if(col("status").isin(*CONFIRMED_STATUSES))
    seller_stats = (
        shop.orders(all_not_null("emp_id"))
        .groupBy("emp_id")
        .agg(
            count("*").alias("orders"),
            confirmed_count.alias("firm_orders"),
            safe_divide(confirmed_count, count("*"), 2).alias("confirmation_rate"),
        )
    )
    is_recent_hire = is_true(
        col("hire_date") >= add_months(lit(as_of), -RECENT_HIRE_MONTHS)
    )
    active_employees = shop.raw("employees").filter(col("status") == "active")
    employee_details = active_employees.select(
        "emp_id", "emp_name", "dept", is_recent_hire.alias("is_recent_hire")
    )
    return format_output(employee_details.join(seller_stats, "emp_id", "left")).fillna(
        0
    )
