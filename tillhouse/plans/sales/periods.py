"""Revenue by time period, excluding cancelled orders.

Orders are aggregated by day or month first, so the unpartitioned windows here process at most one row per period.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    inline,
    lit,
    struct,
    trunc,
    unix_date,
    when,
)

from tillhouse.frames import format_output
from tillhouse.functions.dates import month_start, format_year_month
from tillhouse.functions.numbers import safe_divide
from tillhouse.load import Load
from tillhouse.operators.joins import join_dimension
from tillhouse.plans.shop import ShopTables, all_not_null, is_not_cancelled
from tillhouse.views import View
from tillhouse.warehouse import Warehouse

GRAINS = ("week", "month", "quarter", "year")

# DIV truncates the percentage to two decimal places, so rounding it to one is exact.
MONTHLY_GROWTH = View(
    "gold.v_mom_growth",
    ["gold.daily_sales"],
    """
    WITH months AS (
        SELECT trunc(order_day, 'month') AS month, sum(total_revenue) AS revenue
        FROM {daily_sales} WHERE order_day IS NOT NULL GROUP BY ALL
    ), paired AS (
        SELECT date_format(month, 'yyyy-MM') AS order_month, revenue,
               lag(revenue) OVER (ORDER BY month) AS prev_revenue
        FROM months
    ), compared AS (
        SELECT *, round(((revenue - prev_revenue) * 10000 DIV nullif(prev_revenue, 0)) * 0.01, 1) AS growth_pct
        FROM paired
    )
    SELECT *, CASE sign(growth_pct) WHEN 1 THEN '↑ growth' WHEN -1 THEN '↓ decline' WHEN 0 THEN '→ flat' END
              AS trend
    FROM compared
    """,
)


def _revenue_and_orders() -> list[Column]:
    return [
        F.sum("total_amount").alias("total_revenue"),
        count("*").alias("order_count"),
    ]


def summarise_days(orders: DataFrame) -> DataFrame:
    """Aggregate orders by day, with a 7-day rolling revenue sum and average that ignore days without orders."""
    daily_totals = orders.groupBy(col("order_date").alias("order_day")).agg(
        *_revenue_and_orders(), count_distinct("customer_id").alias("unique_customers")
    )
    return with_rolling_7day_revenue(
        daily_totals.withColumn(
            "avg_order_value", safe_divide("total_revenue", "order_count", 2)
        )
    )


def with_rolling_7day_revenue(daily_totals: DataFrame) -> DataFrame:
    rolling_window = Window.orderBy(unix_date("order_day")).rangeBetween(
        -6, Window.currentRow
    )
    dated_revenue = when(all_not_null("order_day"), col("total_revenue"))
    rolling_sum = F.sum(dated_revenue).over(rolling_window)
    rolling_avg = safe_divide(rolling_sum, count(dated_revenue).over(rolling_window), 2)
    return daily_totals.withColumns(
        {"revenue_7day_sum": rolling_sum, "revenue_7day_rolling_avg": rolling_avg}
    )


def summarise_months_by_state(orders: DataFrame, customers: DataFrame) -> DataFrame:
    orders_with_state = join_dimension(
        orders, customers.select("customer_id", "state"), "customer_id", "left"
    )
    grouped_orders = orders_with_state.groupBy(
        month_start("order_date").alias("order_month"), "state"
    )
    return grouped_orders.agg(*_revenue_and_orders()).withColumn(
        "order_month", format_year_month("order_month")
    )


def daily_sales(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build daily revenue, order and unique customer totals, with a 7-day rolling revenue sum and average."""
    daily_totals = summarise_days(
        ShopTables(spark, source_dir).orders(is_not_cancelled())
    )
    return format_output(Load(spark, warehouse).gold("daily_sales", daily_totals))


def period_sales(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build revenue and order totals by week (starting Monday), month, quarter and year."""
    orders = ShopTables(spark, source_dir).orders(
        is_not_cancelled(), all_not_null("order_date")
    )
    period_starts = [
        struct(
            lit(grain).alias("grain"), trunc("order_date", grain).alias("period_start")
        )
        for grain in GRAINS
    ]
    period_totals = (
        orders.groupBy("order_date")
        .agg(*_revenue_and_orders())
        .select("*", inline(array(*period_starts)))
        .groupBy("grain", "period_start")
        .agg(
            F.sum("total_revenue").alias("total_revenue"),
            F.sum("order_count").alias("order_count"),
        )
        .withColumn("avg_order_value", safe_divide("total_revenue", "order_count", 2))
    )
    return format_output(Load(spark, warehouse).gold("period_sales", period_totals))


def monthly_sales_by_state(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build revenue and order totals by month and customer state, grouping unknown states under null."""
    shop = ShopTables(spark, source_dir)
    monthly_totals = summarise_months_by_state(
        shop.orders(is_not_cancelled()), shop.customers()
    )
    return format_output(
        Load(spark, warehouse).gold("monthly_sales_by_state", monthly_totals)
    )


def monthly_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each month's revenue growth and trend label, relative to the previous month with orders."""
    daily_totals = summarise_days(
        ShopTables(spark, source_dir).orders(
            is_not_cancelled(), all_not_null("order_date")
        )
    )
    return format_output(MONTHLY_GROWTH.register(spark, daily_sales=daily_totals))
