"""Analyst-facing views over the silver layer."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.frames import format_output
from tillhouse.operators.joins import enable_skew_join
from tillhouse.plans.shop import AS_OF, ShopTables
from tillhouse.views import View

ORDER_SUMMARY = View(
    "silver.v_order_summary",
    ["silver.orders", "silver.order_items", "silver.customers"],
    """
    SELECT o.order_id, o.order_date, o.status, o.total_amount, o.order_value_tier, o.is_cancelled,
           c.full_name AS customer_name, c.city AS customer_city, c.state AS customer_state,
           coalesce(i.item_count, 0) AS item_count
    FROM {orders} o
    LEFT JOIN (SELECT order_id, count(*) AS item_count FROM {order_items} GROUP BY order_id) i
           ON i.order_id = o.order_id
    LEFT JOIN {customers} c ON c.customer_id = o.customer_id
    """,
)

PRODUCT_STOCK = View(
    "silver.v_product_stock",
    ["silver.products", "silver.inventory"],
    """
    SELECT product_id, warehouse_id, product_name, category, brand, unit_price,
           stock_qty, reorder_level, is_low_stock, days_since_update
    FROM {products} LEFT JOIN {inventory} USING (product_id)
    """,
)

DAILY_ORDERS = View(
    "silver.v_daily_orders",
    ["silver.orders"],
    """
    SELECT order_date AS order_day,
           count(*) AS order_count,
           sum(total_amount) AS daily_revenue,
           try_divide(sum(total_amount), count(total_amount)) AS avg_order_value,
           count_if(is_cancelled) AS cancelled_count
    FROM {orders}
    GROUP BY order_date
    """,
)

TOP_ENDPOINTS = View(
    "silver.v_top_endpoints",
    ["silver.web_logs"],
    """
    SELECT endpoint,
           count(*) AS total_hits,
           count_if(status_code = 200) AS hits_200,
           count_if(status_code = 404) AS hits_404,
           count_if(status_code = 500) AS hits_500,
           count_if(status_code NOT IN (200, 301, 302)) AS error_hits,
           round(100BD * count_if(is_error) / count(*), 1) AS error_rate_pct,
           round(try_divide(sum(decimal(response_size)), count(response_size))) AS avg_response_bytes
    FROM {web_logs}
    GROUP BY endpoint
    """,
)

CANCELLED_ORDERS = View(
    "silver.v_cancelled_orders",
    ["silver.orders", "silver.customers"],
    """
    SELECT customer_id, full_name, cancelled_orders, lost_revenue, last_cancelled_on
    FROM (SELECT customer_id, count(*) AS cancelled_orders, sum(total_amount) AS lost_revenue,
                 max(order_date) AS last_cancelled_on
          FROM {orders} WHERE is_cancelled GROUP BY customer_id)
    LEFT JOIN {customers} USING (customer_id)
    """,
)

# Views created on every rebuild of the silver layer.
VIEWS = (ORDER_SUMMARY, PRODUCT_STOCK, TOP_ENDPOINTS, DAILY_ORDERS)


def order_summary_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each order with its line count and its customer's name and location (null if unmatched)."""
    shop = ShopTables(spark, source_dir)
    customers = enable_skew_join(shop.customers(), "customer_id")
    return format_output(
        ORDER_SUMMARY.register(
            spark,
            orders=shop.orders(),
            order_items=shop.order_items(),
            customers=customers,
        )
    )


def product_stock_view(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return every product with its current stock in each warehouse that has an inventory record for it."""
    shop = ShopTables(spark, source_dir, as_of)
    return format_output(
        PRODUCT_STOCK.register(
            spark, products=shop.products(), inventory=shop.inventory()
        )
    )


def daily_orders_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return daily order totals, including cancelled orders, with the cancellation count."""
    return format_output(
        DAILY_ORDERS.register(spark, orders=ShopTables(spark, source_dir).orders())
    )


def endpoint_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return hits, status code counts, error rate and average response size per web endpoint."""
    return format_output(
        TOP_ENDPOINTS.register(spark, web_logs=ShopTables(spark, source_dir).web_logs())
    )


def cancelled_orders_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the count, lost revenue and latest order date of each customer's cancelled orders."""
    shop = ShopTables(spark, source_dir)
    cancelled_orders = shop.orders(col("is_cancelled"))
    return format_output(
        CANCELLED_ORDERS.register(
            spark, orders=cancelled_orders, customers=shop.customers()
        )
    )
