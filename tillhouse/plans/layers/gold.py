"""The gold layer: seven business tables and two views, rebuilt from silver."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.load import Load
from tillhouse.plans.customers.cohorts import ACQUISITION_COHORT
from tillhouse.plans.customers.rfm import compute_rfm_metrics, segment_buyers
from tillhouse.plans.customers.value import rank_customers
from tillhouse.plans.layers.audit import audit_layer
from tillhouse.plans.products.categories import summarise_categories
from tillhouse.plans.products.revenue import (
    summarise_product_months,
    summarise_products,
    aggregate_monthly_product_sales,
)
from tillhouse.plans.sales.periods import (
    MONTHLY_GROWTH,
    summarise_days,
    summarise_months_by_state,
)
from tillhouse.plans.shop import AS_OF, ShopTables, is_not_cancelled
from tillhouse.plans.silver.conform import placed_order_items
from tillhouse.plans.silver.order_table import read_orders, write_orders
from tillhouse.session import run_concurrently
from tillhouse.storage import ScratchDirectory, short_lived_results
from tillhouse.warehouse import Warehouse

VIEWS = (MONTHLY_GROWTH, ACQUISITION_COHORT)

# Revenue column names used across the gold tables and views.
REVENUE_COLUMNS = ("total_revenue", "monetary", "monthly_revenue", "revenue")


def build_gold(load: Load, as_of: date = AS_OF) -> DataFrame:
    """Rebuild gold from the stored silver tables and return the row count and revenue of each table and view."""
    warehouse = load.warehouse
    customers = warehouse.read("silver.customers")
    products = warehouse.read("silver.products")
    orders = read_orders(warehouse).filter(is_not_cancelled())
    items = warehouse.read("silver.order_items")
    order_lines = items.join(orders.select("order_id", "order_date"), "order_id")
    table_builders = {
        "daily_sales": lambda: summarise_days(orders),
        "monthly_sales_by_state": lambda: summarise_months_by_state(orders, customers),
        "customer_rfm_segments": lambda: segment_buyers(
            compute_rfm_metrics(orders, as_of), customers
        ),
        "top_customers": lambda: rank_customers(orders, customers),
        "category_revenue": lambda: summarise_categories(items, products),
    }
    product_builders = {
        "product_revenue": summarise_products,
        "product_revenue_monthly": summarise_product_months,
    }

    def rebuild_table(name: str) -> None:
        with short_lived_results():
            load.gold(name, table_builders[name]())

    def rebuild_product_tables() -> None:
        """Rebuild both product tables from a single join of order lines to orders."""
        with ScratchDirectory(load.spark) as scratch:
            monthly_sales = scratch.store(aggregate_monthly_product_sales(order_lines))
            for name, summarise in product_builders.items():
                load.gold(name, summarise(monthly_sales))

    run_concurrently(
        load.spark,
        rebuild_product_tables,
        *[partial(rebuild_table, name) for name in table_builders],
    )
    for view in VIEWS:
        view.store(warehouse)
    return audit_layer(
        warehouse,
        [f"gold.{name}" for name in table_builders | product_builders],
        VIEWS,
        REVENUE_COLUMNS,
    )


def gold_build(
    spark: SparkSession,
    source_dir: str,
    warehouse: Warehouse | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Write the four core silver tables, rebuild the whole gold layer from them, and audit it."""
    shop = ShopTables(spark, source_dir)
    load = Load(spark, warehouse)
    run_concurrently(
        spark,
        lambda: load.silver("customers", shop.customers()),
        lambda: write_orders(load, shop.orders()),
        lambda: load.silver(
            "order_items", placed_order_items(shop.raw("raw_order_items"))
        ),
        lambda: load.silver("products", shop.products()),
    )
    return build_gold(load, as_of)
