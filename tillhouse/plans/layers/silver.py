"""The silver layer: nine conformed tables and four views, rebuilt from bronze."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, isnull

from tillhouse.load import Load
from tillhouse.plans.layers.audit import audit_layer
from tillhouse.plans.layers.bronze import load_bronze
from tillhouse.plans.silver import conform
from tillhouse.plans.silver.order_table import write_orders, upsert_orders
from tillhouse.plans.silver.views import VIEWS
from tillhouse.session import run_concurrently
from tillhouse.storage import short_lived_results
from tillhouse.warehouse import Warehouse


def rebuild_orders(load: Load) -> None:
    """Replace ``silver.orders`` by the history in bronze, with the changes appended there since."""
    bronze_orders = load.warehouse.read("bronze.orders")
    write_orders(
        load,
        conform.orders(bronze_orders.filter(isnull("change_id")).drop("change_id")),
    )
    changes = bronze_orders.filter(isnotnull("change_id"))
    if not changes.isEmpty():
        upsert_orders(load, changes)


def build_silver(load: Load, as_of: date = conform.AS_OF) -> DataFrame:
    """Rebuild silver from the stored bronze tables and return the row count of each table and view."""
    warehouse = load.warehouse
    transforms = {
        "customers": conform.customers,
        "order_items": conform.placed_order_items,
        "products": conform.products,
        "inventory": partial(conform.inventory, as_of=as_of),
        "store_locations": conform.store_locations,
        "web_logs": conform.web_logs,
        "weather_file": conform.weather_file,
        "weather_live": conform.weather_live,
    }
    # Resolve all bronze tables first so that a missing table fails the run before silver is dropped.
    bronze_tables = {
        name: warehouse.read(f"bronze.{name}") for name in ("orders", *transforms)
    }

    def rebuild_table(name: str) -> None:
        with short_lived_results():
            load.silver(name, transforms[name](bronze_tables[name]))

    warehouse.drop_layer("silver")
    run_concurrently(
        load.spark,
        partial(rebuild_orders, load),
        *[partial(rebuild_table, name) for name in transforms],
    )
    for view in VIEWS:
        view.store(warehouse)
    return audit_layer(
        warehouse, [f"silver.{name}" for name in bronze_tables], VIEWS
    ).drop("control_total")


def silver_build(
    spark: SparkSession,
    source_dir: str,
    warehouse: Warehouse | None = None,
    as_of: date = conform.AS_OF,
) -> DataFrame:
    """Ingest all sources into bronze, rebuild the whole silver layer, and return its row counts."""
    load = Load(spark, warehouse)
    load_bronze(load, source_dir)
    return build_silver(load, as_of)
