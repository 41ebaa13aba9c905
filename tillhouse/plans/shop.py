"""The shop's core tables, conformed on the fly from the raw sources."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.operators.dedup import deduplicate
from tillhouse.operators.joins import join_dimension
from tillhouse.plans.silver import conform
from tillhouse.plans.silver.conform import AS_OF
from tillhouse.sources.logs import parse_access_log
from tillhouse.sources.tables import read_for_parsing, read_source

# Order statuses that count as confirmed sales.
CONFIRMED_STATUSES = ("delivered", "confirmed")


@dataclass(frozen=True)
class ShopTables:
    """Lazy access to cleaned, deduplicated tables. A job reads only the tables and columns it uses."""

    spark: SparkSession
    source_dir: str
    as_of: date = AS_OF

    def raw(self, name: str) -> DataFrame:
        return read_source(self.spark, self.source_dir, name)

    def customers(self) -> DataFrame:
        return conform.customers(self.raw("raw_customers"))

    def customer_ids(self) -> DataFrame:
        return self.raw("raw_customers").select("customer_id").distinct()

    def products(self) -> DataFrame:
        return conform.products(self.raw("raw_products"))

    def inventory(self) -> DataFrame:
        return conform.inventory(self.raw("raw_inventory"), self.as_of)

    def web_logs(self) -> DataFrame:
        return conform.web_logs(
            parse_access_log(
                read_for_parsing(self.spark, self.source_dir, "access_log")
            )
        )

    def order_rows(self, *conditions: Column) -> DataFrame:
        """Return orders matching all conditions without deduplicating, to avoid a shuffle when duplicates are harmless."""
        df = conform.clean_orders(self.raw("raw_orders"))
        for condition in conditions:
            df = df.filter(condition)
        return df

    def orders(self, *conditions: Column) -> DataFrame:
        """Return orders matching all conditions. Filters are applied at the scan, before deduplication."""
        return deduplicate(self.order_rows(*conditions), "order_id")

    def order_changes(self) -> DataFrame:
        """Return order inserts and updates from the incoming batches, deduplicated by ``change_id``."""
        return deduplicate(self.raw("order_batches"), "change_id")

    def order_items(self) -> DataFrame:
        """Return all order lines with their ``line_total``, including lines with no matching order."""
        return conform.order_items(self.raw("raw_order_items"))

    def sold_lines(self, *conditions: Column) -> DataFrame:
        """Return the lines of orders matching all conditions, with ``line_total`` and the order's columns."""
        return join_order_lines(self.orders(*conditions), self.raw("raw_order_items"))

    def category_lines(self, orders: DataFrame) -> DataFrame:
        """Return the given orders' lines for catalogued products, with ``category``, still partitioned by order."""
        return join_order_lines(
            orders, with_category(self.raw("raw_order_items"), self.products())
        )


def join_order_lines(orders: DataFrame, raw_lines: DataFrame) -> DataFrame:
    """Join lines to their orders, deduplicate them and add ``line_total``.

    The join already co-locates duplicate lines, so deduplicating afterwards shuffles the largest
    table once instead of twice.
    """
    return conform.with_line_totals(
        deduplicate(
            join_dimension(raw_lines, orders, "order_id"), "order_id", "item_id"
        )
    )


def is_not_cancelled() -> Column:
    return ~col("is_cancelled")


def all_not_null(*columns: str) -> Column:
    """Return a predicate that is true when all the columns are non-null."""
    first, *rest = columns
    return (
        col(first).isNotNull() & all_not_null(*rest) if rest else col(first).isNotNull()
    )


def with_category(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Add each row's product ``category``, dropping rows with no matching product."""
    return join_dimension(
        lines, products.select("product_id", "category"), "product_id"
    )
