"""Product catalogue reports: unsold products, low stock and product labels."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    element_at,
    explode,
    format_number,
    lit,
    lpad,
    map_from_arrays,
    reverse,
    right,
    size,
    sort_array,
    struct,
    when,
)

from tillhouse.frames import format_output
from tillhouse.functions import text
from tillhouse.operators.dedup import deduplicate
from tillhouse.operators.joins import join_dimension
from tillhouse.plans.shop import AS_OF, ShopTables
from tillhouse.sources.tables import read_source

SHORT_CODE_LENGTH = 4


def products_never_ordered(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return products with no order lines. A product on a cancelled order still counts as ordered."""
    shop = ShopTables(spark, source_dir)
    ordered_product_ids = shop.raw("raw_order_items").select("product_id").distinct()
    unsold_products = shop.products().join(
        ordered_product_ids, "product_id", "left_anti"
    )
    return format_output(
        unsold_products, "product_id", "product_name", "category", "unit_price"
    )


def low_stock_products(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return catalogued products whose latest stock quantity in a warehouse is at or below the reorder level."""
    shop = ShopTables(spark, source_dir, as_of)
    return join_dimension(
        shop.inventory().filter("is_low_stock"), shop.products(), "product_id"
    ).select(
        "product_id",
        "warehouse_id",
        "product_name",
        "stock_qty",
        "reorder_level",
        "days_since_update",
    )


def product_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each product's name variants, codes and formatted price for shelf labels and lookups."""
    name = col("product_name")
    products = ShopTables(spark, source_dir).products()
    return products.select(
        "product_id",
        text.sentence_case(name).alias("sentence_name"),
        text.swap_ascii_case(name).alias("swapped_name"),
        text.replace_first(name, " ", ": ").alias("headed_name"),
        text.count_occurrences(name, lit(" ")).alias("space_count"),
        text.first_unique_char(name).alias("first_unique_char"),
        lpad(right("product_id", lit(SHORT_CODE_LENGTH)), SHORT_CODE_LENGTH, "0").alias(
            "short_code"
        ),
        reverse("product_id").alias("reversed_id"),
        format_number("unit_price", 2).alias("price_text"),
    )


def category_tag_counts(
    spark: SparkSession, source_dir: str, min_products: int = 2, top_n: int = 3
) -> DataFrame:
    """Return each category's tag counts and top tags, ignoring tags on fewer than ``min_products`` products."""
    products = deduplicate(read_source(spark, source_dir, "raw_products"), "product_id")
    tags = array_distinct(text.clean_string_array("tags", text.trim_lower))
    # Append a null sentinel tag to every product; its count gives the number of products in the category.
    tags_with_sentinel = array_append(coalesce(tags, array()), lit(None))
    tag_counts = (
        products.select(
            text.trim_upper("category").alias("category"),
            explode(tags_with_sentinel).alias("tag"),
        )
        .groupBy("category", "tag")
        .count()
    )
    tag, count = col("tag"), col("count")
    is_shared = tag.isNotNull() & (count >= min_products)
    categories = tag_counts.groupBy("category").agg(
        F.max(when(tag.isNull(), count)).alias("products"),
        sort_array(collect_list(when(is_shared, struct(-count, tag, count)))).alias(
            "shared"
        ),
    )
    return categories.select(
        "category",
        "products",
        map_from_arrays("shared.tag", "shared.count").alias("tag_counts"),
        F.slice("shared.tag", 1, top_n).alias("top_tags"),
    )


def product_name_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Map each lowercased product name to its highest product ID and list any other IDs with that name."""
    names = (
        ShopTables(spark, source_dir)
        .raw("raw_products")
        .withColumn("name_key", text.trim_lower("product_name"))
    )
    sorted_ids = sort_array(collect_set("product_id")).alias("ids")
    ids_by_name = (
        names.filter(col("name_key") != "").groupBy("name_key").agg(sorted_ids)
    )
    other_ids = F.slice("ids", 1, size("ids") - 1)
    return ids_by_name.select(
        "name_key",
        element_at("ids", -1).alias("product_id"),
        other_ids.alias("hidden_ids"),
    )
