"""Recency, frequency and monetary value (RFM) segmentation of buyers, based on non-cancelled orders."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    get,
    greatest,
    inline,
    least,
    lit,
    log1p,
    percentile_approx,
    posexplode,
    sort_array,
    struct,
    when,
)

from tillhouse.frames import format_output
from tillhouse.functions.dates import days_before
from tillhouse.functions.numbers import rounded_mean
from tillhouse.load import Load
from tillhouse.operators.clusters import (
    fit_centroids,
    nearest_centroid,
    standardise_features,
)
from tillhouse.operators.quantiles import with_ntiles
from tillhouse.plans.shop import AS_OF, ShopTables, all_not_null, is_not_cancelled
from tillhouse.storage import materialize
from tillhouse.warehouse import Warehouse

RFM_METRICS = ("recency_days", "frequency", "monetary")
QUARTILES = (25, 50, 75)

# Minimum total score for each segment, highest first. Buyers below every threshold are labelled "Lost".
SEGMENT_THRESHOLDS = {"Champion": 10, "Loyal": 7, "At Risk": 4}
NEW_CUSTOMER_DAYS = 60


def compute_rfm_metrics(orders: DataFrame, as_of: date) -> DataFrame:
    """Compute RFM metrics for every customer ID in ``orders``, including IDs missing from the customer master."""
    return (
        orders.filter(all_not_null("customer_id"))
        .groupBy("customer_id")
        .agg(
            days_before(as_of, F.max("order_date")).alias("recency_days"),
            count("*").alias("frequency"),
            F.sum("total_amount").alias("monetary"),
        )
    )


def score_buyers(buyers: DataFrame) -> DataFrame:
    """Add an exact quartile score from 1 (worst) to 4 (best) for each RFM metric, and the total score."""
    score_columns = dict(
        zip(("r_score", "f_score", "m_score"), RFM_METRICS, strict=True)
    )
    return (
        with_ntiles(materialize(buyers), score_columns, key="customer_id", count=4)
        .withColumn("r_score", 5 - col("r_score"))
        .withColumn("rfm_score", col("r_score") + col("f_score") + col("m_score"))
    )


def segment_buyers(buyers: DataFrame, customers: DataFrame) -> DataFrame:
    """Score buyers, assign segments from the individual RFM scores, and join customer name and state."""
    r_score = col("r_score")
    f_score = col("f_score")
    is_high_value = least(f_score, "m_score") >= 3
    segment = (
        when(is_high_value, when(r_score == 4, "Champion").otherwise("Loyal"))
        .when((r_score <= 2) & (f_score >= 2), "At Risk")
        .otherwise("Lost")
    )
    segmented = score_buyers(buyers).withColumn("segment", segment)
    return segmented.join(
        customers.select("customer_id", "full_name", "state"), "customer_id", "left"
    )


def summarise_segments(segmented: DataFrame) -> DataFrame:
    return segmented.groupBy("segment").agg(
        count("*").alias("customers"),
        rounded_mean("monetary", 2).alias("avg_spend"),
        rounded_mean("recency_days", 1).alias("avg_recency_days"),
    )


def _read_rfm_metrics(shop: ShopTables) -> DataFrame:
    return compute_rfm_metrics(
        shop.orders(is_not_cancelled(), all_not_null("customer_id")), shop.as_of
    )


def customer_rfm_segments(
    spark: SparkSession,
    source_dir: str,
    warehouse: Warehouse | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Compute and store each buyer's RFM scores and segment: Champion, Loyal, At Risk or Lost."""
    shop = ShopTables(spark, source_dir, as_of)
    load = Load(spark, warehouse)
    segments = load.gold(
        "customer_rfm_segments",
        segment_buyers(_read_rfm_metrics(shop), shop.customers()),
    )
    load.report("rfm_segments", summarise_segments(segments))
    return format_output(segments)


def rfm_score_segment_summary(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Summarise size, spend and recency of segments based on total RFM score; recent signups form their own segment."""
    shop = ShopTables(spark, source_dir, as_of)
    new_customers = shop.customers().filter(
        days_before(as_of, "signup_date").between(0, NEW_CUSTOMER_DAYS)
    )
    scored = score_buyers(_read_rfm_metrics(shop)).join(
        new_customers.select("customer_id", lit("New Customer").alias("segment")),
        "customer_id",
        "left",
    )
    segment_rules = [
        when(col("rfm_score") >= min_score, name)
        for name, min_score in SEGMENT_THRESHOLDS.items()
    ]
    segmented = scored.withColumn(
        "segment", coalesce("segment", *segment_rules, lit("Lost"))
    )
    return format_output(summarise_segments(segmented))


def approx_rfm_cut_points(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Estimate the quartile boundaries of each RFM metric, with a rank error of at most 1/10,000."""
    probabilities = [quartile / 100 for quartile in QUARTILES]
    sketches = [
        struct(
            lit(metric).alias("metric"),
            count(metric).alias("customers"),
            percentile_approx(col(metric).cast("double"), probabilities, 10_000).alias(
                "cuts"
            ),
        )
        for metric in RFM_METRICS
    ]
    return (
        _read_rfm_metrics(ShopTables(spark, source_dir, as_of))
        .agg(array(*sketches).alias("sketches"))
        .select(inline("sketches"))
        .select("*", posexplode(lit(list(QUARTILES))).alias("index", "percentile"))
        .select(
            "metric",
            "percentile",
            "customers",
            get("cuts", col("index")).alias("cut_value"),
        )
    )


def rfm_clusters(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF, clusters: int = 4
) -> DataFrame:
    """Cluster buyers with k-means on log-transformed RFM metrics, numbering clusters by ascending spend."""
    buyers = materialize(
        _read_rfm_metrics(ShopTables(spark, source_dir, as_of)).filter(
            all_not_null(*RFM_METRICS)
        )
    )
    log_metrics = {
        f"log_{metric}": log1p(greatest(metric, lit(0))) for metric in RFM_METRICS
    }
    features = list(log_metrics)
    scaled = standardise_features(buyers.withColumns(log_metrics), features)
    clustered = scaled.withColumn(
        "centre", nearest_centroid(features, fit_centroids(scaled, features, clusters))
    )
    clusters_by_spend = (
        clustered.groupBy("centre")
        .agg(avg("log_monetary").alias("spend"))
        .agg(sort_array(collect_list(struct("spend", "centre")))["centre"])
    )
    numbered = clustered.withColumn(
        "cluster_no",
        array_position(clusters_by_spend.scalar(), col("centre")).cast("int"),
    )
    return format_output(numbered, "customer_id", *RFM_METRICS, "cluster_no")
