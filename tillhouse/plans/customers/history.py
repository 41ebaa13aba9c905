"""SCD Type 2 customer history, built from successive exports of the customer master."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    isnotnull,
    isnull,
    struct,
    when,
)

from tillhouse.frames import format_output
from tillhouse.load import Load
from tillhouse.operators import ordered
from tillhouse.operators.dedup import deduplicate
from tillhouse.plans.silver.conform import clean_customers
from tillhouse.sources.tables import read_source
from tillhouse.storage import materialize, short_lived_results
from tillhouse.warehouse import Warehouse

TRACKED_FIELDS = ("email", "phone", "city", "state", "is_active")


def _build_versions(exports: DataFrame, all_small: bool) -> DataFrame:
    """Keep rows whose ``details`` differ from the customer's previous export, adding ``version_no`` and ``to_export``."""

    def apply_customer_window(
        df: DataFrame, **window_columns: ordered.SlicedWindowFunction
    ) -> DataFrame:
        df = df if all_small else materialize(df)
        return ordered.with_window_columns(
            df,
            window_columns,
            by=["customer_id"],
            order=["export_no"],
            all_small=all_small,
        )

    with_previous = apply_customer_window(
        deduplicate(exports, "customer_id", "export_no"),
        before=ordered.previous("details"),
    )
    changes = with_previous.filter(~col("details").eqNullSafe(col("before")))
    return apply_customer_window(
        changes, version_no=ordered.position(), to_export=ordered.following("export_no")
    )


def _field_name_if_changed(field: str) -> Column:
    return when(
        isnotnull("before") & ~col("details")[field].eqNullSafe(col("before")[field]),
        field,
    )


def customer_history(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the version history of each customer's contact details, with changed fields and validity ranges.

    A version is valid from ``from_export`` (inclusive) to ``to_export`` (exclusive).
    Overwrites ``silver.customer_history``.
    """
    exports = clean_customers(
        read_source(spark, source_dir, "raw_customers"), "export_no"
    )
    exports = exports.select(
        "customer_id", "export_no", struct(*TRACKED_FIELDS).alias("details")
    )
    with short_lived_results():
        history = ordered.apply_by_group_size(
            exports, ["customer_id"], _build_versions
        ).select(
            "customer_id",
            col("version_no").cast("int"),
            "details.*",
            col("export_no").alias("from_export"),
            "to_export",
            isnull("to_export").alias("is_current"),
            array_compact(array(*map(_field_name_if_changed, TRACKED_FIELDS))).alias(
                "changed_fields"
            ),
        )
        return format_output(Load(spark, warehouse).silver("customer_history", history))
