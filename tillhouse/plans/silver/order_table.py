"""``silver.orders``: stored whole once, then kept current by upserts."""

import uuid
from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat_ws,
    expr,
    first,
    isnotnull,
    isnull,
    lit,
    spark_partition_id,
    struct,
    when,
)

from tillhouse.functions.dates import format_year_month
from tillhouse.load import Load
from tillhouse.plans.silver import conform
from tillhouse.storage import ScratchDirectory
from tillhouse.warehouse import Warehouse

TABLE = "silver.orders"

# Partition columns: the month under which an order was first stored, and a sub-partition of roughly
# one file. Both are immutable, so rows never move between partitions.
MONTH, PART = "stored_month", "stored_part"
PARTITION_COLUMNS = (MONTH, PART)
# Immutable columns come from an order's first record; mutable columns are overwritten by each later change.
IMMUTABLE_COLUMNS = ("customer_id", "order_date", "payment_method", "shipping_city")
MUTABLE_COLUMNS = ("status", "total_amount")
# The sequence key that orders changes, and the columns that store it for an order's first and last change.
SEQUENCE_COLUMNS = ("batch_no", "change_id")
FIRST, LAST = (
    [f"{prefix}_{name}" for name in SEQUENCE_COLUMNS] for prefix in ("first", "last")
)

# Partitions with at most this many rows per changed order are shuffled. The rest use a broadcast join.
SHUFFLED_ROWS_PER_CHANGE = 10
# Maximum changes per broadcast. Larger change sets use several broadcasts over disjoint groups of partitions.
MAX_BROADCAST_CHANGES = 250_000


def _assign_new_partitions(rows: DataFrame, order_date: str) -> DataFrame:
    """Assign rows to months, and rebalance each month into new sub-partitions of Spark's advisory partition size."""
    rebalanced_rows = rows.withColumn(
        MONTH, coalesce(format_year_month(order_date), lit("unknown"))
    ).hint("rebalance", MONTH)
    write_id = lit(f"w{uuid.uuid4().hex[:12]}")
    return rebalanced_rows.withColumn(
        PART, concat_ws("_", write_id, MONTH, spark_partition_id())
    )


def write_orders(load: Load, orders: DataFrame) -> DataFrame:
    """Overwrite the table with conformed ``orders``.

    ``first_change_id`` tracks the change that created an order, and ``last_change_id`` the latest
    change applied to it. Both are null for historical orders that have never changed.
    """
    # Recompute derived columns last so that Spark can prune them from all upstream shuffles.
    partitioned_orders = conform.clean_orders(
        _assign_new_partitions(orders, "order_date")
    )
    initial_orders = partitioned_orders.withColumns(
        dict.fromkeys(FIRST + LAST, lit(None).cast("bigint"))
    )
    return load.silver("orders", initial_orders, PARTITION_COLUMNS)


def read_orders(warehouse: Warehouse) -> DataFrame:
    """Read the table, first completing any upsert that was interrupted while replacing partitions."""
    warehouse.finish_replacement(TABLE, PARTITION_COLUMNS)
    return warehouse.read(TABLE)


def upsert_orders(load: Load, changes: DataFrame, by_batch: bool = False) -> None:
    """Upsert order changes, sequenced by ``change_id``, or by ``(batch_no, change_id)`` if ``by_batch`` is set.

    New orders go into new partitions. Existing partitions are rewritten only if they contain a changed order.
    The upsert is idempotent, and the result is the same if changes arrive out of order or across several
    calls. Rows that are already up to date are left unchanged, including their load timestamp.
    """
    warehouse = load.warehouse
    target = read_orders(warehouse)
    changes = changes.withColumn(
        "batch_no", (col("batch_no") if by_batch else lit(None)).cast("bigint")
    )

    def build_output_rows(rows: DataFrame) -> DataFrame:
        return _apply_changes(rows, load.started_at).select(*target.columns)

    with ScratchDirectory(load.spark) as scratch:
        pending_changes = scratch.store(_get_pending_changes(target, changes))
        # Safe to collect: the result is bounded by the table's partition list, which the driver already holds.
        change_counts = dict(pending_changes.groupBy(PART).count().collect())
        if not change_counts:
            return
        change_counts.pop(None, None)
        shuffled_partitions, broadcast_groups = _split_by_join_strategy(
            target, change_counts
        )
        new_orders = _assign_new_partitions(
            pending_changes.filter(isnull(PART)), "creating.order_date"
        )
        rows = _join_pending_changes(
            target, pending_changes, shuffled_partitions
        ).unionByName(new_orders, allowMissingColumns=True)
        broadcast_results = (
            build_output_rows(
                _parts_with_few_changes(target, pending_changes, partitions)
            )
            for partitions in broadcast_groups
        )
        warehouse.replace_partitions(
            TABLE, build_output_rows(rows), PARTITION_COLUMNS, broadcast_results
        )


def _get_pending_changes(target: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each order's unapplied changes: a ``creating`` change, an ``updating`` change, or both.

    Only an order's earliest and latest changes affect the result. New orders have null partition columns.
    """
    change_bounds = (
        changes.filter(isnotnull("order_id"))
        .groupBy("order_id")
        .agg(
            F.min(struct(*SEQUENCE_COLUMNS, *IMMUTABLE_COLUMNS)).alias("earliest"),
            F.max(struct(*SEQUENCE_COLUMNS, *MUTABLE_COLUMNS)).alias("latest"),
        )
    )
    # The full table scan reads only these columns, and the semi-join lets Spark broadcast a small batch.
    matched_orders = target.select("order_id", *PARTITION_COLUMNS, *FIRST, *LAST).join(
        change_bounds, "order_id", "semi"
    )
    earliest_seq, latest_seq = (
        array(*[col(change_column)[name] for name in SEQUENCE_COLUMNS])
        for change_column in ("earliest", "latest")
    )
    # Nulls sort first in array comparisons, so historical orders precede every change.
    needs_create = isnull(PART) | (earliest_seq < array(*FIRST))
    needs_update = latest_seq > array(*LAST)
    return (
        change_bounds.join(matched_orders, "order_id", "left")
        .filter(needs_create | needs_update)
        .withColumns(
            {
                "creating": when(needs_create, col("earliest")),
                "updating": when(needs_update, col("latest")),
            }
        )
        .select("order_id", *PARTITION_COLUMNS, "creating", "updating")
    )


def _is_in_partitions(partitions: Sequence[str]) -> Column:
    return expr(f"{PART} IN ({', '.join(map(repr, partitions)) or 'NULL'})")


def _split_by_join_strategy(
    target: DataFrame, change_counts: Mapping[str, int]
) -> tuple[list[str], list[list[str]]]:
    """Split changed partitions into those to shuffle and groups whose changes fit in a single broadcast."""
    row_counts = dict(
        target.filter(_is_in_partitions(list(change_counts)))
        .groupBy(PART)
        .count()
        .collect()
    )
    shuffled_partitions = []
    broadcast_groups = []
    remaining_capacity = 0
    for partition, change_count in sorted(change_counts.items()):
        if (
            change_count > MAX_BROADCAST_CHANGES
            or row_counts[partition] <= change_count * SHUFFLED_ROWS_PER_CHANGE
        ):
            shuffled_partitions.append(partition)
            continue
        if change_count > remaining_capacity:
            broadcast_groups.append([])
            remaining_capacity = MAX_BROADCAST_CHANGES
        broadcast_groups[-1].append(partition)
        remaining_capacity -= change_count
    return shuffled_partitions, broadcast_groups


def _parts_with_few_changes(
    target: DataFrame, pending_changes: DataFrame, partitions: Sequence[str]
) -> DataFrame:
    """Broadcast-join pending changes to the target rows in ``partitions``, without shuffling those rows."""
    changes = pending_changes.filter(_is_in_partitions(partitions)).select(
        "order_id", "creating", "updating"
    )
    return target.filter(_is_in_partitions(partitions)).join(
        broadcast(changes), "order_id", "left"
    )


def _join_pending_changes(
    target: DataFrame, pending_changes: DataFrame, partitions: Sequence[str]
) -> DataFrame:
    """Attach pending changes to the target rows in ``partitions``, keeping each table partition in one task.

    Uses a union and a window to match changes within their order's partition. A join would shuffle
    by ``order_id`` and need a second shuffle to regroup the rows by table partition.
    """
    combined_rows = target.withColumn("is_stored", lit(True)).unionByName(
        pending_changes, allowMissingColumns=True
    )
    order_window = Window.partitionBy(PART, "order_id")
    change_columns = {
        name: first(name, ignorenulls=True).over(order_window)
        for name in ("creating", "updating")
    }
    repartitioned_rows = combined_rows.filter(
        _is_in_partitions(partitions)
    ).repartition(max(len(partitions), 1), PART)
    return (
        repartitioned_rows.withColumns(change_columns)
        .filter("is_stored")
        .drop("is_stored")
    )


def _apply_changes(rows: DataFrame, loaded_at: datetime) -> DataFrame:
    """Apply any pending changes to each row."""

    def build_assignments(
        change_column: str,
        value_columns: Sequence[str],
        tracking_columns: Sequence[str],
    ) -> dict[str, Column]:
        return {
            name: when(isnull(change_column), col(name)).otherwise(
                col(change_column)[field]
            )
            for name, field in zip(
                [*tracking_columns, *value_columns],
                [*SEQUENCE_COLUMNS, *value_columns],
                strict=True,
            )
        }

    is_unchanged = isnull("creating") & isnull("updating")
    assignments = {
        **build_assignments("creating", IMMUTABLE_COLUMNS, FIRST),
        **build_assignments("updating", MUTABLE_COLUMNS, LAST),
        "_silver_loaded_at": when(is_unchanged, col("_silver_loaded_at")).otherwise(
            lit(loaded_at)
        ),
    }
    return conform.clean_orders(rows.withColumns(assignments))
