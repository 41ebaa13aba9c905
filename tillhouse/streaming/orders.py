"""Keeping ``silver.orders`` current."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.load import Load
from tillhouse.operators.dedup import deduplicate
from tillhouse.plans.incremental.orders import BRONZE_TABLE, append_missing
from tillhouse.plans.silver.order_table import upsert_orders
from tillhouse.streaming.inbox import FileStreamSource
from tillhouse.warehouse import Warehouse


def follow_order_changes(
    warehouse: Warehouse, inbox: FileStreamSource
) -> StreamingQuery:
    """Upsert arriving order changes into the existing ``silver.orders``.

    The table itself knows which changes each order reflects, so the stream needs no state to cope
    with changes that come late, twice or out of order. If there is a ``bronze.orders``, the changes
    are also appended there, so that a rebuild of silver keeps them.
    """

    def write_batch(changes: DataFrame, batch_id: int) -> None:
        load = Load(warehouse.spark, warehouse)
        if warehouse.exists(BRONZE_TABLE):
            append_missing(load, deduplicate(changes, "change_id"))
        upsert_orders(load, changes)

    return inbox.start(
        warehouse,
        "order_changes",
        inbox.read(warehouse.spark, "order_batches"),
        "append",
        write_batch,
    )
