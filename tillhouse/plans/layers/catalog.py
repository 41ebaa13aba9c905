"""Register an existing warehouse in a new Spark session's catalog."""

from tillhouse.plans.layers import gold
from tillhouse.plans.silver import views
from tillhouse.warehouse import LAYERS, Warehouse


def register_catalog(warehouse: Warehouse) -> None:
    """Register every stored table, and every view whose base tables exist, so they can be queried with SQL.

    A metastore persists both across sessions, but Spark's default in-memory catalog does not.
    """
    for layer in LAYERS:
        warehouse.namespace(layer)
    for view in (*views.VIEWS, views.CANCELLED_ORDERS, *gold.VIEWS):
        if all(map(warehouse.exists, view.tables)) and not warehouse.exists(view.name):
            view.store(warehouse)
