"""Post-build row counts and control totals for a warehouse layer."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tillhouse.frames import union_all
from tillhouse.views import View
from tillhouse.warehouse import Warehouse, get_unqualified_name


def audit_layer(
    warehouse: Warehouse,
    tables: Iterable[str],
    views: Iterable[View],
    control_columns: Sequence[str] = (),
) -> DataFrame:
    """Return each table's or view's row count and ``control_total``, the sum of the first control column it has."""
    object_types = dict.fromkeys(tables, "table") | {
        view.name: "view" for view in views
    }

    def audit_object(name: str) -> DataFrame:
        df = warehouse.read(name)
        control_col = next(
            (col(column) for column in control_columns if column in df.columns),
            lit(None),
        )
        return df.agg(
            lit(get_unqualified_name(name)).alias("object_name"),
            lit(object_types[name]).alias("object_type"),
            count("*").alias("row_count"),
            F.sum(control_col).cast("double").alias("control_total"),
        )

    return union_all(map(audit_object, object_types))
