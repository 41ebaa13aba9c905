"""SQL views that can be defined over warehouse tables or DataFrames."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillhouse.warehouse import Warehouse, get_unqualified_name


@dataclass(frozen=True)
class View:
    """A Spark SQL ``query`` that names each of its ``tables`` in braces: ``silver.orders`` is ``{orders}``."""

    name: str
    tables: Sequence[str]
    query: str

    def store(self, warehouse: Warehouse) -> DataFrame:
        """Create or replace the view over the warehouse's tables and return it as a DataFrame."""
        qualified_names = {
            get_unqualified_name(table): warehouse.sql_name(table)
            for table in self.tables
        }
        return warehouse.define_view(self.name, self.query.format(**qualified_names))

    def register(self, spark: SparkSession, **inputs: DataFrame) -> DataFrame:
        """Register a temporary view over ``inputs`` under its unqualified name and return it as a DataFrame."""
        name = get_unqualified_name(self.name)
        spark.sql(self.query, **inputs).createOrReplaceTempView(name)
        return spark.sql(f"SELECT * FROM {name}")
