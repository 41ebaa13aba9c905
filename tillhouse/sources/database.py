"""Read and write relational database tables over JDBC."""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.readwriter import DataFrameReader

from tillhouse.session import is_local

JDBC_ROWS_PER_ROUND_TRIP = 10_000

# Prefix of the session settings that hold the default database's ``url`` and other JDBC options.
SETTINGS_PREFIX = "spark.tillhouse.jdbc."


@dataclass(frozen=True)
class Database:
    """A JDBC ``url`` and connection ``options``, such as user and password. Both are omitted from ``repr``."""

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def of(cls, spark: SparkSession) -> "Database":
        """Return the database configured in the session, falling back to an in-memory one for trial runs."""
        return (
            cls.from_settings(spark)
            if spark.conf.get(f"{SETTINGS_PREFIX}url", None)
            else cls.in_process(spark)
        )

    @classmethod
    def from_settings(cls, spark: SparkSession) -> "Database":
        options = {
            key.removeprefix(SETTINGS_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(SETTINGS_PREFIX)
        }
        if "url" not in options:
            raise RuntimeError(
                f"Set {SETTINGS_PREFIX}url to the database's JDBC address."
            )
        return cls(options.pop("url"), options)

    @classmethod
    def in_process(cls, spark: SparkSession) -> "Database":
        """Create an in-memory Derby database for trial runs. It opens no port, so only this process can access it."""
        if not is_local(spark):
            raise RuntimeError(
                f"Set {SETTINGS_PREFIX}url to a database that every executor can reach."
            )
        return cls(f"jdbc:derby:memory:trial{uuid.uuid4().hex};create=true")

    def write(self, table: str, rows: DataFrame, mode: str = "error") -> None:
        """Write ``rows`` to ``table`` in batches, using at most ``connections`` connections."""
        writer = rows.write.format("jdbc").options(
            numPartitions=self.connections, batchsize=JDBC_ROWS_PER_ROUND_TRIP
        )
        writer.options(**self.options).save(mode=mode, url=self.url, dbtable=table)

    def query(self, spark: SparkSession, sql: str) -> DataFrame:
        """Push a query down to the database and return its result."""
        return self._reader(spark).load(query=sql)

    def query_in_parts(
        self,
        spark: SparkSession,
        sql: str,
        partition_col: str,
        upper_bound: int,
        row_count: int,
    ) -> DataFrame:
        """Read a query in parallel. ``partition_col`` should be evenly distributed over ``[0, upper_bound)``.

        Each connection runs the query for one partition range. The number of connections is capped by the
        round trips needed to fetch ``row_count`` rows.
        """
        num_partitions = min(
            row_count // JDBC_ROWS_PER_ROUND_TRIP + 1, self.connections
        )
        return self._reader(spark).load(
            dbtable=f"({sql}) answer",
            partitionColumn=partition_col,
            lowerBound=0,
            upperBound=upper_bound,
            numPartitions=num_partitions,
        )

    def read(
        self, spark: SparkSession, table: str, partition_col: str | None = None
    ) -> DataFrame:
        """Read a full table, in parallel ranges if a numeric or date ``partition_col`` is given.

        The column's min and max are queried from the database. They only set the partition boundaries:
        rows outside the bounds, and rows where the column is null, are still read.
        """
        lower_bound = upper_bound = None
        if partition_col:
            quoted_col = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
                self.url
            ).quoteIdentifier(partition_col)
            bounds_sql = f"SELECT MIN({quoted_col}) AS lowest, MAX({quoted_col}) AS highest FROM {table}"
            lower_bound, upper_bound = self.query(spark, bounds_sql).first()
        if lower_bound == upper_bound:
            return self._reader(spark).load(dbtable=table)
        return self._reader(spark).load(
            dbtable=table,
            partitionColumn=partition_col,
            lowerBound=str(lower_bound),
            upperBound=str(upper_bound),
            numPartitions=self.connections,
        )

    def _reader(self, spark: SparkSession) -> DataFrameReader:
        return (
            spark.read.format("jdbc")
            .options(url=self.url, fetchsize=JDBC_ROWS_PER_ROUND_TRIP)
            .options(**self.options)
        )
