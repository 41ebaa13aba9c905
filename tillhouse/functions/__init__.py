"""Column expressions that use only built-in Spark functions and tolerate malformed input."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

ColumnOrName = Column | str


def as_column(col: ColumnOrName) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_true(condition: Column) -> Column:
    """Return ``condition`` with nulls coalesced to false."""
    return coalesce(condition, lit(False))
