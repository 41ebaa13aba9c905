"""Test helpers for building source directories and comparing results."""

import itertools
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.jobs import Job, expected_sql
from tillhouse.operators.ordered import SLICE_ROWS_SETTING
from tillhouse.sources.tables import SCHEMAS

# Force small inputs through the large-table code paths: sliced windows and shuffle joins.
LARGE_DATA_CONF = {SLICE_ROWS_SETTING: 4, "spark.sql.autoBroadcastJoinThreshold": -1}


def build_source_table(name: str, rows: Iterable[Sequence | Mapping]) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Missing values are null; temporal and decimal values may be strings."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    assert all(record.keys() <= set(schema.names) for record in records)

    def build_column(field: pa.Field) -> pa.Array:
        values = [record.get(field.name) for record in records]
        if pa.types.is_temporal(field.type) or pa.types.is_decimal(field.type):
            strings = [None if value is None else str(value) for value in values]
            return pa.array(strings, pa.string()).cast(field.type)
        return pa.array(values, field.type)

    return pa.table([build_column(field) for field in schema], schema=schema)


def write_sources(folder: Path, **tables: Iterable[Sequence | Mapping]) -> str:
    """Write all source tables to ``folder`` as Parquet and return its path. Unspecified tables are empty."""
    assert tables.keys() <= SCHEMAS.keys()
    for name in SCHEMAS:
        pq.write_table(
            build_source_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def read_records(source_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{source_dir}/{name}.parquet").to_pylist()


def run_sql(source_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{source_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def _decimal_to_float(value: object) -> object:
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return float(value) if isinstance(value, Decimal) else value


def sort_rows(records: Iterable[tuple]) -> list[tuple]:
    """Sort rows by all columns from left to right, nulls first."""
    return sorted(
        records,
        key=lambda row: [(value is not None, _to_sort_key(value)) for value in row],
    )


def _to_sort_key(value: object) -> object:
    if isinstance(value, float):
        return float(f"{value:.9g}")
    return repr(value) if isinstance(value, list | dict) else value


def rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect a result as sorted tuples, with decimals as floats, timestamps in UTC and maps as sorted pairs."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    table = table.select(list(columns)) if columns else table

    def normalize_column(column: pa.ChunkedArray) -> list:
        return [
            sorted(value) if pa.types.is_map(column.type) else _decimal_to_float(value)
            for value in column.to_pylist()
        ]

    return sort_rows(zip(*map(normalize_column, table.columns)))


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-12, abs_tol=1e-12)
    return left == right


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def get_expected_rows(job: Job, source_dir: str, *columns: str) -> list[tuple]:
    return rows(run_sql(source_dir, expected_sql(job)), *columns)


def assert_table_matches_sql(table_df: DataFrame, job: Job, source_dir: str) -> None:
    """Assert that the rows of a stored table or view match the job's reference SQL, ignoring extra columns."""
    expected = run_sql(source_dir, expected_sql(job))
    assert_same_rows(rows(table_df, *expected.column_names), rows(expected))


def assert_matches_sql(job: Job, spark: SparkSession, source_dir: str) -> None:
    """Assert that the job returns the same column names, types and rows as its reference SQL."""
    actual = job(spark, source_dir)
    expected = run_sql(source_dir, expected_sql(job))
    expected_dtypes = [
        (field.name, from_arrow_type(field.type).simpleString())
        for field in expected.schema
    ]
    assert (
        actual.dtypes == expected_dtypes
    ), f"got {actual.dtypes}, expected {expected_dtypes}"
    assert_same_rows(rows(actual), rows(expected))


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("\n+- == Initial Plan ==")[0]
    )


class SimulatedCrash(Exception):
    """Raised to simulate a process crash during a run."""


@contextmanager
def crash_in(
    owner: object, method: str, *, call_no: int = 1, after: bool = False
) -> Iterator[None]:
    """Inject a crash before (or ``after``) call number ``call_no`` of a method and assert that the block raises."""
    original = getattr(owner, method)
    call_counter = itertools.count(1)

    def inject_crash(*args: object, **kwargs: object) -> object:
        if next(call_counter) != call_no:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise SimulatedCrash("made to crash")

    with mock.patch.object(owner, method, inject_crash), pytest.raises(
        Exception, match="made to crash"
    ):
        yield
