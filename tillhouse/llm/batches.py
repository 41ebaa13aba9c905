"""Run vectorized text processing in Spark tasks, in slices of bounded size."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import pairwise
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import PySparkTypeError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.session import configure_session

T = TypeVar("T")

# Intermediate arrays are tens of times larger than the input text. At this size they still fit in the CPU cache.
SLICE_BYTES = 2**20
# The JVM and the Python worker each hold several copies of a batch during transfer.
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"}

# Result key that maps each output row to its input text, for computations that emit zero or more rows per text.
TEXT_INDEX_COLUMN = "text_no"


def map_texts(
    docs: DataFrame,
    func: Callable[[list[bytes]], Mapping[str, Any]],
    schema: str,
    keep: Sequence[Column | str] = ("doc_id",),
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to batches of texts and return the ``keep`` columns followed by the computed ``schema`` columns.

    Texts are passed as UTF-8 bytes and are never split. Nulls are passed as empty bytes.
    """
    configure_session(docs.sparkSession, SMALL_BATCH_CONF)
    input_df = docs.select(col("text").cast("binary"), *keep)
    result_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(result_schema)
    column_names = input_df.columns[1:] + result_schema.names

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in iter_slices(batch, slice_bytes):
                columns = func(extract_texts(batch_slice))
                passthrough = [
                    (
                        column.take(columns[TEXT_INDEX_COLUMN])
                        if TEXT_INDEX_COLUMN in columns
                        else column
                    )
                    for column in batch_slice.columns[1:]
                ]
                yield pa.record_batch(
                    passthrough
                    + [
                        pa.array(columns[field.name], field.type)
                        for field in arrow_schema
                    ],
                    column_names,
                )

    return input_df.mapInArrow(
        process_batches, StructType(input_df.schema.fields[1:] + result_schema.fields)
    )


def is_arrow_compatible(schema: StructType) -> bool:
    """Return whether ``schema`` converts to Arrow, so that ``map_texts`` can pass its columns through."""
    try:
        to_arrow_schema(schema)
    except PySparkTypeError:
        return False
    return True


def iter_slices(
    batch: pa.RecordBatch | pa.Table, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch | pa.Table]:
    """Split ``batch`` into slices with about ``slice_bytes`` of ``text``. Only a slice's last row can overrun the limit."""
    sizes = np.asarray(pc.binary_length(batch["text"]).fill_null(0), np.int64)
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // slice_bytes, prepend=-1)
    )
    return (
        batch.slice(start, end - start)
        for start, end in pairwise([*starts, len(batch)])
    )


def extract_texts(batch: pa.RecordBatch | pa.Table) -> list[bytes]:
    return [text or b"" for text in batch["text"].to_pylist()]


def broadcast_with_worker_cache(
    spark: SparkSession, factory: Callable[[Any], T], data: object
) -> Callable[[], T]:
    """Broadcast plain ``data`` of bounded size and return a getter that caches ``factory(data)`` per worker process."""
    broadcast = spark.sparkContext.broadcast({"data": data})

    def get_or_build() -> T:
        if "built" not in broadcast.value:
            broadcast.value["built"] = factory(broadcast.value["data"])
        return broadcast.value["built"]

    return get_or_build
