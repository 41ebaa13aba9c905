"""Helpers for keying, packing, joining and sampling document rows with arbitrary extra columns."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from tillhouse.functions import is_true

# Maximum size of the broadcast Bloom filter in ``join_findings``, in 64-bit cells. The false positive rate is
# 1 in 10,000 at one finding per cell, and 1 in 7 at sixteen findings per cell.
MAX_FILTER_CELLS = 2**21


def row_key(docs: DataFrame) -> Column:
    """Build a join key that handles null or duplicate ids. Rows with the same id and text share a key."""
    return struct(
        docs["doc_id"].cast("bigint").alias("doc_id"),
        xxhash64(docs["text"]).alias("text_hash"),
    )


def pack_row(docs: DataFrame) -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with intermediate columns."""
    return struct(docs["*"]).alias("row")


def unpack_row(df: DataFrame, *result_cols: str) -> DataFrame:
    """Flatten the ``row`` struct and add ``result_cols``, replacing any fields with the same name."""
    columns = {
        name.lower(): col("row")[name].alias(name)
        for name in df.schema["row"].dataType.names
    }
    return df.select(*(columns | {name: col(name) for name in result_cols}).values())


def join_findings(
    docs: DataFrame, join_key: Column, findings: DataFrame, how: str
) -> DataFrame:
    """Join each packed ``row`` to the materialized ``findings`` on ``key``, using a ``left`` or ``left_anti`` join.

    Most documents have no match. To avoid shuffling their text, a Bloom filter selects the candidate
    rows, and only those take part in the join.
    """
    key_hash = xxhash64("key")
    cell = pmod(
        shiftright(key_hash, 18), lit(min(findings.count() + 1, MAX_FILTER_CELLS))
    ).alias("cell")
    bit_positions = [
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    ]
    bits = reduce(
        lambda left, right: left.bitwiseOR(right),
        [
            call_function("shiftleft", lit(1).cast("bigint"), position)
            for position in bit_positions
        ],
    )
    masks = findings.groupBy(cell).agg(bit_or(bits).alias("mask"))
    packed = (
        docs.select(pack_row(docs), join_key.alias("key"))
        .select("*", cell)
        .join(broadcast(masks), "cell", "left")
    )
    may_match = is_true(col("mask").bitwiseAND(bits) == bits)
    joined = packed.filter(may_match).select("row", "key").join(findings, "key", how)
    return joined.unionByName(
        packed.filter(~may_match).select("row"), allowMissingColumns=True
    ).drop("key")


def draw(*columns: Column | str) -> Column:
    """Hash ``columns`` to a pseudorandom number in [0, 1] that is deterministic across runs and task retries."""
    return xxhash64(*columns) / 2.0**64 + 0.5


def bounded_sample(df: DataFrame, max_rows: int, *key_cols: str) -> DataFrame:
    """Sample at most ``max_rows`` rows by hashing ``key_cols``. A map-side filter keeps only about twice that many."""
    fraction = 2 * (max_rows + 10) / max(df.count(), 1)
    return (
        df.filter(draw(*key_cols) <= fraction).orderBy(draw(*key_cols)).limit(max_rows)
    )
