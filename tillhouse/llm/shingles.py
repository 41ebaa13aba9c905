"""Per-document shingle sets and the corpus-wide document frequency of each shingle.

Documents are partitioned into chunks of bounded size. Each chunk pre-aggregates its shingle counts and
sends one request packet per hash bucket, where the counts are summed. A bucket responds only for shingles
seen more than once. Even a very common shingle therefore costs just one entry per chunk.

There are about as many buckets as chunks. Each chunk's fan-out is capped to avoid tiny packets. If there are
more buckets than the cap, relay stages merge the packets of many chunks and repartition them into finer buckets.
"""

import hashlib
import math
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.functions.numbers import null_to_zero
from tillhouse.llm.arrays import (
    to_list_array,
    from_list_array,
    lookup_sorted,
    sizes_to_offsets,
    mark_run_starts,
)
from tillhouse.llm.batches import iter_slices, extract_texts
from tillhouse.llm.words import LOWER_CASE_TABLE, WordBatch, run_hashes
from tillhouse.session import get_shuffle_partitions
from tillhouse.storage import ScratchDirectory

# Number of hash bits that identify a shingle within its bucket. A rare collision inflates the frequency of
# two shingles, which costs an extra comparison but does not affect the result.
KEY_BITS = 31
# Per-row overhead added to the text length when sizing chunks.
ROW_BYTES = 64


class Chunks(NamedTuple):
    """The ``texts`` DataFrame, with ``doc_id`` and a ``chunk`` column assigning each row to one of ``n_chunks``."""

    texts: DataFrame
    n_chunks: int


def partition_into_chunks(
    docs: DataFrame, chunk_bytes: int, scratch: ScratchDirectory
) -> Chunks:
    """Partition rows into chunks of about ``chunk_bytes``, with assignments that are stable across reads.

    Rows are hash-partitioned. If the duplicates of a single row would fill a chunk, rows are partitioned
    by position instead and materialized, since positions are nondeterministic.
    """
    texts = docs.select(col("doc_id").cast("bigint"), col("text").cast("binary"))
    row_hash = F.hash("doc_id", "text")
    size = null_to_zero(length("text")) + ROW_BYTES
    bytes_by_hash = texts.groupBy(row_hash).agg(
        F.sum(size).alias("total"), (F.sum(size) - F.max(size)).alias("repeats")
    )
    total_bytes, max_duplicate_bytes = bytes_by_hash.agg(
        null_to_zero(F.sum("total")), null_to_zero(F.max("repeats"))
    ).first()
    n_chunks = max(
        math.ceil(total_bytes / chunk_bytes), get_shuffle_partitions(docs.sparkSession)
    )
    if max_duplicate_bytes < chunk_bytes:
        return Chunks(
            texts.withColumn("chunk", pmod(row_hash, lit(n_chunks))), n_chunks
        )
    position_hash = F.hash(monotonically_increasing_id())
    return Chunks(
        scratch.store(texts.withColumn("chunk", pmod(position_hash, lit(n_chunks)))),
        n_chunks,
    )


def compute_shingle_sets(texts: list[bytes], width: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingle hashes. A text of fewer than ``width`` words is one shingle."""
    words = WordBatch(texts, LOWER_CASE_TABLE)
    shingle_sets = []
    shingle_hashes = run_hashes(words.hashes, width)
    for start, end in pairwise(words.offsets.tolist()):
        if end - start >= width:
            sorted_hashes = np.sort(shingle_hashes[start : end - width + 1])
            shingle_sets.append(sorted_hashes[mark_run_starts(sorted_hashes)])
        else:
            shingle_sets.append(
                run_hashes(words.hashes[start:end], max(end - start, 1))
            )
    return shingle_sets


def find_shared_shingles(
    chunks: Chunks, width: int, min_percent: int, fan_out_bits: int
) -> DataFrame:
    """Return ``doc_id`` and ``n_shingles`` for every row, plus prefix-filter columns for near-duplicate candidates.

    Only rows that share at least ``min_percent`` of their shingles can meet the similarity threshold. These get
    the ``digest`` of their set, the sorted ``shingles`` that also occur elsewhere, and a ``prefix`` of the rarest
    of those in ascending frequency, just long enough that any set with the required overlap contains one of them.
    """
    # A slot is the leading bits of a hash: a bucket id (about one bucket per chunk) followed by the key.
    bucket_bits = (chunks.n_chunks - 1).bit_length()
    unused_bits = 63 - KEY_BITS - bucket_bits
    key_bits = KEY_BITS + max(bucket_bits - fan_out_bits, 0)
    schema = StructType.fromDDL(
        "doc_id bigint, n_shingles bigint, digest binary, shingles array<bigint>, prefix array<bigint>"
    )
    arrow_schema = to_arrow_schema(schema)

    def shingle_chunk(chunk: pa.Table) -> list[np.ndarray]:
        return [
            shingles
            for batch in iter_slices(chunk)
            for shingles in compute_shingle_sets(extract_texts(batch), width)
        ]

    def build_requests(chunk: pa.Table) -> pa.Table:
        slots, counts = np.unique(
            np.concatenate(shingle_chunk(chunk)) >> unused_bits, return_counts=True
        )
        return _build_packets(slots, counts, chunk["chunk"][0].as_py(), key_bits)

    def build_records(chunk: pa.Table, responses: pa.Table) -> pa.Table:
        slots, levels = _levels_by_slot(responses, key_bits)
        records = [
            _build_shingle_record(
                doc_id,
                shingles,
                lookup_sorted(slots, levels, shingles >> unused_bits, 0),
                min_percent,
            )
            for doc_id, shingles in zip(
                chunk["doc_id"].to_pylist(), shingle_chunk(chunk)
            )
        ]
        return pa.Table.from_pylist(records, arrow_schema)

    by_chunk = chunks.texts.groupBy("chunk")
    responses = _compute_frequency_responses(
        by_chunk.applyInArrow(
            build_requests, _packet_schema(key_bits, "counts array<int>")
        ),
        key_bits,
        fan_out_bits,
    )
    return by_chunk.cogroup(responses.groupBy("asker")).applyInArrow(
        build_records, schema
    )


def _compute_frequency_responses(
    packets: DataFrame, key_bits: int, fan_out_bits: int
) -> DataFrame:
    """Return the shared keys of each requester (``asker``), with their log-scaled frequencies as ``levels``."""
    schema = _packet_schema(key_bits, "levels array<tinyint>")
    split_bits = min(key_bits - KEY_BITS, fan_out_bits)
    next_key_bits = key_bits - split_bits

    def build_responses(requests: pa.Table) -> pa.Table:
        key_indices = np.unique(
            from_list_array(requests["keys"])[0], return_inverse=True
        )[1]
        totals = np.bincount(key_indices, from_list_array(requests["counts"])[0])
        return _build_reply_packets(
            requests, (3 * np.log2(totals)).astype(np.int8)[key_indices]
        )

    def relay_requests(requests: pa.Table) -> pa.Table:
        slots, slot_indices = np.unique(
            _unpack_slots(requests, key_bits), return_inverse=True
        )
        totals = np.minimum(
            np.bincount(slot_indices, from_list_array(requests["counts"])[0]), 2**31 - 1
        )
        return _build_packets(
            slots, totals, requests["relay"][0].as_py(), next_key_bits
        )

    def relay_responses(requests: pa.Table, responses: pa.Table) -> pa.Table:
        return _build_reply_packets(
            requests,
            lookup_sorted(
                *_levels_by_slot(responses, next_key_bits),
                _unpack_slots(requests, key_bits),
                0,
            ),
        )

    if not split_bits:
        return packets.groupBy("bucket").applyInArrow(build_responses, schema)
    relays = packets.withColumn("relay", shiftright("asker", split_bits)).groupBy(
        "bucket", "relay"
    )
    next_requests = relays.applyInArrow(
        relay_requests, _packet_schema(next_key_bits, "counts array<int>")
    )
    next_responses = _compute_frequency_responses(
        next_requests, next_key_bits, fan_out_bits
    ).withColumn("coarse", shiftright("bucket", split_bits))
    return relays.cogroup(next_responses.groupBy("coarse", "asker")).applyInArrow(
        relay_responses, schema
    )


def _packet_schema(key_bits: int, values_ddl: str) -> str:
    return f"bucket bigint, asker int, keys array<{'int' if key_bits < 32 else 'bigint'}>, {values_ddl}"


def _build_packets(
    slots: np.ndarray, counts: np.ndarray, requester_id: int, key_bits: int
) -> pa.Table:
    """Group the sorted ``slots`` into one row per bucket, using their low ``key_bits`` bits as keys."""
    buckets, sizes = np.unique(slots >> key_bits, return_counts=True)
    keys = (slots % 2**key_bits).astype(np.int32 if key_bits < 32 else np.int64)
    return pa.table(
        {
            "bucket": buckets,
            "asker": np.full(len(buckets), requester_id, np.int32),
            "keys": to_list_array(keys, sizes_to_offsets(sizes)),
            "counts": to_list_array(counts.astype(np.int32), sizes_to_offsets(sizes)),
        }
    )


def _unpack_slots(packets: pa.Table, key_bits: int) -> np.ndarray:
    keys, offsets = from_list_array(packets["keys"])
    return np.repeat(np.asarray(packets["bucket"]) << key_bits, np.diff(offsets)) + keys


def _build_reply_packets(requests: pa.Table, levels: np.ndarray) -> pa.Table:
    """Build response packets containing only the keys whose frequency level is above 0."""
    (keys, offsets), is_shared = from_list_array(requests["keys"]), levels > 0
    offsets = sizes_to_offsets(is_shared)[offsets]
    list_cols = {
        "keys": to_list_array(keys[is_shared], offsets),
        "levels": to_list_array(levels[is_shared], offsets),
    }
    return pa.table(
        {"bucket": requests["bucket"], "asker": requests["asker"], **list_cols}
    ).filter(np.diff(offsets) > 0)


def _levels_by_slot(
    responses: pa.Table, key_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    responses = responses.sort_by("bucket")
    return _unpack_slots(responses, key_bits), from_list_array(responses["levels"])[0]


def _build_shingle_record(
    doc_id: int | None, shingles: np.ndarray, levels: np.ndarray, min_percent: int
) -> dict:
    record = {"doc_id": doc_id, "n_shingles": len(shingles)}
    is_shared = levels > 0
    shared = shingles[is_shared]
    overlap_slack = len(shared) - math.ceil(len(shingles) * min_percent / 100)
    if doc_id is None or not len(shared) or overlap_slack < 0:
        return record
    prefix_indices = np.argsort(levels[is_shared], kind="stable")[: overlap_slack + 1]
    digest = hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()
    return record | {
        "digest": digest,
        "shingles": shared,
        "prefix": shared[prefix_indices],
    }
