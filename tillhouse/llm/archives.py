"""Convert legacy ARC web archives to WARC and read WARC files.

All I/O uses Spark's built-in readers and writers, so any file system that Spark supports works, and
a failed task leaves no partial file. Each file is read by a single task and must be under 2 GB.
"""

import sys
import uuid
import zlib
from collections.abc import Callable, Iterator, Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    length,
    lit,
    struct,
    substring,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.llm.archive_records import (
    ArchiveRecord,
    read_arc_records,
    digest,
    split_http_response,
    serialize_warc_record,
    read_warc_records,
)
from tillhouse.operators.joins import join_dimension
from tillhouse.session import configure_session
from tillhouse.storage import ScratchDirectory, SharedPath, materialize

# Standard WARC profile URI for a revisit record whose payload is identical to an earlier record's.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
GZIP_LEVEL = 1
BATCH_BYTES = 4 * 2**20

_RECORD_SCHEMA = """archive string, offset bigint, problem string, record_id string, record_type string, url string,
    date string, payload_digest string, http_headers string"""


def convert_arc(
    spark: SparkSession,
    source: str,
    target: str,
    precedence: Column | None = None,
    min_revisit_bytes: int = 0,
) -> DataFrame:
    """Convert the ARC files under ``source`` to ``.warc.gz`` files in the new directory ``target``.

    Version blocks become ``warcinfo`` records, HTTP exchanges ``response`` records, and everything else
    ``resource`` records. Record IDs are derived from the file and offset, so they are stable across runs.

    Responses with identical payloads of at least ``min_revisit_bytes`` are deduplicated: the first is stored
    and the rest become ``revisit`` records that refer to it. ``precedence`` is a sort expression over the
    ``index_arc`` columns (ascending, nulls last). The default order and tiebreaker is date, file and offset.

    Returns the ``index_arc`` index. Only the rows with a ``problem`` were not converted.
    """
    configure_session(spark)
    files = _files(spark, source)
    index = materialize(index_arc(files))
    with ScratchDirectory(spark) as scratch:
        revisits = scratch.store(
            _find_revisits(
                index, lit(0) if precedence is None else precedence, min_revisit_bytes
            )
        )
        members = flat_map_rows(
            files.join(revisits, "archive", "left"), _convert_arc_file, "member binary"
        )
        write_members(members, target, ".warc.gz")
    return index


def index_arc(files: DataFrame) -> DataFrame:
    """Return one metadata row per record or unreadable byte range in ``files`` (``archive``, ``content``)."""

    def index_file(file: Mapping[str, Any]) -> Iterator[dict]:
        for record in read_arc_records(file["content"]):
            entry = {
                "archive": file["archive"],
                "offset": record.offset,
                "problem": record.problem,
            }
            if not record.problem:
                fields = {
                    name.lower(): value
                    for name, value in _build_warc_fields(
                        file["archive"], record
                    ).items()
                }
                entry |= _extract_record_metadata(fields, record.block)
                entry["payload_bytes"] = len(entry.pop("payload"))
            yield entry

    return flat_map_rows(files, index_file, f"{_RECORD_SCHEMA}, payload_bytes bigint")


def read_warc(spark: SparkSession, source: str) -> DataFrame:
    """Read the WARC records under ``source``, including each record's ``payload`` and ``refers_to`` ID.

    A record that is truncated, unreadable or fails its block digest check has only its location and a ``problem``.
    """

    def parse_file(file: Mapping[str, Any]) -> Iterator[dict]:
        for record in read_warc_records(file["content"]):
            entry = {
                "archive": file["archive"],
                "offset": record.offset,
                "problem": record.problem,
            }
            yield (
                entry
                if record.problem
                else entry | _extract_record_metadata(record.fields, record.block)
            )

    return flat_map_rows(
        _files(spark, source),
        parse_file,
        f"{_RECORD_SCHEMA}, refers_to string, payload binary",
    )


def _extract_record_metadata(fields: Mapping[str, str | None], block: bytes) -> dict:
    is_http = (fields.get("content-type") or "").startswith("application/http")
    headers, payload = split_http_response(block) if is_http else (b"", block)
    return {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "url": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"),
        "payload_digest": fields.get("warc-payload-digest"),
        "refers_to": fields.get("warc-refers-to"),
        "http_headers": headers.decode("latin-1"),
        "payload": payload,
    }


def _build_warc_fields(archive: str, record: ArchiveRecord) -> dict[str, str | None]:
    """Map an ARC record's header line to the equivalent WARC header fields."""
    arc_fields, record_key = (
        record.fields,
        f"{archive}#{record.offset} {record.fields['date']}",
    )
    common_fields = {
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, record_key).urn}>",
        "WARC-Date": arc_fields["date"],
    }
    if arc_fields["url"].startswith("filedesc://"):
        return {"WARC-Type": "warcinfo", **common_fields, "Content-Type": "text/plain"}
    headers, payload = split_http_response(record.block)
    declared_type = (
        "application/octet-stream"
        if arc_fields["type"] in ("no-type", "-")
        else arc_fields["type"]
    )
    return {
        "WARC-Type": "response" if headers else "resource",
        **common_fields,
        "WARC-Target-URI": arc_fields["url"],
        "WARC-IP-Address": (
            None if arc_fields["ip"] in ("0.0.0.0", "0", "-") else arc_fields["ip"]
        ),
        "WARC-Payload-Digest": digest(payload),
        "Content-Type": (
            "application/http; msgtype=response" if headers else declared_type
        ),
    }


def _find_revisits(index: DataFrame, precedence: Column, min_bytes: int) -> DataFrame:
    """Return the ``revisits`` of each ``archive`` with duplicates: their offsets and the original records."""
    responses = index.where(
        (col("record_type") == "response") & (col("payload_bytes") >= min_bytes)
    )
    sort_key = struct(
        precedence.isNull(),
        precedence.alias("rank"),
        "date",
        "archive",
        "offset",
        "record_id",
        "url",
    )
    originals = responses.groupBy("payload_digest").agg(
        when(count("*") > 1, F.min(sort_key)).alias("first")
    )
    with_originals = join_dimension(
        responses, originals.where(col("first").isNotNull()), "payload_digest"
    )
    duplicates = with_originals.where(col("record_id") != col("first.record_id"))
    revisit = struct("offset", "first.record_id", "first.url", "first.date")
    return duplicates.groupBy("archive").agg(collect_list(revisit).alias("revisits"))


def _convert_arc_file(file: Mapping[str, Any]) -> Iterator[dict]:
    originals = {revisit["offset"]: revisit for revisit in file["revisits"] or []}
    warcinfo_id = None
    for record in read_arc_records(file["content"]):
        if record.problem:
            continue
        fields = _build_warc_fields(file["archive"], record)
        block = record.block
        if fields["WARC-Type"] == "warcinfo":
            warcinfo_id = fields["WARC-Record-ID"]
        else:
            fields["WARC-Warcinfo-ID"] = warcinfo_id
        if original := originals.get(record.offset):
            block = split_http_response(block)[0]
            fields |= {
                "WARC-Type": "revisit",
                "WARC-Profile": REVISIT_PROFILE,
                "WARC-Refers-To": original["record_id"],
                "WARC-Refers-To-Target-URI": original["url"],
                "WARC-Refers-To-Date": original["date"],
                "WARC-Truncated": "length",
            }
        yield {"member": compress_gzip_member(serialize_warc_record(fields, block))}


def compress_gzip_member(record: bytes) -> bytes:
    """Compress a record as a standalone gzip member ending in the zero byte that ``write_members`` requires.

    A member ends with the most significant byte of its uncompressed size, which is zero below 16 MB.
    Larger members are followed by an empty member.
    """
    member = zlib.compress(record, GZIP_LEVEL, wbits=31)
    return member + compress_gzip_member(b"") if member[-1] else member


def write_members(members: DataFrame, target: str, suffix: str) -> None:
    """Concatenate each partition's ``member`` values into one file in the new directory ``target``.

    Spark's text writer passes bytes through and appends a line separator, which supplies each member's last byte.
    """
    trimmed_member = substring("member", 1, length("member") - 1).cast("string")
    members.select(trimmed_member).write.text(target, compression="none", lineSep="\0")
    for name in SharedPath(members.sparkSession, target).children():
        if name.startswith("part-"):
            path = f"{target}/{name}"
            SharedPath(members.sparkSession, path).move_to(
                path.removesuffix(".txt") + suffix
            )


def flat_map_rows(
    df: DataFrame, func: Callable[[Mapping[str, Any]], Iterator[dict]], schema: str
) -> DataFrame:
    """Map each row to zero or more rows with ``func``, emitting Arrow batches of bounded size."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for row in (
            batch.slice(i, 1).to_pylist()[0]
            for batch in batches
            for i in range(len(batch))
        ):
            for result in func(row):
                buffer.append(result)
                buffered_bytes += sum(map(sys.getsizeof, result.values()))
                if buffered_bytes >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                    buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(process_batches, schema)


def _files(spark: SparkSession, source: str) -> DataFrame:
    files = spark.read.format("binaryFile").load(source, recursiveFileLookup=True)
    return files.select(col("path").alias("archive"), "content")
