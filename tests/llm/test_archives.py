"""Test that converting ARC v1 and v2 files to WARC preserves their captures. All captures are synthetic."""

import gzip
import zlib
from itertools import accumulate
from random import Random
from unittest import mock

import pytest
from pyspark.sql.functions import col, when

from tests.support import rows
from tillhouse.llm.archive_records import (
    read_arc_records,
    serialize_warc_record,
    read_warc_records,
)
from tillhouse.llm.archives import convert_arc, read_warc

HTTP_HEADERS = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"
# Base32-encoded SHA-1 digests of an empty payload and of "abc".
EMPTY_DIGEST = "sha1:3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"
ABC_DIGEST = "sha1:VGMT4NSHA2AWVOR6EVYXQUGCNSONBWE5"


def make_arc_record(
    url, block, version=1, date="19961104142103", content_type="text/html"
):
    v2_fields = " 200 - - 0 old.arc" if version == 2 else ""
    return (
        f"{url} 192.0.2.7 {date} {content_type}{v2_fields} {len(block)}\n".encode()
        + block
        + b"\n"
    )


def make_version_block(version):
    return make_arc_record(
        "filedesc://old.arc",
        f"{version} 0 Test\nURL IP-address ...\n".encode(),
        version,
    )


def run_arc_conversion(spark, tmp_path, files, **options):
    (tmp_path / "arc").mkdir()
    for name, content in files.items():
        (tmp_path / "arc" / name).write_bytes(content)
    index_df = convert_arc(
        spark, str(tmp_path / "arc"), str(tmp_path / "warc"), **options
    )
    return index_df, read_warc(spark, str(tmp_path / "warc"))


def test_parses_headers_using_preceding_version_block():
    embedded_record = make_arc_record("http://inner.test/", b"not a record of its own")
    content = make_version_block(1) + make_arc_record(
        "http://a.test/a b", embedded_record, content_type="text/html; charset=x"
    )
    content += make_version_block(2) + make_arc_record(
        "dns:b.test", b"", 2, "200102030405"
    )
    _, first, _, second = read_arc_records(content)
    assert (first.offset, first.block) == (len(make_version_block(1)), embedded_record)
    assert (first.fields["url"], first.fields["type"]) == (
        "http://a.test/a%20b",
        "text/html; charset=x",
    )
    assert [second.fields[name] for name in ("date", "type", "status")] == [
        "2001-02-03T04:05:00Z",
        "text/html",
        "200",
    ]


@pytest.mark.parametrize(
    "broken, problem",
    [
        (b"no header\nnor this\n", "bad header"),
        (make_arc_record("http://a.test/", b"x", date="19961399000000"), "bad header"),
        (
            make_arc_record("http://a.test/", b"abcdef").replace(b" 6\n", b" 3\n"),
            "wrong length",
        ),
        (
            make_arc_record("http://a.test/", b"abcdef").replace(
                b" 6\n", b" 999999999999\n"
            ),
            "cut record",
        ),
    ],
)
@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_reader_recovers_after_malformed_record(broken, problem, pack):
    records = list(
        read_arc_records(
            pack(
                make_version_block(1)
                + broken
                + make_arc_record("http://b.test/", b"fine")
            )
        )
    )
    assert [record.problem for record in records] == [None, problem, None] and records[
        2
    ].block == b"fine"


def test_file_with_many_invalid_lengths_is_decompressed_once(monkeypatch):
    # The declared lengths are deliberately corrupted; the longer one extends into the next two records.
    valid_record = make_arc_record("http://a.test/", b"x" * 50_000)
    too_short, too_long = (
        valid_record.replace(b" 50000\n", length)
        for length in (b" 40000\n", b" 120000\n")
    )
    parts = [make_version_block(1), *[too_long, too_short, valid_record] * 20]
    monkeypatch.setattr(zlib, "decompressobj", mock.Mock(wraps=zlib.decompressobj))
    records = list(read_arc_records(gzip.compress(b"".join(parts))))
    assert zlib.decompressobj.call_count == 1
    assert [record.problem for record in records] == [
        None,
        *["wrong length", "wrong length", None] * 20,
    ]
    assert [record.offset for record in records] == list(
        accumulate(map(len, parts[:-1]), initial=0)
    )


# Ways to deliberately corrupt a gzip member. The first leaves it readable, so only the checksum detects it.
CORRUPTIONS = {
    "changed byte": lambda member: member.replace(b"payload", b"pAyload", 1),
    "lost end": lambda member: member[:-30],
    "lost start": lambda member: member[5:],
}


@pytest.mark.parametrize("damage", CORRUPTIONS.values(), ids=CORRUPTIONS)
@pytest.mark.parametrize(
    "payload", [b"payload", b"payload" * 50_000], ids=["short", "long"]
)
def test_corrupt_gzip_member_does_not_affect_other_records(damage, payload):
    member = gzip.compress(make_arc_record("http://a.test/", payload), compresslevel=0)
    _, *records = read_arc_records(
        gzip.compress(make_version_block(1)) + member + damage(member) + member * 2
    )
    assert [record.problem for record in records] == [
        None,
        "broken compression",
        None,
        None,
    ]
    assert [record.block == payload for record in records] == [True, False, True, True]

    member = gzip.compress(
        serialize_warc_record({"WARC-Type": "resource"}, payload), compresslevel=0
    )
    records = read_warc_records(member + damage(member) + member + damage(member))
    assert [record.problem for record in records] == [None, "broken compression"] * 2


def test_ignores_padding_and_reads_records_before_truncation():
    parts = [make_version_block(1), *[make_arc_record("http://a.test/", b"x" * 99)] * 3]
    padded = b"".join(gzip.compress(part) + bytes(7) for part in parts)
    assert [record.problem for record in read_arc_records(padded)] == [None] * 4
    truncated = gzip.compress(b"".join(parts), compresslevel=0)[:-50]
    assert [record.problem for record in read_arc_records(truncated)] == [
        None,
        None,
        None,
        "broken compression",
    ]


def test_reports_file_level_corruption():
    assert [
        record.problem
        for record in read_arc_records(make_arc_record("http://a.test/", b"x"))
    ] == ["unknown version"]
    truncated = (
        gzip.compress(make_version_block(1))
        + gzip.compress(make_arc_record("http://a.test/", b"x" * 99))[:-20]
    )
    assert [record.problem for record in read_arc_records(truncated)] == [
        None,
        "broken compression",
    ]
    valid_record = serialize_warc_record({"WARC-Type": "resource"}, b"payload")
    records = read_warc_records(
        valid_record.replace(b"payload", b"changed")
        + b"junk\n"
        + valid_record
        + valid_record[:-6]
    )
    assert [record.problem for record in records] == [
        "wrong digest",
        "bad header",
        None,
        "cut record",
    ]


def test_preserves_payloads_and_writes_duplicates_as_revisits(
    spark, tmp_path, as_if_large
):
    large_payload = Random(1).randbytes(2**16) * 270
    v1_records = [
        make_version_block(1),
        make_arc_record("http://a.test/", HTTP_HEADERS + b"abc", date="19990101000000"),
        b"junk\n",
    ]
    v1_records += [
        make_arc_record("http://big.test/", HTTP_HEADERS + large_payload),
        make_arc_record("dns:a.test", b"abc", content_type="text/dns"),
    ]
    bodies = {"b": b"abc", "c": b"", "d": b""}
    v2_records = [
        make_version_block(2),
        *(
            make_arc_record(f"http://{host}.test/", HTTP_HEADERS + body, 2)
            for host, body in bodies.items()
        ),
    ]
    files = {
        "1.arc": b"".join(v1_records),
        "2.arc.gz": b"".join(map(gzip.compress, v2_records)),
        "empty.arc": b"",
    }
    index_df, records_df = run_arc_conversion(spark, tmp_path, files)

    assert rows(index_df.filter("problem IS NOT NULL"), "problem") == [("bad header",)]
    assert rows(records_df, "record_id", "url", "date") == rows(
        index_df.filter("problem IS NULL"), "record_id", "url", "date"
    )
    records_by_url = {row.url: row for row in records_df.collect()}
    urls_by_id = {row.record_id: url for url, row in records_by_url.items()}
    assert (
        records_by_url.pop(None).record_type == "warcinfo"
        and records_by_url.pop("http://big.test/").payload == large_payload
    )
    actual = {
        url: (
            row.record_type,
            row.payload,
            row.payload_digest,
            urls_by_id.get(row.refers_to),
        )
        for url, row in records_by_url.items()
    }
    assert actual == {
        "http://a.test/": ("revisit", b"", ABC_DIGEST, "http://b.test/"),
        "http://b.test/": ("response", b"abc", ABC_DIGEST, None),
        "http://c.test/": ("response", b"", EMPTY_DIGEST, None),
        "http://d.test/": ("revisit", b"", EMPTY_DIGEST, "http://c.test/"),
        "dns:a.test": ("resource", b"abc", ABC_DIGEST, None),
    }


def test_writes_one_gzip_member_per_record_and_selects_original_by_precedence(
    spark, tmp_path
):
    captures = [
        make_arc_record(f"http://{i}.test/", HTTP_HEADERS + body)
        for i, body in enumerate([b"abc", b"abc", b"x", b"x"])
    ]
    options = {
        "precedence": when(col("url") == "http://1.test/", 1),
        "min_revisit_bytes": 2,
    }
    _, records_df = run_arc_conversion(
        spark,
        tmp_path,
        {"1.arc": make_version_block(1) + b"".join(captures)},
        **options,
    )
    assert [
        record_type for _, record_type in rows(records_df, "url", "record_type")
    ] == ["warcinfo", "revisit", *["response"] * 3]

    (warc_path,) = (tmp_path / "warc").glob("*.warc.gz")
    remaining, members = warc_path.read_bytes(), []
    while remaining:
        decompressor = zlib.decompressobj(31)
        members.append(decompressor.decompress(remaining))
        remaining = decompressor.unused_data
    assert len(members) == 5
    assert all(
        member.startswith(b"WARC/1.1\r\n") and member.endswith(b"\r\n\r\n")
        for member in members
    )
    assert (
        b"WARC-Date: 1996-11-04T14:21:03Z\r\n" in members[2]
        and b"WARC-IP-Address: 192.0.2.7\r\n" in members[2]
    )


def test_empty_directory_returns_no_records(spark, tmp_path):
    assert all(result.isEmpty() for result in run_arc_conversion(spark, tmp_path, {}))
