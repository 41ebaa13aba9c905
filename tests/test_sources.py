"""Test readers and parsers against Python's standard library, and writers with round trips."""

import csv
import json
import re
from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, inline, lit, repeat

from tests.support import sort_rows, read_records, rows
from tillhouse.frames import create_small_df
from tillhouse.plans.ingest.logs import access_log_ingest
from tillhouse.session import overridden
from tillhouse.sources import files
from tillhouse.sources.database import SETTINGS_PREFIX, Database
from tillhouse.sources.json_text import is_json, with_parsed_json

EDGE_CASE_ROWS = [
    (1, ' a, "b" ', Decimal("-0.50"), date(2024, 2, 29)),
    (2, "", None, None),
    (3, None, Decimal("9999999999.99"), date(1969, 12, 31)),
    (4, "two\nlines \\ é🙂", Decimal("0.00"), None),
    (5, "\uffff", None, None),
]
EDGE_CASE_SCHEMA = "id int, note string, amount decimal(12,2), day date"
LANDED_AT = "2025-01-01 00:00:00Z"


def read_landing_records(source_dir, folder, extension):
    landing_files = read_records(source_dir, "landing_files")
    return [
        file
        for file in landing_files
        if re.fullmatch(rf"{folder}/.*\.{extension}", file["file_path"])
    ]


def to_date(text):
    try:
        return (
            date.fromisoformat(text)
            if re.fullmatch(r"\d{4}-\d\d-\d\d", text or "")
            else None
        )
    except ValueError:
        return None


def to_number(text):
    return float(text) if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text or "") else None


def parse_csv_line(line):
    """Return the line's fields, or an empty list if an unclosed quote makes csv.reader consume the next line."""
    fields, *remaining_rows = csv.reader([line, "next"], skipinitialspace=True)
    return [field.strip(" ") or None for field in fields] if remaining_rows else []


def make_large_file_df(spark, prefix, chunk, repeat_count, suffix):
    text = concat(lit(prefix), repeat(lit(chunk), col("id").cast("int")), lit(suffix))
    return spark.range(repeat_count, repeat_count + 1, 1, 1).select(
        lit("large.json").alias("file_path"), text.alias("text")
    )


def test_json_array_exceeding_value_size_limit_is_fully_parsed(spark):
    element = json.dumps({"n": 1, "note": "x" * 14_000})
    file_df = make_large_file_df(spark, "[", f"{element},", 10_000, '{"n": 5}]')
    parsed_df = with_parsed_json(file_df, "text", "array<struct<n: bigint>>")
    assert rows(parsed_df.select(inline("doc")).agg(F.sum("n"))) == [(10_005,)]


def test_json_string_exceeding_parser_limit_raises_unless_skipped(spark):
    file_df = make_large_file_df(
        spark, '{"source": "s", "data": [{"note": "', "x", 21_000_000, '"}]}'
    )
    assert rows(
        with_parsed_json(file_df, "text", "source string").select("doc.source")
    ) == [("s",)]
    with pytest.raises(Exception, match="file_path large.json is too large"):
        rows(
            with_parsed_json(
                file_df, "text", "data array<struct<note: string>>"
            ).select("doc")
        )


def test_json_envelope_keeps_other_fields_on_type_mismatch(spark):
    payloads = [
        '{"data": {"n": 1}, "source": "s"}',
        '{"data": "", "source": 7}',
        '[{"source": "s"}]',
        '"{}"',
    ]
    json_df = create_small_df(spark, enumerate(payloads), "id int, text string")
    parsed_df = with_parsed_json(json_df, "text", "data array<int>, source string")
    expected_docs = [
        {"data": None, "source": "s"},
        {"data": None, "source": "7"},
        None,
        None,
    ]
    assert rows(parsed_df, "id", "doc") == list(enumerate(expected_docs))


def test_is_json_validates_entire_string(spark):
    valid = ["{}", " [1, 2] ", "null", '"x"', '{"a": 1, "a": 2}']
    # These inputs are intentionally malformed.
    malformed = [
        None,
        "",
        "{} {}",
        "{},",
        "1, 2",
        "1], [2",
        "1, 0]",
        "{'a': 1}",
        "[1,]",
        "NaN",
        "<html>",
        '{"a": 01}',
    ]
    malformed += [
        '1, "a": 2',
        '1, "seal": 0}',
        "{}}",
        '["a\tb"]',
        '["\\x"]',
        '{"a": [1, 2}',
    ]
    json_df = create_small_df(
        spark, [(text,) for text in valid + malformed], "text string"
    )
    results = dict(rows(json_df.select("text", is_json("text"))))
    assert results == dict.fromkeys(valid, True) | dict.fromkeys(malformed, False)


def test_json_type_mismatch_nulls_only_affected_value(spark):
    document = [
        {"n": 1, "x": 2},
        {"n": "1", "x": "2"},
        {"n": 1.5, "x": True},
        {"n": 2**63, "x": 1e300},
        7,
    ]
    json_df = create_small_df(spark, [(json.dumps(document),)], "text string")
    ((parsed,),) = rows(
        with_parsed_json(json_df, "text", "array<struct<n: bigint, x: double>>"), "doc"
    )
    all_nulls = {"n": None, "x": None}
    assert parsed == [
        {"n": 1, "x": 2.0},
        all_nulls,
        all_nulls,
        {"n": None, "x": 1e300},
        None,
    ]


def test_csv_and_json_lines_round_trip(spark, tmp_path):
    df = create_small_df(spark, EDGE_CASE_ROWS, EDGE_CASE_SCHEMA)
    files.write_csv(df, f"{tmp_path}/csv")
    assert rows(
        files.read_csv(spark, f"{tmp_path}/csv", df.schema), *df.columns
    ) == rows(df)
    assert rows(files.write_json_lines(df, f"{tmp_path}/json")) == rows(df)


def test_csv_file_is_split_across_partitions_unless_multiline(spark, tmp_path):
    schema = create_small_df(spark, [], "id int, note string").schema
    for name, last_note, is_splittable in [
        ("plain.csv", "z", True),
        ("broken.csv", "y\nz", False),
    ]:
        notes = ["a, b"] * 500 + [last_note]
        (tmp_path / name).write_text(
            "id,note\n" + "".join(f'{i},"{note}"\n' for i, note in enumerate(notes))
        )
        with overridden(spark, {"spark.sql.files.maxPartitionBytes": 1000}):
            loaded_df = files.read_csv(spark, str(tmp_path / name), schema)
            assert (loaded_df.rdd.getNumPartitions() > 1) == is_splittable
            assert rows(loaded_df, "id", "note") == list(enumerate(notes))


def test_write_fails_if_output_directory_exists(spark, tmp_path):
    with pytest.raises(AnalysisException, match="already exists"):
        files.write_csv(spark.range(1), str(tmp_path))


def test_log_files_keep_their_line_numbers_when_split(spark, tmp_path):
    # Synthetic requests; every seventh line is blank.
    lines = [
        "" if n % 7 == 0 else f'192.0.2.1 - - [x] "GET /{n}" 200 1 "-" "-"'
        for n in range(1, 400)
    ]
    (tmp_path / "access_log").mkdir()
    for name in ("a.log", "b.log"):
        (tmp_path / "access_log" / name).write_text("\n".join(lines))
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": 1000}):
        loaded = rows(access_log_ingest(spark, str(tmp_path)), "line_num", "endpoint")
    assert loaded == sort_rows([(n, f"/{n}") for n in range(1, 400) if n % 7] * 2)


def test_database_round_trip_with_partitioned_read(spark):
    database = Database.in_process(spark)
    df = create_small_df(spark, EDGE_CASE_ROWS, EDGE_CASE_SCHEMA)
    database.write("notes", df)
    loaded_df = database.read(spark, "notes", "id")
    assert rows(loaded_df) == rows(df)
    assert loaded_df.rdd.getNumPartitions() > 1


def test_database_uses_session_config_and_hides_password(spark):
    # The URL and password are dummy test values.
    options = {
        "url": "jdbc:postgresql://db.invalid/shop",
        "user": "ann",
        "password": "not-a-secret",
    }
    with overridden(
        spark, {SETTINGS_PREFIX + key: value for key, value in options.items()}
    ):
        database = Database.of(spark)
    assert {"url": database.url, **database.options} == options
    assert "not-a-secret" not in repr(database)
