"""Corpus-wide passage deduplication using sliding windows of lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_prepend,
    array_size,
    coalesce,
    col,
    collect_set,
    count,
    flatten,
    get,
    greatest,
    inline,
    lit,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tillhouse.frames import with_column_evaluated_once
from tillhouse.functions import is_true
from tillhouse.functions.numbers import null_to_zero
from tillhouse.functions.text import strip_white_space
from tillhouse.llm.rows import join_findings, row_key, unpack_row
from tillhouse.operators.joins import join_dimension
from tillhouse.session import configure_session
from tillhouse.storage import ScratchDirectory, materialize

WINDOW_LINES = 3


def remove_repeated_lines(
    docs: DataFrame, window_lines: int = WINDOW_LINES
) -> DataFrame:
    """Remove from each ``text`` every window of lines that occurred earlier, in the same or another document.

    Lines are split on line feeds and compared without surrounding whitespace. Blank lines are skipped
    when building windows and removed only if they fall inside a removed window. Occurrences are ordered
    by ``doc_id`` (nulls last), then by line. Rows with the same id and text count as one and get the same
    result; different texts with the same id are ordered by their hash.

    Every row is returned, with the original ``n_lines``, ``n_removed``, and the ``removed`` spans of
    line numbers (zero-based, ``end`` exclusive). A null text has no lines and stays null.
    """
    joined_df = join_findings(
        docs, row_key(docs), find_repeated_spans(docs, window_lines), "left"
    )
    lines_df = with_column_evaluated_once(joined_df, "lines", split("row.text", "\n"))
    retained_segments = zip_with(
        array_prepend(col("removed.end"), 0),
        array_append(col("removed.start"), size("lines")),
        lambda start, end: F.slice("lines", start + 1, end - start),
    )
    n_removed = aggregate(
        "removed", lit(0), lambda total, span: total + span["end"] - span["start"]
    )
    output_columns = {
        "text": coalesce(array_join(flatten(retained_segments), "\n"), "row.text"),
        "n_lines": null_to_zero(array_size("lines")).cast("bigint"),
        "n_removed": null_to_zero(n_removed).cast("bigint"),
        "removed": coalesce("removed", array()),
    }
    return unpack_row(lines_df.withColumns(output_columns), *output_columns)


def find_repeated_spans(docs: DataFrame, window_lines: int = WINDOW_LINES) -> DataFrame:
    """Return the row ``key`` and ``removed`` spans of each document that has any. Only hashes are shuffled."""
    configure_session(docs.sparkSession)
    with ScratchDirectory(docs.sparkSession) as scratch:
        windows_df = scratch.store(_hash_line_windows(docs, window_lines))
        sort_key = struct(col("key.doc_id").isNull().alias("is_last"), "key", "start")
        first_seen_df = windows_df.groupBy("hash").agg(
            when(count("*") > 1, F.min(sort_key)).alias("first")
        )
        duplicates_df = join_dimension(
            windows_df, first_seen_df.filter(col("first").isNotNull()), "hash"
        ).filter(sort_key != col("first"))
        spans_df = duplicates_df.groupBy("key").agg(
            sort_array(collect_set(struct("start", "end"))).alias("spans")
        )
        return materialize(
            spans_df.select("key", _merge_spans(col("spans")).alias("removed"))
        )


def _hash_line_windows(docs: DataFrame, window_lines: int) -> DataFrame:
    """Return each window's 128-bit ``hash``, its ``start`` and ``end`` line numbers, and its row ``key``."""
    lines = transform(split("text", "\n"), lambda line: strip_white_space(line))
    line_hashes = transform(
        lines,
        lambda line, i: when(
            line != "", struct(i.alias("no"), xxhash64(line).alias("hash"))
        ),
    )
    hashed_df = with_column_evaluated_once(
        docs.select(row_key(docs).alias("key"), "text"),
        "marks",
        array_compact(line_hashes),
    )

    def build_window(first_line: Column, index: Column) -> Column:
        hashes = [
            get("marks", index + offset)["hash"] for offset in range(window_lines)
        ]
        window_hash = struct(
            xxhash64(*hashes).alias("high"), xxhash64(lit(1), *hashes).alias("low")
        )
        end = get("marks", index + (window_lines - 1))["no"] + 1
        return struct(
            window_hash.alias("hash"), first_line["no"].alias("start"), end.alias("end")
        )

    first_lines = F.slice(
        "marks", 1, greatest(array_size("marks") - (window_lines - 1), lit(0))
    )
    return hashed_df.select("key", inline(transform(first_lines, build_window)))


def _merge_spans(spans: Column) -> Column:
    """Merge adjacent or overlapping spans. Both the starts and the ends must be in ascending order."""
    opening_spans = F.filter(
        spans, lambda span, i: ~is_true(span["start"] <= get(spans, i - 1)["end"])
    )
    closing_spans = F.filter(
        spans, lambda span, i: ~is_true(span["end"] >= get(spans, i + 1)["start"])
    )
    return zip_with(
        opening_spans,
        closing_spans,
        lambda first, last: first.withField("end", last["end"]),
    )
