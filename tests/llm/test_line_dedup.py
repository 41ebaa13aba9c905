"""Test that line deduplication removes duplicate line windows and keeps the first occurrence."""

from random import Random

import pytest

from tests.llm.support import EDGE_CASE_ROWS, documents, with_conflicting_columns
from tests.support import sort_rows, rows
from tillhouse.llm.line_dedup import remove_repeated_lines


def deduplicate_lines_naive(records, width):
    seen = set()
    for doc_id, text in sorted(records):
        lines, removed_indices = text.split("\n"), set()
        non_blank_indices = [i for i, line in enumerate(lines) if line.strip()]
        for window_indices in zip(
            *[non_blank_indices[offset:] for offset in range(width)]
        ):
            window = tuple(lines[i].strip() for i in window_indices)
            if window in seen:
                removed_indices.update(range(window_indices[0], window_indices[-1] + 1))
            seen.add(window)
        yield doc_id, "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        ), len(lines), len(removed_indices)


@pytest.mark.parametrize("width", [1, 3])
def test_matches_naive_sequential_deduplication(spark, width, as_if_large):
    rng = Random(width)
    lines = ["", " ", "a", " a\r", *"bcdefg"]
    records = [
        (doc_id, "\n".join(rng.choices(lines, k=rng.randrange(30))))
        for doc_id in rng.sample(range(500), 120)
    ]
    deduped_df = remove_repeated_lines(documents(spark, records), width)
    assert rows(deduped_df, "doc_id", "text", "n_lines", "n_removed") == list(
        deduplicate_lines_naive(records, width)
    )


def test_overlapping_windows_merge_into_spans(spark):
    records = [
        (1, "a\nb\nc\nd"),
        (2, "x\na\nb\n\nc\nd\ny\na\nb\nc"),
        (3, "a\nb"),
        (None, "b\nc\nd"),
        (1, "a\nb\nc\nd"),
    ]
    assert rows(
        remove_repeated_lines(documents(spark, records)), "doc_id", "text", "removed"
    ) == [
        (None, "", [{"start": 0, "end": 3}]),
        (1, "a\nb\nc\nd", []),
        (1, "a\nb\nc\nd", []),
        (2, "x\ny", [{"start": 1, "end": 6}, {"start": 7, "end": 10}]),
        (3, "a\nb", []),
    ]


def test_preserves_edge_case_rows_and_extra_columns(spark):
    deduped_df = remove_repeated_lines(
        with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    )
    expected = [(*record, "extra", "extra", "extra", []) for record in EDGE_CASE_ROWS]
    assert rows(
        deduped_df, "doc_id", "text", "row", "key", "a.b", "removed"
    ) == sort_rows(expected)


def test_deduplicates_document_with_many_lines(spark):
    text = "\n".join(map(str, range(100_000)))
    deduped_df = remove_repeated_lines(documents(spark, [(1, f"{text}\n{text}\nend")]))
    assert rows(deduped_df, "text", "n_removed") == [(f"{text}\nend", 100_000)]


def test_empty_table_returns_no_rows(spark):
    assert remove_repeated_lines(documents(spark, [])).isEmpty()
