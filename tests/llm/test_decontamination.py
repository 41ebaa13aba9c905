"""Test that the prefix-filtered join matches the same words as a naive sliding-window scan."""

import math
import re
from random import Random

import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_words,
    with_conflicting_columns,
)
from tests.support import sort_rows, rows
from tillhouse.frames import create_small_df
from tillhouse.llm import decontamination
from tillhouse.llm.decontamination import drop_contaminated, find_contamination


def benchmark(spark, items):
    return create_small_df(spark, items, "item_id bigint, text string")


def tokenize_words(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def find_contamination_naive(doc_id, text, items, min_percent):
    words = tokenize_words(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_words in (
        (item_id, tokenize_words(item_text)) for item_id, item_text in items
    ):
        window_size = min(len(item_words), 10)
        ngram_size = min(window_size, 5)
        offsets = range(window_size - ngram_size + 1)
        for window in (
            item_words[i : i + window_size]
            for i in range(len(item_words) - window_size + 1)
            if item_words
        ):
            for start in range(len(words) - window_size + 1):
                n_matches = sum(
                    words[start + i : start + i + ngram_size]
                    == window[i : i + ngram_size]
                    for i in offsets
                )
                if n_matches >= math.ceil(len(offsets) * min_percent / 100):
                    matched_positions.update(range(start, start + window_size))
                    matched_item_ids.add(item_id)
    return doc_id, len(words), len(matched_positions), sorted(matched_item_ids - {None})


@pytest.fixture(scope="module")
def planted():
    """Build benchmark items of varying length and documents quoting them in full, in part, edited or at a boundary."""
    rng = Random(8)
    texts = [generate_words(rng, size) for size in (1, 2, 4, 5, 7, 9, 10, 11, 25)] + [
        ["la"] * 12
    ]
    texts += [texts[8][3:9], texts[8][10:] + ["é", "İx"]]
    items = [(item_id, " ".join(words)) for item_id, words in enumerate(texts)]
    items += [
        (20, None),
        (21, "?!"),
        items[6],
        (None, "and the second"),
        (7, "one row twice"),
    ]
    records = []
    for doc_id in range(120):
        excerpt = list(rng.choice(texts))[rng.choice([0, 0, 1, 4]) :] * rng.choice(
            [1, 1, 2]
        )
        if excerpt and doc_id % 3 == 0:
            excerpt[rng.randrange(len(excerpt))] = "other"
        words = (
            generate_words(rng, rng.choice([0, 2, 15]))
            + excerpt
            + generate_words(rng, rng.choice([0, 15]))
        )
        records.append((doc_id, rng.choice([" ", ", ", "_\n"]).join(words).title()))
    return records + EDGE_CASE_ROWS, items


@pytest.mark.parametrize("percent, filter_bits", [(100, 2**29), (100, 64), (50, 2**29)])
def test_contamination_matches_naive_sliding_window(
    spark, planted, percent, filter_bits, monkeypatch, as_if_large
):
    monkeypatch.setattr(decontamination, "MAX_FILTER_BITS", filter_bits)
    records, items = planted
    result_df = find_contamination(
        documents(spark, records), benchmark(spark, items), min_percent=percent
    )
    assert rows(result_df) == sort_rows(
        find_contamination_naive(*record, items, percent) for record in records
    )


def test_drops_only_contaminated_rows(spark):
    item = "one two three four five six seven eight nine ten eleven"
    records = [
        (1, "filler " * 200_000 + item),
        (1, item[:44]),
        (None, item[4:]),
        (2, None),
    ]
    docs = with_conflicting_columns(documents(spark, records))
    clean_df = drop_contaminated(
        docs, with_conflicting_columns(benchmark(spark, [(1, item)]))
    )
    assert clean_df.columns == docs.columns
    assert rows(clean_df, "doc_id", "text") == [(1, item[:44]), (2, None)]


def test_empty_tables(spark):
    assert rows(
        find_contamination(documents(spark, [(1, "a b")]), benchmark(spark, []))
    ) == [(1, 2, 0, [])]
    assert find_contamination(
        documents(spark, []), benchmark(spark, [(1, "a b")])
    ).isEmpty()
