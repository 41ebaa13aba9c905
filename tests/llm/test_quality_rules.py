"""Test quality metrics, rule ordering and short-circuit evaluation of the rule cascade."""

from collections import Counter
from random import Random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_words,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import sort_rows, rows
from tillhouse.llm import quality_rules
from tillhouse.llm.quality_rules import (
    METRICS,
    REPETITIVE,
    RULES,
    TOO_SHORT,
    Rule,
    apply_cascade,
    drop_low_quality,
    order_rules,
    plan_cascade,
)

TEXT_FRAGMENTS = [
    "a",
    "a ",
    "A ",
    "b ",
    "\n",
    "\r",
    "\x0b",
    "é",
    "\u00a0",
    "#",
    "\x00",
    "a b a b a ",
    "long-" * 5,
]


@settings(database=None, deadline=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_metrics_match_reference_counts(texts):
    for index, text in enumerate(texts):
        words = [word.decode() for word in text.encode().split()]
        ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
        counts = Counter(ngrams)
        repeated_positions = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(5)
        }
        expected = {
            "n_words": len(words),
            "word_chars": sum(map(len, words)),
            "n_symbols": text.count("#"),
            "n_repeat_words": len(repeated_positions),
            "n_doubled_words": sum(
                left == right for left, right in zip(words, words[1:])
            ),
        }
        assert {
            name: METRICS[name]([doc.encode() for doc in texts])[index]
            for name in expected
        } == expected


def test_each_rule_rejects_matching_text(spark):
    rng = Random(1)
    words = generate_words(rng, 60)
    # Synthetic texts, keyed by the rule expected to reject them.
    texts = {
        None: generate_prose(rng, 20_000),
        "too_short": "Just a few words.",
        "repetitive": " ".join(words + words[:10]),
        "many_symbols": " | ".join(words),
        "odd_word_length": " ".join(word * 8 for word in words),
        "few_letters": " ".join(map(str, range(100, 160))),
        "shouting": " ".join(words).upper(),
        "duplicate_lines": " ".join(words) + "\nsee\nmore\nsee\nsee\nmore\nsee",
        "stuttering": " ".join(f"{word} {word}" for word in words),
    }
    for cascade in (RULES, RULES[::-1]):
        verdicts_df = apply_cascade(
            documents(spark, enumerate(texts.values())), cascade
        )
        assert rows(verdicts_df) == [
            (doc_id, name is None, name) for doc_id, name in enumerate(texts)
        ]


def test_values_at_threshold_are_accepted(spark):
    words = [f"w{i}" for i in range(45)]
    texts = [words[:9], words[:10], words + words[:5], words[:44] + words[:5]]
    verdicts_df = apply_cascade(
        documents(spark, enumerate(map(" ".join, texts))), [TOO_SHORT, REPETITIVE]
    )
    assert rows(verdicts_df, "doc_id", "kept") == [
        (0, False),
        (1, True),
        (2, True),
        (3, False),
    ]


def test_rules_are_ordered_by_marginal_rejections_per_marginal_cost():
    costly = Rule("costly", "a")
    cheap = Rule("cheap", "b")
    redundant = Rule("redundant", "c")
    free = Rule("free", "b")
    rejected = np.array([[1, 1, 1, 0], [1, 1, 1, 0], [1, 0, 0, 0], [1, 0, 0, 1]], bool)
    order = order_rules(
        [costly, cheap, redundant, free], rejected, {"a": 10, "b": 1, "c": 2}
    )
    assert order == [cheap, free, costly, redundant]


def test_plan_cascade_puts_the_only_rejecting_rule_first(spark):
    rng = Random(2)
    docs = documents(
        spark,
        [
            (
                doc_id,
                (
                    generate_prose(rng, 3).upper()
                    if doc_id % 2
                    else generate_prose(rng, 3)
                ),
            )
            for doc_id in range(300)
        ],
    )
    cascade = plan_cascade(docs, sample_rows=50)
    assert cascade[0].name == "shouting" and set(cascade) == set(RULES)


def test_cascade_short_circuits_after_rejection(spark, monkeypatch):
    def assert_only_long_texts(texts):
        assert min(map(len, texts)) > 50
        return [0] * len(texts)

    monkeypatch.setitem(quality_rules.METRICS, "n_repeat_words", assert_only_long_texts)
    docs = documents(
        spark, [(1, "short"), (2, generate_prose(Random(3), 2))], partitions=1
    )
    assert rows(apply_cascade(docs, [TOO_SHORT, REPETITIVE]), "doc_id", "kept") == [
        (1, False),
        (2, True),
    ]


def test_drops_edge_case_rows_and_preserves_columns_of_valid_rows(spark):
    valid_rows = [(doc_id, generate_prose(Random(4), 2)) for doc_id in (None, 1, 1)]
    filtered_df = drop_low_quality(
        with_conflicting_columns(documents(spark, EDGE_CASE_ROWS + valid_rows))
    )
    assert rows(filtered_df) == rows(
        with_conflicting_columns(documents(spark, sort_rows(valid_rows)))
    )
    assert drop_low_quality(documents(spark, [])).isEmpty()


def test_preserves_column_with_unsupported_arrow_type(spark):
    docs = documents(
        spark,
        [
            *EDGE_CASE_ROWS,
            *[(None, generate_prose(Random(6), 3))] * 2,
            (1, generate_prose(Random(7), 3)),
        ],
    )
    filtered_df = drop_low_quality(docs.selectExpr("*", "INTERVAL 14 MONTHS AS age"))
    assert rows(filtered_df.selectExpr("doc_id", "CAST(age AS int)")) == [
        (None, 14),
        (None, 14),
        (1, 14),
    ]
