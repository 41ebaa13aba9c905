"""Test that cross-parsing matches the phrase counts of a naive search and identifies languages."""

from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_words,
    with_conflicting_columns,
)
from tests.support import rows
from tillhouse.frames import create_small_df
from tillhouse.llm.language import (
    LANE_BYTES,
    MAX_LANGUAGES,
    CrossParser,
    Lanes,
    identify_languages,
    sample_reference_texts,
)

# Three synthetic languages, two of which share most of their syllables.
SYLLABLES = {
    "aa": "ka lo mi ne su ta",
    "bb": "ka lo mi ne ör sch",
    "cc": "да не то ли мы",
}
LABELLED_SCHEMA = "doc_id bigint, text string, lang string"


def generate_language_text(rng, lang, n_words):
    return " ".join(generate_words(rng, n_words, SYLLABLES[lang]))


def count_phrases_naive(text, reference):
    n_phrases = 0
    while text:
        match_length = next(
            (end for end in range(len(text)) if text[: end + 1] not in reference),
            len(text),
        )
        text, n_phrases = text[max(match_length, 1) :], n_phrases + 1
    return n_phrases


@settings(database=None, deadline=None, derandomize=True)
@given(
    st.text("abc", max_size=80),
    st.lists(
        st.tuples(st.text("abcd"), st.sampled_from([1, 1, 150])), min_size=1, max_size=4
    ),
)
def test_phrase_counts_match_naive_greedy_parse(reference, parts):
    texts = [text.encode() * n_repeats for text, n_repeats in parts]
    phrase_counts = CrossParser(reference.encode()).count_phrases(Lanes(texts))
    assert phrase_counts.tolist() == [
        count_phrases_naive(text, reference.encode()) for text in texts
    ]


def test_phrases_span_lane_boundaries():
    reference = generate_language_text(Random(4), "aa", 1_000).encode() + b"zzzzzzz"
    # Parsing a run of one letter never resynchronises, so each lane depends on all preceding lanes.
    texts = [
        reference[100 : 100 + 5 * LANE_BYTES],
        b"",
        b"z" * 7 * 30_000,
        reference[:LANE_BYTES] + b"?",
    ]
    assert CrossParser(reference).count_phrases(Lanes(texts)).tolist() == [
        1,
        0,
        30_000,
        2,
    ]


@pytest.fixture(scope="module")
def references(spark):
    """Sample reference texts from a corpus heavily skewed towards one language, whose rows are mostly duplicates."""
    rng = Random(1)
    records = [
        (doc_id, generate_language_text(rng, lang, 80), lang)
        for doc_id, lang in enumerate(["aa"] * 200 + ["bb", "cc"] * 8)
    ]
    records += [(doc_id, "zzz " * 50, "aa") for doc_id in range(1000, 3000)]
    records += [(1, "qqq", None), (2, None, "dd"), (3, "12", "dd")]
    return sample_reference_texts(
        create_small_df(spark, records, LABELLED_SCHEMA), reference_bytes=20_000
    )


def test_references_are_size_limited_and_deduplicated(references):
    assert list(references) == ["aa", "bb", "cc"]
    assert len(references["aa"]) == 20_000 and references["aa"].count(b"zzz") <= 50


def test_identifies_language_of_unseen_texts(spark, references):
    rng, langs = Random(2), list(SYLLABLES) * 30
    docs = documents(
        spark,
        [
            (doc_id, generate_language_text(rng, lang, 12))
            for doc_id, lang in enumerate(langs)
        ],
    )
    predictions = rows(identify_languages(docs, references))
    assert [lang for _, lang, _, _ in predictions] == langs
    assert all(0.5 < score <= 1 for _, _, score, _ in predictions)


def test_prediction_uses_full_text(spark, references):
    rng = Random(3)
    docs = documents(
        spark,
        [
            (
                1,
                f"{generate_language_text(rng, 'aa', 20_000)} {generate_language_text(rng, 'cc', 80_000)}",
            )
        ],
    )
    assert rows(identify_languages(docs, references), "lang_pred") == [("cc",)]


def test_texts_without_letters_are_undetermined(spark, references):
    docs = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_ROWS, (1, "12 € 😀"), (2, "漢")])
    )
    predictions = rows(identify_languages(docs, references))
    assert len(predictions) == len(EDGE_CASE_ROWS) + 2
    assert [row for row in predictions if row[1] == "und"] == [
        (doc_id, "und", 0, None) for doc_id in (None, 1, 9001, 9002, 9003)
    ]


def test_breaks_ties_alphabetically(spark):
    predictions_df = identify_languages(
        documents(spark, [(1, "abc")]), {"y": b"abc", "x": b"abc"}
    )
    assert rows(predictions_df, "lang_pred", "score") == [("x", 0.5)]


def test_handles_empty_tables_and_rejects_too_many_languages(spark, references):
    assert sample_reference_texts(create_small_df(spark, [], LABELLED_SCHEMA)) == {}
    assert rows(identify_languages(documents(spark, [(1, "abc")]), {})) == [
        (1, "und", 0, None)
    ]
    assert identify_languages(documents(spark, []), references).isEmpty()
    with pytest.raises(ValueError, match="more than"):
        sample_reference_texts(
            create_small_df(
                spark,
                [(i, "abc", str(i)) for i in range(MAX_LANGUAGES + 1)],
                LABELLED_SCHEMA,
            )
        )
