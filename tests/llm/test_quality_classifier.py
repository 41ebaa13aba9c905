"""Test forward-backward marginals against brute-force enumeration, and line-level quality classification."""

from itertools import product
from random import Random

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import rows
from tillhouse.frames import create_small_df
from tillhouse.llm.line_crf import SCALAR_CHAIN_THRESHOLD, ChainLayout
from tillhouse.llm.quality_classifier import score_quality, train_quality_model


def labels(spark, records):
    return create_small_df(spark, records, "doc_id bigint, quality int")


def generate_quality_text(rng, quality, num_lines):
    """Generate prose, deliberately corrupting it when ``quality`` is 0."""
    text = generate_prose(rng, num_lines, rng.randint(4, 30))
    return (
        text
        if quality
        else rng.choice([text.upper().replace(" ", "!! "), text.replace(" ", " | ")])
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(1)
    docs = documents(
        spark,
        [
            (doc_id, generate_quality_text(rng, doc_id % 2, rng.randint(1, 8)))
            for doc_id in range(400)
        ]
        + EDGE_CASE_ROWS,
    )
    label_rows = [(doc_id, doc_id % 2) for doc_id in range(400)] + [
        (None, 1),
        (1, None),
        (2, 1),
        (3, 7),
        (777, 0),
        (9001, 0),
        (9005, 1),
    ]
    return train_quality_model(
        with_conflicting_columns(docs),
        labels(spark, label_rows),
        max_docs=300,
        max_lines=5,
    )


@pytest.mark.parametrize("coupling", [-1.0, 0.0, 2.5])
def test_marginals_match_brute_force_enumeration(coupling):
    sizes = [3, 0, 1, 6]
    expected_marginals = []
    expected_agreement = []
    emissions = np.random.default_rng(1).normal(0, 2, sum(sizes))
    for chain_emissions in filter(len, np.split(emissions, np.cumsum(sizes))):
        labellings = np.array(list(product([0, 1], repeat=len(chain_emissions))))
        same_label = labellings[:, 1:] == labellings[:, :-1]
        weights = np.exp(
            labellings @ chain_emissions + coupling * same_label.sum(axis=1)
        )
        expected_marginals.extend(weights @ labellings / weights.sum())
        expected_agreement.extend(weights @ same_label / weights.sum())
    actual_marginals, actual_agreement = ChainLayout(sizes).marginals(
        emissions, coupling
    )
    assert actual_marginals == pytest.approx(
        expected_marginals
    ) and actual_agreement == pytest.approx(expected_agreement)


def test_classifies_unseen_documents_correctly(spark, model):
    rng = Random(2)
    docs = documents(
        spark,
        [
            (doc_id, generate_quality_text(rng, doc_id % 2, rng.randint(1, 8)))
            for doc_id in range(200)
        ],
    )
    assert model.coupling > 0
    assert all(
        (score >= 0.5) == doc_id % 2
        for doc_id, score in rows(score_quality(docs, model), "doc_id", "score")
    )


def test_document_score_is_length_weighted_mean_of_line_scores(spark, model):
    rng = Random(3)
    clean_text = generate_prose(rng, 6_000)
    corrupted_text = generate_prose(rng, 2_000).replace(" ", " | ")
    ((_, score, line_scores),) = rows(
        score_quality(
            documents(spark, [(1, f"{clean_text}\n\n{corrupted_text}")]), model
        )
    )
    lengths = [len(line) for line in f"{clean_text}\n{corrupted_text}".split("\n")]
    assert min(line_scores[:5_999]) > 0.5 > max(line_scores[6_001:])
    assert score == pytest.approx(np.average(line_scores, weights=lengths), abs=1e-6)


def test_edge_case_rows_are_scored_and_blank_rows_score_zero(spark, model):
    actual = rows(
        score_quality(with_conflicting_columns(documents(spark, EDGE_CASE_ROWS)), model)
    )
    assert len(actual) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score, _ in actual
    )
    assert [row for row in actual if not row[2]] == [
        (doc_id, 0, []) for doc_id in (None, 9001, 9002, 9003)
    ]


def test_empty_tables(spark, model):
    docs = documents(spark, [(1, "Some text.")])
    assert rows(
        score_quality(docs, train_quality_model(docs, labels(spark, []))), "score"
    ) == [(0.5,)]
    assert score_quality(documents(spark, []), model).isEmpty()


def compute_marginals_naive(emissions, coupling):
    """Run a reference forward-backward pass on one chain, tracking both label probabilities for each line."""
    transitions = np.exp(coupling * np.eye(2))
    potentials = np.exp(np.outer(emissions, [0, 1]))

    def compute_messages(line_potentials):
        messages = [np.ones(2)]
        for potential in line_potentials[:-1]:
            message = (messages[-1] * potential) @ transitions
            messages.append(message / message.sum())
        return np.array(messages)

    joint = (
        compute_messages(potentials)
        * potentials
        * compute_messages(potentials[::-1])[::-1]
    )
    return joint[:, 1] / joint.sum(axis=1)


@pytest.mark.parametrize("coupling", [-2.0, 0.0, 3.0, 50.0])
def test_marginals_match_reference_for_skewed_chain_lengths(coupling):
    rng = np.random.default_rng(7)
    sizes = rng.permutation(
        [*rng.integers(0, 30, 5 * SCALAR_CHAIN_THRESHOLD), 0, 1, 400, 3_000]
    )
    emissions = [rng.normal(0, 4, size) for size in sizes]
    marginals, _ = ChainLayout(sizes).marginals(np.concatenate(emissions), coupling)
    assert marginals == pytest.approx(
        np.concatenate(
            [compute_marginals_naive(chain, coupling) for chain in emissions]
        ),
        abs=1e-9,
    )


def test_neighbour_weighting_matches_between_scoring_and_training():
    rng = np.random.default_rng(8)
    chains = ChainLayout([3, 0, 1, 2])
    features = rng.normal(size=(6, 4))
    weights = rng.normal(size=15)
    assert chains.emissions(features, weights) == pytest.approx(
        chains.with_neighbours(features) @ weights
    )
