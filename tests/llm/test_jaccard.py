"""Test that the tiled Jaccard similarity join finds the same pairs and groups as a naive all-pairs comparison."""

from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_words,
    with_conflicting_columns,
)
from tests.support import sort_rows, rows
from tillhouse.frames import create_small_df
from tillhouse.llm import jaccard, tiles
from tillhouse.llm.components import connected_components
from tillhouse.llm.jaccard import (
    JoinSettings,
    drop_near_duplicates,
    find_similar_groups,
    find_similar_pairs,
)
from tillhouse.llm.shingles import partition_into_chunks, find_shared_shingles
from tillhouse.storage import ScratchDirectory

SETTINGS = {
    "default": JoinSettings(),
    "tiny blocks": JoinSettings(chunk_bytes=5_000, fan_out_bits=2, block_sets=3),
    "loose single words": JoinSettings(shingle_words=1, min_percent=40, block_sets=8),
}


def build_shingle_set(text, shingle_size=5):
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, 1))
        if words
    )


def find_similar_pairs_naive(records, settings):
    shingle_sets = [
        (doc_id, build_shingle_set(text, settings.shingle_words))
        for doc_id, text in records
        if doc_id is not None
    ]
    return [
        (a, b, len(left & right), len(left | right))
        for (a, left), (b, right) in combinations(
            sorted(shingle_sets, key=lambda entry: entry[0]), 2
        )
        if left and 100 * len(left & right) >= settings.min_percent * len(left | right)
    ]


def find_component_roots(edges):
    roots = {node: node for edge in edges for node in edge[:2]}
    while unmerged_edges := [(a, b) for a, b, *_ in edges if roots[a] != roots[b]]:
        for a, b in unmerged_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


def apply_random_edits(rng, words, n_edits):
    words = list(words)
    for _ in range(n_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randrange(2)] = generate_words(rng, rng.randrange(3))
    return words


@pytest.fixture(scope="module")
def corpus():
    """Build clusters around the similarity threshold, a transitive chain, texts across size bands and a shared footer."""
    rng, texts = Random(3), []
    footer = generate_words(rng, 30)
    for size in (3, 6, 12, 35, 70, 140):
        base_words = generate_words(rng, size)
        texts += [
            apply_random_edits(rng, base_words, rng.randrange(size // 20 + 2))
            for _ in range(22)
        ]
    long_text = generate_words(rng, 400)
    texts += [long_text[start : start + 60] for start in range(0, 300, 7)] + [
        long_text[-length:] for length in range(5, 90, 4)
    ]
    texts += [generate_words(rng, rng.randrange(12)) + footer for _ in range(40)]
    doc_ids = rng.sample(range(1000), len(texts))
    return [
        (doc_id, " ".join(words).upper() if doc_id % 5 == 0 else "\t".join(words))
        for doc_id, words in zip(doc_ids, texts)
    ]


@pytest.mark.parametrize("settings", SETTINGS.values(), ids=SETTINGS)
def test_groups_match_naive_all_pairs(spark, corpus, settings, as_if_large):
    records = [
        *corpus,
        *EDGE_CASE_ROWS,
        (9006, corpus[70][1]),
        (9006, corpus[100][1]),
        (None, corpus[0][1]),
    ]
    roots = find_component_roots(find_similar_pairs_naive(records, settings))
    expected = [
        (
            doc_id,
            len(build_shingle_set(text, settings.shingle_words)),
            roots.get(doc_id, doc_id),
        )
        for doc_id, text in records
    ]
    assert rows(find_similar_groups(documents(spark, records), settings)) == sort_rows(
        expected
    )


@pytest.mark.parametrize("settings", SETTINGS.values(), ids=SETTINGS)
def test_pairs_and_duplicates_match_naive_all_pairs(spark, corpus, settings):
    pairs = find_similar_pairs_naive(corpus, settings)
    set_ids = find_component_roots([pair for pair in pairs if pair[2] == pair[3]])
    duplicates = {
        doc_id: set_id for doc_id, set_id in set_ids.items() if doc_id != set_id
    }
    pairs_df, duplicates_df = find_similar_pairs(documents(spark, corpus), settings)
    assert rows(duplicates_df) == sorted(duplicates.items())
    assert rows(pairs_df) == [
        pair for pair in pairs if not duplicates.keys() & pair[:2]
    ]


def test_shared_shingles_are_independent_of_fan_out(spark, corpus):
    docs = documents(spark, corpus)
    with ScratchDirectory(spark) as scratch:
        chunks = partition_into_chunks(docs, 3_000, scratch)
        high_fan_out_rows, low_fan_out_rows = (
            rows(find_shared_shingles(chunks, 5, 75, fan_out_bits))
            for fan_out_bits in (14, 3)
        )
    assert high_fan_out_rows == low_fan_out_rows and any(
        prefix for *_, prefix in high_fan_out_rows
    )


@pytest.mark.parametrize("doc_id", [5000, None])
def test_heavily_duplicated_row_does_not_skew_chunks(spark, corpus, doc_id):
    docs = documents(spark, [*corpus, *[(doc_id, corpus[100][1])] * 500])
    with ScratchDirectory(spark) as scratch:
        chunk_sizes_df = (
            partition_into_chunks(docs, 20_000, scratch)
            .texts.groupBy("chunk")
            .agg(F.sum(F.length("text")))
        )
        assert max(size for _, size in rows(chunk_sizes_df)) < 2 * 20_000


def test_duplicates_split_across_chunks_get_same_group(spark, corpus):
    settings = JoinSettings(chunk_bytes=20_000)
    hot_row = (5000, corpus[100][1] + " end")
    roots = find_component_roots(find_similar_pairs_naive([*corpus, hot_row], settings))
    records = [*corpus, *[hot_row] * 500]
    expected = [
        (doc_id, len(build_shingle_set(text)), roots.get(doc_id, doc_id))
        for doc_id, text in records
    ]
    assert roots[5000] != 5000
    assert rows(find_similar_groups(documents(spark, records), settings)) == sort_rows(
        expected
    )


def test_threshold_is_inclusive_and_smallest_id_is_kept(spark):
    records = [
        (4, "a b c d e f g"),
        (2, "a b c d e f g h"),
        (6, "p q r s t u"),
        (8, "p q r s t u v"),
    ]
    docs = with_conflicting_columns(documents(spark, [*records, (1, None), (3, "")]))
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert rows(deduped_df, "doc_id") == [(1,), (2,), (3,), (6,), (8,)]


def test_compares_long_texts_without_truncation(spark):
    words = [f"w{i}" for i in range(300_000)]
    texts = [words[:200_000], words[10_000:210_000], words[:100_000] + words[200_000:]]
    groups_df = find_similar_groups(documents(spark, enumerate(map(" ".join, texts))))
    assert rows(groups_df) == [(0, 199_996, 0), (1, 199_996, 0), (2, 199_996, 2)]


def test_large_near_duplicate_group_avoids_all_pairs_comparison(spark, monkeypatch):
    rng, tile_row_counts = Random(5), []
    base_words = generate_words(rng, 150)
    original_compare = jaccard._TiledJoin.compare

    def compare_spy(join, tile_rows, *args):
        tile_row_counts.append(tile_rows.count())
        return original_compare(join, tile_rows, *args)

    monkeypatch.setattr(jaccard._TiledJoin, "compare", compare_spy)
    docs = documents(
        spark,
        [
            (doc_id, " ".join(apply_random_edits(rng, base_words, 1)))
            for doc_id in range(1500)
        ],
    )
    assert set(
        rows(find_similar_groups(docs, JoinSettings(block_sets=16)), "component_id")
    ) == {(0,)}
    assert tile_row_counts[0] < 8 * 1500 and tile_row_counts[1] == 0


def test_empty_table_returns_no_groups_or_pairs(spark):
    docs = documents(spark, [])
    assert all(
        result.isEmpty()
        for result in (find_similar_groups(docs), *find_similar_pairs(docs))
    )


def test_signatures_bound_overlap_and_prune_disjoint_sets():
    rng = np.random.default_rng(1)
    hashes = rng.integers(0, 2**63, 900)
    sets = [hashes[start : start + 300] for start in range(0, 600, 20)]
    sizes = np.full(len(sets), 300)
    bounds = tiles.compute_overlap_bounds(
        tiles.compute_bitmap_signatures(np.concatenate(sets), sizes),
        sizes,
        0,
        np.arange(len(sets)),
    )
    assert all(
        bound >= len(np.intersect1d(sets[0], other))
        for bound, other in zip(bounds, sets)
    )
    assert bounds[0] == 300 and bounds[15:].max() < 150


def test_connected_components_on_long_chain_and_star_graphs(spark):
    rng = Random(2)
    chain = rng.sample(range(500), 500)
    edges = [*zip(chain, chain[1:]), *((900, leaf) for leaf in range(600, 800))]
    edges += [(1000, 1000), (1001, 1002), (1002, 1001)]
    with ScratchDirectory(spark) as scratch:
        components_df = connected_components(
            create_small_df(spark, [*edges, (None, 5)], "a bigint, b bigint"), scratch
        )
        assert rows(components_df) == sorted(
            (node, root)
            for node, root in find_component_roots(edges).items()
            if node != root
        )
