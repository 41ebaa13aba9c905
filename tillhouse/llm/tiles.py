"""Pairwise comparison of a tile's shingle sets: a size filter, then a bitmap filter, then exact intersection.

A tile holds one or two blocks of sets from one size band. Each row has a ``label``, its source
``block``, its full set size ``n_shingles``, and the sorted ``shingles`` it may share with other sets.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tillhouse.llm.arrays import from_list_array, get_parent_indices

# Longer signatures bound the overlap more tightly, but take longer to compare.
BITS_PER_SHINGLE = 4


def compute_bitmap_signatures(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Build one bitmap per set, as a row of 64-bit words. Each shingle toggles the bit it hashes to."""
    n_words = int(sizes.max()) * BITS_PER_SHINGLE // 64 + 1
    bitmaps = np.zeros(len(sizes) * n_words, np.uint64)
    bits = np.uint64(1) << (shingles % 64).astype(np.uint64)
    np.bitwise_xor.at(
        bitmaps, get_parent_indices(sizes) * n_words + shingles // 64 % n_words, bits
    )
    return bitmaps.reshape(len(sizes), n_words)


def compute_overlap_bounds(
    bitmaps: np.ndarray, sizes: np.ndarray, probe: int, candidates: np.ndarray
) -> np.ndarray:
    """Return an upper bound on the overlap between set ``probe`` and each of ``candidates``.

    Every differing bit implies a shingle that is in only one of the two sets.
    """
    hamming_distances = np.bitwise_count(bitmaps[candidates] ^ bitmaps[probe]).sum(
        axis=1, dtype=np.int64
    )
    return (sizes[probe] + sizes[candidates] - hamming_distances) // 2


def _iter_similar_pairs(
    tile: pa.Table, labels: np.ndarray, min_percent: int
) -> Iterator[tuple[int, int, int, int]]:
    """Yield the row indices, intersection size and union size of each similar pair whose current ``labels`` differ."""
    shingles, offsets = from_list_array(tile["shingles"])
    sizes = np.asarray(tile["n_shingles"])
    shared_sizes = np.diff(offsets)
    blocks = np.asarray(tile["block"])
    bitmaps = compute_bitmap_signatures(shingles, shared_sizes)
    sets = np.split(shingles, offsets[1:-1])
    is_diagonal = tile["tile_row"][0] == tile["tile_column"][0]
    # Probe sets with the highest shared fraction first: they match the most, so more later pairs can be skipped.
    order = np.argsort(-shared_sizes / sizes, kind="stable")
    for start, probe in enumerate(order[:-1].tolist(), 1):
        candidates = order[start:]
        min_overlaps = -(
            -min_percent * (sizes[probe] + sizes[candidates]) // (100 + min_percent)
        )
        is_eligible = (labels[candidates] != labels[probe]) & (
            is_diagonal | (blocks[candidates] != blocks[probe])
        )
        is_eligible &= (
            np.minimum(shared_sizes[probe], shared_sizes[candidates]) >= min_overlaps
        )
        candidates = candidates[is_eligible]
        min_overlaps = min_overlaps[is_eligible]
        may_match = (
            compute_overlap_bounds(bitmaps, shared_sizes, probe, candidates)
            >= min_overlaps
        )
        for candidate, min_overlap in zip(
            candidates[may_match].tolist(), min_overlaps[may_match].tolist()
        ):
            if (
                labels[candidate] != labels[probe]
                and (overlap := _intersection_size(sets[probe], sets[candidate]))
                >= min_overlap
            ):
                yield probe, candidate, overlap, sizes[probe] + sizes[
                    candidate
                ] - overlap


def _intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    return np.count_nonzero(
        left.take(np.searchsorted(left, right), mode="clip") == right
    )


def all_links(tile: pa.Table, min_percent: int) -> pa.Table:
    """Return every similar pair in the tile."""
    labels = np.asarray(tile["label"])
    probes, matches, n_common, n_union = (
        np.array(list(_iter_similar_pairs(tile, labels, min_percent)), np.int64)
        .reshape(-1, 4)
        .T
    )
    left_ids, right_ids = np.sort([labels[probes], labels[matches]], axis=0)
    return pa.table(
        {
            "left_id": left_ids,
            "right_id": right_ids,
            "n_common": n_common,
            "n_union": n_union,
        }
    )


def merged_labels(tile: pa.Table, min_percent: int) -> pa.Table:
    """Map each non-root label to the smallest label in its connected component, skipping already connected pairs."""
    original_labels = np.asarray(tile["label"])
    labels = original_labels.copy()
    for left, right, _, _ in _iter_similar_pairs(tile, labels, min_percent):
        min_label, max_label = sorted([labels[left], labels[right]])
        labels[labels == max_label] = min_label
    return pa.table({"node": original_labels, "root": labels}).filter(
        original_labels != labels
    )
