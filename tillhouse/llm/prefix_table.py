"""Byte-pair encoding using a table of each prefix's last token instead of iterative merging.

Two tokens are *compatible* if their concatenated text encodes to exactly those two tokens. A token sequence is the
encoding of its text if and only if all adjacent pairs are compatible. So among the tokens that end a prefix, found
by an Aho-Corasick automaton, exactly one is compatible with the last token of the text before it. The table stores
that token for every prefix, and the encoding is recovered by backtracking.
"""

from collections import defaultdict
from functools import cache
from itertools import pairwise

import numpy as np

from tillhouse.llm.arrays import lookup_sorted, sizes_to_offsets, get_local_indices

NO_MERGE_SCORE = -np.inf
# Size of the pair compatibility cache; a prime distributes the keys evenly.
PAIR_CACHE_SLOTS = 2_097_143
# A vectorised step costs as much as tens of scalar steps, so the last few long strings finish in a scalar loop.
SCALAR_STRING_THRESHOLD = 16
LONG_STRING_THRESHOLD = 64


class TokenPairChecker:
    """Checks whether token pairs are compatible by replaying the merges that build them."""

    def __init__(self, ids: dict[str, int], scores: list[float]) -> None:
        self._size = len(scores)
        shape = self._size, max(map(len, ids))
        # Indexed by token and merge step: the score of the next merge, and the token's first and last parts.
        self._next = np.full(shape, NO_MERGE_SCORE)
        self._head = np.zeros(shape, int)
        self._tail = np.zeros(shape, int)
        self.buildable = {
            piece: token
            for piece, token in ids.items()
            if self._record(piece, ids, scores)
        }
        merges = sorted(
            (ids[piece[:split]] * self._size + ids[piece[split:]], scores[token])
            for piece, token in ids.items()
            for split in range(1, len(piece))
            if piece[:split] in ids and piece[split:] in ids
        )
        self._pairs = np.array([pair_key for pair_key, _ in merges])
        self._pair_scores = np.array([score for _, score in merges])
        self._verdicts = np.full(PAIR_CACHE_SLOTS, -1)

    def _record(self, piece: str, ids: dict[str, int], scores: list[float]) -> bool:
        """Record the piece's merges (highest score first, leftmost on ties) and return whether they yield one token."""
        token, parts = ids[piece], list(piece)
        for step in range(len(piece)):
            self._head[token, step], self._tail[token, step] = (
                ids[parts[0]],
                ids[parts[-1]],
            )
            merge_scores = [
                scores[ids[left + right]] if left + right in ids else NO_MERGE_SCORE
                for left, right in pairwise(parts)
            ]
            if (
                best_score := max(merge_scores, default=NO_MERGE_SCORE)
            ) == NO_MERGE_SCORE:
                break
            index, self._next[token, step] = merge_scores.index(best_score), best_score
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        return len(parts) == 1

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys = left * self._size + right
        cache_entries = self._verdicts[pair_keys % PAIR_CACHE_SLOTS]
        misses = np.flatnonzero(cache_entries >> 1 != pair_keys)
        if len(misses):
            cache_entries[misses] = 2 * pair_keys[misses] + self._replay(
                left[misses], right[misses]
            )
            self._verdicts[pair_keys[misses] % PAIR_CACHE_SLOTS] = cache_entries[misses]
        return cache_entries & 1 == 1

    def _replay(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay both tokens' merges, returning True where no merge across their boundary ever takes priority."""
        is_compatible = np.ones(len(left), bool)
        pair_indices = np.arange(len(left))
        left_step = right_step = np.zeros(len(left), int)
        while len(pair_indices):
            left_scores = self._next[left, left_step]
            right_scores = self._next[right, right_step]
            boundary_keys = (
                self._tail[left, left_step] * self._size + self._head[right, right_step]
            )
            boundary_scores = lookup_sorted(
                self._pairs, self._pair_scores, boundary_keys, NO_MERGE_SCORE
            )
            crosses_boundary = (boundary_scores > left_scores) & (
                boundary_scores >= right_scores
            )
            is_compatible[pair_indices[crosses_boundary]] = False
            is_active = ~crosses_boundary & (
                np.maximum(left_scores, right_scores) > NO_MERGE_SCORE
            )
            state = (
                pair_indices,
                left,
                right,
                left_step + (left_scores >= right_scores),
                right_step + (left_scores < right_scores),
            )
            pair_indices, left, right, left_step, right_step = (
                values[is_active] for values in state
            )
        return is_compatible


class PrefixTable:
    """Encodes a batch of code point strings one position at a time, vectorised across the strings."""

    def __init__(self, ids: dict[str, int], scores: list[float]) -> None:
        self._test = TokenPairChecker(ids, scores)
        multi_char_pieces = [piece for piece in self._test.buildable if len(piece) > 1]
        # Characters that occur in a multi-character piece are numbered from 1; all others map to symbol 0.
        symbols = {
            char: i for i, char in enumerate(sorted(set("".join(multi_char_pieces))), 1)
        }
        self._symbol = np.zeros(0x110000, np.int32)
        self._single = np.full(0x110000, -1, np.int32)
        self._symbol[[ord(char) for char in symbols]] = list(symbols.values())
        self._length = np.ones(len(scores), int)
        for piece, token in ids.items():
            self._length[token] = len(piece)
            if len(piece) == 1:
                self._single[ord(piece)] = token
        self._joins = np.zeros((len(symbols) + 1,) * 2, bool)
        for left, right in {
            pair for piece in multi_char_pieces for pair in pairwise(piece)
        }:
            self._joins[symbols[left], symbols[right]] = True
        self._build_automaton(
            {piece: ids[piece] for piece in [*symbols, *multi_char_pieces]}, symbols
        )

    def _build_automaton(self, ids: dict[str, int], symbols: dict[str, int]) -> None:
        """Build an Aho-Corasick automaton with a dense transition table and the tokens that end in each state."""
        prefixes = sorted(
            {piece[:end] for piece in ids for end in range(len(piece) + 1)} | {""},
            key=len,
        )
        children = defaultdict(list)
        for state, prefix in enumerate(prefixes[1:], 1):
            children[prefix[:-1]].append((symbols[prefix[-1]], state))
        self._goto = np.zeros(
            (len(prefixes), len(symbols) + 1), np.min_scalar_type(len(prefixes))
        )
        failure_links = [0] * len(prefixes)
        matches = [[]] * len(prefixes)
        for state, prefix in enumerate(prefixes):
            self._goto[state] = self._goto[failure_links[state]]
            matches[state] = ([ids[prefix]] if prefix in ids else []) + matches[
                failure_links[state]
            ]
            for symbol, child in children[prefix]:
                failure_links[child], self._goto[state, symbol] = (
                    self._goto[state, symbol],
                    child,
                )
        self._match_counts = np.array([len(tokens) for tokens in matches])
        self._match_starts = sizes_to_offsets(self._match_counts)
        self._matches = np.array([token for tokens in matches for token in tokens], int)

    def free_borders(self, code_points: np.ndarray) -> np.ndarray:
        """Flag the positions, including the end, that no piece can span, so each side can be encoded independently."""
        symbols = self._symbol.take(code_points)
        is_boundary = np.ones(len(code_points) + 1, bool)
        is_boundary[1:-1] = ~self._joins.take(
            symbols[:-1] * len(self._joins) + symbols[1:]
        )
        return is_boundary

    def encode(
        self, code_points: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the non-empty strings between ``offsets``, returning the tokens and their inclusive end positions.

        An out-of-vocabulary character must be passed as a separate string and is encoded as token -1.
        """
        last_tokens = self._last_tokens(code_points, offsets)
        is_token_end = np.zeros(len(code_points), bool)
        starts = offsets[:-1]
        positions = offsets[1:] - 1
        while len(positions):
            is_token_end[positions] = True
            positions = positions - np.where(
                last_tokens[positions] < 0, 1, self._length[last_tokens[positions]]
            )
            starts, positions = (
                starts[positions >= starts],
                positions[positions >= starts],
            )
        return last_tokens[is_token_end], np.flatnonzero(is_token_end)

    def _last_tokens(self, code_points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        last_tokens = self._single.take(code_points).astype(int)
        symbols = self._symbol.take(code_points)
        sizes = np.diff(offsets)
        order = np.argsort(-sizes, kind="stable")
        starts = offsets[order]
        states = np.zeros(len(sizes), int)
        for step, n_active in enumerate(
            len(sizes) - np.cumsum(np.bincount(sizes))[:-1]
        ):
            if n_active <= SCALAR_STRING_THRESHOLD and step >= max(
                LONG_STRING_THRESHOLD, self._length.max()
            ):
                for start, end, state in zip(
                    starts[:n_active], offsets[order + 1], states
                ):
                    self._finish_alone(
                        last_tokens[start:end], symbols[start + step : end], state
                    )
                break
            positions = starts[:n_active] + step
            states = self._goto[states[:n_active], symbols[positions]]
            counts = self._match_counts[states]
            candidates = self._matches[
                np.repeat(self._match_starts[states], counts)
                + get_local_indices(counts)
            ]
            positions = np.repeat(positions, counts)
            lengths = self._length[candidates]
            is_valid = lengths > step
            non_initial = np.flatnonzero(~is_valid)
            is_valid[non_initial] = self._test.compatible(
                last_tokens[positions[non_initial] - lengths[non_initial]],
                candidates[non_initial],
            )
            last_tokens[positions[is_valid]] = candidates[is_valid]
        return last_tokens

    def _finish_alone(
        self, last_tokens: np.ndarray, symbols: np.ndarray, state: int
    ) -> None:
        """Complete one string's table from its remaining ``symbols``. Assumes no token extends back to its start."""

        @cache
        def get_matches(state: int) -> list[tuple[int, int]]:
            tokens = self._matches[
                self._match_starts[state] : self._match_starts[state + 1]
            ]
            return list(zip(tokens.tolist(), self._length[tokens].tolist()))

        @cache
        def is_compatible(left: int, right: int) -> bool:
            return self._test.compatible(np.array([left]), np.array([right])).item()

        table = last_tokens[: -len(symbols)].tolist()
        for symbol, char_token in zip(
            symbols.tolist(), last_tokens[-len(symbols) :].tolist()
        ):
            state = self._goto.item(state, symbol)
            table.append(
                next(
                    (
                        token
                        for token, length in get_matches(state)
                        if is_compatible(table[-length], token)
                    ),
                    char_token,
                )
            )
        last_tokens[:] = table
