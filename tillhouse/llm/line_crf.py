"""A binary linear-chain conditional random field (CRF) over a batch of concatenated chains.

The score of a labelling is the sum of the ``emissions`` of its good lines, plus the ``coupling`` for each
adjacent pair with the same label. All messages are log-odds of good versus bad.
"""

import math
from dataclasses import dataclass
from itertools import accumulate
from types import ModuleType

import numpy as np

from tillhouse.llm.arrays import sizes_to_offsets, get_local_indices

# Standardised features are clipped to this bound so that a single outlier line can't dominate.
MAX_Z_SCORE = 6
# A vectorised step costs as much as tens of scalar steps, so the last few long chains finish in a scalar loop.
SCALAR_CHAIN_THRESHOLD = 16


class ChainLayout:
    """The index layout of concatenated chains, given the number of lines in each."""

    def __init__(self, sizes: np.ndarray | list[int]) -> None:
        positions = get_local_indices(sizes)
        self.is_first = positions == 0
        self.is_last = positions == np.repeat(sizes, sizes) - 1
        active_counts = np.bincount(positions, minlength=1)
        n_vector_steps = max(
            np.count_nonzero(active_counts > SCALAR_CHAIN_THRESHOLD), 1
        )
        self._steps = np.split(
            np.argsort(positions, kind="stable"),
            sizes_to_offsets(active_counts[:n_vector_steps])[1:],
        )[1:-1]
        tail_ends = np.flatnonzero(self.is_last & (positions >= n_vector_steps))
        # Each tail starts at the last line of its chain that the vectorised steps cover.
        self._tails = [
            slice(end - positions[end] + n_vector_steps - 1, end + 1)
            for end in tail_ends
        ]

    def with_neighbours(self, features: np.ndarray) -> np.ndarray:
        """Extend each line's features with those of the previous and next lines, boundary flags and a bias term."""
        prev_features = np.roll(features, 1, axis=0) * ~self.is_first[:, None]
        next_features = np.roll(features, -1, axis=0) * ~self.is_last[:, None]
        return np.column_stack(
            [
                features,
                prev_features,
                next_features,
                self.is_first,
                self.is_last,
                np.ones(len(features)),
            ]
        )

    def emissions(self, features: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Compute ``with_neighbours(features) @ weights`` without allocating the wide feature matrix."""
        line_scores, prev_scores, next_scores = weights[:-3].reshape(3, -1) @ features.T
        first_weight, last_weight, bias = weights[-3:]
        prev_term = np.where(self.is_first, first_weight, np.roll(prev_scores, 1))
        return (
            line_scores
            + prev_term
            + np.where(self.is_last, last_weight, np.roll(next_scores, -1))
            + bias
        )

    def marginals(
        self, emissions: np.ndarray, coupling: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run forward-backward to get the probability that each line is good and each adjacent pair shares a label."""
        forward = emissions.copy()
        backward = emissions.copy()
        for indices in self._steps:
            forward[indices] += _compute_message(forward[indices - 1], coupling)
        for tail in self._tails:
            forward[tail] = _propagate_beliefs(forward[tail], coupling)
            backward[tail] = _propagate_beliefs(backward[tail][::-1], coupling)[::-1]
        for indices in reversed(self._steps):
            backward[indices - 1] += _compute_message(backward[indices], coupling)
        left = forward[~self.is_last]
        right = backward[~self.is_first]
        agreement_log_odds = (
            coupling + np.logaddexp(left + right, 0) - np.logaddexp(left, right)
        )
        return _sigmoid(forward + backward - emissions), _sigmoid(agreement_log_odds)


@dataclass(frozen=True)
class LineCrf:
    """A fitted CRF: feature standardisation parameters, feature weights and the coupling."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    coupling: float

    def good_probabilities(
        self, features: np.ndarray, chains: ChainLayout
    ) -> np.ndarray:
        emissions = chains.emissions(
            _standardise_features(features, self.centre, self.spread), self.weights
        )
        return chains.marginals(emissions, self.coupling)[0]


def fit_crf(
    features: np.ndarray,
    is_good: np.ndarray,
    chains: ChainLayout,
    steps: int = 200,
    penalty: float = 1,
) -> LineCrf:
    """Fit a CRF by maximum likelihood with an L2 ``penalty``, using full-batch Adam and zero initialisation."""
    n_lines = max(len(features), 1)
    mean = features.sum(axis=0) / n_lines
    scale = np.sqrt(((features - mean) ** 2).sum(axis=0) / n_lines) + 0.01
    inputs = chains.with_neighbours(_standardise_features(features, mean, scale))
    n_agreements = np.count_nonzero(
        is_good[~chains.is_last] == is_good[~chains.is_first]
    )

    params, first_moment, second_moment = np.zeros((3, inputs.shape[1] + 1))
    for step in range(1, steps + 1):
        good_probs, agreement_probs = chains.marginals(inputs @ params[:-1], params[-1])
        gradient = (
            np.append(
                (good_probs - is_good) @ inputs, agreement_probs.sum() - n_agreements
            )
            + penalty * params
        ) / n_lines
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        learning_rate = 0.2 * (1 - (step - 1) / steps)
        params = params - learning_rate * first_moment / (1 - 0.9**step) / (
            np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8
        )
    return LineCrf(mean, scale, params[:-1], params[-1])


def _compute_message(
    belief: np.ndarray | float, coupling: float, backend: ModuleType = np
) -> np.ndarray | float:
    """Compute the sum-product message from a line with the given ``belief`` to its neighbour."""
    abs_sum = abs(belief + coupling)
    abs_diff = abs(belief - coupling)
    return (abs_sum - abs_diff) / 2 + backend.log(
        (1 + backend.exp(-abs_sum)) / (1 + backend.exp(-abs_diff))
    )


def _propagate_beliefs(beliefs: np.ndarray, coupling: float) -> np.ndarray:
    """Pass messages forward along consecutive lines and return the updated beliefs."""
    return np.fromiter(
        accumulate(
            beliefs.tolist(),
            lambda acc, belief: belief + _compute_message(acc, coupling, math),
        ),
        float,
    )


def _standardise_features(
    features: np.ndarray, mean: np.ndarray, scale: np.ndarray
) -> np.ndarray:
    z_scores = features - mean
    z_scores /= scale
    return z_scores.clip(-MAX_Z_SCORE, MAX_Z_SCORE, out=z_scores)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
