"""Detect pairwise interactions: terms that separate two classes only together with another term."""

from collections.abc import Sequence
from statistics import NormalDist

import numpy as np


def g_test_threshold(n_tests: int) -> float:
    """Return the G-test critical value at which about one of `n_tests` would pass by chance."""
    return max(NormalDist().inv_cdf(0.5 / (n_tests + 1)) ** 2, 1.0)


def find_interacting_terms(
    examples: Sequence[np.ndarray],
    labels: np.ndarray,
    candidates: np.ndarray,
    min_support: float,
) -> np.ndarray:
    """Return the terms in sorted `candidates` that interact significantly with another candidate.

    Each example is an array of terms. A pair qualifies if it occurs in at least `min_support`
    positive examples and label 1 is significantly more likely with both terms than with either
    alone. Each term is a bitset with one bit per example, so pairs are counted 64 examples at a time.
    """
    positive_bitsets, negative_bitsets = (
        _build_term_bitsets(
            [examples[n] for n in np.flatnonzero(labels == label)], candidates
        )
        for label in (1, 0)
    )
    positive_rates = _popcount_rows(positive_bitsets) / (
        _popcount_rows(positive_bitsets) + _popcount_rows(negative_bitsets)
    )
    critical_value = g_test_threshold(len(candidates) ** 2)
    has_interaction = np.zeros(len(candidates), bool)
    for i in range(len(candidates)):
        n_pos = _popcount_rows(positive_bitsets[:i] & positive_bitsets[i])
        supported_idx = np.flatnonzero(n_pos >= min_support)
        n_pos = n_pos[supported_idx]
        n_neg = _popcount_rows(negative_bitsets[supported_idx] & negative_bitsets[i])
        expected_rates = np.maximum(positive_rates[supported_idx], positive_rates[i])
        significant_idx = supported_idx[
            _one_sided_g_test(n_pos, n_neg, expected_rates) > critical_value
        ]
        has_interaction[significant_idx] = True
        has_interaction[i] = significant_idx.size > 0
    return candidates[has_interaction]


def _build_term_bitsets(
    examples: Sequence[np.ndarray], terms: np.ndarray
) -> np.ndarray:
    bitsets = np.zeros((len(terms) + 1, len(examples) // 64 + 1), np.uint64)
    # Terms not in `terms` map to an extra last row, which is discarded.
    term_to_row = np.full(terms.max(initial=0) + 2, len(terms))
    term_to_row[terms] = np.arange(len(terms))
    for i, example_terms in enumerate(examples):
        bitsets[term_to_row.take(example_terms, mode="clip"), i // 64] |= np.uint64(
            1 << i % 64
        )
    return bitsets[:-1]


def _popcount_rows(bitsets: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bitsets).sum(axis=1, dtype=np.int32)


def _one_sided_g_test(
    n_pos: np.ndarray, n_neg: np.ndarray, rate: np.ndarray
) -> np.ndarray:
    """Return the G statistic against the expected positive `rate`, or 0 if it is not exceeded."""
    total = n_pos + n_neg

    def g_term(count: np.ndarray, expected_rate: np.ndarray) -> np.ndarray:
        return count * np.log(
            np.maximum(count, 1) / np.maximum(expected_rate * total, 1e-9)
        )

    return np.where(
        n_pos > rate * total, 2 * (g_term(n_pos, rate) + g_term(n_neg, 1 - rate)), 0
    )
