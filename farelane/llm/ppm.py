"""Prediction by partial matching (PPM) with static counts: the code length of a byte given the preceding bytes.

An n-gram is a byte and its context, packed into one integer with the most recent byte least significant.
"""

from dataclasses import dataclass

import numpy as np

MAX_ORDER = 6

# Every text is treated as left-padded with spaces.
_PADDING = int.from_bytes(b" " * (MAX_ORDER + 1))


def extract_byte_ngrams(
    data: np.ndarray, offsets: np.ndarray, order: int
) -> np.ndarray:
    """Return the n-gram ending at each byte of the texts, with ``order`` bytes of context."""
    ngrams = data.astype(np.int64)
    for lag in range(1, order + 1):
        ngrams[lag:] |= data[:-lag].astype(np.int64) << 8 * lag
    for depth in range(order):
        pad_indices = offsets[:-1][np.diff(offsets) > depth] + depth
        ngrams[pad_indices] = _truncate_context(
            ngrams[pad_indices], depth
        ) | _truncate_context(_PADDING, order) - _truncate_context(_PADDING, depth)
    return ngrams


@dataclass(frozen=True)
class _TreeLevel:
    """The context tree nodes at one depth, with counts of the bytes that follow them."""

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    distinct: np.ndarray
    counts_in_parent: np.ndarray


class ContextTree:
    """Next-byte counts for all contexts of up to ``order`` bytes, aggregated from the highest-order n-gram counts."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, order: int):
        self._levels: list[_TreeLevel] = []
        for depth in range(order + 1):
            truncated, inverse = np.unique(
                _truncate_context(ngrams, depth), return_inverse=True
            )
            level_counts = np.bincount(inverse, counts)
            contexts, node_indices, distinct_counts = np.unique(
                truncated >> 8, return_inverse=True, return_counts=True
            )
            parent_counts = np.ones(len(truncated))
            if depth:
                parent = self._levels[-1]
                parent_counts = parent.counts[
                    np.searchsorted(
                        parent.grams, _truncate_context(truncated, depth - 1)
                    )
                ]
            self._levels.append(
                _TreeLevel(
                    truncated,
                    level_counts,
                    contexts,
                    np.bincount(node_indices, level_counts),
                    distinct_counts,
                    np.bincount(node_indices, parent_counts),
                )
            )

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the exact code length, in bits, of each n-gram's last byte.

        Coding starts at the longest known context. If the byte was never seen there, it escapes to the parent
        context, with an escape count equal to the number of distinct bytes seen (escape method C). Those bytes are
        then excluded, so the probabilities sum to 1. Escaping the root gives a uniform distribution over the rest.
        """
        bits = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        excluded = np.zeros(len(ngrams))
        for depth, level in reversed(list(enumerate(self._levels))):
            truncated = _truncate_context(ngrams[pending], depth)
            node_indices, context_found = _lookup_sorted(level.contexts, truncated >> 8)
            ngram_indices, ngram_found = _lookup_sorted(level.grams, truncated)
            weight = np.where(
                ngram_found, level.counts[ngram_indices], level.distinct[node_indices]
            )
            bits[pending] += (
                np.log2(
                    (
                        level.totals[node_indices]
                        - excluded
                        + level.distinct[node_indices]
                    )
                    / weight
                )
                * context_found
            )
            pending = pending[~ngram_found]
            excluded = (level.counts_in_parent[node_indices] * context_found)[
                ~ngram_found
            ]
        bits[pending] += np.log2(256 - excluded)
        return bits


def _truncate_context(ngrams, depth: int):
    """Truncate n-grams to ``depth`` bytes of context."""
    return ngrams & (256 ** (depth + 1) - 1)


def _lookup_sorted(
    sorted_keys: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.searchsorted(sorted_keys, queries).clip(max=len(sorted_keys) - 1)
    return indices, sorted_keys[indices] == queries
