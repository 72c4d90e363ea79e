"""Whitespace tokenisation for a chunk of texts. A word is a run of characters other than ASCII whitespace."""

from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from farelane.llm.arrays import flatten_strings, concat_ranges, mix64
from farelane.llm.hashing import hash_strings

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPACE = 0x20


class Words:
    """The words in an array of texts, indexed consecutively across all texts.

    ``spaced`` holds the word bytes, with one space after each word, and ``starts`` holds the byte offsets into it.
    ``bounds`` holds the word offsets that delimit each text, and ``counts`` the number of words per text.
    """

    def __init__(self, texts: pa.Array):
        data, text_offsets = flatten_strings(
            pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
        )
        is_space = (data == SPACE) | ((data >= 0x09) & (data <= 0x0D))
        follows_space = np.roll(is_space, 1)
        self.spaced = np.maximum(data, is_space.view(np.uint8) * SPACE)[
            ~(is_space & follows_space)
        ]
        self.starts = np.concatenate([[0], np.flatnonzero(self.spaced == SPACE) + 1])
        self._origins = np.flatnonzero(follows_space & ~is_space)
        self._edges = text_offsets
        self.bounds = np.searchsorted(self._origins, text_offsets)
        self.counts = np.diff(self.bounds)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word."""
        return hash_strings(self.spaced, self.starts)

    def distinct(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct word hashes and each word's index into them."""
        codes, hashes = pd.factorize(self.hashes, size_hint=len(self.hashes) // 4)
        return hashes, codes

    def byte_offsets(self, text_index: int) -> np.ndarray:
        """Return the byte offset of each word in a text, relative to the start of that text."""
        return (
            self._origins[self.bounds[text_index] : self.bounds[text_index + 1]]
            - self._edges[text_index]
        )

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of every sliding window of ``length`` words within a text."""
        window_counts = np.maximum(self.counts - length + 1, 0)
        return np.repeat(np.arange(len(window_counts)), window_counts), concat_ranges(
            self.bounds[:-1], window_counts
        )

    def window_hashes(
        self, starts: np.ndarray, length: int, seed: int = 0
    ) -> np.ndarray:
        """Return a 64-bit rolling hash of the ``length`` words beginning at each word index in ``starts``."""
        base = int(mix64(np.array([seed]))[0]) | 1
        powers, inverse_powers = (
            np.full(len(self.hashes), pow(base, sign, 2**64), np.uint64).cumprod()
            for sign in (1, -1)
        )
        prefix_sums = np.cumulative_sum(self.hashes * powers, include_initial=True)
        return mix64(
            (prefix_sums[starts + length] - prefix_sums[starts])
            * inverse_powers[starts]
        )
