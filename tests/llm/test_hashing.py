"""Test vectorized hashing against the xxhash library."""

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh3_64_intdigest

from farelane.llm import hashing
from farelane.llm.arrays import flatten_strings
from farelane.llm.words import Words
from tests.llm.corpora import EDGE_CASE_TEXTS, split_words


def test_hash_strings_matches_xxhash_across_lengths(monkeypatch):
    monkeypatch.setattr(hashing, "_HASHED_TOGETHER", 700)
    rng = np.random.default_rng(0)
    strings = [rng.bytes(length) for length in rng.integers(20, size=3000)]
    strings += [
        byte * length
        for byte in (b"\x00", b"\xff")
        for length in (300, *range(18, -1, -1))
    ]
    assert hashing.hash_strings(*flatten_strings(pa.array(strings))).tolist() == list(
        map(xxh3_64_intdigest, strings)
    )


@pytest.mark.parametrize(
    "texts", [[""], [" \t"], ["a"], ["a\tb\r\nc\x0bd\x0c\x01e"], EDGE_CASE_TEXTS]
)
def test_word_hash_uses_one_trailing_space_regardless_of_delimiter(texts):
    words = Words(pa.array([text or "" for text in texts]))
    expected = [
        xxh3_64_intdigest(f"{word} ".encode())
        for text in texts
        for word in split_words(text)
    ]
    hashes, codes = words.distinct()
    assert words.hashes.tolist() == hashes[codes].tolist() == expected
    assert hashes.tolist() == list(dict.fromkeys(expected))
