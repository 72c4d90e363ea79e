"""Vectorized pre-tokenization: split a chunk of texts into the pre-tokens within which BPE merges apply.

Both supported rules split at boundaries between letters, numbers, whitespace and other characters, and split off
English contractions. They differ in how they handle whitespace and digits.
"""

import re
import sys

import numpy as np
import pyarrow as pa
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from farelane.llm.arrays import unflatten_strings

_UNKNOWN, _LETTER, _NUMBER, _BLANK, _OTHER = range(5)
_CHAR_CLASS_PATTERNS = {_LETTER: r"\p{L}", _NUMBER: r"\p{N}", _BLANK: r"\s"}
_CONTRACTION_PATTERN = re.compile(rb"'(?:s|t|re|ve|m|ll|d)")

_char_class_cache = np.zeros(sys.maxunicode + 1, np.uint8)


def split_keeping_spaces(
    data: np.ndarray, bounds: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Return the pre-tokens and each text's offsets into them. A pre-token includes its leading space."""
    char_classes = _classify_bytes(data)
    is_text_boundary, is_split = _find_boundaries(char_classes, bounds)
    whitespace_ends = (
        np.flatnonzero((char_classes == _BLANK) & is_split[1:] & ~is_text_boundary[1:])
        + 1
    )
    last_whitespace = whitespace_ends - 1
    while (is_continuation := _is_continuation_byte(data[last_whitespace])).any():
        last_whitespace -= is_continuation
    is_split[last_whitespace] = True
    is_split[whitespace_ends] = data[last_whitespace] != ord(" ")
    _split_contractions(data, is_text_boundary, is_split)
    starts = np.flatnonzero(is_split)
    return unflatten_strings(data, starts), np.searchsorted(starts, bounds)


def split_dropping_spaces(
    data: np.ndarray, bounds: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Like ``split_keeping_spaces``, but drop whitespace and make each digit a separate pre-token."""
    char_classes = _classify_bytes(data)
    is_text_boundary, is_split = _find_boundaries(char_classes, bounds)
    is_split[:-1] |= (char_classes == _NUMBER) & ~_is_continuation_byte(data)
    _split_contractions(data, is_text_boundary, is_split)
    keep_mask = char_classes != _BLANK
    pretokens = unflatten_strings(
        data[keep_mask], np.flatnonzero(np.append(is_split[:-1][keep_mask], True))
    )
    return pretokens, np.searchsorted(np.flatnonzero(is_split[:-1] & keep_mask), bounds)


def _find_boundaries(
    char_classes: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks over byte offsets: text boundaries, and split points (text or character class boundaries)."""
    is_text_boundary = np.zeros(len(char_classes) + 1, bool)
    is_text_boundary[bounds] = True
    is_split = is_text_boundary.copy()
    is_split[1:-1] |= char_classes[1:] != char_classes[:-1]
    return is_text_boundary, is_split


def _split_contractions(
    data: np.ndarray, is_text_boundary: np.ndarray, is_split: np.ndarray
) -> None:
    spans = np.array(
        [match.span() for match in _CONTRACTION_PATTERN.finditer(data)], np.int64
    ).reshape(-1, 2)
    starts, ends = spans.T
    is_valid = (
        is_split[starts] & ~is_text_boundary[starts + 1] & ~is_text_boundary[ends - 1]
    )
    is_split[starts[is_valid] + 1] = False
    is_split[ends[is_valid]] = True


def _is_continuation_byte(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 == 0x80


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Return, for each byte of UTF-8 text, the class of the character it belongs to."""
    char_classes = np.frombuffer(
        bytearray(data).translate(_classify_code_points(np.arange(256)).tobytes()),
        np.uint8,
    )
    non_ascii = np.flatnonzero(data >= 0x80)
    code_points = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    char_classes[non_ascii] = _classify_code_points(code_points)[
        np.cumsum(~_is_continuation_byte(data[non_ascii])) - 1
    ]
    return char_classes


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    """Return the character class of each code point, caching the results.

    Classification is delegated to the tokenizers library because Unicode versions differ on what counts as a letter.
    """
    uncached = np.unique(
        code_points[_char_class_cache[code_points] == _UNKNOWN]
    ).tolist()
    if uncached:
        splitters = {
            class_id: Split(Regex(pattern), "removed")
            for class_id, pattern in _CHAR_CLASS_PATTERNS.items()
        }
        _char_class_cache[uncached] = [
            next(
                (
                    class_id
                    for class_id, splitter in splitters.items()
                    if not splitter.pre_tokenize_str(chr(cp))
                ),
                _OTHER,
            )
            for cp in uncached
        ]
    return _char_class_cache[code_points]
