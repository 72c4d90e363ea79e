"""Language-independent text statistics."""

import string

import numpy as np
import pyarrow as pa

from farelane.llm.arrays import flatten_strings, is_run_start, owners, sum_segments
from farelane.llm.words import Words

# Character classes, each measured as a fraction of a text's bytes.
_CHAR_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "stops": ".,;:",
    "exclamations": "!?",
    "symbols": "#$%&*+/<=>@[\\]^_`{|}~",
    "line_breaks": "\n",
}
STATISTICS = (
    "length",
    "word_length",
    *_CHAR_CLASSES,
    "short_words",
    "long_words",
    "doubled_words",
    "repeated_words",
    "repeated_triples",
)

_CHAR_CLASS_BY_BYTE = np.array(
    [
        next(
            (
                class_id
                for class_id, chars in enumerate(_CHAR_CLASSES.values(), 1)
                if chr(byte) in chars
            ),
            0,
        )
        for byte in range(256)
    ],
    np.uint8,
)


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row of ``STATISTICS`` per text, computed over the full text. An empty text gives all zeros.

    Lengths are log-transformed and ratios are square-root-transformed to stabilize their variance.
    """
    data, offsets = flatten_strings(texts)
    num_classes = len(_CHAR_CLASSES) + 1
    class_counts = np.bincount(
        owners(offsets) * num_classes + _CHAR_CLASS_BY_BYTE[data],
        minlength=len(texts) * num_classes,
    )
    class_ratios = (
        class_counts.reshape(-1, num_classes)[:, 1:]
        / np.maximum(np.diff(offsets), 1)[:, None]
    )

    words = Words(texts)
    word_lengths = np.diff(words.starts) - 1
    inv_num_words = 1 / np.maximum(words.counts, 1)
    row_ids, bigram_starts = words.windows(2)
    word_counts = [
        sum_segments(word_lengths <= 3, words.bounds),
        sum_segments(word_lengths >= 16, words.bounds),
        np.bincount(
            row_ids[words.hashes[bigram_starts] == words.hashes[bigram_starts + 1]],
            minlength=len(texts),
        ),
        _count_repeated_ngrams(words, 1),
        _count_repeated_ngrams(words, 3),
    ]
    length_stats = np.column_stack(
        [words.counts, sum_segments(word_lengths, words.bounds) * inv_num_words]
    )
    return np.hstack(
        [
            np.log1p(length_stats),
            np.sqrt(class_ratios),
            np.sqrt(np.array(word_counts) * inv_num_words).T,
        ]
    )


def _count_repeated_ngrams(words: Words, n: int) -> np.ndarray:
    """Count the word n-grams in each text that already occurred earlier in the same text."""
    row_ids, ngram_starts = words.windows(n)
    row_bits = len(words.counts).bit_length()
    # Put the row index in the high bits so that keys stay grouped by text after sorting.
    keys = (
        row_ids.astype(np.uint64) << 64 - row_bits
        | words.window_hashes(ngram_starts, n) >> row_bits
    )
    return np.bincount(
        row_ids[~is_run_start(np.sort(keys))], minlength=len(words.counts)
    )
