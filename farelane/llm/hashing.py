"""Vectorized XXH3 string hashing. Nearly all words are short, so per-call overhead would outweigh the hashing."""

import numpy as np
from xxhash import xxh3_64_intdigest

from farelane.llm.arrays import unflatten_strings

_HASHED_TOGETHER = 2**15


def hash_strings(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute ``xxh3_64_intdigest`` for each byte string. Strings of 1 to 16 bytes use a vectorized implementation."""
    padded = np.append(data, np.zeros(8, np.uint8))
    hashes = np.empty(len(offsets) - 1, np.uint64)
    uint64_windows = np.ndarray(len(data), "<u8", padded, strides=(1,))
    lengths = np.diff(offsets).astype(np.int64)
    for batch_start in range(0, len(hashes), _HASHED_TOGETHER):
        batch_lengths = lengths[batch_start : batch_start + _HASHED_TOGETHER]
        for min_len, max_len, hash_fn in (
            (1, 3, _hash_up_to_3_bytes),
            (4, 8, _hash_up_to_8_bytes),
            (9, 16, _hash_up_to_16_bytes),
        ):
            indices = (
                np.flatnonzero((batch_lengths >= min_len) & (batch_lengths <= max_len))
                + batch_start
            )
            hashes[indices] = hash_fn(
                uint64_windows, offsets[indices], lengths[indices].view(np.uint64)
            )
    fallback_indices = np.flatnonzero((lengths == 0) | (lengths > 16))
    strings = (
        unflatten_strings(padded, offsets)
        .take(fallback_indices)
        .to_numpy(zero_copy_only=False)
    )
    hashes[fallback_indices] = np.fromiter(
        map(xxh3_64_intdigest, strings), np.uint64, len(fallback_indices)
    )
    return hashes


# The shifts and multipliers come from XXH3; the constants XORed with the input are derived from its default secret.


def _hash_up_to_3_bytes(
    eight_from: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    head = eight_from[starts]
    middle = (head >> 8 * (lengths >> 1)) & 0xFF
    last = (head >> 8 * (lengths - 1)) & 0xFF
    mixed = (middle << 24 | (head & 0xFF) << 16 | lengths << 8 | last) ^ 0x87275A9B
    mixed *= 0xC2B2AE3D27D4EB4F
    mixed = (mixed ^ (mixed >> 29)) * 0x165667B19E3779F9
    return mixed ^ (mixed >> 32)


def _hash_up_to_8_bytes(
    eight_from: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    head = eight_from[starts]
    mixed = (head << 32 | (head >> 8 * (lengths - 4)) & 0xFFFFFFFF) ^ 0xC73AB174C5ECD5A2
    mixed = (
        mixed ^ (mixed << 49 | mixed >> 15) ^ (mixed << 24 | mixed >> 40)
    ) * 0x9FB21C651E98DF25
    mixed = (mixed ^ ((mixed >> 35) + lengths)) * 0x9FB21C651E98DF25
    return mixed ^ (mixed >> 28)


def _hash_up_to_16_bytes(
    eight_from: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    head = eight_from[starts] ^ 0x6782737BEA4239B9
    tail = eight_from[starts + lengths.view(np.int64) - 8] ^ 0xAF56BC3B0996523A
    mixed = (
        lengths
        + head.byteswap()
        + tail
        + ((head * tail) ^ _multiply_high_64(head, tail))
    )
    mixed = (mixed ^ (mixed >> 37)) * 0x165667919E3779F9
    return mixed ^ (mixed >> 32)


def _multiply_high_64(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the high 64 bits of each 128-bit product."""
    left_low = left & 0xFFFFFFFF
    left_high = left >> 32
    right_low = right & 0xFFFFFFFF
    right_high = right >> 32
    middle = left_high * right_low + (left_low * right_low >> 32)
    return (
        left_high * right_high
        + (middle >> 32)
        + ((left_low * right_high + (middle & 0xFFFFFFFF)) >> 32)
    )
