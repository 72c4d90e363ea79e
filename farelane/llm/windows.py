"""Hash-based detection of duplicate word windows (n-grams) in a corpus.

A window's location is its document's ``rank`` and its word offset, ``place``. Locations are ordered by (rank, place).
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelane.llm.arrays import is_run_start, mix64
from farelane.llm.tasks import Columns, map_batches, map_groups, iter_chunks
from farelane.llm.words import Words
from farelane.operators.skew import repartition_by_group_index

# Approximate bytes of text whose windows one task compares: about a million windows of typical prose.
BUCKET_BYTES = 6 * 2**20

_PACKED_SCHEMA = "bucket int, size int, pack binary"
_LINKS_SCHEMA = "rank bigint, place bigint, source_rank bigint, source_place bigint"
# Links are pruned in blocks of 2**16 words, so that a long document doesn't skew any one bucket.
_POSITION_BLOCK_BITS = 16


def link_windows(texts: DataFrame, length: int, corpus_bytes: int) -> DataFrame:
    """Return the ``rank`` and ``place`` of windows whose hash occurs earlier, with one earlier location as ``source``.

    The result is pruned to the windows needed to cover all duplicated words.

    Each row of ``texts`` must have a ``text`` and a unique ``rank``. One hash assigns a window to a bucket of
    bounded size, where a second 64-bit hash is compared. The false positive rate is therefore about one window in
    10^13 at any corpus size. Windows are packed to about ten bytes each for the shuffle.
    """
    num_buckets = corpus_bytes // BUCKET_BYTES + 1
    # Sort each partition so that a retried task produces the same chunks.
    sorted_texts = texts.sortWithinPartitions("rank")
    by_hash = map_batches(
        sorted_texts,
        lambda batches: _bucket_windows(batches, length, num_buckets),
        _PACKED_SCHEMA,
    )
    by_document = map_groups(
        repartition_by_group_index(by_hash, "bucket"),
        ["bucket"],
        lambda batch: _link_to_earliest(batch, num_buckets),
        _PACKED_SCHEMA,
    )
    links = map_groups(
        repartition_by_group_index(by_document, "bucket"),
        ["bucket"],
        lambda batch: _prune_links(batch, length),
        _LINKS_SCHEMA,
    )
    source = F.struct(
        F.col("source_rank").alias("rank"), F.col("source_place").alias("place")
    )
    return links.select("rank", "place", source.alias("source"))


def _bucket_windows(
    batches: Iterator[pa.RecordBatch], length: int, num_buckets: int
) -> Iterator[Columns]:
    """Hash all windows and pack them by bucket.

    Among a chunk's duplicate windows, only the earliest is emitted with its original hashes. The whole group is also
    emitted with hashes salted by that window's location. This limits skew: a passage that appears in every document
    adds only one window per chunk to its bucket.
    """
    for chunk in iter_chunks(batches):
        words = Words(chunk["text"])
        rows, starts = words.windows(length)
        hashes = [
            words.window_hashes(starts, length, seed).view(np.int64) for seed in (0, 1)
        ]
        windows = np.stack(
            [*hashes, chunk["rank"].to_numpy()[rows], starts - words.bounds[rows]]
        )

        duplicates, earliest = _find_duplicate_windows(*windows[1:])
        salted = windows[:, duplicates]
        salted[:2] ^= _hash_locations(*windows[2:, earliest])
        windows = np.hstack(
            [np.delete(windows, duplicates[duplicates != earliest], axis=1), salted]
        )
        yield _pack(windows[1:], windows[0], num_buckets)


def _link_to_earliest(packed_windows: pa.RecordBatch, num_buckets: int) -> Columns:
    """Link a bucket's windows to the earliest with the same hash, and pack the links by document and position block."""
    keys, ranks, places = _unpack(packed_windows, 3)
    duplicates, earliest = _find_duplicate_windows(keys, ranks, places)
    links = np.stack(
        [ranks[duplicates], places[duplicates], ranks[earliest], places[earliest]]
    )
    links = links[:, (links[:2] != links[2:]).any(axis=0)]
    return _pack(
        links, _hash_locations(links[0], links[1] >> _POSITION_BLOCK_BITS), num_buckets
    )


def _prune_links(packed_links: pa.RecordBatch, length: int) -> Columns:
    """Keep the first, last and every ``length``-th window of each consecutive run, which cover the same words."""
    links = _unpack(packed_links, 4)
    ranks, places, *_ = links = links[:, np.lexsort((links[1], links[0]))]
    is_consecutive = np.pad((np.diff(ranks) == 0) & (np.diff(places) == 1), 1)
    return list(
        links[:, ~(is_consecutive[:-1] & is_consecutive[1:]) | (places % length == 0)]
    )


def _hash_locations(ranks: np.ndarray, places: np.ndarray) -> np.ndarray:
    return mix64(mix64(ranks).view(np.int64) ^ places).view(np.int64)


def _find_duplicate_windows(
    keys: np.ndarray, ranks: np.ndarray, places: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of all windows with a duplicated key and, for each, the index of its earliest occurrence."""
    duplicates = np.flatnonzero(pd.Series(keys).duplicated(keep=False))
    duplicates = duplicates[
        np.lexsort((places[duplicates], ranks[duplicates], keys[duplicates]))
    ]
    is_start = is_run_start(keys[duplicates])
    return duplicates, duplicates[is_start][np.cumsum(is_start) - 1]


def _pack(records: np.ndarray, hashes: np.ndarray, num_buckets: int) -> Columns:
    """Hash-partition records (one per matrix column) into compressed ``_PACKED_SCHEMA`` rows, preserving order."""
    bucket_ids = (hashes % num_buckets).astype(np.min_scalar_type(num_buckets))
    order = np.argsort(bucket_ids, kind="stable")
    starts = np.flatnonzero(is_run_start(bucket_ids[order]))
    buckets = np.split(records.take(order, axis=1), starts, axis=1)[1:]
    return [
        bucket_ids[order[starts]],
        [bucket.shape[1] for bucket in buckets],
        list(map(_compress, buckets)),
    ]


def _unpack(batch: pa.RecordBatch, num_fields: int) -> np.ndarray:
    payloads_and_sizes = zip(
        batch["pack"].to_pylist(), batch["size"].to_pylist(), strict=True
    )
    return np.hstack(
        [_decompress(payload, num_fields, size) for payload, size in payloads_and_sizes]
    )


def _compress(records: np.ndarray) -> bytes:
    """Delta-encode, byte-shuffle and compress records. Locations are close together, so their deltas compress well."""
    deltas = np.diff(records, prepend=0).astype("<i8", order="C")
    byte_planes = deltas.view(np.uint8).reshape(len(records), -1, 8).transpose(0, 2, 1)
    return pa.compress(byte_planes.tobytes(), "zstd", asbytes=True)


def _decompress(payload: bytes, num_fields: int, size: int) -> np.ndarray:
    byte_planes = np.frombuffer(
        pa.decompress(payload, num_fields * 8 * size, "zstd"), np.uint8
    ).reshape(num_fields, 8, size)
    return (
        byte_planes.transpose(0, 2, 1)
        .copy()
        .view("<i8")
        .reshape(num_fields, size)
        .cumsum(axis=1)
    )
