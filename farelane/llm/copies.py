"""Detect exact duplicate documents by streaming them through cuckoo filters."""

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelane.llm.cuckoo import CuckooIndex, Entry
from farelane.llm.frames import keep_documents, store, text_hashes
from farelane.llm.tasks import (
    BATCH_BYTES,
    Columns,
    select_id_and_text,
    map_batches,
    map_texts,
    iter_chunks,
)
from farelane.operators.skew import salted_left_join

# Digests with the same three-byte prefix form a range. A task holds one chunk and one range in memory at a time.
_RANGE_PREFIX_BYTES = 3


def find_copies(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``digest`` and ``text_hash`` for every row.

    Texts are duplicates if they match after ASCII lowercasing; null is treated as empty. ``digest`` is the SHA-256
    of the normalized text. Each group keeps its largest id, with null ids ranked lowest. Identical rows each
    count toward ``group_size`` and all get the same result.

    Each input task combines the duplicates it sees into one entry (map-side aggregation), so large groups
    shrink before the shuffle. Entries are then repartitioned by digest prefix and merged by a second cuckoo filter.
    """
    entries = map_batches(
        select_id_and_text(docs),
        _deduplicate_input_batches,
        "digest binary, keep_id bigint, copies bigint, text binary",
    )
    digest_prefix = F.substring("digest", 1, _RANGE_PREFIX_BYTES)
    partitioned_df = entries.repartition(digest_prefix).sortWithinPartitions(
        digest_prefix
    )
    groups_df = map_batches(
        partitioned_df,
        _deduplicate_ranges,
        "digest binary, keep_id bigint, group_size bigint",
    )
    groups_df = store(groups_df.where("group_size > 1"), "groups-of-copies")

    def compute_hashes(texts):
        return [
            [
                hashlib.sha256(content).digest()
                for content in _normalize_contents(texts)
            ],
            text_hashes(texts),
        ]

    hashed_df = map_texts(docs, compute_hashes, "digest binary, text_hash bigint")
    keep_id = F.coalesce("keep_id", "doc_id")
    return salted_left_join(
        hashed_df, groups_df, "digest", "group_size", "doc_id"
    ).select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        keep_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        "digest",
        "text_hash",
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """Keep exactly one row, with all its columns, from each group found by ``find_copies``."""
    # Rows with the same id whose texts differ only in case are all marked as kept, so break ties by text hash.
    keep_keys_df = (
        find_copies(docs)
        .where("kept")
        .groupBy("digest", "doc_id")
        .agg(F.min("text_hash").alias("text_hash"))
    )
    return keep_documents(docs, keep_keys_df)


def _normalize_contents(texts: pa.Array) -> list[bytes]:
    return pc.ascii_lower(texts).cast(pa.large_binary()).to_pylist()


def _deduplicate_input_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Deduplicate map-side, evicting entries with no duplicate in the latest chunk to hold at most two chunks."""
    index = CuckooIndex()
    for chunk in iter_chunks(batches, BATCH_BYTES):
        rows = zip(
            _normalize_contents(chunk["text"]), chunk["doc_id"].to_pylist(), strict=True
        )
        matched_entries = _upsert_entries(
            index,
            (
                Entry(hashlib.sha256(content).digest(), content, doc_id)
                for content, doc_id in rows
            ),
        )
        yield _evict_entries(
            index, [entry for entry in index if entry not in matched_entries]
        )
    yield _evict_entries(index, list(index))


def _deduplicate_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Merge entries after the shuffle. Input is sorted by digest prefix, so all but the latest range are final."""
    index = CuckooIndex()
    for chunk in iter_chunks(batches, BATCH_BYTES):
        _upsert_entries(
            index,
            map(
                Entry,
                *(
                    chunk[name].to_pylist()
                    for name in ("digest", "text", "keep_id", "copies")
                ),
            ),
        )
        last_prefix = chunk["digest"][-1].as_py()[:_RANGE_PREFIX_BYTES]
        yield _evict_entries(
            index,
            [entry for entry in index if not entry.digest.startswith(last_prefix)],
        )[:-1]
    yield _evict_entries(index, list(index))[:-1]


def _upsert_entries(index: CuckooIndex, new_entries: Iterable[Entry]) -> set[Entry]:
    """Merge each new entry into the existing one with the same content, or insert it. Return the matched entries."""
    matched_entries = set()
    for new_entry in new_entries:
        if (entry := index.find(new_entry.digest, new_entry.content)) is None:
            index.insert(new_entry)
            continue
        entry.copies += new_entry.copies
        entry.keep_id = max(
            (
                doc_id
                for doc_id in (entry.keep_id, new_entry.keep_id)
                if doc_id is not None
            ),
            default=None,
        )
        matched_entries.add(entry)
    return matched_entries


def _evict_entries(index: CuckooIndex, entries: list[Entry]) -> Columns:
    """Delete entries from the filter and return their digests, ids, counts and contents as columns, in that order."""
    for entry in entries:
        index.delete(entry)
    return [
        [getattr(entry, name) for entry in entries]
        for name in ("digest", "keep_id", "copies", "content")
    ]
