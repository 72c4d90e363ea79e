"""Packing tokenized documents into training sequences with best-fit vector bin packing."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farelane.llm import bpe
from farelane.llm.arrays import lengths_to_offsets, unflatten_strings, concat_ranges
from farelane.llm.frames import pack_columns, store
from farelane.llm.tasks import (
    compute_corpus_size,
    select_id_and_text,
    map_batches,
    map_groups,
    iter_chunks,
)
from farelane.operators.skew import repartition_by_group_index

# Each pool is packed by a single task and leaves about one partially filled sequence out of a few thousand.
POOL_PIECES = 8192


@dataclass(frozen=True)
class SequenceCapacity:
    """Per-sequence limits on tokens, document pieces and attention cost.

    A piece attends only to itself, so its attention cost is its length squared. A limit of None defaults to
    the maximum the token limit allows. ``weights`` sets the penalty for unused capacity in each dimension.
    """

    tokens: int = 2048
    documents: int | None = None
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.001, 0.001)

    def __post_init__(self):
        if min(self.limits) < 1:
            raise ValueError("every capacity must be at least 1")

    @property
    def limits(self) -> tuple[int, int, int]:
        """The token, document and attention limits, in the same order as ``weights``."""
        max_documents = self.tokens if self.documents is None else self.documents
        return (
            self.tokens,
            max_documents,
            self.tokens**2 if self.attention is None else self.attention,
        )

    @property
    def longest_piece(self) -> int:
        """The maximum length of a single piece, in tokens."""
        return min(self.tokens, math.isqrt(self.limits[2]))


@dataclass(frozen=True)
class PoolPlan:
    """The number of pools to partition pieces into, and whether document ids alone distribute them evenly."""

    count: int
    ids_differ: bool = True


def pack_documents(
    docs: DataFrame,
    tokenizer: bpe.Tokenizer,
    capacity: SequenceCapacity,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize, split and pack documents in one shuffle, returning the ``split_into_pieces`` and ``place_pieces`` columns."""
    return place_pieces(
        split_into_pieces(docs, tokenizer, capacity, eos_id),
        capacity,
        plan_pools(docs, capacity),
    )


def split_into_pieces(
    docs: DataFrame,
    tokenizer: bpe.Tokenizer,
    capacity: SequenceCapacity,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and split only the documents too long for one sequence.

    Returns ``doc_id``, a zero-based ``piece`` index, its ``start`` and ``length`` in tokens, and its token ``ids``
    as little-endian 32-bit integers. A null or empty text yields one single-token piece. Each row is treated as
    a separate document, even if its id is null or duplicated.
    """
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)
    max_length = capacity.longest_piece

    def tokenize_and_split(batches):
        for chunk in iter_chunks(batches, bpe.CHUNK_BYTES):
            encoded = broadcast_tokenizer.value.encode(chunk["text"])
            offsets = encoded.offsets.to_numpy().astype(np.int64)
            token_ids = np.insert(
                encoded.values.to_numpy(), offsets[1:], eos_id
            ).astype("<u4")
            doc_lengths = np.diff(offsets) + 1
            num_pieces = -(-doc_lengths // max_length)
            rows = np.repeat(np.arange(len(chunk)), num_pieces)
            piece_indices = concat_ranges(np.zeros_like(num_pieces), num_pieces)
            lengths = np.minimum(
                doc_lengths[rows] - piece_indices * max_length, max_length
            )
            packed_ids = unflatten_strings(
                token_ids.view(np.uint8),
                lengths_to_offsets(lengths) * token_ids.itemsize,
            )
            yield [
                chunk["doc_id"].take(rows),
                piece_indices,
                piece_indices * max_length,
                lengths,
                packed_ids,
            ]

    return map_batches(
        select_id_and_text(docs),
        tokenize_and_split,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def plan_pools(docs: DataFrame, capacity: SequenceCapacity) -> PoolPlan:
    """Plan pools of at most about ``POOL_PIECES`` pieces each, assuming the worst case of one token per byte."""
    corpus_size = compute_corpus_size(docs)
    return PoolPlan(
        (corpus_size.rows + corpus_size.text_bytes // capacity.longest_piece)
        // POOL_PIECES
        + 1,
        corpus_size.ids_differ,
    )


def place_pieces(
    pieces: DataFrame, capacity: SequenceCapacity, plan: PoolPlan
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and a contiguous, zero-based ``offset`` in it, preserving other columns.

    Pieces are hash-partitioned into pools by ``doc_id``, ``piece`` and ``length``, so every pool has the same
    length distribution and no source or long document causes skew. Ties in length are broken by id.
    The result is independent of input partitioning unless ids are null or duplicated. In that case pieces get
    row ids in arrival order to keep the pools balanced, and are materialized so that retries see the same row ids.
    """
    row_id = (
        F.lit(None).cast("long") if plan.ids_differ else F.monotonically_increasing_id()
    )
    numbered_df = pieces.select(
        pack_columns(pieces, "sequence_id", "offset").alias("row"),
        row_id.alias("number"),
    )
    if not plan.ids_differ:
        numbered_df = store(numbered_df, "numbered-pieces")
    partition_hash = F.hash("row.doc_id", "row.piece", "row.length", "number")
    pooled_df = numbered_df.withColumn(
        "pool", F.pmod(partition_hash, F.lit(plan.count))
    )

    def pack_pool(pool):
        length, *tie_breakers = map(pool["row"].field, ("length", "doc_id", "piece"))
        sort_keys = pa.record_batch(
            [pc.negate(length), *tie_breakers, pool["number"]],
            ["longest", "doc_id", "piece", "number"],
        )
        rows = pool["row"].take(
            pc.sort_indices(
                sort_keys, [(name, "ascending") for name in sort_keys.column_names]
            )
        )
        sequence_ids, offsets = pack_best_fit(rows.field("length").to_numpy(), capacity)
        return [rows, sequence_ids * plan.count + pool["pool"][0].as_py(), offsets]

    schema = (
        StructType([pooled_df.schema["row"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    return map_groups(
        repartition_by_group_index(pooled_df, "pool"), ["pool"], pack_pool, schema
    ).select("row.*", "sequence_id", "offset")


def pack_best_fit(
    lengths: np.ndarray, capacity: SequenceCapacity
) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces in the given order and return each piece's sequence id and offset.

    Among the sequences that fit it in all three dimensions, a piece goes to the one that minimizes the weighted
    norm of the remaining capacity, with each dimension normalized by its limit. If none fits, a new one is opened.
    """
    if len(lengths) and lengths.max() > capacity.longest_piece:
        raise ValueError(
            f"a piece of {lengths.max()} tokens fits into no sequence of {capacity}"
        )
    limits = np.array(capacity.limits, np.float64)[:, None]
    scales = np.array(capacity.weights) / limits[:, 0] ** 2
    remaining = np.repeat(limits, len(lengths), axis=1)
    num_sequences = 0
    first_open = 0
    sequence_ids, offsets = np.empty((2, len(lengths)), np.int64)
    for piece, length in enumerate(lengths.tolist()):
        demand = np.array([[length], [1], [length**2]], np.float64)
        candidates = first_open + np.flatnonzero(
            remaining[0, first_open:num_sequences] >= length
        )
        residual = remaining.take(candidates, axis=1) - demand
        norms = np.where(residual.min(axis=0) >= 0, scales @ residual**2, np.inf)
        best_fit = (
            candidates[norms.argmin()]
            if norms.min(initial=np.inf) < np.inf
            else num_sequences
        )
        sequence_ids[piece], offsets[piece] = (
            best_fit,
            capacity.tokens - remaining[0, best_fit],
        )
        remaining[:, best_fit] -= demand[:, 0]
        num_sequences = max(num_sequences, best_fit + 1)
        while first_open < num_sequences and not remaining[:, first_open].all():
            first_open += 1
    return sequence_ids, offsets


def assemble_sequences(placed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated ``ids`` and its pieces' ``doc_ids`` and ``lengths`` in order."""
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    return (
        placed_df.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )
