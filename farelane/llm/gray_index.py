"""Hamming distance search over 64-bit fingerprints, using a tree index built on their Gray code order.

Adjacent fingerprints in Gray code order share most of their leading bits. Each tree node covers a contiguous range
and stores the bits common to all its fingerprints in the masks ``ones`` and ``zeros``. A child inherits its parent's
bits and adds more, so the lower bound on the distance between two nodes grows with depth. Once it exceeds the
maximum distance, no pair of fingerprints under those nodes can match, and the node pair is pruned.

The upper levels are DataFrames. The levels within a block of fingerprints are built by the task that needs them.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelane.llm.frames import store
from farelane.llm.graph import union_sets
from farelane.llm.tasks import Columns, map_batches
from farelane.operators.running import add_row_numbers
from farelane.sources.literals import create_literal_df

BLOCK_SIZE = 16384

_UPPER_FANOUT = 16
_NODE_PAIRS_PER_BATCH = 2**15


def link_similar_fingerprints(
    fingerprints: DataFrame, max_distance: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return edges ``a``-``b`` that form the same connected components as all pairs within ``max_distance`` bits.

    ``fingerprints`` has one row per distinct ``fingerprint``, with its representative ``node``. Blocks have a fixed
    size regardless of skew, and each pair of blocks emits at most one edge per node.
    """
    ranked = fingerprints.select(
        "fingerprint", "node", F.col("fingerprint").alias("gray_rank")
    )
    for shift in (1, 2, 4, 8, 16, 32):
        ranked = ranked.withColumn(
            "gray_rank", F.expr(f"gray_rank ^ shiftrightunsigned(gray_rank, {shift})")
        )
    by_block = add_row_numbers(ranked, ["gray_rank"]).groupBy(
        F.expr(f"(row_no - 1) DIV {block_size} AS block")
    )

    block_masks = by_block.agg(
        F.expr("bit_and(fingerprint) AS ones"), F.expr("bit_and(~fingerprint) AS zeros")
    )
    members = by_block.agg(
        F.sort_array(F.collect_list(F.struct("row_no", "fingerprint", "node")))
    )
    pairs = _find_candidate_block_pairs(store(block_masks, "patterns"), max_distance)
    pairs = pairs.join(members.toDF("a", "left"), "a").join(
        members.toDF("b", "right"), "b"
    )
    return map_batches(
        pairs, lambda batches: _link_blocks(batches, max_distance), "a bigint, b bigint"
    )


def find_close_pairs(
    left: np.ndarray, right: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of all ``left``-``right`` fingerprint pairs within ``max_distance``, in bounded batches."""
    height = max(len(left), len(right), 2).bit_length() - 1
    left_levels = _levels(left, height)
    right_levels = _levels(right, height)
    stack = [(height, np.zeros(1, np.intp), np.zeros(1, np.intp))]
    while stack:
        level, a, b = stack.pop()
        (a_ones, a_zeros), (b_ones, b_zeros) = left_levels[level], right_levels[level]
        a = (2 * a + [[0], [0], [1], [1]]).ravel()
        b = (2 * b + [[0], [1], [0], [1]]).ravel()
        in_bounds = (a < len(a_ones)) & (b < len(b_ones))
        a, b = a[in_bounds], b[in_bounds]
        within_distance = (
            np.bitwise_count(a_ones[a] & b_zeros[b] | a_zeros[a] & b_ones[b])
            <= max_distance
        )
        a, b = a[within_distance], b[within_distance]
        if level == 0:
            yield a, b
            continue
        for start in range(0, len(a), _NODE_PAIRS_PER_BATCH):
            batch = slice(start, start + _NODE_PAIRS_PER_BATCH)
            stack.append((level - 1, a[batch], b[batch]))


def _levels(fingerprints: np.ndarray, height: int) -> list[np.ndarray]:
    """Build the ``ones`` and ``zeros`` masks for each level of a binary tree over the fingerprints, leaves first."""
    levels = [np.stack([fingerprints, ~fingerprints]).view(np.uint64)]
    for _ in range(height):
        levels.append(
            np.bitwise_and.reduceat(
                levels[-1], np.arange(0, levels[-1].shape[1], 2), axis=1
            )
        )
    return levels


def _find_candidate_block_pairs(block_masks: DataFrame, max_distance: int) -> DataFrame:
    """Return the block pairs ``a`` <= ``b`` that remain after pruning the tree level by level from the root."""
    num_blocks, widths = block_masks.count(), [1]
    while widths[-1] * _UPPER_FANOUT < num_blocks:
        widths.append(widths[-1] * _UPPER_FANOUT)
    pairs = create_literal_df(block_masks.sparkSession, [(0, 0)], "a bigint, b bigint")
    for width in reversed(widths):
        nodes = block_masks.groupBy(F.expr(f"block DIV {width} AS node")).agg(
            F.bit_and("ones"), F.bit_and("zeros")
        )
        children = nodes.select(F.expr(f"node DIV {_UPPER_FANOUT}"), "*")
        for side in "ab":
            pairs = pairs.join(
                children.toDF(side, f"{side}_child", f"{side}_ones", f"{side}_zeros"),
                side,
            )
        candidate_filter = f"a_child <= b_child AND bit_count(a_ones & b_zeros | a_zeros & b_ones) <= {max_distance}"
        pairs = pairs.where(candidate_filter).selectExpr("a_child AS a", "b_child AS b")
    return pairs


def _link_blocks(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[Columns]:
    for batch in batches:
        for block_pair in zip(batch["left"], batch["right"], strict=True):
            left, right = (
                block.values.field("fingerprint").to_numpy() for block in block_pair
            )
            all_nodes = np.concatenate(
                [block.values.field("node") for block in block_pair]
            )
            nodes, node_indices = np.unique(all_nodes, return_inverse=True)
            roots = np.arange(len(nodes))
            for a, b in find_close_pairs(left, right, max_distance):
                roots = union_sets(roots, node_indices[a], node_indices[len(left) + b])
            is_non_root = nodes[roots] != nodes
            yield [nodes[is_non_root], nodes[roots[is_non_root]]]
