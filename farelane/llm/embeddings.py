"""Near-duplicate clustering of embeddings by cosine similarity, using an inverted multi-index."""

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farelane.llm.arrays import list_array_to_matrix, lengths_to_offsets, to_list_array
from farelane.llm.frames import bounded_sample, store
from farelane.llm.graph import union_sets, find_connected_components
from farelane.llm.hubs import Hubs
from farelane.llm.multi_index import MultiIndex, unit_vectors
from farelane.llm.tasks import Columns, map_batches, map_groups
from farelane.operators.skew import salted_left_join
from farelane.sources.literals import create_literal_df

# Maximum size of each codebook. Limits the broadcast table of skewed cells to about a million rows.
MAX_CODES = 1024

_ROWS_PER_BATCH = 1024
_LINK_STATS_SCHEMA = "slot bigint, vec_id bigint, n_links bigint, linked_id bigint"


@dataclass(frozen=True)
class SearchConfig:
    """Settings for the approximate nearest neighbour search.

    ``recall`` is the target recall for pairs exactly at ``threshold``; more similar pairs have higher recall.
    ``cell_size`` is the target number of vectors per cell. ``sample_values`` caps the total vector components sampled
    to train the codebooks. ``tile_size`` is the approximate maximum number of vectors on each side of a comparison.
    """

    threshold: float = 0.95
    recall: float = 0.99
    cell_size: int = 256
    sample_values: int = 2**21
    tile_size: int = 2048

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.recall <= 1):
            raise ValueError("threshold and recall must be above 0 and at most 1")


def group_similar(vectors: DataFrame, config: SearchConfig) -> DataFrame:
    """Cluster rows by ``embedding`` and return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row.

    Two vectors are linked if the index makes them a candidate pair and their double-precision cosine similarity meets
    the threshold. ``component_id`` is the smallest id in the connected component, and that row is marked ``kept``.

    Null, empty and zero vectors, vectors with a null or non-finite element, and rows with a null id have no links.
    Vectors of different dimensions aren't compared. Rows with the same id belong to the same component, and a
    duplicate row counts as a link.

    Identical vectors are indexed once, links within a hub (a dense cluster of near-identical vectors) are counted
    without pairwise comparison, and candidate pairs are never shuffled.
    """
    keyed = _add_vector_key(vectors)
    valid = keyed.where("key IS NOT NULL")
    distinct = valid.groupBy("key").agg(
        F.min("vec_id").alias("vec_id"),
        F.count("*").alias("copies"),
        F.first("embedding").alias("embedding"),
    )
    distinct = store(
        distinct.withColumn("slot", F.monotonically_increasing_id()), "distinct-vectors"
    )

    dim_col = F.size("embedding")
    stats_per_dim = [
        _search_neighbours(
            distinct.where(dim_col == dim).drop("key"), num_vectors, config
        )
        for dim, num_vectors in distinct.groupBy(dim_col)
        .count()
        .where("count > 1")
        .collect()
    ]
    link_stats = store(
        reduce(
            DataFrame.union,
            stats_per_dim,
            create_literal_df(vectors.sparkSession, [], _LINK_STATS_SCHEMA),
        ),
        "neighbours",
    )

    roots = find_connected_components(
        link_stats.selectExpr("vec_id AS a", "linked_id AS b")
    ).toDF("vec_id", "root")
    groups = (
        distinct.join(
            link_stats.groupBy("slot").agg(F.sum("n_links").alias("n_links")),
            "slot",
            "left",
        )
        .where("n_links > 0 OR copies > 1")
        .join(roots, "vec_id", "left")
        .selectExpr(
            "key",
            "copies",
            "coalesce(n_links, 0) + copies - 1 AS n_links",
            "coalesce(root, vec_id) AS root",
        )
    )
    return (
        salted_left_join(
            valid.drop("embedding"),
            store(groups, "vector-groups"),
            "key",
            "copies",
            "vec_id",
        )
        .unionByName(
            keyed.where("key IS NULL").select("vec_id"), allowMissingColumns=True
        )
        .selectExpr(
            "vec_id",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(root, vec_id) AS component_id",
        )
        .withColumn("kept", F.expr("vec_id <=> component_id"))
    )


def measure_recall(
    vectors: DataFrame, groups: DataFrame, config: SearchConfig
) -> float:
    """Estimate the link recall of ``groups``, the output of ``group_similar``. Return 1 if there are no true links.

    The ground truth compares a sample of vectors, capped at ``sample_values`` components, with all rows by brute force.
    """
    valid = _add_vector_key(vectors).where("key IS NOT NULL").drop("key")
    sample = bounded_sample(
        valid, F.col("vec_id"), config.sample_values, F.size("embedding"), F.lit("")
    )
    queries_bc = vectors.sparkSession.sparkContext.broadcast(
        _unit_vectors_by_dimension(sample.toArrow()["embedding"])
    )

    def count_links(batches):
        for batch in batches:
            for dim, unit_vecs in _unit_vectors_by_dimension(
                pa.chunked_array([batch["embedding"]])
            ).items():
                queries = queries_bc.value.get(dim, unit_vecs[:0])
                for start in range(0, len(queries), _ROWS_PER_BATCH):
                    yield [
                        [
                            np.count_nonzero(
                                queries[start : start + _ROWS_PER_BATCH] @ unit_vecs.T
                                >= config.threshold
                            )
                        ]
                    ]

    matches = (
        map_batches(valid, count_links, "matches bigint")
        .agg(F.sum("matches"))
        .first()[0]
        or 0
    )
    true_links = matches - sum(map(len, queries_bc.value.values()))
    found_links = (
        groups.join(sample, "vec_id", "left_semi").agg(F.sum("n_links")).first()[0]
    )
    return found_links / true_links if true_links > 0 else 1.0


def _add_vector_key(vectors: DataFrame) -> DataFrame:
    """Return ``vec_id``, ``embedding`` and a 128-bit hash ``key`` of the vector, which is null for invalid rows."""
    is_finite_nonzero = F.expr(
        "forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x <> 0)"
    )
    key = F.struct(
        F.xxhash64("embedding").alias("high"),
        F.xxhash64(F.lit(1), "embedding").alias("low"),
    )
    is_valid = is_finite_nonzero & F.col("vec_id").isNotNull()
    return vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"),
        "embedding",
        F.when(is_valid, key).alias("key"),
    )


def _unit_vectors_by_dimension(vectors: pa.ChunkedArray) -> dict[int, np.ndarray]:
    dims = pc.list_value_length(vectors)
    return {
        dim: unit_vectors(
            list_array_to_matrix(vectors.filter(pc.equal(dims, dim)).combine_chunks())
        )
        for dim in pc.unique(dims).to_pylist()
    }


def _search_neighbours(
    vectors: DataFrame, num_vectors: int, config: SearchConfig
) -> DataFrame:
    """Compare the vectors indexed in each cell with the queries that probe it. Skewed cells are tiled on both sides."""
    assigned = store(_assign_cells(vectors, num_vectors, config), "routed-vectors")
    indexed = assigned.withColumns({"cell": F.col("home"), "resident": F.lit(True)})
    queries = assigned.withColumn("cell", F.explode("cells")).withColumn(
        "resident", F.lit(False)
    )
    cell_entries = indexed.unionByName(queries).drop("cells", "in_hub")

    def count_splits(side: Column) -> Column:
        return F.greatest(F.ceil(F.count_if(side) / config.tile_size), F.lit(1))

    is_indexed = F.col("resident")
    split_counts = cell_entries.groupBy("cell").agg(
        count_splits(is_indexed).alias("rows"),
        count_splits(~is_indexed).alias("columns"),
    )
    tiled = cell_entries.join(
        F.broadcast(split_counts.where("rows * columns > 1")), "cell", "left"
    )
    tiled = tiled.fillna(1, ["rows", "columns"])
    for axis, is_salted in (("rows", is_indexed), ("columns", ~is_indexed)):
        salt = F.array(F.pmod(F.xxhash64("slot"), axis))
        all_salts = F.sequence(F.lit(0), F.col(axis) - 1)
        tiled = tiled.withColumn(
            axis, F.explode(F.when(is_salted, salt).otherwise(all_salts))
        )
    link_stats = map_groups(
        tiled,
        ["cell", "rows", "columns"],
        lambda tile: _compare_tile(tile, config.threshold),
        _LINK_STATS_SCHEMA,
    )
    return link_stats.union(_count_hub_links(assigned.where("in_hub")))


def _count_hub_links(members: DataFrame) -> DataFrame:
    """Derive each member's link count from the size of its hub, since a hub's members form a clique."""
    totals = members.groupBy("home").agg(
        F.sum("copies").alias("total"), F.min("vec_id").alias("linked_id")
    )
    return members.join(F.broadcast(totals), "home").selectExpr(
        "slot", "vec_id", "total - copies", "linked_id"
    )


def _assign_cells(
    vectors: DataFrame, num_vectors: int, config: SearchConfig
) -> DataFrame:
    """Add each vector's ``home`` cell, an ``in_hub`` flag, and the ``cells`` to probe.

    Vectors skip cells numbered below their home cell, leaving those pairs to the other side so none is compared twice.
    Dense clusters large enough to fill a cell become hubs. They are numbered last, so their members probe few cells.
    """
    sampled_rows = bounded_sample(
        vectors,
        F.col("embedding"),
        config.sample_values,
        F.size("embedding"),
        F.lit(""),
    )
    sampled_rows = (
        sampled_rows.select("embedding", F.xxhash64("embedding").alias("order"))
        .toArrow()
        .sort_by("order")
    )
    sample = unit_vectors(
        list_array_to_matrix(sampled_rows["embedding"].combine_chunks())
    )
    hubs = Hubs.find(
        sample, config.threshold, max(config.cell_size * len(sample) / num_vectors, 2)
    )
    outside_hubs = hubs.membership(sample) < 0
    sample = sample[outside_hubs] if outside_hubs.any() else sample
    index = MultiIndex(
        sample, min(math.isqrt(num_vectors // config.cell_size) + 2, MAX_CODES)
    )
    num_probes = index.visits_for_recall(sample, config.threshold, config.recall)
    index_and_hubs_bc = vectors.sparkSession.sparkContext.broadcast((index, hubs))

    def assign_batches(batches):
        for batch in batches:
            for chunk in pa.table(batch).to_batches(_ROWS_PER_BATCH):
                yield [
                    *chunk.columns,
                    *_compute_probe_cells(
                        unit_vectors(list_array_to_matrix(chunk["embedding"])),
                        *index_and_hubs_bc.value,
                        num_probes
                    ),
                ]

    assignment_schema = StructType.fromDDL("home int, in_hub boolean, cells array<int>")
    return map_batches(
        vectors, assign_batches, StructType([*vectors.schema, *assignment_schema])
    )


def _compute_probe_cells(
    unit_vecs: np.ndarray, index: MultiIndex, hubs: Hubs, num_probes: int
) -> Columns:
    grid_cells = index.nearest_cells(unit_vecs, num_probes)
    hub_ids = hubs.membership(unit_vecs)
    hub_cells = np.tile(
        index.codes**2 + np.arange(len(hubs.centres)), (len(unit_vecs), 1)
    )
    home_cells = np.where(hub_ids < 0, grid_cells[:, 0], index.codes**2 + hub_ids)
    probe_mask = np.hstack(
        [
            grid_cells >= home_cells[:, None],
            (hub_cells > home_cells[:, None]) & hubs.within_reach(unit_vecs),
        ]
    )
    return [
        home_cells,
        hub_ids >= 0,
        to_list_array(
            np.hstack([grid_cells, hub_cells])[probe_mask],
            lengths_to_offsets(probe_mask.sum(axis=1)),
        ),
    ]


def _compare_tile(tile: pa.RecordBatch, threshold: float) -> Columns:
    """Return each linked vector's link count and the smallest id in its component, both local to this tile."""
    tile = tile.sort_by("vec_id")
    unit_vecs = unit_vectors(list_array_to_matrix(tile["embedding"]))
    slots, ids, copies, home_cells = (
        tile[name].to_numpy() for name in ("slot", "vec_id", "copies", "home")
    )
    is_indexed = tile["resident"].to_numpy(zero_copy_only=False)
    indexed_rows = np.flatnonzero(is_indexed)
    query_rows = np.flatnonzero(~is_indexed)
    link_counts = np.zeros(len(tile), np.int64)
    roots = np.searchsorted(ids, ids)
    for query_batch in np.array_split(query_rows, len(query_rows) // 256 + 1):
        left, right = np.nonzero(
            unit_vecs[query_batch] @ unit_vecs[indexed_rows].T >= threshold
        )
        left = query_batch[left]
        right = indexed_rows[right]
        dedup_mask = (home_cells[left] != home_cells[right]) | (
            slots[left] < slots[right]
        )
        left, right = left[dedup_mask], right[dedup_mask]
        np.add.at(link_counts, left, copies[right])
        np.add.at(link_counts, right, copies[left])
        roots = union_sets(roots, left, right)
    has_links = link_counts > 0
    return [
        slots[has_links],
        ids[has_links],
        link_counts[has_links],
        ids[roots[has_links]],
    ]
