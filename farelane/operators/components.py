"""Connected components for graphs of any size."""

from collections.abc import Iterable
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelane.sources.literals import create_literal_df
from farelane.sources.scratch import materialize

# At or below this many edges, merging them on the driver is cheaper than another distributed iteration.
MAX_LOCAL_LINKS = 10_000


def label_components(rows: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add a ``component`` column identifying the connected component of each row's node.

    Node ids are integers, and ``edges`` holds the endpoints in columns ``a`` and ``b``. Each iteration relabels
    every node with its lowest-hash neighbour, itself included. That shrinks even a long path by a roughly
    constant fraction, so the iteration count is logarithmic in its length (randomised contraction).
    """
    rows = rows.withColumn("component", F.col(node_col))
    for seed in count():
        edges = materialize(edges.where("a <> b").select("a", "b").distinct(), "links")
        local_edges = edges.take(MAX_LOCAL_LINKS + 1)
        if len(local_edges) <= MAX_LOCAL_LINKS:
            labels = create_literal_df(
                rows.sparkSession,
                _union_find(local_edges).items(),
                "old bigint, new bigint",
            )
            return _relabel_nodes(rows, "component", F.broadcast(labels))

        labels = materialize(
            edges.withColumn("old", F.explode(F.array("a", "b")))
            .withColumn("near", F.explode(F.array("a", "b")))
            .groupBy("old")
            .agg(F.min_by("near", F.xxhash64(F.lit(seed), "near")).alias("new")),
            "node-names",
        )
        edges = _relabel_nodes(_relabel_nodes(edges, "a", labels), "b", labels)
        rows = materialize(_relabel_nodes(rows, "component", labels), "components")


def _relabel_nodes(rows: DataFrame, column: str, names: DataFrame) -> DataFrame:
    joined_df = rows.join(names.withColumnRenamed("old", column), column, "left")
    return joined_df.withColumn(column, F.coalesce("new", column)).select(*rows.columns)


def _union_find(edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    """Map each node to the root of its connected component, using union-find."""
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while parents.setdefault(node, node) != node:
            parents[node] = parents[parents[node]]
            node = parents[node]
        return node

    for a, b in edges:
        parents[find_root(a)] = find_root(b)
    return {node: find_root(node) for node in parents}
