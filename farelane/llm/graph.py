"""Union-find and connected components for clustering near duplicates."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelane.llm.frames import store
from farelane.operators.skew import salted_left_join


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the sets joined by edges ``left``-``right`` and return each node's new root, the smallest node in its set.

    Running union-find locally lets a task emit one edge per node, however many edges it found.
    """
    roots = roots.copy()
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` of the edges ``a``-``b`` with its ``root``, the smallest node in its connected component.

    In each iteration, every node takes its smallest neighbour as its parent. The edge to that parent is rewired to the
    grandparent, and every other edge to the parents of its endpoints. Path lengths halve each time, until every
    component is a star graph. Each iteration is materialized, and high-degree nodes use a broadcast join.
    """
    while True:
        canonical_edges = edges.select(
            F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
        )
        edges = store(canonical_edges.where("a <> b").distinct(), "links")
        by_node = edges.select("b", F.explode(F.array("a", "b")).alias("node")).groupBy(
            "node"
        )
        nodes = store(
            by_node.agg(
                F.min("b").alias("root"),
                F.count("*").alias("links"),
                F.expr("count_if(b < node) AS downward"),
            ),
            "nodes",
        )
        if nodes.where("downward > 0 AND links > 1").isEmpty():
            return nodes.select("node", "root")

        for endpoint, other_endpoint in ("ab", "ba"):
            parents = nodes.select("node", "root", "links").toDF(
                endpoint, f"{endpoint}_parent", f"{endpoint}_links"
            )
            edges = salted_left_join(
                edges, parents, endpoint, f"{endpoint}_links", other_endpoint
            )
        edges = edges.selectExpr("IF(a_parent = b, a, a_parent) AS a", "b_parent AS b")
