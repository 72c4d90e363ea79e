"""Test the connected components, sampling and partial sum utilities shared by several operators."""

import random
from itertools import pairwise

import numpy as np
from pyspark.sql import functions as F

from farelane.llm import frames, graph, tasks
from farelane.sources.literals import create_literal_df
from tests.llm.corpora import reference_connected_components
from tests.support import assert_same_rows, values


def test_connected_components_label_chains_stars_and_loops_with_min_node(spark):
    rng = random.Random(0)
    edges = [
        *pairwise(rng.sample(range(-20, 20), 40)),
        *((999, leaf) for leaf in range(500, 900)),
        (7, 7),
    ]
    edges += [(rng.randrange(100, 200), rng.randrange(200, 300)) for _ in range(80)] * 2
    components_df = graph.find_connected_components(
        create_literal_df(spark, edges, "a bigint, b bigint")
    )
    assert dict(values(components_df)) == reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )


def test_union_sets_merges_edge_batches_incrementally():
    edges = np.random.default_rng(0).integers(300, size=(250, 2))
    roots = np.arange(300)
    for batch in np.split(edges, 5):
        roots = graph.union_sets(roots, *batch.T)
    assert dict(enumerate(roots.tolist())) == reference_connected_components(
        range(300), edges.tolist()
    )


def test_bounded_sample_fills_budget_and_keeps_all_rows_of_small_stratum(spark):
    input_df = spark.range(20_000).withColumn(
        "kind", F.when(F.col("id") < 30, "rare").otherwise("common")
    )
    baseline_df, repartitioned_df = (
        frames.bounded_sample(df, F.col("id"), 6000, F.lit(3), F.col("kind"))
        for df in (input_df, input_df.repartition(5))
    )
    stratum_sizes = dict(values(baseline_df.groupBy("kind").count()))
    assert stratum_sizes["rare"] == 30 and 900 <= stratum_sizes["common"] <= 1000
    assert_same_rows(values(baseline_df), values(repartitioned_df))


def test_reducing_long_vectors_preserves_element_order(spark):
    def compute_partial_sums(batches):
        return (
            tasks.encode_partial_sums(np.arange(10_000) * len(batch))
            for batch in batches
        )

    partial_sums_df = tasks.map_batches(
        spark.range(70, numPartitions=4),
        compute_partial_sums,
        tasks.PARTIAL_SUMS_SCHEMA,
    )
    assert np.array_equal(
        tasks.reduce_partial_sums(partial_sums_df), np.arange(10_000) * 70
    )


def test_weighted_partial_sums_are_encoded_as_float32_and_reduced_as_float64(spark):
    vector = np.random.default_rng(0).normal(size=10_000).astype(np.float32)

    def compute_partial_sums(batches):
        return (
            tasks.encode_partial_sums(vector, 100_003 * len(batch)) for batch in batches
        )

    partial_sums_df = tasks.map_batches(
        spark.range(70, numPartitions=4),
        compute_partial_sums,
        tasks.PARTIAL_SUMS_SCHEMA,
    )
    assert (
        partial_sums_df.agg(F.sum(F.octet_length("amounts"))).first()[0]
        == 4 * vector.nbytes
    )
    assert np.array_equal(
        tasks.reduce_partial_sums(partial_sums_df),
        vector.astype(np.float64) * 100_003 * 70,
    )


def test_map_batches_limits_batch_bytes_for_long_texts(spark):
    texts_df = spark.range(2000, numPartitions=1).select(
        F.repeat(F.lit("x"), 10_000).alias("text")
    )
    batch_sizes_df = tasks.map_batches(
        texts_df, lambda batches: ([[batch.nbytes]] for batch in batches), "size bigint"
    )
    assert max(row.size for row in batch_sizes_df.collect()) < 1.01 * tasks.BATCH_BYTES
