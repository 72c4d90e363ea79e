"""Test embedding similarity links and connected components against brute-force pairwise comparison."""

import numpy as np
import pytest

from farelane.llm import embeddings, queries
from farelane.llm.embeddings import SearchConfig
from farelane.llm.multi_index import MultiIndex, unit_vectors
from tests.llm.corpora import documents, reference_connected_components
from tests.support import assert_same_rows, values

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<double>"


def neighbours(unit_vecs, cosines, rng):
    noise = rng.normal(size=unit_vecs.shape)
    orthogonal = unit_vectors(
        noise - (noise * unit_vecs).sum(axis=1, keepdims=True) * unit_vecs
    )
    return (
        cosines[:, None] * unit_vecs + np.sqrt(1 - cosines[:, None] ** 2) * orthogonal
    )


def make_embeddings_df(spark, matrix):
    return documents(spark, enumerate(matrix.tolist()), EMBEDDING_SCHEMA)


def reference_adjacency_matrix(matrix):
    return (unit_vectors(matrix) @ unit_vectors(matrix).T >= 0.95) & ~np.eye(
        len(matrix), dtype=bool
    )


def test_nearest_cells_are_sorted_by_distance():
    unit_vecs = unit_vectors(np.random.default_rng(0).normal(size=(200, 9)))
    index = MultiIndex(unit_vecs, codes=5)
    centroids = np.array(
        [
            np.concatenate([left, right])
            for left in index._codebooks[0]
            for right in index._codebooks[1]
        ]
    )
    distances = np.linalg.norm(unit_vecs[:, None] - centroids, axis=2)
    assert np.array_equal(
        index.nearest_cells(unit_vecs, 25), np.argsort(distances, axis=1)
    )


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(1)
    unit_vecs = unit_vectors(rng.normal(size=(2000, 64)))
    matrix = np.vstack(
        [unit_vecs, 3 * neighbours(unit_vecs, rng.uniform(0.94, 0.96, 2000), rng)]
    )
    vectors_df = make_embeddings_df(spark, matrix)
    config = SearchConfig(recall=0.95, cell_size=8)
    groups_df = embeddings.group_similar(vectors_df, config)
    actual = groups_df.toPandas().sort_values("vec_id").n_links.to_numpy()
    expected = reference_adjacency_matrix(matrix).sum(axis=1)
    assert (actual <= expected).all() and actual.sum() >= 0.92 * expected.sum()
    assert embeddings.measure_recall(vectors_df, groups_df, config) == pytest.approx(
        actual.sum() / expected.sum()
    )


@pytest.mark.parametrize("cell_size", [1000, 20], ids=["tiled", "as hubs"])
def test_dense_clusters_have_no_missing_or_duplicate_links(
    spark, as_if_large, cell_size
):
    rng = np.random.default_rng(2)
    unit_vecs = unit_vectors(rng.normal(size=(200, 16)))
    adjacent_centres = np.vstack(
        [unit_vecs[:1], neighbours(unit_vecs[:1], np.array([0.93]), rng)]
    )
    clustered = neighbours(
        adjacent_centres[[0, 1] * 200], rng.uniform(0.96, 1, 400), rng
    )
    chain = np.pad(
        [[np.cos(angle), np.sin(angle)] for angle in np.arange(12) * 0.25],
        ((0, 0), (0, 14)),
    )
    matrix = rng.permutation(
        np.vstack([unit_vecs, clustered, clustered[[5] * 100], chain])
    )
    adjacency = reference_adjacency_matrix(matrix)
    roots = reference_connected_components(
        range(len(matrix)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (vec_id, degree, roots[vec_id], roots[vec_id] == vec_id)
        for vec_id, degree in enumerate(adjacency.sum(axis=1).tolist())
    ]
    result_df = embeddings.group_similar(
        make_embeddings_df(spark, matrix),
        SearchConfig(recall=1.0, cell_size=cell_size, tile_size=64),
    )
    assert_same_rows(values(result_df), expected)


def test_large_cluster_members_skip_cell_probing(spark, written):
    rng = np.random.default_rng(3)
    unit_vecs = unit_vectors(rng.normal(size=(300, 32)))
    matrix = np.vstack(
        [
            unit_vecs,
            neighbours(unit_vecs[[0] * 20_000], rng.uniform(0.995, 1, 20_000), rng),
        ]
    )
    result_df = embeddings.group_similar(
        make_embeddings_df(spark, matrix), SearchConfig()
    )
    assert dict(values(result_df.groupBy("n_links").count())) == {
        0: 299,
        20_000: 20_001,
    }
    (routed_df,) = (df for df in written if "cells" in df.columns)
    assert routed_df.where("size(cells) > 0").count() == 299


def test_handles_edge_case_vectors_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [None, 1.0],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
    ] * 2
    rows = [
        (20, [1e300, 0.0]),
        (21, [1e-300, 0.0]),
        (22, [1.0, 0.0, 0.0]),
        (23, [2.0]),
        (24, [5.0]),
        (25, [-1.0]),
    ]
    rows += [
        (None, [1.0, 0.0]),
        (26, [0.0, 1.0]),
        (26, [0.0, 1.0]),
        *enumerate(invalid_vectors),
    ]
    expected = [
        (20, 1, 20, True),
        (21, 1, 20, False),
        (22, 0, 22, True),
        (23, 1, 23, True),
        (24, 1, 23, False),
    ]
    expected += [
        (25, 0, 25, True),
        (None, 0, None, True),
        (26, 1, 26, True),
        (26, 1, 26, True),
    ]
    expected += [(vec_id, 0, vec_id, True) for vec_id in range(len(invalid_vectors))]
    assert_same_rows(
        values(
            embeddings.group_similar(
                documents(spark, rows, EMBEDDING_SCHEMA), SearchConfig()
            )
        ),
        expected,
    )


def test_sample_link_counts_match_brute_force(spark, sample_dir):
    embeddings_pdf = queries.read_table(spark, sample_dir, "embeddings").toPandas()
    expected = zip(
        embeddings_pdf.vec_id,
        reference_adjacency_matrix(np.stack(embeddings_pdf.embedding).astype(float))
        .sum(axis=1)
        .tolist(),
        strict=True,
    )
    assert_same_rows(
        [row[:2] for row in queries.similar_embeddings(spark, sample_dir).collect()],
        expected,
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        values(
            embeddings.group_similar(
                documents(spark, [], EMBEDDING_SCHEMA), SearchConfig()
            )
        )
        == []
    )
