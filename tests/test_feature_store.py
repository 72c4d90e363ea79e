"""Test sparse vectors against hand-computed values and fitted weights against exact least squares."""

import numpy as np
import pytest

from farelane.ml.encoding import FeatureSpace
from farelane.plans import features
from farelane.sources.literals import create_literal_df
from tests.support import connect_duckdb, values


def test_encodes_arbitrary_columns_and_names_each_feature_index(spark):
    schema = "km double, flat int, area int, kind string, hour int"
    train_df = create_literal_df(
        spark, [(0, 5, 10, "b", 0), (2, 5, 9, "b", 7), (4, 5, -1, None, 7)], schema
    )
    feature_space = FeatureSpace.fit(
        train_df, ["km", "flat"], ["area", "kind"], ["hour"]
    )
    metadata = [
        ("km", None, 2),
        ("flat", None, 0),
        ("area", "-1", None),
        ("area", "10", None),
        ("hour", None, None),
    ]
    assert sorted(values(feature_space.positions())) == [
        (position, *row) for position, row in enumerate(metadata)
    ]

    df = train_df.union(create_literal_df(spark, [(None, 1, 77, "new", 3)], schema))
    expected = [([3], [1]), ([0, 4], [1, 7]), ([0, 2, 4], [2, 1, 7]), ([4], [3])]
    assert (
        values(feature_space.add_entries(df).select("indices", "entries")) == expected
    )


def test_fitted_weights_minimize_training_rmse(spark, sample_dir):
    vectors = connect_duckdb(sample_dir).sql(features.SPARSE_VECTORS_SQL).df()
    design = np.zeros((len(vectors), vectors["size"][0] + 1))
    for row_idx, (indices, entries) in enumerate(
        zip(vectors.indices, vectors.entries, strict=True)
    ):
        design[row_idx, [0, *indices + 1]] = [1, *entries]
    is_train = (vectors.side == "train").to_numpy()
    labels = vectors.trip_total.to_numpy(float)

    def rmse(weights, mask):
        return np.sqrt(np.mean((design[mask] @ weights - labels[mask]) ** 2))

    actual = (
        features.ml_weights_from_stored_features(spark, sample_dir)
        .toPandas()
        .sort_values("position")
    )
    assert (
        list(actual.position) == list(range(-1, design.shape[1] - 1))
        and actual.column_name.iloc[0] == "intercept"
    )
    assert list(actual.train_rows) == list(np.count_nonzero(design[is_train], axis=0))
    weights = actual.weight.to_numpy()
    expected_rmse = [rmse(weights, is_train), rmse(weights, ~is_train)]
    assert [*set(actual.train_rmse), *set(actual.test_rmse)] == pytest.approx(
        expected_rmse
    )
    assert rmse(weights, is_train) <= 1.0001 * rmse(
        np.linalg.lstsq(design[is_train], labels[is_train])[0], is_train
    )


def test_empty_training_set_returns_no_weights(spark, empty_dir):
    assert values(features.ml_weights_from_stored_features(spark, empty_dir)) == []
