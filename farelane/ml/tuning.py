"""Tune the random forest's depth and number of trees by cross-validation.

Trees are trained independently and level by level, so truncating a forest's first trees gives a smaller forest.
Each fold therefore fits only the largest forest and evaluates all candidates on it in one pass, whereas Spark ML's
CrossValidator would fit and evaluate each one separately.
"""

from collections.abc import Sequence
from functools import partial
from itertools import product

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.ml.features import LABEL
from farelane.ml.models import (
    ForestModel,
    create_forest,
    build_forest_feature_space,
    materialize_forest_input,
    build_forest_vectors,
)
from farelane.ml.training import Split
from farelane.operators.predictions import error_metric_columns
from farelane.session import run_concurrently
from farelane.sources.literals import create_literal_df
from farelane.sources.scratch import new_folder

TUNING_SCHEMA = "max_depth int, num_trees int, cv_rmse double, cv_rmse_std double, chosen boolean, test_rmse double, test_r2 double"


def tune_forest(
    split: Split,
    model_folder: str,
    depths: Sequence[int] = (5, 6, 7, 8),
    tree_counts: Sequence[int] = (10, 15, 20),
    folds: int = 3,
) -> DataFrame:
    """Cross-validate forests on the training set, then refit, save and test the best one.

    Returns one row per candidate. Only the chosen one has test metrics, since the test set is not used
    for model selection. Folds are assigned by trip id, so duplicate trips can't leak across folds.
    """
    spark = split.train.sparkSession
    param_grid = list(product(depths, tree_counts))
    train_df = materialize_forest_input(
        split.train, F.pmod(F.hash("trip_id"), F.lit(folds)).alias("fold")
    )
    feature_space = build_forest_feature_space(train_df)
    if not feature_space.row_count:
        return create_literal_df(spark, [], TUNING_SCHEMA)
    if train_df.select("fold").distinct().count() < max(folds, 2):
        raise ValueError(
            "cross-validation needs two folds or more, and a training trip in each"
        )

    # Each fit caches its own copy of the trips, and slows down greatly if that copy doesn't fit in
    # memory. So the forests are trained sequentially, and the vectors are persisted to disk only.
    vectors = build_forest_vectors(train_df, feature_space).select(
        "features", LABEL, "fold"
    )
    vectors.persist(StorageLevel.DISK_ONLY)
    try:
        cv_rmse = np.array(
            [
                _evaluate_fold(vectors, fold, depths, tree_counts)
                for fold in range(folds)
            ]
        )
        best_params = param_grid[cv_rmse.mean(axis=0).argmin()]
        best_model = ForestModel(feature_space, _grow(vectors, *best_params))
    finally:
        vectors.unpersist()

    metrics_df = best_model.predict(split.test).agg(*error_metric_columns())
    metrics, _ = run_concurrently(
        spark, metrics_df.first, partial(best_model.save, spark, model_folder)
    )
    rows = [
        (
            *params,
            rmse.mean(),
            rmse.std(),
            params == best_params,
            *(metrics if params == best_params else (None, None)),
        )
        for params, rmse in zip(param_grid, cv_rmse.T, strict=True)
    ]
    return create_literal_df(spark, rows, TUNING_SCHEMA)


def predict_by_first_trees(
    forest: RandomForestRegressionModel,
    vectors: DataFrame,
    counts: Sequence[int],
    depths: Sequence[int] | None = None,
) -> DataFrame:
    """Add a ``predictions`` array holding the mean prediction of the first n trees, for each n in ``counts``.

    If ``depths`` is given, the array holds those entries for each depth in turn, with the trees truncated to it.
    """
    leaf_paths = _load_leaf_paths(vectors.sparkSession, forest)
    tree_predictions = {}
    mean_predictions = []
    for depth in [forest.getMaxDepth()] if depths is None else depths:
        columns = [f"_tree_{tree}_depth_{depth}" for tree in range(len(leaf_paths))]
        for tree, paths in enumerate(leaf_paths):
            # One string literal per tree keeps query planning cheap, even with thousands of values.
            values = ",".join(repr(path[: depth + 1][-1]) for path in paths)
            tree_predictions[columns[tree]] = F.expr(
                f"cast(split('{values}', ',') AS array<double>)[_leaves[{tree}]]"
            )
        mean_predictions += [
            F.expr(f"({' + '.join(columns[:count])}) / {count}") for count in counts
        ]
    leaves_df = (
        forest.copy().setPredictionCol("").setLeafCol("_leaves").transform(vectors)
    )
    df = leaves_df.withColumn(
        "_leaves", vector_to_array("_leaves").cast("array<int>")
    ).withColumns(tree_predictions)
    return df.select(*vectors.columns, F.array(*mean_predictions).alias("predictions"))


def _load_leaf_paths(
    spark: SparkSession, forest: RandomForestRegressionModel
) -> list[list[list[float]]]:
    """Return the node predictions along each tree's root-to-leaf paths, with leaves ordered left to right.

    PySpark exposes the predictions of internal nodes only in a saved model.
    """
    folder = new_folder(spark, "forest-nodes")
    forest.save(folder)
    nodes = {
        (row.treeID, row.nodeData.id): row.nodeData
        for row in spark.read.parquet(f"{folder}/data").collect()
    }

    def get_paths(tree: int, node_id: int) -> list[list[float]]:
        node = nodes[tree, node_id]
        child_paths = (
            [[]]
            if node.leftChild < 0
            else get_paths(tree, node.leftChild) + get_paths(tree, node.rightChild)
        )
        return [[node.prediction, *path] for path in child_paths]

    return [get_paths(tree, 0) for tree in range(forest.getNumTrees)]


def _grow(vectors: DataFrame, depth: int, trees: int) -> RandomForestRegressionModel:
    return create_forest().setMaxDepth(depth).setNumTrees(trees).fit(vectors)


def _evaluate_fold(
    vectors: DataFrame, fold: int, depths: Sequence[int], tree_counts: Sequence[int]
) -> list[float]:
    """Train on the other folds and return this fold's RMSE for each combination of depth and tree count."""
    is_held_out = F.col("fold") == fold
    candidate_indices = range(len(depths) * len(tree_counts))
    forest = _grow(vectors.where(~is_held_out), max(depths), max(tree_counts))
    rmse_cols = [
        F.sqrt(F.avg((F.col("predictions")[index] - F.col(LABEL)) ** 2))
        for index in candidate_indices
    ]
    return list(
        predict_by_first_trees(forest, vectors.where(is_held_out), tree_counts, depths)
        .agg(*rmse_cols)
        .first()
    )
