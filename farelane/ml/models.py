"""Linear regression and Spark ML random forest models of the trip total: training, prediction and persistence."""

from __future__ import annotations

import json
import logging
from abc import ABC, abstractmethod
from dataclasses import asdict, dataclass

from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.ml.encoding import FeatureSpace
from farelane.ml.features import (
    CALENDAR_FEATURES,
    CATEGORIES,
    LABEL,
    NUMERIC_FEATURES,
    add_features,
    has_valid_measures,
)
from farelane.ml.least_squares import (
    Coefficients,
    add_prediction,
    solve_cells,
    aggregate_cells,
)
from farelane.operators.skew import repartition_evenly, suggest_partition_count
from farelane.operators.snapshot import Snapshot
from farelane.schema import START
from farelane.sources import files
from farelane.sources.scratch import materialize

logger = logging.getLogger(__name__)

LINEAR = "Linear Regression"
FOREST = "Random Forest Regressor"
MODEL_NAMES = (LINEAR, FOREST)
SEED = 42

# During forest training, Spark ML caches about 400 bytes per trip, and each task scans its partition at every tree level.
FOREST_TASK_ROWS = 250_000


def create_forest() -> RandomForestRegressor:
    """Create a random forest regressor with 20 trees and a maximum depth of 5."""
    return RandomForestRegressor(labelCol=LABEL, numTrees=20, maxDepth=5, seed=SEED)


def materialize_forest_input(train_df: DataFrame, *extra_cols: Column) -> DataFrame:
    """Materialize the required columns and ``extra_cols`` in even partitions, since training scans them repeatedly."""
    input_df = train_df.select(
        START,
        "trip_seconds",
        "trip_miles",
        "direct_distance",
        *CATEGORIES,
        LABEL,
        *extra_cols,
    )
    return materialize(repartition_evenly(input_df), "forest-rows")


def build_forest_feature_space(materialized_df: DataFrame) -> FeatureSpace:
    """Fit the forest's feature space, leaving numeric features unscaled because tree splits are scale-invariant."""
    return FeatureSpace.fit(
        materialized_df, (), CATEGORIES, plain=(*NUMERIC_FEATURES, *CALENDAR_FEATURES)
    )


def build_forest_vectors(materialized_df: DataFrame, space: FeatureSpace) -> DataFrame:
    """Add feature vectors to the materialized trips, in partitions of at most about ``FOREST_TASK_ROWS`` rows.

    Spark sizes input partitions by bytes, and a stored trip takes only a few. If that puts too many rows in a
    partition, the trips are repartitioned and then sorted by similarity. Similar trips follow the same tree
    branches, which keeps those nodes' statistics in the CPU cache.
    """
    num_partitions = suggest_partition_count(materialized_df, FOREST_TASK_ROWS)
    if not num_partitions:
        return space.add_vectors(add_features(materialized_df))
    # Sort last, because the optimizer would eliminate a sort placed before the label joins.
    vectors_df = space.add_vectors(
        add_features(materialized_df.repartition(num_partitions))
    )
    log_buckets = (F.rint(F.log2(name) * 3) for name in ("trip_miles", "trip_seconds"))
    return vectors_df.sortWithinPartitions(
        *log_buckets, "payment_type", "direct_distance"
    )


class TotalModel(ABC):
    """A fitted model and the category labels seen in training. Predicts null if the training set was empty."""

    @staticmethod
    def fit(name: str, train_df: DataFrame) -> TotalModel:
        """Fit the named model on usable trips."""
        if name not in MODEL_NAMES:
            raise ValueError(
                f"the model must be {LINEAR!r} or {FOREST!r}, not {name!r}"
            )
        model = (
            LinearModel.learn(train_df)
            if name == LINEAR
            else ForestModel.learn(train_df)
        )
        logger.info("fitted the %s on %d trips", name, model.train_rows)
        return model

    @staticmethod
    def load(spark: SparkSession, path: str) -> TotalModel:
        """Load a model written by ``save``."""
        metadata = json.loads(spark.read.text(f"{path}/description.json").first().value)
        labels = Snapshot.take(spark.read.parquet(f"{path}/labels"))
        if "formula" in metadata:
            return LinearModel(
                Coefficients(**metadata["formula"]) if metadata["formula"] else None,
                labels,
            )
        space = FeatureSpace(labels, **metadata)
        return ForestModel(
            space,
            (
                RandomForestRegressionModel.load(f"{path}/forest")
                if space.row_count
                else None
            ),
        )

    @property
    @abstractmethod
    def train_rows(self) -> int:
        """The number of trips in the training set."""

    @abstractmethod
    def predict_from_features(self, features_df: DataFrame) -> DataFrame:
        """Like ``predict``, but for input that already has the columns from ``add_features``."""

    @abstractmethod
    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory."""

    def predict(self, trips_df: DataFrame) -> DataFrame:
        """Add ``prediction`` and ``known_labels`` to cleaned trips that have positive seconds and miles."""
        return self.predict_from_features(add_features(trips_df))

    def score(self, trips_df: DataFrame, *columns: str) -> DataFrame:
        """Score any cleaned trips, batch or streaming, returning ``columns`` plus ``status`` and ``prediction``.

        The status is ``bad_measures``, ``unknown_category`` or ``scored``. Only ``scored`` rows have a prediction.
        """
        is_valid = F.col("measured")
        labels_known = F.col("known_labels")
        status = (
            F.when(~is_valid, "bad_measures")
            .when(~labels_known, "unknown_category")
            .otherwise("scored")
        )
        prediction = F.when(is_valid & labels_known, F.col("prediction"))
        # Spark ML rejects nulls, so fill unscorable rows with placeholders and discard their predictions.
        features_df = add_features(
            trips_df.withColumns(
                {"measured": has_valid_measures(), "given": F.struct(*columns)}
            )
        )
        predictions_df = self.predict_from_features(
            features_df.fillna(0.0, "distance_per_second")
        )
        return predictions_df.select(
            "given.*", status.alias("status"), prediction.alias("prediction")
        )


@dataclass(frozen=True)
class LinearModel(TotalModel):
    """Ordinary least squares with an intercept and no regularization."""

    formula: Coefficients | None
    effects: Snapshot

    @classmethod
    def learn(cls, train_df: DataFrame) -> LinearModel:
        """Compute the coefficients, label effects and scales in a single scan."""
        coefficients, effects = solve_cells(aggregate_cells(add_features(train_df)))
        return cls(coefficients.get(()), effects)

    @property
    def train_rows(self) -> int:
        return self.formula.train_rows if self.formula else 0

    def predict_from_features(self, features_df: DataFrame) -> DataFrame:
        if self.formula is None:
            return _add_null_prediction(features_df)
        return add_prediction(
            features_df,
            F.lit(self.formula.intercept),
            F.lit(self.formula.slopes),
            self.effects,
        )

    def save(self, spark: SparkSession, path: str) -> None:
        _save_model(
            spark,
            path,
            self.effects,
            {"formula": asdict(self.formula) if self.formula else None},
        )


@dataclass(frozen=True)
class ForestModel(TotalModel):
    """A random forest and the feature space that encodes its input."""

    space: FeatureSpace
    forest: RandomForestRegressionModel | None

    @classmethod
    def learn(cls, train_df: DataFrame) -> ForestModel:
        """Train the random forest configured by ``create_forest``."""
        materialized_df = materialize_forest_input(train_df)
        space = build_forest_feature_space(materialized_df)
        return cls(
            space,
            (
                create_forest().fit(build_forest_vectors(materialized_df, space))
                if space.row_count
                else None
            ),
        )

    @property
    def train_rows(self) -> int:
        return self.space.row_count

    def predict_from_features(self, features_df: DataFrame) -> DataFrame:
        if self.forest is None:
            return _add_null_prediction(features_df)
        return self.forest.transform(self.space.add_vectors(features_df)).drop(
            "features"
        )

    def save(self, spark: SparkSession, path: str) -> None:
        if self.forest is not None:
            self.forest.save(f"{path}/forest")
        metadata = {
            name: value for name, value in vars(self.space).items() if name != "labels"
        }
        _save_model(spark, path, self.space.labels, metadata)


def _add_null_prediction(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {"prediction": F.lit(None).cast("double"), "known_labels": F.lit(False)}
    )


def _save_model(
    spark: SparkSession, path: str, labels: Snapshot, metadata: dict
) -> None:
    """Write the labels and metadata. The metadata is written last so that a partially saved model fails to load."""
    labels.rows.hint("rebalance").write.parquet(f"{path}/labels")
    files.write_bytes(spark, f"{path}/description.json", json.dumps(metadata).encode())
