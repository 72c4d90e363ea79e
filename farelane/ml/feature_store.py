"""Persist sparse feature vectors for a configurable set of columns, and fit a linear regression on them."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.linalg import VectorUDT
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farelane.ml.encoding import POSITIONS_SCHEMA, FeatureSpace
from farelane.ml.features import LABEL, add_train_test_split, filter_usable_trips
from farelane.operators.predictions import prediction_error
from farelane.sources.literals import create_literal_df

WEIGHTS_SCHEMA = (
    "position int, column_name string, label string, train_rows bigint, weight double, "
    "train_rmse double, test_rmse double"
)

_ROW_SCHEMA = "trip_id string, month string, side string, trip_total float"


@dataclass(frozen=True)
class FeatureStore:
    """A directory holding the feature ``vectors`` of usable trips and ``positions``, the metadata for each vector index."""

    spark: SparkSession
    folder: str

    def write(
        self,
        trips_df: DataFrame,
        numeric_cols: Sequence[str],
        categorical_cols: Sequence[str],
    ) -> None:
        """Vectorize the given columns of cleaned trips and write them. Labels and scales use the training split only."""
        split_df = add_train_test_split(filter_usable_trips(trips_df))
        space = FeatureSpace.fit(
            split_df.where("side = 'train'"), numeric_cols, categorical_cols
        )
        # Write the vector as its underlying SQL struct (type 0 = sparse) to keep the full label list out of the schema.
        vector = F.expr(
            f"named_struct('type', 0Y, 'size', {space.size}, 'indices', indices, 'values', entries)"
        )
        vectors_df = space.add_entries(split_df).select(
            "trip_id", "month", "side", LABEL, vector.alias("features")
        )
        vectors_df.write.parquet(f"{self.folder}/vectors")
        space.positions().hint("rebalance").write.parquet(f"{self.folder}/positions")

    def vectors(self) -> DataFrame:
        """Read ``trip_id``, ``month``, ``side``, ``trip_total`` and ``features``, ready for any Spark ML model."""
        schema = StructType.fromDDL(_ROW_SCHEMA).add("features", VectorUDT())
        return self.spark.read.schema(schema).parquet(f"{self.folder}/vectors")

    def positions(self) -> DataFrame:
        """Read the source column and the label or scale for each vector position."""
        return self.spark.read.schema(POSITIONS_SCHEMA).parquet(
            f"{self.folder}/positions"
        )

    def fit_weights(self, weights_path: str) -> DataFrame:
        """Fit the trip total by least squares on the training split, then save and return the ``WEIGHTS_SCHEMA`` rows.

        Position -1 is the intercept. ``train_rows`` is a weight's support: the number of training vectors that are
        non-zero at its position. The result is empty if there are no training vectors.
        """
        train_df = self.vectors().where("side = 'train'")
        weights_df = (
            create_literal_df(self.spark, [], WEIGHTS_SCHEMA)
            if train_df.isEmpty()
            else self._weights(train_df)
        )
        weights_df.write.parquet(weights_path)
        return self.spark.read.schema(WEIGHTS_SCHEMA).parquet(weights_path)

    def _weights(self, train_df: DataFrame) -> DataFrame:
        # L-BFGS memory is linear in the vector size, whereas the normal equation solver's is quadratic.
        model = LinearRegression(
            labelCol=LABEL, solver="l-bfgs", maxIter=2000, tol=1e-9
        ).fit(train_df)
        squared_errors = (
            F.when(F.col("side") == split, prediction_error() ** 2)
            for split in ("train", "test")
        )
        rmses = (
            model.transform(self.vectors())
            .agg(*(F.sqrt(F.avg(error)) for error in squared_errors))
            .first()
        )
        weight_rows = [
            (*entry, *rmses)
            for entry in enumerate([model.intercept, *model.coefficients.toArray()], -1)
        ]

        nonzero_pos = F.explode(
            F.array_prepend(F.unwrap_udt("features")["indices"], -1)
        ).alias("position")
        return (
            create_literal_df(
                self.spark,
                weight_rows,
                "position int, weight double, train_rmse double, test_rmse double",
            )
            .join(self.positions().drop("scale"), "position", "left")
            .join(
                train_df.select(nonzero_pos)
                .groupBy("position")
                .agg(F.count("*").alias("train_rows")),
                "position",
                "left",
            )
            .fillna({"column_name": "intercept", "train_rows": 0})
        )
