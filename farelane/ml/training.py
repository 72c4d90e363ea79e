"""The training job: split the trips once, fit models on the training set, and evaluate them on the test set."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.functions.times import day_period
from farelane.ml.features import (
    CATEGORIES,
    LABEL,
    is_in_training_split,
    filter_usable_trips,
)
from farelane.ml.models import MODEL_NAMES, TotalModel
from farelane.operators.predictions import error_metric_columns, prediction_error
from farelane.schema import START
from farelane.session import run_concurrently
from farelane.sources.literals import create_literal_df
from farelane.sources.result_csv import read_result_csv, write_result_csv
from farelane.sources.scratch import materialize

PREDICTION_FILE_SCHEMA = "month string, trip_total float, prediction double"
_PREDICTION_COLUMNS = ("month", LABEL, "prediction")


@dataclass(frozen=True)
class Split:
    """An 80/20 train/test split of the usable trips. Category labels and scaling are fit on the training set only."""

    train: DataFrame
    test: DataFrame

    @classmethod
    def of(cls, trips: DataFrame) -> Split:
        """Split cleaned trips into training and test sets."""
        usable_trips = filter_usable_trips(trips)
        return cls(
            usable_trips.where(is_in_training_split()),
            usable_trips.where(~is_in_training_split()),
        )

    def fit(self, name: str) -> TotalModel:
        """Fit the named model on the training set."""
        return TotalModel.fit(name, self.train)


def predict_held_out(
    model: TotalModel, test_df: DataFrame, csv_folder: str
) -> DataFrame:
    """Write a model's test set predictions as CSV, and return them with their trip ids."""
    predictions = materialize(
        model.predict(test_df).select("trip_id", *_PREDICTION_COLUMNS), "held-out"
    )
    write_result_csv(predictions.select(*_PREDICTION_COLUMNS), csv_folder)
    return predictions


def train_models(
    split: Split, folder: str, model_names: Sequence[str] = MODEL_NAMES
) -> list[TotalModel]:
    """Fit the models concurrently, and write one CSV of test predictions per model."""

    def train_model(name: str) -> TotalModel:
        model = split.fit(name)
        write_result_csv(
            model.predict(split.test).select(*_PREDICTION_COLUMNS),
            _model_path(folder, name),
        )
        return model

    return run_concurrently(
        split.test.sparkSession, *(partial(train_model, name) for name in model_names)
    )


def read_predictions(
    spark: SparkSession, folder: str, model_names: Sequence[str] = MODEL_NAMES
) -> DataFrame:
    """Read the predictions written by ``train_models``, adding a ``model_name`` column."""

    def read_model_predictions(name: str) -> DataFrame:
        predictions = read_result_csv(
            spark, _model_path(folder, name), PREDICTION_FILE_SCHEMA, multi_line=False
        )
        return predictions.withColumn("model_name", F.lit(name))

    return reduce(DataFrame.unionByName, map(read_model_predictions, model_names))


def _model_path(folder: str, name: str) -> str:
    return f"{folder}/{name.lower().replace(' ', '_')}"


def compare_models(
    split: Split, folder: str, model_names: Sequence[str] = MODEL_NAMES
) -> DataFrame:
    """Train the models and return each one's row counts and the error metrics of its saved predictions."""
    spark = split.test.sparkSession
    models = train_models(split, folder, model_names)
    predictions = read_predictions(spark, folder, model_names)
    metrics = predictions.groupBy("model_name").agg(
        F.count("*").alias("test_rows"), *error_metric_columns()
    )
    train_counts = [
        (name, model.train_rows)
        for name, model in zip(model_names, models, strict=True)
    ]
    train_counts_df = create_literal_df(
        spark, train_counts, "model_name string, train_rows bigint"
    )
    return train_counts_df.join(metrics, "model_name", "left").fillna(0, "test_rows")


def compute_error_by_segment(model: TotalModel, test_df: DataFrame) -> DataFrame:
    """Compute the error per payment type, company, month and time of day, which an overall metric would hide.

    ``bias`` is the mean signed error, positive when the model overpredicts.
    """
    segments = [*CATEGORIES, "month", "day_period"]
    error = F.col("error")
    return (
        model.predict(test_df)
        .withColumns(
            {"day_period": day_period(F.hour(START)), "error": prediction_error()}
        )
        .unpivot("error", segments, "segment", "label")
        .groupBy("segment", "label")
        .agg(
            F.count("*").alias("test_rows"),
            F.avg(error).alias("bias"),
            F.sqrt(F.avg(error**2)).alias("rmse"),
        )
    )
