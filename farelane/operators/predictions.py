"""Model evaluation from saved predictions (``model_name``, ``month``, ``trip_total``, ``prediction``).

Only rows with both a finite total and a finite prediction are used, so the two always cover the same trips.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelane.functions.numbers import is_finite, has_distinct_values
from farelane.operators.snapshot import Snapshot


def prediction_error() -> Column:
    """Return the signed error: the prediction minus the actual total."""
    return F.col("prediction") - F.col("trip_total")


def error_metric_columns() -> list[Column]:
    """Return single-pass aggregate expressions for ``rmse`` and ``r2``. ``r2`` is null when the totals are constant."""
    mse = F.avg(prediction_error() ** 2)
    r2 = F.when(
        has_distinct_values("trip_total"),
        1 - F.try_divide(mse, F.var_pop("trip_total")),
    )
    return [F.sqrt(mse).alias("rmse"), r2.alias("r2")]


def compute_regression_metrics(predictions: DataFrame) -> DataFrame:
    """Return the row count, RMSE and R-squared for each model."""
    return (
        _filter_finite_predictions(predictions)
        .groupBy("model_name")
        .agg(F.count("*").alias("row_count"), *error_metric_columns())
    )


def revenue_by_model_and_month(predictions: DataFrame) -> DataFrame:
    """Return the trip count, actual revenue and predicted revenue per model and non-null month."""
    return (
        _filter_finite_predictions(predictions)
        .where(F.col("month").isNotNull())
        .groupBy("model_name", "month")
        .agg(
            F.count("*").alias("trip_count"),
            *(F.sum(name).alias(name) for name in ("trip_total", "prediction"))
        )
    )


def build_density_grid(predictions: DataFrame, cell_width: float = 5.0) -> DataFrame:
    """Bin actual vs. predicted totals into square cells, with the count and mean absolute error per model and cell."""

    def floor_to_cell_edge(name: str) -> Column:
        # The remainder is exact, whereas floor would overflow its integer result on an extreme prediction.
        remainder = F.col(name) % cell_width
        return (
            F.col(name) - remainder - F.when(remainder < 0, cell_width).otherwise(0.0)
        )

    cell_keys = floor_to_cell_edge("trip_total").alias(
        "actual_from"
    ), floor_to_cell_edge("prediction").alias("predicted_from")
    return (
        _filter_finite_predictions(predictions)
        .groupBy("model_name", *cell_keys)
        .agg(
            F.count("*").alias("trip_count"),
            F.avg(F.abs(prediction_error())).alias("mean_abs_error"),
        )
    )


def sample_predictions(
    predictions: DataFrame, size: int = 500, seed: int = 42
) -> DataFrame:
    """Return a uniform, deterministic sample of ``size`` rows per model, using the lowest ``prediction_id`` hashes.

    A first pass counts each model's hashes by bit length. This gives an exact cutoff for
    the candidate hashes, so only about twice ``size`` rows per model are ranked.
    """
    eligible = (
        _filter_finite_predictions(predictions)
        .select("model_name", "prediction_id", "trip_total", "prediction")
        .withColumn(
            "draw", F.shiftrightunsigned(F.xxhash64(F.lit(seed), "prediction_id"), 1)
        )
        .withColumn("digits", F.ceil(F.log2(F.col("draw") + 1.0)))
    )
    model_window = Window.partitionBy("model_name")
    cutoffs = (
        eligible.groupBy("model_name", "digits")
        .count()
        .withColumn(
            "needed",
            F.sum("count").over(model_window.orderBy("digits")) - F.col("count") < size,
        )
        .groupBy("model_name")
        .agg(
            F.max(F.when(F.col("needed"), F.col("digits"))).alias("cutoff"),
            F.sum("count").alias("eligible_rows"),
        )
    )
    return (
        Snapshot.take(cutoffs)
        .attach_to(eligible, "model_name")
        .where(F.col("digits") <= F.col("cutoff"))
        .withColumn(
            "draw_no",
            F.row_number().over(model_window.orderBy("draw", "prediction_id")),
        )
        .where(F.col("draw_no") <= size)
        .withColumn(
            "sample_no", F.row_number().over(model_window.orderBy("prediction_id"))
        )
        .select(
            "model_name",
            "sample_no",
            "prediction_id",
            "trip_total",
            "prediction",
            "eligible_rows",
        )
    )


def _filter_finite_predictions(predictions: DataFrame) -> DataFrame:
    return predictions.where(is_finite("trip_total", "prediction"))
