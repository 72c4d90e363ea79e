"""Predict trip totals on a stream and monitor the model's error per delivery."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelane.functions.numbers import is_positive
from farelane.ml.models import TotalModel
from farelane.operators.cleaning import clean_trips
from farelane.operators.predictions import prediction_error
from farelane.streaming.runner import append_to_table


def score_feed(feed: DataFrame, job_folder: str, model: TotalModel) -> DataFrame:
    """Append each incoming row's status and prediction to a table, and return the table."""
    scores = model.score(
        clean_trips(feed), "feed_id", "batch_no", "trip_id", "month", "trip_total"
    )
    return append_to_table(scores, job_folder)


def compute_error_by_delivery(scores: DataFrame) -> DataFrame:
    """Return total, scored and evaluated row counts per delivery, with the evaluated rows' mean total and RMSE.

    A row is evaluated if it was scored and has a positive actual total.
    """
    is_scored = F.col("status") == "scored"
    is_evaluated = is_scored & is_positive("trip_total")
    return scores.groupBy("batch_no").agg(
        F.count("*").alias("row_count"),
        F.count_if(is_scored).alias("scored_rows"),
        F.count_if(is_evaluated).alias("checked_rows"),
        F.avg(F.when(is_evaluated, F.col("trip_total"))).alias("avg_total"),
        F.sqrt(F.avg(F.when(is_evaluated, prediction_error() ** 2))).alias("rmse"),
    )
