"""Replay a stored table through a streaming job, to backfill the job or to try it out."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def split_by_arrival(df: DataFrame, arrival_column: str) -> tuple[DataFrame, DataFrame]:
    """Split rows into earlier and later DataFrames at the midpoint of an integer column's range."""
    min_arrival, max_arrival = df.agg(
        F.min(arrival_column), F.max(arrival_column)
    ).first()
    midpoint = 0 if min_arrival is None else (min_arrival + max_arrival) // 2
    return df.where(F.col(arrival_column) <= midpoint), df.where(
        F.col(arrival_column) > midpoint
    )
