"""Queries that replay a table through a streaming job and return what the job has stored.

The input lands in two instalments. The job stops after the first and goes on from its checkpoint.
"""

from collections.abc import Callable
from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from farelane.ml.models import TotalModel
from farelane.plans.activity import MONTHLY_PEAKS_SQL_TEMPLATE
from farelane.plans.loads import (
    CLEAN_FEED_SQL,
    CLEANING_SQL_TEMPLATE,
    LATEST_VERSIONS_SQL,
)
from farelane.plans.models import save_linear_model
from farelane.sources import tables
from farelane.sources.scratch import new_folder
from farelane.sources.trip_csv import is_data_line, write_csv_lines
from farelane.streaming import closing, corrections, ingest, pickups, scoring
from farelane.streaming.replay import split_by_arrival
from farelane.streaming.runner import read_feed_stream

Stored = TypeVar("Stored")


def stream_etl_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV files into the cleaned table as they land, processing each exactly once."""
    folder = new_folder(spark, "csv-stream")
    for lines in split_by_arrival(tables.trip_csv_lines(spark, data_dir), "file_id"):
        write_csv_lines(lines.where(is_data_line()), f"{folder}/landed", append=True)
        table = ingest.load_landed_csv(spark, f"{folder}/landed", f"{folder}/job")
    return table


def stream_drop_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed so each trip version is emitted once, no matter how late it is redelivered."""
    return _replay_feed(spark, data_dir, ingest.drop_resends)


DISTINCT_VERSIONS_SQL = (
    "SELECT DISTINCT * EXCLUDE (feed_id, batch_no, received_at) FROM trip_feed"
)


def stream_hourly_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running pickup counts and average fares by hour and area."""
    return _replay_feed(spark, data_dir, pickups.track_hourly_pickups)


HOURLY_PICKUPS_SQL = f"""
SELECT date_trunc('hour', trip_start_timestamp) AS hour_start, pickup_community_area,
       count(*) AS trip_count, avg(fare) AS avg_fare
FROM ({CLEAN_FEED_SQL}) WHERE month <> '1990-01' GROUP BY ALL
"""


def stream_revenue_with_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain monthly revenue by payment type, accounting for corrections and duplicate deliveries."""
    return _replay_feed(spark, data_dir, corrections.track_revenue)


CORRECTED_REVENUE_SQL = f"""
SELECT month, payment_type, count(*) AS trip_count, sum(fare) AS total_revenue
FROM ({CLEANING_SQL_TEMPLATE.format(source=LATEST_VERSIONS_SQL)})
WHERE month NOT IN ('1990-01', '2024-12') AND payment_type <> 'Unknown' GROUP BY ALL
"""


def stream_peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the peak number of concurrent trips per month, accounting for late data and corrections."""
    return _replay_feed(spark, data_dir, corrections.track_peak_concurrency)


CORRECTED_PEAKS_SQL = MONTHLY_PEAKS_SQL_TEMPLATE.format(source=LATEST_VERSIONS_SQL)


def stream_late_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily totals that are finalized after a week, with a count of the trips excluded as late."""
    return _replay_feed(spark, data_dir, closing.close_days).figures


CLOSED_DAYS_SQL = """
SELECT day, count(*) FILTER (WHERE late IS NOT TRUE) AS trip_count,
       coalesce(sum(nullif(fare, 'nan')) FILTER (WHERE late IS NOT TRUE), 0) AS total_fare,
       count(*) FILTER (WHERE late) AS late_count
FROM (SELECT fare, trip_start_timestamp::DATE AS day,
             day + 7 < max(day) OVER (ORDER BY batch_no RANGE UNBOUNDED PRECEDING EXCLUDE GROUP) AS late
      FROM trip_feed WHERE trip_start_timestamp IS NOT NULL)
GROUP BY day
"""


def stream_score_and_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score incoming trips with the saved linear model and return the prediction error per delivery."""
    model = TotalModel.load(spark, save_linear_model(spark, data_dir))
    return scoring.compute_error_by_delivery(
        _replay_feed(spark, data_dir, partial(scoring.score_feed, model=model))
    )


def _replay_feed(
    spark: SparkSession, data_dir: str, job: Callable[[DataFrame, str], Stored]
) -> Stored:
    folder = new_folder(spark, "feed-stream")
    for deliveries in split_by_arrival(tables.trip_feed(spark, data_dir), "batch_no"):
        deliveries.write.mode("append").parquet(f"{folder}/landed")
        result = job(read_feed_stream(spark, f"{folder}/landed"), f"{folder}/job")
    return result
