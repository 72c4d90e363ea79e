"""Streaming pickup counts and average fares per hour and area."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelane.functions.times import format_month, start_of_hour
from farelane.operators.cleaning import fill_missing_values
from farelane.schema import START, UNKNOWN_MONTH
from farelane.sources.month_table import (
    MonthTable,
    rebalance_by_month,
    count_rows_per_month,
)
from farelane.streaming.runner import run_available_now

HOURLY_SCHEMA = "hour_start timestamp_ntz, pickup_community_area int, trip_count bigint, avg_fare double, month string"


def track_hourly_pickups(feed: DataFrame, job_folder: str) -> DataFrame:
    """Upsert hourly pickup statistics into a month-partitioned table, and return the table.

    Rows are counted however late they arrive, so there is no watermark; the state has one entry per
    hour and area, not per trip. Each micro-batch rewrites only the affected month partitions.
    """
    spark = feed.sparkSession
    table = MonthTable(spark, f"{job_folder}/table", HOURLY_SCHEMA).prepare()

    def upsert_batch(batch_df: DataFrame, _epoch: int) -> None:
        batch_df.persist()
        try:
            # Counts only increase, so the row with the highest count is the latest, even when a micro-batch is retried.
            latest_stats = (
                table.read(count_rows_per_month(batch_df))
                .unionByName(batch_df)
                .groupBy("month", "hour_start", "pickup_community_area")
                .agg(
                    F.max("trip_count").alias("trip_count"),
                    F.max_by("avg_fare", "trip_count").alias("avg_fare"),
                )
            )
            table.replace(rebalance_by_month(latest_stats))
        finally:
            batch_df.unpersist()

    hourly_stats = (
        fill_missing_values(feed)
        .where(F.col("month") != UNKNOWN_MONTH)
        .groupBy(start_of_hour(START).alias("hour_start"), "pickup_community_area")
        .agg(F.count("*").alias("trip_count"), F.avg("fare").alias("avg_fare"))
        .withColumn("month", format_month("hour_start"))
    )
    run_available_now(
        spark,
        hourly_stats.writeStream.outputMode("update").foreachBatch(upsert_batch),
        job_folder,
    )
    return table.read().drop("month")
