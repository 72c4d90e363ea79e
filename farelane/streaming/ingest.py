"""Streaming ingestion of trips into tables, from landed CSV files or a deduplicated feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from farelane.operators.cleaning import clean_trips
from farelane.schema import TRIP_COLUMNS, TRIP_SCHEMA
from farelane.sources.trip_csv import stream_trip_csv
from farelane.streaming.runner import append_to_table
from farelane.streaming.thinning import deduplicate_within_batches


def load_landed_csv(
    spark: SparkSession, landing_folder: str, job_folder: str, **options: str
) -> DataFrame:
    """Clean and append CSV files landed since the last run to a month-partitioned table, and return the table."""
    return append_to_table(
        clean_trips(stream_trip_csv(spark, landing_folder, **options)),
        job_folder,
        "month",
    )


def drop_resends(feed: DataFrame, job_folder: str) -> DataFrame:
    """Append each distinct version of a trip to a table once, and return the table.

    Duplicates can arrive arbitrarily late, so there is no watermark and state is never evicted. The
    state is kept on disk and holds one SHA-256 digest per version, less than a tenth of the row size.
    """
    # Adding zero normalises -0.0 to 0.0, so that equal values get the same digest.
    normalised_columns = [
        (
            (F.col(field.name) + 0.0).alias(field.name)
            if field.dataType == FloatType()
            else field.name
        )
        for field in TRIP_SCHEMA
    ]
    row_json = F.to_json(
        F.struct(*normalised_columns),
        {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"},
    )
    versions = feed.select(
        *TRIP_COLUMNS, F.unhex(F.sha2(row_json, 256)).alias("digest")
    )
    return append_to_table(
        deduplicate_within_batches(versions, "digest")
        .dropDuplicates(["digest"])
        .drop("digest"),
        job_folder,
    )
