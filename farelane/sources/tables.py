"""Readers for the input tables, each stored as ``NAME.parquet`` in a single data directory.

Schemas are explicit, so opening a table triggers no Spark job and an empty table still has its columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from farelane.schema import FEED_SCHEMA, TRIP_SCHEMA

CSV_LINES_SCHEMA = "file_id bigint, line_no bigint, line string"
RESPONSES_SCHEMA = (
    "request_id bigint, extract_id bigint, page_offset bigint, page_limit int, "
    "fetched_at timestamp_ntz, status_code int, body string"
)
PREDICTIONS_SCHEMA = "prediction_id bigint, model_name string, month string, trip_total float, prediction double"


def trips_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the trip history, typed but not cleaned. All columns are nullable and rows may be duplicated."""
    return _read(spark, data_dir, "trips_raw", TRIP_SCHEMA)


def trip_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the incremental feed of new, corrected and redelivered trips. Each row has a unique ``feed_id``."""
    return _read(spark, data_dir, "trip_feed", FEED_SCHEMA)


def trip_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed CSV files, one row per line. Line 1 of each file is its header."""
    return _read(spark, data_dir, "trip_csv_lines", CSV_LINES_SCHEMA)


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the paginated API responses, one row per request, including failures and retries."""
    return _read(spark, data_dir, "extract_pages", RESPONSES_SCHEMA)


def past_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the per-trip predictions from earlier models. Each row has a unique ``prediction_id``."""
    return _read(spark, data_dir, "past_predictions", PREDICTIONS_SCHEMA)


def _read(
    spark: SparkSession, data_dir: str, table_name: str, schema: StructType | str
) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{data_dir}/{table_name}.parquet")
