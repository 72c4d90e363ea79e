"""Spark SQL access to raw trips through a temporary view."""

from pyspark.sql import DataFrame

RAW_TRIPS_VIEW = "raw_trips"

# Spark treats NaN as greater than infinity, so the comparisons exclude both.
MONTHLY_OVERVIEW_QUERY = f"""
SELECT date_format(to_date(trip_start_timestamp), 'yyyy-MM') AS month,
       count(*) AS trip_count,
       count(DISTINCT taxi_id) AS taxi_count,
       sum(CASE WHEN abs(fare) < float('inf') THEN fare END) AS total_fare,
       avg(CASE WHEN abs(trip_miles) < float('inf') THEN trip_miles END) AS avg_miles
FROM {RAW_TRIPS_VIEW}
GROUP BY 1
"""


def register_raw_trips(raw: DataFrame, view_name: str = RAW_TRIPS_VIEW) -> None:
    """Register the unmodified trips as a temporary view for ``spark.sql``."""
    raw.createOrReplaceTempView(view_name)


def query_raw_trips(raw: DataFrame, sql: str = MONTHLY_OVERVIEW_QUERY) -> DataFrame:
    """Register the trips as the ``raw_trips`` view and run a SQL query against it."""
    register_raw_trips(raw)
    return raw.sparkSession.sql(sql)
