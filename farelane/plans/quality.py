"""Data quality checks on the raw trip history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import NumericType

from farelane.operators import quality, speeds
from farelane.schema import TRIP_SCHEMA
from farelane.sources import tables
from farelane.sources.scratch import new_folder

_MONTH_SQL = "coalesce(strftime(trip_start_timestamp, '%Y-%m'), '1990-01')"


def quality_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the null, distinct and zero counts of each raw column to decide which to drop or fill."""
    return quality.profile_columns(tables.trips_raw(spark, data_dir))


COLUMN_PROFILE_SQL = " UNION ALL ".join(f"""
    SELECT '{field.name}' AS column_name, count(*) - count(cell) AS null_count,
           null_count / nullif(count(*), 0) AS null_share, count(DISTINCT cell) AS distinct_count,
           {"count(*) FILTER (WHERE cell = 0)" if isinstance(field.dataType, NumericType) else "NULL"} AS zero_count
    FROM (SELECT {field.name} AS cell FROM trips_raw)
    """ for field in TRIP_SCHEMA)


def quality_month_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the days with and without trips per month to find incomplete months that reports should exclude."""
    return quality.check_month_completeness(tables.trips_raw(spark, data_dir))


MONTH_COMPLETENESS_SQL = f"""
WITH days AS (
    SELECT trip_start_timestamp::DATE AS day, count(*) AS trips
    FROM trips_raw WHERE {_MONTH_SQL} <> '1990-01' GROUP BY 1
), calendar AS (
    SELECT unnest(generate_series(date_trunc('month', min(day)), last_day(max(day)), INTERVAL 1 DAY))::DATE AS day
    FROM days
)
SELECT month, coalesce(sum(trips), 0)::BIGINT AS trip_count, count(*)::INT AS days_in_month,
       count(trips)::INT AS days_with_trips, max(day(day) - last_busy_day)::INT AS longest_gap_days,
       count(trips) = count(*) AS complete
FROM (SELECT *, strftime(day, '%Y-%m') AS month,
             max(if(trips > 0, day(day), 0)) OVER (PARTITION BY month ORDER BY day) AS last_busy_day
      FROM calendar LEFT JOIN days USING (day))
GROUP BY month
"""


def quality_repeated_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate trips and the amount by which they overstate revenue."""
    return quality.repeated_trips(tables.trips_raw(spark, data_dir))


DUPLICATE_TRIPS_SQL = f"""
SELECT trip_id, count(*) AS row_count, count(DISTINCT trips_raw) AS version_count,
       count(DISTINCT {_MONTH_SQL}) AS month_count,
       list_sum(list_reverse_sort(list(coalesce(nullif(fare, 'nan'), 0)::DOUBLE))[2:]) AS surplus_fare
FROM trips_raw WHERE trip_id IS NOT NULL GROUP BY trip_id HAVING count(*) > 1
"""


def quality_implausible_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine trips with inconsistent times, distances or amounts and return their validation flags."""
    quarantined = quality.quarantine_implausible(
        tables.trips_raw(spark, data_dir), new_folder(spark, "implausible")
    )
    return quarantined.select("trip_id", "month", *quality.VALIDATION_RULES)


IMPLAUSIBLE_TRIPS_SQL = f"""
FROM (SELECT trip_id, {_MONTH_SQL} AS month,
             (trip_end_timestamp < trip_start_timestamp) IS TRUE AS ends_before_start,
             (abs(epoch(trip_end_timestamp - trip_start_timestamp) - trip_seconds) > 900) IS TRUE AS duration_mismatch,
             (trip_seconds > 0 AND trip_seconds < 36 * trip_miles) IS TRUE AS too_fast,
             (fare < 0 OR tips < 0 OR tolls < 0 OR extras < 0 OR trip_total < 0) IS TRUE AS negative_amount,
             (abs(trip_total - list_sum([0, fare, tips, tolls, extras])) > 0.015) IS TRUE AS total_mismatch
      FROM (SELECT COLUMNS('^trip_(id|start.*|end.*|seconds)$'),
                   nullif(nullif(nullif(COLUMNS('^(trip_miles|fare|tips|tolls|extras|trip_total)$')::DOUBLE,
                                        'nan'), 'inf'), '-inf')
            FROM trips_raw))
WHERE ends_before_start OR duration_mismatch OR too_fast OR negative_amount OR total_mismatch
"""


def geo_point_text_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the WKT location strings, parsed as signed numbers, against the coordinate columns."""
    return quality.validate_location_texts(tables.trips_raw(spark, data_dir))


LOCATION_TEXT_VALIDATION_SQL = r"""
WITH sides AS (
    SELECT 'pickup' AS side, pickup_centroid_location AS text,
           pickup_centroid_longitude::DOUBLE AS lon, pickup_centroid_latitude::DOUBLE AS lat FROM trips_raw
    UNION ALL
    SELECT 'dropoff', dropoff_centroid_location, dropoff_centroid_longitude, dropoff_centroid_latitude FROM trips_raw
)
SELECT side,
       CASE WHEN text IS NULL THEN 'no_text'
            WHEN NOT regexp_full_match(text, 'POINT \(-?\d+(\.\d+)? -?\d+(\.\d+)?\)') THEN 'unreadable'
            WHEN isfinite(lon + lat) IS NOT TRUE THEN 'no_coordinates'
            WHEN abs(x - lon) < 1e-4 AND abs(y - lat) < 1e-4 THEN 'match'
            WHEN abs(x - lat) < 1e-4 AND abs(y - lon) < 1e-4 THEN 'swapped'
            WHEN abs(abs(x) - abs(lon)) < 1e-4 AND abs(abs(y) - abs(lat)) < 1e-4 THEN 'sign_flipped'
            ELSE 'mismatch' END AS status,
       count(*) AS trip_count, count(DISTINCT text) AS text_count
FROM (SELECT *, TRY_CAST(split_part(text[8:-2], ' ', 1) AS DOUBLE) AS x,
                TRY_CAST(split_part(text[8:-2], ' ', 2) AS DOUBLE) AS y FROM sides)
GROUP BY side, status
"""


def speed_outlier_clipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the plausible speed range per area, removing outliers by sigma clipping."""
    return speeds.sigma_clip_speeds(tables.trips_raw(spark, data_dir))
