"""Data repair queries: missing value imputation, label normalization and rollback of a bad merge."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.operators import imputation, maintenance, merging, spellings
from farelane.operators.cleaning import clean_trips
from farelane.plans.loads import CLEAN_TRIPS_SQL, MERGED_TRIPS_SQL
from farelane.schema import AREAS
from farelane.sources import tables
from farelane.sources.month_table import MonthTable, rebalance_by_month
from farelane.sources.scratch import new_folder
from farelane.sources.versioned_table import VersionedTable


def etl_estimate_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history with missing areas, durations and distances imputed; return those columns and their flags."""
    imputed = imputation.write_imputed_trips(
        tables.trips_raw(spark, data_dir), new_folder(spark, "filled-trips")
    ).read()
    flag_columns = ("area_filled", "seconds_filled", "miles_filled", "area_conflict")
    return imputed.select(
        "trip_id", "month", *AREAS, "trip_seconds", "trip_miles", *flag_columns
    )


IMPUTED_TRIPS_SQL = """
WITH points(latitude, longitude, area) AS (
    SELECT pickup_centroid_latitude, pickup_centroid_longitude, pickup_community_area FROM trips_raw
    UNION ALL SELECT dropoff_centroid_latitude, dropoff_centroid_longitude, dropoff_community_area FROM trips_raw
), usual AS (
    SELECT latitude, longitude, area FROM points
    WHERE isfinite(latitude) AND isfinite(longitude) AND (latitude <> 0 OR longitude <> 0) AND area IS NOT NULL
    GROUP BY latitude, longitude, area
    QUALIFY row_number() OVER (PARTITION BY latitude, longitude ORDER BY count(*) DESC, area) = 1
), placed AS (
    SELECT trip_id, coalesce(strftime(trip_start_timestamp, '%Y-%m'), '1990-01') AS month,
           coalesce(pickup_community_area, p.area) AS pickup, coalesce(dropoff_community_area, d.area) AS dropoff,
           if(trip_seconds > 0, trip_seconds::DOUBLE, NULL) AS seconds,
           if(isfinite(trip_miles) AND trip_miles > 0, trip_miles::DOUBLE, NULL) AS miles,
           pickup IS DISTINCT FROM pickup_community_area OR dropoff IS DISTINCT FROM dropoff_community_area
               AS area_filled,
           coalesce(pickup_community_area <> p.area OR dropoff_community_area <> d.area, false) AS area_conflict
    FROM trips_raw
    LEFT JOIN usual p ON p.latitude = pickup_centroid_latitude AND p.longitude = pickup_centroid_longitude
    LEFT JOIN usual d ON d.latitude = dropoff_centroid_latitude AND d.longitude = dropoff_centroid_longitude
), medians AS (
    SELECT pickup, dropoff, median(seconds) AS usual_seconds, median(miles) AS usual_miles FROM placed GROUP BY ALL
)
SELECT trip_id, month, pickup AS pickup_community_area, dropoff AS dropoff_community_area,
       coalesce(seconds, usual_seconds) AS trip_seconds, coalesce(miles, usual_miles) AS trip_miles, area_filled,
       seconds IS NULL AND usual_seconds IS NOT NULL AS seconds_filled,
       miles IS NULL AND usual_miles IS NOT NULL AS miles_filled, area_conflict
FROM placed LEFT JOIN medians USING (pickup, dropoff)
"""


def etl_unify_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history with normalized company and payment type labels; return the label mapping report."""
    folder = new_folder(spark, "spellings")
    trips = clean_trips(tables.trips_raw(spark, data_dir))
    mapping = spellings.save_label_mapping(trips, f"{folder}/mapping")
    table = MonthTable(spark, f"{folder}/trips")
    table.append(rebalance_by_month(spellings.apply_label_mapping(trips, mapping)))
    return spellings.build_label_report(mapping, table.read())


NORMALIZED_LABELS_SQL = f"""
WITH trips AS ({CLEAN_TRIPS_SQL}), labels AS (
    SELECT column_name, label, count(*) AS trip_count, sum(fare) AS fares
    FROM (SELECT 'company' AS column_name, company AS label, fare FROM trips
          UNION ALL SELECT 'payment_type', payment_type, fare FROM trips)
    WHERE label IS NOT NULL GROUP BY ALL
)
SELECT column_name, label, trip_count, first(label) OVER (name ORDER BY trip_count DESC, label) AS unified_label,
       (sum(trip_count) OVER name)::BIGINT AS unified_trips, sum(fares) OVER name AS unified_fare
FROM labels
WINDOW name AS (PARTITION BY column_name, regexp_replace(trim(lower(nfc_normalize(label)), ' '), ' +', ' ', 'g'))
"""


def table_undo_and_expire(
    spark: SparkSession, data_dir: str, last_good_batch: int = 6, keep: int = 2
) -> DataFrame:
    """Merge the feed in two parts, roll back the second and expire old versions; return monthly totals per version."""
    folder = new_folder(spark, "versioned")
    feed = tables.trip_feed(spark, data_dir)
    table = VersionedTable(spark, f"{folder}/trips")
    is_good_batch = F.col("batch_no") <= last_good_batch
    table.replace(rebalance_by_month(clean_trips(tables.trips_raw(spark, data_dir))))
    for batch_filter in (is_good_batch, ~is_good_batch):
        merging.merge_corrections(table, feed.where(batch_filter), f"{folder}/rejects")
    table.restore(table.versions()[-2])
    table.expire(keep)
    return maintenance.compute_version_totals(table)


_AFTER_GOOD_MERGE_SQL = MERGED_TRIPS_SQL.replace(
    "trip_feed", "(FROM trip_feed WHERE batch_no <= 6)"
)
_AFTER_BOTH_MERGES_SQL = MERGED_TRIPS_SQL.replace("ORDER BY", "ORDER BY batch_no <= 6,")
RETAINED_VERSIONS_SQL = f"""
SELECT version, month, count(*) AS trip_count, count(DISTINCT trip_id) AS trip_id_count, sum(fare) AS total_fare
FROM (SELECT 3 AS version, * FROM ({_AFTER_BOTH_MERGES_SQL}) UNION ALL SELECT 4, * FROM ({_AFTER_GOOD_MERGE_SQL}))
GROUP BY ALL
"""
