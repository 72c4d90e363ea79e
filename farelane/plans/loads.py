"""Queries that load and update the cleaned trip table and report on the stored results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.operators import loading, maintenance, merging
from farelane.operators.cleaning import HALF_YEAR, clean_trips, filter_by_start_range
from farelane.plans.csv_files import TYPED_CSV_TRIPS_SQL
from farelane.schema import CLEAN_SCHEMA, TRIP_COLUMNS
from farelane.sources import tables
from farelane.sources.month_table import MonthTable, count_rows_per_month
from farelane.sources.scratch import new_folder
from farelane.sources.trip_csv import is_data_line, write_csv_lines

# Cleans the trips returned by the {source} subquery.
CLEANING_SQL_TEMPLATE = r"""
SELECT trip_id, taxi_id, start AS trip_start_timestamp, trip_end_timestamp,
       coalesce(trip_seconds, 0) AS trip_seconds,
       coalesce(nullif(trip_miles, 'nan'), 0) AS trip_miles,
       coalesce(pickup_community_area, -1) AS pickup_community_area,
       coalesce(dropoff_community_area, -1) AS dropoff_community_area,
       coalesce(nullif(fare, 'nan'), 0) AS fare, coalesce(nullif(tips, 'nan'), 0) AS tips,
       coalesce(nullif(tolls, 'nan'), 0) AS tolls, coalesce(nullif(extras, 'nan'), 0) AS extras,
       trip_total, payment_type, company,
       pickup_centroid_latitude, pickup_centroid_longitude, dropoff_centroid_latitude, dropoff_centroid_longitude,
       TRY_CAST(regexp_extract(pickup_centroid_location, 'POINT \(([-\d.]+)', 1) AS DOUBLE)
           AS pickup_centroid_location_longitude,
       TRY_CAST(regexp_extract(pickup_centroid_location, 'POINT \([-.\d]+ ([\d.]+)\)', 1) AS DOUBLE)
           AS pickup_centroid_location_latitude,
       TRY_CAST(regexp_extract(dropoff_centroid_location, 'POINT \(([-\d.]+)', 1) AS DOUBLE)
           AS dropoff_centroid_location_longitude,
       TRY_CAST(regexp_extract(dropoff_centroid_location, 'POINT \([-.\d]+ ([\d.]+)\)', 1) AS DOUBLE)
           AS dropoff_centroid_location_latitude,
       CASE WHEN isfinite(n1 + e1 + n2 + e2) THEN 2 * 6371 * asin(least(1, sqrt(abs(
                sin((n2 - n1) / 2) ** 2 + cos(n1) * cos(n2) * sin((e2 - e1) / 2) ** 2))))
            ELSE 0 END AS direct_distance,
       strftime(start, '%Y-%m') AS month
FROM (SELECT *, coalesce(trip_start_timestamp, TIMESTAMP '1990-01-01') AS start,
             radians(pickup_centroid_latitude) AS n1, radians(pickup_centroid_longitude) AS e1,
             radians(dropoff_centroid_latitude) AS n2, radians(dropoff_centroid_longitude) AS e2
      FROM ({source}))
"""
IN_HALF_YEAR_SQL = "trip_start_timestamp BETWEEN TIMESTAMP '2024-01-01' AND TIMESTAMP '2024-06-30 23:59:59'"


def etl_clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the trip history, write it to a month-partitioned table and return that table."""
    return store_history(spark, data_dir).read()


CLEAN_TRIPS_SQL = CLEANING_SQL_TEMPLATE.format(source="FROM trips_raw")
CLEAN_FEED_SQL = CLEANING_SQL_TEMPLATE.format(source="FROM trip_feed").replace(
    "SELECT", "SELECT feed_id, batch_no,", 1
)


def etl_csv_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end load job on the landed CSV files and return the cleaned table."""
    base_dir = new_folder(spark, "csv-load")
    write_csv_lines(
        tables.trip_csv_lines(spark, data_dir).where(is_data_line()),
        f"{base_dir}/landed",
    )
    return loading.load_csv(spark, f"{base_dir}/landed", f"{base_dir}/trips").read()


CLEAN_CSV_TRIPS_SQL = CLEANING_SQL_TEMPLATE.format(source=TYPED_CSV_TRIPS_SQL)


def etl_append_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the feed to the trip table and return each month's before and after row counts and total fare."""
    table = store_history(spark, data_dir)
    rows_before = count_rows_per_month(table.read())
    loading.load_trips(tables.trip_feed(spark, data_dir), table.path)
    return maintenance.build_change_report(table, rows_before)


MONTHS_AFTER_APPEND_SQL = f"""
SELECT month, count(*) FILTER (WHERE feed_id IS NULL) AS rows_before, count(*) AS rows_after, sum(fare) AS total_fare
FROM (({CLEAN_TRIPS_SQL}) UNION ALL BY NAME ({CLEAN_FEED_SQL}))
GROUP BY month
"""


def etl_reload_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the half-year's partitions from a fresh extract, twice to show idempotency; return monthly totals."""
    table = store_history(spark, data_dir)
    feed = tables.trip_feed(spark, data_dir).select(*TRIP_COLUMNS)
    extract = filter_by_start_range(
        tables.trips_raw(spark, data_dir).unionByName(feed), *HALF_YEAR
    )
    rejects_dir = new_folder(spark, "rows-outside-range")
    for _ in range(2):
        reloaded_months = loading.reload_months(
            table, extract, "2024-01", "2024-06", rejects_dir
        )
    is_replaced = F.col("month").isin(reloaded_months).alias("replaced")
    return maintenance.compute_month_totals(table.read()).select(
        "month", is_replaced, "trip_count", "total_fare"
    )


MONTHS_AFTER_RELOAD_SQL = f"""
WITH history AS ({CLEAN_TRIPS_SQL}),
     fresh AS (FROM ((FROM history) UNION ALL BY NAME ({CLEAN_FEED_SQL})) WHERE {IN_HALF_YEAR_SQL})
SELECT month, true AS replaced, count(*) AS trip_count, sum(fare) AS total_fare FROM fresh GROUP BY month
UNION ALL
SELECT month, false, count(*), sum(fare) FROM history ANTI JOIN fresh USING (month) GROUP BY month
"""


def etl_backfill_range(
    spark: SparkSession,
    data_dir: str,
    start: str = "2024-02-10 06:00:00",
    end: str = "2024-04-20 18:00:00",
) -> DataFrame:
    """Backfill an inclusive time range of the trip table from the landed CSV files and return the changes per month."""
    base_dir = new_folder(spark, "backfill")
    write_csv_lines(
        tables.trip_csv_lines(spark, data_dir).where(is_data_line()),
        f"{base_dir}/landed",
    )
    return loading.backfill_csv(
        store_history(spark, data_dir),
        f"{base_dir}/landed",
        start,
        end,
        f"{base_dir}/rejects",
    )


BACKFILL_REPORT_SQL = f"""
SELECT month, count(*) FILTER (stored) AS rows_before, count(*) FILTER (stored AND inside) AS rows_removed,
       count(*) FILTER (inside AND NOT stored) AS rows_added,
       count(*) FILTER (NOT (inside OR stored)) AS rows_set_aside,
       count(*) FILTER (inside <> stored) AS rows_after, coalesce(sum(fare) FILTER (inside <> stored), 0) AS total_fare
FROM (SELECT *, trip_start_timestamp BETWEEN '2024-02-10 06:00:00' AND '2024-04-20 18:00:00' AS inside
      FROM (SELECT true AS stored, * FROM ({CLEAN_TRIPS_SQL}) UNION ALL SELECT false, * FROM ({CLEAN_CSV_TRIPS_SQL})))
GROUP BY month
"""


def etl_restart_after_stop(
    spark: SparkSession, data_dir: str, stop_at_batch: int = 6
) -> DataFrame:
    """Simulate a failure between writing a batch and checkpointing it, then restart the load and rerun it.

    Returns the stored rows, which contain each feed row exactly once.
    """
    feed = tables.trip_feed(spark, data_dir)
    path = new_folder(spark, "batch-load")
    interrupted_loader = loading.BatchLoader(feed, path)
    batches_to_write = [
        batch_no
        for batch_no in interrupted_loader.pending()
        if batch_no <= stop_at_batch
    ]
    interrupted_loader.write(batches_to_write)
    interrupted_loader.record(batches_to_write[:-1])

    restarted_loader = loading.BatchLoader(feed, path)
    restarted_loader.run()
    restarted_loader.run()
    columns = (
        "feed_id",
        "batch_no",
        "trip_id",
        "trip_start_timestamp",
        "fare",
        "direct_distance",
        "month",
    )
    return restarted_loader.table.read().select(*columns)


LOADED_FEED_SQL = f"SELECT feed_id, batch_no, trip_id, trip_start_timestamp, fare, direct_distance, month FROM ({CLEAN_FEED_SQL})"


def etl_upsert_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed's new and corrected trips into the trip table and return the table."""
    table = store_history(spark, data_dir)
    merging.merge_corrections(
        table, tables.trip_feed(spark, data_dir), new_folder(spark, "rows-without-id")
    )
    return table.read()


LATEST_VERSIONS_SQL = """
FROM trip_feed WHERE trip_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY received_at DESC, feed_id DESC) = 1
"""
MERGED_TRIPS_SQL = CLEANING_SQL_TEMPLATE.format(
    source=f"(FROM trips_raw ANTI JOIN trip_feed USING (trip_id)) UNION ALL BY NAME ({LATEST_VERSIONS_SQL})"
)


def etl_merge_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the merge of the feed into the trip history and return the changes per month."""
    return merging.preview_merge(
        clean_trips(tables.trips_raw(spark, data_dir)),
        tables.trip_feed(spark, data_dir),
    )


MERGE_PREVIEW_SQL = f"""
WITH stored AS ({CLEAN_TRIPS_SQL}), incoming AS ({CLEANING_SQL_TEMPLATE.format(source=LATEST_VERSIONS_SQL)})
SELECT month, count(*) FILTER (WHERE effect = 'new') AS new_trips,
       count(*) FILTER (WHERE effect = 'corrected') AS corrected_trips,
       count(*) FILTER (WHERE effect = 'removed') AS removed_rows, sum(fare) AS fare_change
FROM (SELECT month, 'new' AS effect, fare FROM incoming ANTI JOIN stored USING (trip_id)
      UNION ALL SELECT month, 'corrected', fare FROM incoming SEMI JOIN stored USING (trip_id)
      UNION ALL SELECT month, 'removed', -fare FROM stored SEMI JOIN incoming USING (trip_id))
GROUP BY month
"""


def table_compact_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the feed one batch at a time, compact the table and return each month's totals and file counts."""
    table = MonthTable(spark, new_folder(spark, "trips")).prepare()
    feed = clean_trips(tables.trip_feed(spark, data_dir))
    for batch_no in loading.list_batch_numbers(feed):
        table.append(
            feed.where(F.col("batch_no") == batch_no).select(*CLEAN_SCHEMA.names)
        )
    file_counts = maintenance.compact_months(table)
    return maintenance.compute_totals_with_distinct_ids(table.read()).join(
        file_counts, "month"
    )


def store_history(spark: SparkSession, data_dir: str) -> MonthTable:
    """Load the trip history into a new cleaned table."""
    return loading.load_trips(
        tables.trips_raw(spark, data_dir), new_folder(spark, "trips")
    )
