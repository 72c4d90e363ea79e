"""Taxi activity queries: trip concurrency, shifts, empty runs, demand zones and hotspot districts."""

from pyspark.sql import DataFrame, SparkSession

from farelane.operators import concurrency, districts, fleet, zones
from farelane.sources import tables

# Sweep-line query template over the trips substituted for {source}.
_SWEEP_SQL = """
SELECT event_time, sum(starting)::BIGINT AS starts, sum(1 - starting)::BIGINT AS ends,
       (sum(starts - ends) OVER (ORDER BY event_time))::BIGINT AS active_trips
FROM (SELECT unnest([trip_start_timestamp, trip_end_timestamp]) AS event_time, unnest([1, 0]) AS starting
      FROM ({source})
      WHERE trip_end_timestamp >= trip_start_timestamp AND trip_start_timestamp <> TIMESTAMP '1990-01-01')
GROUP BY event_time
"""
MONTHLY_PEAKS_SQL_TEMPLATE = f"""
SELECT strftime(event_time, '%Y-%m') AS month, max(active_trips) AS simultaneous_trips,
       first(event_time ORDER BY active_trips DESC, event_time) AS peak_time
FROM ({_SWEEP_SQL}) GROUP BY month
"""


def _count_trip_events(spark: SparkSession, data_dir: str, *keys: str) -> DataFrame:
    return concurrency.count_trip_events(
        concurrency.filter_valid_intervals(tables.trips_raw(spark, data_dir)), keys
    )


def concurrency_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of active trips at each trip start or end timestamp."""
    return concurrency.timeline(_count_trip_events(spark, data_dir))


TIMELINE_SQL = _SWEEP_SQL.format(source="FROM trips_raw")


def concurrency_peak_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's peak number of concurrent trips and when it was first reached."""
    return concurrency.compute_monthly_peaks(_count_trip_events(spark, data_dir))


MONTHLY_PEAKS_SQL = MONTHLY_PEAKS_SQL_TEMPLATE.format(source="FROM trips_raw")


def concurrency_peak_by_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's daily peak of concurrent trips, which is its required fleet size."""
    return concurrency.compute_daily_peaks(
        _count_trip_events(spark, data_dir, "company"), ["company"]
    )


DAILY_COMPANY_PEAKS_SQL = """
WITH trips AS (
    SELECT company, trip_start_timestamp AS start, trip_end_timestamp AS finish FROM trips_raw
    WHERE finish >= start AND start <> TIMESTAMP '1990-01-01'
), steps AS (
    SELECT company, start AS moment, 1 AS step FROM trips
    UNION ALL SELECT company, finish, -1 FROM trips
    UNION ALL SELECT company, unnest(generate_series(start::DATE::TIMESTAMP, finish, INTERVAL 1 DAY)), 0 FROM trips
)
SELECT company, moment::DATE AS day, max(active)::BIGINT AS peak_trips,
       first(moment ORDER BY active DESC, moment) AS peak_time
FROM (SELECT company, moment, sum(step) OVER (PARTITION BY company ORDER BY moment) AS active FROM steps)
WHERE active > 0 GROUP BY company, day
"""


def taxi_overlapping_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each taxi's overlapping trip count and total busy time."""
    return fleet.overlapping_trips(tables.trips_raw(spark, data_dir))


OVERLAPPING_TRIPS_SQL = """
SELECT taxi_id, count(*) AS trip_count,
       count(*) FILTER (WHERE busy_until > start OR next_start < finish) AS overlapping_trips,
       sum(greatest(0, epoch_us(finish) - epoch_us(greatest(start, busy_until)))) / 1e6 AS busy_seconds
FROM (SELECT taxi_id, trip_start_timestamp AS start, trip_end_timestamp AS finish,
             max(finish) OVER (in_order ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS busy_until,
             lead(start) OVER in_order AS next_start
      FROM trips_raw WHERE taxi_id IS NOT NULL AND finish > start
      WINDOW in_order AS (PARTITION BY taxi_id ORDER BY start, finish))
GROUP BY taxi_id
"""


def taxi_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each taxi's trips into shifts, split on gaps of more than four hours, and sum their fares."""
    return fleet.shifts(tables.trips_raw(spark, data_dir))


SHIFTS_SQL = """
WITH trips AS (
    SELECT taxi_id, trip_start_timestamp AS start, trip_end_timestamp AS finish, nullif(fare, 'nan') AS paid,
           max(finish) OVER (PARTITION BY taxi_id ORDER BY start RANGE UNBOUNDED PRECEDING EXCLUDE GROUP) AS busy_until
    FROM trips_raw WHERE taxi_id IS NOT NULL AND finish >= start
)
SELECT taxi_id, min(start) AS shift_start, max(finish) AS shift_end, count(*) AS trip_count,
       coalesce(sum(paid), 0) AS total_fare
FROM (SELECT *, count(*) FILTER (WHERE start > busy_until + INTERVAL 4 HOUR)
                    OVER (PARTITION BY taxi_id ORDER BY start) AS shift_no
      FROM trips)
GROUP BY taxi_id, shift_no
"""


def taxi_empty_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average time and distance from a dropoff to the taxi's next pickup, per dropoff area."""
    return fleet.empty_runs(tables.trips_raw(spark, data_dir))


EMPTY_RUNS_SQL = """
WITH legs AS (
    SELECT DISTINCT taxi_id, trip_start_timestamp AS start, trip_end_timestamp AS finish,
           coalesce(dropoff_community_area, -1) AS area,
           if(isfinite(list_sum(pickup)) AND pickup <> [0, 0], pickup, NULL) AS origin,
           if(isfinite(list_sum(dropoff)) AND dropoff <> [0, 0], dropoff, NULL) AS a
    FROM (SELECT *, list_transform([pickup_centroid_latitude, pickup_centroid_longitude],
                                   lambda x: radians(coalesce(x, 'nan'))) AS pickup,
                    list_transform([dropoff_centroid_latitude, dropoff_centroid_longitude],
                                   lambda x: radians(coalesce(x, 'nan'))) AS dropoff
          FROM trips_raw)
    WHERE taxi_id IS NOT NULL AND finish >= start
), shared AS (
    SELECT taxi_id
    FROM (SELECT taxi_id, list_max(map_values(histogram(company))) AS main, count(company) AS trips FROM trips_raw
          WHERE trip_start_timestamp IS NOT NULL GROUP BY taxi_id, date_trunc('month', trip_start_timestamp))
    GROUP BY taxi_id HAVING 2 * sum(main) < sum(trips)
)
SELECT area AS dropoff_community_area, count(*) AS run_count, avg(wait) AS avg_wait_seconds,
       avg(2 * 6371 * asin(sqrt(sin((b[1] - a[1]) / 2) ** 2 + cos(a[1]) * cos(b[1]) * sin((b[2] - a[2]) / 2) ** 2)))
           AS avg_empty_km
FROM (SELECT dropoff.area, dropoff.a, origin AS b, epoch(start - dropoff.finish) AS wait
      FROM (SELECT *, max({finish: finish, area: area, a: coalesce(a, [])}) OVER earlier AS dropoff
            FROM legs ANTI JOIN shared USING (taxi_id)
            WINDOW earlier AS (PARTITION BY taxi_id ORDER BY start, finish, area, origin NULLS FIRST, a NULLS FIRST
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)))
WHERE wait BETWEEN 0 AND 4 * 3600
GROUP BY area
"""


def pickup_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster pickup points into twelve demand zones whose centroids are candidate taxi waiting locations."""
    return zones.cluster_demand_zones(tables.trips_raw(spark, data_dir))


def hotspot_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster busy pickup points within one kilometre of each other into districts."""
    return districts.cluster_hotspot_districts(tables.trips_raw(spark, data_dir))
