"""Extract queries that assemble paginated downloads, filter the trip history by time range and paginate it."""

from pyspark.sql import DataFrame, SparkSession

from farelane.operators import downloads, paging
from farelane.operators.cleaning import HALF_YEAR, filter_by_start_range
from farelane.operators.loading import load_trips
from farelane.operators.reports import compute_monthly_kpis
from farelane.plans.csv_files import SPLIT_FIELDS_SQL, TRIP_FROM_FIELDS_SQL
from farelane.plans.loads import CLEANING_SQL_TEMPLATE, IN_HALF_YEAR_SQL
from farelane.sources import tables
from farelane.sources.scratch import new_folder
from farelane.sources.trip_csv import read_trip_csv, write_trip_csv

_ACCEPTED_PAGES_SQL = r"""
WITH pages AS (
    SELECT *, list_filter(regexp_split_to_array(body, '\r?\n')[2:], lambda line: line <> '') AS lines
    FROM extract_pages WHERE status_code = 200 AND body IS NOT NULL
    QUALIFY request_id = max(request_id) OVER (PARTITION BY extract_id, page_offset)
), placed AS (
    SELECT *, page_offset = coalesce(sum(page_limit) OVER earlier, 0)
              AND coalesce(bool_and(len(lines) >= page_limit) OVER earlier, true) AS follows
    FROM pages
    WINDOW earlier AS (PARTITION BY extract_id ORDER BY page_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
FROM placed QUALIFY bool_and(follows) OVER (PARTITION BY extract_id ORDER BY page_offset)
"""


def extract_pages_to_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble the paginated downloads into one CSV dataset and return its lines, numbered per extract."""
    base_dir = new_folder(spark, "downloads")
    return downloads.assemble_downloads(
        tables.extract_pages(spark, data_dir),
        f"{base_dir}/csv",
        f"{base_dir}/incomplete",
    )


DOWNLOADED_LINES_SQL = f"""
SELECT extract_id, row_number() OVER (PARTITION BY extract_id ORDER BY page_offset, place) AS row_no, page_offset, line
FROM (SELECT extract_id, page_offset, unnest(lines) AS line, generate_subscripts(lines, 1) AS place
      FROM ({_ACCEPTED_PAGES_SQL}))
"""


def extract_resume_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each download's completion status and, if incomplete, the offset to resume from."""
    return downloads.get_download_progress(tables.extract_pages(spark, data_dir))


DOWNLOAD_PROGRESS_SQL = f"""
SELECT extract_id, count(lines) AS pages_taken, coalesce(sum(len(lines)), 0)::BIGINT AS rows_taken,
       coalesce(bool_or(len(lines) < page_limit), false) AS complete,
       CASE WHEN NOT complete THEN coalesce(sum(page_limit), 0)::BIGINT END AS next_offset, failed_requests
FROM (SELECT extract_id, count(*) FILTER (WHERE status_code IS DISTINCT FROM 200 OR body IS NULL) AS failed_requests
      FROM extract_pages GROUP BY extract_id)
LEFT JOIN ({_ACCEPTED_PAGES_SQL}) USING (extract_id)
GROUP BY extract_id, failed_requests
"""


def extract_page_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find downloads with trips duplicated across pages, a sign that other trips were skipped."""
    return downloads.find_page_overlaps(tables.extract_pages(spark, data_dir))


PAGE_OVERLAPS_SQL = f"""
SELECT extract_id, count(DISTINCT trip_id) AS repeated_trips, count(*) - repeated_trips AS surplus_rows,
       min(page_offset) AS first_offset
FROM (SELECT *, split_part(line, ',', 1) AS trip_id FROM ({DOWNLOADED_LINES_SQL}) WHERE trip_id <> ''
      QUALIFY count(DISTINCT page_offset) OVER (PARTITION BY extract_id, trip_id) > 1)
GROUP BY extract_id
"""


def extract_to_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble downloaded pages into CSV, load the half-year into the cleaned table and return its monthly KPIs."""
    base_dir = new_folder(spark, "downloads")
    downloads.assemble_downloads(
        tables.extract_pages(spark, data_dir),
        f"{base_dir}/csv",
        f"{base_dir}/incomplete",
    )
    extract = filter_by_start_range(read_trip_csv(spark, f"{base_dir}/csv"), *HALF_YEAR)
    return compute_monthly_kpis(load_trips(extract, f"{base_dir}/trips").read())


_DOWNLOADED_TRIPS_SQL = f"""
FROM (SELECT {TRIP_FROM_FIELDS_SQL} FROM (SELECT {SPLIT_FIELDS_SQL} AS fields FROM ({DOWNLOADED_LINES_SQL})))
WHERE {IN_HALF_YEAR_SQL}
"""
MONTHLY_KPIS_SQL = f"""
SELECT month, count(*) AS trip_count, avg(fare) AS avg_fare, avg(direct_distance) AS avg_direct_distance,
       coalesce(sum(fare) FILTER (WHERE payment_type <> 'Unknown'), 0) AS total_revenue,
       first(hour ORDER BY trips_in_hour DESC, hour)::INT AS peak_hour
FROM (SELECT *, hour(trip_start_timestamp) AS hour, count(*) OVER (PARTITION BY month, hour) AS trips_in_hour
      FROM ({CLEANING_SQL_TEMPLATE.format(source=_DOWNLOADED_TRIPS_SQL)}))
GROUP BY month
"""


def extract_time_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the half-year's raw trips as CSV and return them unchanged."""
    extract = filter_by_start_range(tables.trips_raw(spark, data_dir), *HALF_YEAR)
    write_trip_csv(extract, new_folder(spark, "extract"))
    return extract


HALF_YEAR_TRIPS_SQL = f"SELECT * FROM trips_raw WHERE {IN_HALF_YEAR_SQL}"


def page_limit_offset(
    spark: SparkSession, data_dir: str, offset: int = 1000, limit: int = 1000
) -> DataFrame:
    """Return one page of the trip history in a deterministic order (default: rows 1,001 to 2,000)."""
    return paging.fetch_page(
        tables.trips_raw(spark, data_dir).select(*paging.PAGE_ORDER), offset, limit
    )


SECOND_PAGE_SQL = """
SELECT row_number() OVER stable_order AS row_no, trip_start_timestamp, trip_id, trip_total FROM trips_raw
WINDOW stable_order AS (ORDER BY trip_start_timestamp NULLS LAST, trip_id NULLS LAST, trip_total NULLS LAST)
QUALIFY row_no BETWEEN 1001 AND 2000
"""


def extract_page_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and the first and last sort key for each 1,000-trip page of the half-year."""
    return paging.compute_page_bounds(
        filter_by_start_range(tables.trips_raw(spark, data_dir), *HALF_YEAR)
    )


PAGE_BOUNDS_SQL = f"""
SELECT (row_no - 1) // 1000 * 1000 AS page_offset, count(*) AS row_count,
       first(trip_start_timestamp ORDER BY row_no) AS first_start, first(trip_id ORDER BY row_no) AS first_trip_id,
       last(trip_start_timestamp ORDER BY row_no) AS last_start, last(trip_id ORDER BY row_no) AS last_trip_id
FROM (SELECT *, row_number() OVER (ORDER BY trip_start_timestamp, trip_id NULLS LAST) AS row_no
      FROM ({HALF_YEAR_TRIPS_SQL}))
GROUP BY page_offset
"""
