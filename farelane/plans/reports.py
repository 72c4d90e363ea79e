"""Reporting queries over the trip history. Those that accept ``month`` default to all valid months."""

from pyspark.sql import DataFrame, SparkSession

from farelane.functions.numbers import is_finite
from farelane.operators import estimates, flows, reports, revenue, sql_views
from farelane.operators.cleaning import (
    add_direct_distance,
    fill_missing_values,
    filter_by_start_month,
)
from farelane.plans.loads import CLEAN_TRIPS_SQL
from farelane.schema import DROPOFF_POINT, PICKUP_POINT, START
from farelane.sources import tables


def _load_reportable_trips(
    spark: SparkSession, data_dir: str, month: str | None = None
) -> DataFrame:
    raw = tables.trips_raw(spark, data_dir)
    return reports.get_reportable_trips(
        fill_missing_values(raw if month is None else filter_by_start_month(raw, month))
    )


REPORTABLE_TRIPS_SQL = f"""
SELECT *, dayname(trip_start_timestamp) AS weekday, hour(trip_start_timestamp)::INT AS hour,
       CASE WHEN hour <= 6 THEN 'Night' WHEN hour <= 12 THEN 'Morning' WHEN hour <= 18 THEN 'Afternoon'
            ELSE 'Evening' END AS day_period
FROM ({CLEAN_TRIPS_SQL}) WHERE month NOT IN ('1990-01', '2024-12')
"""


def report_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips in valid months with their weekday, hour and time of day."""
    return _load_reportable_trips(spark, data_dir).select(
        "trip_id", START, "month", "weekday", "hour", "day_period", "fare"
    )


TRIP_CALENDAR_SQL = f"SELECT trip_id, trip_start_timestamp, month, weekday, hour, day_period, fare FROM ({REPORTABLE_TRIPS_SQL})"


def report_valid_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the months available for reporting, numbered chronologically."""
    return reports.get_valid_months(_load_reportable_trips(spark, data_dir))


VALID_MONTHS_SQL = f"SELECT month, (row_number() OVER (ORDER BY month))::INT AS month_no FROM ({REPORTABLE_TRIPS_SQL}) GROUP BY month"


def report_weekday(
    spark: SparkSession, data_dir: str, month: str | None = None
) -> DataFrame:
    """Count trips by month and day of the week."""
    return reports.trips_by_weekday(
        _load_reportable_trips(spark, data_dir, month), month
    )


TRIPS_BY_WEEKDAY_SQL = f"SELECT month, weekday, count(*) AS trip_count FROM ({REPORTABLE_TRIPS_SQL}) GROUP BY ALL"


def report_peak_hours(
    spark: SparkSession, data_dir: str, month: str | None = None
) -> DataFrame:
    """Count trips by month and start hour."""
    return reports.trips_by_hour(_load_reportable_trips(spark, data_dir, month), month)


TRIPS_BY_HOUR_SQL = f"SELECT month, hour, count(*) AS trip_count FROM ({REPORTABLE_TRIPS_SQL}) GROUP BY ALL"


def report_pickup_hotspots(
    spark: SparkSession, data_dir: str, month: str | None = None
) -> DataFrame:
    """Count trips by month and pickup point for the hotspot map."""
    return reports.pickup_hotspots(
        _load_reportable_trips(spark, data_dir, month), month
    )


TRIPS_BY_PICKUP_SQL = f"""
SELECT month, pickup_centroid_latitude, pickup_centroid_longitude, count(*) AS trip_count
FROM ({REPORTABLE_TRIPS_SQL}) GROUP BY ALL
"""


def report_avg_fare_by_period(
    spark: SparkSession, data_dir: str, month: str | None = None
) -> DataFrame:
    """Compute the average fare by month and time of day."""
    return reports.average_fare_by_period(
        _load_reportable_trips(spark, data_dir, month), month
    )


FARE_BY_PERIOD_SQL = f"SELECT month, day_period, avg(fare) AS avg_fare FROM ({REPORTABLE_TRIPS_SQL}) GROUP BY ALL"


def report_revenue_by_payment(
    spark: SparkSession, data_dir: str, month: str | None = None
) -> DataFrame:
    """Sum fare revenue by month and payment type, excluding unknown payment types."""
    return reports.revenue_by_payment(
        _load_reportable_trips(spark, data_dir, month), month
    )


_KNOWN_PAYMENT_TRIPS_SQL = (
    f"FROM ({REPORTABLE_TRIPS_SQL}) WHERE payment_type <> 'Unknown'"
)
REVENUE_BY_PAYMENT_SQL = f"SELECT month, payment_type, sum(fare) AS total_revenue {_KNOWN_PAYMENT_TRIPS_SQL} GROUP BY ALL"


def report_top_pickup_points(
    spark: SparkSession, data_dir: str, month: str | None = None
) -> DataFrame:
    """Return the top 10 pickup points per month and time of day, with their share of trips."""
    return reports.top_pickup_points(
        _load_reportable_trips(spark, data_dir, month), month
    )


TOP_PICKUP_POINTS_SQL = f"""
SELECT month, day_period,
       (row_number() OVER (period ORDER BY trip_count DESC, latitude, longitude))::INT AS place,
       latitude AS pickup_centroid_latitude, longitude AS pickup_centroid_longitude,
       trip_count, trip_count / sum(trip_count) OVER period AS share
FROM (SELECT month, day_period, pickup_centroid_latitude AS latitude, pickup_centroid_longitude AS longitude,
             count(*) AS trip_count
      FROM ({REPORTABLE_TRIPS_SQL}) WHERE isfinite(latitude) AND isfinite(longitude) GROUP BY ALL)
WINDOW period AS (PARTITION BY month, day_period)
QUALIFY place <= 10
"""


def sql_view_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the raw trips as a SQL view and query it for the monthly overview."""
    return sql_views.query_raw_trips(tables.trips_raw(spark, data_dir))


MONTHLY_OVERVIEW_SQL = """
SELECT strftime(trip_start_timestamp, '%Y-%m') AS month, count(*) AS trip_count, count(DISTINCT taxi_id) AS taxi_count,
       sum(fare) FILTER (WHERE isfinite(fare)) AS total_fare,
       avg(trip_miles) FILTER (WHERE isfinite(trip_miles)) AS avg_miles
FROM trips_raw GROUP BY month
"""


def revenue_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up fares and tips by month, company and payment type, with subtotals at each level."""
    return revenue.subtotals(_load_reportable_trips(spark, data_dir))


REVENUE_SUBTOTALS_SQL = f"""
SELECT CASE grouping(month, company, payment_type)
           WHEN 0 THEN 'payment' WHEN 1 THEN 'company' WHEN 3 THEN 'month' ELSE 'all' END AS level,
       month, company, payment_type, count(*) AS trip_count, sum(fare) AS total_revenue, sum(tips) AS total_tips
{_KNOWN_PAYMENT_TRIPS_SQL}
GROUP BY ROLLUP (month, company, payment_type) HAVING count(*) > 0
"""


def revenue_month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month revenue and market share for each company."""
    return revenue.compute_month_over_month(_load_reportable_trips(spark, data_dir))


REVENUE_TREND_SQL = f"""
WITH monthly AS (
    SELECT company, month, (month || '-01')::DATE AS first_day, sum(fare) AS revenue {_KNOWN_PAYMENT_TRIPS_SQL} GROUP BY ALL
)
SELECT this.company, this.month, this.revenue, before.revenue AS previous_revenue,
       this.revenue / nullif(before.revenue, 0) AS ratio_to_previous,
       this.revenue / nullif(sum(this.revenue) OVER (PARTITION BY this.month), 0) AS market_share,
       sum(this.revenue) OVER (PARTITION BY this.company ORDER BY this.month) AS revenue_to_date
FROM monthly this LEFT JOIN monthly before
    ON this.company IS NOT DISTINCT FROM before.company AND this.first_day = before.first_day + INTERVAL 1 MONTH
"""


def area_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trip count, average fare, median duration and detour ratio per origin-destination area pair."""
    return flows.aggregate_area_flows(
        add_direct_distance(_load_reportable_trips(spark, data_dir))
    )


AREA_FLOWS_SQL = f"""
SELECT pickup_community_area, dropoff_community_area, count(*) AS trip_count, avg(fare) AS avg_fare,
       median(trip_seconds::DOUBLE) FILTER (WHERE trip_seconds > 0) AS median_seconds,
       sum(trip_miles) FILTER (WHERE measured) * 1.609344 / sum(direct_distance) FILTER (WHERE measured) AS detour_ratio
FROM (SELECT *, isfinite(trip_miles) AND trip_miles > 0 AND direct_distance > 0 AS measured
      FROM ({REPORTABLE_TRIPS_SQL}))
GROUP BY ALL
"""


def area_hourly_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the taxi surplus or deficit (dropoffs minus pickups) by area and hour."""
    return flows.compute_hourly_balance(_load_reportable_trips(spark, data_dir))


HOURLY_BALANCE_SQL = f"""
WITH trips AS (FROM ({REPORTABLE_TRIPS_SQL}) WHERE trip_end_timestamp >= trip_start_timestamp)
SELECT community_area, hour, coalesce(leaving, 0) AS pickups, coalesce(coming, 0) AS dropoffs,
       dropoffs - pickups AS surplus
FROM (SELECT pickup_community_area AS community_area, hour, count(*) AS leaving FROM trips GROUP BY 1, 2)
FULL JOIN (SELECT dropoff_community_area AS community_area, hour(trip_end_timestamp)::INT AS hour, count(*) AS coming
           FROM trips GROUP BY 1, 2) USING (community_area, hour)
"""


def approx_active_taxis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct taxi count per month, by area and citywide."""
    return estimates.estimate_active_taxis(_load_reportable_trips(spark, data_dir))


def approx_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate fare quantiles by month and time of day. Missing fares are excluded rather than filled."""
    trips_with_fare = tables.trips_raw(spark, data_dir).where(is_finite("fare"))
    return estimates.estimate_fare_quantiles(
        reports.get_reportable_trips(fill_missing_values(trips_with_fare))
    )


def approx_frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most frequent routes across the full history."""
    return flows.find_frequent_routes(tables.trips_raw(spark, data_dir))


_ROUTE_SQL = ", ".join(PICKUP_POINT + DROPOFF_POINT)
FREQUENT_ROUTES_SQL = f"""
SELECT (row_number() OVER (ORDER BY count(*) DESC, {_ROUTE_SQL}))::INT AS place, {_ROUTE_SQL},
       count(*) AS trip_estimate, (sum(count(*)) OVER ())::BIGINT AS located_trips
FROM trips_raw WHERE isfinite(COLUMNS('centroid_l.*itude'))
GROUP BY {_ROUTE_SQL} QUALIFY place <= 50
"""
