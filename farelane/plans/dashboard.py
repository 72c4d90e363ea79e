"""Queries for the dashboard's CSV exports, panels and summary table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.operators import dashboard
from farelane.operators.cleaning import fill_missing_values
from farelane.plans import reports
from farelane.plans.loads import CLEAN_FEED_SQL, CLEAN_TRIPS_SQL, store_history
from farelane.sources import tables
from farelane.sources.month_table import count_rows_per_month
from farelane.sources.scratch import new_folder

LOOKUP_MONTHS = (
    "2023-11",
    "2023-12",
    *(f"2024-{number:02}" for number in range(1, 13)),
    "2025-01",
)


def simultaneous_trips_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each month's peak net starts (starts minus ends at one timestamp) to CSV and return the rows."""
    trips = fill_missing_values(tables.trips_raw(spark, data_dir))
    return dashboard.export_simultaneous_trips(
        trips, new_folder(spark, "simultaneous-trips")
    )


LARGEST_NET_STARTS_SQL = """
SELECT strftime(instant, '%Y-%m') AS month, max(net)::BIGINT AS simultaneous_trips
FROM (SELECT instant, sum(step) AS net
      FROM (SELECT coalesce(trip_start_timestamp, TIMESTAMP '1990-01-01') AS instant, 1 AS step FROM trips_raw
            UNION ALL SELECT trip_end_timestamp, -1 FROM trips_raw WHERE trip_end_timestamp IS NOT NULL)
      GROUP BY instant)
GROUP BY month
"""


def simultaneous_trips_lookup(
    spark: SparkSession, data_dir: str, months: Sequence[str] = LOOKUP_MONTHS
) -> DataFrame:
    """Look up months in the simultaneous-trips export, defaulting to 0 for missing months."""
    return dashboard.look_up_simultaneous_trips(
        simultaneous_trips_export(spark, data_dir), months
    )


NET_STARTS_LOOKUP_SQL = f"""
SELECT month, coalesce(simultaneous_trips, 0) AS simultaneous_trips, saved.month IS NOT NULL AS found
FROM (SELECT strftime(DATE '2023-11-01' + to_months(range::INT), '%Y-%m') AS month FROM range(15))
LEFT JOIN ({LARGEST_NET_STARTS_SQL}) saved USING (month)
"""


def report_actual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export actual and predicted revenue by model and month to CSV and return the rows."""
    predictions = tables.past_predictions(spark, data_dir)
    return dashboard.export_predicted_revenue(
        predictions, new_folder(spark, "predicted-revenue")
    )


PREDICTED_REVENUE_SQL = """
SELECT model_name, month, sum(trip_total) AS trip_total, sum(prediction) AS prediction
FROM past_predictions WHERE month IS NOT NULL AND isfinite(trip_total) AND isfinite(prediction)
GROUP BY model_name, month
"""


def report_actual_vs_predicted_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the exported actual and predicted revenue into one labelled row per chart bar."""
    return dashboard.get_revenue_chart_data(report_actual_vs_predicted(spark, data_dir))


REVENUE_CHART_DATA_SQL = rf"""
SELECT model_name, month,
       strftime(try_strptime(regexp_extract(month, '^\d\d\d\d-\d\d$'), '%Y-%m'), '%b %Y') AS month_label,
       unnest(['trip_total', 'prediction']) AS type, unnest([trip_total, prediction]) AS revenue
FROM ({PREDICTED_REVENUE_SQL})
"""


def _build_dashboard(spark: SparkSession, data_dir: str) -> dashboard.Dashboard:
    table = store_history(spark, data_dir)
    output_dir = new_folder(spark, "dashboard")
    trip_dashboard = dashboard.Dashboard(
        table, f"{output_dir}/simultaneous-trips", f"{output_dir}/predicted-revenue"
    )
    dashboard.export_simultaneous_trips(table.read(), trip_dashboard.simultaneous_csv)
    dashboard.export_predicted_revenue(
        tables.past_predictions(spark, data_dir), trip_dashboard.predicted_revenue_csv
    )
    return trip_dashboard


def dashboard_all_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the metrics for all valid months in one scan of the trip table and return the published table."""
    return _build_dashboard(spark, data_dir).publish(new_folder(spark, "panels")).read()


PANELS_SQL = f"""
SELECT month, panel, label, latitude, longitude, value::DOUBLE AS value FROM (
    SELECT month, 'pickup' AS panel, NULL AS label,
           pickup_centroid_latitude AS latitude, pickup_centroid_longitude AS longitude, trip_count AS value
    FROM ({reports.TRIPS_BY_PICKUP_SQL})
    UNION ALL SELECT month, 'weekday', weekday, NULL, NULL, trip_count FROM ({reports.TRIPS_BY_WEEKDAY_SQL})
    UNION ALL SELECT month, 'hour', hour::VARCHAR, NULL, NULL, trip_count FROM ({reports.TRIPS_BY_HOUR_SQL})
    UNION ALL SELECT month, 'avg_fare', day_period, NULL, NULL, avg_fare FROM ({reports.FARE_BY_PERIOD_SQL})
    UNION ALL SELECT month, 'revenue', payment_type, NULL, NULL, total_revenue FROM ({reports.REVENUE_BY_PAYMENT_SQL})
    UNION ALL SELECT month, 'actual', model_name, NULL, NULL, trip_total FROM ({PREDICTED_REVENUE_SQL})
    UNION ALL SELECT month, 'predicted', model_name, NULL, NULL, prediction FROM ({PREDICTED_REVENUE_SQL})
    UNION ALL SELECT month, 'simultaneous', NULL, NULL, NULL, simultaneous_trips FROM ({LARGEST_NET_STARTS_SQL})
) SEMI JOIN ({reports.VALID_MONTHS_SQL}) USING (month)
"""


def dashboard_month_refresh(
    spark: SparkSession, data_dir: str, month: str | None = None
) -> DataFrame:
    """Write the trip table and both CSV exports, then return all panel metrics for a month (default: the first)."""
    return _build_dashboard(spark, data_dir).panels(month)


FIRST_MONTH_PANELS_SQL = (
    f"SELECT * FROM ({PANELS_SQL}) QUALIFY month = min(month) OVER ()"
)


def dashboard_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the summary table without the last batch, merge that batch incrementally and return the table."""
    history = fill_missing_values(tables.trips_raw(spark, data_dir))
    feed = fill_missing_values(tables.trip_feed(spark, data_dir))
    last_batch = feed.agg(F.max("batch_no")).first()[0] or 0
    summary = dashboard.TripSummary(spark, new_folder(spark, "summary"))
    summary.build(
        history.unionByName(
            feed.where(F.col("batch_no") < last_batch).select(*history.columns)
        )
    )
    summary.refresh(feed.where(F.col("batch_no") == last_batch), last_batch)
    summary_df = summary.table.read()
    refreshed_months = list(
        count_rows_per_month(summary_df.where(F.array_contains("batches", last_batch)))
    )
    return summary_df.withColumn(
        "refreshed", F.col("month").isin(refreshed_months)
    ).drop("batches")


TRIP_SUMMARY_SQL = f"""
SELECT month, weekday, hour, payment_type, count(*) AS trip_count, sum(fare) AS total_fare, refreshed
FROM (SELECT *, dayname(trip_start_timestamp) AS weekday, hour(trip_start_timestamp)::INT AS hour,
             coalesce(max(batch_no) OVER (PARTITION BY month) = max(batch_no) OVER (), false) AS refreshed
      FROM (({CLEAN_TRIPS_SQL}) UNION ALL BY NAME ({CLEAN_FEED_SQL})))
WHERE month NOT IN ('1990-01', '2024-12')
GROUP BY ALL
"""
