import bisect

import pytest
from pyspark.sql import functions as F

from farelane.operators import dashboard, estimates, flows, quality, reports
from farelane.operators.cleaning import clean_trips
from farelane.operators.loading import load_trips
from farelane.plans import reports as report_plans
from farelane.sources import tables
from farelane.sources.literals import create_literal_df
from tests.support import (
    assert_same_rows,
    get_data_file_mtimes,
    connect_duckdb,
    raw_trips,
    make_trip,
    values,
)


def make_cleaned_trips(spark, *rows):
    return clean_trips(raw_trips(spark, rows))


@pytest.mark.parametrize(
    ("report", "expected"),
    [
        (reports.trips_by_weekday, [("Tuesday", 2), ("Monday", 1)]),
        (reports.trips_by_hour, [(3, 1), (20, 2)]),
        (reports.pickup_hotspots, [(38.25, -41.25, 2), (None, -41.25, 1)]),
        (reports.average_fare_by_period, [("Evening", 5.0), ("Night", 30.0)]),
        (reports.revenue_by_payment, [("Voucher", 30.0), ("Cash", 10.0)]),
    ],
)
def test_single_month_report_is_sorted_in_chart_order(spark, report, expected):
    trips_df = make_cleaned_trips(
        spark,
        make_trip(
            start="2024-01-01 03:00",
            fare=30.0,
            payment_type="Voucher",
            pickup_centroid_latitude=None,
        ),
        make_trip(start="2024-01-02 20:00"),
        make_trip(start="2024-01-02 20:59", fare=None, payment_type="Unknown"),
        make_trip(start="2024-02-01"),
    )
    assert (
        values(report(reports.get_reportable_trips(trips_df), "2024-01").drop("month"))
        == expected
    )


def test_excluded_months_are_configurable(spark):
    trips_df = make_cleaned_trips(
        spark, make_trip(start="2024-12-01"), make_trip(start=None), make_trip()
    )
    months_df = reports.get_valid_months(
        reports.get_reportable_trips(trips_df, ["2024-01"])
    )
    assert values(months_df) == [("1990-01", 1), ("2024-12", 2)]


@pytest.mark.parametrize(
    ("seconds", "median"),
    [([5, 5, 9, 9], 7), ([5, 5, 9], 5), ([0, -1, 4], 4), ([0, None], None)],
)
def test_median_duration_is_exact(spark, seconds, median):
    trips_df = make_cleaned_trips(
        spark, *(make_trip(trip_seconds=value) for value in seconds)
    )
    assert flows.aggregate_area_flows(trips_df).first().median_seconds == median


def test_duplicate_fare_surplus_excludes_infinite_max_fare(spark):
    trips_df = raw_trips(
        spark, [make_trip(), make_trip(), make_trip(fare=float("inf"))]
    )
    assert values(quality.repeated_trips(trips_df).drop("trip_id")) == [(3, 2, 1, 20.0)]


def test_dashboard_reads_exported_csv_files(spark, tmp_path):
    table = load_trips(
        raw_trips(spark, [make_trip(), make_trip(start="2024-02-01 09:00")]),
        str(tmp_path / "trips"),
    )
    trip_dashboard = dashboard.Dashboard(
        table, str(tmp_path / "simultaneous"), str(tmp_path / "revenue")
    )
    other_trips_df = make_cleaned_trips(
        spark, make_trip(end=None), *[make_trip(start="2024-05-01", end=None)] * 2
    )
    dashboard.export_simultaneous_trips(other_trips_df, trip_dashboard.simultaneous_csv)
    predictions_df = create_literal_df(
        spark, [(1, "m", "2024-02", 3.0, 4.0)], tables.PREDICTIONS_SCHEMA
    )
    dashboard.export_predicted_revenue(
        predictions_df, trip_dashboard.predicted_revenue_csv
    )

    (csv_file,) = (tmp_path / "simultaneous").glob("part-*")
    assert csv_file.read_text() == "month,simultaneous_trips\n2024-05,2\n2024-01,1\n"
    assert_same_rows(
        values(trip_dashboard.panels("2024-02").select("panel", "label", "value")),
        [
            ("weekday", "Thursday", 1.0),
            ("hour", "9", 1.0),
            ("avg_fare", "Morning", 10.0),
            ("revenue", "Cash", 10.0),
        ]
        + [
            ("pickup", None, 1.0),
            ("simultaneous", None, 0.0),
            ("actual", "m", 3.0),
            ("predicted", "m", 4.0),
        ],
    )


def test_summary_refresh_rewrites_only_affected_partitions_and_is_idempotent(
    spark, tmp_path
):
    summary = dashboard.TripSummary(spark, str(tmp_path))
    summary.build(make_cleaned_trips(spark, make_trip(), make_trip(start="2024-02-01")))
    mtimes_before = get_data_file_mtimes(tmp_path / "month=2024-02")
    for _ in range(2):
        summary.refresh(
            make_cleaned_trips(spark, make_trip(), make_trip(start="2024-03-01")),
            batch_no=7,
        )
    assert_same_rows(
        values(
            summary.table.read().select("month", "trip_count", "total_fare", "batches")
        ),
        [
            ("2024-01", 2, 20.0, [7]),
            ("2024-02", 1, 10.0, []),
            ("2024-03", 1, 10.0, [7]),
        ],
    )
    assert get_data_file_mtimes(tmp_path / "month=2024-02") == mtimes_before


def test_late_arriving_batch_is_fully_applied_exactly_once(spark, tmp_path):
    summary = dashboard.TripSummary(spark, str(tmp_path))
    batches = {
        8: make_cleaned_trips(spark, make_trip()),
        7: make_cleaned_trips(spark, make_trip(), make_trip(start="2024-03-01")),
    }
    for batch_no in (8, 7, 8):
        summary.refresh(batches[batch_no], batch_no)
    actual_df = summary.table.read().select("month", "trip_count", "batches")
    assert_same_rows(values(actual_df), [("2024-01", 2, [7, 8]), ("2024-03", 1, [7])])


def test_taxi_estimates_are_close_to_exact_counts(spark, data_dir):
    exact_sql = f"""SELECT month, pickup_community_area, count(*), count(DISTINCT taxi_id)
                FROM ({report_plans.REPORTABLE_TRIPS_SQL}) GROUP BY month, ROLLUP (pickup_community_area)"""
    expected = {
        row[:3]: row[3] for row in connect_duckdb(data_dir).sql(exact_sql).fetchall()
    }
    actual = {
        row[:3]: row[3]
        for row in values(report_plans.approx_active_taxis(spark, data_dir))
    }
    assert actual == pytest.approx(expected, rel=0.05, abs=1)


def test_citywide_estimate_deduplicates_taxis_across_areas_at_high_cardinality(spark):
    trips_df = spark.range(150_000).select(
        F.lit("2024-01").alias("month"),
        (F.col("id") % 3).cast("int").alias("pickup_community_area"),
        F.when(F.col("id") % 3 > 0, F.floor(F.col("id") / 3).cast("string")).alias(
            "taxi_id"
        ),
    )
    actual = {
        row.pickup_community_area: row.taxi_estimate
        for row in estimates.estimate_active_taxis(trips_df).collect()
    }
    assert actual == pytest.approx({0: 0, 1: 50_000, 2: 50_000, None: 50_000}, rel=0.05)


def test_approx_fare_quantiles_are_within_rank_tolerance(spark, data_dir):
    finite_fares_sql = report_plans.REPORTABLE_TRIPS_SQL.replace(
        "FROM trips_raw", "FROM trips_raw WHERE isfinite(fare)"
    )
    groups = connect_duckdb(data_dir).sql(
        f"SELECT month, day_period, list(fare ORDER BY fare) FROM ({finite_fares_sql}) GROUP BY ALL"
    )
    fares_by_group = {
        (month, period): fares for month, period, fares in groups.fetchall()
    }
    for month, period, count, *quantiles in values(
        report_plans.approx_fare_quantiles(spark, data_dir)
    ):
        fares = fares_by_group.pop((month, period))
        assert count == len(fares)
        for probability, fare in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert fare in fares
            assert bisect.bisect_left(fares, fare) <= (probability + 0.002) * count
            assert bisect.bisect_right(fares, fare) >= (probability - 0.002) * count
    assert not fares_by_group
