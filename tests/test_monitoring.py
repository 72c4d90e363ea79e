"""Test demand forecasting and per-batch input drift. All trips outside the sample dataset are synthetic."""

from datetime import timedelta

import pytest

from farelane.ml import demand, drift
from farelane.operators.cleaning import clean_trips
from farelane.plans import models
from tests.support import (
    assert_matches_sql,
    at,
    make_feed_df,
    raw_trips,
    make_trip,
    values,
)


def forecast(spark, rows, output_dir):
    return demand.forecast_latest_month(
        clean_trips(raw_trips(spark, rows)), str(output_dir)
    )


def error(hourly_pdf, prediction_col):
    return ((hourly_pdf[prediction_col] - hourly_pdf.actual_trips) ** 2).sum() ** 0.5


def test_forecast_stays_near_baseline_with_comparable_or_lower_error(spark, data_dir):
    forecast_df = models.ml_demand_forecast(spark, data_dir)
    assert_matches_sql(
        forecast_df.drop("forecast"), models.BASELINE_DEMAND_SQL, data_dir
    )
    hourly_pdf = forecast_df.toArrow().to_pandas()
    assert hourly_pdf.forecast.between(0, 1e9).all()
    assert error(hourly_pdf, "forecast") <= 1.02 * error(hourly_pdf, "usual_trips")
    for group_keys in (
        demand.AREA_COLUMN,
        hourly_pdf.hour_start.dt.hour,
        [demand.AREA_COLUMN, hourly_pdf.hour_start.dt.hour],
    ):
        totals_pdf = (
            hourly_pdf.groupby(group_keys)[["usual_trips", "forecast"]]
            .sum()
            .query("usual_trips >= 10")
        )
        assert (totals_pdf.forecast / totals_pdf.usual_trips).between(0.5, 2).all()


def test_shrinkage_toward_citywide_pattern_outperforms_per_area_means(
    spark, sample_dir
):
    hourly_pdf = models.ml_demand_forecast(spark, sample_dir).toArrow().to_pandas()
    assert error(hourly_pdf, "forecast") < error(hourly_pdf, "usual_trips")


def test_forecast_preserves_distinct_area_patterns_without_holdout_leakage(
    spark, tmp_path
):
    weekly_rows = [
        make_trip(
            pickup_community_area=area, start=at(first_start) + timedelta(weeks=week)
        )
        for area, first_start in ((1, "2024-01-01 08:30"), (2, "2024-01-02 08:00"))
        for week in range(5)
    ]
    held_out_rows = [
        make_trip(pickup_community_area=area, start="2024-02-29 23:59")
        for area in (1, 1, 3)
    ]
    forecast_df = forecast(
        spark, weekly_rows * 3 + held_out_rows, tmp_path / "forecasts"
    )
    assert forecast_df.count() == 2 * 29 * 24
    nonzero_df = forecast_df.where("forecast > 1e-9").selectExpr(
        demand.AREA_COLUMN, "dayname(hour_start)", "round(forecast, 9)"
    )
    assert sorted(values(nonzero_df)) == [(1, "Mon", 3.0)] * 4 + [(2, "Tue", 3.0)] * 4
    assert values(forecast_df.where("actual_trips > 0")) == [
        (1, at("2024-02-29 23:00"), 2, 0.0, 0.0)
    ]


def test_forecast_is_empty_with_single_month_of_data(spark, tmp_path):
    assert forecast(spark, [make_trip()], tmp_path / "forecasts").isEmpty()


def compute_drift_distances(spark, history_rows, feed_rows):
    drift_df = drift.compute_input_drift(
        clean_trips(raw_trips(spark, history_rows)),
        clean_trips(make_feed_df(spark, feed_rows)),
    )
    return {(row.batch_no, row.feature): row.distance for row in drift_df.collect()}


@pytest.mark.parametrize("copies", [1, 2])
def test_drift_distances_match_hand_computed_values(spark, copies):
    history_rows = [
        make_trip(trip_seconds=100 * i, company=name)
        for i, name in enumerate("AABC", start=1)
    ]
    drifted_rows = [
        make_trip(trip_seconds=350, trip_miles=1.0, company=name, batch_no=2)
        for name in "AD"
    ]
    distances = compute_drift_distances(
        spark,
        history_rows * copies,
        [*history_rows, *drifted_rows, make_trip(trip_total=None, batch_no=3)] * copies,
    )
    assert len(distances) == 14
    nonzero_distances = {
        key: distance for key, distance in distances.items() if distance != 0
    }
    assert nonzero_distances == {
        (2, "trip_seconds"): 0.75,
        (2, "trip_miles"): 1.0,
        (2, "company"): 0.5,
    }


def test_drift_distance_is_null_without_usable_history(spark):
    assert (
        list(
            compute_drift_distances(
                spark, [make_trip(company=None)], [make_trip()]
            ).values()
        )
        == [None] * 7
    )
