"""Report tests on small inputs with hand-computed results, covering ties, nulls, gaps and boundary values."""

import math

import pytest

from farelane.ml import features, statistics
from farelane.operators import (
    dashboard,
    downloads,
    flows,
    predictions,
    quality,
    reports,
    revenue,
)
from farelane.operators.cleaning import clean_trips
from farelane.sources import tables
from farelane.sources.literals import create_literal_df
from tests.support import assert_same_rows, at, raw_trips, make_trip, values


def make_cleaned_trips(spark, *rows):
    return clean_trips(raw_trips(spark, rows))


def make_reportable_trips(spark, *rows):
    return reports.get_reportable_trips(make_cleaned_trips(spark, *rows))


def test_subtotals_distinguish_null_company_from_rollup_total(spark):
    trips = make_reportable_trips(
        spark,
        make_trip(),
        make_trip(payment_type="Card", fare=math.nan, tips=1.0),
        make_trip(company=None, fare=5.0, tips=None),
        make_trip(payment_type="Unknown"),
        make_trip(payment_type=None),
        make_trip(start="2024-12-01"),
    )
    expected = [
        ("payment", "2024-01", "Blue Cab", "Cash", 1, 10.0, 2.0),
        ("payment", "2024-01", "Blue Cab", "Card", 1, 0.0, 1.0),
        ("payment", "2024-01", None, "Cash", 1, 5.0, 0.0),
        ("company", "2024-01", "Blue Cab", None, 2, 10.0, 3.0),
        ("company", "2024-01", None, None, 1, 5.0, 0.0),
        ("month", "2024-01", None, None, 3, 15.0, 3.0),
        ("all", None, None, None, 3, 15.0, 3.0),
    ]
    assert_same_rows(values(revenue.subtotals(trips)), expected)


def test_month_over_month_ratio_is_null_after_gap_or_zero_revenue(spark):
    fares = {"01": 0.0, "02": 10.0, "03": 30.0, "05": 20.0}
    company_rows = [
        make_trip(start=f"2024-{month}-01", fare=fare) for month, fare in fares.items()
    ]
    expected = [
        ("Blue Cab", "2024-01", 0.0, None, None, None, 0.0),
        ("Blue Cab", "2024-02", 10.0, 0.0, None, 1.0, 10.0),
        ("Blue Cab", "2024-03", 30.0, 10.0, 3.0, 0.75, 40.0),
        ("Blue Cab", "2024-05", 20.0, None, None, 1.0, 60.0),
        (None, "2024-03", 10.0, None, None, 0.25, 10.0),
    ]
    trips = make_reportable_trips(
        spark, *company_rows, make_trip(start="2024-03-09", company=None)
    )
    assert_same_rows(values(revenue.compute_month_over_month(trips)), expected)


def test_top_pickup_points_break_ties_by_latitude_and_include_unranked_in_share(spark):
    latitudes = [11, *range(11, -1, -1), 11, 11, 11, None, math.inf]
    morning_rows = [
        make_trip(pickup_centroid_latitude=latitude) for latitude in latitudes
    ]
    trips = make_reportable_trips(
        spark, *morning_rows, make_trip(start="2024-01-10 06:59")
    )
    expected = [("Morning", 1, 11.0, 5, 5 / 16)]
    expected += [
        ("Morning", 2 + latitude, float(latitude), 1, 1 / 16) for latitude in range(9)
    ]
    result = reports.top_pickup_points(trips).drop("month", "pickup_centroid_longitude")
    assert_same_rows(values(result), [*expected, ("Night", 1, 38.25, 1, 1.0)])


def test_routes_are_directional_and_require_all_coordinates(spark):
    latitude_pairs = [(1, 2)] * 3 + [(2, 1)] * 2 + [(1, 1), (None, 2), (1, math.nan)]
    trips = raw_trips(
        spark,
        [
            make_trip(pickup_centroid_latitude=a, dropoff_centroid_latitude=b)
            for a, b in latitude_pairs
        ],
    )
    expected = [(1, 1, -41.25, 2, -41.5, 3, 6), (2, 2, -41.25, 1, -41.5, 2, 6)]
    assert values(flows.find_frequent_routes(trips, places=2)) == expected


def test_profile_normalizes_nans_and_signed_zeros_but_is_case_sensitive(spark):
    rows = [
        ("a", 0.0, 0),
        ("A", -0.0, 0),
        ("", math.nan, 7),
        (None, math.nan, None),
        ("a", None, None),
    ]
    profile = quality.profile_columns(
        create_literal_df(spark, rows, "name string, amount float, number int")
    )
    assert_same_rows(
        values(profile),
        [("name", 1, 0.2, 3, None), ("amount", 1, 0.2, 2, 2), ("number", 2, 0.4, 2, 2)],
    )


def test_gaps_end_at_month_boundaries(spark):
    starts = [f"2024-02-{day:02}" for day in range(1, 30)]
    starts += ["2024-04-04", "2024-04-04", "2024-04-20", None, "1990-01-05"]
    result = quality.check_month_completeness(
        raw_trips(spark, [make_trip(start=start) for start in starts])
    )
    expected = [
        ("2024-02", 29, 29, 29, 0, True),
        ("2024-03", 0, 31, 0, 31, False),
        ("2024-04", 3, 30, 2, 15, False),
    ]
    assert_same_rows(values(result), expected)


def test_trips_exactly_at_threshold_pass_validation(spark):
    rows = [
        make_trip(trip_id="clock at limit", trip_seconds=1800),
        make_trip(trip_id="duration_mismatch", trip_seconds=1801),
        make_trip(trip_id="speed at limit", trip_miles=25.0),
        make_trip(trip_id="too_fast", trip_miles=25.01),
        make_trip(trip_id="a cent off", trip_total=12.51),
        make_trip(trip_id="total_mismatch", trip_total=12.52),
        make_trip(trip_id="negative_amount", tolls=-1.0, trip_total=11.5),
        make_trip(
            trip_id="ends_before_start", end="2024-01-10 07:59:59", trip_seconds=None
        ),
        make_trip(
            trip_id="nothing to compare",
            end=None,
            trip_miles=math.inf,
            trip_total=math.nan,
        ),
    ]
    flagged = quality.find_implausible_trips(raw_trips(spark, rows)).collect()
    assert {
        row.trip_id: [rule for rule in quality.VALIDATION_RULES if row[rule]]
        for row in flagged
    } == {rule: [rule] for rule in quality.VALIDATION_RULES}


def test_location_text_gets_first_matching_status(spark):
    texts = [
        None,
        "point (-41.25 38.25)",
        "POINT (38.25 -41.25)",
        "POINT (41.25 38.25)",
        "POINT (-41.2502 38.25)",
    ]
    texts += ["POINT (-41.25005 38.25)"] * 2
    rows = [
        *(make_trip(pickup_centroid_location=text) for text in texts),
        make_trip(),
        make_trip(pickup_centroid_latitude=None),
    ]
    single_row_statuses = [
        "unreadable",
        "swapped",
        "sign_flipped",
        "mismatch",
        "no_coordinates",
    ]
    expected = [
        ("pickup", "no_text", 1, 0),
        ("pickup", "match", 3, 2),
        ("dropoff", "match", 9, 1),
    ]
    result = quality.validate_location_texts(raw_trips(spark, rows))
    assert_same_rows(
        values(result),
        expected + [("pickup", status, 1, 1) for status in single_row_statuses],
    )


def test_versions_differ_by_null_position_but_not_signed_zero(spark):
    rows = [
        make_trip(tips=None, tolls=1.0),
        make_trip(tips=1.0, tolls=None),
        make_trip(),
        make_trip(tolls=-0.0),
    ]
    rows += [
        make_trip(start=None, fare=25.0),
        make_trip(trip_id="single"),
        *[make_trip(trip_id=None)] * 2,
    ]
    result = quality.repeated_trips(raw_trips(spark, rows))
    assert values(result) == [("a" * 40, 5, 4, 2, 40.0)]


def test_funnel_attributes_trip_to_first_failed_filter(spark):
    trips = make_cleaned_trips(
        spark,
        make_trip(company=None, trip_seconds=0),
        make_trip(trip_seconds=None, trip_miles=0.0),
        make_trip(trip_miles=math.inf, trip_total=None),
        make_trip(trip_total=0.0),
        make_trip(trip_total=math.nan),
        make_trip(payment_type="Unknown"),
        make_trip(start=None),
    )
    assert_same_rows(
        values(features.compute_row_funnel(trips)),
        [("2024-01", 6, 1, 1, 1, 2, 1), ("1990-01", 1, 0, 0, 0, 0, 1)],
    )


@pytest.fixture
def three_trips(spark):
    measures = [(600, 1.0, 10.0), (1200, 3.0, 30.0), (1800, 2.0, 20.0), (0, 9.0, 9.0)]
    return make_cleaned_trips(
        spark,
        *(
            make_trip(trip_seconds=seconds, trip_miles=miles, trip_total=total)
            for seconds, miles, total in measures
        ),
    )


def test_scaled_values_are_unit_invariant(three_trips):
    stats = {
        row.feature: row[1:]
        for row in statistics.summarize_feature_scales(three_trips).collect()
    }
    for feature, stddev in {
        "trip_seconds": 600,
        "minutes": 10,
        "hours": 1 / 6,
        "trip_miles": 1,
    }.items():
        assert stats[feature] == pytest.approx((3, stddev, 2, 1, 3))
    assert stats["direct_distance"] == (3, 0, 0, 0, 0)


def test_computes_pairwise_feature_correlations(three_trips):
    correlations = {
        (a, b): value
        for a, b, value in statistics.compute_feature_correlations(
            three_trips
        ).collect()
    }
    pairs = [
        ("trip_seconds", "hours"),
        ("trip_seconds", "trip_miles"),
        ("trip_miles", "trip_total"),
    ]
    assert len(correlations) == 45 and [
        correlations[pair] for pair in pairs
    ] == pytest.approx([1, 0.5, 1])
    assert correlations["hour_of_day", "trip_total"] is None


def test_grid_cell_lower_bound_is_inclusive_for_positive_and_negative_values(spark):
    points = [(10.0, -0.5), (14.5, -5.0), (15.0, 0.0), (None, 1.0), (1.0, math.inf)]
    predictions_df = create_literal_df(
        spark,
        [(n, "m", None, *point) for n, point in enumerate(points)],
        tables.PREDICTIONS_SCHEMA,
    )
    assert_same_rows(
        values(predictions.build_density_grid(predictions_df)),
        [("m", 10.0, -5.0, 2, 15.0), ("m", 15.0, 0.0, 1, 15.0)],
    )


def test_dropoffs_are_counted_by_trip_end_hour(spark):
    cross_hour_trip = make_trip(
        pickup_community_area=2,
        dropoff_community_area=None,
        start="2024-01-10 08:50",
        end="2024-01-10 09:00",
    )
    trips = make_cleaned_trips(
        spark,
        make_trip(),
        make_trip(),
        cross_hour_trip,
        make_trip(end=None),
        make_trip(end="2024-01-01"),
    )
    assert_same_rows(
        values(flows.compute_hourly_balance(trips)),
        [(1, 8, 2, 0, -2), (2, 8, 1, 2, 1), (-1, 9, 0, 1, 1)],
    )


def test_page_overlaps_count_only_cross_page_duplicates_within_extract(spark):
    # Synthetic pages: (extract, offset, lines).
    pages = [(1, 0, "a, b, b, ,"), (1, 4, "b, c, d, ,"), (1, 8, "d,"), (2, 0, "a, a,")]
    rows = [
        (
            n,
            extract,
            offset,
            4,
            at("2024-07-01"),
            200,
            "\n".join(["head", *lines.split()]),
        )
        for n, (extract, offset, lines) in enumerate(pages)
    ]
    assert values(
        downloads.find_page_overlaps(
            create_literal_df(spark, rows, tables.RESPONSES_SCHEMA)
        )
    ) == [(1, 2, 3, 0)]


def test_revenue_chart_data_filters_by_month(spark):
    revenue_df = create_literal_df(
        spark,
        [("m", "2024-01", 1, 2), ("m", "2024-02", 3, 4)],
        dashboard.PREDICTED_REVENUE_SCHEMA,
    )
    chart_df = dashboard.get_revenue_chart_data(revenue_df, "2024-02").select(
        "month_label", "type", "revenue"
    )
    assert values(chart_df) == [
        ("Feb 2024", "trip_total", 3),
        ("Feb 2024", "prediction", 4),
    ]
