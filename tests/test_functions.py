import math
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType, IntegerType, TimestampNTZType

from farelane.functions import csv_text, geo, numbers, times
from farelane.sources.literals import create_literal_df
from tests.support import at, values


def evaluate_expression(spark, type_name, inputs, expression):
    """Evaluate ``expression`` for each input value, supplied as column ``x``."""
    df = create_literal_df(spark, [(value,) for value in inputs], f"x {type_name}")
    return [row[0] for row in df.select(expression).collect()]


def assert_evaluates_to(spark, type_name, expression, expected):
    assert (
        dict(
            zip(
                expected,
                evaluate_expression(spark, type_name, expected, expression),
                strict=True,
            )
        )
        == expected
    )


def test_numeric_helpers_never_return_null(spark):
    inputs = [None, math.nan, math.inf, -math.inf, -1.0, 0.0, 2.0]
    assert (
        evaluate_expression(spark, "float", inputs, numbers.is_finite("x"))
        == [False] * 4 + [True] * 3
    )
    assert evaluate_expression(spark, "float", inputs, numbers.is_positive("x")) == [
        False
    ] * 6 + [True]
    assert evaluate_expression(
        spark, "float", inputs, numbers.zero_if_missing("x")
    ) == [0, 0, *inputs[2:]]


def test_lenient_point_parsing_rejects_negative_latitude(spark):
    expected = {
        "POINT (-41.5 38.25)": [-41.5, 38.25],
        "POINT (-58.4 -34.6)": [-58.4, None],
        "at POINT (-41 38) today": [-41, 38],
        "POINT (1.2.3 4)": [None, 4],
        "point (1 2)": [None, None],
        None: [None, None],
    }
    assert_evaluates_to(spark, "string", F.array(*geo.parse_point("x")), expected)


def test_strict_point_parsing_accepts_signed_coordinates_and_requires_full_match(spark):
    expected = {
        "POINT (-58.4 -34.6)": [-58.4, -34.6],
        "POINT (1 2)\n": [None, None],
        "POINT (1. 2)": [None, None],
    }
    assert_evaluates_to(
        spark, "string", F.array(*geo.parse_signed_point("x")), expected
    )


def compute_distances_km(spark, pairs):
    df = create_literal_df(spark, pairs, "a double, b double, c double, d double")
    return [row[0] for row in df.select(geo.haversine_km(*"abcd")).collect()]


def test_haversine_matches_known_distances(spark):
    pairs = [(38.1, 4, 38.1, 4), (0, 0, 0, 90), (10, 0, -10, 180), (None, 0, 0, 0)]
    same_point, quarter_circle, antipodal, null_distance = compute_distances_km(
        spark, pairs
    )
    assert (same_point, null_distance) == (0, None)
    assert (quarter_circle, antipodal) == pytest.approx(
        (math.pi / 2 * 6371, math.pi * 6371)
    )


def test_haversine_matches_chord_formula_across_scales(spark):
    def to_unit_vector(latitude, longitude):
        lat_rad = math.radians(latitude)
        lon_rad = math.radians(longitude)
        return (
            math.cos(lat_rad) * math.cos(lon_rad),
            math.cos(lat_rad) * math.sin(lon_rad),
            math.sin(lat_rad),
        )

    rng, pairs = random.Random(1), []
    for offset_deg in [1e-5, 1e-2, 40] * 50:
        latitude, longitude = rng.uniform(-50, 50), rng.uniform(-180, 180)
        pairs.append(
            (
                latitude,
                longitude,
                latitude + rng.uniform(-offset_deg, offset_deg),
                longitude + offset_deg,
            )
        )
    expected = [
        2
        * 6371
        * math.asin(math.dist(to_unit_vector(*pair[:2]), to_unit_vector(*pair[2:])) / 2)
        for pair in pairs
    ]
    assert compute_distances_km(spark, pairs) == pytest.approx(expected, rel=1e-7)


def test_day_period_upper_bounds_are_inclusive(spark):
    expected = {
        0: "Night",
        6: "Night",
        7: "Morning",
        12: "Morning",
        13: "Afternoon",
        18: "Afternoon",
    }
    assert_evaluates_to(
        spark,
        "int",
        times.day_period(F.col("x")),
        expected | dict.fromkeys([19, 23, None], "Evening"),
    )


def test_time_functions_ignore_dst_gap(spark):
    df = create_literal_df(spark, [(at("2024-03-10 02:30:00.5"),)], "x timestamp_ntz")
    since_midnight = times.interval_to_seconds(
        F.col("x") - times.timestamp_ntz_literal("2024-03-10 00:00:00")
    )
    result = df.select(
        times.start_of_hour("x"),
        times.weekday_name("x"),
        times.format_month("x"),
        since_midnight,
    )
    assert values(result) == [(at("2024-03-10 02:00"), "Sunday", "2024-03", 9000.5)]


def test_month_label_is_null_for_invalid_months(spark):
    invalid_months = dict.fromkeys(
        ["2024-13", "2024-1", "2024-01-05", " 2024-01", "2024-01\n", "", None]
    )
    assert_evaluates_to(
        spark,
        "string",
        times.month_label("x"),
        {"2024-01": "Jan 2024", "1990-12": "Dec 1990"} | invalid_months,
    )


def test_time_bucket_size_must_evenly_divide_a_day(spark):
    with pytest.raises(ValueError, match="divide a day"):
        times.time_bucket("x", 7000)


@pytest.mark.parametrize(
    ("data_type", "readable", "unreadable"),
    [
        (
            IntegerType(),
            {"-12": -12, "2147483647": 2**31 - 1},
            ["2147483648", "1,260", "1.5", "n/a"],
        ),
        (
            FloatType(),
            {"-1.5": -1.5, "7": 7, "1.0E7": 1e7},
            ["NaN", "Infinity", "12d", "$1", "1.2.3", "9" * 45],
        ),
        (
            TimestampNTZType(),
            {
                "2024-03-10T02:30:00.250": at("2024-03-10 02:30:00.25"),
                "2024-01-01 00:00:00": at("2024-01-01"),
            },
            ["1260", "01/02/2024", "2024-02-30T00:00:00.000"],
        ),
    ],
)
def test_fields_are_parsed_strictly(spark, data_type, readable, unreadable):
    assert_evaluates_to(
        spark,
        "string",
        csv_text.try_parse_as(F.col("x"), data_type),
        readable | dict.fromkeys(unreadable),
    )


def test_field_count_ignores_quoted_commas(spark):
    assert_evaluates_to(
        spark,
        "string",
        csv_text.field_count("x"),
        {"a": 1, ",,": 3, '"a,b",c': 2, '"a "",b"" c",': 2},
    )


def test_data_lines_strips_header_and_line_endings(spark):
    expected = {
        "": [],
        "h": [],
        "h\n": [],
        "h\r\na\r\n\r\nb": ["a", "b"],
        "\na\n \n": ["a", " "],
    }
    assert_evaluates_to(spark, "string", csv_text.data_lines("x"), expected)
