"""Test trip concurrency, overlaps, empty runs and shifts against brute-force reference implementations."""

import random
from datetime import timedelta

import pytest

from farelane.functions.times import SECONDS_PER_DAY, SECONDS_PER_HOUR
from farelane.operators import concurrency, fleet
from tests.support import assert_same_rows, at, raw_trips, make_trip, values

FIRST_DAY = at("2024-01-28")


@pytest.fixture(scope="module")
def spans():
    """Return hour-aligned (key, start, end) intervals, so ties, adjacent intervals and midnight bounds are common."""
    rng, spans = random.Random(3), []
    for key in ["busy"] * 120 + ["quiet"] * 15 + [None] * 4:
        start = FIRST_DAY + timedelta(hours=rng.randrange(240))
        spans.append(
            (key, start, start + timedelta(hours=rng.choice([-1, 0, 1, 1, 1, 2, 4])))
        )
    days = [FIRST_DAY + timedelta(days=offset) for offset in range(12)]
    return [
        *spans,
        ("long", days[1], days[5]),
        ("long", days[3], days[3]),
        ("busy", days[7], days[9]),
    ]


@pytest.fixture
def trips(spark, spans):
    return raw_trips(
        spark,
        [
            make_trip(taxi_id=key, company=key, start=start, end=end)
            for key, start, end in spans
        ],
    )


def count_active_intervals(spans, ts):
    return sum(start <= ts < end for _, start, end in spans)


def get_interval_endpoints(spans):
    return sorted(
        {ts for _, start, end in spans if start <= end for ts in (start, end)}
    )


def peak(spans, timestamps):
    peak_time = max(
        sorted(timestamps), key=lambda ts: count_active_intervals(spans, ts)
    )
    return count_active_intervals(spans, peak_time), peak_time


@pytest.mark.parametrize("slice_seconds", [SECONDS_PER_HOUR, SECONDS_PER_DAY])
def test_timeline_and_monthly_peaks(trips, spans, slice_seconds):
    event_counts = concurrency.count_trip_events(
        concurrency.filter_valid_intervals(trips)
    )
    timestamps = get_interval_endpoints(spans)
    timeline = concurrency.timeline(event_counts, slice_seconds).select(
        "event_time", "active_trips"
    )
    assert_same_rows(
        values(timeline), [(ts, count_active_intervals(spans, ts)) for ts in timestamps]
    )
    peaks = [
        (f"2024-0{month}", *peak(spans, [ts for ts in timestamps if ts.month == month]))
        for month in (1, 2)
    ]
    assert_same_rows(
        values(concurrency.compute_monthly_peaks(event_counts, slice_seconds)), peaks
    )


@pytest.mark.parametrize("slice_seconds", [SECONDS_PER_HOUR, SECONDS_PER_DAY])
def test_daily_peaks_include_trips_spanning_midnight(trips, spans, slice_seconds):
    expected = []
    for company in {span[0] for span in spans}:
        company_spans = [span for span in spans if span[0] == company]
        for midnight in (FIRST_DAY + timedelta(days=offset) for offset in range(12)):
            peak_count, peak_time = peak(
                company_spans, [midnight + timedelta(hours=hour) for hour in range(24)]
            )
            expected += (
                [(company, midnight.date(), peak_count, peak_time)]
                if peak_count
                else []
            )
    event_counts = concurrency.count_trip_events(
        concurrency.filter_valid_intervals(trips), ["company"]
    )
    assert_same_rows(
        values(
            concurrency.compute_daily_peaks(event_counts, ["company"], slice_seconds)
        ),
        expected,
    )


def test_overlaps_match_pairwise_comparison(trips, spans, as_if_large):
    expected = []
    for taxi_id in ("busy", "quiet", "long"):
        taxi_spans = [
            span for span in spans if span[0] == taxi_id and span[1] < span[2]
        ]
        overlap_count = sum(
            sum(start < b and a < end for _, a, b in taxi_spans) > 1
            for _, start, end in taxi_spans
        )
        busy_hours = sum(
            count_active_intervals(taxi_spans, FIRST_DAY + timedelta(hours=hour)) > 0
            for hour in range(300)
        )
        expected.append((taxi_id, len(taxi_spans), overlap_count, busy_hours * 3600.0))
    assert_same_rows(values(fleet.overlapping_trips(trips)), expected)


@pytest.mark.parametrize(
    "tick",
    [timedelta(microseconds=1), timedelta(seconds=0.25), timedelta(seconds=1)],
    ids=str,
)
def test_overlaps_are_exact_for_very_short_trips(spark, tick):
    rng, rows, expected = random.Random(5), [], []
    for taxi_id in map(str, range(150)):
        tick_ranges = [
            range(start, start + rng.randint(1, 9))
            for start in rng.choices(range(40), k=5)
        ]
        rows += [
            make_trip(
                taxi_id=taxi_id,
                start=FIRST_DAY + r.start * tick,
                end=FIRST_DAY + r.stop * tick,
            )
            for r in tick_ranges
        ]
        overlap_count = sum(
            sum(not set(a).isdisjoint(b) for b in tick_ranges) > 1 for a in tick_ranges
        )
        expected.append(
            (
                taxi_id,
                len(tick_ranges),
                overlap_count,
                (len(set().union(*tick_ranges)) * tick).total_seconds(),
            )
        )
    assert_same_rows(values(fleet.overlapping_trips(raw_trips(spark, rows))), expected)


def test_empty_runs_match_sequential_reference(trips, spans, as_if_large):
    busy_until, gaps = {}, []
    for taxi_id, start, end in sorted(
        {span for span in spans if span[0] and span[1] <= span[2]}
    ):
        if taxi_id in busy_until:
            gaps.append((start - busy_until[taxi_id]).total_seconds())
        busy_until[taxi_id] = max(end, busy_until.get(taxi_id, end))
    valid_gaps = [gap for gap in gaps if 0 <= gap <= 4 * SECONDS_PER_HOUR]
    assert_same_rows(
        values(fleet.empty_runs(trips).drop("avg_empty_km")),
        [(2, len(valid_gaps), sum(valid_gaps) / len(valid_gaps))],
    )


def test_empty_runs_exclude_shared_ids_but_include_taxis_that_change_company(spark):
    def make_shift(taxi_id, month, companies):
        for hour, company in enumerate(companies, start=10):
            start, end = (
                f"2024-0{month}-01 {hour}:{minute}" for minute in ("00", "45")
            )
            yield make_trip(taxi_id=taxi_id, company=company, start=start, end=end)

    company_change_rows = [
        *make_shift("mover", 1, "AA"),
        *make_shift("mover", 2, "BB"),
        *make_shift("mover", 3, "CC"),
    ]
    trips = raw_trips(spark, [*company_change_rows, *make_shift("meters", 1, "ABC")])
    assert values(fleet.find_shared_taxi_ids(trips)) == [("meters",)]
    assert values(fleet.empty_runs(trips).drop("avg_empty_km")) == [(2, 3, 900)]


@pytest.mark.parametrize("break_hours", [1, 4, 7, 30])
def test_shifts_match_sequential_reference(trips, spans, break_hours):
    expected = []
    for taxi_id, start, end in sorted(
        span for span in spans if span[0] and span[1] <= span[2]
    ):
        if (
            not expected
            or expected[-1][0] != taxi_id
            or start - expected[-1][2] > timedelta(hours=break_hours)
        ):
            expected.append((taxi_id, start, end, 0, 0.0))
        _, shift_start, shift_end, trip_count, total_fare = expected[-1]
        expected[-1] = (
            taxi_id,
            shift_start,
            max(shift_end, end),
            trip_count + 1,
            total_fare + 10,
        )
    assert_same_rows(
        values(fleet.shifts(trips, break_hours * SECONDS_PER_HOUR)), expected
    )
