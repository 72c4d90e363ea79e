"""Scalability tests: column pruning, predicate pushdown, shuffle counts and resilience to data skew."""

import re
from functools import partial

import pytest
from pyspark.sql import functions as F

from farelane.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    timestamp_ntz_literal,
    seconds_to_interval,
)
from farelane.ml import demand, drift
from farelane.operators import (
    concurrency,
    estimates,
    fleet,
    flows,
    imputation,
    maintenance,
    merging,
    quality,
    reports,
    revenue,
    sql_views,
)
from farelane.operators.cleaning import clean_trips
from farelane.operators.loading import load_trips, reload_months
from farelane.operators.snapshot import Snapshot
from farelane.plans import extracts, features, loads
from farelane.plans import reports as report_plans
from farelane.schema import END, START, TRIP_SCHEMA
from farelane.sources import tables
from farelane.sources.scratch import materialize
from tests.support import (
    DEFAULT_TRIP,
    assert_matches_sql,
    make_feed_df,
    get_final_plan,
    raw_trips,
    get_shuffle_partition_sizes,
    make_trip,
)

pytestmark = pytest.mark.usefixtures("as_if_large")


def test_cleaning_runs_in_single_codegen_stage(spark, sample_dir):
    plan = get_final_plan(clean_trips(tables.trips_raw(spark, sample_dir)))
    assert set(re.findall(r"\*\(\d+\)", plan)) == {"*(1)"}
    assert "Exchange" not in plan and "Python" not in plan


def test_report_prunes_unused_columns(spark, sample_dir):
    assert f"ReadSchema: struct<{START}:timestamp_ntz>" in get_final_plan(
        report_plans.report_weekday(spark, sample_dir)
    )


@pytest.mark.parametrize(
    ("query", "pushed"),
    [
        (extracts.extract_time_range, f"GreaterThanOrEqual({START}"),
        (features.ml_train_test_split, "IsNotNull(company)"),
        (
            partial(report_plans.report_weekday, month="2024-03"),
            f"GreaterThanOrEqual({START}",
        ),
    ],
)
def test_filters_are_pushed_down(spark, sample_dir, query, pushed):
    assert (
        pushed in get_final_plan(query(spark, sample_dir)).partition("PushedFilters")[2]
    )


def test_page_extract_shuffles_bodies_once_and_never_shuffles_lines(
    spark, sample_dir, written
):
    lines = extracts.extract_pages_to_csv(spark, sample_dir)
    assert [
        sum(len(get_shuffle_partition_sizes(df, column)) for df in [*written, lines])
        for column in ("body", "line")
    ] == [1, 0]


def test_duplicate_detection_does_not_shuffle_full_rows(spark, sample_dir):
    assert (
        get_shuffle_partition_sizes(
            quality.repeated_trips(tables.trips_raw(spark, sample_dir)), "taxi_id"
        )
        == []
    )


@pytest.mark.parametrize(
    "strays", [[], [None, "2024-09-09"]], ids=["all in range", "with strays"]
)
def test_reload_scans_extract_once(spark, tmp_path, rows_read, strays):
    table = load_trips(raw_trips(spark, [make_trip()]), str(tmp_path / "trips"))
    rejects_path = str(tmp_path / "rejects")
    extract = materialize(
        raw_trips(spark, [make_trip(), *(make_trip(start=start) for start in strays)]),
        "fresh",
    )
    assert reload_months(table, extract, "2024-01", "2024-06", rejects_path) == [
        "2024-01"
    ]
    assert rows_read("/fresh-") == [1 + len(strays)]
    assert spark.read.parquet(rejects_path).count() == len(strays)


def test_deduplication_shuffles_full_rows_once(spark, sample_dir, written):
    maintenance.deduplicate_table(loads.store_history(spark, sample_dir))
    assert (
        written[-1]._jdf.queryExecution().executedPlan().toString().count("Exchange")
        == 1
    )


def test_deduplication_does_not_shuffle_trip_columns_before_write(
    spark, tmp_path, monkeypatch
):
    table = load_trips(
        raw_trips(spark, [make_trip(trip_id=str(i % 50)) for i in range(100)]),
        str(tmp_path),
    )
    shuffles, original_take = [], Snapshot.take
    monkeypatch.setattr(
        Snapshot,
        "take",
        lambda df: shuffles.append(get_shuffle_partition_sizes(df, "taxi_id"))
        or original_take(df),
    )
    monkeypatch.setattr(
        type(table),
        "replace",
        lambda _, df: shuffles.append(get_shuffle_partition_sizes(df, "taxi_id")),
    )
    maintenance.deduplicate_table(table)
    assert shuffles == [[], []]


def test_deduplication_reuses_precomputed_month_counts(spark, tmp_path, rows_read):
    table = load_trips(
        raw_trips(spark, [make_trip(), make_trip(), make_trip(start=None)]),
        str(tmp_path),
    )
    maintenance.deduplicate_table(table, {"2024-01": 2, "1990-01": 1})
    assert rows_read(table.path) == [3, 3]
    assert table.read().count() == 2


def test_merge_scans_destination_partition_once(spark, tmp_path, rows_read):
    existing_rows = [make_trip()] * 10 + [
        make_trip(trip_id="moves", start="2024-02-01"),
        make_trip(trip_id="stays", start="2024-03-01"),
    ]
    table = load_trips(raw_trips(spark, existing_rows), str(tmp_path / "trips"))
    feed = make_feed_df(spark, [make_trip(trip_id="moves")])
    assert merging.merge_corrections(table, feed, str(tmp_path / "rejects")) == [
        "2024-01",
        "2024-02",
    ]
    assert rows_read(table.path) == [2, 11]
    assert len(rows_read("/corrections-")) == 4


def test_non_broadcast_merge_matches_sql(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(merging, "MAX_BROADCAST_ID_BYTES", 0)
    assert_matches_sql(
        loads.etl_upsert_corrections(spark, odd_dir), loads.MERGED_TRIPS_SQL, odd_dir
    )


def test_non_broadcast_merge_shuffles_full_rows_once_without_skew(
    spark, one_group, tmp_path, monkeypatch
):
    monkeypatch.setattr(merging, "MAX_BROADCAST_ID_BYTES", 0)
    half_null_ids_df = one_group.withColumn(
        "trip_id", F.expr("IF(feed_id % 2 = 0, trip_id, NULL)")
    )
    table = load_trips(half_null_ids_df, str(tmp_path / "trips"))
    monkeypatch.setattr(type(table), "replace", lambda _, df, months: df)
    merged_df = merging.merge_corrections(
        table, make_feed_df(spark, [make_trip()]), str(tmp_path / "rejects")
    )
    (partition_sizes,) = get_shuffle_partition_sizes(merged_df, "taxi_id")
    assert (
        max(partition_sizes) < sum(partition_sizes) / 6 and merged_df.count() == 100_001
    )


def make_skewed_trips(spark, days=14, min_seconds=600, max_seconds=899):
    """Build 200,000 feed rows with the same trip ID, taxi, company, payment type and route."""
    default_columns = {
        field.name: F.lit(DEFAULT_TRIP[field.name]).cast(field.dataType)
        for field in TRIP_SCHEMA
    }
    day = F.col("feed_id") % days
    second_of_day = F.pmod(F.hash("feed_id"), F.lit(23 * SECONDS_PER_HOUR))
    start = timestamp_ntz_literal("2024-01-01 00:00:00") + seconds_to_interval(
        day * SECONDS_PER_DAY + second_of_day
    )
    duration = min_seconds + F.pmod(
        F.xxhash64("feed_id"), F.lit(max_seconds - min_seconds + 1)
    ).cast("int")
    time_columns = {
        START: start,
        END: start + seconds_to_interval(duration),
        "trip_seconds": duration,
        "received_at": start,
    }
    df = (
        spark.range(200_000, numPartitions=4)
        .toDF("feed_id")
        .withColumns(default_columns | time_columns)
    )
    return materialize(df, "one-group")


@pytest.fixture(scope="module")
def one_group(spark):
    return make_skewed_trips(spark)


def reportable(trips):
    return reports.get_reportable_trips(clean_trips(trips))


GROUPING_JOBS = {
    "hotspots": lambda trips: reports.top_pickup_points(reportable(trips)),
    "subtotals": lambda trips: revenue.subtotals(reportable(trips)),
    "active taxis": lambda trips: estimates.estimate_active_taxis(reportable(trips)),
    "median durations": lambda trips: flows.aggregate_area_flows(reportable(trips)),
    "overview": sql_views.query_raw_trips,
    "timeline": lambda trips: concurrency.timeline(
        concurrency.count_trip_events(trips)
    ),
    "daily peaks": lambda trips: concurrency.compute_daily_peaks(
        concurrency.count_trip_events(trips, ["company"]), ["company"]
    ),
    "shifts": fleet.shifts,
    "hourly pickups": demand.hourly_pickups,
    "repeats": quality.repeated_trips,
    "latest versions": merging.latest_versions,
}


def assert_no_hot_partition(*dfs):
    shuffles = [
        partition_sizes
        for df in dfs
        for partition_sizes in get_shuffle_partition_sizes(df)
    ]
    assert shuffles
    for partition_sizes in shuffles:
        assert max(partition_sizes) < max(100_000, sum(partition_sizes) / 4)


@pytest.mark.parametrize("job", GROUPING_JOBS)
def test_skewed_key_causes_no_hot_partition(one_group, job):
    assert_no_hot_partition(GROUPING_JOBS[job](one_group))


@pytest.mark.parametrize("job", [fleet.overlapping_trips, fleet.empty_runs])
@pytest.mark.parametrize(
    "shape",
    [(), (14, 2, 5), (1,), (1, 2, 5)],
    ids=["usual", "short", "one day", "both"],
)
def test_skewed_taxi_causes_no_hot_partition_across_trip_distributions(
    spark, written, job, shape
):
    result = job(make_skewed_trips(spark, *shape))
    assert_no_hot_partition(result, *written[1:])


@pytest.mark.parametrize(
    "job",
    [imputation.usual_measures, lambda trips: drift.compute_input_drift(trips, trips)],
)
def test_skewed_key_with_distinct_distances_causes_no_hot_partition(
    one_group, written, job
):
    result = job(
        one_group.withColumns(
            {"trip_miles": F.expr("float(1 + feed_id / 1e4)"), "batch_no": F.lit(1)}
        )
    )
    assert_no_hot_partition(result, *written)


def test_naive_window_causes_hot_partition(one_group):
    (partition_sizes,) = get_shuffle_partition_sizes(
        one_group.selectExpr(
            f"lead({START}) OVER (PARTITION BY taxi_id ORDER BY {START})"
        )
    )
    assert max(partition_sizes) == sum(partition_sizes) > 1_000_000
