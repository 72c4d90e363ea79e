"""Streaming tests for late or out-of-order data and crash recovery. Full-table results are checked against SQL elsewhere."""

import math
import os
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from farelane.plans import streams
from farelane.sources import files, tables
from farelane.sources.month_table import MonthTable
from farelane.sources.trip_csv import write_trip_csv
from farelane.streaming import closing, corrections, ingest, pickups
from farelane.streaming.runner import read_feed_stream
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    at,
    make_feed_df,
    raw_trips,
    make_trip,
    values,
)
from tests.test_models import expected_scores, rmse


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that writes any given rows as one input file and runs a job on all available input."""

    def write_and_run(job, *rows):
        if rows:
            make_feed_df(spark, rows).coalesce(1).write.mode("append").parquet(
                str(tmp_path / "landed")
            )
        return job(
            read_feed_stream(spark, str(tmp_path / "landed")), str(tmp_path / "job")
        )

    return write_and_run


@pytest.fixture
def crash(deliver, monkeypatch):
    """Like ``deliver``, but fail the job after it writes the given table and before it writes the commit marker."""

    def run_with_failure(table, job, *rows):
        def failing_touch(spark, path, original_touch=files.touch):
            if f"/{table}/" in path:
                raise OSError("made-up crash")
            original_touch(spark, path)

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="made-up crash"
        ):
            patch.setattr(files, "touch", failing_touch)
            deliver(job, *rows)

    return run_with_failure


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (ingest.drop_resends, streams.DISTINCT_VERSIONS_SQL),
        (pickups.track_hourly_pickups, streams.HOURLY_PICKUPS_SQL),
        (corrections.track_revenue, streams.CORRECTED_REVENUE_SQL),
        (corrections.track_peak_concurrency, streams.CORRECTED_PEAKS_SQL),
    ],
    ids=["resends", "pickups", "revenue", "peaks"],
)
def test_results_are_independent_of_arrival_order_and_micro_batching(
    spark, odd_dir, tmp_path, job, sql
):
    tables.trip_feed(spark, odd_dir).repartition(4, "feed_id").write.parquet(
        str(tmp_path / "landed")
    )
    result = job(
        read_feed_stream(spark, str(tmp_path / "landed"), maxFilesPerTrigger="1"),
        str(tmp_path / "job"),
    )
    assert (tmp_path / "job" / "checkpoint" / "commits" / "3").exists()
    assert_matches_sql(result, sql, odd_dir)


def test_streaming_table_supports_partition_reads_but_rejects_replace(spark, tmp_path):
    write_trip_csv(
        raw_trips(spark, [make_trip(), make_trip(start="2024-02-01")]),
        str(tmp_path / "landed"),
    )
    ingest.load_landed_csv(spark, str(tmp_path / "landed"), str(tmp_path / "job"))
    table = MonthTable(spark, str(tmp_path / "job" / "table"))
    (committed_file,) = (tmp_path / "job" / "table" / "month=2024-01").glob("part-*")
    committed_file.with_name("part-of-a-failed-attempt.parquet").write_bytes(
        committed_file.read_bytes()
    )

    assert table.read(["2024-01"]).count() == 1
    with pytest.raises(RuntimeError, match="streaming job"):
        table.replace(table.read())


def test_drops_duplicates_across_restarts_but_keeps_near_duplicates(deliver):
    originals = [
        make_trip(),
        make_trip(trip_id=None, fare=math.nan),
        make_trip(trip_id="x", taxi_id=None),
    ]
    near_duplicates = [
        make_trip(start="2024-01-10 08:00:00.000001"),
        make_trip(company="Blue Cab "),
        make_trip(trip_id=None, taxi_id="x"),
    ]
    deliver(ingest.drop_resends, *originals)
    assert (
        deliver(
            ingest.drop_resends, *near_duplicates, *originals, make_trip(tolls=-0.0)
        ).count()
        == 6
    )


def test_stream_leaves_session_config_unchanged(spark, deliver):
    conf_before = spark.conf.getAll
    deliver(ingest.drop_resends, make_trip())
    assert spark.conf.getAll == conf_before


def test_revenue_retracts_superseded_fares_and_ignores_stale_versions(deliver):
    job = corrections.track_revenue
    deliver(
        job,
        make_trip(trip_id="a", feed_id=1, fare=math.inf),
        make_trip(trip_id="b", feed_id=2),
        make_trip(trip_id=None),
    )
    corrected_df = deliver(
        job, make_trip(trip_id="a", feed_id=9, start="2024-02-01", fare=4.0)
    )
    assert sorted(values(corrected_df)) == [
        ("2024-01", "Cash", 1, 10.0),
        ("2024-02", "Cash", 1, 4.0),
    ]
    final_df = deliver(
        job,
        make_trip(trip_id="a", feed_id=5, fare=99.0),
        make_trip(trip_id="b", feed_id=6, payment_type="Unknown"),
    )
    assert values(final_df) == [("2024-02", "Cash", 1, 4.0)]


@pytest.mark.parametrize("table", ["tallies", "figures"])
def test_correction_lowers_peak_after_crash_recovery(deliver, crash, table):
    job = corrections.track_peak_concurrency
    non_overlapping_trip = make_trip(trip_id="c", start="2024-05-01", end="2024-05-02")
    initial_peaks = deliver(
        job, make_trip(trip_id="a"), make_trip(trip_id="b"), non_overlapping_trip
    )
    assert sorted(values(initial_peaks)) == [
        ("2024-01", 2, at("2024-01-10 08:00")),
        ("2024-05", 1, at("2024-05-01")),
    ]
    corrected_trip = make_trip(
        trip_id="b", feed_id=8, start="2024-01-03", end="2024-01-04"
    )
    crash(table, job, corrected_trip, make_trip(trip_id="c", feed_id=9, end=None))
    assert values(deliver(job)) == [("2024-01", 1, at("2024-01-03"))]


def test_rows_read_per_micro_batch_do_not_grow_with_history(spark, tmp_path, written):
    (tmp_path / "landed").mkdir()
    for year in range(2001, 2021):
        new_trips = [
            make_trip(
                trip_id=f"{year}{day}", start=f"{year}-01-0{day}", end=f"{year}-01-09"
            )
            for day in (1, 2)
        ]
        retraction = make_trip(trip_id=f"{year - 1}2", end=None)
        rows = [
            {**row, "feed_id": 3 * year + index}
            for index, row in enumerate([*new_trips, retraction])
        ]
        pq.write_table(
            make_feed_df(spark, rows).toArrow(), tmp_path / "landed" / f"{year}.parquet"
        )
        os.utime(tmp_path / "landed" / f"{year}.parquet", (year, year))
    feed = read_feed_stream(spark, str(tmp_path / "landed"), maxFilesPerTrigger="1")
    peaks = corrections.track_peak_concurrency(feed, str(tmp_path / "job"))
    assert [row.simultaneous_trips for row in sorted(peaks.collect())] == [1] * 19 + [2]

    rows_per_file = {
        path.name: pq.read_metadata(path).num_rows
        for path in (tmp_path / "job").rglob("part-*.parquet")
    }
    input_counts = [
        sum(rows_per_file[os.path.basename(path)] for path in df.inputFiles())
        for df in written
    ]
    state_input_counts = input_counts[0::2]
    result_input_counts = input_counts[1::2]
    assert state_input_counts == [0] + [3] * 19
    # Each "figures" update reads two months of "tallies" plus its own previous version (one row per month).
    assert result_input_counts[1:] == [6 + months for months in range(1, 20)]


def test_hourly_pickups_count_rows_exactly_once_after_crash(deliver, crash):
    job = pickups.track_hourly_pickups
    deliver(job, make_trip(), make_trip(start="2024-02-01 00:59"))
    crash("table", job, make_trip(fare=None))
    assert sorted(values(deliver(job))) == [
        (at("2024-01-10 08:00"), 1, 2, 5.0),
        (at("2024-02-01"), 1, 1, 10.0),
    ]


def test_daily_close_watermark_uses_only_earlier_batches(deliver, crash):
    job = closing.close_days
    deliver(job, make_trip(batch_no=1, start="2024-01-20"))
    same_batch_trip = make_trip(batch_no=1, start="2024-01-01")
    on_time_trip = make_trip(batch_no=2, start="2024-01-13")
    crash(
        "figures",
        job,
        same_batch_trip,
        on_time_trip,
        make_trip(batch_no=2, trip_id="late", start="2024-01-12 23:59"),
    )
    result = deliver(job)
    expected = [(date(2024, 1, day), 1, 10.0, 0) for day in (1, 13, 20)] + [
        (date(2024, 1, 12), 0, 0.0, 1)
    ]
    assert_same_rows(values(result.figures), expected)
    assert values(result.late_rows.select("trip_id")) == [("late",)]

    deliver(job, make_trip(batch_no=1, trip_id="overtaken"))
    result = deliver(job, make_trip(batch_no=3, start="2024-01-21"))
    assert_same_rows(
        values(result.figures), [*expected, (date(2024, 1, 21), 1, 10.0, 0)]
    )
    assert values(result.out_of_order.select("trip_id")) == [("overtaken",)]


def test_monitored_rmse_matches_exact_least_squares(spark, sample_dir):
    expected = []
    for batch_no, batch in expected_scores(sample_dir).groupby("batch_no"):
        scored = batch[batch.status == "scored"]
        labeled = scored[scored.trip_total.between(0, math.inf, inclusive="neither")]
        mean_total = float(labeled.trip_total.astype(float).mean())
        expected.append(
            (
                batch_no,
                len(batch),
                len(scored),
                len(labeled),
                mean_total,
                rmse(labeled.prediction, labeled),
            )
        )
    assert_same_rows(
        values(streams.stream_score_and_monitor(spark, sample_dir)),
        expected,
        tolerance=1e-5,
    )
