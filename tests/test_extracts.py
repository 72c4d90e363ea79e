import itertools
import random

import pytest
from pyspark.sql import functions as F

from farelane.operators import csv_repair, downloads, paging
from farelane.operators.running import add_preceding_totals, add_row_numbers
from farelane.plans import extracts
from farelane.sources import tables
from farelane.sources.literals import create_literal_df
from farelane.sources.trip_csv import HEADER
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    at,
    raw_trips,
    make_trip,
    values,
)


def test_running_totals_span_blocks_and_reset_per_key(spark):
    rng = random.Random(2)
    amounts = {key: [rng.choice([None, -3, 1, 8]) for _ in range(60)] for key in "ab"}
    rows = [
        (key, position, amount)
        for key in amounts
        for position, amount in enumerate(amounts[key])
    ]
    df = create_literal_df(spark, rows, "key string, place int, amount int")
    totals = add_preceding_totals(
        df, {"before": F.col("amount")}, ["place"], F.floor(F.col("place") / 7), ["key"]
    )
    expected = [
        (key, position, sum(filter(None, amounts[key][:position])))
        for key, position, _ in rows
    ]
    assert_same_rows(values(totals.select("key", "place", "before")), expected)


def test_row_numbering_spreads_duplicate_rows_across_tasks(spark, as_if_large):
    df = spark.range(0, 9000, numPartitions=12).select(
        F.when(F.col("id") % 3 == 0, F.col("id")).alias("key")
    )
    numbered = add_row_numbers(df, [F.asc_nulls_last("key")])
    keys = [*range(0, 9000, 3), *[None] * 6000]
    assert values(numbered.orderBy("row_no")) == [
        (key, row_no, 9000) for row_no, key in enumerate(keys, start=1)
    ]
    assert (
        max(spark.read.parquet(path).count() for path in numbered.inputFiles()) <= 2000
    )


def test_download_can_span_multiple_blocks(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(downloads, "OFFSETS_PER_BLOCK", 5)
    assert_matches_sql(
        extracts.extract_resume_offsets(spark, odd_dir),
        extracts.DOWNLOAD_PROGRESS_SQL,
        odd_dir,
    )
    assert_matches_sql(
        extracts.extract_pages_to_csv(spark, odd_dir),
        extracts.DOWNLOADED_LINES_SQL,
        odd_dir,
    )


def test_assembly_preserves_line_boundaries_and_reports_incomplete_downloads(
    spark, tmp_path
):
    # Synthetic responses in request order: (extract_id, offset, status, body).
    raw_responses = [
        (1, 0, 200, "head\nstale\nstale"),
        (1, 0, 200, "head\na\nb"),
        (1, 2, 503, "try\nlater"),
        (1, 2, 200, "head\r\nc\r\n"),
        (1, 4, 200, "head\nafter the short page"),
        (2, 0, 200, "head\nd\ne"),
        (2, 4, 200, "head\nafter a gap"),
        (3, 0, None, None),
    ]
    rows = [
        (i, extract_id, offset, 2, at("2024-07-01"), *response)
        for i, (extract_id, offset, *response) in enumerate(raw_responses)
    ]
    responses = create_literal_df(spark, rows, tables.RESPONSES_SCHEMA)
    lines = downloads.assemble_downloads(
        responses, str(tmp_path / "csv"), str(tmp_path / "incomplete")
    )

    assert_same_rows(
        values(lines),
        [
            (1, 1, 0, "a"),
            (1, 2, 0, "b"),
            (1, 3, 2, "c"),
            (2, 1, 0, "d"),
            (2, 2, 0, "e"),
        ],
    )
    csv_files = [
        text.splitlines()
        for path in (tmp_path / "csv").glob("part-*")
        if (text := path.read_text())
    ]
    assert {file[0] for file in csv_files} == {HEADER}
    assert sorted(line for file in csv_files for line in file[1:]) == list("abcde")
    incomplete = spark.read.csv(str(tmp_path / "incomplete"), header=True).select(
        "extract_id", "next_offset"
    )
    assert_same_rows(values(incomplete), [("2", "2"), ("3", "0")])


@pytest.fixture
def tied_trips(spark):
    """Return trips with duplicates spanning several pages, and their sort keys in pagination order."""
    keys = [
        ("2024-01-01", "a"),
        *[("2024-01-01", "b")] * 11,
        ("2024-01-01", None),
        ("2024-01-02", "a"),
        (None, "a"),
    ]
    rows = [make_trip(start=start, trip_id=trip_id) for start, trip_id in keys]
    return raw_trips(spark, reversed(rows)), [
        (row["trip_start_timestamp"], row["trip_id"]) for row in rows
    ]


@pytest.mark.parametrize("max_top_k", [0, 100], ids=["deep", "shallow"])
def test_consecutive_pages_cover_every_row_once(tied_trips, monkeypatch, max_top_k):
    monkeypatch.setattr(paging, "MAX_TOP_K", max_top_k)
    trips, keys = tied_trips
    paged_rows = [
        row[:3]
        for offset in (0, 8, 16)
        for row in values(paging.fetch_page(trips, offset, 8))
    ]
    assert paged_rows == [(row_no, *key) for row_no, key in enumerate(keys, start=1)]


def test_page_bounds_handle_full_pages_of_duplicates(tied_trips):
    trips, keys = tied_trips
    expected = [
        (2 * i, len(page), *page[0], *page[-1])
        for i, page in enumerate(itertools.batched(keys, 2))
    ]
    assert_same_rows(values(paging.compute_page_bounds(trips, page_size=2)), expected)


def landed(spark, *lines):
    rows = [
        (1, line_no, line) for line_no, line in enumerate(["header", *lines], start=1)
    ]
    return create_literal_df(spark, rows, tables.CSV_LINES_SCHEMA)


def test_accepts_valid_lines_and_quarantines_malformed_lines(spark, tmp_path):
    # Synthetic lines: one valid, one blank, and three deliberately malformed.
    lines = landed(
        spark,
        "good,,,,60" + "," * 18,
        " ",
        "short,,soon",
        "long" + "," * 23,
        "bad,,,,x,$1" + "," * 17,
    )
    result = csv_repair.quarantine_bad_lines(lines, str(tmp_path / "checked"))
    assert values(result.accepted.select("trip_id", "trip_seconds")) == [("good", 60)]
    assert sorted(
        values(
            result.quarantined.select("line_no", "reason", "field_count", "bad_columns")
        )
    ) == [
        (4, "too_few_fields", 3, "trip_start_timestamp"),
        (5, "too_many_fields", 24, None),
        (6, "unreadable_value", 23, "trip_seconds,trip_miles"),
    ]


def test_recovers_quoted_location_from_concatenated_rows(spark):
    # A synthetic line containing two concatenated trip records.
    line = "first" + "," * 22 + '"LINESTRING (1 2, 3 4)"' + "b" * 40 + ",cab" + "," * 21
    recovered = csv_repair.recover_concatenated_rows(landed(spark, line, "," * 44))
    assert values(
        recovered.select("piece", "trip_id", "taxi_id", "dropoff_centroid_location")
    ) == [
        (1, "first", None, "LINESTRING (1 2, 3 4)"),
        (2, "b" * 40, "cab", None),
    ]
