import math
from collections import Counter

import pytest
from pyspark.errors import AnalysisException

from farelane.operators import loading, maintenance, merging
from farelane.operators.cleaning import clean_trips
from farelane.plans import loads
from farelane.schema import CLEAN_SCHEMA
from farelane.sources.month_table import count_rows_per_month
from farelane.sources.trip_csv import write_trip_csv
from tests.support import (
    assert_same_rows,
    at,
    get_data_file_mtimes,
    connect_duckdb,
    make_feed_df,
    raw_trips,
    make_trip,
    values,
)


def get_partition_file_mtimes(table, month):
    return get_data_file_mtimes(f"{table.path}/month={month}")


def test_cleaning_fills_missing_values_only_in_columns_with_defaults(spark):
    cleaned_df = clean_trips(
        raw_trips(spark, [dict.fromkeys(make_trip()) | {"tips": math.nan}])
    )
    assert cleaned_df.schema.simpleString() == CLEAN_SCHEMA.simpleString()
    assert {
        name: value
        for name, value in cleaned_df.first().asDict().items()
        if value is not None
    } == {
        **dict.fromkeys(
            [
                "fare",
                "tips",
                "tolls",
                "extras",
                "trip_seconds",
                "trip_miles",
                "direct_distance",
            ],
            0,
        ),
        **dict.fromkeys(["pickup_community_area", "dropoff_community_area"], -1),
        "trip_start_timestamp": at("1990-01-01"),
        "month": "1990-01",
    }


def test_csv_load_appends_and_registers_view(spark, tmp_path):
    write_trip_csv(
        raw_trips(spark, [make_trip(), make_trip(start=None)]), str(tmp_path / "csv")
    )
    for _ in range(2):
        table = loading.load_csv(spark, str(tmp_path / "csv"), str(tmp_path / "trips"))
    assert count_rows_per_month(table.read()) == {"2024-01": 2, "1990-01": 2}
    assert values(
        spark.sql("SELECT count(*), count(trip_start_timestamp) FROM raw_trips")
    ) == [(2, 1)]


def test_load_repartitions_by_month_to_avoid_small_files(spark, tmp_path):
    raw_df = raw_trips(spark, [make_trip(), make_trip(start=None)] * 40).repartition(4)
    table = loading.load_trips(raw_df, str(tmp_path))
    assert count_rows_per_month(table.read()) == {"2024-01": 40, "1990-01": 40}
    assert len(get_data_file_mtimes(tmp_path)) == 2


def test_csv_load_raises_on_missing_path(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        loading.load_csv(spark, str(tmp_path / "missing"), str(tmp_path / "trips"))


@pytest.fixture
def table(spark, tmp_path):
    rows = [
        make_trip(trip_id="stays", start="2024-01-05"),
        make_trip(trip_id=None, start="2024-01-06"),
        *[make_trip(trip_id="moves", start="2024-02-05")] * 2,
        make_trip(trip_id="far", start="2024-09-05"),
    ]
    return loading.load_trips(raw_trips(spark, rows), str(tmp_path / "trips"))


def test_append_does_not_rewrite_existing_files(spark, table):
    mtimes_before = get_data_file_mtimes(table.path)
    loading.load_trips(make_feed_df(spark, [make_trip()]), table.path)
    assert mtimes_before.items() < get_data_file_mtimes(table.path).items()


def test_reload_overwrites_only_affected_partitions_and_is_idempotent(
    spark, table, tmp_path
):
    loading.load_trips(raw_trips(spark, [make_trip(start=None)] * 5), table.path)
    mtimes_before = [
        get_partition_file_mtimes(table, month) for month in ("1990-01", "2024-09")
    ]
    rejects_path = str(tmp_path / "rejects")
    start_times = ["2024-01-09", "2024-03-31 23:59:59", None, None, "2024-09-09"]
    for _ in range(2):
        extract_df = raw_trips(spark, [make_trip(start=start) for start in start_times])
        assert loading.reload_months(
            table, extract_df, "1990-01", "2024-03", rejects_path
        ) == ["2024-01", "2024-03"]
    assert count_rows_per_month(table.read()) == {
        "1990-01": 5,
        "2024-01": 1,
        "2024-02": 2,
        "2024-03": 1,
        "2024-09": 1,
    }
    assert [
        get_partition_file_mtimes(table, month) for month in ("1990-01", "2024-09")
    ] == mtimes_before
    assert count_rows_per_month(spark.read.parquet(rejects_path)) == {
        "1990-01": 2,
        "2024-09": 1,
    }
    with pytest.raises(ValueError, match="unconverted data"):
        loading.reload_months(table, extract_df, "2024-01-15", "2024-03", rejects_path)


@pytest.mark.parametrize(
    "inside",
    [[], ["1990-01-01", "2024-01-09", "2024-01-09"]],
    ids=["only strays", "mixed"],
)
def test_reload_quarantines_rejects_intact_and_distinguishes_null_start_from_1990(
    spark, table, tmp_path, inside
):
    valid_rows = [make_trip(trip_id=None, start=start) for start in inside]
    rejects_path = str(tmp_path / "rejects")
    rejected_rows = [
        dict.fromkeys(make_trip()),
        make_trip(start=None),
        make_trip(start="1989-12-31"),
        make_trip(start="2024-09-09"),
    ] * 2
    months = sorted({start[:7] for start in inside})
    expected = values(table.read(set(table.months()) - set(months))) + values(
        clean_trips(raw_trips(spark, valid_rows))
    )
    for rows, replaced_months in (
        ([], []),
        (valid_rows + rejected_rows, months),
        (valid_rows + rejected_rows, months),
        ([], []),
    ):
        assert (
            loading.reload_months(
                table, raw_trips(spark, rows), "1990-01", "2024-03", rejects_path
            )
            == replaced_months
        )
        assert spark.read.parquet(rejects_path).schema == CLEAN_SCHEMA
    assert Counter(values(spark.read.parquet(table.path))) == Counter(expected)
    assert Counter(values(spark.read.parquet(rejects_path))) == Counter(
        values(clean_trips(raw_trips(spark, rejected_rows)))
    )


def test_reload_leaves_table_unchanged_when_rejects_write_fails(spark, table, tmp_path):
    rows_before = values(table.read())
    extract_df = raw_trips(spark, [make_trip(), make_trip(start=None)])
    (tmp_path / "file").touch()
    with pytest.raises(Exception, match="not a directory|Mkdirs failed"):
        loading.reload_months(
            table, extract_df, "2024-01", "2024-03", str(tmp_path / "file" / "rejects")
        )
    assert_same_rows(values(table.recover().read()), rows_before)


def test_backfill_replaces_only_rows_in_time_range_and_is_idempotent(
    spark, table, tmp_path
):
    mtimes_before = get_partition_file_mtimes(table, "2024-09")
    csv_path = str(tmp_path / "csv")
    rejects_path = str(tmp_path / "rejects")
    start_times = ["2024-01-06", "2024-03-10 12:00", "2024-03-10 12:00:01", None]
    write_trip_csv(
        raw_trips(
            spark,
            [
                make_trip(trip_id="fresh", start=start, fare=1.0)
                for start in start_times
            ],
        ),
        csv_path,
    )
    assert sorted(
        values(
            loading.backfill_csv(
                table, csv_path, "2024-01-06", "2024-03-10 12:00", rejects_path
            )
        )
    ) == [
        ("1990-01", 0, 0, 0, 1, 0, 0),
        ("2024-01", 2, 1, 1, 0, 2, 11),
        ("2024-02", 2, 2, 0, 0, 0, 0),
        ("2024-03", 0, 0, 1, 1, 1, 1),
        ("2024-09", 1, 0, 0, 0, 1, 10),
    ]
    rows = values(table.read())
    loading.backfill_csv(
        table, csv_path, "2024-01-06", "2024-03-10 12:00", rejects_path
    )
    assert_same_rows(values(table.read()), rows)
    assert (
        get_partition_file_mtimes(table, "2024-09") == mtimes_before
        and spark.read.parquet(rejects_path).count() == 2
    )


@pytest.mark.parametrize(
    "max_id_bytes", [0, 50, 2**20], ids=["shuffled", "known ids broadcast", "broadcast"]
)
def test_merging_corrections_can_empty_a_partition(
    spark, table, tmp_path, monkeypatch, max_id_bytes
):
    monkeypatch.setattr(merging, "MAX_BROADCAST_ID_BYTES", max_id_bytes)
    mtimes_before = get_partition_file_mtimes(table, "2024-09")
    feed_df = make_feed_df(
        spark,
        [
            make_trip(trip_id="moves", start="2024-01-07", fare=1.0),
            make_trip(trip_id="moves", start="2024-01-07", fare=None),
            make_trip(
                trip_id="moves", start="2024-04-07", received_at=at("2024-05-01")
            ),
            make_trip(trip_id="new", start="2024-05-01"),
            make_trip(trip_id=None),
        ],
    )
    for _ in range(2):
        merging.merge_corrections(table, feed_df, str(tmp_path / "rejects"))
        assert_same_rows(
            values(table.read().select("trip_id", "month", "fare")),
            [
                ("moves", "2024-01", 0.0),
                ("stays", "2024-01", 10.0),
                (None, "2024-01", 10.0),
            ]
            + [("new", "2024-05", 10.0), ("far", "2024-09", 10.0)],
        )
        assert values(
            spark.read.parquet(str(tmp_path / "rejects")).select("feed_id")
        ) == [(4,)]
    assert get_partition_file_mtimes(table, "2024-09") == mtimes_before


@pytest.mark.parametrize("stopped_at", [1, 4])
def test_interrupted_batch_load_resumes_without_reprocessing_completed_batches(
    spark, tmp_path, stopped_at
):
    feed_df = make_feed_df(
        spark,
        [
            make_trip(batch_no=batch_no, start=f"2024-0{month}-01")
            for batch_no in (4, 1)
            for month in (1, 2)
        ],
    )
    interrupted_loader = loading.BatchLoader(feed_df, str(tmp_path))
    if stopped_at == 4:
        interrupted_loader.write([1])
        interrupted_loader.record([1])
    committed_mtimes = get_data_file_mtimes(tmp_path)
    interrupted_loader.write([stopped_at])

    restarted_loader = loading.BatchLoader(feed_df, str(tmp_path))
    assert restarted_loader.run() == [
        batch_no for batch_no in (1, 4) if batch_no >= stopped_at
    ]
    final_mtimes = get_data_file_mtimes(tmp_path)
    assert committed_mtimes.items() <= final_mtimes.items()
    assert restarted_loader.run() == []
    assert get_data_file_mtimes(tmp_path) == final_mtimes
    assert sorted(
        row.feed_id for row in spark.read.parquet(str(tmp_path)).collect()
    ) == [0, 1, 2, 3]


def test_deduplication_removes_only_exact_duplicates(spark, tmp_path):
    distinct_rows = [
        make_trip(),
        make_trip(company="Blue Cab "),
        make_trip(trip_id=None, trip_total=math.nan),
        make_trip(start="2024-02-01"),
    ]
    table = loading.load_trips(raw_trips(spark, distinct_rows * 3), str(tmp_path))
    maintenance.deduplicate_table(table, ["2024-01"])
    assert count_rows_per_month(table.read()) == {"2024-01": 3, "2024-02": 3}
    maintenance.deduplicate_table(table)
    assert_same_rows(
        values(table.read()), values(clean_trips(raw_trips(spark, distinct_rows)))
    )


def test_deduplication_compares_values_not_string_representations(spark, tmp_path):
    labels = [(None, "a"), ("null", "a"), ("", "a"), ("a, b", "c"), ("a", "b, c")]
    distinct_rows = [
        make_trip(payment_type=payment, company=company) for payment, company in labels
    ]
    distinct_rows += [
        make_trip(tips=0.0),
        make_trip(start="2024-01-05 08:00:00"),
        make_trip(start="2024-01-05 08:00:00.000001"),
    ]
    table = loading.load_trips(
        raw_trips(spark, [*distinct_rows, make_trip(tips=-0.0), *distinct_rows]),
        str(tmp_path),
    )
    maintenance.deduplicate_table(table)
    assert Counter(values(table.read())) == Counter(
        values(clean_trips(raw_trips(spark, distinct_rows)))
    )


@pytest.mark.parametrize("max_rows", [0, 1000], ids=["salted", "broadcast"])
def test_multi_pass_deduplication_keeps_one_copy_of_each_row(
    spark, tmp_path, monkeypatch, max_rows
):
    monkeypatch.setattr("farelane.operators.snapshot.MAX_BROADCAST_ROWS", max_rows)
    monkeypatch.setattr(maintenance, "ROWS_PER_PASS", 100)
    rows = [make_trip(trip_id=str(i)) for i in range(9000)] + [
        make_trip(start=f"2024-0{month}-01") for month in (2, 3, 4)
    ]
    loading.load_trips(raw_trips(spark, rows[::3]), str(tmp_path / "my trips"))
    table = loading.load_trips(
        raw_trips(spark, rows + rows[-500:]), str(tmp_path / "my trips")
    )
    maintenance.deduplicate_table(table, ["2024-01", "2024-02", "2024-03", "2024-09"])
    assert Counter(values(table.read())) == Counter(
        values(clean_trips(raw_trips(spark, rows + rows[-1:])))
    )


@pytest.mark.parametrize("counted", [False, True], ids=["uncounted", "counted"])
def test_deduplication_keeps_null_rows_and_trip_versions_with_special_characters_in_path(
    spark, tmp_path, monkeypatch, counted
):
    monkeypatch.setattr(maintenance, "ROWS_PER_PASS", 4)
    distinct_rows = [
        dict.fromkeys(make_trip()),
        make_trip(trip_id=None),
        make_trip(trip_id=""),
        make_trip(),
        make_trip(fare=11.0),
    ]
    table = loading.load_trips(
        raw_trips(spark, distinct_rows), str(tmp_path / "caf\u00e9 100%41+")
    )
    loading.load_trips(raw_trips(spark, distinct_rows[:4] * 2), table.path)
    maintenance.deduplicate_table(
        table, count_rows_per_month(table.read()) | {"2031-01": 9} if counted else None
    )
    assert Counter(values(table.read())) == Counter(
        values(clean_trips(raw_trips(spark, distinct_rows)))
    )


def test_deduplication_fails_on_unlisted_file_without_data_loss(table, monkeypatch):
    mtimes_before = get_data_file_mtimes(table.path)
    input_files = table.read().inputFiles()
    monkeypatch.setattr(type(table.read()), "inputFiles", lambda _: input_files[1:])
    with pytest.raises(Exception, match="not among the listed files"):
        maintenance.deduplicate_table(table)
    assert get_data_file_mtimes(table.path) == mtimes_before


def test_compaction_splits_large_partition_of_duplicates_and_skips_compacted_partitions(
    spark, table
):
    mtimes_before = get_partition_file_mtimes(table, "2024-09")
    table.append(clean_trips(raw_trips(spark, [make_trip()] * 600)).repartition(12))
    rows = values(table.read())
    partition_bytes = maintenance.get_file_stats(table)["2024-01"].size

    report_df = maintenance.compact_months(table, target_bytes=partition_bytes // 3 + 1)
    assert (
        report_df.where("month = '2024-01'").first().files_after
        == len(get_partition_file_mtimes(table, "2024-01"))
        == 3
    )
    assert get_partition_file_mtimes(table, "2024-09") == mtimes_before
    assert_same_rows(values(table.read()), rows)


def test_compaction_is_not_committed_on_row_count_mismatch(spark, table, monkeypatch):
    loading.load_trips(raw_trips(spark, [make_trip()]), table.path)
    mtimes_before = get_data_file_mtimes(table.path + "/month=2024-01")
    monkeypatch.setattr(
        maintenance,
        "_deal_into_files",
        lambda source_table, months: source_table.read(months).limit(1),
    )
    with pytest.raises(RuntimeError, match="row counts"):
        maintenance.compact_months(table)
    assert get_partition_file_mtimes(table, "2024-01") == mtimes_before


def test_compaction_preserves_monthly_aggregates(spark, data_dir):
    monthly_stats = values(loads.table_compact_months(spark, data_dir))
    expected_sql = f"SELECT month, count(*), count(DISTINCT trip_id), sum(fare) FROM ({loads.CLEAN_FEED_SQL}) GROUP BY 1"
    assert_same_rows(
        [row[:4] for row in monthly_stats],
        connect_duckdb(data_dir).sql(expected_sql).fetchall(),
    )
    assert all(
        files_before >= files_after == 1
        for *_, files_before, files_after in monthly_stats
    )
