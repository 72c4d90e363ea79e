import itertools
import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from farelane.operators.cleaning import clean_trips
from farelane.operators.csv_repair import quarantine_bad_lines
from farelane.sources import files, scratch, tables
from farelane.sources.literals import create_literal_df
from farelane.sources.month_table import MonthTable, count_rows_per_month
from farelane.sources.result_csv import export_result_csv, write_result_csv
from farelane.sources.trip_csv import (
    HEADER,
    read_trip_csv,
    write_csv_lines,
    write_trip_csv,
)
from farelane.streaming.ingest import load_landed_csv
from tests.support import (
    assert_same_rows,
    get_data_file_mtimes,
    raw_trips,
    make_trip,
    values,
)


def test_csv_round_trip_preserves_trips(spark, tmp_path):
    edge_case_trip = make_trip(
        company=' Cabs, "Inc." \\ 夜 ',
        fare=1e-5,
        trip_miles=3e9,
        start="2024-03-10 02:30:00.000001",
    )
    trips = raw_trips(
        spark,
        [
            make_trip(),
            make_trip(),
            edge_case_trip,
            make_trip(trip_id="#1"),
            dict.fromkeys(make_trip()),
        ],
    )
    write_trip_csv(trips, str(tmp_path / "csv"))
    assert_same_rows(
        values(read_trip_csv(spark, str(tmp_path / "csv"))), values(trips), tolerance=0
    )


def test_csv_reader_skips_each_header_and_parses_invalid_values_as_null(
    spark, tmp_path
):
    # Synthetic files, intentionally malformed.
    (tmp_path / "a.csv").write_bytes(
        b"Trip Id,Taxi\r\none,cab,,,60,n/a\r\n\r\n   \r\ntwo,cab,,,soon,1.5"
    )
    (tmp_path / "b.csv").write_text("only a header\n")
    (tmp_path / "c.csv").write_text("anything\nthree" + "," * 23 + "surplus\n")
    df = read_trip_csv(spark, str(tmp_path)).select(
        "trip_id", "trip_seconds", "trip_miles"
    )
    assert_same_rows(
        values(df), [("one", 60, None), ("two", None, 1.5), ("three", None, None)]
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"], ids=["LF", "CRLF"])
def test_each_data_line_yields_one_row_in_batch_and_streaming(
    spark, tmp_path, line_end
):
    # Synthetic file with a blank header and intentionally malformed lines.
    lines = ["", "\t", "c,d\re,f", " ", "", "good" + "," * 22]
    (tmp_path / "csv").mkdir()
    (tmp_path / "csv" / "odd.csv").write_bytes(line_end.join([*lines, ""]).encode())
    batch_df = read_trip_csv(spark, str(tmp_path / "csv"))
    streamed_df = load_landed_csv(spark, str(tmp_path / "csv"), str(tmp_path / "job"))
    for df in (batch_df, streamed_df):
        assert_same_rows(
            values(df.select("trip_id", "taxi_id")),
            [("\t", None), ("c", "d\re"), ("good", None)],
        )
    assert batch_df.where("dropoff_centroid_location IS NOT NULL").isEmpty()

    lines_df = create_literal_df(
        spark,
        [(1, *numbered_line) for numbered_line in enumerate(lines, start=1)],
        tables.CSV_LINES_SCHEMA,
    )
    result = quarantine_bad_lines(lines_df, str(tmp_path / "checked"))
    assert result.accepted.count() + result.quarantined.count() == batch_df.count()


def test_csv_reader_skips_header_once_across_input_splits(spark, tmp_path):
    (tmp_path / "long.csv").write_text("\n".join(map(str, range(-1, 40_000))))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    try:
        assert sorted(
            int(row.trip_id) for row in read_trip_csv(spark, str(tmp_path)).collect()
        ) == list(range(40_000))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_write_csv_lines_adds_one_header_per_file(spark, tmp_path):
    lines = [f'{number},"a,b", \\' for number in range(50)]
    df = create_literal_df(
        spark, [(line,) for line in lines], "line string"
    ).repartition(4)
    write_csv_lines(df, str(tmp_path / "csv"))
    lines_per_file = [
        path.read_text().splitlines() for path in (tmp_path / "csv").glob("part-*")
    ]
    assert [file_lines[0] for file_lines in lines_per_file] == [HEADER] * 4
    assert sorted(
        line for file_lines in lines_per_file for line in file_lines[1:]
    ) == sorted(lines)


def test_write_csv_lines_adds_headers_for_literal_df(spark, tmp_path):
    write_csv_lines(
        create_literal_df(spark, [(str(n),) for n in range(50)], "line string"),
        str(tmp_path / "csv"),
    )
    assert read_trip_csv(spark, str(tmp_path / "csv")).count() == 50


def test_result_csv_preserves_special_characters_and_precision(spark, tmp_path):
    rows = [
        (text, 0.1 + 0.2)
        for text in ("2024-01", "", None, " a ", 'b,"c"', "d\ne", "f\r\ng", "h\\", "#")
    ]
    exported_df = export_result_csv(
        create_literal_df(spark, rows, "label string, value double"),
        str(tmp_path / "result"),
    )
    assert_same_rows(values(exported_df), rows, tolerance=0)


def test_existing_result_is_not_overwritten(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_result_csv(spark.range(1), str(tmp_path))


@pytest.fixture
def table(spark, tmp_path):
    month_table = MonthTable(spark, str(tmp_path / "trips"))
    month_table.append(
        clean_trips(
            raw_trips(spark, [make_trip(), make_trip(), make_trip(start="2024-02-01")])
        )
    )
    return month_table


def test_plain_parquet_reader_discovers_month_partitions(spark, table):
    assert count_rows_per_month(spark.read.parquet(table.path)) == {
        "2024-01": 2,
        "2024-02": 1,
    }


def test_failed_replace_leaves_table_unchanged(table):
    mtimes_before = get_data_file_mtimes(table.path)
    failing_expr = F.when(
        F.col("month") == "2024-02", F.raise_error("made-up failure")
    ).otherwise(F.col("fare"))
    with pytest.raises(Exception, match="made-up failure"):
        table.replace(table.read().withColumn("fare", failing_expr))
    assert get_data_file_mtimes(table.path) == mtimes_before


def test_replace_truncates_only_existing_partitions(table):
    mtimes_before = get_data_file_mtimes(table.path)
    assert table.replace(table.read([]), ["2024-01/../..", "2031-01"]) == []
    assert get_data_file_mtimes(table.path) == mtimes_before
    assert table.replace(table.read([]), ["2024-01"]) == ["2024-01"]
    assert count_rows_per_month(table.read()) == {"2024-02": 1}


def test_read_lists_only_requested_partitions(table):
    assert all(
        "month=2024-02" in path
        for path in table.read(["2024-02", "2031-01"]).inputFiles()
    )
    assert count_rows_per_month(table.read(["2024-02"])) == {"2024-02": 1}


@pytest.mark.parametrize("moves_done", range(4))
def test_next_writer_completes_interrupted_replace(
    spark, table, monkeypatch, moves_done
):
    attempts = itertools.count()

    def flaky_move(*args, original_move=files.move):
        if next(attempts) == moves_done:
            raise OSError("made-up crash")
        original_move(*args)

    monkeypatch.setattr(files, "move", flaky_move)
    with pytest.raises(OSError, match="made-up crash"):
        table.replace(table.read().withColumn("company", F.lit("New Cab")))
    with pytest.raises(RuntimeError, match="half-way"):
        table.read()
    assert values(table.prepare().read().select("company")) == [("New Cab",)] * 3
    (backup_dir,) = Path(table.path).glob("_former/*/old")
    assert (
        values(spark.read.parquet(str(backup_dir)).select("company"))
        == [("Blue Cab",)] * 3
    )


def test_expired_folders_are_safe_to_delete(table):
    for name in ("first", "second", "third"):
        table.replace(table.read().withColumn("company", F.lit(name)))
    expired = table.expired_folders(keep=1)
    assert len(expired) == 2 and table.expired_folders(keep=5) == []
    for folder in expired:
        shutil.rmtree(folder)
    assert values(table.read().select("company")) == [("third",)] * 3
    (retained_dir,) = table.expired_folders(keep=0)
    assert (
        values(table.spark.read.parquet(f"{retained_dir}/old").select("company"))
        == [("second",)] * 3
    )


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    existing_df = scratch.materialize(spark.range(3), "earlier")
    with scratch.scratch_scope(spark):
        outer_file = scratch.materialize(spark.range(3), "outer").inputFiles()[0]
        with pytest.raises(OSError, match="made-up"), scratch.scratch_scope(spark):
            inner_file = scratch.materialize(spark.range(3), "inner").inputFiles()[0]
            raise OSError("made-up failure")
        assert files.exists(spark, outer_file) and not files.exists(spark, inner_file)
    assert not files.exists(spark, outer_file) and existing_df.count() == 3


def test_scratch_folders_are_unique_and_on_shared_storage(spark):
    first = scratch.new_folder(spark, "x")
    second = scratch.new_folder(spark, "x")
    assert first != second
    assert first.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_scratch_folder_requires_shared_storage_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_folder(cluster_session, "x")
