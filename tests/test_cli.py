"""End-to-end CLI tests that chain commands in typical operational workflows."""

import shutil

import pytest
from pyspark.errors import AnalysisException

from farelane import cli, plans
from farelane.plans import reports
from farelane.sources.month_table import MonthTable, count_rows_per_month
from farelane.sources.trip_csv import write_trip_csv
from tests.support import assert_matches_sql, make_feed_df, raw_trips, make_trip, values


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands ``~`` to the test's temporary directory."""
    return lambda command: cli.main(
        [arg.replace("~", str(tmp_path)) for arg in command.split()]
    )


def test_pipeline_builds_dashboard_and_scores_from_downloaded_pages(
    spark, run, sample_dir, tmp_path, caplog
):
    (tmp_path / "feed").mkdir()
    shutil.copy(f"{sample_dir}/trip_feed.parquet", tmp_path / "feed")
    run(f"assemble {sample_dir}/extract_pages.parquet ~/csv ~/incomplete")
    run("load ~/csv ~/trips")
    run("features ~/trips ~/rejects --out ~/features")
    run("compare ~/trips ~/results --out ~/errors")
    run("publish ~/trips ~/results ~/panels")
    run("fit ~/trips ~/model")
    run("vectors ~/trips trip_miles,trip_seconds payment_type ~/store")
    run("weigh ~/store ~/weights")
    run("score ~/model ~/feed ~/scoring")
    run("drift ~/trips ~/feed --out ~/drift")
    run("forecast ~/trips ~/forecasts")

    def read_table(name):
        return spark.read.parquet(str(tmp_path / name))

    feature_row_count = read_table("features").count()
    assert f"the feature table has {feature_row_count} rows" in caplog.text
    assert [
        row.train_rows + row.test_rows for row in read_table("errors").collect()
    ] == [feature_row_count] * 2
    panels = read_table("panels")
    assert dict(
        values(panels.where("panel = 'hour'").groupBy("month").sum("value"))
    ) == count_rows_per_month(read_table("trips"))
    assert (
        panels.where("panel = 'predicted' AND month = '2024-01' AND value > 0").count()
        == 2
    )
    assert read_table("store/vectors").count() == feature_row_count
    assert read_table("weights").count() == read_table("store/positions").count() + 1
    assert read_table("scoring/table").count() == read_table("feed").count()
    assert (
        read_table("drift").count()
        == 7 * read_table("feed").select("batch_no").distinct().count()
    )
    assert values(read_table("forecasts").groupBy().sum("actual_trips")) == [
        (count_rows_per_month(read_table("trips"))["2024-06"],)
    ]


def test_table_maintenance_commands(spark, run, tmp_path, capsys):
    history = [
        make_trip(),
        make_trip(trip_id="b", start="2024-02-01"),
        make_trip(start="2024-02-01 00:00:01"),
    ]
    raw_trips(spark, history).write.parquet(str(tmp_path / "history"))
    run("extract ~/history 2024-01-01 2024-02-01 ~/csv")
    run("estimate ~/history ~/filled")
    assert count_rows_per_month(spark.read.parquet(str(tmp_path / "filled"))) == {
        "2024-01": 1,
        "2024-02": 2,
    }
    make_feed_df(spark, [make_trip(trip_id="b", start="2024-03-01")]).write.parquet(
        str(tmp_path / "feed")
    )
    table = MonthTable(spark, str(tmp_path / "trips"))
    for command, expected in [
        ("load ~/csv ~/trips", {"2024-01": 1, "2024-02": 1}),
        ("load ~/csv ~/trips", {"2024-01": 2, "2024-02": 2}),
        ("tidy ~/trips --remove-repeats", {"2024-01": 1, "2024-02": 1}),
        ("unify ~/trips ~/spellings", {"2024-01": 1, "2024-02": 1}),
        ("preview ~/feed ~/trips", {"2024-01": 1, "2024-02": 1}),
        ("merge ~/feed ~/trips ~/rejects", {"2024-01": 1, "2024-03": 1}),
        (
            "reload ~/csv ~/trips 2024-01 2024-06 ~/strays",
            {"2024-01": 1, "2024-02": 1, "2024-03": 1},
        ),
        (
            "backfill ~/csv ~/trips 2024-02-01 2024-03-15T12:00 ~/strays",
            {"2024-01": 1, "2024-02": 1},
        ),
    ]:
        run(command)
        assert count_rows_per_month(table.read()) == expected, command

    run("report weekday ~/trips --month 2024-02")
    stdout = capsys.readouterr().out
    assert "Thursday" in stdout and "Wednesday" not in stdout
    run("expired ~/trips --keep 2")
    assert capsys.readouterr().out.split() == table.expired_folders(keep=2) != []


def test_follow_commands_are_idempotent(spark, run, tmp_path):
    write_trip_csv(raw_trips(spark, [make_trip()]), str(tmp_path / "csv"))
    make_feed_df(spark, [make_trip()]).write.parquet(str(tmp_path / "feed"))
    for attempt in ("first", "second"):
        run("follow-csv ~/csv ~/loading")
        run(f"follow-feed close-days ~/feed ~/closing --out ~/{attempt}")
    assert spark.read.parquet(str(tmp_path / "loading" / "table")).count() == 1
    assert values(
        spark.read.parquet(str(tmp_path / "second")).select("trip_count")
    ) == [(1,)]


def test_predefined_query_runs_by_name(spark, run, odd_dir, tmp_path):
    run(f"query report_weekday {odd_dir} --out ~/result")
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "result")),
        reports.TRIPS_BY_WEEKDAY_SQL,
        odd_dir,
    )
    assert "store_history" not in plans.discover_queries()


def test_invalid_arguments_and_missing_input_raise(run):
    with pytest.raises(SystemExit, match="2"):
        run("report no-such-report ~/trips")
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        run("load ~/missing ~/trips")


@pytest.mark.parametrize(
    "line",
    [
        "report weekday ~/typo --month 2024-03",
        "tidy ~/typo",
        "merge ~ ~/typo ~/rejects",
    ],
)
def test_missing_table_raises_without_creating_files(run, tmp_path, line):
    with pytest.raises(FileNotFoundError, match="no table"):
        run(line)
    assert list(tmp_path.iterdir()) == []
