import os

import pytest
from pyspark.sql import DataFrameWriter

from farelane.session import get_or_create_session
from tests.odd_tables import generate_edge_case_rows, write_tables
from tests.support import get_scan_row_counts

# Queries on small test data finish before the JVM's optimising JIT compiler would pay off.
JAVA_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xms2g"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a local session in a time zone with daylight saving; results must not depend on the time zone."""
    session = get_or_create_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": JAVA_OPTIONS,
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark):
    """Disable partition coalescing and automatic broadcast joins to simulate query plans for large tables."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


@pytest.fixture
def written(monkeypatch):
    """Return a list that captures every DataFrame written as Parquet during the test."""
    written_dfs = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args, **kwargs):
        written_dfs.append(writer._df)
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return written_dfs


@pytest.fixture
def rows_read(spark, monkeypatch):
    """Record scans during the test, and return a function that looks up their row counts by path substring."""
    scans, dataframe_class = [], type(spark.range(0))

    def with_scan_recording(action):
        def wrapper(target, *args, **kwargs):
            scans.extend(
                get_scan_row_counts(
                    target._df if isinstance(target, DataFrameWriter) else target
                )
            )
            return action(target, *args, **kwargs)

        return wrapper

    for cls, method_name in (
        (dataframe_class, "collect"),
        (dataframe_class, "toArrow"),
        (DataFrameWriter, "parquet"),
    ):
        monkeypatch.setattr(
            cls, method_name, with_scan_recording(getattr(cls, method_name))
        )
    return lambda substring: [
        row_count for path, row_count in scans if substring in path
    ]


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), generate_edge_case_rows())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample", "odd", "empty"])
def data_dir(request):
    """Parametrize a test over realistic, edge-case and empty input tables."""
    return request.getfixturevalue(f"{request.param}_dir")
