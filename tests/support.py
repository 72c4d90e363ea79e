"""Helpers for building small test DataFrames and comparing results against DuckDB."""

import math
from collections.abc import Iterable, Iterator, Sequence
from datetime import datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from farelane.schema import FEED_SCHEMA, TRIP_SCHEMA
from farelane.sources.literals import create_literal_df

# A synthetic trip with plausible values.
DEFAULT_TRIP = {
    "trip_id": "a" * 40,
    "taxi_id": "taxi",
    "trip_start_timestamp": datetime(2024, 1, 10, 8, 0),
    "trip_end_timestamp": datetime(2024, 1, 10, 8, 15),
    "trip_seconds": 900,
    "trip_miles": 3.0,
    "pickup_census_tract": "99017010100",
    "dropoff_census_tract": None,
    "pickup_community_area": 1,
    "dropoff_community_area": 2,
    "fare": 10.0,
    "tips": 2.0,
    "tolls": 0.0,
    "extras": 0.5,
    "trip_total": 12.5,
    "payment_type": "Cash",
    "company": "Blue Cab",
    "pickup_centroid_latitude": 38.25,
    "pickup_centroid_longitude": -41.25,
    "pickup_centroid_location": "POINT (-41.25 38.25)",
    "dropoff_centroid_latitude": 38.125,
    "dropoff_centroid_longitude": -41.5,
    "dropoff_centroid_location": "POINT (-41.5 38.125)",
}

_COLUMN_ALIASES = {"start": "trip_start_timestamp", "end": "trip_end_timestamp"}


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def make_trip(**overrides) -> dict:
    """Return the default trip with overrides applied. ``start`` and ``end`` also accept ISO strings."""
    row = dict(DEFAULT_TRIP)
    for name, value in overrides.items():
        row[_COLUMN_ALIASES.get(name, name)] = (
            at(value) if name in _COLUMN_ALIASES and isinstance(value, str) else value
        )
    return row


def raw_trips(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return create_literal_df(
        spark, [[row[name] for name in TRIP_SCHEMA.names] for row in rows], TRIP_SCHEMA
    )


def make_feed_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Build a feed DataFrame. By default, rows get sequential IDs and share a batch and arrival time."""
    rows = [
        {"feed_id": i, "batch_no": 1, "received_at": at("2024-06-01"), **row}
        for i, row in enumerate(rows)
    ]
    return create_literal_df(
        spark, [[row[name] for name in FEED_SCHEMA.names] for row in rows], FEED_SCHEMA
    )


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(
            f"CREATE VIEW {path.stem} AS FROM read_parquet('{path}', can_have_nan = true)"
        )
    return connection


def get_data_file_mtimes(root_dir: str | Path) -> dict[str, int]:
    """Map the relative path of each data file under ``root_dir`` to its modification time."""
    return {
        str(path.relative_to(root_dir)): path.stat().st_mtime_ns
        for path in Path(root_dir).rglob("part-*")
    }


def get_final_plan(df: DataFrame) -> str:
    """Run a query and return its final adaptive execution plan, excluding subqueries."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan ==")[0]
    )


def get_shuffle_partition_sizes(
    df: DataFrame, column_name: str = ""
) -> list[list[int]]:
    """Run a query and return partition sizes in bytes for all shuffles, or only those containing ``column_name``."""

    def walk_plan(node) -> Iterator[list[int]]:
        if (
            node.nodeName() == "ShuffleQueryStage"
            and f"{column_name}#" in node.output().toString()
        ):
            yield (
                list(node.mapStats().get().bytesByPartitionId())
                if node.mapStats().nonEmpty()
                else [0]
            )
        children = [node.children().apply(i) for i in range(node.children().size())]
        for child in (
            [node.plan()] if node.nodeName().endswith("QueryStage") else children
        ):
            yield from walk_plan(child)

    df.toArrow()
    plan = df._jdf.queryExecution().executedPlan()
    return (
        list(walk_plan(plan.executedPlan()))
        if plan.nodeName() == "AdaptiveSparkPlan"
        else []
    )


def get_scan_row_counts(df: DataFrame) -> list[tuple[str, int]]:
    """Run a query and return the first root path and output row count of each Parquet scan."""

    def walk_plan(node) -> Iterator[tuple[str, int]]:
        if node.nodeName() == "AdaptiveSparkPlan":
            node = node.executedPlan()
        if node.nodeName().startswith("Scan parquet"):
            path = node.relation().location().rootPaths().head().toString()
            yield path, node.metrics().apply("numOutputRows").value()
        children = [node.children().apply(i) for i in range(node.children().size())]
        for child in (
            [node.plan()] if node.nodeName().endswith("QueryStage") else children
        ):
            yield from walk_plan(child)

    jdf = df.select("*")._jdf
    jdf.collectAsList()
    return list(walk_plan(jdf.queryExecution().executedPlan()))


def values(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def assert_same_rows(
    actual: Iterable[Sequence], expected: Iterable[Sequence], tolerance: float = 1e-9
) -> None:
    """Assert that the rows are equal as multisets, comparing floats within ``tolerance``."""
    actual = sorted(map(tuple, actual), key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"\nfound    {actual_row}\nexpected {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` has the same column names, types and rows as the DuckDB query result."""
    actual = df.toArrow()
    expected = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    assert (
        df.schema.simpleString()
        == from_arrow_schema(expected.schema, prefer_timestamp_ntz=True).simpleString()
    )
    assert_same_rows(
        *(zip(*table.to_pydict().values(), strict=True) for table in (actual, expected))
    )


def _sort_key(row: tuple) -> tuple:
    """Build a sort key with non-float values first, so rounding errors can't reorder otherwise distinct rows."""
    cells = [
        cell
        for value in row
        for cell in (value if isinstance(value, list) else [value])
    ]
    exact_values = ["" if isinstance(cell, float) else repr(cell) for cell in cells]
    floats = [cell for cell in cells if isinstance(cell, float)]
    return exact_values, [
        (True, 0) if math.isnan(cell) else (False, float(f"{cell:.10g}"))
        for cell in floats
    ]


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, tuple | list) and isinstance(expected, tuple | list):
        return len(actual) == len(expected) and all(
            _is_close(*pair, tolerance) for pair in zip(actual, expected, strict=True)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected
