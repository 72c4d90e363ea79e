"""Ingestion jobs for the trip table: initial loads, reloads, backfills and restartable batch loads."""

import logging
from collections import defaultdict
from collections.abc import Sequence
from datetime import datetime
from functools import partial
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farelane.functions.times import timestamp_ntz_literal, format_month
from farelane.operators.cleaning import clean_trips
from farelane.operators.maintenance import compute_month_totals
from farelane.operators.sql_views import register_raw_trips
from farelane.schema import (
    CLEAN_SCHEMA,
    FEED_SCHEMA,
    START,
    TRIP_COLUMNS,
    UNKNOWN_START,
)
from farelane.session import run_concurrently
from farelane.sources import files
from farelane.sources.literals import create_literal_df
from farelane.sources.month_table import MonthTable, rebalance_by_month
from farelane.sources.rejects import set_aside
from farelane.sources.scratch import materialize
from farelane.sources.trip_csv import read_trip_csv

logger = logging.getLogger(__name__)

_BACKFILL_SCHEMA = "month string, rows_before bigint, rows_removed bigint, rows_added bigint, rows_set_aside bigint"

# Placeholder month partition that holds rejected trips while a reload is staged.
_OUT_OF_RANGE = "outside"


def load_trips(raw_trips: DataFrame, table_path: str) -> MonthTable:
    """Clean trips and append them to the table, creating it if needed. A rerun appends duplicates.

    Rows are shuffled once by month, so late rows and unknown start times don't produce a small file in every task.
    """
    table = MonthTable(raw_trips.sparkSession, table_path)
    table.append(_prepare_for_write(raw_trips))
    return table


def load_csv(spark: SparkSession, csv_path: str, table_path: str) -> MonthTable:
    """Load CSV files into the cleaned table and register the raw rows as a SQL view.

    A failed load raises Spark's error and adds no rows.
    """
    raw_trips = read_trip_csv(spark, csv_path)
    register_raw_trips(raw_trips)
    return load_trips(raw_trips, table_path)


def reload_months(
    table: MonthTable,
    extract: DataFrame,
    first_month: str,
    last_month: str,
    rejects_path: str,
) -> list[str]:
    """Overwrite the months from ``first_month`` to ``last_month`` that appear in a raw extract, and return them.

    Trips from other months or without a start time are written to ``rejects_path``, so an out-of-range row
    can't overwrite a month of history. Reruns are idempotent.

    The extract is read once: rejected rows are staged in their own partition, which is detached before the commit.
    """
    first_month, last_month = (
        f"{datetime.strptime(month, '%Y-%m'):%Y-%m}"
        for month in (first_month, last_month)
    )
    in_range = format_month(START).between(first_month, last_month).eqNullSafe(True)
    incoming = _prepare_for_write(extract, in_range.alias("_wanted"))
    partition_value = F.when(F.col("_wanted"), F.col("month")).otherwise(_OUT_OF_RANGE)

    def reject_out_of_range_rows(staged: MonthTable) -> None:
        if _OUT_OF_RANGE in staged.months() or not files.exists(
            table.spark, rejects_path
        ):
            set_aside(
                staged.detach(_OUT_OF_RANGE).withColumn("month", format_month(START)),
                rejects_path,
            )

    return table.replace(
        incoming.withColumn("month", partition_value).drop("_wanted"),
        check=reject_out_of_range_rows,
    )


def backfill_csv(
    table: MonthTable,
    csv_path: str,
    range_start: str,
    range_end: str,
    rejects_path: str,
) -> DataFrame:
    """Replace stored trips that start between ``range_start`` and ``range_end`` (inclusive) with those in CSV files.

    Stored trips outside the range are kept, even in partially covered months, and other months' files aren't
    rewritten. Incoming trips outside the range or without a start time are written to ``rejects_path``. Reruns
    are idempotent. Returns per-month row counts (before, removed, added, rejected, after) and the new fare total.
    """
    bounds = [datetime.fromisoformat(bound) for bound in (range_start, range_end)]
    if bounds != sorted(bounds):
        raise ValueError(
            f"the range ends at {range_end}, before its beginning at {range_start}"
        )
    trip_start = F.col(START)
    in_range = trip_start.between(
        *(timestamp_ntz_literal(str(bound)) for bound in bounds)
    ) & (trip_start != timestamp_ntz_literal(UNKNOWN_START))

    def count_in_and_out_of_range(df: DataFrame) -> dict[str, list[int]]:
        counts = (
            df.groupBy("month")
            .agg(F.count_if(in_range), F.count_if(~in_range))
            .collect()
        )
        return defaultdict(
            lambda: [0, 0], {month: month_counts for month, *month_counts in counts}
        )

    stored_counts = count_in_and_out_of_range(table.recover().read())
    incoming = materialize(
        clean_trips(read_trip_csv(table.spark, csv_path)), "backfill"
    )
    incoming_counts, _ = run_concurrently(
        table.spark,
        partial(count_in_and_out_of_range, incoming),
        partial(set_aside, incoming.where(~in_range), rejects_path),
    )
    months = sorted({*stored_counts, *incoming_counts})
    affected_months = [
        month
        for month in months
        if stored_counts[month][0] or incoming_counts[month][0]
    ]
    table.replace(
        table.read(affected_months)
        .where(~in_range)
        .unionByName(rebalance_by_month(incoming.where(in_range))),
        affected_months,
    )

    changes = [
        (
            month,
            sum(stored_counts[month]),
            stored_counts[month][0],
            *incoming_counts[month],
        )
        for month in months
    ]
    totals_after = compute_month_totals(table.read()).withColumnRenamed(
        "trip_count", "rows_after"
    )
    report = create_literal_df(table.spark, changes, _BACKFILL_SCHEMA).join(
        totals_after, "month", "left"
    )
    return report.withColumns(
        {name: F.zeroifnull(name) for name in ("rows_after", "total_fare")}
    )


def _prepare_for_write(raw_trips: DataFrame, *extra_cols: Column) -> DataFrame:
    """Rebalance raw trips by month, then clean them.

    Cleaning runs after the shuffle so that it uses all cores even if the scan has few tasks.
    ``extra_cols`` are evaluated before cleaning.
    """
    rebalanced = rebalance_by_month(
        raw_trips.select(*TRIP_COLUMNS, format_month(START).alias("month"))
    )
    return clean_trips(rebalanced.select(*TRIP_COLUMNS, *extra_cols))


class BatchLoader:
    """Loads a feed in ascending ``batch_no`` order. Interrupted or repeated runs don't lose or duplicate rows.

    Each batch has its own partition within each month, so writing it again overwrites it. A marker file in
    the table's ``_finished`` directory, which Parquet readers ignore, then records it as finished.
    """

    def __init__(self, feed: DataFrame, table_path: str):
        schema = StructType(
            [FEED_SCHEMA["feed_id"], FEED_SCHEMA["batch_no"], *CLEAN_SCHEMA]
        )
        self.table = MonthTable(
            feed.sparkSession, table_path, schema, partition_by=("month", "batch_no")
        ).prepare()
        self._cleaned = clean_trips(feed).select(*schema.names)
        self._markers = f"{table_path}/_finished"

    def pending(self) -> list[int]:
        """Return the feed's batch numbers that aren't marked as finished, in ascending order."""
        finished = {
            int(name) for name in files.list_names(self.table.spark, self._markers)
        }
        return [
            batch_no
            for batch_no in list_batch_numbers(self._cleaned)
            if batch_no not in finished
        ]

    def write(self, batches: Sequence[int]) -> None:
        """Write the given batches, overwriting any of their rows left by an interrupted run."""
        self.table.replace(self._cleaned.where(F.col("batch_no").isin(list(batches))))

    def record(self, batches: Sequence[int]) -> None:
        """Mark written batches as finished, one at a time."""
        for batch_no in batches:
            files.touch(self.table.spark, f"{self._markers}/{batch_no}")
            logger.info("loaded batch %d into %s", batch_no, self.table.path)

    def run(self, batches_per_scan: int = 12) -> list[int]:
        """Load all pending batches and return their numbers.

        Batches are grouped to share feed scans; an interruption loses the work on at most ``batches_per_scan`` batches.
        """
        pending = self.pending()
        for batches in batched(pending, batches_per_scan):
            self.write(batches)
            self.record(batches)
        return pending


def list_batch_numbers(feed: DataFrame) -> list[int]:
    """Return the feed's distinct batch numbers in ascending order. Only one row per batch is collected."""
    return sorted(row.batch_no for row in feed.select("batch_no").distinct().collect())
