"""Daily aggregates that are finalised after a week, with late-arriving trips stored separately.

A trip is late if its date is more than a week before the latest date in any earlier delivery.
Spark's watermark isn't used: it advances per micro-batch rather than per delivery, and it
drops late rows instead of exposing them.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelane.functions.numbers import zero_if_missing
from farelane.operators.snapshot import Snapshot
from farelane.schema import START
from farelane.streaming.epochs import EpochTable
from farelane.streaming.runner import run_available_now

BATCH_TOTALS_SCHEMA = "batch_no int, day date, trips bigint, fares double"
DAILY_SCHEMA = "day date, trip_count bigint, total_fare double, late_count bigint"


@dataclass(frozen=True)
class DailyCloseResult:
    """Daily totals for open and closed days, late rows, and rows from out-of-order deliveries."""

    figures: DataFrame
    late_rows: DataFrame
    out_of_order: DataFrame


def close_days(
    feed: DataFrame, job_folder: str, open_days: int = 7
) -> DailyCloseResult:
    """Incrementally update the daily totals and write late rows to a separate table.

    A micro-batch may contain many deliveries or part of one, but deliveries should arrive in ascending
    ``batch_no`` order. Rows arriving after a higher ``batch_no`` could change which previously counted rows
    are late, so they are excluded from all totals and quarantined in their own table.
    """
    spark = feed.sparkSession
    dated_trips = feed.where(F.col(START).isNotNull()).withColumn(
        "day", F.to_date(START)
    )
    batch_totals_table = EpochTable(spark, f"{job_folder}/tallies", BATCH_TOTALS_SCHEMA)
    late_rows_table = EpochTable(spark, f"{job_folder}/late", feed.schema)
    out_of_order_table = EpochTable(spark, f"{job_folder}/out-of-order", feed.schema)
    daily_totals_table = EpochTable(spark, f"{job_folder}/figures", DAILY_SCHEMA)

    def process_batch(batch_df: DataFrame, epoch: int) -> None:
        previous_totals = batch_totals_table.latest(before=epoch)
        max_batch_no = previous_totals.agg(F.max("batch_no")).first()[0]
        is_out_of_order = (F.col("batch_no") < F.lit(max_batch_no)).eqNullSafe(True)
        out_of_order_table.write(
            epoch, batch_df.where(is_out_of_order).select(*feed.columns)
        )
        batch_df = batch_df.where(~is_out_of_order)

        deltas = batch_df.select(
            "batch_no",
            "day",
            F.lit(1).alias("trips"),
            zero_if_missing("fare").alias("fares"),
        )
        sum_exprs = F.sum("trips").alias("trips"), F.sum("fares").alias("fares")
        running_totals = batch_totals_table.write(
            epoch,
            previous_totals.union(deltas).groupBy("batch_no", "day").agg(*sum_exprs),
        )
        cutoffs = Snapshot.take(_compute_first_open_days(running_totals, open_days))
        late_rows_table.write(
            epoch,
            cutoffs.attach_to(batch_df, "batch_no")
            .where(_is_late())
            .select(*feed.columns),
        )
        daily_totals_table.write(
            epoch,
            _aggregate_daily_totals(cutoffs.attach_to(running_totals, "batch_no")),
        )

    run_available_now(
        spark, dated_trips.writeStream.foreachBatch(process_batch), job_folder
    )
    return DailyCloseResult(
        daily_totals_table.latest(), late_rows_table.read(), out_of_order_table.read()
    )


def _compute_first_open_days(batch_totals: DataFrame, open_days: int) -> DataFrame:
    """Return the earliest open day for each delivery, or null for the first delivery.

    The unpartitioned window only processes one row per delivery.
    """
    preceding_window = Window.orderBy("batch_no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    first_open_day = F.date_sub(F.max(F.max("day")).over(preceding_window), open_days)
    return batch_totals.groupBy("batch_no").agg(first_open_day.alias("first_open_day"))


def _is_late() -> Column:
    return (F.col("day") < F.col("first_open_day")).eqNullSafe(True)


def _aggregate_daily_totals(batch_totals: DataFrame) -> DataFrame:
    def sum_if(column: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(column)).otherwise(0))

    is_late = _is_late()
    return batch_totals.groupBy("day").agg(
        sum_if("trips", ~is_late).alias("trip_count"),
        sum_if("fares", ~is_late).alias("total_fare"),
        sum_if("trips", is_late).alias("late_count"),
    )
