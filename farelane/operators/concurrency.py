"""Count concurrent trips.

A trip is active from its start (inclusive) to its end (exclusive). Trips are first aggregated into event
counts per timestamp. The running sum is computed within time buckets, in parallel, and only one total
per bucket is carried forward, so no task ever holds a full history or all of a company's events.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelane.functions.times import (
    SECONDS_PER_HOUR,
    timestamp_ntz_literal,
    format_month,
    time_bucket,
)
from farelane.operators.running import add_preceding_totals
from farelane.schema import END, START, UNKNOWN_START


def filter_valid_intervals(trips: DataFrame) -> DataFrame:
    """Keep trips, raw or cleaned, with a known start time and an end time at or after it."""
    return trips.where(
        (F.col(END) >= F.col(START))
        & (F.col(START) != timestamp_ntz_literal(UNKNOWN_START))
    )


def count_trip_events(
    trips: DataFrame, keys: Sequence[str] = (), weight: Column | int = 1
) -> DataFrame:
    """Count the ``starts`` and ``ends`` at each distinct ``event_time``. A weight of -1 retracts a trip."""

    def build_event(time_col: str, starts: Column | int, ends: Column | int) -> Column:
        return F.struct(
            F.col(time_col).alias("event_time"),
            F.lit(starts).alias("starts"),
            F.lit(ends).alias("ends"),
        )

    return (
        trips.select(
            *keys,
            F.inline(
                F.array(build_event(START, weight, 0), build_event(END, 0, weight))
            )
        )
        .where(F.col("event_time").isNotNull())
        .groupBy(*keys, "event_time")
        .agg(F.sum("starts").alias("starts"), F.sum("ends").alias("ends"))
    )


def compute_max_net_starts(trips: DataFrame) -> DataFrame:
    """Compute the dashboard's ``simultaneous_trips``: the monthly maximum of starts minus ends at one timestamp.

    This measures the largest increase, not the number of active trips; use ``compute_monthly_peaks`` for
    that. Expects cleaned trips, so all unknown starts are counted at a single timestamp in 1990-01.
    """
    return (
        count_trip_events(trips)
        .groupBy(format_month("event_time").alias("month"))
        .agg(F.max(_net_starts()).alias("simultaneous_trips"))
    )


def timeline(events: DataFrame, bucket_seconds: int = SECONDS_PER_HOUR) -> DataFrame:
    """Add the number of ``active_trips`` at each event time."""
    totals = add_preceding_totals(
        events,
        {"before": _net_starts()},
        ["event_time"],
        time_bucket("event_time", bucket_seconds),
    )
    return totals.select(
        "event_time",
        "starts",
        "ends",
        (F.col("before") + _net_starts()).alias("active_trips"),
    )


def compute_monthly_peaks(
    events: DataFrame, bucket_seconds: int = SECONDS_PER_HOUR
) -> DataFrame:
    """Compute the peak concurrency over each month's event times, and the earliest time it is reached."""
    return (
        _compute_bucket_peaks(events, (), bucket_seconds)
        .groupBy(format_month("peak_time").alias("month"))
        .agg(
            F.max("peak").alias("simultaneous_trips"),
            _earliest_peak_time("peak", "peak_time").alias("peak_time"),
        )
    )


def compute_monthly_deltas(
    events: DataFrame, bucket_seconds: int = SECONDS_PER_HOUR
) -> DataFrame:
    """Compute each month's ``net`` change, maximum running sum (``rise``) and ``peak_time`` from its own events."""
    return (
        _compute_bucket_peaks(
            events.withColumn("month", format_month("event_time")),
            ["month"],
            bucket_seconds,
        )
        .groupBy("month")
        .agg(
            F.sum("net").alias("net"),
            F.max("peak").alias("rise"),
            _earliest_peak_time("peak", "peak_time").alias("peak_time"),
        )
    )


def compute_peaks_from_deltas(deltas: DataFrame) -> DataFrame:
    """Derive monthly peaks from ``compute_monthly_deltas`` (one row per month) by adding earlier months' net change."""
    opening_count = F.sum("net").over(Window.orderBy("peak_time")) - F.col("net")
    return deltas.select(
        "month",
        (opening_count + F.col("rise")).alias("simultaneous_trips"),
        "peak_time",
    )


def compute_daily_peaks(
    events: DataFrame, keys: Sequence[str], bucket_seconds: int = SECONDS_PER_HOUR
) -> DataFrame:
    """Compute the peak concurrency and the earliest time it is reached, per key and day with an active trip.

    A day with active trips but no start or end events peaks at the midnight that begins it.
    """
    next_event_time = F.lead("first_instant").over(
        Window.partitionBy(*keys).orderBy("slice")
    )
    # Forward-fill a bucket's closing count to every midnight before the next event.
    first_day = F.date_add(F.to_date("peak_time"), 1)
    last_day = F.to_date(F.col("next_instant") - F.expr("INTERVAL 1 MICROSECOND"))
    days_to_fill = F.when(
        (F.col("closing") > 0) & (first_day <= last_day),
        F.sequence(first_day, last_day),
    )
    midnight_counts = F.transform(
        F.coalesce(days_to_fill, F.array()),
        lambda day: F.struct(
            F.col("closing").alias("peak"), day.cast("timestamp_ntz").alias("peak_time")
        ),
    )
    return (
        _compute_bucket_peaks(events, keys, bucket_seconds)
        .withColumn("next_instant", next_event_time)
        .select(
            *keys,
            F.inline(F.array_append(midnight_counts, F.struct("peak", "peak_time")))
        )
        .where(F.col("peak") > 0)
        .groupBy(*keys, F.to_date("peak_time").alias("day"))
        .agg(
            F.max("peak").alias("peak_trips"),
            _earliest_peak_time("peak", "peak_time").alias("peak_time"),
        )
    )


def _compute_bucket_peaks(
    events: DataFrame, keys: Sequence[str], bucket_seconds: int
) -> DataFrame:
    """Compute ``peak``, ``peak_time``, ``first_instant`` and the ``closing`` count per key and time bucket."""
    within_bucket = (
        Window.partitionBy(*keys, "slice")
        .orderBy("event_time")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # This window processes one row per bucket: 8,760 a year with hourly buckets, regardless of trip volume.
    across_buckets = (
        Window.partitionBy(*keys)
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        events.withColumn("slice", time_bucket("event_time", bucket_seconds))
        .withColumn("rise", F.sum(_net_starts()).over(within_bucket))
        .groupBy(*keys, "slice")
        .agg(
            F.sum(_net_starts()).alias("net"),
            F.max("rise").alias("highest_rise"),
            _earliest_peak_time("rise", "event_time").alias("peak_time"),
            F.min("event_time").alias("first_instant"),
        )
        .withColumn("closing", F.sum("net").over(across_buckets))
        .withColumn("peak", F.col("closing") - F.col("net") + F.col("highest_rise"))
    )


def _net_starts() -> Column:
    return F.col("starts") - F.col("ends")


def _earliest_peak_time(count_col: str, time_col: str) -> Column:
    return F.min_by(time_col, F.struct(-F.col(count_col), time_col))
