"""Per-taxi analytics: shifts, overlapping trips and empty runs.

Unregistered meters share one id that accounts for a large share of all trips. Because of this skew, nothing
here shuffles all of a taxi's trips to one partition. Trips are pre-aggregated into time intervals where
possible, and the ordered rows of a hot key are split into ranges of equal size.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelane.functions.geo import haversine_km, has_valid_coordinates
from farelane.functions.numbers import zero_if_missing
from farelane.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    interval_to_seconds,
    seconds_to_interval,
    format_month,
    time_bucket,
    to_ordinal_seconds,
)
from farelane.operators.running import add_preceding_max_and_lead
from farelane.schema import DROPOFF_POINT, END, PICKUP_POINT, START, UNKNOWN_AREA

SHIFT_BREAK_SECONDS = 4 * SECONDS_PER_HOUR


def shifts(trips: DataFrame, break_seconds: int = SHIFT_BREAK_SECONDS) -> DataFrame:
    """Sessionize each taxi's trips into shifts, with trip counts and total fares.

    A gap longer than ``break_seconds`` starts a new shift. Trips that start in the same time bucket, which is
    no longer than the break, always belong to the same shift, so they are pre-aggregated before sorting.
    """
    bucket_seconds = max(
        length
        for length in range(1, min(break_seconds, SECONDS_PER_DAY) + 1)
        if SECONDS_PER_DAY % length == 0
    )
    buckets = (
        trips.where(F.col("taxi_id").isNotNull() & (F.col(END) >= F.col(START)))
        .groupBy("taxi_id", time_bucket(START, bucket_seconds))
        .agg(
            F.min(START).alias("start"),
            F.max(END).alias("end"),
            F.count("*").alias("trips"),
            F.sum(zero_if_missing("fare")).alias("fares"),
        )
    )
    taxi_window = Window.partitionBy("taxi_id").orderBy("start")
    gap = F.col("start") - F.max("end").over(
        taxi_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        buckets.withColumn("after_break", gap > seconds_to_interval(break_seconds))
        .withColumn(
            "shift_no",
            F.count_if("after_break").over(
                taxi_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy("taxi_id", "shift_no")
        .agg(
            F.min("start").alias("shift_start"),
            F.max("end").alias("shift_end"),
            F.sum("trips").alias("trip_count"),
            F.sum("fares").alias("total_fare"),
        )
        .drop("shift_no")
    )


def overlapping_trips(trips: DataFrame) -> DataFrame:
    """Return each taxi's trip count, overlapping trip count and busy seconds.

    Avoids a self-join. Trips with the same ``_interval_anchor`` are guaranteed to overlap, so they are
    pre-aggregated into one interval; the busier a taxi, the more of its trips are merged. Ordered by start, an
    unmerged trip overlaps another if it starts before the latest preceding end or ends after the next start.
    """
    intervals = (
        trips.where(F.col("taxi_id").isNotNull() & (F.col(END) > F.col(START)))
        .withColumn("anchor", _interval_anchor())
        .groupBy("taxi_id", "anchor", F.when(F.col("anchor").isNull(), F.col(START)))
        .agg(
            F.count("*").alias("trips"),
            F.min(START).alias("start"),
            F.max(END).alias("end"),
        )
        .select("taxi_id", "trips", "start", "end")
    )
    has_overlap = (
        (F.col("trips") > 1)
        | (F.col("greatest_before") > F.col("start"))
        | (F.col("next") < F.col("end"))
    )
    added_busy_time = F.greatest("end", "greatest_before") - F.greatest(
        "start", "greatest_before"
    )
    return (
        add_preceding_max_and_lead(
            intervals,
            "taxi_id",
            ["start"],
            greatest=F.col("end"),
            following=F.col("start"),
        )
        .groupBy("taxi_id")
        .agg(
            F.sum("trips").alias("trip_count"),
            F.sum(F.when(has_overlap, F.col("trips")).otherwise(0)).alias(
                "overlapping_trips"
            ),
            interval_to_seconds(F.sum(added_busy_time)).alias("busy_seconds"),
        )
    )


def _interval_anchor() -> Column:
    """Return a grid-aligned second strictly inside the trip, or null if there is none.

    The grid step is the largest power of two that fits inside the trip, so trips with similar
    durations and times get the same anchor. A year has 62,000 anchors for 15-minute trips.
    """
    last_interior_second = to_ordinal_seconds(END) - 1
    step = F.pow(
        2, F.floor(F.log2(last_interior_second - to_ordinal_seconds(START)))
    ).cast("long")
    return last_interior_second - last_interior_second % step


def find_shared_taxi_ids(trips: DataFrame) -> DataFrame:
    """Return taxi ids shared by many cabs: those with fewer than half their trips for their top company of the month.

    A cab drives for one company at a time, whereas unregistered meters can belong to any company.
    """
    valid_trips = trips.dropna(subset=["taxi_id", "company", START])
    company_counts = valid_trips.groupBy(
        "taxi_id", format_month(START).alias("month"), "company"
    ).count()
    monthly_counts = company_counts.groupBy("taxi_id", "month").agg(
        F.max("count").alias("main"), F.sum("count").alias("trips")
    )
    return (
        monthly_counts.groupBy("taxi_id")
        .agg(F.expr("2 * sum(main) < sum(trips) AS shared"))
        .where("shared")
        .drop("shared")
    )


def empty_runs(trips: DataFrame, break_seconds: int = SHIFT_BREAK_SECONDS) -> DataFrame:
    """Return the empty run count and the average wait and distance to the next pickup per dropoff area.

    Ids from ``find_shared_taxi_ids`` are excluded. Trips are deduplicated and ordered by start, end, area and
    coordinates. An empty run goes from the latest dropoff among the taxi's earlier trips to a pickup, unless
    the gap is negative or longer than ``break_seconds``. Distances are great-circle distances.
    """
    area_col = "dropoff_community_area"
    coordinates = [
        F.when(has_valid_coordinates(*point), F.col(name)).alias(name)
        for point in (PICKUP_POINT, DROPOFF_POINT)
        for name in point
    ]
    distinct_trips = (
        trips.where(F.col("taxi_id").isNotNull() & (F.col(END) >= F.col(START)))
        .select("taxi_id", START, END, area_col, *coordinates)
        .fillna(UNKNOWN_AREA, area_col)
        .distinct()
    )
    sort_cols = (START, END, area_col, *PICKUP_POINT, *DROPOFF_POINT)
    last_dropoff = F.col("greatest_before")
    wait_time = F.col(START) - last_dropoff[END]
    distance = haversine_km(
        *(last_dropoff[name] for name in DROPOFF_POINT), *PICKUP_POINT
    )
    run_totals = (
        add_preceding_max_and_lead(
            distinct_trips,
            "taxi_id",
            sort_cols,
            greatest=F.struct(END, area_col, *DROPOFF_POINT),
            following=F.col(START),
        )
        .where(
            wait_time.between(
                seconds_to_interval(0), seconds_to_interval(break_seconds)
            )
        )
        .groupBy("taxi_id", last_dropoff[area_col].alias(area_col))
        .agg(
            F.count("*").alias("runs"),
            F.sum(interval_to_seconds(wait_time)).alias("seconds"),
            F.count(distance).alias("located"),
            F.sum(distance).alias("km"),
        )
    )
    # Exclude shared ids only after aggregating to one row per id and area, so the join has no hot key.
    return (
        run_totals.join(find_shared_taxi_ids(trips), "taxi_id", "left_anti")
        .groupBy(area_col)
        .agg(
            F.sum("runs").alias("run_count"),
            (F.sum("seconds") / F.sum("runs")).alias("avg_wait_seconds"),
            F.try_divide(F.sum("km"), F.sum("located")).alias("avg_empty_km"),
        )
    )
