"""Estimate each area's plausible speed range by iterative outlier removal (sigma clipping)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelane.functions.numbers import is_positive
from farelane.functions.times import SECONDS_PER_HOUR
from farelane.operators.snapshot import Snapshot
from farelane.schema import UNKNOWN_AREA

AREA = "pickup_community_area"


def sigma_clip_speeds(
    trips: DataFrame, num_stddevs: float = 3.0, max_passes: int = 20
) -> DataFrame:
    """Return trip counts and speed statistics per pickup area after clipping at ``num_stddevs`` from the mean.

    Each pass removes all current outliers and recomputes the statistics; ``rounds`` counts the passes
    that removed any. The retained speeds always form an interval, so each area's state fits in one row.
    Each pass is a single aggregation over the cached distinct speeds of the areas that have not converged.
    """
    speed_counts = (
        trips.where(is_positive("trip_seconds", "trip_miles"))
        .fillna(UNKNOWN_AREA, AREA)
        .groupBy(
            AREA,
            (
                F.col("trip_miles").cast("double")
                * SECONDS_PER_HOUR
                / F.col("trip_seconds")
            ).alias("speed"),
        )
        .count()
        .persist()
    )
    try:
        # Centre speeds on the approximate median to avoid catastrophic cancellation in the variance.
        state = Snapshot.take(
            speed_counts.groupBy(AREA).agg(
                F.sum("count").alias("trip_count"),
                F.percentile_approx("speed", 0.5, 100).alias("pivot"),
                F.lit(-1).alias("rounds"),
                F.min("speed").alias("low"),
                F.max("speed").alias("high"),
                F.lit(True).alias("changing"),
            )
        )
        agg_exprs = _next_clipping_state(num_stddevs)
        for _ in range(max_passes + 1):
            inliers = (
                state.where(F.col("changing"))
                .attach_to(speed_counts, AREA)
                .where("speed BETWEEN low AND high")
            )
            updates = inliers.groupBy(AREA).agg(*agg_exprs)
            state = Snapshot.take(
                updates.unionByName(
                    state.rows.where("NOT changing"), allowMissingColumns=True
                )
            )
            if state.rows.where("changing").isEmpty():
                break
    finally:
        speed_counts.unpersist()
    return state.rows.select(
        AREA,
        "trip_count",
        "kept_trips",
        "rounds",
        "mean_speed",
        "min_speed",
        "max_speed",
    )


def _next_clipping_state(num_stddevs: float) -> list[Column]:
    """Build the aggregates for an area's next state: inlier statistics and the speed bounds for the next pass."""
    trip_count = F.sum("count")
    offset = F.col("speed") - F.col("pivot")
    sum_offsets = F.sum(F.col("count") * offset)
    sum_squares = F.sum(F.col("count") * offset**2)
    mean = F.first("pivot") + sum_offsets / trip_count
    threshold = num_stddevs * F.sqrt(
        F.try_divide(F.abs(sum_squares - sum_offsets**2 / trip_count), trip_count - 1)
    )
    min_speed = F.min("speed")
    max_speed = F.max("speed")
    low = F.greatest(min_speed, mean - threshold)
    high = F.least(max_speed, mean + threshold)
    return [
        F.first("trip_count").alias("trip_count"),
        F.first("pivot").alias("pivot"),
        (F.first("rounds") + 1).alias("rounds"),
        low.alias("low"),
        high.alias("high"),
        ((min_speed < max_speed) & ((min_speed < low) | (high < max_speed))).alias(
            "changing"
        ),
        trip_count.alias("kept_trips"),
        mean.alias("mean_speed"),
        min_speed.alias("min_speed"),
        max_speed.alias("max_speed"),
    ]
