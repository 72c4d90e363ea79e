"""Origin-destination analytics: flows between areas, hourly taxi balance and the most frequent routes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelane.functions.geo import KM_PER_MILE
from farelane.functions.numbers import is_finite, is_positive
from farelane.schema import AREAS, DROPOFF_POINT, END, PICKUP_POINT, START


def aggregate_area_flows(trips: DataFrame) -> DataFrame:
    """Return the count, mean fare, median duration and detour ratio of cleaned trips per pickup-dropoff area pair.

    The detour ratio is the distance driven divided by the direct distance. The exact median is computed from
    a histogram of whole seconds, so even the busiest pair sorts only its distinct durations, not all its trips.
    """
    has_distances = is_positive("trip_miles", "direct_distance")
    histogram = trips.groupBy(
        *AREAS, F.greatest("trip_seconds", F.lit(0)).alias("seconds")
    ).agg(
        F.count("*").alias("trips"),
        F.sum("fare").alias("fares"),
        F.sum(F.when(has_distances, F.col("trip_miles"))).alias("miles"),
        F.sum(F.when(has_distances, F.col("direct_distance"))).alias("direct_km"),
    )
    pair_window = Window.partitionBy(*AREAS).orderBy("seconds")
    timed_count = F.when(F.col("seconds") > 0, F.col("trips"))
    cumulative_count = F.sum(timed_count).over(
        pair_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    median_rank = (
        F.sum(timed_count).over(
            pair_window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
        )
        / 2
    )
    return (
        histogram.withColumn(
            "middle",
            F.when(
                median_rank.between(cumulative_count - timed_count, cumulative_count),
                F.col("seconds"),
            ),
        )
        .groupBy(*AREAS)
        .agg(
            F.sum("trips").alias("trip_count"),
            (F.sum("fares") / F.sum("trips")).alias("avg_fare"),
            F.avg("middle").alias("median_seconds"),
            (F.sum("miles") * KM_PER_MILE / F.sum("direct_km")).alias("detour_ratio"),
        )
    )


def compute_hourly_balance(trips: DataFrame) -> DataFrame:
    """Return pickups, dropoffs and ``surplus`` (dropoffs minus pickups) of cleaned trips per area and hour of day.

    A negative surplus is offset by taxis arriving empty. Trips whose end is null or before
    their start are excluded, so that the surpluses sum to zero.
    """
    events = [
        F.struct(
            F.col(area_col).alias("community_area"),
            F.hour(time_col).alias("hour"),
            F.lit(change).alias("change"),
        )
        for area_col, time_col, change in zip(AREAS, (START, END), (-1, 1), strict=True)
    ]
    change = F.col("change")
    return (
        trips.where(F.col(END) >= F.col(START))
        .select(F.inline(F.array(*events)))
        .groupBy("community_area", "hour")
        .agg(
            F.count_if(change < 0).alias("pickups"),
            F.count_if(change > 0).alias("dropoffs"),
        )
        .withColumn("surplus", F.col("dropoffs") - F.col("pickups"))
    )


def find_frequent_routes(trips: DataFrame, places: int = 50) -> DataFrame:
    """Return the top ``places`` point-to-point routes by trip count, plus the total number of trips with coordinates.

    Points are tract centroids, so routes repeat heavily and an exact count with partial aggregation
    costs no more than a sketch would. Ranking uses a top-k instead of a full sort.
    """
    route_cols = (*PICKUP_POINT, *DROPOFF_POINT)
    route_counts = (
        trips.where(is_finite(*route_cols))
        .groupBy(*route_cols)
        .agg(F.count("*").alias("trip_estimate"))
    )
    sort_order = [F.desc("trip_estimate"), *route_cols]
    return (
        route_counts.orderBy(*sort_order)
        .limit(places)
        .select(
            F.row_number().over(Window.orderBy(*sort_order)).alias("place"),
            *route_cols,
            "trip_estimate",
            route_counts.agg(F.sum("trip_estimate")).scalar().alias("located_trips"),
        )
    )
