"""Impute missing areas, durations and distances in raw trips from other trips, so models don't have to drop them.

The estimates are computed in two scans of a few columns each and then joined to the trips.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelane.functions.geo import has_valid_coordinates
from farelane.functions.numbers import is_positive, log_bucket
from farelane.functions.times import format_month
from farelane.operators.snapshot import Snapshot
from farelane.schema import AREAS, DROPOFF_POINT, PICKUP_POINT, START, UNKNOWN_MONTH
from farelane.sources.month_table import MonthTable, rebalance_by_month
from farelane.sources.scratch import materialize

# Maps each measure to the flag column that indicates whether it was imputed.
IMPUTATION_FLAGS = {"trip_seconds": "seconds_filled", "trip_miles": "miles_filled"}

_POINT_COLUMNS_BY_AREA = dict(zip(AREAS, (PICKUP_POINT, DROPOFF_POINT), strict=True))


def write_imputed_trips(raw_trips: DataFrame, table_path: str) -> MonthTable:
    """Impute areas, then measures, and overwrite the trips' month partitions. Reruns are idempotent."""
    imputed = impute_measures(impute_areas(raw_trips)).withColumn(
        "month", F.coalesce(format_month(START), F.lit(UNKNOWN_MONTH))
    )
    table = MonthTable(raw_trips.sparkSession, table_path, imputed.schema)
    table.replace(rebalance_by_month(imputed))
    return table


def get_most_common_areas(raw_trips: DataFrame) -> DataFrame:
    """Return the most common ``area`` for each point across pickups and dropoffs, breaking ties by lowest area."""
    endpoints = [
        F.struct(
            F.col(latitude).alias("latitude"),
            F.col(longitude).alias("longitude"),
            F.col(area).alias("area"),
        )
        for area, (latitude, longitude) in _POINT_COLUMNS_BY_AREA.items()
    ]
    point_areas = raw_trips.select(F.inline(F.array(*endpoints))).where(
        has_valid_coordinates("latitude", "longitude") & F.col("area").isNotNull()
    )
    most_common_area = F.min_by("area", F.struct(-F.col("count"), "area")).alias("area")
    return (
        point_areas.groupBy(*point_areas.columns)
        .count()
        .groupBy("latitude", "longitude")
        .agg(most_common_area)
    )


def impute_areas(raw_trips: DataFrame) -> DataFrame:
    """Fill null areas with the point's most common area, and add the ``area_filled`` and ``area_conflict`` flags.

    An existing area is never overwritten. It is flagged as a conflict if it differs from the most common one.
    """
    area_lookup = Snapshot.take(get_most_common_areas(raw_trips))
    trips = raw_trips
    imputed_areas = {}
    is_imputed = F.lit(False)
    has_conflict = F.lit(False)
    for area, point in _POINT_COLUMNS_BY_AREA.items():
        trips = area_lookup.named(*point, f"_usual_{area}").attach_to(
            trips, *point, how="left"
        )
        original = F.col(area)
        estimate = F.col(f"_usual_{area}")
        imputed_areas[area] = F.coalesce(original, estimate)
        is_imputed |= original.isNull() & estimate.isNotNull()
        has_conflict |= (original != estimate).eqNullSafe(True)
    flags = {"area_filled": is_imputed, "area_conflict": has_conflict}
    return trips.withColumns(imputed_areas | flags).select(*raw_trips.columns, *flags)


def usual_measures(trips: DataFrame) -> DataFrame:
    """Return each measure's exact median per ordered pair of known areas.

    Only finite, positive values are used. The median is null if there are none.
    """
    measure_structs = [
        F.expr(f"struct('{name}' AS measure, double({name}) AS value)")
        for name in IMPUTATION_FLAGS
    ]
    valid_values = (
        trips.dropna(subset=list(AREAS))
        .select(*AREAS, F.inline(F.array(*measure_structs)))
        .where(is_positive("value"))
    )
    medians = (
        F.avg(F.when(F.col("measure") == name, F.col("value"))).alias(name)
        for name in IMPUTATION_FLAGS
    )
    return (
        _find_middle_values(valid_values, [*AREAS, "measure"])
        .groupBy(*AREAS)
        .agg(*medians)
    )


def impute_measures(trips: DataFrame) -> DataFrame:
    """Replace seconds and miles that aren't finite and positive with the medians from ``usual_measures``.

    Adds the ``IMPUTATION_FLAGS`` columns and casts both measures to double. An invalid value becomes
    null if no median is available.
    """
    median_lookup = Snapshot.take(usual_measures(trips)).named(
        *AREAS, *(f"_usual_{name}" for name in IMPUTATION_FLAGS)
    )
    column_updates = {}
    for name, flag in IMPUTATION_FLAGS.items():
        estimate = F.col(f"_usual_{name}")
        column_updates[name] = F.when(
            is_positive(name), F.col(name).cast("double")
        ).otherwise(estimate)
        column_updates[flag] = ~is_positive(name) & estimate.isNotNull()
    imputed = median_lookup.attach_to(trips, *AREAS, how="left").withColumns(
        column_updates
    )
    return imputed.select(*trips.columns, *IMPUTATION_FLAGS.values())


def _find_middle_values(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each group's middle ``value``, or both middle values if they differ.

    Counts per value bucket identify the buckets that contain the median, and only those are sorted. This
    avoids sending a whole group to one task, even if all of its values are distinct.
    """
    histogram = materialize(
        df.groupBy(*keys, "value").count().withColumn("band", log_bucket("value")),
        "histogram",
    )
    group_window = Window.partitionBy(*keys)
    bucket_size = F.sum("count")
    median_offset = (
        F.sum(bucket_size).over(group_window) / 2
        - F.sum(bucket_size).over(group_window.orderBy("band"))
        + bucket_size
    )
    buckets = histogram.groupBy(*keys, "band").agg(
        bucket_size.alias("size"), median_offset.alias("to_middle")
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy(*keys, "band").orderBy("value")
    )
    return (
        histogram.join(buckets.where("to_middle BETWEEN 0 AND size"), [*keys, "band"])
        .withColumn("through", cumulative_count)
        .where("to_middle BETWEEN through - count AND through")
        .select(*keys, "value")
    )
