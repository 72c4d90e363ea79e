"""Monthly reports on cleaned trips. Each covers either one month or all months in a single pass.

On the stored table, filtering by month enables partition pruning. Every report partially aggregates
before the shuffle, so a busy month, hour or pickup point does not cause skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelane.functions.numbers import is_finite
from farelane.functions.times import day_period, weekday_name
from farelane.schema import PICKUP_POINT, START, UNKNOWN_MONTH

# Reports exclude the sentinel month for unknown start times and the incomplete last month.
EXCLUDED_MONTHS = (UNKNOWN_MONTH, "2024-12")
UNKNOWN_PAYMENT = "Unknown"


def has_known_payment() -> Column:
    """Return a predicate that matches rows whose ``payment_type`` is neither null nor exactly ``Unknown``."""
    return F.col("payment_type") != UNKNOWN_PAYMENT


def get_reportable_trips(
    trips: DataFrame, excluded_months: Sequence[str] = EXCLUDED_MONTHS
) -> DataFrame:
    """Build the base for all reports: drop excluded months and add ``weekday``, ``hour`` and ``day_period``."""
    hour = F.hour(START)
    time_columns = {
        "weekday": weekday_name(START),
        "hour": hour,
        "day_period": day_period(hour),
    }
    return trips.where(~F.col("month").isin(list(excluded_months))).withColumns(
        time_columns
    )


def get_valid_months(base: DataFrame) -> DataFrame:
    """Return the months with reportable trips, numbered from 1. The first is shown by default."""
    months = base.agg(F.sort_array(F.collect_set("month")).alias("months"))
    indexed_months = months.select(F.posexplode("months").alias("place", "month"))
    return indexed_months.select("month", (F.col("place") + 1).alias("month_no"))


def trips_by_weekday(base: DataFrame, month: str | None = None) -> DataFrame:
    """Count trips per day of the week, busiest first."""
    return _count_trips(base, month, "weekday").orderBy(
        "month", F.desc("trip_count"), "weekday"
    )


def trips_by_hour(base: DataFrame, month: str | None = None) -> DataFrame:
    """Count trips per start hour, ordered by hour."""
    return _count_trips(base, month, "hour").orderBy("month", "hour")


def pickup_hotspots(base: DataFrame, month: str | None = None) -> DataFrame:
    """Count trips per pickup point, busiest first. Unknown coordinates form their own groups."""
    return _count_trips(base, month, *PICKUP_POINT).orderBy(
        "month", F.desc("trip_count"), *PICKUP_POINT
    )


def average_fare_by_period(base: DataFrame, month: str | None = None) -> DataFrame:
    """Return the average fare per day period. Fares imputed during cleaning count as 0."""
    avg_fares = (
        _filter_by_month(base, month)
        .groupBy("month", "day_period")
        .agg(F.avg("fare").alias("avg_fare"))
    )
    return avg_fares.orderBy("month", "day_period")


def revenue_by_payment(base: DataFrame, month: str | None = None) -> DataFrame:
    """Sum fares per known payment type, highest revenue first."""
    return (
        _filter_by_month(base, month)
        .where(has_known_payment())
        .groupBy("month", "payment_type")
        .agg(F.sum("fare").alias("total_revenue"))
        .orderBy("month", F.desc("total_revenue"), "payment_type")
    )


def top_pickup_points(
    base: DataFrame, month: str | None = None, places: int = 10
) -> DataFrame:
    """Return the busiest pickup points per day period, each with its share of trips with finite coordinates."""
    keys = ["month", "day_period"]
    counts = _count_trips(
        base.where(is_finite(*PICKUP_POINT)), month, "day_period", *PICKUP_POINT
    )
    # Compute totals separately from the ranking so Spark can push the top-N limit down into each task.
    totals = counts.groupBy(*keys).agg(F.sum("trip_count").alias("all_trips"))
    rank_window = Window.partitionBy(*keys).orderBy(F.desc("trip_count"), *PICKUP_POINT)
    return (
        counts.withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= places)
        .join(totals, keys)
        .select(
            *keys,
            "place",
            *PICKUP_POINT,
            "trip_count",
            (F.col("trip_count") / F.col("all_trips")).alias("share")
        )
    )


def compute_monthly_kpis(trips: DataFrame) -> DataFrame:
    """Compute monthly count, average fare and distance, known-payment revenue and peak hour for cleaned trips."""
    hourly_totals = trips.groupBy("month", F.hour(START).alias("hour")).agg(
        F.count("*").alias("trips"),
        F.sum("fare").alias("fares"),
        F.sum("direct_distance").alias("distance"),
        F.sum(F.when(has_known_payment(), F.col("fare")).otherwise(0.0)).alias(
            "revenue"
        ),
    )
    return hourly_totals.groupBy("month").agg(
        F.sum("trips").alias("trip_count"),
        (F.sum("fares") / F.sum("trips")).alias("avg_fare"),
        (F.sum("distance") / F.sum("trips")).alias("avg_direct_distance"),
        F.sum("revenue").alias("total_revenue"),
        F.min_by("hour", F.struct(-F.col("trips"), "hour")).alias("peak_hour"),
    )


def _filter_by_month(base: DataFrame, month: str | None) -> DataFrame:
    return base if month is None else base.where(F.col("month") == month)


def _count_trips(base: DataFrame, month: str | None, *keys: str) -> DataFrame:
    return (
        _filter_by_month(base, month)
        .groupBy("month", *keys)
        .agg(F.count("*").alias("trip_count"))
    )
