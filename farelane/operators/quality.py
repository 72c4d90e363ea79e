"""Data quality checks that find missing, duplicate and inconsistent raw trip data before cleaning masks it."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from farelane.functions.geo import parse_signed_point
from farelane.functions.numbers import is_finite, null_unless_finite, zero_if_missing
from farelane.functions.times import SECONDS_PER_HOUR, seconds_to_interval, format_month
from farelane.schema import CHARGES, END, START, TRIP_COLUMNS, UNKNOWN_MONTH
from farelane.sources.literals import create_literal_df

MAX_CLOCK_DIFFERENCE_SECONDS = 900
MAX_SPEED_MPH = 100
MAX_TOTAL_DIFFERENCE = 0.015
SAME_COORDINATE_DEGREES = 0.0001

VALIDATION_RULES = (
    "ends_before_start",
    "duration_mismatch",
    "too_fast",
    "negative_amount",
    "total_mismatch",
)


def profile_columns(df: DataFrame) -> DataFrame:
    """Count nulls, exact distinct values and zeros (numeric columns only) for each column in a single scan.

    Each cell is unpivoted to a row with one value column per data type, so values are compared without
    casting to string. Partial aggregation combines frequent values before the shuffle.
    """
    data_types = list(dict.fromkeys(field.dataType for field in df.schema))
    slots = {f"slot_{index}": data_type for index, data_type in enumerate(data_types)}
    typed_nulls = {
        slot: F.lit(None).cast(data_type).alias(slot)
        for slot, data_type in slots.items()
    }
    cell_structs = [
        F.struct(
            F.lit(index).alias("place"),
            *(
                (
                    df[field.name].alias(slot)
                    if slots[slot] == field.dataType
                    else typed_nulls[slot]
                )
                for slot in slots
            ),
        )
        for index, field in enumerate(df.schema)
    ]
    is_null, is_zero = F.lit(True), F.lit(False)
    for slot, data_type in slots.items():
        is_null &= F.col(slot).isNull()
        if isinstance(data_type, NumericType):
            is_zero |= F.col(slot) == 0
    column_stats = (
        df.select(F.inline(F.array(*cell_structs)))
        .groupBy("place", *slots)
        .count()
        .groupBy("place")
        .agg(
            F.sum("count").alias("cells"),
            F.sum(F.when(is_null, F.col("count"))).alias("null_count"),
            F.count_if(~is_null).alias("distinct_count"),
            F.sum(F.when(is_zero, F.col("count"))).alias("zeros"),
        )
    )
    column_metadata = create_literal_df(
        df.sparkSession,
        [
            (index, field.name, isinstance(field.dataType, NumericType))
            for index, field in enumerate(df.schema)
        ],
        "place int, column_name string, numeric boolean",
    )
    return (
        column_metadata.join(column_stats, "place", "left")
        .fillna(0)
        .select(
            "column_name",
            "null_count",
            F.try_divide("null_count", "cells").alias("null_share"),
            "distinct_count",
            F.when(F.col("numeric"), F.col("zeros")).alias("zero_count"),
        )
    )


def check_month_completeness(trips: DataFrame) -> DataFrame:
    """Return the trip count, days with trips and longest gap for each month from the first trip start to the last."""
    monthly_stats = (
        trips.where(F.col(START).isNotNull())
        .withColumn("day_bit", F.expr(f"shiftleft(1, day({START}) - 1)"))
        .groupBy(F.trunc(F.to_date(START), "month").alias("seen"))
        .agg(F.count("*").alias("trips"), F.bit_or("day_bit").alias("day_bits"))
        .where(format_month("seen") != UNKNOWN_MONTH)
    )
    # Fill in the empty months after each month with trips. The unpartitioned window has only one row per month.
    fill_until = F.coalesce(
        F.add_months(F.lead("seen").over(Window.orderBy("seen")), -1), "seen"
    )
    calendar = monthly_stats.withColumn("until", fill_until).withColumn(
        "first_day",
        F.explode(
            F.sequence(
                F.col("seen").cast("timestamp_ntz"), "until", F.expr("INTERVAL 1 MONTH")
            )
        ),
    )
    has_trips = F.to_date("first_day") == F.col("seen")
    day_bitmask = F.when(has_trips, F.col("day_bits")).otherwise(0)
    days_in_month = F.day(F.last_day("first_day"))
    gaps = F.split(F.lpad(F.bin(day_bitmask), days_in_month, "0"), "1")
    return calendar.select(
        format_month("first_day").alias("month"),
        F.when(has_trips, F.col("trips")).otherwise(0).alias("trip_count"),
        days_in_month.alias("days_in_month"),
        F.bit_count(day_bitmask).alias("days_with_trips"),
        F.length(F.array_max(gaps)).alias("longest_gap_days"),
        (F.bit_count(day_bitmask) == days_in_month).alias("complete"),
    )


def repeated_trips(trips: DataFrame) -> DataFrame:
    """Return duplicated trip IDs with their row count, distinct version and month counts, and overcounted fare.

    Versions are identified by a 128-bit digest, so only the ID, month, fare and digest are shuffled. Both
    aggregations run partially before their shuffle, so a heavily duplicated ID does not cause skew.
    """
    # xxhash64 ignores nulls, so include a null indicator for each column.
    hash_inputs = [*TRIP_COLUMNS, *map(F.isnull, TRIP_COLUMNS)]
    digest = [
        F.xxhash64(F.lit(seed), *hash_inputs).alias(f"digest_{seed}")
        for seed in range(2)
    ]
    versions = (
        trips.where(F.col("trip_id").isNotNull())
        .groupBy(
            "trip_id",
            _month_or_unknown().alias("month"),
            zero_if_missing("fare").alias("fare"),
            *digest,
        )
        .agg(F.count("*").alias("copies"))
    )
    is_pos_inf = F.col("fare") == float("inf")
    max_fare = F.max("fare")
    fare_sum = F.sum(F.when(~is_pos_inf, F.col("fare") * F.col("copies")).otherwise(0))
    # Subtracting an infinite maximum fare from the sum would give NaN.
    surplus_fare = (
        F.when(F.sum(F.when(is_pos_inf, F.col("copies"))) == 1, fare_sum)
        .when(F.abs(max_fare) == float("inf"), max_fare)
        .otherwise(fare_sum - max_fare)
    )
    return (
        versions.groupBy("trip_id")
        .agg(
            F.sum("copies").alias("row_count"),
            F.count("*").alias("version_count"),
            F.size(F.collect_set("month")).cast("long").alias("month_count"),
            surplus_fare.alias("surplus_fare"),
        )
        .where(F.col("row_count") > 1)
    )


def find_implausible_trips(trips: DataFrame) -> DataFrame:
    """Return trips that violate any of ``VALIDATION_RULES``, with their ``month`` and one flag per rule.

    A rule is not violated when it has no finite value to compare.
    """
    seconds = F.col("trip_seconds")
    charges = [F.coalesce(null_unless_finite(name), F.lit(0.0)) for name in CHARGES]
    total = null_unless_finite("trip_total")
    violations = (
        F.col(END) < F.col(START),
        F.abs(F.col(END) - F.col(START) - seconds_to_interval(seconds))
        > seconds_to_interval(MAX_CLOCK_DIFFERENCE_SECONDS),
        (seconds > 0)
        & (
            seconds
            < null_unless_finite("trip_miles") * (SECONDS_PER_HOUR / MAX_SPEED_MPH)
        ),
        F.least(*charges, total) < 0,
        F.abs(total - sum(charges)) > MAX_TOTAL_DIFFERENCE,
    )
    flags = {
        rule: condition.eqNullSafe(True)
        for rule, condition in zip(VALIDATION_RULES, violations, strict=True)
    }
    return trips.withColumns({**flags, "month": _month_or_unknown()}).where(
        F.greatest(*VALIDATION_RULES)
    )


def quarantine_implausible(trips: DataFrame, table_path: str) -> DataFrame:
    """Write the result of ``find_implausible_trips``, with all columns, to a new Parquet table and return it."""
    invalid_trips = find_implausible_trips(trips)
    invalid_trips.hint("rebalance").write.parquet(table_path)
    return trips.sparkSession.read.schema(invalid_trips.schema).parquet(table_path)


def validate_location_texts(trips: DataFrame) -> DataFrame:
    """Compare pickup and dropoff location strings with their coordinates and count them by match status.

    Rows are aggregated by string and coordinates first, so each distinct combination is parsed only once.
    """
    location_structs = [
        F.struct(
            F.lit(side).alias("side"),
            F.col(f"{side}_centroid_location").alias("text"),
            F.col(f"{side}_centroid_longitude").alias("longitude"),
            F.col(f"{side}_centroid_latitude").alias("latitude"),
        )
        for side in ("pickup", "dropoff")
    ]

    def all_close(*pairs: tuple[Column, Column]) -> Column:
        return (
            F.greatest(*(F.abs(left - right) for left, right in pairs))
            < SAME_COORDINATE_DEGREES
        )

    x, y, longitude, latitude = map(F.col, ("x", "y", "longitude", "latitude"))
    status = (
        F.when(F.col("text").isNull(), "no_text")
        .when(x.isNull(), "unreadable")
        .when(~is_finite("longitude", "latitude"), "no_coordinates")
        .when(all_close((x, longitude), (y, latitude)), "match")
        .when(all_close((x, latitude), (y, longitude)), "swapped")
        .when(
            all_close((F.abs(x), F.abs(longitude)), (F.abs(y), F.abs(latitude))),
            "sign_flipped",
        )
        .otherwise("mismatch")
    )
    return (
        trips.select(F.inline(F.array(*location_structs)))
        .groupBy("side", "text", "longitude", "latitude")
        .count()
        .withColumns(dict(zip(("x", "y"), parse_signed_point("text"), strict=True)))
        .groupBy("side", status.alias("status"))
        .agg(
            F.sum("count").alias("trip_count"),
            F.count_distinct("text").alias("text_count"),
        )
    )


def _month_or_unknown() -> Column:
    return F.coalesce(format_month(START), F.lit(UNKNOWN_MONTH))
