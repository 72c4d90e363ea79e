"""Training data filters, derived features and the train/test split for cleaned trips."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelane.functions.numbers import is_positive
from farelane.functions.times import SECONDS_PER_HOUR
from farelane.schema import START

LABEL = "trip_total"

# Feature columns, in vector order.
NUMERIC_FEATURES = (
    "trip_seconds",
    "trip_miles",
    "direct_distance",
    "distance_per_second",
    "minutes",
    "hours",
    "speed_mph",
)
CATEGORIES = ("payment_type", "company")
CALENDAR_FEATURES = ("hour_of_day", "is_weekend")

# Features that are only unit conversions, mapped to their source feature.
REDUNDANT_FEATURES = {
    "minutes": "trip_seconds",
    "hours": "trip_seconds",
    "speed_mph": "distance_per_second",
}
INDEPENDENT_FEATURES = tuple(
    name for name in NUMERIC_FEATURES if name not in REDUNDANT_FEATURES
)

# In the taxi industry the weekend is Friday and Saturday. Spark's dayofweek starts at Sunday = 1.
WEEKEND_DAYS = (6, 7)


def add_features(
    trips_df: DataFrame, weekend_days: tuple[int, ...] = WEEKEND_DAYS
) -> DataFrame:
    """Add duration, speed and calendar features, and cast seconds and miles to double.

    For zero-duration trips, ``distance_per_second`` is null and ``speed_mph`` is 0.
    """
    seconds = F.col("trip_seconds").cast("double")
    miles = F.col("trip_miles").cast("double")
    return trips_df.withColumns(
        {
            "trip_seconds": seconds,
            "trip_miles": miles,
            "distance_per_second": F.try_divide(miles, seconds),
            "minutes": seconds / 60,
            "hours": seconds / SECONDS_PER_HOUR,
            "speed_mph": F.zeroifnull(F.try_divide(miles * SECONDS_PER_HOUR, seconds)),
            "hour_of_day": F.hour(START),
            "is_weekend": F.dayofweek(START).isin(*weekend_days).cast("int"),
        }
    )


def has_categories() -> Column:
    """Return true when payment type and company are both non-null. Never null."""
    payment_type, company = map(F.col, CATEGORIES)
    return payment_type.isNotNull() & company.isNotNull()


def has_valid_measures() -> Column:
    """Return true when seconds and miles are finite and positive, as required for prediction. Never null."""
    return is_positive("trip_seconds", "trip_miles")


def filter_usable_trips(trips_df: DataFrame) -> DataFrame:
    """Keep the trips usable for training: those with both categories and positive seconds, miles and total."""
    return trips_df.where(has_categories() & has_valid_measures() & is_positive(LABEL))


def compute_row_funnel(trips_df: DataFrame) -> DataFrame:
    """Count usable and rejected trips per month, attributing each rejection to the first check it fails."""
    checks = {
        "no_category": has_categories(),
        "bad_seconds": is_positive("trip_seconds"),
        "bad_miles": is_positive("trip_miles"),
        "bad_total": is_positive(LABEL),
    }
    counts, passed = [], F.lit(True)
    for reason, condition in checks.items():
        counts.append(F.count_if(passed & ~condition).alias(reason))
        passed &= condition
    return trips_df.groupBy("month").agg(
        F.count("*").alias("total_rows"), *counts, F.count_if(passed).alias("kept_rows")
    )


def is_in_training_split(train_buckets: int = 8) -> Column:
    """Return true if the trip id hashes into the first ``train_buckets`` of 10 buckets, giving a deterministic split."""
    digest = F.md5(F.coalesce("trip_id", F.lit("")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") % 10 < train_buckets


def add_train_test_split(trips_df: DataFrame) -> DataFrame:
    """Add ``side``, either ``train`` or ``test``. Rows with the same trip id are always in the same split."""
    return trips_df.withColumn(
        "side", F.when(is_in_training_split(), "train").otherwise("test")
    )
