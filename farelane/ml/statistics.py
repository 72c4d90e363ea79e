"""Summary statistics and correlations for the numeric features of usable trips, each from a single aggregation."""

from itertools import combinations, combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelane.functions.numbers import deviation, has_distinct_values
from farelane.ml.features import (
    CALENDAR_FEATURES,
    LABEL,
    NUMERIC_FEATURES,
    REDUNDANT_FEATURES,
    add_features,
    filter_usable_trips,
)


def summarize_feature_scales(trips_df: DataFrame) -> DataFrame:
    """Return each numeric feature's standard deviation, and its mean, minimum and maximum divided by that value."""
    feature_stats = [
        F.struct(
            F.lit(name).alias("feature"),
            F.count("*").alias("row_count"),
            deviation(name).alias("std"),
            F.avg(name).alias("scaled_mean"),
            F.min(name).alias("scaled_min"),
            F.max(name).alias("scaled_max"),
        )
        for name in NUMERIC_FEATURES
    ]
    scaled = {
        name: F.zeroifnull(F.try_divide(name, "std"))
        for name in ("scaled_mean", "scaled_min", "scaled_max")
    }
    summary_df = add_features(filter_usable_trips(trips_df)).agg(
        F.array(*feature_stats).alias("features")
    )
    return (
        summary_df.select(F.inline("features"))
        .where("row_count > 0")
        .withColumns(scaled)
    )


def compute_feature_correlations(trips_df: DataFrame) -> DataFrame:
    """Compute pairwise Pearson correlations of the numeric features and trip total, null if either is constant.

    Features that are unit conversions reuse their source feature's correlations, which reduces the
    aggregates updated per row from 55 to 28.
    """
    variables = (*NUMERIC_FEATURES, *CALENDAR_FEATURES, LABEL)
    base_variables = sorted(set(variables) - set(REDUNDANT_FEATURES))
    covariances = [
        (
            F.when(has_distinct_values(a), F.var_pop(a))
            if a == b
            else F.covar_pop(a, b)
        ).alias(f"{a}__{b}")
        for a, b in combinations_with_replacement(base_variables, 2)
    ]

    def get_covariance(*pair: str) -> Column:
        return F.col(
            "__".join(sorted(REDUNDANT_FEATURES.get(name, name) for name in pair))
        )

    stack_values = [
        value
        for a, b in combinations(variables, 2)
        for value in (
            F.lit(a),
            F.lit(b),
            get_covariance(a, b),
            get_covariance(a, a),
            get_covariance(b, b),
        )
    ]
    columns = ("feature_a", "feature_b", "covariance", "variance_a", "variance_b")
    correlation = F.try_divide(
        "covariance", F.sqrt(F.col("variance_a") * F.col("variance_b"))
    )
    return (
        add_features(filter_usable_trips(trips_df))
        .agg(*covariances)
        .select(
            F.stack(F.lit(len(stack_values) // len(columns)), *stack_values).alias(
                *columns
            )
        )
        .select("feature_a", "feature_b", correlation.alias("correlation"))
    )
