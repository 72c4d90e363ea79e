"""Measure data drift between each feed batch and a model's training data, to decide when to retrain.

Both tables are scanned once and aggregated to exact value counts. Both distance metrics only need to be evaluated
at the values present in a batch, so the historical counts are never replicated per batch.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelane.functions.numbers import log_bucket
from farelane.ml.features import (
    CALENDAR_FEATURES,
    CATEGORIES,
    LABEL,
    add_features,
    filter_usable_trips,
)
from farelane.operators.running import add_preceding_totals
from farelane.operators.snapshot import Snapshot
from farelane.sources.scratch import materialize

ORDERED_FEATURES = ("trip_seconds", "trip_miles", LABEL)
UNORDERED_FEATURES = (*CATEGORIES, *CALENDAR_FEATURES)


def compute_input_drift(history: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the ``distance`` between usable trips in a cleaned feed and the history, per ``batch_no`` and ``feature``.

    Numeric features use the Kolmogorov-Smirnov statistic: the largest gap between the two CDFs. Categorical features
    use total variation distance: the share of trips whose value would have to change. Both range from 0 (identical
    distributions) to 1, and are null if the history has no usable trips.
    """
    # Treat the history as a batch with a null batch_no.
    combined = _cells(history.withColumn("batch_no", F.lit(None).cast("int"))).union(
        _cells(feed.dropna(subset="batch_no"))
    )
    counts = materialize(
        combined.groupBy(*combined.columns).agg(F.count("*").alias("trips")),
        "value-counts",
    )
    history_sum = F.zeroifnull(
        F.sum(F.when(F.col("batch_no").isNull(), F.col("trips")))
    )
    history_counts = counts.groupBy("feature", "number", "label").agg(
        history_sum.alias("history_trips")
    )
    batch_counts = counts.dropna(subset="batch_no")

    is_target = F.col("feature") == LABEL
    history_rows = (
        F.lit(counts.where(is_target).agg(history_sum).first()[0])
        .cast("long")
        .alias("history_rows")
    )
    sizes = Snapshot.take(
        batch_counts.where(is_target)
        .groupBy("batch_no")
        .agg(history_rows, F.expr("sum(trips) batch_rows"))
    )

    def aggregate_distance(joined: DataFrame, distance: Column) -> DataFrame:
        by_feature = sizes.attach_to(joined, "batch_no").groupBy(
            "batch_no", "feature", "history_rows", "batch_rows"
        )
        return by_feature.agg(distance.alias("distance"))

    # A batch's CDF is flat between its values, so the largest gap occurs at one of them or just below it.
    gap_below = _share_difference(F.col("below"), F.col("history_below"))
    gap_at_value = _share_difference(
        F.expr("below + trips"), F.expr("history_below + history_trips")
    )
    numeric = _add_cumulative_below(batch_counts, "trips", "below", "batch_no").join(
        _add_cumulative_below(history_counts, "history_trips", "history_below"),
        ["feature", "number"],
    )
    # Share increases and decreases balance out, so sum only the increases, which can only occur at the batch's values.
    share_increased = _share_difference(F.col("trips"), F.col("history_trips")) > 0
    total_variation = _share_difference(
        *(
            F.sum(F.when(share_increased, F.col(name)).otherwise(0))
            for name in ("trips", "history_trips")
        )
    )
    categorical = batch_counts.join(history_counts, ["feature", "label"])
    return aggregate_distance(
        numeric, F.max(F.greatest(F.abs(gap_below), F.abs(gap_at_value)))
    ).union(aggregate_distance(categorical, total_variation))


def _cells(trips: DataFrame) -> DataFrame:
    """Unpivot to one row per usable trip and feature, with numeric values in ``number`` and categories in ``label``."""
    exprs = [f"('{name}', double({name}), string(NULL))" for name in ORDERED_FEATURES]
    exprs += [
        f"('{name}', double(NULL), string({name}))" for name in UNORDERED_FEATURES
    ]
    structs = (
        F.expr(expr).cast("struct<feature: string, number: double, label: string>")
        for expr in exprs
    )
    return add_features(filter_usable_trips(trips)).select(
        "batch_no", F.inline(F.array(*structs))
    )


def _add_cumulative_below(
    counts: DataFrame, count_col: str, output_col: str, *keys: str
) -> DataFrame:
    """Return the numeric value counts, with the cumulative count of all lower values in ``output_col``.

    Each feature's running sum is distributed across many tasks.
    """
    numeric = counts.dropna(subset="number")
    return add_preceding_totals(
        numeric,
        {output_col: F.col(count_col)},
        ["number"],
        log_bucket("number"),
        [*keys, "feature"],
    )


def _share_difference(batch_count: Column, history_count: Column) -> Column:
    """Return ``batch_count`` as a share of its batch minus ``history_count`` as a share of the history."""
    return batch_count / F.col("batch_rows") - F.try_divide(
        history_count, F.col("history_rows")
    )
