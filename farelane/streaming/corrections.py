"""Incremental aggregates that handle corrected, resent and late trips by counting only each trip's latest version.

Spark's keyed state turns each micro-batch into a changelog: a new latest version has ``sign`` 1, and the version
it supersedes is retracted with -1. Changes are merged into monthly integer counts, so retractions leave no
rounding error and results are independent of arrival order. A micro-batch reads only the state of its own
trips and the counts of the affected months, regardless of how much history there is.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farelane.functions.times import format_month
from farelane.operators.cleaning import fill_missing_values
from farelane.operators.concurrency import (
    count_trip_events,
    compute_monthly_deltas,
    compute_peaks_from_deltas,
    filter_valid_intervals,
)
from farelane.operators.merging import VERSION_ORDER
from farelane.operators.reports import EXCLUDED_MONTHS, has_known_payment
from farelane.schema import END, START
from farelane.sources.month_table import (
    MonthTable,
    rebalance_by_month,
    count_rows_per_month,
)
from farelane.streaming.epochs import EpochTable
from farelane.streaming.runner import run_available_now
from farelane.streaming.thinning import deduplicate_within_batches

Transform = Callable[[DataFrame], DataFrame]


def track_revenue(
    feed: DataFrame, job_folder: str, excluded_months: Sequence[str] = EXCLUDED_MONTHS
) -> DataFrame:
    """Incrementally update and return trip counts and fare revenue per month and known payment method."""
    group_keys = ("month", "payment_type", "fare")

    def aggregate(changes: DataFrame) -> DataFrame:
        included_changes = changes.where(
            ~F.col("month").isin(list(excluded_months)) & has_known_payment()
        )
        return included_changes.groupBy(*group_keys).agg(F.sum("sign").alias("trips"))

    def summarise(counts: DataFrame) -> DataFrame:
        revenue = F.sum(F.col("fare").cast("double") * F.col("trips"))
        by_payment = counts.where("trips > 0").groupBy("month", "payment_type")
        return by_payment.agg(
            F.sum("trips").alias("trip_count"), revenue.alias("total_revenue")
        )

    return _run_incremental_aggregation(
        build_changelog(fill_missing_values(feed), group_keys),
        group_keys,
        aggregate,
        summarise,
        job_folder,
    )


def track_peak_concurrency(feed: DataFrame, job_folder: str) -> DataFrame:
    """Incrementally update and return the peak number of concurrent trips per month."""

    def aggregate(changes: DataFrame) -> DataFrame:
        return count_trip_events(
            filter_valid_intervals(changes), weight=F.col("sign")
        ).withColumn("month", format_month("event_time"))

    def summarise(counts: DataFrame) -> DataFrame:
        return compute_monthly_deltas(counts.where("starts > 0 OR ends > 0"))

    changes = build_changelog(feed, (START, END))
    return compute_peaks_from_deltas(
        _run_incremental_aggregation(
            changes, ("month", "event_time"), aggregate, summarise, job_folder
        )
    )


def build_changelog(feed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return an update-mode stream of signed changes to the trips' ``columns``. Stale versions emit no changes.

    Each trip's state lists its versions, tagged with the micro-batch timestamp, which Spark preserves when it
    retries a micro-batch. Only the latest version of a trip within each Arrow batch is stored.
    """
    versions = feed.where(F.col("trip_id").isNotNull()).select(
        "trip_id", *VERSION_ORDER, *columns
    )
    previous_versions = F.filter(
        "versions", lambda version: version["now"] != F.col("now")
    )
    signed_versions = [
        F.col(name).withField("sign", F.lit(sign))
        for name, sign in (("latest", 1), ("displaced", -1))
    ]
    return (
        deduplicate_within_batches(versions, "trip_id", VERSION_ORDER)
        .withColumn("now", F.current_timestamp())
        .groupBy("trip_id")
        .agg(
            F.collect_list(F.struct(*VERSION_ORDER, *columns, "now")).alias("versions")
        )
        .withColumn("now", F.current_timestamp())
        .select(
            F.array_max("versions").alias("latest"),
            F.array_max(previous_versions).alias("displaced"),
        )
        .where(~F.col("latest.feed_id").eqNullSafe(F.col("displaced.feed_id")))
        .select(F.inline(F.array(*signed_versions)))
        .where(F.col("sign").isNotNull())
        .select(*columns, "sign")
    )


def _run_incremental_aggregation(
    changes: DataFrame,
    group_keys: Sequence[str],
    aggregate: Transform,
    summarise: Transform,
    job_folder: str,
) -> DataFrame:
    """Run a stream that maintains the ``aggregate`` of all changes by ``group_keys``, and return monthly summaries."""
    spark = changes.sparkSession
    counts_schema = aggregate(changes).schema
    sum_exprs = [
        F.sum(name).alias(name)
        for name in counts_schema.names
        if name not in group_keys
    ]
    counts_table = MonthTable(
        spark,
        f"{job_folder}/tallies",
        StructType([*counts_schema]).add("epoch", "long"),
    ).prepare()
    summary_table = EpochTable(
        spark, f"{job_folder}/figures", summarise(counts_table.read([])).schema
    )

    def process_batch(batch_df: DataFrame, epoch: int) -> None:
        deltas = aggregate(batch_df).persist()
        try:
            months = list(count_rows_per_month(deltas))
            stored_counts = counts_table.read(months)
            # On a retry, skip the months to which this micro-batch has already been applied.
            applied_months = (
                stored_counts.where(F.col("epoch") == epoch).select("month").distinct()
            )
            combined_counts = stored_counts.drop("epoch").unionByName(
                deltas.join(F.broadcast(applied_months), "month", "left_anti")
            )
            counts_table.replace(
                rebalance_by_month(
                    combined_counts.groupBy(*group_keys).agg(
                        *sum_exprs, F.lit(epoch).cast("long").alias("epoch")
                    )
                )
            )
        finally:
            deltas.unpersist()
        unchanged_summaries = summary_table.latest().where(~F.col("month").isin(months))
        summary_table.write(
            epoch,
            unchanged_summaries.unionByName(summarise(counts_table.read(months))).hint(
                "rebalance"
            ),
        )

    run_available_now(
        spark,
        changes.writeStream.outputMode("update").foreachBatch(process_batch),
        job_folder,
    )
    return summary_table.latest()
