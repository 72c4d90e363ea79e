"""Data for the monthly dashboard: exported result files, panels and the summary table."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.functions.times import month_label
from farelane.operators.concurrency import compute_max_net_starts
from farelane.operators.predictions import revenue_by_model_and_month
from farelane.operators.reports import (
    EXCLUDED_MONTHS,
    has_known_payment,
    get_reportable_trips,
)
from farelane.schema import PICKUP_POINT
from farelane.sources.literals import create_literal_df
from farelane.sources.month_table import MonthTable, rebalance_by_month
from farelane.sources.result_csv import export_result_csv, read_result_csv

SIMULTANEOUS_SCHEMA = "month string, simultaneous_trips bigint"
PREDICTED_REVENUE_SCHEMA = (
    "model_name string, month string, trip_total double, prediction double"
)
PANELS_SCHEMA = "month string, panel string, label string, latitude float, longitude float, value double"
SUMMARY_SCHEMA = (
    "month string, weekday string, hour int, payment_type string, trip_count bigint, total_fare double, "
    "batches array<int>"
)

_SUMMARY_KEY = ("month", "weekday", "hour", "payment_type")


def export_simultaneous_trips(trips: DataFrame, folder: str) -> DataFrame:
    """Export ``compute_max_net_starts`` of cleaned trips as a single CSV file, one row per month, largest first."""
    monthly_df = (
        compute_max_net_starts(trips)
        .repartition(1)
        .sortWithinPartitions(F.desc("simultaneous_trips"), "month")
    )
    return export_result_csv(monthly_df, folder)


def export_predicted_revenue(predictions: DataFrame, folder: str) -> DataFrame:
    """Export the actual and predicted revenue per model and month as CSV."""
    return export_result_csv(
        revenue_by_model_and_month(predictions).drop("trip_count"), folder
    )


def look_up_simultaneous_trips(
    monthly_df: DataFrame, months: Iterable[str]
) -> DataFrame:
    """Look up ``simultaneous_trips`` for each requested month. Missing months get 0, with ``found`` set to false."""
    requested_df = create_literal_df(
        monthly_df.sparkSession, [(month,) for month in months], "month string"
    )
    found = F.col("simultaneous_trips").isNotNull()
    return (
        requested_df.join(monthly_df, "month", "left")
        .withColumn("found", found)
        .fillna(0, "simultaneous_trips")
    )


def get_revenue_chart_data(
    revenue_df: DataFrame, month: str | None = None
) -> DataFrame:
    """Unpivot actual and predicted revenue into one labelled row per chart bar, optionally for a single month."""
    filtered_df = (
        revenue_df if month is None else revenue_df.where(F.col("month") == month)
    )
    labelled_df = filtered_df.withColumn("month_label", month_label("month"))
    return labelled_df.unpivot(
        ["model_name", "month", "month_label"],
        ["trip_total", "prediction"],
        "type",
        "revenue",
    )


@dataclass(frozen=True)
class Dashboard:
    """Serves panel data for a selected month from the trips table and the two exported result files."""

    trips: MonthTable
    simultaneous_csv: str
    predicted_revenue_csv: str
    excluded_months: Sequence[str] = EXCLUDED_MONTHS

    def months(self) -> Iterator[str]:
        """Yield the selectable months in ascending order, reading at most one row per month."""
        for month in self.trips.months():
            if (
                month not in self.excluded_months
                and not self.trips.read([month]).isEmpty()
            ):
                yield month

    def panels(self, month: str | None = None) -> DataFrame:
        """Return a month's panel data as ``PANELS_SCHEMA`` rows. Defaults to the earliest valid month."""
        return self._panels_of([month] if month else list(islice(self.months(), 1)))

    def publish(self, table_path: str) -> MonthTable:
        """Precompute and store all months' panels in a single scan, so that selecting a month reads no trips."""
        panels_table = MonthTable(self.trips.spark, table_path, PANELS_SCHEMA)
        panels_table.replace(
            rebalance_by_month(self._panels_of(list(self.months()))),
            panels_table.months(),
        )
        return panels_table

    def _panels_of(self, months: list[str]) -> DataFrame:
        spark = self.trips.spark
        trips = get_reportable_trips(self.trips.read(months), self.excluded_months)
        simultaneous_df = look_up_simultaneous_trips(
            read_result_csv(spark, self.simultaneous_csv, SIMULTANEOUS_SCHEMA), months
        ).select(
            "month",
            F.lit("simultaneous").alias("panel"),
            F.col("simultaneous_trips").alias("value"),
        )
        revenue_df = (
            read_result_csv(spark, self.predicted_revenue_csv, PREDICTED_REVENUE_SCHEMA)
            .where(F.col("month").isin(months))
            .toDF("label", "month", "actual", "predicted")
            .unpivot(["month", "label"], ["actual", "predicted"], "panel", "value")
        )
        panels = create_literal_df(spark, [], PANELS_SCHEMA)
        for panel_df in (_aggregate_trip_panels(trips), simultaneous_df, revenue_df):
            panels = panels.unionByName(panel_df, allowMissingColumns=True)
        return panels


def _aggregate_trip_panels(trips: DataFrame) -> DataFrame:
    """Aggregate the five trip-based panels in a single scan, using grouping sets."""

    def is_grouped_by(column: str) -> Column:
        return F.grouping(column) == 0

    grouping_sets = {
        "weekday": ["weekday"],
        "hour": ["hour"],
        "avg_fare": ["day_period"],
        "revenue": ["payment_type"],
        "pickup": list(PICKUP_POINT),
    }
    panel = F.coalesce(
        *(F.when(is_grouped_by(keys[0]), name) for name, keys in grouping_sets.items())
    )
    value = F.when(is_grouped_by("day_period"), F.avg("fare")).when(
        is_grouped_by("payment_type"), F.sum("fare")
    )
    all_keys = [key for keys in grouping_sets.values() for key in keys]
    return (
        trips.groupingSets(
            [["month", *keys] for keys in grouping_sets.values()], "month", *all_keys
        )
        .agg(panel.alias("panel"), value.otherwise(F.count("*")).alias("value"))
        .where((F.col("panel") != "revenue") | has_known_payment())
        .withColumn(
            "label",
            F.coalesce(
                "weekday", F.col("hour").cast("string"), "day_period", "payment_type"
            ),
        )
        .select("month", "panel", "label", *PICKUP_POINT, "value")
        .toDF("month", "panel", "label", "latitude", "longitude", "value")
    )


class TripSummary:
    """An incrementally updated table of trip counts and fare totals per month, weekday, hour and payment type.

    Counts and sums are additive, so a batch is merged without reading any earlier trips. Each row
    records its merged batches in ``batches``, so refreshes are idempotent and batches may arrive in any order.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        excluded_months: Sequence[str] = EXCLUDED_MONTHS,
    ):
        self.table = MonthTable(spark, path, SUMMARY_SCHEMA).prepare()
        self._excluded_months = excluded_months

    def build(self, trips: DataFrame) -> None:
        """Rebuild the whole summary from cleaned trips."""
        self.table.replace(
            rebalance_by_month(self._summarise(trips, [])), self.table.months()
        )

    def refresh(self, batch_df: DataFrame, batch_no: int) -> None:
        """Merge a batch of cleaned trips, rewriting only the months in which they start."""
        batch_summary = self._summarise(batch_df, [batch_no])
        applied_months = (
            self.table.read()
            .where(F.array_contains("batches", batch_no))
            .select("month")
        )
        months = [
            row.month
            for row in batch_summary.select("month").subtract(applied_months).collect()
        ]
        if months:
            combined_df = self.table.read(months).unionByName(
                batch_summary.where(F.col("month").isin(months))
            )
            sums = [F.sum(name).alias(name) for name in ("trip_count", "total_fare")]
            batches = F.sort_array(F.flatten(F.collect_list("batches"))).alias(
                "batches"
            )
            self.table.replace(
                rebalance_by_month(
                    combined_df.groupBy(*_SUMMARY_KEY).agg(*sums, batches)
                )
            )

    def _summarise(self, trips: DataFrame, batches: list[int]) -> DataFrame:
        grouped = get_reportable_trips(trips, self._excluded_months).groupBy(
            *_SUMMARY_KEY
        )
        summary = grouped.agg(
            F.count("*").alias("trip_count"), F.sum("fare").alias("total_fare")
        )
        return summary.withColumn("batches", F.lit(batches).cast("array<int>"))
