"""Command-line interface. Each command is a function whose parameters define its arguments and options.

A command's result is printed, or written as Parquet with ``--out``. A failed job exits with an error.
Scratch folders are deleted when the job ends.
"""

import argparse
import inspect
import logging
import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from farelane import plans
from farelane.ml import demand, encoding, training
from farelane.ml.drift import compute_input_drift
from farelane.ml.feature_store import FeatureStore
from farelane.ml.features import filter_usable_trips
from farelane.ml.models import FOREST, LINEAR, TotalModel
from farelane.operators import (
    dashboard,
    downloads,
    imputation,
    loading,
    maintenance,
    merging,
    reports,
    spellings,
)
from farelane.operators.cleaning import clean_trips, filter_by_start_range
from farelane.schema import FEED_SCHEMA, TRIP_SCHEMA
from farelane.session import get_or_create_session
from farelane.sources.month_table import MonthTable
from farelane.sources.scratch import new_folder, scratch_scope
from farelane.sources.tables import RESPONSES_SCHEMA
from farelane.sources.trip_csv import read_trip_csv, write_trip_csv
from farelane.streaming import closing, corrections, ingest, pickups, scoring
from farelane.streaming.runner import read_feed_stream

logger = logging.getLogger(__name__)

DEFAULT_EXCLUDED_MONTHS = ",".join(reports.EXCLUDED_MONTHS)
REPORTS = {
    "weekday": reports.trips_by_weekday,
    "peak-hours": reports.trips_by_hour,
    "hotspots": reports.pickup_hotspots,
    "top-points": reports.top_pickup_points,
    "average-fare": reports.average_fare_by_period,
    "revenue": reports.revenue_by_payment,
}
STREAMING_JOBS = {
    "drop-resends": ingest.drop_resends,
    "hourly-pickups": pickups.track_hourly_pickups,
    "revenue": corrections.track_revenue,
    "peak-concurrency": corrections.track_peak_concurrency,
    "close-days": lambda feed, job_folder: closing.close_days(feed, job_folder).figures,
}


def assemble(
    spark: SparkSession, responses: str, csv_folder: str, incomplete_folder: str
) -> None:
    """Assemble stored responses from paginated downloads into CSV files, and list incomplete downloads."""
    downloads.assemble_downloads(
        spark.read.schema(RESPONSES_SCHEMA).parquet(responses),
        csv_folder,
        incomplete_folder,
    )


def extract(
    spark: SparkSession, trips: str, first: str, last: str, csv_folder: str
) -> None:
    """Export raw trips with a start time between first and last (inclusive) to CSV files."""
    write_trip_csv(
        filter_by_start_range(
            spark.read.schema(TRIP_SCHEMA).parquet(trips), first, last
        ),
        csv_folder,
    )


def load(spark: SparkSession, csv_folder: str, table: str) -> None:
    """Clean CSV files and append them to the trip table."""
    loading.load_csv(spark, csv_folder, table)


def reload(
    spark: SparkSession,
    csv_folder: str,
    table: str,
    first: str,
    last: str,
    rejects: str,
) -> None:
    """Overwrite the month partitions from first to last (yyyy-MM) present in the CSV files; quarantine other rows."""
    months = loading.reload_months(
        MonthTable(spark, table), read_trip_csv(spark, csv_folder), first, last, rejects
    )
    logger.info("replaced the months %s", months)


def backfill(
    spark: SparkSession,
    csv_folder: str,
    table: str,
    first: str,
    last: str,
    rejects: str,
) -> DataFrame:
    """Replace stored trips starting between first and last with those in the CSV files; quarantine other rows."""
    return loading.backfill_csv(
        MonthTable(spark, table), csv_folder, first, last, rejects
    )


def preview(spark: SparkSession, feed: str, table: str) -> DataFrame:
    """Show how merging a feed would change each month of the trip table."""
    return merging.preview_merge(
        MonthTable(spark, table).read(), spark.read.schema(FEED_SCHEMA).parquet(feed)
    )


def merge(spark: SparkSession, feed: str, table: str, rejects: str) -> None:
    """Upsert a feed's new and corrected trips into the trip table by trip id."""
    months = merging.merge_corrections(
        MonthTable(spark, table), spark.read.schema(FEED_SCHEMA).parquet(feed), rejects
    )
    logger.info("rewrote the months %s", months)


def tidy(spark: SparkSession, table: str, remove_repeats: bool = False) -> DataFrame:
    """Compact the trip table's small files, optionally deduplicating its rows first."""
    if remove_repeats:
        maintenance.deduplicate_table(MonthTable(spark, table))
    return maintenance.compact_months(MonthTable(spark, table))


def estimate(spark: SparkSession, trips: str, table: str) -> None:
    """Impute and flag missing areas, durations and distances in raw trips, and write them partitioned by month."""
    imputation.write_imputed_trips(spark.read.schema(TRIP_SCHEMA).parquet(trips), table)


def unify(spark: SparkSession, table: str, mapping_folder: str) -> DataFrame:
    """Normalize company and payment type labels across the trip table, and save the mapping."""
    trips = MonthTable(spark, table)
    mapping = spellings.normalize_table_labels(trips, mapping_folder)
    return spellings.build_label_report(mapping, trips.read())


def expired(spark: SparkSession, table: str, keep: int = 1) -> None:
    """List the old version folders that can be deleted, excluding those retained from the latest overwrites."""
    for folder in MonthTable(spark, table).expired_folders(int(keep)):
        print(folder)


def report(
    spark: SparkSession,
    kind: str,
    table: str,
    month: str | None = None,
    exclude: str = DEFAULT_EXCLUDED_MONTHS,
) -> DataFrame:
    """Run a report on the trip table, for one month or for all months not in the comma-separated exclude list."""
    trips = MonthTable(spark, table).read([month] if month else None)
    return REPORTS[kind](reports.get_reportable_trips(trips, exclude.split(",")))


def features(spark: SparkSession, table: str, rejects: str) -> DataFrame:
    """Build training feature vectors and target totals from the trip table."""
    return encoding.build_feature_table(spark, table, rejects)


def vectors(
    spark: SparkSession, table: str, numbers: str, categories: str, store: str
) -> None:
    """Store sparse feature vectors built from comma-separated lists of numeric and categorical columns."""
    feature_cols = (
        [name for name in names.split(",") if name] for names in (numbers, categories)
    )
    FeatureStore(spark, store).write(MonthTable(spark, table).read(), *feature_cols)


def weigh(spark: SparkSession, store: str, weights_folder: str) -> DataFrame:
    """Regress the trip total on stored feature vectors, then save and show each feature's coefficient."""
    return FeatureStore(spark, store).fit_weights(weights_folder).orderBy("position")


def compare(spark: SparkSession, table: str, results: str) -> DataFrame:
    """Evaluate both models on held-out trips, and save their predictions and predicted monthly revenue."""
    metrics_df = training.compare_models(
        training.Split.of(MonthTable(spark, table).read()), results
    )
    dashboard.export_predicted_revenue(
        training.read_predictions(spark, results), f"{results}/revenue"
    )
    return metrics_df


def fit(
    spark: SparkSession, table: str, model_folder: str, forest: bool = False
) -> None:
    """Fit the linear or forest model on all usable trips and save it."""
    trips = filter_usable_trips(MonthTable(spark, table).read())
    TotalModel.fit(FOREST if forest else LINEAR, trips).save(spark, model_folder)


def drift(spark: SparkSession, table: str, feed: str) -> DataFrame:
    """Measure each feed delivery's data drift from the trip table, to help decide when to retrain."""
    return compute_input_drift(
        MonthTable(spark, table).read(),
        clean_trips(spark.read.schema(FEED_SCHEMA).parquet(feed)),
    )


def forecast(
    spark: SparkSession,
    table: str,
    forecast_folder: str,
    exclude: str = DEFAULT_EXCLUDED_MONTHS,
) -> DataFrame:
    """Forecast each area's hourly pickups in the latest month from the earlier ones, beside what happened."""
    trips = reports.get_reportable_trips(
        MonthTable(spark, table).read(), exclude.split(",")
    )
    return demand.forecast_latest_month(trips, forecast_folder)


def publish(
    spark: SparkSession,
    table: str,
    results: str,
    panels: str,
    exclude: str = DEFAULT_EXCLUDED_MONTHS,
) -> DataFrame:
    """Publish dashboard metrics for every month from the trip table and the results of 'compare'."""
    trips = MonthTable(spark, table)
    simultaneous_csv = new_folder(spark, "simultaneous-trips")
    dashboard.export_simultaneous_trips(trips.read(), simultaneous_csv)
    return (
        dashboard.Dashboard(
            trips, simultaneous_csv, f"{results}/revenue", exclude.split(",")
        )
        .publish(panels)
        .read()
    )


def follow_csv(spark: SparkSession, csv_folder: str, job_folder: str) -> None:
    """Load the CSV files that have landed since the last run, each exactly once."""
    ingest.load_landed_csv(spark, csv_folder, job_folder)


def follow_feed(spark: SparkSession, job: str, feed: str, job_folder: str) -> DataFrame:
    """Bring a streaming job up to date with the deliveries that have landed since its last run."""
    return STREAMING_JOBS[job](read_feed_stream(spark, feed), job_folder)


def score(
    spark: SparkSession, model_folder: str, feed: str, job_folder: str
) -> DataFrame:
    """Predict trip totals for new deliveries with a saved model, and report the error per delivery."""
    scores = scoring.score_feed(
        read_feed_stream(spark, feed), job_folder, TotalModel.load(spark, model_folder)
    )
    return scoring.compute_error_by_delivery(scores)


def query(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    """Run a predefined query on a folder of input tables."""
    return plans.discover_queries()[name](spark, data_dir)


COMMANDS = (
    assemble,
    extract,
    load,
    reload,
    backfill,
    preview,
    merge,
    tidy,
    estimate,
    unify,
    expired,
    report,
    features,
    vectors,
    weigh,
    compare,
    fit,
    drift,
    forecast,
    publish,
    follow_csv,
    follow_feed,
    score,
    query,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = vars(_build_parser().parse_args(argv))
    command = args.pop("command")
    output_path = args.pop("out", None)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("farelane").setLevel(logging.INFO)

    spark = get_or_create_session()
    start_time = time.monotonic()
    with scratch_scope(spark):
        result = command(spark, **args)
        if output_path:
            result.write.parquet(output_path)
        elif result is not None:
            result.show(50, truncate=60)
    logger.info("%s took %.1f seconds", command.__name__, time.monotonic() - start_time)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="farelane", description="Load, check, report on and model taxi trips."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    choices = {"kind": REPORTS, "job": STREAMING_JOBS, "name": plans.discover_queries()}
    for command in COMMANDS:
        help_text = command.__doc__
        signature = inspect.signature(command)
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=help_text, description=help_text
        )
        subparser.set_defaults(command=command)
        for name, parameter in list(signature.parameters.items())[1:]:
            if parameter.default is parameter.empty:
                subparser.add_argument(name, choices=choices.get(name))
            else:
                action = "store_true" if parameter.annotation is bool else "store"
                subparser.add_argument(
                    f"--{name.replace('_', '-')}",
                    action=action,
                    default=parameter.default,
                )
        if signature.return_annotation is DataFrame:
            subparser.add_argument(
                "--out",
                help="write the result to this new Parquet folder instead of showing its top",
            )
    return parser
