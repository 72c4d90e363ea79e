"""Upsert new and corrected trips into the trip table by trip id, or preview the changes with a dry run."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelane.operators.cleaning import clean_trips, fill_missing_values
from farelane.operators.skew import ROWS_PER_SALT, salted_left_join
from farelane.schema import TRIP_COLUMNS
from farelane.session import run_concurrently
from farelane.sources.month_table import MonthTable, count_rows_per_month
from farelane.sources.rejects import set_aside
from farelane.sources.scratch import materialize
from farelane.sources.versioned_table import VersionedTable

# Columns that order the versions of a trip id; greater values mean a later version.
VERSION_ORDER = ("received_at", "feed_id")

MAX_BROADCAST_ID_BYTES = 64 * 2**20
_BYTES_PER_ENTRY = 32


def latest_versions(feed: DataFrame) -> DataFrame:
    """Return the latest row for each trip id in a feed, excluding rows with a null id."""
    # Spark applies this top-1 within each task before the shuffle, so a frequently resent trip doesn't cause skew.
    version_window = Window.partitionBy("trip_id").orderBy(*map(F.desc, VERSION_ORDER))
    ranked = feed.where(F.col("trip_id").isNotNull()).withColumn(
        "_age", F.row_number().over(version_window)
    )
    return ranked.where(F.col("_age") == 1).drop("_age")


def merge_corrections(
    table: MonthTable | VersionedTable, feed: DataFrame, rejects_path: str
) -> list[str]:
    """Upsert the latest feed row for each trip id, replacing all stored rows with that id in any month.

    Rewrites and returns only the months that gain or lose rows. Feed rows without an id are written
    to ``rejects_path``. Merging the same feed again changes neither the trips nor the rejects.

    Affected months are found from ids alone. Full stored rows aren't shuffled if the ids to replace can be
    broadcast, and are shuffled once otherwise; each task then writes one file per month, to be compacted later.
    """
    stored_ids = table.recover().read().select("trip_id", "month")
    incoming, _ = run_concurrently(
        table.spark,
        lambda: materialize(
            clean_trips(latest_versions(feed).select(*TRIP_COLUMNS)), "corrections"
        ),
        lambda: set_aside(feed.where(F.col("trip_id").isNull()), rejects_path),
    )
    ids_to_replace = incoming.select("trip_id")
    id_bytes = _estimate_id_bytes_per_month(incoming)
    affected_months = set(id_bytes)
    if _can_broadcast(id_bytes):
        # A month that gains rows is rewritten anyway, so only the others are scanned for rows to remove.
        other_month_ids = stored_ids.where(
            ~F.col("month").isin(sorted(affected_months))
        )
        replaced_or_skewed_ids = None
        affected_months.update(
            count_rows_per_month(
                other_month_ids.join(
                    F.broadcast(ids_to_replace), "trip_id", "left_semi"
                )
            )
        )
    else:
        replaced_or_skewed_ids = _find_replaced_or_skewed_ids(
            stored_ids, ids_to_replace
        )
        ids_to_replace = replaced_or_skewed_ids.where("displaced").select("trip_id")
        id_bytes = _estimate_id_bytes_per_month(
            replaced_or_skewed_ids.where("displaced").withColumn(
                "month", F.explode("months")
            )
        )
        affected_months.update(id_bytes)

    if replaced_or_skewed_ids is None or _can_broadcast(id_bytes):
        retained_rows = table.read(affected_months).join(
            F.broadcast(ids_to_replace), "trip_id", "left_anti"
        )
    else:
        retained_rows = _drop_replaced_rows(
            table.read(affected_months), replaced_or_skewed_ids
        )
    return table.replace(retained_rows.unionByName(incoming), affected_months)


def _find_replaced_or_skewed_ids(
    stored_ids: DataFrame, incoming_ids: DataFrame
) -> DataFrame:
    """Return stored ids that are being replaced (``displaced``) or need salting, with their row counts and months."""
    id_counts = (
        stored_ids.dropna()
        .groupBy("trip_id")
        .agg(F.expr("count(*) copies"), F.expr("collect_set(month) months"))
    )
    joined = id_counts.join(
        incoming_ids.withColumn("displaced", F.lit(True)), "trip_id", "left"
    )
    return materialize(
        joined.where(F.col("displaced") | (F.col("copies") > ROWS_PER_SALT)),
        "displaced",
    )


def _drop_replaced_rows(
    stored: DataFrame, replaced_or_skewed_ids: DataFrame
) -> DataFrame:
    """Drop replaced rows using a join salted by file position. Rows with a null id can't match and bypass the join."""
    has_id = F.col("trip_id").isNotNull()
    with_position_hash = stored.where(has_id).withColumn(
        "_place", F.hash("_metadata.file_name", "_metadata.row_index")
    )
    joined = salted_left_join(
        with_position_hash,
        replaced_or_skewed_ids.drop("months"),
        "trip_id",
        "copies",
        "_place",
    )
    return (
        joined.where(F.col("displaced").isNull())
        .select(*stored.columns)
        .union(stored.where(~has_id))
    )


def _estimate_id_bytes_per_month(rows: DataFrame) -> dict[str, int]:
    """Estimate the broadcast size of each month's trip ids, in bytes."""
    return dict(
        rows.groupBy("month")
        .agg(F.sum(F.octet_length("trip_id") + _BYTES_PER_ENTRY))
        .collect()
    )


def _can_broadcast(id_bytes: dict[str, int]) -> bool:
    return sum(id_bytes.values()) <= MAX_BROADCAST_ID_BYTES


def preview_merge(trips: DataFrame, feed: DataFrame) -> DataFrame:
    """Report how merging a feed would change each affected month of cleaned trips, without writing anything.

    ``new_trips`` and ``corrected_trips`` would be added to the month, ``removed_rows`` would be deleted from it,
    and ``fare_change`` is the net change in its fares. Stored rows are pre-aggregated by id and month
    before the join, so a heavily duplicated id doesn't cause skew.
    """
    incoming = fill_missing_values(latest_versions(feed)).select(
        "trip_id", "month", "fare"
    )
    stored_totals = trips.groupBy("trip_id", F.col("month").alias("old_month")).agg(
        F.count("*").alias("old_rows"), F.sum("fare").alias("old_fares")
    )
    # A trip stored in several months is deleted from each of them, but inserted only once.
    is_first = (
        F.row_number().over(Window.partitionBy("trip_id").orderBy("old_month")) == 1
    )
    is_matched = F.col("old_rows").isNotNull()
    insertion = F.struct(
        "month",
        F.col("fare").cast("double").alias("fares"),
        F.lit(0).cast("long").alias("removed"),
    )
    deletion = F.struct(
        F.col("old_month").alias("month"),
        (-F.col("old_fares")).alias("fares"),
        F.col("old_rows").alias("removed"),
    )
    is_insertion = F.col("removed") == 0
    return (
        incoming.join(stored_totals, "trip_id", "left")
        .withColumns({"is_first": is_first, "known": is_matched})
        .select(
            "known",
            F.inline(
                F.array(
                    F.when(F.col("is_first"), insertion), F.when(is_matched, deletion)
                )
            ),
        )
        .where(F.col("month").isNotNull())
        .groupBy("month")
        .agg(
            F.count_if(is_insertion & ~F.col("known")).alias("new_trips"),
            F.count_if(is_insertion & F.col("known")).alias("corrected_trips"),
            F.sum("removed").alias("removed_rows"),
            F.sum("fares").alias("fare_change"),
        )
    )
