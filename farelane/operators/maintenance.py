"""Trip table maintenance: deduplication and small-file compaction."""

import math
from collections.abc import Iterable, Iterator, Mapping
from functools import reduce
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelane.operators.snapshot import Snapshot
from farelane.sources.literals import create_literal_df
from farelane.sources.month_table import MonthTable, count_rows_per_month
from farelane.sources.versioned_table import VersionedTable

TARGET_FILE_BYTES = 128 * 2**20

# Deduplication marks the rows to keep with one bit each. Bitmaps for this many rows are small enough to broadcast.
ROWS_PER_PASS = 50_000_000
_WORDS_PER_BLOCK = 64
_ROW_BITS = 40


class MonthFileStats(NamedTuple):
    """File count, size in bytes and row count of one month partition."""

    files: int
    size: int
    rows: int


def compute_month_totals(trips: DataFrame) -> DataFrame:
    """Return the row count and total fare per month, as control totals to compare before and after a change."""
    return trips.groupBy("month").agg(
        F.count("*").alias("trip_count"), F.sum("fare").alias("total_fare")
    )


def compute_totals_with_distinct_ids(trips: DataFrame, *keys: str) -> DataFrame:
    """Return the row count, distinct trip id count and total fare, grouped by ``keys`` and month.

    Compared with ``compute_month_totals``, the distinct count requires an extra shuffle.
    """
    distinct_id_count = F.count_distinct("trip_id").alias("trip_id_count")
    return trips.groupBy(*keys, "month").agg(
        F.count("*").alias("trip_count"),
        distinct_id_count,
        F.sum("fare").alias("total_fare"),
    )


def compute_version_totals(table: VersionedTable) -> DataFrame:
    """Return ``compute_totals_with_distinct_ids`` for each readable ``version``.

    A month shared by several versions is read and aggregated only once.
    """
    origins = table.origins()

    def read_months_written_by(version: int) -> DataFrame:
        months = [month for _, month, origin in origins if origin == version]
        return table.read(months, version).withColumn("origin", F.lit(version))

    totals = compute_totals_with_distinct_ids(
        reduce(DataFrame.union, map(read_months_written_by, table.versions())), "origin"
    )
    versions = create_literal_df(
        table.spark, origins, "version int not null, month string, origin int"
    )
    return (
        totals.join(F.broadcast(versions), ["origin", "month"])
        .select("version", *totals.columns)
        .drop("origin")
    )


def build_change_report(table: MonthTable, rows_before: dict[str, int]) -> DataFrame:
    """Return each stored month's previous row count, current row count and current total fare."""
    previous_counts = create_literal_df(
        table.spark, rows_before.items(), "month string, rows_before bigint"
    )
    return (
        compute_month_totals(table.read())
        .join(previous_counts, "month", "left")
        .fillna(0, "rows_before")
        .select(
            "month",
            "rows_before",
            F.col("trip_count").alias("rows_after"),
            "total_fare",
        )
    )


def deduplicate_table(table: MonthTable, months: Iterable[str] | None = None) -> None:
    """Remove exact duplicate rows from the given months, or from all months by default.

    Only each row's SHA-256 digest and file position are shuffled, after partial aggregation, so heavily duplicated
    rows don't cause skew. Retained rows are copied directly from the old files to new ones, one per task and month;
    ``compact_months`` merges those. A large table is processed in batches of months, based on their row counts.
    If ``months`` is the result of ``count_rows_per_month``, the rows aren't counted again.
    """
    df = table.recover().read(months)
    if not df.inputFiles():
        return
    for month_batch in _batch_months(
        months if isinstance(months, Mapping) else count_rows_per_month(df)
    ):
        df = table.read(month_batch)
        if df.inputFiles():
            table.replace(
                _filter_by_bitmaps(
                    df, Snapshot.take(_build_first_occurrence_bitmaps(df))
                )
            )


def _batch_months(row_counts: Mapping[str, int]) -> Iterator[list[str]]:
    """Yield batches of consecutive months with at most ``ROWS_PER_PASS`` rows. A larger month gets its own batch."""
    batch, batch_row_count = [], 0
    for month, count in sorted(row_counts.items()):
        if batch and batch_row_count + count > ROWS_PER_PASS:
            yield batch
            batch, batch_row_count = [], 0
        batch.append(month)
        batch_row_count += count
    if batch:
        yield batch


def _build_first_occurrence_bitmaps(rows: DataFrame) -> DataFrame:
    """Build a ``_marks`` bitmap per ``_file`` and ``_block``, with a bit set for each row's first occurrence."""
    # inputFiles() formats a path without a host as file:///a, whereas _metadata.file_path uses file:/a.
    paths = sorted(path.replace(":///", ":/", 1) for path in rows.inputFiles())
    file_lookup = F.broadcast(
        create_literal_df(
            rows.sparkSession, enumerate(paths), "_file_no bigint, _file string"
        )
    )
    file_no = F.coalesce(
        "_file_no",
        F.raise_error(F.concat("_file", F.lit(" is not among the listed files"))),
    )
    packed_position = F.shiftleft(file_no, _ROW_BITS) + F.col("_row")
    indexed_rows = _with_file_positions(rows).join(file_lookup, "_file", "left")
    first_occurrences = indexed_rows.groupBy(_row_digest(rows)).agg(
        F.min(packed_position).alias("place")
    )
    positions = first_occurrences.select(
        F.shiftright("place", _ROW_BITS).alias("_file_no"),
        (F.col("place") % 2**_ROW_BITS).alias("_row"),
    )
    word_exprs = (
        f"bit_or(if(_word = {word}, _bit, 0))" for word in range(_WORDS_PER_BLOCK)
    )
    bitmaps = (
        _with_bitmap_positions(positions)
        .groupBy("_file_no", "_block")
        .agg(F.expr(f"array({', '.join(word_exprs)}) AS _marks"))
    )
    return bitmaps.join(file_lookup, "_file_no").drop("_file_no")


def _filter_by_bitmaps(rows: DataFrame, bitmaps: Snapshot) -> DataFrame:
    joined = bitmaps.attach_to(
        _with_bitmap_positions(_with_file_positions(rows)), "_file", "_block"
    )
    return joined.where("(_marks[_word] & _bit) != 0").select(*rows.columns)


def _with_file_positions(rows: DataFrame) -> DataFrame:
    return rows.selectExpr(
        "*", "_metadata.file_path AS _file", "_metadata.row_index AS _row"
    )


def _with_bitmap_positions(places: DataFrame) -> DataFrame:
    """Add the bitmap position of each ``_row``: its ``_block``, the 64-bit ``_word`` in it and the ``_bit`` mask."""
    block_expr = f"_row div {64 * _WORDS_PER_BLOCK}"
    word_expr = f"int(_row div 64 % {_WORDS_PER_BLOCK})"
    return places.selectExpr(
        "*",
        f"{block_expr} AS _block",
        f"{word_expr} AS _word",
        "shiftleft(1L, int(_row % 64)) AS _bit",
    )


def _row_digest(rows: DataFrame) -> Column:
    """Return a SHA-256 digest of all columns, normalizing -0.0 to 0.0.

    String lengths are included so that a string can't be confused with a null or with adjacent columns.
    """
    normalized_cols = [
        F.col(name) + 0 if dtype in ("float", "double") else F.col(name)
        for name, dtype in rows.dtypes
    ]
    string_lengths = [
        F.octet_length(name) for name, dtype in rows.dtypes if dtype == "string"
    ]
    return F.unhex(
        F.sha2(F.struct(*string_lengths, *normalized_cols).cast("string"), 256)
    )


def get_file_stats(table: MonthTable) -> dict[str, MonthFileStats]:
    """Return the file count, size in bytes and row count of each non-empty month. Only Parquet footers are read."""
    per_file = (
        table.read()
        .groupBy("month", "_metadata.file_path", "_metadata.file_size")
        .count()
    )
    per_month = per_file.groupBy("month").agg(
        F.count("*"), F.sum("file_size"), F.sum("count")
    )
    return {month: MonthFileStats(*stats) for month, *stats in per_month.collect()}


def compact_months(
    table: MonthTable, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact the months that have more files than their size requires, leaving the others untouched.

    Returns ``files_before`` and ``files_after`` per month. Row counts of the new files are validated before
    the commit; on a mismatch, the job raises and the table is left unchanged.
    """
    stats_before = get_file_stats(table.recover())
    stats_after = dict(stats_before)
    target_file_counts = {
        month: math.ceil(stats.size / target_bytes)
        for month, stats in stats_before.items()
    }
    target_file_counts = {
        month: count
        for month, count in target_file_counts.items()
        if count < stats_before[month].files
    }

    def check_row_counts(compacted: MonthTable) -> None:
        compacted_stats = get_file_stats(compacted)
        mismatched_months = [
            month
            for month in target_file_counts
            if month not in compacted_stats
            or compacted_stats[month].rows != stats_before[month].rows
        ]
        if mismatched_months:
            raise RuntimeError(
                f"compaction would change the row counts of {sorted(mismatched_months)} in {table.path}"
            )
        stats_after.update(compacted_stats)

    if target_file_counts:
        table.replace(
            _deal_into_files(table, target_file_counts), check=check_row_counts
        )
    file_counts = [
        (month, stats.files, stats_after[month].files)
        for month, stats in stats_before.items()
    ]
    return create_literal_df(
        table.spark,
        file_counts,
        "month string, files_before bigint, files_after bigint",
    )


def _deal_into_files(
    table: MonthTable, target_file_counts: dict[str, int]
) -> DataFrame:
    """Repartition into one partition per output file, hashing by file position so duplicates don't cause skew."""
    months = F.lit(list(target_file_counts))
    file_offset = F.map_from_arrays(
        months, F.lit([0, *accumulate(target_file_counts.values())][:-1])
    )[F.col("month")]
    file_count = F.map_from_arrays(months, F.lit(list(target_file_counts.values())))[
        F.col("month")
    ]
    file_no = file_offset + F.pmod(
        F.hash("_metadata.file_name", "_metadata.row_index"), file_count
    )
    df = table.read(target_file_counts).withColumn("_file_no", file_no)
    return df.repartitionById(sum(target_file_counts.values()), "_file_no").drop(
        "_file_no"
    )
