"""Distributed row numbers, running aggregates and lead values for window partitions too large for one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelane.operators.skew import repartition_by_group_index
from farelane.sources.scratch import materialize

_RANGE_SENTINELS = [-1, 2**63 - 1]


def add_row_numbers(
    df: DataFrame, order: Sequence[Column | str], keys: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based ``row_no`` in the given order and the row count ``all_rows``, with a single shuffle.

    Range partitions are sorted and numbered in parallel, then offset by the row count of the
    preceding ranges. ``keys`` may split the rows into a few groups, which are numbered independently.
    """
    sorted_df = _range_partition_and_sort(df, [*keys, *order])

    # One row per range and group, so the number of shuffle partitions bounds these windows and the broadcast.
    group_window = Window.partitionBy(*keys)
    offsets = sorted_df.groupBy(*keys, "_range").agg(
        (
            F.sum(F.count("*")).over(group_window.orderBy("_range")) - F.max("_place")
        ).alias("_shift"),
        F.sum(F.count("*")).over(group_window).alias("all_rows"),
    )
    row_no = (F.col("_place") + F.col("_shift")).alias("row_no")
    return sorted_df.join(F.broadcast(offsets), [*keys, "_range"]).select(
        *df.columns, row_no, "all_rows"
    )


def add_preceding_totals(
    df: DataFrame,
    totals: Mapping[str, Column],
    order: Sequence[Column | str],
    block: Column,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add a running sum in ``order`` for each entry in ``totals``, excluding the current row.

    A plain window would sort a whole group in one task. Instead, ``block`` splits it into blocks that
    are summed in parallel, and only one subtotal per block is carried forward. Block values must
    ascend with ``order``. Rows with different ``keys`` are summed independently. Neither keys
    nor blocks may be null.
    """
    block_keys = [*keys, "_block"]
    df = df.withColumn("_block", block)
    preceding_blocks = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_rows = (
        Window.partitionBy(*block_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    block_offsets = (
        df.groupBy(*block_keys)
        .agg(*(F.sum(expr).alias(name) for name, expr in totals.items()))
        .withColumns(
            {
                name: F.coalesce(F.sum(name).over(preceding_blocks), F.lit(0))
                for name in totals
            }
        )
    )
    return df.join(block_offsets, block_keys, "left").withColumns(
        {
            name: F.col(name) + F.coalesce(F.sum(expr).over(preceding_rows), F.lit(0))
            for name, expr in totals.items()
        }
    )


def add_preceding_max_and_lead(
    df: DataFrame, key: str, order: Sequence[str], greatest: Column, following: Column
) -> DataFrame:
    """Add ``greatest_before`` (max of ``greatest`` over preceding rows) and ``next`` (lead of ``following``).

    Both are computed per ``key`` and are null where no such row exists. A plain window would sort all of a
    key's rows in one task. Instead, rows are split into equally sized ranges regardless of skew, and only
    two values per range are propagated to the key's other ranges.
    """
    sorted_df = _range_partition_and_sort(df, [key, *order]).withColumns(
        {"greatest_before": greatest, "next": following}
    )
    key_window = Window.partitionBy(key).orderBy("_range")
    range_window = Window.partitionBy("_range", key).orderBy("_place")
    preceding_frame = Window.unboundedPreceding, -1
    # Sentinel rows at both ends of each range hold the values propagated from the other ranges.
    boundary_values = sorted_df.groupBy(key, "_range").agg(
        F.max(F.max("greatest_before"))
        .over(key_window.rowsBetween(*preceding_frame))
        .alias("greatest_before"),
        F.lead(F.min_by("next", "_place")).over(key_window).alias("next"),
    )
    sentinel_rows = boundary_values.withColumn(
        "_place", F.explode(F.lit(_RANGE_SENTINELS))
    )
    return (
        repartition_by_group_index(
            sorted_df.unionByName(sentinel_rows, allowMissingColumns=True), "_range"
        )
        .withColumn(
            "greatest_before",
            F.max("greatest_before").over(range_window.rowsBetween(*preceding_frame)),
        )
        .withColumn("next", F.lead("next").over(range_window))
        .where(~F.col("_place").isin(_RANGE_SENTINELS))
        .drop("_range", "_place")
    )


def _range_partition_and_sort(
    df: DataFrame, order: Sequence[Column | str]
) -> DataFrame:
    """Range-partition and sort by ``order``, adding the partition ID ``_range`` and an increasing ID ``_place``.

    Ties are broken by source partition ID, so a large run of equal rows is spread over many ranges.
    Range boundaries are randomly sampled, so the result is materialized to keep them stable across reads and retries.
    """
    ranged_df = (
        df.withColumn("_source", F.spark_partition_id())
        .repartitionByRange(*order, "_source")
        .drop("_source")
    )
    position_columns = {
        "_range": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    return materialize(
        ranged_df.sortWithinPartitions(*order).withColumns(position_columns),
        "sorted-ranges",
    )
