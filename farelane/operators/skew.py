"""Salting and repartitioning helpers for cases where hash partitioning would cause skew."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_SKEWED_KEYS = 4096
ROWS_PER_SALT = 64
LOOKUP_TASK_ROWS = 250_000


def find_skewed_groups(groups: DataFrame, key: str, size_col: str) -> DataFrame:
    """Return the largest groups worth salting, capped at ``MAX_SKEWED_KEYS`` so they can be broadcast.

    Every other group is either tiny or holds less than ``1 / MAX_SKEWED_KEYS`` of the rows.
    """
    return (
        groups.where(F.col(size_col) > ROWS_PER_SALT)
        .orderBy(F.desc(size_col), key)
        .limit(MAX_SKEWED_KEYS)
    )


def salted_left_join(
    df: DataFrame,
    groups: DataFrame,
    key: str,
    size_col: str,
    *salt_cols: str,
    look_up: bool = False,
) -> DataFrame:
    """Left-join ``df`` to ``groups``, which has one row per join key, salting the skewed keys.

    The keys from ``find_skewed_groups`` are broadcast. Their rows are salted by ``salt_cols`` and the source
    partition ID, so identical rows are spread out too. ``groups`` is read twice, so it should be materialized.

    ``look_up`` uses a shuffle hash join to avoid sorting ``df``, and suits narrow ``groups``. They are counted and
    repartitioned so that each task's hash table holds at most about ``LOOKUP_TASK_ROWS`` rows.
    """
    num_salts = F.least(
        F.ceil(F.col(size_col) / ROWS_PER_SALT), F.lit(MAX_SKEWED_KEYS)
    ).alias("_salts")
    skewed = find_skewed_groups(groups, key, size_col).select(key, num_salts)

    def with_salt(side: DataFrame, salt: Column) -> DataFrame:
        return (
            side.join(F.broadcast(skewed), key, "left")
            .fillna({"_salts": 1})
            .withColumn("_salt", salt)
            .drop("_salts")
        )

    salted_df = with_salt(
        df, F.pmod(F.xxhash64(*salt_cols, F.spark_partition_id()), "_salts")
    )
    replicated_df = with_salt(
        groups, F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))
    )
    if look_up:
        num_partitions = max(
            _get_shuffle_partitions(df),
            math.ceil(replicated_df.count() / LOOKUP_TASK_ROWS),
        )
        salted_df = salted_df.repartition(num_partitions, key, "_salt")
        replicated_df = replicated_df.repartition(num_partitions, key, "_salt").hint(
            "shuffle_hash"
        )
    return salted_df.join(replicated_df, [key, "_salt"], "left").drop("_salt")


def repartition_by_group_index(df: DataFrame, index_col: str) -> DataFrame:
    """Assign groups to partitions round-robin by the 0-based integer column ``index_col``.

    With about as many groups as partitions, hash partitioning would give some tasks several groups and others none.
    """
    return df.repartitionById(_get_shuffle_partitions(df), index_col)


def repartition_evenly(df: DataFrame) -> DataFrame:
    """Spread rows over all shuffle partitions, for expensive per-row work where Spark shouldn't coalesce small ones."""
    return df.repartition(_get_shuffle_partitions(df))


def suggest_partition_count(df: DataFrame, max_rows: int) -> int | None:
    """Suggest a partition count for at most ``max_rows`` rows each, or None if no partition exceeds that limit.

    The count is a multiple of the default parallelism. This scans ``df``, so it should be materialized.
    """
    total_rows, largest_size = (
        df.groupBy(F.spark_partition_id())
        .count()
        .agg(F.sum("count"), F.max("count"))
        .first()
    )
    if not total_rows or largest_size <= max_rows:
        return None
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return math.ceil(total_rows / max_rows / parallelism) * parallelism


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
