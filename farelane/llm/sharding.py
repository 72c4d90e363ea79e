"""Shard assignment by jump consistent hashing, so that adding a shard moves only the rows assigned to it."""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelane.llm.frames import pack_columns, quoted_col, salt_skewed_ids
from farelane.operators.running import add_preceding_totals
from farelane.session import distribute_package

# Slots are numbered in parallel across 4,096 buckets per shard, so no task has to sort a whole shard.
_PART_BITS = 12


def jump_hash(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Map each 64-bit key to a shard with jump consistent hashing (Lamping and Veach, 2014).

    Each key seeds a pseudorandom sequence of the shard counts at which it would move, and its last jump target
    below ``num_shards`` is its shard. This takes about ln(num_shards) iterations and needs no lookup table.
    """
    shard_ids = np.zeros(len(keys), np.int32)
    active_indices = np.arange(len(keys))
    states = keys.astype(np.uint64)
    while len(active_indices):
        states = states * np.uint64(2862933555777941757) + np.uint64(1)
        targets = (
            (shard_ids[active_indices] + 1.0) * (2.0**31 / ((states >> 33) + 1.0))
        ).astype(np.int64)
        in_range = targets < num_shards
        active_indices = active_indices[in_range]
        states = states[in_range]
        shard_ids[active_indices] = targets[in_range]
    return shard_ids


def add_shard(
    df: DataFrame, num_shards: int, key: str = "doc_id", name: str = "shard"
) -> DataFrame:
    """Add or replace column ``name`` with each row's zero-based shard id, without a shuffle.

    The shard depends only on the key, cast to string, and the number of shards. Rows with equal keys share a shard,
    as do rows with null keys.
    """
    if not 1 <= num_shards < 2**31:
        raise ValueError("the number of shards must be between 1 and 2**31 - 1")
    distribute_package(df.sparkSession)

    @F.pandas_udf("int")
    def jump_hash_udf(keys: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(keys.to_numpy(), num_shards))

    return df.withColumn(name, jump_hash_udf(_stable_hash(key)))


def assign_shards(docs: DataFrame, num_shards: int, key: str = "doc_id") -> DataFrame:
    """Add or replace ``shard``, as in ``add_shard``, and ``slot``, a consecutive zero-based index within the shard.

    Slots are ordered by a hash of ``doc_id``, giving each shard a pseudorandom order that is the same on every run.
    Rows with null or duplicate ids get distinct slots in nondeterministic order. Skewed ids are salted to spread
    their rows across the shard.
    """
    keyed_df = docs.select(
        pack_columns(docs, "shard", "slot"),
        quoted_col(key),
        F.xxhash64(_stable_hash("doc_id")),
        "doc_id",
    )
    sharded_df = add_shard(
        salt_skewed_ids(keyed_df.toDF("row", "key", "order", "doc_id"), "order"),
        num_shards,
        "key",
    )
    bucket = F.shiftright("order", 64 - _PART_BITS)
    assigned_df = add_preceding_totals(
        sharded_df, {"slot": F.lit(1)}, ["order", "doc_id"], bucket, ["shard"]
    )
    return assigned_df.select("row.*", "shard", "slot")


def find_rows_to_move(
    df: DataFrame, num_shards: int, new_num_shards: int, key: str = "doc_id"
) -> DataFrame:
    """The rows that change place when the number of shards does, with their ``shard`` and ``new_shard``."""
    return add_shard(
        add_shard(df, num_shards, key), new_num_shards, key, "new_shard"
    ).where("shard <> new_shard")


def write_shards(assigned_df: DataFrame, output_dir: str) -> None:
    """Write the output of ``assign_shards`` to a new directory, partitioned by ``shard`` and sorted by ``slot``."""
    sorted_df = assigned_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir)


def _stable_hash(name: str) -> Column:
    """Hash a column as a string, so that a number's hash does not depend on the width of its type."""
    return F.xxhash64(quoted_col(name).cast("string"))
