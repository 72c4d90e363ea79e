"""DataFrame helpers shared by several operators: scratch tables, sampling and filtering by id."""

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from farelane.llm.tasks import sanitized_text
from farelane.operators.skew import find_skewed_groups
from farelane.sources.literals import create_literal_df
from farelane.sources.scratch import materialize

_SAMPLE_BUCKETS_PER_HALVING = 16
_SPARK_HASH_SEED = 42
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup within the block, so each query's files are removed as soon as it finishes."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def store(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` to a scratch table that survives executor loss, and clean up its shuffle files immediately."""
    with freeing_shuffles(df.sparkSession):
        return materialize(df, label)


def quoted_col(name: str) -> Column:
    """Return the column with exactly this name, escaping any dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def pack_columns(df: DataFrame, *exclude: str) -> Column:
    """Pack the columns of ``df`` into a struct to avoid name collisions with an operator's internal columns."""
    return F.struct(
        *(quoted_col(name) for name in df.columns if name.lower() not in exclude)
    )


def bounded_sample(
    df: DataFrame, key: Column, budget: int, weight: Column, stratum: Column
) -> DataFrame:
    """Return a stratified random sample with a total weight of at most ``budget``, split equally among strata.

    Rows are hashed by ``key`` into about a thousand exponentially shrinking buckets, and the rarest buckets that
    fit are selected. The sample is therefore independent of partitioning, and only bucket totals are collected.
    Each stratum's rarest bucket, usually a single row, is included even if it exceeds the budget.
    """
    uniform_hash = (
        F.shiftrightunsigned(F.xxhash64(key), 1).cast("double") + 1
    ) / 2.0**63
    bucketed = df.withColumns(
        {
            "_stratum": stratum,
            "_grade": F.floor(-F.log2(uniform_hash) * _SAMPLE_BUCKETS_PER_HALVING),
        }
    )
    totals = bucketed.groupBy("_grade", "_stratum").agg(F.sum(weight)).collect()
    running_totals = {name: 0 for _, name, _ in totals}
    min_buckets = {}
    for bucket, name, total in sorted(totals, reverse=True):
        running_totals[name] += total
        if (
            running_totals[name] <= budget / len(running_totals)
            or name not in min_buckets
        ):
            min_buckets[name] = bucket
    cutoffs = create_literal_df(
        df.sparkSession, min_buckets.items(), "_stratum string, _lowest bigint"
    )
    return (
        bucketed.join(F.broadcast(cutoffs), "_stratum")
        .where("_grade >= _lowest")
        .select(*df.columns)
    )


def split_skewed_ids(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``doc_id`` (possibly null) is frequent enough to overload a task, and the rest."""
    counts = df.groupBy(F.col("doc_id").alias("_crowded")).count()
    skewed_ids = F.broadcast(
        store(
            find_skewed_groups(counts, "_crowded", "count").drop("count"), "crowded-ids"
        )
    )
    same_id = F.col("doc_id").eqNullSafe(F.col("_crowded"))
    return df.join(skewed_ids, same_id, "left_semi"), df.join(
        skewed_ids, same_id, "left_anti"
    )


def salt_skewed_ids(df: DataFrame, hash_col: str) -> DataFrame:
    """Salt ``hash_col`` with the row's input position for the skewed rows found by ``split_skewed_ids``.

    The salted rows are materialized so that retries see the same values. All other rows keep their hash.
    """
    skewed, non_skewed = split_skewed_ids(df)
    return non_skewed.union(
        store(
            skewed.withColumn(
                hash_col, F.xxhash64(hash_col, F.monotonically_increasing_id())
            ),
            "crowds",
        )
    )


def text_hashes(texts: pa.Array) -> np.ndarray:
    """Hash each text to the same value as Spark's ``xxhash64``, as required by ``keep_documents``."""
    return np.array(
        [xxh64_intdigest(text.as_buffer(), _SPARK_HASH_SEED) for text in texts],
        np.uint64,
    ).view(np.int64)


def keep_documents(docs: DataFrame, keys_to_keep: DataFrame) -> DataFrame:
    """Return one full row of ``docs`` for each (``doc_id``, ``text_hash``) pair in ``keys_to_keep``.

    The hash distinguishes rows with null or duplicate ids. Rows that match on both are deduplicated. For skewed ids,
    duplicates are dropped map-side before the shuffle.
    """
    packed = docs.select(
        F.col("doc_id").cast("long"), F.xxhash64(sanitized_text()), pack_columns(docs)
    )
    # Use a string key: a struct would be cast for the join, forcing a second shuffle for the window.
    join_key = F.concat_ws(" ", "doc_id", "text_hash").alias("name")
    skewed, non_skewed = (
        df.select(join_key, "row")
        for df in split_skewed_ids(packed.toDF("doc_id", "text_hash", "row"))
    )
    distinct_keys = store(keys_to_keep.select(join_key).distinct(), "kept")
    row_number = F.row_number().over(Window.partitionBy("name").orderBy("name"))
    non_skewed = (
        non_skewed.join(distinct_keys, "name", "left_semi")
        .withColumn("place", row_number)
        .where("place = 1")
        .drop("place")
    )
    return non_skewed.union(
        skewed.dropDuplicates(["name"]).join(distinct_keys, "name", "left_semi")
    ).select("row.*")
