"""Read the feed as a stream and run streaming queries over all available input.

Each job records its progress in a ``checkpoint`` folder next to its tables. It can be stopped at
any time, and the next run resumes from the checkpoint without losing or duplicating rows.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from farelane.schema import FEED_SCHEMA
from farelane.sources import files
from farelane.sources.month_table import COMPRESSION

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"

# Spark's default state store keeps all state on the heap, which doesn't scale when state grows with the feed.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Renames are already atomic on a local filesystem, and Spark's default manager spawns several processes per rename.
_CHECKPOINT_FILE_MANAGER_CONF = {
    "spark.sql.streaming.checkpointFileManagerClass": f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
}


def read_feed_stream(spark: SparkSession, folder: str, **options: str) -> DataFrame:
    """Stream the Parquet delivery files that land in a folder, oldest first.

    Options are passed to Spark's file source; ``maxBytesPerTrigger`` limits the size of a micro-batch.
    """
    return spark.readStream.schema(FEED_SCHEMA).options(**options).parquet(folder)


def run_available_now(
    spark: SparkSession, writer: DataStreamWriter, job_folder: str
) -> None:
    """Process all input that has arrived since the job's last run, then stop. Raise if the query fails."""
    writer = writer.option("checkpointLocation", f"{job_folder}/checkpoint").trigger(
        availableNow=True
    )
    with _temporary_conf_defaults(
        spark,
        _ROCKSDB_STATE_STORE_CONF
        | (_CHECKPOINT_FILE_MANAGER_CONF if files.is_local(spark, job_folder) else {}),
    ):
        writer.start().awaitTermination()


def append_to_table(df: DataFrame, job_folder: str, *partition_by: str) -> DataFrame:
    """Append a stream to the job's Parquet ``table`` with exactly-once semantics, and return the table."""
    spark = df.sparkSession
    table_path = f"{job_folder}/table"
    writer = df.writeStream.format("parquet").options(**COMPRESSION, path=table_path)
    run_available_now(
        spark, writer.partitionBy(*partition_by) if partition_by else writer, job_folder
    )
    return spark.read.schema(df.schema).parquet(table_path)


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that are not already configured on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
