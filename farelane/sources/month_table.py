"""A Parquet table partitioned by month, used to store trips and summaries."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farelane.schema import CLEAN_SCHEMA
from farelane.sources import files
from farelane.sources.literals import create_literal_df

# Trip data is mostly hex IDs, which zstd level 1 stores in half the space of Spark's default codec at the same speed.
COMPRESSION = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}


@dataclass(frozen=True)
class MonthTable:
    """A single-writer table of Hive-style ``month=yyyy-MM`` partitions that any Parquet reader can open.

    ``partition_by`` can add subpartitions within each month, for example by delivery.
    """

    spark: SparkSession
    path: str
    schema: StructType | str = CLEAN_SCHEMA
    partition_by: tuple[str, ...] = ("month",)

    def read(self, months: Iterable[str] | None = None) -> DataFrame:
        """Read the given months, or the whole table by default. Files in other partitions are not listed."""
        if not files.exists(self.spark, self.path):
            raise FileNotFoundError(f"there is no table at {self.path}")
        if self._unfinished_swaps():
            raise RuntimeError(
                f"{self.path} is half-way through a replacement; rerun the job if it has stopped"
            )
        schema = (
            StructType.fromDDL(self.schema)
            if isinstance(self.schema, str)
            else self.schema
        )
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        if months is None:
            return reader.parquet(self.path).select(*schema.names)
        if self._belongs_to_stream():
            return self.read().where(F.col("month").isin(list(months)))
        paths = [
            f"{self.path}/month={month}"
            for month in sorted(set(months) & set(self.months()))
        ]
        return (
            reader.parquet(*paths).select(*schema.names)
            if paths
            else create_literal_df(self.spark, [], schema)
        )

    def months(self) -> list[str]:
        """List the month partitions in ascending order without reading any data."""
        names = files.list_names(self.spark, self.path)
        return [
            name.removeprefix("month=") for name in names if name.startswith("month=")
        ]

    def prepare(self) -> MonthTable:
        """Create the table directory if needed and ``recover``. Call before any write that may create the table."""
        files.make_folder(self.spark, self.path)
        return self.recover()

    def recover(self) -> MonthTable:
        """Complete any interrupted partition swaps. Every writer must call this first."""
        if self._belongs_to_stream():
            raise RuntimeError(
                f"{self.path} is written by a streaming job, and no other job may change it"
            )
        for swap_dir in self._unfinished_swaps():
            self._swap_in(swap_dir)
        return self

    def append(self, rows: DataFrame) -> None:
        """Append rows as new files, one per task and month, without shuffling or modifying existing files."""
        self.prepare()
        rows.write.options(**COMPRESSION).partitionBy(*self.partition_by).mode(
            "append"
        ).parquet(self.path)

    def replace(
        self,
        rows: DataFrame,
        months: Iterable[str] = (),
        check: Callable[[MonthTable], None] | None = None,
    ) -> list[str]:
        """Overwrite the partitions present in ``rows`` and return the replaced months.

        ``months`` are overwritten even if they have no new rows. ``check`` validates the staged table before
        the commit, and may ``detach`` months from it or raise to leave the live table unchanged.

        Spark's overwrite deletes a partition before moving the new one in, so a crash in between
        would cause data loss. This method stages the rows under ``_swaps`` first and then swaps
        the partition directories. The replaced partitions are retained under ``_former``.
        """
        self.prepare()
        swap_dir = f"{self.path}/_swaps/{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
        staged = self._staged(swap_dir)
        staged.append(rows)
        for month in set(months) & set(self.months()):
            files.make_folder(self.spark, f"{staged.path}/month={month}")
        if check:
            check(staged)
        replaced_months = staged.months()
        files.touch(self.spark, f"{swap_dir}/_ready")
        self._swap_in(swap_dir)
        return replaced_months

    def detach(self, month: str) -> DataFrame:
        """Move a month partition, if it exists, from the table to ``_detached`` and return its rows."""
        detached = MonthTable(
            self.spark, f"{self.path}/_detached", self.schema, self.partition_by
        ).prepare()
        if month in self.months():
            files.move(
                self.spark,
                f"{self.path}/month={month}",
                f"{detached.path}/month={month}",
            )
        return detached.read([month])

    def expired_folders(self, keep: int = 1) -> list[str]:
        """List the backup directories of all but the latest ``keep`` overwrites, oldest first.

        They are never read and can be deleted at any time. Cleanup is left to the table owner.
        """
        names = files.list_names(self.spark, f"{self.path}/_former")
        return [
            f"{self.path}/_former/{name}" for name in names[: max(len(names) - keep, 0)]
        ]

    def _belongs_to_stream(self) -> bool:
        """Return whether this is a streaming sink, where only logged files are valid; failed attempts leave orphans."""
        return files.exists(self.spark, f"{self.path}/_spark_metadata")

    def _staged(self, swap_dir: str) -> MonthTable:
        return MonthTable(self.spark, f"{swap_dir}/new", self.schema, self.partition_by)

    def _swap_in(self, swap_dir: str) -> None:
        """Publish the staged partitions. Safe to retry at any point, as each stays in ``new`` until published."""
        staged = self._staged(swap_dir)
        live_partitions = set(self._partitions())
        for partition in staged._partitions():
            if partition in live_partitions:
                files.move(
                    self.spark, self.path + partition, f"{swap_dir}/old{partition}"
                )
            files.move(self.spark, staged.path + partition, self.path + partition)
        files.move(
            self.spark, swap_dir, f"{self.path}/_former/{posixpath.basename(swap_dir)}"
        )

    def _unfinished_swaps(self) -> list[str]:
        swap_dirs = [
            f"{self.path}/_swaps/{name}"
            for name in files.list_names(self.spark, f"{self.path}/_swaps")
        ]
        return [
            swap_dir
            for swap_dir in swap_dirs
            if files.exists(self.spark, f"{swap_dir}/_ready")
        ]

    def _partitions(self) -> list[str]:
        """The innermost folders, as ``/month=2024-01``."""
        partitions = [""]
        for column in self.partition_by:
            partitions = [
                f"{parent}/{name}"
                for parent in partitions
                for name in files.list_names(self.spark, self.path + parent)
                if name.startswith(f"{column}=")
            ]
        return partitions


def rebalance_by_month(rows: DataFrame) -> DataFrame:
    """Rebalance rows by month to avoid writing small files; Spark splits skewed months across tasks."""
    return rows.hint("rebalance", "month")


def count_rows_per_month(rows: DataFrame) -> dict[str, int]:
    """Count rows by month. The result has one row per month, so it is safe to collect."""
    return dict(rows.groupBy("month").count().collect())
