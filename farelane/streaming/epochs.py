"""Idempotent table writes for ``foreachBatch``, which may be called twice for the same micro-batch (epoch)."""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from farelane.sources import files
from farelane.sources.literals import create_literal_df


@dataclass(frozen=True)
class EpochTable:
    """A Parquet table with one ``epoch=N`` partition per micro-batch, so retried writes create no duplicates.

    Each epoch is computed only from its input and from earlier epochs, which are immutable.
    """

    spark: SparkSession
    path: str
    schema: StructType | str

    def write(self, epoch: int, rows: DataFrame) -> DataFrame:
        """Write an epoch's rows unless the epoch is already committed, and return the stored rows.

        Output from an incomplete attempt is moved to ``_abandoned``, which Parquet readers ignore.
        """
        folder = self._folder(epoch)
        commit_marker = f"{self.path}/_finished/{epoch}"
        if not files.exists(self.spark, commit_marker):
            if files.exists(self.spark, folder):
                files.move(
                    self.spark,
                    folder,
                    f"{self.path}/_abandoned/{epoch}-{uuid.uuid4().hex}",
                )
            rows.write.parquet(folder)
            files.touch(self.spark, commit_marker)
        return self._read([epoch])

    def read(self) -> DataFrame:
        """Read all committed epochs."""
        return self._read(self._finished())

    def latest(self, before: int | None = None) -> DataFrame:
        """Read the latest committed epoch, optionally limited to epochs earlier than ``before``.

        Intended for tables in which each epoch is a full snapshot of the result.
        """
        return self._read(
            [epoch for epoch in self._finished() if before is None or epoch < before][
                -1:
            ]
        )

    def _finished(self) -> list[int]:
        return sorted(map(int, files.list_names(self.spark, f"{self.path}/_finished")))

    def _folder(self, epoch: int) -> str:
        return f"{self.path}/epoch={epoch}"

    def _read(self, epochs: list[int]) -> DataFrame:
        if not epochs:
            return create_literal_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*map(self._folder, epochs))
