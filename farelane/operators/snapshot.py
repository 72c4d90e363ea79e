"""Per-group aggregates that are materialized once and joined back to the detail rows."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelane.sources.scratch import materialize

MAX_BROADCAST_ROWS = 50_000
MAX_BROADCAST_BYTES = 16 * 2**20
NUM_SALTS = 16


@dataclass(frozen=True)
class Snapshot:
    """A materialized table without lineage, so iterative plans don't grow and executor loss needs no recomputation.

    There are usually few groups (companies, areas, models), in which case the table is broadcast. A table
    that exceeds the broadcast limits is written to shared storage and uses a salted join instead.
    """

    rows: DataFrame
    small: bool

    @classmethod
    def take(cls, df: DataFrame) -> Snapshot:
        """Eagerly materialize ``df`` as a snapshot."""
        arrow_table = df.limit(MAX_BROADCAST_ROWS + 1).toArrow()
        if (
            arrow_table.num_rows <= MAX_BROADCAST_ROWS
            and arrow_table.nbytes <= MAX_BROADCAST_BYTES
        ):
            return cls(
                df.sparkSession.createDataFrame(arrow_table, df.schema), small=True
            )
        return cls(materialize(df, "snapshot"), small=False)

    def where(self, condition: Column) -> Snapshot:
        """Return a snapshot filtered by ``condition``."""
        return replace(self, rows=self.rows.where(condition))

    def select(self, *columns: Column | str) -> Snapshot:
        """Return a snapshot with only the given columns, which may be aliased."""
        return replace(self, rows=self.rows.select(*columns))

    def named(self, *names: str) -> Snapshot:
        """Return a snapshot with all columns renamed to ``names``."""
        return replace(self, rows=self.rows.toDF(*names))

    def attach_to(self, df: DataFrame, *keys: str, how: str = "inner") -> DataFrame:
        """Join the snapshot to ``df`` on ``keys``, handling skewed groups. ``how`` must be inner or left."""
        if self.small:
            return df.join(F.broadcast(self.rows), list(keys), how)
        salted_df = df.withColumn(
            "_salt", F.pmod(F.hash(*df.columns), F.lit(NUM_SALTS))
        )
        replicated_df = self.rows.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), F.lit(NUM_SALTS - 1)))
        )
        return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")
