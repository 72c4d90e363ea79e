"""A versioned trip table that supports rolling back a bad merge.

Each change writes the affected months to new Parquet folders. A version is a small manifest file mapping each
month to its folder, so versions share unchanged months and a rollback moves no data.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from farelane.schema import CLEAN_SCHEMA
from farelane.sources import files
from farelane.sources.literals import create_literal_df
from farelane.sources.month_table import MonthTable


class VersionedTable:
    """A versioned table. Like ``MonthTable``, it is read and overwritten by month and allows one writer at a time."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType = CLEAN_SCHEMA
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._made = files.ManagedFolders(spark, f"{path}/data", "part=")

    def versions(self) -> list[int]:
        """Return the available versions, oldest first. Version numbers start at 1."""
        return sorted(
            int(name) for name in files.list_names(self.spark, f"{self.path}/versions")
        )

    def read(
        self, months: Iterable[str] | None = None, version: int | None = None
    ) -> DataFrame:
        """Read the given months (default: all) of a version (default: latest). Raise LookupError if it has expired."""
        manifest = self._parts(version)
        selected_months = (
            manifest.keys() if months is None else manifest.keys() & set(months)
        )
        if not selected_months:
            return create_literal_df(self.spark, [], self.schema)
        folders = [
            f"{self.path}/data/{manifest[month]}/month={month}"
            for month in sorted(selected_months)
        ]
        reader = self.spark.read.schema(self.schema).option(
            "basePath", f"{self.path}/data"
        )
        return reader.parquet(*folders).select(*self.schema.names)

    def origins(self) -> list[tuple[int, str, int]]:
        """List each available version and month, with the oldest available version sharing that month's folder."""
        oldest_versions: dict[tuple[str, str], int] = {}
        return [
            (version, month, oldest_versions.setdefault((month, part), version))
            for version in self.versions()
            for month, part in self._parts(version).items()
        ]

    def recover(self) -> VersionedTable:
        """Do nothing: an interrupted write commits no version, so there is nothing to recover."""
        return self

    def replace(self, rows: DataFrame, months: Iterable[str] = ()) -> list[str]:
        """Commit a version that overwrites the month partitions present in ``rows``, and return those months.

        Partitions listed in ``months`` are replaced even if there are no rows for them.
        """
        manifest, months_to_clear = self._parts() if self.versions() else {}, set(
            months
        )
        manifest = {
            month: part
            for month, part in manifest.items()
            if month not in months_to_clear
        }
        with files.temporary_folder(self.spark, f"{self.path}/data") as staging_path:
            staging_table = MonthTable(self.spark, staging_path, self.schema)
            staging_table.append(rows)
            new_parts = {month: self._made.make() for month in staging_table.months()}
            for month, part in new_parts.items():
                files.move(
                    self.spark,
                    f"{staging_path}/month={month}",
                    f"{self.path}/data/{part}/month={month}",
                )
        self._commit(manifest | new_parts)
        return list(new_parts)

    def restore(self, version: int) -> None:
        """Roll back by committing a new version with exactly the rows of an earlier one."""
        self._commit(self._parts(version))

    def expire(self, keep: int) -> list[str]:
        """Expire all but the latest ``keep`` versions, and delete folders that are no longer referenced.

        Only folders written by this instance are deleted. Unreferenced folders from other runs are returned
        for the table's owner to delete. This operation is idempotent.
        """
        if keep < 1:
            raise ValueError("at least the newest version must be kept")
        for version in self.versions()[:-keep]:
            files.move(
                self.spark,
                f"{self.path}/versions/{version}",
                f"{self.path}/expired/{version}",
            )
        referenced_parts = {
            part
            for version in self.versions()
            for part in self._parts(version).values()
        }
        self._made.remove_all_but(referenced_parts)
        remaining_parts = files.list_names(self.spark, f"{self.path}/data")
        return [
            f"{self.path}/data/{part}"
            for part in remaining_parts
            if part not in referenced_parts
        ]

    def _parts(self, version: int | None = None) -> dict[str, str]:
        """Read a version's manifest, which maps each month to its folder."""
        available_versions = self.versions()
        if not available_versions:
            raise FileNotFoundError(f"there is no table at {self.path}")
        if version is not None and version not in available_versions:
            raise LookupError(
                f"version {version} of {self.path} has expired or never existed; it has {available_versions}"
            )
        return json.loads(
            files.read_bytes(
                self.spark, f"{self.path}/versions/{version or available_versions[-1]}"
            )
        )

    def _commit(self, manifest: dict[str, str]) -> None:
        """Publish a version with a single rename, so readers never see a partial manifest."""
        draft_path = f"{self.path}/drafts/{uuid.uuid4().hex}"
        files.write_bytes(
            self.spark, draft_path, json.dumps(manifest, sort_keys=True).encode()
        )
        files.move(
            self.spark,
            draft_path,
            f"{self.path}/versions/{max(self.versions(), default=0) + 1}",
        )
