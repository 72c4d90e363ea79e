"""Scratch directories on the cluster's shared storage, where results survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from farelane.sources import files

_open_scopes: list[str] = []


def new_folder(spark: SparkSession, prefix: str) -> str:
    """The path of a folder under ``spark.checkpoint.dir`` that nobody has used before."""
    parent = _open_scopes[-1] if _open_scopes else get_scratch_root(spark)
    return f"{parent}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch directories that any thread created while the context was active.

    Results that depend on them must be written elsewhere or collected before the context exits.
    """
    with files.temporary_folder(spark, get_scratch_root(spark)) as folder:
        _open_scopes.append(folder)
        try:
            yield
        finally:
            _open_scopes.remove(folder)


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write the DataFrame to a scratch table and read it back, so it is computed only once.

    This truncates the lineage and lets Spark plan downstream joins using the table's actual size.
    """
    spark = df.sparkSession
    folder = new_folder(spark, prefix)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def get_scratch_root(spark: SparkSession) -> str:
    """The library's own folder under ``spark.checkpoint.dir``."""
    return f"{_get_checkpoint_dir(spark).rstrip('/')}/farelane"


def _get_checkpoint_dir(spark: SparkSession) -> str:
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if configured_dir:
        return configured_dir
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="farelane-"))
    return sc.getCheckpointDir()
