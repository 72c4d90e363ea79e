"""Quarantine tables for rejected rows."""

from pyspark.sql import DataFrame

from farelane.sources import files


def set_aside(rows: DataFrame, path: str) -> None:
    """Append rejected rows to a Parquet table, skipping those already present so that reruns are idempotent."""
    spark = rows.sparkSession
    if files.exists(spark, path):
        rows = rows.exceptAll(spark.read.schema(rows.schema).parquet(path))
    rows.hint("rebalance").write.mode("append").parquet(path)
