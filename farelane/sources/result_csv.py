"""Read and write report results and predictions as CSV with a header."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from farelane.functions.csv_text import CSV_OPTIONS

_OPTIONS = {**CSV_OPTIONS, "header": "true", "lineSep": "\n"}


def write_result_csv(rows: DataFrame, folder: str) -> None:
    """Write rows to a new directory, preserving order. Nulls become empty fields and empty strings become ``""``."""
    rows.write.options(**_OPTIONS).csv(folder)


def read_result_csv(
    spark: SparkSession, path: str, schema: StructType | str, multi_line: bool = True
) -> DataFrame:
    """Read a result CSV with an explicit schema, so that a month like ``2024-01`` stays a string.

    Disable ``multi_line`` for large results with no embedded newlines, since Spark cannot
    split a file across tasks in multiline mode.
    """
    # With the default nullValue, Spark would also read empty strings as null.
    reader = spark.read.options(**_OPTIONS, multiLine=multi_line, nullValue="\0")
    return reader.schema(schema).csv(path)


def export_result_csv(rows: DataFrame, folder: str) -> DataFrame:
    """Write a small result to CSV and read it back to avoid recomputing it."""
    write_result_csv(rows, folder)
    return read_result_csv(rows.sparkSession, folder, rows.schema)
