"""Read and write trip CSV files: 23 positional fields, with one header line per file."""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.functions.csv_text import CSV_OPTIONS, split_fields, parse_trip_columns
from farelane.schema import TRIP_COLUMNS

HEADER = ",".join(TRIP_COLUMNS)

_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def read_trip_csv(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read CSV files into the fixed trip schema.

    Lines end in LF or CRLF. The first line of each file is always skipped, as are lines containing only
    spaces; every other line produces exactly one row. A missing or malformed field becomes null without
    affecting the rest of the row; fields after the 23rd are ignored.
    """
    return _parse_lines(spark.read.text(path, lineSep="\n"))


def stream_trip_csv(spark: SparkSession, folder: str, **options: str) -> DataFrame:
    """Stream the CSV files that land in a folder, using the same parsing rules as ``read_trip_csv``."""
    return _parse_lines(spark.readStream.options(**options).text(folder, lineSep="\n"))


def _parse_lines(lines: DataFrame) -> DataFrame:
    """Parse lines into trips. Files are read as text because Spark's CSV source silently drops tab-only lines."""

    @F.pandas_udf("boolean")
    def is_first_line(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        """Flag the first line of each file.

        No built-in expression can access the previous row without a shuffle. Only one number per line leaves the JVM.
        """
        previous_key = 0
        for file_keys in batches:
            yield (file_keys != 0) & (
                file_keys != file_keys.shift(fill_value=previous_key)
            )
            previous_key = file_keys.iloc[-1]

    file_key = F.when(
        F.col("_metadata.file_block_start") == 0, F.xxhash64("_metadata.file_path")
    ).otherwise(0)
    line = F.expr(
        r"IF(endswith(value, '\r'), left(value, length(value) - 1), value) AS line"
    )
    return (
        lines.select(
            line, is_first_line.asNondeterministic()(file_key).alias("is_header")
        )
        .where(~F.col("is_header") & (F.trim("line") != ""))
        .select(split_fields("line", TRIP_COLUMNS))
        .withColumns(parse_trip_columns())
    )


def write_trip_csv(trips: DataFrame, folder: str) -> None:
    """Write raw trips as CSV that round-trips through ``read_trip_csv``. Empty strings and NaN read back as null."""
    writer = trips.select(*TRIP_COLUMNS).write.options(
        **CSV_OPTIONS, header=True, timestampNTZFormat=_TIME_FORMAT
    )
    writer.csv(folder)


def is_data_line() -> Column:
    """Return a predicate that matches raw CSV lines that are neither a header nor blank."""
    return (F.col("line_no") != 1) & (F.trim("line") != "")


def write_csv_lines(lines: DataFrame, folder: str, append: bool = False) -> None:
    """Write the preformatted CSV lines in column ``line`` unchanged, adding a header to each file.

    Each task writes its own partition, so there is no shuffle and a very large source file or
    download is split into many normal-sized files.
    """
    # The ID's upper 31 bits are the partition ID and its lower 33 bits are the row index within the partition.
    is_first_row = F.monotonically_increasing_id() == F.shiftleft(
        F.spark_partition_id().cast("long"), 33
    )
    text = F.explode(
        F.when(is_first_row, F.array(F.lit(HEADER), "line")).otherwise(F.array("line"))
    )
    lines.select(text).write.option("maxRecordsPerFile", 0).mode(
        "append" if append else "errorifexists"
    ).text(folder)
