"""Detect malformed CSV lines that a permissive read would silently corrupt, and repair them where possible.

Both operators take a table of raw lines (``file_id``, ``line_no``, ``line``) and require no shuffle.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from farelane.functions.csv_text import (
    field_count,
    try_parse_as,
    split_fields,
    parse_trip_columns,
)
from farelane.schema import TRIP_COLUMNS, TRIP_SCHEMA
from farelane.sources.trip_csv import is_data_line

TRIP_FIELD_COUNT = len(TRIP_COLUMNS)

# When a line break is missing, one trip's last field and the next trip's id merge into a single field.
_CONCATENATED_FIELD_COUNT = 2 * TRIP_FIELD_COUNT - 1
_RECORD_BOUNDARY_PATTERN = r"(?s)\A(.*)([0-9a-f]{40})\z"


@dataclass(frozen=True)
class LineValidationResult:
    """Valid lines parsed as typed trips, and invalid lines with their rejection reasons."""

    accepted: DataFrame
    quarantined: DataFrame


def validate_lines(lines: DataFrame) -> DataFrame:
    """Parse data lines into typed trips, adding ``field_count``, ``bad_columns`` and ``reason`` (null if valid)."""
    raw_cols = {name: f"{name}_text" for name in TRIP_COLUMNS}
    parse_failures = [
        F.when(
            F.col(raw_cols[field.name]).isNotNull() & F.col(field.name).isNull(),
            field.name,
        )
        for field in TRIP_SCHEMA
        if field.dataType != StringType()
    ]
    reason = (
        F.when(F.col("field_count") < TRIP_FIELD_COUNT, "too_few_fields")
        .when(F.col("field_count") > TRIP_FIELD_COUNT, "too_many_fields")
        .when(F.col("bad_columns").isNotNull(), "unreadable_value")
    )
    return (
        lines.where(is_data_line())
        .select(
            "*",
            field_count("line").alias("field_count"),
            split_fields("line", list(raw_cols.values())),
        )
        .withColumns(
            {
                field.name: try_parse_as(F.col(raw_cols[field.name]), field.dataType)
                for field in TRIP_SCHEMA
            }
        )
        .withColumn(
            "bad_columns", F.nullif(F.concat_ws(",", *parse_failures), F.lit(""))
        )
        .withColumn("reason", reason)
        .drop(*raw_cols.values())
    )


def quarantine_bad_lines(lines: DataFrame, folder: str) -> LineValidationResult:
    """Write valid lines as typed trips to ``outcome=accepted`` and invalid ones to ``outcome=quarantine``.

    The input is read and parsed once. Raises if the written row count differs from the number of data lines read.
    """
    observation = Observation()
    observed_df = lines.observe(
        observation, F.count_if(is_data_line()).alias("data_lines")
    )
    is_invalid = F.col("reason").isNotNull()
    validated_df = validate_lines(observed_df).withColumns(
        {
            "line": F.when(is_invalid, F.col("line")),
            "outcome": F.when(is_invalid, "quarantine").otherwise("accepted"),
        }
    )
    validated_df.write.partitionBy("outcome").parquet(folder)

    stored_df = lines.sparkSession.read.schema(validated_df.schema).parquet(folder)
    lines_read = observation.get["data_lines"]
    lines_stored = stored_df.count()
    if lines_stored != lines_read:
        raise RuntimeError(
            f"read {lines_read} data lines, but {folder} holds {lines_stored} good and bad ones"
        )
    return LineValidationResult(
        accepted=stored_df.where(F.col("outcome") == "accepted").select(*TRIP_COLUMNS),
        quarantined=stored_df.where(F.col("outcome") == "quarantine").select(
            "file_id", "line_no", "reason", "field_count", "bad_columns", "line"
        ),
    )


def recover_concatenated_rows(lines: DataFrame) -> DataFrame:
    """Recover both trips, as ``piece`` 1 and 2, from each line that is missing the line break between two pages."""
    cols = [f"field_{index}" for index in range(_CONCATENATED_FIELD_COUNT)]
    leading = cols[: TRIP_FIELD_COUNT - 1]
    boundary = cols[TRIP_FIELD_COUNT - 1]
    trailing = cols[TRIP_FIELD_COUNT:]
    # A quoted location keeps its quotes when an id follows it, because they no longer enclose the field.
    location = F.regexp_replace(
        F.regexp_extract(boundary, _RECORD_BOUNDARY_PATTERN, 1), r'(?s)\A"(.*)"\z', "$1"
    )
    first_trip = (F.lit(1), *leading, F.nullif(location, F.lit("")))
    second_trip = (
        F.lit(2),
        F.regexp_extract(boundary, _RECORD_BOUNDARY_PATTERN, 2),
        *trailing,
    )
    return (
        lines.where(is_data_line() & (field_count("line") == _CONCATENATED_FIELD_COUNT))
        .select("file_id", "line_no", split_fields("line", cols))
        .where(F.col(boundary).rlike(_RECORD_BOUNDARY_PATTERN))
        .select(
            "file_id",
            "line_no",
            F.stack(F.lit(2), *first_trip, *second_trip).alias("piece", *TRIP_COLUMNS),
        )
        .withColumns(parse_trip_columns())
    )
