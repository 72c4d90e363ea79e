"""Queries that read, validate and repair landed CSV files."""

from pyspark.sql import DataFrame, SparkSession

from farelane.operators import csv_repair
from farelane.schema import TRIP_SCHEMA
from farelane.sources import tables
from farelane.sources.scratch import new_folder
from farelane.sources.trip_csv import is_data_line, read_trip_csv, write_csv_lines

_PARSERS_SQL = {
    "string": "{0}",
    "int": r"TRY_CAST(regexp_extract({0}, '^-?\d+$') AS INT)",
    "float": r"list_filter([TRY_CAST(regexp_extract({0}, '^-?[\d.]+$') AS FLOAT)], lambda x: isfinite(x))[1]",
    "timestamp_ntz": "try_strptime({0}, '%Y-%m-%dT%H:%M:%S.%g')",
}
_VALUES_SQL = {
    field.name: _PARSERS_SQL[field.dataType.simpleString()].format(
        f"fields[{position}]"
    )
    for position, field in enumerate(TRIP_SCHEMA, start=1)
}

SPLIT_FIELDS_SQL = r"""list_transform(
    regexp_extract_all(line || ',', '((?:[^,"]|"[^"]*")*),', 1),
    lambda field: nullif(replace(regexp_replace(field, '^"(.*)"$', '\1'), '""', '"'), ''))"""
TRIP_FROM_FIELDS_SQL = ", ".join(
    f"{value} AS {name}" for name, value in _VALUES_SQL.items()
)
_DATA_LINES_SQL = f"""
SELECT *, {SPLIT_FIELDS_SQL} AS fields FROM trip_csv_lines WHERE line_no <> 1 AND trim(line) <> ''
"""


def csv_typed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the landed lines to CSV files and read them with the trip schema, keeping rows with invalid values."""
    csv_dir = new_folder(spark, "landed-csv")
    write_csv_lines(
        tables.trip_csv_lines(spark, data_dir).where(is_data_line()), csv_dir
    )
    return read_trip_csv(spark, csv_dir)


TYPED_CSV_TRIPS_SQL = f"SELECT {TRIP_FROM_FIELDS_SQL} FROM ({_DATA_LINES_SQL})"


def csv_quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid lines as typed trips and return the quarantined lines with their rejection reasons."""
    lines = tables.trip_csv_lines(spark, data_dir)
    return csv_repair.quarantine_bad_lines(
        lines, new_folder(spark, "checked-lines")
    ).quarantined


_UNPARSEABLE_COLUMNS_SQL = ", ".join(
    f"CASE WHEN fields[{position}] IS NOT NULL AND {value} IS NULL THEN '{name}' END"
    for position, (name, value) in enumerate(_VALUES_SQL.items(), start=1)
)
BAD_LINES_SQL = f"""
SELECT file_id, line_no,
       CASE WHEN field_count < 23 THEN 'too_few_fields'
            WHEN field_count > 23 THEN 'too_many_fields'
            ELSE 'unreadable_value' END AS reason,
       field_count, bad_columns, line
FROM (SELECT *, len(fields)::INT AS field_count, nullif(concat_ws(',', {_UNPARSEABLE_COLUMNS_SQL}), '') AS bad_columns
      FROM ({_DATA_LINES_SQL}))
WHERE field_count <> 23 OR bad_columns IS NOT NULL
"""


def csv_recover_glued_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover both trips from each line concatenated by a missing newline between two downloaded pages."""
    return csv_repair.recover_concatenated_rows(tables.trip_csv_lines(spark, data_dir))


CONCATENATED_TRIPS_SQL = f"""
WITH glued AS (
    SELECT * FROM ({_DATA_LINES_SQL}) WHERE len(fields) = 45 AND regexp_matches(fields[23], '[0-9a-f]{{40}}$')
), pieces AS (
    SELECT file_id, line_no, 1 AS piece, fields[1:22] || [nullif(left(fields[23], -40), '')] AS fields FROM glued
    UNION ALL
    SELECT file_id, line_no, 2, [right(fields[23], 40)] || fields[24:45] FROM glued
)
SELECT file_id, line_no, piece, {TRIP_FROM_FIELDS_SQL} FROM pieces
"""
