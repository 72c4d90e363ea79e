"""Parse CSV text stored in a column: split lines and fields, and validate the format for each type."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    FloatType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from farelane.schema import TRIP_SCHEMA

# Quotes inside a quoted field are escaped by doubling, and whitespace is preserved.
CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# A plain cast is too permissive: it parses "1260" as a year and "NaN" or "12d" as an amount.
_TYPE_PATTERNS = {
    TimestampNTZType(): r"\A\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d+)?\z",
    IntegerType(): r"\A-?\d+\z",
    FloatType(): r"\A-?[\d.]+(?:[eE][-+]?\d+)?\z",
}


def data_lines(body: Column | str) -> Column:
    """Return the non-empty lines of CSV text, excluding the header. Supports LF and CRLF line endings."""
    lines = F.split(F.replace(body, F.lit("\r\n"), F.lit("\n")), "\n")
    return F.array_remove(F.slice(lines, 2, F.octet_length(body)), "")


def field_count(line: Column | str) -> Column:
    """Count the fields in a line, including empty ones. Commas inside quotes are not delimiters."""
    text = F.col(line) if isinstance(line, str) else line
    unquoted = F.when(
        text.contains('"'), F.regexp_replace(text, '"[^"]*"', "")
    ).otherwise(text)
    return (
        F.octet_length(unquoted) - F.octet_length(F.replace(unquoted, F.lit(","))) + 1
    )


def build_string_schema(names: Sequence[str]) -> StructType:
    """Build a schema with a string field for each name."""
    return StructType([StructField(name, StringType()) for name in names])


def split_fields(line: Column | str, names: Sequence[str]) -> Column:
    """Split a CSV line into one string column per name, by position. Empty and missing fields are null."""
    # A generator expression makes Spark parse the line once, however many filters and columns reference its fields.
    return F.inline(
        F.array(
            F.from_csv(line, build_string_schema(names).simpleString(), CSV_OPTIONS)
        )
    )


def try_parse_as(text: Column, data_type: DataType) -> Column:
    """Parse a string column as ``data_type``, returning null on malformed input or overflow."""
    if data_type == StringType():
        return text
    value = F.when(text.rlike(_TYPE_PATTERNS[data_type]), text).try_cast(data_type)
    if data_type != FloatType():
        return value
    # Infinity times zero is NaN. Unlike a ``when`` check, this lets Spark parse the string only once.
    return F.nanvl(
        value + value * F.lit(0).cast(data_type), F.lit(None).cast(data_type)
    )


def parse_trip_columns() -> dict[str, Column]:
    """Map each trip column to an expression that parses it from the string column of the same name."""
    return {
        field.name: try_parse_as(F.col(field.name), field.dataType)
        for field in TRIP_SCHEMA
    }
