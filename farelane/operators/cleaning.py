"""Clean raw trips for use by all reports and models. None of these transformations requires a shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelane.functions.geo import haversine_km, parse_point
from farelane.functions.times import (
    timestamp_ntz_literal,
    parse_month_start,
    format_month,
)
from farelane.schema import (
    AREAS,
    CENSUS_TRACTS,
    CHARGES,
    DROPOFF_POINT,
    LOCATION_TEXTS,
    PICKUP_POINT,
    START,
    UNKNOWN_AREA,
    UNKNOWN_START,
)

# Inclusive start time range of the standard half-year extract.
HALF_YEAR = ("2024-01-01 00:00:00", "2024-06-30 23:59:59")


def clean_trips(raw_trips: DataFrame) -> DataFrame:
    """Clean and enrich trips, returning one row per input row. Extra columns pass through.

    Drops the mostly empty census tracts, parses the location strings into coordinates, adds
    ``direct_distance`` and ``month``, and fills missing values as ``fill_missing_values`` describes.
    """
    return fill_missing_values(
        add_direct_distance(parse_locations(raw_trips.drop(*CENSUS_TRACTS)))
    )


def parse_locations(trips: DataFrame) -> DataFrame:
    """Replace each location string with ``_longitude`` and ``_latitude`` columns."""
    coordinates = {}
    for name in LOCATION_TEXTS:
        coordinates[f"{name}_longitude"], coordinates[f"{name}_latitude"] = parse_point(
            name
        )
    return trips.withColumns(coordinates).drop(*LOCATION_TEXTS)


def add_direct_distance(trips: DataFrame) -> DataFrame:
    """Add the great-circle distance in km between pickup and dropoff, or 0 if either point is unknown."""
    distance = haversine_km(*PICKUP_POINT, *DROPOFF_POINT)
    return trips.withColumn("direct_distance", distance).fillna(0, "direct_distance")


def fill_missing_values(trips: DataFrame) -> DataFrame:
    """Fill missing values and derive ``month`` from the start time.

    Null or NaN charges, seconds and miles become 0, missing areas -1, and missing start times
    midnight on 1990-01-01. End times and totals stay null because they have no safe default.
    """
    start = F.coalesce(START, timestamp_ntz_literal(UNKNOWN_START))
    defaults = dict.fromkeys(
        (*CHARGES, "trip_seconds", "trip_miles"), 0
    ) | dict.fromkeys(AREAS, UNKNOWN_AREA)
    return trips.fillna(defaults).withColumns(
        {START: start, "month": format_month(start)}
    )


def filter_by_start_range(
    trips: DataFrame, min_start: str, max_start: str
) -> DataFrame:
    """Keep trips that start from ``min_start`` to ``max_start``, inclusive. The filter is pushed down to the scan."""
    return trips.where(
        F.col(START).between(
            timestamp_ntz_literal(min_start), timestamp_ntz_literal(max_start)
        )
    )


def filter_by_start_month(trips: DataFrame, month: str) -> DataFrame:
    """Keep trips that start in a ``yyyy-MM`` month. Unlike a filter on the month string, this one is pushed down."""
    lower, upper = (
        F.add_months(parse_month_start(F.lit(month)), offset).cast("timestamp_ntz")
        for offset in (0, 1)
    )
    return trips.where((F.col(START) >= lower) & (F.col(START) < upper))
