"""Raw and cleaned trip schemas, and constants shared across jobs.

Timestamps are local times without a time zone, so results do not depend on the session time zone.
"""

from pyspark.sql.types import StructType


def _build_schema(**column_types: str) -> StructType:
    schema = StructType()
    for name, type_name in column_types.items():
        schema.add(name, type_name)
    return schema


# The raw trip columns as published by the city, in file order.
TRIP_SCHEMA = _build_schema(
    trip_id="string",
    taxi_id="string",
    trip_start_timestamp="timestamp_ntz",
    trip_end_timestamp="timestamp_ntz",
    trip_seconds="integer",
    trip_miles="float",
    pickup_census_tract="string",
    dropoff_census_tract="string",
    pickup_community_area="integer",
    dropoff_community_area="integer",
    fare="float",
    tips="float",
    tolls="float",
    extras="float",
    trip_total="float",
    payment_type="string",
    company="string",
    pickup_centroid_latitude="float",
    pickup_centroid_longitude="float",
    pickup_centroid_location="string",
    dropoff_centroid_latitude="float",
    dropoff_centroid_longitude="float",
    dropoff_centroid_location="string",
)
TRIP_COLUMNS = tuple(TRIP_SCHEMA.names)

# A feed record: ingestion metadata followed by the trip columns.
FEED_SCHEMA = StructType(
    [
        *_build_schema(feed_id="long", batch_no="integer", received_at="timestamp_ntz"),
        *TRIP_SCHEMA,
    ]
)

START = "trip_start_timestamp"
END = "trip_end_timestamp"
PICKUP_POINT = ("pickup_centroid_latitude", "pickup_centroid_longitude")
DROPOFF_POINT = ("dropoff_centroid_latitude", "dropoff_centroid_longitude")
AREAS = ("pickup_community_area", "dropoff_community_area")
CENSUS_TRACTS = ("pickup_census_tract", "dropoff_census_tract")
LOCATION_TEXTS = ("pickup_centroid_location", "dropoff_centroid_location")
CHARGES = ("fare", "tips", "tolls", "extras")

CLEAN_SCHEMA = StructType(
    [
        *(
            field
            for field in TRIP_SCHEMA
            if field.name not in CENSUS_TRACTS + LOCATION_TEXTS
        ),
        *_build_schema(
            pickup_centroid_location_longitude="double",
            pickup_centroid_location_latitude="double",
            dropoff_centroid_location_longitude="double",
            dropoff_centroid_location_latitude="double",
            direct_distance="double",
            month="string",
        ),
    ]
)

# Sentinel values that replace a missing start time or area during cleaning.
UNKNOWN_START = "1990-01-01 00:00:00"
UNKNOWN_MONTH = "1990-01"
UNKNOWN_AREA = -1
