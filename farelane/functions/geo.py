"""WKT point parsing and great-circle distances."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from farelane.functions.numbers import is_finite

EARTH_RADIUS_KM = 6371
KM_PER_MILE = 1.609344

# Used to parse "POINT (longitude latitude)" for the cleaned table. The latitude pattern doesn't accept a sign.
LONGITUDE_PATTERN = r"POINT \(([-\d.]+)"
LATITUDE_PATTERN = r"POINT \([-.\d]+ ([\d.]+)\)"

_STRICT_POINT_PATTERN = r"\APOINT \((-?\d+(?:\.\d+)?) (-?\d+(?:\.\d+)?)\)\z"


def parse_point(wkt: Column | str) -> tuple[Column, Column]:
    """Extract longitude and latitude from a WKT point anywhere in a string. Each is null if it can't be parsed.

    Negative latitudes return null; use ``parse_signed_point`` for those.
    """
    return _extract_double(wkt, LONGITUDE_PATTERN, 1), _extract_double(
        wkt, LATITUDE_PATTERN, 1
    )


def parse_signed_point(wkt: Column | str) -> tuple[Column, Column]:
    """Return x and y if the string exactly matches ``POINT (x y)``, otherwise two nulls."""
    return _extract_double(wkt, _STRICT_POINT_PATTERN, 1), _extract_double(
        wkt, _STRICT_POINT_PATTERN, 2
    )


def _extract_double(text: Column | str, pattern: str, group: int) -> Column:
    return F.regexp_extract(text, pattern, group).try_cast("double")


def has_valid_coordinates(latitude: str, longitude: str) -> Column:
    """Check that both coordinates are finite and not the (0, 0) that faulty devices report. Never null."""
    return is_finite(latitude, longitude) & (
        (F.col(latitude) != 0) | (F.col(longitude) != 0)
    )


def haversine_km(
    lat_a: Column | str, lon_a: Column | str, lat_b: Column | str, lon_b: Column | str
) -> Column:
    """Return the distance in km between two points given in degrees; null or NaN if a coordinate is null or non-finite.

    The haversine formula stays accurate for points a few metres apart and is exactly 0 for identical points.
    """
    lat_a_rad = F.radians(lat_a)
    lat_b_rad = F.radians(lat_b)
    sin_half_dlat = F.sin((lat_b_rad - lat_a_rad) / 2)
    sin_half_dlon = F.sin((F.radians(lon_b) - F.radians(lon_a)) / 2)
    haversine = (
        sin_half_dlat**2 + F.cos(lat_a_rad) * F.cos(lat_b_rad) * sin_half_dlon**2
    )
    # abs handles rounding errors just outside [0, 1]; unlike least and greatest, it propagates null and NaN.
    return (
        2
        * EARTH_RADIUS_KM
        * F.atan2(F.sqrt(F.abs(haversine)), F.sqrt(F.abs(1 - haversine)))
    )
