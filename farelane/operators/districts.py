"""Cluster pickup hotspots into districts: the connected components of neighbouring points.

Points are assigned to a 3D grid with cells so small that all points in a cell are neighbours, without
any comparison. Distances are computed only between nearby cells. Unlike a latitude/longitude grid, a 3D
grid needs no special handling at the poles or the date line.
"""

import math
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelane.functions.geo import EARTH_RADIUS_KM, haversine_km
from farelane.operators.components import label_components
from farelane.operators.zones import pickup_points
from farelane.schema import PICKUP_POINT
from farelane.sources.scratch import materialize

# A cell id encodes the cell's three coordinates as digits in this base, which determines the minimum radius.
_CELL_ID_BASE = 2**21
MIN_RADIUS_KM = 0.02


def cluster_hotspot_districts(
    trips: DataFrame, share_denominator: int = 2000, radius_km: float = 1.0
) -> DataFrame:
    """Assign each pickup hotspot to a district: all hotspots reachable from it in hops of at most ``radius_km``.

    A point is a hotspot if it has at least ``1 / share_denominator`` of the trips, so there are at most
    ``share_denominator`` hotspots regardless of table size. A district is identified by its busiest point.
    """
    if not MIN_RADIUS_KM <= radius_km <= EARTH_RADIUS_KM:
        raise ValueError(
            f"the reach must lie between {MIN_RADIUS_KM} and {EARTH_RADIUS_KM} km"
        )
    points = pickup_points(trips)
    hotspots = points.where(
        F.col("trip_count") * share_denominator
        >= points.agg(F.sum("trip_count")).scalar()
    )
    hotspots = materialize(
        hotspots.withColumn("cube", _grid_cell_id(radius_km)), "busy-points"
    )
    labelled_df = label_components(
        hotspots, "cube", _find_connected_cells(hotspots, radius_km)
    )

    busiest_point = F.min(F.struct(-F.col("trip_count"), *PICKUP_POINT))
    latitude, longitude = PICKUP_POINT
    districts = labelled_df.groupBy("component").agg(
        busiest_point[latitude].alias("district_latitude"),
        busiest_point[longitude].alias("district_longitude"),
        F.count("*").alias("district_points"),
        F.sum("trip_count").alias("district_trips"),
    )
    return labelled_df.join(districts, "component").drop("component", "cube")


def _grid_cell_id(radius_km: float) -> Column:
    """Return the id of the grid cell containing a pickup point. A cell's diagonal is the chord of ``radius_km``."""
    cell_size = 2 * math.sin(radius_km / EARTH_RADIUS_KM / 2) / math.sqrt(3)
    lat, lon = map(F.radians, PICKUP_POINT)
    unit_vector = F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)
    x, y, z = (F.floor(coordinate / cell_size) for coordinate in unit_vector)
    return (x * _CELL_ID_BASE + y) * _CELL_ID_BASE + z


def _find_connected_cells(points: DataFrame, radius_km: float) -> DataFrame:
    """Find cell pairs ``a`` and ``b`` that hold neighbouring points. These are at most two cells apart on each axis."""
    offsets = [
        (x * _CELL_ID_BASE + y) * _CELL_ID_BASE + z
        for x, y, z in product(range(-2, 3), repeat=3)
    ]
    left_df = points.select(*PICKUP_POINT, F.col("cube").alias("a"))
    right_df = left_df.toDF("other_latitude", "other_longitude", "b")
    return (
        left_df.withColumn(
            "step", F.explode(F.lit([offset for offset in offsets if offset > 0]))
        )
        .withColumn("b", F.col("a") + F.col("step"))
        .join(right_df, "b")
        .where(
            haversine_km(*PICKUP_POINT, "other_latitude", "other_longitude")
            <= radius_km
        )
    )
