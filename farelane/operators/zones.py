"""Cluster pickups into demand zones whose centroids are candidate taxi waiting locations."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelane.functions.geo import has_valid_coordinates
from farelane.schema import PICKUP_POINT
from farelane.sources.scratch import materialize

LATITUDE, LONGITUDE = PICKUP_POINT

_MAX_ITERATIONS = 200
_CELL_DEGREES = 0.002
_GRID_RADIUS_CELLS = 48


def pickup_points(trips: DataFrame) -> DataFrame:
    """Count trips per pickup point with valid coordinates."""
    return (
        trips.where(has_valid_coordinates(*PICKUP_POINT))
        .groupBy(*PICKUP_POINT)
        .agg(F.count("*").alias("trip_count"))
    )


def cluster_demand_zones(
    trips: DataFrame, zone_count: int = 12, tolerance: float = 0.0001
) -> DataFrame:
    """Assign each pickup point a ``zone`` and its centroid, using k-means weighted by trip count.

    Centroids are initialized to the busiest points, which Spark ML's k-means does not support, so the
    final cost is no worse than using those points. Each iteration assigns all points in Spark, aggregates
    the zones on a fixed grid, and refines the centroids with many cheap local steps on that summary.
    It converges when every centroid is within ``tolerance`` degrees of the mean of its points.
    """
    points = materialize(pickup_points(trips), "pickup-points")
    busiest_points = (
        points.orderBy(F.desc("trip_count"), *PICKUP_POINT)
        .select(*PICKUP_POINT)
        .take(zone_count)
    )
    if not busiest_points:
        return _assign_nearest_centroid(points, np.zeros((1, 2)))

    centroids = np.array(busiest_points)
    for _ in range(_MAX_ITERATIONS):
        assignments = _assign_nearest_centroid(points, centroids)
        zone_ids, coords, weights = _summarise(assignments)
        means = _compute_weighted_centroids(zone_ids, coords, weights, len(centroids))
        is_empty = np.isnan(means[:, 0])
        if is_empty.any():
            centroids[is_empty.argmax()] = _find_farthest_point(assignments)
        elif np.linalg.norm(means - centroids, axis=1).max() <= tolerance:
            return assignments
        else:
            centroids = _run_lloyd_iterations(means, coords, weights)
    raise RuntimeError(f"the zones still moved after {_MAX_ITERATIONS} passes")


def _assign_nearest_centroid(points: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Add the coordinates and 1-based zone number of each point's nearest centroid."""
    sq_dists = ", ".join(
        f"pow({LATITUDE} - {y!r}D, 2) + pow({LONGITUDE} - {x!r}D, 2)"
        for y, x in centroids.tolist()
    )
    latitudes, longitudes = centroids.T.tolist()
    return (
        points.withColumn("squares", F.expr(f"array({sq_dists})"))
        .withColumn(
            "zone", F.array_position("squares", F.array_min("squares")).cast("int")
        )
        .select(
            *points.columns,
            "zone",
            F.element_at(F.lit(latitudes), F.col("zone")).alias("centre_latitude"),
            F.element_at(F.lit(longitudes), F.col("zone")).alias("centre_longitude"),
        )
    )


def _centroid_offsets() -> tuple[Column, Column]:
    return F.col(LATITUDE) - F.col("centre_latitude"), F.col(LONGITUDE) - F.col(
        "centre_longitude"
    )


def _summarise(assignments: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Collect the 0-based zone index, mean coordinates and trip count of each grid cell around a centroid.

    Points outside the grid are clamped to the outermost cells, so a zone has at most 97 x 97 cells.
    """
    radius = F.lit(_GRID_RADIUS_CELLS)
    cell_keys = [
        F.greatest(-radius, F.least(radius, F.rint(offset / _CELL_DEGREES)))
        for offset in _centroid_offsets()
    ]
    weight = F.col("trip_count").cast("double")
    mean_coords = [
        (F.sum(weight * F.col(name)) / F.sum(weight)).alias(name)
        for name in PICKUP_POINT
    ]
    cells = assignments.groupBy("zone", *cell_keys).agg(
        *mean_coords, F.sum(weight).alias("trips")
    )
    columns = cells.select("zone", *PICKUP_POINT, "trips").toArrow().columns
    zone_ids, latitudes, longitudes, weights = (column.to_numpy() for column in columns)
    return zone_ids - 1, np.column_stack([latitudes, longitudes]), weights


def _compute_weighted_centroids(
    zone_ids: np.ndarray, coords: np.ndarray, weights: np.ndarray, zone_count: int
) -> np.ndarray:
    """Return each zone's weighted mean coordinates, or NaN for an empty zone."""
    total_weights = np.bincount(zone_ids, weights, zone_count)
    weighted_sums = np.column_stack(
        [np.bincount(zone_ids, weights * axis, zone_count) for axis in coords.T]
    )
    return weighted_sums / np.where(total_weights > 0, total_weights, np.nan)[:, None]


def _run_lloyd_iterations(
    centroids: np.ndarray, coords: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Run Lloyd's algorithm on grid cells. Cell assignments are valid point assignments, so cost never increases."""
    for _ in range(_MAX_ITERATIONS):
        zone_ids = np.argmin(
            [((coords - centroid) ** 2).sum(axis=1) for centroid in centroids], axis=0
        )
        new_centroids = _compute_weighted_centroids(
            zone_ids, coords, weights, len(centroids)
        )
        if np.isnan(new_centroids).any() or np.array_equal(new_centroids, centroids):
            break
        centroids = new_centroids
    return centroids


def _find_farthest_point(assignments: DataFrame) -> tuple[float, float]:
    return (
        assignments.orderBy(F.hypot(*_centroid_offsets()).desc(), *PICKUP_POINT)
        .select(*PICKUP_POINT)
        .first()
    )
