"""Test zones, districts, speed clipping and tariffs against NumPy references computed on the full dataset."""

import numpy as np
import pytest

from farelane.ml import tariffs
from farelane.operators import components, districts, snapshot, speeds, zones
from farelane.plans import activity, models, quality
from farelane.sources.literals import create_literal_df
from tests.support import assert_same_rows, connect_duckdb, raw_trips, make_trip, values

POINTS_SQL = """
SELECT pickup_centroid_latitude::DOUBLE AS y, pickup_centroid_longitude::DOUBLE AS x, count(*) FROM trips_raw
WHERE isfinite(x + y) AND (x <> 0 OR y <> 0) GROUP BY ALL ORDER BY count(*) DESC, y, x
"""


def pickups(spark, points):
    rows = [
        make_trip(pickup_centroid_latitude=y, pickup_centroid_longitude=x)
        for y, x, n in points
        for _ in range(n)
    ]
    return raw_trips(spark, rows)


def assert_valid_zoning(assignments, zone_count):
    """Validate k-means assignments given as (latitude, longitude, trips, zone, centroid lat, centroid lon)."""
    rows = np.array(sorted(assignments, key=lambda row: (-row[2], *row[:2])))
    points = rows[:, :2]
    weights = rows[:, 2]
    zone_ids = rows[:, 3]
    assigned_centroids = rows[:, 4:]

    def min_distances(centroids):
        return np.linalg.norm(points[:, None] - centroids, axis=2).min(axis=1)

    assert sorted(set(zone_ids)) == list(range(1, zone_count + 1))
    for mask in (zone_ids == zone_id for zone_id in set(zone_ids)):
        assert (
            np.abs(
                assigned_centroids[mask] - np.average(points[mask], 0, weights[mask])
            ).max()
            <= 0.0001
        )
    assert np.linalg.norm(points - assigned_centroids, axis=1) == pytest.approx(
        min_distances(np.unique(assigned_centroids, axis=0))
    )
    assert (
        weights @ min_distances(assigned_centroids) ** 2
        <= weights @ min_distances(points[:zone_count]) ** 2
    )


def test_zones_converge_and_cost_no_more_than_busiest_point_baseline(spark, data_dir):
    assignments = values(activity.pickup_zones(spark, data_dir))
    assert_same_rows(
        [row[:3] for row in assignments],
        connect_duckdb(data_dir).sql(POINTS_SQL).fetchall(),
    )
    if assignments:
        assert_valid_zoning(assignments, 12)


def test_one_zone_per_point_when_fewer_points_than_zones(spark):
    assert_valid_zoning(
        values(
            zones.cluster_demand_zones(
                pickups(spark, [(1.0, 2.0, 3), (1.0, 3.0, 1), (0.0, 0.0, 9)])
            )
        ),
        2,
    )


def test_empty_zone_is_reinitialized(spark):
    # Both points in the middle cluster are reassigned once the neighbouring centroids move.
    collinear_points = [
        (0, 50),
        (1, 50),
        (3.875, 49),
        (4.125, 49),
        (7, 50),
        (4.25, 49),
        (4.375, 49),
        (4.5, 49),
    ]
    trips = pickups(spark, [(1.0, float(x), count) for x, count in collinear_points])
    assert_valid_zoning(values(zones.cluster_demand_zones(trips, zone_count=3)), 3)


def test_districts_match_transitive_closure_of_neighbour_graph(spark, data_dir):
    points = np.array(connect_duckdb(data_dir).sql(POINTS_SQL).fetchall()).reshape(
        -1, 3
    )
    hotspots = points[points[:, 2] * 2000 >= points[:, 2].sum()]
    lat_rad = np.radians(hotspots[:, :1])
    lon_rad = np.radians(hotspots[:, 1:2])
    cosine = np.sin(lat_rad) * np.sin(lat_rad.T) + np.cos(lat_rad) * np.cos(
        lat_rad.T
    ) * np.cos(lon_rad - lon_rad.T)
    reachable = (6371 * np.arccos(cosine.clip(-1, 1)) <= 1).astype(float)
    for _ in range(11):
        reachable = np.sign(reachable @ reachable)
    expected = [
        (
            y,
            x,
            int(trip_count),
            *hotspots[members.argmax(), :2].tolist(),
            int(members.sum()),
            int(members @ hotspots[:, 2]),
        )
        for (y, x, trip_count), members in zip(
            hotspots.tolist(), reachable, strict=True
        )
    ]
    assert_same_rows(values(activity.hotspot_districts(spark, data_dir)), expected)


def test_long_chain_across_antimeridian_forms_one_district(spark):
    chain = [
        (1.0, sign * (180 - step / 128), 1) for sign in (1, -1) for step in range(100)
    ]
    actual = districts.cluster_hotspot_districts(
        pickups(spark, [*chain, (5.0, 5.0, 1)])
    )
    assert sorted(values(actual.select("district_points").distinct())) == [(1,), (200,)]


@pytest.mark.parametrize(
    "max_local_links", [5, 1000], ids=["contracted", "merged at once"]
)
def test_labels_connected_components(spark, monkeypatch, max_local_links):
    monkeypatch.setattr(components, "MAX_LOCAL_LINKS", max_local_links)
    chain = [(node + 1, node) for node in range(39)]
    star = [(40, node) for node in range(40, 60)]
    edges = create_literal_df(spark, chain + star * 2, "a bigint, b bigint")
    nodes_by_component = {}
    for node, component in sorted(
        values(components.label_components(spark.range(61), "id", edges))
    ):
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(nodes_by_component.values()) == [
        list(range(40)),
        list(range(40, 60)),
        [60],
    ]


def reference_clipped_stats(area_speeds, max_passes=20):
    inliers, passes = np.array(area_speeds), 0
    while passes < max_passes and inliers.min() < inliers.max():
        in_bounds = np.abs(inliers - inliers.mean()) <= 3 * inliers.std(ddof=1)
        if in_bounds.all():
            break
        inliers, passes = inliers[in_bounds], passes + 1
    return (
        len(area_speeds),
        len(inliers),
        passes,
        float(inliers.mean()),
        float(inliers.min()),
        float(inliers.max()),
    )


def test_sigma_clipping_matches_numpy_reference(spark, data_dir):
    areas = connect_duckdb(data_dir).sql(
        """SELECT coalesce(pickup_community_area, -1), list(trip_miles::DOUBLE * 3600 / trip_seconds) FROM trips_raw
           WHERE trip_seconds > 0 AND trip_miles > 0 AND isfinite(trip_miles) GROUP BY 1"""
    )
    expected = [
        (area, *reference_clipped_stats(area_speeds))
        for area, area_speeds in areas.fetchall()
    ]
    assert_same_rows(values(quality.speed_outlier_clipping(spark, data_dir)), expected)


@pytest.fixture(params=["broadcast", "salted join"])
def any_join(request, monkeypatch):
    """Run a test with the default broadcast join, then with a lower broadcast threshold to force a salted join."""
    if request.param == "salted join":
        monkeypatch.setattr(snapshot, "MAX_BROADCAST_ROWS", 1)


def test_sigma_clipping_respects_max_passes_and_keeps_constant_speeds(spark, any_join):
    miles_by_area = {
        1: [20.0] * 30 + [2.0**power for power in range(10, 100, 10)],
        2: [0.125] * 40,
        3: [7.0],
    }
    rows = [
        make_trip(pickup_community_area=a, trip_miles=m, trip_seconds=3600)
        for a in miles_by_area
        for m in miles_by_area[a]
    ]
    expected = [
        (area, *reference_clipped_stats(miles, max_passes=3))
        for area, miles in miles_by_area.items()
    ]
    assert_same_rows(
        values(speeds.sigma_clip_speeds(raw_trips(spark, rows), max_passes=3)), expected
    )


def assert_minimal_loss(fit, samples):
    """Assert that ``fit`` matches the Huber loss of 1,000 IRLS iterations on (miles, seconds, fare) samples."""
    miles, seconds, fares = np.array(samples, dtype=float).T
    design = np.column_stack([np.ones(len(fares)), miles, seconds / 60])

    def huber_loss(coefficients):
        abs_residuals = np.abs(fares - design @ coefficients)
        return np.where(
            abs_residuals <= 1, abs_residuals**2 / 2, abs_residuals - 0.5
        ).mean()

    reference_coefficients = np.zeros(3)
    for _ in range(1000):
        sqrt_weights = (
            np.maximum(1, np.abs(fares - design @ reference_coefficients)) ** -0.5
        )
        reference_coefficients = np.linalg.lstsq(
            design * sqrt_weights[:, None], fares * sqrt_weights
        )[0]
    assert fit.trip_count == len(samples)
    assert fit.mean_loss == pytest.approx(
        huber_loss([fit.base_fare, fit.per_mile, fit.per_minute])
    )
    assert fit.mean_loss == pytest.approx(huber_loss(reference_coefficients), rel=1e-4)


def test_tariff_fit_minimizes_huber_loss(spark, data_dir):
    companies = connect_duckdb(data_dir).sql(
        """SELECT company, list((trip_miles, trip_seconds, fare)) FROM trips_raw
           WHERE company IS NOT NULL AND trip_seconds > 0 AND trip_miles > 0 AND fare > 0
                 AND isfinite(trip_miles + fare)
           GROUP BY company HAVING count(*) >= 30"""
    )
    samples_by_company = dict(companies.fetchall())
    for fit in models.fare_robust_fit(spark, data_dir).collect():
        assert_minimal_loss(fit, samples_by_company.pop(fit.company))
    assert not samples_by_company


def test_tariff_fit_handles_exact_fares_outliers_and_collinear_features(
    spark, any_join
):
    exact = [
        (miles, 60 * minutes, 3 + 2 * miles + minutes / 4)
        for miles in range(1, 9)
        for minutes in range(1, 6)
    ]
    samples_by_company = {
        "perfect": exact,
        "faulty": exact
        + [(miles, seconds, 10 * fare) for miles, seconds, fare in exact[::13]],
        "one route": [(2, 600, fare) for _, _, fare in exact],
        "one speed": [(miles, 120 * miles, fare) for miles, _, fare in exact],
        "too small": exact[:29],
    }
    rows = [
        make_trip(company=company, trip_miles=miles, trip_seconds=seconds, fare=fare)
        for company, samples in samples_by_company.items()
        for miles, seconds, fare in samples
    ]
    fits = {
        fit.company: fit
        for fit in tariffs.fit_tariffs(raw_trips(spark, rows)).collect()
    }
    assert fits.keys() == samples_by_company.keys() - {"too small"}
    for company, fit in fits.items():
        assert_minimal_loss(fit, samples_by_company[company])
    assert fits["faulty"].per_mile == pytest.approx(2, abs=0.05)
