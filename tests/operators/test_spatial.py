import math
import random

import pytest

from millrace.operators.spatial import EARTH_RADIUS_KM, sum_of_neighbors
from tests.support import assert_rows_equal, make_df

POINTS_SCHEMA = "id int, layer int, latitude double, longitude double, value double"


def haversine_km(point_a, point_b):
    lat1, lon1, lat2, lon2 = map(math.radians, (*point_a[2:4], *point_b[2:4]))
    sin_half_dlat = math.sin((lat2 - lat1) / 2)
    sin_half_dlon = math.sin((lon2 - lon1) / 2)
    haversine = sin_half_dlat**2 + math.cos(lat1) * math.cos(lat2) * sin_half_dlon**2
    return 2 * EARTH_RADIUS_KM * math.asin(min(1, math.sqrt(haversine)))


@pytest.mark.parametrize("few", [4, 1000])
def test_neighbor_sums_match_brute_force(spark, few):
    rng = random.Random(9)
    coords = [(rng.gauss(40, 0.3), rng.gauss(7, 0.3)) for _ in range(250)]
    coords += [(rng.uniform(89.3, 90), rng.uniform(-180, 180)) for _ in range(60)]
    coords += [
        (rng.gauss(0, 0.3), rng.choice([-1, 1]) * rng.uniform(179.5, 180))
        for _ in range(60)
    ]
    coords += [(40.0, 7.0)] * 200 + [(-30.0, 0.0)]
    points = [
        (point_id, point_id % 2, *coord, float(rng.randrange(100)))
        for point_id, coord in enumerate(coords)
    ]

    def build_expected_row(point):
        neighbor_values = [
            other[4]
            for other in points
            if other != point
            and other[1] == point[1]
            and haversine_km(point, other) <= 50
        ]
        return (*point, len(neighbor_values), float(sum(neighbor_values)))

    result = sum_of_neighbors(
        make_df(spark, POINTS_SCHEMA, points), ["layer"], "value", 50, few
    )
    assert_rows_equal(result, map(build_expected_row, points))


def test_radius_is_inclusive(spark):
    radius_deg = math.degrees(50 / EARTH_RADIUS_KM)
    points = [
        (0, 0, 0.0, 0.0, 1.0),
        (1, 0, radius_deg, 0.0, 2.0),
        (2, 0, -radius_deg * 1.000001, 0.0, 4.0),
    ]
    result = sum_of_neighbors(
        make_df(spark, POINTS_SCHEMA, points), ["layer"], "value", 50
    )
    assert_rows_equal(
        result.select("id", "neighbor_sum"), [(0, 2.0), (1, 1.0), (2, 0.0)]
    )


def test_neighbor_sum_preserves_precision_when_own_value_is_large(spark):
    points = [(0, 0, 1.0, 1.0, 1e12), (1, 0, 1.01, 1.0, 12.3), (2, 1, 1.0, 1.0, -1e18)]
    points += [(3, 1, 1.0, 1.0, 12.3), (4, 1, 1.0, 1.0, 0.0)]
    result = sum_of_neighbors(
        make_df(spark, POINTS_SCHEMA, points), ["layer"], "value", 50
    )
    assert_rows_equal(
        result.select("id", "neighbor_sum"), enumerate([12.3, 1e12, 12.3, -1e18, -1e18])
    )
