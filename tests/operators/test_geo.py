"""Test radius searches against a brute-force comparison of all pairs."""

import math
import random

import pytest

from polyloom.operators.geo import (
    EARTH_RADIUS_M,
    count_and_nearest,
    distance_m,
    points_within,
)
from tests.support.compare import assert_same_rows, collect_sorted_rows

SCHEMA = "id long, lat double, lon double"
RADIUS_M = 3000


def haversine(point_a, point_b):
    (lat_a, lon_a), (lat_b, lon_b) = (
        map(math.radians, point[1:]) for point in (point_a, point_b)
    )
    term = (
        math.sin((lat_b - lat_a) / 2) ** 2
        + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    )
    return 2 * EARTH_RADIUS_M * math.asin(math.sqrt(term))


def scatter(count, seed):
    """Generate random points in a city-sized area, along the antimeridian and around the North Pole."""
    rng = random.Random(seed)
    samplers = [
        lambda: (48 + rng.random() / 10, 11 + rng.random() / 10),
        lambda: (rng.random() / 20, rng.choice([-1, 1]) * (180 - rng.random() / 30)),
        lambda: (90 - rng.random() / 25, rng.uniform(-180, 180)),
    ]
    return [(point_id, *samplers[point_id % 3]()) for point_id in range(count)]


@pytest.fixture(scope="module")
def places():
    centres = [*scatter(30, 1), (99, -40.0, 0.0)]
    points = scatter(900, 2)
    points += [(1000 + i, *centres[0][1:]) for i in range(20)]
    pairs = (
        (centre[0], point[0], haversine(centre, point))
        for centre in centres
        for point in points
    )
    return centres, points, [pair for pair in pairs if pair[2] <= RADIUS_M]


def test_distance(frame):
    df = frame(
        "a double, b double, c double, d double",
        (0.0, 0.0, 0.0, 90.0),
        (None, 0.0, 0.0, 0.0),
    )
    assert_same_rows(
        df.select(distance_m(*"abcd")), [(math.pi / 2 * EARTH_RADIUS_M,), (None,)]
    )


def test_points_within(frame, places):
    centres, points, pairs = places
    actual = points_within(
        frame(SCHEMA, *centres), frame(SCHEMA, *points, (-1, 91.0, 0.0)), RADIUS_M
    )
    assert_same_rows(actual.drop("distance_m"), [pair[:2] for pair in pairs])


def test_count_and_nearest_is_exact_after_repeated_cell_subdivision(frame, places):
    centres, points, pairs = places
    actual = collect_sorted_rows(
        count_and_nearest(
            frame(SCHEMA, *centres), frame(SCHEMA, *points), RADIUS_M, leaf_points=3
        )
    )
    assert len(actual) == len(centres)
    for centre, count, nearest, metres in actual:
        in_range = sorted(
            (distance, point)
            for pair_centre, point, distance in pairs
            if pair_centre == centre
        )
        assert count == len(in_range)
        assert (metres, nearest) == (
            pytest.approx(in_range[0], abs=1e-6) if in_range else (None, None)
        )
