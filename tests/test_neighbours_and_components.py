import math
import random

import pytest

from cartilha.operators.components import connected_components
from cartilha.operators.neighbours import find_nearest_neighbours
from tests.support import assert_rows_equal, collect_rows, table

SCHEMA = "id int, area string, x double, y double, z double"


def make_gaussian_points(
    rng: random.Random, count: int, stddev: float, mean: float = 0.0
) -> list[tuple]:
    return [tuple(rng.gauss(mean, stddev) for _ in range(3)) for _ in range(count)]


def brute_force_knn(points: list[tuple], k: int, same_area: bool) -> list[tuple]:
    def euclidean_distance(a: tuple, b: tuple) -> float:
        dx, dy, dz = (p - q for p, q in zip(a[2:], b[2:], strict=True))
        return math.sqrt(dx * dx + dy * dy + dz * dz)

    rows = []
    for point in points:
        candidates = [
            p for p in points if p != point and (p[1] == point[1] or not same_area)
        ]
        nearest = sorted(
            (euclidean_distance(point, other), other[0]) for other in candidates
        )[:k]
        rows += [
            (point[0], rank, other, dist)
            for rank, (dist, other) in enumerate(nearest, start=1)
        ]
    return rows


RNG = random.Random(5)
POINT_DISTRIBUTIONS = {
    "clumps and outliers": make_gaussian_points(RNG, 200, 1)
    + make_gaussian_points(RNG, 100, 1e-7, 0.5)
    + make_gaussian_points(RNG, 3, 500),
    "a third at one spot": make_gaussian_points(RNG, 100, 1) + [(0.25, 0.0, -0.0)] * 50,
    "lattice with ties": [
        (float(x), float(y), 0.0) for x in range(-6, 6) for y in range(9)
    ],
    "all at the origin": [(0.0, 0.0, 0.0)] * 9,
    "fewer than k": make_gaussian_points(RNG, 4, 1),
    "one point": make_gaussian_points(RNG, 1, 1),
    "no points": [],
}


@pytest.mark.parametrize("shape", POINT_DISTRIBUTIONS)
def test_nearest_neighbours_match_brute_force(spark, shape):
    points = [
        (n, "all", *coords) for n, coords in enumerate(POINT_DISTRIBUTIONS[shape])
    ]
    result = find_nearest_neighbours(
        table(spark, SCHEMA, *points), "id", ["x", "y", "z"], k=5
    )
    assert_rows_equal(result, brute_force_knn(points, 5, same_area=False))


def test_nearest_neighbours_are_restricted_to_same_area(spark):
    areas = ["north", "south", None] * 40 + ["tiny"] * 2
    coords = make_gaussian_points(random.Random(6), len(areas), 1)
    points = [(n, area, *coords[n]) for n, area in enumerate(areas)]
    result = find_nearest_neighbours(
        table(spark, SCHEMA, *points), "id", ["x", "y", "z"], 3, ["area"]
    )
    assert_rows_equal(result, brute_force_knn(points, 3, same_area=True))


def test_connected_components_handles_path_star_self_loop_and_duplicate_edges(spark):
    path_edges = [(n + 1, n) for n in range(300)]
    star_edges = [(1000, n) for n in range(1001, 1200)]
    degenerate_edges = [(2000, 2000), (2001, 2002), (2002, 2001), (2001, 2002)]
    nodes_by_component: dict[int, list[int]] = {}
    edges_df = table(spark, "a int, b int", *path_edges, *star_edges, *degenerate_edges)
    for node, component in collect_rows(connected_components(edges_df)):
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == [
        list(range(301)),
        list(range(1000, 1200)),
        [2000],
        [2001, 2002],
    ]
    assert all(
        component_id in nodes for component_id, nodes in nodes_by_component.items()
    )


def test_empty_graph_has_no_components(spark):
    assert collect_rows(connected_components(table(spark, "a int, b int"))) == []
