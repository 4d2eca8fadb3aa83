"""Tests that compare spatial joins and connected components with brute-force reference implementations."""

import math
import random
from collections import defaultdict
from itertools import combinations

import pytest

from reviewmill.operators.components import connected_components
from reviewmill.operators.matching import link_stores
from reviewmill.operators.spatial import find_nearest_points, join_within_radius
from tests.support import assert_same_rows, make_df

POINT_COLUMNS = "id int, name string, latitude double, longitude double"


def reference_haversine_km(a, b) -> float:
    (lat_a, lon_a), (lat_b, lon_b) = (map(math.radians, point[-2:]) for point in (a, b))
    h = (
        math.sin((lat_b - lat_a) / 2) ** 2
        + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    )
    return 2 * 6371 * math.asin(math.sqrt(min(h, 1)))


def random_points(seed: int, count: int, clusters) -> list[tuple]:
    """Generate random points named "a" or "b" around clusters given as (latitude, longitude, spread in degrees)."""
    rng, points = random.Random(seed), []
    for n in range(count):
        latitude, longitude, spread = rng.choice(clusters)
        latitude = 90 - abs(90 - latitude - rng.uniform(-spread, spread) / 2)
        longitude = (longitude + rng.uniform(-spread, spread) + 180) % 360 - 180
        points.append((n, rng.choice("aaab"), latitude, longitude))
    return points


def reference_components(nodes, edges) -> set[frozenset]:
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            component_by_node.update(
                dict.fromkeys(
                    merged := component_by_node[a] | component_by_node[b], merged
                )
            )
    return set(component_by_node.values())


# Covers the whole globe, a dense cluster a few metres wide, the antimeridian and the North Pole.
GLOBAL_CLUSTERS = [(0, 0, 180), (40, -75, 0.0001), (52, 180, 1), (90, 0, 2)]


@pytest.mark.parametrize("radius", [0.004, 50, 3000, 30_000])
def test_join_within_radius_matches_brute_force(spark, radius):
    queries = random_points(1, 120, GLOBAL_CLUSTERS)
    targets = random_points(2, 120, GLOBAL_CLUSTERS)
    actual = join_within_radius(
        make_df(spark, POINT_COLUMNS, queries),
        make_df(spark, POINT_COLUMNS, targets),
        radius,
        by=["name"],
    )
    expected = [
        (a[0], b[0])
        for a in queries
        for b in targets
        if a[1] == b[1] and reference_haversine_km(a, b) <= radius
    ]
    assert expected
    assert_same_rows(actual.select("id", "target.id"), expected)


@pytest.mark.parametrize(
    "clusters", [GLOBAL_CLUSTERS, [(40, -75, 0.01)]], ids=["anywhere", "one far crowd"]
)
def test_finds_nearest_point_at_any_distance(spark, clusters):
    queries = random_points(3, 200, GLOBAL_CLUSTERS)
    targets = random_points(4, 1500, clusters)
    invalid = [(-1, "a", None, 0.0), (-2, "a", 91.0, 0.0), (-3, "a", float("nan"), 0.0)]
    actual = find_nearest_points(
        make_df(spark, POINT_COLUMNS, queries + invalid),
        make_df(spark, POINT_COLUMNS, targets + invalid),
        by=["name"],
    )
    expected = [
        (
            *query[1:],
            min(
                (reference_haversine_km(query, p), p[0])
                for p in targets
                if p[1] == query[1]
            )[1],
        )
        for query in queries
    ]
    assert_same_rows(
        actual.select("name", "latitude", "longitude", "target.id"), expected
    )


def test_connected_components_on_sorted_chain_star_and_random_graphs(spark):
    rng = random.Random(5)
    edges = (
        [(n, n + 1) for n in range(300)]
        + [(1500, n) for n in range(1000, 1400)]
        + [(7, 7), (1, 0)]
    )
    edges += [
        (rng.randrange(2000, 2300), rng.randrange(2300, 2600)) for _ in range(350)
    ]
    nodes_by_component = defaultdict(set)
    for node, component in (
        labels := connected_components(make_df(spark, "a int, b int", edges)).collect()
    ):
        nodes_by_component[component].add(node)
    nodes = {node for edge in edges for node in edge}
    assert len(labels) == len(nodes)
    assert set(map(frozenset, nodes_by_component.values())) == reference_components(
        nodes, edges
    )


def test_link_stores_handles_dense_clusters_and_transitive_matches(spark):
    points = random_points(
        6, 500, [(40, -75, 0.025), (40.1, -75, 0.00001), (52, 180, 0.04), (90, 0, 0.3)]
    )
    listings = [
        ("GY"[n % 2], str(n % 480), name, latitude, longitude)
        for n, name, latitude, longitude in points
    ]
    node_ids = {listing: ":".join(listing[:2]) for listing in listings}
    edges = [
        (node_ids[a], node_ids[b])
        for a, b in combinations(listings, 2)
        if a[2] == b[2] and reference_haversine_km(a, b) <= 0.2
    ]
    stores = reference_components(node_ids.values(), edges)
    assert len(stores) > 50
    df = make_df(
        spark,
        "source string, business_id string, name string, latitude double, longitude double",
        listings,
    )
    expected = [
        (*node_id.split(":"), min(store), len(store))
        for store in stores
        for node_id in store
    ]
    assert_same_rows(link_stores(df, 0.2), expected)
