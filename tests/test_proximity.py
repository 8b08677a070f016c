"""Tests of proximity searches against brute force. Small leaf sizes exercise the code paths for dense areas."""

import random

import pytest

from poiledger.operators.clustering import density_clusters
from poiledger.operators.components import connected_components
from poiledger.operators.coverage import greedy_cover
from poiledger.operators.nearest import nearest_nodes
from poiledger.operators.proximity import (
    build_probes,
    build_radius_tree,
    aggregate_sites,
    search_within_radius,
)
from poiledger.reports.neighbourhoods import cash_point_site_selection
from tests.support.brute_force import haversine_metres, load_nodes
from tests.support.frames import NODE_SCHEMA, assert_rows_equal, create_df


@pytest.fixture(scope="module")
def nodes():
    """Return nodes in a dense cluster, at one location, across the antimeridian, near a pole and scattered globally."""
    rng = random.Random(8)
    dense_cluster = [
        (9 + rng.gauss(0, 0.002), 50 + rng.gauss(0, 0.001)) for _ in range(200)
    ]
    antimeridian_points = [
        ((step * 0.0004 + 360) % 360 - 180, 10.0) for step in range(-30, 30)
    ]
    polar_points = [(lon, 89.9996) for lon in (-170.0, -90.0, 0.0, 45.0, 120.0)]
    isolated_points = [
        (rng.uniform(-180, 180), rng.uniform(-90, 90)) for _ in range(25)
    ]
    positions = (
        dense_cluster
        + [(9.004, 50.002)] * 60
        + antimeridian_points
        + polar_points
        + isolated_points
    )
    return [
        (node_id, *position)
        for node_id, position in zip(rng.sample(range(-99, 900), 350), positions)
    ]


def find_ids_within_radius(radius_m, centre, nodes):
    return {
        node[0]
        for node in nodes
        if haversine_metres(*centre[1:], *node[1:]) <= radius_m
    }


def label_connected_components(neighbours):
    labels = {}
    for start in sorted(neighbours):
        stack = [start]
        while stack:
            if (vertex := stack.pop()) not in labels:
                labels[vertex] = start
                stack += neighbours[vertex]
    return labels


def select_greedy_coverage(demand, candidates, radius_m, max_sites):
    uncovered_ids = {node[0] for node in demand}
    coverage = {
        candidate[0]: find_ids_within_radius(radius_m, candidate, demand)
        for candidate in candidates
    }
    for rank in range(1, max_sites + 1):
        best_id = min(
            coverage,
            key=lambda node_id: (-len(coverage[node_id] & uncovered_ids), node_id),
        )
        if not (gain := len(coverage[best_id] & uncovered_ids)):
            return
        uncovered_ids -= coverage[best_id]
        yield rank, best_id, gain, len(uncovered_ids)


@pytest.mark.parametrize("every", [2, 200], ids=["many targets", "fewer than wanted"])
def test_nearest_nodes_match_brute_force(spark, nodes, every):
    targets, expected = nodes[::every], []
    for node_id, *position in nodes:
        candidates = [
            (haversine_metres(*position, *target[1:]), target[0])
            for target in targets
            if target[0] != node_id
        ]
        nearest = sorted(
            candidates, key=lambda candidate: (round(candidate[0], 3), candidate[1])
        )[:3]
        expected += [
            (node_id, rank, target_id, distance)
            for rank, (distance, target_id) in enumerate(nearest, 1)
        ]
    nearest_df = nearest_nodes(
        create_df(spark, nodes, NODE_SCHEMA),
        create_df(spark, targets, NODE_SCHEMA),
        3,
        leaf_items=16,
    )
    assert_rows_equal(nearest_df, expected)


def test_radius_totals_are_preaggregated_and_match_brute_force(spark, nodes):
    points_df = create_df(spark, nodes, NODE_SCHEMA)
    tree = build_radius_tree(aggregate_sites(points_df), 300, leaf_items=4)
    partial_totals_df = search_within_radius(
        build_probes(points_df, 300), tree
    ).partial_totals(["weight"])
    expected = [
        (node[0], len(find_ids_within_radius(300, node, nodes))) for node in nodes
    ]
    assert_rows_equal(partial_totals_df.groupBy("node_id").sum("weight"), expected)
    assert partial_totals_df.count() < sum(total for _, total in expected) / 2


@pytest.mark.parametrize("min_nodes", [1, 5])
def test_density_clusters_match_brute_force(spark, nodes, min_nodes):
    neighbours = {node[0]: find_ids_within_radius(100, node, nodes) for node in nodes}
    core_ids = {
        node_id for node_id in neighbours if len(neighbours[node_id]) >= min_nodes
    }
    labels = label_connected_components(
        {core_id: neighbours[core_id] & core_ids for core_id in core_ids}
    )
    expected = [
        (
            node_id,
            node_id in core_ids,
            min(
                (labels[core_id] for core_id in neighbours[node_id] & core_ids),
                default=None,
            ),
        )
        for node_id in neighbours
    ]
    clustered_df = density_clusters(
        create_df(spark, nodes, NODE_SCHEMA), 100, min_nodes, leaf_items=2
    )
    assert_rows_equal(clustered_df.drop("lon", "lat"), expected)


@pytest.mark.parametrize("max_edges_per_task", [0, 100, 10_000])
def test_connected_components_of_path_and_star_graphs(spark, max_edges_per_task):
    rng = random.Random(9)
    edges = [(vertex, vertex + 1) for vertex in range(300)] + [
        (-7, leaf) for leaf in range(1_000, 1_200)
    ]
    edges += [tuple(rng.sample(range(2_000, 2_300), 2)) for _ in range(120)]
    neighbours = {}
    for a, b in edges:
        neighbours.setdefault(a, []).append(b)
        neighbours.setdefault(b, []).append(a)
    edges_df = create_df(
        spark, [*edges, *edges[:9], (5_000, 5_000)], "a bigint, b bigint"
    )
    assert_rows_equal(
        connected_components(edges_df, max_edges_per_task),
        label_connected_components(neighbours).items(),
    )


def test_greedy_cover_matches_brute_force_in_dense_areas(spark, nodes):
    demand_df = aggregate_sites(create_df(spark, nodes, NODE_SCHEMA))
    candidates_df = create_df(spark, nodes[::3], NODE_SCHEMA)
    assert_rows_equal(
        greedy_cover(demand_df, candidates_df, 150, 5, leaf_items=4),
        select_greedy_coverage(nodes, nodes[::3], 150, 5),
    )


def test_cash_point_site_selection_matches_brute_force(spark, data_dir):
    def filter_nodes(predicate):
        return [
            (node["node_id"], node["lon"], node["lat"])
            for node in load_nodes(data_dir)
            if predicate(node["tags"])
        ]

    cash_points = filter_nodes(lambda tags: tags.get("amenity") in ("bank", "atm"))
    uncovered_shops = [
        shop
        for shop in filter_nodes(lambda tags: "shop" in tags)
        if not find_ids_within_radius(1_000, shop, cash_points)
    ]
    supermarkets = filter_nodes(lambda tags: tags.get("shop") == "supermarket")
    assert_rows_equal(
        cash_point_site_selection(spark, data_dir),
        select_greedy_coverage(uncovered_shops, supermarkets, 1_000, 10),
    )
