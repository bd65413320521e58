"""Tests for graph and clustering operators and the zone analyses that use them, checked against brute force."""

from collections import Counter
from itertools import combinations, product
from random import Random

import pytest

from farelake.feeds import GREEN, YELLOW
from farelake.operators.frames import local_rows
from farelake.operators.graph import connected_components, page_rank, shortest_paths
from farelake.operators.proximity import cluster_nearby
from farelake.plans.analytics.routes import zone_flow_rank, zone_travel_times
from tests.support import collect_sorted_rows, make_trip, write_table


def reference_pagerank(weights: dict, damping: float = 0.85) -> dict:
    nodes = {node for edge in weights for node in edge}
    out_weights = Counter(src for src, _ in Counter(weights).elements())
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(300):
        contributions = Counter()
        for (src, dst), weight in weights.items():
            contributions[dst] += damping * scores[src] * weight / out_weights[src]
        scores = {
            node: contributions[node] + (1 - contributions.total()) / len(nodes)
            for node in nodes
        }
    return scores


def run_all_paths(costs: dict) -> list[tuple]:
    nodes = {node for edge in costs for node in edge}
    shortest = {edge: (cost, 1) for edge, cost in costs.items()}
    for via, src, dst in product(nodes, repeat=3):
        if src != dst and (src, via) in shortest and (via, dst) in shortest:
            candidate = tuple(map(sum, zip(shortest[src, via], shortest[via, dst])))
            shortest[src, dst] = min(shortest.get((src, dst), candidate), candidate)
    return sorted((*edge, *path) for edge, path in shortest.items())


def get_connected_components(edges) -> set[frozenset]:
    component_by_node = {}
    for src, dst in edges:
        merged = frozenset(
            {src, dst, *component_by_node.get(src, ()), *component_by_node.get(dst, ())}
        )
        component_by_node |= dict.fromkeys(merged, merged)
    return set(component_by_node.values())


def make_edges_df(spark, edge_values: dict, value_column: str):
    rows = [(*edge, value) for edge, value in edge_values.items()]
    return local_rows(spark, rows, f"src bigint, dst bigint, {value_column} bigint")


@pytest.mark.parametrize(
    "weights",
    [
        {(1, 2): 5, (1, 3): 1, (2, 1): 1, (2, 2): 2, (3, -4): 7, (5, 1): 1},
        {(1, 2): 1, (2, 1): 1, (3, 1): 1, (4, 4): 9},
        {(0, leaf): 1 for leaf in range(1, 30)},
    ],
    ids=["mixed", "traps", "dead ends"],
)
def test_page_rank_matches_power_iteration(spark, weights):
    ranks_df = page_rank(make_edges_df(spark, weights, "weight"), 0.5, tolerance=1e-7)
    assert dict(collect_sorted_rows(ranks_df)) == pytest.approx(
        reference_pagerank(weights, 0.5), abs=1e-7
    )


def test_shortest_paths_match_floyd_warshall(spark):
    rng = Random(3)
    costs = {tuple(rng.sample(range(14), 2)): rng.randrange(1, 5) for _ in range(40)}
    costs |= {(node, node + 1): 9 for node in range(20, 31)}
    assert collect_sorted_rows(
        shortest_paths(make_edges_df(spark, costs, "cost"))
    ) == run_all_paths(costs)


def test_empty_graph_has_no_ranks_or_paths(spark):
    assert page_rank(make_edges_df(spark, {}, "weight")).isEmpty()
    assert shortest_paths(make_edges_df(spark, {}, "cost")).isEmpty()


def test_connected_components_of_long_chain_star_and_self_loop(spark):
    chain = Random(4).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((300, leaf) for leaf in range(200, 240)),
        (500, 500),
    ]
    expected = sorted(
        (node, min(component))
        for component in get_connected_components(edges)
        for node in component - {min(component)}
    )
    assert (
        collect_sorted_rows(
            connected_components(local_rows(spark, edges, "src int, dst int"))
        )
        == expected
    )


def test_clusters_match_pairwise_comparison(spark):
    rng, max_distance = Random(5), 10
    # The points straddle a strip boundary at x = 5120, and a third of them form one dense hotspot.
    points = {
        (rng.randrange(2), rng.randrange(5000, 5250), rng.randrange(250))
        for _ in range(400)
    }
    points |= {(0, rng.randrange(5115, 5135), rng.randrange(20)) for _ in range(250)}
    neighbor_pairs = [
        (left, right)
        for left, right in combinations(points, 2)
        if left[0] == right[0]
        and max(abs(left[1] - right[1]), abs(left[2] - right[2])) <= max_distance
    ]
    points_df = local_rows(spark, points, "key int, x bigint, y bigint")
    clusters = {}
    for *point, cluster_id in cluster_nearby(
        points_df, ["key"], "x", "y", max_distance
    ).collect():
        clusters.setdefault(cluster_id, set()).add(tuple(point))
    assert {
        frozenset(members) for members in clusters.values() if len(members) > 1
    } == get_connected_components(neighbor_pairs)


@pytest.fixture
def few_routes(spark, tmp_path):
    """Write trips with known routes and durations, split across both feeds, and return the trip count per route."""
    durations = {
        (1, 2): [100, 200, 300.9, 400],
        (2, 3): [60, 100, 10_800],
        (1, 3): [300, 300, 300],
        (3, 1): [500, 500, 59.9, 10_801, -500],
        (3, 999): [70, 80, 90],
        (2, 2): [100, 100, 100],
        (None, 1): [100, 100, 100],
    }
    trips = [(route, seconds) for route in durations for seconds in durations[route]]
    for feed, feed_trips in ((YELLOW, trips[::2]), (GREEN, trips[1::2])):
        rows = [
            make_trip(feed, seconds=duration, pulocationid=src, dolocationid=dst)
            for (src, dst), duration in feed_trips
        ]
        write_table(tmp_path, feed.table, rows)
    return {
        route: len(route_durations)
        for route, route_durations in durations.items()
        if None not in route
    }


def test_zone_flow_rank_uses_all_trips_with_non_null_locations(
    spark, tmp_path, few_routes
):
    ranks_df = zone_flow_rank(spark, str(tmp_path))
    assert collect_sorted_rows(ranks_df.drop("score")) == [
        (1, 7, 5),
        (2, 6, 7),
        (3, 8, 6),
        (999, 0, 3),
    ]
    assert dict(collect_sorted_rows(ranks_df, "location_id", "score")) == pytest.approx(
        reference_pagerank(few_routes), abs=1e-9
    )


def test_travel_times_are_shortest_paths_over_frequent_route_medians(
    spark, tmp_path, few_routes
):
    median_durations = {(1, 2): 200, (2, 3): 100, (1, 3): 300, (3, 999): 80}
    expected = [
        (*path, median_durations.get(path[:2]))
        for path in run_all_paths(median_durations)
    ]
    assert collect_sorted_rows(zone_travel_times(spark, str(tmp_path))) == expected
