"""Check shortest paths, PageRank and DBSCAN against single-machine reference implementations."""

import heapq
import math
import random
from collections import Counter, defaultdict
from itertools import groupby
from statistics import mean

import numpy as np
import pytest
from pyspark.sql.functions import array, col, explode, lit

from tests.support import (
    assert_same_rows,
    make_df,
    great_circle_metres,
    query_with_shared_ctes,
)
from waylake.analytics import jobs
from waylake.operators import map_graph
from waylake.operators.density import density_clusters


def dijkstra(start_nodes, edge_costs):
    adjacency = defaultdict(list)
    for (source, target), cost in edge_costs.items():
        adjacency[source].append((target, cost))
    min_costs = {}
    queue = sorted((0.0, start) for start in start_nodes)
    while queue:
        cost, node = heapq.heappop(queue)
        if node not in min_costs:
            min_costs[node] = cost
            for target, edge_cost in adjacency[node]:
                heapq.heappush(queue, (cost + edge_cost, target))
    return min_costs


def exact_pagerank(weights):
    nodes = sorted({node for edge in weights for node in edge})
    transitions = np.zeros((len(nodes), len(nodes)))
    for (source, target), weight in weights.items():
        transitions[nodes.index(source), nodes.index(target)] = weight
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    teleport = np.full(len(nodes), 0.15 / len(nodes))
    return dict(
        zip(nodes, np.linalg.solve(np.eye(len(nodes)) - 0.85 * transitions.T, teleport))
    )


def dbscan(points, radius_metres=200, min_neighbours=3):
    neighbours = {
        name: {
            other
            for other in points
            if other != name
            and great_circle_metres(point, points[other]) <= radius_metres
        }
        for name, point in points.items()
    }
    core_points = {name for name in points if len(neighbours[name]) >= min_neighbours}
    clusters = {}
    for name in sorted(core_points):
        stack = [name]
        while stack:
            if (member := stack.pop()) not in clusters:
                clusters[member] = name
                stack += neighbours[member] & core_points
    rows = []
    for name in points:
        cluster = min(
            (clusters[other] for other in (neighbours[name] | {name}) & core_points),
            default=None,
        )
        role = "core" if name in core_points else "border" if cluster else "noise"
        rows.append((name, len(neighbours[name]), role, cluster))
    return rows


@pytest.fixture
def road_weights():
    """Build a weighted one-way road with branches, dead ends, an isolated cycle and a long edge."""
    rng = random.Random(5)
    edges = [((0, x), (0, x + 1)) for x in range(-12, 12)]
    edges += [
        ((rng.randrange(-1, 2), x), (rng.randrange(2, 4), x - 1))
        for x in range(-12, 12)
    ]
    edges += [
        ((50, 7), (50, 8)),
        ((50, 8), (50, 7)),
        ((0, 3), (-9000, 18000)),
        ((0, 12), (0, -5)),
    ]
    return {edge: float(rng.randrange(1, 9)) for edge in edges}


def make_edges_df(spark, weights):
    rows = [
        {"ends": [*source, *target], "weight": weight}
        for (source, target), weight in weights.items()
    ]
    endpoints = col("ends")
    return make_df(spark, "ends array<int>, weight double", rows).select(
        map_graph.node_id(endpoints[0], endpoints[1]).alias("source"),
        map_graph.node_id(endpoints[2], endpoints[3]).alias("target"),
        "weight",
    )


def test_shortest_path_costs_match_dijkstra_across_tiles(spark, road_weights):
    start_node = map_graph.node_id(lit(0), lit(-12)).alias("node")
    start_df = spark.range(1).select(start_node, lit(0.0).alias("cost"))
    costs_df = map_graph.shortest_path_costs(
        start_df, make_edges_df(spark, road_weights), tile_cells=6
    )
    expected = [
        (*cell, cost) for cell, cost in dijkstra([(0, -12)], road_weights).items()
    ]
    assert_same_rows(costs_df.select(*map_graph.node_cell("node"), "cost"), expected)


def test_page_rank_converges_across_tiles(spark, road_weights):
    edges_df = make_edges_df(spark, road_weights)
    nodes_df = edges_df.select(
        explode(array("source", "target")).alias("node")
    ).distinct()
    ranks_df = map_graph.page_rank(nodes_df, edges_df, tile_cells=6).select(
        *map_graph.node_cell("node"), "score"
    )
    scores = {tuple(row[:2]): row.score for row in ranks_df.collect()}
    assert scores == pytest.approx(exact_pagerank(road_weights), rel=0.002)
    assert sum(scores.values()) == pytest.approx(1)


def get_cell_visits(points):
    cells = [
        (math.floor(100 * point["lat"]), math.floor(100 * point["lon"]))
        for point in points
    ]
    return [(cell, len(list(group)) / len(cells)) for cell, group in groupby(cells)]


def test_road_cell_rank_matches_exact_pagerank(spark, any_dir):
    weights = Counter()
    for (points,) in query_with_shared_ctes(any_dir, "SELECT points FROM paths"):
        cells = [cell for cell, _ in get_cell_visits(points)]
        weights.update(zip(cells, cells[1:]))
    rows_by_cell = {
        tuple(row[:2]): row for row in jobs.road_cell_rank(spark, any_dir).collect()
    }
    assert {cell: row.score for cell, row in rows_by_cell.items()} == pytest.approx(
        exact_pagerank(weights), rel=0.002
    )
    for cell, row in rows_by_cell.items():
        assert row.out_weight == sum(
            n for (source, _), n in weights.items() if source == cell
        )
        assert row.in_weight == sum(
            n for (_, target), n in weights.items() if target == cell
        )


def test_hospital_travel_times_match_dijkstra(spark, any_dir):
    durations = defaultdict(list)
    drives_query = (
        "SELECT points, seconds FROM paths WHERE activity = 'Driving' AND seconds > 0"
    )
    for points, seconds in query_with_shared_ctes(any_dir, drives_query):
        visits = get_cell_visits(points)
        for (cell, fraction), (next_cell, _) in zip(visits, visits[1:]):
            durations[next_cell, cell].append(fraction * seconds)
    hospital_cells = query_with_shared_ctes(
        any_dir,
        "SELECT floor(100 * latitude)::INT, floor(100 * longitude)::INT FROM history "
        "WHERE activity = 'Hospital' AND on_globe",
    )
    seconds = dict.fromkeys(cell for edge in durations for cell in edge)
    seconds |= dijkstra(
        hospital_cells, {edge: mean(times) for edge, times in durations.items()}
    )
    expected = [(*cell, time) for cell, time in seconds.items()]
    assert_same_rows(jobs.hospital_travel_times(spark, any_dir), expected)


def test_incident_hotspots_match_dbscan(spark, any_dir):
    incidents = query_with_shared_ctes(
        any_dir, "SELECT incident_id, [latitude, longitude] FROM incidents"
    )
    assert_same_rows(jobs.incident_hotspots(spark, any_dir), dbscan(dict(incidents)))


def test_density_clusters_match_dbscan_on_dense_coincident_and_chained_points(spark):
    rng = random.Random(6)
    dense = [
        (36.6 + rng.gauss(0, 0.0007), -81.8 + rng.gauss(0, 0.0009)) for _ in range(900)
    ]
    sparse = [
        (36.6 + rng.uniform(-0.012, 0.012), -81.8 + rng.uniform(-0.012, 0.012))
        for _ in range(140)
    ]
    coincident = [(10.0, 10.0)] * 30 + [(10.0017, 10.0), (10.0034, 10.0)]
    chain = [(-16.5, (179.98 + step * 0.0008 + 180) % 360 - 180) for step in range(60)]
    points = {
        f"{rng.getrandbits(40):x}": point
        for point in dense + sparse + coincident + chain
    }

    rows = [
        {"name": name, "latitude": lat, "longitude": lon}
        for name, (lat, lon) in points.items()
    ]
    points_df = make_df(spark, "name string, latitude double, longitude double", rows)
    expected = dbscan(points)
    assert {role for _, _, role, _ in expected} == {"core", "border", "noise"}
    assert_same_rows(density_clusters(points_df, "name", 200, 3), expected)
