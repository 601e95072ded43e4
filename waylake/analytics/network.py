"""Road network analytics on a directed graph of street cells built from recorded paths."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    avg,
    col,
    count,
    desc,
    explode,
    get,
    inline,
    lit,
    struct,
    transform,
)

from waylake.functions import geo, paths
from waylake.operators import map_graph
from waylake.operators.ranges import union_by_name
from waylake.records import history
from waylake.session import checkpoint

TOP_EDGE_COUNT = 100
DAMPING = 0.85


def _node_at(latitude: Column, longitude: Column) -> Column:
    return map_graph.node_id(*geo.cell_columns(geo.STREET_GRID, latitude, longitude))


def _cell_transitions(valid_paths: DataFrame) -> DataFrame:
    """Return one row per transition of a path from a ``source`` cell to a ``target`` cell.

    ``share`` is the fraction of the path's points recorded in the source cell during that visit.
    """
    nodes = col("nodes")
    indexed_nodes = transform(
        nodes, lambda node, i: struct(node.alias("node"), i.alias("at"))
    )
    arrivals = F.filter(
        indexed_nodes, lambda point, i: ~point["node"].eqNullSafe(get(nodes, i - 1))
    )

    def build_transition(visit: Column, next_visit: Column) -> Column:
        return struct(
            visit["node"].alias("source"),
            next_visit["node"].alias("target"),
            ((next_visit["at"] - visit["at"]) / array_size(nodes)).alias("share"),
        )

    node_ids = transform(
        "points", lambda point: _node_at(point["latitude"], point["longitude"])
    )
    return (
        valid_paths.withColumn("nodes", node_ids)
        .withColumn("arrivals", arrivals)
        .select(
            *valid_paths.columns,
            inline(paths.map_consecutive_pairs("arrivals", build_transition))
        )
    )


def _traffic_edges(exports: DataFrame) -> DataFrame:
    transitions = _cell_transitions(history.parse_valid_paths(exports))
    return transitions.groupBy("source", "target").agg(count("*").alias("weight"))


def busiest_edges(exports: DataFrame, top_n: int = TOP_EDGE_COUNT) -> DataFrame:
    """Return the ``top_n`` most travelled directed edges between street cells.

    The number of edges is bounded by the map, and counts are partially aggregated before the
    shuffle, so exact counts cost no more than a sketch would.
    """
    top_edges = (
        _traffic_edges(exports).orderBy(desc("weight"), "source", "target").limit(top_n)
    )
    endpoints = top_edges.select(
        *map_graph.node_cell("source"), *map_graph.node_cell("target"), "weight"
    )
    return endpoints.toDF("from_lat", "from_lon", "to_lat", "to_lon", "crossings")


def cell_ranks(exports: DataFrame) -> DataFrame:
    """Compute weighted in-degree, out-degree and PageRank for each street cell in the graph."""
    edges = checkpoint(_traffic_edges(exports))
    endpoints = union_by_name(
        [
            edges.select(col("target").alias("node"), col("weight").alias("in_weight")),
            edges.select(
                col("source").alias("node"), col("weight").alias("out_weight")
            ),
        ]
    )
    weight_columns = ["in_weight", "out_weight"]
    nodes = (
        endpoints.fillna(0)
        .groupBy("node")
        .agg(*[F.sum(name).alias(name) for name in weight_columns])
    )
    ranked = nodes.join(map_graph.page_rank(nodes, edges, DAMPING), "node")
    return ranked.select(*map_graph.node_cell("node"), *weight_columns, "score")


def travel_times_to(
    exports: DataFrame, place_type: str, mode: str = "Driving"
) -> DataFrame:
    """Compute the shortest travel time in seconds from each visited cell to a ``place_type``.

    An edge's weight is the mean time that paths of the given ``mode`` spent in its source cell
    before traversing it. The time is null if no place of that type is reachable.
    """
    trips = history.parse_valid_paths(
        history.filter_positive_duration(exports.filter(col("activity") == mode))
    )
    # Reverse the edges, because the search starts from the destinations.
    reversed_edges = checkpoint(
        _cell_transitions(trips)
        .groupBy(col("target").alias("source"), col("source").alias("target"))
        .agg(avg(col("share") * col("seconds")).alias("weight"))
    )
    destinations = (
        exports.filter((col("activity") == place_type) & geo.is_valid_position())
        .select(_node_at(col("latitude"), col("longitude")).alias("node"))
        .distinct()
    )
    costs = map_graph.shortest_path_costs(
        destinations.withColumn("cost", lit(0.0)), reversed_edges
    )
    endpoints = reversed_edges.select(explode(array("source", "target")).alias("node"))
    nodes = (
        union_by_name([costs, endpoints])
        .groupBy("node")
        .agg(F.min("cost").alias("seconds"))
    )
    return nodes.select(*map_graph.node_cell("node"), "seconds")
