"""Shortest paths and PageRank on geospatial graphs.

Road graphs have a large diameter, so traversing one edge per Spark job would take hundreds of
jobs. Since most edges are short, each iteration partitions nodes and edges by map tile, propagates
values to convergence within each tile, and shuffles only updates that cross a tile boundary. The
grid shifts between iterations so that boundary edges fall inside a tile. Tiles have a fixed
geographic size, regardless of traffic volume.

Edges have the columns ``source``, ``target`` (both built with ``node_id``) and ``weight``.
"""

import itertools
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, lit, shiftleft, shiftright

from waylake.functions import geo
from waylake.functions.columns import ColumnOrName, column
from waylake.session import checkpoint

TILE_CELLS = 96
_TILE_SHIFTS = (0, 1 / 3, 2 / 3)

_BITS = 16
_LAT_ORIGIN = 90 * geo.STREET_GRID
_LON_ORIGIN = 180 * geo.STREET_GRID

# ``value`` is a node's current value; ``offer`` is a pending update its tile has not yet applied.
_STATE_SCHEMA = "node long, value double, offer double"


def node_id(
    cell_lat: ColumnOrName, cell_lon: ColumnOrName, index: Column | int = 0
) -> Column:
    """Encode a street cell and ``index`` as a node id, allowing up to 65,536 nodes per cell."""
    row = (column(cell_lat) + _LAT_ORIGIN).cast("long")
    return (
        shiftleft(shiftleft(row, _BITS) + column(cell_lon) + _LON_ORIGIN, _BITS) + index
    )


def node_cell(node: ColumnOrName) -> list[Column]:
    """Decode ``cell_lat`` and ``cell_lon`` from a node id."""
    cell_lat = shiftright(node, 2 * _BITS) - _LAT_ORIGIN
    cell_lon = shiftright(node, _BITS) % 2**_BITS - _LON_ORIGIN
    return [
        cell_lat.cast("int").alias("cell_lat"),
        cell_lon.cast("int").alias("cell_lon"),
    ]


def _propagate_until_converged(
    initial_updates: DataFrame,
    edges: DataFrame,
    update_tile: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame],
    has_converged: Callable[[DataFrame], bool],
    tile_cells: int,
) -> DataFrame:
    """Apply ``update_tile`` to every tile repeatedly until ``has_converged`` returns true."""

    def group_by_tile(df: DataFrame, node_col: str, shift: float):
        return df.groupBy(
            *[floor(axis / tile_cells + shift) for axis in node_cell(node_col)]
        )

    edges = edges.select("source", "target", col("weight").cast("double"))
    state = initial_updates.select(
        "node", lit(None).cast("double").alias("value"), col("offer").cast("double")
    )
    for shift in itertools.cycle(_TILE_SHIFTS):
        tiles = group_by_tile(state, "node", shift).cogroup(
            group_by_tile(edges, "source", shift)
        )
        state = checkpoint(tiles.applyInPandas(update_tile, _STATE_SCHEMA))
        if has_converged(state):
            return state


def shortest_path_costs(
    sources: DataFrame, edges: DataFrame, tile_cells: int = TILE_CELLS
) -> DataFrame:
    """Return the minimum ``cost`` (source cost plus edge weights) of each reachable ``node``.

    Weights must be non-negative. ``edges`` is read once per iteration, so checkpoint it first.
    """

    def update_tile(state: pd.DataFrame, tile_edges: pd.DataFrame) -> pd.DataFrame:
        id_series = [state["node"], tile_edges["source"], tile_edges["target"]]
        nodes = np.unique(np.concatenate(id_series))
        state_idx, src_idx, dst_idx = (nodes.searchsorted(ids) for ids in id_series)
        weight = tile_edges["weight"].to_numpy()
        in_tile = np.isin(np.arange(len(nodes)), np.concatenate([state_idx, src_idx]))

        cost, pending = np.full((2, len(nodes)), np.inf)
        np.fmin.at(cost, state_idx, state["value"].to_numpy())
        np.fmin.at(pending, state_idx, state["offer"].to_numpy())
        while (improved := in_tile & (pending < cost)).any():
            cost[improved] = pending[improved]
            active = improved[src_idx]
            np.minimum.at(
                pending, dst_idx[active], cost[src_idx[active]] + weight[active]
            )

        pending[in_tile] = np.inf
        result = pd.DataFrame({"node": nodes, "value": cost, "offer": pending})
        return result.replace(np.inf, np.nan).dropna(
            subset=["value", "offer"], how="all"
        )

    def has_converged(state: DataFrame) -> bool:
        return state.agg(count("offer")).first()[0] == 0

    updates = sources.select("node", col("cost").alias("offer"))
    final_state = _propagate_until_converged(
        updates, edges, update_tile, has_converged, tile_cells
    )
    return final_state.select("node", col("value").alias("cost"))


def page_rank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 0.002,
    tile_cells: int = TILE_CELLS,
) -> DataFrame:
    """Compute the weighted PageRank ``score`` of each ``node`` to a relative ``tolerance``.

    Each node starts with a residual of 1, adds its residual to its rank, and pushes a ``damping``
    fraction of it to its out-neighbours. Teleportation is uniform, including from dangling nodes,
    so it only scales the ranks and cancels out in normalisation. Once no residual exceeds
    ``tolerance``, the remaining error is at most that fraction of each node's final rank.
    """

    def update_tile(state: pd.DataFrame, tile_edges: pd.DataFrame) -> pd.DataFrame:
        id_series = [state["node"], tile_edges["source"], tile_edges["target"]]
        nodes = np.unique(np.concatenate(id_series))
        state_idx, src_idx, dst_idx = (nodes.searchsorted(ids) for ids in id_series)
        in_tile = np.isin(np.arange(len(nodes)), state_idx)

        def sum_by_node(indices: np.ndarray, values) -> np.ndarray:
            return np.bincount(indices, np.nan_to_num(values), len(nodes)).astype(float)

        weight = tile_edges["weight"].to_numpy()
        transition_prob = damping * weight / sum_by_node(src_idx, weight)[src_idx]
        rank = sum_by_node(state_idx, state["value"])
        residual = sum_by_node(state_idx, state["offer"])
        while (delta := residual * in_tile).max() > tolerance / 100:
            rank += delta
            residual += sum_by_node(dst_idx, delta[src_idx] * transition_prob) - delta
        return pd.DataFrame({"node": nodes, "value": rank, "offer": residual})

    def has_converged(state: DataFrame) -> bool:
        residuals = state.groupBy("node").agg(F.sum("offer").alias("offer"))
        return residuals.where(col("offer") > tolerance).isEmpty()

    updates = nodes.select("node", lit(1.0).alias("offer"))
    state = _propagate_until_converged(
        updates, edges, update_tile, has_converged, tile_cells
    )
    rank_sum = F.sum(col("value") + col("offer"))
    ranks = state.groupBy("node").agg(rank_sum.alias("value"))
    return ranks.select(
        "node", (col("value") / state.agg(rank_sum).scalar()).alias("score")
    )
