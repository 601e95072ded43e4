"""Exact geospatial density-based clustering (DBSCAN) without enumerating neighbour pairs.

The number of pairs grows quadratically in dense areas. To avoid this, points with identical
coordinates are merged into a weighted *site*, and sites are grouped into cubes small enough that
all sites in a cube are neighbours. A range query counts a whole group if its bounding box is fully
in range, prunes it if it is out of range, and subdivides only the boxes that partially overlap.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    cos,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    min_by,
    radians,
    row_number,
    sin,
    struct,
    when,
)

from waylake.functions import geo
from waylake.operators import map_graph
from waylake.operators.proximity import find_pairs_within_radius
from waylake.operators.ranges import union_by_name
from waylake.operators.salting import salted_join
from waylake.session import checkpoint

_AXES = ("x", "y", "z")
_EARTH_METRES = geo.EARTH_RADIUS_KM * 1000
# Each split divides the cube side by four. Boxes with few sites are scanned directly instead.
_SPLIT_FACTOR = 4
_MAX_LEAF_SITES = 64
# At this depth, the cube size reaches the precision of the coordinates.
_MAX_DEPTH = 12
MIN_METRES = 25


def _chord_length(metres: float) -> float:
    return 2 * _EARTH_METRES * math.sin(metres / _EARTH_METRES / 2)


def _cube_key(metres: float, depth: int) -> Column:
    """Return the key of a site's cube. At depth 0, the cube diagonal is just under the radius."""
    side = 0.999 * _chord_length(metres) / math.sqrt(3) / _SPLIT_FACTOR**depth
    return struct(*[floor(col(axis) / side).alias(axis) for axis in _AXES])


def _group_sites(
    points: DataFrame, id_col: str, metres: float, min_neighbours: int
) -> DataFrame:
    """Aggregate points into weighted sites and assign each site a ``group``.

    Sites share a group if their cube alone has enough points to make them core. Every other site
    forms its own group, so a group never mixes core and non-core sites.
    """
    latitude = radians("latitude")
    longitude = radians("longitude")
    sites = (
        points.groupBy("latitude", "longitude")
        .agg(count("*").alias("weight"), F.min(id_col).alias("name"))
        .withColumns(
            {
                "x": _EARTH_METRES * cos(latitude) * cos(longitude),
                "y": _EARTH_METRES * cos(latitude) * sin(longitude),
                "z": _EARTH_METRES * sin(latitude),
            }
        )
        .withColumn("cube", _cube_key(metres, 0))
    )
    dense_cubes = (
        sites.groupBy("cube")
        .agg(F.sum("weight").alias("points"), F.min("name").alias("group"))
        .filter(col("points") > min_neighbours)
        .drop("points")
    )
    grouped = salted_join(sites, dense_cubes, ["cube"], "name")
    return grouped.withColumn("group", coalesce("group", "name")).drop("cube")


def _bounding_box() -> Column:
    """Return an aggregate expression for the bounding box, count and total weight of sites."""
    return struct(
        struct(*[F.min(axis).alias(axis) for axis in _AXES]).alias("low"),
        struct(*[F.max(axis).alias(axis) for axis in _AXES]).alias("high"),
        count("*").alias("sites"),
        F.sum("weight").alias("weight"),
    ).alias("box")


def _weight_in_range(sites: DataFrame, groups: DataFrame, metres: float) -> DataFrame:
    """Return partial sums of the ``weight`` of each ``group`` within range of each ``site``."""
    radius_sq = _chord_length(metres) ** 2
    low_gaps = [col(f"box.low.{axis}") - col(f"site.{axis}") for axis in _AXES]
    high_gaps = [col(f"site.{axis}") - col(f"box.high.{axis}") for axis in _AXES]
    overlaps_range = (
        sum(greatest(*gaps, lit(0.0)) ** 2 for gaps in zip(low_gaps, high_gaps))
        <= radius_sq
    )
    fully_in_range = (
        sum(least(*gaps) ** 2 for gaps in zip(low_gaps, high_gaps)) <= radius_sq
    )
    member_in_range = (
        sum((col(axis) - col(f"site.{axis}")) ** 2 for axis in _AXES) <= radius_sq
    )
    is_dense = col("box.sites") > _MAX_LEAF_SITES

    # Search twice the radius, since members can be up to one radius from a group's representative.
    candidates = find_pairs_within_radius(sites, groups, 2 * metres).select(
        col("probe").alias("site"), "target.group", "target.cube", "target.box"
    )
    results = []
    for depth in range(_MAX_DEPTH + 1):
        candidates = checkpoint(candidates.filter(overlaps_range))
        results.append(
            candidates.filter(fully_in_range).select("site", "group", "box.weight")
        )
        partial_overlaps = candidates.filter(~fully_in_range)
        to_split = partial_overlaps.filter(is_dense & lit(depth < _MAX_DEPTH)).drop(
            "box"
        )
        to_scan = partial_overlaps.filter(~is_dense | lit(depth == _MAX_DEPTH)).drop(
            "box"
        )

        members = sites.select(
            "group", _cube_key(metres, depth).alias("cube"), "weight", *_AXES
        )
        site_pairs = salted_join(
            to_scan, members, ["group", "cube"], "site.name", "inner"
        )
        results.append(
            site_pairs.filter(member_in_range).select("site", "group", "weight")
        )
        if to_split.isEmpty():
            break
        child_boxes = members.groupBy(
            "group", "cube", _cube_key(metres, depth + 1).alias("part")
        ).agg(_bounding_box())
        expanded = salted_join(
            to_split, child_boxes, ["group", "cube"], "site.name", "inner"
        )
        candidates = expanded.select("site", "group", col("part").alias("cube"), "box")
    return union_by_name(results)


def density_clusters(
    points: DataFrame, id_col: str, metres: float, min_neighbours: int
) -> DataFrame:
    """Run DBSCAN and return each point's ``neighbours`` count, ``role`` and ``cluster``.

    ``points`` must have ``latitude``, ``longitude`` and a unique ``id_col``. A point with at least
    ``min_neighbours`` others within ``metres`` is ``core``. Connected core points form a cluster,
    labelled with their smallest id. A non-core point with a core neighbour is ``border`` and joins
    the adjacent cluster with the smallest label. All other points are ``noise``.
    """
    if metres < MIN_METRES:
        raise ValueError(
            f"Below {MIN_METRES} metres a street cell can hold too many groups."
        )
    sites = checkpoint(_group_sites(points, id_col, metres, min_neighbours))
    representative = min_by(
        struct("latitude", "longitude", _cube_key(metres, 0).alias("cube")), "name"
    )
    group_boxes = sites.groupBy("group").agg(
        representative.alias("at"), _bounding_box()
    )
    groups = group_boxes.select("group", "at.*", "box")

    # Only a few dozen cubes fit within the radius, which bounds the size of each collect_set.
    neighbourhoods = checkpoint(
        _weight_in_range(sites, groups, metres)
        .groupBy("site")
        .agg(
            (F.sum("weight") - 1).alias("neighbours"),
            collect_set("group").alias("near"),
        )
        .select(
            "site.name",
            "site.latitude",
            "site.longitude",
            "site.group",
            "neighbours",
            "near",
        )
    )
    is_core = col("neighbours") >= min_neighbours
    clusters = _label_clusters(neighbourhoods.filter(is_core))

    candidate_group = explode(when(is_core, array("group")).otherwise(col("near")))
    labelled = (
        salted_join(
            neighbourhoods.withColumn("group", candidate_group),
            clusters,
            ["group"],
            "name",
        )
        .groupBy("latitude", "longitude", "neighbours")
        .agg(F.min("cluster").alias("cluster"))
    )
    role = (
        when(is_core, "core")
        .when(col("cluster").isNotNull(), "border")
        .otherwise("noise")
    )
    return salted_join(points, labelled, ["latitude", "longitude"], id_col).select(
        id_col, "neighbours", role.alias("role"), "cluster"
    )


def _label_clusters(core_sites: DataFrame) -> DataFrame:
    """Assign each core ``group`` a ``cluster`` from the connected components of adjacent groups."""
    cell_cols = geo.cell_columns(geo.STREET_GRID)
    index = row_number().over(Window.partitionBy(*geo.CELL_KEYS).orderBy("group")) - 1
    nodes = (
        core_sites.filter(col("name") == col("group"))
        .select("group", *cell_cols)
        .select("group", map_graph.node_id(*geo.CELL_KEYS, index).alias("node"))
    )
    edges = checkpoint(
        core_sites.select("group", explode("near").alias("other"))
        .distinct()
        .join(nodes.toDF("group", "source"), "group")
        .join(nodes.toDF("other", "target"), "other")
        .select("source", "target", lit(0.0).alias("weight"))
    )
    # With zero-weight edges, each node's cost converges to the smallest id in its component.
    components = map_graph.shortest_path_costs(
        nodes.withColumn("cost", col("node")), edges
    )
    members = nodes.join(components, "node")
    labels = members.groupBy("cost").agg(F.min("group").alias("cluster"))
    return salted_join(members, labels, ["cost"], "node", "inner").select(
        "group", "cluster"
    )
