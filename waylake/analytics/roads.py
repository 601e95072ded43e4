"""Infer road centre lines from recorded positions and snap routes to them (map matching).

Positions are first aggregated into *bins* of about nine metres. For each grid cell, line segments
are fitted to the bins in its 3 x 3 neighbourhood, and those inside the cell are kept. This caps the
input at 900 bins per cell, however busy a junction is. Connected, aligned segments form one road.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_size,
    arrow_udf,
    atan2,
    avg,
    coalesce,
    col,
    collect_list,
    cos,
    count,
    explode,
    flatten,
    floor,
    greatest,
    hypot,
    inline,
    least,
    lit,
    posexplode,
    radians,
    rint,
    sequence,
    sin,
    sqrt,
    struct,
    transform,
    when,
)

from waylake.analytics.centre_lines import MIN_STRETCHES, SEGMENTS_SCHEMA, road_pieces
from waylake.functions import clock, geo
from waylake.functions.columns import with_columns_computed_once
from waylake.operators.components import connected_components, replace_with_root
from waylake.operators.proximity import find_pairs_within_radius
from waylake.operators.ranges import union_by_name
from waylake.operators.salting import salted_join
from waylake.operators.series import Series, with_neighbours
from waylake.records import events, history
from waylake.records.events import POSITION_COLUMNS
from waylake.session import checkpoint

# Cells per degree: a cell is 93 m high.
ROAD_GRID = 1200
BINS_PER_CELL_SIDE = 10
MAX_SNAP_METRES = 60
# The previous and next route points affect road matching only within this distance.
NEIGHBOUR_METRES = 200
# Maximum endpoint distance and change of bearing for two segments to be connected.
JOINT_METRES = 30
JOINT_DEGREES = 30

_CELL_METRES = geo.METRES_PER_DEGREE / ROAD_GRID


def route_points(exports: DataFrame, vehicle_events: DataFrame) -> DataFrame:
    """Return the union of all exported path points and live fixes."""
    path_points = history.parse_valid_paths(exports).select(
        "device_id", "history_id", posexplode("points").alias("point_no", "point")
    )
    return union_by_name(
        [
            path_points.select(
                lit("path").alias("source"), *path_points.columns[:-1], "point.*"
            ),
            events.fixes(vehicle_events).withColumn("source", lit("fix")),
        ]
    ).select(
        "source",
        "device_id",
        "history_id",
        "point_no",
        "event_id",
        "event_time",
        *POSITION_COLUMNS,
    )


def _explode_to_neighbour_cells(df: DataFrame) -> DataFrame:
    """Replicate each row to its own cell and the eight neighbouring cells."""
    for axis in geo.CELL_KEYS:
        df = df.withColumn(axis, explode(sequence(col(axis) - 1, col(axis) + 1)))
    return df


def _collect_neighbourhood_bins(points: DataFrame) -> DataFrame:
    """Collect the bins in each cell's 3 x 3 neighbourhood into the ``spots`` column."""
    # Square-root weighting stops a car parked for hours from outweighing the road beside it.
    bins = points.groupBy(*geo.cell_columns(ROAD_GRID * BINS_PER_CELL_SIDE)).agg(
        *[avg(axis).alias(axis) for axis in POSITION_COLUMNS],
        rint(sqrt(count("*"))).alias("weight"),
    )
    bins_by_cell = bins.groupBy(*geo.cell_columns(ROAD_GRID)).agg(
        collect_list(struct(*POSITION_COLUMNS, "weight")).alias("spots")
    )
    merged_bins = flatten(collect_list("spots")).alias("spots")
    return (
        _explode_to_neighbour_cells(bins_by_cell)
        .groupBy(*geo.CELL_KEYS)
        .agg(merged_bins)
    )


def infer_centre_lines(points: DataFrame) -> DataFrame:
    """Fit a straight centre line segment, ``start`` to ``end``, for each road crossing a cell.

    Each segment has its own ``road_id`` until ``assign_road_ids`` is applied.
    """
    latitude, longitude = ((col(axis) + 0.5) / ROAD_GRID for axis in geo.CELL_KEYS)
    metres_per_lon_degree = col("metres_east")

    def to_local_metres(position_bin: Column) -> Column:
        return struct(
            ((position_bin["longitude"] - longitude) * metres_per_lon_degree).alias(
                "east"
            ),
            ((position_bin["latitude"] - latitude) * geo.METRES_PER_DEGREE).alias(
                "north"
            ),
            position_bin["weight"].alias("weight"),
        )

    def to_degrees(endpoint: str) -> Column:
        north, east = (col("piece")[f"{endpoint}_{axis}"] for axis in ("north", "east"))
        return geo.position(
            latitude + north / geo.METRES_PER_DEGREE,
            longitude + east / metres_per_lon_degree,
        )

    segments = arrow_udf(road_pieces, SEGMENTS_SCHEMA)(
        transform("spots", to_local_metres),
        metres_per_lon_degree / ROAD_GRID / 2,
        lit(_CELL_METRES / 2),
    )
    cell_id = col("cell_lat").cast("long") * (2 * 360 * ROAD_GRID) + col("cell_lon")
    segment_id = cell_id * (9 * BINS_PER_CELL_SIDE**2) + col("number")
    return (
        _collect_neighbourhood_bins(points)
        .filter(array_size("spots") >= MIN_STRETCHES)
        .withColumn("metres_east", cos(radians(latitude)) * geo.METRES_PER_DEGREE)
        .select(
            *geo.CELL_KEYS, "metres_east", posexplode(segments).alias("number", "piece")
        )
        .select(
            segment_id.alias("piece_id"),
            segment_id.cast("string").alias("road_id"),
            *geo.CELL_KEYS,
            *[to_degrees(endpoint).alias(endpoint) for endpoint in ("start", "end")],
        )
    )


def assign_road_ids(segments: DataFrame) -> DataFrame:
    """Assign one ``road_id`` to connected, aligned segments, including across junctions."""
    segments = checkpoint(segments)
    start, end = col("start"), col("end")
    endpoints = [
        endpoint.withField("outward", geo.bearing(opposite, endpoint))
        for endpoint, opposite in ((start, end), (end, start))
    ]
    endpoints = segments.select("piece_id", inline(array(*endpoints)))
    alignment = -cos(radians(col("probe.outward") - col("target.outward")))
    edges = (
        find_pairs_within_radius(endpoints, endpoints, JOINT_METRES)
        .filter(col("probe.piece_id") < col("target.piece_id"))
        .filter(alignment >= math.cos(math.radians(JOINT_DEGREES)))
        .select("probe.piece_id", "target.piece_id")
    )
    with_initial_ids = segments.withColumn("road_id", col("piece_id"))
    with_root_ids = replace_with_root(
        with_initial_ids, connected_components(edges), "road_id"
    )
    return with_root_ids.withColumn("road_id", col("road_id").cast("string")).select(
        *segments.columns
    )


def _segment_geometry() -> Column:
    """Build a struct with a segment's midpoint, unit direction and half-length in metres."""
    midpoint = {
        axis: (col("start")[axis] + col("end")[axis]) / 2 for axis in POSITION_COLUMNS
    }
    metres_per_lon_degree = cos(radians(midpoint["latitude"])) * geo.METRES_PER_DEGREE
    east = (col("end.longitude") - col("start.longitude")) * metres_per_lon_degree
    north = (col("end.latitude") - col("start.latitude")) * geo.METRES_PER_DEGREE
    return struct(
        "road_id",
        *[midpoint[axis].alias(axis) for axis in POSITION_COLUMNS],
        metres_per_lon_degree.alias("metres_east"),
        cos(atan2(north, east)).alias("east"),
        sin(atan2(north, east)).alias("north"),
        (hypot(east, north) / 2).alias("half_length"),
    )


def _project_onto_segment(point: Column, segment: Column) -> tuple[Column, Column]:
    """Return a point's along-track and cross-track offsets in metres from a segment's midpoint."""
    east = (point["longitude"] - segment["longitude"]) * segment["metres_east"]
    north = (point["latitude"] - segment["latitude"]) * geo.METRES_PER_DEGREE
    return (
        east * segment["east"] + north * segment["north"],
        east * segment["north"] - north * segment["east"],
    )


def _score_candidate_line(segment: Column, neighbour_columns: Sequence[str]) -> Column:
    """Return a struct of the matching cost (``misfit``), the point's distance and the segment.

    The cost also includes each neighbour's cross-track distance, capped where the neighbour would
    be on another road anyway. This favours roads aligned with the route.
    """
    along_track, cross_track = _project_onto_segment(geo.position(), segment)
    metres = hypot(
        greatest(F.abs(along_track) - segment["half_length"], lit(0.0)), cross_track
    )
    cost = metres**2
    for name in neighbour_columns:
        neighbour_offset = F.abs(_project_onto_segment(col(name), segment)[1])
        cost += least(neighbour_offset, lit(float(MAX_SNAP_METRES))) ** 2
    return struct(cost.alias("misfit"), metres.alias("metres"), segment.alias("line"))


def snap_routes(points: DataFrame, segments: DataFrame) -> DataFrame:
    """Snap each of the ``route_points`` to the road that best fits it and its two neighbours."""

    def null_if_distant(name: str) -> Column:
        return when(
            geo.distance_km(name, geo.position()) * 1000 <= NEIGHBOUR_METRES, col(name)
        )

    sort_key = coalesce(
        "point_no", clock.epoch_micros("event_time") / clock.MICROS_PER_SECOND
    )
    slice_id = floor(col("step") / events.TIMELINE_SLICE_SECONDS)
    route_series = Series(["history_id", "device_id"], ["step"], slice_id)
    with_adjacent = with_neighbours(
        points.withColumn("step", sort_key), route_series, *POSITION_COLUMNS
    )
    neighbour_columns = ["previous", "next"]
    routes = with_adjacent.withColumns(
        {name: null_if_distant(name) for name in neighbour_columns}
    )
    cell_counts = points.groupBy(*geo.cell_columns(ROAD_GRID)).count()
    return snap_points(routes, segments, neighbour_columns, cell_counts).drop(
        "step", *neighbour_columns
    )


def snap_points(
    points: DataFrame,
    segments: DataFrame,
    neighbour_columns: Sequence[str] = (),
    cell_counts: DataFrame | None = None,
) -> DataFrame:
    """Snap points to centre lines. Unmatched points keep their position, with a null ``road_id``.

    The nearest segment is chosen, unless the positions in ``neighbour_columns`` favour another.
    """
    segments_by_cell = (
        _explode_to_neighbour_cells(
            segments.select(*geo.CELL_KEYS, _segment_geometry().alias("line"))
        )
        .groupBy(*geo.CELL_KEYS)
        .agg(collect_list("line").alias("lines"))
    )
    with_cell = points.select("*", *geo.cell_columns(ROAD_GRID))
    candidates = salted_join(
        with_cell,
        segments_by_cell,
        geo.CELL_KEYS,
        struct(*points.columns),
        counts=cell_counts,
    )
    scored = transform(
        "lines", lambda segment: _score_candidate_line(segment, neighbour_columns)
    )
    best_match = array_min(
        F.filter(scored, lambda candidate: candidate["metres"] <= MAX_SNAP_METRES)
    )
    matched = with_columns_computed_once(candidates, nearest=best_match)

    segment = col("nearest.line")
    unclipped, _ = _project_onto_segment(geo.position(), segment)
    along_track = least(
        greatest(unclipped, -segment["half_length"]), segment["half_length"]
    )
    snapped = {
        "latitude": segment["latitude"]
        + along_track * segment["north"] / geo.METRES_PER_DEGREE,
        "longitude": segment["longitude"]
        + along_track * segment["east"] / segment["metres_east"],
    }
    return matched.select(
        *points.columns,
        segment["road_id"].alias("road_id"),
        *[
            coalesce(snapped[axis], axis).alias(f"snapped_{axis}")
            for axis in POSITION_COLUMNS
        ],
        col("nearest.metres").alias("offset_metres"),
    )
