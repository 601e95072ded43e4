"""Dashboard map layers: route polylines, heatmap tiles, sampled events and simplified paths."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    arrow_udf,
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    element_at,
    floor,
    greatest,
    inline,
    lit,
    row_number,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

from waylake.functions import geo, measures, paths
from waylake.operators.winners import top_per_key
from waylake.records import events, history
from waylake.records.events import POSITION_COLUMNS, event_date

FIXES_PER_LINE = 1000
MIN_ZOOM, MAX_ZOOM = 6, 16
MAX_TILE_LATITUDE = 85.05
SAMPLE_PER_AREA = 200
SIMPLIFY_DEGREES = 0.0005


def daily_route_lines(vehicle_events: DataFrame) -> DataFrame:
    """Collect each device's daily fixes into ordered coordinate arrays, in chunks of 1,000."""
    partition_keys = ["device_id", "event_date"]
    # With at most one fix per second, each window partition is bounded at 86,400 rows.
    fix_index = (
        row_number().over(Window.partitionBy(*partition_keys).orderBy("event_time")) - 1
    )
    lines = (
        events.fixes(vehicle_events, event_date())
        .withColumn("piece_no", floor(fix_index / FIXES_PER_LINE).cast("int"))
        .groupBy(*partition_keys, "piece_no")
        .agg(
            sort_array(collect_list(struct("event_time", *POSITION_COLUMNS))).alias(
                "line"
            )
        )
    )
    return lines.select(
        *partition_keys,
        "piece_no",
        array_size("line").alias("points"),
        element_at("line", 1)["event_time"].alias("start_time"),
        element_at("line", -1)["event_time"].alias("end_time"),
        col("line.latitude").alias("latitudes"),
        col("line.longitude").alias("longitudes"),
        paths.length_km("line").alias("length_km"),
    )


def heatmap_tiles(vehicle_events: DataFrame) -> DataFrame:
    """Compute event count, device count and mean speed per non-empty web map tile and zoom level.

    Events are pre-aggregated by device and max-zoom tile before being exploded to all zoom levels.
    """
    in_bounds = events.get_located_events(vehicle_events).filter(
        F.abs("latitude") <= MAX_TILE_LATITUDE
    )
    speed = measures.plausible_speed().alias("speed")
    max_zoom_stats = (
        events.deduplicate_events(
            in_bounds, "device_id", *geo.mercator_tile(MAX_ZOOM), speed
        )
        .groupBy("tile_x", "tile_y", "device_id")
        .agg(
            count("*").alias("events"),
            avg("speed").alias("speed"),
            count("speed").alias("speeds"),
        )
    )
    ancestor_tiles = [
        struct(
            lit(zoom).alias("zoom"),
            *[
                shiftright(axis, MAX_ZOOM - zoom).alias(axis)
                for axis in ("tile_x", "tile_y")
            ],
        )
        for zoom in range(MIN_ZOOM, MAX_ZOOM + 1)
    ]
    return (
        max_zoom_stats.select(
            inline(array(*ancestor_tiles)), "device_id", "events", "speed", "speeds"
        )
        .groupBy("zoom", "tile_x", "tile_y")
        .agg(
            F.sum("events").alias("events"),
            count_distinct("device_id").alias("devices"),
            measures.weighted_mean("speed", "speeds").alias("avg_speed"),
        )
    )


def sample_events_per_area(
    vehicle_events: DataFrame, sample_size: int = SAMPLE_PER_AREA
) -> DataFrame:
    """Sample each area's events uniformly; ``weight`` is the number of events a row represents.

    Rows are selected by the hash of the event id, so the sample is deterministic.
    """
    located = events.deduplicate_events(
        events.get_located_events(vehicle_events),
        *geo.cell_columns(geo.AREA_GRID),
        *POSITION_COLUMNS,
        "speed",
    )
    sampled = top_per_key(
        located, geo.CELL_KEYS, [xxhash64("event_id"), "event_id"], sample_size, "draw"
    )
    weight = greatest(count("*") / sample_size, lit(1.0))
    weights = located.groupBy(*geo.CELL_KEYS).agg(weight.alias("weight"))
    return sampled.join(weights, list(geo.CELL_KEYS)).select(*located.columns, "weight")


def simplify_routes(
    location_history: DataFrame, tolerance: float = SIMPLIFY_DEGREES
) -> DataFrame:
    """Simplify each path with Douglas-Peucker and return the indices of the retained points.

    No dropped point is further than ``tolerance`` degrees from the segment that replaces it.
    """

    @arrow_udf("array<int>")
    def find_retained_indices(routes: pa.Array) -> pa.Array:
        # Concatenate the batch's paths. Each pass splits every segment that exceeds the tolerance.
        points = routes.flatten()
        coords = (
            points.field("longitude").to_numpy()
            + 1j * points.field("latitude").to_numpy()
        )
        bounds = np.concatenate([[0], np.cumsum(routes.value_lengths().to_numpy())])
        retained = np.union1d(bounds[:-1], bounds[1:] - 1)
        candidates = np.setdiff1d(np.arange(len(coords)), retained, assume_unique=True)

        while len(candidates):
            segment = retained.searchsorted(candidates)
            start = coords[retained[segment - 1]]
            chord = coords[retained[segment]] - start
            offset = coords[candidates] - start
            fraction = np.divide(
                offset, chord, out=np.zeros_like(offset), where=chord != 0
            ).real
            distance = np.abs(offset - fraction.clip(0, 1) * chord)

            max_distance = np.zeros(len(retained))
            np.maximum.at(max_distance, segment, distance)
            needs_split = max_distance[segment] > tolerance
            farthest = np.flatnonzero(needs_split & (distance == max_distance[segment]))
            farthest = farthest[np.unique(segment[farthest], return_index=True)[1]]
            retained = np.insert(retained, segment[farthest], candidates[farthest])
            needs_split[farthest] = False
            candidates = candidates[needs_split]

        offsets = retained.searchsorted(bounds)
        indices = retained - np.repeat(bounds[:-1], np.diff(offsets))
        return pa.ListArray.from_arrays(
            offsets.astype("int32"), indices.astype("int32")
        )

    return history.parse_valid_paths(location_history).select(
        "history_id",
        array_size("points").alias("points"),
        find_retained_indices("points").alias("kept"),
    )
