"""Warehouse dimensions that have no reference table and are derived from events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, min_by, struct

from waylake.functions import geo
from waylake.functions.columns import all_not_null
from waylake.operators.series import (
    Series,
    collapse_runs,
    with_neighbours,
    with_row_number,
)
from waylake.records import events
from waylake.records.events import CAR_COLUMNS, TIMELINE_SLICE_SECONDS, POSITION_COLUMNS
from waylake.session import checkpoint

# Grid resolution in cells per degree. Each cell is about the size of a road junction.
JUNCTION_GRID = 1000


def build_vehicle_versions(vehicle_events: DataFrame) -> DataFrame:
    """Build SCD Type 2 history: one row per device and continuous period reporting the same car."""
    reports = events.deduplicate_by_device_time(
        events.with_reported_car(vehicle_events), "car"
    )
    runs = collapse_runs(
        reports.drop("event_id"),
        events.device_timeline(),
        lambda previous, current: previous["car"] == current["car"],
    )
    versions = checkpoint(
        runs.select(
            "device_id",
            "first.car.*",
            col("first.event_time").alias("valid_from"),
            col("rows").alias("events"),
        )
    )
    version_series = Series.in_time(
        ["device_id"], ["valid_from"], TIMELINE_SLICE_SECONDS
    )
    numbered = with_row_number(versions, version_series, "version_no", start=1)
    return with_neighbours(numbered, version_series, "valid_from").select(
        "device_id",
        "version_no",
        *CAR_COLUMNS,
        "valid_from",
        col("next.valid_from").alias("valid_to"),
        col("next").isNull().alias("is_current"),
        "events",
    )


def build_camera_dimension(traffic_events: DataFrame) -> DataFrame:
    """Estimate each camera's location and service period for display on the map.

    A sighting records the vehicle's position, which is occasionally an outlier. To exclude these,
    the camera's location is the mean position within the grid cell with the most sightings.
    """
    located_events = events.get_located_events(
        traffic_events.filter(all_not_null("camera_id", "event_time"))
    )
    cell_stats = (
        events.deduplicate_events(
            located_events, "camera_id", "event_time", *POSITION_COLUMNS
        )
        .groupBy("camera_id", *geo.cell_columns(JUNCTION_GRID))
        .agg(
            *[avg(axis).alias(axis) for axis in POSITION_COLUMNS],
            count("*").alias("sightings"),
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
        )
    )
    sightings_desc = struct(-col("sightings"), *geo.CELL_KEYS)
    return cell_stats.groupBy("camera_id").agg(
        *[min_by(axis, sightings_desc).alias(axis) for axis in POSITION_COLUMNS],
        F.sum("sightings").alias("sightings"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
