"""Detection of device visits to a set of places."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from waylake.operators.proximity import find_pairs_within_radius
from waylake.operators.series import Series, collapse_runs, with_neighbours
from waylake.records import events
from waylake.records.events import (
    DEVICE_TIME_KEY,
    TIMELINE_SLICE_SECONDS,
    POSITION_COLUMNS,
)
from waylake.session import checkpoint


def detect_visits(
    places: DataFrame,
    place_keys: Sequence[str],
    vehicle_events: DataFrame,
    radius_metres: float,
) -> DataFrame:
    """Return each maximal run of a device's consecutive fixes within ``radius_metres`` of a place.

    Time gaps do not end a visit, since parked cars send no events. Each visit has ``place_keys``,
    the times of its first and last fix, its number of ``fixes``, and an ``exit_time`` taken from
    the device's next fix, if any. Overlapping places each get their own visits.
    """

    def is_consecutive(previous: Column, current: Column) -> Column:
        return previous["next_time"] == current["event_time"]

    neighbours_df = with_neighbours(
        events.fixes(vehicle_events), events.device_timeline(), "event_time"
    )
    next_time = col("next.event_time").alias("next_time")
    fixes = checkpoint(
        neighbours_df.select(*DEVICE_TIME_KEY, *POSITION_COLUMNS, next_time)
    )
    nearby_fixes = find_pairs_within_radius(
        checkpoint(places.select(*place_keys, *POSITION_COLUMNS)), fixes, radius_metres
    ).select(
        *[f"probe.{name}" for name in place_keys],
        *[f"target.{name}" for name in (*DEVICE_TIME_KEY, "next_time")],
    )
    device_place_series = Series.in_time(
        ["device_id", *place_keys], ["event_time"], TIMELINE_SLICE_SECONDS
    )
    return collapse_runs(nearby_fixes, device_place_series, is_consecutive).select(
        "device_id",
        *place_keys,
        col("first.event_time").alias("enter_time"),
        col("last.event_time").alias("last_time"),
        col("rows").alias("fixes"),
        col("last.next_time").alias("exit_time"),
    )
