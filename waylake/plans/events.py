"""Derive five events from each track point and publish them as keyed JSON messages.

``points`` arguments are valid track points with their spans, as returned by ``records.track``.
"""

from collections.abc import Sequence
from functools import partial
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, to_date

from waylake.feeds import (
    DEFAULT_VEHICLE_TYPE,
    EMERGENCY,
    FEEDS,
    GPS,
    TRAFFIC,
    VEHICLE,
    WEATHER,
    Feed,
)
from waylake.functions import clock
from waylake.functions.ids import name_based_uuid, sibling_uuid
from waylake.operators.salting import lookup_join
from waylake.plans.weather import count_points_per_span, with_point_weather
from waylake.records import messages
from waylake.records.track import get_rejected_points, get_valid_points
from waylake.session import run_concurrently
from waylake.sources.bus import Bus
from waylake.sources.journal import PublishAttempt
from waylake.sources.tables import write_folder

# Lookup tables used to enrich events, in function argument order.
LOOKUPS = ("vehicles", "weather_hourly", "weather_codes")

# Each task sorts its messages by topic on write. This many points yield about 200 MB of messages.
MAX_POINTS_PER_TASK = 100_000
_MIN_POINTS_PER_TASK = 5_000

# Per-feed mapping from event columns to track point columns, where the names differ.
_POINT_COLUMNS = {
    VEHICLE.name: {"speed": "vehicle_speed"},
    GPS.name: {"speed": "gps_speed"},
    EMERGENCY.name: {
        "status": "incident_status",
        "description": "incident_description",
    },
}

# Ids are derived from the index in this list. Reordering it would republish every event.
_ID_NAMESPACES = [*[feed.name for feed in FEEDS], "incident"]


def _point_uuid() -> Column:
    # Point ids restart in every track, so the UUID also depends on the device and timestamp.
    return name_based_uuid("point", "point_id", "end_utc", "device_id")


def _with_uuid(points: DataFrame) -> DataFrame:
    return points.withColumn("_uuid", _point_uuid())


def _event_values(feed: Feed) -> dict[str, Column]:
    """Map feed columns to expressions over a point. The event time is the point's end time."""
    derived_columns = {
        "event_id": sibling_uuid("_uuid", _ID_NAMESPACES.index(feed.name)),
        "incident_id": sibling_uuid("_uuid", _ID_NAMESPACES.index("incident")),
        "event_time": col("end_local"),
        "lat_lon": array("latitude", "longitude"),
    }
    source_columns = _POINT_COLUMNS.get(feed.name, {})
    return {
        name: derived_columns.get(name, col(source_columns.get(name, name)))
        for name in feed.columns
    }


def _events(points: DataFrame, feed: Feed, *extra: str) -> DataFrame:
    event_columns = [value.alias(name) for name, value in _event_values(feed).items()]
    return _with_uuid(points).select("point_id", *event_columns, *extra)


def with_vehicle(
    rows: DataFrame,
    vehicles: DataFrame,
    id_column: str,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join the vehicle registry on ``device_id`` and fill missing vehicle types with the default.

    Callers can pass per-device row ``counts`` if these are cheaper to compute elsewhere.
    """
    joined = lookup_join(
        rows, vehicles, ["device_id"], spread_by=id_column, counts=counts
    )
    return joined.fillna({"vehicle_type": DEFAULT_VEHICLE_TYPE})


def vehicle_events(points: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Derive vehicle events with the position, speed and registered car."""
    return _events(with_vehicle(points, vehicles, "point_id"), VEHICLE)


def gps_events(points: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Derive GPS events with the GPS speed and registered vehicle type."""
    return _events(with_vehicle(points, vehicles, "point_id"), GPS)


def traffic_events(points: DataFrame) -> DataFrame:
    """Derive traffic events. The camera and snapshot are null when no camera is nearby."""
    return _events(points, TRAFFIC)


def emergency_events(points: DataFrame) -> DataFrame:
    """Derive emergency events. Each gets its own incident id, even if no incident occurred."""
    return _events(points, EMERGENCY)


def weather_events(
    points: DataFrame, weather_hourly: DataFrame, weather_codes: DataFrame
) -> DataFrame:
    """Derive events with each point interval's archived weather and count of matched hours."""
    enriched = with_point_weather(points, weather_hourly, weather_codes)
    return _events(enriched, WEATHER, "hours_matched", "weather_code").select(
        "point_id",
        "event_id",
        "device_id",
        "lat_lon",
        "event_time",
        "hours_matched",
        "temperature",
        "precipitation",
        "wind_speed",
        "wind_direction",
        "humidity",
        "weather_code",
        "weather_type",
        "air_quality_index",
    )


def _repartition_points(points: DataFrame, count: int) -> DataFrame:
    """Range-partition ``count`` points evenly, sorted so that similar points are adjacent."""
    parallelism = points.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        ceil(count / MAX_POINTS_PER_TASK),
        min(parallelism, count // _MIN_POINTS_PER_TASK),
        1,
    )
    sort_columns = ["device_id", "end_utc", "point_id"]
    return points.repartitionByRange(
        num_partitions, *sort_columns
    ).sortWithinPartitions(*sort_columns)


def event_messages(
    points: DataFrame,
    vehicles: DataFrame,
    weather_hourly: DataFrame,
    weather_codes: DataFrame,
    feeds: Sequence[Feed] = FEEDS,
) -> DataFrame:
    """Build one message per point and feed, keyed by event id.

    Points are enriched once and exploded last, so no JSON passes through the joins. Messages are
    many times larger than points, so partitions are sized for the messages before exploding.
    """
    span_counts = count_points_per_span(points)
    point_count = span_counts.agg(F.sum("count")).first()[0] or 0
    with_weather = with_point_weather(
        points, weather_hourly, weather_codes, span_counts
    )
    device_counts = points.groupBy("device_id").count()
    enriched = with_vehicle(with_weather, vehicles, "point_id", counts=device_counts)

    def build_message(feed: Feed) -> Column:
        values = _event_values(feed)
        return struct(
            lit(feed.topic).alias("topic"),
            values["event_id"].alias("msg_key"),
            messages.encode(feed, values).alias("msg_value"),
        )

    encoded = _with_uuid(_repartition_points(enriched, point_count)).select(
        "point_id",
        "device_id",
        clock.format_wall_clock("end_local").alias("event_time"),
        *[build_message(feed).alias(feed.name) for feed in feeds],
    )
    exploded_messages = inline(array(*[feed.name for feed in feeds]))
    return encoded.select("point_id", exploded_messages, "device_id", "event_time")


def publish(
    points: DataFrame,
    vehicles: DataFrame,
    weather_hourly: DataFrame,
    weather_codes: DataFrame,
    bus: Bus,
    feeds: Sequence[Feed] = FEEDS,
) -> None:
    """Publish every point's events. Ids are deterministic, so a retry sends only missing events.

    Points recorded as sent in the bus journal are skipped before enrichment and encoding.
    """
    topics = [feed.topic for feed in feeds]
    lookups = (vehicles, weather_hourly, weather_codes)
    if bus.journal is None:
        bus.publish(event_messages(points, *lookups, feeds), *topics)
        return
    attempt = PublishAttempt(
        bus.journal, points, _point_uuid(), to_date("end_utc"), topics
    )
    if attempt.pending is not None:
        build_messages = partial(event_messages, attempt.pending, *lookups, feeds)
        pending_messages, _ = run_concurrently(
            points.sparkSession, build_messages, attempt.begin
        )
        bus.publish(pending_messages, *topics, may_repeat=attempt.may_repeat)
        attempt.finish()


def publish_track_points(
    track_points: DataFrame,
    vehicles: DataFrame,
    weather_hourly: DataFrame,
    weather_codes: DataFrame,
    bus: Bus,
    quarantine_path: str,
    feeds: Sequence[Feed] = FEEDS,
) -> None:
    """Publish the valid rows of a raw ``track_points`` table and quarantine the rejected rows."""
    points = get_valid_points(track_points)
    run_concurrently(
        points.sparkSession,
        lambda: publish(points, vehicles, weather_hourly, weather_codes, bus, feeds),
        lambda: write_folder(get_rejected_points(track_points), quarantine_path),
    )
