"""Entry points for the streaming jobs.

Each job streams its tables from ``data_dir`` until it has caught up, then returns its stored
output. When rerun with the same ``output``, it resumes from its checkpoint and processes only new
files. Setting the trigger interval ``every`` (such as ``"30 seconds"``) keeps it running instead.
Jobs that consume messages read from ``source``, such as Kafka, defaulting to ``topic_messages``.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter

from waylake.feeds import (
    EMERGENCY,
    FEEDS,
    GPS,
    LOCATED_FEEDS,
    TRAFFIC,
    VEHICLE,
    WEATHER,
    Feed,
)
from waylake.functions import clock
from waylake.operators.ranges import union_by_name
from waylake.records.events import IDENTITY_COLUMNS
from waylake.session import resolve_output_folder
from waylake.sources.bus import Bus, ParquetBus
from waylake.sources.tables import read_feeds, read_tables, stream_table, table_path
from waylake.streaming import (
    delivery,
    fleet,
    incidents,
    landing,
    marts,
    speeding,
    strict_landing,
    weather,
)
from waylake.streaming.ordering import run_in_order
from waylake.streaming.runtime import run_queries


def _resolve_bus(spark: SparkSession, data_dir: str, source: Bus | None = None) -> Bus:
    return source or ParquetBus(spark, table_path(data_dir, "topic_messages"))


def _land_feed(
    feed: Feed, spark: SparkSession, bus: Bus, output: str | None, every: str | None
) -> DataFrame:
    root = resolve_output_folder(spark, "lake", output)
    landing.land(bus, root, [feed], every)
    return landing.read_landed(spark, root, feed)


def land_vehicle_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
    source: Bus | None = None,
) -> DataFrame:
    """Land the stream of vehicle positions, speeds and car details."""
    return _land_feed(
        VEHICLE, spark, _resolve_bus(spark, data_dir, source), output, every
    )


def land_gps_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
    source: Bus | None = None,
) -> DataFrame:
    """Land the stream of GPS speeds and directions."""
    return _land_feed(GPS, spark, _resolve_bus(spark, data_dir, source), output, every)


def land_traffic_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
    source: Bus | None = None,
) -> DataFrame:
    """Land the stream of camera sightings and snapshots."""
    return _land_feed(
        TRAFFIC, spark, _resolve_bus(spark, data_dir, source), output, every
    )


def land_weather_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
    source: Bus | None = None,
) -> DataFrame:
    """Land the stream of weather and air quality readings."""
    return _land_feed(
        WEATHER, spark, _resolve_bus(spark, data_dir, source), output, every
    )


def land_emergency_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
    source: Bus | None = None,
) -> DataFrame:
    """Land the stream of incident reports."""
    return _land_feed(
        EMERGENCY, spark, _resolve_bus(spark, data_dir, source), output, every
    )


def land_all_topics(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
    source: Bus | None = None,
) -> DataFrame:
    """Land all five topics concurrently; the job fails if any query fails."""
    root = resolve_output_folder(spark, "lake", output)
    landing.land(_resolve_bus(spark, data_dir, source), root, FEEDS, every)
    return union_by_name(
        landing.read_landed(spark, root, feed).select(
            lit(feed.topic).alias("topic"), *IDENTITY_COLUMNS
        )
        for feed in FEEDS
    )


def topic_quarantine(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
    source: Bus | None = None,
) -> DataFrame:
    """Land only valid messages and return the dead letters with their first validation error."""
    root = resolve_output_folder(spark, "strict", output)
    run_queries(
        strict_landing.strict_writer(
            _resolve_bus(spark, data_dir, source).subscribe(), root
        ),
        every=every,
    )
    return strict_landing.read_dead_letters(spark, root).select(
        "message_id", "topic", "reason"
    )


def stream_dedup_events(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
    source: Bus | None = None,
) -> DataFrame:
    """Land each event once, deduplicating broker redeliveries and producer retries."""
    root = resolve_output_folder(spark, "first-copies", output)
    run_queries(
        delivery.deduplicating_writer(
            _resolve_bus(spark, data_dir, source).subscribe(), root
        ),
        every=every,
    )
    return delivery.read_first_copies(spark, root)


def stream_late_arrivals(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
    source: Bus | None = None,
) -> DataFrame:
    """Store messages older than their shard's two-minute watermark separately and return them."""
    root = resolve_output_folder(spark, "lateness", output)

    def build_writers(bus: Bus) -> list[DataStreamWriter]:
        return [delivery.lateness_writer(bus.subscribe(), root)]

    run_in_order(
        _resolve_bus(spark, data_dir, source),
        "shard_offset",
        root,
        build_writers,
        every,
    )
    seconds_late = clock.whole_seconds_between("event_time", "watermark_time")
    return delivery.read_arrivals(spark, root, delivery.LATE).select(
        "message_id",
        "topic",
        "event_time",
        "watermark_time",
        seconds_late.alias("seconds_late"),
    )


def stream_watermarked_counts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
    source: Bus | None = None,
) -> DataFrame:
    """Append final event counts per topic and minute as the two-minute watermark advances."""
    root = resolve_output_folder(spark, "minute-counts", output)
    topics = [feed.topic for feed in FEEDS]

    def build_writers(bus: Bus) -> list[DataStreamWriter]:
        return [
            delivery.minute_count_writer(bus.subscribe(topic), topic, root)
            for topic in topics
        ]

    run_in_order(
        _resolve_bus(spark, data_dir, source), "broker_time", root, build_writers, every
    )
    return union_by_name(
        delivery.read_minute_counts(spark, topic, root) for topic in topics
    )


def stream_last_position(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain each device's last known position."""
    root = resolve_output_folder(spark, "positions", output)
    vehicle_events = stream_table(spark, data_dir, "vehicle_events")
    run_queries(fleet.last_position_writer(vehicle_events, root), every=every)
    return fleet.open_last_positions(spark, root).read()


def stream_area_speed_windows(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain traffic speed statistics per area over sliding ten-minute windows."""
    root = resolve_output_folder(spark, "area-speeds", output)
    run_queries(
        fleet.area_speed_writer(stream_table(spark, data_dir, "vehicle_events"), root),
        every=every,
    )
    return fleet.open_area_speeds(spark, root).read()


def stream_trip_sessions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Sessionize each device's events into trips, splitting on gaps longer than ten minutes."""
    root = resolve_output_folder(spark, "trips", output)
    run_queries(
        fleet.trip_writer(stream_table(spark, data_dir, "gps_events"), root),
        every=every,
    )
    return fleet.open_trips(spark, root).read().drop("speed_readings")


def stream_speeding_alerts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain an alert for each run of three or more consecutive readings over the speed limit."""
    root = resolve_output_folder(spark, "alerts", output)
    run_queries(
        speeding.alert_writer(stream_table(spark, data_dir, "gps_events"), root),
        every=every,
    )
    return speeding.read_alerts(spark, root)


def stream_vehicle_weather_join(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally join each vehicle event to the weather event that coincides with it."""
    root = resolve_output_folder(spark, "pairs", output)
    streams = [stream_table(spark, data_dir, feed.table) for feed in (VEHICLE, WEATHER)]
    run_queries(weather.pairing_writer(*streams, root), every=every)
    return weather.read_pairs(spark, root)


def stream_weather_enrichment(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
    source: Bus | None = None,
) -> DataFrame:
    """Enrich streaming vehicle messages with archived weather and the vehicle type."""
    root = resolve_output_folder(spark, "enriched", output)
    lookup_dfs = read_tables(
        spark, data_dir, "weather_hourly", "weather_codes", "vehicles"
    )
    vehicle_messages = _resolve_bus(spark, data_dir, source).subscribe(VEHICLE.topic)
    run_queries(
        weather.enrichment_writer(vehicle_messages, *lookup_dfs, root), every=every
    )
    return weather.read_enriched(spark, root)


def stream_incident_upsert(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain the current state of each incident."""
    root = resolve_output_folder(spark, "incidents", output)
    emergency_events = stream_table(spark, data_dir, "emergency_events")
    run_queries(incidents.incident_state_writer(emergency_events, root), every=every)
    return incidents.open_incident_states(spark, root).read().drop("event_id")


def stream_incident_warnings(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Emit warnings for vehicles near a recently reported active incident."""
    root = resolve_output_folder(spark, "warnings", output)
    streams = [
        stream_table(spark, data_dir, feed.table) for feed in (VEHICLE, EMERGENCY)
    ]
    run_queries(incidents.warning_writer(*streams, root), every=every)
    return incidents.read_warnings(spark, root)


def stream_mart_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally refresh hourly metrics per device, recomputing only the affected hours."""
    root = resolve_output_folder(spark, "device-hours", output)
    streams = [stream_table(spark, data_dir, feed.table) for feed in LOCATED_FEEDS]
    read_landed_feeds = partial(read_feeds, spark, data_dir, LOCATED_FEEDS)
    run_queries(marts.device_hour_writer(streams, read_landed_feeds, root), every=every)
    return marts.open_device_hours(spark, root).read().drop("batch_id")
