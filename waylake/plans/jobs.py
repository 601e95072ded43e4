"""Batch job entry points.

Each job reads its input tables from ``data_dir``. Jobs that persist results write them under
``output``, or to a new subfolder of the shared checkpoint folder, and return the written data.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from waylake.feeds import FEEDS, LOCATED_FEEDS, VEHICLE
from waylake.plans import (
    dimensions,
    end_to_end,
    erasure,
    events,
    lake,
    marts,
    plain_track,
    repairs,
    snapshots,
    star,
    track,
    warehouse,
    weather,
)
from waylake.plans import weather_responses as responses
from waylake.records.track import get_valid_points
from waylake.session import resolve_output_folder, run_concurrently
from waylake.sources.bus import ParquetBus
from waylake.sources.catalog import Database
from waylake.sources.tables import (
    find_table,
    read_feeds,
    read_folder,
    read_table,
    read_tables,
    write_folder,
)

_PUBLISHED_SCHEMA = """
    point_id bigint, topic string, msg_key string, msg_value binary, device_id string,
    event_time string"""


def open_database(
    spark: SparkSession, layer: str, output: str | None = None
) -> Database:
    """Open the catalog database ``waylake_<layer>``, which writes its tables under ``output``."""
    return Database(
        spark, f"waylake_{layer}", resolve_output_folder(spark, layer, output)
    )


def _read_usable_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_valid_points(read_table(spark, data_dir, "track_points"))


def track_build(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    opening_time: str | None = track.OPENING_TIME,
) -> DataFrame:
    """Turn the timeline exports into a track of evenly timed points, as a table and as CSV."""
    database = open_database(spark, "tracks", output)
    exports = read_table(spark, data_dir, "location_history")
    track_df = track.store_track(exports, database, opening_time)
    track.export_csv(track_df, f"{database.location}/track_csv")
    return track_df


def track_csv_handover(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the track to CSV and read it back as a consumer would, using the offset timestamps."""
    path = f"{resolve_output_folder(spark, 'handover', output)}/track_csv"
    track_df = track.build_track(read_table(spark, data_dir, "location_history"))
    track.export_csv(track_df, path)
    return track.read_exported_csv(spark, path).select(*track_df.columns)


def track_plain_export(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    opening_time: str | None = track.OPENING_TIME,
) -> DataFrame:
    """Convert each timeline export to a plain five-column track file and read the files back."""
    path = f"{resolve_output_folder(spark, 'plain-tracks', output)}/plain_tracks"
    track_df = track.build_track(
        read_table(spark, data_dir, "location_history"), opening_time
    )
    plain_track.write_plain_tracks(track_df, path)
    return plain_track.read_plain_tracks(spark, path)


def derive_vehicle_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a vehicle event for each valid track point, enriched with the registered car."""
    return events.vehicle_events(
        _read_usable_points(spark, data_dir), read_table(spark, data_dir, "vehicles")
    )


def derive_gps_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a GPS event for each valid track point, with a registered or default vehicle type."""
    return events.gps_events(
        _read_usable_points(spark, data_dir), read_table(spark, data_dir, "vehicles")
    )


def derive_traffic_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a traffic camera event for each valid track point."""
    return events.traffic_events(_read_usable_points(spark, data_dir))


def derive_emergency_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive an emergency event with its own incident id for each valid track point."""
    return events.emergency_events(_read_usable_points(spark, data_dir))


def derive_weather_events(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Derive a weather event for each valid track point and count points with no archive match."""
    root = resolve_output_folder(spark, "weather", output)
    weather_hourly, weather_codes = read_tables(
        spark, data_dir, "weather_hourly", "weather_codes"
    )
    weather_events = events.weather_events(
        _read_usable_points(spark, data_dir), weather_hourly, weather_codes
    )
    stored_events = write_folder(weather_events, f"{root}/point_weather")
    write_folder(
        weather.count_unmatched_points(stored_events), f"{root}/point_weather_counts"
    )
    return stored_events


def event_publish(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish five JSON events per valid track point and quarantine the rejected points."""
    root = resolve_output_folder(spark, "publish", output)
    tables = read_tables(spark, data_dir, "track_points", *events.LOOKUPS)
    bus = ParquetBus(spark, f"{root}/topics")
    events.publish_track_points(*tables, bus, f"{root}/point_quarantine")
    published = read_folder(spark, bus.path, _PUBLISHED_SCHEMA)
    return published.withColumn("msg_value", col("msg_value").cast("string"))


def weather_response_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each weather service response into five means and its most frequent condition."""
    return responses.summarise_responses(
        *read_tables(spark, data_dir, "weather_responses", "weather_codes")
    )


def weather_archive_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert weather service responses into the hourly weather archive."""
    root = resolve_output_folder(spark, "archive", output)
    weather_hourly, responses_df = read_tables(
        spark, data_dir, "weather_hourly", "weather_responses"
    )
    archive = responses.open_archive(spark, f"{root}/weather_archive")
    responses.seed_archive(archive, weather_hourly)
    responses.upsert_responses(archive, responses_df, f"{root}/response_quarantine")
    return archive.read().select(*weather_hourly.columns, "request_id")


def weather_event_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing measurements in landed weather events from the current archive."""
    tables = read_tables(spark, data_dir, "weather_events", "weather_hourly")
    return repairs.backfill_weather(*tables)


def dead_letter_repair(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Repair dead-letter messages that have an unambiguous fix so they can be republished."""
    repaired = repairs.repair_messages(read_table(spark, data_dir, "topic_messages"))
    return write_folder(
        repaired, f"{resolve_output_folder(spark, 'repair', output)}/repaired_messages"
    )


def snapshot_store(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store deduplicated camera snapshots, and sightings that reference them by id."""
    traffic_events = read_table(spark, data_dir, "traffic_events")
    return snapshots.store_snapshots(
        traffic_events, resolve_output_folder(spark, "snapshots", output)
    )


def lake_catalog(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Register the five landing folders as tables and record their columns and null counts."""
    folders = {feed.table: find_table(spark, data_dir, feed.table) for feed in FEEDS}
    return lake.catalogue_tables(open_database(spark, "lake", output), folders)


def lake_replay(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay landed vehicle events as messages, ordered within each device."""
    replayed = lake.replay_messages(read_table(spark, data_dir, "vehicle_events"))
    return write_folder(
        replayed, f"{resolve_output_folder(spark, 'replay', output)}/replay"
    )


def warehouse_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the five landed feeds into cleaned warehouse tables and reconcile the row counts."""
    landed_feeds = read_feeds(spark, data_dir)
    database = open_database(spark, "warehouse", output)
    return warehouse.build_load_report(warehouse.load(landed_feeds, database), database)


def warehouse_incremental_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge new vehicle messages into the warehouse table, deduplicating replayed events."""
    table = warehouse.EventTable(
        spark, VEHICLE, resolve_output_folder(spark, "merge", output)
    )
    table.merge_landed(read_table(spark, data_dir, "vehicle_events"))
    table.merge_messages(read_table(spark, data_dir, "topic_messages"))
    return table.read().select(
        "event_id",
        "device_id",
        "event_time",
        "speed",
        "make",
        "model",
        "source_message_id",
    )


def warehouse_star_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the vehicle readings star schema and return facts joined to their three dimensions."""
    database = open_database(spark, "star", output)
    star.load(read_table(spark, data_dir, "vehicle_events"), database)
    return star.join_facts_to_dimensions(database)


def device_erasure(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Seed the device data tables, erase unregistered devices, and reconcile the row counts."""
    tables = erasure.open_tables(spark, resolve_output_folder(spark, "erasure", output))

    def seed_table(name: str) -> None:
        if not tables[name].exists():
            tables[name].replace(read_table(spark, data_dir, name))

    run_concurrently(spark, *[partial(seed_table, name) for name in tables])
    vehicles = read_table(spark, data_dir, "vehicles")
    return erasure.erase(tables, erasure.unregistered(tables, vehicles))


def vehicle_dimension_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the vehicle dimension, with a validity period for each car a device has reported."""
    versions = dimensions.build_vehicle_versions(
        read_table(spark, data_dir, "vehicle_events")
    )
    return open_database(spark, "warehouse", output).save("vehicle_dimension", versions)


def camera_dimension(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the camera dimension from sightings, with each camera's location and service period."""
    cameras = dimensions.build_camera_dimension(
        read_table(spark, data_dir, "traffic_events")
    )
    return open_database(spark, "warehouse", output).save("camera_dimension", cameras)


def journey_mart(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the dashboard's route table: each position joined to the other feeds' readings."""
    mart = marts.journey_mart(read_feeds(spark, data_dir))
    return open_database(spark, "marts", output).save("journey_mart", mart)


def trip_mart(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the dashboard's trip table: length, speed, weather, cameras and incidents per trip."""
    mart = marts.trip_mart(read_feeds(spark, data_dir, LOCATED_FEEDS))
    return open_database(spark, "marts", output).save("trip_mart", mart)


def device_hour_mart(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the dashboard's table of hourly metrics per device."""
    mart = marts.device_hour_mart(read_feeds(spark, data_dir, LOCATED_FEEDS))
    return open_database(spark, "marts", output).save("device_hour_mart", mart)


def history_to_dashboard(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the full pipeline from raw exports to daily dashboard metrics."""
    tables = read_tables(spark, data_dir, "location_history", *events.LOOKUPS)
    return end_to_end.run_all_stages(*tables, open_database(spark, "journeys", output))
