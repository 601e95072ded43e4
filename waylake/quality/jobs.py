"""Entry points for the data quality audits. Each job reads its tables from ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from waylake.plans import dimensions
from waylake.quality import archive, devices, exports, sensors, topics
from waylake.session import resolve_output_folder
from waylake.sources.tables import read_feeds, read_table, read_tables, write_folder


def history_validation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split the exports into clean and quarantine partitions, and return the rejected rows.

    A single write produces both ``history/verdict=clean`` and ``history/verdict=quarantine``.
    """
    validated = exports.with_rejection_reason(
        read_table(spark, data_dir, "location_history")
    )
    verdict = when(col("reason").isNull(), "clean").otherwise("quarantine")
    path = f"{resolve_output_folder(spark, 'validation', output)}/history"
    stored = write_folder(
        validated.withColumn("verdict", verdict), path, partition_by=["verdict"]
    )
    return stored.filter(col("verdict") == "quarantine").select(
        "history_id", "file_id", "reason"
    )


def reported_distance_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the paths whose reported distance is missing or far from their measured length."""
    return exports.find_distance_anomalies(
        read_table(spark, data_dir, "location_history")
    )


def export_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stops and paths revised by a later export, and which fields changed."""
    return exports.find_revisions(read_table(spark, data_dir, "location_history"))


def track_continuity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the gaps and overlaps in every device's track."""
    return exports.find_continuity_breaks(read_table(spark, data_dir, "track_points"))


def event_time_to_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each message's local event time to UTC, and measure the delivery lag."""
    return topics.compute_delivery_lag(read_table(spark, data_dir, "topic_messages"))


def topic_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields and types observed on each topic, and flag undeclared fields."""
    return topics.detect_schema_drift(read_table(spark, data_dir, "topic_messages"))


def topic_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing offsets, redeliveries and idle periods in each topic shard."""
    return topics.audit_delivery(read_table(spark, data_dir, "topic_messages"))


def watermark_loss_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages that each candidate watermark delay would treat as late."""
    return topics.estimate_watermark_drops(
        read_table(spark, data_dir, "topic_messages")
    )


def register_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the devices that are unregistered, have no events or are not in their registered car."""
    return devices.find_registry_mismatches(
        *read_tables(spark, data_dir, "vehicles", "vehicle_events")
    )


def shared_device_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the device IDs used by multiple physical units at the same time."""
    return devices.detect_shared_ids(read_table(spark, data_dir, "vehicle_events"))


def device_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the devices whose clocks run ahead, or whose messages usually arrive late."""
    return devices.summarise_device_lag(read_table(spark, data_dir, "topic_messages"))


def feed_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the event timestamps missing from each of the five feeds, per device and date."""
    return sensors.feed_completeness(read_feeds(spark, data_dir))


def position_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag outlier positions whose inbound and outbound speeds are both implausible."""
    return sensors.position_jumps(read_table(spark, data_dir, "vehicle_events"))


def speed_sensor_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each device's vehicle speed with its GPS speed."""
    return sensors.compare_gps_to_vehicle(
        *read_tables(spark, data_dir, "vehicle_events", "gps_events")
    )


def camera_detection_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the share of passing vehicles that each camera detects, to find faulty cameras."""
    vehicles, sightings = read_tables(
        spark, data_dir, "vehicle_events", "traffic_events"
    )
    return sensors.compute_detection_rates(
        dimensions.build_camera_dimension(sightings), vehicles, sightings
    )


def snapshot_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check camera snapshots for missing, corrupt and frozen pictures."""
    return sensors.snapshot_audit(read_table(spark, data_dir, "traffic_events"))


def weather_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the minimal set of weather requests needed to backfill the archive for the track."""
    return archive.find_coverage_gaps(
        *read_tables(spark, data_dir, "track_points", "weather_hourly")
    )


def weather_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing hours and null values in each cell's hourly weather."""
    return archive.fill_gaps(read_table(spark, data_dir, "weather_hourly"))


def weather_reading_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the temperatures in landed weather events with the archived values."""
    tables = read_tables(spark, data_dir, "weather_events", "weather_hourly")
    return archive.compare_temperatures_to_archive(*tables)
