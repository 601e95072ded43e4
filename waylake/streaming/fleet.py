"""Live tables for the fleet map: last positions, speed per area and trips.

Each ``*_writer`` updates the table returned by the matching ``open_*`` after every batch. Late and
duplicate events are handled exactly, so the results do not depend on batch boundaries.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit, to_date
from pyspark.sql.streaming import DataStreamWriter

from waylake.functions import clock, geo, measures
from waylake.functions.columns import all_not_null
from waylake.operators.winners import first_per_key
from waylake.records import events
from waylake.records.events import IDENTITY_COLUMNS, POSITION_COLUMNS
from waylake.sources.versioned import VersionedTable
from waylake.streaming.ledger import DeduplicationLedger
from waylake.streaming.runtime import MicroBatch, batch_writer
from waylake.streaming.summaries import IncrementalAggregate

TRIP_GAP_SECONDS = 600


def open_last_positions(spark: SparkSession, root: str) -> IncrementalAggregate:
    schema = """
        device_id string, event_id string, event_time timestamp_ntz, latitude double,
        longitude double, speed double, direction string"""

    def get_latest_per_device(df: DataFrame) -> DataFrame:
        return first_per_key(
            df, ["device_id"], clock.descending_time_key("event_time"), "event_id"
        )

    return IncrementalAggregate(
        spark, f"{root}/last_positions", schema, get_latest_per_device
    )


def last_position_writer(vehicle_events: DataFrame, root: str) -> DataStreamWriter:
    """Maintain each device's latest position, ignoring older events that arrive out of order."""
    table = open_last_positions(vehicle_events.sparkSession, root)
    located_df = events.get_located_events(
        vehicle_events.filter(all_not_null(*IDENTITY_COLUMNS))
    )
    positions_df = located_df.select(
        *IDENTITY_COLUMNS, *POSITION_COLUMNS, "speed", "direction"
    )

    def process_batch(batch: MicroBatch) -> None:
        table.add(batch.rows, batch.id)

    return batch_writer(positions_df, f"{root}/checkpoint", process_batch)


def open_area_speeds(spark: SparkSession, root: str) -> VersionedTable:
    schema = """
        cell_lat int, cell_lon int, window_start timestamp_ntz, window_end timestamp_ntz,
        events bigint, avg_speed double, min_speed double, max_speed double"""
    return VersionedTable(spark, f"{root}/area_speeds", schema, to_date("window_start"))


def area_speed_writer(vehicle_events: DataFrame, root: str) -> DataStreamWriter:
    """Maintain speed statistics per area over ten-minute windows that slide every five minutes."""
    table = open_area_speeds(vehicle_events.sparkSession, root)
    valid_df = vehicle_events.filter(
        all_not_null("event_id", "event_time") & measures.is_plausible_speed()
    )
    readings_df = events.get_located_events(valid_df).select(
        "event_id", "event_time", *geo.cell_columns(geo.AREA_GRID), "speed"
    )
    ledger = DeduplicationLedger(readings_df, f"{root}/readings")

    def merge_aggregates(partial_aggs_df: DataFrame) -> DataFrame:
        return partial_aggs_df.groupBy(
            *geo.CELL_KEYS, "window_start", "window_end"
        ).agg(
            F.sum("events").alias("events"),
            measures.weighted_mean("avg_speed", "events").alias("avg_speed"),
            F.min("min_speed").alias("min_speed"),
            F.max("max_speed").alias("max_speed"),
        )

    def process_batch(batch: MicroBatch) -> None:
        if table.has_batch(batch.id):
            return
        window = F.window("event_time", "10 minutes", "5 minutes")
        partial_aggs_df = (
            ledger.admit(batch)
            .withColumn("window", window)
            .select(
                *geo.CELL_KEYS,
                col("window.start").alias("window_start"),
                col("window.end").alias("window_end"),
                lit(1).alias("events"),
                *[
                    col("speed").alias(name)
                    for name in ("avg_speed", "min_speed", "max_speed")
                ],
            )
        )
        table.upsert(partial_aggs_df, merge_aggregates, batch.id)

    return batch_writer(readings_df, f"{root}/checkpoint", process_batch)


def open_trips(spark: SparkSession, root: str) -> IncrementalAggregate:
    schema = """
        device_id string, start_time timestamp_ntz, end_time timestamp_ntz, events bigint,
        avg_speed double, max_speed double, speed_readings bigint"""
    return IncrementalAggregate(spark, f"{root}/trips", schema, _merge_trip_segments)


def _build_trip_segments(readings_df: DataFrame) -> DataFrame:
    """Pre-aggregate readings into ``TRIP_GAP_SECONDS`` buckets, which cannot span two trips."""
    time_bucket = clock.slot_number("event_time", TRIP_GAP_SECONDS).alias("slot")
    segments_df = readings_df.groupBy("device_id", time_bucket).agg(
        F.min("event_time").alias("start_time"),
        F.max("event_time").alias("end_time"),
        count("*").alias("events"),
        avg("speed").alias("avg_speed"),
        F.max("speed").alias("max_speed"),
        count("speed").alias("speed_readings"),
    )
    return segments_df.drop("slot")


def _merge_trip_segments(pieces: DataFrame) -> DataFrame:
    # Skew is bounded: each partial aggregate has at most 144 segments or trips per device and day.
    device_window = Window.partitionBy("device_id").orderBy("start_time")
    previous_end = F.max("end_time").over(
        device_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_seconds = clock.seconds_between(previous_end, "start_time")
    return (
        pieces.withColumn("after_silence", gap_seconds > TRIP_GAP_SECONDS)
        .withColumn("trip", count_if("after_silence").over(device_window))
        .groupBy("device_id", "trip")
        .agg(
            F.min("start_time").alias("start_time"),
            F.max("end_time").alias("end_time"),
            F.sum("events").alias("events"),
            measures.weighted_mean("avg_speed", "speed_readings").alias("avg_speed"),
            F.max("max_speed").alias("max_speed"),
            F.sum("speed_readings").alias("speed_readings"),
        )
        .drop("trip")
    )


def trip_writer(gps_events: DataFrame, root: str) -> DataStreamWriter:
    """Sessionize each device's GPS events by inactivity gap; a late event may merge two trips."""
    table = open_trips(gps_events.sparkSession, root)
    readings_df = gps_events.filter(all_not_null(*IDENTITY_COLUMNS)).select(
        *IDENTITY_COLUMNS, measures.plausible_speed().alias("speed")
    )
    ledger = DeduplicationLedger(readings_df, f"{root}/readings")

    def process_batch(batch: MicroBatch) -> None:
        if not table.has_batch(batch.id):
            table.add(_build_trip_segments(ledger.admit(batch)), batch.id)

    return batch_writer(readings_df, f"{root}/checkpoint", process_batch)
