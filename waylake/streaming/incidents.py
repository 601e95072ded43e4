"""Streaming incident state and proximity warnings for nearby vehicles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, lower, min_by, struct
from pyspark.sql.streaming import DataStreamWriter

from waylake.functions import clock
from waylake.functions.columns import all_not_null
from waylake.operators.proximity import find_pairs_within_radius
from waylake.records import events
from waylake.records.events import IDENTITY_COLUMNS, POSITION_COLUMNS
from waylake.session import run_concurrently
from waylake.sources.tables import read_folder
from waylake.streaming.ledger import DeduplicationLedger
from waylake.streaming.runtime import (
    MicroBatch,
    append_batch,
    batch_writer,
    union_streams,
)
from waylake.streaming.summaries import IncrementalAggregate

WARNING_METRES = 1000
WARNING_SECONDS = 600

_LATEST_REPORT_COLUMNS = [
    "incident_type",
    "status",
    "lat_lon",
    "description",
    "event_id",
]


def open_incident_states(spark: SparkSession, root: str) -> IncrementalAggregate:
    """Open the state table: one row per incident, with the ``event_id`` of its latest report."""
    schema = """
        incident_id string, first_time timestamp_ntz, last_time timestamp_ntz, reports bigint,
        incident_type string, status string, lat_lon string, description string, event_id string"""
    return IncrementalAggregate(spark, f"{root}/incidents", schema, _combine_states)


def _combine_states(states: DataFrame) -> DataFrame:
    is_active = col("status") == "active"
    sort_key = struct(clock.descending_time_key("last_time"), is_active, "event_id")
    combined_df = states.groupBy("incident_id").agg(
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        F.sum("reports").alias("reports"),
        min_by(struct(*_LATEST_REPORT_COLUMNS), sort_key).alias("latest"),
    )
    return combined_df.select("*", "latest.*").drop("latest")


def incident_state_writer(emergency_events: DataFrame, root: str) -> DataStreamWriter:
    """Maintain one row per incident from its latest report, preferring Resolved on timestamp ties.

    Each batch writes a partial aggregate of its own reports without reading previous state.
    """
    table = open_incident_states(emergency_events.sparkSession, root)
    reports_df = (
        events.get_incident_reports(emergency_events)
        .withColumn("status", lower("status"))
        .filter(col("status").isin("active", "resolved"))
        .select("incident_id", "event_time", *_LATEST_REPORT_COLUMNS)
    )
    ledger = DeduplicationLedger(reports_df, f"{root}/reports")

    def process_batch(batch: MicroBatch) -> None:
        if table.has_batch(batch.id):
            return
        updates_df = ledger.admit(batch).select(
            "incident_id",
            col("event_time").alias("first_time"),
            col("event_time").alias("last_time"),
            lit(1).cast("long").alias("reports"),
            *_LATEST_REPORT_COLUMNS,
        )
        table.add(updates_df, batch.id)

    return batch_writer(reports_df, f"{root}/checkpoint", process_batch)


def _build_warnings(reports_df: DataFrame, vehicles_df: DataFrame) -> DataFrame:
    pairs_df = find_pairs_within_radius(
        reports_df, vehicles_df, WARNING_METRES, seconds=(0, WARNING_SECONDS)
    )
    return pairs_df.filter(col("probe.device_id") != col("target.device_id")).select(
        col("probe.event_id").alias("report_id"),
        col("target.event_id").alias("vehicle_event_id"),
        "probe.incident_id",
        "target.device_id",
        "target.event_time",
        "metres",
    )


def warning_writer(
    vehicle_events: DataFrame, emergency_events: DataFrame, root: str
) -> DataStreamWriter:
    """Append a warning for each vehicle event near a recent active report from another device.

    Each pair is written exactly once, by the batch in which the second of its two events arrives.
    """
    is_active = lower("status") == "active"
    active_df = events.get_incident_reports(emergency_events).filter(
        all_not_null(*IDENTITY_COLUMNS) & is_active
    )
    reports_df = events.get_located_events(active_df).select(
        *IDENTITY_COLUMNS, *POSITION_COLUMNS, "incident_id"
    )
    vehicles_df = events.get_located_events(
        vehicle_events.filter(all_not_null(*IDENTITY_COLUMNS))
    ).select(*IDENTITY_COLUMNS, *POSITION_COLUMNS)
    report_ledger = DeduplicationLedger(reports_df, f"{root}/reports")
    vehicle_ledger = DeduplicationLedger(vehicles_df, f"{root}/vehicles")

    def process_batch(batch: MicroBatch) -> None:
        old_reports_df = report_ledger.before(batch)
        old_vehicles_df = vehicle_ledger.before(batch)
        new_reports_df, new_vehicles_df = run_concurrently(
            batch.rows.sparkSession,
            lambda: report_ledger.admit(batch, batch.side("reports")),
            lambda: vehicle_ledger.admit(batch, batch.side("vehicles")),
        )
        new_report_warnings_df = _build_warnings(
            new_reports_df, old_vehicles_df.unionByName(new_vehicles_df)
        )
        warnings_df = new_report_warnings_df.unionByName(
            _build_warnings(old_reports_df, new_vehicles_df)
        )
        append_batch(warnings_df, f"{root}/warnings", batch)

    combined_df = union_streams(reports=reports_df, vehicles=vehicles_df)
    return batch_writer(
        combined_df, f"{root}/checkpoint", process_batch, WARNING_SECONDS
    )


def read_warnings(spark: SparkSession, root: str) -> DataFrame:
    schema = """
        report_id string, vehicle_event_id string, incident_id string, device_id string,
        event_time timestamp_ntz, metres double"""
    return read_folder(spark, f"{root}/warnings", schema)
