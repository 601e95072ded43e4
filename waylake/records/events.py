"""Cleaning of ingested events: deduplication and filtering of nulls and invalid locations.

Rows with the same ``event_id`` are duplicates. ``(device_id, event_time)`` is the join key shared
by the five feeds. A *fix* is the vehicle event that provides the position for that key.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lag, lit, struct, to_date, when

from waylake.feeds import NO_INCIDENT
from waylake.functions import clock, geo, measures
from waylake.functions.columns import (
    ColumnOrName,
    all_not_null,
    with_columns_computed_once,
)
from waylake.operators.series import IS_OVERLAP, SLICE, Series, with_overlapping_slices
from waylake.operators.winners import first_per_key

DEVICE_TIME_KEY = ["device_id", "event_time"]
IDENTITY_COLUMNS = ["event_id", *DEVICE_TIME_KEY]
POSITION_COLUMNS = ["latitude", "longitude"]
CAR_COLUMNS = ["make", "model", "model_year", "fuel_type"]

# A longer gap between two fixes is treated as missing data.
MAX_GAP_SECONDS = 600

# Timestamps have one-second resolution, so after deduplicating by device and time a slice has at
# most 21,600 rows, regardless of how many units share the device ID.
TIMELINE_SLICE_SECONDS = 6 * clock.HOUR


def event_date() -> Column:
    return to_date("event_time").alias("event_date")


def deduplicate_events(events: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Return distinct rows of ``event_id`` and ``columns``, dropping rows with a null ID."""
    return (
        events.filter(all_not_null("event_id")).select("event_id", *columns).distinct()
    )


def deduplicate_by_device_time(events: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Return the identity columns and ``columns`` of the lowest-ID event per device and time."""
    keyed_df = events.filter(all_not_null(*IDENTITY_COLUMNS)).select(
        *IDENTITY_COLUMNS, *columns
    )
    return first_per_key(keyed_df, DEVICE_TIME_KEY, "event_id")


def get_located_events(events: DataFrame) -> DataFrame:
    """Return events with a valid ``lat_lon``, adding the parsed ``latitude`` and ``longitude``."""
    parsed_df = with_columns_computed_once(
        events, _position=geo.parse_position("lat_lon")
    )
    return parsed_df.select(*events.columns, "_position.*").filter(
        geo.is_valid_position()
    )


def fixes(vehicle_events: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Return one vehicle event with a valid position per device and time."""
    return deduplicate_by_device_time(
        get_located_events(vehicle_events), *POSITION_COLUMNS, *columns
    )


def with_reported_car(vehicle_events: DataFrame) -> DataFrame:
    """Keep events with all car attributes present and add those as a ``car`` struct."""
    complete_df = vehicle_events.filter(all_not_null(*CAR_COLUMNS))
    normalised_df = complete_df.withColumn(
        "fuel_type", measures.normalise_label("fuel_type")
    )
    return normalised_df.withColumn("car", struct(*CAR_COLUMNS))


def is_reachable(start: Column, end: Column, tolerance_km: float = 0) -> Column:
    """Check whether a vehicle could travel from one fix struct to a later one in time."""
    seconds = clock.seconds_between(start["event_time"], end["event_time"])
    return (
        geo.distance_km(start, end)
        <= seconds * measures.MAX_SPEED_KMH / clock.HOUR + tolerance_km
    )


def travelled_km(start: Column, end: Column) -> Column:
    """Return the distance between two fix structs, or 0 if it implies an impossible speed."""
    return when(is_reachable(start, end), geo.distance_km(start, end)).otherwise(0.0)


def device_timeline() -> Series:
    """Return a series keyed by device and ordered by event time."""
    return Series.in_time(["device_id"], ["event_time"], TIMELINE_SLICE_SECONDS)


def with_recent_previous(
    events: DataFrame, max_gap_seconds: int, *columns: str
) -> DataFrame:
    """Add the device's ``previous`` event and the ``gap_seconds`` since it.

    Expects one row per device and time. ``previous`` is a struct of ``event_time`` and ``columns``.
    Both added columns are null when the gap exceeds ``max_gap_seconds``.
    """
    sliced_df = with_overlapping_slices(
        events, "event_time", TIMELINE_SLICE_SECONDS, max_gap_seconds
    )
    previous = lag(struct("event_time", *columns)).over(device_timeline().within_slice)
    is_recent = col("gap_seconds") <= max_gap_seconds
    return (
        sliced_df.withColumn("previous", previous)
        .filter(~col(IS_OVERLAP))
        .withColumn(
            "gap_seconds", clock.seconds_between("previous.event_time", "event_time")
        )
        .withColumns(
            {name: when(is_recent, col(name)) for name in ("previous", "gap_seconds")}
        )
        .drop(SLICE, IS_OVERLAP)
    )


def is_incident() -> Column:
    """Check whether an emergency event reports an incident."""
    return col("incident_type") != NO_INCIDENT


def get_incident_reports(emergency_events: DataFrame) -> DataFrame:
    """Return incident reports with non-null IDs and event time, including duplicates."""
    return emergency_events.filter(
        all_not_null("event_id", "incident_id", "event_time") & is_incident()
    )


def build_incidents(emergency_events: DataFrame) -> DataFrame:
    """Return each incident with the time and position of its earliest validly located report."""
    reports = get_located_events(get_incident_reports(emergency_events))
    projected_df = reports.select(
        "incident_id", "event_id", "event_time", *POSITION_COLUMNS
    )
    return first_per_key(projected_df, ["incident_id"], "event_time", "event_id").drop(
        "event_id"
    )


def get_incident_device_times(emergency_events: DataFrame) -> DataFrame:
    """Return the distinct device-time keys with an incident report, flagged ``had_incident``."""
    reports = emergency_events.filter(all_not_null(*IDENTITY_COLUMNS) & is_incident())
    return (
        reports.select(*DEVICE_TIME_KEY)
        .distinct()
        .withColumn("had_incident", lit(True))
    )
