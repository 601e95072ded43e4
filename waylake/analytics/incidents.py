"""Incident reports: resolution times, rates by weather, traffic impact, snapshots and hotspots."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_distinct,
    count_if,
    lower,
    to_date,
    try_divide,
    when,
)

from waylake.functions import clock, measures
from waylake.functions.columns import all_not_null
from waylake.operators.density import density_clusters
from waylake.operators.percentiles import exact_percentiles
from waylake.operators.proximity import find_pairs_within_radius, find_nearest_pairs
from waylake.operators.salting import salted_join
from waylake.operators.winners import first_per_key
from waylake.records import events
from waylake.records.events import DEVICE_TIME_KEY, POSITION_COLUMNS
from waylake.session import checkpoint

IMPACT_METRES = 1000
IMPACT_SECONDS = 900
EVIDENCE_METRES = 2000
EVIDENCE_SECONDS = 900
SNAPSHOTS_PER_INCIDENT = 3
HOTSPOT_METRES = 200
HOTSPOT_NEIGHBOURS = 3


def resolution_times(emergency_events: DataFrame) -> DataFrame:
    """Compute incident counts and time to first resolution per incident type and open date."""
    reports = events.get_incident_reports(emergency_events)
    status = lower("status")
    active = reports.filter(status == "active").select(
        "incident_id", "incident_type", "event_id", col("event_time").alias("opened")
    )
    first_reports = first_per_key(active, ["incident_id"], "opened", "event_id")
    # Deduplicating leaves at most one row per incident and second, however often it is reported.
    resolutions = (
        reports.filter(status == "resolved")
        .select("incident_id", "event_time")
        .distinct()
    )

    resolved_at = F.min(when(col("event_time") >= col("opened"), col("event_time")))
    incidents = (
        first_reports.join(resolutions, "incident_id", "left")
        .groupBy("incident_id", "incident_type", "opened")
        .agg(
            (clock.seconds_between("opened", resolved_at) / clock.MINUTE).alias(
                "minutes"
            )
        )
        .withColumn("open_date", to_date("opened"))
    )
    group_keys = ["incident_type", "open_date"]
    totals = incidents.groupBy(*group_keys).agg(
        F.count("*").alias("incidents"),
        F.count("minutes").alias("resolved"),
        count_if(~all_not_null("minutes")).alias("unresolved"),
        avg("minutes").alias("mean_minutes"),
        F.max("minutes").alias("max_minutes"),
    )
    medians = exact_percentiles(incidents, group_keys, "minutes", median_minutes=0.5)
    return totals.join(medians, group_keys, "left").select(
        *totals.columns[:-1], "median_minutes", "max_minutes"
    )


def rate_by_weather(
    weather_events: DataFrame, emergency_events: DataFrame
) -> DataFrame:
    """Compute incidents per 1,000 readings by weather type, and the risk relative to overall."""
    readings = events.deduplicate_by_device_time(
        weather_events.filter(all_not_null("weather_type")), "weather_type"
    )
    counts_by_type = (
        readings.join(
            events.get_incident_device_times(emergency_events), DEVICE_TIME_KEY, "left"
        )
        .groupBy("weather_type")
        .agg(F.count("*").alias("readings"), F.count("had_incident").alias("hits"))
    )
    rate = col("hits") / col("readings")
    overall_rate = counts_by_type.agg(F.sum("hits") / F.sum("readings")).scalar()
    return counts_by_type.withColumns(
        {"hits_per_1000": rate * 1000, "relative_risk": try_divide(rate, overall_rate)}
    )


def traffic_impact(emergency_events: DataFrame, vehicle_events: DataFrame) -> DataFrame:
    """Compute the mean speed of nearby traffic in the 15 minutes before and after each incident.

    Before the proximity join, incidents are deduplicated by time and position, and readings are
    pre-aggregated by device, time and position.
    """
    time_position_keys = ["event_time", *POSITION_COLUMNS]
    incidents = checkpoint(events.build_incidents(emergency_events))
    valid_events = vehicle_events.filter(
        all_not_null("event_time") & measures.is_plausible_speed()
    )
    readings = checkpoint(
        events.deduplicate_events(
            events.get_located_events(valid_events),
            "device_id",
            *time_position_keys,
            "speed",
        )
        .groupBy("device_id", *time_position_keys)
        .agg(F.count("*").alias("readings"), F.sum("speed").alias("speed_sum"))
    )

    offset = clock.seconds_between("probe.event_time", "target.event_time")
    is_after = offset >= 0

    def build_period_aggs(period: str, condition: Column) -> list[Column]:
        count, total = (
            F.sum(when(condition, col("target")[n])) for n in ("readings", "speed_sum")
        )
        return [
            count.alias(f"readings_{period}"),
            (total / count).alias(f"speed_{period}"),
        ]

    time_range = (-IMPACT_SECONDS, IMPACT_SECONDS)
    impact = (
        find_pairs_within_radius(
            incidents.select(*time_position_keys).distinct(),
            readings,
            IMPACT_METRES,
            seconds=time_range,
        )
        .filter(offset < IMPACT_SECONDS)
        .groupBy(*[col("probe")[name].alias(name) for name in time_position_keys])
        .agg(
            *build_period_aggs("before", ~is_after),
            *build_period_aggs("after", is_after),
            count_distinct(when(is_after, col("target.device_id"))).alias(
                "devices_after"
            ),
        )
    )
    output_columns = [
        col("event_time").alias("incident_time"),
        *impact.drop(*time_position_keys).columns,
    ]
    return (
        salted_join(incidents, impact, time_position_keys, "incident_id")
        .select("incident_id", *output_columns)
        .fillna(0, ["readings_before", "readings_after", "devices_after"])
    )


def nearest_snapshots(
    emergency_events: DataFrame, traffic_events: DataFrame
) -> DataFrame:
    """Find the three nearest snapshots taken within 15 minutes of each incident."""
    with_snapshot = traffic_events.filter(
        all_not_null("camera_id", "event_time") & (col("snapshot") != "")
    )
    snapshots = events.deduplicate_events(
        events.get_located_events(with_snapshot),
        "camera_id",
        "event_time",
        *POSITION_COLUMNS,
    )
    nearest = find_nearest_pairs(
        events.build_incidents(emergency_events),
        snapshots,
        EVIDENCE_METRES,
        seconds=(-EVIDENCE_SECONDS, EVIDENCE_SECONDS),
        count=SNAPSHOTS_PER_INCIDENT,
        ids=("incident_id", "event_id"),
    )
    return nearest.select(
        "probe.incident_id",
        "nearness",
        "target.event_id",
        "target.camera_id",
        "metres",
        clock.whole_seconds_between("probe.event_time", "target.event_time").alias(
            "seconds_after"
        ),
    )


def detect_hotspots(emergency_events: DataFrame) -> DataFrame:
    """Cluster incidents into hotspots by density, labelling each as core, border or noise."""
    incidents = events.build_incidents(emergency_events)
    clustered = density_clusters(
        incidents, "incident_id", HOTSPOT_METRES, HOTSPOT_NEIGHBOURS
    )
    return clustered.withColumnsRenamed({"role": "point_role", "cluster": "hotspot_id"})
