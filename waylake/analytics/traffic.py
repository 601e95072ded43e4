"""Traffic volume, speed and congestion by location and time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    inline,
    lit,
    lower,
    percentile_approx,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    trunc,
    try_divide,
    when,
    xxhash64,
)

from waylake.feeds import DEFAULT_VEHICLE_TYPE
from waylake.functions import clock, geo, measures
from waylake.functions.columns import all_not_null
from waylake.operators.percentiles import exact_percentiles
from waylake.operators.proximity import find_pairs_within_radius
from waylake.records import events
from waylake.records.events import event_date
from waylake.session import checkpoint

MAX_CAMERA_TRAVEL_SECONDS = 1800
FREE_FLOW_FRACTION = 0.85
CONTACT_METRES = 100
CONTACT_SECONDS = 30

# A sketch keeps about 2^13 hashes: it is exact up to that many devices and within about 1% beyond.
SKETCH_LOG_SIZE = 13
# Approximate percentiles have a relative rank error of at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000


def congestion_grid(vehicle_events: DataFrame) -> DataFrame:
    """Compare mean speed per street cell, weekend flag and hour with the cell's free-flow speed."""
    valid_events = vehicle_events.filter(
        all_not_null("event_time") & measures.is_plausible_speed()
    )
    readings = events.deduplicate_events(
        events.get_located_events(valid_events),
        *geo.cell_columns(geo.STREET_GRID),
        clock.is_weekend("event_time").alias("weekend"),
        F.hour("event_time").alias("hour_of_day"),
        "speed",
    ).filter(all_not_null(*geo.CELL_KEYS))
    hourly = readings.groupBy(*geo.CELL_KEYS, "weekend", "hour_of_day").agg(
        count("*").alias("events"), avg("speed").alias("avg_speed")
    )
    free_flow = exact_percentiles(
        readings, geo.CELL_KEYS, "speed", free_flow=FREE_FLOW_FRACTION
    )
    joined = hourly.join(free_flow, list(geo.CELL_KEYS))
    return joined.withColumn("speed_ratio", try_divide("avg_speed", "free_flow"))


def camera_hourly_volume(traffic_events: DataFrame) -> DataFrame:
    """Count events per camera and hour, with a rolling 24-hour total and a 24-hour lag."""
    hour = clock.slot_number("event_time", clock.HOUR).alias("hour")
    sightings = traffic_events.filter(all_not_null("camera_id", "event_time"))
    hourly = (
        events.deduplicate_events(sightings, "camera_id", "device_id", hour)
        .groupBy("camera_id", "hour")
        .agg(count("*").alias("events"), count_distinct("device_id").alias("devices"))
    )
    # Skew is not a concern: after aggregation, each camera has at most 24 rows per day.
    camera_window = Window.partitionBy("camera_id").orderBy("hour")
    events_day_before = F.sum("events").over(camera_window.rangeBetween(-24, -24))
    return hourly.select(
        "camera_id",
        clock.slot_start("hour", clock.HOUR).alias("hour_start"),
        "events",
        "devices",
        F.sum("events").over(camera_window.rangeBetween(-23, 0)).alias("events_24h"),
        coalesce(events_day_before, lit(0)).alias("events_day_before"),
    )


def camera_travel_times(traffic_events: DataFrame) -> DataFrame:
    """Compute travel times between cameras from consecutive sightings of the same device."""
    sightings = events.deduplicate_by_device_time(
        traffic_events.filter(all_not_null("camera_id")), "camera_id"
    )
    pair_keys = ["from_camera", "to_camera"]
    passages = (
        events.with_recent_previous(sightings, MAX_CAMERA_TRAVEL_SECONDS, "camera_id")
        .withColumns(
            {"from_camera": col("previous.camera_id"), "to_camera": col("camera_id")}
        )
        .filter(col("from_camera") != col("to_camera"))
    )
    totals = passages.groupBy(*pair_keys).agg(
        count("*").alias("passages"),
        count_distinct("device_id").alias("devices"),
        F.min("gap_seconds").alias("min_seconds"),
    )
    percentiles = exact_percentiles(
        passages, pair_keys, "gap_seconds", median_seconds=0.5, p95_seconds=0.95
    )
    return totals.join(percentiles, pair_keys)


def encounters(vehicle_events: DataFrame) -> DataFrame:
    """Find pairs of devices that were close in both space and time, such as in convoys."""
    fixes = checkpoint(events.fixes(vehicle_events).drop("event_id"))
    # The join only looks forward in time, so a pair appears twice only if its timestamps are equal.
    nearby_pairs = find_pairs_within_radius(
        fixes, fixes, CONTACT_METRES, seconds=(0, CONTACT_SECONDS), merge_sparse=True
    )
    earlier, later = col("probe"), col("target")
    in_id_order = earlier["device_id"] < later["device_id"]
    is_unique_pair = in_id_order | (earlier["event_time"] < later["event_time"])
    fix_a = when(in_id_order, earlier).otherwise(later)
    fix_b = when(in_id_order, later).otherwise(earlier)
    return (
        nearby_pairs.filter(
            is_unique_pair & (earlier["device_id"] != later["device_id"])
        )
        .groupBy(
            fix_a["device_id"].alias("device_a"), fix_b["device_id"].alias("device_b")
        )
        .agg(
            count("*").alias("contacts"),
            F.min(fix_a["event_time"]).alias("first_time"),
            F.max(fix_a["event_time"]).alias("last_time"),
            F.min("metres").alias("min_metres"),
        )
    )


def daily_device_sketches(vehicle_events: DataFrame) -> DataFrame:
    """Build a Theta sketch of the distinct devices per area and date.

    Merging Theta sketches gives the same estimate regardless of row order.
    """
    located_events = events.get_located_events(
        vehicle_events.filter(all_not_null("device_id", "event_time"))
    )
    # Hash the ID first, because the sketch ignores empty strings.
    sketch = theta_sketch_agg(xxhash64("device_id"), SKETCH_LOG_SIZE).alias("sketch")
    return located_events.groupBy(*geo.cell_columns(geo.AREA_GRID), event_date()).agg(
        sketch
    )


def devices_per_period(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct devices per area by day, by week (starting Monday) and overall."""
    period_starts = {
        "day": col("event_date"),
        "week": trunc("event_date", "week"),
        "all": lit(None).cast("date"),
    }
    periods = [
        struct(lit(kind).alias("period_kind"), start.alias("period_start"))
        for kind, start in period_starts.items()
    ]
    merged_sketch = theta_union_agg("sketch", SKETCH_LOG_SIZE)
    return (
        daily_sketches.select("*", inline(array(*periods)))
        .groupBy(*geo.CELL_KEYS, "period_kind", "period_start")
        .agg(theta_sketch_estimate(merged_sketch).alias("devices"))
    )


def speed_percentiles(gps_events: DataFrame) -> DataFrame:
    """Estimate the median, 85th and 99th percentile speed per vehicle type and hour of day."""
    quantiles = {"p50": 0.5, "p85": 0.85, "p99": 0.99}
    readings = events.deduplicate_events(
        gps_events.filter(all_not_null("event_time") & measures.is_plausible_speed()),
        coalesce(lower("vehicle_type"), lit(DEFAULT_VEHICLE_TYPE)).alias(
            "vehicle_type"
        ),
        F.hour("event_time").alias("hour_of_day"),
        "speed",
    )
    estimates = percentile_approx(
        "speed", list(quantiles.values()), PERCENTILE_ACCURACY
    )
    return readings.groupBy("vehicle_type", "hour_of_day").agg(
        count("*").alias("readings"),
        *[estimates[index].alias(name) for index, name in enumerate(quantiles)],
    )
