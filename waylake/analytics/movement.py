"""Movement analytics over each device's fixes: interpolation, idle detection and distance."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    bit_count,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    grouping_id,
    last,
    sequence,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from waylake.functions import clock, measures
from waylake.functions.columns import all_not_null
from waylake.operators.ranges import union_by_name
from waylake.operators.salting import salted_join
from waylake.operators.series import SLICE, collapse_runs, with_overlapping_slices
from waylake.records import events
from waylake.records.events import (
    IDENTITY_COLUMNS,
    MAX_GAP_SECONDS,
    DEVICE_TIME_KEY,
    TIMELINE_SLICE_SECONDS,
    POSITION_COLUMNS,
)

IDLE_SPEED_KMH = 1
MIN_IDLE_SECONDS = 300


def resample_positions(vehicle_events: DataFrame) -> DataFrame:
    """Resample each device's position to whole minutes, interpolating across short gaps."""
    with_previous = events.with_recent_previous(
        events.fixes(vehicle_events), MAX_GAP_SECONDS, *POSITION_COLUMNS
    )
    # Each fix emits the minutes after the previous fix, up to and including its own timestamp.
    start_time = coalesce("previous.event_time", "event_time")
    minutes = sequence(
        *[clock.slot_number(time, clock.MINUTE) for time in (start_time, "event_time")]
    )
    at_fix = col("minute_time") == col("event_time")
    fraction = clock.seconds_between(start_time, "minute_time") / col("gap_seconds")

    def interpolate(axis: str) -> Column:
        start, end = col("previous")[axis], col(axis)
        return when(at_fix, end).otherwise(start + (end - start) * fraction).alias(axis)

    return (
        with_previous.withColumn("minute", explode(minutes))
        .withColumn("minute_time", clock.slot_start("minute", clock.MINUTE))
        .filter(at_fix | (col("minute_time") > start_time))
        .withColumn("interpolated", ~at_fix)
        .select(
            "device_id",
            "minute_time",
            *map(interpolate, POSITION_COLUMNS),
            "interpolated",
        )
    )


def locate_gps_readings(gps_events: DataFrame, vehicle_events: DataFrame) -> DataFrame:
    """Enrich GPS events, which have no location, with a position from their device's fixes.

    Uses the fix with the same timestamp if there is one. Otherwise interpolates linearly between
    the surrounding fixes, provided they are at most ten minutes apart and imply a plausible speed.
    If neither applies, the position and ``interpolated`` are null.
    """
    timeline = events.device_timeline()
    # Replicate each fix to every time slice within the maximum gap, both before and after it.
    fixes = events.fixes(vehicle_events).select(
        *DEVICE_TIME_KEY,
        struct("event_time", *POSITION_COLUMNS).alias("fix"),
        clock.add_seconds("event_time", -MAX_GAP_SECONDS).alias("useful_from"),
    )
    replicated_fixes = with_overlapping_slices(
        fixes, "useful_from", TIMELINE_SLICE_SECONDS, 2 * MAX_GAP_SECONDS
    )
    valid_events = gps_events.filter(all_not_null(*IDENTITY_COLUMNS))
    key_counts = valid_events.groupBy(*DEVICE_TIME_KEY).count()

    def nearest_fix(order: Column) -> Column:
        fixes_first = timeline.within_slice.orderBy(order, ~all_not_null("fix"))
        return last("fix", True).over(
            fixes_first.rowsBetween(Window.unboundedPreceding, 0)
        )

    before = col("before")
    after = col("after")
    gap = col("gap")
    fraction = try_divide(clock.seconds_between("before.event_time", "event_time"), gap)
    can_interpolate = (gap <= MAX_GAP_SECONDS) & events.is_reachable(before, after)

    def interpolate(axis: str) -> Column:
        value = before[axis] + (after[axis] - before[axis]) * zeroifnull(fraction)
        return value.alias(axis)

    positions = (
        union_by_name(
            [key_counts.withColumn(SLICE, timeline.slice_by), replicated_fixes]
        )
        .withColumn("before", nearest_fix(asc("event_time")))
        .withColumn("after", nearest_fix(desc("event_time")))
        .filter(all_not_null("count"))
        .withColumn(
            "gap", clock.seconds_between("before.event_time", "after.event_time")
        )
        .filter(can_interpolate)
        .select(
            *DEVICE_TIME_KEY,
            *map(interpolate, POSITION_COLUMNS),
            (gap > 0).alias("interpolated"),
        )
    )
    readings = events.deduplicate_events(valid_events, *DEVICE_TIME_KEY, "speed")
    enriched = salted_join(
        readings, positions, DEVICE_TIME_KEY, "event_id", counts=key_counts
    )
    return enriched.select(
        *IDENTITY_COLUMNS, "speed", *POSITION_COLUMNS, "interpolated"
    )


def idle_episodes(vehicle_events: DataFrame) -> DataFrame:
    """Find episodes of five minutes or more in which a device was stationary but reporting."""

    def continues_idle_run(previous: Column, current: Column) -> Column:
        gap = clock.seconds_between(previous["event_time"], current["event_time"])
        return previous["standing"] & current["standing"] & (gap <= MAX_GAP_SECONDS)

    is_idle = ((col("speed") >= 0) & (col("speed") < IDLE_SPEED_KMH)).alias("standing")
    duration_seconds = clock.whole_seconds_between(
        "first.event_time", "last.event_time"
    )
    episodes = collapse_runs(
        events.fixes(vehicle_events, is_idle).drop("event_id"),
        events.device_timeline(),
        continues_idle_run,
        {axis: (F.sum, axis) for axis in POSITION_COLUMNS},
        keep=duration_seconds >= MIN_IDLE_SECONDS,
    )
    return episodes.select(
        "device_id",
        col("first.event_time").alias("start_time"),
        col("last.event_time").alias("end_time"),
        duration_seconds.alias("seconds"),
        col("rows").alias("fixes"),
        *[(col(axis) / col("rows")).alias(axis) for axis in POSITION_COLUMNS],
    )


def fleet_rollup(vehicle_events: DataFrame) -> DataFrame:
    """Roll up fix count, device count, distance and speed by fuel type, make and model.

    ``depth`` is the number of dimensions in a row's grouping set. Steps that span a long gap or
    imply an impossible speed add no distance.
    """
    dimensions = ["fuel_type", "make", "model"]
    fixes = events.fixes(
        vehicle_events,
        measures.normalise_label("fuel_type").alias("fuel_type"),
        "make",
        "model",
        measures.plausible_speed().alias("speed"),
    )
    with_previous = events.with_recent_previous(
        fixes, MAX_GAP_SECONDS, *POSITION_COLUMNS
    )
    km = events.travelled_km(col("previous"), struct("event_time", *POSITION_COLUMNS))
    by_device = with_previous.groupBy(*dimensions, "device_id").agg(
        count("*").alias("fixes"),
        F.sum(km).alias("km"),
        avg("speed").alias("speed"),
        count("speed").alias("speeds"),
    )
    return (
        by_device.rollup(*dimensions)
        .agg(
            (len(dimensions) - bit_count(grouping_id())).alias("depth"),
            F.sum("fixes").alias("fixes"),
            count_distinct("device_id").alias("devices"),
            F.sum("km").alias("distance_km"),
            measures.weighted_mean("speed", "speeds").alias("avg_speed"),
        )
        .select("depth", *dimensions, "fixes", "devices", "distance_km", "avg_speed")
    )
