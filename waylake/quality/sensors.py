"""Check landed events for missing feeds, implausible positions, and biased or frozen sensors."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_or,
    col,
    count_if,
    covar_pop,
    lit,
    lower,
    octet_length,
    sha2,
    sqrt,
    stddev_pop,
    struct,
    to_date,
    when,
    zeroifnull,
)

from waylake.functions import clock, geo, measures, pictures
from waylake.functions.columns import all_not_null
from waylake.operators.ranges import union_by_name
from waylake.operators.series import Series, with_neighbours, with_preceding_aggregate
from waylake.records import events
from waylake.records.events import (
    IDENTITY_COLUMNS,
    DEVICE_TIME_KEY,
    POSITION_COLUMNS,
    event_date,
)
from waylake.records.visits import detect_visits
from waylake.session import checkpoint

# A camera is expected to detect any vehicle within this distance.
CAMERA_RANGE_METRES = 50


def feed_completeness(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Count the event timestamps missing from each feed, per device and date."""
    bits = {name: 1 << index for index, name in enumerate(feeds)}
    feed_events = union_by_name(
        df.filter(all_not_null(*IDENTITY_COLUMNS)).select(
            *DEVICE_TIME_KEY, lit(bits[name]).alias("feed")
        )
        for name, df in feeds.items()
    )
    feed_mask = col("present")
    feed_presence = feed_events.groupBy(*DEVICE_TIME_KEY).agg(
        bit_or("feed").alias("present")
    )
    return feed_presence.groupBy("device_id", event_date()).agg(
        F.count("*").alias("moments"),
        count_if(feed_mask == sum(bits.values())).alias("complete_moments"),
        *[
            count_if(feed_mask.bitwiseAND(bit) == 0).alias(f"missing_{name}")
            for name, bit in bits.items()
        ],
    )


def position_jumps(vehicle_events: DataFrame) -> DataFrame:
    """Return the fixes whose inbound and outbound speeds are both implausible, with speeds in km/h."""

    def speed_kmh(start: Column, end: Column) -> Column:
        hours = (
            clock.seconds_between(start["event_time"], end["event_time"]) / clock.HOUR
        )
        return geo.distance_km(start, end) / hours

    fix_columns = ["event_time", *POSITION_COLUMNS]
    windowed = with_neighbours(
        events.fixes(vehicle_events), events.device_timeline(), *fix_columns
    )
    speeds = windowed.select(
        *IDENTITY_COLUMNS,
        *POSITION_COLUMNS,
        speed_kmh(col("previous"), struct(*fix_columns)).alias("speed_in"),
        speed_kmh(struct(*fix_columns), col("next")).alias("speed_out"),
    )
    max_speed = measures.MAX_SPEED_KMH
    return speeds.filter((col("speed_in") > max_speed) & (col("speed_out") > max_speed))


def compare_gps_to_vehicle(
    vehicle_events: DataFrame, gps_events: DataFrame
) -> DataFrame:
    """Compare GPS speed and direction with the vehicle-reported values, per device."""

    def get_readings(df: DataFrame, name: str) -> DataFrame:
        reading = struct("speed", lower("direction").alias("direction")).alias(name)
        plausible = df.filter(measures.is_plausible_speed())
        return events.deduplicate_by_device_time(plausible, reading).drop("event_id")

    car_speed = col("own.speed")
    gps_speed = col("gps.speed")
    both_vary = (F.min(car_speed) < F.max(car_speed)) & (
        F.min(gps_speed) < F.max(gps_speed)
    )
    correlation = covar_pop(car_speed, gps_speed) / (
        stddev_pop(car_speed) * stddev_pop(gps_speed)
    )
    pairs = get_readings(vehicle_events, "own").join(
        get_readings(gps_events, "gps"), DEVICE_TIME_KEY
    )
    return pairs.groupBy("device_id").agg(
        F.count("*").alias("pairs"),
        avg(gps_speed - car_speed).alias("mean_bias"),
        sqrt(avg((gps_speed - car_speed) ** 2)).alias("rms_diff"),
        when(both_vary, correlation).alias("correlation"),
        count_if(col("own.direction") != col("gps.direction")).alias(
            "direction_mismatches"
        ),
    )


def compute_detection_rates(
    cameras: DataFrame, vehicle_events: DataFrame, traffic_events: DataFrame
) -> DataFrame:
    """Count vehicle passes per camera and date, and compute the share that the camera detected.

    Unlike a raw sighting count, this distinguishes a faulty camera from low traffic. A pass is a
    device's run of consecutive in-range fixes, regardless of dwell time, and is dated by its first
    fix. It is detected if the camera reported the device between its first and last fix, inclusive.
    """
    pair_key = ["camera_id", "device_id"]
    passes = detect_visits(cameras, ["camera_id"], vehicle_events, CAMERA_RANGE_METRES)
    pass_ends = passes.select(
        *pair_key, col("last_time").alias("event_time"), "enter_time"
    )
    sightings = traffic_events.filter(
        all_not_null(*IDENTITY_COLUMNS, "camera_id")
    ).select(*pair_key, "event_time")
    # On tied timestamps, a sighting (null enter_time) sorts before the end of a pass.
    timeline = Series.in_time(
        pair_key, ["event_time", "enter_time"], events.TIMELINE_SLICE_SECONDS
    )
    seen_at = when(~all_not_null("enter_time"), col("event_time"))
    combined = checkpoint(union_by_name([pass_ends, sightings.distinct()]))
    return (
        with_preceding_aggregate(combined, timeline, "last_seen", (F.max, seen_at))
        .filter(all_not_null("enter_time"))
        .groupBy("camera_id", to_date("enter_time").alias("event_date"))
        .agg(
            F.count("*").alias("passes"),
            count_if(col("last_seen") >= col("enter_time")).alias("detected"),
        )
        .withColumn("detection_rate", col("detected") / col("passes"))
    )


def snapshot_audit(traffic_events: DataFrame) -> DataFrame:
    """Report missing, corrupt and duplicate snapshots, and valid snapshot bytes, per camera and date.

    Snapshots are large, so only the size and the SHA-256 of the full string are shuffled.
    """
    is_missing = zeroifnull(octet_length("snapshot")) == 0
    metadata = when(
        pictures.is_valid_base64("snapshot"),
        struct(
            sha2("snapshot", 256).alias("digest"),
            pictures.decoded_size_bytes("snapshot").alias("bytes"),
        ),
    )
    sightings = traffic_events.filter(
        all_not_null("camera_id", "event_time")
    ).withColumn("picture", metadata)
    camera_date_key = ["camera_id", "event_date"]
    is_valid = all_not_null("digest")
    count = col("count")

    def sum_if(condition: Column, value: Column = count) -> Column:
        return F.sum(when(condition, value).otherwise(0))

    return (
        events.deduplicate_events(
            sightings,
            "camera_id",
            event_date(),
            is_missing.alias("is_missing"),
            "picture.*",
        )
        .groupBy(*camera_date_key, "is_missing", "digest", "bytes")
        .count()
        .groupBy(*camera_date_key)
        .agg(
            F.sum(count).alias("events"),
            sum_if(col("is_missing")).alias("missing"),
            sum_if(~col("is_missing") & ~is_valid).alias("corrupt"),
            sum_if(is_valid, count * col("bytes")).alias("decoded_bytes"),
            F.count("digest").alias("distinct_pictures"),
            F.max(when(is_valid, count).otherwise(0)).alias("max_repeats"),
        )
    )
