"""Device audits: registry mismatches, shared device IDs, clock skew and delivery lag."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    greatest,
    lit,
    min_by,
    struct,
    when,
)

from waylake.feeds import DEVICE_ID, EVENT_TIME
from waylake.functions import clock, measures
from waylake.functions.columns import all_not_null
from waylake.operators.series import IS_OVERLAP, with_overlapping_slices
from waylake.records import events
from waylake.records.events import (
    CAR_COLUMNS,
    IDENTITY_COLUMNS,
    DEVICE_TIME_KEY,
    POSITION_COLUMNS,
)
from waylake.records.messages import WATERMARK_SECONDS, with_fields

# Consecutive outlier fixes can look like one or two switches, but not this many in one day.
MIN_SWITCHES_PER_DAY = 6
# Maximum time span of the four fixes around a switch, and the margin by which a jump must exceed
# the reachable distance.
SWITCH_SECONDS = 30 * clock.MINUTE
JUMP_TOLERANCE_KM = 1
# Tolerate up to this many early or late messages, such as replayed events, before flagging a device.
OUTLIER_MESSAGE_THRESHOLD = 5


def find_registry_mismatches(
    vehicles: DataFrame, vehicle_events: DataFrame
) -> DataFrame:
    """Return the devices whose events do not match the registry, each with a ``finding``.

    The finding is ``unregistered`` if a device has events but no registry entry, ``silent`` if it has
    an entry but no events, and ``other_car`` if its latest complete car details differ from its entry.
    The car columns hold those reported details, which the registry should be updated to match.
    """
    valid_events = vehicle_events.filter(all_not_null(*IDENTITY_COLUMNS))
    last_seen = valid_events.groupBy("device_id").agg(
        F.max("event_time").alias("last_seen")
    )
    latest_car = min_by(
        "car", struct(clock.descending_time_key("event_time"), "event_id")
    )
    events_with_car = events.with_reported_car(valid_events)
    reported_cars = events_with_car.groupBy("device_id").agg(latest_car.alias("car"))
    registry = vehicles.withColumns(
        {"fuel_type": measures.normalise_label("fuel_type"), "registered": lit(True)}
    )
    finding = (
        when(~all_not_null("registered"), "unregistered")
        .when(~all_not_null("last_seen"), "silent")
        .when(
            reduce(or_, [col(name) != col("car")[name] for name in CAR_COLUMNS]),
            "other_car",
        )
    )
    return (
        last_seen.join(reported_cars, "device_id", "left")
        .join(registry, "device_id", "full")
        .select("device_id", finding.alias("finding"), "last_seen", "car.*")
        .filter(all_not_null("finding"))
    )


def detect_shared_ids(vehicle_events: DataFrame) -> DataFrame:
    """Count switches between physical units per device ID, and flag shared IDs with ``is_shared``.

    Units left on the factory default ID all report under it, which corrupts every per-device metric.
    A *jump* is a physically impossible step between fixes. A single outlier fix causes exactly two
    consecutive jumps, out and back. A *switch* is a jump that this cannot explain: the steps before
    and after it are either both plausible or both jumps. Fixes at (0, 0), a known fault, are ignored.
    The flag uses the maximum daily count, so inactive days and history length do not affect it.
    """
    fixes = events.fixes(vehicle_events).filter(
        (col("latitude") != 0) | (col("longitude") != 0)
    )
    sliced = with_overlapping_slices(
        fixes, "event_time", events.TIMELINE_SLICE_SECONDS, SWITCH_SECONDS
    )
    fix = struct("event_time", *POSITION_COLUMNS)
    slice_window = events.device_timeline().within_slice
    previous_fixes = [F.lag(fix, offset).over(slice_window) for offset in (3, 2, 1)]
    windowed = sliced.withColumn("four", array(*previous_fixes, fix))
    recent_fixes = col("four")
    jump_before, is_jump, jump_after = (
        ~events.is_reachable(recent_fixes[i], recent_fixes[i + 1], JUMP_TOLERANCE_KM)
        for i in range(3)
    )
    is_recent = (
        clock.seconds_between(recent_fixes[0]["event_time"], "event_time")
        <= SWITCH_SECONDS
    )
    return (
        windowed.filter(~col(IS_OVERLAP))
        .groupBy("device_id", events.event_date())
        .agg(
            count("*").alias("fixes"),
            count_if(is_recent & is_jump & (jump_before == jump_after)).alias(
                "switches"
            ),
        )
        .groupBy("device_id")
        .agg(
            F.sum("fixes").alias("fixes"),
            F.sum("switches").alias("switches"),
            F.max("switches").alias("most_in_a_day"),
        )
        .withColumn("is_shared", col("most_in_a_day") >= MIN_SWITCHES_PER_DAY)
    )


def summarise_device_lag(topic_messages: DataFrame) -> DataFrame:
    """Summarise the lag from event time to broker time per device, in whole seconds.

    A message is ``ahead`` or ``behind`` when its lag exceeds the watermark delay in that direction.
    A device gets the same finding if most of its messages do. A fast device clock advances the
    watermark and makes other devices' messages appear late.
    """
    parsed = with_fields(topic_messages, [DEVICE_ID, EVENT_TIME]).filter(
        all_not_null(*DEVICE_TIME_KEY)
    )
    event_utc = clock.resolve_utc_by_receipt_time("event_time", "broker_time")
    lag = col("lag")
    threshold = greatest(col("messages") / 2, lit(OUTLIER_MESSAGE_THRESHOLD))
    finding = when(col("ahead") > threshold, "ahead").when(
        col("behind") > threshold, "behind"
    )
    return (
        parsed.withColumn("lag", clock.whole_seconds_between(event_utc, "broker_time"))
        .groupBy("device_id")
        .agg(
            count("*").alias("messages"),
            count_if(lag < -WATERMARK_SECONDS).alias("ahead"),
            count_if(lag > WATERMARK_SECONDS).alias("behind"),
            F.min(lag).alias("min_lag"),
            F.max(lag).alias("max_lag"),
        )
        .withColumn("finding", finding)
    )
