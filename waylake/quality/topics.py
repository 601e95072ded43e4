"""Topic audits: schema drift, delivery completeness and delivery lag."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    lit,
    min_by,
    struct,
)

from waylake.feeds import EVENT_TIME, FEEDS
from waylake.functions import clock, json_text
from waylake.functions.columns import all_not_null
from waylake.operators.series import with_neighbours, with_preceding_aggregate
from waylake.records.messages import SHARD_KEY, message_text, shard_order, with_fields
from waylake.session import checkpoint

WATERMARK_CHOICES_SECONDS = (
    0,
    30,
    120,
    600,
    1800,
    clock.HOUR,
    6 * clock.HOUR,
    clock.DAY,
)


def compute_delivery_lag(topic_messages: DataFrame) -> DataFrame:
    """Convert each message's local event time to UTC and compute the lag to its broker time.

    Ambiguous local times at the end of daylight saving time (DST) are resolved by broker time.
    """
    parsed = with_fields(topic_messages, [EVENT_TIME]).filter(
        all_not_null("event_time")
    )
    resolved = parsed.withColumn(
        "event_utc", clock.resolve_utc_by_receipt_time("event_time", "broker_time")
    )
    return resolved.select(
        "message_id",
        "topic",
        "event_time",
        "event_utc",
        clock.later_ambiguous_instant("event_time").isNotNull().alias("ambiguous"),
        clock.millis_between("event_utc", "broker_time").alias("lag_ms"),
    )


def estimate_watermark_drops(
    topic_messages: DataFrame, delays: Sequence[int] = WATERMARK_CHOICES_SECONDS
) -> DataFrame:
    """Count timestamped messages a stateful stream could drop as late, per topic and watermark delay.

    A message is late when it is more than the delay behind the maximum preceding event time in its
    shard. Times are compared in UTC, so the repeated hour at the end of DST does not count as late.
    """
    parsed = with_fields(topic_messages, [EVENT_TIME]).filter(
        all_not_null("event_time")
    )
    event_utc = clock.resolve_utc_by_receipt_time("event_time", "broker_time").alias(
        "sent"
    )
    # The running maximum reads its input twice, so checkpoint to parse the JSON only once.
    messages = checkpoint(
        parsed.select(*SHARD_KEY, "shard_offset", "message_id", event_utc)
    )
    windowed = with_preceding_aggregate(
        messages, shard_order("message_id"), "latest", (F.max, "sent")
    )

    lateness = clock.whole_seconds_between("sent", "latest")
    late_counts = [
        struct(
            lit(delay).alias("delay_seconds"), count_if(lateness > delay).alias("late")
        )
        for delay in delays
    ]
    return (
        windowed.groupBy("topic")
        .agg(count("*").alias("messages"), array(*late_counts).alias("losses"))
        .select("topic", inline("losses"), "messages")
        .withColumn("late_share", col("late") / col("messages"))
    )


def detect_schema_drift(topic_messages: DataFrame) -> DataFrame:
    """List each top-level field and JSON type observed per topic, and whether the field is declared."""
    declared_fields = [
        struct(lit(feed.topic).alias("topic"), lit(field.json_name).alias("field_name"))
        for feed in FEEDS
        for field in feed.fields
    ]
    observed_fields = inline(json_text.field_types(message_text()))
    is_declared = array_contains(array(*declared_fields), struct("topic", "field_name"))
    return (
        topic_messages.select("topic", "broker_time", observed_fields)
        .groupBy("topic", "field_name", "json_type")
        .agg(
            count("*").alias("messages"),
            F.min("broker_time").alias("first_seen"),
            F.max("broker_time").alias("last_seen"),
        )
        .withColumn("declared", is_declared)
    )


def _count_redeliveries(topic_messages: DataFrame) -> DataFrame:
    """Count the messages per shard whose key already appeared at a lower offset."""
    return (
        topic_messages.filter(all_not_null("msg_key"))
        .groupBy(*SHARD_KEY, "msg_key", "shard_offset")
        .count()
        .groupBy(*SHARD_KEY, "msg_key")
        .agg((F.sum("count") - min_by("count", "shard_offset")).alias("later"))
        .groupBy(*SHARD_KEY)
        .agg(F.sum("later").alias("redelivered"))
    )


def audit_delivery(topic_messages: DataFrame) -> DataFrame:
    """Report missing offsets, redeliveries and the longest idle period per shard."""
    messages = topic_messages.select(
        *SHARD_KEY, "shard_offset", "message_id", "broker_time"
    )
    windowed = with_neighbours(
        messages, shard_order("message_id"), "shard_offset", "broker_time"
    )
    missing_offsets = greatest(
        col("shard_offset") - col("previous.shard_offset") - 1, lit(0)
    )
    idle_ms = clock.millis_between("previous.broker_time", "broker_time")
    shard_stats = windowed.groupBy(*SHARD_KEY).agg(
        count("*").alias("messages"),
        F.min("shard_offset").alias("first_offset"),
        F.max("shard_offset").alias("last_offset"),
        F.sum(missing_offsets).alias("missing_offsets"),
        count_if(missing_offsets > 0).alias("gaps"),
        F.max(idle_ms).alias("longest_silence_ms"),
    )
    return shard_stats.join(
        _count_redeliveries(topic_messages), SHARD_KEY, "left"
    ).select(
        *shard_stats.columns[:-1],
        coalesce("redelivered", lit(0)).alias("redelivered"),
        "longest_silence_ms",
    )
