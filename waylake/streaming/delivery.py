"""Three strategies for duplicate or late messages: deduplicate, route separately or drop."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, lit, when, window
from pyspark.sql.streaming import DataStreamWriter

from waylake.feeds import DEVICE_ID, EVENT_ID, EVENT_TIME
from waylake.functions import clock
from waylake.functions.columns import all_not_null
from waylake.operators.salting import lookup_join
from waylake.operators.series import with_preceding_aggregate
from waylake.records.events import IDENTITY_COLUMNS
from waylake.records.messages import (
    SHARD_KEY,
    WATERMARK_SECONDS,
    shard_order,
    with_fields,
)
from waylake.sources.tables import SCHEMAS, read_folder
from waylake.sources.versioned import VersionedTable
from waylake.streaming.ledger import DeduplicationLedger
from waylake.streaming.runtime import (
    MicroBatch,
    append_batch,
    batch_writer,
    parquet_appender,
)

ON_TIME, LATE = "on_time", "late"


def deduplicating_writer(topic_messages: DataFrame, root: str) -> DataStreamWriter:
    """Append the first occurrence of each event, dropping duplicates however late they arrive."""
    decoded_df = with_fields(topic_messages, [EVENT_ID, DEVICE_ID, EVENT_TIME])
    valid_df = decoded_df.filter(all_not_null(*IDENTITY_COLUMNS)).select(
        "topic", *IDENTITY_COLUMNS
    )
    ledger = DeduplicationLedger(valid_df, f"{root}/events", identity=valid_df.columns)
    return batch_writer(valid_df, f"{root}/checkpoint", ledger.admit)


def read_first_copies(spark: SparkSession, root: str) -> DataFrame:
    schema = "topic string, event_id string, device_id string, event_time timestamp_ntz"
    return read_folder(spark, f"{root}/events", schema)


def lateness_writer(topic_messages: DataFrame, root: str) -> DataStreamWriter:
    """Classify timestamped messages as ``on_time`` or ``late`` using a per-shard watermark.

    Spark's watermark advances between batches, so lateness depends on batch boundaries. This one
    advances with every message. The only state is the latest event time per shard; the source
    must deliver each shard in offset order, as a broker does.
    """
    schema = "topic string, shard int, latest timestamp_ntz"
    progress_table = VersionedTable(
        topic_messages.sparkSession, f"{root}/progress", schema, lit("all")
    )

    def get_latest_per_shard(df: DataFrame) -> DataFrame:
        return df.groupBy(*SHARD_KEY).agg(F.max("latest").alias("latest"))

    def process_batch(batch: MicroBatch) -> None:
        if progress_table.has_batch(batch.id):
            return
        running_max_df = with_preceding_aggregate(
            batch.rows,
            shard_order("event_time"),
            "_latest_in_batch",
            (F.max, "event_time"),
        )
        watermark = clock.add_seconds(
            greatest("latest", "_latest_in_batch"), -WATERMARK_SECONDS
        )
        classified_df = lookup_join(
            running_max_df, progress_table.read(), SHARD_KEY, "shard_offset"
        ).select(
            *batch.rows.columns,
            watermark.alias("watermark_time"),
            when(col("event_time") < watermark, LATE)
            .otherwise(ON_TIME)
            .alias("arrival"),
        )
        append_batch(classified_df, f"{root}/messages", batch, ["arrival"])
        event_times_df = batch.rows.select(
            *SHARD_KEY, col("event_time").alias("latest")
        )
        progress_table.upsert(event_times_df, get_latest_per_shard, batch.id)

    timestamped_df = (
        with_fields(topic_messages, [EVENT_TIME])
        .filter(all_not_null("event_time"))
        .drop("is_object")
    )
    return batch_writer(timestamped_df, f"{root}/checkpoint", process_batch)


def read_arrivals(spark: SparkSession, root: str, arrival_status: str) -> DataFrame:
    """Read the full ``ON_TIME`` or ``LATE`` messages, with their event time and watermark."""
    schema = f"{SCHEMAS['topic_messages']}, event_time timestamp_ntz, watermark_time timestamp_ntz"
    return read_folder(spark, f"{root}/messages/arrival={arrival_status}", schema)


def minute_count_writer(
    topic_messages: DataFrame, topic: str, root: str
) -> DataStreamWriter:
    """Append a topic's count for each one-minute window once that topic's watermark passes it.

    Later messages are dropped, which bounds state to a few minutes. Windows use UTC because in
    local time the entire hour repeated at the end of DST would be treated as late.
    """
    timestamped_df = with_fields(topic_messages, [EVENT_TIME]).filter(
        all_not_null("event_time")
    )
    event_time_utc = clock.resolve_utc_by_receipt_time("event_time", "broker_time")
    # Cap event time at broker time, or one fast device clock would make all other events late.
    capped_event_time = clock.utc_ntz_to_timestamp(least(event_time_utc, "broker_time"))
    counts_df = (
        timestamped_df.select("topic", capped_event_time.alias("instant"))
        .withWatermark("instant", f"{WATERMARK_SECONDS} seconds")
        .groupBy("topic", window("instant", "1 minute"))
        .agg(count("*").alias("events"))
    )
    minute_utc = clock.timestamp_to_utc_ntz("window.start")
    output_df = counts_df.select(
        "topic",
        minute_utc.alias("minute_utc"),
        clock.to_local(minute_utc).alias("minute_local"),
        "events",
    )
    return parquet_appender(
        output_df, f"{root}/counts/{topic}", f"{root}/checkpoints/{topic}"
    )


def read_minute_counts(spark: SparkSession, topic: str, root: str) -> DataFrame:
    schema = "topic string, minute_utc timestamp_ntz, minute_local timestamp_ntz, events bigint"
    return read_folder(spark, f"{root}/counts/{topic}", schema)
