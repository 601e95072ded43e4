"""Publish/subscribe bus for keyed messages, backed by Kafka or a Parquet log.

Both backends expose the ``topic_messages`` schema, so jobs are independent of the backend.
"""

from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, crc32, lit, when, xxhash64
from pyspark.sql.types import StructType

from waylake.feeds import FEEDS
from waylake.functions import clock
from waylake.sources.tables import (
    BYTES_PER_BATCH,
    COMPRESSION,
    SCHEMAS,
    append_missing,
    stream_parquet,
)

_MESSAGE_KEY_COLUMNS = ["topic", "msg_key"]
_MAX_SHARDS = 2**14
_MAX_TOPICS = 2**10


class Bus(Protocol):
    journal: str | None
    """Optional folder in which publishers record what they have sent."""

    def subscribe(self, *topics: str) -> DataFrame:
        """Stream the given topics (all by default), starting from the earliest message."""

    def publish(
        self, messages: DataFrame, *topics: str, may_repeat: bool = True
    ) -> None:
        """Publish rows of ``topic``, ``msg_key`` and ``msg_value``.

        If ``may_repeat`` is set, deduplicate against the topics and send only new keys.
        """


@dataclass(frozen=True)
class ParquetBus:
    """Parquet-backed bus: a broker dump, or a folder partitioned by ``topic=<name>``."""

    spark: SparkSession
    path: str
    bytes_per_batch: int | None = BYTES_PER_BATCH

    @property
    def journal(self) -> str:
        return f"{self.path}/_journal"

    def subscribe(self, *topics: str) -> DataFrame:
        # Spark puts partition columns last. Declaring the schema in that order lets a stream start
        # before the first topic partition exists.
        fields = StructType.fromDDL(SCHEMAS["topic_messages"])
        schema = StructType(sorted(fields, key=lambda column: column.name == "topic"))
        messages = stream_parquet(self.spark, self.path, schema, self.bytes_per_batch)
        return messages.filter(col("topic").isin(*topics)) if topics else messages

    def publish(
        self, messages: DataFrame, *topics: str, may_repeat: bool = True
    ) -> None:
        """Append messages, storing any extra columns alongside them like headers.

        Each message gets a deterministic ``message_id``, but no shard, offset or broker time.
        """
        encoded_df = messages.withColumn("msg_value", col("msg_value").cast("binary"))
        if "message_id" not in encoded_df.columns:
            encoded_df = encoded_df.withColumn(
                "message_id", xxhash64(*_MESSAGE_KEY_COLUMNS)
            )
        if may_repeat:
            append_missing(
                encoded_df, self.path, _MESSAGE_KEY_COLUMNS, partition_by=["topic"]
            )
        else:
            writer = encoded_df.write.mode("append").options(**COMPRESSION)
            writer.partitionBy("topic").parquet(self.path)


@dataclass(frozen=True)
class KafkaBus:
    """Kafka-backed bus. The session requires the ``spark-sql-kafka-0-10`` package.

    Delivery is at-least-once: a retried task may resend a message. Both copies have the same ID,
    and the warehouse deduplicates them.
    """

    spark: SparkSession
    bootstrap_servers: str
    options: dict[str, str] = field(default_factory=dict)
    messages_per_batch: int = 200_000_000
    journal: str | None = None

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.bootstrap_servers, **self.options}

    def read_options(self, *topics: str) -> dict[str, str]:
        subscription = (
            {"subscribe": ",".join(topics)}
            if topics
            else {"subscribePattern": "[^_].*"}
        )
        return {"startingOffsets": "earliest", **subscription, **self._connection()}

    def subscribe(self, *topics: str) -> DataFrame:
        reader = self.spark.readStream.option(
            "maxOffsetsPerTrigger", self.messages_per_batch
        )
        return from_kafka(reader.load(format="kafka", **self.read_options(*topics)))

    def publish(
        self, messages: DataFrame, *topics: str, may_repeat: bool = True
    ) -> None:
        if may_repeat:
            published_df = from_kafka(
                self.spark.read.load(format="kafka", **self.read_options(*topics))
            )
            messages = messages.join(
                published_df.select(*_MESSAGE_KEY_COLUMNS).distinct(),
                _MESSAGE_KEY_COLUMNS,
                "left_anti",
            )
        to_kafka(messages).write.save(
            format="kafka", mode="append", **self._connection()
        )


def from_kafka(records: DataFrame) -> DataFrame:
    """Map Kafka records to the message schema. ``message_id`` increases within each shard.

    The ID is unique across the five feed topics. Other topics are distinguished by a name hash.
    """
    feed_position = array_position(lit([feed.topic for feed in FEEDS]), col("topic"))
    hashed_topic_id = len(FEEDS) + crc32("topic") % (_MAX_TOPICS - len(FEEDS))
    id_within_topic = col("offset") * _MAX_SHARDS + col("partition")
    return records.select(
        (
            id_within_topic * _MAX_TOPICS
            + when(feed_position > 0, feed_position - 1).otherwise(hashed_topic_id)
        ).alias("message_id"),
        "topic",
        col("partition").alias("shard"),
        col("offset").alias("shard_offset"),
        clock.timestamp_to_utc_ntz("timestamp").alias("broker_time"),
        col("key").cast("string").alias("msg_key"),
        col("value").alias("msg_value"),
    )


def to_kafka(messages: DataFrame) -> DataFrame:
    return messages.select(
        "topic", col("msg_key").alias("key"), col("msg_value").alias("value")
    )
