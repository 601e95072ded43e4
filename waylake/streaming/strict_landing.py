"""Validate every message on ingestion and route invalid ones to a dead-letter table.

One query writes all destinations as partitions of one directory. They share a single commit log, so
each message is written to exactly one destination, even across query restarts.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import DataStreamWriter

from waylake.feeds import Feed
from waylake.functions.columns import all_not_null
from waylake.records.verdicts import with_rejection_reason
from waylake.sources.tables import SCHEMAS, read_folder
from waylake.streaming.runtime import parquet_appender

DEAD_LETTERS = "dead_letters"


def strict_writer(topic_messages: DataFrame, root: str) -> DataStreamWriter:
    """Route valid messages, decoded, to their topic and invalid ones, raw, to ``dead_letters``."""
    is_rejected = all_not_null("reason")
    routed = with_rejection_reason(topic_messages).withColumns(
        {
            "destination": when(is_rejected, DEAD_LETTERS).otherwise(col("topic")),
            "msg_value": when(is_rejected, col("msg_value")),
        }
    )
    return parquet_appender(routed, f"{root}/data", f"{root}/checkpoint").partitionBy(
        "destination"
    )


def _read(spark: SparkSession, root: str, destination: str, schema: str) -> DataFrame:
    df = read_folder(spark, f"{root}/data", f"{schema}, destination string")
    return df.filter(col("destination") == destination).drop("destination")


def read_valid_events(spark: SparkSession, root: str, feed: Feed) -> DataFrame:
    return _read(spark, root, feed.topic, feed.schema)


def read_dead_letters(spark: SparkSession, root: str) -> DataFrame:
    """Return rejected messages with their raw payload, topic position and rejection ``reason``."""
    return _read(
        spark, root, DEAD_LETTERS, f"{SCHEMAS['topic_messages']}, reason string"
    )
