"""Land each topic in the lake as a checkpointed, append-only Parquet directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lag,
    lit,
)
from pyspark.sql.streaming import DataStreamWriter

from waylake.feeds import FEEDS, Feed
from waylake.functions import clock
from waylake.operators.ranges import union_by_name
from waylake.records import messages
from waylake.sources.bus import Bus
from waylake.sources.catalog import Database
from waylake.sources.tables import landed_path, read_folder
from waylake.streaming import runtime

_RUN_LOG_SCHEMA = "topic string, run_no int, rows_total bigint, distinct_ids bigint, null_id_rows bigint"


def landing_writer(
    topic_messages: DataFrame, feed: Feed, root: str
) -> DataStreamWriter:
    """Append one row per message to ``data/<topic>``, including malformed, late and duplicate ones.

    The query is stateless and has no shuffle, so the watermark drops no rows. It only exposes
    event-time progress in the query's progress reports.
    """
    watermarked_df = (
        messages.decode(topic_messages, feed)
        .withColumn("_instant", clock.utc_ntz_to_timestamp(clock.to_utc("event_time")))
        .withWatermark("_instant", f"{messages.WATERMARK_SECONDS} seconds")
        .drop("_instant")
    )
    return runtime.parquet_appender(
        watermarked_df, landed_path(root, feed), f"{root}/checkpoints/{feed.topic}"
    )


def land(
    bus: Bus, root: str, feeds: Sequence[Feed] = FEEDS, every: str | None = None
) -> None:
    """Land the feeds' topics concurrently, resuming each from its checkpoint."""
    writers = [landing_writer(bus.subscribe(feed.topic), feed, root) for feed in feeds]
    runtime.run_queries(*writers, every=every)


def land_as_table(
    bus: Bus, database: Database, feed: Feed, every: str | None = None
) -> DataFrame:
    """Land a single topic and register its directory as a table with the feed's schema.

    Supports additive schema evolution: a feed with new fields resumes from the same checkpoint.
    Existing files are not rewritten, and their missing columns are read as null.
    """
    land(bus, database.location, [feed], every)
    return database.attach(
        feed.table, landed_path(database.location, feed), feed.schema
    )


def read_landed(spark: SparkSession, root: str, feed: Feed) -> DataFrame:
    """Read the rows from all committed batches of a feed."""
    return read_folder(spark, landed_path(root, feed), feed.schema)


def record_run(spark: SparkSession, root: str, feeds: Sequence[Feed] = FEEDS) -> None:
    """Append each topic's current row and ID counts to the run log."""
    landed_df = union_by_name(
        read_landed(spark, root, feed).select(
            lit(feed.topic).alias("topic"), "event_id"
        )
        for feed in feeds
    )
    counts_df = landed_df.groupBy("topic").agg(
        count("*").alias("rows_total"),
        count_distinct("event_id").alias("distinct_ids"),
        count_if(col("event_id").isNull()).alias("null_id_rows"),
    )
    run_no = coalesce(F.max("run_no"), lit(0)) + 1
    current_run_df = read_folder(spark, f"{root}/runs", _RUN_LOG_SCHEMA).agg(
        run_no.alias("run_no")
    )
    topics_df = current_run_df.withColumn(
        "topic", explode(lit([feed.topic for feed in feeds]))
    )
    topics_df.join(counts_df, "topic", "left").fillna(0).write.mode("append").parquet(
        f"{root}/runs"
    )


def read_run_log(spark: SparkSession, root: str) -> DataFrame:
    """Return the number of rows added and the cumulative row and ID counts per topic and run."""
    previous_total = lag("rows_total", default=0).over(
        Window.partitionBy("topic").orderBy("run_no")
    )
    return read_folder(spark, f"{root}/runs", _RUN_LOG_SCHEMA).select(
        "topic",
        "run_no",
        (col("rows_total") - previous_total).alias("rows_added"),
        "rows_total",
        "distinct_ids",
        "null_id_rows",
    )
