"""Full loads and incremental merges for the cleaned warehouse tables."""

from collections.abc import Mapping, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_distinct,
    count_if,
    lag,
    lit,
    map_from_arrays,
    pmod,
    when,
    xxhash64,
)

from waylake.feeds import FEEDS, Feed
from waylake.functions.columns import ColumnOrName, all_not_null
from waylake.operators.ranges import union_by_name
from waylake.operators.salting import ROWS_PER_SALT, find_hot_keys
from waylake.operators.winners import first_per_key
from waylake.records import messages
from waylake.records.events import IDENTITY_COLUMNS, event_date
from waylake.session import checkpoint, run_concurrently
from waylake.sources.catalog import Database
from waylake.sources.tables import append_missing, empty_dataframe, read_folder

ROWS_PER_FILE = 500_000

# Maximum number of duplicate candidate hashes to broadcast. Above this, all ids are compared.
MAX_LISTED_SUSPECTS = 1_000_000

# Without a shuffle, every task writes one file per date. These limits prevent small files.
ROWS_PER_UNSHUFFLED_TASK = 1_000_000
MAX_UNSHUFFLED_DATES = 50


def _missing_column_reason(required: Sequence[str]) -> Column:
    """Return the rejection reason ``no_<column>`` for the first required column that is null."""
    return coalesce(*[when(col(name).isNull(), f"no_{name}") for name in required])


def _repartition_by_date(rows: DataFrame) -> DataFrame:
    """Add ``event_date`` and rebalance by it, splitting large dates across tasks.

    Otherwise every task would write a small file for every date.
    """
    return rows.select("*", event_date()).hint("rebalance", "event_date")


def _ids(landed: Mapping[str, DataFrame], required: Sequence[str]) -> list[DataFrame]:
    """Select each feed's dates, plus the id and ``_hash`` where no ``required`` column is null."""
    valid_id = when(all_not_null(*required), col("event_id")).alias("event_id")
    id_hash = when(all_not_null("event_id"), xxhash64("feed", "event_date", "event_id"))
    return [
        df.select(lit(name).alias("feed"), event_date(), valid_id).withColumn(
            "_hash", id_hash
        )
        for name, df in landed.items()
    ]


def _count_rows_by_hash(
    landed: Mapping[str, DataFrame], required: Sequence[str]
) -> DataFrame:
    """Count rows ``read`` by feed, date and validity (``sound``) in one pass, without shuffling ids.

    Each duplicated ``_hash`` is counted separately; all others are grouped under a null hash.
    Each feed runs as a separate job, which spreads its hashes over all tasks and keeps tasks small.
    """
    group_keys = ["feed", "event_date"]
    duplicate_hash = when(col("count") > 1, col("_hash")).alias("_hash")

    def count_hashes(ids: DataFrame) -> DataFrame:
        hash_counts = ids.groupBy(*group_keys, "_hash").count()
        grouped = hash_counts.groupBy(
            *group_keys, all_not_null("_hash").alias("sound"), duplicate_hash
        )
        return checkpoint(grouped.agg(F.sum("count").alias("read")))

    id_dfs = _ids(landed, required)
    return union_by_name(
        run_concurrently(
            id_dfs[0].sparkSession, *[partial(count_hashes, ids) for ids in id_dfs]
        )
    )


def _find_duplicate_candidates(ids: DataFrame, hash_counts: DataFrame) -> DataFrame:
    """Return all duplicated rows of ``ids``. The result may include false positives."""
    duplicate_hashes = hash_counts.filter(all_not_null("_hash")).select("_hash")
    num_hashes = duplicate_hashes.count()
    if not num_hashes:
        return empty_dataframe(ids.sparkSession, ids.schema)
    if num_hashes > MAX_LISTED_SUSPECTS:
        return ids
    return ids.join(broadcast(duplicate_hashes), "_hash", "left_semi")


def compute_daily_stats(
    landed: Mapping[str, DataFrame],
    required: Sequence[str],
    hash_counts: DataFrame | None = None,
) -> DataFrame:
    """Count rows read, duplicates and the most duplicates of any one event, per feed and date.

    Only ids and dates are read. ``hash_counts`` narrows the search for duplicates: ids are read
    again, to confirm them, only if some hashes repeat.
    """
    if hash_counts is None:
        hash_counts = _count_rows_by_hash(landed, required)
    valid_ids = union_by_name(_ids(landed, required)).filter(all_not_null("event_id"))
    id_counts = (
        _find_duplicate_candidates(valid_ids, hash_counts)
        .groupBy("feed", "event_date", "event_id")
        .count()
    )
    read_counts = hash_counts.select(
        "feed", "event_date", "read", lit(0).alias("extra")
    )
    duplicate_counts = id_counts.select(
        "feed", "event_date", (col("count") - 1).alias("extra")
    )
    return (
        union_by_name([read_counts, duplicate_counts])
        .groupBy("feed", "event_date")
        .agg(
            F.sum("read").alias("rows_read"),
            F.sum("extra").alias("rows_repeated"),
            F.max("extra").alias("most_copies"),
        )
    )


def deduplicate_by_date(valid_events: DataFrame, days: Sequence[Mapping]) -> DataFrame:
    """Deduplicate events, add ``event_date`` and partition for writing in at most one shuffle.

    ``days`` holds the feed's daily stats. Each date is hashed by event id into file-sized buckets,
    so an event's duplicates all reach the task that writes it. Only hot event ids are deduplicated
    beforehand. A feed with no duplicates and few dates needs no shuffle.
    """
    if 0 < len(days) <= MAX_UNSHUFFLED_DATES and not any(
        day["rows_repeated"] for day in days
    ):
        num_partitions = (
            sum(day["rows_read"] for day in days) // ROWS_PER_UNSHUFFLED_TASK + 1
        )
        coalesced = valid_events.select("*", event_date()).coalesce(num_partitions)
        return coalesced.sortWithinPartitions("event_date", "event_id")
    if any(day["most_copies"] > ROWS_PER_SALT for day in days):
        hot_ids = find_hot_keys(
            valid_events.groupBy("event_id").count(), ["event_id"]
        ).select("event_id")
        hot_ids = broadcast(checkpoint(hot_ids))
        distinct_hot_events = valid_events.join(
            hot_ids, "event_id", "left_semi"
        ).distinct()
        valid_events = valid_events.join(hot_ids, "event_id", "left_anti").unionByName(
            distinct_hot_events
        )
    num_buckets = lit(1)
    if large_days := [
        day for day in days if day["event_date"] and day["rows_read"] > ROWS_PER_FILE
    ]:
        dates = lit([day["event_date"] for day in large_days])
        bucket_counts = lit(
            [day["rows_read"] // ROWS_PER_FILE + 1 for day in large_days]
        )
        num_buckets = coalesce(
            map_from_arrays(dates, bucket_counts)[col("event_date")], num_buckets
        )
    bucket_window = Window.partitionBy("event_date", "_part").orderBy("event_id")
    return (
        valid_events.select("*", event_date())
        .withColumn("_part", pmod(xxhash64("event_id"), num_buckets))
        .withColumn(
            "_is_copy", lag("event_id").over(bucket_window).eqNullSafe(col("event_id"))
        )
        .filter(~col("_is_copy"))
        .drop("_part", "_is_copy")
    )


def load(
    landed: Mapping[str, DataFrame],
    warehouse: Database,
    required: Sequence[str] = tuple(IDENTITY_COLUMNS),
) -> DataFrame:
    """Overwrite the warehouse with the five feeds, keyed by name, and return their daily stats.

    Deduplicated events are written to ``<feed>_events``, partitioned by date. Rows with a null
    ``required`` column are written to ``<feed>_events_rejected`` with a reason.
    """
    spark = warehouse.spark
    hash_counts = _count_rows_by_hash(landed, required)
    daily_stats = compute_daily_stats(landed, required, hash_counts).toArrow()
    feeds_with_rejects = {
        row.feed for row in hash_counts.filter(~col("sound")).select("feed").collect()
    }

    def save_clean(feed: Feed) -> None:
        days = [day for day in daily_stats.to_pylist() if day["feed"] == feed.name]
        clean_events = deduplicate_by_date(
            landed[feed.name].filter(all_not_null(*required)), days
        )
        warehouse.save(feed.table, clean_events, partition_by=["event_date"])

    def save_rejected(feed: Feed) -> None:
        rejected = landed[feed.name].filter(~all_not_null(*required))
        if feed.name not in feeds_with_rejects:
            rejected = empty_dataframe(spark, rejected.schema)
        warehouse.save(
            f"{feed.table}_rejected",
            rejected.withColumn("reason", _missing_column_reason(required)),
        )

    save_jobs = [
        partial(save, feed) for save in (save_clean, save_rejected) for feed in FEEDS
    ]
    run_concurrently(spark, *save_jobs)
    return spark.createDataFrame(daily_stats)


def build_load_report(daily_stats: DataFrame, warehouse: Database) -> DataFrame:
    """Report the landed rows rejected, dropped as duplicates and loaded, per feed and date.

    Each count comes independently from the daily stats or the stored tables, so data loss shows up
    as a mismatch.
    """

    def read_tagged(
        feed: Feed, stage: str, table: str, *columns: ColumnOrName
    ) -> DataFrame:
        tags = lit(feed.name).alias("feed"), lit(stage).alias("stage")
        return warehouse.table(table).select(*tags, *columns)

    loaded = [
        read_tagged(feed, "loaded", feed.table, "event_date", "device_id")
        for feed in FEEDS
    ]
    rejected = [
        read_tagged(feed, "rejected", f"{feed.table}_rejected", event_date())
        for feed in FEEDS
    ]
    combined = union_by_name([daily_stats, *loaded, *rejected])
    return combined.groupBy("feed", "event_date").agg(
        F.sum("rows_read").alias("rows_read"),
        count_if(col("stage") == "rejected").alias("rows_rejected"),
        F.sum("rows_repeated").alias("rows_repeated"),
        count_if(col("stage") == "loaded").alias("rows_loaded"),
        count_distinct("device_id").alias("devices"),
    )


class EventTable:
    """A feed's incrementally merged warehouse table. Events are immutable, so it is append-only.

    Merges are idempotent and leave date partitions without new events untouched.
    """

    def __init__(self, spark: SparkSession, feed: Feed, location: str):
        self.spark = spark
        self.feed = feed
        self.path = f"{location}/{feed.table}"
        self.set_aside_path = f"{location}/{feed.table}_set_aside"

    def read(self) -> DataFrame:
        schema = f"{self.feed.schema}, source_message_id bigint, event_date date"
        return read_folder(self.spark, self.path, schema)

    def merge_landed(self, landed: DataFrame) -> None:
        """Insert the landed events whose ids are not yet in the table."""
        clean_events = landed.filter(all_not_null(*IDENTITY_COLUMNS)).distinct()
        self._insert(clean_events.withColumn("message_id", lit(None).cast("bigint")))

    def merge_messages(self, topic_messages: DataFrame) -> None:
        """Insert the first message for each new event id, and quarantine invalid messages."""
        feed_messages = topic_messages.filter(col("topic") == self.feed.topic)
        decoded = messages.with_fields(feed_messages, self.feed.fields)
        valid = decoded.filter(all_not_null(*IDENTITY_COLUMNS)).select(
            *self.feed.columns, "message_id"
        )
        reason = when(~col("is_object"), "not_object").otherwise(
            _missing_column_reason(IDENTITY_COLUMNS)
        )
        invalid = decoded.filter(~all_not_null(*IDENTITY_COLUMNS)).select(
            *feed_messages.columns, reason.alias("reason")
        )
        run_concurrently(
            self.spark,
            lambda: self._insert(first_per_key(valid, ["event_id"], "message_id")),
            lambda: append_missing(invalid, self.set_aside_path, ["message_id"]),
        )

    def _insert(self, rows: DataFrame) -> None:
        source_message_id = col("message_id").alias("source_message_id")
        # A replayed id may have a different timestamp, so check all date partitions.
        new_events = rows.join(self.read().select("event_id"), "event_id", "left_anti")
        repartitioned = _repartition_by_date(
            new_events.select(*self.feed.columns, source_message_id)
        )
        repartitioned.write.mode("append").partitionBy("event_date").parquet(self.path)
