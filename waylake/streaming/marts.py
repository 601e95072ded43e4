"""Incrementally refresh a dashboard mart without a full rebuild."""

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter

from waylake.functions import clock
from waylake.functions.columns import all_not_null
from waylake.operators.ranges import union_by_name
from waylake.operators.salting import semi_join_keys
from waylake.operators.winners import last_per_key
from waylake.plans.marts import device_hour_mart
from waylake.records.events import IDENTITY_COLUMNS, DEVICE_TIME_KEY
from waylake.session import checkpoint
from waylake.streaming.runtime import MicroBatch, batch_writer
from waylake.streaming.summaries import IncrementalAggregate

_DEVICE_HOUR_KEY = ["device_id", "hour_start"]


def open_device_hours(spark: SparkSession, root: str) -> IncrementalAggregate:
    """Open the device-hour mart. Each row carries the ``batch_id`` that last computed it."""
    schema = """
        device_id string, hour_start timestamp_ntz, points bigint, min_speed double,
        avg_speed double, max_speed double, avg_temperature double, avg_precipitation double,
        avg_air_quality double, camera_events bigint, incidents bigint, batch_id bigint"""

    def get_latest_records(df: DataFrame) -> DataFrame:
        return last_per_key(df, _DEVICE_HOUR_KEY, "batch_id")

    return IncrementalAggregate(
        spark, f"{root}/device_hours", schema, get_latest_records
    )


def device_hour_writer(
    streams: Iterable[DataFrame],
    read_feeds: Callable[[], Mapping[str, DataFrame]],
    root: str,
) -> DataStreamWriter:
    """Return a writer that recomputes the mart only for the device-hours with new events.

    The streams only identify the affected keys. Metrics are computed from the landed tables that
    ``read_feeds`` returns for each batch, so duplicates and late events need no extra state.
    """
    event_keys = union_by_name(
        stream.filter(all_not_null(*IDENTITY_COLUMNS)).select(*DEVICE_TIME_KEY)
        for stream in streams
    )
    table = open_device_hours(event_keys.sparkSession, root)
    hour = clock.hour_start("event_time").alias("hour_start")

    def process_batch(batch: MicroBatch) -> None:
        if table.has_batch(batch.id):
            return
        affected_keys = checkpoint(batch.rows.select("device_id", hour).distinct())

        def filter_to_affected_keys(df: DataFrame) -> DataFrame:
            in_range = df.filter(batch.reaches("event_time")).select("*", hour)
            return semi_join_keys(in_range, affected_keys, "event_id")

        recomputed = device_hour_mart(
            {name: filter_to_affected_keys(df) for name, df in read_feeds().items()}
        )
        table.add(recomputed.withColumn("batch_id", lit(batch.id)), batch.id)

    return batch_writer(event_keys, f"{root}/checkpoint", process_batch)
