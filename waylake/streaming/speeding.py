"""Alerts for devices that exceed the speed limit for several consecutive readings.

A late-arriving reading within the limit can split or retract an alert, so runs are stored per device
and hour. Each batch recomputes only the device-hours with new readings, and runs are merged across
hours on read.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    flatten,
    get,
    inline,
    lag,
    lead,
    least,
    lit,
    sort_array,
    struct,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from waylake.functions import clock, measures
from waylake.functions.columns import all_not_null
from waylake.operators.salting import semi_join_keys
from waylake.operators.series import Series, collapse_runs
from waylake.operators.winners import last_per_key
from waylake.records import events
from waylake.records.events import IDENTITY_COLUMNS
from waylake.streaming.ledger import DeduplicationLedger
from waylake.streaming.runtime import MicroBatch, batch_writer
from waylake.streaming.summaries import IncrementalAggregate

SPEED_LIMIT_KMH = 50
ALERT_GAP_SECONDS = 300
MIN_ALERT_READINGS = 3

_DEVICE_HOUR_KEY = ["device_id", "hour"]


def alert_writer(gps_events: DataFrame, root: str) -> DataStreamWriter:
    """Return a writer that updates the hourly runs used by ``read_alerts`` on every batch."""
    table = _open_hourly_runs(gps_events.sparkSession, root)
    valid_events = gps_events.filter(
        all_not_null(*IDENTITY_COLUMNS) & measures.is_plausible_speed()
    )
    readings = valid_events.select(*IDENTITY_COLUMNS, "speed")
    ledger = DeduplicationLedger(readings, f"{root}/readings")
    hour = clock.slot_number("event_time", clock.HOUR).alias("hour")

    def process_batch(batch: MicroBatch) -> None:
        if table.has_batch(batch.id):
            return
        new_readings = ledger.admit(batch).select("*", hour)
        affected_keys = new_readings.select(*_DEVICE_HOUR_KEY).distinct()
        existing_readings = semi_join_keys(
            ledger.before(batch).select("*", hour), affected_keys, "event_id"
        )
        runs = _find_hourly_runs(existing_readings.unionByName(new_readings))
        table.add(runs.withColumn("batch_id", lit(batch.id)), batch.id)

    return batch_writer(readings, f"{root}/checkpoint", process_batch)


def read_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Return runs of at least ``MIN_ALERT_READINGS`` consecutive readings above the speed limit."""

    def is_continuation(previous_run: Column, run: Column) -> Column:
        gap = clock.seconds_between(previous_run["end_time"], run["start_time"])
        return (
            previous_run["closes_hour"] & run["opens_hour"] & (gap <= ALERT_GAP_SECONDS)
        )

    def collect_earliest_times(times_col: str) -> Column:
        # Applied within each time slice first, then across slices to only a few timestamps each.
        return F.slice(
            sort_array(flatten(collect_list(times_col))), 1, MIN_ALERT_READINGS
        )

    aggregations = {
        "readings": F.sum,
        "max_speed": F.max,
        "opening": collect_earliest_times,
    }
    alerts = collapse_runs(
        _open_hourly_runs(spark, root).read().select("device_id", inline("runs")),
        Series.in_time(["device_id"], ["start_time"], clock.DAY),
        is_continuation,
        {name: (agg_func, name) for name, agg_func in aggregations.items()},
        keep=col("readings") >= MIN_ALERT_READINGS,
    )
    return alerts.select(
        "device_id",
        "first.start_time",
        get("opening", MIN_ALERT_READINGS - 1).alias("alert_time"),
        "last.end_time",
        "readings",
        "max_speed",
    )


def _open_hourly_runs(spark: SparkSession, root: str) -> IncrementalAggregate:
    schema = """
        device_id string, hour bigint, batch_id bigint,
        runs array<struct<
            start_time timestamp_ntz, end_time timestamp_ntz, opening array<timestamp_ntz>,
            readings bigint, max_speed double, opens_hour boolean, closes_hour boolean>>"""

    def get_latest_records(df: DataFrame) -> DataFrame:
        return last_per_key(df, _DEVICE_HOUR_KEY, "batch_id")

    return IncrementalAggregate(
        spark, f"{root}/speeding_runs", schema, get_latest_records
    )


def _find_hourly_runs(readings: DataFrame) -> DataFrame:
    """Find each device-hour's speeding ``runs`` that trigger an alert or may cross an hour boundary."""
    window = Window.partitionBy(*_DEVICE_HOUR_KEY).orderBy("event_time")
    previous_time, next_time = (
        offset_func("event_time").over(window) for offset_func in (lag, lead)
    )
    min_pair_speed = least("speed", lag("speed").over(window))
    gap = clock.seconds_between(previous_time, "event_time")
    flagged_readings = events.deduplicate_by_device_time(
        readings, "hour", "speed"
    ).withColumns(
        {
            "breaks": (min_pair_speed <= SPEED_LIMIT_KMH) | (gap > ALERT_GAP_SECONDS),
            "is_first": previous_time.isNull(),
            "is_last": next_time.isNull(),
        }
    )
    run_stats = struct(
        F.min("event_time").alias("start_time"),
        F.max("event_time").alias("end_time"),
        F.slice(sort_array(collect_list("event_time")), 1, MIN_ALERT_READINGS).alias(
            "opening"
        ),
        count("*").alias("readings"),
        F.max("speed").alias("max_speed"),
        bool_or("is_first").alias("opens_hour"),
        bool_or("is_last").alias("closes_hour"),
    )
    run = col("run")
    may_alert = (
        (run["readings"] >= MIN_ALERT_READINGS) | run["opens_hour"] | run["closes_hour"]
    )
    candidate_run = when((run["max_speed"] > SPEED_LIMIT_KMH) & may_alert, run)
    return (
        flagged_readings.withColumn("number", count_if("breaks").over(window))
        .groupBy(*_DEVICE_HOUR_KEY, "number")
        .agg(run_stats.alias("run"))
        .groupBy(*_DEVICE_HOUR_KEY)
        .agg(collect_list(candidate_run).alias("runs"))
    )
