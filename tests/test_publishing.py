"""Test publishing track points and replaying lake events as messages."""

import json
import math
import uuid

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, isnan, spark_partition_id

from tests.examples import track_point
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    with_read_counter,
    parquet_file_mtimes,
    make_df,
    query_with_shared_ctes,
)
from waylake.definitions import load_sql_definition
from waylake.feeds import FEEDS, VEHICLE
from waylake.plans import events, jobs
from waylake.records import messages
from waylake.records.track import get_valid_points
from waylake.sources.bus import ParquetBus
from waylake.sources.journal import PublishAttempt
from waylake.sources.tables import read_tables


@pytest.fixture(scope="module")
def published(spark, awkward_dir):
    return jobs.event_publish(spark, awkward_dir)


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_published_messages_match_derived_events(published, awkward_dir, feed):
    actual = []
    for row in published.filter(col("topic") == feed.topic).collect():
        event = json.loads(row.msg_value)
        assert (event["id"], event.get("deviceId"), event["timestamp"]) == (
            row.msg_key,
            *row[-2:],
        )
        assert event.keys() <= {field.json_name for field in feed.fields}
        actual.append(
            (row.point_id, *[event.get(field.json_name) for field in feed.fields])
        )

    events_sql = load_sql_definition("waylake.plans", f"derive_{feed.name}_events")
    columns = ", ".join(feed.columns).replace("event_time", "event_time::VARCHAR")
    expected = (
        connect_duckdb(awkward_dir)
        .sql(f"SELECT point_id, {columns} FROM ({events_sql})")
        .fetchall()
    )
    assert_same_rows(actual, expected)


def test_message_and_incident_ids_are_unique(published):
    payloads = [json.loads(row.msg_value) for row in published.collect()]
    ids = [
        uuid.UUID(event[name])
        for event in payloads
        for name in ("id", "incidentId")
        if name in event
    ]
    assert len(set(ids)) == len(ids) == len(payloads) * 6 // 5


def test_message_round_trip_preserves_nan(published):
    decoded = messages.decode(published.filter(col("topic") == VEHICLE.topic), VEHICLE)
    assert not decoded.filter(isnan("speed")).isEmpty()


def test_points_per_task_are_bounded_with_identical_timestamps(spark, monkeypatch):
    monkeypatch.setattr(events, "MAX_POINTS_PER_TASK", 20)
    points = get_valid_points(
        make_df(spark, "track_points", [track_point(n, 0, 1) for n in range(600)])
    )
    lookups = [make_df(spark, table, []) for table in events.LOOKUPS]
    encoded = events.event_messages(points, *lookups)
    partition_sizes = [
        row["count"] for row in encoded.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 600 * len(FEEDS) and max(
        partition_sizes
    ) <= 30 * len(FEEDS)


def test_message_planning_reads_points_once(spark):
    rows = [
        track_point(1, 0, 1),
        track_point(2, 0, 1),
        track_point(3, 9000, 1, device_id=None),
    ]
    read_counter = spark.sparkContext.accumulator(0)
    points = with_read_counter(
        get_valid_points(make_df(spark, "track_points", rows)), read_counter
    )
    encoded = events.event_messages(
        points, *[make_df(spark, table, []) for table in events.LOOKUPS]
    )
    assert read_counter.value == len(rows)
    assert encoded.count() == len(rows) * len(FEEDS)


def test_retry_publishes_only_missing_messages(spark, published, awkward_dir, tmp_path):
    points, *lookups = read_tables(spark, awkward_dir, "track_points", *events.LOOKUPS)
    first_half = get_valid_points(points.filter("point_id < 200"))
    events.publish(
        first_half, *lookups, ParquetBus(spark, f"{tmp_path}/topics"), FEEDS[:3]
    )

    retried = jobs.event_publish(spark, awkward_dir, str(tmp_path))
    assert_same_rows(
        retried.select("topic", "msg_key"), published.select("topic", "msg_key")
    )
    quarantined = spark.read.parquet(f"{tmp_path}/point_quarantine")
    assert {row.reason for row in quarantined.collect()} == {"bad_time", "bad_position"}
    assert quarantined.count() + retried.count() / len(FEEDS) == points.count()


def test_publish_prunes_other_dates_and_skips_encoding_on_retry(
    spark, tmp_path, monkeypatch
):
    bus = ParquetBus(spark, str(tmp_path))
    lookups = [make_df(spark, table, []) for table in events.LOOKUPS]

    def publish(*days):
        rows = [track_point(day, day * 86_400, day * 86_400) for day in days]
        events.publish(
            get_valid_points(make_df(spark, "track_points", rows)),
            *lookups,
            bus,
            [VEHICLE],
        )

    publish(0)
    # Temporarily corrupt the first day's files so that any attempt to read them fails.
    first_day_files = {
        path: path.read_bytes() for path in parquet_file_mtimes(tmp_path)
    }
    for path in first_day_files:
        path.write_bytes(b"unreadable")
    publish(1)
    with monkeypatch.context() as patch:
        patch.delattr(events, "event_messages")
        publish(1)
    for path, content in first_day_files.items():
        path.write_bytes(content)

    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(PublishAttempt, "finish")
        publish(2)
    publish(0, 2, 3)
    stored = spark.read.parquet(bus.path).collect()
    assert sorted(row.point_id for row in stored) == [0, 1, 2, 3]
    assert len({row.message_id for row in stored}) == 4


def test_replayed_messages_match_landed_events_in_send_order(spark, any_dir, tmp_path):
    jobs.lake_replay(spark, any_dir, str(tmp_path))
    output_files = sorted((tmp_path / "replay").glob("*.parquet"))
    replayed = [row for path in output_files for row in pq.read_table(path).to_pylist()]
    landed = query_with_shared_ctes(
        any_dir,
        """SELECT event_id, device_id, event_time::VARCHAR,
            if(latitude IS NULL, NULL, [latitude, longitude]), speed, direction, make, model,
            model_year, fuel_type,
            row_number() OVER (PARTITION BY device_id ORDER BY event_time, event_id)
        FROM vehicle LEFT JOIN places USING (lat_lon)
        WHERE device_id IS NOT NULL AND event_time IS NOT NULL
        ORDER BY device_id, event_time, event_id""",
    )
    assert len(replayed) == len(landed)
    for message, (*values, send_no) in zip(replayed, landed):
        expected = {
            field.json_name: value
            for field, value in zip(VEHICLE.fields, values)
            if value is not None and (field.column != "speed" or math.isfinite(value))
        }
        assert json.loads(message["msg_value"]) == expected
        assert (message["event_id"], message["msg_key"], message["send_no"]) == (
            *values[:2],
            send_no,
        )
