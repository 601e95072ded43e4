"""Tests that streaming results are independent of micro-batch boundaries, restarts and replays."""

import shutil
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, raise_error

from tests.support import (
    append_parquet_file,
    assert_matches_sql,
    assert_same_rows,
    at,
    parquet_file_mtimes,
    make_df,
    make_message,
    physical_plan,
    run_checks_concurrently,
    write_tables,
)
from waylake.definitions import load_sql_definition
from waylake.feeds import FEEDS, GPS, VEHICLE
from waylake.operators.salting import ROWS_PER_SALT
from waylake.records import messages
from waylake.sources.bus import ParquetBus
from waylake.sources.tables import read_table, stream_table
from waylake.streaming import delivery, fleet, jobs, landing, runtime, strict_landing
from waylake.streaming.ledger import DeduplicationLedger

STREAMED_TABLES = ["topic_messages", *[feed.table for feed in FEEDS]]


def delete_last_commit(output_dir: Path) -> None:
    """Delete each checkpoint's last commit to simulate a crash just after the batch was written."""
    for commits_dir in output_dir.rglob("commits"):
        last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
        for path in (last_commit, commits_dir / f".{last_commit.name}.crc"):
            path.unlink(missing_ok=True)


@pytest.fixture(scope="module")
def interrupted_runs(request, spark, awkward_tables, tmp_path_factory):
    static_tables = {
        table: rows
        for table, rows in awkward_tables.items()
        if table not in STREAMED_TABLES
    }
    scratch_dir = tmp_path_factory.mktemp("interrupted")

    def check_job(name):
        input_dir = scratch_dir / name / "in"
        output_dir = scratch_dir / name / "out"
        data_dir = write_tables(input_dir, **static_tables)
        for run_index in range(3):
            for table in STREAMED_TABLES:
                rows = awkward_tables[table]
                append_parquet_file(
                    input_dir,
                    table,
                    rows[len(rows) * run_index // 3 : len(rows) * (run_index + 1) // 3],
                )
            result_df = getattr(jobs, name)(spark, data_dir, str(output_dir))
            assert_matches_sql(
                result_df,
                data_dir,
                load_sql_definition("waylake.streaming", name),
                1e-7,
            )
            if run_index == 1:
                delete_last_commit(output_dir)

    return run_checks_concurrently(request, check_job)


@pytest.mark.parametrize(
    "name",
    [
        "land_all_topics",
        "topic_quarantine",
        "stream_dedup_events",
        "stream_late_arrivals",
        "stream_last_position",
        "stream_area_speed_windows",
        "stream_trip_sessions",
        "stream_speeding_alerts",
        "stream_vehicle_weather_join",
        "stream_weather_enrichment",
        "stream_incident_upsert",
        "stream_incident_warnings",
        "stream_mart_refresh",
    ],
)
def test_incremental_runs_with_crash_match_batch_result(interrupted_runs, name):
    interrupted_runs[name].result()


@pytest.fixture
def send_gps(spark, tmp_path):
    """Return a helper that appends one device's {second: speed} GPS readings and runs a job."""

    def send(job, speeds, id_prefix="m"):
        rows = [
            {
                "event_id": f"{id_prefix}{second}",
                "device_id": "d",
                "event_time": at(second),
                "speed": float(speed),
            }
            for second, speed in speeds.items()
        ]
        append_parquet_file(tmp_path, "gps_events", rows)
        return job(spark, str(tmp_path), f"{tmp_path}/out")

    return send


def test_late_event_merges_two_trips_across_midnight(send_gps):
    assert (
        send_gps(jobs.stream_trip_sessions, {-700: 10, -600: 20, 600: 30}).count() == 2
    )
    merged_df = send_gps(jobs.stream_trip_sessions, {0: -1, 600: 30})
    assert_same_rows(merged_df, [("d", at(-700), at(600), 4, 20.0, 30.0)])


def test_late_readings_extend_split_and_retract_alerts(send_gps):
    def run_alerts(speeds, **options):
        alerts_df = send_gps(jobs.stream_speeding_alerts, speeds, **options)
        return alerts_df.select("start_time", "alert_time", "end_time", "readings")

    start_time = at(-180_000)
    alert_time = at(-179_400)
    initial_speeds = dict.fromkeys(range(-180_000, 1, 300), 60)
    assert_same_rows(run_alerts(initial_speeds), [(start_time, alert_time, at(0), 601)])
    assert_same_rows(
        run_alerts({300: 60, 600: 60}), [(start_time, alert_time, at(600), 603)]
    )
    assert_same_rows(
        run_alerts({-1: 50}),
        [(start_time, alert_time, at(-300), 600), (at(0), at(600), at(600), 3)],
    )
    assert_same_rows(
        run_alerts({300: 5}, id_prefix="a"), [(start_time, alert_time, at(-300), 600)]
    )


def test_late_weather_updates_join_result_without_rewriting_files(spark, tmp_path):
    data_dir = write_tables(tmp_path)
    join_key = {"device_id": "d", "event_time": at(0)}
    append_parquet_file(tmp_path, "vehicle_events", [join_key | {"event_id": "v"}])
    for sent, expected in ((None, None), ("m", "m"), ("a", "a"), ("z", "a")):
        mtimes_before = parquet_file_mtimes(tmp_path / "out" / "pairs")
        append_parquet_file(
            tmp_path,
            "weather_events",
            [join_key | {"event_id": sent, "weather_type": sent}],
        )
        joined_df = jobs.stream_vehicle_weather_join(spark, data_dir, f"{tmp_path}/out")
        assert_same_rows(
            joined_df.select("event_id", "weather_type"), [("v", expected)]
        )
        assert (
            mtimes_before.items()
            <= parquet_file_mtimes(tmp_path / "out" / "pairs").items()
        )


@pytest.mark.parametrize("size", [1, ROWS_PER_SALT + 1])
def test_weather_join_does_not_rescan_new_readings_or_recount_hot_keys(
    spark, tmp_path, monkeypatch, size
):
    plans = []
    original_record = DeduplicationLedger.record

    def spy(ledger, batch, unseen):
        plans.append(physical_plan(unseen))
        original_record(ledger, batch, unseen)

    monkeypatch.setattr(DeduplicationLedger, "record", spy)
    join_key = {"device_id": "d", "event_time": at(0)}
    data_dir = write_tables(
        tmp_path,
        vehicle_events=[join_key | {"event_id": str(n)} for n in range(size)],
        weather_events=[join_key | {"event_id": "w"}],
    )
    joined_df = jobs.stream_vehicle_weather_join(spark, data_dir, f"{tmp_path}/out")
    assert_same_rows(joined_df.groupBy("weather_event_id").count(), [("w", size)])
    assert "FileScan" not in plans[-1] and "count(1)" not in plans[-1]
    assert ("LocalTableScan" in plans[-1]) == (size > ROWS_PER_SALT)


def test_weather_join_skips_nulls_and_keeps_first_arrival_per_id(spark, tmp_path):
    data_dir = write_tables(tmp_path)

    def make_event(event_id, seconds, **overrides):
        return {
            "event_id": event_id,
            "device_id": "d",
            "event_time": at(seconds),
            **overrides,
        }

    def run_join(vehicle_events, weather_events):
        append_parquet_file(tmp_path, "vehicle_events", vehicle_events)
        append_parquet_file(tmp_path, "weather_events", weather_events)
        joined_df = jobs.stream_vehicle_weather_join(spark, data_dir, f"{tmp_path}/out")
        return joined_df.select("event_id", "weather_event_id", "temperature")

    invalid_events = [
        make_event(None, 0),
        make_event("a", 0, device_id=None),
        make_event("b", 0, event_time=None),
        {},
    ]
    assert run_join(invalid_events, []).isEmpty()
    readings = [
        make_event("w", 0, temperature=5.0),
        make_event("x", 0, temperature=1.0),
    ]
    initial_df = run_join(
        [*invalid_events, make_event("v1", 0), make_event("v1", 0)],
        [*invalid_events, *readings, *readings],
    )
    assert_same_rows(initial_df, [("v1", "w", 5.0)])
    updated_df = run_join(
        [
            make_event("v1", 0),
            make_event("v2", 0),
            make_event("v3", 1),
            make_event("v4", 86_400),
        ],
        [
            make_event("w", 0, temperature=0.0),
            make_event("x", 1),
            make_event("y", 86_400),
        ],
    )
    expected = [
        ("v1", "w", 5.0),
        ("v2", "w", 5.0),
        ("v3", None, None),
        ("v4", "y", None),
    ]
    assert_same_rows(updated_df, expected)


def test_negative_zero_nan_and_null_match_between_batch_and_ledger(spark, tmp_path):
    join_key = {"device_id": "", "event_time": at(0)}
    reading = join_key | {
        "event_id": "w",
        "temperature": -0.0,
        "precipitation": float("nan"),
    }
    data_dir = write_tables(tmp_path, weather_events=[reading])
    for event_id in ("prompt", "late"):
        append_parquet_file(
            tmp_path, "vehicle_events", [join_key | {"event_id": event_id}]
        )
        joined_df = jobs.stream_vehicle_weather_join(spark, data_dir, f"{tmp_path}/out")
    actual = [
        f"{row.temperature} {row.precipitation} {row.weather_type}"
        for row in joined_df.collect()
    ]
    assert actual == ["0.0 nan None"] * 2


def test_backlog_is_processed_in_bounded_batches(spark, tmp_path):
    for message_id in range(3):
        append_parquet_file(
            tmp_path, "topic_messages", [make_message(message_id, GPS.topic)]
        )
    bus = ParquetBus(spark, f"{tmp_path}/topic_messages.parquet", bytes_per_batch=1)
    landing.land(bus, f"{tmp_path}/lake", [GPS])
    assert len(list(tmp_path.glob("lake/checkpoints/*/commits/[0-9]"))) == 3
    assert landing.read_landed(spark, f"{tmp_path}/lake", GPS).count() == 3


def test_running_query_keeps_last_positions_up_to_date(spark, tmp_path):
    data_dir = write_tables(tmp_path)
    root = f"{tmp_path}/out"
    query = fleet.last_position_writer(
        stream_table(spark, data_dir, "vehicle_events"), root
    ).start()
    try:
        for event_id, second, expected_id in (
            ("b", 10, "b"),
            ("old", 5, "b"),
            ("a", 10, "a"),
        ):
            row = {
                "event_id": event_id,
                "device_id": "d",
                "event_time": at(second),
                "lat_lon": "[1,2]",
            }
            append_parquet_file(tmp_path, "vehicle_events", [row])
            query.processAllAvailable()
            assert_same_rows(
                fleet.open_last_positions(spark, root).read().select("event_id"),
                [(expected_id,)],
            )
    finally:
        query.stop()


def test_minute_counts_are_final_and_drop_only_events_behind_watermark(spark, tmp_path):
    def run_counts(*arrivals):
        rows = [
            make_message(0, "gps_data", timestamp=f"2024-11-03 {local_time}")
            | {"broker_time": at(6 * 86_400 + 3600 * broker_hour)}
            for local_time, broker_hour in arrivals
        ]
        append_parquet_file(tmp_path, "topic_messages", rows)
        counts_df = jobs.stream_watermarked_counts(
            spark, str(tmp_path), f"{tmp_path}/out"
        )
        return {f"{row.minute_utc:%H:%M}": row.events for row in counts_df.collect()}

    assert run_counts(("01:50:10", 5.9), ("01:50:50", 5.9), ("01:53:00", 5.9)) == {
        "05:50": 2
    }
    # One late message, two in the repeated DST hour, and one with an incorrect device clock.
    second_run = run_counts(
        ("01:50:30", 6), ("01:05:00", 6.1), ("01:11:00", 6.2), ("23:00:00", 6.2)
    )
    assert second_run == {"05:50": 2, "05:53": 1, "06:05": 1}


def test_restart_preserves_existing_files_and_ignores_uncommitted_files(
    spark, tmp_path
):
    bus = ParquetBus(spark, f"{tmp_path}/topic_messages.parquet")
    root = f"{tmp_path}/lake"
    topic_dir = tmp_path / "lake" / "data" / GPS.topic
    batches = [
        [make_message(1, GPS.topic, id="a"), make_message(2, GPS.topic)],
        [make_message(3, GPS.topic, id="a")],
        [],
    ]
    for batch in batches:
        mtimes_before = parquet_file_mtimes(topic_dir)
        append_parquet_file(tmp_path, "topic_messages", batch)
        landing.land(bus, root, [GPS, VEHICLE])
        assert mtimes_before.items() <= parquet_file_mtimes(topic_dir).items()
        if not mtimes_before:
            shutil.copy(
                next(iter(parquet_file_mtimes(topic_dir))),
                topic_dir / "part-unfinished.parquet",
            )
        landing.record_run(spark, root, [GPS, VEHICLE])

    expected = [
        (GPS.topic, 1, 2, 2, 1, 1),
        (GPS.topic, 2, 1, 3, 1, 1),
        (GPS.topic, 3, 0, 3, 1, 1),
    ]
    expected += [(VEHICLE.topic, run_no, 0, 0, 0, 0) for run_no in (1, 2, 3)]
    assert_same_rows(landing.read_run_log(spark, root), expected)


def test_landing_can_start_before_topic_exists_and_keeps_late_events(spark, tmp_path):
    (tmp_path / "topics").mkdir()
    bus = ParquetBus(spark, f"{tmp_path}/topics")
    root = f"{tmp_path}/lake"
    query = landing.landing_writer(bus.subscribe(GPS.topic), GPS, root).start()
    try:
        for event_id, local_time in (("a", "12:00:00"), ("b", "08:00:00")):
            message = make_message(
                0, GPS.topic, id=event_id, timestamp=f"2024-10-28 {local_time}"
            )
            bus.publish(make_df(spark, "topic_messages", [message]), GPS.topic)
            query.processAllAvailable()
        assert (
            query.lastProgress["eventTime"]["watermark"] == "2024-10-28T15:58:00.000Z"
        )
    finally:
        query.stop()
    assert_same_rows(
        landing.read_landed(spark, root, GPS).select("event_id"), [("a",), ("b",)]
    )


def test_query_failure_stops_all_queries_and_fails_job(spark, awkward_dir, tmp_path):
    stream_df = stream_table(spark, awkward_dir, "gps_events")
    failing_df = stream_df.withColumn(
        "speed", raise_error("broken feed").cast("double")
    )
    writers = [
        runtime.parquet_appender(
            df, f"{tmp_path}/data/{n}", f"{tmp_path}/checkpoints/{n}"
        )
        for n, df in enumerate([stream_df, failing_df, stream_df])
    ]
    with pytest.raises(StreamingQueryException, match="broken feed"):
        runtime.run_queries(*writers, every="1 second")
    assert not spark.streams.active


def test_every_message_is_either_landed_or_dead_lettered(spark, awkward_dir, tmp_path):
    jobs.topic_quarantine(spark, awkward_dir, str(tmp_path))
    source_df = read_table(spark, awkward_dir, "topic_messages")
    dead_letters_df = strict_landing.read_dead_letters(spark, str(tmp_path)).drop(
        "reason"
    )
    assert dead_letters_df.exceptAll(source_df).isEmpty()
    for feed in FEEDS:
        valid_df = source_df.exceptAll(dead_letters_df).filter(
            col("topic") == feed.topic
        )
        assert_same_rows(
            strict_landing.read_valid_events(spark, str(tmp_path), feed),
            messages.decode(valid_df, feed),
        )


def test_every_timestamped_message_is_either_on_time_or_late(
    spark, awkward_dir, tmp_path
):
    late_df = jobs.stream_late_arrivals(spark, awkward_dir, str(tmp_path)).select(
        "message_id"
    )
    on_time_df = delivery.read_arrivals(spark, str(tmp_path), delivery.ON_TIME).select(
        "message_id"
    )
    decoded_df = messages.with_fields(
        read_table(spark, awkward_dir, "topic_messages"), GPS.fields
    )
    assert_same_rows(
        late_df.union(on_time_df),
        decoded_df.dropna(subset="event_time").select("message_id"),
    )
