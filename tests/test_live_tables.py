"""Test that batches are incremental and results are independent of batch size and file layout."""

import random

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.examples import HOUR, event, incident_report, valid_message
from tests.support import (
    append_parquet_file,
    assert_same_rows,
    at,
    parquet_file_mtimes,
    run_checks_concurrently,
    write_tables,
)
from waylake.feeds import DEVICE_STATUS, GPS, VEHICLE
from waylake.plans.jobs import open_database
from waylake.sources.bus import ParquetBus
from waylake.streaming import jobs, landing, ordering, summaries
from waylake.streaming.runtime import MicroBatch

DAYS = 24 * HOUR
ROW_FACTORIES = {
    "stream_last_position": (
        "vehicle_events",
        lambda second: event(second, str(second), 0),
    ),
    "stream_trip_sessions": ("gps_events", event),
    "stream_speeding_alerts": ("gps_events", lambda second: event(second, speed=60.0)),
    "stream_incident_upsert": (
        "emergency_events",
        lambda second: incident_report(second, str(second // 9)),
    ),
    "stream_mart_refresh": ("traffic_events", event),
}
# Expected row counts after the initial load (30 days, three events each) and after two more events.
ROW_COUNTS = dict.fromkeys(ROW_FACTORIES, (30, 31)) | {
    "stream_last_position": (90, 92),
    "stream_speeding_alerts": (30, 30),
}


@pytest.fixture(scope="module")
def second_batches(request, spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("live")

    def check_job(name):
        (table, make_row), job_dir = ROW_FACTORIES[name], base_dir / name
        initial_rows = [
            make_row(day * DAYS + second) for day in range(30) for second in range(3)
        ]
        data_dir = write_tables(job_dir / "in", **{table: initial_rows})
        output_dir = job_dir / "out"
        initial_count = getattr(jobs, name)(spark, data_dir, str(output_dir)).count()
        mtimes_before = parquet_file_mtimes(output_dir)
        append_parquet_file(job_dir / "in", table, [make_row(5), make_row(30 * DAYS)])
        updated_count = getattr(jobs, name)(spark, data_dir, str(output_dir)).count()
        assert (initial_count, updated_count) == ROW_COUNTS[name]
        assert mtimes_before.items() <= parquet_file_mtimes(output_dir).items()
        new_files = [
            str(path)
            for path in parquet_file_mtimes(output_dir).keys() - mtimes_before.keys()
        ]
        assert spark.read.schema("x int").parquet(*new_files).count() <= 4

    return run_checks_concurrently(request, check_job)


@pytest.mark.parametrize("name", ROW_FACTORIES)
def test_new_and_late_events_do_not_rewrite_unaffected_data(second_batches, name):
    second_batches[name].result()


def test_batch_filter_matches_only_affected_hours(spark):
    batch = MicroBatch(
        0, spark.range(0), [range(-HOUR, HOUR), range(40 * DAYS, 40 * DAYS + HOUR)]
    )
    assert batch.dates == ["1969-12-31", "1970-01-01", "1970-02-10"]
    hours = spark.range(-5, 1000).selectExpr(
        "id", "TIMESTAMP_NTZ '1970' + make_dt_interval(0, id) t"
    )
    assert_same_rows(
        hours.filter(batch.reaches("t")).select("id"), [(-1,), (0,), (960,)]
    )


def test_incremental_aggregate_compacts_parts_by_generation(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(summaries, "PARTS_PER_GENERATION", 2)

    def sum_ids(df):
        return df.agg(F.sum("id").alias("id"))

    aggregate = summaries.IncrementalAggregate(
        spark, str(tmp_path), "id bigint", sum_ids
    )
    for batch_id, total, n_parts in (
        (0, 1, 1),
        (1, 2, 1),
        (1, 2, 1),
        (2, 3, 2),
        (3, 4, 1),
    ):
        aggregate.add(spark.range(2), batch_id)
        assert (aggregate.read().first().id, len(aggregate.read().inputFiles())) == (
            total,
            n_parts,
        )


@pytest.fixture
def scrambled_dump(spark, tmp_path, monkeypatch):
    """Return a bus with two topics an hour apart, shuffled across files read one per batch."""
    monkeypatch.setattr(ordering, "MESSAGES_PER_FILE", 16)
    rows = [
        valid_message(n, 60 * n - (n == 7) * 181, lag=(n == 7) * 181) for n in range(20)
    ]
    rows += [
        valid_message(100 + n, 60 * n - HOUR, lag=HOUR, topic=VEHICLE.topic)
        for n in range(20)
    ]
    random.Random(1).shuffle(rows)
    for start in range(4):
        append_parquet_file(tmp_path, "topic_messages", rows[start::4])
    return ParquetBus(spark, f"{tmp_path}/topic_messages.parquet", bytes_per_batch=1)


def test_small_batches_keep_messages_within_topic_watermark(spark, scrambled_dump):
    counts = jobs.stream_watermarked_counts(spark, "", source=scrambled_dump)
    expected = [(GPS.topic, at(60 * n), 1 + (n == 3)) for n in range(17) if n != 7]
    expected += [(VEHICLE.topic, at(60 * n - HOUR), 1) for n in range(17)]
    assert_same_rows(counts.select("topic", "minute_local", "events"), expected)


def test_small_batches_detect_late_arrivals_correctly(spark, scrambled_dump, tmp_path):
    late_arrivals = jobs.stream_late_arrivals(
        spark, "", f"{tmp_path}/out", source=scrambled_dump
    )
    assert_same_rows(late_arrivals.select("message_id", "seconds_late"), [(7, 1)])
    assert len(list(tmp_path.glob("out/checkpoint/commits/[0-9]"))) == 3


def test_source_without_offsets_is_rejected(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, topic_messages=[valid_message(1) | {"shard_offset": None}]
    )
    with pytest.raises(StreamingQueryException, match="needs the shard_offset"):
        jobs.stream_late_arrivals(spark, data_dir)


def test_single_topic_lands_from_custom_source_and_resumes_with_evolved_schema(
    spark, tmp_path
):
    bus = ParquetBus(spark, f"{tmp_path}/topic_messages.parquet")
    root = tmp_path / "lake"
    append_parquet_file(
        tmp_path,
        "topic_messages",
        [valid_message(1, firmware="1"), valid_message(2, topic=VEHICLE.topic)],
    )
    assert jobs.land_gps_stream(spark, "", str(root), source=bus).count() == 1
    mtimes_before = parquet_file_mtimes(root)
    new_messages = [
        valid_message(
            3, firmware="2", roaming=True, battery={"level": 5, "id": "b"}, speed=1
        ),
        valid_message(4, battery={"level": "NaN", "id": "c"}, roaming="true", speed=1),
        valid_message(
            5, battery={"level": {"id": "x"}, "id": "d"}, Firmware="3", speed=1
        ),
        valid_message(6, battery=[{"level": 1}], roaming=False, speed=1),
    ]
    append_parquet_file(tmp_path, "topic_messages", new_messages)
    lake = open_database(spark, "upgraded", str(root))
    for _ in range(2):
        landing.land_as_table(bus, lake, GPS.widened(*DEVICE_STATUS))
    assert_same_rows(
        lake.table(GPS.table).select(
            "event_id", "firmware", "roaming", "battery.*", "speed"
        ),
        [
            ("m1", None, None, None, None, None),
            ("m3", "2", True, 5.0, "b", 1.0),
            ("m4", None, None, None, "c", 1.0),
            ("m5", None, None, None, "d", 1.0),
            ("m6", None, False, None, None, 1.0),
        ],
    )
    assert mtimes_before.items() <= parquet_file_mtimes(root).items()
    assert [topic_dir.name for topic_dir in (root / "data").iterdir()] == [GPS.topic]
