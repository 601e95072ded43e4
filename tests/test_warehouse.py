"""Tests for the output and idempotency of the storage jobs."""

import json
from collections import Counter
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_distinct,
    input_file_name,
    length,
    lit,
    to_date,
)

from tests.support import (
    CLUSTER_LIKE_CONF,
    assert_matches_sql,
    assert_same_rows,
    at,
    with_read_counter,
    parquet_file_mtimes,
    make_df,
    make_message,
    physical_plan,
    settings,
)
from waylake.definitions import load_sql_definition
from waylake.feeds import FEEDS, VEHICLE
from waylake.plans import jobs, lake, warehouse, weather, weather_responses
from waylake.records.events import IDENTITY_COLUMNS
from waylake.sources.catalog import Database
from waylake.sources.tables import read_table, with_missing_columns
from waylake.streaming import landing


def test_reload_overwrites_tables_and_stores_rejected_rows(
    spark, awkward_dir, sample_dir, tmp_path
):
    jobs.warehouse_load(spark, sample_dir, str(tmp_path))
    jobs.warehouse_load(spark, awkward_dir, str(tmp_path))
    for feed in FEEDS:
        landed = read_table(spark, awkward_dir, feed.table)
        valid = landed.dropna(subset=["event_id", "device_id", "event_time"])
        assert_same_rows(
            spark.table(f"waylake_warehouse.{feed.table}").select(*feed.columns),
            valid.distinct(),
        )
        rejected = spark.table(f"waylake_warehouse.{feed.table}_rejected")
        assert_same_rows(rejected.drop("reason"), landed.exceptAll(valid))
        assert all(
            row[row.reason.removeprefix("no_")] is None for row in rejected.collect()
        )


def test_feed_without_duplicates_or_rejects_is_read_twice(spark, tmp_path):
    rows = [
        {"event_id": str(n), "device_id": "d", "event_time": at(n)} for n in range(10)
    ]
    reads = spark.sparkContext.accumulator(0)
    landed = {
        feed.name: with_read_counter(make_df(spark, feed.table, rows), reads)
        for feed in FEEDS
    }
    stats = warehouse.load(landed, Database(spark, "read_twice", str(tmp_path)))
    assert_same_rows(
        stats, [(feed.name, date(2024, 10, 28), 10, 0, 0) for feed in FEEDS]
    )
    assert reads.value == 2 * len(FEEDS) * len(rows)


def test_load_handles_nulls_duplicates_and_empty_feeds(spark, tmp_path):
    database = Database(spark, "odd_feeds", str(tmp_path))
    valid = {"event_id": "", "device_id": "d", "event_time": at(0)}
    dirty_rows = [
        valid,
        valid,
        valid | {"event_id": None},
        valid | {"device_id": None},
        {},
        {},
    ]

    def load(rows):
        landed = {
            f.name: make_df(spark, f.table, rows if f is VEHICLE else []) for f in FEEDS
        }
        return warehouse.load(landed, database)

    def get_reject_reasons():
        return sorted(
            row.reason for row in database.table("vehicle_events_rejected").collect()
        )

    expected_stats = [
        ("vehicle", date(2024, 10, 28), 4, 1, 1),
        ("vehicle", None, 2, 0, 0),
    ]
    assert_same_rows(load(dirty_rows), expected_stats)
    assert get_reject_reasons() == ["no_device_id", *["no_event_id"] * 3]
    assert database.table("vehicle_events").count() == 1
    assert load([]).isEmpty() and get_reject_reasons() == []
    assert database.table("vehicle_events_rejected").columns == [
        *VEHICLE.columns,
        "reason",
    ]


def test_only_feeds_with_duplicates_or_many_dates_are_shuffled(spark, monkeypatch):
    def count_shuffles(rows):
        landed = make_df(spark, "gps_events", rows)
        daily_stats = warehouse.compute_daily_stats(
            {"gps": landed}, IDENTITY_COLUMNS
        ).collect()
        deduplicated = warehouse.deduplicate_by_date(landed, daily_stats)
        plan = physical_plan(deduplicated)
        assert_same_rows(deduplicated.drop("event_date"), landed.distinct())
        return plan.count("Exchange")

    rows = [
        {"event_id": str(n), "device_id": "d", "event_time": at(n * 86_400)}
        for n in range(3)
    ]
    assert (count_shuffles(rows), count_shuffles(rows + rows[:1])) == (0, 1)
    monkeypatch.setattr(warehouse, "MAX_UNSHUFFLED_DATES", 2)
    assert count_shuffles(rows) == 1


@pytest.mark.parametrize("listed", [0, 1000])
def test_daily_stats_are_exact_despite_hash_collisions(spark, monkeypatch, listed):
    monkeypatch.setattr(warehouse, "MAX_LISTED_SUSPECTS", listed)
    monkeypatch.setattr(F, "xxhash64", lambda *columns: length("event_id"))
    ids = ["a", "a", "a", "b", "b", "c", "alone", None, None]
    rows = [
        {"event_id": event_id, "device_id": "d", "event_time": at(0)}
        for event_id in ids
    ]
    landed = make_df(spark, "gps_events", [*rows, {"event_id": "a"}])
    expected = [("gps", date(2024, 10, 28), 9, 3, 2), ("gps", None, 1, 0, 0)]
    assert_same_rows(
        warehouse.compute_daily_stats({"gps": landed}, IDENTITY_COLUMNS), expected
    )


def test_merge_keeps_existing_rows_and_leaves_other_partitions_untouched(
    spark, tmp_path
):
    table = warehouse.EventTable(spark, VEHICLE, str(tmp_path))
    existing = {"event_id": "old", "device_id": "d", "event_time": at(0), "speed": 1.0}
    table.merge_landed(make_df(spark, "vehicle_events", [existing, existing]))
    mtimes_before = parquet_file_mtimes(tmp_path)

    next_day = {"deviceId": "d", "timestamp": "2024-10-29 08:00:00"}
    messages = [
        make_message(1, "vehicle_data", id="old", speed=2, **next_day),
        make_message(2, "vehicle_data", id="new", speed=3, **next_day),
        make_message(3, "vehicle_data", id="new", speed=4, **next_day),
        make_message(4, "vehicle_data", id="timeless", deviceId="d"),
        make_message(5, "gps_data", id="foreign", **next_day),
    ]
    for _ in range(2):
        table.merge_messages(make_df(spark, "topic_messages", messages))

    merged = table.read().select("event_id", "speed", "source_message_id", "event_date")
    assert_same_rows(
        merged,
        [("old", 1.0, None, date(2024, 10, 28)), ("new", 3.0, 2, date(2024, 10, 29))],
    )
    assert (
        parquet_file_mtimes(tmp_path / "vehicle_events" / "event_date=2024-10-28")
        == mtimes_before
    )
    rejected = spark.read.parquet(table.set_aside_path)
    assert_same_rows(rejected.select("message_id", "reason"), [(4, "no_event_time")])


def test_file_count_scales_with_partition_size(spark, tmp_path):
    landed = spark.range(60_000).selectExpr(
        "md5(string(id)) AS event_id",
        "'d' AS device_id",
        "timestampadd(DAY, int(id < 100), TIMESTAMP_NTZ '2024-10-28') AS event_time",
    )
    table = warehouse.EventTable(spark, VEHICLE, str(tmp_path))
    with settings(
        spark, {"adaptive.advisoryPartitionSizeInBytes": "500k", **CLUSTER_LIKE_CONF}
    ):
        table.merge_landed(with_missing_columns(landed, VEHICLE.table))
    file_counts = Counter(path.parent.name for path in parquet_file_mtimes(tmp_path))
    assert (
        file_counts["event_date=2024-10-28"] > 3
        and file_counts["event_date=2024-10-29"] == 1
    )


def test_catalog_points_at_landed_files(spark, sample_dir, awkward_dir, tmp_path):
    for data_dir in (sample_dir, awkward_dir):
        jobs.lake_catalog(spark, data_dir, str(tmp_path))
        registered = spark.table("waylake_lake.gps_events")
        assert (
            registered.inputFiles()
            == read_table(spark, data_dir, "gps_events").inputFiles()
        )


@pytest.fixture
def small_files(spark, awkward_dir, tmp_path):
    landed = read_table(spark, awkward_dir, "vehicle_events")
    landed.write.option("maxRecordsPerFile", 60).parquet(f"{tmp_path}/landed")
    return f"{tmp_path}/landed"


def test_compaction_preserves_all_rows_and_processes_each_file_once(
    spark, small_files, tmp_path
):
    table = lake.open_compacted(spark, f"{tmp_path}/compacted", VEHICLE)
    lake.compact(small_files, VEHICLE, table)
    new_events = make_df(spark, "vehicle_events", [{}, {"event_time": at(0)}])
    new_events.write.mode("append").parquet(small_files)
    lake.compact(small_files, VEHICLE, table)
    mtimes_before = parquet_file_mtimes(tmp_path)
    lake.compact(small_files, VEHICLE, table)
    assert parquet_file_mtimes(tmp_path) == mtimes_before

    landed = spark.read.parquet(small_files)
    assert_same_rows(table.read().select(*VEHICLE.columns), landed)
    expected = (
        landed.withColumn("file", input_file_name())
        .groupBy(to_date("event_time"))
        .agg(
            count("*"),
            count_distinct("event_id"),
            F.min("event_time"),
            F.max("event_time"),
            count_distinct("file"),
            lit(1),
        )
    )
    assert_same_rows(lake.compaction_report(table), expected)


def test_compaction_aborts_on_row_loss(spark, small_files, tmp_path, monkeypatch):
    table = lake.open_compacted(spark, f"{tmp_path}/compacted", VEHICLE)
    replace = table.replace
    monkeypatch.setattr(
        table,
        "replace",
        lambda df, *args, **kwargs: replace(df.dropna(), *args, **kwargs),
    )
    with pytest.raises(RuntimeError, match="rows short"):
        lake.compact(small_files, VEHICLE, table)
    assert not table.exists()


def test_upsert_does_not_overwrite_newer_response_with_older(spark, tmp_path):
    def make_responses(request_id, day, temperature):
        hourly = dict.fromkeys([*weather.MEASURES.values(), "weather_code"], [None])
        hourly |= {"time": ["2024-10-27T20:00"], "temperature_2m": [temperature]}
        body = json.dumps({"utc_offset_seconds": -14_400, "hourly": hourly})
        valid = {
            "fetched_at": datetime(2024, 11, day),
            "latitude": 1.05,
            "longitude": -1.05,
            "body": body,
        }
        rows = [
            valid | {"request_id": request_id},
            valid | {"request_id": 0, "body": "<html>"},
        ]
        return make_df(spark, "weather_responses", rows)

    seed_rows = [
        {"cell_lat": 10, "cell_lon": -11, "hour_utc": at(0), "precipitation": 9.0}
    ]
    archive = weather_responses.open_archive(spark, f"{tmp_path}/archive")
    for responses in (
        make_responses(1, day=5, temperature=12),
        make_responses(2, day=4, temperature=30),
    ):
        weather_responses.seed_archive(
            archive, make_df(spark, "weather_hourly", seed_rows)
        )
        weather_responses.upsert_responses(archive, responses, f"{tmp_path}/quarantine")

    assert_same_rows(
        archive.read().select("temperature_2m", "precipitation", "request_id"),
        [(12.0, None, 1)],
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/quarantine").select("reason"), [("unreadable",)]
    )


def test_code_lists_are_concatenated_in_published_order_and_must_not_overlap(
    spark, tmp_path
):
    for list_no, codes in {1: [7, 5], 2: [0], 3: [5]}.items():
        rows = [
            {"weather_code": code, "list_no": list_no, "description": f'é,"{code}"'}
            for code in codes
        ]
        make_df(spark, "weather_codes", rows).write.parquet(f"{tmp_path}/{list_no}")
    database = Database(spark, "codes", f"{tmp_path}/db")

    def store(*list_numbers):
        code_lists = weather.read_code_lists(
            spark, [f"{tmp_path}/{n}" for n in list_numbers]
        )
        return weather.store_code_dimension(code_lists, database)

    assert_same_rows(store(2, 1), [(5, 'é,"5"', 0), (7, 'é,"7"', 1), (0, 'é,"0"', 2)])
    with pytest.raises(ValueError, match="code 5"):
        store(1, 2, 3)


def test_pipeline_can_restart_after_interruption(
    spark, awkward_dir, tmp_path, monkeypatch
):
    def interrupt(*args, **kwargs):
        raise InterruptedError

    for module, stage in ((landing, "land"), (warehouse, "load")):
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(module, stage, interrupt)
            jobs.history_to_dashboard(spark, awkward_dir, str(tmp_path))

    overview = jobs.history_to_dashboard(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(
        overview,
        awkward_dir,
        load_sql_definition("waylake.plans", "history_to_dashboard"),
    )
    total_points = overview.agg(F.sum("points")).first()[0]
    landed_counts = [
        landing.read_landed(spark, f"{tmp_path}/lake", feed).count() for feed in FEEDS
    ]
    assert landed_counts == [total_points] * 5
    footers = [pq.read_metadata(path) for path in tmp_path.rglob("*.parquet")]
    codecs = {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    }
    assert codecs == {"ZSTD"}
