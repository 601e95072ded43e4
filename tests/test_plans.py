"""Test that every job runs on empty tables and that physical plans avoid unscalable operators."""

import re

import pytest
from pyspark.sql.functions import col, count, count_distinct, when

from tests.support import (
    at,
    make_df,
    largest_task_share,
    physical_plan,
    run_checks_concurrently,
    write_tables,
)
from waylake.analytics import jobs as analytics
from waylake.cli import all_jobs
from waylake.feeds import FEEDS, WEATHER
from waylake.plans import events, lake, marts, track, warehouse
from waylake.quality.exports import find_continuity_breaks
from waylake.records import messages
from waylake.records.track import get_valid_points
from waylake.sources.tables import read_feeds, read_table, read_tables

UNSCALABLE_OPERATORS = re.compile(
    "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"
)
# A window partitioned only by device, export or shard sends all rows for that key to one task.
FULL_SERIES_WINDOW_PATTERN = re.compile(
    r"Window \[.*\], \[(device_id#\d+|file_id#\d+L|topic#\d+, shard#\d+)\], \[(?!_slice)"
)
# These jobs also use windows across slices, but only over the first and last row of each slice.
JOBS_WITH_BOUNDARY_WINDOWS = {"position_jumps", "topic_delivery_audit"}


@pytest.fixture(scope="module")
def written_plans_are_checked(spark):
    """Check written and checkpointed DataFrames for unscalable operators, as for returned ones."""
    dataframe_cls = type(spark.range(0))

    def with_plan_check(original):
        def wrapper(df, *args):
            assert not UNSCALABLE_OPERATORS.search(physical_plan(df))
            return original(df, *args)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            dataframe_cls, "write", property(with_plan_check(dataframe_cls.write.fget))
        )
        patch.setattr(
            dataframe_cls, "checkpoint", with_plan_check(dataframe_cls.checkpoint)
        )
        yield


@pytest.fixture(scope="module")
def empty_runs(request, spark, tmp_path_factory, written_plans_are_checked):
    empty_dir = write_tables(tmp_path_factory.mktemp("empty"))

    def check_job(name):
        result = all_jobs()[name](spark, empty_dir)
        plan = physical_plan(result)
        assert not UNSCALABLE_OPERATORS.search(plan)
        assert bool(FULL_SERIES_WINDOW_PATTERN.search(plan)) == (
            name in JOBS_WITH_BOUNDARY_WINDOWS
        )
        assert result.count() == 0 or name == "lake_catalog"

    return run_checks_concurrently(request, check_job)


@pytest.mark.parametrize("name", all_jobs())
def test_job_on_empty_tables(empty_runs, name):
    empty_runs[name].result()


def test_output_plans_have_no_unscalable_operators(spark, sample_dir):
    points, *lookups = read_tables(spark, sample_dir, "track_points", *events.LOOKUPS)
    feeds = read_feeds(spark, sample_dir)
    for df in (
        events.event_messages(get_valid_points(points), *lookups),
        marts.journey_mart(feeds),
        marts.trip_mart(feeds),
        lake.replay_messages(feeds["vehicle"]),
    ):
        plan = physical_plan(df)
        assert not UNSCALABLE_OPERATORS.search(
            plan
        ) and not FULL_SERIES_WINDOW_PATTERN.search(plan)


def test_wide_output_tables_are_shuffled_once(spark, sample_dir):
    feeds = read_feeds(spark, sample_dir)
    for df in (
        warehouse.deduplicate_by_date(feeds["traffic"], []),
        marts.journey_mart(feeds),
    ):
        assert physical_plan(df).count("Exchange") == 1


def test_build_track_shuffles_small_exports_once(spark, sample_dir):
    plan = physical_plan(
        track.build_track(read_table(spark, sample_dir, "location_history"))
    )
    assert not UNSCALABLE_OPERATORS.search(plan) and plan.count("Exchange") == 1
    assert "description" not in plan


def test_build_track_avoids_skew_from_large_export(spark, large_dir):
    exports = read_table(spark, large_dir, "location_history")
    skewed_file_id = when(col("file_id") % 10 > 0, -1).otherwise(col("file_id"))
    assert (
        largest_task_share(
            track.build_track(exports.withColumn("file_id", skewed_file_id))
        )
        < 0.2
    )


def test_continuity_check_avoids_skew_from_duplicate_points(spark):
    duplicate_points = spark.range(30_000).selectExpr(
        "id AS point_id",
        "'d' AS device_id",
        "'2024-10-28 09:00:00-04:00' AS span_begin",
        "'2024-10-28 09:05:00-04:00' AS span_end",
    )
    overlaps = find_continuity_breaks(duplicate_points)
    assert largest_task_share(overlaps) < 0.25 and overlaps.count() == 29_999


def test_journey_mart_avoids_skew_from_identical_timestamps(spark):
    skewed_events = spark.range(120_000).selectExpr(
        "string(id) AS event_id",
        "'d' AS device_id",
        f"TIMESTAMP_NTZ '{at(0)}' AS event_time",
        "'[1,2]' AS lat_lon",
        "1D AS speed",
    )
    reading = {"event_id": "g", "device_id": "d", "event_time": at(0), "speed": 7.0}
    feeds = {feed.name: make_df(spark, feed.table, []) for feed in FEEDS}
    feeds |= {
        "vehicle": skewed_events,
        "gps": make_df(spark, "gps_events", [reading] * 2),
    }
    mart = marts.journey_mart(feeds)
    assert largest_task_share(mart) < 0.3
    totals = mart.agg(count("*"), count_distinct("route_seq"), count("gps_speed"))
    assert tuple(totals.first()) == (120_000,) * 3


def test_decode_avoids_shuffle_and_filters_do_not_reparse_json(spark, sample_dir):
    decoded = messages.decode(read_table(spark, sample_dir, "topic_messages"), WEATHER)
    filtered = decoded.dropna(subset=["event_id", "device_id", "event_time"])
    assert "Exchange" not in physical_plan(filtered)
    assert physical_plan(filtered).count("from_json") == physical_plan(decoded).count(
        "from_json"
    )


def test_scans_use_column_pruning_and_predicate_pushdown(spark, sample_dir):
    plan = physical_plan(analytics.camera_hourly_volume(spark, sample_dir))
    assert "snapshot" not in plan
    assert "PushedFilters: [IsNotNull(camera_id)" in plan
