"""Tests that rows with skewed keys are distributed across tasks without changing results."""

import pytest
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    greatest,
    lit,
    spark_partition_id,
)

from tests.examples import event, track_point
from tests.support import assert_same_rows, at, make_df, largest_task_share, settings
from waylake.analytics import journeys, traffic
from waylake.learning.training import repartition_deterministically
from waylake.operators import proximity
from waylake.operators.proximity import find_pairs_within_radius
from waylake.operators.ranges import explode_range_distributed
from waylake.operators.salting import pair_join
from waylake.plans import marts, warehouse
from waylake.records.events import IDENTITY_COLUMNS
from waylake.sources.tables import read_feeds
from waylake.streaming.weather import with_weather_reading


def make_skewed_events(spark, num_rows):
    return spark.range(num_rows).selectExpr(
        "string(id) AS event_id",
        "'d' AS device_id",
        f"TIMESTAMP_NTZ '{at(0)}' AS event_time",
        "1D AS latitude",
        "2D AS longitude",
    )


def test_weather_join_balances_skewed_timestamp(spark):
    joined_df = with_weather_reading(
        make_skewed_events(spark, 120_000),
        make_df(spark, "weather_events", [event(0)]),
        "inner",
    )
    assert largest_task_share(joined_df) < 0.3 and joined_df.count() == 120_000


def test_proximity_join_balances_one_sided_skew(spark):
    pairs_df = find_pairs_within_radius(
        make_skewed_events(spark, 40_000), make_skewed_events(spark, 3), 1000, (0, 60)
    ).select("metres")
    assert largest_task_share(pairs_df) < 0.3 and pairs_df.count() == 120_000


def test_proximity_join_balances_skew_when_merging_sparse_buckets(spark):
    pairs_df = find_pairs_within_radius(
        make_skewed_events(spark, 40_000),
        make_skewed_events(spark, 3),
        1000,
        (0, 60),
        merge_sparse=True,
    )
    assert (
        largest_task_share(pairs_df.select("metres")) < 0.3
        and pairs_df.count() == 120_000
    )


@pytest.mark.parametrize("size", [10, 600])
def test_merging_buckets_preserves_partition_count(spark, size):
    with settings(
        spark, {"shuffle.partitions": "23", "autoBroadcastJoinThreshold": "-1"}
    ):
        pairs_df = find_pairs_within_radius(
            make_skewed_events(spark, size),
            make_skewed_events(spark, 3),
            100,
            (0, 30),
            merge_sparse=True,
        )
        assert pairs_df.rdd.getNumPartitions() == 23


def test_sparse_gps_fixes_are_rarely_replicated_across_buckets(spark, monkeypatch):
    row_counts = []

    def spy(targets, probes, keys, **options):
        row_counts.extend([targets.count(), probes.count()])
        return pair_join(targets, probes, keys, **options)

    monkeypatch.setattr(proximity, "pair_join", spy)
    convoy_events = [
        event(47 * n, device, 610 * n) for n in range(200) for device in "ab"
    ]
    encounters_df = traffic.encounters(make_df(spark, "vehicle_events", convoy_events))
    assert_same_rows(encounters_df, [("a", "b", 200, at(0), at(47 * 199), 0.0)])
    assert row_counts[0] == len(convoy_events) and row_counts[1] < 1.5 * len(
        convoy_events
    )


def test_encounters_skip_nulls_duplicates_and_invalid_coordinates(spark):
    valid_events = [event(0, "", 0), event(30, "b", 50), event(30, "b", 0)]
    invalid_events = [
        event(0, None, 0),
        event(0, "c", 0, event_id=None),
        event(0, "c", 0, event_time=None),
        *[event(0, "c", lat_lon=text) for text in (None, "", "[0]", "[91,1]")],
    ]
    encounters_df = traffic.encounters(
        make_df(spark, "vehicle_events", (valid_events + invalid_events) * 2)
    )
    assert_same_rows(encounters_df, [("", "b", 1, at(0), at(0), 50.0)])
    assert traffic.encounters(
        make_df(spark, "vehicle_events", invalid_events)
    ).isEmpty()


def test_hot_key_on_both_sides_yields_each_pair_once(spark):
    left_df = spark.range(1205).selectExpr("greatest(id - 1200, 0) AS k", "id AS a")
    right_df = spark.range(703).selectExpr("greatest(id - 700, 0) AS k", "id AS b")
    counts_df = pair_join(left_df, right_df, ["k"]).agg(
        count("*"), count_distinct("a", "b")
    )
    assert tuple(counts_df.first()) == (1201 * 701 + 2,) * 2


def test_large_ranges_are_exploded_across_tasks(spark):
    ranges_df = spark.createDataFrame(
        [(1, 600_000), (5, 7), (3, 2)], "first long, last long"
    )
    exploded_df = explode_range_distributed(ranges_df, "first", "last", "n").select("n")
    assert largest_task_share(exploded_df) < 0.3
    assert tuple(exploded_df.agg(count("*"), count_distinct("n")).first()) == (
        600_003,
        600_000,
    )
    century_span_df = make_df(
        spark,
        "track_points",
        [track_point(1, 0, 0, span_end="2124-10-28 00:00:00-04:00")],
    )
    assert journeys.daily_activity_durations(century_span_df).count() == 36_525


def test_deduplicates_large_date_partition_with_hot_event_id(spark, monkeypatch):
    monkeypatch.setattr(warehouse, "ROWS_PER_FILE", 500)
    skewed_id = greatest(col("event_id").cast("int"), lit(10_000)).cast("string")
    landed_df = (
        make_skewed_events(spark, 30_000)
        .withColumn("event_id", skewed_id)
        .union(make_skewed_events(spark, 10_100))
    )
    daily_stats = warehouse.compute_daily_stats(
        {"gps": landed_df}, IDENTITY_COLUMNS
    ).collect()
    assert [row[2:] for row in daily_stats] == [(40_100, 10_100, 10_001)]
    deduplicated_df = warehouse.deduplicate_by_date(landed_df, daily_stats)
    assert largest_task_share(deduplicated_df) < 0.3
    assert (
        tuple(deduplicated_df.agg(count("*"), count_distinct("event_id")).first())
        == (30_000,) * 2
    )


@pytest.mark.parametrize("listed", [0, 1000])
def test_device_skew_handling_does_not_change_journey_mart(
    spark, sample_dir, monkeypatch, listed
):
    baseline_df = marts.journey_mart(read_feeds(spark, sample_dir))
    monkeypatch.setattr(marts, "MAX_EVENTS_PER_DAY", 100)
    monkeypatch.setattr(marts, "MAX_LISTED_DEVICES", listed)
    assert_same_rows(marts.journey_mart(read_feeds(spark, sample_dir)), baseline_df)


def test_training_partitioning_is_independent_of_shuffle_partitions(spark):
    def collect_layout(num_partitions):
        with settings(spark, {"shuffle.partitions": num_partitions}):
            df = repartition_deterministically(spark.range(50_000), "id")
            return df.withColumn("task", spark_partition_id()).toArrow()

    assert collect_layout("2") == collect_layout("50")
