"""Test join, percentile and range operators against brute-force references."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col, explode, lit, when

from tests.support import (
    assert_same_rows,
    at,
    make_df,
    largest_task_share,
    great_circle_metres,
    physical_plan,
)
from waylake.operators import proximity, salting
from waylake.operators.percentiles import exact_percentiles
from waylake.operators.proximity import find_pairs_within_radius, find_nearest_pairs
from waylake.operators.ranges import explode_range
from waylake.operators.salting import find_hot_keys, lookup_join, salted_join
from waylake.operators.winners import top_per_key


@pytest.fixture
def facts(spark):
    key = when(col("id") % 2 == 0, -1).when(col("id") % 7 != 0, col("id") % 1000)
    return spark.range(90_000).withColumn("key", key)


@pytest.fixture
def lookup(spark):
    return spark.range(-1, 500).select(
        col("id").alias("key"), explode(lit([1, 2])).alias("n")
    )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_matches_unsalted_join(facts, lookup, how):
    salted = salted_join(facts, lookup, ["key"], "id", how)
    expected = facts.join(lookup, "key", how)
    assert salted.count() == expected.count()
    assert salted.select(*expected.columns).exceptAll(expected).isEmpty()


def test_salted_join_salts_only_hot_key(facts, lookup):
    counts = facts.dropna().groupBy("key").count()
    assert [row.key for row in find_hot_keys(counts, ["key"]).collect()] == [-1]
    assert largest_task_share(salted_join(facts, lookup, ["key"], "id")) < 0.3


def test_salted_join_avoids_null_key_skew(facts, lookup):
    mostly_null = facts.replace(-1, None, "key")
    assert largest_task_share(salted_join(mostly_null, lookup, ["key"], "id")) < 0.3


def test_salted_join_is_correct_when_hot_keys_exceed_limit(facts, lookup, monkeypatch):
    monkeypatch.setattr(salting, "ROWS_PER_SALT", 10)
    monkeypatch.setattr(salting, "MAX_HOT_KEYS", 7)
    monkeypatch.setattr(salting, "MAX_SALTS", 5)
    salted = salted_join(facts, lookup, ["key"], "id")
    expected = facts.join(lookup, "key", "left")
    assert salted.count() == expected.count()
    assert salted.select(*expected.columns).exceptAll(expected).isEmpty()


@pytest.mark.parametrize("limit, is_salted", [(2**20, False), (2**10, True)])
def test_lookup_join_broadcasts_only_below_size_threshold(
    facts, lookup, monkeypatch, limit, is_salted
):
    monkeypatch.setattr(salting, "MAX_BROADCAST_BYTES", limit)
    joined = lookup_join(facts, lookup, ["key"], "id")
    expected = facts.join(lookup, "key", "left")
    assert ("_salt" in physical_plan(joined)) == is_salted
    assert joined.count() == expected.count()
    assert joined.select(*expected.columns).exceptAll(expected).isEmpty()


def test_salted_join_rejects_unsupported_join_type(facts, lookup):
    with pytest.raises(ValueError, match="'left' or 'inner'"):
        salted_join(facts, lookup, ["key"], "id", "full")


def test_percentiles_are_exact(spark):
    rng = random.Random(2)
    groups = {
        "one": [4.0],
        "two": [1.0, 900.0],
        "ties": [0.0] * 50 + [7.5] * 50,
        "narrow": [50 + rng.random() / 1000 for _ in range(999)],
        "signed": [rng.gauss(0, 100) for _ in range(3000)],
    }
    rows = [
        {"key": key, "x": x} for key, values in groups.items() for x in [*values, None]
    ]
    fractions = {"least": 0.0, "median": 0.5, "p85": 0.85, "most": 1.0}
    expected = [
        (key, *np.quantile(values, list(fractions.values())).tolist())
        for key, values in groups.items()
    ]
    df = make_df(spark, "key string, x double", rows)
    assert_same_rows(exact_percentiles(df, ["key"], "x", **fractions), expected)


@pytest.mark.parametrize(
    "metres, seconds", [(100, (-30, 30)), (1000, (0, 60)), (300_000, None)]
)
@pytest.mark.parametrize(
    "merge_sparse, limits",
    [
        (False, {}),
        (True, {}),
        (True, {"ROWS_PER_SQUARE_SIDE": 60}),
        (True, {"ROWS_PER_SQUARE_SIDE": 60, "MAX_HOT_KEYS": 1}),
    ],
    ids=["buckets", "blocks", "some blocks crowded", "too many to list"],
)
def test_pairs_within_radius_match_brute_force_worldwide(
    spark, monkeypatch, metres, seconds, merge_sparse, limits
):
    for name, limit in limits.items():
        monkeypatch.setattr(proximity, name, limit)
    rng, jitter = random.Random(4), metres / 50_000

    def make_nearby_point(latitude, longitude):
        lon_jitter = 180 if abs(latitude) > 89 else jitter
        return {
            "latitude": max(-90.0, min(90.0, latitude + rng.uniform(-jitter, jitter))),
            "longitude": (longitude + rng.uniform(-lon_jitter, lon_jitter) + 180) % 360
            - 180,
        }

    centres = [(36.6, -81.8), (0, 0), (10, 180), (78, -180), (90, 0), (-90, 0)]
    points = [make_nearby_point(*centre) for centre in centres for _ in range(40)]
    points += [{"latitude": 10.0, "longitude": lon} for lon in (-180.0, 180.0)]
    rows = [
        {"n": n, **point, "event_time": at(30 * rng.randrange(6))}
        for n, point in enumerate(points)
    ]

    def distance_between(*pair):
        return great_circle_metres(
            *[(row["latitude"], row["longitude"]) for row in pair]
        )

    def is_in_time_window(probe, target):
        offset_seconds = (target["event_time"] - probe["event_time"]).total_seconds()
        return not seconds or seconds[0] <= offset_seconds <= seconds[1]

    expected = [
        (probe["n"], target["n"], distance)
        for probe in rows
        for target in rows
        if (distance := distance_between(probe, target)) <= metres
        and is_in_time_window(probe, target)
    ]
    df = make_df(
        spark,
        "n int, latitude double, longitude double, event_time timestamp_ntz",
        rows,
    )
    pairs = find_pairs_within_radius(df, df, metres, seconds, merge_sparse)
    assert len(expected) > 2 * len(rows)
    assert_same_rows(
        pairs.select("probe.n", "target.n", "metres"), expected, tolerance=1e-6
    )


def test_nearest_neighbours_are_exact_across_dense_and_sparse_areas(spark):
    rng = random.Random(11)

    def make_points(count, stddev_degrees):
        return [
            (rng.gauss(0, stddev_degrees), rng.gauss(0, stddev_degrees))
            for _ in range(count)
        ]

    def make_points_df(id_column, points):
        rows = [
            {
                id_column: n,
                "latitude": lat,
                "longitude": lon,
                "event_time": at(90 * (n % 5 == 0)),
            }
            for n, (lat, lon) in enumerate(points)
        ]
        schema = f"{id_column} int, latitude double, longitude double, event_time timestamp_ntz"
        return make_df(spark, schema, rows)

    targets = make_points(4000, 0.0005) + make_points(60, 0.03) + [(0.001, 0.001)] * 9
    probes = make_points(30, 0.002) + make_points(30, 0.04) + [(0.001, 0.001)]
    expected = []
    for p, probe in enumerate(probes):
        candidates = [t for t in range(len(targets)) if (t % 5 == 0) == (p % 5 == 0)]
        nearest = sorted(
            (great_circle_metres(probe, targets[t]), t) for t in candidates
        )[:3]
        expected += [
            (p, t, rank)
            for rank, (metres, t) in enumerate(nearest, start=1)
            if metres <= 2000
        ]

    pairs = find_nearest_pairs(
        make_points_df("p", probes),
        make_points_df("t", targets),
        2000,
        (-60, 60),
        3,
        ("p", "t"),
    )
    assert "LeftAnti" in physical_plan(pairs)
    assert_same_rows(pairs.select("probe.p", "target.t", "nearness"), expected)


def test_explode_range_is_complete_across_chunks(spark):
    ranges = [
        {"low": -3, "high": 25_000},
        {"low": 30_000, "high": 30_000},
        {"low": 2, "high": 1},
        {},
    ]
    numbers = explode_range(
        make_df(spark, "low bigint, high bigint", ranges), "low", "high", "n"
    )
    assert sorted(row.n for row in numbers.collect()) == [*range(-3, 25_001), 30_000]


def test_top_per_key_applies_limit_before_shuffle(facts):
    plan = physical_plan(top_per_key(facts, ["key"], ["id"], 200, "rank"))
    assert plan.index("Exchange") < plan.index("200, Partial")
