"""Test results with no SQL equivalent against brute-force references or stated error bounds."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import defaultdict
from statistics import mean

import pytest

from tests.support import (
    assert_same_rows,
    at,
    make_df,
    settings,
    query_with_shared_ctes,
    write_tables,
)
from waylake.analytics import jobs, maps, roads, traffic
from waylake.functions.geo import METRES_PER_DEGREE


def reference_kalman_filter(data_dir):
    fixes_sql = "SELECT event_id, device_id, event_time, latitude, longitude FROM fixes ORDER BY 2, 3"
    rows = []
    for event_id, device, time, *measurement in query_with_shared_ctes(
        data_dir, fixes_sql
    ):
        estimate, variance = measurement, 400.0
        if (
            rows
            and rows[-1][1] == device
            and (gap := (time - rows[-1][2]).total_seconds()) <= 600
        ):
            predicted_variance = rows[-1][5] + 25 * gap
            gain = predicted_variance / (predicted_variance + 400)
            estimate = [
                prior + gain * (observed - prior)
                for prior, observed in zip(rows[-1][3:5], measurement)
            ]
            variance = (1 - gain) * predicted_variance
        rows.append((event_id, device, time, *estimate, variance))
    return rows


def test_smoothing_matches_reference_kalman_filter(spark, any_dir):
    assert_same_rows(
        jobs.position_smoothing(spark, any_dir),
        reference_kalman_filter(any_dir),
        tolerance=1e-12,
    )


def test_smoothing_matches_reference_for_multi_day_global_track(spark, tmp_path):
    rng, second, rows = random.Random(8), 0, []
    while second < 3 * 86_400:
        second += rng.choice([1, 599, 600, 600, 600])
        lat_lon = f"[{rng.uniform(-90, 90)},{rng.uniform(-180, 180)}]"
        rows.append(
            {
                "event_id": str(second),
                "device_id": "hot",
                "event_time": at(second),
                "lat_lon": lat_lon,
            }
        )
    data_dir = write_tables(tmp_path, vehicle_events=rows)
    with settings(spark, {"execution.arrow.maxRecordsPerBatch": "7"}):
        smoothed = sorted(
            map(tuple, jobs.position_smoothing(spark, data_dir).collect())
        )
    for actual, expected in zip(
        smoothed, sorted(reference_kalman_filter(data_dir)), strict=True
    ):
        assert actual[:3] == expected[:3] and actual[3:] == pytest.approx(
            expected[3:], abs=1e-12, rel=0
        )


def distance_to_segment(point, start, end):
    segment = end - start
    projection = (
        ((point - start) * segment.conjugate()).real / abs(segment) ** 2
        if segment
        else 0
    )
    fraction = min(1, max(0, projection))
    return abs(point - start - fraction * segment)


def douglas_peucker_count(line):
    distances = [distance_to_segment(point, line[0], line[-1]) for point in line]
    if max(distances) <= maps.SIMPLIFY_DEGREES:
        return min(len(line), 2)
    split = distances.index(max(distances))
    return (
        douglas_peucker_count(line[: split + 1])
        + douglas_peucker_count(line[split:])
        - 1
    )


def test_simplified_routes_match_reference_point_count_and_tolerance(spark, any_dir):
    routes = {
        row.history_id: row for row in jobs.route_simplify(spark, any_dir).collect()
    }
    paths = dict(
        query_with_shared_ctes(any_dir, "SELECT history_id, points FROM paths")
    )
    assert routes.keys() == paths.keys()
    for history_id, points in paths.items():
        line = [complex(point["lon"], point["lat"]) for point in points]
        retained_indices = routes[history_id].kept
        assert routes[history_id].points == len(line)
        assert retained_indices == sorted({0, *retained_indices, len(line) - 1})
        assert len(retained_indices) == douglas_peucker_count(line)
        for start, end in zip(retained_indices, retained_indices[1:]):
            max_distance = max(
                distance_to_segment(point, line[start], line[end])
                for point in line[start:end]
            )
            assert max_distance <= maps.SIMPLIFY_DEGREES


def test_simplification_preserves_round_trip(spark):
    rows = [{"history_id": 1, "path_coordinates": "0,0,0 0.5,0,0 1,0,0 0.5,0,0 0,0,0"}]
    assert_same_rows(
        maps.simplify_routes(make_df(spark, "location_history", rows)),
        [(1, 5, [0, 2, 4])],
    )


def test_stratified_sample_is_uniform_deterministic_and_weighted(spark):
    dense_rows = [
        {"event_id": f"e{n}", "lat_lon": "[1.05,1.05]", "speed": float(n)}
        for n in range(3000)
    ]
    sparse_rows = [
        {"event_id": "q", "lat_lon": "[-1.05,1.05]"},
        {"lat_lon": "[5,5]"},
        {"event_id": "x"},
    ]
    sample = maps.sample_events_per_area(
        make_df(spark, "vehicle_events", dense_rows + sparse_rows)
    ).collect()
    reordered = sparse_rows + dense_rows[::-1] + dense_rows[:500] * 3
    assert_same_rows(
        maps.sample_events_per_area(make_df(spark, "vehicle_events", reordered)), sample
    )

    assert [(row.event_id, row.weight) for row in sample if row.cell_lat != 10] == [
        ("q", 1.0)
    ]
    sampled_speeds = sorted(row.speed for row in sample if row.weight == 15)
    assert len(set(sampled_speeds)) == 200
    assert (
        max(abs(rank / 200 - speed / 3000) for rank, speed in enumerate(sampled_speeds))
        < 0.15
    )


def test_device_counts_of_small_areas_are_exact(spark, any_dir):
    expected_sql = """
        SELECT floor(latitude * 10)::INT, floor(longitude * 10)::INT, kind,
            CASE WHEN kind <> 'all' THEN date_trunc(kind, event_time)::DATE END,
            count(DISTINCT device_id)
        FROM (SELECT *, unnest(['day', 'week', 'all']) AS kind FROM vehicle_events)
            JOIN places USING (lat_lon)
        WHERE device_id IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL"""
    assert_same_rows(
        jobs.approx_devices_per_area(spark, any_dir),
        query_with_shared_ctes(any_dir, expected_sql),
    )


def test_high_cardinality_sketches_have_bounded_size_and_error(spark):
    events = spark.range(400_000).selectExpr(
        "string(id % 300000) AS device_id",
        "'[1,1]' AS lat_lon",
        "timestampadd(DAY, id div 200000, TIMESTAMP_NTZ '2024-10-28') AS event_time",
    )
    sketches = traffic.daily_device_sketches(events)
    assert max(len(row.sketch) for row in sketches.collect()) < 140_000
    estimates = sorted(
        row.devices for row in traffic.devices_per_period(sketches).collect()
    )
    assert estimates == pytest.approx([200_000, 200_000, 300_000, 300_000], rel=0.04)


def test_speed_percentiles_are_within_rank_tolerance(spark, large_dir):
    speeds = defaultdict(list)
    readings_sql = """SELECT coalesce(lower(vehicle_type), 'private'), hour(event_time), speed FROM gps
        WHERE plausible AND event_time IS NOT NULL ORDER BY speed"""
    for vehicle_type, hour, speed in query_with_shared_ctes(large_dir, readings_sql):
        speeds[vehicle_type, hour].append(speed)
    percentile_rows = jobs.approx_speed_percentiles(spark, large_dir).collect()
    assert len(percentile_rows) == len(speeds)
    for vehicle_type, hour, count, *estimates in percentile_rows:
        group_speeds = speeds[vehicle_type, hour]
        tolerance = 0.005 * count + 1
        assert count == len(group_speeds) and estimates == sorted(estimates)
        for fraction, estimate in zip((0.5, 0.85, 0.99), estimates):
            min_rank = bisect_left(group_speeds, estimate) + 1
            max_rank = bisect_right(group_speeds, estimate)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= fraction * count <= max_rank + tolerance
            )


def test_map_matching_snaps_noisy_points_to_roads(spark, tmp_path):
    rng = random.Random(9)
    longitude_scale = math.cos(math.radians(50))

    def to_lat_lon(east, north):
        return (
            50 + north / METRES_PER_DEGREE,
            east / METRES_PER_DEGREE / longitude_scale,
        )

    def distance_to_road(latitude, longitude):
        east = longitude * METRES_PER_DEGREE * longitude_scale
        north = (latitude - 50) * METRES_PER_DEGREE
        return min(
            abs(math.hypot(east, north) - 1500), abs(east - north) / math.sqrt(2)
        )

    def make_noisy_point(east, north):
        return to_lat_lon(east + rng.gauss(0, 10), north + rng.gauss(0, 10))

    # Simulate a ring road in exported paths, a straight road in GPS fixes, and a parked car.
    ring = [
        make_noisy_point(1500 * math.cos(step), 1500 * math.sin(step))
        for step in range(2500)
    ]
    fixes = [make_noisy_point(step, step) for step in range(-1400, 1400, 2)]
    fixes += [make_noisy_point(700, -300) for _ in range(300)]
    path = " ".join(f"{lon:.7f},{lat:.7f},0" for lat, lon in ring)
    data_dir = write_tables(
        tmp_path,
        location_history=[{"history_id": 1, "file_id": 1, "path_coordinates": path}],
        vehicle_events=[
            {
                "event_id": str(n),
                "device_id": "d",
                "event_time": at(n),
                "lat_lon": str(list(fix)),
            }
            for n, fix in enumerate(fixes)
        ],
    )
    points = jobs.road_map_matching(spark, data_dir, f"{tmp_path}/out").collect()
    assert len(points) == len(ring) + len(fixes)

    parked = [
        row for row in points if distance_to_road(row.latitude, row.longitude) > 100
    ]
    assert all(
        row.road_id is None and row.snapped_latitude == row.latitude for row in parked
    )
    snapped = [row for row in points if row.road_id]
    assert len(snapped) > 0.9 * (len(points) - len(parked))
    raw_error = mean(distance_to_road(row.latitude, row.longitude) for row in snapped)
    snapped_error = mean(
        distance_to_road(row.snapped_latitude, row.snapped_longitude) for row in snapped
    )
    assert snapped_error < raw_error / 3
    lines = spark.read.parquet(f"{tmp_path}/out/centre_lines").collect()
    assert (
        mean(
            distance_to_road(*line[endpoint])
            for line in lines
            for endpoint in ("start", "end")
        )
        < 3
    )


def test_crossing_and_parallel_streets_get_separate_centre_lines(spark):
    rng = random.Random(10)
    steps = range(-600, 600)
    streets = [(step, 0) for step in steps] * 3 + [(step, 70) for step in steps[::2]]
    streets += [(20, step) for step in steps]
    rows = [
        {
            "latitude": (north + rng.gauss(0, 7)) / METRES_PER_DEGREE,
            "longitude": (east + rng.gauss(0, 7)) / METRES_PER_DEGREE,
        }
        for east, north in streets
    ]
    points = make_df(spark, "latitude double, longitude double", rows)
    snapped = roads.snap_points(points, roads.infer_centre_lines(points)).collect()

    def distance_to_street(row):
        north, east = (
            row[f"snapped_{axis}"] * METRES_PER_DEGREE for axis in points.columns
        )
        return min(abs(north), abs(north - 70), abs(east - 20))

    assert len(snapped) == len(rows) and all(row.road_id for row in snapped)
    assert mean(map(distance_to_street, snapped)) < 1.5
