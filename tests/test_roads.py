"""Tests for road inference under uneven traffic volumes and for snapping routes to roads."""

import random

from tests.support import at, make_df
from waylake.analytics import roads
from waylake.functions.geo import METRES_PER_DEGREE

POINTS_SCHEMA = """history_id bigint, point_no int, device_id string, event_time timestamp_ntz,
    latitude double, longitude double"""


def make_noisy_points(positions, stddev_metres, seed=1):
    rng = random.Random(seed)
    return [
        {
            "longitude": (east + rng.gauss(0, stddev_metres)) / METRES_PER_DEGREE,
            "latitude": (north + rng.gauss(0, stddev_metres)) / METRES_PER_DEGREE,
        }
        for east, north in positions
    ]


def offsets(spark, recorded_points, positions):
    """Return each position's distance in metres to the nearest inferred line (999 if unmatched)."""
    lines_df = roads.infer_centre_lines(make_df(spark, POINTS_SCHEMA, recorded_points))
    snapped_rows = roads.snap_points(
        make_df(spark, POINTS_SCHEMA, make_noisy_points(positions, 0)), lines_df
    ).collect()
    return [
        999 if row.offset_metres is None else row.offset_metres for row in snapped_rows
    ]


def test_detects_every_street_in_100_metre_grid(spark):
    def make_grid(steps):
        north_south = [
            (street, step) for street in range(-400, 401, 100) for step in steps
        ]
        return north_south + [position[::-1] for position in north_south]

    recorded_points = make_noisy_points(make_grid(range(-500, 500)), 4)
    assert max(offsets(spark, recorded_points, make_grid(range(-350, 351, 100)))) < 5


def test_detects_side_street_next_to_road_with_1000x_traffic(spark):
    steps = range(-300, 300, 3)
    recorded_points = make_noisy_points(
        [(step, 0) for step in steps] * 1000 + [(step, 80) for step in steps], 8
    )
    on_street_offsets = offsets(
        spark,
        recorded_points,
        [(east, north) for north in (0, 80) for east in (-150, 0, 150)],
    )
    assert max(on_street_offsets) < 5
    assert min(offsets(spark, recorded_points, [(0, -35), (0, 40), (150, -35)])) > 30


def test_segments_merge_into_roads_and_route_snaps_to_one_road(spark):
    steps = range(-300, 300)
    streets = [(step, north) for north in (10, 70) for step in steps] + [
        (0, step) for step in steps
    ]
    lines_df = roads.assign_road_ids(
        roads.infer_centre_lines(
            make_df(spark, POINTS_SCHEMA, make_noisy_points(streets, 4))
        )
    )
    assert len({row.road_id for row in lines_df.collect()}) == 3

    # One outlier is closer to the parallel street, and another is closer to the cross street.
    route = make_noisy_points(
        [(-200, 10), (-150, 45), (-100, 10), (-50, 10), (2, 25), (50, 10)], 0
    )
    path_points = [
        point | {"history_id": 1, "point_no": n} for n, point in enumerate(route)
    ]
    gps_fixes = [
        point | {"device_id": "d", "event_time": at(n - 1)}
        for n, point in enumerate(route)
    ]
    points_df = make_df(spark, POINTS_SCHEMA, path_points + gps_fixes)
    assert (
        len({row.road_id for row in roads.snap_points(points_df, lines_df).collect()})
        == 3
    )
    assert (
        len({row.road_id for row in roads.snap_routes(points_df, lines_df).collect()})
        == 1
    )
