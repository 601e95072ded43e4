"""Example test cases for the report and map layer jobs."""

from datetime import date
from math import nan, sqrt

from tests.examples import (
    DST_END_OFFSET_SECONDS,
    DAY,
    HOUR,
    Example,
    weather_archive_row,
    event,
    metres_to_degrees,
    path,
    track_point,
    incident_report,
    stop,
)
from tests.support import at

# Centres of the street-level grid cells, in metres north of the equator.
CELLS = [556 + 1112 * n for n in range(12)]

EXAMPLES = {
    "track_legs": Example(
        {
            "track_points": [
                track_point(1, 0, 10),
                track_point(2, 10, 20, latitude=metres_to_degrees(500)),
                track_point(3, 10, 20, activity="loses the tie"),
                track_point(4, 21, 30),
                track_point(5, 30, 30, activity="Walking"),
            ]
        },
        "leg_no activity points seconds distance_km",
        [(1, None, 2, 20, 0.5), (2, None, 1, 9, 0.0), (3, "Walking", 1, 0, 0.0)],
    ),
    "activity_time_budget": Example(
        {
            "track_points": [
                track_point(
                    1,
                    DST_END_OFFSET_SECONDS + 3 * HOUR,
                    0,
                    span_end="2024-11-04 00:00:00-05:00",
                    activity="Home ",
                ),
                track_point(
                    2, DST_END_OFFSET_SECONDS, DST_END_OFFSET_SECONDS + 3 * HOUR
                ),
            ]
        },
        "local_date activity seconds share",
        [
            (date(2024, 11, 2), None, 3 * HOUR, 0.75),
            (date(2024, 11, 2), "home", HOUR, 0.25),
            (date(2024, 11, 3), "home", 25 * HOUR, 1.0),
        ],
    ),
    "path_motion": Example(
        {
            "location_history": [
                path(1, 0, 200, 200, 100, end=80),
                path(2, 0, 100, end=0),
            ]
        },
        "point_no speed direction",
        [(1, 36.0, "North"), (2, 0.0, None), (3, 18.0, "South")],
    ),
    "stop_dwell_stats": Example(
        {
            "location_history": [
                stop(1, 0, 6000, activity="Shop"),
                stop(2, 0, 600, activity="shop "),
                stop(3, 1000, 2200, activity="Shop"),
                *(
                    stop(n, n, n + 30, activity="Shop", place_name=str(n))
                    for n in (4, 5)
                ),
            ]
        },
        "place_name visits median_minutes p90_minutes visit_rank",
        [("p", 2, 15.0, 19.0, 1), ("4", 1, 0.5, 0.5, 2), ("5", 1, 0.5, 0.5, 2)],
    ),
    "place_peak_occupancy": Example(
        {
            "location_history": [
                stop(1, 0, 10),
                stop(2, 10, 30),
                stop(3, 15, 20),
                stop(4, 20, 30.5),
            ]
        },
        "stops peak peak_at occupied_seconds",
        [(4, 2, at(15), 30.5)],
    ),
    "geofence_visits": Example(
        {
            "location_history": [
                stop(n, 0, 0, latitude=metres_to_degrees(m))
                for n, m in enumerate([-9, 0, 9e5])
            ],
            "vehicle_events": [
                event(s, metres=m)
                for s, m in ((0, 99), (10**6, -99), (10**6 + 1, 101), (10**7, 0))
            ],
        },
        "enter_time last_time fixes exit_time",
        [(at(0), at(10**6), 2, at(10**6 + 1)), (at(10**7), at(10**7), 1, None)],
    ),
    "origin_destination_matrix": Example(
        {
            "location_history": [
                path(1, 0, 9000),
                path(2, 0, 3000, 2000),
                path(3, 0, 2000, begin=-120),
            ]
        },
        "origin_lat dest_lat trips mean_minutes mean_km",
        [(0, 1, 2, 2.0, 3.0)],
    ),
    "approx_busiest_links": Example(
        {"location_history": [path(1, *(CELLS[n] for n in (0, 0, 1, 0, 1, 5)))]},
        "from_lat to_lat crossings",
        [(0, 1, 2), (1, 0, 1), (1, 5, 1)],
    ),
    "similar_routes": Example(
        {
            "location_history": [
                path(1, *CELLS[:10], device_id="a"),
                path(2, *CELLS[6::-1], device_id="b"),
                path(3, *CELLS[:11], device_id="a"),
                *(path(n, *CELLS[:4], device_id=str(n)) for n in (4, 5)),
            ]
        },
        "history_a history_b shared_cells similarity",
        [(1, 2, 7, 0.7)],
    ),
    "daily_route_lines": Example(
        {
            "vehicle_events": [
                event(second, metres=second) for second in range(-1, 1001)
            ]
        },
        "piece_no points start_time length_km",
        [(0, 1, at(-1), 0.0), (0, 1000, at(0), 0.999), (1, 1, at(1000), 0.0)],
    ),
    "position_resample": Example(
        {"vehicle_events": [event(second, metres=second) for second in (0, 600, 1201)]},
        "minute_time latitude interpolated",
        [
            (at(second), metres_to_degrees(second), 0 < second < 600)
            for second in range(0, 601, 60)
        ],
    ),
    "gps_event_positions": Example(
        {
            "vehicle_events": [
                event(s, metres=m)
                for s, m in ((0, 0), (600, 400), (1201, 400), (1261, 4600))
            ],
            "gps_events": [
                event(s, speed=v) for v, s in enumerate([0, 150, 150, 601, 1230, 1262])
            ]
            * 2,
        },
        "event_time speed latitude interpolated",
        [
            (at(0), 0.0, 0.0, False),
            (at(150), 1.0, metres_to_degrees(100), True),
            (at(150), 2.0, metres_to_degrees(100), True),
            (at(601), 3.0, None, None),
            (at(1230), 4.0, None, None),
            (at(1262), 5.0, None, None),
        ],
    ),
    "route_heatmap_tiles": Example(
        {
            "vehicle_events": [
                event(0, lat_lon=location) for location in ("[0,180]", "[85.06,0]")
            ]
        },
        "zoom tile_x tile_y events",
        [(zoom, 2**zoom - 1, 2 ** (zoom - 1), 1) for zoom in range(6, 17)],
    ),
    "idle_episodes": Example(
        {
            "vehicle_events": [
                *(
                    event(s, metres=0, speed=0.9)
                    for s in (0, 600, 1201, 1501, 1503, 1802)
                ),
                event(1502, metres=0, speed=1.0),
            ]
        },
        "start_time seconds fixes",
        [(at(0), 600, 2), (at(1201), 300, 2)],
    ),
    "fleet_rollup": Example(
        {
            "vehicle_events": [
                event(s, metres=m, speed=v, fuel_type="Gas ")
                for s, m, v in (
                    (0, 0, 0),
                    (600, 1000, 250),
                    (1201, 2000, 255),
                    (1202, 2100, nan),
                )
            ]
        },
        "depth fuel_type fixes distance_km avg_speed",
        [(depth, "gas" if depth else None, 4, 1.0, 125.0) for depth in range(4)],
    ),
    "vehicle_encounters": Example(
        {
            "vehicle_events": [
                event(0, "a", 0),
                event(30, "B", 99),
                event(31, "B", 0),
                event(0, "c", -101),
            ]
        },
        "device_a device_b contacts first_time min_metres",
        [("B", "a", 1, at(30), 99.0)],
    ),
    "congestion_grid": Example(
        {
            "vehicle_events": [
                event(s, metres=0, speed=v) for s, v in ((-1, 0), (0, 100), (1, -1))
            ]
        },
        "weekend hour_of_day free_flow speed_ratio",
        [(True, 23, 85.0, 0.0), (False, 0, 85.0, 100 / 85)],
    ),
    "camera_hourly_volume": Example(
        {
            "traffic_events": [
                event(hour * HOUR, camera_id="c") for hour in (0, 0, 23, 24)
            ]
        },
        "hour_start events events_24h events_day_before",
        [(at(0), 2, 2, 0), (at(23 * HOUR), 1, 3, 0), (at(24 * HOUR), 1, 2, 2)],
    ),
    "camera_travel_times": Example(
        {
            "traffic_events": [
                event(s, camera_id=c)
                for s, c in zip((0, 1800, 3601, 3602, 4402), "abaab")
            ]
        },
        "from_camera to_camera passages median_seconds p95_seconds",
        [("a", "b", 2, 1300.0, 1750.0)],
    ),
    "speed_by_weather": Example(
        {
            "weather_events": [
                event(0, weather_type="Rain"),
                event(0, weather_type="loses the tie"),
            ],
            "vehicle_events": [
                event(s, speed=v) for s, v in ((0, 10), (1800, 20), (1801, 70))
            ],
        },
        "weather_type events avg_speed stddev_speed",
        [("Rain", 2, 15.0, sqrt(50)), (None, 1, 70.0, None)],
    ),
    "air_quality_exposure": Example(
        {
            "weather_events": [
                event(s, air_quality_index=aqi)
                for s, aqi in (
                    (0, 500),
                    (600, 100),
                    (700, 501),
                    (800, 104),
                    (1401, 300),
                )
            ]
        },
        "readings covered_seconds weighted_index max_index seconds_above_100",
        [(4, 800, 101.0, 500.0, 200)],
    ),
    "weather_daily_summary": Example(
        {
            "weather_hourly": [
                weather_archive_row(3, precipitation=1.0),
                weather_archive_row(
                    4, precipitation=1.0, wind_direction_10m=350.0, weather_code=9
                ),
                weather_archive_row(
                    5, precipitation=1.0, wind_direction_10m=10.0, weather_code=2
                ),
                weather_archive_row(7, precipitation=1.0),
            ]
        },
        "local_date hours wind_direction weather_code longest_wet_hours",
        [(date(2024, 10, 27), 1, None, None, 1), (DAY, 3, 0.0, 2, 2)],
    ),
    "incident_resolution_times": Example(
        {
            "emergency_events": [
                incident_report(0, "at once"),
                incident_report(0, "at once", "resolved"),
                incident_report(60, "slow"),
                *(
                    incident_report(second, "slow", "Resolved")
                    for second in (59, 660, 900)
                ),
                incident_report(0, "open"),
                incident_report(0, "never opened", "Resolved"),
            ]
        },
        "incidents resolved median_minutes max_minutes",
        [(3, 2, 5.0, 10.0)],
    ),
    "incident_rate_by_weather": Example(
        {
            "weather_events": [
                event(s, weather_type=kind) for s, kind in zip((0, 0, 1, 2, 3), "rsrss")
            ],
            "emergency_events": [
                incident_report(0, "i"),
                incident_report(0, "j"),
                incident_report(2, "k", incident_type="None"),
            ],
        },
        "weather_type readings hits relative_risk",
        [("r", 2, 1, 2.0), ("s", 2, 0, 0.0)],
    ),
    "incident_traffic_impact": Example(
        {
            "emergency_events": [
                incident_report(0, "i"),
                incident_report(0, "twin"),
                incident_report(0, "far", metres=9000),
            ],
            "vehicle_events": [
                *(
                    event(s, metres=999, speed=v)
                    for s, v in ((-901, 1), (-900, 50), (900, 1))
                ),
                *(
                    event(s, metres=999, speed=v)
                    for s, v in ((0, 10), (0, 20), (899, 60))
                ),
                event(1, metres=1001, speed=1.0),
            ],
        },
        "incident_id readings_before speed_before readings_after speed_after devices_after",
        [
            ("i", 1, 50.0, 3, 30.0, 1),
            ("twin", 1, 50.0, 3, 30.0, 1),
            ("far", 0, None, 0, None, 0),
        ],
    ),
    "incident_nearest_snapshots": Example(
        {
            "emergency_events": [
                incident_report(0, "i"),
                incident_report(0, "far", metres=2010),
            ],
            "traffic_events": [
                event(s, metres=m, camera_id="c", snapshot="x")
                for s, m in ((900, 9), (-900, 9), (901, 0), (5, 1), (6, 11))
            ],
        },
        "incident_id nearness seconds_after",
        [("i", 1, 5), ("i", 2, 900), ("i", 3, -900), ("far", 1, 6)],
    ),
}
