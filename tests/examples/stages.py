"""Test cases for the event, dimension, mart and streaming tables. Malformed messages are synthetic."""

import json
from math import inf, nan

from tests.examples import (
    DST_END_OFFSET_SECONDS,
    HOUR,
    Example,
    weather_archive_row,
    history_row,
    event,
    metres_to_degrees,
    track_point,
    incident_report,
    valid_message,
)
from tests.support import at

CAR = {"make": "A", "model": "B", "model_year": 2020, "fuel_type": "diesel"}
WEATHER_CODES = [{"weather_code": 3, "list_no": 1, "description": "Cloudy"}]
VEHICLES = [{"device_id": "d", **CAR, "vehicle_type": "bus"}, {"device_id": "untyped"}]
LOCAL_END = at(60 - 4 * HOUR)

EXAMPLES = {
    "derive_vehicle_events": Example(
        {
            "vehicles": VEHICLES,
            "track_points": [
                track_point(
                    1,
                    0,
                    60,
                    vehicle_speed=5.0,
                    gps_speed=6.0,
                    latitude=90.0,
                    longitude=-180.0,
                ),
                track_point(2, 120, 60, device_id="D"),
                track_point(3, 0, 60, latitude=90.1),
                track_point(4, 0, 60, span_begin="2024-10-28 09:00:00"),
            ],
        },
        "point_id event_time lat_lon speed make",
        [
            (1, LOCAL_END, [90.0, -180.0], 5.0, "A"),
            (2, LOCAL_END, [0.0, 1.0], None, None),
        ],
    ),
    "derive_gps_events": Example(
        {
            "vehicles": VEHICLES,
            "track_points": [
                track_point(
                    point_id,
                    0,
                    60,
                    device_id=device_id,
                    vehicle_speed=5.0,
                    gps_speed=6.0,
                )
                for point_id, device_id in enumerate(["d", "untyped", None])
            ],
        },
        "point_id speed vehicle_type",
        [(0, 6.0, "bus"), (1, 6.0, "private"), (2, 6.0, "private")],
    ),
    "derive_traffic_events": Example(
        {
            "track_points": [
                track_point(1, 0, 60, camera_id="c", snapshot="QQ=="),
                track_point(2, 0, 60),
            ]
        },
        "point_id event_time camera_id snapshot",
        [(1, LOCAL_END, "c", "QQ=="), (2, LOCAL_END, None, None)],
    ),
    "derive_emergency_events": Example(
        {
            "track_points": [
                track_point(1, 0, 60, incident_type="None", incident_status="x"),
                track_point(2, 0, 0),
            ]
        },
        "point_id incident_type status",
        [(1, "None", "x"), (2, None, None)],
    ),
    "derive_weather_events": Example(
        {
            "weather_codes": WEATHER_CODES,
            "weather_hourly": [
                weather_archive_row(
                    0, temperature_2m=10.0, wind_direction_10m=350.0, weather_code=7
                ),
                weather_archive_row(
                    1, temperature_2m=nan, wind_direction_10m=10.0, weather_code=3
                ),
                weather_archive_row(2, temperature_2m=40.0, weather_code=7),
            ],
            "track_points": [
                track_point(1, HOUR - 1, 2 * HOUR - 1),
                track_point(2, HOUR - 1, 2 * HOUR),
                track_point(3, HOUR, HOUR),
                track_point(4, 0, HOUR, latitude=-0.01),
            ],
        },
        "point_id hours_matched temperature wind_direction weather_code weather_type",
        [
            (1, 2, 10.0, 180.0, 3, "Cloudy"),
            (2, 3, 25.0, 180.0, 7, None),
            (3, 1, None, 10.0, 3, "Cloudy"),
            (4, 0, None, None, None, None),
        ],
    ),
    "weather_response_summary": Example(
        {
            "weather_codes": WEATHER_CODES,
            "weather_responses": [
                {"request_id": request_id, "body": json.dumps({"hourly": hourly})}
                for request_id, hourly in enumerate(
                    [
                        {
                            "time": ["t"],
                            "temperature_2m": [1, None, 4],
                            "weather_code": [9, 3],
                        },
                        {},
                        [],
                    ]
                )
            ],
        },
        "request_id readable hour_count temperature weather_type",
        [
            (0, True, 1, 2.5, "Cloudy"),
            (1, True, None, None, None),
            (2, False, None, None, None),
        ],
    ),
    "weather_event_backfill": Example(
        {
            "weather_hourly": [
                weather_archive_row(4, temperature_2m=10.0, precipitation=2.0)
            ],
            "weather_events": [
                event(HOUR - 1, metres=0, temperature=nan, precipitation=1.0),
                event(HOUR, metres=0),
                event(0, metres=0, temperature=1.0, precipitation=1.0),
            ],
        },
        "event_time temperature precipitation filled",
        [(at(HOUR - 1), 10.0, 1.0, 1)],
    ),
    "vehicle_dimension_history": Example(
        {
            "vehicle_events": [
                event(0, **CAR),
                event(0, **CAR | {"make": "loses the tie"}),
                event(1, **CAR | {"fuel_type": " Diesel"}),
                event(2, **CAR | {"make": "a"}),
                event(3, **CAR | {"model": None}),
                event(4, **CAR),
            ]
        },
        "version_no make valid_from valid_to events",
        [
            (1, "A", at(0), at(2), 2),
            (2, "a", at(2), at(4), 1),
            (3, "A", at(4), None, 1),
        ],
    ),
    "warehouse_star_load": Example(
        {
            "vehicle_events": [
                event(0, lat_lon="[-0.01,-180]"),
                *[event(10, lat_lon="[90,180]", **CAR)] * 2,
                event(30 * HOUR - 1, lat_lon="[91,0]"),
                event(30 * HOUR),
                event(30 * HOUR, metres=0, **CAR | {"make": "C"}),
                event(5, None, **CAR),
            ]
        },
        "event_time version_no make cell_lat cell_lon hour_start",
        [
            (at(0), None, None, -1, -1800, at(0)),
            (at(10), 1, "A", 900, 1800, at(0)),
            (at(30 * HOUR - 1), 1, "A", None, None, at(29 * HOUR)),
            (at(30 * HOUR), 2, "C", None, None, at(30 * HOUR)),
            (at(30 * HOUR), 2, "C", 0, 10, at(30 * HOUR)),
        ],
    ),
    "camera_dimension": Example(
        {
            "traffic_events": [
                event(s, metres=m, camera_id="c") for s, m in enumerate([10, 30, 9000])
            ]
        },
        "latitude sightings first_seen last_seen",
        [(metres_to_degrees(20), 3, at(0), at(2))],
    ),
    "journey_mart": Example(
        {
            "vehicle_events": [
                event(-1, metres=0, event_id="z"),
                *[event(0, metres=0, event_id=event_id) for event_id in "bab"],
                event(1, event_id="nowhere"),
                event(2, metres=0, event_id="c"),
            ],
            "gps_events": [
                event(0, speed=None),
                event(0, speed=2.0),
                event(2, speed=3.0),
                event(3),
            ],
        },
        "event_id route_seq gps_speed",
        [("z", 0, None), ("a", 0, None), ("b", 1, None), ("c", 2, 3.0)],
    ),
    "trip_mart": Example(
        {
            "vehicle_events": [
                event(s, metres=m) for s, m in ((0, 0), (600, 2000), (1201, 2000))
            ],
            "weather_events": [
                event(s, temperature=t) for s, t in ((7, 4.0), (8, nan), (601, 1.0))
            ],
            "traffic_events": [
                event(s, camera_id="c") for s in (-1, 0, 300, 300, 600, 1201)
            ]
            * 2,
            "emergency_events": [
                incident_report(5, "i"),
                incident_report(5, "i"),
                incident_report(6, "j", incident_type="None"),
            ],
        },
        "start_time end_time distance_km min_temperature camera_sightings incident_reports",
        [(at(0), at(600), 2.0, 4.0, 4, 2), (at(1201), at(1201), 0.0, None, 1, 0)],
    ),
    "device_hour_mart": Example(
        {
            "vehicle_events": [
                *[event(0, speed=10.0)] * 2,
                event(1, speed=inf),
                event(3599, speed=20.0),
            ],
            "weather_events": [event(0, temperature=1.0), event(0, temperature=2.0)],
            "traffic_events": [event(HOUR)],
            "emergency_events": [
                incident_report(1, "i"),
                incident_report(2, "i"),
                incident_report(3, "j", incident_type="None"),
            ],
        },
        "hour_start points avg_speed avg_temperature camera_events incidents",
        [(at(0), 3, 15.0, 1.5, 0, 1), (at(HOUR), 0, None, None, 1, 0)],
    ),
    "warehouse_load": Example(
        {"gps_events": [event(0)] * 3 + [event(1, "other")] + [event(2, None)] * 2},
        "feed rows_read rows_rejected rows_repeated rows_loaded devices",
        [("gps", 6, 2, 2, 2, 2)],
    ),
    "device_erasure": Example(
        {
            "vehicles": VEHICLES,
            "gps_events": [event(0, device_id) for device_id in ("d", "D", None)] * 2,
            "location_history": [history_row(1)],
        },
        "table_name device_id erased rows_before rows_after",
        [
            ("gps_events", "d", False, 2, 2),
            ("gps_events", "D", True, 2, 0),
            ("gps_events", None, False, 2, 2),
            ("location_history", "d", False, 1, 1),
        ],
    ),
    "topic_quarantine": Example(
        {
            "topic_messages": [
                valid_message(
                    0,
                    topic="vehicle_data",
                    location=[90, -180],
                    speed=nan,
                    year=2**31 - 1,
                    x=1,
                ),
                valid_message(1, topic="other") | {"msg_value": b""},
                valid_message(2) | {"msg_value": b""},
                valid_message(3) | {"msg_value": valid_message(3)["msg_value"] + b" x"},
                valid_message(4, deviceId=None, timestamp="never"),
                valid_message(5, timestamp="2023-02-29 00:00:00", speed="x"),
                valid_message(6, topic="vehicle_data", year=2**31),
                valid_message(7, topic="traffic_data", location=[90.1, 0])
                | {"msg_key": None},
                valid_message(8) | {"msg_key": "M8"},
            ]
        },
        "message_id reason",
        [
            (1, "unknown_topic"),
            (2, "empty"),
            (3, "not_object"),
            (4, "missing_field"),
            (5, "bad_time"),
            (6, "bad_number"),
            (7, "bad_location"),
            (8, "bad_key"),
        ],
    ),
    "stream_dedup_events": Example(
        {
            "topic_messages": [
                valid_message(1, id="a"),
                valid_message(2, 0, 10**6, id="a"),
                valid_message(3, 1, id="a"),
            ]
        },
        "event_id event_time",
        [("a", at(0)), ("a", at(1))],
    ),
    "stream_late_arrivals": Example(
        {
            "topic_messages": [
                valid_message(3, 79),
                valid_message(2, 80),
                valid_message(1, 200),
                valid_message(4, 0) | {"shard": 1},
            ]
        },
        "message_id watermark_time seconds_late",
        [(3, at(80), 1)],
    ),
    "stream_area_speed_windows": Example(
        {
            "vehicle_events": [
                event(s, metres=0, speed=v) for s, v in ((299, 0), (300, 250), (1, 251))
            ]
        },
        "window_start events avg_speed",
        [(at(-300), 1, 0.0), (at(0), 2, 125.0), (at(300), 1, 250.0)],
    ),
    "stream_trip_sessions": Example(
        {
            "gps_events": [event(0, speed=250.0), event(600, speed=251.0), event(1201)]
            * 2
        },
        "start_time end_time events avg_speed",
        [(at(0), at(600), 2, 250.0), (at(1201), at(1201), 1, None)],
    ),
    "stream_speeding_alerts": Example(
        {
            "gps_events": [
                *(
                    event(second, speed=51.0)
                    for second in (3300, 3600, 3900, 4201, 4202)
                ),
                event(4203, speed=50.0),
                event(4203, speed=99.0),
            ]
        },
        "start_time alert_time readings",
        [(at(3300), at(3900), 3)],
    ),
    "stream_incident_upsert": Example(
        {
            "emergency_events": [
                incident_report(5, "tied"),
                incident_report(5, "tied", "RESOLVED", description="wins"),
                incident_report(5, "tied", "Resolved", description="larger id"),
                *[
                    incident_report(1, "reopened", "Resolved"),
                    incident_report(2, "reopened"),
                ]
                * 2,
            ]
        },
        "incident_id reports status description",
        [("tied", 3, "resolved", "wins"), ("reopened", 2, "active", None)],
    ),
    "stream_incident_warnings": Example(
        {
            "emergency_events": [
                incident_report(0, "i", "active"),
                incident_report(0, "j", "Resolved"),
            ],
            "vehicle_events": [
                *(event(second, "v", 999) for second in (-1, 0, 600, 601)),
                event(1, "v", 1001),
                event(1, "d", 0),
            ],
        },
        "incident_id event_time metres",
        [("i", at(0), 999.0), ("i", at(600), 999.0)],
    ),
    "stream_weather_enrichment": Example(
        {
            "vehicles": VEHICLES,
            "weather_codes": WEATHER_CODES,
            "weather_hourly": [
                weather_archive_row(
                    DST_END_OFFSET_SECONDS // HOUR + 5,
                    temperature_2m=7.0,
                    weather_code=3,
                )
            ],
            "topic_messages": [
                valid_message(
                    1,
                    DST_END_OFFSET_SECONDS + 2 * HOUR - 1,
                    topic="vehicle_data",
                    location=[0, 1],
                ),
                valid_message(
                    2,
                    DST_END_OFFSET_SECONDS + 2 * HOUR,
                    topic="vehicle_data",
                    location=[0, 1],
                    deviceId="x",
                ),
            ],
        },
        "message_id hour_utc temperature weather_type vehicle_type",
        [
            (1, at(DST_END_OFFSET_SECONDS + 5 * HOUR), 7.0, "Cloudy", "bus"),
            (2, at(DST_END_OFFSET_SECONDS + 7 * HOUR), None, None, "private"),
        ],
    ),
}
EXAMPLES["stream_mart_refresh"] = EXAMPLES["device_hour_mart"]
