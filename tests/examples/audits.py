"""Example test cases for the audit jobs. Corrupted values are synthetic."""

from math import nan, sqrt

from tests.examples import (
    DST_END_OFFSET_SECONDS,
    HOUR,
    Example,
    weather_archive_row,
    history_row,
    event,
    path,
    track_point,
    valid_message,
    stop,
)
from tests.examples.stages import CAR
from tests.support import at

EXAMPLES = {
    "history_validation": Example(
        {
            "location_history": [
                stop(1, 0, 0, latitude=90.0),
                stop(2, 0, 0),
                stop(3, 0, 0, file_id=2),
                history_row(4, device_id=None, span_end=None),
                history_row(5, span_end="2024-02-30T00:00:00Z"),
                history_row(6, 2, 1),
                stop(7, 3, 4, latitude=90.5),
                history_row(8, 5, 6, path_coordinates=" \n"),
                history_row(9, 7, 8, path_coordinates="1,2,0 3,4"),
            ]
        },
        "history_id reason",
        [
            (2, "repeated"),
            (4, "no_device"),
            (5, "bad_time"),
            (6, "reversed"),
            (7, "bad_position"),
            (8, "no_path"),
            (9, "bad_path"),
        ],
    ),
    "reported_distance_audit": Example(
        {
            "location_history": [
                *(
                    path(n, 0, 2000, distance=m)
                    for n, m in enumerate([999, 1001, 3999, 4001, nan])
                ),
                path(5, 0, 100, distance=599),
                path(6, 0, 100, distance=601),
            ]
        },
        "history_id finding",
        [(0, "too_short"), (3, "too_long"), (4, "missing"), (6, "too_long")],
    ),
    "export_revisions": Example(
        {
            "location_history": [
                history_row(1, distance=5.0),
                history_row(2, distance=5.0, file_id=2, activity="changed"),
                history_row(3, distance=5.0, file_id=10**6),
                history_row(4, distance=6.0, file_id=10**7),
            ]
        },
        "replaced_history_id history_id activity_changed distance_changed",
        [(1, 2, True, False), (2, 3, True, False), (3, 4, False, True)],
    ),
    "track_continuity_audit": Example(
        {
            "track_points": [
                track_point(1, 0, 100),
                track_point(2, 10, 20),
                track_point(3, 100, 110),
                track_point(4, 111, 111),
            ]
        },
        "point_id covered_until kind seconds",
        [(2, at(100), "overlap", 90), (4, at(110), "gap", 1)],
    ),
    "event_time_to_utc": Example(
        {
            "topic_messages": [
                valid_message(1, DST_END_OFFSET_SECONDS + HOUR, HOUR - 1),
                valid_message(2, DST_END_OFFSET_SECONDS + HOUR, HOUR),
                valid_message(3),
            ]
        },
        "message_id event_utc ambiguous lag_ms",
        [
            (1, at(DST_END_OFFSET_SECONDS + 5 * HOUR), True, 3_599_000),
            (2, at(DST_END_OFFSET_SECONDS + 6 * HOUR), True, 0),
            (3, at(4 * HOUR), False, 0),
        ],
    ),
    "topic_schema_drift": Example(
        {
            "topic_messages": [
                valid_message(1)
                | {"msg_value": b'{"id":"x","id":NaN,"Speed":{"speed":1}}'}
            ]
        },
        "field_name json_type declared",
        [("id", "number", True), ("Speed", "object", False)],
    ),
    "topic_delivery_audit": Example(
        {
            "topic_messages": [
                valid_message(1, id="a"),
                valid_message(2, 7, id="a"),
                valid_message(5, 9, id=None),
                valid_message(7, 9, id=None),
            ]
        },
        "messages missing_offsets gaps redelivered longest_silence_ms",
        [(4, 3, 2, 1, 7000)],
    ),
    "watermark_loss_curve": Example(
        {
            "topic_messages": [
                valid_message(1, 1000),
                valid_message(2, 880),
                valid_message(3, 879),
            ]
        },
        "delay_seconds late",
        [
            (0, 2),
            (30, 2),
            (120, 1),
            (600, 0),
            (1800, 0),
            (3600, 0),
            (21600, 0),
            (86400, 0),
        ],
    ),
    "device_punctuality": Example(
        {
            "topic_messages": [
                valid_message(n, 0, lag, deviceId=device)
                for device, lag, count in (
                    ("a", -121, 6),
                    ("b", 121, 6),
                    ("c", 120, 6),
                    ("d", 121, 5),
                )
                for n in range(count)
            ]
        },
        "device_id finding",
        [("a", "ahead"), ("b", "behind"), ("c", None), ("d", None)],
    ),
    "register_audit": Example(
        {
            "vehicles": [
                {"device_id": device, **CAR} for device in ("same", "changed", "quiet")
            ],
            "vehicle_events": [
                event(0, "same", **CAR | {"make": "old"}),
                event(1, "same", **CAR | {"fuel_type": "DIESEL "}),
                event(0, "changed", **CAR | {"model_year": 2021}),
                event(0, "new"),
            ],
        },
        "device_id finding",
        [("changed", "other_car"), ("quiet", "silent"), ("new", "unregistered")],
    ),
    "shared_device_ids": Example(
        {
            "vehicle_events": [
                *(event(70 * n, "two units", n % 2 * 50_000 + n) for n in range(9)),
                *(event(10**5 + 70 * n, "two units", 0) for n in range(500)),
                *(event(70 * n, "too briefly", n % 2 * 50_000) for n in range(8)),
                *(event(n, "many units", n * 50_000) for n in range(9)),
                *(
                    event(30 * n, "lone jumps", (n % 4 == 1) * 50_000)
                    for n in range(200)
                ),
            ]
        },
        "device_id switches is_shared",
        [
            ("two units", 6, True),
            ("too briefly", 5, False),
            ("many units", 6, True),
            ("lone jumps", 0, False),
        ],
    ),
    "feed_completeness": Example(
        {
            "vehicle_events": [event(0), event(0), event(1)],
            "gps_events": [event(0), event(2), event(3, event_id=None)],
            **dict.fromkeys(
                ["traffic_events", "weather_events", "emergency_events"], [event(0)]
            ),
        },
        "moments complete_moments missing_vehicle missing_gps missing_traffic",
        [(3, 1, 1, 1, 2)],
    ),
    "position_jumps": Example(
        {
            "vehicle_events": [
                event(36 * n, metres=m)
                for n, m in enumerate([0, 2510, 0, 2490, 0, 9e6])
            ]
        },
        "event_time speed_in speed_out",
        [(at(36), 251.0, 251.0)],
    ),
    "speed_sensor_agreement": Example(
        {
            "vehicle_events": [
                event(s, speed=v, direction="N") for s, v in ((0, -1), (0, 0), (1, 250))
            ],
            "gps_events": [
                event(0, speed=3.0, direction="n"),
                event(1, speed=249.0, direction="S"),
            ],
        },
        "pairs mean_bias rms_diff correlation direction_mismatches",
        [(2, 1.0, sqrt(5), 1.0, 1)],
    ),
    "snapshot_audit": Example(
        {
            "traffic_events": [
                event(0, camera_id="c", snapshot=text)
                for text in (None, "", "QQ==", "QQ==", "QUJD", "QUJ", "Q===", "QU-D")
            ]
        },
        "events missing corrupt decoded_bytes distinct_pictures max_repeats",
        [(8, 2, 3, 5, 2, 2)],
    ),
    "camera_detection_rate": Example(
        {
            "traffic_events": [
                event(45, "waits", 0, camera_id="c"),
                event(5, "back", 0, camera_id="c"),
            ],
            "vehicle_events": [
                *(event(10 * n, "waits", 0) for n in range(10)),
                *(
                    event(5 * n, "back", metres)
                    for n, metres in enumerate([51, 49, 51, 49])
                ),
            ],
        },
        "passes detected",
        [(3, 2)],
    ),
    "weather_coverage_gaps": Example(
        {
            "weather_hourly": [weather_archive_row(2)],
            "track_points": [
                track_point(1, 0, HOUR - 1),
                track_point(2, HOUR, 3 * HOUR),
                track_point(3, 5 * HOUR, 0, span_end="9999-01-01 00:00:00-05:00"),
            ],
        },
        "first_hour hours points",
        [(at(0), 2, 2), (at(3 * HOUR), 1, 1), (at(5 * HOUR), 2_912_508 * 24 + 1, 1)],
    ),
    "weather_gap_fill": Example(
        {
            "weather_hourly": [
                weather_archive_row(0, temperature_2m=0.0, weather_code=3),
                weather_archive_row(2, temperature_2m=nan),
                weather_archive_row(3, temperature_2m=6.0, weather_code=5),
                weather_archive_row(4),
            ]
        },
        "hour_utc temperature_2m weather_code row_added",
        [
            (at(0), 0.0, 3, False),
            (at(HOUR), 2.0, 3, True),
            (at(2 * HOUR), 4.0, 3, False),
            (at(3 * HOUR), 6.0, 5, False),
            (at(4 * HOUR), None, 5, False),
        ],
    ),
    "weather_reading_agreement": Example(
        {
            "weather_hourly": [weather_archive_row(4, temperature_2m=10.0)],
            "weather_events": [
                event(s, metres=0, temperature=t)
                for s, t in ((0, 13), (3599, 9), (3600, 0), (1, nan))
            ],
        },
        "readings compared mean_bias rms_diff",
        [(3, 2, 1.0, sqrt(5))],
    ),
}
