"""Small synthetic test tables that consist mostly of edge cases.

The data is skewed, with half of the rows on one device. Time gaps fall on and around every
threshold, series cross midnight and both DST transitions, positions lie on the antimeridian and at
the pole, and strings, messages and API responses are deliberately corrupted in every known way.
"""

import json
import math
import random
from datetime import datetime, timedelta, timezone
from zoneinfo import ZoneInfo

from waylake.feeds import FEEDS

_DEVICES = ["hot", "hot", "hot", "hot", "a", "A", "ä", "", None]
_START_TIMES = [
    datetime(2024, 3, 10, 1, 45),
    datetime(2024, 10, 27, 23, 30),
    datetime(2024, 10, 28, 5, 40),
    datetime(2024, 10, 30, 23, 40),
    datetime(2024, 11, 3, 0, 50),
    datetime(2024, 11, 3, 5, 30),
]
_GAPS = [
    0,
    1,
    29,
    30,
    31,
    60,
    60,
    60,
    90,
    120,
    120,
    299,
    300,
    301,
    600,
    601,
    900,
    1800,
    1801,
]
_BASE_COORDINATES = [
    (36.6, -81.8),
    (36.6, -81.8),
    (0.0, 0.0),
    (-16.5, 180.0),
    (89.999, 20.0),
]
_INVALID_LOCATIONS = [
    None,
    "",
    "no fix",
    "[]",
    "[1.0]",
    "[1,2,3]",
    "[91,0]",
    '["1","2"]',
    "[null,null]",
]
_SPEEDS_BY_PACE = [[0.0, 0.0, 0.99, 1.0], [5.0, 30.5, 50.0], [50.01, 88.0, 250.0]]
_EDGE_CASE_NUMBERS = [None, math.nan, math.inf, -1.0]
_MEASURES = [
    "temperature_2m",
    "relative_humidity_2m",
    "precipitation",
    "wind_speed_10m",
    "wind_direction_10m",
]


class _RandomDataGenerator(random.Random):
    def mostly(self, value, *alternatives, share: float = 0.06):
        return self.choice(alternatives or [None]) if self.random() < share else value

    def near(
        self, position: tuple[float, float], degrees: float
    ) -> tuple[float, float]:
        latitude = min(90.0, position[0] + self.uniform(-degrees, degrees))
        longitude = (position[1] + self.uniform(-degrees, degrees) + 180) % 360 - 180
        return round(latitude, 6), round(longitude, 6)

    def journeys(self, num_journeys: int, num_steps: int):
        """Yield (journey_id, device, begin, end, position, pace) per step; pace varies randomly."""
        for journey_id in range(num_journeys):
            device, time, origin = map(
                self.choice, (_DEVICES, _START_TIMES, _BASE_COORDINATES)
            )
            pace = self.randrange(3)
            for _ in range(num_steps):
                begin = time
                time = time + timedelta(seconds=self.choice(_GAPS))
                pace = self.mostly(pace, 0, 1, 2, share=0.2)
                yield journey_id, device, begin, time, self.near(origin, 0.002), pace


def _generate_landed_events(rng: _RandomDataGenerator) -> dict[str, list[dict]]:
    events_by_table = {feed.table: [] for feed in FEEDS}
    for journey_id, device, _, time, position, pace in rng.journeys(30, 25):
        for feed in FEEDS:
            speed = rng.choice(_SPEEDS_BY_PACE[pace])
            values = {
                "event_id": rng.mostly(f"{rng.getrandbits(48):012x}", share=0.02),
                "device_id": device,
                "event_time": rng.mostly(time, share=0.02),
                "lat_lon": rng.mostly(
                    json.dumps(position),
                    *_INVALID_LOCATIONS,
                    "[85.05,180]",
                    "[1e1,-2E0]",
                ),
                "speed": rng.mostly(speed, *_EDGE_CASE_NUMBERS, 255.0),
                "direction": rng.choice(["North", "north", "East", "", None]),
                "make": rng.mostly(["Avorra", "avorra"][journey_id % 2]),
                "model": rng.mostly("Lume", "Tarn", None),
                "model_year": rng.mostly(2020),
                "fuel_type": rng.mostly(
                    "Petrol", " petrol ", "Diesel", None, share=0.2
                ),
                "vehicle_type": rng.choice(["taxi", "Taxi", None]),
                "camera_id": rng.choice(["c1", "c1", "c2", "C2", None]),
                "snapshot": rng.choice(
                    ["QUJD", "QUJD", "QQ==", "QUI=", "Q===", "QUJ", "QUJ\n", "", None]
                ),
                "temperature": rng.mostly(rng.uniform(-5, 20), *_EDGE_CASE_NUMBERS),
                "precipitation": rng.mostly(
                    rng.choice([0.0, 1.5]), *_EDGE_CASE_NUMBERS, share=0.2
                ),
                "wind_speed": 3.0,
                "wind_direction": 350.0,
                "humidity": 80.0,
                "weather_type": rng.choice(
                    ["Dry", "Dry", "dry", 'Rain, "héavy"', None]
                ),
                "air_quality_index": rng.choice(
                    [0.0, 100.0, 100.5, 500.0, 500.5, 42.0, math.nan]
                ),
                "incident_id": rng.mostly(
                    f"i{journey_id}-{rng.randrange(6)}", "hot", None, share=0.3
                ),
                "incident_type": rng.choice(
                    ["Fire", "Fire", "Police", "None", "none", None]
                ),
                "status": rng.choice(
                    ["Active", "ACTIVE", "Resolved", "resolved", "Active ", None]
                ),
                "description": rng.choice(['Said "stop" \\ 🚧\nthen left', None]),
            }
            row = {name: values[name] for name in feed.columns}
            events_by_table[feed.table] += [row] * rng.choice([0, 1, 1, 1, 1, 1, 2])
    for rows in events_by_table.values():
        rows += [{}, {}] + [rows[3]] * 40
        rng.shuffle(rows)
    return events_by_table


def _corrupt_payload(rng: _RandomDataGenerator, event: dict) -> bytes | None:
    text = json.dumps(event, ensure_ascii=False)
    overrides = [
        {"speed": "fast"},
        {"speed": "12.5"},
        {"speed": "NaN", "humidity": "NaN"},
        {"speed": [1], "temperature": True},
        {"year": 2019.5},
        {"year": 2**31},
        {"year": "2019"},
        {"timestamp": "2024-02-30 10:00:00"},
        {"timestamp": "2024-11-03 24:00:00"},
        {"timestamp": "2024-11-03T01:00:00"},
        {"timestamp": 1730595600},
        {"location": "[1.5,2.5]"},
        {"location": ["1.5", "2.5"]},
        {"deviceId": None, "deviceID": "x"},
        {
            "extra": {"id": "inner", "speed": "x"},
            "flag": False,
            "text": "true",
            "digits": "7",
        },
    ]
    malformed = [
        text[:-1],
        text[:40],
        f"[{text}]",
        text + text,
        f"{text} x",
        f"{text},{text}",
        f"{text}]",
    ]
    edge_cases = [
        "",
        " ",
        "null",
        "7",
        "{}",
        "{'id': 'x'}",
        '{"location": [1 x], "id": "x"}',
        f" {text}\n",
    ]
    payloads = (
        [json.dumps(event | override) for override in overrides]
        + malformed
        + edge_cases
    )
    return rng.choice([None, b'{"id": "\xff"}', *[text.encode() for text in payloads]])


def _random_offset_and_lag(rng: _RandomDataGenerator) -> timedelta:
    return timedelta(
        hours=rng.choice([4, 5]), microseconds=rng.choice([-1500, 0, 70_000_500])
    )


def _generate_messages(
    rng: _RandomDataGenerator, events_by_table: dict[str, list[dict]]
) -> list[dict]:
    messages = []
    for feed in FEEDS:
        for row in events_by_table[feed.table][:220]:
            event = {field.json_name: row.get(field.column) for field in feed.fields}
            time = event["timestamp"] or _START_TIMES[0]
            event["timestamp"] = event["timestamp"] and str(time)
            if feed.name == "vehicle":
                event["id"] = rng.choice([event["id"], f"new-{rng.randrange(60)}"])
            if (event.get("location") or "").startswith("["):
                event["location"] = [
                    coord and round(float(coord), 3)
                    for coord in json.loads(event["location"])
                ]
            payload = json.dumps(event, ensure_ascii=False).encode()
            messages.append(
                {
                    "topic": rng.mostly(feed.topic, "other_data", share=0.02),
                    "shard": rng.choice([0, 0, 0, 1]),
                    "broker_time": time + _random_offset_and_lag(rng),
                    "msg_key": rng.mostly(event["id"], None, "other"),
                    "msg_value": (
                        _corrupt_payload(rng, event) if rng.random() < 0.35 else payload
                    ),
                }
            )
    rng.shuffle(messages)
    offset = 0
    for message_id, message in enumerate(messages):
        offset += rng.choice([1, 1, 1, 2, 2000])
        message.update(message_id=message_id, shard_offset=offset)
    return messages


def _generate_path_text(
    rng: _RandomDataGenerator, position: tuple[float, float]
) -> str | None:
    cells = [
        step for step in range(rng.choice([1, 2, 4, 9, 10, 12])) if rng.random() < 0.9
    ]
    latitude = min(position[0], 89.0)
    triples = [
        f"{position[1] / 2:.2f}5,{latitude + step / 100:.6f},0"
        for step in cells + cells[-1:]
    ]
    text = rng.choice([" ", "\n\t"]).join(triples)
    edge_cases = [
        None,
        " \n",
        text[:-2],
        f"?,1,0 {text}",
        "181,0,0 1,1,0",
        "1,2,0,3,4,0",
        f" {text}\r\n",
    ]
    return rng.mostly(text, *edge_cases, share=0.15)


def _generate_location_history(rng: _RandomDataGenerator) -> list[dict]:
    def format_noisy_timestamp(time: datetime) -> str | None:
        text = time.isoformat() + rng.choice(["Z", "Z", ".5Z", ".500Z", ".250001Z"])
        return rng.mostly(
            text, None, "unknown", "2024-10-32T25:00:00Z", text[:-1], f"{text}\n"
        )

    rows = []
    for journey_id, device, begin, end, position, _ in rng.journeys(40, 10):
        begin, end = rng.mostly((begin, end), (end, begin))
        row = {
            "file_id": journey_id % 27 % 20,
            "device_id": device,
            "distance": rng.mostly(900.0),
        }
        row.update(
            span_begin=format_noisy_timestamp(begin),
            span_end=format_noisy_timestamp(end),
        )
        if rng.random() < 0.5:
            row.update(
                longitude=position[1],
                latitude=rng.mostly(position[0], None, 95.0, math.nan),
            )
            row["activity"] = rng.choice(["Hospital", "hospital ", "Gym", None])
            row.update(
                place_name=rng.choice(["P", "P", "p", "Q", None]),
                address=rng.mostly("1 Road"),
            )
        else:
            row["activity"] = rng.choice(["Driving", "Driving", "Walking", None])
            row["path_coordinates"] = _generate_path_text(rng, position)
        rows += [row] * rng.mostly(1, 2)
    return [row | {"history_id": history_id} for history_id, row in enumerate(rows)]


def _generate_track_points(rng: _RandomDataGenerator) -> list[dict]:
    def format_noisy_timestamp(time: datetime) -> str | None:
        text = str(
            time.replace(tzinfo=timezone.utc).astimezone(ZoneInfo("America/New_York"))
        )
        return rng.mostly(
            text, None, text[:19], "2024-10-32 25:00:00-04:00", share=0.03
        )

    rows = []
    for _, device, begin, end, position, pace in rng.journeys(20, 20):
        end = rng.mostly(
            end, begin - timedelta(minutes=5), begin + timedelta(days=2), share=0.04
        )
        row = {
            "device_id": device,
            "activity": ["Driving", " driving", None][pace],
            "span_begin": format_noisy_timestamp(begin),
            "span_end": format_noisy_timestamp(end),
            "latitude": rng.mostly(position[0], None, 95.0, math.nan, share=0.03),
            "longitude": position[1],
            "vehicle_speed": rng.mostly(31.5, *_EDGE_CASE_NUMBERS),
            "gps_speed": rng.mostly(30.0),
            "direction": rng.mostly("North"),
            "camera_id": rng.choice(["c1", None]),
            "snapshot": rng.choice(["QUJD", None]),
            "air_quality_index": rng.mostly(42.0, *_EDGE_CASE_NUMBERS),
            "incident_type": rng.choice(["Fire", "None", None]),
            "incident_status": "Active",
            "incident_description": rng.choice(
                ['A text with "speed":"NaN" in it 🚧', None]
            ),
        }
        rows += [row] * rng.mostly(1, 2)
    return [row | {"point_id": point_id} for point_id, row in enumerate(rows)]


def _generate_weather_archive(rng: _RandomDataGenerator) -> list[dict]:
    cells = sorted(
        {
            (math.floor(10 * lat), math.floor(10 * lon) - 1)
            for lat, lon in _BASE_COORDINATES
        }
    )
    hours = sorted(
        {
            start.replace(minute=0) + timedelta(hours=n)
            for start in _START_TIMES
            for n in range(30)
        }
    )
    return [
        {
            "cell_lat": lat,
            "cell_lon": lon,
            "hour_utc": hour,
            "weather_code": rng.choice([1, 2, 3, 99, None]),
        }
        | {
            name: rng.mostly(
                rng.choice([0.0, 10.0, 190.0, 350.0]), *_EDGE_CASE_NUMBERS, share=0.2
            )
            for name in _MEASURES
        }
        for lat, lon in cells
        for hour in hours
        if rng.random() < 0.8 and (hour.month > 3 or lat == 366)
    ]


def _generate_responses(rng: _RandomDataGenerator) -> list[dict]:
    rows = []
    for request_id in range(120):
        times = [
            f"2024-11-03T{rng.randrange(6):02d}:00" for _ in range(rng.randrange(5))
        ]
        hourly = {
            "time": [rng.mostly(time, "2024-11-31T00:00", None, 5) for time in times]
        }
        hourly["weather_code"] = [rng.choice([1, 2, 99, None, "2"]) for _ in times]
        for name in _MEASURES:
            hourly[name] = [
                rng.mostly(rng.randrange(40) / 2, None, "7", True, [1], share=0.2)
                for _ in times
            ]
        hourly |= rng.mostly(
            {},
            {"precipitation": [1.0] * 9},
            {"time": None},
            {"weather_code": 3},
            share=0.2,
        )
        response = {
            "utc_offset_seconds": rng.mostly(
                -14400, "-14400", 0.5, None, -18000, share=0.2
            ),
            "hourly": hourly,
        }
        body = json.dumps(response)
        latitude, longitude = rng.near(_BASE_COORDINATES[0], 0.002)
        rows.append(
            {
                "request_id": request_id,
                "fetched_at": datetime(2024, 11, rng.choice([4, 5])),
                "latitude": rng.mostly(latitude, None, 95.0),
                "longitude": longitude,
                "body": rng.mostly(
                    body,
                    None,
                    body[:-1],
                    body + "}",
                    "<html>",
                    '{"hourly": []}',
                    '{"hourly": {}}',
                    share=0.2,
                ),
            }
        )
    return rows


def tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = _RandomDataGenerator(seed)
    events_by_table = _generate_landed_events(rng)
    return events_by_table | {
        "topic_messages": _generate_messages(rng, events_by_table),
        "location_history": _generate_location_history(rng),
        "track_points": _generate_track_points(rng),
        "weather_hourly": _generate_weather_archive(rng),
        "weather_responses": _generate_responses(rng),
        "weather_codes": [
            {"weather_code": code, "list_no": 3 - code // 2, "description": text}
            for code, text in enumerate(["Clear", "dry", 'Rain, "héavy"', "Snow"])
        ],
        "vehicles": [
            {
                "device_id": "hot",
                "make": "Avorra",
                "model_year": 2020,
                "vehicle_type": "taxi",
            },
            {"device_id": "a", "model": "Tarn", "fuel_type": "Diesel"},
        ],
    }
