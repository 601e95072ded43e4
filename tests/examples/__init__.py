"""One small, hand-computed test case per job, covering its boundary values and tie-breaking."""

from dataclasses import dataclass
from datetime import date
from itertools import count

from tests.support import at, make_message
from waylake.functions.geo import METRES_PER_DEGREE

DAY = date(2024, 10, 28)
HOUR = 3600
# Offset to the start of the day on which DST ended, at 06:00 UTC.
DST_END_OFFSET_SECONDS = 6 * 24 * HOUR

_numbers = count(1000)


@dataclass(frozen=True)
class Example:
    """Input ``tables`` and the expected result ``rows`` for the space-separated ``columns``."""

    tables: dict[str, list[dict]]
    columns: str
    rows: list[tuple]


def metres_to_degrees(metres: float) -> float:
    return metres / METRES_PER_DEGREE


def event(
    second: float, device_id: str | None = "d", metres: float | None = None, **columns
):
    """Build a landed event with an auto-incrementing id, optionally ``metres`` north of (0, 1)."""
    location = {} if metres is None else {"lat_lon": f"[{metres_to_degrees(metres)},1]"}
    defaults = {
        "event_id": f"e{next(_numbers)}",
        "device_id": device_id,
        "event_time": at(second),
    }
    return defaults | location | columns


def incident_report(second: float, incident_id: str, status: str = "Active", **columns):
    defaults = {"incident_id": incident_id, "incident_type": "Fire", "status": status}
    return event(second, **{"metres": 0} | defaults | columns)


def track_point(point_id: int, begin: float, end: float, **columns):
    """Build a track point at (0, 1). ``begin`` and ``end`` are UTC times in seconds."""
    begin_text, end_text = (f"{at(second - 4 * HOUR)}-04:00" for second in (begin, end))
    defaults = {
        "point_id": point_id,
        "device_id": "d",
        "latitude": 0.0,
        "longitude": 1.0,
    }
    return defaults | {"span_begin": begin_text, "span_end": end_text} | columns


def history_row(history_id: int, begin: float = 0, end: float = 60, **columns):
    """Build a timeline export row."""
    span = {
        "span_begin": f"{at(begin).isoformat()}Z",
        "span_end": f"{at(end).isoformat()}Z",
    }
    return {"history_id": history_id, "file_id": 1, "device_id": "d"} | span | columns


def stop(history_id: int, begin: float, end: float, **columns):
    place = {"place_name": "p", "address": "a", "latitude": 0.0, "longitude": 1.0}
    return history_row(history_id, begin, end, **place | columns)


def path(history_id: int, *metres: float, **columns):
    """Build a timeline export row with a path along longitude 1 degree east."""
    coordinates = " ".join(
        f"1,{metres_to_degrees(distance):.14f},0" for distance in metres
    )
    return history_row(history_id, path_coordinates=coordinates, **columns)


def weather_archive_row(hour: int, **measures):
    """Build an hourly weather archive row for the grid cell containing (0, 1)."""
    return {"cell_lat": 0, "cell_lon": 10, "hour_utc": at(hour * HOUR)} | measures


def valid_message(
    message_id: int,
    second: float = 0,
    lag: float = 0,
    topic: str = "gps_data",
    **fields,
):
    """Build a valid message with local (DST) timestamp ``second``, arriving ``lag`` seconds later."""
    defaults = {"id": f"m{message_id}", "deviceId": "d", "timestamp": str(at(second))}
    arrival = {"broker_time": at(second + 4 * HOUR + lag)}
    return make_message(message_id, topic, **defaults | fields) | arrival
