"""The five event feeds: their topics, their JSON fields and the columns they land in."""

from dataclasses import dataclass, replace
from enum import Enum


class FieldType(Enum):
    """A field's type as it is read from JSON, and as it is stored."""

    TEXT = ("string", "string")
    NUMBER = ("double", "double")
    INTEGER = ("int", "int")
    FLAG = ("boolean", "boolean")
    OBJECT = ("struct", "struct")
    WALL_CLOCK = ("string", "timestamp_ntz")
    NUMBERS = ("array<double>", "array<double>")

    def __init__(self, json_type: str, column_type: str):
        self.json_type = json_type
        self.column_type = column_type


@dataclass(frozen=True)
class Field:
    """One field of a message: its exact JSON name and the column that holds it.

    An object lands as a struct of its ``members``.
    """

    json_name: str
    column: str
    kind: FieldType = FieldType.TEXT
    members: tuple["Field", ...] = ()

    @property
    def json_type(self) -> str:
        inner = ", ".join(
            f"`{member.json_name}`: {member.json_type}" for member in self.members
        )
        return (
            f"struct<{inner}>" if self.kind is FieldType.OBJECT else self.kind.json_type
        )

    @property
    def column_type(self) -> str:
        inner = ", ".join(
            f"{member.column}: {member.column_type}" for member in self.members
        )
        return (
            f"struct<{inner}>"
            if self.kind is FieldType.OBJECT
            else self.kind.column_type
        )


@dataclass(frozen=True)
class Feed:
    """One kind of event. Use ``dataclasses.replace`` to put a feed on another topic."""

    name: str
    topic: str
    fields: tuple[Field, ...]

    @property
    def table(self) -> str:
        return f"{self.name}_events"

    @property
    def columns(self) -> list[str]:
        return [field.column for field in self.fields]

    @property
    def schema(self) -> str:
        return ", ".join(f"{field.column} {field.column_type}" for field in self.fields)

    def widened(self, *added: Field) -> "Feed":
        """The feed with further fields. Files landed without them read as null there."""
        return replace(self, fields=(*self.fields, *added))


EVENT_ID = Field("id", "event_id")
DEVICE_ID = Field("deviceId", "device_id")
EVENT_TIME = Field("timestamp", "event_time", FieldType.WALL_CLOCK)
SPEED = Field("speed", "speed", FieldType.NUMBER)
DIRECTION = Field("direction", "direction")

# A location is sent as [latitude, longitude]. It lands as unchecked JSON text; jobs that need the
# numbers straight from a message read it as LOCATION_NUMBERS instead.
LOCATION = Field("location", "lat_lon")
LOCATION_NUMBERS = Field("location", "location", FieldType.NUMBERS)

VEHICLE = Feed(
    "vehicle",
    "vehicle_data",
    (
        EVENT_ID,
        DEVICE_ID,
        EVENT_TIME,
        LOCATION,
        SPEED,
        DIRECTION,
        Field("make", "make"),
        Field("model", "model"),
        Field("year", "model_year", FieldType.INTEGER),
        Field("fuelType", "fuel_type"),
    ),
)
GPS = Feed(
    "gps",
    "gps_data",
    (
        EVENT_ID,
        DEVICE_ID,
        EVENT_TIME,
        SPEED,
        DIRECTION,
        Field("vehicleType", "vehicle_type"),
    ),
)
TRAFFIC = Feed(
    "traffic",
    "traffic_data",
    (
        EVENT_ID,
        DEVICE_ID,
        Field("cameraId", "camera_id"),
        LOCATION,
        EVENT_TIME,
        Field("snapshot", "snapshot"),
    ),
)
WEATHER = Feed(
    "weather",
    "weather_data",
    (
        EVENT_ID,
        DEVICE_ID,
        LOCATION,
        EVENT_TIME,
        Field("temperature", "temperature", FieldType.NUMBER),
        Field("precipitation", "precipitation", FieldType.NUMBER),
        Field("windSpeed", "wind_speed", FieldType.NUMBER),
        Field("windDirection", "wind_direction", FieldType.NUMBER),
        Field("humidity", "humidity", FieldType.NUMBER),
        Field("weatherType", "weather_type"),
        Field("airQualityIndex", "air_quality_index", FieldType.NUMBER),
    ),
)
EMERGENCY = Feed(
    "emergency",
    "emergency_data",
    (
        EVENT_ID,
        DEVICE_ID,
        Field("incidentId", "incident_id"),
        Field("type", "incident_type"),
        EVENT_TIME,
        LOCATION,
        Field("status", "status"),
        Field("description", "description"),
    ),
)

FEEDS = (VEHICLE, GPS, TRAFFIC, WEATHER, EMERGENCY)
LOCATED_FEEDS = tuple(feed for feed in FEEDS if LOCATION in feed.fields)

_BATTERY_FIELDS = (Field("level", "level", FieldType.NUMBER), Field("id", "id"))
# What newer units report about themselves, on any topic.
DEVICE_STATUS = (
    Field("firmware", "firmware"),
    Field("roaming", "roaming", FieldType.FLAG),
    Field("battery", "battery", FieldType.OBJECT, _BATTERY_FIELDS),
)

# What a GPS event says when the register has no vehicle type, and what an emergency event says
# when nothing happened.
DEFAULT_VEHICLE_TYPE = "private"
NO_INCIDENT = "None"
