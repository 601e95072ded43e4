"""Parsing, time zone conversion and arithmetic for ``timestamp_ntz`` values.

Instants are stored in UTC and event times in local wall-clock time. Built-ins such as
``date_trunc``, ``date_format`` and ``unix_micros`` convert these values through the session time
zone, which shifts them around DST transitions. The functions here avoid that conversion.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    concat,
    concat_ws,
    convert_timezone,
    floor,
    hour,
    lit,
    lpad,
    overlay,
    pmod,
    substring,
    timestamp_add,
    timestamp_seconds,
    unix_micros,
    weekday,
    when,
)

from waylake.functions.columns import ColumnOrName, column

LOCAL_ZONE = "America/New_York"

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000

_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME = r"\d\d:\d\d:\d\d"
_OFFSET = r"[+-](?:0\d|1[0-8]):[0-5]\d"
_WALL_CLOCK_LENGTH = len("2024-10-28 09:05:11")
_DAYS_FROM_YEAR_1_TO_1970 = 719_162


def timestamp_literal(text: str) -> Column:
    """Build a timestamp literal from text like ``"2024-10-31"`` or ``"2024-10-31 06:00:00"``."""
    return lit(text).cast("timestamp_ntz")


def _epoch() -> Column:
    return timestamp_literal("1970-01-01")


def _parse(text: ColumnOrName, pattern: str) -> Column:
    # try_cast returns null for invalid dates and times, and ignores any time zone suffix.
    return when(
        column(text).rlike(rf"\A{pattern}\z"), column(text).try_cast("timestamp_ntz")
    )


def parse_utc(text: ColumnOrName) -> Column:
    """Read ``2024-10-28T13:05:11.482Z`` (fraction optional); anything else is null."""
    return _parse(text, rf"{_DATE}T{_TIME}(?:\.\d+)?Z")


def parse_wall_clock(text: ColumnOrName) -> Column:
    """Read ``2024-10-28 09:05:11``; anything else is null."""
    return _parse(text, f"{_DATE} {_TIME}")


def parse_minute(text: ColumnOrName) -> Column:
    """Parse text like ``2024-10-28T09:00``, or return null."""
    return _parse(text, rf"{_DATE}T\d\d:\d\d")


def parse_offset_wall_clock(text: ColumnOrName) -> Column:
    """The wall clock of ``2024-10-28 09:05:11-04:00`` as written; anything else is null."""
    return _parse(text, f"{_DATE} {_TIME}{_OFFSET}")


def offset_seconds(text: ColumnOrName) -> Column:
    """The offset from UTC at the end of ``2024-10-28 09:05:11-04:00``."""
    hours = substring(text, -5, 2).try_cast("int")
    minutes = substring(text, -2, 2).try_cast("int")
    sign = when(substring(text, -6, 1) == "-", -1).otherwise(1)
    return sign * (hours * HOUR + minutes * MINUTE)


def format_wall_clock(timestamp: ColumnOrName) -> Column:
    """Write ``2024-10-28 09:05:11``."""
    return substring(column(timestamp).cast("string"), 1, _WALL_CLOCK_LENGTH)


def format_with_offset(local: ColumnOrName, utc: ColumnOrName) -> Column:
    """Write a wall clock with its offset from ``utc``: ``2024-10-28 09:05:11-04:00``."""
    offset = whole_seconds_between(utc, local)
    hours = floor(F.abs(offset) / HOUR)
    minutes = floor(F.abs(offset) % HOUR / MINUTE)
    return concat(
        format_wall_clock(local),
        when(offset < 0, "-").otherwise("+"),
        concat_ws(
            ":", *[lpad(part.cast("string"), 2, "0") for part in (hours, minutes)]
        ),
    )


def to_local(utc: ColumnOrName) -> Column:
    """Convert a UTC timestamp to local time."""
    return convert_timezone(lit("UTC"), lit(LOCAL_ZONE), utc)


def to_utc(local: ColumnOrName) -> Column:
    """Convert local time to UTC, using the pre-transition offset in a DST overlap or gap."""
    return convert_timezone(lit(LOCAL_ZONE), lit("UTC"), local)


def later_ambiguous_instant(local: ColumnOrName) -> Column:
    """Return the later UTC instant of an ambiguous local time, or null if it is not ambiguous."""
    utc_with_next_offset = add_seconds(to_utc(add_seconds(local, DAY)), -DAY)
    is_ambiguous = (utc_with_next_offset > to_utc(local)) & (
        to_local(utc_with_next_offset) == column(local)
    )
    return when(is_ambiguous, utc_with_next_offset)


def resolve_utc_by_receipt_time(
    local: ColumnOrName, received_utc: ColumnOrName
) -> Column:
    """Convert to UTC; if ambiguous, use the later instant unless it is after ``received_utc``."""
    later_utc = later_ambiguous_instant(local)
    return when(later_utc <= column(received_utc), later_utc).otherwise(to_utc(local))


def add_seconds(timestamp: ColumnOrName, seconds: Column | int) -> Column:
    return timestamp_add("SECOND", lit(seconds), timestamp)


def _exact_seconds(start: ColumnOrName, end: ColumnOrName) -> Column:
    return (column(end) - column(start)).cast("decimal(18,6)")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from ``start`` to ``end`` as a double, including the fraction."""
    return _exact_seconds(start, end).cast("double")


def whole_seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from ``start`` to ``end``, truncated to a bigint."""
    return (column(end) - column(start)).cast("long")


def millis_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the milliseconds from ``start`` to ``end``, rounded toward negative infinity."""
    return floor(_exact_seconds(start, end) * 1000).cast("long")


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return (_exact_seconds(start, end) * MICROS_PER_SECOND).cast("long")


def epoch_micros(timestamp: ColumnOrName) -> Column:
    return micros_between(_epoch(), timestamp)


def epoch_seconds(timestamp: ColumnOrName) -> Column:
    """Return floored epoch seconds. Counting from year 1 makes pre-1970 values round down too."""
    return (
        whole_seconds_between(timestamp_literal("0001-01-01"), timestamp)
        - _DAYS_FROM_YEAR_1_TO_1970 * DAY
    )


def descending_time_key(timestamp: ColumnOrName) -> Column:
    """Return a key that sorts timestamps in descending order, for use inside a struct."""
    return _epoch() - column(timestamp)


def utc_ntz_to_timestamp(utc: ColumnOrName) -> Column:
    """Convert UTC ``timestamp_ntz`` to ``timestamp`` for watermarking, floored to the second."""
    return timestamp_seconds(epoch_seconds(utc))


def timestamp_to_utc_ntz(instant: ColumnOrName) -> Column:
    """Convert a Spark ``timestamp`` to a UTC ``timestamp_ntz``."""
    return timestamp_add("MICROSECOND", unix_micros(instant), _epoch())


def slot_number(timestamp: ColumnOrName, slot_seconds: int) -> Column:
    """Return the index of the time bucket containing ``timestamp``, counted from the epoch."""
    return floor(epoch_seconds(timestamp) / slot_seconds)


def slot_start(slot_index: ColumnOrName, slot_seconds: int) -> Column:
    return add_seconds(_epoch(), column(slot_index) * slot_seconds)


def hour_start(timestamp: ColumnOrName) -> Column:
    return slot_start(slot_number(timestamp, HOUR), HOUR)


def is_weekend(timestamp: ColumnOrName) -> Column:
    return weekday(timestamp) >= 5


def is_night(timestamp: ColumnOrName) -> Column:
    """Return true from 22:00 (inclusive) to 05:00 (exclusive)."""
    return ~hour(timestamp).between(5, 21)


def with_time_of_day(timestamp: ColumnOrName, time_of_day: str) -> Column:
    """Replace the ``HH:mm:ss`` of a timestamp, keeping its date and fractional seconds."""
    validated_time = datetime.strptime(time_of_day, "%H:%M:%S").time().isoformat()
    text = overlay(
        column(timestamp).cast("string"), lit(validated_time), len("2024-10-28 ") + 1
    )
    return text.cast("timestamp_ntz")


def _floor_div(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend - pmod(dividend, divisor), divisor)


def equal_split_boundary(
    start_micros: Column, duration_micros: Column, index: Column, num_parts: Column
) -> Column:
    """Return boundary ``index`` of an interval split into ``num_parts`` equal parts.

    The result is rounded half-to-even to the second. The arithmetic is exact, and dividing the
    duration before multiplying avoids overflow. The sub-microsecond remainder distinguishes exact
    ties from near ties.
    """
    micros_per_second = lit(MICROS_PER_SECOND)
    scaled_remainder = pmod(duration_micros, num_parts) * index
    micros = (
        start_micros
        + _floor_div(duration_micros, num_parts) * index
        + _floor_div(scaled_remainder, num_parts)
    )
    seconds = _floor_div(micros, micros_per_second)
    fraction = pmod(micros, micros_per_second)
    half_rounds_up = (scaled_remainder % num_parts != 0) | (seconds % 2 != 0)
    rounds_up = fraction + half_rounds_up.cast("int") > MICROS_PER_SECOND // 2
    return add_seconds(_epoch(), seconds + rounds_up.cast("int"))
