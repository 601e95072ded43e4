"""Serialisation of events to and from JSON messages."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, floor, struct, try_validate_utf8, when

from waylake.feeds import Feed, Field, FieldType
from waylake.functions import clock, json_text, measures
from waylake.functions.columns import with_columns_computed_once
from waylake.operators.series import Series

SHARD_KEY = ["topic", "shard"]
OFFSETS_PER_SLICE = 100_000

# How far an event may lag the latest event time before a stream treats it as late.
WATERMARK_SECONDS = 2 * clock.MINUTE


def shard_order(tie_breaker: str) -> Series:
    """Return a series keyed by topic and shard and ordered by offset."""
    slice_by = floor(col("shard_offset") / OFFSETS_PER_SLICE)
    return Series(SHARD_KEY, ["shard_offset", tie_breaker], slice_by)


def message_text() -> Column:
    """Return ``msg_value`` as a string, or null if it is not valid UTF-8."""
    return try_validate_utf8(col("msg_value").cast("string"))


def _stored_value(field: Field, value: Column, *parent_path: str) -> Column:
    path = (*parent_path, field.json_name)
    if field.kind is FieldType.OBJECT:
        nested_columns = [
            _stored_value(m, value[m.json_name], *path).alias(m.column)
            for m in field.members
        ]
        return when(value.isNotNull(), struct(*nested_columns))
    if field.kind is FieldType.WALL_CLOCK:
        return clock.parse_wall_clock(value)
    if field.kind is FieldType.NUMBER:
        # Spark parses quoted "NaN" and "Infinity" as numbers; accept only the unquoted literals.
        is_non_finite = value.isNotNull() & measures.finite(value).isNull()
        unquoted_number = json_text.extract_unquoted_number(message_text(), *path)
        return when(is_non_finite, unquoted_number).otherwise(value)
    return value


def with_fields(messages: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Add a parsed column for each field and an ``is_object`` flag, without dropping any rows.

    Missing fields, invalid timestamps and wrongly typed numbers become null. All fields are null
    unless the payload is a single JSON object.
    """
    json_types = {field.json_name: field.json_type for field in fields}
    parsed_df = with_columns_computed_once(
        messages, _event=json_text.parse_object(message_text(), json_types)
    )
    event = col("_event")
    values = {
        field.column: _stored_value(field, event[field.json_name]) for field in fields
    }
    return parsed_df.withColumns({**values, "is_object": event.isNotNull()}).drop(
        "_event"
    )


def decode(messages: DataFrame, feed: Feed) -> DataFrame:
    """Deserialise each message into one row with the feed's columns."""
    return with_fields(messages, feed.fields).select(*feed.columns)


def encode(feed: Feed, overrides: Mapping[str, Column]) -> Column:
    """Serialise an event to JSON. ``overrides`` replaces the row's columns of the same names."""

    def to_json_value(field: Field) -> Column:
        value = overrides.get(field.column, col(field.column))
        return (
            clock.format_wall_clock(value)
            if field.kind is FieldType.WALL_CLOCK
            else value
        )

    return json_text.write_object(
        {field.json_name: to_json_value(field) for field in feed.fields},
        numbers=[
            field.json_name for field in feed.fields if field.kind is FieldType.NUMBER
        ],
    )
