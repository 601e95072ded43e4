"""Validation of messages against their topic's schema, reporting the first failed check."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, length, lit, when

from waylake.feeds import (
    EVENT_TIME,
    FEEDS,
    LOCATION,
    LOCATION_NUMBERS,
    Field,
    FieldType,
)
from waylake.functions import geo
from waylake.functions.columns import all_not_null, with_columns_computed_once
from waylake.records.messages import with_fields

_FIELDS = list(dict.fromkeys(field for feed in FEEDS for field in feed.fields))
_NUMERIC = [
    field for field in _FIELDS if field.kind in (FieldType.NUMBER, FieldType.INTEGER)
]


def _as_text_field(field: Field) -> Field:
    """Return a string version of the field, which is null only if the value is missing or null."""
    return Field(field.json_name, f"_sent_{field.column}")


def _topic_has_field(field: Field) -> Column:
    return col("topic").isin([feed.topic for feed in FEEDS if field in feed.fields])


def with_rejection_reason(topic_messages: DataFrame) -> DataFrame:
    """Add the fields of all feeds, and the first failed check as ``reason`` (null if valid)."""
    raw_fields = [LOCATION_NUMBERS, *map(_as_text_field, [EVENT_TIME, *_NUMERIC])]
    decoded_df = with_fields(with_fields(topic_messages, raw_fields), _FIELDS)
    invalid_number_checks = [
        _topic_has_field(field)
        & all_not_null(_as_text_field(field).column)
        & ~all_not_null(field.column)
        for field in _NUMERIC
    ]
    reason = (
        when(~col("topic").isin([feed.topic for feed in FEEDS]), "unknown_topic")
        .when(coalesce(length("msg_value"), lit(0)) == 0, "empty")
        .when(~col("is_object"), "not_object")
        .when(
            ~all_not_null("event_id", "device_id", _as_text_field(EVENT_TIME).column),
            "missing_field",
        )
        .when(~all_not_null("event_time"), "bad_time")
        .when(reduce(or_, invalid_number_checks), "bad_number")
        .when(
            _topic_has_field(LOCATION)
            & ~geo.is_position_array(LOCATION_NUMBERS.column),
            "bad_location",
        )
        .when(~col("msg_key").eqNullSafe(col("event_id")), "bad_key")
    )
    columns = [field.column for field in _FIELDS]
    return with_columns_computed_once(decoded_df, reason=reason).select(
        *topic_messages.columns, *columns, "reason"
    )
