"""Repair rejected messages and backfill missing weather measures where the fix is unambiguous."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    coalesce,
    col,
    from_json,
    lit,
    posexplode,
    struct,
    when,
)

from waylake.feeds import EVENT_ID, FEEDS
from waylake.functions import clock, geo, json_text
from waylake.functions.columns import all_not_null, with_columns_computed_once
from waylake.functions.measures import finite
from waylake.operators.salting import lookup_join
from waylake.plans.weather import MEASURES
from waylake.records import events
from waylake.records.events import IDENTITY_COLUMNS
from waylake.records.messages import message_text, with_fields
from waylake.records.verdicts import with_rejection_reason


def _declared_field_names() -> Column:
    """Return the JSON field names declared for the row's topic."""
    return coalesce(
        *[
            when(
                col("topic") == feed.topic,
                lit([field.json_name for field in feed.fields]),
            )
            for feed in FEEDS
        ]
    )


def repair_messages(topic_messages: DataFrame) -> DataFrame:
    """Repair messages that fail strict validation, keeping the rejection reason as ``fault``.

    Three repairs are applied: a JSON array is exploded into one message per event, numbered by
    ``part_no``; top-level field names are normalised to their declared case; and the message key is
    set to the event id. Messages that still fail the same validation are dropped.
    """
    rejected = with_rejection_reason(topic_messages).filter(all_not_null("reason"))
    text = message_text()
    parts = when(text.rlike(r"\A\s*\["), from_json(text, "array<string>")).otherwise(
        array(text)
    )
    exploded = rejected.select(
        "message_id",
        "topic",
        col("reason").alias("fault"),
        posexplode(parts).alias("part_no", "part"),
    )
    normalised_json = json_text.normalise_field_names(
        col("part"), _declared_field_names()
    )
    repaired = with_columns_computed_once(exploded, msg_value=normalised_json).drop(
        "part"
    )
    keyed = with_fields(repaired, [EVENT_ID]).select(
        *repaired.columns, col("event_id").alias("msg_key")
    )
    valid_messages = with_rejection_reason(keyed).filter(~all_not_null("reason"))
    return valid_messages.select(
        "message_id",
        "part_no",
        "topic",
        "fault",
        *IDENTITY_COLUMNS,
        "msg_key",
        "msg_value",
    )


def backfill_weather(weather_events: DataFrame, weather_hourly: DataFrame) -> DataFrame:
    """Backfill missing weather measures from the archive, joining on grid cell and hour.

    Events are often published before the archive covers their hour. Only backfilled events are
    returned, with all five measures and the number ``filled``. Existing values take precedence.
    """
    is_complete = array_size(array_compact(array(*map(finite, MEASURES)))) == len(
        MEASURES
    )
    incomplete = events.deduplicate_events(
        events.get_located_events(
            weather_events.filter(all_not_null("event_time") & ~is_complete)
        ),
        "event_time",
        *geo.cell_columns(geo.AREA_GRID),
        clock.hour_start(clock.to_utc("event_time")).alias("hour_utc"),
        *[finite(name).alias(name) for name in MEASURES],
    )
    archived_measures = struct(
        *[finite(source).alias(name) for name, source in MEASURES.items()]
    )
    join_keys = [*geo.CELL_KEYS, "hour_utc"]
    archive = weather_hourly.select(*join_keys, archived_measures.alias("archived"))

    filled_count = sum(
        (~all_not_null(name) & all_not_null(f"archived.{name}")).cast("int")
        for name in MEASURES
    )
    backfilled = lookup_join(incomplete, archive, join_keys, "event_id").select(
        "event_id",
        "event_time",
        *[coalesce(name, f"archived.{name}").alias(name) for name in MEASURES],
        filled_count.alias("filled"),
    )
    return backfilled.filter(col("filled") > 0)
