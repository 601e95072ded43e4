"""Split traffic events into lightweight sightings and a deduplicated picture store.

A snapshot can be hundreds of times the size of the rest of its event. Base64 decoding shrinks it by
a quarter, duplicates from a frozen camera take no storage, and sighting loads never shuffle it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import sha2, unbase64, when

from waylake.functions import pictures
from waylake.functions.columns import all_not_null
from waylake.records.events import DEVICE_TIME_KEY, deduplicate_events
from waylake.session import run_concurrently
from waylake.sources.tables import append_missing, write_folder


def _picture_id() -> Column:
    return sha2(unbase64("snapshot"), 256)


def build_sightings(traffic_events: DataFrame) -> DataFrame:
    """Deduplicate events and add ``picture_id``, which is null unless the snapshot is valid base64."""
    picture_id = when(pictures.is_valid_base64("snapshot"), _picture_id()).alias(
        "picture_id"
    )
    return deduplicate_events(
        traffic_events, *DEVICE_TIME_KEY, "camera_id", "lat_lon", picture_id
    )


def extract_distinct_pictures(traffic_events: DataFrame) -> DataFrame:
    """Return each distinct decoded ``picture``, keyed by the SHA-256 of its bytes."""
    valid_events = traffic_events.filter(
        all_not_null("event_id") & pictures.is_valid_base64("snapshot")
    )
    picture = unbase64("snapshot").alias("picture")
    return valid_events.select(_picture_id().alias("picture_id"), picture).distinct()


def store_snapshots(traffic_events: DataFrame, root: str) -> DataFrame:
    """Append new pictures to ``<root>/pictures``, and write and return ``<root>/sightings``."""
    sightings, _ = run_concurrently(
        traffic_events.sparkSession,
        lambda: write_folder(build_sightings(traffic_events), f"{root}/sightings"),
        lambda: append_missing(
            extract_distinct_pictures(traffic_events),
            f"{root}/pictures",
            ["picture_id"],
        ),
    )
    return sightings
