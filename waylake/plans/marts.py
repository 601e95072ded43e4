"""Data marts for the dashboard. Each builder takes the five feeds' events, keyed by feed name."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    lag,
    lit,
    min_by,
    row_number,
    sequence,
    struct,
    try_divide,
    when,
)

from waylake.functions import clock
from waylake.functions.columns import all_not_null
from waylake.functions.measures import finite, plausible_speed
from waylake.operators.ranges import union_by_name
from waylake.operators.salting import hot_key_counts, salted_join
from waylake.operators.series import Series, collapse_runs, with_row_number
from waylake.records import events
from waylake.records.events import (
    IDENTITY_COLUMNS,
    DEVICE_TIME_KEY,
    POSITION_COLUMNS,
    event_date,
)
from waylake.session import checkpoint

# A device that exceeds this event count on any day is skewed, and its days are split across tasks.
# If there are too many skewed devices to list, all devices are treated as skewed.
MAX_EVENTS_PER_DAY = 50_000
MAX_LISTED_DEVICES = 1000
_DEVICE_DAY_KEYS = ["device_id", "event_date"]

# Columns the journey mart takes from each non-vehicle feed, as {mart column: source column}.
_READING_COLUMNS = {
    "gps": {"gps_speed": "speed", "vehicle_type": "vehicle_type"},
    "traffic": {"camera_id": "camera_id"},
    "weather": {
        "temperature": "temperature",
        "precipitation": "precipitation",
        "wind_speed": "wind_speed",
        "humidity": "humidity",
        "weather_type": "weather_type",
        "air_quality_index": "air_quality_index",
    },
    "emergency": {"incident_type": "incident_type", "incident_status": "status"},
}


def journey_mart(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Number the located vehicle events in route order and enrich them from the other feeds.

    Each other feed contributes only its lowest-id event per device and timestamp, so enrichment
    preserves the row count. A typical device-day is small and needs one shuffle. Days that are too
    large for one task are partitioned further.
    """
    dated_feeds = {
        name: df.filter(all_not_null(*IDENTITY_COLUMNS)).select("*", event_date())
        for name, df in feeds.items()
    }
    counts = (
        union_by_name(df.select(*_DEVICE_DAY_KEYS) for df in dated_feeds.values())
        .groupBy(*_DEVICE_DAY_KEYS)
        .count()
    )
    skewed_devices = (
        counts.filter(col("count") > MAX_EVENTS_PER_DAY).select("device_id").distinct()
    )
    skewed_ids = [row.device_id for row in skewed_devices.take(MAX_LISTED_DEVICES + 1)]

    def filter_feeds(condition: Column) -> dict[str, DataFrame]:
        return {name: df.filter(condition) for name, df in dated_feeds.items()}

    if not skewed_ids:
        mart = _journeys_by_day(dated_feeds)
    elif len(skewed_ids) > MAX_LISTED_DEVICES:
        mart = _journeys_in_ranges(dated_feeds)
    else:
        is_skewed = col("device_id").isin(skewed_ids)
        mart = union_by_name(
            [
                _journeys_by_day(filter_feeds(~is_skewed)),
                _journeys_in_ranges(filter_feeds(is_skewed)),
            ]
        )
    reading_columns = [
        name for readings in _READING_COLUMNS.values() for name in readings
    ]
    return mart.select(
        *IDENTITY_COLUMNS, "route_seq", *POSITION_COLUMNS, "speed", *reading_columns
    )


def _alias_reading_columns(feed: str) -> list[Column]:
    return [col(source).alias(name) for name, source in _READING_COLUMNS[feed].items()]


def _journeys_by_day(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Union all feeds, sort once, copy the readings onto the vehicle rows and drop other rows."""
    route = events.get_located_events(feeds["vehicle"]).select(
        *IDENTITY_COLUMNS, "event_date", *POSITION_COLUMNS, "speed"
    )
    other_feeds = [
        feeds[feed].select(
            *DEVICE_TIME_KEY,
            "event_date",
            struct("event_id", *_alias_reading_columns(feed)).alias(feed),
        )
        for feed in _READING_COLUMNS
    ]
    # Rows from the other feeds have a null event_id here, so they sort first within a timestamp.
    route_window = Window.partitionBy(*_DEVICE_DAY_KEYS).orderBy(
        "event_time", "event_id"
    )
    timestamp_window = Window.partitionBy(*_DEVICE_DAY_KEYS, "event_time")
    first_readings = {
        feed: F.min(feed).over(timestamp_window) for feed in _READING_COLUMNS
    }
    return (
        union_by_name([route, *other_feeds])
        .withColumn(
            "is_copy", lag("event_id").over(route_window).eqNullSafe(col("event_id"))
        )
        .withColumns(first_readings)
        .filter(all_not_null("event_id") & ~col("is_copy"))
        .withColumn("route_seq", row_number().over(route_window).cast("long") - 1)
        .withColumns(
            {
                name: col(feed)[name]
                for feed in _READING_COLUMNS
                for name in _READING_COLUMNS[feed]
            }
        )
    )


def _journeys_in_ranges(feeds: Mapping[str, DataFrame]) -> DataFrame:
    located = events.get_located_events(feeds["vehicle"])
    route = events.deduplicate_events(
        located, *DEVICE_TIME_KEY, "event_date", *POSITION_COLUMNS, "speed"
    )
    mart = with_row_number(
        route,
        Series(_DEVICE_DAY_KEYS, ["event_time", "event_id"]),
        "route_seq",
        start=0,
    )
    # A stuck device clock creates a hot join key. Without hot keys, the joins share one shuffle.
    hot_counts = hot_key_counts(feeds["vehicle"], DEVICE_TIME_KEY)
    for feed in _READING_COLUMNS:
        readings = events.deduplicate_by_device_time(
            feeds[feed], *_alias_reading_columns(feed)
        ).drop("event_id")
        if hot_counts is None:
            mart = mart.join(readings, DEVICE_TIME_KEY, "left")
        else:
            mart = salted_join(
                mart, readings, DEVICE_TIME_KEY, "event_id", counts=hot_counts
            )
    return mart


def trip_mart(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per trip with its endpoints, distance, speed and metrics from other feeds.

    A trip is a device's sequence of fixes with no gap longer than ten minutes. Each of the device's
    weather events, sightings and incident reports from the first fix to the last is counted once.
    """

    def time_slot(time_column: str) -> Column:
        return clock.slot_number(time_column, events.MAX_GAP_SECONDS)

    def select_feed_events(
        feed: str, condition: Column, **columns: Column
    ) -> DataFrame:
        aliased = [column.alias(name) for name, column in columns.items()]
        return events.deduplicate_events(
            feeds[feed].filter(all_not_null(*DEVICE_TIME_KEY) & condition),
            *DEVICE_TIME_KEY,
            *aliased,
        )

    weather_columns = {
        "min_temperature": finite("temperature"),
        "max_precipitation": finite("precipitation"),
    }
    observations = union_by_name(
        [
            select_feed_events("weather", lit(True), **weather_columns),
            select_feed_events(
                "traffic", all_not_null("camera_id"), camera_sightings=lit(1)
            ),
            select_feed_events(
                "emergency", events.is_incident(), incident_reports=lit(1)
            ),
        ]
    )
    count_columns = ["camera_sightings", "incident_reports"]
    agg_functions = dict(zip(weather_columns, (F.min, F.max))) | dict.fromkeys(
        count_columns, F.sum
    )
    aggregations = [
        function(name).alias(name) for name, function in agg_functions.items()
    ]

    # A slot is as long as the maximum gap, so it overlaps at most one trip per device and holds at
    # most 600 distinct timestamps.
    trips = checkpoint(_build_trips(feeds["vehicle"]))
    trip_key = ["device_id", "start_time"]
    slots = explode(sequence(time_slot("start_time"), time_slot("end_time"))).alias(
        "slot"
    )
    trip_metrics = (
        observations.groupBy(*DEVICE_TIME_KEY)
        .agg(*aggregations)
        .withColumn("slot", time_slot("event_time"))
        .join(trips.select(*trip_key, "end_time", slots), ["device_id", "slot"])
        .filter(col("event_time").between(col("start_time"), col("end_time")))
        .groupBy(*trip_key)
        .agg(*aggregations)
    )
    return trips.join(trip_metrics, trip_key, "left").fillna(0, count_columns)


def _build_trips(vehicle_events: DataFrame) -> DataFrame:
    def is_same_trip(previous: Column, current: Column) -> Column:
        gap = clock.seconds_between(previous["event_time"], current["event_time"])
        return gap <= events.MAX_GAP_SECONDS

    fixes = events.fixes(vehicle_events, plausible_speed().alias("speed")).drop(
        "event_id"
    )
    aggregations = {
        "speed_sum": (F.sum, "speed"),
        "speeds": (F.sum, all_not_null("speed").cast("long")),
        "max_speed": (F.max, "speed"),
    }
    return collapse_runs(
        fixes, events.device_timeline(), is_same_trip, aggregations, events.travelled_km
    ).select(
        "device_id",
        col("first.event_time").alias("start_time"),
        col("last.event_time").alias("end_time"),
        *[col("first")[axis].alias(f"start_{axis}") for axis in POSITION_COLUMNS],
        *[col("last")[axis].alias(f"end_{axis}") for axis in POSITION_COLUMNS],
        col("rows").alias("fixes"),
        col("steps").alias("distance_km"),
        try_divide("speed_sum", "speeds").alias("avg_speed"),
        "max_speed",
    )


def device_hour_mart(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Aggregate speed, weather, camera and incident metrics per device and hour.

    The feeds are unioned rather than joined, so join fan-out cannot distort the aggregates.
    """
    hour = clock.hour_start("event_time").alias("hour_start")

    def select_readings(feed: str, *columns: str) -> DataFrame:
        readings = [finite(name).alias(name) for name in columns]
        df = events.deduplicate_events(
            feeds[feed].filter(all_not_null(*DEVICE_TIME_KEY)),
            "device_id",
            hour,
            *readings,
        )
        return df.drop("event_id").withColumn("feed", lit(feed))

    incident_id = when(events.is_incident(), col("incident_id")).alias("incident_id")
    reports = (
        feeds["emergency"]
        .filter(all_not_null(*IDENTITY_COLUMNS))
        .select("device_id", hour, incident_id)
    )
    all_events = union_by_name(
        [
            select_readings("vehicle", "speed"),
            select_readings(
                "weather", "temperature", "precipitation", "air_quality_index"
            ),
            select_readings("traffic"),
            reports.distinct(),
        ]
    )
    return all_events.groupBy("device_id", "hour_start").agg(
        count_if(col("feed") == "vehicle").alias("points"),
        F.min("speed").alias("min_speed"),
        avg("speed").alias("avg_speed"),
        F.max("speed").alias("max_speed"),
        avg("temperature").alias("avg_temperature"),
        avg("precipitation").alias("avg_precipitation"),
        avg("air_quality_index").alias("avg_air_quality"),
        count_if(col("feed") == "traffic").alias("camera_events"),
        count("incident_id").alias("incidents"),
    )


def daily_overview(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Summarise point and event counts, event time range and weather per device and date.

    The feeds must already be deduplicated, as the warehouse tables are.
    """
    all_events = union_by_name(
        df.withColumn("feed", lit(feed)) for feed, df in feeds.items()
    )
    by_weather = all_events.groupBy("device_id", event_date(), "weather_type").agg(
        count_if(col("feed") == "vehicle").alias("points"),
        count("*").alias("events"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
        F.sum(finite("temperature")).alias("degrees"),
        count(finite("temperature")).alias("readings"),
    )
    weather_sort_key = when(
        all_not_null("weather_type"), struct(-col("events"), "weather_type")
    )
    return by_weather.groupBy("device_id", "event_date").agg(
        F.sum("points").alias("points"),
        F.sum("events").alias("events"),
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        try_divide(F.sum("degrees"), F.sum("readings")).alias("avg_temperature"),
        min_by("weather_type", weather_sort_key).alias("top_weather"),
    )
