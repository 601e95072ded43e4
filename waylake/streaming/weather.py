"""Enrich streaming vehicle events with weather from the weather stream or the archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, get, least, struct, when
from pyspark.sql.streaming import DataStreamWriter

from waylake.feeds import DEVICE_ID, EVENT_TIME, LOCATION_NUMBERS
from waylake.functions import clock, geo
from waylake.functions.columns import all_not_null
from waylake.operators.salting import (
    MAX_HOT_KEYS,
    ROWS_PER_SALT,
    lookup_join,
    salted_join,
)
from waylake.plans.events import with_vehicle
from waylake.plans.weather import with_weather_type
from waylake.records.events import (
    IDENTITY_COLUMNS,
    DEVICE_TIME_KEY,
    deduplicate_by_device_time,
)
from waylake.records.messages import with_fields
from waylake.session import run_concurrently
from waylake.sources.tables import empty_dataframe, read_folder
from waylake.streaming.ledger import DeduplicationLedger
from waylake.streaming.runtime import (
    MicroBatch,
    append_batch,
    batch_writer,
    union_streams,
)

_MEASURES = ["temperature", "precipitation"]
_CONDITION_COLUMNS = [*_MEASURES, "weather_type"]
_VEHICLE_COLUMNS = [*IDENTITY_COLUMNS, "lat_lon", "speed"]
_READING_SCHEMA = """
    weather_event_id string, temperature double, precipitation double, weather_type string"""
_PAIR_SCHEMA = f"""
    event_id string, device_id string, event_time timestamp_ntz, lat_lon string, speed double,
    {_READING_SCHEMA}"""


def with_weather_reading(
    vehicles: DataFrame,
    weather: DataFrame,
    how: str,
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Join the first weather event per device and timestamp, salting keys skewed by stuck clocks."""
    deduplicated = deduplicate_by_device_time(
        weather, *_CONDITION_COLUMNS
    ).withColumnRenamed("event_id", "weather_event_id")
    return salted_join(
        vehicles, deduplicated, DEVICE_TIME_KEY, "event_id", how, key_counts
    )


def _count_skewed_keys(vehicles: DataFrame) -> DataFrame:
    """Return the row ``count`` for up to ``MAX_HOT_KEYS`` join keys that need salting.

    The result is collected to the driver because Spark does not reuse a plan over a cached batch,
    so both sides of the join would otherwise recompute the counts.
    """
    hot_keys = (
        vehicles.groupBy(*DEVICE_TIME_KEY).count().filter(col("count") > ROWS_PER_SALT)
    )
    top_keys = hot_keys.orderBy(desc("count"), *DEVICE_TIME_KEY).limit(MAX_HOT_KEYS)
    return vehicles.sparkSession.createDataFrame(top_keys.toArrow(), top_keys.schema)


def pairing_writer(
    vehicle_events: DataFrame, weather_events: DataFrame, root: str
) -> DataStreamWriter:
    """Join vehicle events to weather events by device and timestamp, regardless of arrival order.

    A stream-stream outer join would delay a vehicle event until the watermark passed it and could
    not correct it afterwards. Instead, each event is appended immediately with the weather known so
    far. Late-arriving weather is appended as a correction, so a batch never rewrites older rows.
    """
    vehicles = vehicle_events.filter(all_not_null(*IDENTITY_COLUMNS)).select(
        *_VEHICLE_COLUMNS
    )
    weather = weather_events.filter(all_not_null(*IDENTITY_COLUMNS)).select(
        *IDENTITY_COLUMNS, *_CONDITION_COLUMNS
    )
    weather_ledger = DeduplicationLedger(weather, f"{root}/weather")
    pair_ledger = DeduplicationLedger(
        empty_dataframe(vehicles.sparkSession, _PAIR_SCHEMA), f"{root}/pairs"
    )

    def process_batch(batch: MicroBatch) -> None:
        batch_vehicles = batch.side("vehicles")
        batch_weather = batch.side("weather")
        has_prior_weather = weather_ledger.has_dates_of(batch)
        new_readings = weather_ledger.admit(batch, batch_weather)
        if has_prior_weather:
            known_weather = weather_ledger.before(batch).unionByName(new_readings)
        else:
            # The batch holds all known weather, and duplicates don't change the first event per key.
            # Adding zero normalizes -0.0 to 0.0, matching what the ledger stores.
            known_weather = batch_weather.withColumns(
                {name: col(name) + 0.0 for name in _MEASURES}
            )
        new_pairs = with_weather_reading(
            pair_ledger.unseen(batch, batch_vehicles),
            known_weather,
            "left",
            _count_skewed_keys(batch_vehicles),
        )
        existing_events = pair_ledger.before(batch).select(*IDENTITY_COLUMNS)
        corrections = with_weather_reading(existing_events, new_readings, "inner").drop(
            *DEVICE_TIME_KEY
        )
        run_concurrently(
            batch.rows.sparkSession,
            lambda: pair_ledger.record(batch, new_pairs),
            lambda: append_batch(corrections, f"{root}/corrections", batch),
        )

    combined_stream = union_streams(vehicles=vehicles, weather=weather)
    return batch_writer(combined_stream, f"{root}/checkpoint", process_batch)


def read_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Return each vehicle event with the lowest-ID weather reading, including corrections."""
    candidates = read_folder(
        spark, f"{root}/corrections", f"event_id string, {_READING_SCHEMA}"
    )
    reading = when(
        all_not_null("weather_event_id"),
        struct("weather_event_id", *_CONDITION_COLUMNS),
    )
    corrections = candidates.groupBy("event_id").agg(F.min(reading).alias("correction"))
    return (
        read_folder(spark, f"{root}/pairs", _PAIR_SCHEMA)
        .join(corrections, "event_id", "left")
        .withColumn("best", least(reading, "correction"))
        .select(*_VEHICLE_COLUMNS, "best.*")
    )


def enrichment_writer(
    vehicle_messages: DataFrame,
    weather_hourly: DataFrame,
    weather_codes: DataFrame,
    vehicles: DataFrame,
    root: str,
) -> DataStreamWriter:
    """Enrich messages that have a time and location with archived hourly weather and vehicle type.

    Joining per batch reads only the archive days that the batch needs. The archive and the vehicle
    lookup are broadcast when small; otherwise, skewed grid cells and devices are salted.
    """
    decoded = with_fields(vehicle_messages, [DEVICE_ID, EVENT_TIME, LOCATION_NUMBERS])
    geolocated = decoded.filter(
        all_not_null("event_time") & geo.is_position_array("location")
    ).select(
        "message_id",
        *DEVICE_TIME_KEY,
        *geo.cell_columns(geo.AREA_GRID, get("location", 0), get("location", 1)),
        clock.hour_start(clock.to_utc("event_time")).alias("hour_utc"),
    )
    join_keys = [*geo.CELL_KEYS, "hour_utc"]
    archive = (
        with_weather_type(weather_hourly, weather_codes, struct(*join_keys))
        .withColumnRenamed("temperature_2m", "temperature")
        .select(*join_keys, *_CONDITION_COLUMNS)
    )
    vehicle_lookup = vehicles.select("device_id", "vehicle_type")

    def process_batch(batch: MicroBatch) -> None:
        weather_lookup = archive.filter(batch.reaches("hour_utc"))
        with_weather = lookup_join(batch.rows, weather_lookup, join_keys, "message_id")
        device_counts = batch.rows.groupBy("device_id").count()
        with_vehicle_type = with_vehicle(
            with_weather, vehicle_lookup, "message_id", counts=device_counts
        )
        enriched = with_vehicle_type.select(
            "message_id", "device_id", "hour_utc", *_CONDITION_COLUMNS, "vehicle_type"
        )
        append_batch(enriched, f"{root}/enriched", batch)

    return batch_writer(
        geolocated, f"{root}/checkpoint", process_batch, reach_seconds=clock.DAY
    )


def read_enriched(spark: SparkSession, root: str) -> DataFrame:
    schema = """
        message_id bigint, device_id string, hour_utc timestamp_ntz, temperature double,
        precipitation double, weather_type string, vehicle_type string"""
    return read_folder(spark, f"{root}/enriched", schema)
