"""The dashboard's star schema: vehicle reading facts with vehicle, area and hour dimensions.

Each surrogate key is derived only from its dimension member, so keys are stable across loads.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    floor,
    lit,
    shiftrightunsigned,
    when,
    xxhash64,
)

from waylake.functions import clock, geo
from waylake.functions.columns import all_not_null, with_columns_computed_once
from waylake.operators.ranges import union_by_name
from waylake.operators.salting import lookup_join, salted_join
from waylake.operators.series import Series, with_preceding_aggregate
from waylake.plans.dimensions import build_vehicle_versions
from waylake.records import events
from waylake.records.events import (
    IDENTITY_COLUMNS,
    DEVICE_TIME_KEY,
    TIMELINE_SLICE_SECONDS,
)
from waylake.session import run_concurrently
from waylake.sources.catalog import Database

FACT_TABLE = "fact_readings"
DIMENSION_KEYS = {
    "dim_vehicle": "vehicle_key",
    "dim_area": "area_key",
    "dim_hour": "hour_key",
}
UNKNOWN_KEY = -1

# An area key encodes the grid row and column, counted from the south pole and the date line.
_FIRST_ROW = -90 * geo.AREA_GRID
_FIRST_COLUMN = -180 * geo.AREA_GRID
_KEYS_PER_ROW = 10_000


def load(vehicle_events: DataFrame, database: Database) -> None:
    """Overwrite the fact table and the three dimensions, then check referential integrity."""
    versions = build_vehicle_versions(vehicle_events).select(
        _vehicle_key().alias("vehicle_key"), "*"
    )
    vehicles = database.save(
        "dim_vehicle", _with_unknown_member(versions, "vehicle_key")
    )
    facts = database.save(
        FACT_TABLE,
        _build_facts(vehicle_events, vehicles.filter(all_not_null("device_id"))),
    )

    area_key = col("area_key")
    cell_indices = [
        floor(area_key / _KEYS_PER_ROW) + _FIRST_ROW,
        area_key % _KEYS_PER_ROW + _FIRST_COLUMN,
    ]
    areas = facts.filter(area_key != UNKNOWN_KEY).select(area_key).distinct()
    areas = areas.withColumns(
        {name: value.cast("int") for name, value in zip(geo.CELL_KEYS, cell_indices)}
    )
    hours = facts.select("hour_key").distinct()
    hours = hours.withColumn("hour_start", clock.slot_start("hour_key", clock.HOUR))
    run_concurrently(
        database.spark,
        partial(database.save, "dim_area", _with_unknown_member(areas, "area_key")),
        partial(database.save, "dim_hour", hours),
    )
    check_referential_integrity(database)


def check_referential_integrity(database: Database) -> None:
    """Raise unless every foreign key in the stored fact table matches exactly one dimension row."""

    def select_keys(table: str, key: str) -> DataFrame:
        columns = lit(key), key, lit(table != FACT_TABLE)
        return database.table(table).select(*columns).toDF("name", "key", "is_member")

    keys = union_by_name(
        select_keys(table, key)
        for name, key in DIMENSION_KEYS.items()
        for table in (name, FACT_TABLE)
    )
    key_counts = keys.groupBy("name", "key").agg(
        count_if("is_member").alias("members"),
        count_if(~col("is_member")).alias("facts"),
    )
    if violation := key_counts.filter(
        (col("facts") > 0) & (col("members") != 1)
    ).first():
        raise RuntimeError(
            f"The {violation.name} {violation.key} finds {violation.members} members."
        )


def join_facts_to_dimensions(database: Database) -> DataFrame:
    """Join the stored facts to their dimensions, salting hot vehicle, area and hour keys."""
    joined = facts = database.table(FACT_TABLE)
    for name, key in DIMENSION_KEYS.items():
        dimension = database.table(name).drop("device_id")
        key_counts = facts.groupBy(key).count()
        joined = lookup_join(joined, dimension, [key], "event_id", key_counts)
    vehicle_columns = ["vehicle_key", "version_no", "make", "model"]
    area_columns = ["area_key", *geo.CELL_KEYS]
    hour_columns = ["hour_key", "hour_start"]
    return joined.select(
        *IDENTITY_COLUMNS, "speed", *vehicle_columns, *area_columns, *hour_columns
    )


def _vehicle_key() -> Column:
    """Return a non-negative surrogate key for the vehicle version, or null if there is no version."""
    return when(
        all_not_null("valid_from"),
        shiftrightunsigned(xxhash64("device_id", "valid_from"), 1),
    )


def _with_unknown_member(dimension: DataFrame, key: str) -> DataFrame:
    return union_by_name(
        [
            dimension,
            dimension.sparkSession.range(UNKNOWN_KEY, 0, numPartitions=1).toDF(key),
        ]
    )


def _build_facts(vehicle_events: DataFrame, versions: DataFrame) -> DataFrame:
    valid_events = vehicle_events.filter(all_not_null(*IDENTITY_COLUMNS))
    event_counts = valid_events.groupBy(*DEVICE_TIME_KEY).count()
    # A version row has a null count, so it sorts before events with the same timestamp.
    version_starts = versions.select(
        "device_id", col("valid_from").alias("event_time"), "valid_from"
    )
    timeline = Series.in_time(
        ["device_id"], ["event_time", "count"], TIMELINE_SLICE_SECONDS
    )
    combined = union_by_name([event_counts, version_starts])
    active_versions = with_preceding_aggregate(
        combined, timeline, "valid_from", (F.max, "valid_from")
    )
    active_versions = active_versions.filter(all_not_null("count")).select(
        *DEVICE_TIME_KEY, "valid_from"
    )

    position = ("_at.latitude", "_at.longitude")
    row, column = (geo.cell_index(degrees, geo.AREA_GRID) for degrees in position)
    area_key = when(
        geo.is_valid_position(*position),
        (row - _FIRST_ROW) * _KEYS_PER_ROW + column - _FIRST_COLUMN,
    )
    with_position = with_columns_computed_once(
        valid_events, _at=geo.parse_position("lat_lon")
    )
    readings = events.deduplicate_events(
        with_position,
        *DEVICE_TIME_KEY,
        "speed",
        area_key.cast("long").alias("area_key"),
    )
    facts = salted_join(
        readings, active_versions, DEVICE_TIME_KEY, "event_id", counts=event_counts
    ).select(
        *IDENTITY_COLUMNS,
        "speed",
        _vehicle_key().alias("vehicle_key"),
        "area_key",
        clock.slot_number("event_time", clock.HOUR).alias("hour_key"),
    )
    return facts.fillna(UNKNOWN_KEY, ["vehicle_key", "area_key"])
