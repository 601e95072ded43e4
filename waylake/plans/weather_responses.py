"""Summarise raw weather API responses, or flatten them into the hourly archive.

A response is a JSON object whose ``hourly`` object holds parallel arrays: the local times, five
measures and the weather code.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    arrays_zip,
    col,
    lit,
    posexplode,
    rint,
    to_date,
    transform,
    when,
)

from waylake.functions import clock, geo, json_text, measures
from waylake.functions.columns import all_not_null, with_columns_computed_once
from waylake.functions.json_text import STRING_MARK
from waylake.operators.winners import last_per_key
from waylake.plans.weather import MEASURES, with_weather_type
from waylake.session import run_concurrently
from waylake.sources.tables import SCHEMAS, append_missing
from waylake.sources.versioned import VersionedTable

_VALUE_COLUMNS = [*MEASURES.values(), "weather_code"]
_ARRAY_COLUMNS = ["time", *_VALUE_COLUMNS]
_CELL_HOUR_KEY = [*geo.CELL_KEYS, "hour_utc"]
_LINEAGE_COLUMNS = {
    "fetched_at": "timestamp_ntz",
    "request_id": "bigint",
    "position": "int",
}


def _parse_integer(text: Column) -> Column:
    number = text.try_cast("double")
    return when(number == rint(number), number.try_cast("bigint"))


def _with_arrays(responses: DataFrame) -> DataFrame:
    """Add ``readable``, ``offset_seconds`` and one typed array column per hourly array."""
    # Parse elements as strings and cast them individually: with an array<double> schema, a single
    # element of another type would make Spark null out the whole array.
    hourly_schema = ", ".join(
        f"`{STRING_MARK}{name}`: array<string>" for name in _ARRAY_COLUMNS
    )
    field_types = {"utc_offset_seconds": "string", "hourly": f"struct<{hourly_schema}>"}
    parsed_body = json_text.parse_object(
        json_text.mark_strings(col("body")),
        {STRING_MARK + name: data_type for name, data_type in field_types.items()},
    )
    offset, hourly = (col("_answer")[STRING_MARK + name] for name in field_types)
    parsers = {
        "time": lambda text: clock.parse_minute(json_text.unmark(text)),
        "weather_code": _parse_integer,
        **dict.fromkeys(MEASURES.values(), lambda text: text.try_cast("double")),
    }
    return with_columns_computed_once(responses, _answer=parsed_body).withColumns(
        {
            "readable": hourly.isNotNull(),
            "offset_seconds": offset.try_cast("int"),
            **{
                name: transform(hourly[STRING_MARK + name], parsers[name])
                for name in _ARRAY_COLUMNS
            },
        }
    )


def summarise_responses(responses: DataFrame, weather_codes: DataFrame) -> DataFrame:
    """Return the five mean measures and the most frequent condition for each response.

    Each array is aggregated independently of the others.
    """
    summary = _with_arrays(responses).select(
        "request_id",
        "readable",
        array_size("time").alias("hour_count"),
        *[measures.array_mean(source).alias(name) for name, source in MEASURES.items()],
        measures.array_most_frequent("weather_code").alias("weather_code"),
    )
    enriched = with_weather_type(summary, weather_codes, "request_id")
    return enriched.select(*summary.columns, "weather_type")


def _rejection_reason() -> Column:
    lengths = array(*[array_size(name) for name in _ARRAY_COLUMNS])
    return (
        when(~geo.is_valid_position(), "bad_position")
        .when(~col("readable"), "unreadable")
        .when(~all_not_null("offset_seconds"), "bad_offset")
        .when(~all_not_null(*_ARRAY_COLUMNS), "missing_array")
        .when(array_size(array_distinct(lengths)) > 1, "uneven_arrays")
    )


def get_rejected_responses(responses: DataFrame) -> DataFrame:
    """Return the responses that fail validation, with all original columns and a ``reason``."""
    validated = _with_arrays(responses).select(
        *responses.columns, _rejection_reason().alias("reason")
    )
    return validated.filter(all_not_null("reason"))


def explode_hourly_rows(responses: DataFrame) -> DataFrame:
    """Explode valid responses into one archive row per parseable timestamp, with lineage columns."""
    valid = _with_arrays(responses).filter(_rejection_reason().isNull())
    exploded = valid.select(
        "*", posexplode(arrays_zip(*_ARRAY_COLUMNS)).alias("position", "_hour")
    )
    return exploded.filter(all_not_null("_hour.time")).select(
        *geo.cell_columns(geo.AREA_GRID),
        clock.add_seconds("_hour.time", -col("offset_seconds").cast("long")).alias(
            "hour_utc"
        ),
        *[f"_hour.{name}" for name in _VALUE_COLUMNS],
        *_LINEAGE_COLUMNS,
    )


def open_archive(spark: SparkSession, path: str) -> VersionedTable:
    """Open the archive, partitioned by UTC date. Each row records its source response, if any."""
    lineage_schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _LINEAGE_COLUMNS.items()
    )
    schema = f"{SCHEMAS['weather_hourly']}, {lineage_schema}"
    return VersionedTable(spark, path, schema, to_date("hour_utc"))


def seed_archive(archive: VersionedTable, weather_hourly: DataFrame) -> None:
    """Initialise the archive from existing hourly rows. Do nothing if it already exists."""
    if not archive.exists():
        null_lineage = {
            name: lit(None).cast(data_type)
            for name, data_type in _LINEAGE_COLUMNS.items()
        }
        archive.replace(weather_hourly.withColumns(null_lineage))


def upsert_responses(
    archive: VersionedTable, responses: DataFrame, quarantine_path: str
) -> None:
    """Upsert the most recently fetched values per cell and hour, and quarantine invalid responses."""
    run_concurrently(
        archive.spark,
        lambda: archive.upsert(
            explode_hourly_rows(responses),
            lambda df: last_per_key(df, _CELL_HOUR_KEY, *_LINEAGE_COLUMNS),
        ),
        lambda: append_missing(
            get_rejected_responses(responses), quarantine_path, ["request_id"]
        ),
    )
