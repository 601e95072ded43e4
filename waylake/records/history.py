"""Timeline export records. A row with a longitude is a *stop*; any other row is a *path*."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from waylake.functions import clock, geo, paths
from waylake.functions.columns import (
    ColumnOrName,
    all_not_null,
    with_columns_computed_once,
)
from waylake.operators.winners import last_per_key

# Export columns that are not used by any stage of the track pipeline.
UNUSED_COLUMNS = (
    "place_name",
    "address",
    "data0_name",
    "data0_value",
    "data1_name",
    "data2_name",
    "description",
    "altitude",
    "altitude_mode",
    "extrude",
    "tesselate",
)


def is_stop() -> Column:
    return col("longitude").isNotNull()


def with_span(history: DataFrame) -> DataFrame:
    """Parse the span into ``begin_utc`` and ``end_utc``; unparseable values become null."""
    return with_columns_computed_once(
        history,
        begin_utc=clock.parse_utc("span_begin"),
        end_utc=clock.parse_utc("span_end"),
    )


def filter_positive_duration(history: DataFrame) -> DataFrame:
    """Keep rows with valid times and a positive duration, adding their span and ``seconds``."""
    valid_df = with_span(history).filter(col("end_utc") > col("begin_utc"))
    return valid_df.withColumn("seconds", clock.seconds_between("begin_utc", "end_utc"))


def parse_valid_paths(history: DataFrame) -> DataFrame:
    """Return well-formed, in-range paths, replacing coordinate text with unrounded ``points``."""
    parsed_df = with_columns_computed_once(
        history.filter(~is_stop()), points=paths.parse_points("path_coordinates")
    )
    return parsed_df.drop("path_coordinates").filter(paths.is_drawable("points"))


def get_latest_versions(df: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Return the last exported row per device and begin time, which supersedes earlier ones."""
    keyed_df = df.filter(all_not_null("device_id"))
    projected_df = keyed_df.select("device_id", "begin_utc", "history_id", *columns)
    return last_per_key(projected_df, ["device_id", "begin_utc"], "history_id")


def get_named_stops(history: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Return the latest version of each valid stop, if it has a place name and an address."""
    stops = filter_positive_duration(history.filter(geo.is_valid_position()))
    latest_stops = get_latest_versions(stops, "place_name", "address", *columns)
    return latest_stops.filter(all_not_null("place_name", "address"))
