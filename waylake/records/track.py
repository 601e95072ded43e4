"""Track points: positions valid for an interval given in local time with a UTC offset."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from waylake.functions import clock, geo
from waylake.functions.columns import (
    ColumnOrName,
    all_not_null,
    with_columns_computed_once,
)
from waylake.operators.winners import first_per_key


def with_span(track_points: DataFrame) -> DataFrame:
    """Add each point's begin and end as ``*_local`` and ``*_utc``, null where unparseable."""
    parsed_df = with_columns_computed_once(
        track_points,
        begin_local=clock.parse_offset_wall_clock("span_begin"),
        end_local=clock.parse_offset_wall_clock("span_end"),
    )
    return parsed_df.withColumns(
        {
            f"{bound}_utc": clock.add_seconds(
                f"{bound}_local", -clock.offset_seconds(f"span_{bound}")
            )
            for bound in ("begin", "end")
        }
    )


def _has_valid_times() -> Column:
    return all_not_null("begin_local", "end_local")


def get_valid_points(track_points: DataFrame) -> DataFrame:
    """Return points with valid timestamps and coordinates, including duplicates."""
    return with_span(track_points).filter(_has_valid_times() & geo.is_valid_position())


def get_rejected_points(track_points: DataFrame) -> DataFrame:
    """Return invalid points with their original columns and a rejection ``reason``."""
    reason = when(~_has_valid_times(), "bad_time").when(
        ~geo.is_valid_position(), "bad_position"
    )
    flagged_df = with_span(track_points).select(
        *track_points.columns, reason.alias("reason")
    )
    return flagged_df.filter(all_not_null("reason"))


def has_non_negative_duration() -> Column:
    return col("end_utc") >= col("begin_utc")


def get_journey_points(track_points: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Return one valid point per non-null device ID and interval, excluding negative durations."""
    interval_key = ["device_id", "begin_utc", "end_utc"]
    valid_df = get_valid_points(track_points).filter(
        all_not_null("device_id") & has_non_negative_duration()
    )
    projected_df = valid_df.select(*interval_key, "point_id", *columns)
    return first_per_key(projected_df, interval_key, "point_id").drop("point_id")


def weather_span() -> list[Column]:
    """Return a point's weather lookup columns: its grid cell and first and last epoch hour."""
    return [
        *geo.cell_columns(geo.AREA_GRID),
        clock.slot_number("begin_utc", clock.HOUR).alias("first_hour"),
        clock.slot_number("end_utc", clock.HOUR).alias("last_hour"),
    ]
