"""Convert timeline exports of stops and paths into an ordered track of evenly timed points."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    bround,
    col,
    concat_ws,
    lit,
    octet_length,
    posexplode,
    when,
    zeroifnull,
)

from waylake.functions import clock, geo, paths
from waylake.functions.columns import all_not_null
from waylake.operators.series import Series, with_row_number
from waylake.records import history
from waylake.records.track import with_span
from waylake.session import run_concurrently
from waylake.sources.catalog import Database
from waylake.sources.csv_files import read_csv, write_csv
from waylake.sources.tables import with_missing_columns

# An export's first row is a stop that began the previous evening. Its start is set to this UTC time.
OPENING_TIME = "14:30:00"
COORDINATE_DECIMALS = 6

# An export covers one device-day, typically a few kilobytes. Exports above this size are split
# across tasks. If there are too many oversized exports to list, all are treated as oversized.
MAX_EXPORT_BYTES = 2**19
MAX_LISTED_EXPORTS = 1000
_ROW_BYTES = 100

_POINT_ORDER = ["begin_utc", "history_id", "point_no"]
_CSV_SCHEMA = """
    history_id bigint, point_no int, file_id bigint, seq bigint, device_id string,
    activity string, span_begin string, span_end string, longitude double, latitude double"""


def _rejection_reason() -> Column:
    return (
        when(~all_not_null("begin_utc", "end_utc"), "bad_time")
        .when(history.is_stop(), None)
        .when(col("path_coordinates").isNull(), "no_path")
        .when(~paths.is_triples("path_coordinates"), "bad_path")
    )


def get_accepted_rows(exports: DataFrame) -> DataFrame:
    """Return the stops and paths that pass validation, with their parsed time spans."""
    return history.with_span(exports.drop(*history.UNUSED_COLUMNS)).filter(
        _rejection_reason().isNull()
    )


def get_rejected_rows(exports: DataFrame) -> DataFrame:
    """Return the rows that fail validation, with their raw values and a ``reason``."""
    pruned = exports.drop(*history.UNUSED_COLUMNS)
    with_reason = history.with_span(pruned).select(
        *pruned.columns, _rejection_reason().alias("reason")
    )
    return with_reason.filter(all_not_null("reason"))


def explode_timed_points(rows: DataFrame) -> DataFrame:
    """Return one row per stop and per path point, dividing a path's span evenly among its points.

    The time span and position of each accepted row are replaced by those of the point.
    """
    triples = when(history.is_stop(), array(lit(""))).otherwise(
        paths.split_triples("path_coordinates")
    )
    exploded = (
        rows.withColumn("_triples", triples)
        .withColumns(
            {
                "_begin": clock.epoch_micros("begin_utc"),
                "_length": clock.micros_between("begin_utc", "end_utc"),
                "_parts": array_size("_triples"),
            }
        )
        .select("*", posexplode("_triples").alias("point_no", "_triple"))
    )

    def interpolate_time(index: Column) -> Column:
        return clock.equal_split_boundary(
            col("_begin"), col("_length"), index, col("_parts")
        )

    def get_coordinate(axis: str) -> Column:
        path_coordinate = bround(
            paths.triple_position(col("_triple"))[axis], COORDINATE_DECIMALS
        )
        return when(history.is_stop(), col(axis)).otherwise(path_coordinate)

    points = exploded.withColumns(
        {
            "begin_utc": interpolate_time(col("point_no")),
            "end_utc": interpolate_time(col("point_no") + 1),
            "longitude": get_coordinate("longitude"),
            "latitude": get_coordinate("latitude"),
        }
    )
    return points.select(*rows.columns, "point_no").drop("path_coordinates")


def _explode_with_opening_time(
    exports: DataFrame, opening_time: str | None
) -> DataFrame:
    """Set rows flagged ``_opens`` to start at ``opening_time``, if given, and explode into points."""
    accepted = get_accepted_rows(exports)
    if opening_time:
        adjusted_begin = when(
            col("_opens"), clock.with_time_of_day("begin_utc", opening_time)
        )
        accepted = accepted.withColumn(
            "begin_utc", adjusted_begin.otherwise(col("begin_utc"))
        )
    return explode_timed_points(accepted.drop("_opens"))


def _number_whole_exports(exports: DataFrame, opening_time: str | None) -> DataFrame:
    """Number each export's points in one task. Both windows share one shuffle of compact path text."""
    export_window = Window.partitionBy("file_id")
    is_first_row = col("history_id") == F.min("history_id").over(export_window)
    points = _explode_with_opening_time(
        exports.withColumn("_opens", is_first_row), opening_time
    )
    row_number = F.row_number().over(export_window.orderBy(*_POINT_ORDER))
    return points.withColumn("seq", row_number.cast("long") - 1)


def _number_sliced_exports(exports: DataFrame, opening_time: str | None) -> DataFrame:
    """Number each export's points across multiple tasks, at the cost of shuffling them twice."""
    first_ids = exports.groupBy("file_id").agg(F.min("history_id").alias("history_id"))
    first_row_flags = first_ids.select("history_id", lit(True).alias("_opens"))
    points = _explode_with_opening_time(
        exports.join(first_row_flags, "history_id", "left"), opening_time
    )
    return with_row_number(points, Series(["file_id"], _POINT_ORDER), "seq", start=0)


def _number_points(exports: DataFrame, opening_time: str | None) -> DataFrame:
    estimated_bytes = F.sum(
        zeroifnull(octet_length("path_coordinates")) + _ROW_BYTES
    ).alias("bytes")
    oversized_exports = (
        exports.groupBy("file_id")
        .agg(estimated_bytes)
        .filter(col("bytes") > MAX_EXPORT_BYTES)
    )
    oversized_ids = [
        row.file_id for row in oversized_exports.take(MAX_LISTED_EXPORTS + 1)
    ]
    if not oversized_ids:
        return _number_whole_exports(exports, opening_time)
    if len(oversized_ids) > MAX_LISTED_EXPORTS:
        return _number_sliced_exports(exports, opening_time)
    is_oversized = col("file_id").isin(oversized_ids)
    small_export_points = _number_whole_exports(
        exports.filter(~is_oversized), opening_time
    )
    return small_export_points.unionByName(
        _number_sliced_exports(exports.filter(is_oversized), opening_time)
    )


def build_track(
    exports: DataFrame, opening_time: str | None = OPENING_TIME
) -> DataFrame:
    """Build the track points with UTC and local times, numbered by ``seq`` within each export.

    Pass ``opening_time=None`` to keep each export's original start time.
    """
    return _number_points(exports, opening_time).select(
        "history_id",
        "point_no",
        "file_id",
        "seq",
        "device_id",
        "activity",
        "begin_utc",
        "end_utc",
        clock.to_local("begin_utc").alias("begin_local"),
        clock.to_local("end_utc").alias("end_local"),
        "longitude",
        "latitude",
    )


def store_track(
    exports: DataFrame, database: Database, opening_time: str | None = OPENING_TIME
) -> DataFrame:
    """Write the ``track`` and ``track_quarantine`` tables, and return ``track``."""
    track, _ = run_concurrently(
        database.spark,
        lambda: database.save("track", build_track(exports, opening_time)),
        lambda: database.save("track_quarantine", get_rejected_rows(exports)),
    )
    return track


def export_csv(track: DataFrame, path: str) -> None:
    """Write the track as CSV, with local times and their UTC offsets.

    Reading the files in name order yields each export's points sorted by start time.
    """
    formatted = track.orderBy("file_id", "seq").select(
        "history_id",
        "point_no",
        "file_id",
        "seq",
        "device_id",
        "activity",
        clock.format_with_offset("begin_local", "begin_utc").alias("span_begin"),
        clock.format_with_offset("end_local", "end_utc").alias("span_end"),
        "longitude",
        "latitude",
    )
    write_csv(formatted, path)


def read_exported_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a track written by ``export_csv``, parsing its timestamps and UTC offsets."""
    raw_track = read_csv(spark, path, _CSV_SCHEMA, keep_empty_text=True)
    return with_span(raw_track).drop("span_begin", "span_end")


def to_publishable_points(track: DataFrame) -> DataFrame:
    """Convert a track to publishable points. Exports have no sensor readings, so those are null."""
    point_id = concat_ws(":", "history_id", "point_no")
    valid_points = track.filter(
        geo.is_valid_position() & all_not_null("begin_utc", "end_utc")
    )
    return with_missing_columns(
        valid_points.withColumn("point_id", point_id), "track_points"
    )
