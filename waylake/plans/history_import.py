"""Import raw timeline exports and externally timestamped tracks from CSV files."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    row_number,
    when,
    xxhash64,
)

from waylake.functions import clock
from waylake.operators.ranges import explode_range
from waylake.operators.series import Series, with_row_number
from waylake.plans.plain_track import PLAIN_COLUMNS, PLAIN_TRACK_SCHEMA
from waylake.records import history
from waylake.sources.csv_files import folder_name, read_csv
from waylake.sources.tables import SCHEMAS, with_missing_columns, write_folder

# Headers of the unused columns in the timeline tool's native export format.
_UNUSED_HEADERS = (
    "name",
    "address",
    "ExtendedData/Data/0/_name",
    "ExtendedData/Data/0/value",
    "ExtendedData/Data/1/_name",
    "ExtendedData/Data/2/_name",
    "description",
    "altitude",
    "LineString/altitudeMode",
    "LineString/extrude",
    "LineString/tesselate",
)
# Target names and types of the remaining columns, in file order.
_USED_COLUMNS = {
    "activity": "string",
    "distance": "double",
    "span_begin": "string",
    "span_end": "string",
    "longitude": "double",
    "latitude": "double",
    "path_coordinates": "string",
}
_MAX_ROWS_PER_FILE = 2**28


def read_exports(spark: SparkSession, path: str, line_sep: str = "\n") -> DataFrame:
    """Read the CSV exports under ``path`` using the full ``location_history`` schema."""
    return read_csv(spark, path, SCHEMAS["location_history"], line_sep)


def typed_history(exports: DataFrame) -> DataFrame:
    """Drop unused columns, parse timestamps without correcting them, and add ``row_kind``."""
    return history.with_span(exports.drop(*history.UNUSED_COLUMNS)).select(
        "history_id",
        "file_id",
        "device_id",
        "activity",
        "distance",
        "begin_utc",
        "end_utc",
        "longitude",
        "latitude",
        "path_coordinates",
        when(history.is_stop(), "stop").otherwise("path").alias("row_kind"),
    )


def import_exports(
    spark: SparkSession, path: str, output: str, line_sep: str = "\n"
) -> DataFrame:
    """Import the CSV exports under ``path`` into ``<output>/history``."""
    return write_folder(
        typed_history(read_exports(spark, path, line_sep)), f"{output}/history"
    )


def read_device_exports(
    spark: SparkSession, path: str, first_file_id: int = 1, line_sep: str = "\n"
) -> DataFrame:
    """Read native timeline tool exports stored as ``<path>/<device id>/<any name>.csv``.

    The result has the ``location_history`` schema. The files contain no ids, so files are numbered
    from ``first_file_id`` by modification time, and rows by their position within the file.
    """
    raw = read_csv(spark, path, None, line_sep)
    headers = [name for name in raw.columns if name not in _UNUSED_HEADERS]
    if len(headers) != len(_USED_COLUMNS):
        raise ValueError(
            f"Expected columns for {list(_USED_COLUMNS)}, but found {headers}."
        )
    parsed = raw.select(
        folder_name().alias("device_id"),
        col("_metadata.file_path").alias("file"),
        clock.timestamp_to_utc_ntz("_metadata.file_modification_time").alias("written"),
        # Each file is read sequentially by a single task, so this id preserves its row order.
        monotonically_increasing_id().alias("row"),
        *[
            col(f"`{header}`").try_cast(data_type).alias(name)
            for header, (name, data_type) in zip(headers, _USED_COLUMNS.items())
        ],
    )
    file_series = Series.in_time([], ["written", "file"], clock.MINUTE)
    file_ids = with_row_number(
        parsed.select("written", "file").distinct(),
        file_series,
        "file_id",
        first_file_id,
    )
    row_index = row_number().over(Window.partitionBy("file").orderBy("row")) - 1
    numbered = parsed.withColumn("row", row_index)
    with_ids = numbered.join(file_ids, "file").select(
        (col("file_id") * _MAX_ROWS_PER_FILE + col("row")).alias("history_id"),
        "file_id",
        "device_id",
        *_USED_COLUMNS,
    )
    return with_missing_columns(with_ids, "location_history")


def read_device_tracks(
    spark: SparkSession, path: str, line_sep: str = "\n"
) -> DataFrame:
    """Read plain tracks (activity, begin, end, position) stored as ``<path>/<device id>/*.csv``.

    The result has the ``track_points`` schema, without sensor readings. Each point id is a hash of
    the row's content and its occurrence number among duplicates. Ids are therefore stable, and each
    point is published only once, even if files are renamed, split or appended to.
    """
    raw = read_csv(spark, path, PLAIN_TRACK_SCHEMA, line_sep).select(folder_name(), "*")
    points = raw.toDF("device_id", *PLAIN_COLUMNS)
    occurrences = explode_range(
        points.groupBy(*points.columns).count(), lit(1), "count", "repeat"
    )
    point_id = xxhash64(*points.columns, "repeat").alias("point_id")
    return with_missing_columns(
        occurrences.select(point_id, *points.columns), "track_points"
    )
