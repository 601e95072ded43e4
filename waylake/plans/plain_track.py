"""Read and write plain tracks: the five-column CSV event publishers use, one file per export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from waylake.functions import clock
from waylake.sources.keyed_csv import read_keyed_csv, write_keyed_csv

PLAIN_TRACK_SCHEMA = """
    Activity string, `TimeSpan/begin` string, `TimeSpan/end` string, longitude double,
    latitude double"""
PLAIN_COLUMNS = ["activity", "span_begin", "span_end", "longitude", "latitude"]


def write_plain_tracks(track: DataFrame, path: str) -> None:
    """Write each export's points, in order, to a single CSV file in ``<path>/file_id=<id>``."""
    span_columns = [
        clock.format_with_offset(f"{bound}_local", f"{bound}_utc")
        for bound in ("begin", "end")
    ]
    points = track.select(
        "activity", *span_columns, "longitude", "latitude", "file_id", "seq"
    )
    renamed = points.toDF(
        *StructType.fromDDL(PLAIN_TRACK_SCHEMA).names, "file_id", "seq"
    )
    write_keyed_csv(renamed, path, "file_id", order_by="seq")


def read_plain_tracks(spark: SparkSession, path: str) -> DataFrame:
    """Read plain track files, adding each record's ``file_id`` and zero-based ``record_no``."""
    records = read_keyed_csv(spark, path, PLAIN_TRACK_SCHEMA, "file_id")
    return records.toDF("file_id", "record_no", *PLAIN_COLUMNS)
