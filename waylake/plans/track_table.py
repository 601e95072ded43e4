"""Incrementally upsert new and corrected exports into a track table.

An *entry* is a stop or a path, keyed by device and exact start time. The most recently exported
version of an entry replaces all points of earlier versions, regardless of load order.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, struct, to_date

from waylake.functions import paths
from waylake.functions.columns import all_not_null
from waylake.operators.winners import last_per_key
from waylake.plans.track import get_accepted_rows, explode_timed_points
from waylake.records import history
from waylake.session import checkpoint
from waylake.sources.versioned import VersionedTable

_ENTRY_KEY = ["device_id", "entry_begin"]
_VERSION_COLUMNS = ["file_id", "history_id"]
_SCHEMA = """
    device_id string, entry_begin timestamp_ntz, entry_end timestamp_ntz, file_id bigint,
    history_id bigint, activity string, point_no int, begin_utc timestamp_ntz,
    end_utc timestamp_ntz, longitude double, latitude double"""


def open_table(spark: SparkSession, path: str) -> VersionedTable:
    """Open the table of timed points, partitioned by entry start date."""
    return VersionedTable(spark, path, _SCHEMA, to_date("entry_begin"))


def _get_latest_entries(exports: DataFrame) -> DataFrame:
    has_points = history.is_stop() | ~paths.is_blank("path_coordinates")
    entries = (
        get_accepted_rows(exports)
        .filter(all_not_null("device_id") & has_points)
        .withColumns({"entry_begin": col("begin_utc"), "entry_end": col("end_utc")})
        .drop("span_begin", "span_end", "distance")
    )
    return last_per_key(entries, _ENTRY_KEY, *_VERSION_COLUMNS)


def load_exports(table: VersionedTable, exports: DataFrame) -> None:
    """Upsert a batch of exports into the table, rewriting only the date partitions in the batch."""
    entries = checkpoint(_get_latest_entries(exports))
    dates = table.partitions_of(entries)
    stored = table.read(dates)

    stored_versions = stored.filter(col("point_no") == 0).select(
        *_ENTRY_KEY, struct(*_VERSION_COLUMNS).alias("_held")
    )
    is_newer = col("_held").isNull() | (struct(*_VERSION_COLUMNS) > col("_held"))
    upserts = (
        entries.join(stored_versions, _ENTRY_KEY, "left").filter(is_newer).drop("_held")
    )

    unchanged = stored.join(upserts.select(*_ENTRY_KEY), _ENTRY_KEY, "left_anti")
    table.replace(
        unchanged.unionByName(explode_timed_points(upserts).select(*unchanged.columns)),
        dates,
    )


def summarise_stored_entries(table: VersionedTable) -> DataFrame:
    """Return one row per stored entry, with its source export and point count."""
    entry_columns = [
        "device_id",
        col("entry_begin").alias("begin_utc"),
        col("entry_end").alias("end_utc"),
        *_VERSION_COLUMNS,
        "activity",
    ]
    return table.read().groupBy(*entry_columns).agg(count("*").alias("points"))
