"""Landing zone maintenance: catalog registration, compaction and replay."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    input_file_name,
    lit,
    struct,
    unix_micros,
    when,
)

from waylake.feeds import VEHICLE, Feed
from waylake.functions import geo, measures
from waylake.functions.columns import all_not_null, with_columns_computed_once
from waylake.operators.ranges import union_by_name
from waylake.operators.series import Series, with_row_number
from waylake.records import messages
from waylake.records.events import IDENTITY_COLUMNS, event_date
from waylake.session import run_concurrently
from waylake.sources.catalog import Database
from waylake.sources.versioned import VersionedTable


def _column_statistics(name: str, table: DataFrame) -> DataFrame:
    column_stats = [
        struct(
            lit(field.name).alias("column_name"),
            lit(ordinal).alias("ordinal"),
            lit(field.dataType.simpleString().removesuffix("_ntz")).alias("data_type"),
            count("*").alias("row_count"),
            count_if(table[ordinal - 1].isNull()).alias("null_count"),
        )
        for ordinal, field in enumerate(table.schema, start=1)
    ]
    aggregated = table.agg(array(*column_stats).alias("columns"))
    return aggregated.select(lit(name).alias("table_name"), inline("columns"))


def catalogue_tables(database: Database, folders: Mapping[str, str]) -> DataFrame:
    """Register each folder as a table with an inferred schema and record its column statistics.

    The ``column_statistics`` table gets one row per column, computed in a single pass per folder.
    """
    tables = run_concurrently(
        database.spark, *[partial(database.attach, *entry) for entry in folders.items()]
    )
    return database.save(
        "column_statistics", union_by_name(map(_column_statistics, folders, tables))
    )


def open_compacted(spark: SparkSession, path: str, feed: Feed) -> VersionedTable:
    """Open a feed's compacted table, partitioned by event date. Rows record their source file."""
    return VersionedTable(
        spark, path, f"{feed.schema}, landed_file string", event_date()
    )


def compact(landing_path: str, feed: Feed, table: VersionedTable) -> None:
    """Compact landed files that are not yet in the table into a few large files per date.

    A date partition is replaced only after its row counts are validated. Landed files are never
    modified, so ingestion can keep running and retention can delete them later.
    """
    landed = table.spark.read.schema(feed.schema).parquet(landing_path)
    compacted_files = table.read().select("landed_file").distinct()
    modified_at = unix_micros("_metadata.file_modification_time")

    def exclude_compacted(df: DataFrame) -> DataFrame:
        with_file_name = df.withColumn("landed_file", col("_metadata.file_name"))
        return with_file_name.join(compacted_files, "landed_file", "left_anti")

    # This reads only the landed files' metadata and lets all later scans skip older files.
    min_modified_at = (
        exclude_compacted(landed.withColumn("written", modified_at))
        .agg(F.min("written"))
        .first()[0]
    )
    if min_modified_at is None:
        return
    new_rows = exclude_compacted(landed.filter(modified_at >= min_modified_at))
    affected_dates = table.partitions_of(new_rows)
    combined = table.read(affected_dates).unionByName(new_rows)

    def validate_row_counts(compacted: DataFrame) -> None:
        signed_counts = union_by_name(
            df.select(event_date(), lit(sign).alias("rows"))
            for df, sign in ((combined, 1), (compacted, -1))
        )
        count_diffs = signed_counts.groupBy("event_date").agg(
            F.sum("rows").alias("rows")
        )
        if mismatch := count_diffs.filter(col("rows") != 0).first():
            raise RuntimeError(
                f"Compaction is {mismatch.rows} rows short on {mismatch.event_date}."
            )

    table.replace(combined, affected_dates, verify=validate_row_counts)


def compaction_report(table: VersionedTable) -> DataFrame:
    """Report row and id counts, time range, and pre- and post-compaction file counts per date."""
    stored = table.read().withColumn("stored_file", input_file_name())
    event_stats = stored.groupBy(event_date()).agg(
        count("*").alias("row_count"),
        count_distinct("event_id").alias("distinct_ids"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
    )
    file_counts = (
        stored.select(event_date().alias("file_date"), "landed_file", "stored_file")
        .distinct()
        .groupBy("file_date")
        .agg(
            count_distinct("landed_file").alias("files_before"),
            count_distinct("stored_file").alias("files_after"),
        )
    )
    return event_stats.join(
        file_counts, col("event_date").eqNullSafe(col("file_date"))
    ).drop("file_date")


def replay_messages(vehicle_events: DataFrame) -> DataFrame:
    """Encode landed vehicle events as messages keyed by device, numbered and sorted in send order.

    Invalid locations and non-finite speeds are omitted from the payload.
    """
    events = (
        vehicle_events.filter(all_not_null(*IDENTITY_COLUMNS))
        .select(*VEHICLE.columns)
        .distinct()
    )
    device_series = Series(["device_id"], ["event_time", "event_id"], in_order=True)
    with_position = with_columns_computed_once(
        with_row_number(events, device_series, "send_no", start=1),
        _at=geo.parse_position("lat_lon"),
    )
    position_columns = ("_at.latitude", "_at.longitude")
    cleaned_columns = {
        "lat_lon": when(
            geo.is_valid_position(*position_columns), array(*position_columns)
        ),
        "speed": measures.finite("speed"),
    }
    return with_position.select(
        "event_id",
        col("device_id").alias("msg_key"),
        "send_no",
        messages.encode(VEHICLE, cleaned_columns).alias("msg_value"),
    )
