"""Erase all rows of selected devices from the stored history, track and feed tables."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when, zeroifnull

from waylake.feeds import FEEDS
from waylake.functions.columns import all_not_null
from waylake.operators.ranges import union_by_name
from waylake.operators.salting import lookup_join
from waylake.session import checkpoint, run_concurrently
from waylake.sources.tables import SCHEMAS
from waylake.sources.versioned import VersionedTable

DEVICE_TABLES = ("location_history", "track_points", *[feed.table for feed in FEEDS])


def open_tables(spark: SparkSession, root: str) -> dict[str, VersionedTable]:
    """Open the seven tables under ``root`` that contain device data."""
    return {
        name: VersionedTable(spark, f"{root}/{name}", SCHEMAS[name], lit("all"))
        for name in DEVICE_TABLES
    }


def unregistered(
    tables: Mapping[str, VersionedTable], vehicles: DataFrame
) -> DataFrame:
    """Return each ``device_id`` in the tables that has no exact match in the vehicle registry."""
    device_ids = union_by_name(
        table.read().select("device_id") for table in tables.values()
    )
    return (
        device_ids.filter(all_not_null("device_id"))
        .distinct()
        .join(vehicles, "device_id", "left_anti")
    )


def erase(tables: Mapping[str, VersionedTable], devices: DataFrame) -> DataFrame:
    """Erase ``devices`` and return the before and after row counts per table and device.

    New files are committed only after their row counts are validated, so an interrupted run loses
    no data and a rerun completes the erasure. Tables with no matching device are not rewritten.
    Replaced files are deleted if this run wrote them; ``list_folders_to_purge`` lists those from
    earlier runs.
    """
    marked = checkpoint(
        devices.select("device_id", lit(True).alias("erased")).distinct()
    )
    erase_tasks = [
        partial(_erase_from, name, table, marked) for name, table in tables.items()
    ]
    return union_by_name(run_concurrently(devices.sparkSession, *erase_tasks))


def list_folders_to_purge(tables: Mapping[str, VersionedTable]) -> list[str]:
    """List unreferenced folders, which may still contain erased rows."""
    return [folder for table in tables.values() for folder in table.unused_folders()]


def _erase_from(name: str, table: VersionedTable, marked: DataFrame) -> DataFrame:
    df = table.read()
    device_counts = checkpoint(
        df.groupBy("device_id").count().join(marked, "device_id", "left")
    )

    def build_erasure_report(stored: DataFrame) -> DataFrame:
        combined = union_by_name(
            [device_counts, stored.select("device_id", lit(1).alias("stored"))]
        )
        return combined.groupBy(lit(name).alias("table_name"), "device_id").agg(
            (count("erased") > 0).alias("erased"),
            zeroifnull(F.sum("count")).alias("rows_before"),
            count("stored").alias("rows_after"),
        )

    def validate_row_counts(written: DataFrame) -> None:
        expected_count = when(col("erased"), 0).otherwise(col("rows_before"))
        if (
            mismatch := build_erasure_report(written)
            .filter(col("rows_after") != expected_count)
            .first()
        ):
            raise RuntimeError(
                f"{name} would have {mismatch.rows_after} rows of {mismatch.device_id}."
            )

    if not device_counts.filter("erased").isEmpty():
        flagged = lookup_join(df, marked, ["device_id"], df.columns[0], device_counts)
        table.replace(
            flagged.filter(~all_not_null("erased")), verify=validate_row_counts
        )
        table.purge()
    return build_erasure_report(table.read())
