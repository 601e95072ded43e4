"""Data quality checks for timeline exports and the tracks derived from them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    greatest,
    lit,
    sha2,
    struct,
    when,
)

from waylake.functions import clock, geo, measures, paths
from waylake.functions.columns import bind, all_not_null, with_columns_computed_once
from waylake.operators.series import Series, with_neighbours, with_preceding_aggregate
from waylake.operators.winners import last_per_key
from waylake.records import history, track

# A reported distance is flagged when it is off by more than both this factor and this many metres.
DISTANCE_FACTOR = 2
DISTANCE_TOLERANCE_METRES = 500

_FILES_PER_SLICE = 100_000


def _rejection_reason() -> Column:
    is_drawable = bind(paths.parse_points("path_coordinates"), paths.is_drawable)
    return (
        when(~all_not_null("device_id"), "no_device")
        .when(~all_not_null("begin_utc", "end_utc"), "bad_time")
        .when(col("end_utc") < col("begin_utc"), "reversed")
        .when(history.is_stop(), when(~geo.is_valid_position(), "bad_position"))
        .when(paths.is_blank("path_coordinates"), "no_path")
        .when(~is_drawable, "bad_path")
    )


def with_rejection_reason(exports: DataFrame) -> DataFrame:
    """Add a ``reason`` column with each row's first failed check, or null if the row is valid.

    A row is ``repeated`` if an earlier row in its file, valid or not, has the same raw timestamps.
    """
    first_occurrences = (
        exports.groupBy("file_id", "span_begin", "span_end")
        .agg(F.min("history_id").alias("history_id"))
        .select("history_id", lit(True).alias("_original"))
    )
    flagged = history.with_span(exports).join(first_occurrences, "history_id", "left")
    reason = coalesce(_rejection_reason(), when(~all_not_null("_original"), "repeated"))
    return flagged.select(*exports.columns, reason.alias("reason"))


def find_distance_anomalies(exports: DataFrame) -> DataFrame:
    """Return the paths whose reported distance is ``missing``, ``too_short`` or ``too_long``.

    The reference length is measured along the path's points. That polyline underestimates curves,
    so only large differences are flagged.
    """
    reported = col("distance")
    measured = col("measured_metres")

    def exceeds_tolerance(value: Column, baseline: Column) -> Column:
        return value > greatest(
            baseline * DISTANCE_FACTOR, baseline + DISTANCE_TOLERANCE_METRES
        )

    finding = (
        when(measures.finite(reported).isNull(), "missing")
        .when(exceeds_tolerance(measured, reported), "too_short")
        .when(exceeds_tolerance(reported, measured), "too_long")
    )
    metres = paths.length_km("points") * 1000
    audited = with_columns_computed_once(
        history.parse_valid_paths(exports), measured_metres=metres
    ).select(
        "history_id",
        "device_id",
        "distance",
        "measured_metres",
        finding.alias("finding"),
    )
    return audited.filter(all_not_null("finding"))


def find_revisions(exports: DataFrame) -> DataFrame:
    """Return each revision of an entry by a later export file, with flags for the changed fields.

    An entry is a stop or path keyed by device and begin time, and its last row in each file is one
    version. Each version is compared with the previous one, so a reverted change appears twice.
    """
    tracked_fields = {
        "end": col("end_utc"),
        "activity": col("activity"),
        "distance": col("distance"),
        "place": struct("place_name", "address", "latitude", "longitude"),
        # Paths are long, so shuffle only a hash of the full string.
        "path": sha2("path_coordinates", 256),
    }
    entry_key = ["device_id", "begin_utc"]
    entries = (
        history.with_span(exports)
        .filter(all_not_null(*entry_key))
        .withColumns(tracked_fields)
    )
    entries = entries.select(*entry_key, "file_id", "history_id", *tracked_fields)
    versions = last_per_key(entries, [*entry_key, "file_id"], "history_id")
    export_order = Series(
        entry_key, ["file_id"], floor(col("file_id") / _FILES_PER_SLICE)
    )
    change_flags = [
        ~col("previous")[name].eqNullSafe(col(name)) for name in tracked_fields
    ]
    return (
        with_neighbours(versions, export_order, "history_id", *tracked_fields)
        .filter(all_not_null("previous") & greatest(*change_flags))
        .select(
            *entry_key,
            col("previous.history_id").alias("replaced_history_id"),
            "history_id",
            *[
                changed.alias(f"{name}_changed")
                for name, changed in zip(tracked_fields, change_flags)
            ],
        )
    )


def find_continuity_breaks(track_points: DataFrame) -> DataFrame:
    """Return the points whose begin time differs from the latest end of the device's earlier points."""
    series = Series(["device_id"], ["begin_utc", "end_utc", "point_id"])
    valid = track.with_span(track_points).filter(
        all_not_null("device_id") & track.has_non_negative_duration()
    )
    points = valid.select(*series.keys, *series.order_by)
    coverage = with_preceding_aggregate(
        points, series, "covered_until", (F.max, "end_utc")
    )
    gap_seconds = clock.whole_seconds_between("covered_until", "begin_utc")
    return coverage.filter(col("begin_utc") != col("covered_until")).select(
        "point_id",
        "device_id",
        "begin_utc",
        "covered_until",
        when(gap_seconds > 0, "gap").otherwise("overlap").alias("kind"),
        F.abs(gap_seconds).alias("seconds"),
    )
