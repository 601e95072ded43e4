"""Find and fill gaps in the hourly weather archive, and compare it with live readings.

A cell has at most one row per hour (8,784 per year) regardless of traffic volume, so windows
partitioned only by cell are safe from data skew here.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    inline,
    last,
    lead,
    lit,
    min_by,
    sqrt,
    struct,
    var_pop,
    when,
)

from waylake.functions import clock, geo, measures
from waylake.functions.columns import all_not_null
from waylake.functions.geo import CELL_KEYS
from waylake.operators.ranges import explode_range
from waylake.records import events, track
from waylake.records.events import event_date

_INTERPOLATED_COLUMNS = ["temperature_2m", "relative_humidity_2m", "wind_speed_10m"]


def _hour_number() -> Column:
    return clock.slot_number("hour_utc", clock.HOUR)


def find_coverage_gaps(track_points: DataFrame, weather_hourly: DataFrame) -> DataFrame:
    """Find the contiguous hour ranges per cell that track points need but the archive lacks.

    Each range corresponds to one API request. A sweep line visits only the hours where a required or
    archived interval starts or ends, so each point produces two rows even if a bad timestamp makes
    it span centuries.
    """

    def make_boundary(hour: Column, kind: str) -> Column:
        return struct(hour.alias("hour"), lit(kind).alias("kind"))

    def running_sum(value: Column) -> Column:
        return F.sum(value).over(cell_window)

    points = track.get_valid_points(track_points).filter(
        track.has_non_negative_duration()
    )
    required = array(
        make_boundary(col("first_hour"), "begin"),
        make_boundary(col("last_hour") + 1, "end"),
    )
    archived = array(
        make_boundary(_hour_number(), "have"), make_boundary(_hour_number() + 1, "had")
    )
    boundary_kinds = ["begin", "end", "have", "had"]
    boundary_counts = (
        points.select(*track.weather_span())
        .select(*CELL_KEYS, inline(required))
        .unionByName(weather_hourly.select(*CELL_KEYS, inline(archived)))
        .groupBy(*CELL_KEYS, "hour")
        .agg(*[count_if(col("kind") == kind).alias(kind) for kind in boundary_kinds])
    )

    cell_window = Window.partitionBy(*CELL_KEYS).orderBy("hour")
    is_missing = (col("needing") > 0) & (col("archived") == 0)
    intervals = boundary_counts.withColumns(
        {
            "needing": running_sum(col("begin") - col("end")),
            "archived": running_sum(col("have") - col("had")),
            "until": lead("hour").over(cell_window),
        }
    )
    # A point's hours are contiguous, so it either begins in a gap or is already active at its start.
    active_at_start = min_by(col("needing") - col("begin"), "hour")
    return (
        intervals.withColumn("run", running_sum((~is_missing).cast("int")))
        .filter(is_missing)
        .groupBy(*CELL_KEYS, "run")
        .agg(
            clock.slot_start(F.min("hour"), clock.HOUR).alias("first_hour"),
            clock.slot_start(F.max("until") - 1, clock.HOUR).alias("last_hour"),
            (F.max("until") - F.min("hour")).alias("hours"),
            (F.sum("begin") + active_at_start).alias("points"),
        )
        .drop("run")
    )


def fill_gaps(weather_hourly: DataFrame) -> DataFrame:
    """Fill each cell's hourly series by interpolating measures and forward-filling weather codes.

    The series runs from the cell's first stored hour to its last. Each stored row looks up its nearest
    known values before it is exploded over the gap that follows it, so the job needs only one shuffle
    and never sorts the generated rows.
    """
    cell_window = Window.partitionBy(*CELL_KEYS).orderBy("stored_hour")
    hour = col("hour")

    def make_sample(name: str) -> Column:
        sample = struct(col("stored_hour").alias("hour"), col(name).alias("value"))
        return when(measures.finite(name).isNotNull(), sample)

    def interpolate(name: str) -> Column:
        before = col(f"{name}_before")
        after = col(f"{name}_after")
        fraction = (hour - before["hour"]) / (after["hour"] - before["hour"])
        interpolated = before["value"] + (after["value"] - before["value"]) * fraction
        return (
            when(hour == before["hour"], before["value"])
            .otherwise(interpolated)
            .alias(name)
        )

    def last_non_null(value: Column) -> Column:
        return last(value, True).over(
            cell_window.rowsBetween(Window.unboundedPreceding, 0)
        )

    def next_non_null(value: Column) -> Column:
        reverse_window = Window.partitionBy(*CELL_KEYS).orderBy(desc("stored_hour"))
        return last(value, True).over(
            reverse_window.rowsBetween(Window.unboundedPreceding, -1)
        )

    stored = weather_hourly.withColumn("stored_hour", _hour_number()).select(
        *CELL_KEYS,
        "stored_hour",
        coalesce(lead("stored_hour").over(cell_window) - 1, "stored_hour").alias(
            "covers_until"
        ),
        last_non_null(col("weather_code")).alias("weather_code"),
        *[
            last_non_null(make_sample(name)).alias(f"{name}_before")
            for name in _INTERPOLATED_COLUMNS
        ],
        *[
            next_non_null(make_sample(name)).alias(f"{name}_after")
            for name in _INTERPOLATED_COLUMNS
        ],
    )
    return explode_range(stored, "stored_hour", "covers_until", "hour").select(
        *CELL_KEYS,
        clock.slot_start(hour, clock.HOUR).alias("hour_utc"),
        *map(interpolate, _INTERPOLATED_COLUMNS),
        "weather_code",
        (hour != col("stored_hour")).alias("row_added"),
    )


def compare_temperatures_to_archive(
    weather_events: DataFrame, weather_hourly: DataFrame
) -> DataFrame:
    """Compute the bias and RMS difference of landed versus archived temperatures per cell and date.

    A bias indicates a feed that looks up the wrong location or hour, or a stale archive. Readings are
    pre-aggregated to a mean and variance per cell and hour, so a busy cell does not skew the join.
    """
    valid = weather_events.filter(
        all_not_null("event_time") & measures.finite("temperature").isNotNull()
    )
    readings = events.deduplicate_events(
        events.get_located_events(valid),
        *geo.cell_columns(geo.AREA_GRID),
        clock.hour_start("event_time").alias("event_time"),
        "temperature",
    )
    hourly_stats = (
        readings.groupBy(*CELL_KEYS, "event_time")
        .agg(
            count("*").alias("readings"),
            avg("temperature").alias("mean"),
            var_pop("temperature").alias("variance"),
        )
        .withColumn("hour_utc", clock.to_utc("event_time"))
    )
    bias = col("mean") - measures.finite("temperature_2m")
    matched_count = when(bias.isNotNull(), col("readings")).otherwise(0)
    return (
        hourly_stats.join(weather_hourly, [*CELL_KEYS, "hour_utc"], "left")
        .groupBy(*CELL_KEYS, event_date())
        .agg(
            F.sum("readings").alias("readings"),
            F.sum(matched_count).alias("compared"),
            measures.weighted_mean(bias, matched_count).alias("mean_bias"),
            sqrt(
                measures.weighted_mean(bias**2 + col("variance"), matched_count)
            ).alias("rms_diff"),
        )
    )
