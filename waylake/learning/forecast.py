"""Seasonal forecasting of hourly camera traffic per area."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    explode,
    hour,
    lit,
    sequence,
    sqrt,
    when,
)

from waylake.functions import clock, geo
from waylake.functions.columns import all_not_null
from waylake.learning.training import CUTOFF
from waylake.records import events
from waylake.session import checkpoint

TRAINING_DAYS = 10
FORECAST_DAYS = 4
# Event count at which an area's hourly count and the global seasonal profile have equal weight.
_PRIOR_EVENTS = 30

_SEASONAL_KEYS = ["weekend", "hour_of_day"]


def forecast_volumes(traffic_events: DataFrame, cutoff: str = CUTOFF) -> DataFrame:
    """Return ``forecast``, ``actual`` and a flat ``baseline`` per area and hour from ``cutoff`` on.

    Each area's total is distributed over weekday and weekend hours using the global seasonal
    profile, then adjusted towards the area's own profile, which gains weight with event volume.
    """
    training_hours = TRAINING_DAYS * 24
    forecast_hours = FORECAST_DAYS * 24
    cutoff_slot = clock.slot_number(clock.timestamp_literal(cutoff), clock.HOUR)

    def add_seasonal_columns(df: DataFrame) -> DataFrame:
        start = clock.slot_start(cutoff_slot + col("hour"), clock.HOUR)
        return df.withColumns(
            {
                "hour_start": start,
                "weekend": clock.is_weekend(start),
                "hour_of_day": hour(start),
            }
        )

    hour_offset = (clock.slot_number("event_time", clock.HOUR) - cutoff_slot).alias(
        "hour"
    )
    valid_events = events.get_located_events(
        traffic_events.filter(all_not_null("event_time"))
    )
    counts = checkpoint(
        events.deduplicate_events(
            valid_events, *geo.cell_columns(geo.AREA_GRID), hour_offset
        )
        .filter(col("hour").between(-training_hours, forecast_hours - 1))
        .groupBy(*geo.CELL_KEYS, "hour")
        .agg(count("*").alias("actual"))
    )
    training = add_seasonal_columns(counts.filter(col("hour") < 0))
    area_profiles = training.groupBy(*geo.CELL_KEYS, *_SEASONAL_KEYS).agg(
        F.sum("actual").alias("own")
    )
    area_totals = training.groupBy(*geo.CELL_KEYS).agg(F.sum("actual").alias("total"))
    global_profile = training.groupBy(*_SEASONAL_KEYS).agg(
        F.sum("actual").alias("everywhere")
    )

    expected = col("total") * (
        col("everywhere") / training.agg(F.sum("actual")).scalar()
    )
    adjusted = expected * (col("own") + _PRIOR_EVENTS) / (expected + _PRIOR_EVENTS)
    horizon = area_totals.withColumn(
        "hour", explode(sequence(lit(0), lit(forecast_hours - 1)))
    )
    return (
        add_seasonal_columns(horizon)
        # The global profile has at most 48 rows, so it is safe to broadcast.
        .join(broadcast(global_profile), _SEASONAL_KEYS, "left")
        .join(area_profiles, [*geo.CELL_KEYS, *_SEASONAL_KEYS], "left")
        .join(counts, [*geo.CELL_KEYS, "hour"], "left")
        .fillna(0, ["everywhere", "own", "actual"])
        .select(
            *geo.CELL_KEYS,
            "hour_start",
            "actual",
            (adjusted / _count_matching_training_days(cutoff)).alias("forecast"),
            (col("total") / training_hours).alias("baseline"),
        )
    )


def _count_matching_training_days(cutoff: str) -> Column:
    """Count the training days that match the row's day type (weekend or weekday)."""
    end = datetime.fromisoformat(cutoff)
    days = [end - timedelta(days=offset + 1) for offset in range(TRAINING_DAYS)]
    weekend_days = sum(day.weekday() >= 5 for day in days)
    return when(col("weekend"), weekend_days).otherwise(TRAINING_DAYS - weekend_days)


def error_report(forecasts: DataFrame) -> DataFrame:
    """Compute the RMSE of the forecast and of the baseline (each area's hourly training mean)."""

    def rmse(prediction_col: str) -> Column:
        return sqrt(avg((col(prediction_col) - col("actual")) ** 2))

    return forecasts.agg(
        count("*").alias("scored_rows"),
        rmse("forecast").alias("root_mean_squared_error"),
        rmse("baseline").alias("baseline_error"),
    )
