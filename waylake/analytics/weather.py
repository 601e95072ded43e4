"""Weather analytics: daily summaries, air quality exposure and speed by weather type."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc_nulls_first,
    atan2,
    avg,
    coalesce,
    col,
    collect_list,
    cos,
    count_distinct,
    degrees,
    greatest,
    hypot,
    last,
    lit,
    pmod,
    radians,
    sin,
    sort_array,
    sqrt,
    struct,
    to_date,
    try_divide,
    var_pop,
    when,
)

from waylake.functions import clock, geo, measures
from waylake.functions.columns import all_not_null
from waylake.functions.measures import finite
from waylake.operators.ranges import union_by_name
from waylake.operators.series import SLICE, with_overlapping_slices
from waylake.records import events
from waylake.records.events import DEVICE_TIME_KEY, TIMELINE_SLICE_SECONDS, event_date

MAX_WEATHER_AGE_SECONDS = 1800
MAX_EXPOSURE_GAP_SECONDS = 600
MAX_AIR_QUALITY_INDEX = 500
UNHEALTHY_INDEX = 100
# Wind direction is undefined when the magnitude of the mean vector is below this threshold.
MIN_WIND_VECTOR = 1e-6


def _with_latest_weather(df: DataFrame, weather_events: DataFrame) -> DataFrame:
    """As-of join each row to its device's latest ``weather`` reading, or null if that is stale."""
    reading = struct(
        "event_time", "weather_type", finite("precipitation").alias("precipitation")
    )
    readings = events.deduplicate_by_device_time(
        weather_events, reading.alias("weather")
    ).drop("event_id")
    timeline = events.device_timeline()
    combined = union_by_name(
        [
            df.withColumns({SLICE: timeline.slice_by, "asks": lit(True)}),
            with_overlapping_slices(
                readings, "event_time", TIMELINE_SLICE_SECONDS, MAX_WEATHER_AGE_SECONDS
            ),
        ]
    )
    readings_first = timeline.within_slice.orderBy(
        "event_time", asc_nulls_first("asks")
    )
    latest_weather = last("weather", True).over(
        readings_first.rowsBetween(Window.unboundedPreceding, 0)
    )
    age = clock.seconds_between("weather.event_time", "event_time")
    fresh_weather = when(age <= MAX_WEATHER_AGE_SECONDS, col("weather")).alias(
        "weather"
    )
    return (
        combined.withColumn("weather", latest_weather)
        .filter("asks")
        .select(*df.columns, fresh_weather)
    )


def speed_by_weather(vehicle_events: DataFrame, weather_events: DataFrame) -> DataFrame:
    """Compute speed statistics per weather type, using each device's latest weather reading."""
    valid_events = vehicle_events.filter(
        all_not_null(*DEVICE_TIME_KEY) & measures.is_plausible_speed()
    )
    # Pre-aggregate before the as-of join: events with the same device and time match one reading.
    speed_stats = (
        events.deduplicate_events(valid_events, *DEVICE_TIME_KEY, "speed")
        .groupBy(*DEVICE_TIME_KEY)
        .agg(
            F.count("*").alias("events"),
            avg("speed").alias("speed"),
            var_pop("speed").alias("variance"),
        )
    )
    count = F.sum("events")
    mean = measures.weighted_mean("speed", "events")
    between_group_variance = when(
        F.min("speed") < F.max("speed"),
        measures.weighted_mean(col("speed") ** 2, "events") - mean**2,
    )
    within_group_variance = measures.weighted_mean("variance", "events")
    variance = within_group_variance + greatest(between_group_variance, lit(0.0))
    precipitation = col("weather.precipitation")
    precipitation_weight = when(precipitation.isNotNull(), col("events"))
    return (
        _with_latest_weather(speed_stats, weather_events)
        .groupBy(col("weather.weather_type").alias("weather_type"))
        .agg(
            count.alias("events"),
            count_distinct("device_id").alias("devices"),
            mean.alias("avg_speed"),
            sqrt(try_divide(variance * count, count - 1)).alias("stddev_speed"),
            measures.weighted_mean(precipitation, precipitation_weight).alias(
                "avg_precipitation"
            ),
        )
    )


def _longest_streak(hours: Column) -> Column:
    """Return the length of the longest consecutive run in an array of distinct integers."""

    def update_streak(acc: Column, hour: Column) -> Column:
        current = when(hour == acc["hour"] + 1, acc["current"] + 1).otherwise(1)
        longest = greatest(acc["longest"], current)
        return struct(
            hour.alias("hour"), current.alias("current"), longest.alias("longest")
        )

    zero = lit(0).cast("long")
    initial_state = struct(
        *[zero.alias(name) for name in ("hour", "current", "longest")]
    )
    return aggregate(sort_array(hours), initial_state, update_streak)["longest"]


def daily_summary(weather_hourly: DataFrame) -> DataFrame:
    """Summarise weather per cell and local date, with vector mean wind and longest wet spell."""
    bearing = radians(finite("wind_direction_10m"))
    east = avg(sin(bearing))
    north = avg(cos(bearing))
    mean_direction = F.round(pmod(degrees(atan2(east, north)), lit(360)), 2) % 360
    # The collected list is bounded: a local date has at most 25 hours.
    wet_hours = collect_list(
        when(finite("precipitation") > 0, clock.slot_number("hour_utc", clock.HOUR))
    )
    local_date = to_date(clock.to_local("hour_utc")).alias("local_date")
    return weather_hourly.groupBy(*geo.CELL_KEYS, local_date).agg(
        F.count("*").alias("hours"),
        F.min(finite("temperature_2m")).alias("min_temperature"),
        F.max(finite("temperature_2m")).alias("max_temperature"),
        F.sum(finite("precipitation")).alias("total_precipitation"),
        when(hypot(east, north) >= MIN_WIND_VECTOR, mean_direction).alias(
            "wind_direction"
        ),
        measures.most_frequent("weather_code").alias("weather_code"),
        _longest_streak(wet_hours).alias("longest_wet_hours"),
    )


def air_quality_exposure(weather_events: DataFrame) -> DataFrame:
    """Aggregate air quality per device and date, weighted by time since the previous reading."""
    aqi = col("air_quality_index")
    valid_events = weather_events.filter(aqi.between(0, MAX_AIR_QUALITY_INDEX))
    readings = events.deduplicate_by_device_time(valid_events, "air_quality_index")
    exposure_seconds = coalesce("gap_seconds", lit(0.0))
    unhealthy_seconds = when(aqi > UNHEALTHY_INDEX, exposure_seconds).otherwise(0.0)
    return (
        events.with_recent_previous(readings, MAX_EXPOSURE_GAP_SECONDS)
        .groupBy("device_id", event_date())
        .agg(
            F.count("*").alias("readings"),
            F.sum(exposure_seconds).cast("long").alias("covered_seconds"),
            measures.weighted_mean(aqi, exposure_seconds).alias("weighted_index"),
            F.max(aqi).alias("max_index"),
            F.sum(unhealthy_seconds).cast("long").alias("seconds_above_100"),
        )
    )
