"""Journey reports: legs, daily activity durations, stops at places and trips between them."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    element_at,
    greatest,
    inline,
    least,
    lit,
    min_by,
    posexplode,
    struct,
    to_date,
    when,
)

from waylake.functions import clock, geo, measures, paths
from waylake.functions.columns import all_not_null
from waylake.operators.percentiles import exact_percentiles
from waylake.operators.ranges import explode_range_distributed
from waylake.operators.series import (
    Series,
    collapse_runs,
    with_row_number,
    with_preceding_aggregate,
)
from waylake.records import history, track
from waylake.records.events import POSITION_COLUMNS
from waylake.records.visits import detect_visits
from waylake.session import checkpoint

GEOFENCE_METRES = 100

_PLACE_KEYS = ["place_name", "address"]


def build_legs(track_points: DataFrame) -> DataFrame:
    """Collapse each device's contiguous runs of one activity into legs with duration and distance."""

    def is_same_leg(previous: Column, current: Column) -> Column:
        same_activity = current["activity"].eqNullSafe(previous["activity"])
        return same_activity & (current["begin_utc"] == previous["end_utc"])

    points = track.get_journey_points(track_points, "activity", *POSITION_COLUMNS)
    series = Series.in_time(["device_id"], ["begin_utc", "end_utc"], clock.HOUR)
    runs = collapse_runs(points, series, is_same_leg, step=geo.distance_km)
    # Legs are ordered by their first point.
    legs = checkpoint(
        runs.select(
            "device_id",
            "first.*",
            col("last.end_utc").alias("leg_end"),
            "rows",
            "steps",
        )
    )
    return with_row_number(legs, series, "leg_no", start=1).select(
        "device_id",
        "leg_no",
        "activity",
        "begin_utc",
        col("leg_end").alias("end_utc"),
        col("rows").alias("points"),
        clock.whole_seconds_between("begin_utc", "leg_end").alias("seconds"),
        col("steps").alias("distance_km"),
    )


def daily_activity_durations(track_points: DataFrame) -> DataFrame:
    """Sum elapsed seconds per device, local date and activity, splitting at local midnight."""

    def to_local_day(utc_column: str) -> Column:
        return clock.slot_number(clock.to_local(utc_column), clock.DAY)

    def day_start_utc(day: Column) -> Column:
        return clock.to_utc(clock.slot_start(day, clock.DAY))

    day = col("day")
    points = track.get_journey_points(
        track_points, measures.normalise_label("activity").alias("activity")
    )
    points_by_day = explode_range_distributed(
        points, to_local_day("begin_utc"), to_local_day("end_utc"), "day"
    )
    seconds = clock.whole_seconds_between(
        greatest("begin_utc", day_start_utc(day)),
        least("end_utc", day_start_utc(day + 1)),
    )
    daily_total = F.sum("seconds").over(Window.partitionBy("device_id", "local_date"))
    local_date = to_date(clock.slot_start(day, clock.DAY)).alias("local_date")
    return (
        points_by_day.groupBy("device_id", local_date, "activity")
        .agg(F.sum(seconds).alias("seconds"))
        .filter(col("seconds") > 0)
        .withColumn("share", col("seconds") / daily_total)
    )


def dwell_statistics(location_history: DataFrame) -> DataFrame:
    """Compute visits, devices and dwell time per named place, ranked by visits in its category."""
    category = measures.normalise_label("activity").alias("category")
    minutes = (col("seconds") / clock.MINUTE).alias("minutes")
    stops = history.get_named_stops(location_history, category, minutes).filter(
        all_not_null("category")
    )
    group_keys = ["category", *_PLACE_KEYS]

    place_stats = stops.groupBy(*group_keys).agg(
        count("*").alias("visits"),
        count_distinct("device_id").alias("devices"),
        avg("minutes").alias("mean_minutes"),
    )
    percentiles = exact_percentiles(
        stops, group_keys, "minutes", median_minutes=0.5, p90_minutes=0.9
    )

    # Rank the few distinct visit counts to avoid skew, as one category may hold most places.
    cumulative_places = F.sum("count").over(
        Window.partitionBy("category").orderBy(desc("visits"))
    )
    ranks = (
        place_stats.groupBy("category", "visits")
        .count()
        .select(
            "category",
            "visits",
            (cumulative_places - col("count") + 1).alias("visit_rank"),
        )
    )
    ranked = place_stats.join(percentiles, group_keys).join(
        ranks, ["category", "visits"]
    )
    return ranked.select(
        *place_stats.columns, "median_minutes", "p90_minutes", "visit_rank"
    )


def peak_occupancy(location_history: DataFrame) -> DataFrame:
    """Compute each named place's peak occupancy, when it first occurred, and total time occupied."""
    stops = history.get_named_stops(location_history, "end_utc")
    occupancy_deltas = array(
        struct(col("begin_utc").alias("instant"), lit(1).alias("change")),
        struct(col("end_utc").alias("instant"), lit(-1).alias("change")),
    )
    changes = (
        stops.select(*_PLACE_KEYS, inline(occupancy_deltas))
        .groupBy(*_PLACE_KEYS, "instant")
        .agg(
            F.sum("change").alias("change"),
            count_if(col("change") > 0).alias("arrivals"),
        )
    )
    series = Series.in_time(_PLACE_KEYS, ["instant"], clock.HOUR)
    count_before = coalesce("present", lit(0))
    count_after = count_before + col("change")

    # Occupied time is the sum of the timestamps at which the place becomes empty, minus those at
    # which it becomes occupied. Use a decimal because the partial sums can overflow a bigint.
    micros = clock.epoch_micros("instant").cast("decimal(38,0)")
    occupied_micros = F.sum(
        when(count_after == 0, micros).when(count_before == 0, -micros)
    )
    return (
        with_preceding_aggregate(changes, series, "present", (F.sum, "change"))
        .groupBy(*_PLACE_KEYS)
        .agg(
            F.sum("arrivals").alias("stops"),
            F.max(count_after).alias("peak"),
            min_by("instant", struct(-count_after, "instant")).alias("peak_at"),
            (occupied_micros.cast("double") / clock.MICROS_PER_SECOND).alias(
                "occupied_seconds"
            ),
        )
    )


def origin_destination_matrix(location_history: DataFrame) -> DataFrame:
    """Aggregate trips, travel time and route length between street grid cells, by travel mode."""

    def get_endpoint_cell(prefix: str, index: int) -> list[Column]:
        point = element_at("points", index)
        return [
            geo.cell_index(point["latitude"], geo.STREET_GRID).alias(f"{prefix}_lat"),
            geo.cell_index(point["longitude"], geo.STREET_GRID).alias(f"{prefix}_lon"),
        ]

    trips = history.get_latest_versions(
        history.parse_valid_paths(history.filter_positive_duration(location_history)),
        *get_endpoint_cell("origin", 1),
        *get_endpoint_cell("dest", -1),
        "activity",
        "seconds",
        paths.length_km("points").alias("km"),
    )
    return trips.groupBy(
        "origin_lat", "origin_lon", "dest_lat", "dest_lon", "activity"
    ).agg(
        count("*").alias("trips"),
        count_distinct("device_id").alias("devices"),
        (avg("seconds") / clock.MINUTE).alias("mean_minutes"),
        avg("km").alias("mean_km"),
    )


def path_motion(location_history: DataFrame) -> DataFrame:
    """Derive the speed and direction at each path point from the previous point.

    Exports have no sensor readings, so motion can only be inferred from the path. Its duration is
    divided equally among its points. Direction is null for a zero-length step.
    """

    def make_step(start: Column, end: Column) -> Column:
        return struct(start.alias("start"), end.alias("end"))

    steps = history.parse_valid_paths(
        history.filter_positive_duration(location_history)
    ).select(
        "history_id",
        "device_id",
        (col("seconds") / array_size("points") / clock.HOUR).alias("hours"),
        posexplode(paths.map_consecutive_pairs("points", make_step)).alias(
            "step_no", "step"
        ),
    )
    start = col("step.start")
    end = col("step.end")
    return steps.select(
        "history_id",
        (col("step_no") + 1).alias("point_no"),
        "device_id",
        (geo.distance_km(start, end) / col("hours")).alias("speed"),
        when(start != end, geo.compass_direction(geo.bearing(start, end))).alias(
            "direction"
        ),
    )


def fence_visits(location_history: DataFrame, vehicle_events: DataFrame) -> DataFrame:
    """Detect when each vehicle entered and exited the geofence around each named place.

    A place's centre is the median of its exported coordinates, which is robust to outliers.
    """
    named_places = location_history.filter(
        all_not_null(*_PLACE_KEYS) & geo.is_valid_position()
    )
    median_lat, median_lon = (
        exact_percentiles(named_places, _PLACE_KEYS, axis, **{axis: 0.5})
        for axis in POSITION_COLUMNS
    )
    return detect_visits(
        median_lat.join(median_lon, _PLACE_KEYS),
        _PLACE_KEYS,
        vehicle_events,
        GEOFENCE_METRES,
    )
