"""Entry points for the analytics jobs. Each reads its input tables from ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from waylake.analytics import (
    incidents,
    journeys,
    maps,
    movement,
    network,
    ride_sharing,
    roads,
    smoothing,
    traffic,
    weather,
)
from waylake.session import resolve_output_folder
from waylake.sources.tables import read_table, read_tables, write_folder


def track_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse the track into legs and stays, with duration and distance."""
    return journeys.build_legs(read_table(spark, data_dir, "track_points"))


def activity_time_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time spent on each activity per device and local day."""
    return journeys.daily_activity_durations(
        read_table(spark, data_dir, "track_points")
    )


def stop_dwell_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute visit counts, distinct devices and dwell time for each named place."""
    return journeys.dwell_statistics(read_table(spark, data_dir, "location_history"))


def place_peak_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent stops at each place, as a measure of parking demand."""
    return journeys.peak_occupancy(read_table(spark, data_dir, "location_history"))


def origin_destination_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips, travel time and route length between grid cells, by travel mode."""
    return journeys.origin_destination_matrix(
        read_table(spark, data_dir, "location_history")
    )


def path_motion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive speed and direction along the exported paths, which have no sensor readings."""
    return journeys.path_motion(read_table(spark, data_dir, "location_history"))


def position_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample irregular positions to aligned one-minute intervals for route playback."""
    return movement.resample_positions(read_table(spark, data_dir, "vehicle_events"))


def gps_event_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich GPS readings, which have no coordinates, with their device's position."""
    tables = read_tables(spark, data_dir, "gps_events", "vehicle_events")
    return movement.locate_gps_readings(*tables)


def position_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth noisy positions along each device's route with a recursive filter."""
    return smoothing.smooth_positions(read_table(spark, data_dir, "vehicle_events"))


def idle_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect where and for how long vehicles are stationary while reporting."""
    return movement.idle_episodes(read_table(spark, data_dir, "vehicle_events"))


def fleet_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up distance, speed and device counts by fuel, make and model, with subtotals."""
    return movement.fleet_rollup(read_table(spark, data_dir, "vehicle_events"))


def daily_route_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build polylines of each device's daily route for the map."""
    return maps.daily_route_lines(read_table(spark, data_dir, "vehicle_events"))


def route_heatmap_tiles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write traffic density and speed per web map tile, partitioned by zoom level."""
    tiles = maps.heatmap_tiles(read_table(spark, data_dir, "vehicle_events"))
    return write_folder(
        tiles, f"{resolve_output_folder(spark, 'heatmap', output)}/tiles", ["zoom"]
    )


def dashboard_map_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample positions per area deterministically, to limit the points the map renders."""
    return maps.sample_events_per_area(read_table(spark, data_dir, "vehicle_events"))


def route_simplify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify recorded paths for rendering, preserving their shape within a fixed tolerance."""
    return maps.simplify_routes(read_table(spark, data_dir, "location_history"))


def congestion_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute congestion per grid cell and hour of day, relative to the cell's free-flow speed."""
    return traffic.congestion_grid(read_table(spark, data_dir, "vehicle_events"))


def camera_hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly traffic per camera, with a rolling 24-hour total and prior-day comparison."""
    return traffic.camera_hourly_volume(read_table(spark, data_dir, "traffic_events"))


def camera_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute travel times between cameras from consecutive sightings of the same vehicle."""
    return traffic.camera_travel_times(read_table(spark, data_dir, "traffic_events"))


def vehicle_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of vehicles that were at the same location at the same time."""
    return traffic.encounters(read_table(spark, data_dir, "vehicle_events"))


def approx_devices_per_area(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a sketch per area and day, then estimate daily, weekly and total distinct devices."""
    sketches = traffic.daily_device_sketches(
        read_table(spark, data_dir, "vehicle_events")
    )
    path = f"{resolve_output_folder(spark, 'sketches', output)}/daily_device_sketches"
    return traffic.devices_per_period(write_folder(sketches, path))


def approx_speed_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate speed percentiles per vehicle type and hour of day."""
    return traffic.speed_percentiles(read_table(spark, data_dir, "gps_events"))


def speed_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate vehicle speed by weather type."""
    tables = read_tables(spark, data_dir, "vehicle_events", "weather_events")
    return weather.speed_by_weather(*tables)


def weather_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise daily weather per cell, with circular mean wind direction and longest wet spell."""
    return weather.daily_summary(read_table(spark, data_dir, "weather_hourly"))


def air_quality_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time-weighted air quality exposure per device and day."""
    return weather.air_quality_exposure(read_table(spark, data_dir, "weather_events"))


def incident_resolution_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute incident counts and resolution times per incident type and open date."""
    return incidents.resolution_times(read_table(spark, data_dir, "emergency_events"))


def incident_rate_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the incident rate for each weather type with the overall rate."""
    tables = read_tables(spark, data_dir, "weather_events", "emergency_events")
    return incidents.rate_by_weather(*tables)


def incident_traffic_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the speed of nearby traffic before and after each incident."""
    tables = read_tables(spark, data_dir, "emergency_events", "vehicle_events")
    return incidents.traffic_impact(*tables)


def incident_nearest_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three camera snapshots taken closest to each incident, as evidence."""
    tables = read_tables(spark, data_dir, "emergency_events", "traffic_events")
    return incidents.nearest_snapshots(*tables)


def incident_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group incidents into hotspots using density-based clustering."""
    return incidents.detect_hotspots(read_table(spark, data_dir, "emergency_events"))


def approx_busiest_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 100 most travelled edges between grid cells."""
    return network.busiest_edges(read_table(spark, data_dir, "location_history"))


def road_cell_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank grid cells by their centrality in the traffic flow graph."""
    return network.cell_ranks(read_table(spark, data_dir, "location_history"))


def hospital_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest driving time from each travelled grid cell to a hospital."""
    return network.travel_times_to(
        read_table(spark, data_dir, "location_history"), "Hospital"
    )


def similar_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips of different devices along nearly the same route, as ride-sharing candidates."""
    return ride_sharing.similar_trips(read_table(spark, data_dir, "location_history"))


def road_map_matching(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Infer road centre lines from all recorded positions, and snap every route to them."""
    root = resolve_output_folder(spark, "roads", output)
    tables = read_tables(spark, data_dir, "location_history", "vehicle_events")
    points = write_folder(roads.route_points(*tables), f"{root}/route_points")
    lines = write_folder(
        roads.assign_road_ids(roads.infer_centre_lines(points)), f"{root}/centre_lines"
    )
    return roads.snap_routes(points, lines)


def geofence_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect when each vehicle enters and exits the 100-metre geofence around a named place."""
    tables = read_tables(spark, data_dir, "location_history", "vehicle_events")
    return journeys.fence_visits(*tables)
