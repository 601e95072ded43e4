"""Entry points for the ML jobs. Model artifacts and reports are written under ``output``.

Predictive jobs train on data before the ``cutoff`` date and score data from that date on.
"""

from pyspark.sql import DataFrame, SparkSession

from waylake.learning import driving, forecast, habits, trips
from waylake.learning.training import CUTOFF
from waylake.session import resolve_output_folder
from waylake.sources.tables import read_table, read_tables, write_folder


def travel_mode_classifier(
    spark: SparkSession, data_dir: str, output: str | None = None, cutoff: str = CUTOFF
) -> DataFrame:
    """Train a travel mode classifier on movement features and label new and unlabelled paths."""
    exports = read_table(spark, data_dir, "location_history")
    return trips.classify_modes(
        exports, resolve_output_folder(spark, "modes", output), cutoff
    )


def trip_duration_prediction(
    spark: SparkSession, data_dir: str, output: str | None = None, cutoff: str = CUTOFF
) -> DataFrame:
    """Predict trip duration from features available at departure."""
    exports = read_table(spark, data_dir, "location_history")
    return trips.predict_durations(
        exports, resolve_output_folder(spark, "durations", output), cutoff
    )


def speed_prediction(
    spark: SparkSession, data_dir: str, output: str | None = None, cutoff: str = CUTOFF
) -> DataFrame:
    """Predict driving speed from location, time, device and weather."""
    tables = read_tables(spark, data_dir, "vehicle_events", "weather_events")
    return driving.predict_speeds(
        *tables, resolve_output_folder(spark, "speeds", output), cutoff
    )


def incident_risk_model(
    spark: SparkSession, data_dir: str, output: str | None = None, cutoff: str = CUTOFF
) -> DataFrame:
    """Score the risk of an incident at each point of a route."""
    tables = read_tables(
        spark, data_dir, "vehicle_events", "weather_events", "emergency_events"
    )
    return driving.score_incident_risk(
        *tables, resolve_output_folder(spark, "risk", output), cutoff
    )


def traffic_volume_forecast(
    spark: SparkSession, data_dir: str, output: str | None = None, cutoff: str = CUTOFF
) -> DataFrame:
    """Forecast hourly camera traffic in every area four days ahead."""
    root = resolve_output_folder(spark, "forecast", output)
    volumes = forecast.forecast_volumes(
        read_table(spark, data_dir, "traffic_events"), cutoff
    )
    saved_forecast = write_folder(volumes, f"{root}/forecast")
    write_folder(forecast.error_report(saved_forecast), f"{root}/report")
    return saved_forecast.drop("baseline")


def driver_profile_clusters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster devices into three driving profiles by speed and night driving."""
    profiles = habits.cluster_drivers(read_table(spark, data_dir, "gps_events"))
    path = f"{resolve_output_folder(spark, 'profiles', output)}/centres"
    write_folder(habits.summarize_clusters(profiles), path)
    return profiles


def journey_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily anomaly scores against each device's historical routes, hours and speeds."""
    return habits.score_anomalies(
        *read_tables(spark, data_dir, "vehicle_events", "gps_events")
    )
