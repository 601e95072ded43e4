"""Test that models outperform their baselines on holdout data, without data leakage."""

from collections import Counter
from datetime import date

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col, lit, when

from tests.support import assert_same_rows, at, make_df, query_with_shared_ctes
from waylake.learning import driving, forecast, habits, jobs, trips
from waylake.learning.training import CUTOFF, is_past
from waylake.sources.tables import read_table, read_tables


def read_report(spark, root):
    return spark.read.parquet(f"{root}/report").collect()


def test_mode_classifier_beats_majority_class_baseline(spark, large_dir, tmp_path):
    scores = (
        jobs.travel_mode_classifier(spark, large_dir, str(tmp_path)).dropna().collect()
    )
    majority_count = max(Counter(row.activity for row in scores).values())
    correct_count = sum(row.activity == row.predicted for row in scores)
    assert (correct_count - majority_count) / len(scores) > 0.15
    assert sum(
        row.paths * row.accuracy for row in read_report(spark, tmp_path)
    ) == pytest.approx(correct_count)
    assert PipelineModel.load(f"{tmp_path}/model").stages


def test_duration_model_beats_median_baseline(spark, sample_dir, tmp_path):
    scores = jobs.trip_duration_prediction(spark, sample_dir, str(tmp_path)).toPandas()
    [metrics] = read_report(spark, tmp_path)
    assert metrics.mean_absolute_error < 0.85 * metrics.baseline_error
    absolute_errors = (scores.actual_seconds - scores.predicted_seconds).abs()
    assert absolute_errors.mean() == pytest.approx(metrics.mean_absolute_error)


def test_speed_model_beats_median_baseline(spark, large_dir, tmp_path):
    jobs.speed_prediction(spark, large_dir, str(tmp_path))
    [metrics] = read_report(spark, tmp_path)
    assert metrics.mean_absolute_error < 0.92 * metrics.baseline_error


def test_risk_model_ranks_incidents_and_is_calibrated(spark, large_dir, tmp_path):
    scores = jobs.incident_risk_model(spark, large_dir, str(tmp_path)).toPandas()
    positives, negatives = (
        scores.risk[scores.had_incident == label].to_numpy() for label in (True, False)
    )
    [metrics] = read_report(spark, tmp_path)
    assert metrics.roc_area == pytest.approx(
        (positives[:, None] > negatives).mean(), abs=0.005
    )
    assert metrics.roc_area > 0.6
    assert 0.5 < metrics.mean_risk / metrics.incident_share < 2


def test_forecast_beats_area_mean_baseline(spark, large_dir, tmp_path):
    volumes = jobs.traffic_volume_forecast(spark, large_dir, str(tmp_path))
    [metrics] = read_report(spark, tmp_path)
    assert metrics.root_mean_squared_error < 0.95 * metrics.baseline_error
    expected_sql = """
        WITH seen AS (
            SELECT floor(latitude * 10)::INT AS a, floor(longitude * 10)::INT AS b,
                date_trunc('hour', event_time) AS hour FROM traffic JOIN places USING (lat_lon)
        ), grid AS (
            SELECT a, b,
                unnest(range(DATE '2024-10-31', DATE '2024-11-04', INTERVAL 1 HOUR)) AS hour
            FROM (SELECT DISTINCT a, b FROM seen WHERE hour >= '2024-10-21' AND hour < '2024-10-31')
        )
        SELECT grid.*, count(seen.hour) FROM grid LEFT JOIN seen USING (a, b, hour) GROUP BY ALL"""
    assert_same_rows(
        volumes.drop("forecast"), query_with_shared_ctes(large_dir, expected_sql)
    )


def modify_later_paths(exports, column, value):
    should_modify = (col("span_begin") >= CUTOFF) & col(column).isNotNull()
    return exports.withColumn(column, when(should_modify, value).otherwise(col(column)))


def test_holdout_labels_do_not_leak_into_mode_classifier(spark, awkward_dir, tmp_path):
    exports = read_table(spark, awkward_dir, "location_history")
    original_scores = trips.classify_modes(exports, f"{tmp_path}/a")
    modified_scores = trips.classify_modes(
        modify_later_paths(exports, "activity", "Flying"), f"{tmp_path}/b"
    )
    assert_same_rows(original_scores.drop("activity"), modified_scores.drop("activity"))
    assert {row.predicted for row in original_scores.collect()} <= {
        "Driving",
        "Walking",
    }
    expected_sql = f"""SELECT history_id FROM paths
        WHERE seconds > 0 AND (activity IS NULL OR begin_utc >= '{CUTOFF}')"""
    assert_same_rows(
        original_scores.select("history_id"),
        query_with_shared_ctes(awkward_dir, expected_sql),
    )


def test_holdout_end_times_do_not_leak_into_duration_model(
    spark, awkward_dir, tmp_path
):
    exports = read_table(spark, awkward_dir, "location_history")
    modified_exports = modify_later_paths(exports, "span_end", "2025-01-01T00:00:00Z")
    original_scores, modified_scores = (
        {
            row.history_id: row.predicted_seconds
            for row in trips.predict_durations(df, f"{tmp_path}/{n}").collect()
        }
        for n, df in enumerate((exports, modified_exports))
    )
    assert (
        original_scores
        and original_scores.items() <= modified_scores.items()
        and min(original_scores.values()) > 0
    )


def test_holdout_speeds_do_not_leak_into_speed_model(spark, awkward_dir, tmp_path):
    vehicles, weather = read_tables(
        spark, awkward_dir, "vehicle_events", "weather_events"
    )
    is_scored = ~is_past("event_time", CUTOFF) & col("speed").between(0, 250)
    modified_vehicles = vehicles.withColumn(
        "speed", when(is_scored, 7.0).otherwise(col("speed"))
    )
    original_scores = driving.predict_speeds(vehicles, weather, f"{tmp_path}/a")
    modified_scores = driving.predict_speeds(
        modified_vehicles.repartition(3), weather, f"{tmp_path}/b"
    )
    assert_same_rows(original_scores.drop("speed"), modified_scores.drop("speed"))
    expected_sql = f"""SELECT event_id, speed FROM vehicle JOIN places USING (lat_lon)
        WHERE plausible AND device_id IS NOT NULL AND event_time >= '{CUTOFF}'"""
    assert_same_rows(
        original_scores.where("predicted_speed >= 0").drop("predicted_speed"),
        query_with_shared_ctes(awkward_dir, expected_sql),
    )


def test_holdout_incidents_do_not_leak_into_risk_model(spark, awkward_dir, tmp_path):
    *inputs, reports = read_tables(
        spark, awkward_dir, "vehicle_events", "weather_events", "emergency_events"
    )
    original_scores = driving.score_incident_risk(*inputs, reports, f"{tmp_path}/a")
    modified_scores = driving.score_incident_risk(
        *inputs, reports.where(is_past("event_time", CUTOFF)), f"{tmp_path}/b"
    )
    assert_same_rows(
        original_scores.drop("had_incident"), modified_scores.drop("had_incident")
    )
    expected_sql = f"""SELECT event_id, EXISTS (FROM emergency e WHERE incident_type <> 'None'
            AND e.device_id = fixes.device_id AND e.event_time = fixes.event_time)
        FROM fixes WHERE event_time >= '{CUTOFF}'"""
    assert_same_rows(
        original_scores.where("risk BETWEEN 0 AND 1").drop("risk"),
        query_with_shared_ctes(awkward_dir, expected_sql),
    )


def test_holdout_traffic_does_not_leak_into_forecast(spark, awkward_dir):
    traffic_events = read_table(spark, awkward_dir, "traffic_events")
    train_only_forecast = forecast.forecast_volumes(
        traffic_events.where(is_past("event_time", CUTOFF))
    )
    assert_same_rows(
        forecast.forecast_volumes(traffic_events).drop("actual"),
        train_only_forecast.drop("actual"),
    )


def test_empty_training_set_yields_null_predictions(spark, awkward_dir, tmp_path):
    exports, *events = read_tables(
        spark, awkward_dir, "location_history", "vehicle_events", "weather_events"
    )
    for scores in (
        trips.classify_modes(exports, f"{tmp_path}/a", cutoff="2000-01-01"),
        trips.predict_durations(exports, f"{tmp_path}/b", cutoff="2000-01-01"),
        driving.predict_speeds(*events, f"{tmp_path}/c", cutoff="2000-01-01"),
    ):
        assert {row[-1] for row in scores.collect()} == {None}


def test_single_class_training_set_predicts_that_class(spark, awkward_dir, tmp_path):
    exports, *events = read_tables(
        spark, awkward_dir, "location_history", "vehicle_events", "weather_events"
    )
    modes = trips.classify_modes(
        exports.withColumn("activity", lit("Walking")), f"{tmp_path}/a"
    )
    assert {row.predicted for row in modes.collect()} == {"Walking"}
    risks = driving.score_incident_risk(
        *events, make_df(spark, "emergency_events", []), f"{tmp_path}/b"
    )
    assert {row.risk for row in risks.collect()} == {0.0}


def test_driver_profiles_form_compact_clusters(spark, sample_dir, tmp_path):
    profiles = jobs.driver_profile_clusters(spark, sample_dir, str(tmp_path)).toPandas()
    features = profiles[["avg_speed", "stddev_speed", "night_share"]]
    scaled = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled.groupby(profiles.cluster_no).mean().to_numpy()
    squared_distances = ((scaled.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    assert len(centroids) == 3
    assert (squared_distances.argmin(axis=1) == profiles.cluster_no).mean() >= 0.95
    assert (
        np.choose(profiles.cluster_no, squared_distances.T).sum()
        <= 0.65 * (scaled**2).to_numpy().sum()
    )

    stored_centroids = spark.read.parquet(f"{tmp_path}/centres").drop("devices")
    assert_same_rows(
        stored_centroids, features.groupby(profiles.cluster_no).mean().itertuples()
    )
    expected_sql = """
        SELECT device_id, count(*), avg(speed), stddev_pop(speed),
            avg((hour(event_time) >= 22 OR hour(event_time) < 5)::INT)
        FROM gps WHERE plausible AND speed >= 5 AND device_id IS NOT NULL AND event_time IS NOT NULL
        GROUP BY device_id HAVING count(*) >= 10"""
    rows = profiles.drop(columns="cluster_no").itertuples(index=False)
    assert_same_rows(rows, query_with_shared_ctes(sample_dir, expected_sql))


def test_fast_night_trip_on_new_route_has_highest_anomaly_score(spark):
    def score_days(days):
        fixes, speeds = [], []
        for day, (hour, latitude, speed) in enumerate(days):
            for step in range(10):
                base_event = {"event_id": f"{day}-{step}", "device_id": "d"}
                base_event["event_time"] = at(day * 86_400 + hour * 3600 + step * 60)
                fixes += [
                    base_event | {"lat_lon": f"[{latitude + step / 100},1.005]"}
                ] * 2
                speeds += [base_event | {"speed": speed}, {}]
        tables = make_df(spark, "vehicle_events", fixes), make_df(
            spark, "gps_events", speeds
        )
        return habits.score_anomalies(*tables).orderBy("event_date").collect()

    commute = (8, 36.005, 35.0)
    detour = (8, 38.005, 35.0)
    night_trip = (2, 40.005, 140.0)
    scores = score_days([commute] * 4 + [detour, night_trip, commute])
    assert scores[0].anomaly_score is None and scores[0].fixes == 10
    ranked = sorted(scores[1:], key=lambda row: -row.anomaly_score)
    assert [row.event_date for row in ranked[:2]] == [
        date(2024, 11, 2),
        date(2024, 11, 1),
    ]
    assert scores[4].route_surprise > 3 > 0.2 > scores[4].hour_surprise
    assert_same_rows(score_days([commute] * 4 + [detour]), scores[:5])
