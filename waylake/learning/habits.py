"""Unsupervised models for driver clustering and daily anomaly detection per device."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    floor,
    hour,
    inline,
    lit,
    log2,
    row_number,
    stddev_pop,
    struct,
    when,
)

from waylake.functions import clock, geo, measures
from waylake.functions.columns import all_not_null
from waylake.learning.training import repartition_deterministically
from waylake.operators.ranges import union_by_name
from waylake.records import events
from waylake.records.events import DEVICE_TIME_KEY, event_date
from waylake.session import checkpoint, run_concurrently

MIN_MOVING_SPEED_KMH = 5
MIN_READINGS = 10
N_CLUSTERS = 3
# k-means converges to a local optimum, so run it with several seeds and keep the lowest-cost model.
_KMEANS_RUNS = 4
_CLUSTER_FEATURES = ["avg_speed", "stddev_speed", "night_share"]

_HOURS_PER_BLOCK = 2
_KMH_PER_BAND = 15
_ANOMALY_DIMENSIONS = ["route", "hour", "speed"]


def cluster_drivers(gps_events: DataFrame) -> DataFrame:
    """Return driving features and ``cluster_no`` for each device with enough moving readings."""
    is_moving = col("speed").between(MIN_MOVING_SPEED_KMH, measures.MAX_SPEED_KMH)
    moving_events = gps_events.filter(all_not_null(*DEVICE_TIME_KEY) & is_moving)
    at_night = clock.is_night("event_time").cast("int").alias("at_night")
    device_features = (
        events.deduplicate_events(moving_events, "device_id", "speed", at_night)
        .groupBy("device_id")
        .agg(
            count("*").alias("readings"),
            avg("speed").alias("avg_speed"),
            stddev_pop("speed").alias("stddev_speed"),
            avg("at_night").alias("night_share"),
        )
        .filter(col("readings") >= MIN_READINGS)
    )
    drivers = checkpoint(repartition_deterministically(device_features, "device_id"))
    driver_count, *feature_stats = drivers.agg(
        count("*"), *[array(avg(name), stddev_pop(name)) for name in _CLUSTER_FEATURES]
    ).first()
    if not driver_count:
        return drivers.withColumn("cluster_no", lit(0))

    scaled = [
        (col(name) - mean) / stddev if stddev else lit(0.0)
        for name, (mean, stddev) in zip(_CLUSTER_FEATURES, feature_stats)
    ]
    points = drivers.withColumn("features", array_to_vector(array(*scaled)))
    estimators = [
        KMeans(
            k=N_CLUSTERS, seed=seed, maxIter=50, tol=0.005, predictionCol="cluster_no"
        )
        for seed in range(_KMEANS_RUNS)
    ]
    models = run_concurrently(
        points.sparkSession, *[partial(kmeans.fit, points) for kmeans in estimators]
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(points).drop("features")


def summarize_clusters(drivers: DataFrame) -> DataFrame:
    """Return the size and unscaled feature means of each cluster."""
    means = [avg(name).alias(name) for name in _CLUSTER_FEATURES]
    return drivers.groupBy("cluster_no").agg(count("*").alias("devices"), *means)


def score_anomalies(vehicle_events: DataFrame, gps_events: DataFrame) -> DataFrame:
    """Compute an anomaly score per device and day, using only that device's earlier days.

    Street cells and hour bins come from fixes, and speed bins from GPS readings. A value seen on
    k of n earlier days has probability p = (k + 1/2) / (n + 1) and surprisal -log2(p).
    ``<habit>_surprise`` is the mean surprisal of the day's readings in one dimension, in bits, and
    ``anomaly_score`` is the mean across dimensions. A short history limits how high the score can
    be, and a device's first day has a null score.
    """

    def make_observation(dimension: str, *values: Column) -> Column:
        return struct(
            lit(dimension).alias("habit"), concat_ws(":", *values).alias("value")
        )

    day_keys = ["device_id", "event_date"]
    fix_observations = array(
        make_observation("route", *geo.cell_columns(geo.STREET_GRID)),
        make_observation("hour", floor(hour("event_time") / _HOURS_PER_BLOCK)),
    )
    speed_observations = array(
        make_observation("speed", floor(col("speed") / _KMH_PER_BAND))
    )
    fixes = events.fixes(vehicle_events)
    speeds = events.deduplicate_by_device_time(
        gps_events.filter(measures.is_plausible_speed()), "speed"
    )
    observed = union_by_name(
        df.select("device_id", event_date(), inline(observations))
        for df, observations in (
            (fixes, fix_observations),
            (speeds, speed_observations),
        )
    )

    def count_earlier_days(*keys: str) -> Column:
        # After aggregation, each window partition has one row per date.
        return (
            row_number().over(
                Window.partitionBy("device_id", *keys).orderBy("event_date")
            )
            - 1
        )

    surprisal = log2(col("history") + 1) - col("familiarity")
    dimension_scores = (
        observed.groupBy(*day_keys, "habit", "value")
        .count()
        .withColumn("seen", count_earlier_days("habit", "value"))
        .groupBy(*day_keys, "habit")
        .agg(
            F.sum("count").alias("readings"),
            measures.weighted_mean(log2(col("seen") + 0.5), "count").alias(
                "familiarity"
            ),
        )
        .withColumn("history", count_earlier_days("habit"))
        .withColumn("surprise", when(col("history") > 0, surprisal))
    )

    def pivot_metric(dimension: str, metric_col: str) -> Column:
        return F.max(when(col("habit") == dimension, col(metric_col)))

    return dimension_scores.groupBy(*day_keys).agg(
        coalesce(pivot_metric("route", "readings"), lit(0)).alias("fixes"),
        coalesce(pivot_metric("speed", "readings"), lit(0)).alias("speed_readings"),
        F.max("history").alias("earlier_days"),
        *[
            pivot_metric(dim, "surprise").alias(f"{dim}_surprise")
            for dim in _ANOMALY_DIMENSIONS
        ],
        avg("surprise").alias("anomaly_score"),
    )
