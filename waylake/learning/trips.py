"""Travel mode classification and duration prediction for exported paths.

Each model writes its ``model``, ``scores`` and evaluation ``report`` under ``root``.
"""

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import StringIndexer
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    avg,
    col,
    count,
    element_at,
    exp,
    get,
    hour,
    lit,
    log,
    sort_array,
    try_divide,
)

from waylake.functions import clock, geo, measures, paths
from waylake.functions.columns import all_not_null
from waylake.learning.training import (
    CUTOFF,
    GroupEffects,
    error_report,
    feature,
    fit_and_reload,
    repartition_deterministically,
    is_past,
    predict,
)
from waylake.records import history
from waylake.session import checkpoint
from waylake.sources.tables import write_folder

# Added to the straight-line distance, since a round trip has zero displacement but takes time.
_MIN_DISTANCE_KM = 0.1


def _straight_line_km() -> Column:
    return geo.distance_km(element_at("points", 1), element_at("points", -1))


def classify_modes(exports: DataFrame, root: str, cutoff: str = CUTOFF) -> DataFrame:
    """Train a travel mode classifier on labelled pre-cutoff paths and classify all other paths."""
    hours = col("seconds") / clock.HOUR
    n_points = array_size("points")
    km = col("km")

    def step_speed(quantile: float) -> Column:
        return get("steps", ((n_points - 2) * quantile).cast("int")) * n_points / hours

    features = {
        "length_km": km,
        "minutes": hours * 60,
        "speed": km / hours,
        "reported_speed": col("distance") / 1000 / hours,
        "slow_step": step_speed(0.1),
        "usual_step": step_speed(0.5),
        "fast_step": step_speed(0.9),
        "straightness": try_divide(_straight_line_km(), km),
        "seconds_per_point": col("seconds") / n_points,
    }
    examples = checkpoint(
        history.parse_valid_paths(history.filter_positive_duration(exports))
        .withColumn(
            "steps", sort_array(paths.map_consecutive_pairs("points", geo.distance_km))
        )
        .withColumn("km", measures.array_sum("steps"))
        .select(
            "history_id",
            "activity",
            (is_past("begin_utc", cutoff) & all_not_null("activity")).alias("teaches"),
            *[feature(value).alias(name) for name, value in features.items()],
        )
    )
    stages = [
        StringIndexer(
            inputCol="activity", outputCol="label", stringOrderType="alphabetAsc"
        ),
        RandomForestClassifier(numTrees=30, maxDepth=7, minInstancesPerNode=2, seed=1),
    ]
    training = repartition_deterministically(examples.filter("teaches"), "history_id")
    model = fit_and_reload(training, list(features), stages, root)

    # Rename the label column so that the model cannot read it during scoring.
    holdout = examples.filter(~col("teaches")).withColumnRenamed("activity", "stored")
    labels = lit(model.stages[1].labels if model else None).cast("array<string>")
    predictions = predict(model, holdout).select(
        "history_id",
        col("stored").alias("activity"),
        get(labels, col("prediction").cast("int")).alias("predicted"),
    )
    scores = write_folder(predictions, f"{root}/scores")
    write_folder(accuracy_report(scores), f"{root}/report")
    return scores


def accuracy_report(scores: DataFrame) -> DataFrame:
    """Return the number of scored paths and the accuracy for each recorded travel mode."""
    is_correct = (col("predicted") == col("activity")).cast("int")
    per_mode = scores.filter(all_not_null("activity")).groupBy("activity")
    return per_mode.agg(count("*").alias("paths"), avg(is_correct).alias("accuracy"))


def predict_durations(exports: DataFrame, root: str, cutoff: str = CUTOFF) -> DataFrame:
    """Predict post-cutoff trip durations from endpoints, start time, travel mode and device.

    The target is log pace, in seconds per straight-line kilometre. This generalises to trips
    longer than any in the training data and keeps every prediction positive.
    """
    origin = element_at("points", 1)
    examples = checkpoint(
        history.parse_valid_paths(history.filter_positive_duration(exports))
        .filter(array_size("points") >= 2)
        .select(
            "history_id",
            "device_id",
            "activity",
            "begin_utc",
            col("seconds").alias("actual_seconds"),
            (_straight_line_km() + _MIN_DISTANCE_KM).alias("km"),
            hour(clock.to_local("begin_utc")).alias("hour"),
            clock.is_weekend(clock.to_local("begin_utc")).alias("weekend"),
            *geo.cell_columns(geo.AREA_GRID, origin["latitude"], origin["longitude"]),
        )
    )
    is_training = is_past("begin_utc", cutoff)
    labelled = examples.withColumn("label", log(col("actual_seconds") / col("km")))

    groups = {
        "mode": ["activity"],
        "device": ["device_id", "activity"],
        "area": geo.CELL_KEYS,
    }
    effects = GroupEffects(
        groups, "begin_utc", "history_id", f"{root}/effects", prior_rows=3
    )
    effects.fit(labelled.filter(is_training), "label")
    encoded = effects.add_to(labelled, was_fitted=is_training)

    forest = RandomForestRegressor(
        numTrees=30,
        maxDepth=6,
        minInstancesPerNode=8,
        featureSubsetStrategy="0.7",
        seed=1,
    )
    training = repartition_deterministically(encoded.filter(is_training), "history_id")
    model = fit_and_reload(training, ["km", "hour", "weekend", *groups], [forest], root)

    seconds = (exp("prediction") * col("km")).alias("predicted_seconds")
    predictions = predict(model, encoded.filter(~is_training)).select(
        "history_id", "actual_seconds", seconds
    )
    scores = write_folder(predictions, f"{root}/scores")
    report = error_report(
        scores, examples.filter(is_training), "actual_seconds", "predicted_seconds"
    )
    write_folder(report, f"{root}/report")
    return scores
