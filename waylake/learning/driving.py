"""Event-level models for speed prediction and incident risk scoring.

Each writes its ``examples``, ``model``, ``scores`` and evaluation ``report`` under ``root``.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    greatest,
    hour,
    least,
    lit,
    rint,
    try_divide,
    when,
)

from waylake.functions import clock, geo, measures
from waylake.functions.columns import all_not_null
from waylake.learning.training import (
    CUTOFF,
    GroupEffects,
    error_report,
    feature,
    fit_and_reload,
    is_past,
    predict,
)
from waylake.operators.salting import salted_join
from waylake.records import events
from waylake.records.events import (
    CAR_COLUMNS,
    IDENTITY_COLUMNS,
    DEVICE_TIME_KEY,
    POSITION_COLUMNS,
)
from waylake.sources.tables import write_folder

# Grid resolution in cells per degree, fine enough to separate adjacent streets.
_BLOCK_GRID = 500
_NEAR_FREEZING_CELSIUS = 1
_HEAVY_RAIN_MM = 5
# Bin widths used to discretise the remaining weather features for the speed model.
_BIN_WIDTHS = {
    "temperature": 5,
    "humidity": 20,
    "wind_speed": 10,
    "wind_direction": 90,
    "air_quality_index": 100,
}
# Risk scores are rounded to this many decimals when computing ROC AUC.
_RISK_DECIMALS = 4


def _weather_conditions(weather_events: DataFrame) -> DataFrame:
    """Return one row of weather measurements per device and timestamp."""
    return events.deduplicate_by_device_time(
        weather_events, "precipitation", *_BIN_WIDTHS
    ).drop("event_id")


def _capped_precipitation_mm() -> Column:
    """Return precipitation capped at the heavy rain threshold, or 0 if it is missing."""
    return least(greatest(feature("precipitation"), lit(0.0)), lit(_HEAVY_RAIN_MM))


def predict_speeds(
    vehicle_events: DataFrame,
    weather_events: DataFrame,
    root: str,
    cutoff: str = CUTOFF,
) -> DataFrame:
    """Predict post-cutoff event speeds from location, heading, device, car, hour and weather.

    Each feature group is target-encoded, and a linear regression combines the encodings. On this
    data it is as accurate as a random forest, and needs one pass instead of one per tree level.
    """
    valid_events = events.get_located_events(
        vehicle_events.filter(
            all_not_null(*DEVICE_TIME_KEY) & measures.is_plausible_speed()
        )
    )
    heading = measures.normalise_label("direction").alias("heading")
    readings = events.deduplicate_events(
        valid_events,
        *DEVICE_TIME_KEY,
        *POSITION_COLUMNS,
        "speed",
        heading,
        *CAR_COLUMNS,
    )
    # A stuck device clock can give any number of events the same timestamp, skewing the join.
    key_counts = vehicle_events.groupBy(*DEVICE_TIME_KEY).count()
    enriched = salted_join(
        readings,
        _weather_conditions(weather_events),
        DEVICE_TIME_KEY,
        "event_id",
        counts=key_counts,
    )
    binned = {
        name: rint(measures.finite(name) / width) for name, width in _BIN_WIDTHS.items()
    }
    cleaned = {
        "precipitation": ceil(_capped_precipitation_mm()),
        "fuel_type": measures.normalise_label("fuel_type"),
    }
    examples = write_folder(enriched.withColumns(binned | cleaned), f"{root}/examples")
    is_training = is_past("event_time", cutoff)

    groups = {
        "street": geo.cell_columns(geo.STREET_GRID),
        "lane": [*geo.cell_columns(_BLOCK_GRID), "heading"],
        "device": ["device_id"],
        "hour": [clock.is_weekend("event_time"), hour("event_time")],
        "car": CAR_COLUMNS,
        "rain": ["precipitation"],
        "warmth": ["temperature", "humidity"],
        "air": ["wind_speed", "wind_direction", "air_quality_index"],
    }
    effects = GroupEffects(groups, "event_time", "event_id", f"{root}/effects")
    effects.fit(examples.filter(is_training), "speed")
    encoded = effects.add_to(examples, was_fitted=is_training)

    regression = LinearRegression(labelCol="speed", solver="normal", regParam=0.01)
    training = encoded.filter(is_training).select("speed", *groups)
    model = fit_and_reload(training, list(groups), [regression], root)

    speed = when(col("prediction") < 0, 0.0).otherwise(col("prediction"))
    predictions = predict(model, encoded.filter(~is_training)).select(
        "event_id", "speed", speed.alias("predicted_speed")
    )
    scores = write_folder(predictions, f"{root}/scores")
    report = error_report(
        scores, examples.filter(is_training), "speed", "predicted_speed"
    )
    write_folder(report, f"{root}/report")
    return scores


def ranking_report(scores: DataFrame) -> DataFrame:
    """Compute the ROC AUC of ``risk``, the mean predicted risk and the observed incident rate."""
    levels = scores.groupBy(F.round("risk", _RISK_DECIMALS).alias("level")).agg(
        count_if("had_incident").cast("double").alias("hits"),
        count_if(~col("had_incident")).cast("double").alias("calm"),
        F.sum("risk").alias("risk"),
    )
    # There are at most 10,001 levels, so a single-partition window is safe.
    negatives_below = F.sum("calm").over(Window.orderBy("level")) - col("calm") / 2
    row_count = F.sum(col("hits") + col("calm"))
    return levels.withColumn("outranked", negatives_below).agg(
        row_count.cast("long").alias("scored_rows"),
        (F.sum("hits") / row_count).alias("incident_share"),
        (F.sum("risk") / row_count).alias("mean_risk"),
        try_divide(measures.weighted_mean("outranked", "hits"), F.sum("calm")).alias(
            "roc_area"
        ),
    )


def score_incident_risk(
    vehicle_events: DataFrame,
    weather_events: DataFrame,
    emergency_events: DataFrame,
    root: str,
    cutoff: str = CUTOFF,
) -> DataFrame:
    """Predict incident probability per post-cutoff fix from speed, location, time and weather."""
    fixes = events.fixes(vehicle_events, measures.plausible_speed().alias("speed"))
    features = {
        "kmh": feature("speed", missing=0.0),
        "standing": feature(col("speed") < 1, missing=0.0),
        "night": feature(clock.is_night("event_time")),
        "rain": _capped_precipitation_mm(),
        "rain_unknown": feature(measures.finite("precipitation").isNull()),
        "freezing": feature(col("temperature") < _NEAR_FREEZING_CELSIUS, missing=0.0),
    }
    enriched = (
        fixes.join(_weather_conditions(weather_events), DEVICE_TIME_KEY, "left")
        .join(
            events.get_incident_device_times(emergency_events), DEVICE_TIME_KEY, "left"
        )
        .withColumns({**features, "label": all_not_null("had_incident").cast("double")})
    )
    examples = write_folder(
        enriched.select(*IDENTITY_COLUMNS, *POSITION_COLUMNS, "label", *features),
        f"{root}/examples",
    )
    is_training = is_past("event_time", cutoff)

    # Incidents are rare, so per-street rates are noisy and need strong smoothing.
    groups = {"street": geo.cell_columns(geo.STREET_GRID)}
    effects = GroupEffects(
        groups, "event_time", "event_id", f"{root}/effects", prior_rows=100
    )
    effects.fit(examples.filter(is_training), "label")
    encoded = effects.add_to(examples, was_fitted=is_training)

    regression = LogisticRegression(family="binomial", regParam=0.001, tol=1e-4)
    training = encoded.filter(is_training).select("label", *features, *groups)
    model = fit_and_reload(training, [*features, *groups], [regression], root)

    # Without training data there are no known incidents, so the risk defaults to 0.
    risk = vector_to_array("probability")[1] if model else lit(0.0)
    predictions = predict(model, encoded.filter(~is_training)).select(
        "event_id", (col("label") == 1).alias("had_incident"), risk.alias("risk")
    )
    scores = write_folder(predictions, f"{root}/scores")
    write_folder(ranking_report(scores), f"{root}/report")
    return scores
