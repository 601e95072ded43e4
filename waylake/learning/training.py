"""Shared ML utilities: time-based splits, target encoding, model persistence and evaluation."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    get,
    inline,
    lit,
    percentile_approx,
    pmod,
    struct,
    when,
    xxhash64,
)

from waylake.functions import clock, measures
from waylake.functions.columns import ColumnOrName, column
from waylake.operators.salting import lookup_join
from waylake.sources import files
from waylake.sources.tables import read_folder, write_folder

# Models are trained on data before this time and evaluated on the rest.
CUTOFF = "2024-10-31"

_FOLDS = 5
# Smoothing: shrink each group's mean as if it had this many extra rows at the global mean.
_PRIOR_ROWS = 10
# Fitting makes dozens of passes over the data, so the overhead of tiny tasks adds up.
_MIN_ROWS_PER_TASK = 5_000
_MAX_ROWS_PER_TASK = 2_000_000


def is_past(time_col: str, cutoff: str) -> Column:
    return col(time_col) < clock.timestamp_literal(cutoff)


def feature(value: ColumnOrName, missing: float = -1.0) -> Column:
    """Cast to double and impute null or non-finite values with ``missing`` so no row is dropped."""
    return coalesce(measures.finite(column(value).cast("double")), lit(missing))


@dataclass(frozen=True)
class GroupEffects:
    """Target encoder: a group's effect is its label mean's smoothed deviation from the global mean.

    Groups such as devices or grid cells are too numerous to embed in a model, so the effects are
    stored as a table. Training rows get out-of-fold effects, split by day, to avoid target leakage.
    """

    groups: Mapping[str, Sequence[ColumnOrName]]
    time: str
    row_id: str
    path: str
    prior_rows: float = _PRIOR_ROWS

    def _fold(self) -> Column:
        return pmod(clock.slot_number(self.time, clock.DAY), lit(_FOLDS)).cast("int")

    def _key(self, name: str) -> Column:
        return xxhash64(*self.groups[name]).alias("_group")

    def fit(self, training: DataFrame, label_col: str) -> None:
        """Write each group's out-of-fold effects, followed by its effect over all folds."""
        memberships = [
            struct(lit(name).alias("kind"), self._key(name)) for name in self.groups
        ]
        deviations = training.select(
            self._fold().alias("fold"),
            (col(label_col) - training.agg(avg(label_col)).scalar()).alias("deviation"),
            array(*memberships).alias("memberships"),
        )

        def out_of_fold_effect(fold: int) -> Column:
            deviation = when(col("fold") != fold, col("deviation"))
            # Round so that floating-point summation order does not affect the fitted model.
            return F.round(F.sum(deviation) / (count(deviation) + self.prior_rows), 6)

        effects = array(*map(out_of_fold_effect, range(_FOLDS + 1))).alias("effects")
        by_group = (
            deviations.select("*", inline("memberships"))
            .groupBy("kind", "_group")
            .agg(effects)
        )
        write_folder(by_group, self.path, ["kind"])

    def add_to(self, df: DataFrame, was_fitted: Column) -> DataFrame:
        """Add a target-encoded column for each grouping, defaulting to 0 for unseen groups.

        ``was_fitted`` marks the rows that were passed to ``fit``.
        """
        schema = "kind string, _group bigint, effects array<double>"
        saved_effects = read_folder(df.sparkSession, self.path, schema)
        effect = get("effects", when(was_fitted, self._fold()).otherwise(_FOLDS))
        result = df
        for name in self.groups:
            joined = lookup_join(
                result.select("*", self._key(name)),
                saved_effects.filter(col("kind") == name).drop("kind"),
                ["_group"],
                spread_by=self.row_id,
                counts=df.groupBy(self._key(name)).count(),
            )
            result = joined.select(
                *result.columns, coalesce(effect, lit(0.0)).alias(name)
            )
        return result


def repartition_deterministically(df: DataFrame, id_col: str) -> DataFrame:
    """Repartition and sort based only on row IDs and row count, regardless of session config.

    Random forests and k-means sample by row position, so this makes them reproducible.
    """
    row_count = df.count()
    n_partitions = (
        max(
            math.isqrt(row_count // _MIN_ROWS_PER_TASK), row_count // _MAX_ROWS_PER_TASK
        )
        + 1
    )
    return df.repartition(n_partitions, id_col).sortWithinPartitions(id_col)


def fit_and_reload(
    training: DataFrame,
    feature_cols: Sequence[str],
    stages: Sequence[Estimator],
    root: str,
) -> PipelineModel | None:
    """Fit ``stages`` on ``feature_cols``, save the model under ``root`` and reload it.

    Scoring with the reloaded model verifies that it was fully saved. Returns None for empty input.
    """
    path = f"{root}/model"
    files.check_replaceable(training.sparkSession, path)
    training.persist()
    try:
        if not training.count():
            return None
        assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
        Pipeline(stages=[assembler, *stages]).fit(training).write().overwrite().save(
            path
        )
    finally:
        training.unpersist()
    return PipelineModel.load(path)


def predict(model: PipelineModel | None, df: DataFrame) -> DataFrame:
    """Add a ``prediction`` column, which is null when there is no model."""
    if model is None:
        return df.withColumn("prediction", lit(None).cast("double"))
    return model.transform(df)


def error_report(
    scores: DataFrame, training: DataFrame, label_col: str, prediction_col: str
) -> DataFrame:
    """Compute the MAE of the predictions and of a baseline that predicts the training median."""
    median = training.agg(percentile_approx(label_col, 0.5)).scalar()
    return scores.withColumn("baseline", median).agg(
        count("*").alias("scored_rows"),
        avg(F.abs(col(label_col) - col(prediction_col))).alias("mean_absolute_error"),
        avg(F.abs(col(label_col) - col("baseline"))).alias("baseline_error"),
    )
