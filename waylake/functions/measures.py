"""Validation rules and summary statistics for sensor readings."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    array_min,
    array_remove,
    array_size,
    lit,
    lower,
    mode,
    struct,
    transform,
    trim,
    try_divide,
    when,
)

from waylake.functions.columns import ColumnOrName, bind, column

MAX_SPEED_KMH = 250


def finite(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < math.inf, column(value))


def is_plausible_speed(speed: ColumnOrName = "speed") -> Column:
    """Return true if the speed is in range. Faulty sensors report negative, huge or NaN speeds."""
    return column(speed).between(0, MAX_SPEED_KMH)


def plausible_speed(speed: ColumnOrName = "speed") -> Column:
    """Return the speed, or null for a faulty reading."""
    return when(is_plausible_speed(speed), column(speed))


def normalise_label(text: ColumnOrName) -> Column:
    """Trim and lowercase a label."""
    return lower(trim(text))


def most_frequent(value: ColumnOrName) -> Column:
    """Aggregate a low-cardinality column to its non-null mode, taking the lowest value on ties."""
    return mode(value, deterministic=True)


def weighted_mean(value: ColumnOrName, weight: ColumnOrName) -> Column:
    """Aggregate values to their weighted mean, or null if the weights sum to 0."""
    return try_divide(F.sum(column(value) * column(weight)), F.sum(weight))


def array_sum(values: ColumnOrName) -> Column:
    return aggregate(values, lit(0.0), lambda total, value: total + value)


def array_mean(values: ColumnOrName) -> Column:
    """Return the mean of an array's finite values, or null if there are none."""
    return bind(
        F.filter(values, lambda value: finite(value).isNotNull()),
        lambda finite_values: try_divide(
            array_sum(finite_values), array_size(finite_values)
        ),
    )


def array_most_frequent(values: ColumnOrName) -> Column:
    """Return the mode of an array's non-null values (lowest on ties), or null if there are none."""

    def compute_mode(non_null_values: Column) -> Column:
        candidates = transform(
            array_distinct(non_null_values),
            lambda value: struct(
                array_size(array_remove(non_null_values, value)).alias("others"),
                value.alias("value"),
            ),
        )
        return array_min(candidates)["value"]

    return bind(array_compact(values), compute_mode)
