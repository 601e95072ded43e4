"""Exact percentiles for arbitrarily large groups."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, log1p, signum, when

from waylake.functions.columns import with_columns_computed_once

# Log-scale bins are 0.4% wide: about 1,400 cover all speeds, and 4,400 cover a year in seconds.
_BINS_PER_LOG_UNIT = 256


def exact_percentiles(
    rows: DataFrame, keys: Sequence[str], value: str, **percentiles: float
) -> DataFrame:
    """Compute the named percentiles per group, interpolating at sorted position p * (n - 1).

    Spark's ``percentile`` holds all distinct values of a group in one task's memory. This instead
    uses a histogram to find the bins containing the required positions, and sorts only those bins.
    Rows with a null key or value are excluded.
    """
    bin_number = floor(signum(value) * log1p(F.abs(value)) * _BINS_PER_LOG_UNIT)
    value_counts = rows.groupBy(*keys, value).agg(count(value).alias("_count"))
    binned_counts = with_columns_computed_once(value_counts, _bin=bin_number)
    positions = {
        name: (col("_total") - 1) * fraction for name, fraction in percentiles.items()
    }

    def contains(position: Column) -> Column:
        return (col("_below") <= position) & (position < col("_below") + col("_count"))

    def count_below(*partition_cols: str, order_by: str) -> Column:
        running_total = F.sum("_count").over(
            Window.partitionBy(*partition_cols).orderBy(order_by)
        )
        return running_total - col("_count")

    def interpolate(position: Column) -> Column:
        lower = F.max(when(contains(floor(position)), col(value)))
        upper = F.max(when(contains(ceil(position)), col(value)))
        return lower + (upper - lower) * F.max(position - floor(position))

    target_bins = (
        binned_counts.groupBy(*keys, "_bin")
        .agg(F.sum("_count").alias("_count"))
        .withColumn("_below", count_below(*keys, order_by="_bin"))
        .withColumn("_total", F.sum("_count").over(Window.partitionBy(*keys)))
        .filter(
            reduce(
                or_,
                [
                    contains(floor(pos)) | contains(ceil(pos))
                    for pos in positions.values()
                ],
            )
        )
        .drop("_count")
    )
    return (
        binned_counts.join(target_bins, [*keys, "_bin"])
        .withColumn(
            "_below", col("_below") + count_below(*keys, "_bin", order_by=value)
        )
        .groupBy(*keys)
        .agg(
            *[interpolate(position).alias(name) for name, position in positions.items()]
        )
    )
