"""Skew-resistant window operations that never process a whole series in one task.

``Window.partitionBy("device_id")`` sends all rows of a device to one task, and the factory-default
device id alone accounts for a large share of every table. These operators split each series into
slices, process the slices in parallel, and propagate only one or two rows per slice across slice
boundaries. The results are identical to those of a regular window.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    floor,
    lag,
    lead,
    lit,
    log1p,
    monotonically_increasing_id,
    posexplode,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from waylake.functions import clock
from waylake.functions.columns import ColumnOrName, column, all_not_null
from waylake.session import checkpoint

SLICE = "_slice"
IS_OVERLAP = "_borrowed"

# The offset between consecutive partitions in ``monotonically_increasing_id``.
_IDS_PER_PARTITION = 2**33

# An aggregate function that can be applied to its own results (sum, min, max), and its input.
AggregateSpec = tuple[Callable[[str], Column], ColumnOrName]
# A function of two consecutive rows, each passed as a struct.
RowPairFunction = Callable[[Column, Column], Column]


@dataclass(frozen=True)
class Series:
    """The partition keys, sort order and slicing expression of an ordered series.

    ``order_by`` should define a total order. ``slice_by`` must be non-null and non-decreasing in
    that order. If it is omitted, Spark samples the rows and range-partitions them evenly. This
    costs an extra shuffle, but also splits large groups of rows that differ only by id. With
    ``in_order``, running aggregates are returned sorted by ``keys`` and ``order_by``, so no
    separate sort is needed.
    """

    keys: Sequence[str]
    order_by: Sequence[str]
    slice_by: Column | None = None
    in_order: bool = False

    @classmethod
    def in_time(
        cls, keys: Sequence[str], order_by: Sequence[str], slice_seconds: int
    ) -> "Series":
        """Create a series with fixed-duration slices on its first sort column, a timestamp."""
        return cls(keys, order_by, clock.slot_number(order_by[0], slice_seconds))

    def cut(self, df: DataFrame) -> DataFrame:
        """Assign each row to a slice by adding the ``SLICE`` column."""
        if self.slice_by is not None:
            return df.withColumn(SLICE, self.slice_by)
        sort_columns = [*self.keys, *self.order_by]
        partitioned = df.repartitionByRange(*sort_columns).sortWithinPartitions(
            *sort_columns
        )
        # Each slice is 1/64 larger than the last, so any partition has at most a few hundred:
        # enough to hash evenly across downstream tasks, and few enough to propagate totals cheaply.
        row_offset = monotonically_increasing_id() % _IDS_PER_PARTITION
        local_slice_id = floor(log1p(row_offset / 1000) * 64)
        slice_id = (
            spark_partition_id().cast("long") * _IDS_PER_PARTITION + local_slice_id
        )
        # Checkpoint to fix the range boundaries, which would be resampled on every evaluation.
        return checkpoint(partitioned.withColumn(SLICE, slice_id))

    @property
    def within_slice(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, SLICE).orderBy(*self.order_by)


def with_preceding_aggregate(
    df: DataFrame, series: Series, name: str, aggregate: AggregateSpec
) -> DataFrame:
    """Add an aggregate over all preceding rows of the series; it is null for the first row.

    Each slice gets one extra carry-over row holding the aggregate of all preceding slices.
    """
    agg_func, value = aggregate
    preceding_frame = (Window.unboundedPreceding, -1)
    sliced = series.cut(df).withColumns({name: column(value), IS_OVERLAP: lit(False)})

    preceding_slices = (
        Window.partitionBy(*series.keys).orderBy(SLICE).rowsBetween(*preceding_frame)
    )
    carry_rows = (
        sliced.groupBy(*series.keys, SLICE)
        .agg(agg_func(name).alias(name))
        .withColumns(
            {name: agg_func(name).over(preceding_slices), IS_OVERLAP: lit(True)}
        )
    )
    slice_window = series.within_slice.orderBy(desc(IS_OVERLAP), *series.order_by)
    combined = sliced.unionByName(carry_rows, allowMissingColumns=True)
    if series.in_order:
        combined = combined.repartitionByRange(*series.keys, SLICE)
    return (
        combined.withColumn(
            name, agg_func(name).over(slice_window.rowsBetween(*preceding_frame))
        )
        .filter(~col(IS_OVERLAP))
        .drop(SLICE, IS_OVERLAP)
    )


def with_row_number(df: DataFrame, series: Series, name: str, start: int) -> DataFrame:
    """Add a bigint row number within each series, beginning at ``start``."""
    counted = with_preceding_aggregate(df, series, name, (F.sum, lit(1).cast("long")))
    return counted.withColumn(name, coalesce(name, lit(0)) + start)


def with_neighbours(df: DataFrame, series: Series, *columns: str) -> DataFrame:
    """Add ``previous`` and ``next``: the lag and lead of ``columns`` as structs, across any gap.

    Only the first and last row of each slice need values from other slices.
    """
    row_struct = struct(*columns)
    sliced = series.cut(df).withColumns(
        {
            "previous": lag(row_struct).over(series.within_slice),
            "next": lead(row_struct).over(series.within_slice),
        }
    )
    is_boundary = col("previous").isNull() | col("next").isNull()
    boundary_window = Window.partitionBy(*series.keys).orderBy(*series.order_by)
    boundary_rows = sliced.filter(is_boundary).withColumns(
        {
            "previous": coalesce("previous", lag(row_struct).over(boundary_window)),
            "next": coalesce("next", lead(row_struct).over(boundary_window)),
        }
    )
    return sliced.filter(~is_boundary).unionByName(boundary_rows).drop(SLICE)


def with_overlapping_slices(
    df: DataFrame, time_column: str, slice_seconds: int, lookback_seconds: int
) -> DataFrame:
    """Add ``SLICE``, and copy the rows of the preceding ``lookback_seconds`` into each slice.

    The copies are flagged with ``IS_OVERLAP``. Any calculation that stays within the lookback
    period can then run on each slice independently, with a single shuffle.
    """
    first_slice = clock.slot_number(time_column, slice_seconds)
    last_slice = clock.slot_number(
        clock.add_seconds(time_column, lookback_seconds), slice_seconds
    )
    exploded = df.select(
        "*", posexplode(sequence(first_slice, last_slice)).alias(IS_OVERLAP, SLICE)
    )
    return exploded.withColumn(IS_OVERLAP, col(IS_OVERLAP) > 0)


def collapse_runs(
    df: DataFrame,
    series: Series,
    is_same_run: RowPairFunction,
    aggregates: Mapping[str, AggregateSpec] | None = None,
    step: RowPairFunction | None = None,
    keep: Column | None = None,
) -> DataFrame:
    """Return one row per maximal run of adjacent rows matching ``is_same_run`` (gaps and islands).

    Each run has the series keys, its ``first`` and ``last`` row as structs, its row count ``rows``,
    the given ``aggregates``, and ``steps``, the sum of ``step`` over consecutive row pairs. Runs
    that fail the ``keep`` predicate are filtered out, most of them before the next shuffle.
    """
    keep = lit(True) if keep is None else keep
    aggregates = {
        **(aggregates or {}),
        "rows": (F.sum, lit(1)),
        "steps": (F.sum, lit(0.0)),
    }
    value_columns = [
        name for name in df.columns if name not in (*series.keys, *series.order_by)
    ]
    row_struct = struct(*series.order_by, *value_columns)

    def merge_adjacent_runs(runs: DataFrame, can_merge: Column) -> DataFrame:
        window = series.within_slice.orderBy(
            *[f"first.{name}" for name in series.order_by]
        )
        previous_row = col("_before")
        first_row = col("first")
        is_continuation = col("_joins")
        should_merge = (
            can_merge & previous_row.isNotNull() & is_same_run(previous_row, first_row)
        )
        flagged = runs.withColumn("_before", lag("last").over(window)).withColumn(
            "_joins", coalesce(should_merge, lit(False))
        )
        if step:
            boundary_step = when(
                is_continuation, step(previous_row, first_row)
            ).otherwise(0.0)
            flagged = flagged.withColumn("steps", col("steps") + boundary_step)
        cumulative_window = window.rowsBetween(Window.unboundedPreceding, 0)
        return (
            flagged.withColumn(
                "_run", count_if(~is_continuation).over(cumulative_window)
            )
            .groupBy(*series.keys, SLICE, "_run")
            .agg(
                F.min("first").alias("first"),
                F.max("last").alias("last"),
                *[
                    agg_func(name).alias(name)
                    for name, (agg_func, _) in aggregates.items()
                ],
            )
        )

    single_row_runs = series.cut(df).select(
        *series.keys,
        SLICE,
        row_struct.alias("first"),
        row_struct.alias("last"),
        *[column(value).alias(name) for name, (_, value) in aggregates.items()],
    )
    partial_runs = merge_adjacent_runs(single_row_runs, lit(True))

    # Only the first and last run of a slice can cross a slice boundary. Move them to a shared null
    # slice per series for merging; the complete runs between them stay in their own slice.
    is_first = col("_run") == 1
    is_last = col("_run") == F.max("_run").over(Window.partitionBy(*series.keys, SLICE))
    target_slice = when(~is_first & ~is_last, col(SLICE))
    regrouped = partial_runs.withColumns(
        {"_opens": is_first, SLICE: target_slice}
    ).filter(~all_not_null(SLICE) | keep)
    return (
        merge_adjacent_runs(regrouped, col("_opens")).filter(keep).drop(SLICE, "_run")
    )
