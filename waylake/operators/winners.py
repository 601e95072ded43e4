"""Deduplication and ranking: select the first, last or top N rows per key."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, struct

from waylake.functions.columns import ColumnOrName


def _one_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    # Structs compare field by field, so the sort columns must precede the remaining columns.
    key_and_sort_columns = {
        *keys,
        *[name for name in order_by if isinstance(name, str)],
    }
    row_struct = struct(
        *order_by, *[name for name in df.columns if name not in key_and_sort_columns]
    )
    deduplicated = df.groupBy(*keys).agg(agg_func(row_struct).alias("_winner"))
    return deduplicated.select(*keys, "_winner.*").select(*df.columns)


def first_per_key(
    df: DataFrame, keys: Sequence[str], *order_by: ColumnOrName
) -> DataFrame:
    """Return the first row per key in sort order. Each task shuffles at most one row per key."""
    return _one_per_key(df, keys, order_by, F.min)


def last_per_key(
    df: DataFrame, keys: Sequence[str], *order_by: ColumnOrName
) -> DataFrame:
    """Return the last row per key in sort order. Nulls sort first."""
    return _one_per_key(df, keys, order_by, F.max)


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    limit: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key, numbered from 1 in ``rank_column``.

    For limits up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000), Spark also applies
    the limit before the shuffle, so no single task receives all rows of a hot key.
    """
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(rank_column, row_number().over(window)).filter(
        col(rank_column) <= limit
    )
