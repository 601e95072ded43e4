"""Explode integer ranges into rows and union DataFrames."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, least, lit, sequence

from waylake.functions.columns import ColumnOrName, column

_CHUNK_SIZE = 10_000


def explode_range(
    df: DataFrame, first: ColumnOrName, last: ColumnOrName, output_col: str
) -> DataFrame:
    """Return one row per integer from ``first`` to ``last`` inclusive, dropping empty ranges.

    Values are generated in chunks, so a range that spans centuries because of a bad timestamp
    takes longer but never allocates one huge array.
    """
    first = column(first)
    last = column(last)
    chunk = col("_chunk")
    return (
        df.filter(first <= last)
        .withColumn("_chunk", explode(sequence(first, last, lit(_CHUNK_SIZE))))
        .withColumn(
            output_col, explode(sequence(chunk, least(chunk + (_CHUNK_SIZE - 1), last)))
        )
        .drop("_chunk")
    )


def explode_range_distributed(
    df: DataFrame, first: ColumnOrName, last: ColumnOrName, output_col: str
) -> DataFrame:
    """Like ``explode_range``, but repartition the chunks of very long ranges across all tasks.

    Rows with short ranges are not shuffled, though the input is read twice.
    """
    first = column(first)
    last = column(last)
    start = col("_start")
    is_long = last - first >= _CHUNK_SIZE
    chunk_starts = explode(sequence(first, last, lit(_CHUNK_SIZE)))
    chunks = df.filter(is_long).withColumn("_start", chunk_starts)
    n_tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    repartitioned = chunks.repartition(n_tasks, "_start")
    exploded_long = explode_range(
        repartitioned, start, least(start + (_CHUNK_SIZE - 1), last), output_col
    ).drop("_start")
    return explode_range(df.filter(~is_long), first, last, output_col).unionByName(
        exploded_long
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
