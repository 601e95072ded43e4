"""Spark helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator
from typing import TypeVar

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, max_by, struct, to_json

from waylake.functions.columns import ColumnOrName, column
from waylake.llm.arrays import slice_bounds, iter_with_memory_release
from waylake.operators.salting import fits_broadcast
from waylake.session import checkpoint

T = TypeVar("T")


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def broadcast_with_code(spark: SparkSession, value: T) -> Callable[[], T]:
    """Broadcast an instance of one of this package's classes along with its class definition.

    Tasks call the returned getter to obtain their Python worker's copy, cached across tasks.
    """
    broadcast = spark.sparkContext.broadcast({"pickled": cloudpickle.dumps(value)})

    def get_value() -> T:
        cache = broadcast.value
        if "object" not in cache:
            cache["object"] = cloudpickle.loads(cache["pickled"])
        return cache["object"]

    return get_value


def checkpoint_and_release_shuffle(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and clean up the shuffle files used to compute it."""
    checkpointed = checkpoint(df)
    df.rdd.cleanShuffleDependencies(blocking=True)
    return checkpointed


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", order_by: str = "text"
) -> DataFrame:
    """Drop rows with a null ``key`` and keep the row with the greatest ``order_by`` for each key.

    Only the key column is shuffled unless duplicates are found.
    """
    df = df.filter(col(key).isNotNull())
    if df.groupBy(key).count().filter(col("count") > 1).count() == 0:
        return df
    row_struct = struct("*")
    ranked = df.select(
        key,
        row_struct.alias("row"),
        struct(order_by, to_json(row_struct)).alias("rank"),
    )
    return ranked.groupBy(key).agg(max_by("row", "rank").alias("row")).select("row.*")


def select_unique_docs(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, deduplicated by ``doc_id``."""
    return deduplicate_by_key(
        docs.select(col("doc_id").cast("long"), col("text").cast("string"))
    )


def exclude_doc_ids(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join ``excluded`` on ``doc_id``, broadcasting small id lists to avoid shuffling text."""
    ids = checkpoint(excluded.select(col("doc_id").alias("unwanted")))
    ids = F.broadcast(ids) if fits_broadcast(ids) else ids
    return docs.join(ids, docs["doc_id"] == ids["unwanted"], "left_anti")


def most_frequent(counts: DataFrame, limit: int) -> DataFrame:
    """Return up to ``limit`` rows with the highest ``count``. Ties are kept or dropped together.

    Collects one row per distinct count to the driver, i.e. fewer than sqrt(2 * total count) rows.
    """
    cumulative_rows = 0
    for count, n_rows in sorted(
        counts.groupBy("count").agg(F.count("*")).collect(), reverse=True
    ):
        cumulative_rows += n_rows
        if cumulative_rows > limit:
            return counts.filter(col("count") > count)
    return counts


def map_texts(
    text: ColumnOrName,
    make_transform: Callable[[], Callable[[pa.Array], pa.Array]],
    schema: str,
) -> Column:
    """Transform size-bounded slices of texts with a function built by ``make_transform`` per task."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transform = make_transform()
        for texts in iter_with_memory_release(batches):
            for start, stop in slice_bounds(texts):
                yield transform(texts[start:stop])

    # Mark the UDF nondeterministic so the optimizer does not duplicate it into downstream filters.
    return arrow_udf(apply, schema).asNondeterministic()(column(text).cast("string"))
