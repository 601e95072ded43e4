"""Skew-resistant equi-joins that salt hot keys to distribute their rows across tasks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from waylake.functions.columns import ColumnOrName, all_not_null
from waylake.session import checkpoint

ROWS_PER_SALT = 2_000
ROWS_PER_SQUARE_SIDE = 500
# Cap the number of salted keys and of salts per key. This bounds the broadcast list of hot keys,
# while keeping every salt bucket and unsalted key within 1/10,000 of a large table.
MAX_HOT_KEYS = MAX_SALTS = 10_000

MAX_BROADCAST_BYTES = 32 * 2**20
_ROW_OVERHEAD_BYTES = 64


def find_hot_keys(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys whose ``count`` is too large for one task, and their number of ``_salts``."""
    n_salts = least(ceil(col("count") / ROWS_PER_SALT), lit(MAX_SALTS))
    return (
        counts.filter(col("count") > ROWS_PER_SALT)
        .orderBy(desc("count"), *keys)
        .limit(MAX_HOT_KEYS)
        .select(*keys, n_salts.alias("_salts"))
    )


def hot_key_counts(facts: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return checkpointed hot key counts for reuse across salted joins, or None if none are hot."""
    hot_keys = facts.groupBy(*keys).count().filter(col("count") > ROWS_PER_SALT)
    return None if hot_keys.isEmpty() else checkpoint(hot_keys)


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: ColumnOrName,
    how: str = "left",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join ``facts`` to a ``lookup`` table that is too large to broadcast, salting the hot keys.

    The salt is a hash of ``spread_by``, so it is deterministic across task retries. Lookup rows are
    replicated only for hot keys. Detecting hot keys takes an extra pass over ``facts`` unless the
    caller supplies per-key ``counts``, which affect performance but not the result.
    """
    if how not in ("left", "inner"):
        raise ValueError(f"A salted join is 'left' or 'inner', not {how!r}.")
    keys = list(keys)
    hot_keys = broadcast(
        find_hot_keys(facts.groupBy(*keys).count() if counts is None else counts, keys)
    )
    n_salts = coalesce("_salts", lit(1))
    # Null keys never match, so their rows can be distributed across all salts.
    n_fact_salts = when(all_not_null(*keys), n_salts).otherwise(MAX_SALTS)
    salted = facts.join(hot_keys, keys, "left").withColumn(
        "_salt", pmod(xxhash64(spread_by), n_fact_salts)
    )
    replicated = lookup.join(hot_keys, keys, "left").withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    )
    return (
        salted.drop("_salts")
        .join(replicated.drop("_salts"), [*keys, "_salt"], how)
        .drop("_salt")
    )


def fits_broadcast(table: DataFrame) -> bool:
    """Scan a table to estimate its size and return whether it is small enough to broadcast."""
    row_bytes = octet_length(struct("*").cast("string")) + _ROW_OVERHEAD_BYTES
    return (table.agg(F.sum(row_bytes)).first()[0] or 0) <= MAX_BROADCAST_BYTES


def lookup_join(
    facts: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    spread_by: ColumnOrName,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Left-join a materialised ``table``, broadcasting it if small and salting otherwise."""
    if fits_broadcast(table):
        return facts.join(broadcast(table), list(keys), "left")
    return salted_join(facts, table, keys, spread_by, "left", counts)


def semi_join_keys(
    facts: DataFrame, keys_df: DataFrame, spread_by: ColumnOrName
) -> DataFrame:
    """Return the rows of ``facts`` that match ``keys_df``, which must contain distinct keys."""
    flagged = keys_df.withColumn("_wanted", lit(True))
    return (
        lookup_join(facts, flagged, keys_df.columns, spread_by)
        .filter("_wanted")
        .drop("_wanted")
    )


def pair_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    may_be_hot: bool = True,
    n_tasks: int | None = None,
) -> DataFrame:
    """Perform a many-to-many inner join where both sides may be skewed.

    The cost of a key is the product of its row counts on each side. Both sides are therefore salted
    and replicated across the other side's salts, which bounds the key's pairs per task. If no keys
    are hot, pass ``may_be_hot=False`` to save a pass over both sides. Without ``n_tasks``, Spark
    sizes partitions by input bytes, regardless of how many pairs they produce.
    """

    def join(left_df: DataFrame, right_df: DataFrame, on: list[str]) -> DataFrame:
        if n_tasks:
            left_df = left_df.repartition(n_tasks, *on)
            right_df = right_df.repartition(n_tasks, *on)
        return left_df.join(right_df, on)

    if not may_be_hot:
        return join(left, right, list(keys))
    keys, sides = list(keys), {"_left": left, "_right": right}
    tagged = [df.select(*keys, lit(side).alias("_side")) for side, df in sides.items()]

    def count_salts(side: str) -> Column:
        n_salts = ceil(count_if(col("_side") == side) / ROWS_PER_SQUARE_SIDE)
        return least(greatest(n_salts, lit(1)), lit(MAX_SALTS)).alias(side)

    n_salt_pairs = col("_left") * col("_right")
    salt_counts = (
        tagged[0].union(tagged[1]).groupBy(*keys).agg(*map(count_salts, sides))
    )
    hot_keys = broadcast(
        salt_counts.filter(n_salt_pairs > 1)
        .orderBy(n_salt_pairs.desc(), *keys)
        .limit(MAX_HOT_KEYS)
    )

    def add_salts(side: str, other_side: str) -> DataFrame:
        df = sides[side].join(hot_keys, keys, "left").fillna(1, [side, other_side])
        df = df.withColumn(side, pmod(xxhash64(*sides[side].columns), col(side)))
        return df.withColumn(other_side, explode(sequence(lit(0), col(other_side) - 1)))

    return join(
        add_salts("_left", "_right"), add_salts("_right", "_left"), [*keys, *sides]
    ).drop(*sides)
