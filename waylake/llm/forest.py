"""Compute the depth-first order of arbitrarily deep or wide forests using pointer doubling."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from waylake.operators.series import Series, with_preceding_aggregate
from waylake.session import checkpoint, scratch_tables


def depth_first_order(nodes: DataFrame, forest_col: str) -> DataFrame:
    """Add zero-based ``position`` and ``depth`` to nodes with a unique ``id`` and a ``parent``.

    Nodes are numbered in preorder within each ``forest_col`` value, with siblings and roots sorted
    by id. A position is the node's depth plus the sizes of all preceding sibling subtrees along its
    root path. Subtree sizes and path sums both use pointer doubling, so the number of joins is
    logarithmic in the depth and no tree is ever collected into a single task.
    """
    with scratch_tables(nodes.sparkSession) as materialize:
        nodes = materialize(nodes)
        jump_tables, jump_table = [], nodes.select(
            col("id").alias("below"), col("parent").alias("above")
        )
        jump_table = jump_table.filter(col("above").isNotNull())
        while jump_table.count():
            jump_tables.append(jump_table)
            doubled = jump_table.toDF("below", "middle").join(
                jump_table.toDF("middle", "above"), "middle"
            )
            jump_table = materialize(doubled.drop("middle"))

        unit_sizes = nodes.select("id", lit(1).cast("long").alias("size"))
        subtree_sizes = nodes.join(
            _propagate_sums(unit_sizes, jump_tables, "below", "above", materialize),
            "id",
        )
        sibling_order = Series([forest_col, "parent"], ["id"])
        is_child = col("parent").isNotNull().cast("long")
        offsets = with_preceding_aggregate(
            subtree_sizes, sibling_order, "passed", (F.sum, "size")
        ).select(
            "id",
            (coalesce("passed", lit(0)) + is_child).alias("position"),
            is_child.alias("depth"),
        )
        return checkpoint(
            nodes.join(
                _propagate_sums(
                    materialize(offsets), jump_tables, "above", "below", materialize
                ),
                "id",
            )
        )


def _propagate_sums(
    values: DataFrame,
    jump_tables: list[DataFrame],
    source_col: str,
    target_col: str,
    materialize: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Sum each node's values with its descendants' or ancestors', as selected by ``source_col``."""
    value_cols = [name for name in values.columns if name != "id"]
    for jump_table in jump_tables:
        propagated = values.withColumnRenamed("id", source_col).join(
            jump_table, source_col
        )
        combined = values.unionByName(
            propagated.select(col(target_col).alias("id"), *value_cols)
        )
        values = materialize(
            combined.groupBy("id").agg(
                *(F.sum(name).alias(name) for name in value_cols)
            )
        )
    return values
