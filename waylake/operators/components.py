"""Connected components of an edge list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from waylake.session import checkpoint, scratch_tables


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, the smallest id in its component.

    Root nodes are omitted. In each iteration, a node takes its smallest neighbour as its parent,
    moves its other edges to that parent, and points to its grandparent (pointer jumping). Paths
    thus shrink by a constant factor per iteration. Adjacency lists are never collected: parents
    come from partial aggregation, and join inputs are materialised so that adaptive query
    execution can split skewed partitions.
    """
    with scratch_tables(input_edges.sparkSession) as materialise:
        edges = materialise(_orient_edges(input_edges))
        while True:
            neighbour_bounds = F.min("other").alias("root"), F.max("other").alias(
                "last"
            )
            parents = materialise(edges.groupBy("node").agg(*neighbour_bounds))
            if _is_star_forest(parents):
                return checkpoint(parents.drop("last"))
            edges = materialise(
                _orient_edges(_contract_edges(edges, parents)).distinct()
            )


def replace_with_root(df: DataFrame, roots: DataFrame, id_col: str) -> DataFrame:
    """Replace each id in ``id_col`` with its component root, leaving unmatched ids unchanged."""
    lookup = roots.select(col("node").alias(id_col), col("root").alias("_root"))
    return (
        df.join(lookup, id_col, "left")
        .withColumn(id_col, coalesce("_root", id_col))
        .drop("_root")
    )


def _orient_edges(edges: DataFrame) -> DataFrame:
    endpoints = edges.toDF("a", "b").filter(col("a") != col("b"))
    return endpoints.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("other")
    )


def _contract_edges(edges: DataFrame, parents: DataFrame) -> DataFrame:
    node_parents = parents.select("node", col("root").alias("parent"))
    neighbour_parents = parents.select(
        col("node").alias("other"), col("root").alias("above")
    )
    source = when(col("other") == col("parent"), col("node")).otherwise(col("parent"))
    joined = edges.join(node_parents, "node").join(neighbour_parents, "other", "left")
    return joined.select(source, coalesce("above", "other"))


def _is_star_forest(parents: DataFrame) -> bool:
    """Return whether every non-root node has exactly one smaller neighbour, which is a root."""
    multi_parent = parents.filter(col("root") != col("last"))
    non_root_parent = parents.join(
        parents.select(col("node").alias("root")), "root", "left_semi"
    )
    return multi_parent.unionByName(non_root_parent).count() == 0
