"""Set similarity join that finds trips by different devices along nearly the same route.

A *route* is the set of street cells that a path visits. The join is exact. Identical routes are
deduplicated first. Two routes can only be similar if they share one of the few least frequent cells
of each (prefix filtering; Xiao et al., WWW 2008), which avoids using high-frequency cells as join
keys when generating candidate pairs.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_size,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    sha2,
    sort_array,
    struct,
    transform,
    unhex,
    when,
)

from waylake.functions import geo
from waylake.functions.columns import all_not_null
from waylake.operators.map_graph import node_id
from waylake.operators.salting import pair_join, salted_join
from waylake.records import history
from waylake.session import checkpoint

MIN_CELLS = 5
MIN_SIMILARITY = Fraction(7, 10)


def _build_trips(exports: DataFrame) -> DataFrame:
    """Return each path with its sorted distinct ``cells`` and their hash as the ``route`` key."""

    def to_cell_id(point: Column) -> Column:
        return node_id(
            *geo.cell_columns(geo.STREET_GRID, point["latitude"], point["longitude"])
        )

    cells = sort_array(array_distinct(transform("points", to_cell_id)))
    return (
        history.parse_valid_paths(exports.filter(all_not_null("device_id")))
        .select("history_id", "device_id", explode(array(cells)).alias("cells"))
        .filter(array_size("cells") >= MIN_CELLS)
        .withColumn("route", unhex(sha2(col("cells").cast("string"), 256)))
    )


def _ratio_at_least(
    numerator: Column, denominator: Column, threshold: Fraction
) -> Column:
    return numerator * threshold.denominator >= denominator * threshold.numerator


def _prefix_filter_cells(routes: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each route's prefix (its least frequent cells), with the route's ``size``.

    ``left`` counts the cell and all later ones in frequency order. It is an upper bound on the
    overlap with a route that shares no earlier cell.
    """
    route_cells = routes.select("route", explode("cells").alias("cell"))
    with_frequency = salted_join(
        route_cells, route_cells.groupBy("cell").count(), ["cell"], "route", "inner"
    )
    sorted_cells = with_frequency.groupBy("route").agg(
        sort_array(collect_list(struct("count", "cell")))["cell"].alias("cells")
    )
    return (
        sorted_cells.select(
            "route", array_size("cells").alias("size"), posexplode("cells")
        )
        .withColumn("left", col("size") - col("pos"))
        .select("route", "size", col("col").alias("cell"), "left")
        .filter(_ratio_at_least(col("left"), col("size"), threshold))
    )


def _add_column_suffix(df: DataFrame, suffix: str, *exclude: str) -> DataFrame:
    return df.toDF(
        *[name if name in exclude else f"{name}_{suffix}" for name in df.columns]
    )


def _similar_route_pairs(routes: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the route pairs that meet the Jaccard ``threshold``, including self-pairs."""

    def meets_threshold(overlap: Column) -> Column:
        return _ratio_at_least(
            overlap, col("size_a") + col("size_b") - overlap, threshold
        )

    prefixes = checkpoint(_prefix_filter_cells(routes, threshold))
    prefixes_a, prefixes_b = (
        _add_column_suffix(prefixes, side, "cell") for side in ("a", "b")
    )
    candidates = checkpoint(
        pair_join(prefixes_a, prefixes_b, ["cell"])
        .filter(
            (col("route_a") < col("route_b"))
            & meets_threshold(least("left_a", "left_b"))
        )
        .select("route_a", "route_b", "size_a", "size_b")
        .distinct()
    )
    with_cells = candidates
    for side, salt_column in (("a", "route_b"), ("b", "route_a")):
        join_keys = [f"route_{side}"]
        key_counts = candidates.groupBy(join_keys).count()
        with_cells = salted_join(
            with_cells,
            _add_column_suffix(routes, side),
            join_keys,
            salt_column,
            "inner",
            key_counts,
        )
    overlap = col("shared_cells")
    similar_pairs = (
        with_cells.withColumn(
            "shared_cells", array_size(array_intersect("cells_a", "cells_b"))
        )
        .filter(meets_threshold(overlap))
        .withColumn("similarity", overlap / (col("size_a") + col("size_b") - overlap))
    )
    self_pairs = routes.select(
        col("route").alias("route_a"),
        col("route").alias("route_b"),
        array_size("cells").alias("shared_cells"),
        lit(1.0).alias("similarity"),
    )
    return self_pairs.unionByName(similar_pairs.select(*self_pairs.columns))


def similar_trips(
    exports: DataFrame, threshold: Fraction = MIN_SIMILARITY
) -> DataFrame:
    """Find all trip pairs from different devices whose routes meet the Jaccard ``threshold``."""
    trips = checkpoint(_build_trips(exports))
    routes = trips.select("route", "cells").dropDuplicates(["route"])
    route_pairs = checkpoint(_similar_route_pairs(routes, threshold))

    # Expand route pairs to device pairs before joining the trips, so that one device's many trips
    # on a route are never paired with each other.
    route_trips = trips.select("route", "device_id", "history_id")
    route_devices = route_trips.drop("history_id").distinct()
    with_device_a = salted_join(
        _add_column_suffix(route_devices, "a"),
        route_pairs,
        ["route_a"],
        "device_id_a",
        "inner",
    )
    matched = salted_join(
        with_device_a,
        _add_column_suffix(route_devices, "b"),
        ["route_b"],
        "device_id_a",
        "inner",
    )
    device_a = col("device_id_a")
    device_b = col("device_id_b")
    is_unique_pair = when(
        col("route_a") == col("route_b"), device_a < device_b
    ).otherwise(device_a != device_b)
    matched = checkpoint(matched.filter(is_unique_pair))
    for side in ("a", "b"):
        join_keys = [f"route_{side}", f"device_id_{side}"]
        side_trips = _add_column_suffix(route_trips, side)
        matched = salted_join(
            side_trips, matched, join_keys, f"history_id_{side}", "inner"
        )
    return matched.select(
        least("history_id_a", "history_id_b").alias("history_a"),
        greatest("history_id_a", "history_id_b").alias("history_b"),
        "shared_cells",
        "similarity",
    )
