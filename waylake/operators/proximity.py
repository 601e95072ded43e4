"""Spatial and spatiotemporal proximity joins, implemented as equi-joins on grid buckets."""

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    broadcast,
    col,
    cos,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    radians,
    sequence,
    struct,
    when,
)

from waylake.functions import clock, geo
from waylake.functions.columns import all_not_null, with_columns_computed_once
from waylake.operators.ranges import union_by_name
from waylake.operators.salting import MAX_HOT_KEYS, ROWS_PER_SQUARE_SIDE, pair_join
from waylake.operators.winners import top_per_key
from waylake.session import checkpoint

# With buckets three times as wide as the search radius, a probe overlaps fewer than three buckets
# on average, and few of their targets are out of range.
_BUCKET_RADII = 3
_ROUNDING_MARGIN = 1.000001

# Buckets per block along each axis, chosen so that most probes overlap only one block.
_BLOCK_BUCKETS = 8

# Nearest-neighbour search starts at a radius (at least one metre) containing at most roughly this
# many targets, then expands by the growth factor.
MAX_TARGETS_PER_BUCKET = 500
_RADIUS_GROWTH_FACTOR = 8


def _join_in_blocks(
    targets: DataFrame, probes: DataFrame, bucket: list[str]
) -> DataFrame:
    """Join on buckets, merging each sparse block into a single bucket keyed by the block origin.

    Comparing all rows in a sparse block is cheaper than replicating probes across its buckets.
    Dense blocks keep their buckets. If there are too many to broadcast, no blocks are merged.
    """

    def join_buckets(target_df: DataFrame, probe_df: DataFrame, **options) -> DataFrame:
        sides = target_df.select(*bucket, "target"), probe_df.select(*bucket, "probe")
        return pair_join(*sides, bucket, **options)

    def block_origin(axis: str) -> Column:
        return col(axis) - pmod(axis, lit(_BLOCK_BUCKETS))

    def is_first_in_block(axis: str) -> Column:
        # Near a pole, a probe's bucket range can wrap around into its starting block.
        first = f"_first{axis}"
        entry = when(block_origin(first) == block_origin(axis), col(first)).otherwise(
            block_origin(axis)
        )
        return col(axis) == entry

    block_cols = {f"_block{axis}": block_origin(axis) for axis in bucket}
    counts = (
        union_by_name([targets, probes])
        .withColumns(block_cols)
        .groupBy(*block_cols)
        .count()
    )
    dense_blocks = (
        counts.filter(col("count") > ROWS_PER_SQUARE_SIDE)
        .limit(MAX_HOT_KEYS + 1)
        .toArrow()
    )
    if len(dense_blocks) > MAX_HOT_KEYS:
        return join_buckets(targets, probes)
    dense_blocks_df = broadcast(targets.sparkSession.createDataFrame(dense_blocks))
    is_dense = all_not_null("count")
    merged_keys = {
        axis: when(is_dense, col(axis)).otherwise(block_origin(axis)) for axis in bucket
    }
    targets = targets.withColumns(block_cols).join(
        dense_blocks_df, list(block_cols), "left"
    )
    probes = probes.withColumns(block_cols).join(
        dense_blocks_df, list(block_cols), "left"
    )
    probes = probes.filter(is_dense | reduce(and_, map(is_first_in_block, bucket)))
    targets = targets.withColumns(merged_keys)
    probes = probes.withColumns(merged_keys)
    # Merging shrinks the shuffle but not the number of pairs, so prevent partition coalescing.
    n_tasks = int(targets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return join_buckets(
        targets, probes, may_be_hot=len(dense_blocks) > 0, n_tasks=n_tasks
    )


def find_pairs_within_radius(
    probes: DataFrame,
    targets: DataFrame,
    metres: float,
    seconds: tuple[int, int] | None = None,
    merge_sparse: bool = False,
) -> DataFrame:
    """Return pairs in range as ``probe`` and ``target`` row structs, with distance in ``metres``.

    Both sides need ``latitude`` and ``longitude``. With ``seconds=(low, high)``, the target's
    ``event_time`` must also be ``low`` to ``high`` seconds (inclusive) after the probe's.

    The globe is divided into latitude bands and each band into as many columns as fit, so buckets
    keep their size up to the poles and wrap at the antimeridian. Each target is assigned to one
    bucket and each probe is replicated to all buckets in range, so no pair is duplicated. Pass the
    smaller side as ``probes``. Buckets that are skewed on either side are salted across tasks.

    When both sides are similar in size, replicated probes dominate the shuffle. ``merge_sparse``
    avoids most of this replication by counting both sides together and merging sparse buckets.
    The count runs as a separate job, so materialise the inputs when using this option.
    """
    radius = metres / geo.METRES_PER_DEGREE * _ROUNDING_MARGIN
    band_height = radius * _BUCKET_RADII
    latitude = col("latitude")
    longitude = col("longitude")
    # Bands that may be merged must share the same column boundaries.
    block_size = _BLOCK_BUCKETS if merge_sparse else 1
    band_width = (
        cos(
            radians((floor(col("_band") / block_size) + 0.5) * band_height * block_size)
        )
        * 360
    )
    n_columns = greatest(floor(band_width / band_height), lit(1))

    def band_index(degrees: Column) -> Column:
        return floor(degrees / band_height)

    def column_index(degrees: Column) -> Column:
        return floor((degrees + 180) / 360 * n_columns)

    # Longitude half-width of the search circle, which spans all longitudes if it contains a pole.
    lon_delta = when(F.abs(latitude) + radius >= 90, 180.0).otherwise(
        F.degrees(asin(math.sin(math.radians(radius)) / cos(radians(latitude))))
    )
    west = column_index(longitude - lon_delta)
    east = column_index(longitude + lon_delta)
    south = band_index(latitude - radius)
    north = band_index(latitude + radius)
    bucketed_probes = (
        with_columns_computed_once(probes, probe=struct(*probes.columns))
        .withColumn("_first_band", south)
        .withColumn("_band", explode(sequence(south, north)))
        .withColumn("_first_column", pmod(west, n_columns))
        .withColumn(
            "_column", explode(sequence(west, least(east, west + n_columns - 1)))
        )
        .withColumn("_column", pmod("_column", n_columns))
    )
    key_exprs = {"_column": pmod(column_index(longitude), n_columns)}
    prefilter = F.abs(col("probe.latitude") - col("target.latitude")) <= radius

    if seconds:
        slot_seconds = max(2 * (seconds[1] - seconds[0]), 1)
        earliest, latest = (
            clock.add_seconds("event_time", offset) for offset in seconds
        )
        slots = [clock.slot_number(time, slot_seconds) for time in (earliest, latest)]
        bucketed_probes = bucketed_probes.withColumn("_first_slot", slots[0])
        bucketed_probes = bucketed_probes.withColumn("_slot", explode(sequence(*slots)))
        key_exprs["_slot"] = clock.slot_number("event_time", slot_seconds)
        prefilter &= clock.seconds_between(
            "probe.event_time", "target.event_time"
        ).between(*seconds)

    banded = with_columns_computed_once(
        targets, target=struct(*targets.columns), _band=band_index(latitude)
    )
    join_keys = ["_band", *key_exprs]
    bucketed_targets = with_columns_computed_once(banded, **key_exprs).select(
        *join_keys, "target"
    )
    if merge_sparse:
        candidates = _join_in_blocks(bucketed_targets, bucketed_probes, join_keys)
    else:
        candidates = pair_join(
            bucketed_targets, bucketed_probes.select(*join_keys, "probe"), join_keys
        )
    distance = geo.distance_km("probe", "target") * 1000
    in_range = candidates.filter(prefilter & (distance <= metres))
    return in_range.select("probe", "target", distance.alias("metres"))


def _search_radii(
    targets: DataFrame, metres: float, seconds: tuple[int, int]
) -> list[float]:
    """Return increasing search radii up to ``metres``, or only ``metres`` if targets are sparse."""
    slot = clock.slot_number("event_time", seconds[1] - seconds[0] + 1)
    radii = [metres]
    while radii[0] >= _RADIUS_GROWTH_FACTOR:
        counts = targets.groupBy(
            *geo.cell_columns(geo.METRES_PER_DEGREE / radii[0]), slot
        ).count()
        if counts.filter(col("count") > MAX_TARGETS_PER_BUCKET).isEmpty():
            break
        radii.insert(0, radii[0] / _RADIUS_GROWTH_FACTOR)
    return radii


def find_nearest_pairs(
    probes: DataFrame,
    targets: DataFrame,
    metres: float,
    seconds: tuple[int, int],
    count: int,
    ids: tuple[str, str],
) -> DataFrame:
    """Return each probe's ``count`` nearest targets in range, ranked from 1 in ``nearness``.

    Pairs are matched as in ``find_pairs_within_radius``. ``ids`` names the unique probe and target
    id columns; the target id breaks ties. In dense areas, a small radius finds enough targets
    without comparing the rest. Only probes with too few matches are retried at a larger radius,
    so the result is exact.
    """
    probe_id, target_id = ids
    targets = checkpoint(targets)

    def find_nearest(probe_df: DataFrame, radius: float) -> DataFrame:
        pairs = find_pairs_within_radius(probe_df, targets, radius, seconds).select(
            "*", f"probe.{probe_id}"
        )
        return top_per_key(
            pairs, [probe_id], ["metres", f"target.{target_id}"], count, "nearness"
        )

    results = []
    for radius in _search_radii(targets, metres, seconds)[:-1]:
        has_enough_matches = (
            F.max("nearness").over(Window.partitionBy(probe_id)) == count
        )
        nearest = find_nearest(probes, radius).withColumn("_done", has_enough_matches)
        results.append(checkpoint(nearest.filter("_done").drop("_done")))
        probes = probes.join(results[-1], probe_id, "left_anti")
    return union_by_name([*results, find_nearest(probes, metres)]).drop(probe_id)
