"""Find near-duplicate embeddings with an epsilon grid order join (Boehm et al., SIGMOD 2001).

Unit vectors with cosine similarity >= t lie within epsilon = sqrt(2 - 2t) of each other, as do
their projections onto the leading principal axes. Sorting by grid cell on those axes places nearby
vectors in nearby intervals of the sort order. Intervals are joined by recursive splitting, and a
pair is pruned when its bounding boxes are more than epsilon apart. Spark handles the recursion down
to size-bounded blocks, and each task continues it locally within its block pairs.
"""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    exists,
    explode,
    floor,
    forall,
    greatest,
    inline,
    lit,
    shiftleft,
    shiftright,
    spark_partition_id,
    struct,
    transform,
    when,
    xxhash64,
)

from waylake.llm import arrays
from waylake.llm.frames import deduplicate_by_key
from waylake.operators.components import connected_components, replace_with_root
from waylake.operators.salting import salted_join
from waylake.session import checkpoint

# Maximum number of dimensions used for PCA. Bounds the matrix collected to the driver.
_MAX_FITTED = 512
# Each level of the Spark recursion splits an interval into 2**5 subintervals.
_BITS_PER_LEVEL = 5
_BLOCKS_PER_TILE_SIDE = 4
_LEAF_VECTORS = 256
# Tolerance added to the squared radius so rounding never prunes a pair exactly at the threshold.
_MARGIN = 1e-9

_BLOCK_SCHEMA = """space string, part int, number long, low array<double>, high array<double>,
    block struct<ids binary, counts binary, vectors binary, points binary>"""


def find_near_duplicate_vectors(
    vectors: DataFrame, threshold: float = 0.93, n_axes: int = 8, block_size: int = 1024
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each vector.

    Two rows are linked if they share a ``label`` and their ``embedding`` cosine similarity is at
    least ``threshold``. ``component_id`` is the minimum id in the connected component, and that row
    is marked ``kept``. Results are exact; ``n_axes`` and ``block_size`` only affect performance.
    Isotropic vectors allow little pruning, making the cost quadratic in the rows per label.

    Rows are never linked if the label is null or the vector is null, empty, zero or has a null or
    non-finite element. Vectors of different dimensions are not compared. Rows with a null id are
    dropped, and duplicate ids are deduplicated by keeping the greatest vector. Other columns are
    ignored, and an empty input returns an empty result.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("A cosine is between -1 and 1.")
    fingerprinted = _with_space_and_fingerprint(vectors)
    distinct_vectors = checkpoint(
        fingerprinted.filter(col("fingerprint").isNotNull())
        .groupBy("fingerprint", "space", "embedding")
        .agg(F.min("vec_id").alias("node"), count("*").alias("count"))
    )
    radius_sq = 2 - 2 * threshold + _MARGIN
    axes = _principal_axes(distinct_vectors, n_axes)
    blocks = checkpoint(
        _build_grid_ordered_blocks(
            distinct_vectors, axes, math.sqrt(radius_sq), block_size
        )
    )
    pairs = checkpoint(find_candidate_block_pairs(blocks, axes.shape[1], radius_sq))
    matches = checkpoint(_join_pairs(pairs, blocks, threshold, radius_sq))
    degrees = matches.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    link_stats = distinct_vectors.join(degrees, "node", "left").select(
        "fingerprint",
        (coalesce("n_links", lit(0)) + col("count") - 1).alias("n_links"),
        col("node").alias("component_id"),
    )
    link_stats = replace_with_root(
        link_stats, connected_components(matches.select("node", "root")), "component_id"
    )
    ids = fingerprinted.select("vec_id", "fingerprint")
    component_id = coalesce("component_id", "vec_id")
    return salted_join(
        ids, link_stats, ["fingerprint"], "vec_id", counts=distinct_vectors
    ).select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        (component_id == col("vec_id")).alias("kept"),
    )


def find_candidate_block_pairs(
    blocks: DataFrame, n_axes: int, radius_sq: float
) -> DataFrame:
    """Return ``left``/``right`` block pairs with squared bounding-box distance <= ``radius_sq``.

    Each space starts as one interval paired with itself. Each level expands pairs into subinterval
    pairs and prunes the distant ones, so blocks in distant intervals are never paired.
    """
    max_partition_id, max_block_idx = blocks.agg(F.max("part"), F.max("number")).first()
    block_idx_bits = (max_block_idx or 0).bit_length()
    n_bits = max(1, (max_partition_id or 0).bit_length() + block_idx_bits)
    position = shiftleft(col("part").cast("long"), block_idx_bits) + col("number")
    boxes = blocks.select(
        "space", "part", "number", "low", "high", position.alias("place")
    )

    root_interval = struct(lit(0).alias("at"))
    pairs = boxes.select(
        "space", root_interval.alias("left"), root_interval.alias("right")
    ).distinct()
    for shift in reversed(range(0, n_bits, _BITS_PER_LEVEL)):
        intervals = boxes.groupBy("space", shiftright("place", shift).alias("at")).agg(
            array(*(F.min(col("low")[n]) for n in range(n_axes))).alias("low"),
            array(*(F.max(col("high")[n]) for n in range(n_axes))).alias("high"),
            F.min("part").alias("part"),
            F.min("number").alias("number"),
        )
        children = intervals.groupBy(
            "space", shiftright("at", _BITS_PER_LEVEL).alias("parent")
        ).agg(
            collect_list(struct("at", "low", "high", "part", "number")).alias("parts")
        )
        for side in ("left", "right"):
            pairs = pairs.withColumn("parent", col(f"{side}.at")).join(
                children, ["space", "parent"]
            )
            pairs = pairs.withColumn(side, explode("parts")).drop("parent", "parts")
        left, right = col("left"), col("right")
        pairs = pairs.filter(
            (left.at <= right.at)
            & (_squared_box_distance(left, right, n_axes) <= radius_sq)
        )
    return pairs


def _squared_box_distance(left: Column, right: Column, n_axes: int) -> Column:
    gaps = (
        greatest(left.low[n] - right.high[n], right.low[n] - left.high[n], lit(0.0))
        for n in range(n_axes)
    )
    return sum(gap * gap for gap in gaps)


def _with_space_and_fingerprint(vectors: DataFrame) -> DataFrame:
    """Deduplicate by id, then add blocking key ``space`` and ``fingerprint`` (null if invalid)."""
    deduplicated = deduplicate_by_key(
        vectors.select("vec_id", "embedding", "label"), "vec_id", "embedding"
    )
    embedding = col("embedding").cast("array<double>")
    is_finite = forall(embedding, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    is_valid = (
        is_finite & exists(embedding, lambda x: x != 0) & col("label").isNotNull()
    )
    space = concat_ws(":", F.size("embedding"), col("label").cast("string"))
    hashes = [xxhash64(lit(seed), space, embedding) for seed in (1, 2)]
    return deduplicated.select(
        col("vec_id").cast("long"),
        embedding.alias("embedding"),
        space.alias("space"),
        when(is_valid, array(*hashes)).alias("fingerprint"),
    )


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two to keep squares in float range without changing cosines."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _unit_prefixes(embeddings: pa.Array, n_dims: int) -> np.ndarray:
    """L2-normalise each vector, then truncate or zero-pad it to ``n_dims`` dimensions."""
    sizes = pc.list_value_length(embeddings).to_numpy()
    prefixes = np.zeros((len(sizes), n_dims))
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        vectors = _rescale_vectors(
            embeddings.take(rows).flatten().to_numpy().reshape(-1, size)
        )
        prefixes[rows, :size] = vectors[:, :n_dims] / np.linalg.norm(
            vectors, axis=1, keepdims=True
        )
    return prefixes


def _principal_axes(distinct_vectors: DataFrame, n_axes: int) -> np.ndarray:
    """Return the leading principal axes of the unit vectors as orthonormal columns."""
    n_dims = min(
        distinct_vectors.agg(F.max(F.size("embedding"))).first()[0] or 1, _MAX_FITTED
    )

    def compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        moments = np.zeros((n_dims + 1, n_dims + 1))
        for batch in batches:
            points = _unit_prefixes(batch["embedding"], n_dims)
            points = np.column_stack([points, np.ones(len(points))])
            moments += points.T @ points
        cells = np.flatnonzero(np.tril(moments))
        yield pa.record_batch({"cell": cells, "value": moments.ravel()[cells]})

    cells = distinct_vectors.select("embedding").mapInArrow(
        compute_moments, "cell long, value double"
    )
    cells = cells.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    moments = np.zeros((n_dims + 1, n_dims + 1))
    moments.ravel()[cells["cell"].to_numpy()] = cells["value"].to_numpy()
    sums = moments[-1, :-1]
    n_vectors = max(moments[-1, -1], 1)
    _, axes = np.linalg.eigh(
        moments[:-1, :-1] - np.outer(sums, sums) / n_vectors, UPLO="L"
    )
    return axes[:, ::-1][:, :n_axes].copy()


def _build_grid_ordered_blocks(
    distinct_vectors: DataFrame, axes: np.ndarray, epsilon: float, block_size: int
) -> DataFrame:
    """Sort vectors by space and grid cell, then split them into blocks with bounding boxes."""
    n_dims, n_axes = axes.shape

    @arrow_udf("array<double>")
    def project(embeddings: pa.Array) -> pa.Array:
        points = _unit_prefixes(embeddings, n_dims) @ axes
        return arrays.lists(points.ravel(), np.arange(len(points) + 1) * n_axes)

    def split_into_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        block_idx = 0
        for batch in batches:
            for start, stop in pairwise(
                arrays.run_bounds(batch["space"].to_numpy(False))
            ):
                for offset in range(start, stop, block_size):
                    yield _serialize_block(
                        batch[offset : min(offset + block_size, stop)], block_idx
                    )
                    block_idx += 1

    points = distinct_vectors.drop("fingerprint").withColumn(
        "point", project("embedding")
    )
    sort_cols = ["space", "cell", "node"]
    return (
        points.withColumn("cell", transform("point", lambda x: floor(x / epsilon)))
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumn("part", spark_partition_id())
        .drop("cell")
        .mapInArrow(split_into_blocks, _BLOCK_SCHEMA)
    )


def _serialize_block(batch: pa.RecordBatch, block_idx: int) -> pa.RecordBatch:
    points, vectors = (
        batch[name].flatten().to_numpy().reshape(len(batch), -1)
        for name in ("point", "embedding")
    )
    block = {
        "ids": [batch["node"].to_numpy().tobytes()],
        "counts": [batch["count"].to_numpy().tobytes()],
        "vectors": [_rescale_vectors(vectors).tobytes()],
        "points": [points.tobytes()],
    }
    return pa.record_batch(
        {
            "space": batch["space"][:1],
            "part": batch["part"][:1],
            "number": [block_idx],
            "low": [points.min(axis=0)],
            "high": [points.max(axis=0)],
            "block": pa.record_batch(block).to_struct_array(),
        }
    )


def _join_pairs(
    pairs: DataFrame, blocks: DataFrame, threshold: float, radius_sq: float
) -> DataFrame:
    """Join the vectors of each block pair, tiling nearby pairs to shuffle a block once per tile."""

    def join_tile(tile_pairs: pa.Table, tile_blocks: pa.Table) -> pa.Table:
        blocks_by_pos = dict(
            zip(tile_blocks["at"].to_pylist(), map(_Block, tile_blocks["block"]))
        )
        pair_positions = zip(
            tile_pairs["left"].to_pylist(), tile_pairs["right"].to_pylist()
        )
        matches = [
            _join_blocks(
                blocks_by_pos[left], blocks_by_pos[right], threshold, radius_sq
            )
            for left, right in pair_positions
        ]
        return pa.Table.from_batches(matches)

    tile_keys = ["space", "row", "column"]
    sides = [col("left"), col("right")]
    tiled = pairs.withColumns(
        {
            name: floor(side.at / _BLOCKS_PER_TILE_SIDE)
            for name, side in zip(tile_keys[1:], sides)
        }
    )
    block_refs = (
        tiled.select(*tile_keys, inline(array(*sides))).drop("low", "high").distinct()
    )
    block_data = block_refs.join(
        blocks.select("part", "number", "block"), ["part", "number"]
    )
    pair_positions = tiled.select(*tile_keys, "left.at", "right.at").toDF(
        *tile_keys, "left", "right"
    )
    cogrouped = pair_positions.groupBy(*tile_keys).cogroup(
        block_data.groupBy(*tile_keys)
    )
    return cogrouped.applyInArrow(join_tile, "node long, root long, n_links long")


class _Block:
    """A deserialized block of sorted vectors, each representing ``counts`` identical rows."""

    def __init__(self, serialized: pa.StructScalar):
        self.ids = np.frombuffer(serialized["ids"].as_py(), np.int64)
        self.counts = np.frombuffer(serialized["counts"].as_py(), np.int64)
        self.vectors = np.frombuffer(serialized["vectors"].as_py()).reshape(
            len(self.ids), -1
        )
        self.points = np.frombuffer(serialized["points"].as_py()).reshape(
            len(self.ids), -1
        )
        self.norms = np.linalg.norm(self.vectors, axis=1)


def _join_intervals(
    left: _Block, a: range, right: _Block, b: range, threshold: float, radius_sq: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield indices of similar pairs between interval ``a`` of ``left`` and ``b`` of ``right``."""
    if left is right and a.start >= b.stop:
        return
    rows = slice(a.start, a.stop)
    columns = slice(b.start, b.stop)
    left_points = left.points[rows]
    right_points = right.points[columns]
    gaps = np.maximum(
        left_points.min(0) - right_points.max(0),
        right_points.min(0) - left_points.max(0),
    ).clip(0)
    if gaps @ gaps > radius_sq:
        return
    if max(len(a), len(b)) <= _LEAF_VECTORS:
        cosines = left.vectors[rows] @ right.vectors[columns].T
        cosines /= np.outer(left.norms[rows], right.norms[columns])
        i, j = np.nonzero(cosines >= threshold)
        yield i + a.start, j + b.start
    elif len(a) >= len(b):
        for half in (a[: len(a) // 2], a[len(a) // 2 :]):
            yield from _join_intervals(left, half, right, b, threshold, radius_sq)
    else:
        for half in (b[: len(b) // 2], b[len(b) // 2 :]):
            yield from _join_intervals(left, a, right, half, threshold, radius_sq)


def _join_blocks(
    left: _Block, right: _Block, threshold: float, radius_sq: float
) -> pa.RecordBatch:
    """Return one row per linked vector, not per link, with its local degree and component root."""
    full_intervals = (left, range(len(left.ids)), right, range(len(right.ids)))
    matches = [
        np.zeros((2, 0), np.int64),
        *_join_intervals(*full_intervals, threshold, radius_sq),
    ]
    i, j = np.concatenate(matches, axis=1)
    if left is right:
        i, j = i[i < j], j[i < j]
    ids, node_indices = np.unique(
        np.concatenate([left.ids, right.ids]), return_inverse=True
    )
    left_nodes = node_indices[i]
    right_nodes = node_indices[j + len(left.ids)]
    n_links = np.bincount(left_nodes, right.counts[j], len(ids))
    n_links = (n_links + np.bincount(right_nodes, left.counts[i], len(ids))).astype(
        np.int64
    )
    roots = ids[_local_roots(len(ids), left_nodes, right_nodes)]
    return pa.record_batch({"node": ids, "root": roots, "n_links": n_links}).filter(
        n_links > 0
    )


def _local_roots(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Map each node from 0 to ``n_nodes - 1`` to the smallest node in its connected component."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        left, right = roots[left], roots[right]
        is_unmerged = left != right
        left = left[is_unmerged]
        right = right[is_unmerged]
    return roots
