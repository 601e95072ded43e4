import math
from itertools import combinations

import numpy as np

from tests.llm.support import (
    collect_by_id,
    reference_connected_components,
    with_conflicting_columns,
)
from waylake.llm.embedding_dedup import (
    find_candidate_block_pairs,
    find_near_duplicate_vectors,
)


def groups(spark, rows, **kwargs):
    vectors_df = spark.createDataFrame(
        rows, "vec_id long, embedding array<double>, label int"
    )
    clusters_df = find_near_duplicate_vectors(
        with_conflicting_columns(vectors_df), **kwargs
    )
    return collect_by_id(clusters_df, "n_links", "component_id", "kept")


def brute_force_clusters(vectors, labels, threshold):
    norms = np.linalg.norm(vectors, axis=1)
    similarities = vectors @ vectors.T / np.outer(norms, norms)
    adjacency = (similarities >= threshold) & (labels == labels[:, None])
    roots = reference_connected_components(
        range(len(labels)), np.argwhere(np.triu(adjacency, 1)).tolist()
    )
    return {n: (adjacency[n].sum() - 1, root, root == n) for n, root in roots.items()}


def test_many_blocks_with_duplicates_and_dense_cluster_match_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(2400, 4))
    labels = rng.integers(0, 2, 2400)
    vectors[::9], vectors[1::15] = vectors[0], 3 + rng.normal(size=(160, 4)) / 5
    rows = list(zip(range(2400), vectors.tolist(), labels.tolist()))
    expected = brute_force_clusters(vectors, labels, 0.98)
    assert groups(spark, rows, threshold=0.98, block_size=20, n_axes=3) == expected
    assert groups(spark, rows, threshold=0.98, block_size=700) == expected


def test_invalid_vectors_are_singletons_and_magnitude_is_ignored(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [(20, [3.0, 4.0], None), (21, [3.0, 4.0], None), (22, [3.0, 4.0], 2)]
    rows += [(23, [3.0, 4.0, 0.0], 1), (24, [-3.0, -4.0], 1), (None, [3.0, 4.0], 1)]
    rows += [(30, [3.0, 4.0], 1), (30, [3.0, 4.0], 1), (31, [3e300, 4e300], 1)]
    rows += [(32, [3e-300, 4e-300], 1), (40, [4.0, 3.0], 3), (41, [3.0, 4.0], 3)]
    singletons = {n: (0, n, True) for n in [*range(12), *range(20, 25)]}
    duplicates = {30: (2, 30, True), 31: (2, 30, False), 32: (2, 30, False)}
    at_threshold = {40: (1, 40, True), 41: (1, 40, False)}
    assert (
        groups(spark, rows, threshold=24 / 25) == singletons | duplicates | at_threshold
    )


def test_empty_input_returns_no_rows(spark):
    assert groups(spark, []) == {}


def test_pairs_only_blocks_within_distance_threshold(spark):
    bounding_boxes = [("s", n // 40, n % 40, [float(n)], [n + 0.5]) for n in range(120)]
    schema = (
        "space string, part int, number long, low array<double>, high array<double>"
    )
    pairs = find_candidate_block_pairs(
        spark.createDataFrame(bounding_boxes, schema), 1, 1.5**2
    ).collect()
    nearby_pairs = [(a, b) for a, b in combinations(range(120), 2) if b - a <= 2]
    expected = sorted(nearby_pairs + [(n, n) for n in range(120)])
    assert sorted((row.left.low[0], row.right.low[0]) for row in pairs) == expected
