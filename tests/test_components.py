import random

from waylake.operators.components import connected_components


def test_labels_shuffled_path_and_star_with_max_id_hub_by_min_node(spark):
    path = random.Random(9).sample(range(300), 300)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(500, 600)),
        (7, 7),
        (2000, 2000),
    ]
    actual = dict(
        connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    )
    assert actual == dict.fromkeys(range(1, 300), 0) | dict.fromkeys(
        [*range(501, 600), 999], 500
    )
