"""Synthetic text generators and DataFrame helpers for the corpus tests."""

import random
from operator import itemgetter

from pyspark.sql.functions import lit

SYLLABLES = "ba de fi go ku la me ni ro su té vä".split()
# Column names that the operators use internally.
CONFLICTING_COLUMNS = """count key row rank score spans ids word node root head part found others label
    n_shingles fingerprint component_id unwanted id parent position passage rule host""".split()


def generate_text(seed, n_words):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def replace_random_words(text, seed, n_changes):
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_changes):
        words[index] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def with_conflicting_columns(df):
    return df.withColumns(
        {name: lit("own") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def documents(spark, texts, extra_rows=()):
    """Build a DataFrame of texts with IDs from 0, plus (id, text) ``extra_rows`` and conflicting columns."""
    rdd = spark.sparkContext.parallelize([*enumerate(texts), *extra_rows], 3)
    return with_conflicting_columns(
        spark.createDataFrame(rdd, "doc_id long, text string")
    )


def collect_by_id(df, *columns):
    rows = df.collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: itemgetter(*columns)(row) for row in rows}


def reference_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            if labels[a] != labels[b]:
                labels[a] = labels[b] = min(labels[a], labels[b])
                changed = True
    return labels
