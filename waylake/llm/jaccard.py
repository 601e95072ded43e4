"""Near-duplicate document grouping with an exact Jaccard self-join based on T-occurrence search.

1. Build an inverted index of all shingles, giving each document's posting lists and their lengths.
2. Deduplicate identical shingle sets, and prune sets that share too few shingles with the corpus.
3. Apply prefix filtering: two similar sets must share one of their shortest posting lists. Prefix
   lists with the same minimum document id form a neighbourhood, which is searched with DivideSkip
   in blocks of bounded size.
4. If a neighbourhood spans several blocks, search the documents outside its largest component
   against all of its blocks. No other pair can change the connected components.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from waylake.llm.divide_skip import BlockIndex, ShingleSet
from waylake.llm.frames import (
    select_unique_docs,
    deduplicate_by_key,
    checkpoint_and_release_shuffle,
    shuffle_partitions,
    exclude_doc_ids,
)
from waylake.llm.shingles import index_shingles
from waylake.operators.components import connected_components, replace_with_root
from waylake.operators.salting import salted_join
from waylake.session import checkpoint


def find_near_duplicate_groups(
    docs: DataFrame, width: int = 5, percent: int = 75, block_size: int = 400
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    Two documents match when their sets of ``width``-word shingles have a Jaccard similarity of at
    least ``percent``. ``component_id`` is the smallest id in the connected component, and that
    document is ``kept``. Shingles are compared by 64-bit hash. ``block_size`` affects only speed.

    Texts are never truncated. A null or blank text has no shingles and matches nothing. Rows with
    a null id are dropped, rows sharing an id are deduplicated (keeping the maximum text), other
    columns are ignored, and empty input returns no rows.
    """
    sets, distinct_sets, candidates = _prepare_shingle_sets(docs, width, percent)
    roots = _find_component_roots(candidates, percent, block_size)
    groups = replace_with_root(
        distinct_sets.select("fingerprint", "component_id"), roots, "component_id"
    )
    component = coalesce("component_id", "doc_id")
    return salted_join(sets, groups, ["fingerprint"], "doc_id").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        (component == col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 75
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, with all its columns.

    Rows with a null id cannot be grouped and are dropped. Rows sharing an id are deduplicated.
    """
    docs = deduplicate_by_key(docs)
    return exclude_doc_ids(
        docs, find_near_duplicate_groups(docs, width, percent).filter(~col("kept"))
    )


def find_similar_pairs(
    docs: DataFrame, width: int = 5, percent: int = 75, block_size: int = 400
) -> tuple[DataFrame, DataFrame]:
    """Return matches as two DataFrames, using the rules of :func:`find_near_duplicate_groups`.

    The first maps each ``doc_id`` to its ``original_id``, the smallest id with an identical shingle
    set. The second has every matching pair of originals, with ``doc_id`` less than ``other_id``. It
    grows quadratically with group size, so prefer the groups unless the pairs are needed.
    """
    sets, distinct_sets, candidates = _prepare_shingle_sets(docs, width, percent)
    membership = salted_join(
        sets, distinct_sets["fingerprint", "component_id"], ["fingerprint"], "doc_id"
    )
    original_id = coalesce("component_id", "doc_id").alias("original_id")

    block_pair = _hash_to_block("n_blocks"), col("other")
    blocks = (
        _assign_neighbourhoods(candidates, block_size)
        .withColumn("other", _explode_block_ids("n_blocks"))
        .select(
            "doc_id",
            "head",
            least(*block_pair).alias("deal"),
            greatest(*block_pair).alias("block"),
        )
    )
    pairs = _search(blocks, candidates, percent, BlockIndex.all_links).distinct()
    return membership.select("doc_id", original_id), pairs


def _prepare_shingle_sets(
    docs: DataFrame, width: int, percent: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return all shingle sets, the distinct sets, and the distinct sets that could have a match."""
    if width < 1 or not 0 < percent <= 100:
        raise ValueError(
            "A shingle needs a word, and the similarity is from 1 to 100 percent."
        )
    sets, postings = index_shingles(select_unique_docs(docs), width)
    by_fingerprint = sets.filter(col("n_shingles") > 0).groupBy(
        "fingerprint", "n_shingles"
    )
    distinct_sets = checkpoint(
        by_fingerprint.agg(F.min("doc_id").alias("component_id"))
    )
    originals = distinct_sets.select(col("component_id").alias("doc_id"), "n_shingles")
    return (
        sets,
        distinct_sets,
        checkpoint_and_release_shuffle(
            _select_candidate_sets(originals, postings, percent)
        ),
    )


def _select_candidate_sets(
    originals: DataFrame, postings: DataFrame, percent: int
) -> DataFrame:
    """Return the sets sharing enough shingles to match, with their posting lists shortest first."""
    posting_lists = (
        postings.repartition("doc_id")
        .groupBy("doc_id", "key")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("doc_id")
        .agg(
            sort_array(collect_list(struct("key", "weight"))).alias("lists"),
            F.sum("weight").alias("n_shared"),
        )
    )
    # Trailing lists weighing less than the minimum overlap cannot match alone. The rest are the prefix.
    slack = col("n_shared") - ceil(col("n_shingles") * percent / 100)
    prefix_length = aggregate(
        "lists.weight",
        struct(lit(0).alias("n"), slack.alias("left")),
        lambda acc, weight: struct(
            (acc.n + (acc.left >= 0).cast("int")).alias("n"),
            (acc.left - weight).alias("left"),
        ),
        lambda acc: acc.n,
    )
    return (
        originals.join(posting_lists, "doc_id")
        .filter(slack >= 0)
        .select(
            "doc_id",
            "n_shingles",
            col("lists.key").alias("keys"),
            col("lists.weight").alias("weights"),
            prefix_length.alias("n_short"),
        )
    )


def _assign_neighbourhoods(sets: DataFrame, block_size: int) -> DataFrame:
    """Return the ``head`` (minimum id) and ``n_blocks`` of each document's neighbourhoods."""
    prefixes = sets.select(
        "doc_id", explode(F.slice("keys", 1, col("n_short"))).alias("key")
    )
    key_stats = prefixes.groupBy("key").agg(
        F.min("doc_id").alias("head"), count("*").alias("count")
    )
    key_stats = checkpoint(key_stats.filter(col("count") > 1))
    with_head = salted_join(
        prefixes, key_stats.drop("count"), ["key"], "doc_id", "inner", key_stats
    )
    members = checkpoint(with_head.select("head", "doc_id").distinct())
    sizes = checkpoint(members.groupBy("head").count())
    block_counts = sizes.select(
        "head", ceil(col("count") / block_size).alias("n_blocks")
    )
    return checkpoint(
        salted_join(members, block_counts, ["head"], "doc_id", "inner", sizes)
    )


def _find_component_roots(sets: DataFrame, percent: int, block_size: int) -> DataFrame:
    """Return the component ``root`` of each ``node`` that is connected to a smaller id."""
    members = _assign_neighbourhoods(sets, block_size)
    # Partition large neighbourhoods with two seeds to connect groups that span all their blocks.
    n_seeds = least("n_blocks", lit(2))
    seeded = members.withColumn("deal", explode(sequence(lit(1), n_seeds)))
    blocks = seeded.select(
        "doc_id", "head", "deal", _hash_to_block("n_blocks", "deal").alias("block")
    )
    roots = connected_components(_search(blocks, sets, percent))

    multi_block_members = members.filter(col("n_blocks") > 1)
    if multi_block_members.count() == 0:
        return roots
    blocks = checkpoint(_build_residual_blocks(multi_block_members, roots, block_size))
    if blocks.count() == 0:
        return roots
    return connected_components(_search(blocks, sets, percent).union(roots))


def _hash_to_block(n_blocks_col: str, *seed_cols: str) -> Column:
    return pmod(xxhash64("doc_id", "head", *seed_cols), col(n_blocks_col))


def _explode_block_ids(n_blocks_col: str) -> Column:
    return explode(sequence(lit(0), col(n_blocks_col) - 1))


def _build_residual_blocks(
    members: DataFrame, roots: DataFrame, block_size: int
) -> DataFrame:
    """Build blocks pairing a neighbourhood's members with those outside its largest component."""
    members = checkpoint(
        replace_with_root(members.withColumn("group", col("doc_id")), roots, "group")
    )
    n_residual = F.sum("count") - F.max("count")
    disconnected_neighbourhoods = checkpoint(
        members.groupBy("head", "group")
        .count()
        .groupBy("head")
        .agg(
            F.max(struct("count", "group"))["group"].alias("largest"),
            ceil(n_residual / block_size).alias("n_deals"),
        )
        .filter(col("n_deals") > 0)
    )
    members = members.join(disconnected_neighbourhoods, "head")
    all_members = members.select(
        "doc_id", "head", _explode_block_ids("n_deals"), _hash_to_block("n_blocks")
    )
    residual_members = members.filter(col("group") != col("largest")).select(
        "doc_id", "head", _hash_to_block("n_deals"), _explode_block_ids("n_blocks")
    )
    return all_members.union(residual_members).toDF("doc_id", "head", "deal", "block")


def _search(
    blocks: DataFrame,
    sets: DataFrame,
    percent: int,
    find_pairs: Callable[
        [BlockIndex], Iterator[tuple[int, int]]
    ] = BlockIndex.spanning_links,
) -> DataFrame:
    """Find matching document pairs within each block."""

    def search_block(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("doc_id")
        fields = (rows[name].to_numpy() for name in ("n_shingles", "keys", "weights"))
        shingle_sets = [
            ShingleSet(int(n), k.tolist(), w.tolist()) for n, k, w in zip(*fields)
        ]
        pairs = np.fromiter(
            find_pairs(BlockIndex(shingle_sets, percent)), (np.int64, 2)
        )
        return pa.table(
            [rows["doc_id"].take(indices) for indices in pairs.T],
            ["doc_id", "other_id"],
        )

    # The search is CPU-heavy on little data, so set the partition count to prevent AQE coalescing.
    return (
        blocks.join(sets.drop("n_short"), "doc_id")
        .repartition(shuffle_partitions(sets.sparkSession), "head", "deal", "block")
        .groupBy("head", "deal", "block")
        .applyInArrow(search_block, "doc_id long, other_id long")
    )
