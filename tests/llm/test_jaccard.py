import random
import re
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    collect_by_id,
    documents,
    generate_text,
    reference_connected_components,
    replace_random_words,
)
from waylake.llm import buckets
from waylake.llm.divide_skip import divide_skip
from waylake.llm.jaccard import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)


def build_shingle_sets_and_edges(texts, width, percent):
    shingle_sets = []
    for text in texts:
        words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
        starts = range(max(len(words) - width + 1, min(len(words), 1)))
        shingle_sets.append({tuple(words[start : start + width]) for start in starts})
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and 100 * len(a & b) >= percent * len(a | b)
    ]
    return shingle_sets, edges


def brute_force_clusters(texts, width=5, percent=75):
    shingle_sets, edges = build_shingle_sets_and_edges(texts, width, percent)
    roots = reference_connected_components(range(len(texts)), edges)
    return {doc_id: (len(shingle_sets[doc_id]), root) for doc_id, root in roots.items()}


def groups(spark, texts, **kwargs):
    clusters_df = find_near_duplicate_groups(documents(spark, texts), **kwargs)
    return collect_by_id(clusters_df, "n_shingles", "component_id")


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.sets(st.integers(0, 25)).map(sorted), st.integers(1, 4)),
        max_size=15,
    ),
    st.integers(1, 15),
)
def test_divide_skip_matches_brute_force(posting_lists, threshold):
    def required_overlap(candidate_id):
        return threshold + candidate_id % 2

    expected = [
        n
        for n in range(26)
        if sum(w for ids, w in posting_lists if n in ids) >= required_overlap(n)
    ]
    assert list(divide_skip(posting_lists, threshold, required_overlap)) == expected


def test_handles_edge_case_texts_and_threshold_boundary(spark):
    eight_words = "a b c d e f g h"
    long_text = generate_text(1, 60_000)
    texts = [
        *(
            None,
            None,
            "",
            " \t\n",
            "one",
            "ONE",
            "one two",
            "one\x0btwo\r\n",
            "É",
            "é",
            "one\xa0two",
        ),
        *(
            eight_words,
            eight_words[:-2],
            "k l m n o p q",
            "k l m n o p",
            "z " * 5,
            "z " * 50,
            "z\0",
            "z",
        ),
        *(
            long_text,
            replace_random_words(long_text, 2, 1000),
            long_text[: len(long_text) // 2],
        ),
    ]
    actual = groups(spark, texts)
    assert actual == brute_force_clusters(texts)
    expected_subset = {
        1: (0, 1),
        5: (1, 4),
        9: (1, 9),
        12: (3, 11),
        14: (2, 14),
        16: (1, 15),
    }
    assert expected_subset.items() <= actual.items()


def test_large_clusters_chains_and_hot_shingles_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(buckets, "HOT_COUNT", 10)
    monkeypatch.setattr(buckets, "BITS_PER_PASS", 2)
    base_text = generate_text(3, 120)
    chain_words = generate_text(4, 400).split()
    footer = generate_text(5, 40)
    texts = [replace_random_words(base_text, n, n % 6) for n in range(90)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 9)]
    texts += [f"{generate_text(n, n % 30)} {footer}" for n in range(100, 160)]
    random.Random(6).shuffle(texts)
    assert groups(spark, texts, block_size=7) == brute_force_clusters(texts)


def test_dense_random_sets_match_brute_force(spark):
    rng = random.Random(7)
    texts = [
        " ".join(rng.sample("abcdefghijklmnopqrstuv", rng.randint(4, 9)))
        for _ in range(200)
    ]
    expected = brute_force_clusters(texts, width=1, percent=60)
    assert 20 < len({root for _, root in expected.values()}) < 180
    assert groups(spark, texts, width=1, percent=60, block_size=6) == expected


def test_find_similar_pairs_returns_all_edges_between_canonical_documents(spark):
    rng = random.Random(9)
    texts = [" ".join(rng.sample("abcdefgh", rng.randint(0, 7))) for _ in range(150)]
    shingle_sets, edges = build_shingle_sets_and_edges(texts, 1, 75)
    canonical_ids = {
        n: shingle_sets.index(shingles) if shingles else n
        for n, shingles in enumerate(shingle_sets)
    }
    membership_df, pairs_df = find_similar_pairs(
        documents(spark, texts), width=1, block_size=9
    )
    assert collect_by_id(membership_df, "original_id") == canonical_ids
    expected = [
        (a, b) for a, b in edges if canonical_ids[a] == a and canonical_ids[b] == b
    ]
    assert sorted(map(tuple, pairs_df.collect())) == expected


def test_drop_near_duplicates_preserves_columns_and_keeps_one_row_per_id(spark):
    text = generate_text(8, 50)
    extra_rows = [(None, text), (0, text), (7, "aa"), (7, "bb"), (-3, None)]
    docs = documents(
        spark, [text, text.upper().replace("É", "é").replace("Ä", "ä")], extra_rows
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert collect_by_id(deduped_df, "text", "count") == {
        0: (text, "own"),
        7: ("bb", "own"),
        -3: (None, "own"),
    }


def test_empty_input_returns_no_groups(spark):
    assert groups(spark, []) == {}


def test_rejects_zero_similarity_threshold(spark):
    with pytest.raises(ValueError):
        groups(spark, [], percent=0)
