import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import documents, generate_text, with_conflicting_columns
from waylake.llm import myers
from waylake.llm.decontamination import PieceMatcher, drop_contaminated, find_leaks


def reference_substring_edit_distance(pattern, text):
    """Return the minimum edit distance to any substring, using standard dynamic programming."""
    row = [0] * (len(text) + 1)
    for i, pattern_char in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (text_char != pattern_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row)


def apply_random_edits(text, n_edits, rng):
    for _ in range(n_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "b", f"é{text[pos]}"]) + text[pos + 1 :]
    return text


def make_benchmark(spark, items):
    return with_conflicting_columns(
        spark.createDataFrame(items, "item_id long, text string")
    )


@settings(deadline=None, database=None)
@given(st.text("abc", min_size=1, max_size=100), st.text("abcd", max_size=120))
def test_scalar_and_batch_myers_match_reference(pattern, text):
    assert myers.min_edit_distance(
        pattern * 3, text
    ) == reference_substring_edit_distance(pattern * 3, text)
    prefix = (pattern * 3)[: myers.WORD_BITS]
    columns = (
        np.array([myers.position_masks(prefix)[char]], np.uint64) for char in text
    )
    assert myers.batch_min_edit_distance(
        columns, np.array([len(prefix)])
    ) == reference_substring_edit_distance(prefix, text)


@pytest.mark.parametrize("rate", [0, 0.012, 0.1, 0.25])
def test_piece_matcher_matches_brute_force(rate):
    rng = random.Random(1)
    items = ["".join(rng.choices("abcé", k=size)) for size in (12, 31, 50, 90)]
    texts = [
        apply_random_edits(
            items[n % 4], rng.randint(0, 2 + int(1.8 * rate * len(items[n % 4]))), rng
        ).join("".join(rng.choices("abcé", k=rng.choice([0, 9]))) for _ in range(2))
        for n in range(120)
    ]
    distances = {
        (d, i): reference_substring_edit_distance(item, text)
        for d, text in enumerate(texts)
        for i, item in enumerate(items)
    }
    expected = {
        pair: n for pair, n in distances.items() if n <= int(rate * len(items[pair[1]]))
    }
    matcher = PieceMatcher(list(enumerate(items)), rate, min_chars=1)
    matches = matcher.find(pa.record_batch({"doc_id": range(120), "text": texts}))
    matches = matches.sort_by([("distance", "descending")]).to_pylist()
    assert {
        (row["doc_id"], row["item_id"]): row["distance"] for row in matches
    } == expected
    assert 20 < len({doc_id for doc_id, _ in expected}) < 120


@pytest.mark.parametrize("block_chars", [100, 10_000])
def test_find_leaks_handles_reformatted_text_and_edge_cases(spark, block_chars):
    first_item = "What is the capital of the largest country?"
    second_item = generate_text(1, 30)
    items = [
        (1, first_item),
        (1, first_item),
        (2, second_item),
        (None, second_item),
        (3, "Yes."),
        (4, None),
        (5, "?" * 50),
    ]
    texts = [
        *(
            None,
            "",
            "Yes.",
            first_item[:22],
            first_item[22:],
            "WHAT | is | the\ncapital of the LARGEST country",
        ),
        "Wht is th capital of the lrgest contry?",
        "Wht is th capitl of the lrgest contry?",
        f"{generate_text(2, 300_000)} {second_item}",
    ]
    docs = documents(spark, texts, [(None, first_item), (6, first_item + "!")])
    leaks = find_leaks(
        docs, make_benchmark(spark, items), block_chars=block_chars
    ).collect()
    assert sorted(map(tuple, leaks), key=str) == [
        (5, 1, 0),
        (6, 1, 0),
        (8, 2, 0),
        (8, None, 0),
    ]


def test_drop_contaminated_preserves_clean_rows(spark):
    item = generate_text(3, 20)
    docs = documents(
        spark,
        [None, "clean", f"a {item[:50]}{item[53:]} b"],
        [(1, "clean"), (None, "c")],
    )
    clean_df = drop_contaminated(docs, make_benchmark(spark, [(0, item)]))
    assert sorted(clean_df.collect()) == sorted(docs.filter("doc_id < 2").collect())


def test_empty_tables_have_no_leaks(spark):
    assert (
        find_leaks(documents(spark, ["text"]), make_benchmark(spark, [])).count() == 0
    )
    assert (
        find_leaks(
            documents(spark, []), make_benchmark(spark, [(0, generate_text(4, 20))])
        ).count()
        == 0
    )
