import random
import re

import pytest

from tests.llm.support import documents, generate_text, replace_random_words
from waylake.llm import buckets
from waylake.llm.repeats import remove_repeats


def brute_force_repeats(docs, min_length):
    seen, results = set(), {}
    for doc_id, text in sorted(docs):
        data = (text or "").encode()
        mask = bytearray(len(data))
        for offset in range(len(data) - min_length + 1):
            if data[offset : offset + min_length] in seen:
                mask[offset : offset + min_length] = b"\1" * min_length
            seen.add(data[offset : offset + min_length])
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, mask) if not is_removed
        )
        results[doc_id] = (
            len(data),
            [match.span() for match in re.finditer(b"\1+", mask)],
            kept_bytes,
        )
    return results


def cut(docs_df, min_length=100):
    rows = remove_repeats(docs_df, min_length).collect()
    return {
        row.doc_id: (row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept))
        for row in rows
    }


def test_handles_edge_case_texts_overlaps_and_exact_min_length(spark):
    passage = "".join(random.Random(1).choices("abcdefgh", k=100))
    long_text = generate_text(2, 150_000)
    texts = [
        *(
            None,
            "",
            passage[:60],
            passage[60:],
            passage,
            f"<{passage[:99]}>",
            f"é{passage}é",
            passage + passage,
        ),
        *(
            "x" * 100,
            "y" * 101,
            "né" * 5000,
            "\0" * 300,
            long_text,
            replace_random_words(long_text, 3, 4000),
        ),
    ]
    actual = cut(documents(spark, texts))
    assert actual == brute_force_repeats(enumerate(texts), 100)
    assert [actual[n][1] for n in range(4, 10)] == [
        [],
        [],
        [(2, 102)],
        [(0, 200)],
        [],
        [(1, 101)],
    ]


@pytest.mark.parametrize("length", [8, 13, 100])
def test_frequent_passages_in_varied_contexts_match_brute_force(
    spark, monkeypatch, length
):
    monkeypatch.setattr(buckets, "HOT_COUNT", 20)
    monkeypatch.setattr(buckets, "BITS_PER_PASS", 2)
    rng = random.Random(length)
    passages = [generate_text(n, 3 + 4 * n) for n in range(8)]
    docs = [
        (
            rng.randrange(-(2**62), 2**62),
            generate_text(n, n % 4).join(rng.choices(passages, k=n % 7)),
        )
        for n in range(300)
    ]
    assert cut(documents(spark, [], docs), length) == brute_force_repeats(docs, length)


def test_deduplicates_doc_ids_and_drops_null_ids(spark):
    text = generate_text(4, 40)
    actual = cut(
        documents(spark, [], [(None, text), (5, text), (5, text), (5, "a"), (6, text)])
    )
    assert actual == brute_force_repeats([(5, text), (6, text)], 100)


def test_empty_input_returns_no_rows(spark):
    assert cut(documents(spark, [])) == {}
