import heapq
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from tests.llm.support import collect_by_id, documents, generate_text
from waylake.llm.huffman import IDS_PER_CHECKPOINT, CanonicalCode, code_lengths
from waylake.llm.jobs import BYTE_TOKENIZER
from waylake.llm.token_files import read_token_files, write_token_files
from waylake.llm.token_ids import WordCachingTokenizer, read_tokenizer_file

FRAGMENTS = [
    *" \n\t\r.,'’éíàŠ×\xa0\x85\x1c\u2003\u3000語😀7s",
    "  ",
    "'ll",
    "the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def definition(spark):
    return read_tokenizer_file(spark, BYTE_TOKENIZER)


@pytest.fixture(scope="module", params=[BYTE_TOKENIZER, "word_bpe_49k.json"])
def both_tokenizers(spark, request):
    tokenizer_json = read_tokenizer_file(spark, request.param)
    return WordCachingTokenizer(tokenizer_json), Tokenizer.from_buffer(tokenizer_json)


@settings(max_examples=400, deadline=None, database=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), min_size=1
    )
)
def test_caching_tokenizer_matches_reference_ids(both_tokenizers, texts):
    caching_tokenizer, reference_tokenizer = both_tokenizers
    ids, offsets = caching_tokenizer.encode(pa.array(texts))
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == expected


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 200), min_size=2, max_size=6))
def test_length_limited_code_is_optimal_under_kraft_inequality(counts):
    lengths = code_lengths(np.array(counts), 3)
    candidates = (
        c
        for c in product([1, 2, 3], repeat=len(counts))
        if sum(2.0**-n for n in c) <= 1
    )
    assert lengths.max() <= 3 and (2.0**-lengths).sum() == 1
    assert lengths @ counts == min(
        np.dot(candidate, counts) for candidate in candidates
    )


def test_loose_length_limit_matches_huffman_cost_and_infeasible_limit_raises():
    counts = np.random.default_rng(1).integers(1, 1000, 300)
    heap, huffman_cost = sorted(counts), 0
    while len(heap) > 1:
        merged = heapq.heappop(heap) + heapq.heappop(heap)
        heapq.heappush(heap, merged)
        huffman_cost += merged
    assert code_lengths(counts, 24) @ counts == huffman_cost
    with pytest.raises(ValueError):
        code_lengths(counts, 8)


def test_encodes_with_canonical_codewords():
    code = CanonicalCode(np.array([9, 4, 7, 5]), np.array([1, 3, 2, 3]))
    assert code.encode(np.array([9, 7, 4, 5]))[0] == bytes([0b0_10_110_11, 0b1_0000000])


@pytest.mark.parametrize("n_ids", [1, 255, 256, 257, 5000])
def test_decoding_can_start_at_any_checkpoint(n_ids):
    ids = np.random.default_rng(n_ids).zipf(1.3, n_ids) % 70_000
    symbols, counts = np.unique(ids, return_counts=True)
    code = CanonicalCode(symbols, code_lengths(counts, 11))
    bits, checkpoints = code.encode(ids)
    for n in range(len(checkpoints)):
        remaining_ids = ids[n * IDS_PER_CHECKPOINT :]
        assert (
            code.decode(bits, checkpoints[n:], len(remaining_ids)).tolist()
            == remaining_ids.tolist()
        )


def test_token_files_round_trip_reference_ids_in_order(spark, definition, tmp_path):
    texts = [
        None,
        "",
        "x" * 5000,
        generate_text(1, 200_000),
        *(generate_text(n, n) for n in range(60)),
    ]
    docs_df = documents(
        spark, texts, [(-5, "first"), (-5, "first"), (-5, "a"), (None, "nobody")]
    )
    write_token_files(docs_df, str(tmp_path), definition, end_id=2)

    tokenizer = Tokenizer.from_buffer(definition)
    start = 0
    expected = {}
    for doc_id, text in [(-5, "first"), *enumerate(texts)]:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected[doc_id] = (start, len(ids), np.array(ids, "<u4").tobytes())
        start += len(ids)
    assert (
        collect_by_id(
            read_token_files(spark, str(tmp_path)), "start", "n_tokens", "ids"
        )
        == expected
    )
    assert sum(file.stat().st_size for file in tmp_path.rglob("*.parquet")) < start


def test_empty_corpus_is_written_and_cannot_be_overwritten(spark, definition, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path), definition, end_id=2)
    with pytest.raises(AnalysisException):
        write_token_files(
            documents(spark, ["text"]), str(tmp_path), definition, end_id=2
        )
    assert read_token_files(spark, str(tmp_path)).collect() == []
