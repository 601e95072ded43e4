"""Validate the corpus jobs on sample tables against SQL, brute force and the tokenizer libraries."""

import hashlib
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm import test_pii, test_repeats
from tests.llm.support import collect_by_id
from tests.support import assert_same_rows, connect_duckdb
from waylake.definitions import load_sql_definition
from waylake.llm import __main__ as command_line
from waylake.llm import jobs
from waylake.llm.token_ids import read_tokenizer_file


def read_column_by_id(data_dir, table_name, column):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(sorted(zip(table[0].to_pylist(), table[column].to_pylist())))


@pytest.fixture(scope="module")
def texts(sample_dir):
    return read_column_by_id(sample_dir, "documents", "text")


@pytest.mark.parametrize("name", ["embedding_duplicates", "near_duplicate_documents"])
def test_duplicate_groups_match_sql_definition(spark, sample_dir, name):
    conn = connect_duckdb(sample_dir)
    for table in ("documents", "embeddings"):
        conn.execute(f"CREATE VIEW {table} AS FROM '{sample_dir}/{table}.parquet'")
    expected = conn.sql(load_sql_definition("waylake.llm", name))
    actual_df = getattr(jobs, name)(spark, sample_dir)
    assert actual_df.columns == expected.columns
    assert_same_rows(actual_df, expected.fetchall())


def test_language_identification_accuracy_on_held_out_documents(spark, sample_dir):
    labels = read_column_by_id(sample_dir, "documents", "lang")
    predictions = collect_by_id(
        jobs.document_languages(spark, sample_dir), "held_out", "lang_pred"
    )
    held_out_ids = {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    assert {doc_id for doc_id in labels if predictions[doc_id][0]} == held_out_ids
    assert (
        np.mean([predictions[doc_id][1] == labels[doc_id] for doc_id in held_out_ids])
        > 0.95
    )


def test_flags_only_documents_containing_benchmark_items(spark, sample_dir, texts):
    items = read_column_by_id(sample_dir, "benchmark", "text")
    actual = collect_by_id(
        jobs.benchmark_leaks(spark, sample_dir), "contaminated", "item_ids"
    )
    for doc_id, text in texts.items():
        expected_ids = [
            item_id for item_id, item in items.items() if item.upper() in text.upper()
        ]
        assert actual[doc_id] == (bool(expected_ids), expected_ids)


def test_repeated_passages_match_brute_force(spark, sample_dir, texts):
    expected = [
        (
            doc_id,
            size,
            size - len(deduped_bytes),
            len(spans),
            hashlib.sha256(deduped_bytes).hexdigest(),
        )
        for doc_id, (size, spans, deduped_bytes) in test_repeats.brute_force_repeats(
            texts.items(), 100
        ).items()
    ]
    assert_same_rows(jobs.repeated_passages(spark, sample_dir), expected)


def test_pii_spans_match_reference_regexes(spark, sample_dir, texts):
    rows = jobs.personal_data(spark, sample_dir).collect()
    assert len(rows) == len(texts)
    for row in rows:
        spans = test_pii.reference_pii_spans(texts[row.doc_id])
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert row.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert row.spans.startswith(serialized_spans) and sum(row[1:5]) == len(spans)


def test_urls_without_matching_rule_are_blocked_by_host_keywords(spark, large_dir):
    unmatched_rows = (
        jobs.url_verdicts(spark, large_dir).filter("rule IS NULL").collect()
    )
    assert {(row.verdict, "-" in row.host) for row in unmatched_rows} == {
        ("block", True),
        ("allow", False),
    }


def test_token_ids_match_sentencepiece(spark, sample_dir, texts):
    processor = SentencePieceProcessor(
        model_proto=read_tokenizer_file(spark, jobs.PIECE_MODEL)
    )
    expected = {
        doc_id: (processor.encode(text), True) for doc_id, text in texts.items()
    }
    assert (
        collect_by_id(jobs.sentence_pieces(spark, sample_dir), "ids", "round_trip")
        == expected
    )


def test_cli_writes_token_files(spark, sample_dir, texts, tmp_path):
    command_line.main(
        ["token_id_files", "--input", sample_dir, "--output", str(tmp_path)]
    )
    tokenizer = Tokenizer.from_buffer(read_tokenizer_file(spark, jobs.BYTE_TOKENIZER))
    offset, expected = 0, []
    for doc_id, text in texts.items():
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4"
        )
        expected.append((doc_id, offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert_same_rows(spark.read.parquet(f"{tmp_path}/token_id_files"), expected)
    files = sorted((tmp_path / "tokens" / "blocks").glob("*.parquet"))
    doc_ids_per_block = [
        ids for file in files for ids in pq.read_table(file)["doc_ids"].to_pylist()
    ]
    assert sum(doc_ids_per_block, []) == list(texts)
