"""End-to-end tests for the five-stage corpus pipeline. All documents and addresses are synthetic."""

import pytest

import corpus_pipeline
from tests.llm.support import (
    collect_by_id,
    generate_text,
    with_conflicting_columns,
    replace_random_words,
)
from waylake.llm.jobs import PIECE_MODEL
from waylake.llm.piece_model import PieceModel
from waylake.llm.pieces import decode
from waylake.llm.token_ids import read_tokenizer_file

BENCHMARK_TEXT = generate_text("item", 30)


@pytest.fixture
def run(spark, tmp_path):
    def run_pipeline(rows):
        schema = "doc_id long, text string, lang string, source string, n_chars long"
        docs = with_conflicting_columns(spark.createDataFrame(rows, schema))
        docs.write.parquet(f"{tmp_path}/documents.parquet")
        benchmark_df = spark.createDataFrame(
            [(0, BENCHMARK_TEXT)], "item_id long, text string"
        )
        benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
        return corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")

    return run_pipeline


def test_stage_limits_arrow_batch_size_unless_already_configured(spark):
    session = spark.newSession()
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    docs = session.sql("SELECT 'text' AS text")
    corpus_pipeline.mask_personal_data(session, docs, "")
    assert session.conf.get(conf_key) == str(3 * 2**20)
    session.conf.set(conf_key, "1000")
    corpus_pipeline.mask_personal_data(session, docs, "")
    assert session.conf.get(conf_key) == "1000"


def test_each_stage_processes_previous_stage_output(spark, tmp_path, run):
    clean_text = generate_text(1, 200)
    long_text = generate_text(2, 250_000)
    texts = [
        clean_text,
        None,
        "",
        "12 %%",
        replace_random_words(clean_text, 3, 2),
        f"{generate_text(4, 50)} {BENCHMARK_TEXT}",
    ]
    texts += ["bade ann@example.com figo", long_text]
    rows = [
        (doc_id, text, "xx", "s", len(text or "")) for doc_id, text in enumerate(texts)
    ]
    result_df = run(
        [*rows, rows[0], (None, "kula", None, None, None), (8, "ro", None, None, None)]
    )

    input_dtypes = spark.read.parquet(f"{tmp_path}/documents.parquet").dtypes
    expected_ids_per_stage = [
        [None, 0, 0, 4, 5, 6, 7, 8],
        [0, 5, 6, 7, 8],
        [0, 6, 7, 8],
        [0, 6, 7, 8],
    ]
    for (stage_name, _), expected_ids in zip(
        corpus_pipeline.STAGES, expected_ids_per_stage
    ):
        stage_df = spark.read.parquet(f"{tmp_path}/out/{stage_name}")
        assert stage_df.dtypes == input_dtypes
        assert [
            row.doc_id for row in stage_df.select("doc_id").orderBy("doc_id").collect()
        ] == expected_ids

    model = PieceModel.parse(read_tokenizer_file(spark, PIECE_MODEL))
    decoded = collect_by_id(
        result_df.withColumn("text", decode("ids", model)), "text", "n_chars", "key"
    )
    expected_texts = {0: clean_text, 6: "bade <EMAIL> figo", 7: long_text, 8: "ro"}
    assert decoded == {
        doc_id: (text, len(text), "own") for doc_id, text in expected_texts.items()
    }


def test_empty_corpus_returns_no_tokens(run):
    assert run([]).collect() == []
