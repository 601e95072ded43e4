import random

import pytest
from sentencepiece import SentencePieceProcessor
from sentencepiece import sentencepiece_model_pb2 as proto

from tests.llm.support import collect_by_id, documents, generate_text
from waylake.llm.jobs import PIECE_MODEL
from waylake.llm.piece_model import PieceModel
from waylake.llm.pieces import decode, encode
from waylake.llm.token_ids import read_tokenizer_file

EDGE_CASE_TEXTS = [
    *(
        "",
        " ",
        "a",
        "  two  spaces ",
        "line\r\nbreak\t\0",
        "<s> <0x41>",
        "日本語のテキスト 😀 \U000f0000",
    ),
    *(
        unit * n
        for unit in (" ", "a", "-", "ab", "= ")
        for n in (3, 7, 15, 16, 17, 31, 50)
    ),
]


@pytest.fixture(scope="module")
def content(spark):
    return read_tokenizer_file(spark, PIECE_MODEL)


@pytest.fixture(scope="module")
def model(content):
    return PieceModel.parse(content)


def generate_texts_from_pieces(model, n_texts):
    rng = random.Random(1)
    vocabularies = (model.pieces[:2000], model.pieces)
    return [
        "".join(p.piece for p in rng.choices(vocabularies[n % 2], k=60))
        for n in range(n_texts)
    ]


def test_bpe_ids_match_sentencepiece_on_broadcast_and_join_paths(spark, content, model):
    texts = [
        *EDGE_CASE_TEXTS,
        "a▁b",
        *generate_texts_from_pieces(model, 600),
        generate_text(2, 200_000),
    ]
    encoded_df = encode(
        documents(spark, texts), model, n_frequent_words=500, verify=True
    )
    processor = SentencePieceProcessor(model_proto=content)
    expected = {
        n: (processor.encode(text), "▁" not in text) for n, text in enumerate(texts)
    }
    assert collect_by_id(encoded_df, "ids", "round_trip") == expected


def test_unigram_ids_match_sentencepiece(spark, content, model):
    # Reuse the vocabulary with synthetic scores that sum exactly in float32.
    unigram = proto.ModelProto.FromString(content)
    rng = random.Random(3)
    unigram.trainer_spec.model_type = proto.TrainerSpec.UNIGRAM
    for piece in unigram.pieces:
        piece.score = -rng.randint(8, 80) / 4
    unigram_bytes = unigram.SerializeToString()
    texts = [*EDGE_CASE_TEXTS, *generate_texts_from_pieces(model, 60)]
    actual = collect_by_id(
        encode(documents(spark, texts), PieceModel.parse(unigram_bytes)), "ids"
    )
    assert actual == dict(
        enumerate(SentencePieceProcessor(model_proto=unigram_bytes).encode(texts))
    )


def test_encode_decode_round_trips_every_row(spark, model):
    texts = [None, *EDGE_CASE_TEXTS, "é" * 3000, "a" * 50_000]
    docs = documents(spark, texts, [(None, "no id"), (1, "same id"), (1, "same id")])
    encoded_df = encode(
        docs.withColumn("original", docs.text), model, n_frequent_words=0
    )
    assert set(encoded_df.columns) == {*docs.columns, "original"} - {"text"}
    rows = encoded_df.select(
        "original", decode("ids", model).alias("decoded")
    ).collect()
    assert len(rows) == len(texts) + 3
    assert all(row.decoded == (row.original or "") for row in rows)


def test_decode_handles_special_and_invalid_ids(spark, content, model):
    processor = SentencePieceProcessor(model_proto=content)
    special_ids = [1, *processor.encode("one"), 0, processor.piece_to_id("<0xFF>"), 2]
    ids_df = spark.createDataFrame(
        [(special_ids,), ([None, -1, 10**6],), (None,)], "ids array<int>"
    )
    decoded = [
        row.text for row in ids_df.select(decode("ids", model).alias("text")).collect()
    ]
    assert decoded == [processor.decode(special_ids), "", None]


def test_empty_input_returns_no_rows(spark, model):
    assert encode(documents(spark, []), model).collect() == []


def test_rejects_model_with_lossy_normalization(content):
    lossy_model = proto.ModelProto.FromString(content)
    lossy_model.normalizer_spec.remove_extra_whitespaces = True
    with pytest.raises(ValueError):
        PieceModel.parse(lossy_model.SerializeToString())
