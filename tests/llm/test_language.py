import pyarrow as pa
import pytest

from tests.llm.support import collect_by_id, documents
from waylake.llm.language import fit_language_model, keep_identified, with_language

LABELLED_TEXTS = [
    (
        "en",
        "The thing that they thought was nothing, and the weather was worth watching.",
    ),
    ("de", "Der Schüler schreibt schön, und die Zeitung beschreibt die Überraschung."),
    ("ru", "Это очень хорошая книга, и она хорошо написана."),
    ("de", None),
    (None, "the the the der"),
]


def fit_model(spark, rows, **kwargs):
    return fit_language_model(
        spark.createDataFrame(rows, "lang string, text string"), **kwargs
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_model(spark, LABELLED_TEXTS)


def test_handles_known_words_unknown_words_and_texts_without_letters(spark, model):
    texts = [
        "THE weather!",
        "Schreibung",
        "ХОРОШИЙ",
        None,
        "",
        "12 %% \u0301",
        "日本語",
    ]
    texts.append("the " * 100_000 + "schön " * 400_000)
    predictions = collect_by_id(
        with_language(documents(spark, texts), model), "lang_pred", "score"
    )
    assert [predictions[n][0] for n in range(8)] == [
        "en",
        "de",
        "ru",
        "und",
        "und",
        "und",
        "de",
        "de",
    ]
    assert all(0.5 < predictions[n][1] <= 1 for n in range(3))
    assert [predictions[n][1] for n in range(3, 7)] == [0, 0, 0, pytest.approx(1 / 3)]


def test_backoff_prefers_known_words_then_longer_ngrams(spark):
    model = fit_model(
        spark,
        [("a", "abcd " + "xyz " * 50), ("b", "abcde zabcd " * 20 + "x y z " * 200)],
    )
    scores = model.score_words(pa.array(["abcd", "abcdabcd", "xyzq", "qzyq"]))
    assert [model.languages[n] for n in scores.argmax(axis=0)] == ["a", "b", "a", "a"]


def test_model_respects_max_features(spark):
    rows = [
        (
            "a",
            " ".join(f"{letter}x " * n for n, letter in enumerate("abcdefghijklmnop")),
        )
    ]
    model = fit_model(spark, rows, max_features=30)
    assert 0 < sum(len(table.hashes) for table in model.backoff) <= 30


def test_language_filter_preserves_identified_rows(spark, model):
    docs = documents(
        spark,
        ["the weather", "???", None, "日本語"],
        [(0, "the weather"), (None, "und")],
    )
    identified_rows = keep_identified(docs, model).collect()
    assert sorted(identified_rows, key=str) == sorted(
        docs.filter("text rlike '[a-z]'").collect(), key=str
    )


def test_empty_training_set_predicts_undetermined(spark):
    model = fit_model(spark, [])
    assert collect_by_id(
        with_language(documents(spark, ["text"]), model), "lang_pred"
    ) == {0: "und"}
    assert with_language(documents(spark, []), model).collect() == []
