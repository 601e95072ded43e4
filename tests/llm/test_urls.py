"""Tests for URL classification. All hostnames are synthetic."""

import math
from itertools import product

import pytest
from pyspark.sql.functions import col

from tests.llm.support import collect_by_id, with_conflicting_columns
from waylake.llm.jobs import URL_RULES
from waylake.llm.urls import (
    Rule,
    Segmenter,
    UrlModel,
    fit_segmenter,
    fit_url_model,
    classify_urls,
)

ALLOW_ALL_MODEL = UrlModel(Segmenter({}, -1.0), -math.inf, {})


def make_pages(spark, urls):
    df = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    return with_conflicting_columns(df)


@pytest.mark.parametrize("letters", ["theme", "nowhere", "xyznow", "a", "thethexthe"])
def test_viterbi_finds_most_likely_segmentation(letters):
    log_probs = {
        "the": -2,
        "me": -12,
        "theme": -11,
        "no": -4,
        "now": -5,
        "here": -5,
        "where": -7,
    }
    segmenter = Segmenter(log_probs, -13.0)
    segmentations = (
        "".join(
            letter + separator for letter, separator in zip(letters, separators)
        ).split()
        for separators in product(["", " "], repeat=len(letters))
    )
    assert segmenter.split(letters) == max(
        segmentations, key=lambda words: sum(map(segmenter.log_prob, words))
    )


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    expected = {
        None: ("", "", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "http://A.EXAMPLE.com/en/X?u=b://c/#d": (
            "a.example.com",
            "/en/X",
            "example.com/en/",
            "block",
        ),
        "x://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://myexample.com/en/": ("myexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?/en/": ("example.com", "", None, "allow"),
        "http://É.net:80/es/\n": ("É.net:80", "/es/\n", None, "allow"),
        "://net/fr/#x": ("net", "/fr/", "net/fr/", "block"),
        "http://a.tie/b/": ("a.tie", "/b/", "tie/b/", "block"),
        f"http://{'a.' * 9000}net/es/{'b' * 9000}": (
            f"{'a.' * 9000}net",
            f"/es/{'b' * 9000}",
            "net/es/",
            "block",
        ),
    }
    rules = [*URL_RULES, Rule("allow", "a.tie"), Rule("block", "tie", "/b/")]
    classified_df = classify_urls(
        make_pages(spark, [*expected, *expected]), ALLOW_ALL_MODEL, rules
    )
    actual = collect_by_id(classified_df, "host", "path", "rule", "verdict")
    assert actual == dict(enumerate([*expected.values()] * 2))


def test_blocks_unseen_hosts_with_words_cooccurring_with_blocked_terms(spark):
    spam_words = "lucky bonus spin cash win".split()
    benign_words = "city garden news school library".split()
    corpus_df = spark.createDataFrame(
        [(" ".join([*spam_words, *benign_words, "roads"]),), (None,)], "text string"
    )
    train_urls = [
        f"http://{word}{seed}.test/"
        for word in spam_words
        for seed in ("casino", "poker")
    ]
    train_urls += [
        f"http://{a}{b}.test/" for a in benign_words for b in ("roads", "news", "city")
    ] + [None]
    model = fit_url_model(make_pages(spark, train_urls), fit_segmenter(corpus_df))
    unseen_urls = [
        "http://luckyspinwin.test/",
        "http://gardenschoolroads.test/",
        "http://cash-bonus.test",
    ]
    assert collect_by_id(
        classify_urls(make_pages(spark, unseen_urls), model), "verdict", "host_words"
    ) == {
        0: ("block", ["lucky", "spin", "win", "test"]),
        1: ("allow", ["garden", "school", "roads", "test"]),
        2: ("block", ["cash", "bonus", "test"]),
    }


def test_explicit_labels_yield_naive_bayes_posterior(spark):
    labelled_df = make_pages(spark, ["x://a/b", "x://a/c", "x://d/c"])
    model = fit_url_model(
        labelled_df, ALLOW_ALL_MODEL.segmenter, blocked=col("page_id") == 0
    )
    joint_block = 1 / 3 * (1.1 / 2.4) ** 2
    joint_allow = 2 / 3 * (1.1 / 4.4) * (0.1 / 4.4)
    assert collect_by_id(classify_urls(labelled_df, model), "p_block")[
        0
    ] == pytest.approx(joint_block / (joint_block + joint_allow))


def test_model_fit_on_empty_input_allows_all_urls(spark):
    empty_df = make_pages(spark, [])
    model = fit_url_model(
        empty_df, fit_segmenter(empty_df.withColumnRenamed("url", "text"))
    )
    assert classify_urls(empty_df, model).collect() == []
    assert collect_by_id(
        classify_urls(make_pages(spark, ["x://casino"]), model), "verdict"
    ) == {0: "allow"}
