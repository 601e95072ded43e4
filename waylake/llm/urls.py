"""Classify URLs as allowed or blocked using rules, falling back to naive Bayes on URL tokens.

Host names often concatenate words, as in ``bestcasinobonus``. They are segmented with the Viterbi
algorithm, using word frequencies from the page text.
"""

import math
import re
from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    arrays_overlap,
    arrow_udf,
    coalesce,
    col,
    count,
    count_if,
    explode,
    length,
    lit,
    regexp_extract,
    translate,
)

from waylake.functions.columns import ColumnOrName
from waylake.llm.frames import (
    most_frequent,
    checkpoint_and_release_shuffle,
    broadcast_with_code,
)
from waylake.llm.words import count_words

ALLOW, BLOCK = "allow", "block"

# Keywords associated with gambling, adult, drug, piracy, advertising and spam hosts.
UNWANTED_WORDS = frozenset(
    """bets betting casino casinos gambling jackpot poker roulette slots
    adult escort escorts porn xxx
    cialis pills viagra
    keygen warez
    ads adserver popunder spam""".split()
)

_LONGEST_WORD = 24
_LETTER_RUN = re.compile(r"[^\W\d_]+")
_SMOOTHING = 0.1
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class Segmenter:
    """Unigram word segmenter. Unknown words score ``rarest`` minus log(10) per letter."""

    log_probs: Mapping[str, float]
    rarest: float

    def split(self, text: str) -> list[str]:
        """Return the most probable segmentation, breaking ties by the longer last word."""
        best = [(0.0, 0)]
        for stop in range(1, len(text) + 1):
            starts = range(max(0, stop - _LONGEST_WORD), stop)
            candidates = (
                (best[i][0] + self.log_prob(text[i:stop]), stop - i) for i in starts
            )
            best.append(max(candidates))
        words, stop = [], len(text)
        while stop:
            words.append(text[stop - best[stop][1] : stop])
            stop -= best[stop][1]
        return words[::-1]

    def log_prob(self, word: str) -> float:
        score = self.log_probs.get(word)
        return self.rarest - len(word) * math.log(10) if score is None else score


@dataclass(frozen=True)
class UrlModel:
    """Multinomial naive Bayes model, with the ``prior`` and token weights as blocking log odds."""

    segmenter: Segmenter
    prior: float
    weights: Mapping[str, float]


def extract_host(url: ColumnOrName) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, and lowercase A-Z."""
    host = regexp_extract(url, "://([^/?#]*)", 1)
    return coalesce(translate(host, _UPPER, _UPPER.lower()), lit(""))


def extract_path(url: ColumnOrName) -> Column:
    """Extract the URL path, excluding the query string and fragment."""
    return coalesce(regexp_extract(url, "://[^/?#]*([^?#]*)", 1), lit(""))


def fit_segmenter(
    texts: DataFrame,
    extra_words: Collection[str] = UNWANTED_WORDS,
    max_words: int = 200_000,
) -> Segmenter:
    """Fit a segmenter on the ``max_words`` most frequent words in the ``text`` column.

    ``extra_words`` are added to the vocabulary even if they do not occur in the corpus.
    """
    counts = checkpoint_and_release_shuffle(
        count_words(texts.select(lit("").alias("label"), "text")).drop("label")
    )
    total = (counts.agg(F.sum("count")).first()[0] or 0) + len(extra_words) + 1
    top_words = most_frequent(
        counts.filter(length("word") <= _LONGEST_WORD), max_words
    ).toArrow()
    vocab = dict(zip(top_words["word"].to_pylist(), top_words["count"].to_pylist()))
    vocab = dict.fromkeys(extra_words, min(vocab.values(), default=1)) | vocab
    return Segmenter(
        {word: math.log(n / total) for word, n in vocab.items()}, -math.log(total)
    )


def fit_url_model(
    urls: DataFrame,
    segmenter: Segmenter,
    blocked: Column | None = None,
    unwanted_words: Collection[str] = UNWANTED_WORDS,
    max_tokens: int = 500_000,
) -> UrlModel:
    """Fit a naive Bayes model on the ``max_tokens`` most frequent tokens in the ``url`` column.

    ``blocked`` is the class label. If it is null or omitted, a URL is labelled as blocked when its
    host contains one of the ``unwanted_words``, so the model learns the co-occurring tokens.
    """
    get_segmenter = broadcast_with_code(urls.sparkSession, segmenter)

    @arrow_udf("array<string>")
    def tokenise(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        tokeniser = _Tokeniser(get_segmenter())
        for hosts, paths in batches:
            token_lists = map(tokeniser, hosts.to_pylist(), paths.to_pylist())
            yield pa.array(token_lists, pa.list_(pa.string()))

    label = (lit(None) if blocked is None else blocked).cast("boolean")
    seed_tokens = array(*(lit(f"host:{word}") for word in sorted(unwanted_words)))
    is_blocked = coalesce(
        "given", arrays_overlap("tokens", seed_tokens.cast("array<string>"))
    )
    # Append one empty sentinel token to each URL to count URLs per class in the same aggregation.
    counts = checkpoint_and_release_shuffle(
        urls.select(
            label.alias("given"),
            tokenise(extract_host("url"), extract_path("url")).alias("tokens"),
        )
        .select(
            is_blocked.alias("blocked"),
            explode(array_append("tokens", "")).alias("token"),
        )
        .groupBy("token")
        .agg(count_if("blocked").alias("n_blocked"), count("*").alias("count"))
    )
    totals = counts.groupBy(col("token") == "").agg(
        *map(F.sum, ["n_blocked", "count", lit(1)])
    )
    totals = {is_sentinel: sums for is_sentinel, *sums in totals.collect()}
    n_blocked_urls, n_urls, _ = totals.get(True, (0, 0, 0))
    n_blocked_tokens, n_tokens, vocab_size = totals.get(False, (0, 0, 0))
    if n_blocked_urls in (0, n_urls):
        return UrlModel(segmenter, math.inf if n_blocked_urls else -math.inf, {})

    def log_odds(n_blocked: int, n_total: int, smoothing: float) -> float:
        return math.log((n_blocked + smoothing) / (n_total - n_blocked + smoothing))

    baseline = log_odds(n_blocked_tokens, n_tokens, _SMOOTHING * max(vocab_size, 1))
    top_tokens = most_frequent(counts.filter(col("token") != ""), max_tokens).collect()
    weights = {
        token: log_odds(n_blocked, n, _SMOOTHING) - baseline
        for token, n_blocked, n in top_tokens
    }
    return UrlModel(segmenter, log_odds(n_blocked_urls, n_urls, 0), weights)


def classify_urls(
    pages: DataFrame, model: UrlModel, rules: Sequence[Rule] = ()
) -> DataFrame:
    """Add or replace ``host``, ``path``, ``rule``, ``verdict``, ``p_block`` and ``host_words``.

    The longest matching rule sets the verdict, and ``rule`` records its host and path. Block rules
    win ties. If no rule matches, a URL is blocked when the model's ``p_block`` exceeds 0.5.

    A ``url`` that is null or has no ``://`` gets an empty host and path, and is scored with the
    prior. URLs are never truncated. Each row is classified independently, using only its ``url``.
    """
    rules_by_host = {}
    for rule in rules:
        rules_by_host.setdefault(rule.host, []).append(rule)
    max_labels = max((host.count(".") + 1 for host in rules_by_host), default=0)
    get_model_and_rules = broadcast_with_code(
        pages.sparkSession, (model, rules_by_host)
    )

    @arrow_udf("rule string, verdict string, p_block double, host_words array<string>")
    def classify(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        model, rules_by_host = get_model_and_rules()
        tokeniser = _Tokeniser(model.segmenter)

        def classify_url(host: str, path: str) -> tuple:
            log_odds = model.prior + sum(
                model.weights.get(t, 0.0) for t in tokeniser(host, path)
            )
            rule = _longest_matching_rule(
                rules_by_host, host.split(".")[-max_labels:], path
            )
            verdict = rule.verdict if rule else BLOCK if log_odds > 0 else ALLOW
            p_block = (1 + math.tanh(log_odds / 2)) / 2
            return (
                rule and rule.host + rule.path,
                verdict,
                p_block,
                tokeniser.words(host),
            )

        fields = {"rule": pa.string(), "verdict": pa.string(), "p_block": pa.float64()}
        result_type = pa.struct(fields | {"host_words": pa.list_(pa.string())})
        for hosts, paths in batches:
            yield pa.array(
                map(classify_url, hosts.to_pylist(), paths.to_pylist()), result_type
            )

    parsed = pages.withColumns(
        {"host": extract_host("url"), "path": extract_path("url")}
    )
    classified = parsed.withColumn(
        "rule", classify.asNondeterministic()("host", "path")
    )
    return classified.withColumns(
        {name: col("rule")[name] for name in classify.returnType.names}
    )


def _longest_matching_rule(
    rules_by_host: Mapping[str, list[Rule]], labels: list[str], path: str
) -> Rule | None:
    domains = (".".join(labels[start:]) for start in range(len(labels)))
    matches = (
        r
        for domain in domains
        for r in rules_by_host.get(domain, ())
        if path.startswith(r.path)
    )
    return max(
        matches, key=lambda r: (len(r.host + r.path), r.verdict == BLOCK), default=None
    )


class _Tokeniser:
    """Splits a host and path into prefixed tokens, with an LRU cache of segmentations."""

    def __init__(self, segmenter: Segmenter):
        self._split = lru_cache(2**16)(segmenter.split)

    def words(self, text: str) -> list[str]:
        runs = _LETTER_RUN.findall(unquote(text).lower())
        return [word for run in runs for word in self._split(run)]

    def __call__(self, host: str, path: str) -> list[str]:
        parts = (("host", host), ("path", path))
        return [
            f"{prefix}:{word}" for prefix, text in parts for word in self.words(text)
        ]
