"""Tests for PII redaction. All addresses, numbers and keys are synthetic or published examples."""

import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import collect_by_id, documents
from waylake.llm.pii import (
    HIGH_CONFIDENCE_KINDS,
    find_spans,
    mask_spans,
    redact,
    with_pii_spans,
)

CARD_NUMBER = "4111 1111 1111 1111"


def reference_pii_spans(text):
    def extract_digits(match):
        return [int(char) for char in match if char in "0123456789"]

    def is_valid_card(match):
        luhn_terms = (
            d * 2 - 9 * (d > 4) if n % 2 else d
            for n, d in enumerate(extract_digits(match)[::-1])
        )
        return 16 <= len(extract_digits(match)) <= 19 and sum(luhn_terms) % 10 == 0

    recognizers = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 8 <= len(extract_digits(match)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in recognizers.items()
        for match in re.finditer(pattern, text)
        if is_valid(match.group())
    ]


@settings(max_examples=1000, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [*"a@.+- ()_é😀٣\n", "a.b", "1.2", "0", "25", "256", "5555", CARD_NUMBER]
        )
    )
)
def test_high_confidence_spans_match_reference_regexes(parts):
    text = "".join(parts * 3)
    actual = [
        span[:3] for span in find_spans(text) if span.kind in HIGH_CONFIDENCE_KINDS
    ]
    assert actual == reference_pii_spans(text)


@pytest.mark.parametrize(
    "text, expected",
    [
        ("😀 ann@example.com, 10.0.0.255", "😀 <EMAIL>, <IP>"),
        (f"pay {CARD_NUMBER} or +1 (555) 010-0199.", "pay <CARD> or <PHONE>."),
        ("to GB82 WEST 1234 5698 7654 32 now", "to <IBAN> now"),
        ("amex 378282246310005", "amex <PAN>"),
        (f"card {CARD_NUMBER} 12 29", "card <PAN> 12 29"),
        ("SSN 078-05-1120", "SSN <SSN>"),
        ("routing 111000025", "routing <ROUTING>"),
        ("call (555) 010-0199", "call <TEL>"),
        ("from 2001:db8::1", "from <IPV6>"),
        ('api_key = "0123456789abcdef0123"', 'api_key = "<SECRET>"'),
        ("root@10.0.0.1", "<EMAIL>"),
    ],
)
def test_masks_pii(text, expected):
    assert mask_spans(text, find_spans(text)) == expected


@pytest.mark.parametrize(
    "text",
    [
        "card 4111 1111 1111 1112",
        "iban GB82 WEST 1234 5698 7654 33",
        "routing 111000026",
        "order 378282246310005",
        "part 078-05-1120 at 12:30:45",
        "commit: 0123456789abcdef0123",
        "1.2.3.256.7.8 and +1 234",
    ],
)
def test_ignores_matches_with_invalid_checksum_or_missing_context(text):
    assert find_spans(text) == []


def test_context_words_adjust_confidence_score():
    scores = [
        find_spans(f"{word} 1.2.3.4")[0].score for word in ("version", "see", "server")
    ]
    assert scores == [0.3, 0.6, 0.95]


@pytest.mark.parametrize("unit", ["a", "7", "1.", "+1 ", "a@", "=a", "AB12 "])
def test_scans_repetitive_input_in_linear_time(unit):
    start_time = time.process_time()
    assert find_spans(unit * 100_000 + "\nann@example.com")[0].kind == "email"
    assert time.process_time() - start_time < 10


def test_detects_and_redacts_each_row_independently(spark):
    docs = documents(
        spark, [None, "", "clean", "x " * 700_000, "a@b.c"], [(None, "é 1.1.1.1")]
    )
    spans_by_id = collect_by_id(with_pii_spans(docs), "spans")
    assert {
        doc_id: [span[:3] for span in spans] for doc_id, spans in spans_by_id.items()
    } == {
        **dict.fromkeys(range(4), []),
        4: [("email", 0, 5)],
        None: [("ip", 2, 9)],
    }
    redacted_df = redact(docs)
    assert (
        redacted_df.columns == docs.columns and redact(docs.union(docs)).count() == 12
    )
    assert collect_by_id(redacted_df, "text") == collect_by_id(docs, "text") | {
        4: "<EMAIL>",
        None: "é <IP>",
    }
    assert redact(documents(spark, [])).collect() == []
