"""PII detection and redaction using regex matching, checksum validation and context scoring."""

import ipaddress
import re
import string
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from waylake.llm.frames import map_texts

SPANS_SCHEMA = "array<struct<kind string, start long, end long, score double>>"
# Validated spans of these kinds are always reported. Other kinds must reach the minimum score.
HIGH_CONFIDENCE_KINDS = ("email", "ip", "card", "phone")

_CHARS_BEFORE, _CHARS_AFTER = 40, 20
_FOR_CONTEXT, _AGAINST_CONTEXT = 0.35, 0.3
# Words that suggest a nearby number is not PII.
_NEGATIVE_CONTEXT_WORDS = frozenset(
    "build checksum commit invoice isbn order serial sku version".split()
)
_CARD_WORDS = "amex card carte credit debit karte kreditkarte mastercard tarjeta visa"
_PHONE_WORDS = "call cell fax mobile phone tel telefon telephone teléfono téléphone"

_LOCAL_PART = frozenset(string.ascii_letters + string.digits + "._%+-")
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_WORD = re.compile(r"[^\W\d_]+")
_NON_DIGITS = re.compile(r"[^0-9]+")


class Span(NamedTuple):
    """A PII match over code points ``[start, end)``, with a confidence score from 0 to 1."""

    kind: str
    start: int
    end: int
    score: float


class Recognizer(NamedTuple):
    kind: str
    propose: Callable[[str], Iterator[tuple[int, int]]]
    confirm: Callable[[str], bool]
    score: float
    context_words: str


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def passes_mod_97(iban: str) -> bool:
    """Validate the ISO 13616 checksum (first four characters moved to the end, letters as 10-35)."""
    number = "".join(str(int(char, 36)) for char in iban[4:] + iban[:4] if char != " ")
    return int(number) % 97 == 1


def _extract_digits(match: str) -> str:
    return _NON_DIGITS.sub("", match)


def _is_card(match: str, shortest: int = 16) -> bool:
    return shortest <= len(digits := _extract_digits(match)) <= 19 and passes_luhn(
        digits
    )


def _is_ipv4(match: str) -> bool:
    octets = (octet.lstrip("0") for octet in match.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_ipv6(match: str) -> bool:
    try:
        return ipaddress.IPv6Address(match).packed[0] >= 0x20
    except ValueError:
        return False


def _is_social_security_number(match: str) -> bool:
    area, group, serial = map(int, match.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _is_routing_number(match: str) -> bool:
    return (
        sum(int(digit) * weight for digit, weight in zip(match, (3, 7, 1) * 3)) % 10
        == 0
    )


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Match each ``@domain``, then scan back for the local part. A single regex would be quadratic."""
    last_end = 0
    for domain in _AT_DOMAIN.finditer(text):
        start = domain.start()
        while start > last_end and text[start - 1] in _LOCAL_PART:
            start -= 1
        if start < domain.start():
            last_end = domain.end()
            yield start, last_end


def _make_regex_finder(
    pattern: str, group: int = 0
) -> Callable[[str], Iterator[tuple[int, int]]]:
    compiled = re.compile(pattern)
    return lambda text: (match.span(group) for match in compiled.finditer(text))


RECOGNIZERS = (
    Recognizer(
        "email", _find_emails, bool, 0.85, "contact correo courriel email mail mailto"
    ),
    Recognizer(
        "ip",
        _make_regex_finder(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
        _is_ipv4,
        0.6,
        "address host ip server",
    ),
    Recognizer(
        "card", _make_regex_finder(r"[0-9](?:[ -]?[0-9])++"), _is_card, 0.8, _CARD_WORDS
    ),
    Recognizer(
        "phone",
        _make_regex_finder(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda match: 8 <= len(_extract_digits(match)) <= 15,
        0.65,
        _PHONE_WORDS,
    ),
    # Card numbers that are shorter or adjacent to other digits.
    Recognizer(
        "pan",
        _make_regex_finder(
            r"\b[2-6][0-9]{3}(?:[0-9]{9,15}|[ -][0-9]{6}[ -][0-9]{4,5}|(?:[ -][0-9]{4}){3})\b"
        ),
        lambda match: _is_card(match, shortest=13),
        0.4,
        _CARD_WORDS,
    ),
    Recognizer(
        "iban",
        _make_regex_finder(
            r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [0-9]{1,3})?)\b"
        ),
        passes_mod_97,
        0.85,
        "account bank compte cuenta iban konto",
    ),
    Recognizer(
        "routing",
        _make_regex_finder(r"\b[0-3][0-9]{8}\b"),
        _is_routing_number,
        0.2,
        "aba routing",
    ),
    Recognizer(
        "ssn",
        _make_regex_finder(r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b"),
        _is_social_security_number,
        0.4,
        "security social ssn",
    ),
    # Telephone numbers without a country code.
    Recognizer(
        "tel",
        _make_regex_finder(
            r"(?:\([0-9]{2,4}\) ?|\b[0-9]{2,4}[ ./-])[0-9]{3,4}[ .-]?[0-9]{3,4}\b"
        ),
        bool,
        0.3,
        _PHONE_WORDS,
    ),
    Recognizer(
        "ipv6",
        _make_regex_finder(r"\b[0-9A-Fa-f]{4}(?::[0-9A-Fa-f]{0,4}){2,7}\b"),
        _is_ipv6,
        0.6,
        "address host ip server",
    ),
    # A long alphanumeric value on the right-hand side of an assignment.
    Recognizer(
        "secret",
        _make_regex_finder(
            r"""[:=] ?["']?([A-Za-z0-9_+-][A-Za-z0-9_+/-]{19,}+)""", group=1
        ),
        lambda match: 0 < len(_extract_digits(match)) < len(match),
        0.3,
        "apikey bearer key passwd password secret token",
    ),
)


def find_spans(text: str, min_score: float = 0.5) -> list[Span]:
    """Return the PII spans in a text, ordered by kind (as in ``RECOGNIZERS``), then by start.

    Candidates of each kind are leftmost, non-overlapping matches; those that fail validation are
    not retried. A span of a lower-confidence kind is skipped if reported spans already cover it.
    """
    spans, covered = [], bytearray(len(text))
    for recognizer in RECOGNIZERS:
        for start, end in recognizer.propose(text):
            if not recognizer.confirm(text[start:end]):
                continue
            score = _score(recognizer, _extract_context_words(text, start, end))
            if recognizer.kind in HIGH_CONFIDENCE_KINDS or (
                score >= min_score and 0 in covered[start:end]
            ):
                spans.append(Span(recognizer.kind, start, end, score))
                covered[start:end] = b"\1" * (end - start)
    return spans


def mask_spans(text: str, spans: list[Span]) -> str:
    """Replace each span with ``<KIND>``. Overlapping spans are merged and use the first one's kind."""
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"<{span.kind.upper()}>"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def with_pii_spans(docs: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Add or replace the ``spans`` column by running :func:`find_spans` on each full ``text``.

    Null or empty texts have no spans. Runtime is linear in text length. Rows are processed
    independently, regardless of their other columns, and no shuffle is needed.
    """
    fields = [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
    arrow_type = pa.list_(pa.struct([*fields, ("score", pa.float64())]))

    def detect_pii(texts: pa.Array) -> pa.Array:
        return pa.array(
            [spans for _, spans in _scan_texts(texts, min_score)], arrow_type
        )

    return docs.withColumn("spans", map_texts("text", lambda: detect_pii, SPANS_SCHEMA))


def redact(docs: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Mask the PII that :func:`with_pii_spans` finds in ``text``, preserving nulls and other columns."""

    def mask_pii(texts: pa.Array) -> pa.Array:
        scanned = _scan_texts(texts, min_score)
        return pa.array(
            [text and mask_spans(text, spans) for text, spans in scanned], pa.string()
        )

    return docs.withColumn("text", map_texts("text", lambda: mask_pii, "string"))


def _extract_context_words(text: str, start: int, end: int) -> set[str]:
    before = text[max(0, start - _CHARS_BEFORE) : start]
    after = text[end : end + _CHARS_AFTER]
    return set(_WORD.findall(f"{before} {after}".lower()))


def _score(recognizer: Recognizer, nearby_words: set[str]) -> float:
    score = recognizer.score
    if not nearby_words.isdisjoint(recognizer.context_words.split()):
        score += _FOR_CONTEXT
    elif not nearby_words.isdisjoint(_NEGATIVE_CONTEXT_WORDS):
        score -= _AGAINST_CONTEXT
    return round(min(max(score, 0.0), 1.0), 2)


def _scan_texts(
    texts: pa.Array, min_score: float
) -> Iterator[tuple[str | None, list[Span]]]:
    """Yield each text with its spans. Prefilter on a digit, ``@`` or ``:``, as every kind needs one."""
    candidate_mask = pc.match_substring_regex(texts, "[0-9@:]").to_pylist()
    for text, is_candidate in zip(texts.to_pylist(), candidate_mask):
        yield text, find_spans(text, min_score) if is_candidate else []
