"""PII detection: regexes match candidate spans, validators confirm them, and context words adjust their scores.

Spark's regex functions do not return match offsets, so detection runs in a Python UDF. Only texts containing
a character required by at least one recognizer are sent to Python.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmstrata.llm.checksums import (
    is_card_number,
    is_iban,
    is_ip_address,
    is_ipv6_address,
    is_phone_number,
    is_social_security_number,
)
from filmstrata.llm.tasks import ship_library

CONTEXT_CHARACTERS = 48
CONTEXT_WEIGHT = 0.3

# Context words suggesting that a nearby number is a false positive.
_NON_PII_CONTEXT = frozenset(
    "build invoice isbn order release serial sku tracking version".split()
)

_WORD_PATTERN = re.compile(r"[^\W\d_]+")
_FINDINGS_SCHEMA = "spans array<struct<kind string, start bigint, end bigint, score double, base boolean>>, redacted string"


class Span(NamedTuple):
    """A detected PII span. ``start`` (inclusive) and ``end`` (exclusive) are code point offsets."""

    kind: str
    start: int
    end: int
    score: float
    base: bool


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of PII. Spans from a ``base`` recognizer are reported regardless of score."""

    kind: str
    pattern: str
    """Regex whose first group captures the candidate. Matches without that group only advance the search."""

    needs: str
    """Prefilter characters: every match contains at least one of them."""

    score: float
    context: str
    """Space-separated context words that raise the score of a nearby span."""

    confirm: Callable[[str], bool] = bool
    base: bool = False

    runs_on: bool = False
    """Whether the pattern may capture trailing words. If so, an invalid match is retried without its last word."""

    def spans_in(self, text: str) -> Iterator[Span]:
        """Yield a span for the validated part of each leftmost, non-overlapping match."""
        if any(char in text for char in self.needs):
            for match in re.finditer(self.pattern, text):
                if match[1] and (validated := self._confirmed(match[1])):
                    start = match.start(1)
                    end = match.start(1) + len(validated)
                    yield Span(
                        self.kind,
                        start,
                        end,
                        self._score_at(text, start, end),
                        self.base,
                    )

    def _confirmed(self, candidate: str) -> str:
        while candidate and not self.confirm(candidate):
            candidate = candidate.rpartition(" ")[0] if self.runs_on else ""
        return candidate

    def _score_at(self, text: str, start: int, end: int) -> float:
        context_text = f"{text[max(start - CONTEXT_CHARACTERS, 0) : start]} {text[end : end + CONTEXT_CHARACTERS]}"
        nearby_words = set(_WORD_PATTERN.findall(context_text.lower()))
        evidence = bool(nearby_words.intersection(self.context.split())) - bool(
            nearby_words & _NON_PII_CONTEXT
        )
        return round(min(max(self.score + evidence * CONTEXT_WEIGHT, 0.0), 1.0), 2)


_DIGITS = "0123456789"
_CARD_CONTEXT = "card carte credit debit karte tarjeta visa"
_IP_CONTEXT = "address client host ip server"
_PHONE_CONTEXT = "call fax mobile phone tel telefon telephone teléfono téléphone"

# In both patterns, if the first alternative fails at the start of a run it fails throughout, so the second skips it.
_EMAIL_PATTERN = (
    r"([A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)|[A-Za-z0-9._%+-]+"
)
_IP_ADDRESS_PATTERN = r"([0-9]++(?:\.[0-9]++){3})|[0-9]+"

_CARD_PATTERN = r"([0-9](?:[ -]?[0-9])++)"
_INTERNATIONAL_PHONE_PATTERN = r"(\+[0-9][ ().0-9-]+[0-9])"
_NATIONAL_PHONE_PATTERN = (
    r"(?<![\w+.-])((?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4})(?![\w-])"
)
_IBAN_PATTERN = r"\b([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b"
_SSN_PATTERN = r"(?<![\w-])([0-9]{3}-[0-9]{2}-[0-9]{4})(?![\w-])"
_IPV6_ADDRESS_PATTERN = (
    r"(?i)(?<!\w)(?<![0-9a-f]{2}:)([0-9a-f]{1,4}(?:::?[0-9a-f]{1,4}){2,7})(?!:?\w)"
)

# Match a card by its standard digit groups, as adjacent digits (e.g. an expiry date) would break the Luhn check.
_EMBEDDED_CARD_PATTERN = r"(?<![0-9])([2-6][0-9]{3}([ -]?)(?:[0-9]{4}\2[0-9]{4}\2[0-9]{4}|[0-9]{6}\2[0-9]{5}))(?![0-9])"

RECOGNIZERS = (
    Recognizer(
        "email",
        _EMAIL_PATTERN,
        "@",
        0.8,
        "contact correo courriel email kontakt mail",
        base=True,
    ),
    Recognizer(
        "ip", _IP_ADDRESS_PATTERN, _DIGITS, 0.6, _IP_CONTEXT, is_ip_address, base=True
    ),
    Recognizer(
        "card", _CARD_PATTERN, _DIGITS, 0.7, _CARD_CONTEXT, is_card_number, base=True
    ),
    Recognizer(
        "phone",
        _INTERNATIONAL_PHONE_PATTERN,
        "+",
        0.6,
        _PHONE_CONTEXT,
        is_phone_number,
        base=True,
    ),
    Recognizer(
        "iban",
        _IBAN_PATTERN,
        _DIGITS,
        0.8,
        "account bank compte cuenta iban konto",
        is_iban,
        runs_on=True,
    ),
    Recognizer(
        "ssn",
        _SSN_PATTERN,
        _DIGITS,
        0.3,
        "security social ssn taxpayer",
        is_social_security_number,
    ),
    Recognizer("national_phone", _NATIONAL_PHONE_PATTERN, _DIGITS, 0.3, _PHONE_CONTEXT),
    Recognizer("ipv6", _IPV6_ADDRESS_PATTERN, ":", 0.6, _IP_CONTEXT, is_ipv6_address),
    Recognizer(
        "embedded_card",
        _EMBEDDED_CARD_PATTERN,
        _DIGITS,
        0.3,
        _CARD_CONTEXT,
        is_card_number,
    ),
)


def detect_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Return each row's ``doc_id``, PII ``spans`` (see ``Span``) and ``redacted`` text with ``<KIND>`` placeholders.

    Spans are sorted by start offset, with ties broken by recognizer order. Non-base spans must score at least
    ``min_score`` and are dropped if a base span covers them.

    Rows are processed independently, so null and duplicate ids pass through and empty input gives empty output.
    Null and empty texts have no spans and are returned unchanged. Runtime is linear in the text length.
    """
    ship_library(docs.sparkSession)
    findings_df = docs.select(
        "doc_id", "text", _detect_and_redact(recognizers, min_score).alias("found")
    )
    return findings_df.select(
        "doc_id", "found.spans", F.coalesce("found.redacted", "text").alias("redacted")
    )


def redact_documents(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Redact PII in the ``text`` column as ``detect_pii`` does, leaving other columns unchanged."""
    ship_library(docs.sparkSession)
    return docs.withColumn(
        "text",
        F.coalesce(_detect_and_redact(recognizers, min_score)["redacted"], "text"),
    )


def _detect_and_redact(recognizers: Sequence[Recognizer], min_score: float) -> Column:
    """Return a struct of the ``spans`` in the ``text`` column and the ``redacted`` text (null if no spans)."""

    @F.udf(returnType=_FINDINGS_SCHEMA, useArrow=True)
    def scan_text(text: str | None) -> tuple[list[Span], str | None]:
        spans = _find_spans(text, recognizers, min_score) if text else []
        return spans, _redact(text, spans) if spans else None

    prefilter_chars = "".join(
        sorted(
            {
                f"\\x{{{ord(char):x}}}"
                for recognizer in recognizers
                for char in recognizer.needs
            }
        )
    )
    return scan_text(F.when(F.col("text").rlike(f"[{prefilter_chars}]"), F.col("text")))


def _find_spans(
    text: str, recognizers: Sequence[Recognizer], min_score: float
) -> list[Span]:
    candidates = (
        span for recognizer in recognizers for span in recognizer.spans_in(text)
    )
    spans, max_base_end = [], 0
    for span in sorted(candidates, key=lambda span: (span.start, not span.base)):
        if span.base:
            max_base_end = max(max_base_end, span.end)
        if span.base or (span.score >= min_score and span.end > max_base_end):
            spans.append(span)
    return spans


def _redact(text: str, spans: list[Span]) -> str:
    """Replace spans with ``<KIND>`` placeholders. Overlapping spans are merged and use the first span's kind."""
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"<{span.kind.upper()}>"]
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]
