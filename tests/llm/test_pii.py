"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import random
import re

from pyspark.sql import functions as F

from filmstrata.llm.pii import detect_pii, redact_documents
from tests.compare import assert_same_rows, rows_of, shuffle_count
from tests.llm.samples import EDGE_CASE_TEXTS, documents, with_clashing_columns


def digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def passes_luhn(number):
    doubled = [0, 2, 4, 6, 8, 1, 3, 5, 7, 9]
    return (
        sum(
            doubled[digit] if i % 2 else digit
            for i, digit in enumerate(digits(number)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 12 <= len(digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(digits(value)) <= 15,
    ),
}


def base_spans_by_hand(text):
    spans = [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_pii_findings(spark, texts):
    return [
        row[1:]
        for row in rows_of(detect_pii(with_clashing_columns(documents(spark, texts))))
    ]


def test_base_spans_match_reference_detectors(spark):
    fragments = [
        *"0012459....@@++- ()aZ_😀٣\n",
        "4111 1111 1111 1111",
        "10.0.0.",
        "255",
        "x.org",
        "+49 30 1234567",
    ]
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randint(1, 40))) for _ in range(4_000)),
    ]

    base_spans = [
        [span[:3] for span in spans if span[4]]
        for spans, _ in collect_pii_findings(spark, texts)
    ]

    assert base_spans == list(map(base_spans_by_hand, texts))
    assert {span[0] for spans in base_spans for span in spans} == set(
        REFERENCE_DETECTORS
    )


def test_matches_are_validated_by_checksum_and_context(spark):
    expected = {
        "😀 4111-1111-1111-1111.": "😀 <CARD>.",
        "4111-1111-1111-1112": "4111-1111-1111-1112",
        "to GB82 WEST 1234 5698 7654 32 today": "to <IBAN> today",
        "to GB83 WEST 1234 5698 7654 32 today": "to GB83 WEST 1234 5698 7654 32 today",
        "SSN: 123-45-6789": "SSN: <SSN>",
        "ssn 666-45-6789": "ssn 666-45-6789",
        "part 123-45-6789": "part 123-45-6789",
        "call (212) 555-0142": "call <NATIONAL_PHONE>",
        "a@b.example and 10.0.0.1@c.example": "<EMAIL> and <EMAIL>",
    }

    assert [
        redacted for _, redacted in collect_pii_findings(spark, list(expected))
    ] == list(expected.values())


def test_adjacent_tokens_do_not_prevent_detection(spark):
    expected = {
        "IBAN BE68 5390 0754 7034 BIC GEBABEBB": "IBAN <IBAN> BIC GEBABEBB",
        "ES9121000418450200051332 EUR 20": "<IBAN> EUR 20",
        "card 4111 1111 1111 1111 12/29": "card <EMBEDDED_CARD> 12/29",
        "card 1 3782-822463-10005": "card 1 <EMBEDDED_CARD>",
        "card 4111 1111 1111 1111": "card <CARD>",
        "addr:2001:DB8::8a2e:370:7334: refused": "addr:<IPV6>: refused",
    }

    assert [
        redacted for _, redacted in collect_pii_findings(spark, list(expected))
    ] == list(expected.values())


def test_no_false_positives_on_text_resembling_pii(spark):
    texts = [
        "sums 4111 1111 1111 1111 12",
        "at 12:30:45",
        "std::add::face",
        "key " + ":".join(["ab"] * 16),
    ]

    assert collect_pii_findings(spark, texts) == [((), text) for text in texts]


def test_context_adjusts_base_span_score_without_removing_span(spark):
    texts = [
        "server 1.2.3.4",
        "behold 1.2.3.4",
        "build: 1.2.3.4",
        "call +1 (212) 555-0142",
    ]

    assert [spans for spans, _ in collect_pii_findings(spark, texts)] == [
        (("ip", 7, 14, 0.9, True),),
        (("ip", 7, 14, 0.6, True),),
        (("ip", 7, 14, 0.3, True),),
        (("phone", 5, 22, 0.9, True),),
    ]


def test_detects_pii_after_long_repeated_sequences(spark):
    texts = [
        f"{fragment * 300_000} a@b.example" for fragment in ("a", "1", "1 ", "+1")
    ] + ["0" * 5_000 + "1.2.3.4"]

    assert [
        [span[0] for span in spans] for spans, _ in collect_pii_findings(spark, texts)
    ] == [["email"]] * 4 + [["ip"]]


def test_null_empty_and_duplicate_rows_pass_through(spark):
    rows = [(None, None), (1, ""), (1, "")]

    assert rows_of(detect_pii(documents(spark, rows))) == [
        (None, (), None),
        (1, (), ""),
        (1, (), ""),
    ]
    assert detect_pii(documents(spark, [])).isEmpty()


def test_redaction_modifies_only_text_column_without_shuffle(spark):
    text = "mail a@b.example"
    docs = with_clashing_columns(
        documents(
            spark, [*enumerate(EDGE_CASE_TEXTS), (None, text), (3, text), (3, text)]
        )
    )
    expected = docs.withColumn(
        "text", F.replace("text", F.lit(text), F.lit("mail <EMAIL>"))
    )

    assert_same_rows(redact_documents(docs), expected)
    assert shuffle_count(redact_documents(docs)) == 0
