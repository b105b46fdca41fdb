"""Tests for PII detection and redaction. All addresses and numbers are synthetic or published examples."""

import hashlib
import random
import re

import pytest

from lanewise.llm import checksums, pii, queries
from tests.llm.corpus import EDGE_CASE_DOCS, by_id, documents, make_doc_rows
from tests.llm.folders import write_corpus
from tests.support import collect_sorted_rows

CASES = {
    "mail jo.e+x@mail.example.com, or 10.0.0.255": "mail [EMAIL], or [IP]",
    "😀 4111 1111 1111 1111": "😀 [CARD]",
    "4111 1111 1111 1112 or 1.2.3.256": "4111 1111 1111 1112 or 1.2.3.256",
    "GB82 WEST 1234 5698 7654 32 AND": "[IBAN] AND",
    "DE89370400440532013000; DE89370400440532013001": "[IBAN]; DE89370400440532013001",
    "+1 (555) 555-0100 4111111111111111": "[BRACKETED_PHONE] [DELIMITED_CARD]",
    "at 2001:db8::8a2e:370:7334 since 12:30:45, std::vector": "at [IPV6] since 12:30:45, std::vector",
    "078-05-1120, 000-05-1120, 12345678Z, 12345678A": "[US_SSN], 000-05-1120, [ES_DNI], 12345678A",
    "2 69 05 49 588 157 80": "[FR_NIR]",
    "NHS 943 476 5919": "NHS [UK_NHS]",
    "SIN 046 454 286": "SIN [CA_SIN]",
    "Call 030 1234567": "Call [LOCAL_PHONE]",
    "row 030 1234567, then 943 476 5919": "row 030 1234567, then 943 476 5919",
    "invoice 078-05-1120": "invoice 078-05-1120",
    "x4111111111111111@example.com": "[EMAIL]",
}


def plain_spans(text):
    def passes_luhn(digits):
        doubled = "".join(str(2 * int(digit)) for digit in digits[-2::-2])
        return sum(map(int, doubled + digits[::-2])) % 10 == 0

    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value, digits: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value, digits: 13 <= len(digits) <= 19 and passes_luhn(digits),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value, digits: 9 <= len(digits) <= 15,
        ),
    }
    return [
        f"{kind}:{match.start()}:{match.end()}"
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


def test_core_spans_match_reference_regexes(spark, tmp_path):
    parts = [
        "a",
        "b.c",
        "@",
        "_",
        ".",
        ".1",
        ".25",
        "300",
        "+1",
        " ",
        "-",
        "(",
        "4111",
        "1111",
        "555",
        "é",
        "😀",
        "٣",
    ]
    texts = [
        None,
        "a@b.c_d@e.f",
        *("".join(random.Random(seed).choices(parts, k=150)) for seed in range(1500)),
    ]
    actual = collect_sorted_rows(
        queries.pii_spans(spark, write_corpus(tmp_path, documents=make_doc_rows(texts)))
    )
    for (_, *counts, digest, spans, _), expected in zip(
        actual, map(plain_spans, texts), strict=True
    ):
        serialized = ",".join(expected)
        assert digest == hashlib.sha256(
            serialized.encode()
        ).hexdigest() and spans.startswith(serialized)
        assert counts == [
            sum(span.startswith(kind) for span in expected)
            for kind in ("email", "ip", "card", "phone")
        ]
    assert all(any(row[column] for row in actual) for column in range(1, 5))


def test_redaction_uses_checksums_and_context(spark):
    redacted = pii.redact_pii(documents(spark, make_doc_rows(CASES)))
    assert collect_sorted_rows(redacted, "doc_id", "text") == list(
        enumerate(CASES.values())
    )


def test_context_words_raise_or_lower_score(spark):
    docs = documents(
        spark, make_doc_rows(["server 1.2.3.4", "see 1.2.3.4", "version 1.2.3.4"])
    )
    assert collect_sorted_rows(pii.with_pii_spans(docs), "doc_id", "pii") == [
        (0, [("ip", 7, 14, 1.0)]),
        (1, [("ip", 4, 11, 0.7)]),
        (2, [("ip", 8, 15, 0.5)]),
    ]
    assert collect_sorted_rows(
        pii.with_pii_spans(docs, threshold=0.6).filter("size(pii) > 0"), "doc_id"
    ) == [(0,), (1,)]


@pytest.mark.parametrize(
    ("holds", "valid"),
    [
        (checksums.is_card, "4111111111111111"),
        (checksums.is_iban, "DE89370400440532013000"),
    ],
)
def test_checksum_rejects_single_digit_errors(holds, valid):
    variants = (
        valid[:n] + digit + valid[n + 1 :]
        for n in range(2, len(valid))
        for digit in "0123456789"
    )
    assert {number for number in variants if holds(number)} == {valid}


def test_edge_case_rows_are_unchanged(spark):
    rows = [
        *EDGE_CASE_DOCS,
        (
            1,
            "a" * 300_000 + " @ " + "0" * 300_000 + ".1.1.1234 +" + "1 " * 100_000,
            "odd",
        ),
    ]
    docs = documents(spark, rows)
    assert collect_sorted_rows(
        pii.redact_pii(docs), "doc_id", "text", "source"
    ) == sorted(rows, key=by_id)
    assert collect_sorted_rows(pii.with_pii_spans(docs), "pii", "score") == [
        ([], "theirs")
    ] * len(rows)
    assert pii.with_pii_spans(documents(spark, [])).isEmpty()
