"""Test anchor-expansion PII detection against reference regular expressions.

All addresses, numbers and credentials here are synthetic test data.
"""

import hashlib
import random
import re

import pytest

from pacekeeper.llm import jobs
from pacekeeper.llm.personal_data import PiiScanner, find_pii_spans, redact_documents
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    prose,
    collect_dicts,
    with_clashing_columns,
)
from tests.support import collect_sorted_tuples, collect_tuples

PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def is_valid(pii_type, candidate):
    digits = [int(digit) for digit in re.findall("[0-9]", candidate)]
    if pii_type == "ip":
        return all(int(octet) <= 255 for octet in candidate.split("."))
    if pii_type == "card":
        luhn_digits = "".join(
            str(digit << position % 2) for position, digit in enumerate(digits[::-1])
        )
        return 12 <= len(digits) <= 19 and sum(map(int, luhn_digits)) % 10 == 0
    return pii_type == "email" or 9 <= len(digits) <= 15


def reference_spans(text):
    spans = [
        (pii_type, *match.span())
        for pii_type, pattern in PII_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(pii_type, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_base_pii_types_match_reference_patterns():
    rng = random.Random(0)
    scanner = PiiScanner()
    seen_types = set()
    fragments = [
        *"0019..  --++@@()aZ_é\n٣",
        "255",
        "256",
        "007",
        "1.2",
        "a.b",
        "4111 1111",
        "+49",
        "😀",
    ]
    for _ in range(30_000):
        text = "".join(rng.choices(fragments, k=rng.randint(1, 30)))
        assert scanner.spans(text) == reference_spans(text), text
        seen_types.update(pii_type for pii_type, _, _ in scanner.spans(text))
    assert seen_types == set(PII_PATTERNS)


def test_sample_counts_and_digests_match_reference(spark, sample, sample_documents):
    result = collect_by_id(jobs.detect_pii_spans(spark, sample))
    assert len(result) == len(sample_documents)
    for doc_id, text in sample_documents:
        row, spans = result[doc_id], [
            ":".join(map(str, span)) for span in reference_spans(text)
        ]
        assert (
            row["base_sha256"] == hashlib.sha256(",".join(spans).encode()).hexdigest()
        )
        assert all(
            row[f"n_{pii_type}"] == ",".join(spans).count(pii_type)
            for pii_type in PII_PATTERNS
        )
        assert set(spans) <= set(row["spans"].split(","))


@pytest.mark.parametrize(
    "text, expected",
    [
        ("see ftp://ann:pw@localhost/x", [("login", "ann:pw")]),
        ("see https://example.org/a?b=1", []),
        ("Tel: (030) 555-0100. Hotel 5550100", [("local_phone", "(030) 555-0100")]),
        (
            "IBAN: GB82 WEST 1234 5698 7654 32 for rent",
            [("iban", "GB82 WEST 1234 5698 7654 32")],
        ),
        ("IBAN GB83WEST12345698765432", []),
        (
            "Account no. 12-345678, account 12, account 1234567x",
            [("account", "12-345678")],
        ),
        (
            "SSN 123-45-6789, ssn 666-45-6789, ssn: 123-00-6789",
            [("ssn", "123-45-6789")],
        ),
        ('db_password="not-real-1"', [("secret", "not-real-1")]),
        ("Use token=abc123xy.", [("secret", "abc123xy")]),
        ("the secret: patience, and a token of thanks", []),
        (
            "at 12B Old Example Road, not 3 Fine Roads",
            [("street", "12B Old Example Road")],
        ),
    ],
)
def test_context_keywords_add_spans_only_for_valid_values(text, expected):
    assert [
        (pii_type, text[start:end]) for pii_type, start, end in PiiScanner().spans(text)
    ] == expected


def test_keyword_parsers_handle_truncated_text():
    text = "tel: +1 iban: GB82 account # 1 ssn 1 token = 'x' a://b@ 1 A Road phone "
    for end in range(len(text)):
        assert all(
            start < stop <= end for _, start, stop in PiiScanner().spans(text[:end])
        )


def test_offsets_count_code_points_even_in_very_long_texts(spark):
    prefixes = [
        "😀İ ",
        f"{prose(300_000, 1)} ",
        "9" * 200_000 + " x ",
        "a" * 500_000 + "@ ",
        "1." * 3,
    ]
    df = documents(spark, enumerate(f"{prefix}<me@example.org>" for prefix in prefixes))
    actual = [
        spans
        for _, spans in collect_sorted_tuples(
            df.select("doc_id", find_pii_spans("text"))
        )
    ]
    assert actual == [
        [{"kind": "email", "start": len(s) + 1, "end": len(s) + 15}] for s in prefixes
    ]


def test_redaction_preserves_rows_and_columns_and_merges_overlapping_spans(spark):
    pii_text = "Mail 10.0.0.1@example.org or call +1 (202) 555-0100."
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, pii_text), (None, pii_text)]
    df = with_clashing_columns(documents(spark, rows))
    result = redact_documents(df)
    assert result.columns == df.columns
    assert collect_sorted_tuples(result.select("doc_id", "text")) == [
        *[(None, "Mail [EMAIL] or call [PHONE].")] * 2,
        *enumerate(EDGE_CASE_TEXTS),
    ]
    assert {row["spans"] for row in collect_dicts(result)} == {"spans"}
    assert collect_tuples(redact_documents(documents(spark, []))) == []
