"""Test PII detection and masking. All addresses, numbers, names and tokens are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest

from tests.llm.samples import EDGE_CASE_TEXTS, make_documents_df, random_text
from tests.support import load_rows
from txrisk.llm import pii_spans
from txrisk.llm.pii import estimate_reliabilities, fit_pii_detector
from txrisk.llm.queries import find_personal_data

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
MASKING_CASES = {
    "😀 write to a.b@example.org.": "😀 write to [EMAIL].",
    "root@10.0.0.1 or 10.0.0.2": "[EMAIL] or [IP]",
    "pay 4111 1111 1111 1111 or ring +1 (555) 010-0199!": "pay [CARD] or ring [PHONE]!",
    "+1 (555) 010-0199 192.168.100.200": "[NUMBER] [IP]",
    "4111111111111111 4111111111111112": "[ACCOUNT] [ACCOUNT]",
    f'token = "{"0a" * 20}"': 'token = "[CODE]"',
    "call (555) 010-0199, ssn 000-12-3456": "call [NUMBER], ssn [NUMBER]",
    "mail jo [at] example [dot] com": "mail [MAILBOX]",
    "then Jane Doe moved to 12 Invented Street": "then [PERSON] moved to [ADDRESS]",
}
NON_PII_TEXTS = [
    "from 2024-01-06 to 1999-2004, at 3.1415926",
    f"commit {'0a' * 20} and order 4111111111111112",
    "the General Public License, in Quiet Harbour",
]


def is_valid(kind, value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    luhn_sum = sum(digits[::-2]) + sum(
        sum(map(int, str(2 * digit))) for digit in digits[-2::-2]
    )
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def plain_spans(text):
    matches = (
        (kind, m)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for m in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


@pytest.fixture(scope="module")
def detector(spark):
    return fit_pii_detector(
        make_documents_df(spark, [*MASKING_CASES, *NON_PII_TEXTS, *EDGE_CASE_TEXTS])
    )


def test_base_spans_match_reference_patterns():
    rng = random.Random(0)
    parts = [
        *"a@._-+ (٣",
        "1.",
        "255.",
        "256.",
        "007",
        "b.c",
        "+12345678",
        "4111111111111111",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(14))) for _ in range(20_000)]
    expected = list(map(plain_spans, texts))
    assert [list(pii_spans.find_base_spans(text)) for text in texts] == expected
    assert {span[0] for spans in expected for span in spans} == set(REFERENCE_PATTERNS)


def test_recovers_labeler_reliabilities_without_ground_truth():
    rng = np.random.default_rng(0)
    reliabilities = [0.95, 0.8, 0.7, 0.55]
    y_true = rng.choice([-1, 1], (40_000, 1))
    votes = np.where(rng.random((40_000, 4)) < reliabilities, y_true, -y_true)
    pattern_counts = np.unique(
        votes * (rng.random(votes.shape) < 0.7), axis=0, return_counts=True
    )
    assert estimate_reliabilities(*pattern_counts) == pytest.approx(
        reliabilities, abs=0.02
    )


def test_masks_pii_and_preserves_other_text(spark, detector):
    pathological_texts = [
        "1" * 100_000,
        "a" * 100_000 + " @",
        "1." * 2 + "0" * 9_000 + "999.1",
    ]
    texts = [
        *MASKING_CASES,
        *NON_PII_TEXTS,
        *EDGE_CASE_TEXTS,
        *pathological_texts,
        *MASKING_CASES,
    ]
    documents = make_documents_df(spark, texts)
    redacted_df = detector.redact(documents).sort("doc_id")
    assert redacted_df.columns == documents.columns
    assert [row.text for row in redacted_df.collect()] == [
        MASKING_CASES.get(text, text) for text in texts
    ]
    detections = detector.find(documents).sort("doc_id").collect()
    assert detections[0].spans == [("email", 11, 26)]
    assert [bool(row.spans) for row in detections] == [
        text in MASKING_CASES for text in texts
    ]


def test_falls_back_to_classifier_when_all_labelers_abstain(spark):
    texts = [f"{random_text(n, 3)} pager {200 + n}-555-0199 today" for n in range(60)]
    texts += [f"{random_text(n, 3)} printed {1900 + n}-01-06" for n in range(60)]
    trained_detector = fit_pii_detector(make_documents_df(spark, texts))
    unseen_texts = ["pager 55-50-10-19 today", "printed 55-50-10-19"]
    assert not any(
        any(pii_spans.votes(c))
        for text in unseen_texts
        for c in pii_spans.find_candidates(text)
    )
    assert list(map(trained_detector.masked, unseen_texts)) == [
        "pager [NUMBER] today",
        unseen_texts[1],
    ]


def test_detector_fit_on_empty_corpus_uses_priors(spark):
    untrained_detector = fit_pii_detector(make_documents_df(spark, []))
    assert untrained_detector.find(make_documents_df(spark, [])).collect() == []
    assert [
        untrained_detector.masked(text) for text in (*MASKING_CASES, *NON_PII_TEXTS)
    ] == [*MASKING_CASES.values(), *NON_PII_TEXTS]


def test_job_returns_base_span_counts_and_digests(spark, tables):
    results_by_id = {
        row.doc_id: row for row in find_personal_data(spark, tables).collect()
    }
    for document in load_rows(tables, "documents"):
        row, spans = results_by_id[document["doc_id"]], plain_spans(document["text"])
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert row[1:5] == tuple(
            sum(s[0] == kind for s in spans) for kind in REFERENCE_PATTERNS
        )
        assert row.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert row.spans.startswith(serialized_spans)
