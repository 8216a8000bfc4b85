"""Tests for PII detection and redaction. All addresses, numbers and credentials are synthetic."""

from __future__ import annotations

import re
from hashlib import sha256
from random import Random

import pytest

from riskframe.expressions import create_literal_df
from riskframe.llm import queries
from riskframe.llm.pii import PiiDetector
from riskframe.llm.pii_examples import generate_synthetic_examples
from riskframe.llm.pii_spans import SPANS_TYPE
from tests.helpers import assert_rows_equal, get_data_folder
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    DOCS_SCHEMA,
    generate_text,
    load_sample_documents,
)


def extract_digits(value):
    return [int(char) for char in re.findall("[0-9]", value)]


def luhn_sum(value):
    return sum(
        sum(extract_digits(str(digit * (1 + i % 2))))
        for i, digit in enumerate(reversed(extract_digits(value)))
    )


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 12 <= len(extract_digits(value)) <= 19
        and luhn_sum(value) % 10 == 0,
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_pii_spans(text):
    spans = [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def detector(spark):
    return PiiDetector.fit(
        generate_synthetic_examples(
            create_literal_df(spark, EDGE_CASE_DOCS, DOCS_SCHEMA)
        )
    )


def test_base_spans_match_reference_regexes_and_are_always_retained(docs, detector):
    fragments = [
        "a",
        "@",
        "b.c",
        ".",
        "_",
        "+",
        "-",
        " ",
        "1",
        "255",
        "256",
        "0007",
        "1.2.3",
        "😀",
        "٣",
        "(",
        ")",
    ]
    fragments += ["4111 1111 1111 1111", "+1 (555) 010", "x@y.z", "000000"]
    rng = Random(0)
    rows = [(n, "".join(rng.choices(fragments, k=n % 25))) for n in range(3000)]
    for row in detector.find(docs(rows)).collect():
        assert list(map(tuple, row.base_spans)) == reference_pii_spans(row.text)
        assert set(row.base_spans) <= set(row.spans)


def test_tree_model_redacts_pii_missed_by_patterns_without_false_positives(
    docs, detector
):
    expected_redactions = {
        "write to jo [at] mailbox [dot] org today": "write to [EMAIL] today",
        "ring (415) 555-0133 soon": "ring [PHONE] soon",
        "phone: 5550133821 thanks": "phone: [PHONE] thanks",
        "paid with 4111.1111.1111.1111 once": "paid with [CARD] once",
        "from 2001:db8:85a3:0:7334:8a2e:370:7334 at night": "from [IP] at night",
        "to DE89 3704 0044 0532 0130 00 please": "to [IBAN] please",
        "see +1 (984) 555-0127 4111111111111111 there": "see [PHONE] [CARD] there",
        "ssn 900-12-3456 here": "ssn [SSN] here",
        "use password=9f86d081884c7d659a now": "use password=[SECRET] now",
        "é 10.0.0.1 and 4111111111111111@x.org!": "é [IP] and [EMAIL]!",
    }
    non_pii_texts = [
        "order 5550133821 shipped",
        "on 2021-03-14 and from 1998-2004",
        "isbn 978-3-161-48410-0",
        "pi is about 3.14159265",
        "commit 9f86d081884c7d659a2feaa0c55ad015a3bf4f1b fixed it",
        "number 4111 1111 1111 1112 fails its check",
        "the key: patience",
        "Licensed under Version 2.0.",
        generate_text(1, 500),
    ]
    cases = list(
        (
            expected_redactions | dict(zip(non_pii_texts, non_pii_texts, strict=True))
        ).items()
    )
    redacted_df = detector.redact(
        docs([(n, text) for n, (text, _) in enumerate(cases)])
    )
    assert [row.text for row in redacted_df.orderBy("doc_id").collect()] == [
        expected for _, expected in cases
    ]


def test_edge_case_rows_are_unchanged(awkward, detector):
    assert_rows_equal(detector.redact(awkward), awkward)
    assert_rows_equal(
        detector.find(awkward).select("spans"), [([],)] * len(EDGE_CASE_DOCS)
    )


def test_detects_pii_after_long_character_runs_without_excessive_backtracking(
    docs, detector
):
    rows = [
        (n, char * 200_000 + ", a@b.org 1.2.3.4")
        for n, char in enumerate(["a", "7", "A"])
    ]
    for row in detector.find(docs(rows)).select("base_spans").collect():
        assert list(map(tuple, row.base_spans)) == [
            ("email", 200_002, 200_009),
            ("ip", 200_010, 200_017),
        ]


def test_untrained_detector_applies_only_base_patterns(table, docs):
    untrained = PiiDetector.fit(
        table(f"text string, spans {SPANS_TYPE}", [(None, None)])
    )
    assert_rows_equal(
        untrained.redact(docs([(1, "a@b.org (415) 555-0133")])),
        [(1, "[EMAIL] (415) 555-0133")],
    )
    assert untrained.find(docs([])).collect() == []


def test_query_reports_base_spans_and_no_pii_in_plain_prose(spark):
    results_by_id = {
        row.doc_id: row
        for row in queries.detect_pii(spark, get_data_folder("sf0.01")).collect()
    }
    for doc_id, text in load_sample_documents():
        spans = [":".join(map(str, span)) for span in reference_pii_spans(text)]
        counts = [
            sum(span.startswith(pii_type) for span in spans)
            for pii_type in REFERENCE_PATTERNS
        ]
        assert results_by_id[doc_id][1:6] == (
            *counts,
            sha256(",".join(spans).encode()).hexdigest(),
        )
        assert set(spans) <= set(results_by_id[doc_id].spans.split(","))
        assert re.search("[0-9@]|[A-Z]{20}", text) or not results_by_id[doc_id].spans
