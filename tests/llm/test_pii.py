"""Tests for PII detection and redaction. All names, addresses, numbers and credentials are synthetic."""

import re
from hashlib import sha256
from random import Random

import numpy as np
import pytest

from riskloom.llm.pii import fit_pii
from riskloom.llm.queries import personal_data_spans
from riskloom.llm.weak_supervision import (
    estimate_reliabilities,
    fit_to_soft_labels,
    compute_soft_labels,
)
from tests.llm.support import (
    edge_case_rows,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import collect_sorted_tuples

REDACTIONS = {
    "🦄 mail jo.81@mail.example.com or call +1 (555) 555-0100.": "🦄 mail [EMAIL] or call [PHONE].",
    "paid with 4111 1111 1111 1111 from 192.0.2.17": "paid with [CARD] from [IP]",
    "root@192.0.2.17 logged in": "[EMAIL] logged in",
    "Dear John Smith, your parcel left.": "Dear [NAME], your parcel left.",
    "Ask Dr. Zelda Quorn on (555) 555-0199.": "Ask Dr. [NAME] on [LOCAL_PHONE].",
    "she lives at 12 Maple Street now": "she lives at [ADDRESS] now",
    "SSN 123-45-6789, IBAN DE89 3704 0044 0532 0130 00": "SSN [NATIONAL_ID], IBAN [BANK_ACCOUNT]",
    "reach jo [at] example [dot] com": "reach [SPELLED_EMAIL]",
    'token = "0123456789abcdef0123456789abcdef"': 'token = "[SECRET]"',
}
NON_PII_TEXTS = [
    "commit 0123456789abcdef0123456789abcdef fixes it",
    "order 555-555-0100 has 4111111111111112 parts at 999.1.1.1",
    "Released under the General Public License, version 3.",
    "In 2019 New York had 123456789 visitors, +12 3 more.",
]


def is_luhn_valid(digits):
    return (
        sum(
            sum(divmod(int(digit) * (1 + position % 2), 10))
            for position, digit in enumerate(digits[::-1])
        )
        % 10
        == 0
    )


def reference_base_spans(text):
    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda match, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match, digits: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda match, digits: 16 <= len(digits) <= 19 and is_luhn_valid(digits),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match, digits: 8 <= len(digits) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


@pytest.fixture(scope="module")
def model(spark):
    return fit_pii(
        create_documents_df(spark, list(enumerate([*REDACTIONS, *NON_PII_TEXTS] * 5)))
    )


def test_redacts_pii_without_false_positives(spark, model):
    redacted = collect_sorted_tuples(
        model.redact(
            create_documents_df(spark, list(enumerate([*REDACTIONS, *NON_PII_TEXTS])))
        )
    )
    assert [text for _, text in redacted] == [*REDACTIONS.values(), *NON_PII_TEXTS]


def generate_fuzz_documents(spark, *extra_fragments):
    rng = Random(0)
    fragments = [
        *"a_@. -+(é1",
        "25",
        "0007",
        "256",
        "4111111111111111",
        "a@b.c",
        "1.2.3",
        *extra_fragments,
    ]
    return create_documents_df(
        spark,
        [(doc_id, "".join(rng.choices(fragments, k=25))) for doc_id in range(1500)],
    )


def test_base_spans_match_reference_regexes_on_fuzzed_text(spark, model):
    for row in model.find(generate_fuzz_documents(spark)).collect():
        assert [
            tuple(span)[:3] for span in row.spans if span.base
        ] == reference_base_spans(row.text)


def test_redaction_matches_reference_for_nested_and_adjacent_spans(spark, model):
    docs_df = generate_fuzz_documents(spark, "\N{BYTE ORDER MARK}", "🦄", "\x00")
    redacted = dict(collect_sorted_tuples(model.redact(docs_df)))
    for row in model.find(docs_df).collect():
        expected, cursor = "", 0
        for span in sorted(
            row.spans, key=lambda span: (span.start, -span.end, span.kind)
        ):
            if span.start >= cursor:
                expected += f"{row.text[cursor : span.start]}[{span.kind.upper()}]"
            cursor = max(cursor, span.end)
        assert redacted[row.doc_id] == expected + row.text[cursor:]


def test_long_email_list_is_fully_redacted(spark, model):
    docs_df = create_documents_df(
        spark,
        [(1, " é ".join(f"user{number}@example.com" for number in range(100_000)))],
    )
    assert model.redact(docs_df).first().text.split(" é ") == ["[EMAIL]"] * 100_000


def test_edge_case_rows_and_long_character_runs_are_unchanged(spark, model):
    repeated_char_rows = [
        (90, "a" * 300_000 + " @"),
        (91, "7" * 300_000 + " 1.2.3"),
        (92, "9" * 5000 + ".1.1.1"),
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [*edge_case_rows(), *repeated_char_rows])
    )
    assert collect_sorted_tuples(model.redact(docs_df)) == collect_sorted_tuples(
        docs_df
    )
    assert {len(row.spans) for row in model.find(docs_df).collect()} == {0}


def test_model_fitted_on_empty_input_uses_majority_vote(spark):
    model = fit_pii(create_documents_df(spark, []))
    assert model.find(create_documents_df(spark, [])).isEmpty()
    assert collect_sorted_tuples(
        model.redact(create_documents_df(spark, [(1, "Dear Jane Doe")]))
    ) == [(1, "Dear [NAME]")]


def test_weak_supervision_recovers_reliabilities_and_outperforms_majority_vote():
    rng = np.random.default_rng(0)
    labels = rng.choice([-1, 1], 400_000)
    reliabilities = np.array([0.95, 0.7, 0.6])
    accuracy_draws, coverage_draws = rng.random((2, len(labels), 3))
    votes = (
        labels[:, None]
        * np.where(accuracy_draws < reliabilities, 1, -1)
        * (coverage_draws < 0.8)
    )
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    estimated = estimate_reliabilities(patterns, counts)
    weights = fit_to_soft_labels(
        patterns, compute_soft_labels(patterns, estimated), counts, np.zeros(3)
    )
    assert estimated == pytest.approx(reliabilities, abs=0.02)
    assert (
        np.mean(np.sign(votes @ weights) * labels)
        > np.mean(np.sign(votes.sum(axis=1)) * labels) + 0.05
    )


def test_job_reports_base_spans_and_secrets(spark, sample_dir, sample_docs):
    rows = personal_data_spans(spark, sample_dir).collect()
    assert len(rows) == len(sample_docs)
    for row in rows:
        text = sample_docs[row.doc_id]
        base_spans = ",".join(
            ":".join(map(str, span)) for span in reference_base_spans(text)
        )
        assert row.base_sha256 == sha256(
            base_spans.encode()
        ).hexdigest() and row.spans.startswith(base_spans)
        assert list(row[1:5]) == [
            base_spans.count(kind) for kind in ("email", "ip", "card", "phone")
        ]
        assert row.spans.count("secret") == len(re.findall('(?i)token = "', text))
