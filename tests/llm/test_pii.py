"""Test PII detection against reference regexes and hand-labelled texts. All names, numbers and keys are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest

from skyweave.llm.pii import (
    fit_label_model,
    add_pii_spans,
    fit_span_classifier,
    fit_from_votes,
    redact,
)
from skyweave.llm.queries import personal_data
from tests.comparing import executed_plan
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    collect_by_doc_id,
    write_corpus,
)


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(value):
    return (
        sum(
            sum(divmod(digit << i % 2, 10))
            for i, digit in enumerate(extract_digits(value)[::-1])
        )
        % 10
        == 0
    )


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 12 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}
FRAGMENTS = [
    *"0159.- @+_x(😀é\n",
    "a@b.c",
    "0.25",
    "255.",
    "256.",
    "007.",
    "4111 1111 1111 1111",
    "+1 (555) 010-9999",
]
REDACTIONS = {
    "😀 Write to ann@example.org or +1 (555) 010-9999.": "😀 Write to [EMAIL] or [PHONE].",
    "\ufeffFrom 203.0.113.9\ufeff, card 4111-1111-1111-1111": "\ufeffFrom [IP]\ufeff, card [CARD]",
    "Dear Mary Smith, ask Dr. Quibble at 12 Elm Street.": "Dear [NAME], ask [NAME] at [ADDRESS].",
    "Call me on (555) 010-9999; SSN 000-12-3456": "Call me on [NUMBER]; SSN [NUMBER]",
    'token = "0123456789abcdef0123456789abcdef"': 'token = "[SECRET]"',
    "IBAN: DE00 1234 5678 9012 3456 78": "IBAN: [IBAN]",
}
NON_PII_TEXTS = [
    "On 2021-03-04 the Grand Canal Museum sold 1 000 000 tickets, order 123-456-7890.",
    "See commit 0123456789abcdef0123456789abcdef and ISBN 978-3-16-148410-1; pi is 3.14159265.",
    "James Brown University is near Green Valley.",
    "",
    None,
]


def test_rule_based_spans_match_reference_regexes(spark, tmp_path):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(40))) for _ in range(1500)
    ] + ["a@b.c_x@d.e", *EDGE_CASE_TEXTS]
    result_df = personal_data(spark, write_corpus(tmp_path, documents=enumerate(texts)))
    for row in result_df.collect():
        matches = sorted(
            (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
            for rank, (kind, (pattern, is_valid)) in enumerate(RULES.items())
            for match in re.finditer(pattern, texts[row.doc_id] or "")
            if is_valid(match[0])
        )
        expected_spans = [span for *_, span in matches]
        assert [
            span for span in row.spans.split(",") if span.split(":")[0] in RULES
        ] == expected_spans
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert list(row[1:5]) == [
            sum(span.startswith(kind) for span in expected_spans) for kind in RULES
        ]
    assert not re.search("Python|Arrow|Exchange", executed_plan(result_df))


def test_redacts_pii_without_false_positives(spark):
    docs = make_documents_df(spark, [*REDACTIONS, *NON_PII_TEXTS])
    assert collect_by_doc_id(redact(docs, fit_span_classifier(docs)), "text") == [
        *REDACTIONS.values(),
        *NON_PII_TEXTS,
    ]


def test_handles_long_character_runs_and_many_spans(spark):
    texts = [
        "1" * 200_000,
        "1 " * 100_000,
        "a" * 200_000 + " @",
        "a@b" + ".c" * 100_000,
        "é a@b.c" * 20_000,
    ]
    docs = make_documents_df(spark, texts)
    classifier = fit_from_votes([])
    assert list(
        map(len, collect_by_doc_id(add_pii_spans(docs, classifier), "pii_spans"))
    ) == [0, 0, 0, 1, 20_000]
    assert collect_by_doc_id(redact(docs, classifier), "text") == [
        *texts[:3],
        "[EMAIL]",
        "é [EMAIL]" * 20_000,
    ]


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(2)
    accuracies = np.array([0.95, 0.85, 0.75, 0.65])
    true_labels = np.where(rng.random((50_000, 1)) < 0.4, 1, -1)
    votes = np.where(
        rng.random((50_000, 4)) < accuracies, true_labels, -true_labels
    ) * (rng.random((50_000, 4)) < 0.7)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    estimated_accuracies, _ = fit_label_model(
        patterns, counts, np.zeros(len(counts), bool)
    )
    assert estimated_accuracies == pytest.approx(accuracies, abs=0.02)
