"""Tests for PII detection and redaction. All names, numbers, addresses and keys are synthetic."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from partkin.llm import pii
from partkin.llm.pii.candidates import find_candidates
from partkin.llm.pii.model import estimate_accuracies
from tests.llm.corpora import documents, make_edge_case_rows
from tests.support import assert_same_rows

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid_pii(kind, value):
    digits = [int(char) for char in value if char.isdigit()]
    if kind == "ip":
        return max(map(int, value.split("."))) <= 255
    if kind == "card":
        doubled = [2 * digit - 9 * (digit > 4) for digit in digits[-2::-2]]
        return 12 <= len(digits) <= 19 and sum(digits[::-2] + doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


FRAGMENTS = [
    *"@@.._+- ()aé0",
    "1.",
    "25",
    "256",
    "a@b.c",
    "1.2.3",
    "+1 555",
    "4111",
    "0000 0000",
]


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_base_spans_match_reference_regexes(text):
    expected = [
        (kind, *match.span())
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid_pii(kind, match[0])
    ]
    [candidates] = find_candidates(pa.array([text]))["candidates"]
    base_spans = [
        (span["kind"], span["start"], span["end"])
        for span in candidates
        if span["base"]
    ]
    assert base_spans == sorted(expected, key=lambda span: span[1])


@pytest.mark.parametrize("unit", ["a", "9", "a.", "@", "+1", "Ab ", "0a:", "a1-"])
def test_scans_long_repetitive_text_in_linear_time(unit):
    [candidates] = find_candidates(pa.array([unit * 100_000 + " [at] 1 x@y.org"]))[
        "candidates"
    ]
    assert candidates[-1]["value"] == "x@y.org"


def test_estimates_labeling_function_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    true_accuracies = np.array([0.95, 0.9, 0.75, 0.6])
    labels = rng.choice([-1, 1], (50_000, 1))
    is_correct = rng.random((50_000, 4)) < true_accuracies
    has_vote = rng.random((50_000, 4)) < 0.7
    vote_patterns, counts = np.unique(
        np.where(is_correct, labels, -labels) * has_vote, axis=0, return_counts=True
    )
    estimated = estimate_accuracies(
        np.zeros(len(vote_patterns), int), vote_patterns, counts
    )
    assert estimated[0] == pytest.approx(true_accuracies, abs=0.02)


def generate_labeled_sentences(seed):
    """Return (sentence, PII values) pairs, with an empty list for negative examples."""
    rng = random.Random(seed)

    def random_digits(count):
        return "".join(rng.choices("2345678", k=count))

    name = f"{rng.choice(['Maria', 'John', 'Priya'])} {rng.choice(['Weber', 'Smith', 'Okoro'])}"
    key = f"{rng.getrandbits(160):040x}"
    positives = [
        ("please call {} today", f"({random_digits(3)}) 555-{random_digits(4)}"),
        ("a letter signed by {} arrived", name),
        (
            "her ssn is {} it seems",
            f"1{random_digits(2)}-{random_digits(2)}-{random_digits(4)}",
        ),
        ('set token = "{}" there', key),
        ("write to {} soon", f"user{random_digits(2)} [at] example [dot] org"),
        ("he lives at {} now", f"{random_digits(3)} Maple Street"),
        ("pay to iban {} please", "DE89 3704 0044 0532 0130 00"),
    ]
    negatives = [
        f"fixed in commit {key} upstream",
        f"see order {random_digits(3)} {random_digits(3)} {random_digits(3)} below",
        "under the Apache License of the Green Valley",
        f"version 3.{random_digits(3)}0.1.7 is out",
    ]
    return [(template.format(value), [value]) for template, value in positives] + [
        (s, []) for s in negatives
    ]


def test_classifier_accuracy_on_held_out_sentences(spark):
    train_texts = [
        text for seed in range(60) for text, _ in generate_labeled_sentences(seed)
    ]
    held_out = dict(
        case for seed in range(100, 120) for case in generate_labeled_sentences(seed)
    )
    model = pii.fit(documents(spark, list(enumerate(train_texts))))
    rows = pii.find_personal_data(
        documents(spark, list(enumerate(held_out))), model
    ).collect()
    predictions = {
        row.text: [row.text[span.start : span.end] for span in row.spans]
        for row in rows
    }
    misclassified = {
        text: values for text, values in predictions.items() if values != held_out[text]
    }
    assert len(misclassified) <= 0.03 * len(held_out), misclassified


def test_redaction_preserves_schema_and_non_pii_text(spark):
    duplicate_row = (
        1,
        "😀 mail a.b@example.org or +44 20 7946 0958, card 4111-1111-1111-1111.",
    )
    overlapping_row = (None, "from 10.0.0.1@host.example on")
    input_df = documents(
        spark, [duplicate_row, duplicate_row, overlapping_row, *make_edge_case_rows()]
    )
    redacted_df = pii.redact(input_df)
    assert redacted_df.dtypes == input_df.dtypes
    expected = [(1, "😀 mail [EMAIL] or [PHONE], card [CARD].")] * 2 + [
        (None, "from [EMAIL] on")
    ]
    assert_same_rows(
        redacted_df.select("doc_id", "text"), expected + make_edge_case_rows()
    )


def test_empty_input(spark):
    assert pii.find_personal_data(documents(spark, [])).collect() == []
