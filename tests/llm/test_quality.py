from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

from partkin.llm import count_join
from partkin.llm.kneser_ney import FALLBACK_DISCOUNTS, KneserNey
from partkin.llm.quality import classify_quality
from tests.llm.corpora import (
    documents,
    lowercase_ascii,
    make_edge_case_rows,
    generate_text,
    table,
    split_words,
)

START, END, UNKNOWN = " start", " end", " unknown"
SCHEMA = "doc_id long, text string, lang string"


def ngrams(text, order):
    tokens = [START, *split_words(lowercase_ascii(text)), END]
    masked = [
        UNKNOWN if tokens[max(i - 2, 0) : i] == [w, w] else w
        for i, w in enumerate(tokens)
    ]
    return [
        tuple(masked[max(end - order, 0) : end]) for end in range(2, len(masked) + 1)
    ]


class ReferenceLanguageModel:
    """Recursive reference implementation of the Kneser-Ney language model."""

    def __init__(self, texts, order):
        counts = Counter(
            g for text in texts for g in ngrams(text, order) if g[-1] != UNKNOWN
        )
        for length in range(order, 1, -1):
            counts.update([ngram[1:] for ngram in counts if len(ngram) == length])
        self.followers = defaultdict(dict)
        for ngram, count in counts.items():
            self.followers[ngram[:-1]][ngram[-1]] = count
        self.discounts = {}
        for length in range(1, order + 1):
            n = Counter(
                count for ngram, count in counts.items() if len(ngram) == length
            )
            y = n[1] / (n[1] + 2 * n[2])
            estimates = [k - (k + 1) * y * n[k + 1] / n[k] for k in (1, 2, 3)]
            self.discounts[length - 1] = [
                0,
                *(estimates if min(estimates) > 0 else FALLBACK_DISCOUNTS),
            ]
        self.masses = {
            context: (
                sum(word_counts.values()),
                sum(self.cut(context, c) for c in word_counts.values()),
            )
            for context, word_counts in self.followers.items()
        }

    def cut(self, context, count):
        return self.discounts[len(context)][min(count, 3)]

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.followers[()]) + 1)
        context = ngram[:-1]
        backoff_prob = self.probability(ngram[1:])
        if context not in self.masses:
            return backoff_prob
        (total, backoff_mass), count = self.masses[context], self.followers[
            context
        ].get(ngram[-1], 0)
        return (count - self.cut(context, count) + backoff_mass * backoff_prob) / total


@pytest.mark.parametrize("order", [1, 3])
def test_scores_match_reference_model(spark, monkeypatch, order):
    monkeypatch.setattr(count_join, "FREQUENT_KEYS", 50)
    train_rows = [(seed, generate_text(seed, 60, 300)) for seed in range(120)]
    train_rows += [
        (500, None),
        (501, "w1"),
        (502, "w2 w1 w1 w1 w1 w3"),
        (503, generate_text(1, 40, 9000)),
    ]
    eval_rows = [
        *train_rows[-10:],
        *((600 + n, generate_text(600 + n, 60)) for n in range(10)),
        *make_edge_case_rows(),
    ]
    reference = ReferenceLanguageModel([text for _, text in train_rows], order)
    continuations = [
        ("w1", "w2", word)[-order:] for word in [*reference.followers[()], UNKNOWN]
    ]
    assert sum(map(reference.probability, continuations)) == pytest.approx(1)

    scores_df = KneserNey.fit(documents(spark, train_rows), order).score(
        documents(spark, eval_rows)
    )
    expected = {
        doc_id: sum(
            math.log10(reference.probability(ngram)) for ngram in ngrams(text, order)
        )
        for doc_id, text in eval_rows
    }
    actual = {row.doc_id: row.log10_probability for row in scores_df.collect()}
    assert actual == pytest.approx(expected, rel=1e-9)


def test_rejects_corrupted_text_and_keeps_clean_text_in_every_language(spark):
    def make_text(seed, lang):
        return generate_text(seed, 150, 50 if lang == "plain" else 3000).replace(
            "w", lang or "none"
        )

    langs = ("plain", "rich", None)
    clean = [
        (seed, make_text(seed, langs[seed % 3]), langs[seed % 3]) for seed in range(450)
    ]
    # Synthetic, deliberately corrupted text.
    corrupted = [
        (1000, make_text(1, "plain").replace(" ", "$$ "), "plain"),
        (1001, make_text(2, "rich").replace(" ", " | x"), "rich"),
        (1002, "plain1 " * 150, "plain"),
        (1003, make_text(3, "rich"), "plain"),
    ]
    unseen_lang = [(2000 + seed, make_text(seed, "new"), "new") for seed in range(5)]
    edge_cases = [(3000, None, "plain"), (None, "", None), clean[0]]
    trusted_df = spark.createDataFrame(
        [(None,), (0,), *((n,) for n in range(300))], "doc_id long"
    )
    input_df = table(spark, clean + corrupted + unseen_lang + edge_cases, SCHEMA)
    rows = classify_quality(input_df, trusted_df, max_training_documents=100).collect()

    assert len(rows) == len(clean + corrupted + unseen_lang + edge_cases) - 1
    assert Counter(row.role for row in rows) == dict(
        training=100, calibration=200, unlabeled=161
    )
    assert {row.doc_id for row in rows if not row.kept} - {3000, None} == {
        1000,
        1001,
        1002,
        1003,
    }
    for lang in langs:
        calibration_rows = [
            row for row in rows if row.lang == lang and row.role == "calibration"
        ]
        quantile = sorted(row.perplexity for row in calibration_rows)[
            math.ceil(0.99 * len(calibration_rows)) - 1
        ]
        assert calibration_rows[0].quantile == pytest.approx(quantile, rel=0.003)


def test_rejects_corrupted_text_in_languages_with_few_trusted_documents(spark):
    rows = [(seed, generate_text(seed, 150, 50), "common") for seed in range(200)]
    trusted_ids, corrupted = list(range(200)), []
    # Per language: (trusted documents among its 20 clean ones, corrupted documents).
    counts_by_lang = {
        None: (0, 4),
        "a": (1, 4),
        "b": (2, 4),
        "c": (3, 4),
        "d": (4, 4),
        "e": (4, 40),
    }
    for i, (lang, (n_trusted, n_corrupted)) in enumerate(counts_by_lang.items(), 1):
        ids = range(1000 * i, 1000 * i + 20 + n_corrupted)
        rows += [(seed, generate_text(seed, 150, 50), lang) for seed in ids[:20]]
        # Synthetic, deliberately corrupted text.
        corrupted += [
            (seed, generate_text(seed, 150, 50).replace(" ", "$$ "), lang)
            for seed in ids[20:]
        ]
        trusted_ids += ids[:n_trusted]
    trusted_df = table(spark, [(seed,) for seed in trusted_ids], "doc_id long")
    classified = classify_quality(
        table(spark, rows + corrupted, SCHEMA), trusted_df
    ).collect()
    assert len(classified) == len(rows + corrupted)
    assert {row.doc_id for row in classified if not row.kept} == {
        seed for seed, _, _ in corrupted
    }


@pytest.mark.parametrize("rows", [[], [(1, "some words", "en"), (2, None, None)]])
def test_keeps_all_documents_when_none_are_trusted(spark, rows):
    classified_df = classify_quality(table(spark, rows, SCHEMA), documents(spark, []))
    assert [(row.perplexity, row.kept) for row in classified_df.collect()] == [
        (1.0, True)
    ] * len(rows)
