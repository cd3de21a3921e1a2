from __future__ import annotations

import math
import pickle
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from partkin.llm import count_join
from partkin.llm.maxent import MaxEnt
from tests.llm.corpora import (
    documents,
    lowercase_ascii,
    make_edge_case_rows,
    generate_text,
    split_words,
)


def tokens(text):
    return [*split_words(lowercase_ascii(text)), None]


def patterned(seed):
    """Generate trigrams where the first word determines the last and the middle word is noise."""
    rng = random.Random(seed)
    pair_ids = rng.choices(range(20), k=100)
    return " ".join(f"open{n} filler{rng.randrange(200)} close{n}" for n in pair_ids)


@pytest.fixture(scope="module")
def model(spark):
    return MaxEnt.fit(
        documents(spark, [(seed, patterned(seed)) for seed in range(600)])
    )


def test_skip_grams_improve_held_out_score(spark, model):
    scores = model.score(documents(spark, [(1, patterned(1001))])).first()
    optimal_loss = 100 * math.log10(20 * 200)
    no_skip_loss = 100 * math.log10(20 * 200 * 20)
    assert (
        scores.base_score
        < -no_skip_loss
        < -(optimal_loss + no_skip_loss) / 2
        < scores.score
        < -optimal_loss
    )


def test_symbol_probabilities_sum_to_one(model):
    num_symbols = len(model.softmax.masses)
    sequences = np.column_stack(
        [np.tile([3, 70, 5], (num_symbols, 1)), np.arange(num_symbols)]
    )
    log_probs = model.softmax.log10_probabilities(
        sequences.ravel(), sequences.ravel(), np.full(num_symbols, 4)
    )
    assert (10 ** log_probs[3::4]).sum() == pytest.approx(1, abs=1e-4)


def test_deserialized_arrays_are_cache_aligned(model):
    deserialized = pickle.loads(pickle.dumps(model.softmax, pickle.HIGHEST_PROTOCOL))
    for name in ("weights", "priors"):
        assert getattr(deserialized, name).ctypes.data % 4096 == 0
        assert np.array_equal(getattr(deserialized, name), getattr(model.softmax, name))


@pytest.mark.parametrize("spread", [1, 15])
def test_batched_probabilities_match_reference_softmax(model, spread):
    weights = np.random.default_rng(0).normal(0, spread, model.softmax.weights.shape)
    softmax = replace(model.softmax, weights=weights.astype(np.float32))
    encoded = softmax.read(
        pa.array([*map(patterned, range(20)), None, "a", "unheard words"])
    )
    choices = softmax.choices(*encoded)
    exp_logits = np.exp(
        weights[choices.features].sum(0).clip(-40, 40) + softmax.priors[choices.priors]
    )
    probs = exp_logits[np.arange(len(exp_logits)), choices.outcomes] / exp_logits.sum(
        axis=1
    )
    expected = np.bincount(choices.positions, np.log10(probs))
    assert softmax.log10_probabilities(*encoded) == pytest.approx(expected, abs=1e-4)


def test_rare_words_with_shared_suffix_are_modeled_as_context_and_target(spark):
    def make_pair_text(pair_ids, shift=0):
        return " ".join(f"ask{n}ing say{(n + shift) % 1000}ing" for n in pair_ids)

    rows = [
        (seed, make_pair_text(random.Random(seed).choices(range(1000), k=200)))
        for seed in range(500)
    ]
    fitted_model = MaxEnt.fit(documents(spark, rows))
    counts = Counter(word for _, text in rows for word in split_words(text))
    rare_ids = sorted(range(1000), key=lambda n: counts[f"ask{n}ing"])[:50]
    mismatched_text = " ".join(
        make_pair_text([n], other - n) for n, other in zip(rare_ids, reversed(rare_ids))
    )
    scores_df = fitted_model.score(
        documents(spark, [(1, make_pair_text(rare_ids)), (2, mismatched_text)])
    )
    matched, mismatched = sorted(scores_df.collect())
    assert matched.base_score == pytest.approx(mismatched.base_score)
    assert matched.score > mismatched.score + len(rare_ids)

    leaves = fitted_model.softmax.leaves
    sequences = np.column_stack([np.full(len(leaves), leaves[0]), leaves]).ravel()
    history = np.full(len(sequences), fitted_model.softmax.vocabulary[0])
    log_probs = fitted_model.softmax.log10_probabilities(
        history, sequences, np.full(len(leaves), 2)
    )
    assert len(set(leaves)) == len(leaves) > fitted_model.distinct_tokens == 2001
    assert (10 ** log_probs[1::2]).sum() == pytest.approx(1, abs=1e-4)


def test_counts_and_base_scores_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(count_join, "FREQUENT_KEYS", 20)
    train_rows = [
        (seed, generate_text(seed, 80)) for seed in range(30)
    ] + make_edge_case_rows()
    train_rows += [(50, "twice over"), (50, "twice over"), (None, "no id")]
    eval_rows = [*train_rows, (60, generate_text(77, 80) + " unheard end")]
    counts = Counter(token for _, text in train_rows for token in tokens(text))
    smoothed_total = counts.total() + len(counts) + 1

    fitted_model = MaxEnt.fit(documents(spark, train_rows))
    scores_by_id = {
        row.doc_id: row
        for row in fitted_model.score(documents(spark, eval_rows)).collect()
    }
    assert (fitted_model.tokens, fitted_model.distinct_tokens) == (
        counts.total(),
        len(counts),
    )
    assert set(scores_by_id) == {doc_id for doc_id, _ in eval_rows}
    for doc_id, row in scores_by_id.items():
        token_counts = [
            counts[t]
            for row_id, text in eval_rows
            if row_id == doc_id
            for t in tokens(text)
        ]
        assert (row.n_tokens, row.n_known) == (
            len(token_counts),
            sum(map(bool, token_counts)),
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((c + 1) / smoothed_total) for c in token_counts)
        )
        assert -math.inf < row.score < 0


def test_empty_input(spark):
    untrained_model = MaxEnt.fit(documents(spark, []))
    assert untrained_model.score(documents(spark, [])).collect() == []
    row = untrained_model.score(documents(spark, [(1, "a b")])).first()
    assert (row.n_tokens, row.n_known, row.base_score) == (3, 0, 0.0)
    assert row.score == pytest.approx(-3 * math.log10(32**2))
