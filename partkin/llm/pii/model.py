"""Weak supervision: estimate labeler accuracies by expectation-maximisation, then fit a classifier."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from partkin.llm.pii.candidates import KINDS
from partkin.llm.pii.labelers import LABELERS, votes
from partkin.llm.steps import save
from partkin.sources.scratch import drop_materialized

NUM_FEATURES = 1 << 12

# Prior on labeler accuracy, and its strength as a pseudo-count of votes.
_PRIOR_ACCURACY, _PRIOR_VOTES = 0.85, 20
_ACCURACY_RANGE = (0.55, 0.99)
# Probability that a candidate is PII when every labeler abstains.
_NO_VOTE_PROBABILITY = 0.1
_EM_STEPS = 100
_GRADIENT_STEPS = 300
_L2_PENALTY = 0.02


@dataclass(frozen=True)
class SpanModel:
    accuracies: dict[str, dict[str, float]]
    """Estimated accuracy of each labeler when it does not abstain, keyed by span kind."""
    weights: np.ndarray

    @classmethod
    def fit(cls, candidates: DataFrame, max_examples: int) -> SpanModel:
        """Fit the model on the candidates in the ``span`` column.

        Labeler accuracies are estimated from all candidates, aggregated by vote pattern; the
        number of patterns is bounded. The classifier is fitted on a stratified sample that splits
        ``max_examples`` equally across patterns, with at least one example per pattern.
        """
        span = F.col("span")
        pattern_cols = ["kind", "votes"]
        examples = save(
            candidates.select(
                "span", span["kind"].alias("kind"), votes(span).alias("votes")
            )
            .groupBy(
                *pattern_cols, _hash_features(span, F.col("votes")).alias("features")
            )
            .count()
        )
        patterns = sorted(
            examples.groupBy(*pattern_cols).agg(F.sum("count").alias("spans")).collect()
        )
        counts = np.array([row.spans for row in patterns])
        accuracies = estimate_accuracies(*_as_arrays(patterns), counts)
        sample_rank = F.row_number().over(
            Window.partitionBy(*pattern_cols).orderBy(F.xxhash64("features"))
        )
        # For limits up to 1000 rows, Spark applies the window group limit before the shuffle.
        max_per_pattern = min(max(max_examples // max(len(patterns), 1), 1), 1000)
        ranked = examples.withColumn("drawn", sample_rank)
        sample = sorted(ranked.filter(F.col("drawn") <= max_per_pattern).collect())
        drop_materialized(examples)

        kinds, vote_matrix = _as_arrays(sample)
        labels = np.where(
            vote_matrix.any(axis=1),
            _posterior(accuracies[kinds], vote_matrix),
            _NO_VOTE_PROBABILITY,
        )
        weights = _fit_logistic(
            np.array([row.features for row in sample], np.intp), labels
        )
        accuracies_by_kind = {
            kind: dict(zip(LABELERS, row))
            for kind, row in zip(KINDS, accuracies.tolist())
        }
        return cls(accuracies_by_kind, weights)

    def probability(self, span: Column) -> Column:
        """Return the classifier's probability that a candidate span is PII."""
        weights_csv = F.lit(",".join(f"{weight:.4g}" for weight in self.weights))
        weights = F.split(weights_csv, ",").cast("array<double>")
        features = F.flatten(
            F.transform(
                F.array(votes(span)),
                lambda span_votes: _hash_features(span, span_votes),
            )
        )
        logit = F.aggregate(
            features, F.lit(0.0), lambda acc, index: acc + F.get(weights, index)
        )
        return 1 / (1 + F.exp(-logit))


def estimate_accuracies(
    kinds: np.ndarray, vote_matrix: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Estimate each labeler's accuracy per span kind from the count of each vote pattern.

    Assumes that labelers make independent errors (Dawid and Skene, 1979) and are better than
    chance, and that the class prior is uniform. A pattern with only one vote therefore carries no
    information about that labeler's accuracy.
    """
    voted = vote_matrix != 0
    vote_weights = voted * (counts * (voted.sum(axis=1) > 1))[:, None]
    kind_mask = np.arange(len(KINDS))[:, None] == kinds
    accuracies = np.full((len(KINDS), vote_matrix.shape[1]), _PRIOR_ACCURACY)
    for _ in range(_EM_STEPS):
        pii_probs = _posterior(accuracies[kinds], vote_matrix)[:, None]
        expected_correct = kind_mask @ (
            vote_weights * np.where(vote_matrix > 0, pii_probs, 1 - pii_probs)
        )
        estimate = (expected_correct + _PRIOR_ACCURACY * _PRIOR_VOTES) / (
            kind_mask @ vote_weights + _PRIOR_VOTES
        )
        accuracies = estimate.clip(*_ACCURACY_RANGE)
    return accuracies


def _as_arrays(rows: list) -> tuple[np.ndarray, np.ndarray]:
    kinds = np.array([KINDS.index(row.kind) for row in rows], np.intp)
    return kinds, np.array([row.votes for row in rows]).reshape(
        len(rows), len(LABELERS)
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _posterior(accuracies: np.ndarray, vote_matrix: np.ndarray) -> np.ndarray:
    return _sigmoid((vote_matrix * np.log(accuracies / (1 - accuracies))).sum(axis=1))


def _hash_features(span: Column, span_votes: Column) -> Column:
    """Return hashed feature indices for a span's votes, word shape and surrounding context.

    The shape and context features let the classifier learn signals that no labeler covers.
    """
    shape = span["value"]
    for pattern, replacement in (("[a-z]+", "a"), ("[A-Z]+", "A"), ("[0-9]+", "9")):
        shape = F.regexp_replace(shape, pattern, replacement)
    features = [
        F.lit(""),
        shape,
        F.floor(F.length(span["value"]) / 4),
        F.regexp_extract(F.lower(span["before"]), r"(\p{L}+)\P{L}*$", 1),
        F.regexp_extract(F.lower(span["after"]), r"\p{L}+", 0),
        F.right(span["before"], F.lit(1)),
        F.left(span["after"], F.lit(1)),
        span_votes,
        *(F.get(span_votes, i) for i in range(len(LABELERS))),
    ]
    hashes = (
        F.xxhash64(span["kind"], F.lit(i), feature)
        for i, feature in enumerate(features)
    )
    return F.array(
        *(F.pmod(value, F.lit(NUM_FEATURES)).cast("int") for value in hashes)
    )


def _fit_logistic(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit an L2-regularized logistic regression on soft labels using AdaGrad."""
    weights = np.zeros(NUM_FEATURES)
    squared_grad_sum = np.full(NUM_FEATURES, 1e-8)
    for _ in range(_GRADIENT_STEPS if len(labels) else 0):
        errors = (_sigmoid(weights[features].sum(axis=1)) - labels).repeat(
            features.shape[1]
        )
        gradient = (
            np.bincount(features.ravel(), errors, NUM_FEATURES) + _L2_PENALTY * weights
        )
        squared_grad_sum += gradient**2
        weights -= 0.3 * gradient / np.sqrt(squared_grad_sum)
    return weights
