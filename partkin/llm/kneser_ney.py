"""An interpolated modified Kneser-Ney model of word n-grams (Chen and Goodman, 1998).

Counting, discounting and interpolation run as aggregations and joins, and the model is a table.

Weights are stored so that a text's log probability is a plain sum over its n-grams of all orders.
Each token starts at the unknown-word log probability. A known n-gram adds the log ratio of its
probability to the back-off estimate, and a known context adds its back-off weight. The sum
telescopes to the interpolated probability, so scoring needs one join and no token positions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partkin.llm.arrays import (
    HASH_SEED,
    sizes_to_offsets,
    hash_longs,
    sizes_to_run_ids,
    concat_ranges,
)
from partkin.llm.count_join import Occurrences, sum_weights
from partkin.llm.documents import text_bytes
from partkin.llm.steps import save, save_with_metrics
from partkin.llm.tasks import ColumnBatch, map_text_batches
from partkin.llm.words import WHITESPACE_LOWERCASE_TABLE, END, START, UNKNOWN, Words
from partkin.operators.joins import add_lookup_column, skew_join
from partkin.sources.scratch import drop_materialized

# Discounts for counts of 1, 2 and 3+, used when the corpus is too small to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

# Rare n-gram lookups shuffle about as much data as the corpus itself, so join half at a time.
_SCORING_WAVES = 2


@dataclass(frozen=True)
class KneserNey:
    """An n-gram language model. Tokens are a text's words, with A-Z lower-cased, and an end marker.

    The third and later consecutive occurrences of a word are treated as unknown. Otherwise an
    n-gram model would score endless repetition of a common word as more fluent than prose.
    """

    order: int
    weights: DataFrame
    unknown_log10: float

    @classmethod
    def fit(cls, documents: DataFrame, order: int = 3) -> KneserNey:
        """Fit the model on the ``text`` column. With no training data, every perplexity is 1."""
        if order < 1:
            raise ValueError("order must be at least 1")
        unigrams, *higher_orders = _count_ngram_levels(documents, order)
        lower_order, unknown_prob = _interpolate_unigrams(unigrams)
        weights = [lower_order.select("key", "frequency", "weight")]
        intermediates = []
        for level in higher_orders:
            lower_order, contexts = _interpolate(level, lower_order)
            weights.append(lower_order.select("key", "frequency", "weight"))
            weights.append(contexts.select("context", F.lit(1), F.log10("backoff")))
            intermediates += [lower_order, contexts]
        table = save(
            reduce(DataFrame.union, weights)
            .groupBy("key")
            .agg(F.sum("frequency").alias("frequency"), F.sum("weight").alias("weight"))
        )
        drop_materialized(unigrams.grams, *intermediates)
        return cls(order, table, math.log10(unknown_prob))

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``n_tokens``, ``log10_probability`` and ``perplexity``, one row per ``doc_id``."""
        extract_ngrams = partial(_extract_ngrams, order=self.order)
        sums = sum_weights(
            documents, self.weights, extract_ngrams, ["tokens"], _SCORING_WAVES
        )
        log10_prob = F.col("weight") + F.col("tokens") * self.unknown_log10
        return sums.select(
            "doc_id",
            F.col("tokens").cast("long").alias("n_tokens"),
            log10_prob.alias("log10_probability"),
            F.pow(10.0, -log10_prob / F.col("tokens")).alias("perplexity"),
        )


@dataclass(frozen=True)
class _NgramLevel:
    """The n-grams of one order, with their ``frequency`` and their Kneser-Ney ``count``."""

    words: list[str]
    grams: DataFrame
    tally: dict[str, int]

    @property
    def discounts(self) -> tuple[float, ...]:
        count_of_counts = [self.tally[f"having_{count}"] for count in (1, 2, 3, 4)]
        if not all(count_of_counts):
            return FALLBACK_DISCOUNTS
        ratio = count_of_counts[0] / (count_of_counts[0] + 2 * count_of_counts[1])
        estimates = tuple(
            k - (k + 1) * ratio * count_of_counts[k] / count_of_counts[k - 1]
            for k in (1, 2, 3)
        )
        return estimates if min(estimates) > 0 else FALLBACK_DISCOUNTS

    @property
    def discount(self) -> Column:
        d1, d2, d3_plus = self.discounts
        return (
            F.when(F.col("count") == 1, d1)
            .when(F.col("count") == 2, d2)
            .otherwise(d3_plus)
        )


def _count_ngram_levels(documents: DataFrame, order: int) -> list[_NgramLevel]:
    """Count n-grams of each order, unigrams first. Lower orders use continuation counts."""
    word_columns = [f"back_{distance}" for distance in reversed(range(order))]
    schema = ", ".join(f"{name} long" for name in word_columns)
    ngrams = map_text_batches(
        documents.select(text_bytes()), partial(_extract_histories, order=order), schema
    )
    ngrams = ngrams.withColumn("frequency", F.lit(1))
    levels = []
    for start in range(order):
        first_word = F.col(word_columns[start])
        count = F.when(first_word == START, F.sum("frequency")).otherwise(F.count("*"))
        grouped = ngrams.groupBy(*word_columns[start:]).agg(
            F.sum("frequency").alias("frequency"), count.alias("count")
        )
        valid_count = F.when(first_word.isNotNull(), F.col("count"))
        count_of_counts = {
            f"having_{k}": F.count_if(valid_count == k) for k in (1, 2, 3, 4)
        }
        ngrams, metrics = save_with_metrics(
            grouped,
            total=F.sum(valid_count),
            kinds=F.count(valid_count),
            **count_of_counts,
        )
        levels.insert(0, _NgramLevel(word_columns[start:], ngrams, metrics))
    return levels


def _interpolate_unigrams(level: _NgramLevel) -> tuple[DataFrame, float]:
    """Interpolate unigrams with a uniform distribution over the vocabulary and the unknown word."""
    metrics = level.tally
    count_of_counts = metrics["having_1"], metrics["having_2"]
    discounted_mass = float(
        np.dot(
            level.discounts, [*count_of_counts, metrics["kinds"] - sum(count_of_counts)]
        )
    )
    unknown_prob = (
        discounted_mass / metrics["total"] / (metrics["kinds"] + 1)
        if metrics["total"]
        else 1.0
    )
    probability = (F.col("count") - level.discount) / metrics["total"] + unknown_prob
    unigrams = level.grams.select(
        F.xxhash64(*level.words).alias("key"),
        "frequency",
        probability.alias("probability"),
        F.log10(probability / unknown_prob).alias("weight"),
    )
    return unigrams, unknown_prob


def _interpolate(
    level: _NgramLevel, lower_order: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Interpolate a level with the next lower order, returning its n-grams and their contexts.

    Drops the level's materialized counts as a side effect.
    """
    ngrams = level.grams.filter(F.col(level.words[0]).isNotNull())
    context = F.xxhash64(*level.words[:-1]).alias("context")
    contexts = save(
        ngrams.groupBy(context).agg(
            F.sum("count").alias("total"),
            (F.sum(level.discount) / F.sum("count")).alias("backoff"),
        )
    )
    discounted = save(
        skew_join(ngrams.withColumn("context", context), contexts, "context").select(
            F.xxhash64(*level.words).alias("key"),
            F.xxhash64(*level.words[1:]).alias("suffix"),
            "frequency",
            ((F.col("count") - level.discount) / F.col("total")).alias("share"),
            "backoff",
        )
    )
    drop_materialized(level.grams)
    backoff_prob = F.col("backoff") * F.col("shorter")
    probability = F.col("share") + backoff_prob
    interpolated = save(
        add_lookup_column(
            discounted, lower_order.select("key", "probability"), "suffix", "shorter"
        ).select(
            "key",
            "frequency",
            probability.alias("probability"),
            F.log10(probability / backoff_prob).alias("weight"),
        )
    )
    drop_materialized(discounted)
    return interpolated, contexts


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return all tokens, including start and end markers, with their row indices and positions."""
    words = Words.split(texts, WHITESPACE_LOWERCASE_TABLE)
    sizes = words.counts + 2
    offsets = sizes_to_offsets(sizes)
    rows = sizes_to_run_ids(sizes)
    tokens = np.full(offsets[-1], END)
    tokens[offsets[:-1]] = START
    tokens[concat_ranges(offsets[:-1] + 1, words.counts)] = words.hashes()
    is_repeat = tokens[1:] == tokens[:-1]
    tokens[2:][is_repeat[1:] & is_repeat[:-1]] = UNKNOWN
    return tokens, rows, np.arange(len(tokens)) - offsets[rows]


def _extract_histories(batch: pa.RecordBatch, order: int) -> ColumnBatch:
    """Return each training token with its preceding tokens, null-padded before the start marker."""
    tokens, _, positions = _tokens(batch["text"])
    indices = np.flatnonzero((positions > 0) & (tokens != UNKNOWN))
    return {
        f"back_{lag}": pa.array(
            tokens.take(indices - lag, mode="clip"), mask=positions[indices] < lag
        )
        for lag in range(order)
    }


def _extract_ngrams(texts: pa.Array, order: int) -> Occurrences:
    tokens, rows, positions = _tokens(texts)
    ngram_rows, ngram_keys, seeds = [], [], HASH_SEED
    for lag in range(order):
        keys = hash_longs(tokens, seeds)
        is_complete = positions >= lag
        ngram_rows.append(rows[is_complete])
        ngram_keys.append(keys[is_complete])
        seeds = np.roll(keys, 1)
    totals = {"tokens": np.bincount(rows) - 1}
    return Occurrences(np.concatenate(ngram_rows), np.concatenate(ngram_keys), totals)
