"""Score documents against a count table that may be too large for a single machine.

The table maps a 64-bit ``key``, such as the hash of an n-gram, to weights. A document's score is
the sum of the weights of its keys. The table stays partitioned and is read through a shuffle join.
Two bounded-size summaries reduce the size and skew of that join without changing its result:

- The most frequent keys are resolved map-side, so hot keys are never shuffled.
- A Bloom filter drops keys that are definitely not in the table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partkin.llm.arrays import HashIndex, hash_longs
from partkin.llm.documents import doc_id, text_bytes
from partkin.llm.steps import save
from partkin.llm.tasks import ColumnBatch, map_text_batches
from partkin.operators.joins import skew_join
from partkin.sources.scratch import drop_materialized, union_materialized

# Broadcast size limits: 8 MB per column of frequent keys, and 16 MB for the Bloom filter.
FREQUENT_KEYS = 1 << 20
MAX_FILTER_WORDS = 1 << 21

_KEYS_PER_FILTER_WORD = 3
# A key's low bits select its filter word. The six bits at each shift select a bit in that word.
_FILTER_SHIFTS = (34, 40, 46, 52, 58)


@dataclass(frozen=True)
class Occurrences:
    """The ``keys`` found in a batch of texts, the ``rows`` they occur in, and per-row ``totals``."""

    rows: np.ndarray
    keys: np.ndarray
    totals: dict[str, np.ndarray]


def sum_weights(
    documents: DataFrame,
    table: DataFrame,
    extract_occurrences: Callable[[pa.Array], Occurrences],
    total_columns: Sequence[str],
    num_passes: int = 1,
) -> DataFrame:
    """Return one row per ``doc_id``, with each weight summed over its keys, and its ``total_columns``.

    ``table`` is a materialized table with a unique ``key``, its ``frequency`` and any weight columns.
    Missing keys have zero weight. Rows with the same id, or a null id, are summed together. The
    documents are joined in ``num_passes`` passes, and only one pass's shuffle is on disk at a time.
    """
    weights = [name for name in table.columns if name not in ("key", "frequency")]
    sum_columns = [*weights, *total_columns]
    terms = {
        name: F.coalesce(F.get("settled", i), F.lit(0.0))
        for i, name in enumerate(sum_columns)
    }
    for name in weights:
        terms[name] += F.col("times") * F.coalesce(name, F.lit(0.0))
    summary = documents.sparkSession.sparkContext.broadcast(
        _WeightSummary.of(table, weights)
    )
    texts = documents.select(doc_id(), text_bytes())
    results = []
    for pass_index in range(num_passes):
        requests = map_text_batches(
            texts.filter(F.pmod(F.xxhash64("doc_id"), F.lit(num_passes)) == pass_index),
            lambda batch: summary.value.requests(
                batch["doc_id"], extract_occurrences(batch["text"]), sum_columns
            ),
            "doc_id long, key long, times int, settled array<double>",
        )
        grouped = skew_join(requests, table.drop("frequency"), "key", "left").groupBy(
            "doc_id"
        )
        results.append(
            save(grouped.agg(*(F.sum(terms[name]).alias(name) for name in sum_columns)))
        )
    summary.destroy()
    return union_materialized(results)


@dataclass
class _WeightSummary:
    frequent: np.ndarray
    weights: dict[str, np.ndarray]
    """Weights of the frequent keys, with a trailing zero used for all other keys."""
    filter_words: np.ndarray

    @classmethod
    def of(cls, table: DataFrame, weights: Sequence[str]) -> _WeightSummary:
        # Rank keys by log-frequency bucket, each split 16 ways: a few thousand buckets at most.
        bucket = 16 * F.floor(8 * F.log2("frequency")) + F.shiftright(
            "key", 28
        ).bitwiseAND(15)
        histogram = sorted(table.groupBy(bucket).count().collect(), reverse=True)
        cumulative = np.cumsum([size for _, size in histogram])
        cutoff = next(
            (
                level
                for (level, _), total in zip(histogram, cumulative)
                if total > FREQUENT_KEYS
            ),
            -1,
        )
        frequent = table.filter(bucket > cutoff).select("key", *weights).toArrow()
        num_rare_keys = sum(size for _, size in histogram) - len(frequent)
        order = np.argsort(frequent["key"].to_numpy())
        return cls(
            frequent["key"].to_numpy()[order],
            {name: np.append(frequent[name].to_numpy()[order], 0) for name in weights},
            _build_bloom_filter(table.filter(bucket <= cutoff), num_rare_keys),
        )

    @cached_property
    def _index(self) -> HashIndex:
        return HashIndex(self.frequent)

    def _may_hold(self, keys: np.ndarray) -> np.ndarray:
        bits = np.bitwise_or.reduce(
            [1 << (keys >> shift & 63) for shift in _FILTER_SHIFTS]
        )
        return self.filter_words[keys & (len(self.filter_words) - 1)] & bits == bits

    def requests(
        self, ids: pa.Array, occurrences: Occurrences, sum_columns: Sequence[str]
    ) -> ColumnBatch:
        """Return one row per document with its map-side sums, and one per key it must look up."""
        positions = self._index.places(occurrences.keys)
        misses = np.flatnonzero(positions < 0)
        partial_sums = occurrences.totals | {
            name: np.bincount(occurrences.rows, values[positions], len(ids))
            for name, values in self.weights.items()
        }
        misses = misses[self._may_hold(occurrences.keys[misses])]
        lookups = (
            pa.table({"row": occurrences.rows[misses], "key": occurrences.keys[misses]})
            .group_by(["row", "key"], use_threads=False)
            .aggregate([([], "count_all")])
        )
        # Partial sums pass through the join with a salted key to avoid skew, and a count of zero.
        salted_keys = hash_longs(ids.fill_null(0).to_numpy(), np.arange(len(ids)))
        packed_sums = pa.array(
            np.column_stack([partial_sums[name] for name in sum_columns])
            .astype(float)
            .tolist()
        )
        return {
            "doc_id": pa.concat_arrays([ids, ids.take(lookups["row"].to_numpy())]),
            "key": np.append(salted_keys, lookups["key"]),
            "times": np.append(np.zeros(len(ids), np.int64), lookups["count_all"]),
            "settled": pa.concat_arrays(
                [packed_sums, pa.nulls(len(lookups), packed_sums.type)]
            ),
        }


def _build_bloom_filter(table: DataFrame, num_keys: int) -> np.ndarray:
    num_words = min(
        1 << (num_keys // _KEYS_PER_FILTER_WORD).bit_length(), MAX_FILTER_WORDS
    )
    bits = " | ".join(
        f"shiftleft(1L, int(shiftright(key, {shift}) & 63))" for shift in _FILTER_SHIFTS
    )
    word_index = F.col("key").bitwiseAND(num_words - 1).alias("place")
    materialized = save(
        table.groupBy(word_index).agg(F.bit_or(F.expr(bits)).alias("bits"))
    )
    nonzero_words = materialized.toArrow()
    words = np.zeros(num_words, np.int64)
    words[nonzero_words["place"].to_numpy()] = nonzero_words["bits"].to_numpy()
    drop_materialized(materialized)
    return words
