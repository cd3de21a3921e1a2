"""Candidate generation for substring deduplication: determine which passages to compare.

Streaming every document through every reference shard would take quadratic time. Hashing prunes
the comparisons in two steps, and misses a duplicate window only on a 64-bit hash collision:

1. A window's *anchor* is its minimizer, the minimum hash of its short word n-grams. Identical
   windows have the same anchor, and adjacent windows usually share one. Only spans of windows whose
   anchors occur more than once are extracted, as *passages*. This filters out most of the corpus.
2. Each passage is routed to the earliest passage with identical text or, failing that, to the
   earliest passage containing each of its windows. Even a passage duplicated across a third of the
   corpus is a single destination.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partkin.llm.arrays import hash_longs, merge_spans, sizes_to_run_ids, concat_ranges
from partkin.llm.steps import save
from partkin.llm.tasks import ColumnBatch, map_text_batches
from partkin.llm.words import WHITESPACE_TABLE, Words
from partkin.operators.joins import skew_join
from partkin.sources.scratch import drop_materialized

# Maximum windows per passage. Longer spans are split with overlap, so each window fits in one.
PASSAGE_WINDOWS = 1024

POSITION_COLUMNS = ["doc_id", "digest", "start"]


def find_candidate_passages(texts: DataFrame, window: int) -> DataFrame:
    """Materialize passages (``POSITION_COLUMNS``, ``text``) covering every duplicated window."""
    anchors = save(
        map_text_batches(
            texts.select("doc_id", "text"),
            partial(_find_anchors, window=window),
            "anchor long, doc_id long, start int, windows int, recurs boolean",
        )
    )
    repeated_anchors = save(
        anchors.groupBy("anchor")
        .agg(((F.count("*") > 1) | F.bool_or("recurs")).alias("repeated"))
        .filter("repeated")
    )
    candidate_spans = save(
        skew_join(anchors, repeated_anchors, "anchor", "left_semi")
        .groupBy("doc_id")
        .agg(F.collect_set(F.struct("start", "windows")).alias("stretches"))
    )
    drop_materialized(anchors, repeated_anchors)
    passages = save(
        map_text_batches(
            skew_join(texts, candidate_spans, "doc_id"),
            partial(_extract_passages, window=window, most=PASSAGE_WINDOWS),
            "doc_id long, digest long, start int, text binary",
        )
    )
    drop_materialized(candidate_spans)
    return passages


def route_passages(passages: DataFrame, window: int) -> tuple[DataFrame, DataFrame]:
    """Return materialized reference and streamed tables of (``source``, position, ``text``).

    The position is given by ``POSITION_COLUMNS``. The reference table holds each passage containing
    the first occurrence of a duplicated window, identified by ``source``. The streamed table holds
    the passage fragments that may duplicate a window of that source.
    """
    hashed = passages.withColumn("content", F.unhex(F.sha2("text", 256)))
    # Passage ids increase in corpus order, so a window's minimum id is its earliest passage.
    unique_passages = save(
        hashed.groupBy("content")
        .agg(
            F.min(F.struct(*POSITION_COLUMNS, "text")).alias("first"),
            F.count("*").alias("copies"),
        )
        .select("content", "copies", "first.*")
        .orderBy(*POSITION_COLUMNS)
        .withColumn("passage", F.monotonically_increasing_id())
    )
    routes = _build_window_routes(unique_passages, window)
    duplicate_sources = unique_passages.filter(F.col("copies") > 1).select(
        "content",
        F.col("passage").alias("source"),
        F.struct(*POSITION_COLUMNS).alias("first"),
    )
    duplicates = skew_join(hashed, duplicate_sources, "content").filter(
        F.struct(*POSITION_COLUMNS) != F.col("first")
    )
    fragments = map_text_batches(
        skew_join(
            routes,
            unique_passages.select("passage", *POSITION_COLUMNS, "text"),
            "passage",
        ),
        partial(_trim_passages, window=window),
        "source long, doc_id long, digest long, start int, text binary",
    )
    streamed = save(fragments.unionByName(duplicates.select(*fragments.columns)))
    source_ids = (
        routes.select("source").union(duplicate_sources.select("source")).distinct()
    )
    candidate_sources = unique_passages.withColumnRenamed("passage", "source").select(
        *fragments.columns
    )
    reference = save(candidate_sources.join(source_ids, "source", "left_semi"))
    drop_materialized(unique_passages, routes)
    return reference, streamed


def _build_window_routes(unique_passages: DataFrame, window: int) -> DataFrame:
    """Find the ``first`` and ``last`` candidate duplicate window per (``passage``, ``source``)."""
    windows = map_text_batches(
        unique_passages.select("passage", "text"),
        partial(_extract_windows, window=window),
        "window long, passage long, first int, last int",
    )
    repeats_in_passage = F.col("first") < F.col("last")
    sources = save(
        windows.groupBy("window")
        .agg(
            F.min("passage").alias("source"),
            F.sum(1 + repeats_in_passage.cast("int")).alias("seen"),
        )
        .filter(F.col("seen") > 1)
        .drop("seen")
    )
    routes = save(
        skew_join(windows, sources, "window")
        .filter(repeats_in_passage | (F.col("passage") != F.col("source")))
        .groupBy("passage", "source")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
    )
    drop_materialized(sources)
    return routes


def _compute_ngram_hashes(words: Words, ngram_size: int) -> np.ndarray:
    """Hash the n-gram starting at each word, using prefix doubling."""
    hashes, current_size = words.hashes(), 1
    while current_size < ngram_size:
        step = min(current_size, ngram_size - current_size)
        hashes = hash_longs(hashes[step:], hashes[:-step])
        current_size = current_size + step
    return hashes


def _find_anchors(batch: pa.RecordBatch, window: int) -> ColumnBatch:
    """Return one row per run of consecutive windows that share an anchor.

    ``recurs`` is true if the anchor occurs at more than one position within the run.
    """
    words = Words.split(batch["text"], WHITESPACE_TABLE)
    rows, starts = words.windows(window)
    ngram_size = (2 * window + 4) // 5
    hashes = np.append(
        _compute_ngram_hashes(words, ngram_size), np.zeros(window, np.int64)
    )
    anchor_positions = (
        starts
        + sliding_window_view(hashes, window - ngram_size + 1).argmin(axis=1)[starts]
    )
    anchors = hashes[anchor_positions]
    is_run_start = np.diff(rows, prepend=-1) != 0
    is_run_start[1:] |= anchors[1:] != anchors[:-1]
    run_starts = np.flatnonzero(is_run_start)
    run_lengths = np.diff(run_starts, append=len(starts))
    return {
        "anchor": anchors[run_starts],
        "doc_id": batch["doc_id"].take(rows[run_starts]),
        "start": starts[run_starts] - words.bounds[rows[run_starts]],
        "windows": run_lengths,
        "recurs": anchor_positions[run_starts]
        != anchor_positions[run_starts + run_lengths - 1],
    }


def _extract_passages(batch: pa.RecordBatch, window: int, most: int) -> ColumnBatch:
    words = Words.split(batch["text"], WHITESPACE_TABLE)
    starts, sizes = (
        field.to_numpy() for field in batch["stretches"].flatten().flatten()
    )
    rows = sizes_to_run_ids(pc.list_value_length(batch["stretches"]).to_numpy())
    rows, starts, stops = merge_spans(rows, starts, starts + sizes)
    # Clamp the spans: they are joined on doc_id, so may come from a longer text with the same id.
    stops = np.maximum(np.minimum(stops, words.counts[rows] - window + 1), starts)
    passage_counts = -((starts - stops) // most)
    span_idx = sizes_to_run_ids(passage_counts)
    starts = starts[span_idx] + most * concat_ranges(
        np.zeros_like(passage_counts), passage_counts
    )
    ends = np.minimum(starts + most, stops[span_idx]) + window - 1
    rows = rows[span_idx]
    return {
        "doc_id": batch["doc_id"].take(rows),
        "digest": batch["digest"].take(rows),
        "start": starts,
        "text": words.phrases(words.bounds[rows] + starts, words.bounds[rows] + ends),
    }


def _extract_windows(batch: pa.RecordBatch, window: int) -> ColumnBatch:
    words = Words.split(batch["text"], WHITESPACE_TABLE)
    rows, starts = words.windows(window)
    occurrences = {
        "window": _compute_ngram_hashes(words, window)[starts],
        "passage": batch["passage"].take(rows),
        "at": starts - words.bounds[rows],
    }
    grouped = pa.table(occurrences).group_by(["window", "passage"], use_threads=False)
    spans = grouped.aggregate([("at", "min"), ("at", "max")])
    spans = spans.rename_columns({"at_min": "first", "at_max": "last"})
    return {name: spans[name].to_numpy() for name in spans.column_names}


def _trim_passages(batch: pa.RecordBatch, window: int) -> ColumnBatch:
    words = Words.split(batch["text"], WHITESPACE_TABLE)
    first = batch["first"].to_numpy()
    last = batch["last"].to_numpy()
    return {name: batch[name] for name in ("source", "doc_id", "digest")} | {
        "start": batch["start"].to_numpy() + first,
        "text": words.phrases(
            words.bounds[:-1] + first, words.bounds[:-1] + last + window
        ),
    }
