"""Exact substring deduplication of long word sequences, using suffix automata.

The passages containing the first occurrence of repeated text form the reference. It is partitioned
into shards of bounded size, and executors build a suffix automaton per shard. Documents are
streamed through the automata they may match (see ``repeat_routes``). The matching statistics give
the maximal spans that also occur earlier, and spans that meet the minimum length are removed.

The automata are broadcast when their total size is guaranteed to be small. Otherwise each one is
shuffled directly from the task that built it to only the tasks that match text against it.
"""

from __future__ import annotations

import pickle
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partkin.llm.arrays import (
    binary_array,
    sizes_to_offsets,
    concat_bytes,
    merge_spans,
    sizes_to_run_ids,
    concat_ranges,
)
from partkin.llm.automaton import Passage, SuffixAutomaton
from partkin.llm.documents import ROW_KEYS, doc_id, row_keys, text_bytes, text_digest
from partkin.llm.repeat_routes import (
    POSITION_COLUMNS,
    route_passages,
    find_candidate_passages,
)
from partkin.llm.steps import save
from partkin.llm.tasks import ColumnBatch, map_partitions, map_text_batches
from partkin.llm.words import WHITESPACE_TABLE, Words
from partkin.operators.joins import skew_join
from partkin.sources.scratch import drop_materialized

# Target bytes of reference text per shard, and of text streamed through each automaton replica.
SHARD_BYTES = 128 << 10
BUNDLE_BYTES = 1 << 20
# An automaton uses under 64 bytes per byte of text, so this caps the broadcast at 64 MB.
BROADCAST_TEXT_BYTES = 1 << 20


def remove_repeats(documents: DataFrame, min_words: int = 20) -> DataFrame:
    """Return ``doc_id``, the deduplicated ``text``, ``n_words`` and ``n_removed`` for every row.

    A word is removed if it is part of a ``min_words``-word sequence that also starts earlier, either
    in a document with a smaller id or in the same document. Words are split on ASCII whitespace and
    compared exactly. Matches are computed on the original input, not on the text left after
    removal. Whitespace following a removed word is also removed; other whitespace is preserved.

    Null text is treated as empty, and long texts are not truncated. Duplicate rows count as the same
    document, so each gets the same result. Different texts with the same id are ordered by hash.
    Rows with a null id are excluded from matching: they lose no words and cause no removals in
    other rows. Empty input returns an empty result.
    """
    spans = find_repeated_spans(documents, min_words)
    spans_by_doc = (
        spans.select(*row_keys(F.col("digest")), F.struct("start", "end").alias("span"))
        .groupBy(*ROW_KEYS)
        .agg(F.collect_set("span").alias("spans"))
    )
    texts = documents.select(*row_keys(text_digest()), doc_id(), text_bytes())
    return map_text_batches(
        skew_join(texts, spans_by_doc, ROW_KEYS, "left").drop(*ROW_KEYS),
        _remove_spans,
        "doc_id long, text binary, n_words long, n_removed long",
    ).withColumn("text", F.col("text").cast("string"))


def find_repeated_spans(documents: DataFrame, min_words: int = 20) -> DataFrame:
    """Return ``doc_id``, ``digest`` and word spans ``[start, end)`` to remove; spans may overlap."""
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    texts = documents.select(doc_id(), text_digest(), text_bytes()).dropna(
        subset="doc_id"
    )
    passages = find_candidate_passages(texts, min_words)
    reference, probes = route_passages(passages, min_words)
    drop_materialized(passages)

    reference_bytes = reference.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    shard = F.pmod(
        F.xxhash64("source"), F.lit(reference_bytes // SHARD_BYTES + 1)
    ).alias("shard")
    passages_agg = F.collect_list(F.struct(*POSITION_COLUMNS, "text")).alias("passages")
    automata = map_partitions(
        reference.groupBy(shard).agg(passages_agg),
        _build_automata,
        "shard long, automaton binary",
    )

    num_replicas = F.ceil(F.sum(F.octet_length("text")) / BUNDLE_BYTES).alias("copies")
    replica_counts = save(probes.groupBy(shard).agg(num_replicas))
    probe_bundles = (
        skew_join(
            probes.select(shard, *POSITION_COLUMNS, "text"), replica_counts, "shard"
        )
        .groupBy("shard", F.pmod(F.xxhash64(*POSITION_COLUMNS), "copies").alias("copy"))
        .agg(passages_agg)
    )
    if reference_bytes <= BROADCAST_TEXT_BYTES:
        match_inputs = probe_bundles.join(F.broadcast(automata), "shard")
    else:
        replica_id = F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("copy")
        replicas = automata.join(replica_counts, "shard").select(
            "shard", "automaton", replica_id
        )
        match_inputs = probe_bundles.join(replicas.hint("merge"), ["shard", "copy"])
    match_fn = partial(_match_passages, min_words=min_words)
    schema = "doc_id long, digest long, start int, end int"
    spans = save(
        map_partitions(match_inputs.select("automaton", "passages"), match_fn, schema)
    )
    drop_materialized(reference, probes, replica_counts)
    return spans


def _iter_passages(passages: pa.ListScalar) -> Iterator[Passage]:
    for row in passages.values.to_pylist():
        yield Passage(
            (row["doc_id"], row["digest"]), row["start"], row["text"].split(b" ")
        )


def _build_automata(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
    for batch in batches:
        for shard, passages in zip(batch["shard"].to_pylist(), batch["passages"]):
            automaton = SuffixAutomaton.build(_iter_passages(passages))
            yield {
                "shard": [shard],
                "automaton": [zlib.compress(pickle.dumps(automaton), 1)],
            }


def _match_passages(
    batches: Iterator[pa.RecordBatch], min_words: int
) -> Iterator[ColumnBatch]:
    for batch in batches:
        for serialized, passages in zip(batch["automaton"], batch["passages"]):
            automaton = pickle.loads(zlib.decompress(serialized.as_buffer()))
            spans = []
            for passage in _iter_passages(passages):
                lengths = np.array(automaton.matching_statistics(passage))
                is_maximal = (lengths >= min_words) & (
                    np.append(lengths[1:], 0) <= lengths
                )
                for pos in np.flatnonzero(is_maximal):
                    end = passage.start + pos + 1
                    spans.append((*passage.document, end - lengths[pos], end))
            yield dict(
                zip(
                    [*POSITION_COLUMNS, "end"],
                    np.array(spans, np.int64).reshape(-1, 4).T,
                )
            )


def _remove_spans(batch: pa.RecordBatch) -> ColumnBatch:
    words = Words.split(batch["text"], WHITESPACE_TABLE)
    starts, ends = (field.to_numpy() for field in batch["spans"].flatten().flatten())
    row_ids = sizes_to_run_ids(
        pc.list_value_length(batch["spans"]).fill_null(0).to_numpy()
    )
    row_ids, starts, ends = merge_spans(row_ids, starts, ends)

    data, text_offsets = concat_bytes(batch["text"])
    lengths = np.diff(text_offsets)
    byte_starts = words.origins[words.bounds[row_ids] + starts]
    next_word_starts = words.origins.take(words.bounds[row_ids] + ends, mode="clip")
    removed_sizes = (
        np.where(ends < words.counts[row_ids], next_word_starts, lengths[row_ids])
        - byte_starts
    )
    remaining_bytes = np.delete(
        np.frombuffer(data, np.uint8),
        concat_ranges(text_offsets[row_ids] + byte_starts, removed_sizes),
    )
    np.subtract.at(lengths, row_ids, removed_sizes)
    return {
        "doc_id": batch["doc_id"],
        "text": binary_array(remaining_bytes, sizes_to_offsets(lengths)),
        "n_words": words.counts,
        "n_removed": np.bincount(row_ids, ends - starts, len(batch)).astype(np.int64),
    }
