"""Positional inverted index over a corpus, with phrase search.

The index is partitioned by document, as in search engines. Each row is a *segment* holding the
posting lists for about two megabytes of text. Posting lists stay bounded regardless of corpus size
or term frequency, and postings are never shuffled during indexing or search.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partkin.llm.arrays import (
    binary_array,
    bounded_slices,
    sizes_to_offsets,
    list_array,
    merge_spans,
    sizes_to_run_ids,
    concat_ranges,
)
from partkin.llm.documents import doc_id, text_bytes, text_digest
from partkin.llm.steps import save, save_with_metrics, session_settings
from partkin.llm.tasks import ColumnBatch, map_partitions, map_text_batches
from partkin.llm.words import PUNCTUATION_LOWERCASE_TABLE, Words
from partkin.sources.scratch import drop_materialized, union_materialized

SEGMENT_BYTES = 2 << 20
# Approximate amount of item text to broadcast and search for in one pass.
ITEM_BLOCK_BYTES = 4 << 20

_MAX_CHUNK_BYTES = 1 << 20
_CANDIDATE_BATCH_SIZE = 1 << 19
_POSITION_BITS = 32
_POSITION_SENTINEL = 1 << 62

# Posting lists are packed as binary; reading them as Spark arrays would take many times their size.
_PACKED_DTYPE = np.dtype("<i4")
_SEGMENT_SCHEMA = (
    "doc_ids array<long>, digests array<long>, doc_sizes array<int>, "
    "terms binary, term_sizes binary, list_sizes binary, positions binary"
)
_MATCH_SCHEMA = (
    "doc_id long, digest long, item_id string, start int, end int, exact boolean"
)

# Rows are large, so Parquet must check buffer sizes after every row and keep row groups small.
_PARQUET_OPTIONS = {
    "parquet.block.size": str(4 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}


def build_index(documents: DataFrame) -> DataFrame:
    """Index every word of every document and return the materialized segments.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
    ``positions`` concatenates the posting lists in ``terms`` order; each position is a word offset
    within the segment.
    """
    texts = documents.select(doc_id(), text_digest(), text_bytes())
    with session_settings(documents.sparkSession, _PARQUET_OPTIONS):
        return save(
            map_text_batches(texts, _build_segment, _SEGMENT_SCHEMA, SEGMENT_BYTES)
        )


def get_indexed_documents(index: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``digest`` and ``n_words`` for every indexed row."""
    rows = index.select(F.inline(F.arrays_zip("doc_ids", "digests", "doc_sizes")))
    return rows.toDF("doc_id", "digest", "n_words")


def search(index: DataFrame, items: DataFrame, window: int, slop: int) -> DataFrame:
    """Find occurrences of any ``window`` consecutive words of an item (``item_id``, ``text``).

    An item shorter than ``window`` is treated as a single window. A match is either ``exact`` or
    has the words in order with up to ``slop`` other words in between. Returns ``doc_id``,
    ``digest``, ``item_id`` as a string, the word range ``[start, end)`` and ``exact``. Overlapping
    matches with the same item and ``exact`` flag are merged.
    """
    if window < 1 or slop < 0:
        raise ValueError("need window >= 1 and slop >= 0")
    match_dfs = []
    for block in _iter_item_blocks(items, window):
        broadcast_block = index.sparkSession.sparkContext.broadcast(block)
        search_fn = partial(_search_segments, items=broadcast_block, slop=slop)
        match_dfs.append(save(map_partitions(index, search_fn, _MATCH_SCHEMA)))
        broadcast_block.destroy()
    return (
        union_materialized(match_dfs)
        if match_dfs
        else index.sparkSession.createDataFrame([], _MATCH_SCHEMA)
    )


def _build_segment(batch: pa.RecordBatch) -> ColumnBatch:
    words = Words.split(batch["text"], PUNCTUATION_LOWERCASE_TABLE)
    terms, term_ids = words.encoded()
    postings = np.sort(
        term_ids.astype(np.int64) << _POSITION_BITS | np.arange(len(term_ids))
    )
    list_columns = {
        "doc_ids": batch["doc_id"],
        "digests": batch["digest"],
        "doc_sizes": words.counts,
    }
    packed_columns = {
        "term_sizes": pc.binary_length(terms).to_numpy(),
        "list_sizes": np.bincount(term_ids),
        "positions": postings,
    }
    return {
        **{name: _single_list_array(values) for name, values in list_columns.items()},
        **{
            name: [values.astype(_PACKED_DTYPE).tobytes()]
            for name, values in packed_columns.items()
        },
        "terms": pc.binary_join(_single_list_array(terms.cast(pa.binary())), b""),
    }


def _single_list_array(values: np.ndarray | pa.Array) -> pa.ListArray:
    return list_array(values, np.array([0, len(values)]))


def _iter_item_blocks(items: DataFrame, window: int) -> Iterator[_ItemBlock]:
    """Hash-partition items into blocks, build them on executors, and collect one at a time."""
    row_bytes = F.octet_length("text") + F.zeroifnull(F.octet_length("item_id")) + 1
    rows = items.select(F.col("item_id").cast("string"), text_bytes()).distinct()
    rows, metrics = save_with_metrics(rows, bytes=F.sum(row_bytes))
    num_blocks = max(math.ceil(metrics["bytes"] / ITEM_BLOCK_BYTES), 1)
    block_col = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)).alias("block")
    partitioned = rows.select("*", block_col).repartition(num_blocks, "block")
    grouped = partitioned.groupBy("block").agg(
        F.collect_list(F.struct(*rows.columns)).alias("items")
    )
    build_fn = partial(_build_blocks, window=window)
    with session_settings(items.sparkSession, _PARQUET_OPTIONS):
        chunks_df = save(
            map_partitions(grouped, build_fn, "block long, start long, piece binary")
        )
    for block_id in range(num_blocks):
        if chunks := sorted(chunks_df.filter(F.col("block") == block_id).collect()):
            yield pickle.loads(b"".join(row.piece for row in chunks))
    drop_materialized(rows, chunks_df)


def _build_blocks(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[ColumnBatch]:
    """Build and serialize each ``_ItemBlock``, yielding it in chunks of bounded size."""
    for batch in batches:
        for block_id, items in zip(batch["block"].to_pylist(), batch["items"]):
            ids, texts = (column.to_pylist() for column in items.values.flatten())
            serialized = pickle.dumps(_ItemBlock.of(ids, texts, window))
            for start in range(0, len(serialized), _MAX_CHUNK_BYTES):
                chunk = serialized[start : start + _MAX_CHUNK_BYTES]
                yield {"block": [block_id], "start": [start], "piece": [chunk]}


@dataclass(frozen=True)
class _PhraseTable:
    """Distinct phrases (word windows) of one length, mapped to the items that contain them."""

    terms: np.ndarray
    rarest: np.ndarray
    """Each phrase's least frequent term across the items, used as a per-segment prefilter."""
    items: np.ndarray
    item_bounds: np.ndarray


@dataclass(frozen=True)
class _ItemBlock:
    ids: pa.Array
    vocabulary: pa.Array
    phrases: list[_PhraseTable]

    @classmethod
    def of(cls, ids: list[str], texts: list[bytes], window: int) -> _ItemBlock:
        words = Words.split(pa.array(texts, pa.binary()), PUNCTUATION_LOWERCASE_TABLE)
        vocabulary, term_ids = words.encoded()
        term_counts = np.bincount(term_ids)
        lengths = np.minimum(words.counts, window)
        phrase_tables = []
        for length in np.unique(lengths[lengths > 0]):
            rows, starts = words.windows(length)
            has_length = lengths[rows] == length
            windows = term_ids[starts[has_length, None] + np.arange(length)]
            terms, inverse = np.unique(windows, axis=0, return_inverse=True)
            phrase_idx, item_idx = np.divmod(
                np.unique(inverse.ravel() * len(ids) + rows[has_length]), len(ids)
            )
            rarest = terms[np.arange(len(terms)), term_counts[terms].argmin(axis=1)]
            phrase_tables.append(
                _PhraseTable(
                    terms, rarest, item_idx, sizes_to_offsets(np.bincount(phrase_idx))
                )
            )
        return cls(pa.array(ids, pa.string()), vocabulary, phrase_tables)


class _Postings:
    """The posting lists of one segment."""

    def __init__(self, sizes: np.ndarray, positions: np.ndarray) -> None:
        self.sizes = sizes
        self.bounds = sizes_to_offsets(sizes)
        self.positions = positions
        self._keys = np.concatenate(
            (
                [-_POSITION_SENTINEL],
                sizes_to_run_ids(sizes) << _POSITION_BITS | positions,
                [_POSITION_SENTINEL],
            )
        )

    def _first_from(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first posting at or after a position (far past the segment if none)."""
        base = terms << _POSITION_BITS
        return self._keys[np.searchsorted(self._keys[:-1], base + positions)] - base

    def _last_before(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        base = terms << _POSITION_BITS
        return self._keys[np.searchsorted(self._keys[1:], base + positions)] - base

    def find(self, phrases: np.ndarray, slop: int) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield matches as (row in ``phrases``, start, end) arrays, in batches of bounded size.

        Candidates come from each phrase's shortest posting list. They are intersected with the
        remaining lists, shortest first: a candidate is retained if the term occurs within ``slop``
        of the position implied by its offset in the phrase.
        """
        length = phrases.shape[1]
        rarity_order = np.argsort(self.sizes[phrases], axis=1)
        rarest = phrases[np.arange(len(phrases)), rarity_order[:, 0]]
        for chunk in bounded_slices(self.sizes[rarest], _CANDIDATE_BATCH_SIZE):
            sizes = self.sizes[rarest[chunk]]
            rows = sizes_to_run_ids(sizes) + chunk.start
            anchors = self.positions[
                concat_ranges(self.bounds[rarest[chunk]], sizes)
            ].astype(np.int64)
            for rank in range(1, length):
                offsets = rarity_order[rows, rank]
                expected = anchors + offsets - rarity_order[rows, 0]
                within_slop = (
                    self._first_from(phrases[rows, offsets], expected - slop)
                    <= expected + slop
                )
                rows = rows[within_slop]
                anchors = anchors[within_slop]
            starts, ends = self._tightest(phrases[rows], rarity_order[rows, 0], anchors)
            is_match = (starts >= 0) & (ends <= starts + length + slop)
            yield rows[is_match], starts[is_match], ends[is_match]

    def _tightest(
        self, phrases: np.ndarray, anchor_offsets: np.ndarray, anchors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the shortest span with each phrase's terms in order, one fixed at its anchor."""
        first = last = anchors
        for offset in range(phrases.shape[1]):
            last = np.where(
                offset > anchor_offsets,
                self._first_from(phrases[:, offset], last + 1),
                last,
            )
        for offset in reversed(range(phrases.shape[1])):
            first = np.where(
                offset < anchor_offsets,
                self._last_before(phrases[:, offset], first),
                first,
            )
        return first, last + 1


def _search_segments(
    batches: Iterator[pa.RecordBatch], items: Broadcast, slop: int
) -> Iterator[ColumnBatch]:
    for batch in batches:
        for row in range(len(batch)):
            segment = {name: batch[name][row] for name in batch.schema.names}
            yield from _search_segment(segment, items.value, slop)


def _search_segment(
    segment: dict[str, pa.Scalar], items: _ItemBlock, slop: int
) -> Iterator[ColumnBatch]:
    term_sizes, list_sizes, positions = (
        np.frombuffer(segment[name].as_py(), _PACKED_DTYPE)
        for name in ("term_sizes", "list_sizes", "positions")
    )
    postings = _Postings(list_sizes, positions)
    doc_offsets = sizes_to_offsets(segment["doc_sizes"].values.to_numpy())
    terms = binary_array(segment["terms"].as_py(), sizes_to_offsets(term_sizes))
    segment_term_ids = pc.index_in(items.vocabulary, terms)
    segment_term_ids = segment_term_ids.fill_null(-1).to_numpy().astype(np.int64)
    key_shape = len(doc_offsets), len(items.ids), 2
    merged_spans = (np.empty(0, np.int64),) * 3
    for phrases in items.phrases:
        candidates = np.flatnonzero(segment_term_ids[phrases.rarest] >= 0)
        candidates = candidates[
            (segment_term_ids[phrases.terms[candidates]] >= 0).all(axis=1)
        ]
        for rows, starts, ends in postings.find(
            segment_term_ids[phrases.terms[candidates]], slop
        ):
            doc_idx = np.searchsorted(doc_offsets, starts, "right") - 1
            is_exact = ends - starts == phrases.terms.shape[1]
            item_starts = phrases.item_bounds[candidates[rows]]
            within_doc = ends <= doc_offsets[doc_idx + 1]
            item_counts = np.where(
                within_doc, phrases.item_bounds[candidates[rows] + 1] - item_starts, 0
            )
            for chunk in bounded_slices(item_counts, _CANDIDATE_BATCH_SIZE):
                match_idx = sizes_to_run_ids(item_counts[chunk]) + chunk.start
                item_idx = phrases.items[
                    concat_ranges(item_starts[chunk], item_counts[chunk])
                ]
                group_keys = np.ravel_multi_index(
                    (doc_idx[match_idx], item_idx, is_exact[match_idx]), key_shape
                )
                merged_spans = merge_spans(
                    *map(
                        np.append,
                        merged_spans,
                        (group_keys, starts[match_idx], ends[match_idx]),
                    )
                )
    group_keys, starts, ends = merged_spans
    if len(group_keys):
        doc_idx, item_idx, is_exact = np.unravel_index(group_keys, key_shape)
        yield {
            "doc_id": segment["doc_ids"].values.take(doc_idx),
            "digest": segment["digests"].values.take(doc_idx),
            "item_id": items.ids.take(item_idx),
            "start": starts - doc_offsets[doc_idx],
            "end": ends - doc_offsets[doc_idx],
            "exact": is_exact.astype(bool),
        }
