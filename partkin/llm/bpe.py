"""Byte-level BPE encoding and decoding with a given rank table. Neither requires a shuffle."""

from __future__ import annotations

import base64
from array import array
from collections.abc import Callable, Iterator
from functools import cached_property, lru_cache
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partkin.llm.arrays import (
    binary_array,
    bounded_slices,
    sizes_to_offsets,
    concat_bytes,
    list_array,
    concat_ranges,
)
from partkin.llm.pretokenize import find_piece_offsets
from partkin.llm.tasks import SLICE_BYTES, ColumnBatch, make_struct_udf

# The vocabulary is broadcast, so reject files far larger than any real rank table.
MAX_RANK_FILE_BYTES = 64 << 20

# Limits of the per-worker LRU cache of tokenized pieces: number of entries and piece length.
MAX_CACHED_PIECES = 1 << 18
MAX_CACHED_PIECE_BYTES = 64


class Vocabulary:
    """Maps tokens to ranks. A token's rank is both its id and its merge priority."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for every single byte"
            )
        self.ranks = ranks

    @classmethod
    def load(cls, path: str | Path) -> Vocabulary:
        """Load a ``.tiktoken`` file, where each line holds a base64-encoded token and its rank."""
        if Path(path).stat().st_size > MAX_RANK_FILE_BYTES:
            raise ValueError(f"{path} is too large for a table of ranks")
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def __reduce__(self) -> tuple:
        return type(self), (self.ranks,)

    def _merge(self, piece: bytes) -> bytes:
        """Return a piece's packed ids by repeatedly merging the leftmost lowest-ranked pair."""
        get_rank, size = self.ranks.get, len(piece)
        if piece in self.ranks:
            return array("i", [self.ranks[piece]]).tobytes()
        # Tokens are indexed by start offset; ``ends`` is 0 for one merged into its predecessor.
        ends = [*range(1, size + 1), 0]
        prev_starts = list(range(-1, size))
        heap = [
            (rank, start, start + 2)
            for start in range(size - 1)
            if (rank := get_rank(piece[start : start + 2])) is not None
        ]
        heapify(heap)
        while heap:
            _, start, end = heappop(heap)
            middle = ends[start]
            if not middle or ends[middle] != end:
                continue
            ends[start], ends[middle], prev_starts[end] = end, 0, start
            if (
                start
                and (rank := get_rank(piece[prev_starts[start] : end])) is not None
            ):
                heappush(heap, (rank, prev_starts[start], end))
            if end < size and (rank := get_rank(piece[start : ends[end]])) is not None:
                heappush(heap, (rank, start, ends[end]))
        ids = [get_rank(piece[start:end]) for start, end in enumerate(ends) if end]
        return array("i", ids).tobytes()

    @cached_property
    def _cached_merge(self) -> Callable[[bytes], bytes]:
        return lru_cache(MAX_CACHED_PIECES)(self._merge)

    @cached_property
    def _spellings(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The decoding table: concatenated token bytes, and each id's offset and size in them."""
        tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            tokens[rank] = token
        sizes = np.array([len(token) for token in tokens])
        return np.frombuffer(b"".join(tokens), np.uint8), sizes_to_offsets(sizes), sizes

    def encode(self, texts: pa.Array) -> tuple[pa.ListArray, pa.ListArray]:
        """Return each text's token ids and the byte offset of each token within the text."""
        data, text_offsets = concat_bytes(texts)
        pieces = binary_array(
            data, find_piece_offsets(data, text_offsets)
        ).dictionary_encode()
        cached_merge = self._cached_merge
        merged = [
            (
                cached_merge(piece)
                if len(piece) <= MAX_CACHED_PIECE_BYTES
                else self._merge(piece)
            )
            for piece in pieces.dictionary.to_numpy(zero_copy_only=False)
        ]
        piece_token_ids = np.frombuffer(b"".join(merged), np.intc)
        sizes = (
            np.fromiter(map(len, merged), np.int64, len(merged))
            // piece_token_ids.itemsize
        )
        piece_indices = pieces.indices.to_numpy()
        ids = piece_token_ids[
            concat_ranges(sizes_to_offsets(sizes)[piece_indices], sizes[piece_indices])
        ]

        byte_offsets = sizes_to_offsets(self._spellings[2][ids])
        list_offsets = np.searchsorted(byte_offsets, text_offsets)
        starts = byte_offsets[:-1] - np.repeat(text_offsets[:-1], np.diff(list_offsets))
        return list_array(ids, list_offsets), list_array(
            starts.astype(np.int32), list_offsets
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes."""
        token_bytes, starts, sizes = self._spellings
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        lengths = np.where(
            (ids >= 0) & (ids < len(sizes)), sizes.take(ids, mode="clip"), 0
        )
        data = token_bytes[concat_ranges(starts.take(ids, mode="clip"), lengths)]
        return binary_array(
            data, sizes_to_offsets(lengths)[sizes_to_offsets(_list_sizes(id_lists))]
        )


def encode(
    documents: DataFrame, vocabulary: Vocabulary, round_trip: bool = False
) -> DataFrame:
    """Tokenize ``text``, adding ``token_ids`` and their byte offsets as ``token_starts``.

    With ``round_trip``, the ids are also decoded into ``decoded`` in the same pass. There are no
    special tokens. Each row is encoded independently, including duplicates and regardless of its
    other columns; existing columns with the output names are overwritten. Null or empty text yields
    no tokens, and long texts are not truncated. Invalid UTF-8 bytes become replacement characters.
    """
    broadcast_vocab = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def encode_batch(texts: pa.Array) -> ColumnBatch:
        ids, starts = broadcast_vocab.value.encode(texts)
        decoded = broadcast_vocab.value.decode(ids) if round_trip else None
        return {"token_ids": ids, "token_starts": starts, "decoded": decoded}

    output_types = {"token_ids": "array<int>", "token_starts": "array<int>"}
    if round_trip:
        output_types["decoded"] = "binary"
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in output_types.items()
    )
    text = F.make_valid_utf8(F.col("text").cast("string"))
    encoded = make_struct_udf(documents.sparkSession, encode_batch, schema)(text)
    return documents.withColumns({name: encoded[name] for name in output_types})


def decode(
    df: DataFrame, vocabulary: Vocabulary, ids: Column | str = "token_ids"
) -> DataFrame:
    """Decode ``ids`` into a binary ``decoded`` column. Null and unknown ids are skipped."""
    broadcast_vocab = df.sparkSession.sparkContext.broadcast(vocabulary)
    decode_udf = make_struct_udf(
        df.sparkSession,
        lambda id_lists: {"decoded": broadcast_vocab.value.decode(id_lists)},
        "decoded binary",
        _id_slices,
    )
    return df.withColumn("decoded", decode_udf(ids)["decoded"])


def tokens_between(start: Column, end: Column) -> Column:
    """Return the ids of tokens starting in byte range ``[start, end)``, for partial decoding."""
    starts = F.col("token_starts")
    return F.filter("token_ids", lambda _, i: (starts[i] >= start) & (starts[i] < end))


def _list_sizes(lists: pa.ListArray) -> np.ndarray:
    return pc.list_value_length(lists).fill_null(0).to_numpy()


def _id_slices(id_lists: pa.ListArray) -> Iterator[slice]:
    return bounded_slices(_list_sizes(id_lists), SLICE_BYTES // 4)
