"""Vectorized word tokenization of a batch of texts into flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

from partkin.llm.arrays import (
    HASH_SEED,
    binary_array,
    sizes_to_offsets,
    hash_spans,
    concat_bytes,
    sizes_to_run_ids,
    concat_ranges,
)

_SPACE = ord(" ")

# Byte translation tables for tokenization: any byte mapped to a space is a word delimiter.
WHITESPACE_TABLE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
WHITESPACE_LOWERCASE_TABLE = WHITESPACE_TABLE.lower()
PUNCTUATION_LOWERCASE_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else _SPACE for byte in range(256)
).lower()


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts, with words indexed consecutively across the whole batch."""

    data: bytes
    """The concatenated words, each followed by one space."""
    offsets: np.ndarray
    """Start offset of each word in ``data``, followed by the length of ``data``."""
    bounds: np.ndarray
    """Index of each text's first word, followed by the total word count."""
    origins: np.ndarray
    """Byte offset of each word within its source text."""

    @classmethod
    def split(cls, texts: pa.Array, translation_table: bytes) -> Words:
        """Split ``texts`` into words; a null text yields no words."""
        translated, starts, ends, text_bounds = find_word_spans(
            texts, translation_table
        )
        bounds = np.searchsorted(starts, text_bounds)
        origins = starts - np.repeat(text_bounds[:-1], np.diff(bounds))
        raw = np.frombuffer(translated, np.uint8)
        keep_mask = raw != _SPACE
        keep_mask[ends] = True
        return cls(
            raw[keep_mask].tobytes(),
            sizes_to_offsets(ends - starts + 1),
            bounds,
            origins,
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.bounds)

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of each ``length``-word window in a text."""
        window_counts = np.maximum(self.counts - length + 1, 0)
        return sizes_to_run_ids(window_counts), concat_ranges(
            self.bounds[:-1], window_counts
        )

    def phrases(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """Return the words of each non-empty span ``[start, end)``, joined by single spaces."""
        data = self.data
        spans = zip(self.offsets[starts].tolist(), (self.offsets[ends] - 1).tolist())
        return [data[start:end] for start, end in spans]

    def encoded(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the distinct words and each word's index."""
        encoded = binary_array(self.data, self.offsets).dictionary_encode()
        return pc.binary_slice(encoded.dictionary, 0, -1), encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return the 64-bit hash of each word."""
        return hash_spans(self.data, self.offsets[:-1], np.diff(self.offsets) - 1)


def find_word_spans(
    texts: pa.Array, translation_table: bytes
) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated, translated texts, word start and end offsets, and text offsets."""
    concatenated, text_bounds = concat_bytes(texts, ending=b" ")
    translated = concatenated.translate(translation_table)
    word_boundaries = np.flatnonzero(
        np.diff(np.frombuffer(translated, np.uint8) != _SPACE, prepend=False)
    )
    return translated, word_boundaries[::2], word_boundaries[1::2], text_bounds


def hash_strings(values: list[bytes] | np.ndarray) -> np.ndarray:
    """Hash each byte string, matching the output of Spark's ``xxhash64``."""
    hashes = [xxh64_intdigest(value, HASH_SEED) for value in values]
    return np.array(hashes, np.uint64).view(np.int64)


# Sentinel tokens. Each contains a space, so it can never equal a real word.
START, END, UNKNOWN = hash_strings([b" start", b" end", b" unknown"]).tolist()
