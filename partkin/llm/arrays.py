"""NumPy and Arrow array helpers used inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from xxhash import xxh64_intdigest

# The seed used by Spark's xxhash64, and the five XXH64 primes.
HASH_SEED = 42
_P1 = np.uint64(0x9E3779B185EBCA87)
_P2 = np.uint64(0xC2B2AE3D27D4EB4F)
_P3 = np.uint64(0x165667B19E3779F9)
_P4 = np.uint64(0x85EBCA77C2B2AE63)
_P5 = np.uint64(0x27D4EB2F165667C5)
# XXH64 uses a different code path for inputs of at least this many bytes.
_STRIPE_BYTES = 32

_PAGE_BYTES = 4096
_MAX_PROBES = 3


def hash_longs(values: np.ndarray, seeds: np.ndarray | int = HASH_SEED) -> np.ndarray:
    """Hash each value with XXH64. ``hash_longs(b, hash_longs(a))`` is Spark's ``xxhash64(a, b)``."""
    state = np.atleast_1d(np.asarray(seeds, np.int64)).view(np.uint64) + (
        _P5 + np.uint64(8)
    )
    return _avalanche(
        _mix_long(state, values.astype(np.int64, copy=False).view(np.uint64))
    )


def hash_spans(data: bytes, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute Spark's ``xxhash64`` of each span of ``data``, vectorizing short spans by size."""
    uint8_view, uint32_view, uint64_view = (
        np.ndarray(max(len(data) - width + 1, 0), f"<u{width}", data, strides=1)
        for width in (1, 4, 8)
    )
    size_buckets = np.minimum(sizes, _STRIPE_BYTES).astype(np.uint8)
    bucket_ends = np.cumsum(np.bincount(size_buckets, minlength=_STRIPE_BYTES + 1))
    *short_buckets, long_indices = np.split(
        np.argsort(size_buckets, kind="stable"), bucket_ends[:-1]
    )
    hashes = np.empty(len(starts), np.int64)
    for size, indices in enumerate(short_buckets):
        if not len(indices):
            continue
        span_starts = starts[indices]
        state = np.full(len(indices), _P5 + np.uint64(HASH_SEED + size))
        for offset in range(0, size - 7, 8):
            state = _mix_long(state, uint64_view[offset:][span_starts])
        if size % 8 >= 4:
            state ^= uint32_view[size - size % 8 :][span_starts].astype(np.uint64) * _P1
            state = _rotate_and_multiply(state, 23, _P2) + _P3
        for offset in range(size - size % 4, size):
            state ^= uint8_view[offset:][span_starts].astype(np.uint64) * _P5
            state = _rotate_and_multiply(state, 11, _P1)
        hashes[indices] = _avalanche(state)
    long_spans = zip(starts[long_indices].tolist(), sizes[long_indices].tolist())
    digests = [
        xxh64_intdigest(data[start : start + size], HASH_SEED)
        for start, size in long_spans
    ]
    hashes[long_indices] = np.array(digests, np.uint64).view(np.int64)
    return hashes


def _rotate_and_multiply(state: np.ndarray, bits: int, factor: np.uint64) -> np.ndarray:
    """Rotate left and multiply, in place."""
    high_bits = state >> (64 - bits)
    state <<= bits
    state |= high_bits
    state *= factor
    return state


def _mix_long(state: np.ndarray, lanes: np.ndarray) -> np.ndarray:
    return (
        _rotate_and_multiply(
            _rotate_and_multiply(lanes * _P2, 31, _P1) ^ state, 27, _P1
        )
        + _P4
    )


def _avalanche(state: np.ndarray) -> np.ndarray:
    for bits, factor in ((33, _P2), (29, _P3)):
        state ^= state >> bits
        state *= factor
    state ^= state >> 32
    return state.view(np.int64)


class HashIndex:
    """Lookup index over an ascending array of hashes, bucketed by their leading bits."""

    def __init__(self, keys: np.ndarray) -> None:
        bits = max(len(keys).bit_length(), 1)
        self._keys = keys
        self._shift = 64 - bits
        self._middle = 1 << (bits - 1)
        starts = np.zeros((1 << bits) + 1, np.min_scalar_type(len(keys)))
        np.add.at(starts[1:], self._slots(keys), starts.dtype.type(1))
        self._starts = np.cumsum(starts, dtype=starts.dtype, out=starts)

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> self._shift) + self._middle

    def places(self, hashes: np.ndarray) -> np.ndarray:
        """Return the index of each hash in the keys, or -1 if it is not found."""
        if not len(self._keys):
            return np.full(len(hashes), -1)
        indices = self._starts.take(self._slots(hashes)).astype(np.intp)
        pending = np.flatnonzero(self._keys.take(indices, mode="clip") != hashes)
        for probe in range(_MAX_PROBES + 1):
            targets = hashes[pending]
            probe_indices = (
                indices[pending] + 1
                if probe < _MAX_PROBES
                else self._keys.searchsorted(targets)
            )
            probed_keys = self._keys.take(probe_indices, mode="clip")
            indices[pending] = np.where(probed_keys > targets, -1, probe_indices)
            pending = pending[probed_keys < targets]
        indices[pending] = -1
        return indices


def page_aligned_copy(values: np.ndarray) -> np.ndarray:
    """Return a page-aligned copy, so that its rows span as few cache lines as possible."""
    buffer = np.empty(values.nbytes + _PAGE_BYTES, np.uint8)
    start = -buffer.ctypes.data % _PAGE_BYTES
    # Look up the dtype by name, since np.add.at is several times slower with an unpickled dtype.
    aligned = (
        buffer[start : start + values.nbytes]
        .view(values.dtype.name)
        .reshape(values.shape)
    )
    aligned[...] = values
    return aligned


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each run, plus the end of the last: (2, 3) -> (0, 2, 5)."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def sizes_to_run_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the run index of each element: (2, 3) -> (0, 0, 1, 1, 1)."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate integer ranges given by starts and sizes: (7, 1), (2, 3) -> (7, 8, 1, 2, 3)."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``limit``, or with a single element."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def merge_spans(
    groups: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent ``[start, end)`` spans per group. The result is sorted."""
    if not len(groups):
        return groups, starts, ends
    order = np.lexsort((starts, groups))
    groups = groups[order]
    starts = starts[order]
    ends = ends[order]
    shift = sizes_to_offsets(groups[1:] != groups[:-1]) * (int(ends.max()) + 1)
    running_max_end = np.maximum.accumulate(ends + shift)
    first_indices = np.flatnonzero(
        np.append(True, (starts + shift)[1:] > running_max_end[:-1])
    )
    return (
        groups[first_indices],
        starts[first_indices],
        np.maximum.reduceat(ends, first_indices),
    )


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by splitting ``data`` at ``offsets``, without copying it."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def concat_bytes(texts: pa.Array, ending: bytes = b"") -> tuple[bytes, np.ndarray]:
    """Concatenate the texts, each followed by ``ending``, and return the bytes and offsets."""
    values = [
        (text or b"") + ending for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    return b"".join(values), sizes_to_offsets(
        np.fromiter(map(len, values), np.int64, len(values))
    )
