"""Graph embeddings for parts, in which related parts have high cosine similarity."""

from __future__ import annotations

import math
import struct
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from partkin.graph.blocks import partition_graph
from partkin.sources.workers import prepare_workers

_NUMERIC_FIELDS = ("seed", "degree", "home", "near", "far")
_BLOCK_SCHEMA = "block int, keys array<string>, " + ", ".join(
    f"{n} binary" for n in _NUMERIC_FIELDS
)


class _BlockMessage(NamedTuple):
    """One iteration's message from block ``sender`` to another, for the edges between the two.

    A ghost node is a block's local copy of a part owned by another block. ``sums`` holds partial
    sums for the receiver's parts that are ghost nodes in the sender, and ``vectors`` holds the
    vectors of the sender's parts that are ghost nodes in the receiver. Both are ordered by key;
    ``keys`` is sent only in the first iteration.
    """

    iteration: int
    sender: int
    keys: list[str] | None
    sums: np.ndarray
    vectors: np.ndarray


def compute_part_embeddings(
    edges: DataFrame, dimensions: int = 32, iterations: int = 4
) -> DataFrame:
    """Return ``part_key`` and a unit-length ``embedding`` for every part with an edge.

    Uses fast random projection (Chen et al., 2019): each part starts with a random vector, which
    each iteration replaces with the normalized sum over its neighbourhood. Contributions are
    divided by the square root of the sender's degree, so hubs do not pull all parts together.

    The model is fully distributed. The graph is partitioned into blocks of related parts, and each
    iteration shuffles only the messages between blocks. A block recomputes its vectors by replaying
    the messages it has received, which for a few iterations is cheaper than persisting them.
    """
    prepare_workers(edges.sparkSession)
    parts, block_edges, num_blocks = partition_graph(edges)
    parts = parts.withColumn("seed", F.hash("part_key")).groupBy("block")
    block_edges = block_edges.withColumn("other_seed", F.hash("other")).groupBy("block")
    packed_blocks = parts.cogroup(block_edges).applyInPandas(_pack_block, _BLOCK_SCHEMA)
    # A union of co-partitioned RDDs keeps the partitioner, so blocks and messages are shuffled once.
    state_rdd = packed_blocks.rdd.keyBy(lambda row: row.block).partitionBy(num_blocks)
    for iteration in range(iterations):
        messages = state_rdd.mapPartitions(
            partial(_emit_messages, dimensions, iteration)
        )
        state_rdd = state_rdd.union(messages.partitionBy(num_blocks))
    results = state_rdd.mapPartitions(partial(_emit_embeddings, dimensions, iterations))
    results = edges.sparkSession.createDataFrame(
        results, "keys array<string>, vectors binary"
    )
    return results.mapInArrow(
        _unpack_embeddings, "part_key string, embedding array<double>"
    )


def _pack_block(parts: pd.DataFrame, edges: pd.DataFrame) -> pd.DataFrame:
    """Serialize a block into one row: its local parts, then its ghost nodes, and its edges."""
    block_id = parts["block"].iloc[0]
    ghost_nodes = edges[edges["other_block"] != block_id].drop_duplicates("other")
    ghost_nodes = ghost_nodes[["other", "other_degree", "other_block", "other_seed"]]
    ghost_nodes = ghost_nodes.set_axis(parts.columns, axis=1)
    nodes = pd.concat(
        [pdf.sort_values("part_key") for pdf in (parts, ghost_nodes) if len(pdf)]
    )
    keys = pd.Index(nodes["part_key"])
    endpoints = keys.get_indexer(edges["part_key"]), keys.get_indexer(edges["other"])
    numeric_fields = nodes["seed"], nodes["degree"], nodes["block"], *endpoints
    row = [
        block_id,
        list(keys),
        *[np.asarray(values, np.int32).tobytes() for values in numeric_fields],
    ]
    return pd.DataFrame([row], columns=["block", "keys", *_NUMERIC_FIELDS])


class _Block:
    """A graph block whose ``vectors`` are rebuilt by replaying ``iterations`` rounds of messages."""

    def __init__(
        self, row: Row, messages: list[_BlockMessage], dimensions: int, iterations: int
    ):
        numeric_fields = [
            np.frombuffer(row[name], np.int32) for name in _NUMERIC_FIELDS
        ]
        seeds, degrees, owner_blocks, self.near, self.far = numeric_fields
        self.keys = pd.Index(row["keys"])
        self.own = np.count_nonzero(owner_blocks == row.block)
        self.number = row.block
        self.root = np.sqrt(degrees)[:, None]
        self.guests = pd.Series(owner_blocks).groupby(owner_blocks).indices
        del self.guests[row.block]
        messages = sorted(messages, key=lambda message: message.sender)
        self.abroad = {
            message.sender: self.keys.get_indexer(message.keys)
            for message in messages
            if message.keys
        }
        self.vectors = _random_initial_vectors(seeds, dimensions)
        for iteration in range(iterations):
            self._advance(
                [message for message in messages if message.iteration == iteration]
            )

    def _sums(self, senders: np.ndarray, receivers: np.ndarray) -> np.ndarray:
        components = np.ascontiguousarray((self.vectors / self.root).T)
        sums = [
            np.bincount(receivers, component[senders], len(self.keys))
            for component in components
        ]
        return np.stack(sums, axis=1, dtype=np.float64)

    def _advance(self, messages: list[_BlockMessage]) -> None:
        for message in messages:
            if len(message.vectors):
                self.vectors[self.guests[message.sender]] = message.vectors
        local_idx = np.arange(self.own)
        sums = self._sums(
            np.r_[local_idx, self.near, self.far], np.r_[local_idx, self.far, self.near]
        )[local_idx]
        for message in messages:
            if len(message.sums):
                sums[self.abroad[message.sender]] += message.sums
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        fallback_vectors = np.full_like(sums, 1 / math.sqrt(sums.shape[1]))
        self.vectors[local_idx] = np.divide(
            sums, norms, out=fallback_vectors, where=norms > 0
        )

    def letters(self, iteration: int) -> Iterator[tuple[int, _BlockMessage]]:
        sums = self._sums(self.near, self.far)
        for block_id in self.guests.keys() | self.abroad.keys():
            ghost_idx = self.guests.get(block_id, [])
            replicated_idx = self.abroad.get(block_id, [])
            keys = None if iteration else list(self.keys[ghost_idx])
            message = _BlockMessage(
                iteration,
                self.number,
                keys,
                sums[ghost_idx],
                self.vectors[replicated_idx],
            )
            yield int(block_id), message


def _load_blocks(
    known: Iterable[tuple], dimensions: int, iterations: int
) -> list[_Block]:
    """Return the partition's single block, or an empty list if it was assigned no parts."""
    items = [item for _, item in known]
    messages = [item for item in items if isinstance(item, _BlockMessage)]
    return [
        _Block(row, messages, dimensions, iterations)
        for row in items
        if isinstance(row, Row)
    ]


def _emit_messages(
    dimensions: int, iteration: int, known: Iterable[tuple]
) -> Iterator[tuple]:
    for block in _load_blocks(known, dimensions, iteration):
        yield from block.letters(iteration)


def _emit_embeddings(
    dimensions: int, iterations: int, known: Iterable[tuple]
) -> Iterator[tuple]:
    for block in _load_blocks(known, dimensions, iterations):
        yield list(block.keys[: block.own]), block.vectors[: block.own].tobytes()


def _unpack_embeddings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for keys, vectors in zip(batch["keys"], batch["vectors"]):
            values = np.frombuffer(vectors.as_py())
            offsets = np.arange(
                0, len(values) + 1, len(values) // len(keys), dtype=np.int32
            )
            embeddings = pa.ListArray.from_arrays(offsets, values)
            yield pa.record_batch({"part_key": keys.values, "embedding": embeddings})


def _random_initial_vectors(seeds: np.ndarray, dimensions: int) -> np.ndarray:
    """Generate vectors in [-1, 1) from the Murmur3 hash of each axis name, seeded by the key hash."""

    def rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
        return values << bits | values >> (32 - bits)

    components = []
    for axis in range(dimensions):
        axis_name = f"x{axis}".encode()
        state = seeds.view(np.uint32)
        words = np.array(
            struct.unpack(f"<{len(axis_name) // 4}I{len(axis_name) % 4}B", axis_name),
            np.uint32,
        )
        for word in rotate_left(words * 0xCC9E2D51, 15) * 0x1B873593:
            state = rotate_left(state ^ word, 13) * 5 + 0xE6546B64
        state = state ^ len(axis_name)
        for shift, multiplier in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
            state = (state ^ state >> shift) * multiplier
        components.append(state.view(np.int32) / 2.0**31)
    return np.stack(components, axis=1)
