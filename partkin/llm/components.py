"""Connected components of a graph with integer nodes, used to group near-duplicates."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partkin.llm.arrays import hash_longs
from partkin.llm.steps import save, save_with_metrics
from partkin.llm.tasks import ColumnBatch, map_partitions
from partkin.operators.joins import add_lookup_column, skew_join
from partkin.sources.scratch import drop_materialized

# Maximum edges a task holds in memory at once. Affects the number of iterations, not the result.
LINKS_PER_BLOCK = 1_000_000


def assign_component_ids(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Add each ``node``'s connected component to ``nodes``, given the edges (``a``, ``b``) in ``links``.

    ``cluster`` is the component's representative node, and ``component_id`` its minimum ``least_id``.

    Uses iterative graph contraction: every node merges into the lowest-hash node reachable within
    any single block of edges. Even a long chain shrinks by a constant factor per iteration, and the
    edges of a high-degree node are never collected into one task.
    """
    leader_mappings = []
    links, metrics = save_with_metrics(links.select("a", "b"), links=F.count("*"))
    while metrics["links"] or not leader_mappings:
        blocks = links.coalesce(metrics["links"] // LINKS_PER_BLOCK + 1)
        propose = partial(
            _propose_leaders, seed=len(leader_mappings), block=LINKS_PER_BLOCK
        )
        proposals = map_partitions(blocks, propose, "node long, leader long, rank long")
        leaders = save(
            proposals.groupBy("node").agg(F.min_by("leader", "rank").alias("cluster"))
        )
        leader_mappings.append(leaders)
        relabeled = add_lookup_column(
            add_lookup_column(links, leaders, "a", "new_a"), leaders, "b", "new_b"
        )
        endpoints = F.least("new_a", "new_b").alias("a"), F.greatest(
            "new_a", "new_b"
        ).alias("b")
        remaining = (
            relabeled.select(*endpoints).filter(F.col("a") != F.col("b")).distinct()
        )
        previous_links, (links, metrics) = links, save_with_metrics(
            remaining, links=F.count("*")
        )
        drop_materialized(previous_links)

    clusters = leader_mappings[-1]
    for mapping in [
        *reversed(leader_mappings[:-1]),
        nodes.withColumn("cluster", F.col("node")),
    ]:
        resolved = add_lookup_column(mapping, clusters, "cluster", "final", "left")
        clusters = resolved.withColumn("cluster", F.coalesce("final", "cluster")).drop(
            "final"
        )
    component_ids = clusters.groupBy("cluster").agg(
        F.min("least_id").alias("component_id")
    )
    result = save(skew_join(clusters, component_ids, "cluster"))
    drop_materialized(links, *leader_mappings)
    return result


def _propose_leaders(
    batches: Iterator[pa.RecordBatch], seed: int, block: int
) -> Iterator[ColumnBatch]:
    for links in _rebatch(batches, block):
        nodes, endpoints = np.unique(
            np.append(links["a"], links["b"]), return_inverse=True
        )
        ranks = hash_longs(nodes, seed)
        rank_order = np.argsort(ranks)
        a, b = np.argsort(rank_order)[endpoints].reshape(2, -1)
        leaders = rank_order[_local_connected_components(a, b, len(nodes))]
        yield {
            "node": nodes[rank_order],
            "leader": nodes[leaders],
            "rank": ranks[leaders],
        }


def _rebatch(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    buffered = []
    for batch in batches:
        table = pa.Table.from_batches([*buffered, batch])
        while len(table) > size:
            yield table[:size]
            table = table[size:]
        buffered = table.to_batches()
    if buffered:
        yield pa.Table.from_batches(buffered)


def _local_connected_components(
    a: np.ndarray, b: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Return the smallest node in the component of each node in ``range(num_nodes)``."""
    roots = np.arange(num_nodes)
    while len(a):
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        unmerged = roots[a] != roots[b]
        a, b = roots[a[unmerged]], roots[b[unmerged]]
    return roots
