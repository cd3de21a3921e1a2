"""Weighted PageRank."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partkin.operators.joins import skew_join
from partkin.operators.pairs import drop_self_pairs
from partkin.plans.keyed import to_valid_key_pairs
from partkin.schemas import PAIR_COLUMNS
from partkin.sources.scratch import (
    drop_materialized,
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

# A part's outgoing links are salted into shards of about this size.
LINKS_PER_SHARD = 50_000
LINKS_PER_TASK = 2_000_000


def build_weighted_arcs(links: DataFrame) -> DataFrame:
    """Return distinct arcs without self-loops, each with its maximum positive ``weight``."""
    positive_links = drop_self_pairs(
        to_valid_key_pairs(links.filter(F.col("weight") > 0))
    )
    return positive_links.groupBy(*PAIR_COLUMNS).agg(F.max("weight").alias("weight"))


def pagerank(
    arcs: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    links_per_shard: int = LINKS_PER_SHARD,
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``part_key``.

    The score of a dangling node (a part without outgoing links) is redistributed uniformly.
    The links are materialized, partitioned once and cached, so each iteration shuffles only scores.
    To limit skew, a hub's links are salted into shards and its score is replicated to each shard.
    """
    arcs = materialize(arcs)
    outgoing = arcs.select(F.col("part1").alias("part_key"), "weight")
    endpoints = outgoing.unionByName(
        arcs.select(F.col("part2").alias("part_key")), True
    )
    parts, part_count = materialize_with_count(
        endpoints.groupBy("part_key").agg(
            F.sum("weight").alias("total_weight"),
            (F.floor(F.count("weight") / links_per_shard) + 1).alias("shards"),
            F.lit(0.0).alias("received"),
        )
    )
    if not part_count:
        return parts.select("part_key", F.col("received").alias("score"))

    transitions = _build_transitions(arcs, parts)
    try:
        # Scores sum to 1, so any mass not propagated along a link is redistributed uniformly.
        score = F.lit(1 / part_count)
        for _ in range(iterations):
            previous_parts = parts
            parts, metrics = materialize_with_metrics(
                _propagate_scores(parts.withColumn("score", score), transitions),
                received=F.sum("received"),
            )
            drop_materialized(previous_parts)
            score = (
                damping * F.col("received")
                + (1 - damping * metrics["received"]) / part_count
            )
    finally:
        transitions.unpersist()
    return parts.select("part_key", score.alias("score"))


def _build_transitions(arcs: DataFrame, parts: DataFrame) -> DataFrame:
    """Build and cache the transition probability (``share``) from each part to each ``target``.

    The result is partitioned by part and shard. Each part also gets a zero-weight self-loop, which
    keeps the part and its shard count in every iteration's result without another join.
    """
    links = skew_join(
        arcs.withColumnRenamed("part1", "part_key"), parts, "part_key"
    ).select(
        "part_key",
        F.pmod(F.xxhash64("part2"), "shards").alias("shard"),
        F.col("part2").alias("target"),
        (F.col("weight") / F.col("total_weight")).alias("share"),
        F.lit(1).alias("target_shards"),
    )
    self_loops = parts.select("part_key", F.lit(0), "part_key", F.lit(0.0), "shards")
    transitions, row_count = materialize_with_count(links.union(self_loops))
    parallelism = arcs.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        min(parallelism, math.ceil(row_count / LINKS_PER_SHARD)),
        math.ceil(row_count / LINKS_PER_TASK),
    )
    partitioned = transitions.repartition(num_partitions, "part_key", "shard")
    transitions = partitioned.sortWithinPartitions("part_key", "shard").persist()
    transitions.count()
    return transitions


def _propagate_scores(parts: DataFrame, transitions: DataFrame) -> DataFrame:
    shard = F.explode(F.sequence(F.lit(0), F.col("shards") - 1)).alias("shard")
    return (
        transitions.join(
            parts.select("part_key", shard, "score"), ["part_key", "shard"]
        )
        .groupBy(F.col("target").alias("part_key"))
        .agg(
            F.sum(F.col("share") * F.col("score")).alias("received"),
            F.max("target_shards").alias("shards"),
        )
    )
