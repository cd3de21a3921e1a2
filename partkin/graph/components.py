"""Connected components and the transitive equivalence classes derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partkin.functions.text import evaluate_once
from partkin.operators.joins import add_lookup_column, disable_broadcast, skew_join
from partkin.operators.pairs import symmetrize_pairs, to_undirected_pairs
from partkin.plans.keyed import normalize_pair_keys
from partkin.schemas import PAIR_COLUMNS
from partkin.sources.scratch import (
    drop_materialized,
    materialize,
    materialize_with_count,
)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``part_key`` and ``component`` (a representative key) for each part with an edge.

    Randomized contraction (Bögeholz et al., "In-database Connected Component Analysis", 2020):
    each part merges into the node with the minimum hash among itself and its neighbours. The graph
    shrinks by a constant factor per iteration, so even a long path takes O(log n) iterations.
    """
    merges = []
    edges, num_edges = materialize_with_count(edges)
    while num_edges or not merges:
        merges.append(materialize(_choose_leaders(edges, seed=len(merges))))
        leaders = disable_broadcast(merges[-1])
        relabeled = add_lookup_column(
            add_lookup_column(edges, leaders, "part1", "leader1"),
            leaders,
            "part2",
            "leader2",
        )
        contracted = to_undirected_pairs(
            relabeled.select("leader1", "leader2").toDF(*PAIR_COLUMNS)
        )
        previous, (edges, num_edges) = edges, materialize_with_count(contracted)
        drop_materialized(previous)
    components = materialize(follow_merges(merges).toDF("part_key", "component"))
    drop_materialized(edges, *merges)
    return components


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    is_part1_leader = F.xxhash64("part1", F.lit(seed)) < F.xxhash64(
        "part2", F.lit(seed)
    )
    leader = F.when(is_part1_leader, F.col("part1")).otherwise(F.col("part2"))
    return (
        symmetrize_pairs(edges.withColumn("leader", leader))
        .groupBy(F.col("part1").alias("part_key"))
        .agg(F.min_by("leader", F.xxhash64("leader", F.lit(seed))).alias("cluster"))
    )


def follow_merges(merges: list[DataFrame]) -> DataFrame:
    """Return each key's final ``cluster`` by composing the merge mappings, smallest first."""
    clusters = merges[-1]
    for mapping in reversed(merges[:-1]):
        resolved = add_lookup_column(
            mapping, disable_broadcast(clusters), "cluster", "final", "left"
        )
        clusters = resolved.select(
            "part_key", F.coalesce("final", "cluster").alias("cluster")
        )
    return clusters


def canonicalize_cluster_labels(members: DataFrame, name: str, size: str) -> DataFrame:
    """Replace ``cluster`` with the cluster's minimum key (``name``) and key count (``size``)."""
    cluster_aggs = F.min("part_key").alias(name), F.count("*").alias(size)
    return skew_join(
        members, members.groupBy("cluster").agg(*cluster_aggs), "cluster"
    ).drop("cluster")


def equivalence_classes(groups: DataFrame, equivalences: DataFrame) -> DataFrame:
    """Assign each key its equivalence class under the transitive closure of groups and pairs."""
    # A star topology connects a group with n edges instead of n(n-1).
    member_lists = groups.select(
        evaluate_once(F.array_remove("members", "")).alias("members")
    )
    star_edges = member_lists.select(
        F.get("members", 0).alias("part1"), F.explode("members").alias("part2")
    )
    pairs = materialize(
        star_edges.union(normalize_pair_keys(equivalences).select(*PAIR_COLUMNS))
    )
    keys = pairs.select(F.explode(F.array(*PAIR_COLUMNS)).alias("part_key")).distinct()
    components = connected_components(
        to_undirected_pairs(pairs.filter(F.least(*PAIR_COLUMNS) != ""))
    )
    members = (
        keys.filter(F.col("part_key") != "")
        .join(components, "part_key", "left")
        .select("part_key", F.coalesce("component", "part_key").alias("cluster"))
    )
    return canonicalize_cluster_labels(members, "class_key", "class_size")
