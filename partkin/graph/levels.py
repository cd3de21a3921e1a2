"""Relation levels: the shortest-path distance, in hops, between two related parts."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partkin.graph.edges import compute_degrees
from partkin.operators.joins import add_lookup_column, skew_join
from partkin.operators.pairs import (
    symmetrize_pairs,
    orient_pairs_by_size,
    find_shared_groups,
)
from partkin.plans.keyed import count_visitors_by_key
from partkin.schemas import PAIR_COLUMNS
from partkin.sources.scratch import (
    materialize,
    materialize_with_count,
    ensure_materialized,
    union_materialized,
)

# Pruning rewrites the arcs, which is only worthwhile after this many parts have been visited.
PRUNE_AFTER = 100_000
# A part's outgoing arcs are split into shards of roughly this size.
ARCS_PER_SHARD = 500_000


def get_most_popular_part(search_log: DataFrame) -> DataFrame:
    """Return the single ``part_key`` with the most distinct visitors."""
    return (
        count_visitors_by_key(search_log)
        .orderBy(F.desc("users"), "part_key")
        .limit(1)
        .select("part_key")
    )


def compute_relation_levels(
    arcs: DataFrame, sources: DataFrame, prune_after: int = PRUNE_AFTER
) -> DataFrame:
    """Return each part reachable from ``sources`` over ``arcs``, with its minimum ``hops``.

    ``via`` is the part's smallest predecessor in the previous level. The search is breadth-first
    and materializes each level once. Arcs are deduplicated and partitioned up front, so each level
    shuffles only its frontier. Once levels are small relative to the visited set, arcs into visited
    parts are pruned, so a long tail of levels scans little data.
    """
    arcs = materialize(arcs.select(*PAIR_COLUMNS).toDF("via", "part_key").distinct())
    shard_counts = arcs.groupBy("via").agg(
        F.ceil(F.count("*") / ARCS_PER_SHARD).alias("shards")
    )
    hubs = materialize(shard_counts.filter(F.col("shards") > 1))
    num_shards = F.coalesce("shards", F.lit(1))
    shard_id = F.pmod(F.xxhash64("part_key"), num_shards).alias("shard")
    all_shard_ids = F.explode(F.sequence(F.lit(0), num_shards - 1)).alias("shard")
    arcs = _partition_and_cache(
        skew_join(arcs, hubs, "via", "left").select("via", shard_id, "part_key")
    )
    null_via = F.lit(None).cast("string").alias("via")
    levels = [materialize(sources.select("part_key", F.lit(0).alias("hops"), null_via))]
    first_unpruned_level, num_unpruned_parts = 0, 0
    for hops in count(1):
        frontier = levels[-1].select(F.col("part_key").alias("via"))
        frontier = frontier.join(hubs, "via", "left").select("via", all_shard_ids)
        visited = union_materialized(levels[first_unpruned_level:]).select("part_key")
        level, level_size = materialize_with_count(
            arcs.join(frontier, ["via", "shard"], "left_semi")
            .groupBy("part_key")
            .agg(F.lit(hops).alias("hops"), F.min("via").alias("via"))
            .join(visited, "part_key", "left_anti")
        )
        if not level_size:
            arcs.unpersist()
            return union_materialized(levels)
        if num_unpruned_parts > max(prune_after, 10 * level_size):
            remaining_arcs = materialize(
                skew_join(arcs, visited, "part_key", "left_anti")
            )
            arcs.unpersist()
            arcs = _partition_and_cache(remaining_arcs)
            first_unpruned_level, num_unpruned_parts = hops, 0
        levels.append(level)
        num_unpruned_parts += level_size


def _partition_and_cache(arcs: DataFrame) -> DataFrame:
    """Partition arcs by join key and cache them, so joins don't shuffle them again.

    A lost partition is recomputed from the materialized table.
    """
    num_partitions = int(arcs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    arcs = (
        arcs.repartition(num_partitions, "via", "shard")
        .sortWithinPartitions("via", "shard")
        .persist()
    )
    arcs.count()
    return arcs


def compute_pair_relation_levels(pairs: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each undirected pair's ``relation_level`` (up to 3) and count of shortest ``paths``.

    Both inputs must contain each pair once, as returned by ``build_undirected_edges``.
    Neighbourhoods are intersected from the lower-degree side and never expanded twice, so a path
    through a hub costs one lookup rather than a scan of the hub's neighbours. Levels 2 and 3 share
    one query plan, so Spark counts and shuffles the neighbours once for both.
    """
    edges = ensure_materialized(edges)
    neighbours = symmetrize_pairs(edges).toDF("part", "neighbour")

    def count_paths(level: int, paths: DataFrame) -> DataFrame:
        aggs = F.lit(level).alias("relation_level"), F.count("*").alias("paths")
        return paths.groupBy(*PAIR_COLUMNS).agg(*aggs)

    pairs = materialize(
        pairs.join(edges.withColumn("link", F.lit(1)), list(PAIR_COLUMNS), "left")
    )
    non_adjacent = pairs.filter(F.col("link").isNull()).select(*PAIR_COLUMNS)
    two_hop = count_paths(2, find_shared_groups(non_adjacent, neighbours, "part"))
    # An anti join would prune the counts, preventing shuffle reuse with the final result.
    unresolved = non_adjacent.join(two_hop, list(PAIR_COLUMNS), "left").filter(
        F.col("paths").isNull()
    )

    # For three hops, expand the lower-degree endpoint, then find common neighbours with the other.
    oriented = orient_pairs_by_size(
        unresolved.select(*PAIR_COLUMNS), compute_degrees(edges)
    )
    first_hops = add_lookup_column(oriented, neighbours, "smaller", "step").select(
        F.struct(*PAIR_COLUMNS).alias("pair"),
        F.col("step").alias("part1"),
        F.col("larger").alias("part2"),
    )
    three_hop = count_paths(
        3, find_shared_groups(first_hops, neighbours, "part").select("pair.*")
    )
    levels = pairs.join(two_hop.union(three_hop), list(PAIR_COLUMNS), "left")
    shortest_path_cols = {
        name: F.coalesce("link", name) for name in ("relation_level", "paths")
    }
    return levels.withColumns(shortest_path_cols).drop("link").fillna({"paths": 0})
