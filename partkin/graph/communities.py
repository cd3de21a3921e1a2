"""Community detection on related parts, using greedy modularity optimization."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partkin.functions.aggregates import value_at_max
from partkin.graph.components import follow_merges, canonicalize_cluster_labels
from partkin.graph.edges import compute_degrees
from partkin.operators.joins import add_lookup_column, skew_join
from partkin.operators.pairs import symmetrize_pairs
from partkin.operators.sequences import with_surrogate_ids
from partkin.schemas import PAIR_COLUMNS
from partkin.sources.scratch import (
    drop_materialized,
    materialize,
    materialize_with_metrics,
    ensure_materialized,
)


def detect_communities(edges: DataFrame, min_gain: float = 0.01) -> DataFrame:
    """Return each part's ``degree``, ``community`` (its minimum key) and ``community_size``.

    At each level, every cluster merges with the neighbour that gives the highest modularity gain
    and the graph is contracted, so there are few levels, each several times smaller than the last.
    Merging stops once the gain falls below ``min_gain``; one refinement pass may then reassign
    individual parts. Ties are broken by hash, so the output is deterministic.

    Each level stores every edge once, keyed by surrogate ids, and scores it during contraction.
    """
    edges = ensure_materialized(edges)
    nodes = with_surrogate_ids(compute_degrees(edges), "part_key").toDF(
        "name", "volume", "part_key"
    )
    total_volume, sum_squares = nodes.select(
        F.sum("volume"), _sum_squared_volumes()
    ).first()
    parts = nodes.select("part_key", F.col("volume").alias("degree"))
    merges = []
    if total_volume:
        singletons = nodes.select("name", "part_key", "name", "volume")
        graph = materialize(
            _contract_graph(
                edges.withColumn("links", F.lit(1)), singletons, total_volume
            )
        )
        merges = _build_merge_hierarchy(
            graph, nodes, total_volume, -int(sum_squares) / total_volume**2, min_gain
        )
    if merges:
        arcs = symmetrize_pairs(graph.select(*PAIR_COLUMNS, "links"))
        parts = _refine_clusters(
            arcs, parts.join(follow_merges(merges), "part_key"), total_volume
        )
    else:
        parts = parts.withColumn("cluster", F.col("part_key"))
    with_names = parts.join(nodes, "part_key")
    parts = with_names.select(F.col("name").alias("part_key"), "degree", "cluster")
    return canonicalize_cluster_labels(
        materialize(parts), "community", "community_size"
    )


def _build_merge_hierarchy(
    graph: DataFrame,
    clusters: DataFrame,
    total_volume: int,
    modularity: float,
    min_gain: float,
) -> list[DataFrame]:
    """Return the merge mapping of each level that increased modularity.

    Each row of ``clusters`` has a ``name`` and a ``volume``, the sum of its members' degrees.
    """
    merges = []
    root_name = F.max(
        F.when(F.col("part_key") == F.col("cluster"), F.col("name"))
    ).alias("name")
    while True:
        mapping = _choose_merges(graph, clusters)
        merged = clusters.join(mapping, "part_key").groupBy("cluster")
        merged, volume_metrics = materialize_with_metrics(
            merged.agg(root_name, F.sum("volume").alias("volume")),
            squares=_sum_squared_volumes(),
        )
        contracted = _contract_graph(
            graph, skew_join(mapping, merged, "cluster"), total_volume
        )
        graph, cut_metrics = materialize_with_metrics(
            contracted.groupBy(*PAIR_COLUMNS, "by_chance", "tie").agg(
                F.sum("links").alias("links")
            ),
            links=F.sum("links"),
        )
        clusters = merged.withColumnRenamed("cluster", "part_key")
        internal_volume = total_volume - 2 * (cut_metrics["links"] or 0)
        new_modularity = (
            internal_volume / total_volume
            - int(volume_metrics["squares"]) / total_volume**2
        )
        if new_modularity > modularity:
            merges.append(mapping)
        if new_modularity < modularity + min_gain:
            return merges
        modularity = new_modularity


def _sum_squared_volumes() -> Column:
    volume = F.col("volume").cast("decimal(18, 0)")
    return F.sum(volume * volume)


def _expected_links(volume: Column, other_volume: Column, total_volume: int) -> Column:
    """Return the expected link count between two sets of parts under the null model."""
    return volume.cast("double") * other_volume / total_volume


def _modularity_gain(volume: Column, other_volume: Column, total_volume: int) -> Column:
    """Return the observed minus the expected link count between two sets of parts."""
    return F.col("links") - _expected_links(volume, other_volume, total_volume)


def _choose_merges(graph: DataFrame, clusters: DataFrame) -> DataFrame:
    """Pick each cluster's merge target, ``cluster``; one with no positive gain points to itself.

    Both endpoints rank an edge identically, so every pointer chain ends in a self-loop or in two
    clusters that point to each other, where the smaller id becomes the root.
    """
    gain = F.col("links") - F.col("by_chance")
    best_neighbours = (
        symmetrize_pairs(graph.filter(gain > 0))
        .groupBy(F.col("part1").alias("part_key"))
        .agg(F.max_by("part2", F.struct(gain, "tie")).alias("choice"))
    )
    parent = F.coalesce("choice", "part_key").alias("next")
    parents = materialize(
        clusters.join(best_neighbours, "part_key", "left").select("part_key", parent)
    )
    return resolve_roots(parents)


def resolve_roots(parents: DataFrame) -> DataFrame:
    """Resolve each ``part_key`` to its root ``cluster`` by following the ``next`` pointers.

    Pointer jumping doubles the distance covered on each pass, so even long chains need few passes.
    """
    grandparents = add_lookup_column(parents, parents, "next", "after")
    is_terminal = F.col("after") == F.col("part_key")
    cluster = F.when(is_terminal, F.least("part_key", "next")).otherwise(F.col("after"))
    pointers = materialize(grandparents.select("part_key", cluster.alias("cluster")))
    changed = True
    while changed:
        current = pointers.select("part_key", "cluster")
        jumped = add_lookup_column(
            current.toDF("part_key", "before"), current, "before", "cluster"
        )
        change_count = F.count_if(F.col("before") != F.col("cluster"))
        previous, (pointers, metrics) = pointers, materialize_with_metrics(
            jumped, moved=change_count
        )
        changed = metrics["moved"]
        drop_materialized(previous)
    return pointers.select("part_key", "cluster")


def _contract_graph(
    graph: DataFrame, mapping: DataFrame, total_volume: int
) -> DataFrame:
    """Return the inter-cluster edges, given a mapping of (member, cluster, name, volume).

    ``by_chance`` is the expected link count between the two clusters, and ``tie`` is a hash of
    their names used as a tiebreaker.
    """
    for side, endpoint in enumerate(PAIR_COLUMNS, 1):
        endpoint_clusters = mapping.toDF(
            endpoint, f"cluster{side}", f"name{side}", f"volume{side}"
        )
        graph = skew_join(graph, endpoint_clusters, endpoint)
    cluster_cols = ("cluster1", "cluster2")
    name_cols = ("name1", "name2")
    return graph.filter(F.col("cluster1") != F.col("cluster2")).select(
        F.least(*cluster_cols).alias("part1"),
        F.greatest(*cluster_cols).alias("part2"),
        "links",
        _expected_links(F.col("volume1"), F.col("volume2"), total_volume).alias(
            "by_chance"
        ),
        F.xxhash64(F.least(*name_cols), F.greatest(*name_cols)).alias("tie"),
    )


def _refine_clusters(arcs: DataFrame, parts: DataFrame, total_volume: int) -> DataFrame:
    """Assign each part to its own or a neighbour's cluster, maximizing the modularity gain."""
    parts = materialize(parts)
    clusters = parts.select("part_key", "cluster")
    candidates = add_lookup_column(arcs, clusters, "part2", "offer").select(
        "part1", "offer", "links"
    )
    candidates = candidates.union(clusters.withColumn("links", F.lit(0)))
    candidates = candidates.groupBy("part1", "offer").sum("links")
    volumes = parts.groupBy("cluster").sum("degree")
    candidates = add_lookup_column(
        candidates.toDF("part_key", "offer", "links"), volumes, "offer", "volume"
    )
    own_volume = F.when(F.col("offer") == F.col("cluster"), F.col("degree")).otherwise(
        0
    )
    return (
        skew_join(candidates, parts, "part_key")
        .withColumn(
            "gain",
            _modularity_gain(
                F.col("degree"), F.col("volume") - own_volume, total_volume
            ),
        )
        .groupBy("part_key", "degree")
        .agg(value_at_max("offer", "gain").alias("cluster"))
    )
