"""Shortest path (chain) lengths between given pairs of parts.

A shortest path either passes through a hub or avoids all hubs, and the two cases are searched
separately. One BFS from each hub covers the first case for every pair. The searches from the pairs'
endpoints then skip hubs, whose neighbours each search would otherwise have to expand.

A search runs one iteration per edge of the longest path, so broadcast joins are disabled: they
would send the graph through the driver on every iteration.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partkin.graph.components import connected_components
from partkin.graph.edges import compute_degrees
from partkin.operators.filters import filter_category_pair
from partkin.operators.joins import (
    add_lookup_column,
    exists_join,
    disable_broadcast,
    plain_join,
    skew_join,
)
from partkin.operators.pairs import (
    symmetrize_pairs,
    tiled_join,
    to_undirected_pairs,
    drop_self_pairs,
)
from partkin.plans.keyed import to_valid_key_pairs, known_pairs
from partkin.schemas import PAIR_COLUMNS
from partkin.sources.scratch import (
    drop_materialized,
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    ensure_materialized,
    union_materialized,
)

# Parts with a degree above this threshold are treated as hubs.
HUB_DEGREE = 1_000


def label_transitive_pairs(
    links: DataFrame, equivalences: DataFrame, category: str
) -> DataFrame:
    """Label each direct pair with its equivalence ``evidence`` and ``chain_length``."""
    direct_pairs = drop_self_pairs(
        to_valid_key_pairs(filter_category_pair(links, category, category))
    )
    pairs = materialize(direct_pairs.select(*PAIR_COLUMNS).distinct())
    listed_pairs = materialize(known_pairs(equivalences))
    lengths = symmetrize_pairs(
        compute_chain_lengths(
            to_undirected_pairs(pairs), to_undirected_pairs(listed_pairs)
        )
    )
    evidence = (
        F.when(F.col("is_listed"), "listed")
        .when(F.col("chain_length") == 1, "reversed")
        .when(F.col("chain_length") > 1, "chained")
        .otherwise("none")
    )
    with_lengths = pairs.join(disable_broadcast(lengths), list(PAIR_COLUMNS), "left")
    labeled = exists_join(
        with_lengths,
        disable_broadcast(listed_pairs),
        PAIR_COLUMNS,
        "is_listed",
        plain_join,
    )
    return labeled.select(*PAIR_COLUMNS, evidence.alias("evidence"), "chain_length")


def compute_chain_lengths(
    pairs: DataFrame, edges: DataFrame, hub_degree: int = HUB_DEGREE
) -> DataFrame:
    """Return the undirected ``pairs`` connected by ``edges``, with their ``chain_length``."""
    edges = ensure_materialized(edges)
    hinted_edges = disable_broadcast(edges)
    adjacent = pairs.join(hinted_edges, list(PAIR_COLUMNS), "left_semi").withColumn(
        "chain_length", F.lit(1)
    )
    components = disable_broadcast(connected_components(edges))
    pending = add_lookup_column(
        pairs.join(hinted_edges, list(PAIR_COLUMNS), "left_anti"),
        components,
        "part1",
        "component",
    )
    part2_components = components.withColumnRenamed("part_key", "part2")
    pending = materialize(
        skew_join(pending, part2_components, ["part2", "component"], "left_semi")
    )

    reachable_parts = skew_join(
        components, pending.select("component").distinct(), "component", "left_semi"
    )
    is_hub = F.col("degree") > hub_degree
    parts, metrics = materialize_with_metrics(
        compute_degrees(edges).join(
            disable_broadcast(reachable_parts), "part_key", "left_semi"
        ),
        hubs=F.count_if(is_hub),
    )
    pending = pending.select(*PAIR_COLUMNS)
    if metrics["hubs"]:
        hubs = parts.filter(is_hub).select(F.col("part_key").alias("source"))
        via_hub_distances = _distances_via_hubs(pending, hubs, symmetrize_pairs(edges))
        pending = pending.join(
            disable_broadcast(via_hub_distances), list(PAIR_COLUMNS), "left"
        )
    else:
        pending = pending.withColumn("by_hub", F.lit(None).cast("int"))
    non_hubs = disable_broadcast(parts.filter(~is_hub))
    non_hub_arcs = materialize(
        add_lookup_column(symmetrize_pairs(edges), non_hubs, "part2", "degree")
    )
    return adjacent.union(
        _bidirectional_bfs(pending, non_hubs, disable_broadcast(non_hub_arcs))
    )


def _distances_via_hubs(
    pairs: DataFrame, hubs: DataFrame, arcs: DataFrame
) -> DataFrame:
    hub_distances = disable_broadcast(_bfs_distances(hubs, arcs))
    paths = skew_join(pairs, hub_distances.toDF("source", "part1", "hops1"), "part1")
    paths = skew_join(
        paths, hub_distances.toDF("source", "part2", "hops2"), ["source", "part2"]
    )
    return paths.groupBy(*PAIR_COLUMNS).agg(
        F.min(F.col("hops1") + F.col("hops2")).alias("by_hub")
    )


def _initial_frontier(sources: DataFrame) -> DataFrame:
    return sources.select(
        "source", F.col("source").alias("part"), F.lit(0).alias("hops")
    )


def _expand_frontier(
    frontier: DataFrame, previous_level: DataFrame, arcs: DataFrame
) -> DataFrame:
    """Advance each source's BFS by one hop.

    In an undirected graph, a hop can only revisit the current or previous level.
    """
    expanded = tiled_join(frontier, arcs.toDF("part", "next"), "part")
    reached = expanded.select(
        "source", F.col("next").alias("part"), (F.col("hops") + 1).alias("hops")
    )
    visited = disable_broadcast(frontier.union(previous_level))
    return reached.distinct().join(visited, ["source", "part"], "left_anti")


def _bfs_distances(sources: DataFrame, arcs: DataFrame) -> DataFrame:
    level, level_size = materialize_with_count(_initial_frontier(sources))
    levels = [level]
    while level_size:
        previous_level = levels[max(len(levels) - 2, 0)]
        level, level_size = materialize_with_count(
            _expand_frontier(level, previous_level, arcs)
        )
        levels.append(level)
    return union_materialized(levels)


def _bidirectional_bfs(
    pairs: DataFrame, parts: DataFrame, arcs: DataFrame
) -> DataFrame:
    """Return each pair's chain length: the minimum of ``by_hub`` and its distance over ``arcs``.

    For each pair, every iteration expands the side whose frontier has fewer outgoing arcs. A side
    keeps only its frontier (``age`` 0) and the previous level, as a hop cannot revisit older ones.
    """
    pair_cols = [*PAIR_COLUMNS, "by_hub"]
    side = F.col("side")
    age = F.col("age")
    endpoints = pairs.select(
        *pair_cols, F.posexplode(F.array(*PAIR_COLUMNS)).alias("side", "part")
    )
    visited = materialize(
        add_lookup_column(endpoints, parts, "part", "degree").withColumn(
            "age", F.lit(0)
        )
    )
    neighbour_state = F.struct(
        F.col("part2").alias("part"), "degree", F.lit(0).alias("age")
    )
    join_keys = ["part", "leaves"]
    out_arcs = arcs.select("part1", F.lit(True), neighbour_state).toDF(
        *join_keys, "further"
    )
    statuses = []
    for hops in count():
        costs = [
            F.sum(F.when(side == i, F.col("degree"))).alias(f"cost{i}") for i in (0, 1)
        ]
        meeting_distance = F.when(F.count("*") > F.count_distinct("part"), hops).alias(
            "met"
        )
        frontier_stats = (
            visited.filter(age == 0).groupBy(*pair_cols).agg(meeting_distance, *costs)
        )
        is_active = F.col("met").isNull() & F.coalesce(
            F.col("by_hub") > hops + 1, F.lit(True)
        )
        cheaper_side = F.when(
            is_active, (F.col("cost1") < F.col("cost0")).cast("int")
        ).alias("cheaper")
        status, metrics = materialize_with_metrics(
            frontier_stats.select(*PAIR_COLUMNS, "met", cheaper_side),
            pending=F.count("cheaper"),
        )
        statuses.append(status)
        if not metrics["pending"]:
            break
        active_pairs = disable_broadcast(
            status.select(*PAIR_COLUMNS, "cheaper").dropna()
        )
        active_searches = skew_join(visited, active_pairs, PAIR_COLUMNS)
        should_expand = side == F.col("cheaper")
        expanded = skew_join(
            active_searches.withColumn("leaves", should_expand & (age == 0)),
            out_arcs,
            join_keys,
            "left",
        )
        own_state = F.struct(
            "part", "degree", (age + should_expand.cast("int")).alias("age")
        )
        states = expanded.select(
            *pair_cols,
            "side",
            F.inline(F.array(own_state, F.coalesce("further", own_state))),
        )
        deduplicated = states.groupBy(*pair_cols, "side", "part", "degree").agg(
            F.max("age").alias("age")
        )
        previous = visited
        visited = materialize(deduplicated.filter(age < 2))
        drop_materialized(previous)
    drop_materialized(visited)
    distances = disable_broadcast(
        union_materialized(statuses).select(*PAIR_COLUMNS, "met").dropna()
    )
    return pairs.join(distances, list(PAIR_COLUMNS), "left").select(
        *PAIR_COLUMNS, F.least("by_hub", "met")
    )
