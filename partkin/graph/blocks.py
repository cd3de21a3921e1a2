"""Graph partitioning into blocks of bounded size, keeping most edges within a block."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partkin.functions.aggregates import value_at_max
from partkin.graph.edges import compute_degrees
from partkin.operators.joins import add_lookup_column, lookup_join, skew_join
from partkin.operators.pairs import symmetrize_pairs
from partkin.operators.parallelism import estimate_num_tasks
from partkin.schemas import PAIR_COLUMNS
from partkin.sources.scratch import (
    materialize,
    materialize_with_metrics,
    ensure_materialized,
)

# These settings only affect how parts are partitioned, never the computed results.
ARCS_PER_BLOCK = 250_000
_ARCS_PER_TASK = 1_000_000
_CLUSTERS_PER_BLOCK = 2
_MAX_VOTING_DEGREE = 256
_LABEL_PROPAGATION_ROUNDS = 3


def partition_graph(edges: DataFrame) -> tuple[DataFrame, DataFrame, int]:
    """Return the parts with ``degree`` and ``block``, the edges by ``block``, and the block count.

    Each edge is assigned to the block of its lower-degree endpoint, ``part_key``, so a hub's edges
    are spread across its neighbours' blocks. The opposite endpoint is described by ``other``,
    ``other_degree`` and ``other_block``.
    """
    edges = ensure_materialized(edges)
    parts, metrics = materialize_with_metrics(
        compute_degrees(edges), arcs=F.sum("degree")
    )
    spark = edges.sparkSession
    num_arcs = metrics["arcs"] or 0
    num_blocks = estimate_num_tasks(spark, num_arcs, ARCS_PER_BLOCK)
    labels = _propagate_labels(
        edges, parts, estimate_num_tasks(spark, num_arcs, _ARCS_PER_TASK)
    )
    parts = add_lookup_column(
        parts.withColumn("node", F.hash("part_key")), labels, "node", "label", "left"
    )
    parts = materialize(
        parts.withColumn("label", F.coalesce("label", "node")).drop("node")
    )

    num_splits = F.ceil(F.sum("degree") * _CLUSTERS_PER_BLOCK / ARCS_PER_BLOCK).alias(
        "pieces"
    )
    large_clusters = materialize(
        parts.groupBy("label").agg(num_splits).filter(F.col("pieces") > 1)
    )
    salt = F.pmod(F.xxhash64("part_key"), F.col("pieces"))
    parts = lookup_join(parts, large_clusters, "label", "pieces", default=1).select(
        "part_key",
        "degree",
        F.pmod(F.hash("label", salt), F.lit(num_blocks)).alias("block"),
    )

    block_edges, endpoint_cols = edges, []
    for side, endpoint in enumerate(PAIR_COLUMNS, 1):
        endpoint_cols.append([endpoint, f"degree{side}", f"block{side}"])
        block_edges = skew_join(block_edges, parts.toDF(*endpoint_cols[-1]), endpoint)
    is_ordered = F.col("degree1") <= F.col("degree2")
    swap_cols = zip(
        endpoint_cols[0] + endpoint_cols[1], endpoint_cols[1] + endpoint_cols[0]
    )
    block_edges = block_edges.select(
        *[F.when(is_ordered, F.col(a)).otherwise(F.col(b)) for a, b in swap_cols]
    )
    return (
        parts,
        block_edges.toDF(*parts.columns, "other", "other_degree", "other_block"),
        num_blocks,
    )


def _propagate_labels(
    edges: DataFrame, parts: DataFrame, num_partitions: int
) -> DataFrame:
    """Assign a cluster ``label`` to each ``node`` (a hashed part key) by label propagation.

    Each node starts with the minimum hash within two hops, then takes the most common label in its
    neighbourhood for a few rounds. Hubs are excluded: they would pull everything into one cluster,
    and their adjacency lists are long.
    """
    hubs = materialize(
        parts.filter(F.col("degree") > _MAX_VOTING_DEGREE).select("part_key")
    )
    for endpoint in PAIR_COLUMNS:
        edges = skew_join(edges, hubs.toDF(endpoint), endpoint, "left_anti")
    arcs = symmetrize_pairs(
        edges.select(*[F.hash(c).alias(c) for c in PAIR_COLUMNS])
    ).toDF("node", "next")
    neighbourhood = F.array_append(F.collect_list("next"), F.col("node")).alias(
        "around"
    )
    adjacency = (
        arcs.repartition(num_partitions, "node").groupBy("node").agg(neighbourhood)
    )
    labeled_nodes = adjacency.withColumn("label", F.array_min("around"))
    for label_agg in [
        F.min("label"),
        *[value_at_max("label", "count")] * _LABEL_PROPAGATION_ROUNDS,
    ]:
        votes = labeled_nodes.select(
            F.explode("around").alias("node"), "label"
        ).repartition(num_partitions, "node")
        labels = (
            votes.groupBy("node", "label")
            .count()
            .groupBy("node")
            .agg(label_agg.alias("label"))
        )
        labeled_nodes = adjacency.join(labels.hint("merge"), "node")
    return labels
