"""Find near-duplicate embeddings with lattice hashing and verify them by cosine similarity.

A large group of near-duplicates has quadratically many links, so links are counted, not enumerated:

1. Vectors that share a lattice cell and are very close to its leader form a *cluster*. All members
   of a cluster are linked to each other. Most clusters are singletons.
2. Every vector except exact copies of a leader is hashed into several tables, and probes its home
   and neighbouring cells. Two clusters are a candidate pair if any of their members collide.
3. Where the triangle inequality allows, the cosine similarity of the two leaders decides the whole
   candidate pair. Only pairs that straddle the threshold are compared member by member.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partkin.llm.components import assign_component_ids
from partkin.llm.lattice import LatticeHash
from partkin.llm.steps import save, save_with_metrics
from partkin.llm.tasks import ColumnBatch, map_partitions
from partkin.operators.joins import add_lookup_column, skew_join
from partkin.operators.pairs import tiled_join
from partkin.sources.scratch import drop_materialized

# Target vectors per side of the matrix product when clusters are compared member by member.
BLOCK_VECTORS = 256

_CLUSTERING_PASSES = 3
_VECTORS_PER_SLICE = 2048
_SKETCH_BITS = 128
_CONSENSUS_BIT_COLUMNS = ("ones_low", "ones_high", "zeros_low", "zeros_high")
# Chosen to be well above the rounding error of acos.
_ANGLE_TOLERANCE = 1e-6


def group_similar_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.97,
    probes: int = 8,
    seed: int = 0,
) -> DataFrame:
    """Group near-duplicate rows (``vec_id``, ``embedding``) into connected components.

    Returns ``vec_id``, ``n_links``, ``component_id`` and ``kept``. ``component_id`` is the smallest
    id in the component, and the row with that id is kept.

    A link is a pair with cosine similarity of at least ``threshold``, in double precision. There are
    no false positives. A pair at the threshold is found with probability of about ``recall``, and
    closer pairs with higher probability.

    A vector has no links if it is null, empty or zero, or has a null or non-finite element or norm.
    Vectors of different dimensions are never linked. A vector with a null id has no links and is
    kept with a null ``component_id``. Rows are deduplicated by id, keeping the maximum vector. Empty
    input gives an empty result.
    """
    if not (0 < threshold < 1 and 0 < recall < 1 and 0 <= probes <= 240):
        raise ValueError(
            "need 0 < threshold < 1, 0 < recall < 1 and 0 <= probes <= 240"
        )
    inputs = embeddings.select(F.col("vec_id").cast("long"), "embedding")
    if inputs.dtypes[1][1] != "array<float>":
        inputs = inputs.withColumn(
            "embedding", F.col("embedding").cast("array<double>")
        )
    vectors = inputs.groupBy("vec_id").agg(F.max("embedding").alias("vector"))
    norm = F.sqrt(_dot(F.col("vector"), F.col("vector")))
    vectors, metrics = save_with_metrics(
        vectors.withColumn("norm", norm), vectors=F.count("*")
    )
    is_valid = (
        (F.col("norm") > 0) & (F.col("norm") < math.inf) & F.col("vec_id").isNotNull()
    )

    hashing = LatticeHash.design(metrics["vectors"], threshold, recall, probes, seed)
    members = _clump(vectors.filter(is_valid), hashing, math.acos(threshold) / 3)
    leader = F.when(F.col("vec_id") == F.col("node"), F.struct("vector", "norm"))
    clusters = save(
        members.groupBy("node").agg(
            F.count("*").alias("size"),
            F.max("angle").alias("radius"),
            F.min("vec_id").alias("least_id"),
            F.any_value(leader, True).alias("leader"),
        )
    )
    pairs = _verify_leaders(clusters, members, hashing, threshold)
    fully_linked = pairs.filter("whole")
    member_links = save(
        _compare_members(pairs.filter(~F.col("whole")), members, threshold)
    )
    links = fully_linked.select("a", "b").union(
        member_links.select("a", "b").distinct()
    )
    components = assign_component_ids(
        clusters.select("node", "least_id", "size"), links
    )

    neighbour_sizes = (
        fully_linked.select("a", "size_b")
        .union(fully_linked.select("b", "size_a"))
        .toDF("node", "size")
    )
    components = add_lookup_column(
        components,
        neighbour_sizes.groupBy("node").sum("size"),
        "node",
        "in_bulk",
        "left",
    )
    labeled = skew_join(members.select("vec_id", "node"), components, "node")
    labeled = add_lookup_column(
        labeled,
        member_links.groupBy("vec_id").sum("links"),
        "vec_id",
        "one_by_one",
        "left",
    )
    n_links = F.col("size") - 1 + F.zeroifnull("in_bulk") + F.zeroifnull("one_by_one")
    invalid_rows = vectors.filter(~F.coalesce(is_valid, F.lit(False))).select(
        "vec_id", F.lit(0), "vec_id"
    )
    result = save(
        labeled.select("vec_id", n_links.alias("n_links"), "component_id").union(
            invalid_rows
        )
    )
    drop_materialized(vectors, members, clusters, pairs, member_links)
    return result.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def _dot(first: Column, second: Column) -> Column:
    products = F.zip_with(
        first, second, lambda x, y: x.cast("double") * y.cast("double")
    )
    return F.aggregate(products, F.lit(0.0), lambda total, product: total + product)


def _cosine_similarity(first: Column, second: Column) -> Column:
    """Return the cosine similarity of two structs with ``vector`` and ``norm`` fields."""
    return _dot(first["vector"], second["vector"]) / (first["norm"] * second["norm"])


def _angle(cosine: Column) -> Column:
    return F.acos(F.least(F.greatest(cosine, F.lit(-1.0)), F.lit(1.0)))


def _normalized_slices(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield slices of rows with the same vector dimension, along with their unit vectors."""
    for batch in batches:
        dimensions = pc.list_value_length(batch["vector"]).to_numpy()
        for dimension in np.unique(dimensions):
            same_dimension = batch.filter(dimensions == dimension)
            for start in range(0, len(same_dimension), _VECTORS_PER_SLICE):
                rows = same_dimension[start : start + _VECTORS_PER_SLICE]
                matrix = rows["vector"].flatten().to_numpy().reshape(-1, dimension)
                yield rows, matrix / rows["norm"].to_numpy()[:, None]


def _clump(vectors: DataFrame, hashing: LatticeHash, radius: float) -> DataFrame:
    """Cluster the vectors, adding each one's leader as ``node`` and its ``angle`` to that leader.

    A cell's leader is sampled by hash, so it most likely belongs to the cell's largest group.
    Unassigned vectors are retried in later passes, and any that remain become singletons.
    """
    fine_hashing = replace(hashing, blocks=hashing.blocks + 1, probes=0)

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        for rows, unit_vectors in _normalized_slices(batches):
            yield dict(
                zip(rows.schema.names, rows.columns),
                cell=fine_hashing.keys(unit_vectors, 0).ravel(),
            )

    schema = (
        f"vec_id long, vector {dict(vectors.dtypes)['vector']}, norm double, cell long"
    )
    pending = hashed = save(map_partitions(vectors, assign_cells, schema))
    member = F.struct("vec_id", "vector", "norm")
    leader = F.col("leader")
    angle = F.when(F.col("vector") == leader["vector"], 0.0).otherwise(
        _angle(_cosine_similarity(member, leader)) + _ANGLE_TOLERANCE
    )
    within_radius = F.col("angle") <= radius
    pass_results = []
    for _ in range(_CLUSTERING_PASSES):
        leaders = pending.groupBy("cell").agg(
            F.min_by(member, F.xxhash64("vec_id")).alias("leader")
        )
        assignments, metrics = save_with_metrics(
            skew_join(pending, leaders, "cell").select(
                *pending.columns, leader["vec_id"].alias("node"), angle.alias("angle")
            ),
            left=F.count_if(~within_radius),
        )
        pass_results.append(assignments)
        pending = assignments.filter(~within_radius).drop("node", "angle")
        if not metrics["left"]:
            break
    singletons = pending.withColumns({"node": F.col("vec_id"), "angle": F.lit(0.0)})
    members = reduce(
        DataFrame.union, [df.filter(within_radius) for df in pass_results], singletons
    )
    members = save(members.drop("cell"))
    drop_materialized(hashed, *pass_results)
    return members


def _generate_probes(
    batches: Iterator[pa.RecordBatch], hashing: LatticeHash
) -> Iterator[ColumnBatch]:
    """Yield one row per vector, hash table and probed cell, with the vector's SimHash sketch."""
    for rows, unit_vectors in _normalized_slices(batches):
        hyperplanes = np.random.default_rng(hashing.seed).normal(
            size=(unit_vectors.shape[1], _SKETCH_BITS)
        )
        sketches = np.packbits(unit_vectors @ hyperplanes > 0, axis=1).view(np.int64)
        row_index, probe_index = np.divmod(
            np.arange(len(rows) * (hashing.probes + 1)), hashing.probes + 1
        )
        for table in range(hashing.tables):
            yield {
                "cell": hashing.keys(unit_vectors, table).ravel(),
                "node": rows["node"].take(row_index),
                "low": sketches[row_index, 0],
                "high": sketches[row_index, 1],
                "home": probe_index == 0,
            }


def _aggregate_cluster_probes(
    clusters: DataFrame, members: DataFrame, hashing: LatticeHash
) -> DataFrame:
    """Return one row per cluster and probed ``cell``, regardless of how many members probe it.

    The ``ones`` and ``zeros`` columns mark the bits on which all those members' sketches agree.
    """

    def build_probe_rows(vectors: DataFrame) -> DataFrame:
        schema = "cell long, node long, low long, high long, home boolean"
        rows = map_partitions(
            vectors, partial(_generate_probes, hashing=hashing), schema
        )
        bits = "low", "high", F.bitwise_not("low"), F.bitwise_not("high")
        return rows.select("cell", "node", "home", *bits).toDF(
            "cell", "node", "home", *_CONSENSUS_BIT_COLUMNS
        )

    zero_radius = clusters.filter(F.col("radius") == 0).select("node", "leader.*")
    nonzero_radius = clusters.filter(F.col("radius") > 0).select("node", "leader.*")
    nonzero_radius = nonzero_radius.union(
        members.filter(F.col("angle") > 0).select(*nonzero_radius.columns)
    )
    aggregates = F.bool_or("home"), *map(F.bit_and, _CONSENSUS_BIT_COLUMNS)
    return build_probe_rows(zero_radius).union(
        build_probe_rows(nonzero_radius).groupBy("cell", "node").agg(*aggregates)
    )


def _find_candidate_pairs(
    clusters: DataFrame, members: DataFrame, hashing: LatticeHash, threshold: float
) -> DataFrame:
    """Return cluster pairs ``a < b`` where one probes the home cell of a member of the other.

    The join carries SimHash sketches instead of vectors. They prune random collisions: pairs whose
    minimum Hamming distance is over four standard deviations above that expected at the threshold.
    """
    lookups = save(_aggregate_cluster_probes(clusters, members, hashing))
    other_columns = [f"other_{name}" for name in _CONSENSUS_BIT_COLUMNS]
    home_cells = (
        lookups.filter("home").drop("home").toDF("cell", "other", *other_columns)
    )
    flip_prob = math.acos(threshold) / math.pi
    max_distance = (
        _SKETCH_BITS * flip_prob
        + 4 * math.sqrt(_SKETCH_BITS * flip_prob * (1 - flip_prob))
        + 1
    )
    hamming_lower_bound = sum(
        F.bit_count(
            F.col(f"{bit_value}_{half}").bitwiseAND(F.col(f"other_{opposite}_{half}"))
        )
        for bit_value, opposite in (("ones", "zeros"), ("zeros", "ones"))
        for half in ("low", "high")
    )
    candidates = save(
        tiled_join(lookups.drop("home"), home_cells, "cell")
        .filter(hamming_lower_bound <= int(max_distance))
        .filter(F.col("node") != F.col("other"))
        .select(
            F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")
        )
        .distinct()
    )
    drop_materialized(lookups)
    return candidates


def _verify_leaders(
    clusters: DataFrame, members: DataFrame, hashing: LatticeHash, threshold: float
) -> DataFrame:
    """Return cluster pairs that may be linked, with their sizes; ``whole`` marks fully linked pairs."""
    candidates = _find_candidate_pairs(clusters, members, hashing, threshold)
    cluster_stats = clusters.select(
        "node", F.struct("size", "radius", "leader.vector", "leader.norm")
    )
    first, second = F.col("first"), F.col("second")
    scored = save(
        add_lookup_column(
            add_lookup_column(candidates, cluster_stats, "a", "first"),
            cluster_stats,
            "b",
            "second",
        ).select(
            "a",
            "b",
            first["size"].alias("size_a"),
            second["size"].alias("size_b"),
            (first["radius"] + second["radius"]).alias("slack"),
            _cosine_similarity(first, second).alias("cosine"),
        )
    )
    margin = math.acos(threshold) - _angle(F.col("cosine"))
    slack = F.col("slack")
    exact_check = F.when(slack == 0, F.col("cosine") >= threshold)
    possible_pairs = scored.filter(exact_check.otherwise(margin >= -slack))
    pairs = save(
        possible_pairs.withColumn("whole", exact_check.otherwise(margin >= slack))
    )
    drop_materialized(candidates, scored)
    return pairs


def _compare_members(
    pairs: DataFrame, members: DataFrame, threshold: float
) -> DataFrame:
    """For each cluster pair (``a``, ``b``), count each member's ``links`` to the other cluster."""
    sizes = pairs.select("a", "size_a").union(pairs.select("b", "size_b")).distinct()
    block_id = F.pmod(F.xxhash64("vec_id"), F.ceil(F.col("size") / BLOCK_VECTORS))
    blocks = (
        add_lookup_column(members, sizes, "node", "size")
        .groupBy("node", block_id)
        .agg(F.collect_list(F.struct("vec_id", "vector", "norm")).alias("members"))
        .select("node", "members")
    )
    left_blocks = add_lookup_column(pairs.select("a", "b"), blocks, "a", "left")
    tiles = add_lookup_column(left_blocks, blocks, "b", "right").hint("rebalance")
    compare = partial(_count_links, threshold=threshold)
    return map_partitions(tiles, compare, "a long, b long, vec_id long, links long")


def _count_links(
    batches: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[ColumnBatch]:
    def unpack(block: pa.ListScalar) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        ids, vectors, norms = block.values.flatten()
        matrix = vectors.flatten().to_numpy().astype(float).reshape(len(ids), -1)
        return ids.to_numpy(), matrix, norms.to_numpy()

    for batch in batches:
        results = []
        for a, b, left, right in zip(*batch.columns):
            left_ids, left_matrix, left_norms = unpack(left)
            right_ids, right_matrix, right_norms = unpack(right)
            is_linked = (
                left_matrix @ right_matrix.T / np.outer(left_norms, right_norms)
                >= threshold
            )
            link_counts = np.append(is_linked.sum(axis=1), is_linked.sum(axis=0))
            columns = np.broadcast_arrays(
                a.as_py(), b.as_py(), np.append(left_ids, right_ids), link_counts
            )
            results.append(np.array(columns)[:, link_counts > 0])
        yield dict(zip(("a", "b", "vec_id", "links"), np.hstack(results)))
