"""Near-duplicate detection with SimHash, using a grid-based range join on segment popcounts.

Each fingerprint is embedded as a point whose coordinates are the popcounts of its segments.
Flipping a bit changes one coordinate by one, so the Manhattan distance between two points is a
lower bound on the Hamming distance between their fingerprints. A range join on the points therefore
has no false negatives, and its candidate pairs are verified against the exact Hamming distance.

The range join uses a few grids instead of probing the hundreds of cells around a point. Points
within distance d differ on at most d axes. The axes are assigned round-robin to bands, with one
grid per combination of d bands: its cells span those bands and are one unit wide on every other
axis. Any two points within range share a cell in at least one grid.
"""

from __future__ import annotations

import math
from functools import partial, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partkin.llm.arrays import sizes_to_offsets, concat_ranges
from partkin.llm.components import assign_component_ids
from partkin.llm.documents import doc_id, filter_selected_rows, text_bytes, text_digest
from partkin.llm.steps import save, save_with_metrics
from partkin.llm.tasks import ColumnBatch, map_text_batches
from partkin.llm.words import WHITESPACE_LOWERCASE_TABLE, Words, hash_strings
from partkin.operators.joins import skew_join
from partkin.operators.pairs import tiled_join
from partkin.sources.scratch import drop_materialized

# Short segments preserve the most information, which keeps grid cells sparse in a large corpus.
SEGMENT_BITS = 2
NUM_SEGMENTS = 64 // SEGMENT_BITS

# Probability that two unrelated fingerprints have the same coordinate on a given axis.
_SEGMENT_COLLISION_PROB = math.comb(2 * SEGMENT_BITS, SEGMENT_BITS) / 4**SEGMENT_BITS
# Approximate cost of shuffling one row, measured in comparisons.
_COMPARISONS_PER_ROW = 10


def cluster_by_simhash(
    documents: DataFrame, shingle_words: int = 3, max_bits: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``digest``, ``fingerprint``, ``cluster`` and ``component_id`` per row.

    Fingerprints within Hamming distance ``max_bits`` share an edge, and each connected component
    is a cluster. ``cluster`` is one of its fingerprints and ``component_id`` is its minimum id.
    Identical fingerprints are deduplicated to a single point before the join.

    A text shorter than a shingle counts as one shingle. Null, empty and blank texts get fingerprint
    0 and are clustered like any other. Long texts are not truncated. Duplicate rows and rows with
    a null id are preserved; a cluster with only null ids has a null ``component_id``. Empty input
    returns an empty result.
    """
    if shingle_words < 1 or not 0 <= max_bits < NUM_SEGMENTS:
        raise ValueError(f"need shingle_words >= 1 and 0 <= max_bits < {NUM_SEGMENTS}")
    fingerprints = save(
        map_text_batches(
            documents.select(doc_id(), text_digest(), text_bytes()),
            partial(_compute_fingerprints, shingle_words=shingle_words),
            "doc_id long, digest long, fingerprint long",
        )
    )
    nodes = fingerprints.groupBy(F.col("fingerprint").alias("node")).agg(
        F.min("doc_id").alias("least_id")
    )
    points, metrics = save_with_metrics(
        nodes.withColumn("point", embed_fingerprint(F.col("node"))), points=F.count("*")
    )
    edges = range_join(points, max_bits, build_grid_masks(metrics["points"], max_bits))
    components = assign_component_ids(points.drop("point"), edges)
    drop_materialized(points)
    cluster_lookup = components.select(
        F.col("node").alias("fingerprint"), "cluster", "component_id"
    )
    return skew_join(fingerprints, cluster_lookup, "fingerprint")


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_bits: int = 2
) -> DataFrame:
    """Keep the minimum-id row of each ``cluster_by_simhash`` cluster, with all its columns.

    Ties on id are broken by the smallest text digest, and duplicate rows are kept only once.
    """
    clusters = cluster_by_simhash(documents, shingle_words, max_bits)
    min_id_rows = clusters.filter(F.col("doc_id").eqNullSafe(F.col("component_id")))
    representatives = min_id_rows.groupBy("doc_id", "cluster").agg(
        F.min("digest").alias("digest")
    )
    return filter_selected_rows(documents, representatives)


def _compute_fingerprints(batch: pa.RecordBatch, shingle_words: int) -> ColumnBatch:
    words = Words.split(batch["text"], WHITESPACE_LOWERCASE_TABLE)
    nonempty_rows = np.flatnonzero(words.counts)
    widths = np.minimum(words.counts[nonempty_rows], shingle_words)
    shingle_counts = words.counts[nonempty_rows] - widths + 1
    starts = concat_ranges(words.bounds[nonempty_rows], shingle_counts)
    hashes = hash_strings(
        words.phrases(starts, starts + np.repeat(widths, shingle_counts))
    )
    shingle_offsets = sizes_to_offsets(shingle_counts)[:-1]
    fingerprints = np.zeros(len(batch), np.int64)
    for bit in range(64):
        votes = np.add.reduceat(hashes >> bit & 1, shingle_offsets)
        fingerprints[nonempty_rows] |= (2 * votes > shingle_counts).astype(
            np.int64
        ) << bit
    return {
        "doc_id": batch["doc_id"],
        "digest": batch["digest"],
        "fingerprint": fingerprints,
    }


def embed_fingerprint(fingerprint: Column) -> Column:
    """Replace each segment of a fingerprint with its unary-encoded popcount."""
    unary = F.array(
        *(F.lit(2**count - 1).cast("long") for count in range(SEGMENT_BITS + 1))
    )
    coordinates = []
    for shift in range(0, 64, SEGMENT_BITS):
        segment = F.shiftrightunsigned(fingerprint, shift).bitwiseAND(
            2**SEGMENT_BITS - 1
        )
        coordinates.append(F.shiftleft(F.get(unary, F.bit_count(segment)), shift))
    return reduce(lambda point, coordinate: point.bitwiseOR(coordinate), coordinates)


def manhattan_distance(left: Column, right: Column) -> Column:
    """Return the Manhattan distance of two embedded points, which in unary is their XOR popcount."""
    return F.bit_count(left.bitwiseXOR(right))


def build_grid_masks(num_points: int, radius: int) -> list[int]:
    """Return one bitmask per grid that maps a point to its cell.

    More bands mean more grids with finer cells. The band count does not affect the resulting
    edges, so it is chosen to minimize the estimated cost for ``num_points``.
    """

    def estimate_cost(num_bands: int) -> float:
        points_per_cell = num_points * _SEGMENT_COLLISION_PROB ** (
            NUM_SEGMENTS * (num_bands - radius) / num_bands
        )
        return math.comb(num_bands, radius) * (_COMPARISONS_PER_ROW + points_per_cell)

    num_bands = min(
        range(min(radius + 2, NUM_SEGMENTS), NUM_SEGMENTS + 1), key=estimate_cost
    )
    segment_mask = 2**SEGMENT_BITS - 1
    masks = [
        sum(
            segment_mask << axis * SEGMENT_BITS
            for axis in range(NUM_SEGMENTS)
            if axis % num_bands not in spanned_bands
        )
        for spanned_bands in combinations(range(num_bands), radius)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def range_join(points: DataFrame, radius: int, masks: list[int]) -> DataFrame:
    """Return unique edges ``a < b`` within ``radius`` among distinct (``node``, ``point``) rows."""
    all_masks = F.array(*(F.lit(mask).cast("long") for mask in masks))
    cell_points = points.select(
        "node", "point", F.explode(all_masks).alias("grid")
    ).select(
        "grid", F.col("point").bitwiseAND(F.col("grid")).alias("cell"), "node", "point"
    )
    candidates = tiled_join(
        cell_points.toDF("grid", "cell", "a", "point_a"),
        cell_points.toDF("grid", "cell", "b", "point_b"),
        ["grid", "cell"],
    ).filter(
        (F.col("a") < F.col("b"))
        & (manhattan_distance(F.col("point_a"), F.col("point_b")) <= radius)
    )
    diff_bits = F.col("point_a").bitwiseXOR(F.col("point_b"))
    first_shared_grid = F.coalesce(
        *(F.when(diff_bits.bitwiseAND(mask) == 0, mask) for mask in masks)
    )
    within_radius = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= radius
    return candidates.filter(
        within_radius & (F.col("grid") == first_shared_grid)
    ).select("a", "b")
