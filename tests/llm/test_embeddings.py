from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from partkin.llm import embeddings
from partkin.llm.lattice import NEIGHBOURS, LatticeHash, nearest_points
from partkin.llm.steps import save
from tests.llm.corpora import table
from tests.support import assert_same_rows

SCHEMA = "vec_id long, embedding array<float>"


def l2_normalize(matrix):
    return matrix / np.linalg.norm(matrix, axis=-1, keepdims=True)


def make_vectors_at_cosine(rng, vectors, cosine):
    """Return random unit vectors with the given cosine similarity to the input unit vectors."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        noise - vectors * (noise * vectors).sum(axis=-1, keepdims=True)
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def brute_force_duplicates(matrix):
    normalized = l2_normalize(matrix.astype(np.float32).astype(float))
    adjacency = normalized @ normalized.T >= 0.9
    groups = np.arange(len(matrix))
    while (
        groups != (min_labels := np.where(adjacency, groups, len(matrix)).min(axis=1))
    ).any():
        groups = min_labels
    return adjacency.sum(axis=1) - 1, groups


def run(spark, matrix):
    result_df = embeddings.group_similar_embeddings(
        table(spark, list(enumerate(matrix.tolist())), SCHEMA)
    )
    return np.array(
        sorted(result_df.select("vec_id", "n_links", "component_id").collect())
    ).T[1:]


def test_decoding_returns_nearest_lattice_point():
    points = np.random.default_rng(0).normal(0, 3, (2000, 8))
    nearest = nearest_points(points)
    assert (
        len(np.unique(NEIGHBOURS, axis=0)) == 240
        and ((NEIGHBOURS**2).sum(axis=1) == 2).all()
    )
    assert (nearest.sum(axis=1) % 2 == 0).all() and (
        np.ptp(nearest % 1, axis=1) == 0
    ).all()
    assert ((points - nearest) @ NEIGHBOURS.T <= 1 + 1e-9).all()


@pytest.mark.parametrize("vectors", [10**3, 10**7])
def test_lsh_tables_maintain_recall_across_dataset_sizes(vectors):
    rng = np.random.default_rng(1)
    first = l2_normalize(rng.normal(size=(1000, 64)))
    second = make_vectors_at_cosine(rng, first, 0.9)
    lsh = LatticeHash.design(vectors, 0.9, 0.97, 8, 0)
    collisions = [
        lsh.keys(first, n) == lsh.keys(second, n)[:, :1] for n in range(lsh.tables)
    ]
    assert np.hstack(collisions).any(axis=1).mean() >= 0.93


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(2)
    base = l2_normalize(rng.normal(size=(600, 64)))
    above = make_vectors_at_cosine(rng, base[:400], 0.901)
    below = make_vectors_at_cosine(rng, base[400:], 0.899)
    matrix = np.vstack([base, 7 * above, below])
    (degrees, _), (expected_degrees, _) = run(spark, matrix), brute_force_duplicates(
        matrix
    )
    assert (degrees <= expected_degrees).all()
    assert degrees.sum() >= 0.93 * expected_degrees.sum() > 700


def test_link_counts_are_exact_for_large_groups(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "BLOCK_VECTORS", 16)
    rng = np.random.default_rng(3)
    first, second, third = l2_normalize(rng.normal(size=(3, 64)))
    at_threshold = make_vectors_at_cosine(rng, second, 0.9)
    matrix = np.vstack(
        [
            np.tile(first, (200, 1)),
            make_vectors_at_cosine(rng, np.tile(first, (200, 1)), 0.998),
            make_vectors_at_cosine(rng, np.tile(second, (60, 1)), 0.99999),
            make_vectors_at_cosine(rng, np.tile(at_threshold, (60, 1)), 0.99999),
            make_vectors_at_cosine(rng, np.tile(third, (30, 1)), 0.99),
        ]
    )
    expected_degrees, expected_groups = brute_force_duplicates(matrix)
    assert 59 < expected_degrees[400:460].mean() < 119
    degrees, groups = run(spark, matrix)
    assert (
        degrees.tolist() == expected_degrees.tolist()
        and groups.tolist() == expected_groups.tolist()
    )


def test_links_wide_clusters_through_boundary_vectors(spark, monkeypatch):
    """Check that clusters are linked when only their boundary vectors are similar.

    Each arc has four vectors: the endpoints are cluster leaders 42 degrees apart, and the
    middle two form the only link between the clusters.
    """
    large_scale_lsh = LatticeHash.design(10**7, 0.9, 0.97, 8, 0)
    monkeypatch.setattr(LatticeHash, "design", lambda *_: large_scale_lsh)
    rng = np.random.default_rng(4)
    angles = np.radians([0, 8.4, 33.8, 42.2])
    start = l2_normalize(rng.normal(size=(100, 1, 64)))
    arcs = np.cos(angles)[:, None] * start + np.sin(angles)[
        :, None
    ] * make_vectors_at_cosine(rng, start, 0)
    matrix = arcs.reshape(-1, 64)
    leader_offset = F.get(F.lit([0, -1, 1, 0]), (F.col("vec_id") % 4).cast("int"))
    cluster_columns = {
        "node": F.col("vec_id") + leader_offset,
        "angle": F.abs(leader_offset) * math.radians(8.41),
    }
    monkeypatch.setattr(
        embeddings, "_clump", lambda df, *_: save(df.withColumns(cluster_columns))
    )

    (degrees, groups), (expected_degrees, expected_groups) = run(
        spark, matrix
    ), brute_force_duplicates(matrix)
    assert (
        expected_degrees.tolist() == [1, 2, 2, 1] * 100
        and (degrees <= expected_degrees).all()
    )
    assert (groups == expected_groups)[3::4].mean() >= 0.93


def test_handles_invalid_and_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    rows = [
        *enumerate(invalid_vectors, 100),
        (-3, [1.0, 2.0]),
        (-3, [1.0, 2.0]),
        (4, [1e30, 2e30]),
        (5, [1e-30, 2e-30]),
        (6, [1.0, 2.0, 0.0]),
        (7, [-1.0, -2.0]),
        (None, [1.0, 2.0]),
    ]
    expected = [(vec_id, 0, vec_id, True) for vec_id in [6, 7, None, *range(100, 112)]]
    expected += [(-3, 2, -3, True), (4, 2, -3, False), (5, 2, -3, False)]
    assert_same_rows(
        embeddings.group_similar_embeddings(table(spark, rows, SCHEMA)), expected
    )


def test_empty_input(spark):
    assert embeddings.group_similar_embeddings(table(spark, [], SCHEMA)).collect() == []
