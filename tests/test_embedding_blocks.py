"""Tests for blockwise computation of part embeddings on synthetic graphs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from partkin.graph import blocks
from partkin.learning.embeddings import compute_part_embeddings
from partkin.operators.pairs import to_undirected_pairs
from tests.support import to_tuples, work_done


def make_cliques(spark, n_parts: int):
    """Build edges for six-part cliques, each with one part connected to a shared hub."""
    sibling_expr = "explode(sequence(id - id % 6, id)) sibling"
    pairs_df = spark.range(n_parts).selectExpr("id", sibling_expr)
    endpoint_exprs = "hex(id) part1", "if(id % 6 = 0, 'HUB', hex(sibling)) part2"
    return to_undirected_pairs(pairs_df.selectExpr(*endpoint_exprs))


def test_embeddings_are_not_shuffled_per_edge(spark):
    n_parts, vector_bytes = 12_000, 32 * 8
    with work_done(spark) as metrics:
        assert (
            len(compute_part_embeddings(make_cliques(spark, n_parts)).collect())
            == n_parts + 1
        )
    assert 0 < metrics["bytes_written"] < 5 * n_parts * vector_bytes


@pytest.mark.parametrize("dimensions, iterations", [(32, 4), (101, 1)])
def test_blockwise_embeddings_match_dense_reference(
    spark, monkeypatch, dimensions, iterations
):
    monkeypatch.setattr(blocks, "ARCS_PER_BLOCK", 50)
    cross_edges_df = spark.range(60).selectExpr(
        "hex(id) part1", "hex(id * id % 67) part2"
    )
    edges_df = to_undirected_pairs(make_cliques(spark, 48).union(cross_edges_df))
    initial_vector = F.array(
        *[F.hash("part_key", F.lit(f"x{n}")) / 2.0**31 for n in range(dimensions)]
    )
    rows = to_tuples(
        compute_part_embeddings(edges_df, dimensions, iterations).select(
            "*", initial_vector
        )
    )
    keys, actual, expected = zip(*rows)
    adjacency = np.zeros((len(keys), len(keys)))
    for a, b in to_tuples(edges_df):
        adjacency[keys.index(a), keys.index(b)] = adjacency[
            keys.index(b), keys.index(a)
        ] = 1
    for _ in range(iterations):
        expected = (
            (adjacency + np.eye(len(keys))) / np.sqrt(adjacency.sum(axis=0)) @ expected
        )
        expected /= np.linalg.norm(expected, axis=1, keepdims=True)
    assert np.array(actual) == pytest.approx(expected, abs=1e-12)


def test_empty_graph_has_no_embeddings(spark):
    assert not compute_part_embeddings(
        spark.createDataFrame([], "part1 string, part2 string")
    ).collect()
