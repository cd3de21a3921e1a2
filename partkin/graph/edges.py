"""Graph construction from links or equivalences."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partkin.operators.pairs import to_undirected_pairs
from partkin.plans.keyed import to_valid_key_pairs
from partkin.schemas import PAIR_COLUMNS


def build_undirected_edges(pairs: DataFrame) -> DataFrame:
    """Build undirected edges, excluding self-loops and empty keys."""
    return to_undirected_pairs(to_valid_key_pairs(pairs))


def compute_degrees(edges: DataFrame) -> DataFrame:
    """Return each ``part_key`` with its ``degree`` (number of neighbours)."""
    endpoints = edges.select(F.explode(F.array(*PAIR_COLUMNS)).alias("part_key"))
    return endpoints.groupBy("part_key").agg(F.count("*").alias("degree"))
