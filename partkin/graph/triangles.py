"""Triangle enumeration and local clustering coefficients."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partkin.graph.edges import compute_degrees
from partkin.operators.joins import skew_join
from partkin.operators.pairs import orient_pairs_by_size, pairs_within_group
from partkin.schemas import PAIR_COLUMNS
from partkin.sources.scratch import ensure_materialized


def list_triangles(edges: DataFrame) -> DataFrame:
    """Return one row per triangle, with its sorted vertices in ``corners``.

    Each edge is oriented away from its lower-degree endpoint, and a triangle is found at the vertex
    with two outgoing edges. With m edges, out-degree is at most sqrt(2m) and close to zero for a
    hub, which avoids generating all pairs of a hub's neighbours.
    """
    edges = ensure_materialized(edges)
    oriented_edges = (
        orient_pairs_by_size(edges, compute_degrees(edges))
        .select("smaller", "larger")
        .toDF("owner", "part")
    )
    wedges = pairs_within_group(oriented_edges, "owner", "part", both_orders=False)
    closed_wedges = skew_join(wedges, edges, PAIR_COLUMNS, "left_semi")
    return closed_wedges.select(
        F.sort_array(F.array("owner", *PAIR_COLUMNS)).alias("corners")
    )


def clustering(edges: DataFrame) -> DataFrame:
    """Compute each part's ``degree``, ``triangles`` count and local ``clustering`` coefficient."""
    edges = ensure_materialized(edges)
    vertices = list_triangles(edges).select(F.explode("corners").alias("part_key"))
    triangle_counts = vertices.groupBy("part_key").agg(F.count("*").alias("triangles"))
    neighbour_pairs = F.col("degree") * (F.col("degree") - 1.0) / 2
    parts = compute_degrees(edges).join(triangle_counts, "part_key", "left").fillna(0)
    return parts.withColumn("clustering", F.try_divide("triangles", neighbour_pairs))
