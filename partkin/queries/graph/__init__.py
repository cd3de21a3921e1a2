"""Queries on the related-parts and equivalence graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partkin.functions.parts import normalize_part_key
from partkin.graph import chains, communities, components, levels, pagerank, triangles
from partkin.graph.edges import build_undirected_edges
from partkin.plans.equivalence import parse_valid_groups
from partkin.plans.keyed import to_valid_key_pairs
from partkin.queries import DEFAULT_CATEGORY
from partkin.sources.scratch import new_scratch_path
from partkin.sources.tables import InputTables, write_table


def equivalence_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the connected components of the equivalence graph."""
    tables = InputTables(spark, data_dir)
    groups = parse_valid_groups(tables.equivalence_groups)
    classes = components.equivalence_classes(groups, tables.equivalence_pairs)
    return write_table(classes, new_scratch_path(spark, "equivalence_classes"))


def label_direct_pairs_transitive(
    spark: SparkSession, data_dir: str, *, category: str = DEFAULT_CATEGORY
) -> DataFrame:
    """Label direct pairs by whether their equivalence is listed, listed in reverse or transitive."""
    tables = InputTables(spark, data_dir)
    return chains.label_transitive_pairs(
        tables.related_parts, tables.equivalence_pairs, category
    )


def relation_levels_from_top_part(
    spark: SparkSession, data_dir: str, *, start: str | None = None
) -> DataFrame:
    """Compute each part's hop distance from ``start``, which defaults to the most popular part."""
    tables = InputTables(spark, data_dir)
    if start is None:
        start_nodes = levels.get_most_popular_part(tables.search_log)
    else:
        start_nodes = spark.range(1).select(
            normalize_part_key(F.lit(start)).alias("part_key")
        )
    return levels.compute_relation_levels(
        to_valid_key_pairs(tables.related_parts), start_nodes
    )


def relation_level_of_equivalents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine whether each known equivalent pair is connected by one, two or three hops."""
    tables = InputTables(spark, data_dir)
    pairs = build_undirected_edges(tables.equivalence_pairs)
    return levels.compute_pair_relation_levels(
        pairs, build_undirected_edges(tables.related_parts)
    )


def part_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank of each part in the weighted related-parts graph."""
    return pagerank.pagerank(
        pagerank.build_weighted_arcs(InputTables(spark, data_dir).related_parts)
    )


def part_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of densely connected parts, such as those used in one type of design."""
    return communities.detect_communities(
        build_undirected_edges(InputTables(spark, data_dir).related_parts)
    )


def part_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute local clustering coefficients: high within part families, low for companion parts."""
    return triangles.clustering(
        build_undirected_edges(InputTables(spark, data_dir).related_parts)
    )
