"""Sourcing queries for buyers: replacement parts, their manufacturers and single-source parts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from partkin.plans import sourcing
from partkin.queries import DEFAULT_CATEGORY, DEFAULT_MAX_WEIGHT
from partkin.sources.scratch import new_scratch_path
from partkin.sources.tables import InputTables, write_table


def manufacturer_substitution_matrix(
    spark: SparkSession,
    data_dir: str,
    *,
    category: str = DEFAULT_CATEGORY,
    max_weight: int = DEFAULT_MAX_WEIGHT,
) -> DataFrame:
    """Summarize related and equivalent parts for each pair of manufacturers."""
    tables = InputTables(spark, data_dir)
    return sourcing.substitution_matrix(
        tables.related_parts,
        tables.equivalence_pairs,
        tables.catalog_raw,
        category,
        max_weight,
    )


def top_substitute_candidates(
    spark: SparkSession, data_dir: str, *, limit: int = 5
) -> DataFrame:
    """Return each part's most strongly related parts that are not yet known equivalents."""
    tables = InputTables(spark, data_dir)
    return sourcing.find_substitute_candidates(
        tables.related_parts, tables.equivalence_pairs, limit
    )


def ranked_known_alternatives(
    spark: SparkSession, data_dir: str, *, limit: int = 3
) -> DataFrame:
    """Write and return each part's most popular known replacements and their manufacturers."""
    tables = InputTables(spark, data_dir)
    alternatives = sourcing.rank_alternatives(
        tables.equivalence_pairs, tables.search_log, tables.catalog_raw, limit
    )
    return write_table(alternatives, new_scratch_path(spark, "alternatives"))


def single_source_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find searched parts that have only one manufacturer, even when equivalents are included."""
    tables = InputTables(spark, data_dir)
    search_log = tables.search_log
    equivalences = tables.equivalence_pairs
    return sourcing.single_source_parts(search_log, tables.catalog_raw, equivalences)


def manufacturer_exit_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the parts and visitors left without a supplier if each manufacturer stopped selling."""
    tables = InputTables(spark, data_dir)
    search_log = tables.search_log
    equivalences = tables.equivalence_pairs
    return sourcing.manufacturer_exit_impact(
        search_log, tables.catalog_raw, equivalences
    )


def obsolete_part_replacements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return end-of-life parts with their demand and the best replacement still in production."""
    tables = InputTables(spark, data_dir)
    search_log = tables.search_log
    equivalences = tables.equivalence_pairs
    return sourcing.obsolete_part_replacements(
        search_log, tables.catalog_raw, equivalences
    )
