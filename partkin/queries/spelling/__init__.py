"""Queries on part number spelling variants, typos and prefix searches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from partkin.plans import spelling
from partkin.sources.tables import InputTables


def part_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each normalized part key with its variant count and most common spelling."""
    tables = InputTables(spark, data_dir)
    return spelling.spelling_variants(tables.search_log, tables.related_parts)


def correct_mistyped_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match searched part numbers missing from the catalog to a catalog number one edit away."""
    tables = InputTables(spark, data_dir)
    return spelling.correct_mistyped_searches(tables.search_log, tables.catalog_raw)


def complete_partial_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match searches for part number prefixes to their candidate catalog parts."""
    tables = InputTables(spark, data_dir)
    return spelling.complete_partial_numbers(tables.search_log, tables.catalog_raw)
