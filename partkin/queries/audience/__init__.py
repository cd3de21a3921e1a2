"""Audience analytics queries over the search log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from partkin import schemas
from partkin.jobs import audience as jobs
from partkin.plans import audience, cosearch
from partkin.plans.equivalence import parse_valid_groups
from partkin.queries import DEFAULT_CATEGORY
from partkin.sources.scratch import new_scratch_path
from partkin.sources.tables import InputTables
from partkin.sources.text import read_tsv


def unique_users_per_part(
    spark: SparkSession, data_dir: str, *, category: str = DEFAULT_CATEGORY
) -> DataFrame:
    """Return the exact distinct visitor count per raw part number in the category."""
    log_path = InputTables(spark, data_dir).path("search_log")
    output_path = new_scratch_path(spark, "part_users")
    jobs.unique_users_per_part(spark, log_path, output_path, category=category)
    return read_tsv(spark, output_path, schemas.PART_USERS)


def unique_users_all_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact distinct visitor count per raw part number across all categories."""
    return unique_users_per_part(spark, data_dir, category="")


def unique_users_without_robots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visitors and searches per part number, separating out crawler and scraper traffic."""
    output_path = new_scratch_path(spark, "users_without_robots")
    jobs.unique_users_without_robots(
        spark, InputTables(spark, data_dir).path("search_log"), output_path
    )
    return spark.read.parquet(f"{output_path}/counts")


def top_parts_per_category(
    spark: SparkSession, data_dir: str, *, limit: int = 10
) -> DataFrame:
    """Return the top parts by visitor count in each category, using normalized part keys."""
    return audience.top_parts_per_category(
        InputTables(spark, data_dir).search_log, limit
    )


def manufacturer_audience_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each category's visitors who searched for each manufacturer's parts."""
    tables = InputTables(spark, data_dir)
    return audience.manufacturer_audience_share(tables.search_log, tables.catalog_raw)


def equivalence_group_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total demand and the most popular member of each equivalence group."""
    tables = InputTables(spark, data_dir)
    return audience.compute_group_audience(
        parse_valid_groups(tables.equivalence_groups), tables.search_log
    )


def shared_audience_of_equivalents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the visitors who searched for both parts of each known equivalent pair."""
    tables = InputTables(spark, data_dir)
    return audience.shared_audience_of_equivalents(
        tables.equivalence_pairs, tables.search_log
    )


def monthly_part_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and first-time visitors per part and month, with the month-over-month change."""
    return audience.monthly_part_trends(InputTables(spark, data_dir).search_log)


def rolling_category_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact daily, rolling 7-day and rolling 30-day visitor counts per category."""
    return audience.rolling_category_audience(InputTables(spark, data_dir).search_log)


def build_related_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the related-parts summary from the search log, in the studies' input schema."""
    output_path = new_scratch_path(spark, "related_parts")
    jobs.build_related_parts(
        spark, InputTables(spark, data_dir).path("search_log"), output_path
    )
    return read_tsv(spark, output_path, schemas.RELATED_PARTS)


def frequent_part_sets(
    spark: SparkSession, data_dir: str, *, min_users: int = 5
) -> DataFrame:
    """Find frequent itemsets of two or three parts that visitors search for together."""
    return cosearch.frequent_part_sets(
        InputTables(spark, data_dir).search_log, min_users
    )
