"""Approximate queries that use sketches to bound memory usage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from partkin.plans import sketches
from partkin.sources.scratch import new_scratch_path
from partkin.sources.tables import InputTables, write_table


def approx_unique_users_per_part(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct visitors per category and part."""
    return sketches.approx_unique_users_per_part(
        InputTables(spark, data_dir).search_log
    )


def approx_audience_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct visitors per month, per quarter and overall from stored daily sketches."""
    daily_sketches = sketches.daily_audience_sketches(
        InputTables(spark, data_dir).search_log
    )
    return sketches.audience_rollup(
        write_table(daily_sketches, new_scratch_path(spark, "daily_sketches"))
    )


def approx_weight_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weight quantiles per category pair, for use in choosing thresholds."""
    return sketches.weight_quantiles(InputTables(spark, data_dir).related_parts)


def approx_most_searched_parts(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.001
) -> DataFrame:
    """Find heavy hitters: parts that account for at least ``min_share`` of all searches."""
    return sketches.most_searched_parts(
        InputTables(spark, data_dir).search_log, min_share
    )


def approx_two_hop_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of two-hop neighbors of each part without enumerating the pairs."""
    return sketches.estimate_two_hop_reach(InputTables(spark, data_dir).related_parts)
