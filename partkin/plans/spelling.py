"""Spelling variants, typo correction and prefix completion for searched part numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partkin.functions.aggregates import value_at_max
from partkin.functions.parts import normalize_part_key
from partkin.functions.text import evaluate_once
from partkin.operators.joins import skew_join
from partkin.plans.keyed import (
    count_visitors_by_key,
    keyed_catalog,
    keyed_searches,
    deduplicate_searches,
)
from partkin.schemas import PAIR_COLUMNS
from partkin.sources.scratch import materialize


def spelling_variants(log: DataFrame, links: DataFrame) -> DataFrame:
    """Return each key's occurrence count, number of spellings and most frequent spelling."""
    part_numbers = log.select("part_number").union(
        links.select(F.explode(F.array(*PAIR_COLUMNS)))
    )
    return (
        part_numbers.groupBy("part_number")
        .count()
        .withColumn("part_key", evaluate_once(normalize_part_key("part_number")))
        .filter(F.col("part_key") != "")
        .groupBy("part_key")
        .agg(
            F.sum("count").alias("occurrences"),
            F.count("*").alias("spellings"),
            value_at_max("part_number", "count").alias("usual_spelling"),
        )
    )


def _split_by_catalog_match(
    demand: DataFrame, catalog_raw: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return searched keys missing from the catalog and all catalog keys, both with demand counts."""
    catalog_keys = (
        keyed_catalog(catalog_raw)
        .select("part_key", F.lit(True).alias("listed"))
        .distinct()
    )
    all_keys = materialize(demand.join(catalog_keys, "part_key", "full").fillna(0))
    unmatched = all_keys.filter(F.col("listed").isNull()).withColumnRenamed(
        "part_key", "searched_key"
    )
    return unmatched.drop("listed"), all_keys.filter("listed").drop("listed")


def _hash_deletion_variants(
    keys: DataFrame, other_keys: DataFrame, position_col: str
) -> DataFrame:
    """Hash each single-character deletion variant of each key.

    ``position_col`` names the output column for the deleted position, where 0 means no deletion.

    Keys whose length is not within one of any length in ``other_keys`` cannot match and are
    skipped. This avoids generating a variant per character for very long inputs such as pasted lists.
    """
    key = F.col(keys.columns[0])
    other_length = F.length(other_keys.columns[0])
    valid_lengths = other_keys.select(
        F.explode(F.sequence(other_length - 1, other_length + 1)).alias("size")
    ).distinct()
    eligible_keys = skew_join(
        keys.withColumn("size", F.length(key)), valid_lengths, "size", "left_semi"
    )
    positions = eligible_keys.select(
        key, F.explode(F.sequence(F.lit(0), "size")).alias(position_col)
    )
    variant = F.concat(
        F.left(key, F.col(position_col) - 1), F.substr(key, F.col(position_col) + 1)
    )
    return positions.withColumn("rest", F.xxhash64(variant))


def correct_mistyped_searches(log: DataFrame, catalog_raw: DataFrame) -> DataFrame:
    """Suggest the catalog key at edit distance 1 with the most visitors for each unmatched key.

    Uses symmetric deletion: two keys at edit distance 1 become equal after deleting one character
    from either or both. Keys that share a deletion variant differ from it by at most one character,
    so the alphabet size bounds the number of rows per join key.
    """
    unmatched, catalog_demand = _split_by_catalog_match(
        count_visitors_by_key(log), catalog_raw
    )
    searched_keys = unmatched.select("searched_key")
    catalog_keys = catalog_demand.select("part_key")
    searched_pos = F.col("typed_gap")
    catalog_pos = F.col("listed_gap")
    fuzzy_matches = (
        _hash_deletion_variants(searched_keys, catalog_keys, "typed_gap")
        .join(
            _hash_deletion_variants(catalog_keys, searched_keys, "listed_gap"), "rest"
        )
        .filter(
            (searched_pos == catalog_pos) | (F.least(searched_pos, catalog_pos) == 0)
        )
        .filter(F.levenshtein("searched_key", "part_key", 1) == 1)
        .select("searched_key", "part_key")
        .distinct()
    )
    suggestions = (
        fuzzy_matches.join(catalog_demand, "part_key")
        .groupBy("searched_key")
        .agg(
            F.count("*").alias("candidates"),
            value_at_max("part_key", "users").alias("suggestion"),
        )
    )
    return unmatched.join(suggestions, "searched_key", "left").fillna(0)


def complete_partial_numbers(log: DataFrame, catalog_raw: DataFrame) -> DataFrame:
    """Return unmatched keys that are prefixes of catalog keys, with the most searched completion.

    Catalog keys are aggregated by prefix before the join, so a one-letter search matches a single
    row instead of a large fraction of the catalog.
    """
    searches = deduplicate_searches(keyed_searches(log), "part_key")
    demand = searches.groupBy("part_key").agg(F.count("*").alias("searches"))
    unmatched, catalog_demand = _split_by_catalog_match(demand, catalog_raw)
    prefix_lengths = F.sequence(F.lit(1), F.length("part_key") - 1)
    completions = (
        catalog_demand.filter(F.length("part_key") > 1)
        .withColumn("size", F.explode(prefix_lengths))
        .groupBy(F.left("part_key", "size").alias("searched_key"))
        .agg(
            F.count("*").alias("completions"),
            value_at_max("part_key", "searches").alias("best_completion"),
        )
    )
    return unmatched.join(completions, "searched_key")
