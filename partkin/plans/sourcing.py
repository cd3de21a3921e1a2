"""Second-source analysis: replacement parts, their manufacturers, and single-source risk."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partkin.functions.aggregates import value_at_max
from partkin.functions.text import unquote
from partkin.operators.counting import count_distinct_by
from partkin.operators.filters import filter_category_pair, filter_max_weight
from partkin.operators.joins import (
    add_lookup_column,
    exists_join,
    lookup_join,
    plain_join,
    skew_join,
)
from partkin.operators.pairs import (
    symmetrize_pairs,
    to_undirected_pairs,
    drop_self_pairs,
)
from partkin.operators.sequences import top_k
from partkin.plans.keyed import (
    count_visitors_by_key,
    keyed_catalog,
    to_valid_key_pairs,
    known_pairs,
    manufacturer_lists_by_key,
    manufacturers_by_key,
    visitors_by_key,
)
from partkin.schemas import PAIR_COLUMNS, VISITOR_COLUMNS
from partkin.sources.scratch import materialize

# Catalog lifecycle values for in-production and end-of-life parts.
IN_PRODUCTION_STATUSES = ("new", "active")
END_OF_LIFE_STATUSES = ("last orders", "retired")


def substitution_matrix(
    links: DataFrame,
    equivalences: DataFrame,
    catalog_raw: DataFrame,
    category: str,
    max_weight: int,
) -> DataFrame:
    """Aggregate related pairs, known equivalents and total weight per manufacturer pair."""
    direct = filter_max_weight(
        filter_category_pair(links, category, category), max_weight
    )
    direct = drop_self_pairs(to_valid_key_pairs(direct))
    pairs = direct.groupBy(*PAIR_COLUMNS).agg(F.max("weight").alias("weight"))
    labeled_pairs = exists_join(
        pairs, to_valid_key_pairs(equivalences), PAIR_COLUMNS, "is_known", plain_join
    )
    manufacturers = manufacturers_by_key(catalog_raw)
    # Pre-aggregate over the first part before the second join so the two fan-outs do not multiply.
    partial_totals = (
        add_lookup_column(labeled_pairs, manufacturers, "part1", "manu1")
        .groupBy("manu1", "part2")
        .agg(
            F.count("*").alias("pairs"),
            F.count_if("is_known").alias("known_pairs"),
            F.sum("weight").alias("total_weight"),
        )
    )
    totals = [
        F.sum(name).alias(name) for name in ("pairs", "known_pairs", "total_weight")
    ]
    return (
        add_lookup_column(partial_totals, manufacturers, "part2", "manu2")
        .groupBy("manu1", "manu2")
        .agg(*totals)
    )


def find_substitute_candidates(
    links: DataFrame, equivalences: DataFrame, limit: int
) -> DataFrame:
    """Return each part's top related parts in the same category, excluding known equivalents."""
    category = F.col("category1")
    same_category_links = links.filter(
        (category != "") & (category == F.col("category2"))
    )
    pairs = (
        drop_self_pairs(
            to_valid_key_pairs(same_category_links.filter(F.col("weight") > 0))
        )
        .groupBy(*PAIR_COLUMNS)
        .agg(F.max("weight").alias("weight"))
        .join(
            symmetrize_pairs(to_valid_key_pairs(equivalences)).distinct(),
            list(PAIR_COLUMNS),
            "left_anti",
        )
        .toDF("part_key", "candidate", "weight")
    )
    ranked = top_k(pairs, "part_key", [F.desc("weight"), "candidate"], limit)
    return ranked.select("part_key", "place", "candidate", "weight")


def rank_alternatives(
    equivalences: DataFrame, log: DataFrame, catalog_raw: DataFrame, limit: int
) -> DataFrame:
    """Return each part's top known replacements by visitor count, with their manufacturers."""
    pairs = drop_self_pairs(known_pairs(equivalences)).toDF("part_key", "alternative")
    with_visitor_counts = lookup_join(
        pairs, count_visitors_by_key(log), "alternative", "users", default=0
    )
    ranked = top_k(
        with_visitor_counts, "part_key", [F.desc("users"), "alternative"], limit
    )
    ranked = ranked.select("part_key", "place", "alternative", "users")
    manufacturer_lists = manufacturer_lists_by_key(catalog_raw)
    return lookup_join(
        ranked, manufacturer_lists, "alternative", "manufacturers", default=F.array()
    )


def _find_single_source_parts(
    catalog_raw: DataFrame, equivalences: DataFrame
) -> DataFrame:
    """Return keys that, together with all their ``equivalents``, have only one ``manufacturer``."""
    # A set has exactly one manufacturer if and only if its min equals its max, so tracking these
    # two values per part avoids collecting an unbounded set.
    manufacturer_bounds = (
        manufacturers_by_key(catalog_raw)
        .groupBy("part_key")
        .agg(
            F.min("manufacturer").alias("least"),
            F.max("manufacturer").alias("greatest"),
        )
    )
    symmetric_pairs = symmetrize_pairs(
        to_undirected_pairs(to_valid_key_pairs(equivalences))
    )
    equivalent_bounds = (
        skew_join(
            symmetric_pairs,
            manufacturer_bounds.withColumnRenamed("part_key", "part2"),
            "part2",
            "left",
        )
        .groupBy(F.col("part1").alias("part_key"))
        .agg(
            F.count("*").alias("equivalents"),
            F.min("least").alias("least_other"),
            F.max("greatest").alias("greatest_other"),
        )
    )
    return (
        manufacturer_bounds.join(equivalent_bounds, "part_key", "left")
        .filter(
            F.least("least", "least_other") == F.greatest("greatest", "greatest_other")
        )
        .select("part_key", F.col("least").alias("manufacturer"), "equivalents")
        .fillna(0)
    )


def single_source_parts(
    log: DataFrame, catalog_raw: DataFrame, equivalences: DataFrame
) -> DataFrame:
    """Return searched parts that have a single manufacturer, even including their equivalents."""
    return _find_single_source_parts(catalog_raw, equivalences).join(
        count_visitors_by_key(log), "part_key"
    )


def manufacturer_exit_impact(
    log: DataFrame, catalog_raw: DataFrame, equivalences: DataFrame
) -> DataFrame:
    """Count the parts and visitors left without a supplier if each manufacturer exited the market."""
    single_source = materialize(
        _find_single_source_parts(catalog_raw, equivalences).drop("equivalents")
    )
    affected_visitors = add_lookup_column(
        visitors_by_key(log), single_source, "part_key", "manufacturer"
    )
    count_dfs = [
        count_distinct_by(single_source, "manufacturer", "part_key", "stranded_parts"),
        count_distinct_by(
            affected_visitors, "manufacturer", VISITOR_COLUMNS, "stranded_users"
        ),
    ]
    impact = count_distinct_by(
        manufacturers_by_key(catalog_raw), "manufacturer", "part_key", "parts"
    )
    for count_df in count_dfs:
        impact = impact.join(count_df, "manufacturer", "left")
    return impact.fillna(0)


def obsolete_part_replacements(
    log: DataFrame, catalog_raw: DataFrame, equivalences: DataFrame
) -> DataFrame:
    """Return end-of-life parts with their visitor counts and in-production replacements.

    A part is end-of-life only if every manufacturer marks it so. Records with an unknown lifecycle
    are ignored. ``best_replacement`` is the replacement with the most visitors, or null if there
    are no replacements.
    """
    lifecycle = F.lower(F.trim(unquote("lifecycle")))
    parts = materialize(
        keyed_catalog(
            catalog_raw.filter(
                lifecycle.isin(*IN_PRODUCTION_STATUSES, *END_OF_LIFE_STATUSES)
            )
        )
        .groupBy("part_key")
        .agg(F.bool_or(lifecycle.isin(*IN_PRODUCTION_STATUSES)).alias("is_made"))
        .join(count_visitors_by_key(log), "part_key", "left")
        .fillna(0)
    )
    in_production = parts.filter("is_made").drop("is_made")
    replacements = (
        add_lookup_column(known_pairs(equivalences), in_production, "part2", "users")
        .groupBy(F.col("part1").alias("part_key"))
        .agg(
            F.count("*").alias("replacements"),
            value_at_max("part2", "users").alias("best_replacement"),
        )
    )
    end_of_life = parts.filter(~F.col("is_made")).drop("is_made")
    return end_of_life.join(replacements, "part_key", "left").fillna(0)
