"""Two-hop study: pair parts in one category that link to the same part in another category.

The shared neighbor is the *bridge*, and the parts that link to it are its *members*. For example,
two controllers that are both used with the same memory chip are likely substitutes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partkin.functions.parts import normalize_part_key
from partkin.functions.text import (
    or_empty,
    unquote_or_default,
    format_weight_pair,
    yes_no_flag,
)
from partkin.operators.filters import filter_cross_category, filter_max_weight
from partkin.operators.joins import (
    exists_join,
    lookup_join,
    exists_join_yn,
    plain_join,
    salted_join,
    skew_join,
)
from partkin.operators.pairs import (
    pairs_within_group,
    find_shared_groups,
    to_undirected_pairs,
    drop_self_pairs,
)
from partkin.operators.projections import project_by_name
from partkin.plans.keyed import (
    keyed_catalog,
    to_valid_key_pairs,
    known_pairs,
    normalize_pair_keys,
)
from partkin.schemas import PAIR_COLUMNS
from partkin.sources.scratch import materialize

# Bridges with more members than this are hubs. Smaller bridges generate few pairs per member.
HUB_MEMBER_THRESHOLD = 16


def collapse_bridge_edges(links: DataFrame, category: str) -> DataFrame:
    """Aggregate links by ``bridge`` and ``member`` into a max weight and an ``edge_rows`` count."""
    return (
        filter_cross_category(links, category)
        .groupBy(or_empty("part2").alias("bridge"), or_empty("part1").alias("member"))
        .agg(F.max("weight").alias("weight"), F.count("*").alias("edge_rows"))
    )


def memberships(links: DataFrame, category: str) -> DataFrame:
    """Return ``bridge``, ``part`` and max ``weight`` for a category, without normalizing parts."""
    edges = collapse_bridge_edges(links, category)
    return edges.select("bridge", F.col("member").alias("part"), "weight")


def keyed_memberships(links: DataFrame, category: str) -> DataFrame:
    """Return ``bridge``, ``part`` and max ``weight`` for a category, using normalized keys."""
    return memberships(to_valid_key_pairs(links), category)


def memberships_of_all_categories(links: DataFrame) -> DataFrame:
    """Return distinct ``category``, ``bridge`` and ``part`` rows, using normalized keys."""
    category = F.col("category1")
    cross_category_links = to_valid_key_pairs(
        links.filter((category != "") & ~category.eqNullSafe(F.col("category2")))
    )
    column_mapping = {"category1": "category", "part2": "bridge", "part1": "part"}
    return project_by_name(cross_category_links, column_mapping).distinct()


def two_hop_pairs(links: DataFrame, category: str) -> DataFrame:
    """Return one row per bridge and ordered member pair, without normalizing part numbers.

    ``weight`` holds the two members' weights for that bridge, formatted as ``w1:w2``.
    """
    return generate_member_pairs(memberships(links, category))


def _combined_weight_column() -> Column:
    return format_weight_pair(F.col("weight1"), F.col("weight2")).alias("weight")


def generate_member_pairs(members: DataFrame) -> DataFrame:
    """Generate the ``two_hop_pairs`` result from a precomputed ``memberships`` table."""
    return pairs_within_group(members, "bridge", "part").select(
        *PAIR_COLUMNS, _combined_weight_column()
    )


def label_two_hop_pairs(pairs: DataFrame, equivalences: DataFrame) -> DataFrame:
    """Normalize the pair keys and add the ``isfff`` label.

    Unlike direct labeling, this also normalizes the equivalence list.
    """
    return exists_join_yn(
        normalize_pair_keys(pairs),
        normalize_pair_keys(equivalences),
        PAIR_COLUMNS,
        "isfff",
        salted_join,
    )


def pair_and_label_members(members: DataFrame, equivalences: DataFrame) -> DataFrame:
    """Generate and label two-hop pairs from a materialized memberships table.

    Equivalent to ``generate_member_pairs`` followed by ``label_two_hop_pairs``. Each member is
    first joined to an array of its known equivalents within the same bridge, so pairs are labeled
    as they are generated and are never shuffled.
    """
    keyed_members = members.withColumn("key", normalize_part_key("part"))
    bridge_keys = materialize(keyed_members.select("bridge", "key").distinct())
    matched_pairs = find_shared_groups(
        normalize_pair_keys(equivalences).select(*PAIR_COLUMNS).distinct(),
        bridge_keys,
        "key",
    )
    equivalents_by_key = matched_pairs.groupBy(
        "bridge", F.col("part1").alias("key")
    ).agg(F.collect_list("part2").alias("known"))
    pairs = pairs_within_group(
        skew_join(keyed_members, equivalents_by_key, ["bridge", "key"], "left"),
        "bridge",
        "part",
    )
    label = yes_no_flag(F.array_contains("known1", F.col("key2")))
    return pairs.select("key1", "key2", _combined_weight_column(), label).toDF(
        *PAIR_COLUMNS, "weight", "isfff"
    )


def count_two_hop_matches(
    links: DataFrame, equivalences: DataFrame, category: str
) -> DataFrame:
    """Count the two-hop pairs labeled ``Y``, returning a single row with ``matches``.

    Avoids enumerating the pairs: for each bridge that contains both of its keys, a known pair
    contributes one match per combination of those keys' spelling variants in that bridge.
    """
    spelling_counts = materialize(
        collapse_bridge_edges(links, category)
        .groupBy("bridge", normalize_part_key("member").alias("part"))
        .count()
    )
    equivalent_pairs = (
        normalize_pair_keys(equivalences).select(*PAIR_COLUMNS).distinct()
    )
    matched_pairs = find_shared_groups(
        equivalent_pairs, spelling_counts.drop("count"), "part"
    )
    for part_col, count_col in zip(PAIR_COLUMNS, ("spellings1", "spellings2")):
        matched_pairs = skew_join(
            matched_pairs,
            spelling_counts.toDF("bridge", part_col, count_col),
            ["bridge", part_col],
        )
    is_self_pair = (F.col("part1") == F.col("part2")).cast("long")
    match_count = F.sum(F.col("spellings1") * (F.col("spellings2") - is_self_pair))
    return matched_pairs.agg(F.coalesce(match_count, F.lit(0)).alias("matches"))


def count_distinct_pairs(
    members: DataFrame, hub_threshold: int = HUB_MEMBER_THRESHOLD
) -> DataFrame:
    """Count the distinct ordered part pairs that share a bridge, as a single row with ``pairs``.

    The count is exact. Nearly all pairs come from hubs, and each is counted only at the largest
    hub its parts share. A hub's members are grouped into blocks by the full list of larger hubs
    they belong to, and pairs are counted from the block sizes wherever those lists are disjoint.
    Only pairs from small bridges are enumerated.
    """
    members_with_size = materialize(
        skew_join(members, members.groupBy("bridge").count(), "bridge")
    )
    hub_members = members_with_size.filter(F.col("count") > hub_threshold)
    hubs_by_size = F.sort_array(F.collect_list(F.struct("count", "bridge")), asc=False)[
        "bridge"
    ]
    blocks = materialize(
        hub_members.groupBy("part")
        .agg(hubs_by_size.alias("hubs"))
        .select("hubs", F.posexplode("hubs").alias("place", "bridge"))
        .groupBy("bridge", F.slice("hubs", 1, F.col("place")).alias("larger"))
        .count()
    )
    within_block_counts = blocks.filter(F.size("larger") == 0).select(
        (F.col("count") * (F.col("count") - 1)).alias("pairs")
    )
    cross_block_counts = (
        pairs_within_group(blocks, "bridge", "larger", both_orders=False)
        .filter(~F.arrays_overlap("larger1", "larger2"))
        .select(2 * F.col("count1") * F.col("count2"))
    )
    small_bridge_members = members_with_size.filter(
        F.col("count") <= hub_threshold
    ).drop("count")
    small_bridge_pairs = pairs_within_group(
        small_bridge_members, "bridge", "part", both_orders=False
    )
    small_bridge_pairs = materialize(
        small_bridge_pairs.select(*PAIR_COLUMNS).distinct()
    )
    already_counted_pairs = (
        find_shared_groups(small_bridge_pairs, hub_members.drop("count"), "part")
        .select(*PAIR_COLUMNS)
        .distinct()
    )
    non_hub_count = small_bridge_pairs.join(
        already_counted_pairs, list(PAIR_COLUMNS), "left_anti"
    ).agg(2 * F.count("*"))
    return (
        within_block_counts.union(cross_block_counts)
        .union(non_hub_count)
        .agg(F.sum("pairs").alias("pairs"))
    )


def score_two_hop_pairs(
    links: DataFrame, equivalences: DataFrame, category: str
) -> DataFrame:
    """Return one scored row per pair of parts that share a bridge.

    ``strength`` is the smaller of the two weights, summed over shared bridges. ``rarity_score`` is
    the Adamic-Adar index, which down-weights bridges with many members.
    """
    members = keyed_memberships(links, category).fillna({"weight": 0})
    bridge_sizes = members.groupBy("bridge").agg(F.count("*").alias("members"))
    members_with_size = skew_join(
        members, bridge_sizes.filter(F.col("members") > 1), "bridge"
    )
    pairs = pairs_within_group(
        members_with_size, ["bridge", "members"], "part", both_orders=False
    )
    pair_scores = pairs.groupBy(*PAIR_COLUMNS).agg(
        F.count("*").alias("bridges"),
        F.sum(F.least("weight1", "weight2")).alias("strength"),
        F.sum(1 / F.log("members")).alias("rarity_score"),
    )
    equivalent_pairs = to_undirected_pairs(to_valid_key_pairs(equivalences))
    return exists_join(
        pair_scores, equivalent_pairs, PAIR_COLUMNS, "is_equivalent", plain_join
    )


def bridge_yield(links: DataFrame, equivalences: DataFrame) -> DataFrame:
    """Count total and known-equivalent pairs per bridge without enumerating the pairs."""
    members = memberships_of_all_categories(links)
    group_cols = ["category", "bridge"]
    bridge_sizes = members.groupBy(*group_cols).agg(F.count("*").alias("members"))
    matched_pairs = find_shared_groups(
        drop_self_pairs(known_pairs(equivalences)), members, "part"
    )
    known_pair_counts = matched_pairs.groupBy(*group_cols).agg(
        F.count("*").alias("known_pairs")
    )
    return (
        bridge_sizes.filter(F.col("members") > 1)
        .withColumn("pairs", F.col("members") * (F.col("members") - 1))
        .join(known_pair_counts, group_cols, "left")
        .fillna(0)
        .withColumn("known_rate", F.col("known_pairs") / F.col("pairs"))
    )


def two_hop_with_manufacturers(
    links: DataFrame,
    equivalences: DataFrame,
    catalog_raw: DataFrame,
    category: str,
    max_weight: int,
) -> DataFrame:
    """Label distinct two-hop pairs up to ``max_weight``, one row per manufacturer combination."""
    members = filter_max_weight(keyed_memberships(links, category), max_weight).drop(
        "weight"
    )
    pairs = (
        pairs_within_group(members, "bridge", "part").select(*PAIR_COLUMNS).distinct()
    )
    labeled_pairs = exists_join_yn(
        pairs, to_valid_key_pairs(equivalences), PAIR_COLUMNS, "isfff", plain_join
    )
    manufacturer = unquote_or_default("manufacturer").alias("manufacturer")
    manufacturer_lookup = (
        keyed_catalog(catalog_raw).select("part_key", manufacturer).distinct()
    )
    return lookup_join(
        lookup_join(labeled_pairs, manufacturer_lookup, "part1", "manu1"),
        manufacturer_lookup,
        "part2",
        "manu2",
    )
