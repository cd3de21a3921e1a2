"""Metrics for how well relatedness predicts equivalence, used to tune study parameters."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partkin.functions.text import nulls_to_empty, unquote
from partkin.operators.filters import filter_category_pair, filter_optional_category
from partkin.operators.joins import (
    add_lookup_column,
    exists_join,
    lookup_join,
    exists_join_yn,
    plain_join,
    skew_join,
)
from partkin.operators.pairs import find_shared_groups, drop_self_pairs
from partkin.operators.sequences import running_totals, top_k, with_surrogate_ids
from partkin.plans.direct import (
    add_manufacturer,
    count_matches,
    direct_pairs,
    label_direct_pairs,
)
from partkin.plans.keyed import count_visitors_by_key, keyed_catalog, to_valid_key_pairs
from partkin.plans.two_hop import (
    count_distinct_pairs,
    count_two_hop_matches,
    keyed_memberships,
)
from partkin.schemas import PAIR_COLUMNS
from partkin.sources.scratch import materialize, materialize_with_metrics

# Maximum taxonomy nodes per key to inline as an array on each pair. Keys with more use a join.
MAX_INLINE_NODES = 32
_NUM_DEPTHS = 4


def _known_rate_aggregates() -> list[Column]:
    pair_count = F.count("*")
    known_count = F.count_if("is_known")
    return [
        pair_count.alias("pairs"),
        known_count.alias("known_pairs"),
        (known_count / pair_count).alias("known_rate"),
    ]


def rate_by_category_pair(links: DataFrame, equivalences: DataFrame) -> DataFrame:
    """Compute the fraction of related pairs that are known equivalents, per category pair."""
    pairs = (
        to_valid_key_pairs(links)
        .groupBy(*nulls_to_empty("category1", "category2"), *PAIR_COLUMNS)
        .count()
    )
    return (
        exists_join(pairs, to_valid_key_pairs(equivalences), PAIR_COLUMNS, "is_known")
        .groupBy("category1", "category2")
        .agg(F.sum("count").alias("edge_rows"), *_known_rate_aggregates())
    )


def weight_threshold_curve(labeled_pairs: DataFrame) -> DataFrame:
    """Compute precision and recall over labeled pairs at each maximum-weight threshold."""
    counts_by_weight = (
        labeled_pairs.filter(F.col("weight").isNotNull())
        .groupBy(F.col("weight").alias("max_weight"))
        .agg(F.count("*").alias("rows"), count_matches().alias("matches"))
    )
    curve = running_totals(
        counts_by_weight, "max_weight", {"kept_rows": "rows", "kept_matches": "matches"}
    )
    return curve.select(
        "max_weight",
        "kept_rows",
        "kept_matches",
        (F.col("kept_matches") / F.col("kept_rows")).alias("match_rate"),
        F.try_divide("kept_matches", "kept_matches_overall").alias("recall"),
    )


def _taxonomy_nodes(catalog_raw: DataFrame) -> DataFrame:
    """Return one row per key and ancestor taxonomy ``node``, stopping before the first blank level.

    Each node is encoded as an integer such that ``node % _NUM_DEPTHS`` is its path length.
    """
    path = F.array(*map(unquote, ("ihsclass", "ihscategory", "subcategory")), F.lit(""))
    part_paths = keyed_catalog(catalog_raw).select("part_key", path.alias("path"))
    depths = F.sequence(F.lit(0), F.array_position("path", "").cast("int") - 1)
    nodes = part_paths.withColumn("depth", F.explode(depths))
    nodes = nodes.select("part_key", F.slice("path", 1, F.col("depth")).alias("path"))
    nodes = skew_join(
        nodes, with_surrogate_ids(nodes.select("path").distinct(), "path"), "path"
    )
    node_id = F.col("id").cast("long") * _NUM_DEPTHS + F.size("path")
    return nodes.select("part_key", node_id.alias("node")).distinct()


def rate_by_taxonomy_match(
    links: DataFrame, equivalences: DataFrame, catalog_raw: DataFrame
) -> DataFrame:
    """Compute the known-equivalent rate by the number of taxonomy levels a related pair shares.

    The depth is -1 if either part is missing from the catalog. To avoid join fan-out, each pair
    stays a single row and intersects the node arrays of its two keys. Only keys with more than
    ``MAX_INLINE_NODES`` nodes fall back to a join.
    """
    tagged_dfs = [
        to_valid_key_pairs(df).select(*PAIR_COLUMNS, F.lit(is_link).alias("by_link"))
        for df, is_link in ((links, True), (equivalences, False))
    ]
    flags = F.bool_or("by_link").alias("is_direct"), F.bool_or(~F.col("by_link")).alias(
        "is_known"
    )
    pairs = (
        drop_self_pairs(reduce(DataFrame.union, tagged_dfs))
        .groupBy(*PAIR_COLUMNS)
        .agg(*flags)
    )
    pairs = pairs.filter("is_direct")

    nodes = materialize(_taxonomy_nodes(catalog_raw))
    node_lists = top_k(nodes, "part_key", ["node"], MAX_INLINE_NODES + 1)
    node_lists = materialize(
        node_lists.groupBy("part_key").agg(F.collect_list("node").alias("nodes"))
    )
    node_cols = ("nodes1", "nodes2")
    for part_col, node_col in zip(PAIR_COLUMNS, node_cols):
        pairs = add_lookup_column(pairs, node_lists, part_col, node_col, "left")
    exceeds_limit = F.greatest(*map(F.size, node_cols)) > MAX_INLINE_NODES
    depths = F.transform(F.array_intersect(*node_cols), lambda node: node % _NUM_DEPTHS)
    # Pairs whose node lists may be truncated keep their keys for the fallback join.
    # All other pairs are aggregated into counts.
    counts, metrics = materialize_with_metrics(
        pairs.select(
            *[
                F.when(exceeds_limit, F.col(part_col)).alias(part_col)
                for part_col in PAIR_COLUMNS
            ],
            F.array_max(depths).alias("depth"),
            "is_known",
        )
        .groupBy(*PAIR_COLUMNS, "depth")
        .agg(F.count("*").alias("pairs"), F.count_if("is_known").alias("known")),
        open_pairs=F.count("part1"),
    )
    if metrics["open_pairs"]:
        shared_nodes = find_shared_groups(
            counts.select(*PAIR_COLUMNS).dropna(), nodes, "part_key"
        )
        max_depths = shared_nodes.groupBy(*PAIR_COLUMNS).agg(
            F.max(F.col("node") % _NUM_DEPTHS).alias("deepest")
        )
        counts = counts.join(max_depths, list(PAIR_COLUMNS), "left")
        counts = counts.withColumn("depth", F.coalesce("deepest", "depth"))
    shared_depth = F.coalesce("depth", F.lit(-1)).cast("int").alias("shared_depth")
    pair_count = F.sum("pairs")
    known_count = F.sum("known")
    return counts.groupBy(shared_depth).agg(
        pair_count.alias("pairs"),
        known_count.alias("known_pairs"),
        (known_count / pair_count).alias("known_rate"),
    )


def _direct_or_known_pairs(
    links: DataFrame, equivalences: DataFrame, category: str
) -> DataFrame:
    endpoints = F.stack(F.lit(2), "part1", "category1", "part2", "category2").alias(
        "part", "category"
    )
    category_links = links.filter(
        (F.col("category1") == category) | (F.col("category2") == category)
    )
    parts = filter_optional_category(
        to_valid_key_pairs(category_links).select(endpoints), category
    )
    parts = parts.select("part").distinct()
    known = to_valid_key_pairs(equivalences)
    for part_col in PAIR_COLUMNS:
        known = skew_join(known, parts.toDF(part_col), part_col, "left_semi")
    direct = to_valid_key_pairs(filter_category_pair(links, category, category))
    tagged_pairs = direct.select(
        *PAIR_COLUMNS, F.lit(True).alias("by_link")
    ).unionByName(known.select(*PAIR_COLUMNS, F.lit(False).alias("by_link")))
    flags = F.bool_or("by_link").alias("is_direct"), F.bool_or(~F.col("by_link")).alias(
        "is_known"
    )
    return drop_self_pairs(tagged_pairs).groupBy(*PAIR_COLUMNS).agg(*flags)


def direct_versus_two_hop(
    links: DataFrame, equivalences: DataFrame, category: str
) -> DataFrame:
    """Count a category's pairs by whether they are direct, two-hop and known.

    Direct and known pairs are few enough to check individually. Two-hop-only pairs are far more
    numerous, so their count is derived by subtracting the direct or known two-hop pairs from the
    two-hop total.
    """
    memberships = materialize(keyed_memberships(links, category).drop("weight"))
    pairs = materialize(_direct_or_known_pairs(links, equivalences, category))
    two_hop = find_shared_groups(pairs.select(*PAIR_COLUMNS), memberships, "part")
    flag_cols = ["is_direct", "is_two_hop", "is_known"]
    flag_counts = (
        exists_join(pairs, two_hop, PAIR_COLUMNS, "is_two_hop", plain_join)
        .groupBy(*flag_cols)
        .count()
    )
    flag_counts = materialize(flag_counts.withColumnRenamed("count", "pairs"))
    two_hop_only = (
        count_distinct_pairs(memberships)
        .union(flag_counts.filter("is_two_hop").select(-F.col("pairs")))
        .select(F.lit(False), F.lit(True), F.lit(False), F.sum("pairs"))
    )
    return flag_counts.union(two_hop_only).filter(F.col("pairs") > 0)


def audience_normalized_weights(
    links: DataFrame, log: DataFrame, equivalences: DataFrame, category: str
) -> DataFrame:
    """Score each direct pair as its weight divided by the geometric mean of its visitor counts."""
    direct = to_valid_key_pairs(filter_category_pair(links, category, category))
    pairs = direct.groupBy(*PAIR_COLUMNS).agg(F.max("weight").alias("weight"))
    pairs = exists_join_yn(
        pairs, to_valid_key_pairs(equivalences), PAIR_COLUMNS, "isfff", plain_join
    )
    visitor_counts = count_visitors_by_key(filter_optional_category(log, category))
    for part_col, users_col in zip(PAIR_COLUMNS, ("users1", "users2")):
        pairs = lookup_join(pairs, visitor_counts, part_col, users_col, default=0)
    score = F.try_divide(
        "weight", F.sqrt(F.col("users1").cast("double") * F.col("users2"))
    )
    return pairs.select(
        *PAIR_COLUMNS, "weight", "users1", "users2", score.alias("score"), "isfff"
    )


def run_metrics(
    links: DataFrame,
    equivalences: DataFrame,
    groups: DataFrame,
    catalog: DataFrame,
    category: str,
    first_max_weight: int,
    second_max_weight: int,
) -> DataFrame:
    """Compute both studies' counters as ``metric``/``value`` rows without running the studies.

    The counters use aggregations instead of accumulators, so task retries never double-count.
    ``over_weight_2`` counts the rows dropped by the second manufacturer step: each pair with a
    weight between the two thresholds counts once per manufacturer of its first part in the
    cleaned ``catalog``.
    """
    weight = F.col("weight")
    direct_counts = label_direct_pairs(links, equivalences, category, category).agg(
        F.count("*").alias("valid_categories"),
        count_matches().alias("direct_matches"),
        F.count_if(weight > first_max_weight).alias("over_weight_1"),
    )
    is_dropped = F.lit(second_max_weight < first_max_weight) & (
        weight > second_max_weight
    )
    over_threshold = direct_pairs(links, category, category).filter(is_dropped)
    dropped = add_manufacturer(
        over_threshold, catalog, first_max_weight, "part1", "manu1"
    )
    metric_dfs = [
        direct_counts,
        dropped.agg(F.count("*").alias("over_weight_2")),
        groups.agg(F.count("*").alias("groups_processed")),
        count_two_hop_matches(links, equivalences, category).toDF("two_hop_matches"),
    ]
    return reduce(
        DataFrame.union, [df.unpivot([], None, "metric", "value") for df in metric_dfs]
    )
