"""Find parts with similar sets of bridges using an exact set similarity join.

The join uses prefix and positional filtering (Xiao et al., "Efficient Similarity Joins for Near
Duplicate Detection", 2008). With each part's bridges ordered by ascending frequency, two similar
parts must share one of their rarer bridges, so sharing only a hub does not make them candidates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from partkin.operators.joins import skew_join
from partkin.operators.pairs import canonicalize_pairs, tiled_join
from partkin.plans.two_hop import memberships_of_all_categories
from partkin.schemas import PAIR_COLUMNS
from partkin.sources.scratch import materialize

_BRIDGE_KEYS = ["category", "bridge"]
_PART_KEYS = ["category", "part"]

# Relaxes the filters so that floating-point rounding never drops a pair exactly at the threshold.
_FLOAT_SAFETY_FACTOR = 1 - 1e-9


def find_similar_parts(links: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Return all same-category pairs with a Jaccard similarity of at least ``threshold``.

    Only parts with two or more bridges are considered.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must be above 0 and at most 1, got {threshold}")
    ranked = materialize(
        _rank_bridges(materialize(memberships_of_all_categories(links)))
    )
    smaller, larger = (
        ranked.withColumnsRenamed(
            {name: f"{name}{suffix}" for name in ("part", "size", "rest")}
        )
        for suffix in "12"
    )
    candidates = _generate_candidate_pairs(smaller, larger, threshold)
    candidate_bridges = skew_join(
        candidates, smaller.select(*_BRIDGE_KEYS, "part1"), ["category", "part1"]
    )
    shared_bridges = skew_join(
        candidate_bridges, larger, [*_BRIDGE_KEYS, "part2"], "left_semi"
    )
    similarity = F.count("*") / (F.col("sizes") - F.count("*"))
    scored = shared_bridges.groupBy("category", *PAIR_COLUMNS, "sizes").agg(
        similarity.alias("similarity")
    )
    return canonicalize_pairs(
        scored.filter(F.col("similarity") >= threshold).drop("sizes")
    )


def _rank_bridges(memberships: DataFrame) -> DataFrame:
    """Return memberships of shared bridges, annotated with ``size`` and ``rest``.

    ``size`` is the part's total bridge count, and ``rest`` counts its bridges that are at least
    as popular as the current one.

    Window partitions have one row per popularity value instead of one per bridge. With m
    memberships there are fewer than sqrt(2m) distinct values, so a part with a very large number
    of bridges cannot overload a task.
    """
    popularity = memberships.groupBy(*_BRIDGE_KEYS).agg(
        F.count("*").alias("popularity")
    )
    with_popularity = skew_join(memberships, popularity, _BRIDGE_KEYS)
    part_window = Window.partitionBy(*_PART_KEYS)
    buckets = with_popularity.groupBy(*_PART_KEYS, "popularity").count()
    buckets = buckets.select(
        *_PART_KEYS,
        "popularity",
        F.sum("count").over(part_window).alias("size"),
        F.sum("count").over(part_window.orderBy(F.desc("popularity"))).alias("rest"),
    )
    eligible_buckets = buckets.filter((F.col("size") > 1) & (F.col("popularity") > 1))
    return skew_join(
        with_popularity, eligible_buckets, [*_PART_KEYS, "popularity"]
    ).drop("popularity")


def _generate_candidate_pairs(
    smaller: DataFrame, larger: DataFrame, threshold: float
) -> DataFrame:
    """Return pairs that share a bridge and have enough remaining bridges to reach the threshold."""
    min_overlap_ratio = threshold / (1 + threshold) * _FLOAT_SAFETY_FACTOR
    size1, size2, rest1, rest2 = map(F.col, ("size1", "size2", "rest1", "rest2"))
    prefix_matches = tiled_join(
        smaller.filter(rest1 >= min_overlap_ratio * 2 * size1),
        larger.filter(
            rest2
            >= min_overlap_ratio * (size2 + F.greatest(threshold * size2, F.lit(2)))
        ),
        _BRIDGE_KEYS,
    )
    return (
        prefix_matches.filter(
            (size1 < size2) | ((size1 == size2) & (F.col("part1") < F.col("part2")))
        )
        .filter(F.least(rest1, rest2) >= min_overlap_ratio * (size1 + size2))
        .select("category", *PAIR_COLUMNS, (size1 + size2).alias("sizes"))
        .distinct()
    )
