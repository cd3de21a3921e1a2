"""Search co-occurrence analysis, used to derive related-part links and shared designs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from partkin.functions.aggregates import value_at_max
from partkin.functions.utc import MICROS_PER_HOUR, MICROS_PER_MINUTE, time_bucket
from partkin.functions.visitors import visitor_digest
from partkin.graph.triangles import list_triangles
from partkin.operators.activity import split_by_activity
from partkin.operators.counting import count_distinct_by
from partkin.operators.joins import exists_join, lookup_join, skew_join
from partkin.operators.pairs import (
    TILE_SIDE,
    pairs_within_group,
    find_shared_groups,
    tiled_join,
    drop_self_pairs,
)
from partkin.plans.keyed import keyed_searches, deduplicate_searches
from partkin.schemas import PAIR_COLUMNS
from partkin.sources.scratch import materialize, materialize_with_count

_BASKET_KEYS = ["visitor", "hour"]
_CATEGORY_COLUMNS = ["category1", "category2"]
_SPAN_COLUMNS = ["part", "category", "first", "last"]


def most_frequent_categories(search_log: DataFrame) -> DataFrame:
    """Return the most frequently searched non-empty ``category`` for each ``part_key``."""
    searches = deduplicate_searches(keyed_searches(search_log), "part_key", "category")
    category_counts = (
        searches.filter(F.col("category") != "").groupBy("part_key", "category").count()
    )
    return category_counts.groupBy("part_key").agg(
        value_at_max("category", "count").alias("category")
    )


def build_related_parts(search_log: DataFrame, within_minutes: int = 30) -> DataFrame:
    """Link A to B, weighted by distinct visitors who searched B up to ``within_minutes`` after A.

    Time is bucketed into slots of ``within_minutes``, so a link ends in the slot where it starts
    or in the next one. A link depends only on each key's first and last search in a slot (its
    span), so only spans are paired, regardless of how often a visitor repeats a search.

    Links outnumber searches, so categories are joined to the searches before pairing. Each
    low-activity visitor's links are generated and deduplicated in a single task, then shuffled
    once for counting.
    """
    max_gap_micros = within_minutes * MICROS_PER_MINUTE
    time = F.unix_micros("search_ts").alias("time")
    slot = time_bucket(F.col("time"), max_gap_micros).alias("slot")
    searches = keyed_searches(search_log).select(
        visitor_digest(), time, F.col("part_key").alias("part")
    )
    categories = most_frequent_categories(search_log)
    searches = materialize(
        lookup_join(searches, categories, "part", "category", default="")
    )
    within_gap = (F.col("last2") >= F.col("first1")) & (
        F.col("first2") - F.col("last1") <= max_gap_micros
    )

    def build_links(
        df: DataFrame, pair_spans: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        spans = df.withColumn("slot", slot).groupBy(
            "visitor", "slot", "part", "category"
        )
        spans = spans.agg(F.min("time").alias("first"), F.max("time").alias("last"))
        return drop_self_pairs(pair_spans(spans)).filter(within_gap)

    low_activity, high_activity = split_by_activity(searches, slot)
    low_activity_links = build_links(low_activity, _pair_spans_windowed)
    high_activity_links = (
        None if high_activity is None else build_links(high_activity, _pair_spans_tiled)
    )
    links = count_distinct_by(
        low_activity_links,
        [*PAIR_COLUMNS, *_CATEGORY_COLUMNS],
        "visitor",
        "weight",
        high_activity_links,
    )
    return links.select(*PAIR_COLUMNS, F.col("weight").cast("int"), *_CATEGORY_COLUMNS)


def _suffixed_span_columns(suffix: int) -> list[Column]:
    return [F.col(name).alias(f"{name}{suffix}") for name in _SPAN_COLUMNS]


def _pair_spans_windowed(spans: DataFrame) -> DataFrame:
    """Pair each span with its visitor's spans in the same or next slot, using a window function."""
    lookahead_window = Window.partitionBy("visitor").orderBy("slot").rangeBetween(0, 1)
    with_candidates = spans.withColumn(
        "later",
        F.collect_list(F.struct(*_suffixed_span_columns(2))).over(lookahead_window),
    )
    return with_candidates.select(
        "visitor", *_suffixed_span_columns(1), F.inline("later")
    )


def _pair_spans_tiled(spans: DataFrame) -> DataFrame:
    """Return the same pairs as ``_pair_spans_windowed``, spreading each visitor across tasks."""
    spans = materialize(spans)
    slots = F.explode(F.array("slot", F.col("slot") + 1)).alias("slot")
    source_spans = spans.select("visitor", slots, *_suffixed_span_columns(1))
    return tiled_join(
        source_spans,
        spans.select("visitor", "slot", *_suffixed_span_columns(2)),
        ["visitor", "slot"],
    )


def frequent_part_sets(
    search_log: DataFrame, min_users: int = 5, large_basket_threshold: int = TILE_SIDE
) -> DataFrame:
    """Find sets of two or three keys searched within a clock hour by at least ``min_users`` users.

    Uses the Apriori algorithm: only frequent keys are paired, and only triples whose three pairs
    are frequent become candidates, so a basket's triples are never enumerated. Support counts
    distinct visitors rather than baskets, which MLlib's FP-growth cannot express.
    """
    hour = time_bucket(F.unix_micros("search_ts"), MICROS_PER_HOUR).alias("hour")
    basket_items = keyed_searches(search_log).select(
        visitor_digest(), hour, F.col("part_key").alias("part")
    )
    basket_items = materialize(
        _filter_frequent_entries(basket_items.distinct(), min_users)
    )

    basket_pairs = _generate_basket_pairs(
        basket_items, min_users, large_basket_threshold
    )
    basket_pairs = materialize(
        basket_pairs.select(
            *_BASKET_KEYS, F.concat_ws(" ", *PAIR_COLUMNS).alias("part")
        )
    )
    frequent_pairs = materialize(_find_frequent_items(basket_pairs, min_users))

    part_keys = F.split("part", " ")
    triangles = list_triangles(
        frequent_pairs.select(part_keys[0].alias("part1"), part_keys[1].alias("part2"))
    )
    # A basket contains a triple if and only if it contains two of the triple's pairs.
    candidates = triangles.select(
        F.array_join("corners", " ").alias("triple"),
        F.array_join(F.slice("corners", 1, 2), " ").alias("part1"),
        F.array_join(F.slice("corners", 2, 2), " ").alias("part2"),
    )
    frequent_basket_pairs = materialize(
        skew_join(basket_pairs, frequent_pairs, "part", "left_semi")
    )
    basket_triples = find_shared_groups(
        candidates, frequent_basket_pairs, "part"
    ).withColumnRenamed("triple", "part")
    itemsets = frequent_pairs.union(_find_frequent_items(basket_triples, min_users))
    return itemsets.select(
        F.col("part").alias("part_keys"), F.size(part_keys).alias("set_size"), "users"
    )


def _find_frequent_items(basket_items: DataFrame, min_users: int) -> DataFrame:
    support = count_distinct_by(basket_items, "part", "visitor", "users")
    return support.filter(F.col("users") >= min_users)


def _filter_frequent_entries(basket_items: DataFrame, min_users: int) -> DataFrame:
    return skew_join(
        basket_items,
        _find_frequent_items(basket_items, min_users).drop("users"),
        "part",
    )


def _generate_basket_pairs(
    basket_items: DataFrame, min_users: int, large_basket_threshold: int
) -> DataFrame:
    """Generate the candidate frequent pairs in each basket.

    Large baskets, such as those of scrapers, are not fully self-joined. A frequent pair in a large
    basket either also occurs in a small basket, in which case it is looked up, or consists of keys
    that are frequent among the large baskets alone.
    """
    basket_sizes = basket_items.groupBy(*_BASKET_KEYS).count()
    large_baskets, num_large_baskets = materialize_with_count(
        basket_sizes.filter(F.col("count") > large_basket_threshold)
    )
    if not num_large_baskets:
        return pairs_within_group(basket_items, _BASKET_KEYS, "part", both_orders=False)
    basket_items = materialize(
        exists_join(basket_items, large_baskets, _BASKET_KEYS, "is_large")
    )
    large_basket_items = basket_items.filter("is_large").drop("is_large")
    small_basket_items = basket_items.filter(~F.col("is_large")).drop("is_large")
    small_basket_pairs = pairs_within_group(
        small_basket_items, _BASKET_KEYS, "part", both_orders=False
    )
    shared_pairs = find_shared_groups(
        small_basket_pairs.select(*PAIR_COLUMNS).distinct(), large_basket_items, "part"
    )
    frequent_in_large = _filter_frequent_entries(large_basket_items, min_users)
    large_basket_pairs = pairs_within_group(
        frequent_in_large, _BASKET_KEYS, "part", both_orders=False
    )
    return small_basket_pairs.unionByName(
        shared_pairs.unionByName(large_basket_pairs).distinct()
    )
