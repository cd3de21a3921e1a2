"""Approximate aggregations using mergeable, bounded-size sketches when exact ones are too costly."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partkin.functions.aggregates import estimate_distinct_count
from partkin.functions.text import nulls_to_empty, or_empty
from partkin.functions.utc import utc_date
from partkin.functions.visitors import visitor_key
from partkin.operators.joins import skew_join
from partkin.plans.keyed import keyed_searches
from partkin.plans.two_hop import memberships_of_all_categories
from partkin.sources.scratch import materialize

# An HLL sketch with 2^14 registers has a 0.8% standard error and uses at most 16 KB,
# and far less at low cardinality.
HLL_PRECISION = 14

# Cap the number of scan tasks, since a hot key's reducer merges one sketch from each of them.
_SCAN_TASKS = 20_000
# Frequent-items sketches are larger, so pre-merge them in this many tasks before the final merge.
_MERGE_TASKS = 256


def approx_unique_users_per_part(
    log: DataFrame, precision: int = HLL_PRECISION
) -> DataFrame:
    """Estimate distinct visitors per category and part key with a single shuffle of sketches."""
    sketch = F.hll_sketch_agg(F.xxhash64(visitor_key()), precision)
    grouped = keyed_searches(log).coalesce(_SCAN_TASKS).groupBy("category", "part_key")
    return grouped.agg(estimate_distinct_count(sketch).alias("users"))


def daily_audience_sketches(
    log: DataFrame, precision: int = HLL_PRECISION
) -> DataFrame:
    """Build one HLL ``sketch`` of visitors per UTC day and category."""
    day = utc_date("search_ts").alias("search_day")
    grouped = log.coalesce(_SCAN_TASKS).groupBy(day, *nulls_to_empty("category"))
    return grouped.agg(
        F.hll_sketch_agg(F.xxhash64(visitor_key()), precision).alias("sketch")
    )


def audience_rollup(daily_sketches: DataFrame) -> DataFrame:
    """Estimate monthly, quarterly and all-time distinct visitors, per category and site-wide."""
    month = F.trunc("search_day", "month").alias("month")
    merged_sketch = F.hll_union_agg("sketch")
    monthly_sketches = daily_sketches.groupBy(month, "category").agg(
        merged_sketch.alias("sketch")
    )
    periods = F.array(
        F.date_format("month", "yyyy-MM"),
        F.date_format("month", "yyyy-'Q'Q"),
        F.lit("all"),
    )
    scope = F.when(F.grouping("category") == 1, "site").otherwise("category")
    return (
        monthly_sketches.withColumn("period", F.explode(periods))
        .groupingSets([["period", "category"], ["period"]], "period", "category")
        .agg(
            scope.alias("scope"), estimate_distinct_count(merged_sketch).alias("users")
        )
        .select("scope", or_empty("category").alias("category"), "period", "users")
    )


def weight_quantiles(links: DataFrame, rank_error: float = 0.0002) -> DataFrame:
    """Compute exact min and max and approximate p50, p90 and p99 weights per category pair."""
    quantiles = F.percentile_approx(
        "weight", [0.5, 0.9, 0.99], math.ceil(1 / rank_error)
    )
    return (
        links.filter(F.col("weight").isNotNull())
        .coalesce(_SCAN_TASKS)
        .groupBy(*nulls_to_empty("category1", "category2"))
        .agg(
            F.count("*").alias("edge_rows"),
            F.min("weight").alias("min_weight"),
            *[
                quantiles[index].alias(name)
                for index, name in enumerate(("p50", "p90", "p99"))
            ],
            F.max("weight").alias("max_weight"),
        )
    )


def most_searched_parts(log: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find the most frequently searched keys (heavy hitters) in a single pass.

    The result includes every key with at least ``min_share`` of the searches and no key with less
    than half that share.

    A frequent-items sketch tracking ``k`` keys has an error below ``3.5 / k`` of the row count.
    It is sized for an error of ``min_share / 4``, and keys are reported when their estimated share
    is at least ``0.75 * min_share``.
    """
    max_items_tracked = F.lit(math.ceil(14 / min_share))
    partial_sketches = (
        keyed_searches(log)
        .withColumn("merge_task", F.spark_partition_id() % _MERGE_TASKS)
        .groupBy("merge_task")
        .agg(
            F.call_function(
                "approx_top_k_accumulate", F.col("part_key"), max_items_tracked
            ).alias("sketch"),
            F.count("*").alias("total"),
        )
    )
    # Group by a constant so that an empty log yields no rows instead of an unreadable sketch.
    merged = partial_sketches.groupBy(F.lit(True).alias("everything")).agg(
        F.call_function(
            "approx_top_k_combine", F.col("sketch"), max_items_tracked
        ).alias("sketch"),
        F.sum("total").alias("total"),
    )
    max_results = F.lit(math.ceil(2 / min_share))
    top_items = F.call_function("approx_top_k_estimate", F.col("sketch"), max_results)
    return (
        merged.select(F.inline(top_items).alias("part_key", "searches"), "total")
        .filter(F.col("searches") >= 0.75 * min_share * F.col("total"))
        .drop("total")
    )


def estimate_two_hop_reach(
    links: DataFrame, precision: int = HLL_PRECISION, tolerance: float = 0.02
) -> DataFrame:
    """Estimate, for each category and part, the number of parts that share a bridge with it.

    The lower bound is the size of the part's largest bridge, and the upper bound is the combined
    size of all its bridges. When the bounds agree within ``tolerance``, as they do for most members
    of a hub, they are used directly. Only the remaining parts merge their bridges' sketches, so a
    hub's sketch is rarely replicated.
    """
    bridge_keys = ["category", "bridge"]
    part_keys = ["category", "part"]
    memberships = materialize(memberships_of_all_categories(links))
    bridge_sizes = memberships.groupBy(*bridge_keys).count()
    bounds = materialize(
        skew_join(memberships, bridge_sizes, bridge_keys)
        .groupBy(*part_keys)
        .agg(
            F.count("*").alias("bridges"),
            F.max("count").alias("low"),
            (F.sum(F.col("count") - 1) + 1).alias("high"),
        )
    )
    parts_to_estimate = bounds.filter(F.col("high") > F.col("low") * (1 + tolerance))
    sketches = memberships.groupBy(*bridge_keys).agg(
        F.hll_sketch_agg("part", precision).alias("sketch")
    )
    estimates = (
        skew_join(
            skew_join(memberships, parts_to_estimate, part_keys, "left_semi"),
            sketches,
            bridge_keys,
        )
        .groupBy(*part_keys)
        .agg(estimate_distinct_count(F.hll_union_agg("sketch")).alias("estimate"))
    )
    reach = F.greatest("low", F.least("estimate", "high")).alias("reach")
    return bounds.join(estimates, part_keys, "left").select(
        "category", F.col("part").alias("part_key"), "bridges", reach
    )
