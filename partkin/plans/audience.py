"""Exact distinct visitor counts by part, group, manufacturer and category."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from partkin.functions.text import nulls_to_empty
from partkin.functions.utc import utc_date, utc_day_number, utc_hour
from partkin.functions.visitors import visitor_digest
from partkin.operators.counting import count_distinct_by, count_distinct_across_members
from partkin.operators.filters import filter_optional_category
from partkin.operators.joins import exists_join, lookup_join, skew_join
from partkin.operators.pairs import find_shared_groups, to_undirected_pairs
from partkin.operators.sequences import top_k
from partkin.plans.equivalence import group_memberships, with_group_digest
from partkin.plans.keyed import (
    to_valid_key_pairs,
    keyed_searches,
    manufacturers_by_key,
    fill_null_strings,
    deduplicate_searches,
    visitors_by_key,
)
from partkin.schemas import PAIR_COLUMNS, VISITOR_COLUMNS
from partkin.sources.scratch import materialize

# Bot detection: user agent keywords, and the maximum part numbers a human searches per hour.
BOT_KEYWORDS = ("bot", "crawler", "spider")
MAX_HUMAN_PARTS_PER_HOUR = 25


def unique_users_per_part(
    search_log: DataFrame, category: str | None = None
) -> DataFrame:
    """Count distinct visitors per raw part number as ``cnt``, optionally within one category."""
    searches = fill_null_strings(filter_optional_category(search_log, category))
    return count_distinct_by(searches, "part_number", VISITOR_COLUMNS, "cnt")


def top_parts_per_category(search_log: DataFrame, limit: int) -> DataFrame:
    """Return each category's top part keys by visitor count, with their share of its visitors."""
    searches = keyed_searches(search_log)
    part_counts = count_distinct_by(
        searches, ["category", "part_key"], VISITOR_COLUMNS, "users"
    )
    totals = count_distinct_by(searches, "category", VISITOR_COLUMNS, "category_users")
    top_parts = top_k(part_counts, "category", [F.desc("users"), "part_key"], limit)
    reach = (F.col("users") / F.col("category_users")).alias("reach")
    return top_parts.join(totals, "category").select(
        "category", "place", "part_key", "users", reach
    )


def manufacturer_audience_share(
    search_log: DataFrame, catalog_raw: DataFrame
) -> DataFrame:
    """Compute the share of each category's visitors who searched for each manufacturer's parts."""
    searches = keyed_searches(search_log).select(
        "category", "part_key", visitor_digest()
    )
    visits = materialize(searches.distinct())
    parts = visits.select("category", "part_key").distinct()
    manufacturer_parts = materialize(
        lookup_join(
            parts, manufacturers_by_key(catalog_raw), "part_key", "manufacturer"
        )
    )
    group_keys = ["category", "manufacturer"]
    audiences = count_distinct_across_members(
        manufacturer_parts, visits, "part_key", within="category"
    ).join(
        manufacturer_parts.groupBy(*group_keys).agg(
            F.count("*").alias("parts_searched")
        ),
        group_keys,
    )
    totals = count_distinct_by(visits, "category", "visitor", "category_users")
    return skew_join(audiences, totals, "category").select(
        *group_keys,
        F.col("total").alias("users"),
        "parts_searched",
        (F.col("total") / F.col("category_users")).alias("share"),
    )


def compute_group_audience(groups: DataFrame, search_log: DataFrame) -> DataFrame:
    """Count distinct visitors across each group line's members and find its top member."""
    groups = materialize(
        groups.select("line_id", F.array_remove("members", "").alias("members"))
    )
    audiences = count_distinct_across_members(
        group_memberships(groups), visitors_by_key(search_log), "part_key"
    )
    group_lines = with_group_digest(groups).withColumn(
        "members", F.size("members").cast("long")
    )
    group_stats = skew_join(group_lines, audiences, "digest", "left").fillna(0)
    column_mapping = {
        "total": "users",
        "leader": "top_member",
        "leader_size": "top_users",
    }
    return group_stats.select("line_id", "members", *column_mapping).withColumnsRenamed(
        column_mapping
    )


def shared_audience_of_equivalents(
    equivalences: DataFrame, search_log: DataFrame
) -> DataFrame:
    """Compute per-part visitors, shared visitors and Jaccard overlap for each equivalent pair."""
    pairs = to_undirected_pairs(to_valid_key_pairs(equivalences))
    visits = visitors_by_key(search_log)
    shared = find_shared_groups(pairs, visits, "part_key")
    shared = shared.groupBy(*PAIR_COLUMNS).agg(F.count("*").alias("shared_users"))
    visitor_counts = visits.groupBy("part_key").count()
    for part_col, output_col in zip(PAIR_COLUMNS, ("users1", "users2")):
        pairs = lookup_join(pairs, visitor_counts, part_col, output_col, default=0)
    union_size = F.col("users1") + F.col("users2") - F.col("shared_users")
    pair_counts = pairs.join(shared, list(PAIR_COLUMNS), "left").fillna(0)
    return pair_counts.withColumn("overlap", F.try_divide("shared_users", union_size))


def detect_bots(
    search_log: DataFrame, hourly_limit: int = MAX_HUMAN_PARTS_PER_HOUR
) -> DataFrame:
    """Find visitors with a bot user agent or too many distinct part numbers in any clock hour."""
    searches = fill_null_strings(search_log).withColumn("hour", utc_hour("search_ts"))
    hourly_counts = count_distinct_by(
        searches, [*VISITOR_COLUMNS, "hour"], "part_number", "numbers"
    )
    has_bot_user_agent = F.col("ct_user_agent").rlike(f"(?i){'|'.join(BOT_KEYWORDS)}")
    bot_activity = hourly_counts.filter(
        (F.col("numbers") > hourly_limit) | has_bot_user_agent
    )
    return bot_activity.groupBy(*VISITOR_COLUMNS).agg(
        F.max("numbers").alias("peak_numbers_per_hour")
    )


def unique_users_without_robots(search_log: DataFrame, bots: DataFrame) -> DataFrame:
    """Count visitors and searches per raw part number, separately for humans and ``bots``."""
    searches = deduplicate_searches(
        fill_null_strings(search_log), "part_number", *VISITOR_COLUMNS
    )
    visits = searches.groupBy("part_number", *VISITOR_COLUMNS).count()
    is_bot = F.col("is_robot")
    return (
        exists_join(visits, bots, VISITOR_COLUMNS, "is_robot")
        .groupBy("part_number")
        .agg(
            F.count_if(~is_bot).alias("human_users"),
            F.count_if(is_bot).alias("robot_users"),
            F.sum(F.when(is_bot, 0).otherwise(F.col("count"))).alias("human_searches"),
            F.sum(F.when(is_bot, F.col("count")).otherwise(0)).alias("robot_searches"),
        )
    )


def monthly_part_trends(search_log: DataFrame) -> DataFrame:
    """Compute monthly visitors, new visitors and month-over-month change for each part key.

    Each collected set and window partition has at most one entry per month of the log.
    """
    months = F.sort_array(F.collect_set(F.trunc(utc_date("search_ts"), "month")))
    visitor_months = (
        keyed_searches(search_log)
        .groupBy("part_key", *VISITOR_COLUMNS)
        .agg(months.alias("months"))
    )
    monthly = (
        visitor_months.select(
            "part_key", F.posexplode("months").alias("earlier", "month_start")
        )
        .groupBy("part_key", "month_start")
        .agg(
            F.count("*").alias("users"),
            F.count_if(F.col("earlier") == 0).alias("new_users"),
        )
    )
    by_month = Window.partitionBy("part_key").orderBy("month_start")
    is_consecutive = F.lag("month_start").over(by_month) == F.add_months(
        "month_start", -1
    )
    previous_users = F.when(is_consecutive, F.lag("users").over(by_month)).otherwise(0)
    return monthly.withColumn("users_change", F.col("users") - previous_users)


def rolling_category_audience(
    search_log: DataFrame, window_days: Sequence[int] = (7, 30)
) -> DataFrame:
    """Count each category's distinct visitors per day and over trailing ``window_days`` windows.

    A visit counts until it leaves the window or is superseded by the visitor's next visit. The
    count is therefore a running sum of entry and exit events, which avoids exploding visits into
    every day of a window. Each window partition has at most one row per day of the log.
    """
    day = utc_day_number("search_ts").alias("day")
    visits = search_log.select(
        *nulls_to_empty("category", *VISITOR_COLUMNS), day
    ).distinct()
    next_visit_day = F.lead("day").over(
        Window.partitionBy("category", *VISITOR_COLUMNS).orderBy("day")
    )
    gap = F.least(next_visit_day - F.col("day"), F.lit(max(window_days)))
    cohorts = visits.withColumn("gap", gap).groupBy("category", "day", "gap").count()

    # Span 0 is a cohort's entry event; any other span is its exit from the window of that length.
    events = cohorts.withColumn("span", F.explode(F.lit([0, *window_days])))
    events = events.withColumn("day", F.col("day") + F.least("gap", "span"))
    daily = (
        events.groupBy("category", "day")
        .pivot("span", [0, *window_days])
        .sum("count")
        .fillna(0)
    )
    by_day = Window.partitionBy("category").orderBy("day")
    entries = F.col("0")
    rolling_counts = [
        F.sum(entries - F.col(str(n))).over(by_day).alias(f"users_{n}d")
        for n in window_days
    ]
    search_day = F.date_from_unix_date("day").alias("search_day")
    counts = daily.select(
        "category", search_day, entries.alias("users_1d"), *rolling_counts
    )
    return counts.filter(F.col("users_1d") > 0)
