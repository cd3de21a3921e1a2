"""Exact distinct counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partkin.functions.aggregates import value_at_max
from partkin.operators.joins import JoinKeys, column_names, skew_join
from partkin.sources.scratch import materialize, ensure_materialized


def count_distinct_by(
    df: DataFrame,
    key: JoinKeys,
    value_cols: JoinKeys,
    output_col: str,
    disjoint_df: DataFrame | None = None,
) -> DataFrame:
    """Count the distinct combinations of ``value_cols`` per ``key``, treating null as a value.

    Deduplication shuffles on both key and value, which spreads a hot key across all tasks. Only
    partial counts are then shuffled by key. Input partitioned by ``value_cols`` skips the first
    shuffle. A union would lose that partitioning, so additional rows with non-overlapping values
    can be passed as ``disjoint_df``.
    """
    key_cols = column_names(key)
    distinct_df = df.select(*key_cols, *column_names(value_cols)).distinct()
    if disjoint_df is not None:
        distinct_df = distinct_df.union(
            disjoint_df.select(*distinct_df.columns).distinct()
        )
    return distinct_df.groupBy(*key_cols).agg(F.count("*").alias(output_col))


def count_distinct_across_members(
    memberships: DataFrame, elements: DataFrame, member_col: str, within: JoinKeys = ()
) -> DataFrame:
    """Count the distinct elements across all members of each group, as ``total``.

    ``memberships`` holds distinct (group, member) rows and ``elements`` holds distinct (member,
    element) rows. Both also have the ``within`` columns, which scope ``member_col``. The result
    includes each group's ``leader`` (the member with the most elements) and ``leader_size``.

    The total is the leader's size plus the number of elements found only in other members, which
    avoids replicating a very large member's elements for each of its groups.
    """
    scope_cols = column_names(within)
    group_cols = [name for name in memberships.columns if name != member_col]
    element_cols = [
        name for name in elements.columns if name not in (*scope_cols, member_col)
    ]
    elements = ensure_materialized(elements)
    member_sizes = elements.groupBy(*scope_cols, member_col).count()
    members = materialize(
        skew_join(memberships, member_sizes, [*scope_cols, member_col])
    )
    leaders = members.groupBy(*group_cols).agg(
        value_at_max(member_col, "count").alias("leader"),
        F.max("count").alias("leader_size"),
    )
    other_members = skew_join(members, leaders, group_cols).filter(
        F.col(member_col) != F.col("leader")
    )
    extra_elements = skew_join(
        skew_join(elements, other_members, [*scope_cols, member_col]),
        elements.withColumnRenamed(member_col, "leader"),
        ["leader", *scope_cols, *element_cols],
        "left_anti",
    )
    counts = leaders.join(
        count_distinct_by(extra_elements, group_cols, element_cols, "more"),
        group_cols,
        "left",
    )
    total = F.col("leader_size") + F.coalesce("more", F.lit(0))
    return counts.select(*leaders.columns, total.alias("total"))
