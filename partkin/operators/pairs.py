"""Operators on pairs of members that share a group.

A group of n members has n(n-1) pairs. To check *known* pairs, use ``find_shared_groups``, which
avoids enumerating them all. To generate the pairs themselves, use ``pairs_within_group``, which
splits large groups into tiles to balance the output across tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partkin.operators.joins import JoinKeys, add_lookup_column, column_names, skew_join
from partkin.schemas import PAIR_COLUMNS
from partkin.sources.scratch import materialize, observe_metrics, ensure_materialized

# Rows per side of a tile. Tiling replicates input rows amounting to 2 / TILE_SIDE of the output.
TILE_SIDE = 256
ROWS_PER_TASK = 4_000_000
MAX_TASKS = 200_000


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Return each pair in both directions, using a single pass over the input."""
    other_columns = [name for name in pairs.columns if name not in PAIR_COLUMNS]
    reversed_pair = F.struct(
        F.col("part2").alias("part1"), F.col("part1").alias("part2")
    )
    return pairs.select(
        F.inline(F.array(F.struct(*PAIR_COLUMNS), reversed_pair)), *other_columns
    )


def canonicalize_pairs(pairs: DataFrame) -> DataFrame:
    """Order each pair so that ``part1 <= part2``."""
    return pairs.withColumns(
        {"part1": F.least(*PAIR_COLUMNS), "part2": F.greatest(*PAIR_COLUMNS)}
    )


def drop_self_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.filter(F.col("part1") != F.col("part2"))


def to_undirected_pairs(pairs: DataFrame) -> DataFrame:
    """Drop self-pairs and deduplicate regardless of direction, with ``part1 < part2``."""
    return canonicalize_pairs(drop_self_pairs(pairs.select(*PAIR_COLUMNS))).distinct()


def orient_pairs_by_size(pairs: DataFrame, sizes: DataFrame) -> DataFrame:
    """Add each pair's endpoints as ``smaller`` and ``larger``, based on a (key, size) table.

    Pairs with an endpoint missing from ``sizes`` are dropped.
    """
    with_sizes = add_lookup_column(
        add_lookup_column(pairs, sizes, "part1", "_size1"), sizes, "part2", "_size2"
    )
    in_order = F.col("_size1") <= F.col("_size2")
    return with_sizes.select(
        *pairs.columns,
        F.when(in_order, F.col("part1")).otherwise(F.col("part2")).alias("smaller"),
        F.when(in_order, F.col("part2")).otherwise(F.col("part1")).alias("larger"),
    )


def find_shared_groups(
    pairs: DataFrame, memberships: DataFrame, member_col: str
) -> DataFrame:
    """Return one row per pair and group that contains both of the pair's endpoints.

    ``memberships`` must have distinct rows of ``member_col`` and the group key columns. Only the
    endpoint with fewer groups is expanded, and the other is checked with a semi join, so even a
    member of a third of all groups costs no more than the members it is paired with.
    """
    group_keys = [name for name in memberships.columns if name != member_col]
    oriented_pairs = orient_pairs_by_size(
        pairs, memberships.groupBy(member_col).count()
    )
    candidates = skew_join(
        oriented_pairs, memberships.withColumnRenamed(member_col, "smaller"), "smaller"
    )
    larger_memberships = memberships.withColumnRenamed(member_col, "larger")
    shared = skew_join(
        candidates, larger_memberships, ["larger", *group_keys], "left_semi"
    )
    return shared.drop("smaller", "larger")


def pairs_within_group(
    members: DataFrame, group_by: JoinKeys, member_col: str, both_orders: bool = True
) -> DataFrame:
    """Generate all pairs of distinct members within each group, using a tiled self-join.

    Every column not in ``group_by`` appears twice, with suffixes 1 and 2. If ``both_orders`` is
    false, each pair appears once, with its members in ascending order.
    """
    keys = column_names(group_by)
    members = ensure_materialized(members)
    group_size = F.count("*")
    sizes = members.groupBy(*keys).agg(
        group_size.alias("_left"), group_size.alias("_right")
    )
    value_columns = [name for name in members.columns if name not in keys]
    left, right = (
        members.withColumnsRenamed({name: f"{name}{suffix}" for name in value_columns})
        for suffix in "12"
    )
    first = F.col(f"{member_col}1")
    second = F.col(f"{member_col}2")
    pairs = _join_in_tiles(left, right, keys, sizes)
    return pairs.filter(first != second if both_orders else first < second)


def tiled_join(left: DataFrame, right: DataFrame, on: JoinKeys) -> DataFrame:
    """Perform a many-to-many inner join on keys that are skewed on both sides.

    Such keys have small inputs but huge outputs, which adaptive query execution does not detect.
    Finding them takes an extra scan of both sides, so pass views of materialized tables.
    """
    keys = column_names(on)
    tagged_keys = left.select(*keys, F.lit(True).alias("is_left")).unionByName(
        right.select(*keys, F.lit(False).alias("is_left"))
    )
    sizes = tagged_keys.groupBy(*keys).agg(
        F.count_if("is_left").alias("_left"),
        F.count_if(~F.col("is_left")).alias("_right"),
    )
    return _join_in_tiles(left, right, keys, sizes)


def _join_in_tiles(
    left: DataFrame, right: DataFrame, keys: list[str], sizes: DataFrame
) -> DataFrame:
    """Join with a task count based on output size, splitting each large key into tiles."""
    rows_per_key = (F.col("_left") + 1.0) * (F.col("_right") + 1.0)
    is_large = F.greatest("_left", "_right") > TILE_SIDE
    sizes, metrics = observe_metrics(
        sizes, work=F.sum(rows_per_key), large_keys=F.count_if(is_large)
    )
    large_keys = materialize(sizes.filter(is_large))
    estimated_rows = metrics.get["work"] or 0
    if metrics.get["large_keys"]:
        left = _salt_and_replicate(left, large_keys, keys, own="_left", other="_right")
        right = _salt_and_replicate(
            right, large_keys, keys, own="_right", other="_left"
        )
        keys = [*keys, "_left", "_right"]
    num_cores = left.sparkSession.sparkContext.defaultParallelism
    num_tasks = min(
        max(num_cores, math.ceil(estimated_rows / ROWS_PER_TASK)), MAX_TASKS
    )
    # A fixed partition count and a sort-merge join keep Spark from coalescing or broadcasting the
    # small input, either of which would concentrate the large output in a few tasks.
    right = right.repartition(num_tasks, *keys).hint("merge")
    return left.repartition(num_tasks, *keys).join(right, keys).drop("_left", "_right")


def _salt_and_replicate(
    rows: DataFrame, large_keys: DataFrame, keys: list[str], own: str, other: str
) -> DataFrame:
    """Hash each row to one salt on its own side and replicate it to every salt on the other."""
    num_salts = {
        side: F.greatest(F.ceil(F.col(side) / TILE_SIDE), F.lit(1))
        for side in (own, other)
    }
    return skew_join(rows, large_keys, keys, "left").select(
        *rows.columns,
        F.pmod(F.xxhash64(*rows.columns), num_salts[own]).alias(own),
        F.explode(F.sequence(F.lit(0), num_salts[other] - 1)).alias(other),
    )
