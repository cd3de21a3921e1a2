"""Equi-joins that handle skewed join keys.

Choose a join based on the key distribution:

- unique on both sides: ``plain_join``
- skewed on one side, with distinct rows: ``skew_join``
- skewed on the left, including exact duplicates that must be preserved: ``salted_join``
- skewed on both sides: ``pairs.tiled_join``

None of them adds a broadcast hint to its inputs, so Spark broadcasts a side only based on its size.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partkin.functions.text import yes_no_flag
from partkin.schemas import MISSING_VALUE
from partkin.sources.scratch import materialize_with_count

JoinKeys = str | Sequence[str]
JoinFunction = Callable[[DataFrame, DataFrame, JoinKeys, str], DataFrame]

# Hot keys are detected by sampling, and only in tables too large for a single task.
SALT_ABOVE_BYTES = 32 << 20
SAMPLE_RATE = 0.001
ROWS_PER_SALT = 500_000
MAX_SALTED_KEYS = 1_000

# Maximum number of batch key hashes (eight bytes each) to broadcast when prefiltering a table.
MAX_PREFILTER_KEYS = 4_000_000


def column_names(columns: JoinKeys) -> list[str]:
    return [columns] if isinstance(columns, str) else list(columns)


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Add a sort-merge hint so the next join on ``df`` broadcasts neither input, however small.

    Every broadcast is collected on the driver first. Spark limits the size of each broadcast, but
    not their total size across the iterations of a loop.
    """
    return df.hint("merge")


def plain_join(
    left: DataFrame, right: DataFrame, on: JoinKeys, how: str = "inner"
) -> DataFrame:
    """Join two DataFrames, preserving the column order of ``left`` followed by ``right``."""
    joined = left.join(right, column_names(on), how)
    right_columns = [name for name in joined.columns if name not in left.columns]
    return joined.select(*left.columns, *right_columns)


def skew_join(
    left: DataFrame, right: DataFrame, on: JoinKeys, how: str = "inner"
) -> DataFrame:
    """Join so that adaptive query execution (AQE) can split skewed partitions.

    Spark splits a skewed join partition across tasks only if both sides come directly from a
    shuffle and no later step relies on the join's partitioning. Aggregating by the join key just
    before or after the join silently disables this optimization. Joining on an extra temporary
    column derived from the key prevents both cases.
    """
    keys = column_names(on)
    key_hash = F.hash(F.col(keys[0]).cast("string"))
    left = left.withColumn("_route", key_hash)
    right = right.withColumn("_route", key_hash)
    return plain_join(left, right, [*keys, "_route"], how).drop("_route")


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: JoinKeys,
    how: str = "inner",
    sampled: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti join, salting the hot keys of ``left``.

    AQE measures partitions in compressed bytes, which hides skew caused by duplicate rows. This
    join uses row counts instead: a hot key's rows are distributed over as many salts as needed,
    and its rows in ``right`` are replicated to each salt. Sampling affects only the distribution
    of rows, never the result. Pass ``sampled`` to sample a cheaper table with the same keys.
    """
    keys = column_names(on)
    hot_keys = _find_hot_keys(left if sampled is None else sampled, keys)
    if hot_keys is None:
        return skew_join(left, right, keys, how)
    num_salts = F.coalesce("_salts", F.lit(1))
    # Unlike a random salt, this one is deterministic across task retries.
    left_salt = F.pmod(F.xxhash64(F.spark_partition_id(), *left.columns), num_salts)
    right_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    left, right = (
        side.join(F.broadcast(hot_keys), keys, "left").select(
            *side.columns, salt.alias("_salt")
        )
        for side, salt in ((left, left_salt), (right, right_salts))
    )
    return plain_join(left, right, [*keys, "_salt"], how).drop("_salt")


def _find_hot_keys(rows: DataFrame, keys: list[str]) -> DataFrame | None:
    """Return a bounded table of hot keys and their salt counts (``_salts``), or None if none."""
    if (
        int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
        <= SALT_ABOVE_BYTES
    ):
        return None
    num_salts = F.ceil(F.count("*") / (SAMPLE_RATE * ROWS_PER_SALT)).alias("_salts")
    salt_counts = (
        rows.select(*keys).sample(SAMPLE_RATE, seed=1).groupBy(*keys).agg(num_salts)
    )
    top_keys = (
        salt_counts.filter(F.col("_salts") > 1)
        .orderBy(F.desc("_salts"))
        .limit(MAX_SALTED_KEYS)
    )
    hot_keys, num_hot_keys = materialize_with_count(top_keys)
    return hot_keys if num_hot_keys else None


def prefilter_by_keys(stored: DataFrame, batch: DataFrame, on: JoinKeys) -> DataFrame:
    """Filter ``stored`` to a superset of the rows matching ``batch``, without shuffling it.

    The shuffle in a subsequent join then scales with the batch rather than the stored history.
    If the batch has too many keys to broadcast their hashes, ``stored`` is returned unfiltered.
    """
    key_hash = F.xxhash64(*column_names(on)).alias("_key_hash")
    hashes, count = materialize_with_count(batch.select(key_hash).distinct())
    if count > MAX_PREFILTER_KEYS:
        return stored
    filtered = stored.select("*", key_hash).join(
        F.broadcast(hashes), "_key_hash", "left_semi"
    )
    return filtered.drop("_key_hash")


def exists_join(
    left: DataFrame,
    right: DataFrame,
    on: JoinKeys,
    flag_col: str,
    join: JoinFunction = skew_join,
) -> DataFrame:
    """Add a boolean ``flag_col`` to ``left`` indicating whether the key exists in ``right``."""
    right_keys = (
        right.select(*column_names(on)).distinct().withColumn(flag_col, F.lit(True))
    )
    return join(left, right_keys, on, "left").withColumn(
        flag_col, F.col(flag_col).isNotNull()
    )


def exists_join_yn(
    left: DataFrame,
    right: DataFrame,
    on: JoinKeys,
    flag_col: str,
    join: JoinFunction = skew_join,
) -> DataFrame:
    """Apply ``exists_join`` and encode the flag as ``Y`` or ``N``."""
    return exists_join(left, right, on, flag_col, join).withColumn(
        flag_col, yes_no_flag(F.col(flag_col))
    )


def add_lookup_column(
    rows: DataFrame, lookup: DataFrame, key: str, name: str, how: str = "inner"
) -> DataFrame:
    """Join a two-column (key, value) lookup table on ``key``, adding its value as ``name``."""
    return skew_join(rows, lookup.toDF(key, name), key, how)


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    name: str,
    default: object = MISSING_VALUE,
    join: JoinFunction = skew_join,
) -> DataFrame:
    """Like ``add_lookup_column``, but left join and fill missing values with ``default``."""
    joined = join(rows, lookup.toDF(key, name), key, "left")
    return joined.withColumn(name, F.coalesce(name, F.lit(default)))
