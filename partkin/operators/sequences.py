"""Ranking, running totals and row replication that avoid single-task bottlenecks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from partkin.arguments import require_positive
from partkin.operators.joins import JoinKeys, column_names
from partkin.sources.scratch import (
    materialize,
    materialize_with_count,
    ensure_materialized,
)

_CHUNK_SIZE = 4096


def top_k(
    df: DataFrame, group_by: JoinKeys, order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their 1-based rank as ``place``.

    For ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000), each task keeps only
    its local top ``k`` before the shuffle, so a large group is never sorted in a single task.
    """
    require_positive(k=k)
    rank = F.row_number().over(
        Window.partitionBy(*column_names(group_by)).orderBy(*order)
    )
    return df.withColumn("place", rank).filter(F.col("place") <= k)


def running_totals(df: DataFrame, order: str, totals: Mapping[str, str]) -> DataFrame:
    """Add cumulative sums ordered by ``order``, a 32-bit integer column with distinct values.

    ``totals`` maps each output column name to the column it sums. The grand total is also added
    as ``<name>_overall``. The integer range is split into 65,536 buckets of 65,536 values, which
    bounds both the size of each window partition and the broadcast table of bucket totals.
    """
    bucketed = ensure_materialized(df).withColumn("_band", F.shiftright(order, 16))
    bucket_totals = bucketed.groupBy("_band").agg(
        *[F.sum(source).alias(name) for name, source in totals.items()]
    )
    across_buckets = Window.orderBy("_band")
    all_buckets = across_buckets.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = bucket_totals.select(
        "_band",
        *[
            (F.sum(name).over(across_buckets) - F.col(name)).alias(name)
            for name in totals
        ],
        *[F.sum(name).over(all_buckets).alias(f"{name}_overall") for name in totals],
    )
    within_bucket = Window.partitionBy("_band").orderBy(order)
    sums = {
        name: F.col(name) + F.sum(source).over(within_bucket)
        for name, source in totals.items()
    }
    return bucketed.join(F.broadcast(offsets), "_band").withColumns(sums).drop("_band")


def global_rank(
    df: DataFrame, order: Sequence[Column | str], rank_col: str
) -> DataFrame:
    """Add a 1-based global row number ordered by ``order``, using a range-partitioned sort.

    The broadcast table of offsets has one row per sort partition.
    """
    position = F.monotonically_increasing_id()
    ordered = df.orderBy(*order).withColumn("_position", position)
    # The ID stores the partition ID in its upper bits and the row index in its lower 33 bits.
    ordered = materialize(ordered).withColumn("_range", F.shiftright("_position", 33))
    partition_counts = ordered.groupBy("_range").count()
    preceding_rows = F.sum("count").over(Window.orderBy("_range")) - F.col("count")
    offsets = partition_counts.select("_range", preceding_rows.alias("_before"))
    rank = F.col("_before") + F.col("_position").bitwiseAND((1 << 33) - 1) + 1
    return ordered.join(F.broadcast(offsets), "_range").select(
        *df.columns, rank.alias(rank_col)
    )


def with_surrogate_ids(df: DataFrame, key: str) -> DataFrame:
    """Materialize ``df`` with a surrogate ``id`` that sorts in the order of its unique ``key``.

    The ID replaces the key in shuffle-heavy plans. It is a 32-bit integer if the row count allows.
    """
    ranked, count = materialize_with_count(global_rank(df, [key], "id"))
    return ranked.withColumn("id", F.col("id").cast("int" if count < 2**31 else "long"))


def repeat_rows(
    df: DataFrame, count_col: str, index_col: str = "_copy", in_place: bool = False
) -> DataFrame:
    """Repeat each row ``count_col`` times (at least once), with a 1-based ``index_col``.

    Indexes are generated in chunks to bound array sizes. The chunks are repartitioned across
    tasks unless ``in_place`` is set.
    """
    chunk_starts = F.sequence(
        F.lit(1).cast("long"), F.col(count_col).cast("long"), F.lit(_CHUNK_SIZE)
    )
    chunks = df.withColumn("_start", F.explode(chunk_starts))
    if not in_place:
        chunks = chunks.repartition(*chunks.columns)
    chunk_end = F.least(F.col("_start") + (_CHUNK_SIZE - 1), F.col(count_col))
    return chunks.withColumn(
        index_col, F.explode(F.sequence("_start", chunk_end))
    ).drop("_start")
