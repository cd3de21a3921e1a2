"""Splitting visitors by whether their search pairs fit in one task or need to be distributed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partkin.operators.joins import skew_join
from partkin.operators.parallelism import estimate_num_tasks
from partkin.sources.scratch import materialize, observe_metrics

# A visitor's pair count is estimated as the sum of their squared row counts per time bucket.
QUIET_PAIRS = 100_000
PAIRS_PER_TASK = 500_000


def split_by_activity(
    rows: DataFrame, time_bucket: Column
) -> tuple[DataFrame, DataFrame | None]:
    """Return low-activity rows partitioned by ``visitor``, and high-activity rows or ``None``.

    Per-visitor windows and aggregations on the low-activity rows need no further shuffle. Each
    low-activity visitor has at most ``QUIET_PAIRS`` rows, and at most twice that many pairs within
    a ``time_bucket`` or between consecutive buckets.
    """
    bucket_counts = rows.groupBy("visitor", time_bucket).count()
    pair_estimates = bucket_counts.groupBy("visitor").agg(
        F.sum(F.pow("count", 2)).alias("pairs")
    )
    is_high_activity = F.col("pairs") > QUIET_PAIRS
    pair_estimates, observation = observe_metrics(
        pair_estimates,
        busy=F.count_if(is_high_activity),
        quiet_pairs=F.sum(F.when(~is_high_activity, F.col("pairs"))),
    )
    high_activity_visitors = materialize(
        pair_estimates.filter(is_high_activity).select("visitor")
    )
    num_partitions = estimate_num_tasks(
        rows.sparkSession, observation.get["quiet_pairs"] or 0, PAIRS_PER_TASK
    )
    if not observation.get["busy"]:
        return rows.repartition(num_partitions, "visitor"), None
    low_activity_df, high_activity_df = (
        skew_join(rows, high_activity_visitors, "visitor", how)
        for how in ("left_anti", "left_semi")
    )
    return low_activity_df.repartition(num_partitions, "visitor"), high_activity_df
