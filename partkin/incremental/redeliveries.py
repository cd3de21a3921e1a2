"""Deduplication of redelivered searches against a store."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partkin.sources.scratch import materialize, materialize_with_count, observe_metrics
from partkin.sources.store import Snapshot


def deduplicate_searches(
    batch: DataFrame, snapshot: Snapshot, *tables: str
) -> DataFrame:
    """Deduplicate the batch and drop searches whose ``search_id`` is in any of the ``tables``.

    A redelivery is an exact copy, so only stored rows within the batch's ID and timestamp ranges
    can match. Parquet statistics prune the rest, so the cost barely grows with the history. Only
    IDs are compared, and the result is cheap to scan repeatedly.
    """
    search_id = F.col("search_id")
    ts_micros = F.unix_micros("search_ts")
    searches, observation = observe_metrics(
        batch.distinct(),
        low=F.min(search_id),
        high=F.max(search_id),
        start=F.min(ts_micros),
        end=F.max(ts_micros),
    )
    searches = materialize(searches, snapshot.spark)
    bounds = observation.get
    stored_dfs = [snapshot.read(table) for table in tables if table in snapshot.tables]
    if not stored_dfs or bounds["low"] is None:
        return searches
    time_range = [F.timestamp_micros(F.lit(bounds[name])) for name in ("start", "end")]
    in_batch_range = search_id.between(bounds["low"], bounds["high"]) & F.col(
        "search_ts"
    ).between(*time_range)
    existing_ids = reduce(
        DataFrame.union,
        [df.filter(in_batch_range).select(search_id) for df in stored_dfs],
    )
    duplicate_ids, duplicate_count = materialize_with_count(
        searches.select(search_id).join(existing_ids, "search_id")
    )
    return (
        searches.join(duplicate_ids, "search_id", "left_anti")
        if duplicate_count
        else searches
    )
