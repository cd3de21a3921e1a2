"""Exact visitor counts per category and part number, updated incrementally."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partkin.functions.visitors import visitor_digest
from partkin.incremental.redeliveries import deduplicate_searches
from partkin.operators.joins import prefilter_by_keys
from partkin.plans.keyed import fill_null_strings
from partkin.schemas import SEARCH_LOG
from partkin.sources.results import Report
from partkin.sources.scratch import materialize
from partkin.sources.store import LoadTransaction, SnapshotStore

_PART_COLUMNS = ["category", "part_number"]


def _aggregate_totals(changes: DataFrame) -> DataFrame:
    return changes.groupBy(*_PART_COLUMNS).agg(
        F.sum("users").alias("users"),
        F.sum("searches").alias("searches"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )


def load_batch(store: SnapshotStore, name: str, log: DataFrame) -> Report:
    """Add a search log batch to the counts without rereading earlier batches.

    The store tracks the search IDs and per-part visitors already counted, so batches may overlap
    and reloading a batch under a different name leaves the counts unchanged.
    """

    def apply_changes(txn: LoadTransaction) -> None:
        batch = fill_null_strings(log.select(*SEARCH_LOG.names))
        new_searches = deduplicate_searches(batch, txn, "search_ids")
        txn.append("search_ids", new_searches.select("search_id", "search_ts"))
        new_visits = new_searches.select(*_PART_COLUMNS, visitor_digest()).distinct()
        if "visits" in txn.tables:
            batch_visits = materialize(new_visits)
            existing_visits = prefilter_by_keys(
                txn.read("visits"), batch_visits, batch_visits.columns
            )
            new_visits = batch_visits.join(
                existing_visits, batch_visits.columns, "left_anti"
            )
        user_deltas = txn.append("visits", new_visits).select(
            *_PART_COLUMNS, F.lit(1).alias("users")
        )
        search_deltas = new_searches.select(
            *_PART_COLUMNS,
            F.lit(0).alias("users"),
            F.lit(1).alias("searches"),
            F.col("search_ts").alias("first_seen"),
            F.col("search_ts").alias("last_seen"),
        )
        changes = search_deltas.unionByName(user_deltas, allowMissingColumns=True)
        txn.merge("counts", _aggregate_totals(changes), _aggregate_totals)

    return store.apply(name, apply_changes)


def read_counts(store: SnapshotStore) -> DataFrame:
    """Return visitor and search counts and first/last search times per category and part number."""
    return _aggregate_totals(store.read("counts"))
