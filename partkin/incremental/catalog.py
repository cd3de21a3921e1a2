"""Incremental merging of full exports into the stored catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partkin.plans.catalog import EXPORT_SCHEMA, clean_catalog
from partkin.schemas import TAXONOMY_COLUMNS
from partkin.sources.named import read_validated_named_table
from partkin.sources.quarantine import (
    filter_valid_rows,
    materialize_validated,
    quarantine,
)
from partkin.sources.results import Report
from partkin.sources.scratch import observe_metrics
from partkin.sources.store import LoadTransaction, SnapshotStore

_ENTRY_KEY_COLUMNS = ["part_number", "manufacturer"]
_STATUSES = ("added", "changed", "removed", "unchanged")


def _paths(catalog: DataFrame, output_column: str) -> DataFrame:
    return catalog.groupBy(*_ENTRY_KEY_COLUMNS).agg(
        F.max(F.struct(*TAXONOMY_COLUMNS)).alias(output_column)
    )


def merge_entries(stored: DataFrame, catalog: DataFrame) -> DataFrame:
    """Merge the new ``catalog`` into the stored entries and set each entry's change ``status``.

    A removed entry is soft-deleted: it keeps its last taxonomy path and is marked as added if it
    reappears.
    """
    was_removed = (F.col("status") == "removed").alias("was_removed")
    previous_entries = stored.select(
        *_ENTRY_KEY_COLUMNS, F.struct(*TAXONOMY_COLUMNS).alias("old"), was_removed
    )
    old_path, new_path = F.col("old"), F.col("new")
    status = (
        F.when(new_path.isNull(), "removed")
        .when(old_path.isNull() | F.col("was_removed"), "added")
        .when(old_path != new_path, "changed")
        .otherwise("unchanged")
    )
    levels = [
        F.coalesce(new_path, old_path)[level].alias(level) for level in TAXONOMY_COLUMNS
    ]
    entries = previous_entries.join(_paths(catalog, "new"), _ENTRY_KEY_COLUMNS, "full")
    return entries.select(*_ENTRY_KEY_COLUMNS, *levels, status.alias("status"))


def init_catalog(store: SnapshotStore, catalog: DataFrame) -> Report:
    """Initialize the store from a clean catalog, one entry per part number and manufacturer."""

    def apply_changes(txn: LoadTransaction) -> None:
        entries = _paths(catalog, "path").select(
            *_ENTRY_KEY_COLUMNS, "path.*", F.lit("added").alias("status")
        )
        txn.replace("entries", entries)

    return store.apply("start", apply_changes)


def merge_export(store: SnapshotStore, name: str, export_path: str) -> Report:
    """Merge the full export at ``export_path``; an invalid header leaves the store unchanged.

    The store saves a digest of the most recently merged records. If the same records are
    redelivered under any load name, the entries keep their statuses.
    """
    export_rows = read_validated_named_table(
        store.spark, export_path, EXPORT_SCHEMA, shared_header=True
    )

    def apply_changes(txn: LoadTransaction) -> Report:
        validated, _ = materialize_validated(export_rows)
        record_hash = F.xxhash64(*EXPORT_SCHEMA.names).cast("decimal(38, 0)")
        digest = str(filter_valid_rows(validated).agg(F.sum(record_hash)).first()[0])
        if digest != txn.notes.get("export"):
            merged = merge_entries(
                txn.read("entries"), clean_catalog(filter_valid_rows(validated))
            )
            status_counts = {
                status: F.count_if(F.col("status") == status) for status in _STATUSES
            }
            merged, observation = observe_metrics(merged, **status_counts)
            txn.replace("entries", merged)
            txn.notes.update(export=digest, statuses=observation.get)
        rejected_count = quarantine(validated, txn.folder, "export")
        return {**txn.notes["statuses"], "rejected_export_lines": rejected_count}

    return store.apply(name, apply_changes)


def read_catalog(store: SnapshotStore) -> DataFrame:
    """Return all entries, including removed ones, with their status as of the latest export."""
    return store.read("entries")
