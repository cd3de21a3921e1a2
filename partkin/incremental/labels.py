"""Stored labeled pairs, relabeled when new equivalence groups arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partkin.operators.joins import salted_join
from partkin.plans.direct import label_from_groups
from partkin.plans.equivalence import parse_group_lines
from partkin.schemas import PAIR_COLUMNS
from partkin.sources.quarantine import filter_valid_rows, quarantine
from partkin.sources.results import Report
from partkin.sources.store import LoadTransaction, SnapshotStore


def init_labels(store: SnapshotStore, labeled_pairs: DataFrame) -> Report:
    """Initialize the store with labeled direct pairs."""

    def apply_changes(txn: LoadTransaction) -> None:
        txn.replace("pairs", labeled_pairs)

    return store.apply("start", apply_changes)


def relabel(store: SnapshotStore, name: str, group_lines: DataFrame) -> Report:
    """Recompute all stored labels from the group lines and record the pairs whose label changed."""

    def apply_changes(txn: LoadTransaction) -> Report:
        validated_groups = parse_group_lines(group_lines)
        stored_pairs = txn.read("pairs")
        pair_counts = stored_pairs.groupBy(
            *PAIR_COLUMNS, F.col("isfff").alias("old_isfff")
        ).count()
        changed_pairs = (
            label_from_groups(
                pair_counts, filter_valid_rows(validated_groups), "new_isfff"
            )
            .filter(F.col("old_isfff") != F.col("new_isfff"))
            .select(
                *PAIR_COLUMNS,
                "old_isfff",
                "new_isfff",
                F.col("count").alias("edge_rows"),
            )
        )
        label_updates = txn.replace("flips", changed_pairs).select(
            *PAIR_COLUMNS, "new_isfff"
        )
        joined = salted_join(stored_pairs, label_updates, PAIR_COLUMNS, "left")
        label = F.coalesce("new_isfff", "isfff")
        txn.replace("pairs", joined.withColumn("isfff", label).drop("new_isfff"))
        return {"rejected_groups": quarantine(validated_groups, txn.folder, "groups")}

    return store.apply(name, apply_changes)


def read_pairs(store: SnapshotStore) -> DataFrame:
    """Return the pairs with their current labels, including duplicates."""
    return store.read("pairs")


def read_flips(store: SnapshotStore) -> DataFrame:
    """Return the pairs whose label changed in the latest update, with their row counts."""
    return store.read("flips")
