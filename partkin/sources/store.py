"""Versioned Parquet tables updated by atomic loads.

Each load writes only to its own numbered directory and commits a manifest of the directories that
make up each table. Readers use the latest committed load, so an interrupted load has no effect.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from partkin.sources import files, results
from partkin.sources.results import Report
from partkin.sources.scratch import scratch_scope

# Number of table directories that triggers compaction into a single directory.
COMPACT_AFTER = 16


class Snapshot:
    """A store's tables and metadata (``notes``) as of a single load."""

    def __init__(
        self, spark: SparkSession, path: str, tables: dict, notes: dict
    ) -> None:
        self.spark = spark
        self.path = path
        self.tables = tables
        self.notes = notes

    def read(self, table: str, like: DataFrame | None = None) -> DataFrame:
        """Read ``table``; if it does not exist, return an empty DataFrame with ``like``'s schema."""
        if table in self.tables:
            return self._scan(self.tables[table])
        if like is None:
            raise FileNotFoundError(f"{self.path} has no table {table!r} yet")
        return like.filter(F.lit(False))

    def _scan(self, entry: dict) -> DataFrame:
        paths = [f"{self.path}/{data_dir}" for data_dir in entry["folders"]]
        return self.spark.read.schema(StructType.fromJson(entry["schema"])).parquet(
            *paths
        )


class LoadTransaction(Snapshot):
    """An uncommitted snapshot. It reads its own writes; other readers see them after commit."""

    def __init__(self, base_snapshot: Snapshot, load_dir: str) -> None:
        super().__init__(
            base_snapshot.spark,
            base_snapshot.path,
            {**base_snapshot.tables},
            {**base_snapshot.notes},
        )
        self.folder = load_dir

    def replace(self, table: str, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows`` and return a scan of the written data."""
        self.tables.pop(table, None)
        return self._add(table, rows, table)

    def append(self, table: str, rows: DataFrame) -> DataFrame:
        """Append ``rows`` to the table and return a scan of the appended data.

        Uses tiered compaction: a full tier is rewritten as one directory in the next tier. The
        directory count and write amplification thus grow logarithmically with the number of loads.
        """
        appended_df = self._add(table, rows, table)
        for tier in count():
            entry = self.tables[table]
            if entry["tiers"].count(tier) < COMPACT_AFTER:
                return appended_df
            tier_start = entry["tiers"].index(tier)
            self.tables[table] = entry | {
                key: entry[key][:tier_start] for key in ("folders", "tiers")
            }
            compacted_df = self._scan(
                entry | {"folders": entry["folders"][tier_start:]}
            )
            self._add(table, compacted_df, f"{table}-tier-{tier + 1}", tier + 1)

    def merge(
        self,
        table: str,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Add ``changes_df`` to a merge-on-read table, whose readers must apply ``merge_fn``.

        Most loads therefore write only their changes, and an occasional load compacts the table.
        """
        if (
            table not in self.tables
            or len(self.tables[table]["folders"]) < COMPACT_AFTER
        ):
            self._add(table, changes_df, table)
        else:
            self.replace(table, merge_fn(self.read(table).unionByName(changes_df)))

    def merge_and_read(
        self,
        table: str,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Call ``merge`` and return the changes, as a scan if they were appended to existing data."""
        self.merge(table, changes_df, merge_fn)
        *older_dirs, latest_dir = self.tables[table]["folders"]
        return (
            self._scan(self.tables[table] | {"folders": [latest_dir]})
            if older_dirs
            else changes_df
        )

    def _add(self, table: str, rows: DataFrame, name: str, tier: int = 0) -> DataFrame:
        target_path = f"{self.folder}/{name}"
        rows.write.parquet(target_path)
        previous_entry = self.tables.get(table, {"folders": []})
        self.tables[table] = {
            "schema": rows.schema.jsonValue(),
            "folders": [
                *previous_entry["folders"],
                target_path.removeprefix(f"{self.path}/"),
            ],
            "tiers": [
                *previous_entry.get("tiers", [0] * len(previous_entry["folders"])),
                tier,
            ],
        }
        return self.spark.read.schema(rows.schema).parquet(target_path)


class SnapshotStore:
    """A directory of related tables that are updated atomically by named loads."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path.rstrip("/")

    def snapshot(self) -> Snapshot:
        load_dir = results.find_latest_finished(self.spark, self.path)
        manifest = results.read_report(self.spark, load_dir) if load_dir else {}
        return Snapshot(
            self.spark, self.path, manifest.get("tables", {}), manifest.get("notes", {})
        )

    def read(self, table: str) -> DataFrame:
        return self.snapshot().read(table)

    def has_load(self, name: str) -> bool:
        return results.find_latest_finished(self.spark, self.path, name) is not None

    def load_names(self) -> list[str]:
        """Return the names of the committed loads, oldest first."""
        return [load_dir.partition("-")[2] for load_dir in self._finished_folders()]

    def apply(
        self, name: str, update_fn: Callable[[LoadTransaction], Report | None]
    ) -> Report:
        """Run ``update_fn`` as the load ``name`` unless already committed, and return its report."""

        def run_load(load_dir: str) -> None:
            txn = LoadTransaction(self.snapshot(), load_dir)
            with scratch_scope(self.spark):
                report = update_fn(txn) or {}
            results.finish(
                self.spark, load_dir, report=report, notes=txn.notes, tables=txn.tables
            )

        load_dir = results.run_once(self.spark, self.path, name, run_load)
        return {"load": load_dir, **results.read_report(self.spark, load_dir)["report"]}

    def superseded_folders(self) -> list[str]:
        """List table directories unreferenced by the latest snapshot, for a retention job to delete."""
        entries = self.snapshot().tables.values()
        referenced_dirs = {
            data_dir for entry in entries for data_dir in entry["folders"]
        }
        return [
            f"{self.path}/{load_dir}/{table_dir}"
            for load_dir in self._finished_folders()
            for table_dir in files.iter_names_descending(
                self.spark, f"{self.path}/{load_dir}/{files.VISIBLE_FILES_GLOB}"
            )
            if f"{load_dir}/{table_dir}" not in referenced_dirs
        ]

    def _finished_folders(self) -> list[str]:
        attempt_dirs = sorted(results.iter_attempts(self.spark, self.path))
        return [
            name
            for name in attempt_dirs
            if results.is_finished(self.spark, f"{self.path}/{name}")
        ]
