"""Incremental upserts of weekly deliveries into the stored related-parts summary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partkin.functions.parts import normalize_part_key
from partkin.plans.keyed import fill_null_strings
from partkin.plans.links import parse_link_lines
from partkin.schemas import PAIR_COLUMNS, RELATED_PARTS
from partkin.sources.quarantine import filter_valid_rows, quarantine
from partkin.sources.results import Report
from partkin.sources.store import LoadTransaction, SnapshotStore

# Versions of a link are ordered by these columns and the greatest is kept; nulls sort lowest.
_PRECEDENCE_COLUMNS = ("delivery_date", "line_id", "weight", "category1", "category2")

# Normalized endpoint keys are stored with each link so that later loads need not recompute them.
KEY_COLUMNS = ("key1", "key2")


def _with_normalized_keys(versions: DataFrame) -> DataFrame:
    return versions.withColumns(
        {
            key: normalize_part_key(column)
            for key, column in zip(KEY_COLUMNS, PAIR_COLUMNS)
        }
    )


def newest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each link; ``had_rivals`` flags links with multiple input rows.

    The version is selected with a max aggregate, so row order and duplicates do not affect it.
    """
    latest_version = F.max(F.struct(*_PRECEDENCE_COLUMNS)).alias("winner")
    links = versions.groupBy(*PAIR_COLUMNS, *KEY_COLUMNS).agg(
        latest_version, (F.count("*") > 1).alias("had_rivals")
    )
    return links.select(*PAIR_COLUMNS, *KEY_COLUMNS, "winner.*", "had_rivals")


def build_initial_versions(links: DataFrame) -> DataFrame:
    """Convert a summary's links to undated versions that any delivery overrides."""
    null_version_columns = {
        "delivery_date": F.lit(None).cast("date"),
        "line_id": F.lit(None).cast("long"),
    }
    return newest_versions(
        _with_normalized_keys(fill_null_strings(links)).withColumns(
            null_version_columns
        )
    )


def merge_delivery(txn: LoadTransaction, lines: DataFrame) -> tuple[DataFrame, Report]:
    """Merge delivered lines into the ``links`` table and quarantine the invalid ones.

    The merged versions are returned with the report, so the lines need not be parsed again.
    """
    validated = parse_link_lines(lines)
    versions = newest_versions(_with_normalized_keys(filter_valid_rows(validated)))
    versions = txn.merge_and_read("links", versions, newest_versions)
    return versions, {"rejected_links": quarantine(validated, txn.folder, "links")}


def init_summary(store: SnapshotStore, links: DataFrame) -> Report:
    """Initialize the store from a summary, keeping the highest-weight row for each link."""
    return store.apply(
        "start",
        lambda txn: txn.merge("links", build_initial_versions(links), newest_versions),
    )


def load_delivery(store: SnapshotStore, name: str, lines: DataFrame) -> Report:
    """Upsert links from dated lines. Only the delivery is read and written."""
    return store.apply(name, lambda txn: merge_delivery(txn, lines)[1])


def read_summary(store: SnapshotStore) -> DataFrame:
    """Return the current links with their ``delivery_date``, which is null for initial versions."""
    return newest_versions(store.read("links")).select(
        *RELATED_PARTS.names, "delivery_date"
    )
