"""Incremental load jobs for snapshot stores. They take paths so that a scheduler can run them.

Link lines are read from a Parquet table of ``line_id``, ``delivery_date`` and ``raw_line``. The
input used to initialize a store must be clean: an invalid line fails the load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from partkin import schemas
from partkin.arguments import require_integer, require_text
from partkin.incremental import audience, labels, study
from partkin.incremental import catalog as stored_catalog
from partkin.incremental import links as summary
from partkin.sources.named import read_named_table, write_named_table
from partkin.sources.results import Report, finish, require_new_output
from partkin.sources.store import SnapshotStore
from partkin.sources.text import read_lines, read_tsv
from partkin.streaming import follow_ups, searches, sessions, spikes
from partkin.streaming import links as link_streams

READERS = {
    "link-summary": summary.read_summary,
    "catalog": stored_catalog.read_catalog,
    "audience": audience.read_counts,
    "labels": labels.read_pairs,
    "flips": labels.read_flips,
    "study": study.read_study,
    "searches": searches.read_searches,
    "unique-users": searches.read_unique_users,
    "hourly-demand": searches.read_hourly_demand,
    "sessions": sessions.read_sessions,
    "follow-ups": follow_ups.read_follow_ups,
    "spikes": spikes.read_alerts,
    "labeled-links": link_streams.read_labeled_pairs,
    "two-hop-pairs": link_streams.read_two_hop_pairs,
}


def _read_link_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*schemas.RELATED_LINES.names)


def start_link_summary(spark: SparkSession, links: str, store: str) -> Report:
    """Initialize the stored summary of related parts."""
    return summary.init_summary(
        SnapshotStore(spark, store), read_tsv(spark, links, schemas.RELATED_PARTS)
    )


def upsert_links(spark: SparkSession, lines: str, store: str, *, name: str) -> Report:
    """Upsert a delivery of link lines into the stored summary, keeping the latest value."""
    return summary.load_delivery(
        SnapshotStore(spark, store), name, _read_link_lines(spark, lines)
    )


def start_catalog(spark: SparkSession, catalog: str, store: str) -> Report:
    """Initialize the stored catalog from a clean catalog."""
    catalog_df = read_named_table(spark, catalog, schemas.CATALOG)
    return stored_catalog.init_catalog(SnapshotStore(spark, store), catalog_df)


def merge_catalog_export(
    spark: SparkSession, export: str, store: str, *, name: str
) -> Report:
    """Merge a full export into the stored catalog, flagging inserts, updates and deletes."""
    return stored_catalog.merge_export(SnapshotStore(spark, store), name, export)


def load_search_batch(
    spark: SparkSession, log: str, store: str, *, name: str
) -> Report:
    """Add a batch of the search log to the stored visitor counts."""
    searches_df = read_named_table(spark, log, schemas.SEARCH_LOG)
    return audience.load_batch(SnapshotStore(spark, store), name, searches_df)


def start_labels(spark: SparkSession, labeled: str, store: str) -> Report:
    """Initialize the stored labeled pairs from a labeling job's output."""
    return labels.init_labels(
        SnapshotStore(spark, store), read_tsv(spark, labeled, schemas.LABELED_PAIRS)
    )


def relabel_from_groups(
    spark: SparkSession, groups: str, store: str, *, name: str
) -> Report:
    """Relabel the stored pairs from new group lines and record which labels changed."""
    return labels.relabel(SnapshotStore(spark, store), name, read_lines(spark, groups))


def start_study(
    spark: SparkSession,
    equivalences: str,
    links: str,
    catalog: str,
    store: str,
    *,
    category: str,
    max_weight: int,
) -> Report:
    """Initialize the stored direct study from a link summary and a clean catalog."""
    require_text(category=category)
    require_integer(max_weight=max_weight)
    return study.init_study(
        SnapshotStore(spark, store),
        read_tsv(spark, links, schemas.RELATED_PARTS),
        read_tsv(spark, equivalences, schemas.EQUIVALENCE_PAIRS),
        read_named_table(spark, catalog, schemas.CATALOG),
        category,
        max_weight,
    )


def refresh_study_links(
    spark: SparkSession, lines: str, store: str, *, name: str
) -> Report:
    """Update the stored direct study with a delivery of link lines."""
    return study.load_links(
        SnapshotStore(spark, store), name, _read_link_lines(spark, lines)
    )


def refresh_study_catalog(
    spark: SparkSession, export: str, store: str, *, name: str
) -> Report:
    """Update the stored direct study with a new full catalog export."""
    return study.load_catalog(SnapshotStore(spark, store), name, export)


def export_store(
    spark: SparkSession,
    store: str,
    output: str,
    *,
    content: str,
    file_format: str = "parquet",
) -> Report:
    """Export a store's current content as a plain table for external tools."""
    if content not in READERS:
        raise ValueError(f"content must be one of {', '.join(READERS)}")
    require_new_output(spark, output)
    row_count = write_named_table(
        READERS[content](SnapshotStore(spark, store)), output, file_format
    )
    return finish(spark, output, rows=row_count)
