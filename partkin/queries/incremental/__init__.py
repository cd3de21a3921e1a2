"""Queries that replay incremental loads into a snapshot store and return its final state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from partkin.incremental import audience, catalog, labels, links, study
from partkin.plans import direct
from partkin.plans.catalog import clean_catalog
from partkin.queries import DEFAULT_CATEGORY, DEFAULT_MAX_WEIGHT
from partkin.sources.replay import split_into_deliveries
from partkin.sources.scratch import new_scratch_path
from partkin.sources.store import SnapshotStore
from partkin.sources.tables import InputTables


def upsert_related_parts(
    spark: SparkSession, data_dir: str, *, loads: int = 2
) -> DataFrame:
    """Upsert all deliveries into the related-parts summary, keeping each link's latest value."""
    tables = InputTables(spark, data_dir)
    store = SnapshotStore(spark, new_scratch_path(spark, "link_summary"))
    links.init_summary(store, tables.related_parts)
    for batch_index, lines in enumerate(
        split_into_deliveries(tables.related_lines, "delivery_date", loads)
    ):
        links.load_delivery(store, f"links-{batch_index}", lines)
    return links.read_summary(store)


def merge_catalog_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the next export into the stored catalog, marking entries added, changed or removed."""
    tables = InputTables(spark, data_dir)
    store = SnapshotStore(spark, new_scratch_path(spark, "stored_catalog"))
    catalog.init_catalog(store, clean_catalog(tables.catalog_raw))
    catalog.merge_export(store, "next-export", tables.path("catalog_lines"))
    return catalog.read_catalog(store)


def incremental_unique_users(
    spark: SparkSession, data_dir: str, *, loads: int = 3
) -> DataFrame:
    """Incrementally compute exact visitor and search counts per category and part number."""
    search_log = InputTables(spark, data_dir).search_log
    store = SnapshotStore(spark, new_scratch_path(spark, "audience"))
    for batch_index, batch in enumerate(
        split_into_deliveries(search_log, "logged_ts", loads)
    ):
        audience.load_batch(store, f"log-{batch_index}", batch)
    return audience.read_counts(store)


def relabel_after_group_update(
    spark: SparkSession, data_dir: str, *, category: str = DEFAULT_CATEGORY
) -> DataFrame:
    """Return stored direct pairs whose label changes when the groups replace the older list."""
    tables = InputTables(spark, data_dir)
    store = SnapshotStore(spark, new_scratch_path(spark, "stored_labels"))
    related_parts = tables.related_parts
    equivalences = tables.equivalence_pairs
    labels.init_labels(
        store,
        direct.label_direct_pairs(related_parts, equivalences, category, category),
    )
    labels.relabel(store, "groups", tables.equivalence_groups)
    return labels.read_flips(store)


def refresh_direct_study(
    spark: SparkSession,
    data_dir: str,
    *,
    category: str = DEFAULT_CATEGORY,
    max_weight: int = DEFAULT_MAX_WEIGHT,
    link_loads: int = 1,
) -> DataFrame:
    """Apply the link deliveries and next catalog export to the stored pairs with manufacturers."""
    tables = InputTables(spark, data_dir)
    store = SnapshotStore(spark, new_scratch_path(spark, "stored_study"))
    inputs = (
        tables.related_parts,
        tables.equivalence_pairs,
        clean_catalog(tables.catalog_raw),
    )
    study.init_study(store, *inputs, category, max_weight)
    deliveries = split_into_deliveries(
        tables.related_lines, "delivery_date", link_loads
    )
    for batch_index, lines in enumerate(deliveries):
        study.load_links(store, f"links-{batch_index}", lines)
    study.load_catalog(store, "next-export", tables.path("catalog_lines"))
    return study.read_study(store)
