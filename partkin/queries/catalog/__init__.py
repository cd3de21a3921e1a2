"""Queries on the parts catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from partkin import schemas
from partkin.jobs import catalog as jobs
from partkin.plans import catalog
from partkin.sources.named import read_named_table
from partkin.sources.replay import stage_catalog_export
from partkin.sources.scratch import new_scratch_path
from partkin.sources.tables import InputTables, write_table


def extract_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the cleaned catalog from the export's gzip shards to bzip2 text and read it back."""
    output_path = new_scratch_path(spark, "catalog")
    jobs.extract_catalog(
        spark, stage_catalog_export(InputTables(spark, data_dir)), output_path
    )
    return read_named_table(spark, output_path, schemas.CATALOG)


def distinct_manufacturers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct catalog part number and manufacturer, with its record count."""
    records = catalog.clean_catalog(InputTables(spark, data_dir).catalog_raw)
    return catalog.distinct_manufacturers(records)


def catalog_master_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return one record per part, with its most common taxonomy and all manufacturers."""
    records = catalog.master_records(InputTables(spark, data_dir).catalog_raw)
    return write_table(records, new_scratch_path(spark, "master_records"))


def catalog_taxonomy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up record, part and manufacturer counts at every level of the taxonomy."""
    return catalog.taxonomy_rollup(InputTables(spark, data_dir).catalog_raw)


def catalog_key_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find related parts that miss manufacturer matches due to punctuation or are uncataloged."""
    tables = InputTables(spark, data_dir)
    return catalog.compute_key_match_gap(tables.related_parts, tables.catalog_raw)


def category_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find parts assigned to multiple categories, which category filters would silently split."""
    tables = InputTables(spark, data_dir)
    return catalog.category_conflicts(
        tables.related_parts, tables.search_log, tables.catalog_raw
    )


def manufacturer_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each spelling variant of a manufacturer's name to its canonical name."""
    return catalog.manufacturer_name_variants(InputTables(spark, data_dir).catalog_raw)
