"""Queries that load, export and recompress source data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partkin import schemas
from partkin.jobs import files as jobs
from partkin.plans.links import build_delivery_report
from partkin.sources.named import read_named_table
from partkin.sources.quarantine import read_with_rejects
from partkin.sources.scratch import new_scratch_path
from partkin.sources.tables import InputTables
from partkin.sources.text import has_line_break, read_lines, write_lines


def load_related_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw link lines into typed rows with a status, including quarantined rows."""
    output_path = new_scratch_path(spark, "links")
    jobs.load_related_lines(
        spark, InputTables(spark, data_dir).path("related_lines"), output_path
    )
    lines = read_with_rejects(spark, output_path, "links")
    return lines.select("line_id", "status", *schemas.RELATED_PARTS.names)


def link_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines, errors, and new and updated links per delivery to help detect bad deliveries."""
    tables = InputTables(spark, data_dir)
    return build_delivery_report(tables.related_lines, tables.related_parts)


def recompress_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompress the raw link lines from bzip2 to gzip and read them back."""
    lines = InputTables(spark, data_dir).related_lines.filter(
        ~has_line_break(F.col("raw_line"))
    )
    input_path = new_scratch_path(spark, "bzip2_lines")
    output_path = new_scratch_path(spark, "gzip_lines")
    write_lines(lines, input_path, "bzip2")
    jobs.recompress_text(spark, input_path, output_path)
    return read_lines(spark, output_path)


def export_search_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the search log as bzip2 text and read it back by field name."""
    output_path = new_scratch_path(spark, "search_log")
    jobs.export_search_log(
        spark, InputTables(spark, data_dir).path("search_log"), output_path
    )
    return read_named_table(spark, output_path, schemas.SEARCH_LOG)
