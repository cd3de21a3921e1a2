"""Queries on the equivalence groups and the equivalence list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from partkin import schemas
from partkin.jobs import groups as jobs
from partkin.plans import equivalence
from partkin.sources.quarantine import read_with_rejects
from partkin.sources.replay import stage_text_files
from partkin.sources.scratch import new_scratch_path
from partkin.sources.tables import InputTables
from partkin.sources.text import read_tsv


def parse_equivalence_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse group lines and return each one's ID, status and members, including quarantined rows."""
    output_path = new_scratch_path(spark, "groups")
    jobs.parse_equivalence_groups(
        spark, InputTables(spark, data_dir).path("equivalence_groups"), output_path
    )
    lines = read_with_rejects(spark, output_path, "groups")
    return lines.select("line_id", "group_id", "status", "members")


def expand_equivalence_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each group line into all ordered member pairs, using text files as input and output."""
    input_path = stage_text_files(InputTables(spark, data_dir).equivalence_groups)
    output_path = new_scratch_path(spark, "group_pairs")
    jobs.expand_equivalence_groups(spark, input_path, output_path)
    return read_tsv(spark, output_path, schemas.GROUP_PAIRS)


def equivalence_pair_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the equivalence list for data quality issues.

    Checks for duplicates, missing reverse pairs, self-pairs, blanks and unnormalized part numbers.
    """
    return equivalence.audit_pairs(InputTables(spark, data_dir).equivalence_pairs)


def reconcile_pairs_with_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs on which the equivalence list and the groups disagree."""
    tables = InputTables(spark, data_dir)
    groups = equivalence.parse_valid_groups(tables.equivalence_groups)
    return equivalence.reconcile_pairs_with_groups(tables.equivalence_pairs, groups)


def cross_class_equivalences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listed equivalents that share no catalog class and are therefore likely data errors."""
    tables = InputTables(spark, data_dir)
    return equivalence.cross_class_equivalences(
        tables.equivalence_pairs, tables.catalog_raw
    )
