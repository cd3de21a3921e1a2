"""Jobs that process raw equivalence group lines."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from partkin.plans.equivalence import parse_group_lines, expand_groups
from partkin.sources.named import write_named_table
from partkin.sources.quarantine import (
    filter_valid_rows,
    materialize_validated,
    quarantine,
)
from partkin.sources.results import Report, finish, require_new_output
from partkin.sources.text import read_lines, write_tsv


def parse_equivalence_groups(
    spark: SparkSession, groups: str, output: str, *, strict: bool = False
) -> Report:
    """Parse group lines into a Parquet table of group IDs and distinct member keys."""
    require_new_output(spark, output)
    validated_groups = parse_group_lines(read_lines(spark, groups))
    group_count = write_named_table(filter_valid_rows(validated_groups, strict), output)
    rejected_count = quarantine(validated_groups, output, "groups", strict)
    return finish(
        spark, output, groups_processed=group_count, rejected_groups=rejected_count
    )


def expand_equivalence_groups(
    spark: SparkSession,
    groups: str,
    output: str,
    *,
    codec: str | None = None,
    strict: bool = False,
) -> Report:
    """Expand group lines into all ordered member pairs and write TSV for the labeling jobs."""
    require_new_output(spark, output)
    parsed_groups = parse_group_lines(read_lines(spark, groups))
    validated_groups, counters = materialize_validated(
        parsed_groups, groups_processed=F.lit(True)
    )
    write_counts = write_tsv(
        expand_groups(filter_valid_rows(validated_groups, strict)), output, codec
    )
    rejected_count = quarantine(validated_groups, output, "groups", strict)
    return finish(
        spark,
        output,
        pairs=write_counts.total,
        **counters,
        rejected_groups=rejected_count,
    )
