"""Jobs that process the search log, stored as Parquet or as text with a header."""

from __future__ import annotations

from pyspark.sql import SparkSession

from partkin import schemas
from partkin.arguments import require_positive
from partkin.plans import audience, cosearch
from partkin.sources.named import read_named_table, write_named_table
from partkin.sources.results import Report, finish, require_new_output
from partkin.sources.tables import write_table
from partkin.sources.text import write_tsv

_VISIT_FIELDS = schemas.select_fields(
    schemas.SEARCH_LOG, "part_number", "category", *schemas.VISITOR_COLUMNS
)


def unique_users_per_part(
    spark: SparkSession,
    log: str,
    output: str,
    *,
    category: str | None = None,
    strict: bool = False,
) -> Report:
    """Count distinct visitors per part number, optionally within one category, and write TSV."""
    require_new_output(spark, output)
    counts = audience.unique_users_per_part(
        read_named_table(spark, log, _VISIT_FIELDS), category
    )
    write_counts = write_tsv(counts, output, strict=strict)
    return finish(spark, output, **write_counts.counters("part_numbers"))


def unique_users_without_robots(
    spark: SparkSession,
    log: str,
    output: str,
    *,
    hourly_limit: int = audience.MAX_HUMAN_PARTS_PER_HOUR,
) -> Report:
    """Write detected bots to ``robots``, and per-part counts with and without bots to ``counts``."""
    require_positive(hourly_limit=hourly_limit)
    require_new_output(spark, output)
    searches = read_named_table(spark, log, schemas.SEARCH_LOG)
    bots = write_table(audience.detect_bots(searches, hourly_limit), f"{output}/robots")
    counts = audience.unique_users_without_robots(searches, bots)
    part_count = write_named_table(counts, f"{output}/counts")
    return finish(spark, output, robots=bots.count(), part_numbers=part_count)


def build_related_parts(
    spark: SparkSession,
    log: str,
    output: str,
    *,
    within_minutes: int = 30,
    strict: bool = False,
) -> Report:
    """Derive links between parts from consecutive searches and write TSV for both studies."""
    require_positive(within_minutes=within_minutes)
    require_new_output(spark, output)
    searches = read_named_table(spark, log, schemas.SEARCH_LOG)
    links = cosearch.build_related_parts(searches, within_minutes)
    return finish(
        spark, output, **write_tsv(links, output, strict=strict).counters("links")
    )
