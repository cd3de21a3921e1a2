"""Jobs that convert data between file formats and compression codecs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from partkin import schemas
from partkin.operators.parallelism import ensure_min_partitions
from partkin.plans.links import parse_link_lines
from partkin.sources.named import read_validated_named_table, write_named_table
from partkin.sources.quarantine import filter_valid_rows, quarantine, reject_where
from partkin.sources.results import Report, finish, require_new_output
from partkin.sources.text import (
    WriteCounts,
    has_tsv_delimiter,
    read_lines,
    read_lines_with_overflow,
    write_lines_with_overflow,
    write_overflow,
)


def recompress_text(
    spark: SparkSession, source: str, output: str, *, codec: str = "gzip"
) -> Report:
    """Recompress a directory of text files (e.g. bzip2) with another codec, preserving the lines.

    Any overflow rows stored with the source are copied to the output.
    """
    require_new_output(spark, output)
    lines, overflow_dfs = read_lines_with_overflow(spark, source)
    write_counts = write_lines_with_overflow(lines, output, codec)
    if overflow_dfs:
        overflow_count = write_overflow(
            reduce(DataFrame.unionByName, overflow_dfs), output
        )
        write_counts = WriteCounts(write_counts.in_text, overflow_count)
    return finish(spark, output, **write_counts.counters("lines"))


def load_related_lines(
    spark: SparkSession, lines: str, output: str, *, strict: bool = False
) -> Report:
    """Parse delivered link lines into a typed Parquet table and quarantine invalid lines."""
    require_new_output(spark, output)
    validated = parse_link_lines(read_lines(spark, lines))
    link_count = write_named_table(filter_valid_rows(validated, strict), output)
    rejected_count = quarantine(validated, output, "links", strict)
    return finish(spark, output, links=link_count, rejected_links=rejected_count)


def export_search_log(
    spark: SparkSession, log: str, output: str, *, codec: str = "bzip2"
) -> Report:
    """Export the search log as TSV with a header in every file.

    Rows with a tab or a line break inside a value are quarantined, as TSV cannot represent them.
    """
    require_new_output(spark, output)
    validated = read_validated_named_table(spark, log, schemas.SEARCH_LOG)
    validated = reject_where(
        validated, has_tsv_delimiter(schemas.SEARCH_LOG), "separator_in_value"
    )
    searches = ensure_min_partitions(
        filter_valid_rows(validated).select(*schemas.SEARCH_LOG.names)
    )
    search_count = write_named_table(searches, output, "tsv", codec)
    rejected_count = quarantine(validated, output, "searches")
    return finish(
        spark, output, searches=search_count, rejected_searches=rejected_count
    )
