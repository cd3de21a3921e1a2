"""Replay archived tables in their original delivery format, for backfills and reruns."""

from __future__ import annotations

import logging
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partkin.arguments import require_positive
from partkin.sources.scratch import new_scratch_path
from partkin.sources.tables import InputTables
from partkin.sources.text import write_lines_with_overflow, write_tsv

logger = logging.getLogger(__name__)


def stage_text_files(lines_df: DataFrame, codec: str | None = None) -> str:
    """Write archived lines unchanged as text files in a new directory and return its path.

    Values containing line breaks would not round-trip as one line, so they go to overflow files.
    """
    staging_dir = new_scratch_path(lines_df.sparkSession, "delivered")
    write_stats = write_lines_with_overflow(lines_df, staging_dir, codec)
    if write_stats.beside_text:
        logger.warning("%s holds %s", staging_dir, write_stats.counters("lines"))
    return staging_dir


def stage_catalog_export(tables: InputTables) -> str:
    """Stage the archived catalog export as gzip shards, with the header in the first shard."""
    lines_df = tables.catalog_lines
    export_df = lines_df.select("raw_line")
    for header_row in lines_df.orderBy("file_name", "line_no").take(1):
        # Replace line breaks so the header stays in the text files; the affected columns are never read.
        header = F.lit(re.sub(r"[\r\n]", " ", header_row.raw_line)).alias("raw_line")
        records_df = export_df.filter(F.col("raw_line") != header_row.raw_line)
        export_df = (
            tables.spark.range(0, 1, numPartitions=1).select(header).union(records_df)
        )
    return stage_text_files(export_df, "gzip")


def stage_link_deliveries(tables: InputTables, codec: str | None = None) -> str:
    """Stage the archived link lines as text files."""
    return stage_text_files(tables.related_lines, codec)


def stage_equivalence_list(tables: InputTables) -> str:
    """Stage the equivalence pairs as headerless TSV."""
    staging_dir = new_scratch_path(tables.spark, "delivered")
    write_tsv(tables.equivalence_pairs, staging_dir)
    return staging_dir


def split_into_deliveries(
    df: DataFrame, arrival_col: str, num_deliveries: int
) -> list[DataFrame]:
    """Split ``df`` into consecutive, equal-length ranges of the date or timestamp ``arrival_col``.

    Each delivery is a plain range filter, so predicate pushdown skips unrelated row groups.
    """
    require_positive(deliveries=num_deliveries)
    micros = F.unix_micros(F.col(arrival_col).cast("timestamp"))
    min_micros, max_micros = df.agg(F.min(micros), F.max(micros)).fillna(0).first()
    delivery_dfs = []
    for i in range(1, num_deliveries):
        cutoff = F.timestamp_micros(
            F.lit(min_micros + (max_micros - min_micros) * i // num_deliveries)
        )
        is_in_range = F.col(arrival_col) <= cutoff.cast(df.schema[arrival_col].dataType)
        delivery_dfs.append(df.filter(is_in_range))
        df = df.filter(~is_in_range)
    return [*delivery_dfs, df]
