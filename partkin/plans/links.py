"""Validate delivered part links and report statistics for each delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from partkin.functions.text import nulls_to_empty
from partkin.schemas import PAIR_COLUMNS, RELATED_PARTS
from partkin.sources.quarantine import filter_valid_rows
from partkin.sources.text import parse_fields


def parse_link_lines(lines: DataFrame) -> DataFrame:
    """Parse ``raw_line`` into a link, with a status of ``ok``, ``short_row`` or ``bad_weight``."""
    return parse_fields(lines, RELATED_PARTS, blank_is_null=False)


def build_delivery_report(lines: DataFrame, summary: DataFrame) -> DataFrame:
    """Count the lines, parse errors, new links and revised links in each delivery.

    A link is new if it appears in neither ``summary`` nor an earlier delivery. Links are compared
    on raw part numbers, without normalization.
    """
    parsed = parse_link_lines(lines)
    line_counts = parsed.groupBy("delivery_date").agg(
        F.count("*").alias("lines"),
        F.count_if(F.col("status") == "short_row").alias("short_rows"),
        F.count_if(F.col("status") == "bad_weight").alias("bad_weights"),
    )
    valid_links = filter_valid_rows(parsed).select(*PAIR_COLUMNS, "delivery_date")
    link_history = valid_links.unionByName(
        summary.select(*nulls_to_empty(*PAIR_COLUMNS)), allowMissingColumns=True
    )
    # Each window partition has one row per delivery of a link. A summary row has a null date,
    # so it sorts first.
    is_first = (
        F.row_number().over(Window.partitionBy(*PAIR_COLUMNS).orderBy("delivery_date"))
        == 1
    )
    link_counts = (
        link_history.distinct()
        .withColumn("is_new", is_first)
        .groupBy("delivery_date")
        .agg(
            F.count_if("is_new").alias("new_links"),
            F.count_if(~F.col("is_new")).alias("revised_links"),
        )
    )
    return line_counts.join(link_counts, "delivery_date", "left").fillna(0)
