"""Infer the structure of manufacturer part numbers: family, variant and packing suffix.

``KS42Z554K-F20J/R7`` is variant ``F20J`` of family ``KS42Z554K`` with packing suffix ``/R7``. Part
numbers that differ only in the suffix are orderable forms of the same *device*.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partkin.functions.aggregates import value_at_max
from partkin.functions.parts import common_prefix_length, normalize_part_key, strip_tags
from partkin.functions.text import evaluate_once, unquote, unquote_or_default
from partkin.graph.edges import build_undirected_edges
from partkin.operators.counting import count_distinct_by
from partkin.operators.joins import exists_join, skew_join
from partkin.operators.pairs import find_shared_groups
from partkin.plans.keyed import keyed_catalog
from partkin.schemas import PAIR_COLUMNS
from partkin.sources.scratch import materialize

# Candidate suffix: the last token, delimited by punctuation other than a hyphen or a space.
_SUFFIX_PATTERN = r"\p{Alnum} ?((?!-)\p{Punct}\p{Alnum}*)\z"
# Candidate family: the first token, delimited by a hyphen or a space.
_PREFIX_PATTERN = r"\A(\p{Alnum}+)[ -]+\p{Alnum}"
# Noise to strip from a part number: anything but printable ASCII, and an unclosed trailing tag.
_NOISE_PATTERN = r"\P{Print}+|<\p{Alpha}+\z"

MIN_FAMILY_LENGTH = 3


def infer_part_families(
    catalog_raw: DataFrame, equivalences: DataFrame, min_support: int = 3
) -> DataFrame:
    """Split each manufacturer's part numbers and count them per device and per family.

    A candidate is accepted as a packing suffix if at least ``min_support`` distinct part numbers
    end with it. The family length is learned per manufacturer and series, so part numbers without
    separators are split too. A series with fewer than ``min_support`` votes falls back to the
    manufacturer's most common length, and a manufacturer with too few falls back to the catalog's.
    """
    cleaned = materialize(_clean_part_numbers(catalog_raw))
    votes = materialize(_family_length_votes(cleaned, equivalences))
    devices = _split_off_suffixes(cleaned, min_support).withColumn(
        "series", _series_prefix("device")
    )
    for length_col, group_cols in (
        ("of_series", ["manufacturer", "series"]),
        ("of_maker", ["manufacturer"]),
    ):
        lengths = _plurality_vote(votes, group_cols).filter(
            F.col("votes") >= min_support
        )
        devices = skew_join(
            devices,
            lengths.drop("votes").toDF(*group_cols, length_col),
            group_cols,
            "left",
        )
    default_length = F.lit(_plurality_vote(votes, []).first()["length"]).cast("int")
    family_length = F.coalesce(
        "of_series", "of_maker", default_length, F.length("device")
    )
    parts = materialize(
        devices.select(
            "manufacturer",
            F.concat("device", "packing_suffix").alias("part_number"),
            F.left("device", family_length).alias("family"),
            F.substr("device", family_length + 1).alias("variant"),
            "packing_suffix",
            "device",
        )
    )
    with_counts = parts
    for level in ("device", "family"):
        counts = parts.groupBy("manufacturer", level).agg(
            F.count("*").alias(f"{level}_numbers")
        )
        with_counts = skew_join(with_counts, counts, ["manufacturer", level])
    return with_counts


def _series_prefix(key_col: str) -> Column:
    return F.regexp_extract(key_col, r"\A[A-Z]*", 0)


def _clean_part_numbers(catalog_raw: DataFrame) -> DataFrame:
    """Normalize part numbers into ``printed``: upper-case ASCII, separators kept, no markup."""
    hyphenated = F.regexp_replace(unquote(strip_tags("mfrpartnumber")), r"\p{Pd}", "-")
    printed = F.upper(F.trim(F.regexp_replace(hyphenated, _NOISE_PATTERN, ""))).alias(
        "printed"
    )
    manufacturer = unquote_or_default("manufacturer").alias("manufacturer")
    return (
        keyed_catalog(catalog_raw).select(manufacturer, "part_key", printed).distinct()
    )


def _split_off_suffixes(cleaned: DataFrame, min_support: int) -> DataFrame:
    candidates = cleaned.withColumn(
        "tail", evaluate_once(F.regexp_extract("printed", _SUFFIX_PATTERN, 1))
    )
    support = count_distinct_by(
        candidates.filter(F.col("tail") != ""), "tail", "part_key", "numbers"
    )
    flagged = exists_join(
        candidates, support.filter(F.col("numbers") >= min_support), "tail", "is_suffix"
    )
    suffix = F.when(F.col("is_suffix"), F.col("tail")).otherwise("")
    device = normalize_part_key(
        F.left("printed", F.length("printed") - F.length(suffix))
    )
    devices = flagged.select(
        "manufacturer", device.alias("device"), suffix.alias("packing_suffix")
    )
    return devices.filter(F.col("device") != "").distinct()


def _family_length_votes(cleaned: DataFrame, equivalences: DataFrame) -> DataFrame:
    """Count votes for family lengths from first separators and equivalent parts' common prefixes."""
    prefix_length = F.length(F.regexp_extract("printed", _PREFIX_PATTERN, 1)).alias(
        "length"
    )
    by_separator = cleaned.select("manufacturer", "part_key", prefix_length)
    manufacturers = cleaned.select("part_key", "manufacturer").distinct()
    edges = build_undirected_edges(equivalences).withColumn(
        "common", common_prefix_length(*PAIR_COLUMNS)
    )
    edges = edges.filter(F.col("common") >= MIN_FAMILY_LENGTH)
    by_equivalence = (
        find_shared_groups(edges, manufacturers, "part_key")
        .groupBy("manufacturer", "part1")
        .min("common")
    )
    # Variants may share a prefix too, so equivalences only give an upper bound and get half weight.
    return (
        by_separator.withColumn("vote", F.lit(1.0))
        .union(by_equivalence.withColumn("vote", F.lit(0.5)))
        .filter(F.col("length") >= MIN_FAMILY_LENGTH)
        .groupBy("manufacturer", _series_prefix("part_key").alias("series"), "length")
        .agg(F.sum("vote").alias("votes"))
    )


def _plurality_vote(votes: DataFrame, group_cols: list[str]) -> DataFrame:
    totals = votes.groupBy(*group_cols, "length").agg(F.sum("votes").alias("votes"))
    top_length = value_at_max("length", "votes").alias("length")
    return totals.groupBy(*group_cols).agg(top_length, F.max("votes").alias("votes"))
