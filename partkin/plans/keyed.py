"""Views of the input tables with part numbers normalized into the join keys the analyses use.

Invalid part numbers such as ``---`` normalize to an empty key. The ``keyed_*`` views drop these
rows, which would otherwise all join to each other as one nonexistent part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partkin.functions.aggregates import value_at_max
from partkin.functions.parts import catalog_key, normalize_part_key
from partkin.functions.text import evaluate_once, or_empty, unquote
from partkin.schemas import PAIR_COLUMNS, VISITOR_COLUMNS


def fill_null_strings(df: DataFrame) -> DataFrame:
    """Replace nulls with empty strings in every string column."""
    string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
    return df.withColumns({name: or_empty(name) for name in string_cols})


def normalize_pair_keys(pairs: DataFrame) -> DataFrame:
    """Normalize both part columns to keys, keeping rows with empty keys."""
    return pairs.withColumns({name: normalize_part_key(name) for name in PAIR_COLUMNS})


def to_valid_key_pairs(pairs: DataFrame) -> DataFrame:
    """Normalize both part columns of links or equivalences, dropping rows with an empty key."""
    keys = F.struct(*[normalize_part_key(name).alias(name) for name in PAIR_COLUMNS])
    keyed = pairs.withColumn("_keys", evaluate_once(keys))
    keyed = keyed.withColumns(
        {name: F.col("_keys")[name] for name in PAIR_COLUMNS}
    ).drop("_keys")
    return keyed.filter((F.col("part1") != "") & (F.col("part2") != ""))


def known_pairs(equivalences: DataFrame) -> DataFrame:
    """Return the distinct ordered key pairs in the equivalence list."""
    return to_valid_key_pairs(equivalences).select(*PAIR_COLUMNS).distinct()


def with_part_key(log: DataFrame) -> DataFrame:
    """Add a possibly empty ``part_key`` to each search and replace null strings with empty ones."""
    key = evaluate_once(normalize_part_key("part_number"))
    return fill_null_strings(log).withColumn("part_key", key)


def keyed_searches(log: DataFrame) -> DataFrame:
    """Return searches with a non-empty ``part_key``, replacing null strings with empty ones."""
    return with_part_key(log).filter(F.col("part_key") != "")


def deduplicate_searches(log: DataFrame, *columns: str) -> DataFrame:
    """Select ``search_id`` and ``columns``, dropping redelivered rows, which are exact duplicates."""
    return log.select("search_id", *columns).distinct()


def visitors_by_key(log: DataFrame) -> DataFrame:
    """Return the distinct combinations of searched ``part_key`` and visitor."""
    return keyed_searches(log).select("part_key", *VISITOR_COLUMNS).distinct()


def count_visitors_by_key(log: DataFrame) -> DataFrame:
    """Count distinct visitors per ``part_key`` as ``users``, across all spelling variants."""
    return visitors_by_key(log).groupBy("part_key").agg(F.count("*").alias("users"))


def keyed_catalog(catalog_raw: DataFrame) -> DataFrame:
    """Add ``part_key`` to the raw catalog and drop records where it is empty."""
    keyed = catalog_raw.withColumn(
        "part_key", evaluate_once(catalog_key("mfrpartnumber"))
    )
    return keyed.filter(F.col("part_key") != "")


def manufacturers_by_key(catalog_raw: DataFrame) -> DataFrame:
    """Return distinct ``part_key`` and ``manufacturer`` rows, excluding blank manufacturers."""
    manufacturer = unquote("manufacturer").alias("manufacturer")
    part_manufacturers = keyed_catalog(catalog_raw).select("part_key", manufacturer)
    return part_manufacturers.filter(F.col("manufacturer") != "").distinct()


def manufacturer_lists_by_key(catalog_raw: DataFrame) -> DataFrame:
    """Collect a sorted ``manufacturers`` array per ``part_key``, deduplicating before collecting."""
    manufacturers = F.sort_array(F.collect_list("manufacturer")).alias("manufacturers")
    return manufacturers_by_key(catalog_raw).groupBy("part_key").agg(manufacturers)


def count_records_by_class(catalog_raw: DataFrame) -> DataFrame:
    """Count catalog ``records`` per ``part_key`` and non-empty ``ihs_class``."""
    part_classes = keyed_catalog(catalog_raw).select(
        "part_key", unquote("ihsclass").alias("ihs_class")
    )
    grouped = part_classes.filter(F.col("ihs_class") != "").groupBy(
        "part_key", "ihs_class"
    )
    return grouped.agg(F.count("*").alias("records"))


def most_frequent_classes(class_counts: DataFrame) -> DataFrame:
    """Return the most frequent ``ihs_class`` per key from ``count_records_by_class`` output."""
    return class_counts.groupBy("part_key").agg(
        value_at_max("ihs_class", "records").alias("ihs_class")
    )
