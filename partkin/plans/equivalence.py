"""Parse and audit the two equivalence sources: groups of interchangeable parts and a pair list."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from partkin.functions.parts import normalize_part_key
from partkin.functions.text import evaluate_once, or_empty
from partkin.operators.joins import add_lookup_column
from partkin.operators.pairs import (
    pairs_within_group,
    find_shared_groups,
    to_undirected_pairs,
    drop_self_pairs,
)
from partkin.plans.keyed import (
    count_records_by_class,
    to_valid_key_pairs,
    fill_null_strings,
    most_frequent_classes,
)
from partkin.schemas import PAIR_COLUMNS
from partkin.sources.quarantine import STATUS_OK, filter_valid_rows
from partkin.sources.scratch import materialize

# Delimiter between the tags and part numbers in a group line.
TOKEN_SEPARATOR = "\a"


def parse_group_lines(lines: DataFrame) -> DataFrame:
    """Parse ``raw_line`` into ``group_id``, ``status`` and the sorted, distinct ``members``.

    Each line contains an ID, whitespace, and a list of alternating tags and part numbers that
    ends at the next whitespace. The status is ``ok``, ``no_members`` or ``odd_tokens``.
    """
    with_fields = lines.withColumn(
        "_pieces", evaluate_once(F.split("raw_line", r"\s+", 3))
    )
    member_text = F.rtrim(or_empty(F.get("_pieces", 1)), F.lit(TOKEN_SEPARATOR))
    tokenized = with_fields.withColumn(
        "_tokens", evaluate_once(F.split(member_text, TOKEN_SEPARATOR))
    )
    status = (
        F.when(member_text == "", "no_members")
        .when(F.size("_tokens") % 2 == 1, "odd_tokens")
        .otherwise(STATUS_OK)
    )
    part_numbers = F.filter("_tokens", lambda _, index: index % 2 == 1)
    members = F.sort_array(
        F.array_distinct(F.transform(part_numbers, normalize_part_key))
    )
    return tokenized.select(
        *lines.columns,
        F.get("_pieces", 0).alias("group_id"),
        status.alias("status"),
        F.when(status == STATUS_OK, members).otherwise(F.array()).alias("members"),
    )


def parse_valid_groups(lines: DataFrame) -> DataFrame:
    """Parse group lines and return only the valid rows."""
    return filter_valid_rows(parse_group_lines(lines))


def with_group_digest(groups: DataFrame) -> DataFrame:
    """Add ``digest``, a hash of the members, so that duplicate groups are processed only once."""
    return groups.withColumn(
        "digest", F.unhex(F.sha2(F.array_join("members", " "), 256))
    )


def group_memberships(groups: DataFrame) -> DataFrame:
    """Explode groups into distinct rows of member ``part_key`` and group ``digest``."""
    member = F.explode("members").alias("part_key")
    return with_group_digest(groups).select(member, "digest").distinct()


def expand_groups(groups: DataFrame) -> DataFrame:
    """Return every ordered pair of distinct members, once per group line that contains it."""
    # Group IDs and line text are not unique, so add a row ID. It is stable once materialized.
    with_row_ids = groups.withColumn("line", F.monotonically_increasing_id())
    members = materialize(
        with_row_ids.select("line", "group_id", F.explode("members").alias("part"))
    )
    return pairs_within_group(members, ["line", "group_id"], "part").select(
        *PAIR_COLUMNS, "group_id"
    )


def filter_same_group_pairs(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """Keep the pairs whose two distinct keys share a group, without expanding groups into pairs."""
    candidates = drop_self_pairs(pairs.select(*PAIR_COLUMNS)).distinct()
    return find_shared_groups(candidates, group_memberships(groups), "part_key").select(
        *PAIR_COLUMNS
    )


def audit_pairs(equivalences: DataFrame) -> DataFrame:
    """Report each key pair's total and already-normalized row counts, reverse-pair flag and kind."""
    normalized = fill_null_strings(equivalences).select(
        F.struct(*PAIR_COLUMNS).alias("stored"),
        *[normalize_part_key(name).alias(name) for name in PAIR_COLUMNS],
    )
    pairs = normalized.groupBy(*PAIR_COLUMNS).agg(
        F.count("*").alias("stored_rows"),
        F.count_if(F.col("stored") == F.struct(*PAIR_COLUMNS)).alias("normalized_rows"),
    )
    is_self_pair = F.col("part1") == F.col("part2")
    # Each window partition has at most two rows: a pair and its reverse.
    direction_count = F.count("*").over(
        Window.partitionBy(F.least(*PAIR_COLUMNS), F.greatest(*PAIR_COLUMNS))
    )
    kind = (
        F.when(F.least(*PAIR_COLUMNS) == "", "blank")
        .when(is_self_pair, "self")
        .otherwise("pair")
    )
    return pairs.withColumns(
        {"has_reverse": is_self_pair | (direction_count == 2), "kind": kind}
    )


def reconcile_pairs_with_groups(
    equivalences: DataFrame, groups: DataFrame
) -> DataFrame:
    """Return the ordered pairs present in only one source, with that source in ``found_in``."""
    members = (
        group_memberships(groups).filter(F.col("part_key") != "").toDF("part", "digest")
    )
    group_pairs = pairs_within_group(members, "digest", "part")
    listed_pairs = drop_self_pairs(to_valid_key_pairs(equivalences))
    tagged_pairs = group_pairs.select(
        *PAIR_COLUMNS, F.lit(True).alias("by_group")
    ).unionByName(listed_pairs.select(*PAIR_COLUMNS, F.lit(False).alias("by_group")))
    source_flags = tagged_pairs.groupBy(*PAIR_COLUMNS).agg(
        F.bool_or("by_group").alias("in_groups"),
        F.bool_or(~F.col("by_group")).alias("in_list"),
    )
    found_in = F.when(F.col("in_groups"), "groups").otherwise("pairs").alias("found_in")
    return source_flags.filter(F.col("in_groups") != F.col("in_list")).select(
        *PAIR_COLUMNS, found_in
    )


def cross_class_equivalences(
    equivalences: DataFrame, catalog_raw: DataFrame
) -> DataFrame:
    """Return equivalent pairs that share no catalog class, with each part's most frequent class.

    Parts of different classes, such as a diode and a controller, are not interchangeable, so
    these pairs indicate an error in either the equivalence list or the catalog.
    """
    class_counts = materialize(count_records_by_class(catalog_raw))
    pairs = to_undirected_pairs(to_valid_key_pairs(equivalences))
    same_class = find_shared_groups(pairs, class_counts.drop("records"), "part_key")
    mismatched = pairs.join(
        same_class.select(*PAIR_COLUMNS).distinct(), list(PAIR_COLUMNS), "left_anti"
    )
    top_classes = most_frequent_classes(class_counts)
    return add_lookup_column(
        add_lookup_column(mismatched, top_classes, "part1", "class1"),
        top_classes,
        "part2",
        "class2",
    )
