"""The direct study: flag directly related parts that are known equivalents and add manufacturers.

Rows are never deduplicated here. Two links that normalize to the same keys remain two rows, and
the empty key is treated like any other key.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partkin.functions.text import nulls_to_empty
from partkin.operators.filters import filter_category_pair, filter_max_weight
from partkin.operators.joins import lookup_join, exists_join_yn, salted_join
from partkin.operators.projections import project_by_position
from partkin.plans.catalog import build_manufacturer_lookup
from partkin.plans.equivalence import filter_same_group_pairs
from partkin.plans.keyed import normalize_pair_keys
from partkin.schemas import PAIR_COLUMNS

# Column positions of part1, part2, weight and isfff in the labeled pairs.
SLIM_POSITIONS = (0, 1, 2, 5)


def count_matches() -> Column:
    """Return an aggregate expression that counts rows flagged as known equivalents."""
    return F.count_if(F.col("isfff") == "Y")


def direct_pairs(links: DataFrame, category1: str, category2: str) -> DataFrame:
    """Return the links from ``category1`` to ``category2``, with endpoints normalized to keys."""
    return normalize_pair_keys(filter_category_pair(links, category1, category2))


def label_direct_pairs(
    links: DataFrame, equivalences: DataFrame, category1: str, category2: str
) -> DataFrame:
    """Label direct pairs with ``isfff``: whether they are listed as form-fit-function equivalents.

    The equivalence list is directed and is matched as stored, so rows that are not already
    normalized keys never match. Use ``equivalence.audit_pairs`` to find such rows.
    """
    equivalent_pairs = equivalences.select(*nulls_to_empty(*PAIR_COLUMNS))
    return exists_join_yn(
        direct_pairs(links, category1, category2),
        equivalent_pairs,
        PAIR_COLUMNS,
        "isfff",
        salted_join,
    )


def label_from_groups(
    pairs: DataFrame, groups: DataFrame, flag_col: str = "isfff"
) -> DataFrame:
    """Flag each pair whose two keys are distinct and appear in the same group line."""
    return exists_join_yn(
        pairs,
        filter_same_group_pairs(pairs, groups),
        PAIR_COLUMNS,
        flag_col,
        salted_join,
    )


def drop_categories(labeled_pairs: DataFrame) -> DataFrame:
    """Drop the two category columns, which are constant across the labeled pairs."""
    return project_by_position(labeled_pairs, SLIM_POSITIONS)


def add_manufacturer(
    pairs: DataFrame, catalog: DataFrame, max_weight: int, key_col: str, output_col: str
) -> DataFrame:
    """Filter pairs by ``max_weight`` and add the manufacturer of ``key_col`` as ``output_col``.

    Each pair yields one row per manufacturer. A part missing from the clean ``catalog`` yields
    one row with ``#####``.
    """
    filtered_pairs = filter_max_weight(pairs, max_weight)
    return lookup_join(
        filtered_pairs,
        build_manufacturer_lookup(catalog),
        key_col,
        output_col,
        join=salted_join,
    )


def add_both_manufacturers(
    pairs: DataFrame, catalog: DataFrame, max_weight: int
) -> DataFrame:
    """Filter pairs by ``max_weight`` and return one row per combination of their manufacturers."""
    filtered_pairs = filter_max_weight(pairs, max_weight)
    return _join_both_manufacturers(filtered_pairs, catalog, sampled=filtered_pairs)


def _join_both_manufacturers(
    pairs: DataFrame, catalog: DataFrame, sampled: DataFrame
) -> DataFrame:
    manufacturers = build_manufacturer_lookup(catalog)
    join = partial(salted_join, sampled=sampled)
    for part_col, output_col in zip(PAIR_COLUMNS, ("manu1", "manu2")):
        pairs = lookup_join(pairs, manufacturers, part_col, output_col, join=join)
    return pairs


def direct_study(
    links: DataFrame,
    equivalences: DataFrame,
    catalog: DataFrame,
    category1: str,
    category2: str,
    max_weight: int,
) -> DataFrame:
    """Build the full study as one plan, with category and weight filters pushed down to the scan."""
    filtered_links = filter_max_weight(links, max_weight)
    labeled_pairs = drop_categories(
        label_direct_pairs(filtered_links, equivalences, category1, category2)
    )
    return _join_both_manufacturers(
        labeled_pairs,
        catalog,
        sampled=direct_pairs(filtered_links, category1, category2),
    )
