"""Category and weight filters, applied to raw columns to allow predicate pushdown."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partkin.arguments import require_integer, require_text


def filter_category_pair(links: DataFrame, category1: str, category2: str) -> DataFrame:
    """Return links from ``category1`` to ``category2``, matching both exactly."""
    require_text(category1=category1, category2=category2)
    return links.filter(
        (F.col("category1") == category1) & (F.col("category2") == category2)
    )


def filter_cross_category(links: DataFrame, category: str) -> DataFrame:
    """Return links from ``category`` to any other category, including null."""
    require_text(category=category)
    return links.filter(
        (F.col("category1") == category) & ~F.col("category2").eqNullSafe(category)
    )


def filter_optional_category(df: DataFrame, category: str | None = None) -> DataFrame:
    """Return rows that exactly match ``category``, or all rows if it is empty or ``None``."""
    return df.filter(F.col("category") == category) if category else df


def filter_max_weight(links: DataFrame, max_weight: int) -> DataFrame:
    """Return links with a weight of at most ``max_weight``."""
    require_integer(max_weight=max_weight)
    return links.filter(F.col("weight") <= max_weight)
