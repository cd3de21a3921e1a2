"""Aggregate expressions with map-side combining, so no group is collected in a single task."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def value_at_max(value_col: str, order_col: str) -> Column:
    """Return ``value_col`` at the maximum ``order_col``, breaking ties by the smallest value."""
    return F.min(
        F.struct((-F.col(order_col)).alias("rank"), F.col(value_col).alias("value"))
    )["value"]


def estimate_distinct_count(sketch: Column) -> Column:
    """Return an HLL sketch's distinct count estimate, independent of input row order.

    An unmerged sketch's estimate depends on its update history. A union with itself forces
    the estimate to use only the registers, which depend only on the set of values.
    """
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))
