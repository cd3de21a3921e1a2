"""Column expressions for the text fields of source files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from partkin.schemas import MISSING_VALUE


def or_empty(value: Column | str) -> Column:
    """Coalesce null to an empty string. Source files don't distinguish them, so no job does."""
    return F.coalesce(value, F.lit(""))


def nulls_to_empty(*column_names: str) -> list[Column]:
    """Replace nulls with empty strings in the given columns, preserving their names."""
    return [or_empty(name).alias(name) for name in column_names]


def unquote(value: Column | str) -> Column:
    """Remove all double quotes, preserving whitespace."""
    return F.replace(or_empty(value), F.lit('"'), F.lit(""))


def unquote_or_default(value: Column | str, default: str = MISSING_VALUE) -> Column:
    """Remove all double quotes, returning ``default`` if the result is empty."""
    unquoted = unquote(value)
    return F.when(unquoted == "", default).otherwise(unquoted)


def parse_weight(text: Column) -> Column:
    """Parse a signed 32-bit integer; return null for anything else, such as ``7.0`` or `` 7``."""
    return F.when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast("int"))


def format_weight_pair(weight1: Column, weight2: Column) -> Column:
    """Format two weights as ``w1:w2``, leaving a null weight empty."""
    return F.concat(
        or_empty(weight1.cast("string")), F.lit(":"), or_empty(weight2.cast("string"))
    )


def yes_no_flag(condition: Column) -> Column:
    """Return ``Y`` where the condition is true, otherwise ``N``."""
    return F.when(condition, "Y").otherwise("N")


def evaluate_once(value: Column) -> Column:
    """Evaluate ``value`` once per row, regardless of how many downstream filters use it.

    Predicate pushdown inlines a projected expression into the filter, which repeats an expensive
    split or regex. Spark does not push filters through a generator.
    """
    return F.explode(F.array(value))
