"""Part number normalization, in two forms.

A *key* keeps only letters and digits, so spelling variants map to the same value. A *catalog
number* is stripped of markup but keeps punctuation such as ``/``, ``.`` and ``+``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from partkin.functions.text import or_empty, unquote

# Patterns removed by normalization: non-alphanumerics, separators, HTML tags and outer padding.
# Alnum is ASCII only. The equivalent [^a-zA-Z0-9] is a few times slower on Java 17 when several
# tasks share a JVM, so avoid multi-range character classes in expressions that run on every row.
_NON_ALPHANUMERIC_PATTERN = r"\P{Alnum}+"
_SEPARATOR_PATTERN = r"[ \t\n\x0B\f\r-]+"
_HTML_TAG_PATTERN = "<[^>]+>"
_TRIM_PATTERN = r"\A[\x00-\x20]+|[\x00-\x20]+\z"


def normalize_part_key(number: Column | str) -> Column:
    """Keep only ASCII letters and digits, upper-cased: ``lm-358/n`` becomes ``LM358N``."""
    return F.upper(F.regexp_replace(or_empty(number), _NON_ALPHANUMERIC_PATTERN, ""))


def strip_tags(number: Column | str) -> Column:
    """Remove HTML tags."""
    return F.regexp_replace(or_empty(number), _HTML_TAG_PATTERN, "")


def catalog_key(number: Column | str) -> Column:
    """Return the key of a raw catalog number, stripping tags first so they don't leak into it."""
    return normalize_part_key(strip_tags(number))


def clean_catalog_part_number(number: Column | str) -> Column:
    """The catalog number: ``"<b>lm-358/n</b>"`` gives ``LM358/N``."""
    compact = F.regexp_replace(or_empty(number), _SEPARATOR_PATTERN, "")
    return F.regexp_replace(F.upper(unquote(strip_tags(compact))), _TRIM_PATTERN, "")


def common_prefix_length(left: Column | str, right: Column | str) -> Column:
    """Return the length of the common prefix of two non-empty keys."""
    char_matches = F.zip_with(
        F.split(left, ""), F.split(right, ""), lambda a, b: a.eqNullSafe(b)
    )
    return (F.array_position(F.array_append(char_matches, False), False) - 1).cast(
        "int"
    )
