"""Explicit schemas for the input tables and the intermediate results passed between jobs."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Output placeholder for a blank catalog field or an unknown manufacturer.
MISSING_VALUE = "#####"

# Key columns for a link or equivalence pair, and for a visitor.
PAIR_COLUMNS = ("part1", "part2")
VISITOR_COLUMNS = ("ct_remote_address", "ct_user_agent")

# The three levels of the catalog's taxonomy, broadest first.
TAXONOMY_COLUMNS = ("ihs_class", "ihs_category", "sub_category")

_TEXT = StringType()


def _make_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SEARCH_LOG = _make_schema(
    search_id=LongType(),
    search_ts=TimestampType(),
    logged_ts=TimestampType(),
    part_number=_TEXT,
    category=_TEXT,
    ct_remote_address=_TEXT,
    ct_user_agent=_TEXT,
)
RELATED_PARTS = _make_schema(
    part1=_TEXT, part2=_TEXT, weight=IntegerType(), category1=_TEXT, category2=_TEXT
)
RELATED_LINES = _make_schema(
    line_id=LongType(), delivery_date=DateType(), raw_line=_TEXT
)
EQUIVALENCE_GROUPS = _make_schema(line_id=LongType(), raw_line=_TEXT)
EQUIVALENCE_PAIRS = _make_schema(part1=_TEXT, part2=_TEXT)
CATALOG_RAW = _make_schema(
    mfrpartnumber=_TEXT,
    ihsclass=_TEXT,
    ihscategory=_TEXT,
    subcategory=_TEXT,
    manufacturer=_TEXT,
    description=_TEXT,
    package_style=_TEXT,
    lifecycle=_TEXT,
)
CATALOG_LINES = _make_schema(file_name=_TEXT, line_no=LongType(), raw_line=_TEXT)

CATALOG = _make_schema(
    part_number=_TEXT,
    ihs_class=_TEXT,
    ihs_category=_TEXT,
    sub_category=_TEXT,
    manufacturer=_TEXT,
)
LABELED_PAIRS = StructType([*RELATED_PARTS, StructField("isfff", _TEXT)])
SLIM_PAIRS = _make_schema(part1=_TEXT, part2=_TEXT, weight=IntegerType(), isfff=_TEXT)
PAIRS_WITH_FIRST_MANUFACTURER = StructType([*SLIM_PAIRS, StructField("manu1", _TEXT)])
PAIRS_WITH_BOTH_MANUFACTURERS = StructType(
    [*PAIRS_WITH_FIRST_MANUFACTURER, StructField("manu2", _TEXT)]
)
MEMBERSHIPS = _make_schema(bridge=_TEXT, part=_TEXT, weight=IntegerType())
TWO_HOP_PAIRS = _make_schema(part1=_TEXT, part2=_TEXT, weight=_TEXT)
LABELED_TWO_HOP_PAIRS = StructType([*TWO_HOP_PAIRS, StructField("isfff", _TEXT)])
GROUP_PAIRS = _make_schema(part1=_TEXT, part2=_TEXT, group_id=_TEXT)
PART_USERS = _make_schema(part_number=_TEXT, cnt=LongType())


def select_fields(schema: StructType, *names: str) -> StructType:
    """Return a schema containing only the named fields, in the given order."""
    return StructType([schema[name] for name in names])
