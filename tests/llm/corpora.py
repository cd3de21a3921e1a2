"""Small synthetic corpora and edge-case rows that every operator must handle."""

from __future__ import annotations

import random
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = "digest row key count node spans fingerprint kept start id_key text_key _route".split()

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def table(spark, rows, schema: str) -> DataFrame:
    """Create a DataFrame with up to three partitions and extra columns to expose name conflicts."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    conflicting_columns = {name: F.lit("other") for name in CONFLICTING_COLUMN_NAMES}
    return (
        spark.createDataFrame(arrow_table).coalesce(3).withColumns(conflicting_columns)
    )


def documents(spark, rows) -> DataFrame:
    return table(spark, rows, "doc_id long, text string")


def lowercase_ascii(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWERCASE_TABLE)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, num_words: int, vocabulary: int = 2000) -> str:
    """Generate synthetic text with a Zipf-like word frequency distribution."""
    rng = random.Random(seed)
    return " ".join(f"w{int(vocabulary ** rng.random())}" for _ in range(num_words))


def make_edge_case_rows() -> list[tuple]:
    """Return rows with null, empty, blank, short, non-ASCII and very long texts, and extreme IDs."""
    return [
        (-(2**63), None),
        (-5, ""),
        (9001, " \t\r\n\x0b\x0c "),
        (9002, "One"),
        (9003, "\nTWO\twords "),
        (9004, "ÉCOLE École straße\u00a0STRASSE 語 😀 nul\x00byte"),
        (2**63 - 1, generate_text(9005, 300_000, vocabulary=10**6)),
    ]
