"""Column selection by position or by name."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partkin.arguments import require_integer


def get_column_name(columns: Sequence[str], position: int) -> str:
    """Return the name of the column at the zero-based ``position``."""
    require_integer(position=position)
    if not 0 <= position < len(columns):
        raise ValueError(
            f"position {position} is outside the columns {', '.join(columns)}"
        )
    return columns[position]


def project_by_position(df: DataFrame, positions: Sequence[int]) -> DataFrame:
    return df.select(*[get_column_name(df.columns, position) for position in positions])


def project_by_name(df: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Select and rename the columns in ``column_mapping``, in mapping order."""
    return df.select(*[F.col(old).alias(new) for old, new in column_mapping.items()])
