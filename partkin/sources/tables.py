"""Read the seven Parquet input tables in a data directory, and write Parquet job output."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from partkin import schemas


@dataclass(frozen=True)
class InputTables:
    """Reads each input table from ``<folder>/<name>.parquet`` with an explicit schema."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{str(self.folder).rstrip('/')}/{name}.parquet"

    def _read(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(name))

    @property
    def search_log(self) -> DataFrame:
        return self._read("search_log", schemas.SEARCH_LOG)

    @property
    def related_parts(self) -> DataFrame:
        return self._read("related_parts", schemas.RELATED_PARTS)

    @property
    def related_lines(self) -> DataFrame:
        return self._read("related_lines", schemas.RELATED_LINES)

    @property
    def equivalence_groups(self) -> DataFrame:
        return self._read("equivalence_groups", schemas.EQUIVALENCE_GROUPS)

    @property
    def equivalence_pairs(self) -> DataFrame:
        return self._read("equivalence_pairs", schemas.EQUIVALENCE_PAIRS)

    @property
    def catalog_raw(self) -> DataFrame:
        return self._read("catalog_raw", schemas.CATALOG_RAW)

    @property
    def catalog_lines(self) -> DataFrame:
        return self._read("catalog_lines", schemas.CATALOG_LINES)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to a new directory and return a scan of the written data."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
