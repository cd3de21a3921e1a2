"""Helpers for running NumPy code in Spark tasks on size-bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import Any, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from partkin.llm.arrays import bounded_slices
from partkin.sources.workers import prepare_workers

ColumnBatch = dict[str, Any]

# Text is processed in slices of this size; a longer text gets a slice of its own.
SLICE_BYTES = 1 << 20


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    return bounded_slices(pc.binary_length(texts).fill_null(0).to_numpy() + 1, limit)


def slice_batches(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches by the byte size of their ``text`` column."""
    for batch in batches:
        for row_slice in text_slices(batch["text"], limit):
            yield batch[row_slice]


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[ColumnBatch]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields dicts of column name to values."""
    prepare_workers(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if batch.num_rows):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return df.mapInArrow(run, schema)


def map_text_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], ColumnBatch],
    schema: str,
    limit: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to size-bounded batches of a DataFrame that has a ``text`` column."""
    return map_partitions(
        df, lambda batches: map(func, slice_batches(batches, limit)), schema
    )


def make_struct_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], ColumnBatch],
    schema: str,
    slicer: Callable[[pa.Array], Iterable[slice]] = text_slices,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF returning a struct per value, for when other columns must be preserved."""
    prepare_workers(spark)
    return_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(return_type)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            for row_slice in slicer(values):
                columns = func(values[row_slice])
                yield pa.RecordBatch.from_pydict(
                    columns, arrow_schema
                ).to_struct_array()

    return F.arrow_udf(run, return_type)
