"""Read and write tables whose columns are resolved by name: Parquet, or TSV with a header."""

from __future__ import annotations

from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from partkin.sources import files
from partkin.sources.quarantine import filter_valid_rows
from partkin.sources.scratch import observe_metrics
from partkin.sources.text import (
    validate_typed_rows,
    parse_fields,
    read_lines_with_overflow,
    write_tsv,
)

FORMATS = ("parquet", "tsv")

_HEADER_READERS = 16


def validate_format(file_format: str) -> None:
    if file_format not in FORMATS:
        raise ValueError(f"file_format must be one of {FORMATS}, got {file_format!r}")


def write_named_table(
    df: DataFrame, path: str, file_format: str = "parquet", codec: str | None = None
) -> int:
    """Write ``df`` with the column names in every file, and return the row count."""
    validate_format(file_format)
    if file_format == "tsv":
        return write_tsv(df, path, codec, header=True).total
    df, observation = observe_metrics(df, total=F.count("*"))
    df.write.parquet(path, compression=codec)
    return observation.get["total"]


def write_result(
    df: DataFrame,
    path: str,
    counter_name: str,
    file_format: str,
    codec: str | None = None,
    strict: bool = False,
) -> dict[str, int]:
    """Write like ``write_named_table`` and return job report counters under ``counter_name``."""
    if file_format == "tsv":
        return write_tsv(df, path, codec, header=True, strict=strict).counters(
            counter_name
        )
    return {counter_name: write_named_table(df, path, file_format, codec)}


def read_named_table(
    spark: SparkSession, path: str, schema: StructType, shared_header: bool = False
) -> DataFrame:
    """Read like ``read_validated_named_table``, but fail on missing fields or invalid types."""
    validated_df = read_validated_named_table(spark, path, schema, shared_header)
    return filter_valid_rows(validated_df, strict=True).select(*schema.names)


def read_validated_named_table(
    spark: SparkSession, path: str, schema: StructType, shared_header: bool = False
) -> DataFrame:
    """Read the columns of ``schema`` by name and add a validation ``status`` to every row.

    Each text file is parsed using its own header, so files may differ in column order and have
    extra columns. A missing column raises an error before the data is scanned.

    With ``shared_header``, the first line of the first file is the header for all files; the
    others may repeat it or start with data. This always applies to shards archived in a Parquet
    table with the columns ``file_name``, ``line_no`` and ``raw_line``.
    """
    source_df, typed_dfs = read_lines_with_overflow(spark, path)
    if "raw_line" not in source_df.columns:
        sources_by_header, typed_dfs = {}, [source_df]
    elif shared_header or "line_no" in source_df.columns:
        sources_by_header = {
            header: (path, source_df)
            for header in _read_first_header(spark, path, source_df)
        }
    else:
        sources_by_header = _group_files_by_header(spark, path)
    validated_dfs = []
    for header, (source_path, lines_df) in sources_by_header.items():
        _require_columns(schema, header.split("\t"), source_path)
        validated_dfs.append(parse_with_header(lines_df, header, schema))
    for typed_df in typed_dfs:
        _require_columns(schema, typed_df.columns, path)
        validated_dfs.append(validate_typed_rows(typed_df, schema))
    if not validated_dfs:
        raise ValueError(f"{path} has no header line")
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), validated_dfs
    )


def parse_with_header(
    lines_df: DataFrame, header: str, schema: StructType
) -> DataFrame:
    """Parse and validate non-header lines. Duplicate column names resolve to the last one."""
    position_by_name = {
        name: position for position, name in enumerate(header.split("\t"))
    }
    records_df = lines_df.filter(F.col("raw_line") != header)
    return parse_fields(
        records_df, schema, [position_by_name[name] for name in schema.names]
    )


def _read_first_header(
    spark: SparkSession, path: str, lines_df: DataFrame
) -> list[str]:
    """Return a list with the first line of the first non-empty shard, or an empty list."""
    if "line_no" in lines_df.columns:
        return [
            row.raw_line for row in lines_df.orderBy("file_name", "line_no").take(1)
        ]
    for shard in files.iter_data_files(spark, path):
        if (line := files.first_line(spark, shard)) is not None:
            return [line]
    return []


def _group_files_by_header(
    spark: SparkSession, path: str
) -> dict[str, tuple[str, DataFrame]]:
    """Map each distinct header to its first file and a single scan of all files that share it."""
    shards = list(files.iter_data_files(spark, path))
    paths_by_header = defaultdict(list)
    with ThreadPoolExecutor(_HEADER_READERS) as pool:
        for shard, header in zip(
            shards, pool.map(partial(files.first_line, spark), shards)
        ):
            if header is not None:
                paths_by_header[header].append(files.escape_glob(shard))
    return {
        header: (
            paths[0],
            spark.read.text(paths if len(paths_by_header) > 1 else path).toDF(
                "raw_line"
            ),
        )
        for header, paths in paths_by_header.items()
    }


def _require_columns(
    schema: StructType, available_columns: list[str], path: str
) -> None:
    if missing := [name for name in schema.names if name not in available_columns]:
        raise ValueError(f"{path} lacks the fields {', '.join(missing)}")
