"""Read and write text lines and headerless TSV, plain or compressed.

The format has no quoting or escaping: quotes, backslashes and surrounding spaces are data. Spark's
CSV source would interpret them and skip blank lines, so these functions use the text source.

Rows that cannot be represented in this format are counted and written to a Parquet overflow table
in the same directory. Every reader in this module either includes overflow rows or raises an error.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from partkin.arguments import require_positive
from partkin.functions.text import evaluate_once, or_empty, parse_weight
from partkin.operators.sequences import repeat_rows
from partkin.sources import files
from partkin.sources.quarantine import STATUS_OK, filter_valid_rows, reject_where
from partkin.sources.scratch import observe_metrics

_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX"

# Subdirectory of a text output that stores, as Parquet, the rows that TSV cannot represent.
_OVERFLOW_SUBDIR = "_overflow/rows"


class WriteCounts(NamedTuple):
    """Number of rows written to the text files and to the overflow table."""

    in_text: int
    beside_text: int

    @property
    def total(self) -> int:
        return self.in_text + self.beside_text

    def counters(self, name: str) -> dict[str, int]:
        return {name: self.total} | {
            f"{name}_{field}": n for field, n in self._asdict().items()
        }


def has_line_break(value: Column) -> Column:
    return value.contains("\n") | value.contains("\r")


def has_tsv_delimiter(schema: StructType) -> Column:
    """Return whether any string column of a row contains a tab or a line break."""
    string_cols = [
        or_empty(field.name) for field in schema if field.dataType == StringType()
    ]
    conditions = (
        column.contains("\t") | has_line_break(column) for column in string_cols
    )
    return reduce(operator.or_, conditions, F.lit(False))


def read_overflow(spark: SparkSession, path: str) -> list[DataFrame]:
    """Read the overflow tables of the directories matched by a path or glob.

    Matching only some of the files in such a directory is an error, because overflow rows cannot
    be attributed to an individual file.
    """
    path = path.rstrip("/")
    overflow_dirs = files.glob_paths(spark, f"{path}/{_OVERFLOW_SUBDIR}")
    for overflow_dir in files.glob_paths(
        spark, f"{path.rpartition('/')[0] or '.'}/{_OVERFLOW_SUBDIR}"
    ):
        data_files = set(
            files.iter_data_files(
                spark, files.escape_glob(overflow_dir.removesuffix(_OVERFLOW_SUBDIR))
            )
        )
        matched_files = data_files.intersection(files.iter_data_files(spark, path))
        if matched_files == data_files:
            overflow_dirs.append(overflow_dir)
        elif matched_files:
            raise ValueError(
                f"{path} would miss the rows in {overflow_dir}; read the whole folder"
            )
    return [
        spark.read.parquet(files.escape_glob(overflow_dir))
        for overflow_dir in overflow_dirs
    ]


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files at ``path`` into a ``raw_line`` column, decompressing by file extension.

    A Parquet table of archived lines with a ``raw_line`` column is returned with all its columns.
    """
    lines_df, overflow_dfs = read_lines_with_overflow(spark, path)
    if overflow_dfs:
        raise ValueError(
            f"{path} has rows beside its text that cannot be read as lines"
        )
    return lines_df


def read_lines_with_overflow(
    spark: SparkSession, path: str
) -> tuple[DataFrame, list[DataFrame]]:
    """Return the lines at ``path``, including overflow lines, and any typed overflow tables."""
    if files.is_parquet(spark, path):
        return spark.read.parquet(path), []
    lines_df = spark.read.text(path).toDF("raw_line")
    overflow_dfs = []
    for overflow_df in read_overflow(spark, path):
        if overflow_df.columns == lines_df.columns:
            lines_df = lines_df.union(overflow_df)
        else:
            overflow_dfs.append(overflow_df)
    return lines_df, overflow_dfs


def write_overflow(df: DataFrame, path: str) -> int:
    """Write ``df`` to the overflow table under ``path`` and return the row count."""
    df, observation = observe_metrics(df, total=F.count("*"))
    df.write.parquet(f"{path}/{_OVERFLOW_SUBDIR}")
    return observation.get["total"]


def write_lines(
    lines_df: DataFrame, path: str, codec: str | None = None, header: str | None = None
) -> None:
    """Write the ``raw_line`` column to a new directory, starting each file with ``header``."""
    line = F.col("raw_line")
    # The low 33 bits of the ID are the row index within the partition; each partition is one file.
    is_first_row = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1) == 0
    if header is not None:
        prefix = F.lit(header + "\n")
    else:
        # Readers strip one leading BOM per file, so add an extra one if the data starts with a BOM.
        prefix = F.when(
            line.startswith(files.BYTE_ORDER_MARK), files.BYTE_ORDER_MARK
        ).otherwise("")
    output_df = lines_df.select(
        F.when(is_first_row, F.concat(prefix, line)).otherwise(line)
    )
    output_df.write.option("maxRecordsPerFile", 0).text(
        path, compression=codec or "none"
    )


def parse_fields(
    lines_df: DataFrame,
    schema: StructType,
    positions: Sequence[int] | None = None,
    blank_is_null: bool = True,
) -> DataFrame:
    """Split ``raw_line`` on tabs into the columns of ``schema`` and validate each line.

    Fields are read from ``positions`` (the leading fields by default); the rest are ignored.
    ``status`` is ``ok``, ``short_row``, or ``bad_<column>`` if a field cannot be parsed as its
    declared type. An empty non-string field is invalid unless ``blank_is_null`` is set. All parsed
    columns are null for invalid lines.
    """
    positions = range(len(schema)) if positions is None else positions
    fields = F.col("_fields")
    status = F.when(F.size(fields) <= max(positions), "short_row")
    parsed_cols = {}
    for field, position in zip(schema, positions):
        raw_value = F.get(fields, position)
        parsed_cols[field.name] = _parse_field(raw_value, field)
        if field.dataType != StringType():
            is_malformed = parsed_cols[field.name].isNull()
            if blank_is_null:
                is_malformed = is_malformed & (raw_value != "")
            status = status.when(is_malformed, f"bad_{field.name}")
    split_df = lines_df.withColumn("_fields", evaluate_once(F.split("raw_line", "\t")))
    validated_df = split_df.withColumn(
        "status", evaluate_once(status.otherwise(STATUS_OK))
    )
    is_valid = F.col("status") == STATUS_OK
    output_cols = {name: F.when(is_valid, value) for name, value in parsed_cols.items()}
    return validated_df.withColumns(output_cols).drop("_fields")


def _parse_field(raw_value: Column, field: StructField) -> Column:
    if field.dataType == IntegerType():
        return parse_weight(raw_value)
    return raw_value.try_cast(field.dataType)


def _format_field(field: StructField) -> Column:
    if field.dataType == TimestampType():
        return or_empty(F.date_format(field.name, _TIMESTAMP_FORMAT))
    return or_empty(F.col(field.name).cast("string"))


def _format_line(schema: StructType) -> Column:
    return F.concat_ws("\t", *[_format_field(field) for field in schema])


def read_validated_tsv(
    spark: SparkSession, path: str, schema: StructType, blank_is_null: bool = True
) -> DataFrame:
    """Read headerless TSV by column position and add a validation ``status`` to each row.

    ``path`` may also be a Parquet table containing either typed columns or archived raw lines.
    """
    source_df, overflow_dfs = read_lines_with_overflow(spark, path)
    if "raw_line" not in source_df.columns:
        return validate_typed_rows(source_df, schema, blank_is_null)
    validated_df = parse_fields(source_df, schema, blank_is_null=blank_is_null)
    for overflow_df in overflow_dfs:
        aligned_df = overflow_df.select(overflow_df.columns[: len(schema)]).toDF(
            *schema.names
        )
        validated_overflow_df = validate_typed_rows(aligned_df, schema, blank_is_null)
        validated_df = validated_df.unionByName(
            validated_overflow_df, allowMissingColumns=True
        )
    return validated_df


def validate_typed_rows(
    df: DataFrame, schema: StructType, blank_is_null: bool = True
) -> DataFrame:
    """Cast a typed table to ``schema`` and add the ``status`` its rows would get as TSV."""
    typed_df = df.select(*[F.col(field.name).cast(field.dataType) for field in schema])
    validated_df = typed_df.withColumn("status", F.lit(STATUS_OK))
    for field in schema:
        if field.dataType != StringType() and not blank_is_null:
            validated_df = reject_where(
                validated_df, F.col(field.name).isNull(), f"bad_{field.name}"
            )
    return validated_df


def read_tsv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read headerless TSV by column position, failing on missing fields or type mismatches."""
    return filter_valid_rows(
        read_validated_tsv(spark, path, schema), strict=True
    ).select(*schema.names)


def write_tsv(
    df: DataFrame,
    path: str,
    codec: str | None = None,
    header: bool = False,
    strict: bool = False,
) -> WriteCounts:
    """Write TSV to a new directory, encoding nulls as empty fields.

    Rows that would not round-trip, such as a part number containing a tab, go to the overflow
    table. With ``strict``, they raise an error instead.
    """
    header_line = "\t".join(df.columns) if header else None
    is_overflow = has_tsv_delimiter(df.schema)
    if header:
        is_overflow = is_overflow | (_format_line(df.schema) == header_line)
    return _write_with_overflow(df, is_overflow, path, codec, header_line, strict)


def write_lines_with_overflow(
    lines_df: DataFrame, path: str, codec: str | None = None
) -> WriteCounts:
    """Write lines like ``write_lines``, sending values with line breaks to the overflow table."""
    is_overflow = has_line_break(F.col("raw_line"))
    return _write_with_overflow(
        lines_df.select("raw_line"), is_overflow, path, codec, None, strict=False
    )


def _write_with_overflow(
    df: DataFrame,
    is_overflow: Column,
    path: str,
    codec: str | None,
    header_line: str | None,
    strict: bool,
) -> WriteCounts:
    lines_df, observation = observe_metrics(
        df.select(
            _format_line(df.schema).alias("raw_line"), is_overflow.alias("overflows")
        ),
        in_text=F.count_if(~F.col("overflows")),
        beside_text=F.count_if("overflows"),
    )
    write_lines(lines_df.filter(~F.col("overflows")), path, codec, header_line)
    counts = WriteCounts(**observation.get)
    if counts.beside_text and strict:
        raise ValueError(
            f"tab-separated text cannot hold {counts.beside_text} rows of {path}"
        )
    if counts.beside_text:
        write_overflow(df.filter(is_overflow).fillna(""), path)
    if header_line and not counts.in_text:
        files.write_text_file(df.sparkSession, f"{path}/header.txt", f"{header_line}\n")
    return counts


def write_sorted_shards(
    df: DataFrame, path: str, num_shards: int, codec: str | None = None
) -> WriteCounts:
    """Write at most ``num_shards`` headerless files, each sorted in byte order.

    Duplicate lines must end up in the same file. To limit skew, they are shuffled and sorted as a
    single row with a count, and only expanded again when written.
    """
    require_positive(shards=num_shards)
    line = _format_line(df.schema)
    counts_df = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    sorted_df = counts_df.repartition(num_shards, line).sortWithinPartitions(line)
    expanded_df = repeat_rows(sorted_df, "_copies", in_place=True)
    return write_tsv(expanded_df.select(*df.columns), path, codec)
