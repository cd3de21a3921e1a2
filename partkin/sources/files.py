"""File utilities built on the Hadoop FileSystem API, so they work on any storage Spark can read."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from contextlib import closing
from typing import Any

from pyspark.sql import SparkSession

# Matches the files Spark reads; names starting with an underscore or a dot are hidden.
VISIBLE_FILES_GLOB = "[^_.]*"

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
_PARQUET_MAGIC = b"PAR1"


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def _glob_statuses(spark: SparkSession, pattern: str) -> Sequence[Any]:
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    return fs.globStatus(hadoop_path) or []


def require_inputs(spark: SparkSession, *paths: str) -> None:
    """Fail fast if an input is missing, rather than hours into a run."""
    for path in paths:
        if not path or not _glob_statuses(spark, path):
            raise FileNotFoundError(f"input does not exist: {path!r}")


def iter_names_descending(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Lazily yield the file and directory names matching a glob, in descending order."""
    return (
        status.getPath().getName()
        for status in reversed(_glob_statuses(spark, pattern))
    )


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    return [status.getPath().toString() for status in _glob_statuses(spark, pattern)]


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def _iter_data_file_statuses(
    spark: SparkSession, path: str
) -> Iterator[tuple[str, Any]]:
    for status in _glob_statuses(spark, path):
        matched_path = status.getPath().toString()
        if status.isDirectory():
            yield from _iter_data_file_statuses(
                spark, f"{escape_glob(matched_path)}/{VISIBLE_FILES_GLOB}"
            )
        elif not matched_path.rpartition("/")[2].startswith(("_", ".")):
            yield matched_path, status


def iter_data_files(spark: SparkSession, path: str) -> Iterator[str]:
    """Lazily yield the files Spark would read for a path or glob, sorted by name."""
    return (file_path for file_path, _ in _iter_data_file_statuses(spark, path))


def is_parquet(spark: SparkSession, path: str) -> bool:
    """Return whether the first non-empty file starts and ends with the Parquet magic bytes."""
    require_inputs(spark, path)
    for file_path, status in _iter_data_file_statuses(spark, path):
        if length := status.getLen():
            fs, hadoop_path = resolve_hadoop_path(spark, file_path)
            with closing(fs.open(hadoop_path)) as stream:
                head = bytes(stream.readNBytes(len(_PARQUET_MAGIC)))
                stream.seek(length - len(head))
                return (
                    length > len(head)
                    and head == bytes(stream.readAllBytes()) == _PARQUET_MAGIC
                )
    return False


def first_line(spark: SparkSession, file: str) -> str | None:
    """Return the first line of a plain or compressed text file, or None if the file is empty."""
    fs, hadoop_path = resolve_hadoop_path(spark, file)
    io = spark._jvm.java.io
    codecs = spark._jvm.org.apache.hadoop.io.compress
    codec = codecs.CompressionCodecFactory(spark._jsc.hadoopConfiguration()).getCodec(
        hadoop_path
    )
    with closing(fs.open(hadoop_path)) as raw_stream:
        stream = codec.createInputStream(raw_stream) if codec else raw_stream
        with closing(
            io.BufferedReader(io.InputStreamReader(stream, "UTF-8"))
        ) as reader:
            line = reader.readLine()
    return line and line.removeprefix(BYTE_ORDER_MARK)


def list_file_metadata(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """Return each data file's path, size and modification time, to detect redelivered input."""
    statuses = _iter_data_file_statuses(spark, path)
    return [
        (file_path, status.getLen(), status.getModificationTime())
        for file_path, status in statuses
    ]


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file. An existing file is never overwritten."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text_file(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
