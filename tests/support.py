"""Helpers to write small tables, run SQL on them and compare results."""

from __future__ import annotations

import bz2
import gzip
from collections import Counter
from contextlib import contextmanager
from datetime import datetime, timezone
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from partkin import schemas
from partkin.queries import discover_queries, get_equivalent_sql, with_shared_views

TABLE_SCHEMAS = {
    "search_log": schemas.SEARCH_LOG,
    "related_parts": schemas.RELATED_PARTS,
    "related_lines": schemas.RELATED_LINES,
    "equivalence_groups": schemas.EQUIVALENCE_GROUPS,
    "equivalence_pairs": schemas.EQUIVALENCE_PAIRS,
    "catalog_raw": schemas.CATALOG_RAW,
    "catalog_lines": schemas.CATALOG_LINES,
}
_OPENERS = {".gz": gzip.open, ".bz2": bz2.open}


def write_parquet(path: Path, schema, rows) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), path)
    return str(path)


def write_tables(data_dir: Path, **rows_by_table) -> str:
    """Write all seven tables as Parquet and return the directory. Omitted tables are empty."""
    for name, schema in TABLE_SCHEMAS.items():
        write_parquet(data_dir / f"{name}.parquet", schema, rows_by_table.get(name, []))
    return str(data_dir)


def write_text(path: Path, lines) -> str:
    """Write lines or TSV rows, compressing by file extension, and return the parent directory."""
    path.parent.mkdir(parents=True, exist_ok=True)
    with _OPENERS.get(path.suffix, open)(
        path, "wt", encoding="utf-8", newline=""
    ) as file:
        for line in lines:
            if not isinstance(line, str):
                line = "\t".join("" if field is None else str(field) for field in line)
            file.write(line + "\n")
    return str(path.parent)


def read_lines_by_file(directory) -> dict[str, list[str]]:
    """Read the lines of each data file in a directory without using Spark."""
    lines_by_file = {}
    for path in sorted(Path(directory).glob("[!_.]*")):
        with _OPENERS.get(path.suffix, open)(
            path, "rt", encoding="utf-8", newline=""
        ) as file:
            lines_by_file[path.name] = file.read().split("\n")[:-1]
    return lines_by_file


def read_sorted_lines(directory) -> list[str]:
    return sorted(
        line for lines in read_lines_by_file(directory).values() for line in lines
    )


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def run_sql(data_dir: str, statement: str) -> list[tuple]:
    """Run a statement in DuckDB with the shared query views available and return its rows."""
    return connect_duckdb(data_dir).sql(with_shared_views(statement)).fetchall()


def get_expected_rows(data_dir: str, query_name: str) -> list[tuple]:
    """Return the expected rows for the named query by running its equivalent SQL in DuckDB."""
    return (
        connect_duckdb(data_dir)
        .sql(get_equivalent_sql(discover_queries()[query_name]))
        .fetchall()
    )


def _normalize_value(value, from_spark: bool):
    if isinstance(value, list):
        return tuple(value)
    if isinstance(value, datetime) and (from_spark or value.tzinfo):
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def to_tuples(rows) -> list[tuple]:
    """Convert a DataFrame or list of rows to comparable tuples, with timestamps in UTC."""
    from_spark = isinstance(rows, DataFrame)
    rows = rows.collect() if from_spark else rows
    return [tuple(_normalize_value(value, from_spark) for value in row) for row in rows]


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal as multisets, comparing floats with a relative tolerance."""

    def mask_floats(row: tuple) -> tuple:
        return tuple("float" if isinstance(value, float) else value for value in row)

    def extract_floats(rows: list[tuple]) -> list[float]:
        sorted_rows = sorted(rows, key=lambda row: repr(mask_floats(row)))
        return [
            value for row in sorted_rows for value in row if isinstance(value, float)
        ]

    actual = to_tuples(actual)
    expected = to_tuples(expected)
    actual_counts = Counter(map(mask_floats, actual))
    expected_counts = Counter(map(mask_floats, expected))
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not unexpected and not missing
    ), f"surplus {unexpected[:5]}, missing {missing[:5]}"
    assert extract_floats(actual) == pytest.approx(extract_floats(expected), rel=1e-9)


@contextmanager
def settings(spark, values: dict):
    """Temporarily override Spark session config, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def work_done(spark):
    """Yield a Counter of stage metrics for the jobs run in the block, populated on exit.

    Keys: ``shuffled`` and ``read`` (rows), ``bytes_written`` (shuffle and file output),
    and ``result_bytes`` (task results sent to the driver).
    """
    sc = spark.sparkContext
    job_group = uuid4().hex
    metrics = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        if tracker.getStageInfo(stage_id):
            stage = jvm_sc.statusStore().lastStageAttempt(stage_id)
            metrics.update(
                shuffled=stage.shuffleWriteRecords(), read=stage.inputRecords()
            )
            bytes_written = stage.shuffleWriteBytes() + stage.outputBytes()
            metrics.update(bytes_written=bytes_written, result_bytes=stage.resultSize())
