"""Intermediate results, kept as Parquet in the shared folder named by ``spark.checkpoint.dir``.

A written table survives the loss of any executor and cuts the lineage of iterative jobs. It also
tells Spark its true size, so later joins broadcast it only while it really is small.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from partkin.session import is_local_mode
from partkin.sources import files

# Only directories created by this process are ever deleted: those tracked here or in a scope.
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_current_scope: ContextVar[list[str] | None] = ContextVar("scratch_scope", default=None)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared scratch directory."""
    return f"{_get_scratch_root(spark).rstrip('/')}/partkin/{prefix}-{uuid4().hex}"


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_mode(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return _get_local_scratch_root()


@cache
def _get_local_scratch_root() -> str:
    return tempfile.mkdtemp(prefix="partkin-")


def observe_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, Observation]:
    """Attach aggregate metrics to ``rows``, to be collected during the next action.

    Call this immediately before a write: Spark counts each task of a final stage exactly once,
    regardless of retries, but makes no such guarantee for earlier stages.
    """
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    return rows.observe(observation, *metric_cols), observation


def materialize(
    rows: DataFrame, reader_session: SparkSession | None = None
) -> DataFrame:
    """Write ``rows`` to scratch storage and read them back, using ``reader_session`` if given.

    The data is deleted by ``drop_materialized``, when a ``scratch_scope`` ends or when Spark exits.
    """
    spark = reader_session or rows.sparkSession
    path = new_scratch_path(spark, "scratch")
    rows.write.parquet(path)
    fs, hadoop_path = files.resolve_hadoop_path(spark, path)
    fs.deleteOnExit(hadoop_path)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _materialized_paths[materialized_df] = path
    if (scope := _current_scope.get()) is not None:
        scope.append(path)
    return materialized_df


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` and compute the given aggregate metrics in the same pass."""
    rows, observation = observe_metrics(rows, **metrics)
    return materialize(rows), observation.get


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and count them in the same pass."""
    materialized_df, metrics = materialize_with_metrics(rows, rows_written=F.count("*"))
    return materialized_df, metrics["rows_written"]


def ensure_materialized(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` for cheap repeated scans, unless they are already materialized."""
    return rows if rows in _materialized_paths else materialize(rows)


def union_materialized(dfs: Sequence[DataFrame]) -> DataFrame:
    """Read materialized DataFrames with the same schema as one scan, avoiding a long union plan."""
    paths = [_materialized_paths[df] for df in dfs]
    return dfs[0].sparkSession.read.schema(dfs[0].schema).parquet(*paths)


def drop_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing materialized DataFrames that will not be read again."""
    for df in dfs:
        _delete_scratch_dir(df.sparkSession, _materialized_paths.pop(df))


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete every table that was materialized inside the block."""
    created_paths: list[str] = []
    token = _current_scope.set(created_paths)
    try:
        yield
    finally:
        _current_scope.reset(token)
        for path in created_paths:
            _delete_scratch_dir(spark, path)


def _delete_scratch_dir(spark: SparkSession, scratch_dir: str) -> None:
    fs, hadoop_path = files.resolve_hadoop_path(spark, scratch_dir)
    fs.cancelDeleteOnExit(hadoop_path)
    fs.delete(hadoop_path, True)
