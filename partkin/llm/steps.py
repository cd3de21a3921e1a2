"""Materialization of intermediate results between the steps of an operator.

Each result is written as a table in the shared checkpoint directory, so it survives executor loss.
Its upstream shuffle files are cleaned up immediately, so an operator only needs enough disk for its
largest step.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession

from partkin.sources import scratch

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def save(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` eagerly and return a scan; free it with ``scratch.drop_materialized``."""
    with session_settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return scratch.materialize(rows)


def save_with_metrics(rows: DataFrame, **metrics: Column) -> tuple[DataFrame, dict]:
    """Run ``save`` and collect numeric aggregates in the same pass, replacing nulls with 0."""
    rows, observation = scratch.observe_metrics(rows, **metrics)
    return save(rows), {name: value or 0 for name, value in observation.get.items()}


@contextmanager
def session_settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configs, restoring them on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
