from __future__ import annotations

import time
from threading import Barrier

import pytest

from partkin.operators.parallelism import run_concurrently
from partkin.sources import files
from partkin.sources.scratch import materialize, scratch_scope


def test_steps_run_concurrently_and_inherit_local_properties(spark):
    sc = spark.sparkContext
    barrier = Barrier(2, timeout=30)

    def run_step(name):
        barrier.wait()
        return name, sc.getLocalProperty("study")

    sc.setLocalProperty("study", "direct")
    try:
        results = run_concurrently(
            spark, lambda: run_step("first"), lambda: run_step("second")
        )
    finally:
        sc.setLocalProperty("study", None)
    assert results == [("first", "direct"), ("second", "direct")]


def test_error_is_raised_only_after_other_steps_complete(spark):
    completed = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: completed.append(time.sleep(0.2))
        )
    assert completed


def test_steps_inherit_caller_scratch_scope(spark):
    with scratch_scope(spark):
        (materialized_df,) = run_concurrently(
            spark, lambda: materialize(spark.range(3))
        )
        file_path = materialized_df.inputFiles()[0]
        assert files.exists(spark, file_path)
    assert not files.exists(spark, file_path)
