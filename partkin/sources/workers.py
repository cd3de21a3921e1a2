"""Set up the executors' Python workers to run this library's code."""

from __future__ import annotations

import io
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

import partkin
from partkin.sources import files
from partkin.sources.scratch import new_scratch_path

# With Spark's 64 MB default, each task would hold several times that amount off-heap.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4_000_000

_prepared_contexts: WeakSet[SparkContext] = WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Prepare a session for Python tasks, preserving any explicitly configured Arrow batch size."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    _ship_package(spark)


def _ship_package(spark: SparkSession) -> None:
    """Zip this package and ship it to the executors, unless it is already deployed as an archive."""
    package_dir = Path(partkin.__file__).parent
    if spark.sparkContext in _prepared_contexts or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
        for source_file in package_dir.rglob("*.py"):
            archive.write(source_file, source_file.relative_to(package_dir.parent))
    fs, zip_path = files.resolve_hadoop_path(
        spark, new_scratch_path(spark, "package") + ".zip"
    )
    output_stream = fs.create(zip_path, False)
    try:
        output_stream.write(zip_buffer.getvalue())
    finally:
        output_stream.close()
    fs.deleteOnExit(zip_path)
    spark.sparkContext.addPyFile(fs.makeQualified(zip_path).toString())
    _prepared_contexts.add(spark.sparkContext)
