"""Output directories with completion markers.

A job commits by writing its counters to ``_report.json`` and then an empty ``_FINISHED`` marker.
Retryable work writes each attempt to its own numbered directory, ``00000001-<name>``. An
interrupted attempt never gets a marker, so nothing has to be renamed, overwritten or deleted, and
the protocol is as safe on an object store as on HDFS. It assumes a single writer at a time.
"""

from __future__ import annotations

import hashlib
import json
import logging
import re
from collections.abc import Callable, Iterator

from pyspark.sql import SparkSession

from partkin.arguments import require_text
from partkin.sources import files

logger = logging.getLogger(__name__)

Report = dict[str, object]

_SEQUENCE_DIGITS = 8
_NAME_PATTERN = re.compile(r"[\w.-]+", re.ASCII)


def require_new_output(spark: SparkSession, output_path: str) -> None:
    """Fail fast if the output path already exists."""
    require_text(output=output_path)
    if files.exists(spark, output_path):
        raise FileExistsError(f"output exists already: {output_path}")


def finish(spark: SparkSession, output_dir: str, **report: object) -> Report:
    """Write the report and completion marker to ``output_dir``, and return the report."""
    files.write_text_file(
        spark, f"{output_dir}/_report.json", json.dumps(report, indent=2) + "\n"
    )
    files.write_text_file(spark, f"{output_dir}/_FINISHED", "")
    logger.info("finished %s: %s", output_dir, report)
    return report


def is_finished(spark: SparkSession, output_dir: str) -> bool:
    return files.exists(spark, f"{output_dir}/_FINISHED")


def read_report(spark: SparkSession, output_dir: str) -> Report:
    return json.loads(files.read_text_file(spark, f"{output_dir}/_report.json"))


def fingerprint(*values: object) -> str:
    """Return a short, deterministic hash of the given JSON-serializable values."""
    return hashlib.sha256(json.dumps(values, sort_keys=True).encode()).hexdigest()[:16]


def iter_attempts(
    spark: SparkSession, parent_dir: str, name: str = "*"
) -> Iterator[str]:
    """Lazily yield the directory names of the attempts matching ``name``, newest first."""
    return files.iter_names_descending(
        spark, f"{parent_dir}/{'[0-9]' * _SEQUENCE_DIGITS}-{name}"
    )


def find_latest_finished(
    spark: SparkSession, parent_dir: str, name: str = "*"
) -> str | None:
    """Return the path of the latest finished attempt matching ``name``, or None."""
    attempt_dirs = (
        f"{parent_dir}/{dir_name}"
        for dir_name in iter_attempts(spark, parent_dir, name)
    )
    return next(
        (
            attempt_dir
            for attempt_dir in attempt_dirs
            if is_finished(spark, attempt_dir)
        ),
        None,
    )


def run_once(
    spark: SparkSession, parent_dir: str, name: str, job: Callable[[str], object]
) -> str:
    """Return the finished attempt directory for ``name``, running ``job`` only if there is none."""
    if not _NAME_PATTERN.fullmatch(name):
        raise ValueError(
            f"a name may hold only letters, digits, '.', '_' and '-', got {name!r}"
        )
    attempt_dir = find_latest_finished(spark, parent_dir, name)
    if attempt_dir is None:
        sequence_number = (
            int(next(iter_attempts(spark, parent_dir), "0")[:_SEQUENCE_DIGITS]) + 1
        )
        attempt_dir = f"{parent_dir}/{sequence_number:0{_SEQUENCE_DIGITS}d}-{name}"
        job(attempt_dir)
    return attempt_dir
