"""Resumable end-to-end pipelines for the direct and two-hop studies.

Each step writes to a directory named after a fingerprint of its inputs and settings. Rerunning a
study with the same output directory reuses completed steps whose fingerprint still matches and
recomputes the rest, so changing a threshold, for example, does not re-extract the catalog. The
report's ``result`` is the path of the final output. Independent steps run concurrently.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from partkin import schemas
from partkin.arguments import require_integer, require_text
from partkin.jobs.catalog import extract_catalog
from partkin.jobs.direct import MANUFACTURER_FIELDS, label_direct_pairs
from partkin.jobs.two_hop import collect_members, label_members, pair_members
from partkin.operators.parallelism import run_concurrently
from partkin.plans.direct import add_both_manufacturers, drop_categories
from partkin.sources import files
from partkin.sources.named import read_named_table, validate_format, write_result
from partkin.sources.results import Report, fingerprint, finish, read_report, run_once
from partkin.sources.scratch import materialize_with_metrics, scratch_scope
from partkin.sources.text import read_tsv


def direct_study(
    spark: SparkSession,
    equivalences: str,
    links: str,
    export: str,
    output: str,
    *,
    category1: str,
    category2: str,
    max_weight: int,
    file_format: str = "parquet",
    strict: bool = False,
) -> Report:
    """Label the links between two categories and enrich them with both parts' manufacturers."""
    require_text(category1=category1, category2=category2, output=output)
    require_integer(max_weight=max_weight)
    validate_format(file_format)
    files.require_inputs(spark, equivalences, links, export)
    extract_step = _make_resumable_step(
        spark, f"{output}/catalog", extract_catalog, export, strict=strict
    )
    label_step = _make_resumable_step(
        spark,
        f"{output}/labeled_pairs",
        label_direct_pairs,
        equivalences,
        links,
        category1=category1,
        category2=category2,
        require_weight=True,
        strict=strict,
    )
    catalog, labeled = run_concurrently(spark, extract_step, label_step)
    settings = {"max_weight": max_weight, "file_format": file_format}
    enrich_step = _make_resumable_step(
        spark, f"{output}/enriched_pairs", _enrich, catalog, labeled, **settings
    )
    return _build_study_report(spark, catalog, labeled, enrich_step())


def two_hop_study(
    spark: SparkSession,
    equivalences: str,
    links: str,
    output: str,
    *,
    category: str,
    codec: str | None = None,
    strict: bool = False,
) -> Report:
    """Generate a category's pairs that share a bridge and label the known equivalents."""
    require_text(category=category, output=output)
    files.require_inputs(spark, equivalences, links)
    settings = {"codec": codec, "strict": strict}
    parent_dir = f"{output}/memberships"
    members = _make_resumable_step(
        spark, parent_dir, collect_members, links, category=category, strict=strict
    )()
    pair_step = _make_resumable_step(
        spark, f"{output}/two_hop_pairs", pair_members, members, **settings
    )
    parent_dir = f"{output}/labeled_two_hop_pairs"
    label_step = _make_resumable_step(
        spark, parent_dir, label_members, equivalences, members, **settings
    )
    return _build_study_report(
        spark, members, *run_concurrently(spark, pair_step, label_step)
    )


def _enrich(
    spark: SparkSession,
    catalog: str,
    labeled: str,
    output: str,
    max_weight: int,
    file_format: str,
) -> Report:
    pairs_df, metrics = materialize_with_metrics(
        drop_categories(read_tsv(spark, labeled, schemas.LABELED_PAIRS)),
        over_weight_1=F.count_if(F.col("weight") > max_weight),
    )
    manufacturers_df = read_named_table(spark, catalog, MANUFACTURER_FIELDS)
    enriched_df = add_both_manufacturers(pairs_df, manufacturers_df, max_weight)
    write_counts = write_result(enriched_df, output, "enriched_pairs", file_format)
    return finish(spark, output, **write_counts, **metrics)


def _make_resumable_step(
    spark: SparkSession,
    parent_dir: str,
    job: Callable[..., Report],
    *input_paths: str,
    **settings: object,
) -> Callable[[], str]:
    """Return a callable that runs the job unless already complete and returns its output path."""

    def run_step() -> str:
        run_id = fingerprint(
            [files.list_file_metadata(spark, path) for path in input_paths], settings
        )
        with scratch_scope(spark):
            return run_once(
                spark, parent_dir, run_id, partial(job, spark, *input_paths, **settings)
            )

    return run_step


def _build_study_report(spark: SparkSession, *step_dirs: str) -> Report:
    counters = {
        name: value
        for step_dir in step_dirs
        for name, value in read_report(spark, step_dir).items()
    }
    return {**counters, "result": step_dirs[-1]}
