"""Queries for the direct study and the evaluation reports used to tune it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from partkin import schemas
from partkin.jobs import direct as jobs
from partkin.jobs.studies import direct_study
from partkin.operators.parallelism import run_concurrently
from partkin.plans import direct, evaluation
from partkin.plans.catalog import clean_catalog, build_manufacturer_lookup
from partkin.plans.equivalence import parse_valid_groups
from partkin.queries import DEFAULT_CATEGORY, DEFAULT_MAX_WEIGHT
from partkin.sources import replay
from partkin.sources.named import read_named_table, write_named_table
from partkin.sources.scratch import new_scratch_path
from partkin.sources.tables import InputTables
from partkin.sources.text import read_tsv, write_tsv


def _build_labeled_pairs(tables: InputTables, category: str) -> DataFrame:
    links = tables.related_parts
    equivalences = tables.equivalence_pairs
    return direct.label_direct_pairs(links, equivalences, category, category)


def label_direct_pairs(
    spark: SparkSession, data_dir: str, *, category: str = DEFAULT_CATEGORY
) -> DataFrame:
    """Label each link within the category by whether its parts are known equivalents."""
    tables = InputTables(spark, data_dir)
    output_path = new_scratch_path(spark, "labeled_pairs")
    input_paths = tables.path("equivalence_pairs"), tables.path("related_parts")
    jobs.label_direct_pairs(
        spark, *input_paths, output_path, category1=category, category2=category
    )
    return read_tsv(spark, output_path, schemas.LABELED_PAIRS)


def label_direct_pairs_from_groups(
    spark: SparkSession, data_dir: str, *, category: str = DEFAULT_CATEGORY
) -> DataFrame:
    """Label each link within the category by whether both parts appear on the same group line."""
    tables = InputTables(spark, data_dir)
    output_path = new_scratch_path(spark, "labeled_pairs")
    input_paths = tables.path("equivalence_groups"), tables.path("related_parts")
    jobs.label_direct_pairs_from_groups(
        spark, *input_paths, output_path, category1=category, category2=category
    )
    return read_tsv(spark, output_path, schemas.LABELED_PAIRS)


def drop_categories(
    spark: SparkSession, data_dir: str, *, category: str = DEFAULT_CATEGORY
) -> DataFrame:
    """Return labeled pairs without the category columns, read back from sorted text shards."""
    labeled_path = new_scratch_path(spark, "labeled_pairs")
    output_path = new_scratch_path(spark, "slim_pairs")
    write_tsv(
        _build_labeled_pairs(InputTables(spark, data_dir), category), labeled_path
    )
    jobs.drop_categories(spark, labeled_path, output_path)
    return read_tsv(spark, output_path, schemas.SLIM_PAIRS)


def _run_first_manufacturer_job(
    tables: InputTables, category: str, max_weight: int
) -> tuple[str, str]:
    """Run the first manufacturer join and return the manufacturer lookup and output paths."""
    spark = tables.spark
    lookup_path, pairs_path, output_path = (
        new_scratch_path(spark, name) for name in ("catalog", "pairs", "manu1")
    )
    run_concurrently(
        spark,
        lambda: write_named_table(
            build_manufacturer_lookup(clean_catalog(tables.catalog_raw)), lookup_path
        ),
        lambda: write_tsv(
            direct.drop_categories(_build_labeled_pairs(tables, category)), pairs_path
        ),
    )
    jobs.attach_first_manufacturer(
        spark, lookup_path, pairs_path, output_path, max_weight=max_weight, key_column=0
    )
    return lookup_path, output_path


def attach_first_manufacturer(
    spark: SparkSession,
    data_dir: str,
    *,
    category: str = DEFAULT_CATEGORY,
    max_weight: int = DEFAULT_MAX_WEIGHT,
) -> DataFrame:
    """Return labeled pairs up to ``max_weight``, one row per manufacturer of the first part."""
    _, output_path = _run_first_manufacturer_job(
        InputTables(spark, data_dir), category, max_weight
    )
    return read_named_table(spark, output_path, schemas.PAIRS_WITH_FIRST_MANUFACTURER)


def attach_second_manufacturer(
    spark: SparkSession,
    data_dir: str,
    *,
    category: str = DEFAULT_CATEGORY,
    max_weight: int = DEFAULT_MAX_WEIGHT,
) -> DataFrame:
    """Return labeled pairs up to ``max_weight``, one row per manufacturer combination."""
    lookup_path, pairs_path = _run_first_manufacturer_job(
        InputTables(spark, data_dir), category, max_weight
    )
    output_path = new_scratch_path(spark, "manu2")
    jobs.attach_second_manufacturer(
        spark, lookup_path, pairs_path, output_path, max_weight=max_weight, key_column=1
    )
    return read_named_table(spark, output_path, schemas.PAIRS_WITH_BOTH_MANUFACTURERS)


def direct_study_from_files(
    spark: SparkSession,
    data_dir: str,
    *,
    category: str = DEFAULT_CATEGORY,
    max_weight: int = DEFAULT_MAX_WEIGHT,
) -> DataFrame:
    """Run the direct study end to end on raw link lines and the catalog export, staged as text."""
    tables = InputTables(spark, data_dir)
    input_paths = run_concurrently(
        spark,
        lambda: replay.stage_equivalence_list(tables),
        lambda: replay.stage_link_deliveries(tables),
        lambda: replay.stage_catalog_export(tables),
    )
    report = direct_study(
        spark,
        *input_paths,
        new_scratch_path(spark, "direct_study"),
        category1=category,
        category2=category,
        max_weight=max_weight,
    )
    return read_named_table(
        spark, report["result"], schemas.PAIRS_WITH_BOTH_MANUFACTURERS
    )


def run_metrics(
    spark: SparkSession,
    data_dir: str,
    *,
    category: str = DEFAULT_CATEGORY,
    max_weight: int = DEFAULT_MAX_WEIGHT,
    second_max_weight: int | None = None,
) -> DataFrame:
    """Compute the six counters that the labeling, group and manufacturer jobs would report.

    ``second_max_weight`` applies to the second manufacturer step and defaults to ``max_weight``.
    """
    tables = InputTables(spark, data_dir)
    return evaluation.run_metrics(
        tables.related_parts,
        tables.equivalence_pairs,
        parse_valid_groups(tables.equivalence_groups),
        clean_catalog(tables.catalog_raw),
        category,
        max_weight,
        max_weight if second_max_weight is None else second_max_weight,
    )


def weight_threshold_curve(
    spark: SparkSession, data_dir: str, *, category: str = DEFAULT_CATEGORY
) -> DataFrame:
    """Compute precision and recall of known equivalents at every possible weight threshold."""
    return evaluation.weight_threshold_curve(
        _build_labeled_pairs(InputTables(spark, data_dir), category)
    )


def equivalence_rate_by_category_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the known-equivalence rate of directly related parts for each category pair."""
    tables = InputTables(spark, data_dir)
    return evaluation.rate_by_category_pair(
        tables.related_parts, tables.equivalence_pairs
    )


def equivalence_rate_by_taxonomy_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the known-equivalence rate of related parts by taxonomy match level."""
    tables = InputTables(spark, data_dir)
    links = tables.related_parts
    equivalences = tables.equivalence_pairs
    return evaluation.rate_by_taxonomy_match(links, equivalences, tables.catalog_raw)


def audience_normalized_weights(
    spark: SparkSession, data_dir: str, *, category: str = DEFAULT_CATEGORY
) -> DataFrame:
    """Return direct pairs with weights normalized by the popularity of both parts."""
    tables = InputTables(spark, data_dir)
    return evaluation.audience_normalized_weights(
        tables.related_parts, tables.search_log, tables.equivalence_pairs, category
    )
