"""Queries on parts that are related through a bridge in another category."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from partkin import schemas
from partkin.jobs import two_hop as jobs
from partkin.jobs.studies import two_hop_study
from partkin.operators.parallelism import run_concurrently
from partkin.plans import evaluation, similarity, two_hop
from partkin.queries import DEFAULT_CATEGORY, DEFAULT_MAX_WEIGHT
from partkin.sources import replay
from partkin.sources.scratch import new_scratch_path
from partkin.sources.tables import InputTables, write_table
from partkin.sources.text import read_tsv


def collapse_bridge_edges(
    spark: SparkSession, data_dir: str, *, category: str = DEFAULT_CATEGORY
) -> DataFrame:
    """Return a single weight for each link from the category to another category."""
    return two_hop.collapse_bridge_edges(
        InputTables(spark, data_dir).related_parts, category
    )


def _write_pairs(tables: InputTables, category: str) -> str:
    output_path = new_scratch_path(tables.spark, "two_hop_pairs")
    jobs.two_hop_pairs(
        tables.spark, tables.path("related_parts"), output_path, category=category
    )
    return output_path


def two_hop_pairs(
    spark: SparkSession, data_dir: str, *, category: str = DEFAULT_CATEGORY
) -> DataFrame:
    """Return the ordered pairs of parts that link to the same bridge, with both weights."""
    return read_tsv(
        spark,
        _write_pairs(InputTables(spark, data_dir), category),
        schemas.TWO_HOP_PAIRS,
    )


def label_two_hop_pairs(
    spark: SparkSession, data_dir: str, *, category: str = DEFAULT_CATEGORY
) -> DataFrame:
    """Label each two-hop pair with whether it is a known equivalent."""
    tables = InputTables(spark, data_dir)
    output_path = new_scratch_path(spark, "labeled_two_hop_pairs")
    pairs_path = _write_pairs(tables, category)
    jobs.label_two_hop_pairs(
        spark, tables.path("equivalence_pairs"), pairs_path, output_path
    )
    return read_tsv(spark, output_path, schemas.LABELED_TWO_HOP_PAIRS)


def two_hop_study_from_files(
    spark: SparkSession, data_dir: str, *, category: str = DEFAULT_CATEGORY
) -> DataFrame:
    """Run the two-hop study end to end on the raw link lines, staged as text files."""
    tables = InputTables(spark, data_dir)
    input_paths = run_concurrently(
        spark,
        lambda: replay.stage_equivalence_list(tables),
        lambda: replay.stage_link_deliveries(tables, "gzip"),
    )
    report = two_hop_study(
        spark, *input_paths, new_scratch_path(spark, "two_hop_study"), category=category
    )
    return read_tsv(spark, report["result"], schemas.LABELED_TWO_HOP_PAIRS)


def two_hop_pair_evidence(
    spark: SparkSession, data_dir: str, *, category: str = DEFAULT_CATEGORY
) -> DataFrame:
    """Return one scored row per two-hop pair, down-weighting high-degree bridges."""
    tables = InputTables(spark, data_dir)
    return two_hop.score_two_hop_pairs(
        tables.related_parts, tables.equivalence_pairs, category
    )


def two_hop_with_manufacturers(
    spark: SparkSession,
    data_dir: str,
    *,
    category: str = DEFAULT_CATEGORY,
    max_weight: int = DEFAULT_MAX_WEIGHT,
) -> DataFrame:
    """Write and return the two-hop pairs within the weight threshold, with both manufacturers."""
    tables = InputTables(spark, data_dir)
    pairs_df = two_hop.two_hop_with_manufacturers(
        tables.related_parts,
        tables.equivalence_pairs,
        tables.catalog_raw,
        category,
        max_weight,
    )
    return write_table(pairs_df, new_scratch_path(spark, "two_hop_with_manufacturers"))


def bridge_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the generated pairs and the known equivalents among them, per category and bridge."""
    tables = InputTables(spark, data_dir)
    return two_hop.bridge_yield(tables.related_parts, tables.equivalence_pairs)


def direct_versus_two_hop(
    spark: SparkSession, data_dir: str, *, category: str = DEFAULT_CATEGORY
) -> DataFrame:
    """Compare the equivalents found by direct links only, two-hop links only, both or neither."""
    tables = InputTables(spark, data_dir)
    links_df = tables.related_parts
    equivalences_df = tables.equivalence_pairs
    return evaluation.direct_versus_two_hop(links_df, equivalences_df, category)


def similar_parts_by_bridges(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.5
) -> DataFrame:
    """Find likely substitutes: pairs of parts in the same category with similar bridge sets."""
    return similarity.find_similar_parts(
        InputTables(spark, data_dir).related_parts, threshold
    )
