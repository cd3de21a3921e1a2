"""Standalone jobs for each step of the direct study."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partkin import schemas
from partkin.arguments import require_integer, require_positive, require_text
from partkin.operators.parallelism import run_concurrently
from partkin.operators.projections import get_column_name
from partkin.plans import direct
from partkin.plans.equivalence import parse_group_lines
from partkin.sources.named import (
    read_validated_named_table,
    read_named_table,
    write_result,
)
from partkin.sources.quarantine import (
    filter_valid_rows,
    materialize_validated,
    quarantine,
    reject_where,
)
from partkin.sources.results import Report, finish, require_new_output
from partkin.sources.scratch import observe_metrics
from partkin.sources.text import (
    read_validated_tsv,
    read_lines,
    read_tsv,
    write_sorted_shards,
    write_tsv,
)

MANUFACTURER_FIELDS = schemas.select_fields(
    schemas.CATALOG, "part_number", "manufacturer"
)


def label_direct_pairs(
    spark: SparkSession,
    equivalences: str,
    links: str,
    output: str,
    *,
    category1: str,
    category2: str,
    require_weight: bool = False,
    strict: bool = False,
) -> Report:
    """Label the links between two categories using the equivalence list and write gzipped TSV.

    Links with an empty weight are labeled normally, or rejected if ``require_weight`` is set.
    """
    require_text(category1=category1, category2=category2)
    require_new_output(spark, output)
    (validated_equivalences, _), validated_links = run_concurrently(
        spark,
        lambda: materialize_validated(
            read_validated_tsv(spark, equivalences, schemas.EQUIVALENCE_PAIRS)
        ),
        lambda: load_validated_links(spark, links, category1, require_weight),
    )
    labeled = direct.label_direct_pairs(
        filter_valid_rows(validated_links, strict),
        filter_valid_rows(validated_equivalences, strict),
        category1,
        category2,
    )
    return finish(
        spark,
        output,
        **_write_labeled(labeled, output),
        rejected_links=quarantine(validated_links, output, "links", strict),
        rejected_equivalences=quarantine(
            validated_equivalences, output, "equivalences", strict
        ),
    )


def label_direct_pairs_from_groups(
    spark: SparkSession,
    groups: str,
    links: str,
    output: str,
    *,
    category1: str,
    category2: str,
    strict: bool = False,
) -> Report:
    """Label the links between two categories using raw group lines and write gzipped TSV."""
    require_text(category1=category1, category2=category2)
    require_new_output(spark, output)
    parsed_groups = parse_group_lines(read_lines(spark, groups))
    validated_groups, counters = materialize_validated(
        parsed_groups, groups_processed=F.lit(True)
    )
    validated_links = load_validated_links(spark, links, category1)
    pairs = direct.direct_pairs(
        filter_valid_rows(validated_links, strict), category1, category2
    )
    return finish(
        spark,
        output,
        **_write_labeled(
            direct.label_from_groups(
                pairs, filter_valid_rows(validated_groups, strict)
            ),
            output,
        ),
        **counters,
        rejected_links=quarantine(validated_links, output, "links", strict),
        rejected_groups=quarantine(validated_groups, output, "groups", strict),
    )


def load_validated_links(
    spark: SparkSession, links: str, category: str, require_weight: bool = False
) -> DataFrame:
    """Read, validate and materialize the links so that they are parsed only once.

    Valid links whose ``category1`` differs from ``category`` may be omitted.
    """
    validated = read_validated_tsv(
        spark, links, schemas.RELATED_PARTS, blank_is_null=not require_weight
    )
    return materialize_validated(validated, needed=F.col("category1") == category)[0]


def _write_labeled(labeled: DataFrame, output: str) -> Report:
    labeled, observation = observe_metrics(
        labeled.select(*schemas.LABELED_PAIRS.names),
        direct_matches=direct.count_matches(),
    )
    return (
        write_tsv(labeled, output, "gzip").counters("valid_categories")
        | observation.get
    )


def drop_categories(
    spark: SparkSession, labeled: str, output: str, *, shards: int = 20
) -> Report:
    """Project labeled pairs to four columns and write them as sorted text shards."""
    require_positive(shards=shards)
    require_new_output(spark, output)
    slim_pairs = direct.drop_categories(read_tsv(spark, labeled, schemas.LABELED_PAIRS))
    return finish(
        spark,
        output,
        **write_sorted_shards(slim_pairs, output, shards).counters("pairs"),
    )


def attach_first_manufacturer(
    spark: SparkSession,
    catalog: str,
    pairs: str,
    output: str,
    *,
    max_weight: int,
    key_column: int,
    file_format: str = "parquet",
) -> Report:
    """Join slim pairs up to ``max_weight`` with the catalog, writing one row per manufacturer.

    ``key_column`` (0 or 1) selects which part of the pair is the join key.
    """
    require_integer(max_weight=max_weight, key_column=key_column)
    key = get_column_name(schemas.PAIR_COLUMNS, key_column)
    validated = read_validated_tsv(spark, pairs, schemas.SLIM_PAIRS)
    return _attach_manufacturer(
        catalog, validated, output, max_weight, key, 1, file_format
    )


def attach_second_manufacturer(
    spark: SparkSession,
    catalog: str,
    pairs: str,
    output: str,
    *,
    max_weight: int,
    key_column: int,
    file_format: str = "parquet",
) -> Report:
    """Join the output of ``attach_first_manufacturer`` with manufacturers on ``key_column``."""
    require_integer(max_weight=max_weight, key_column=key_column)
    key = get_column_name(schemas.PAIR_COLUMNS, key_column)
    validated = read_validated_named_table(
        spark, pairs, schemas.PAIRS_WITH_FIRST_MANUFACTURER
    )
    return _attach_manufacturer(
        catalog, validated, output, max_weight, key, 2, file_format
    )


def _attach_manufacturer(
    catalog: str,
    validated: DataFrame,
    output: str,
    max_weight: int,
    key: str,
    step: int,
    file_format: str,
) -> Report:
    spark = validated.sparkSession
    require_new_output(spark, output)
    manufacturers = read_named_table(spark, catalog, MANUFACTURER_FIELDS)
    validated = reject_where(validated, F.col("weight").isNull(), "no_weight")
    counter_conditions = {f"over_weight_{step}": F.col("weight") > max_weight}
    validated, counters = materialize_validated(validated, **counter_conditions)
    enriched = direct.add_manufacturer(
        filter_valid_rows(validated), manufacturers, max_weight, key, f"manu{step}"
    )
    write_counters = write_result(enriched, output, "enriched_pairs", file_format)
    rejected_count = quarantine(validated, output, "pairs")
    return finish(
        spark, output, **write_counters, **counters, rejected_pairs=rejected_count
    )
