"""The steps of the two-hop study, each of which can be run on its own."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from partkin import schemas
from partkin.arguments import require_text
from partkin.jobs.direct import load_validated_links
from partkin.plans import two_hop
from partkin.plans.direct import count_matches
from partkin.sources.named import write_named_table
from partkin.sources.quarantine import (
    filter_valid_rows,
    materialize_validated,
    quarantine,
)
from partkin.sources.results import Report, finish, require_new_output
from partkin.sources.scratch import observe_metrics
from partkin.sources.text import read_validated_tsv, read_tsv, write_tsv


def two_hop_pairs(
    spark: SparkSession,
    links: str,
    output: str,
    *,
    category: str,
    codec: str | None = None,
    require_weight: bool = False,
    strict: bool = False,
) -> Report:
    """Write a category's ordered pairs that share a bridge, with both weights, as TSV."""
    require_text(category=category)
    require_new_output(spark, output)
    links_df = load_validated_links(spark, links, category, require_weight)
    pairs_df = two_hop.two_hop_pairs(filter_valid_rows(links_df, strict), category)
    write_counts = write_tsv(pairs_df, output, codec, strict=strict)
    rejected_count = quarantine(links_df, output, "links", strict)
    return finish(
        spark,
        output,
        **write_counts.counters("two_hop_pairs"),
        rejected_links=rejected_count,
    )


def collect_members(
    spark: SparkSession, links: str, output: str, *, category: str, strict: bool
) -> Report:
    """Write the members of each bridge, the input for generating and labeling pairs."""
    links_df = load_validated_links(spark, links, category, require_weight=True)
    row_count = write_named_table(
        two_hop.memberships(filter_valid_rows(links_df, strict), category), output
    )
    rejected_count = quarantine(links_df, output, "links", strict)
    return finish(spark, output, memberships=row_count, rejected_links=rejected_count)


def pair_members(
    spark: SparkSession, members: str, output: str, *, codec: str | None, strict: bool
) -> Report:
    """Write the same pairs as ``two_hop_pairs``, using the output of ``collect_members``."""
    pairs_df = two_hop.generate_member_pairs(
        spark.read.schema(schemas.MEMBERSHIPS).parquet(members)
    )
    write_counts = write_tsv(pairs_df, output, codec, strict=strict)
    return finish(spark, output, **write_counts.counters("two_hop_pairs"))


def label_members(
    spark: SparkSession,
    equivalences: str,
    members: str,
    output: str,
    *,
    codec: str | None,
    strict: bool,
) -> Report:
    """Like ``label_two_hop_pairs``, but use ``collect_members`` output to avoid shuffling pairs."""
    members_df = spark.read.schema(schemas.MEMBERSHIPS).parquet(members)
    label_fn = partial(two_hop.pair_and_label_members, members_df)
    return _write_labeled(spark, equivalences, label_fn, output, codec, strict)


def label_two_hop_pairs(
    spark: SparkSession,
    equivalences: str,
    pairs: str,
    output: str,
    *,
    codec: str | None = None,
    strict: bool = False,
) -> Report:
    """Label saved two-hop pairs against the equivalence list, normalizing both, and write TSV."""
    require_new_output(spark, output)
    label_fn = partial(
        two_hop.label_two_hop_pairs, read_tsv(spark, pairs, schemas.TWO_HOP_PAIRS)
    )
    return _write_labeled(spark, equivalences, label_fn, output, codec, strict)


def _write_labeled(
    spark: SparkSession,
    equivalences: str,
    label_fn: Callable[[DataFrame], DataFrame],
    output: str,
    codec: str | None,
    strict: bool,
) -> Report:
    equivalences_df, _ = materialize_validated(
        read_validated_tsv(spark, equivalences, schemas.EQUIVALENCE_PAIRS)
    )
    labeled_df, observation = observe_metrics(
        label_fn(filter_valid_rows(equivalences_df, strict)),
        two_hop_matches=count_matches(),
    )
    pair_count = write_tsv(labeled_df, output, codec).total
    rejected_count = quarantine(equivalences_df, output, "equivalences", strict)
    return finish(
        spark,
        output,
        two_hop_pairs=pair_count,
        **observation.get,
        rejected_equivalences=rejected_count,
    )
