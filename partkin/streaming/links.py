"""Streaming versions of the direct-pair and two-hop analyses of link lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partkin import schemas
from partkin.arguments import require_text
from partkin.functions.text import nulls_to_empty
from partkin.operators.filters import filter_cross_category
from partkin.operators.joins import exists_join_yn, prefilter_by_keys, salted_join
from partkin.operators.pairs import symmetrize_pairs, tiled_join
from partkin.plans.direct import direct_pairs
from partkin.plans.links import parse_link_lines
from partkin.schemas import PAIR_COLUMNS
from partkin.sources.quarantine import filter_valid_rows, rejected
from partkin.sources.results import Report
from partkin.sources.scratch import materialize, scratch_scope
from partkin.sources.store import LoadTransaction, SnapshotStore
from partkin.sources.text import read_tsv
from partkin.streaming import runner


def _parse_valid_links(txn: LoadTransaction, lines_df: DataFrame) -> DataFrame:
    parsed_df = materialize(parse_link_lines(lines_df), txn.spark)
    txn.append("quarantine", rejected(parsed_df).select(*lines_df.columns, "reason"))
    return filter_valid_rows(parsed_df)


def label_arriving_links(
    spark: SparkSession,
    inbox: str,
    equivalences: str,
    store: str,
    *,
    category1: str,
    category2: str,
    batch_bytes: int = 0,
    every: str | None = None,
) -> Report:
    """Validate incoming link lines, then label and store the links between two categories."""
    require_text(category1=category1, category2=category2)

    def process_batch(txn: LoadTransaction, batch_df: DataFrame) -> None:
        pairs_df = direct_pairs(_parse_valid_links(txn, batch_df), category1, category2)
        labeled_df = exists_join_yn(
            pairs_df,
            prefilter_by_keys(known_pairs_df, pairs_df, PAIR_COLUMNS),
            PAIR_COLUMNS,
            "isfff",
            salted_join,
        )
        txn.append(
            "labeled_pairs", labeled_df.select("line_id", *schemas.SLIM_PAIRS.names)
        )

    lines_df = runner.read_inbox(spark, inbox, schemas.RELATED_LINES, batch_bytes)
    with scratch_scope(spark):
        equivalences_df = read_tsv(spark, equivalences, schemas.EQUIVALENCE_PAIRS)
        known_pairs_df = materialize(
            equivalences_df.select(*nulls_to_empty(*PAIR_COLUMNS))
        )
        return runner.run(
            spark, runner.make_store_writer(lines_df, store, process_batch), every=every
        )


def read_labeled_pairs(store: SnapshotStore) -> DataFrame:
    """Read the pairs written by ``label_arriving_links``."""
    return store.read("labeled_pairs")


def announce_two_hop_pairs(
    spark: SparkSession,
    inbox: str,
    store: str,
    *,
    category: str,
    batch_bytes: int = 0,
    every: str | None = None,
) -> Report:
    """Store each two-hop pair once, when incoming links first connect its parts via a bridge part.

    Only the new members of a bridge are paired, with each other and with its existing members.
    Deliveries are expected to arrive in date order.
    """
    require_text(category=category)

    def process_batch(txn: LoadTransaction, batch_df: DataFrame) -> None:
        incoming_df = materialize(
            filter_cross_category(_parse_valid_links(txn, batch_df), category)
            .groupBy(F.col("part2").alias("bridge"), F.col("part1").alias("part"))
            .agg(F.min("delivery_date").alias("since"))
        )
        stored_df = txn.read("memberships", like=incoming_df)
        existing_df = materialize(prefilter_by_keys(stored_df, incoming_df, "bridge"))
        new_df = txn.append(
            "memberships",
            incoming_df.join(existing_df, ["bridge", "part"], "left_anti"),
        )
        members_df = new_df.withColumn("is_new", F.lit(True)).union(
            existing_df.select("*", F.lit(False))
        )
        pairs_df = tiled_join(
            new_df.toDF("bridge", "part1", "since1"),
            members_df.toDF("bridge", "part2", "since2", "is_new"),
            "bridge",
        ).filter(~F.col("is_new") | (F.col("part1") < F.col("part2")))
        found_on = F.greatest("since1", "since2").alias("found_on")
        txn.append(
            "two_hop_pairs",
            symmetrize_pairs(pairs_df).select("bridge", *PAIR_COLUMNS, found_on),
        )

    lines_df = runner.read_inbox(spark, inbox, schemas.RELATED_LINES, batch_bytes)
    return runner.run(
        spark, runner.make_store_writer(lines_df, store, process_batch), every=every
    )


def read_two_hop_pairs(store: SnapshotStore) -> DataFrame:
    """Read the pairs written by ``announce_two_hop_pairs``, each with its ``found_on`` date."""
    return store.read("two_hop_pairs")
