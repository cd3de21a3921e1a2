"""Detect visitors who search for a part and, shortly after, for one of its known replacements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partkin import schemas
from partkin.functions.utc import MICROS_PER_MINUTE, time_bucket
from partkin.functions.visitors import visitor_digest
from partkin.operators.joins import add_lookup_column, skew_join
from partkin.operators.pairs import tiled_join, drop_self_pairs
from partkin.plans.keyed import known_pairs
from partkin.schemas import PAIR_COLUMNS
from partkin.sources.results import Report
from partkin.sources.scratch import materialize, materialize_with_count, scratch_scope
from partkin.sources.store import LoadTransaction, SnapshotStore
from partkin.sources.text import read_tsv
from partkin.streaming import lateness, runner

_SLOT_KEYS = ["visitor", "slot"]

# A (visitor, slot) group with more searches than this is a hot key, too large to self-join directly.
HOT_SLOT_THRESHOLD = 128


def detect_follow_ups(
    spark: SparkSession,
    inbox: str,
    equivalences: str,
    store: str,
    *,
    within_minutes: int = 30,
    slack_minutes: int = lateness.DEFAULT_SLACK_MINUTES,
    batch_bytes: int = 0,
    every: str | None = None,
) -> Report:
    """Store each pair of a visitor's searches in which the later part can replace the earlier one.

    Searches that can still be matched are carried over to the next batch. A match is written by
    the first batch in which both of its searches have arrived.
    """
    max_gap_micros = within_minutes * MICROS_PER_MINUTE

    def process_batch(txn: LoadTransaction, batch_df: DataFrame) -> None:
        new_df, watermark = lateness.ingest_new_searches(txn, batch_df, slack_minutes)
        event_time = F.unix_micros("search_ts").alias("time")
        incoming_df = new_df.select(
            "visitor", "search_id", "part_key", event_time, F.lit(True).alias("is_new")
        )
        state_df = txn.read("recent_searches", like=incoming_df).withColumn(
            "is_new", F.lit(False)
        )
        searches_df = incoming_df.unionByName(state_df)
        txn.append(
            "follow_ups", match_follow_ups(searches_df, known_pairs_df, max_gap_micros)
        )
        txn.replace(
            "recent_searches",
            searches_df.filter(F.col("time") >= watermark - max_gap_micros),
        )

    log_df = lateness.filter_on_time_searches(
        runner.read_inbox(spark, inbox, schemas.SEARCH_LOG, batch_bytes)
    )
    keyed_df = log_df.filter(F.col("part_key") != "")
    stream_df = keyed_df.select(
        "search_id", "search_ts", "logged_ts", "part_key", visitor_digest()
    )
    with scratch_scope(spark):
        equivalences_df = read_tsv(spark, equivalences, schemas.EQUIVALENCE_PAIRS)
        known_pairs_df = materialize(drop_self_pairs(known_pairs(equivalences_df)))
        return runner.run(
            spark,
            runner.make_store_writer(stream_df, store, process_batch),
            every=every,
        )


def read_follow_ups(store: SnapshotStore) -> DataFrame:
    """Read the matches written by ``detect_follow_ups``."""
    return store.read("follow_ups")


def match_follow_ups(
    searches_df: DataFrame,
    known_pairs_df: DataFrame,
    max_gap_micros: int,
    hot_slot_threshold: int = HOT_SLOT_THRESHOLD,
) -> DataFrame:
    """Return pairs of searches at most ``max_gap_micros`` apart whose part keys are a known pair.

    At least one search in each pair must be new. Searches are bucketed into time slots of
    ``max_gap_micros``, so a follow-up falls in the same slot as the first search or in the next.
    In hot slots, distinct part keys are matched before individual searches are joined.
    """
    bucketed_df = searches_df.withColumn(
        "slot", time_bucket(F.col("time"), max_gap_micros)
    )
    first_df = bucketed_df.toDF(
        "visitor", "first_id", "part1", "time1", "is_new1", "slot"
    )
    first_df = first_df.withColumn(
        "slot", F.explode(F.array("slot", F.col("slot") + 1))
    )
    second_df = bucketed_df.toDF(
        "visitor", "second_id", "part2", "time2", "is_new2", "slot"
    )

    def filter_candidates(pairs_df: DataFrame) -> DataFrame:
        within_gap_df = pairs_df.filter(
            (F.col("time2") - F.col("time1")).between(1, max_gap_micros)
        )
        new_pairs_df = within_gap_df.filter(F.col("is_new1") | F.col("is_new2"))
        return drop_self_pairs(new_pairs_df).select(
            "first_id", "second_id", *PAIR_COLUMNS
        )

    def join_directly(cold_second_df: DataFrame) -> DataFrame:
        return skew_join(
            filter_candidates(skew_join(first_df, cold_second_df, _SLOT_KEYS)),
            known_pairs_df,
            PAIR_COLUMNS,
            "left_semi",
        )

    slot_sizes_df = second_df.groupBy(*_SLOT_KEYS).count()
    hot_slots_df, num_hot_slots = materialize_with_count(
        slot_sizes_df.filter(F.col("count") > hot_slot_threshold)
    )
    if not num_hot_slots:
        return join_directly(second_df)
    hot_second_df = materialize(
        skew_join(second_df, hot_slots_df, _SLOT_KEYS, "left_semi")
    )
    hot_first_df = materialize(
        skew_join(first_df, hot_slots_df, _SLOT_KEYS, "left_semi")
    )
    matched_keys_df = _find_known_pairs_in_slot(
        hot_first_df.select(*_SLOT_KEYS, "part1").distinct(),
        hot_second_df.select(*_SLOT_KEYS, "part2").distinct(),
        known_pairs_df,
    )
    matched_first_df = materialize(
        skew_join(hot_first_df, matched_keys_df, [*_SLOT_KEYS, "part1"])
    )
    hot_matches_df = filter_candidates(
        tiled_join(matched_first_df, hot_second_df, [*_SLOT_KEYS, "part2"])
    )
    return join_directly(
        skew_join(second_df, hot_slots_df, _SLOT_KEYS, "left_anti")
    ).union(hot_matches_df)


def _find_known_pairs_in_slot(
    first_df: DataFrame, second_df: DataFrame, known_pairs_df: DataFrame
) -> DataFrame:
    """Return the known (``part1``, ``part2``) pairs that occur in the same visitor and slot.

    Each ``part1`` is joined to either its replacements or the slot's keys, whichever set is
    smaller, and then semi-joined to the other. This limits join fan-out both for scrapers with
    many keys in a slot and for parts with many replacements.
    """
    slot_sizes_df = second_df.groupBy(*_SLOT_KEYS).agg(F.count("*").alias("slot_size"))
    fanout_df = add_lookup_column(
        first_df, known_pairs_df.groupBy("part1").count(), "part1", "replacements"
    )
    fanout_df = skew_join(fanout_df, slot_sizes_df, _SLOT_KEYS)
    has_fewer_replacements = F.col("replacements") <= F.col("slot_size")
    by_replacement_df = skew_join(
        fanout_df.filter(has_fewer_replacements), known_pairs_df, "part1"
    )
    by_slot_df = skew_join(
        fanout_df.filter(~has_fewer_replacements), second_df, _SLOT_KEYS
    )
    return (
        skew_join(by_replacement_df, second_df, [*_SLOT_KEYS, "part2"], "left_semi")
        .unionByName(skew_join(by_slot_df, known_pairs_df, PAIR_COLUMNS, "left_semi"))
        .select(*_SLOT_KEYS, *PAIR_COLUMNS)
    )
