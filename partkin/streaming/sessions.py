"""Sessionize the search stream by visitor.

Spark's ``session_window`` would send all of a visitor's searches through one task, hold their part
keys in a single state value, and emit nothing until the session ends, which for a crawler is never.
Instead, open sessions are carried between batches as *partial sessions*, with one row per part key,
in the ``pieces`` table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from partkin.functions.utc import MICROS_PER_MINUTE, time_bucket
from partkin.operators.joins import skew_join
from partkin.schemas import SEARCH_LOG, VISITOR_COLUMNS
from partkin.sources.results import Report
from partkin.sources.store import LoadTransaction, SnapshotStore
from partkin.streaming import lateness, runner


def track_sessions(
    spark: SparkSession,
    inbox: str,
    store: str,
    *,
    gap_minutes: int = 30,
    slack_minutes: int = lateness.DEFAULT_SLACK_MINUTES,
    batch_bytes: int = 0,
    every: str | None = None,
) -> Report:
    """Store each visitor's sessions, which end after more than ``gap_minutes`` of inactivity."""
    gap_micros = gap_minutes * MICROS_PER_MINUTE

    def process_batch(txn: LoadTransaction, batch_df: DataFrame) -> None:
        new_df, watermark = lateness.ingest_new_searches(txn, batch_df, slack_minutes)
        incoming_df = new_df.select(
            *VISITOR_COLUMNS,
            "part_key",
            F.unix_micros("search_ts").alias("start"),
            F.unix_micros("search_ts").alias("end"),
            F.lit(1).cast("long").alias("searches"),
            F.lit(True).alias("is_open"),
        )
        state_df = (
            txn.read("pieces", like=incoming_df)
            .filter("is_open")
            .select(*incoming_df.columns)
        )
        partials_df = merge_partial_sessions(
            incoming_df.unionByName(state_df), gap_micros
        )
        # A closed session no longer needs its part keys, so it is collapsed into a single row.
        is_open = F.col("end") + gap_micros >= watermark
        part_key_if_open = F.when(is_open, F.col("part_key")).alias("part_key")
        partials_df = txn.replace(
            "pieces",
            _aggregate_sessions(partials_df, part_key_if_open).withColumn(
                "is_open", is_open
            ),
        )
        txn.append(
            "closed_sessions", _format_sessions(partials_df.filter(~F.col("is_open")))
        )

    log_df = lateness.filter_on_time_searches(
        runner.read_inbox(spark, inbox, SEARCH_LOG, batch_bytes)
    )
    stream_df = log_df.drop("part_number", "category")
    return runner.run(
        spark, runner.make_store_writer(stream_df, store, process_batch), every=every
    )


def read_sessions(store: SnapshotStore) -> DataFrame:
    """Read the sessions written by ``track_sessions``, including those still open."""
    snapshot = store.snapshot()
    open_sessions_df = _format_sessions(
        _aggregate_sessions(snapshot.read("pieces").filter("is_open"))
    )
    return snapshot.read("closed_sessions").union(open_sessions_df)


def merge_partial_sessions(partials_df: DataFrame, gap_micros: int) -> DataFrame:
    """Merge partial sessions at most ``gap_micros`` apart into one row per session and part key.

    Each row carries the start and end of the whole session. Partial sessions that start in the
    same time slot of length ``gap_micros`` always belong to one session, so the window that finds
    session boundaries processes one row per slot, however many searches a visitor makes.
    """
    bucketed_df = partials_df.withColumn(
        "slot", time_bucket(F.col("start"), gap_micros)
    )
    bounds = F.min("start").alias("start"), F.max("end").alias("end")
    slots_df = bucketed_df.groupBy(*VISITOR_COLUMNS, "slot").agg(*bounds)
    visitor_window = Window.partitionBy(*VISITOR_COLUMNS).orderBy("slot")
    prev_max_end = F.max("end").over(
        visitor_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    slots_df = slots_df.withColumn(
        "begins", F.coalesce(F.col("start") > prev_max_end + gap_micros, F.lit(True))
    )
    slots_df = slots_df.withColumn("session", F.count_if("begins").over(visitor_window))
    session_window = Window.partitionBy(*VISITOR_COLUMNS, "session")
    session_bounds_df = slots_df.select(
        *VISITOR_COLUMNS,
        "slot",
        F.min("start").over(session_window).alias("start"),
        F.max("end").over(session_window).alias("end"),
    )
    return (
        skew_join(
            bucketed_df.drop("start", "end"),
            session_bounds_df,
            [*VISITOR_COLUMNS, "slot"],
        )
        .groupBy(*VISITOR_COLUMNS, "part_key", "start", "end")
        .agg(F.sum("searches").alias("searches"))
    )


def _aggregate_sessions(partials_df: DataFrame, *extra_group_cols: Column) -> DataFrame:
    return partials_df.groupBy(*VISITOR_COLUMNS, *extra_group_cols, "start", "end").agg(
        F.sum("searches").alias("searches"),
        F.count_if(F.col("part_key") != "").alias("parts_searched"),
    )


def _format_sessions(sessions_df: DataFrame) -> DataFrame:
    return sessions_df.select(
        *VISITOR_COLUMNS,
        F.timestamp_micros("start").alias("session_start"),
        F.timestamp_micros("end").alias("session_end"),
        "searches",
        "parts_searched",
    )
