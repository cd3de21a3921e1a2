"""Ingest the search stream and maintain running visitor counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partkin.functions.text import nulls_to_empty
from partkin.functions.utc import MICROS_PER_MINUTE, utc_hour
from partkin.functions.visitors import visitor_digest
from partkin.incremental.redeliveries import deduplicate_searches
from partkin.operators.filters import filter_optional_category
from partkin.plans.keyed import with_part_key
from partkin.schemas import SEARCH_LOG, VISITOR_COLUMNS
from partkin.sources.results import Report
from partkin.sources.store import LoadTransaction, SnapshotStore
from partkin.streaming import lateness, runner
from partkin.streaming.lateness import (
    DEFAULT_SLACK_MINUTES,
    is_late,
    filter_on_time_searches,
)

_HOURLY_KEYS = ["hour_start", "category"]
_PARTS_COLUMN = "parts_searched"
_METRIC_COLUMNS = ("searches", "users", _PARTS_COLUMN)


def ingest_searches(
    spark: SparkSession,
    inbox: str,
    store: str,
    *,
    batch_bytes: int = 0,
    every: str | None = None,
) -> Report:
    """Append deduplicated searches to a clean table and quarantine those with an empty part key.

    A search can be redelivered after any delay, so batches are deduplicated against the stored
    tables instead of streaming state, which could never be evicted.
    """

    def process_batch(txn: LoadTransaction, batch_df: DataFrame) -> None:
        new_df = deduplicate_searches(
            with_part_key(batch_df), txn, "searches", "quarantine"
        )
        has_key = F.col("part_key") != ""
        columns = ["search_id", "search_ts", "part_key", "category", *VISITOR_COLUMNS]
        txn.append(
            "searches",
            new_df.filter(has_key).select(*columns, is_late().alias("is_late")),
        )
        invalid_df = new_df.filter(~has_key).select(*SEARCH_LOG.names)
        txn.append("quarantine", invalid_df.withColumn("reason", F.lit("empty_key")))

    log_df = runner.read_inbox(spark, inbox, SEARCH_LOG, batch_bytes)
    return runner.run(
        spark, runner.make_store_writer(log_df, store, process_batch), every=every
    )


def read_searches(store: SnapshotStore) -> DataFrame:
    """Read the valid searches written by ``ingest_searches``."""
    return store.read("searches")


def count_unique_users(
    spark: SparkSession,
    inbox: str,
    store: str,
    *,
    category: str | None = None,
    batch_bytes: int = 0,
    every: str | None = None,
) -> Report:
    """Maintain an exact count of distinct visitors per part number.

    An exact all-time count needs one state entry per (part number, visitor). State is partitioned
    by both, so a hot part number is spread across all tasks. Each batch writes only its increments.
    """

    def process_batch(txn: LoadTransaction, first_visits_df: DataFrame) -> None:
        txn.merge(
            "counts",
            _sum_user_counts(first_visits_df.withColumn("cnt", F.lit(1))),
            _sum_user_counts,
        )

    log_df = runner.read_inbox(spark, inbox, SEARCH_LOG, batch_bytes)
    visits_df = filter_optional_category(log_df, category).select(
        *nulls_to_empty("part_number"), visitor_digest()
    )
    stream_df = runner.deduplicate_stream(visits_df, visits_df.columns)
    return runner.run(
        spark,
        runner.make_store_writer(stream_df, store, process_batch, "update"),
        every=every,
    )


def read_unique_users(store: SnapshotStore) -> DataFrame:
    """Read the current result of ``count_unique_users``."""
    return _sum_user_counts(store.read("counts"))


def _sum_user_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("part_number").agg(F.sum("cnt").alias("cnt"))


def publish_hourly_demand(
    spark: SparkSession,
    inbox: str,
    store: str,
    *,
    slack_minutes: int = DEFAULT_SLACK_MINUTES,
    batch_bytes: int = 0,
    every: str | None = None,
) -> Report:
    """Count searches, visitors and parts per hour and category; write late rows to ``late``.

    Each batch adds its new searches, plus the visitors and parts not yet seen in their hour. Those
    stay in state until the watermark passes the end of the hour, but partial counts are readable
    as soon as the hour's first search is processed.
    """

    def process_batch(txn: LoadTransaction, batch_df: DataFrame) -> None:
        new_df, watermark = lateness.ingest_new_searches(txn, batch_df, slack_minutes)
        new_df = new_df.withColumn("hour_start", utc_hour("search_ts"))
        value_cols = F.col("visitor").alias("users"), F.col("part_key").cast(
            "binary"
        ).alias(_PARTS_COLUMN)
        unpivoted_df = new_df.select(*_HOURLY_KEYS, *value_cols).unpivot(
            _HOURLY_KEYS, None, "measure", "value"
        )
        is_open = F.unix_micros("hour_start") + 60 * MICROS_PER_MINUTE > watermark
        first_seen_df = lateness.first_seen(
            txn, "seen", unpivoted_df.filter(F.length("value") > 0), is_open
        )
        increments_df = first_seen_df.drop("value").union(
            new_df.select(*_HOURLY_KEYS, F.lit("searches"))
        )
        indicator_cols = {
            name: (F.col("measure") == name).cast("int") for name in _METRIC_COLUMNS
        }
        txn.merge(
            "hours",
            _sum_hourly_counts(increments_df.withColumns(indicator_cols)),
            _sum_hourly_counts,
        )

    log_df = runner.read_inbox(spark, inbox, SEARCH_LOG, batch_bytes)
    stream_df = (
        filter_on_time_searches(log_df)
        .withColumn("visitor", visitor_digest())
        .drop("part_number", *VISITOR_COLUMNS)
    )
    hourly_writer = runner.make_store_writer(stream_df, store, process_batch)
    late_writer = runner.make_parquet_writer(log_df.filter(is_late()), store, "late")
    return runner.run(spark, hourly_writer, late_writer, every=every)


def read_hourly_demand(store: SnapshotStore) -> DataFrame:
    """Read the current result of ``publish_hourly_demand``, including hours still in progress."""
    return _sum_hourly_counts(store.read("hours"))


def _sum_hourly_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*_HOURLY_KEYS).agg(
        *[F.sum(name).alias(name) for name in _METRIC_COLUMNS]
    )
