"""Queries that replay a table through a streaming job and return the job's stored output.

The table is split into several deliveries. After each one the job is restarted from its
checkpoint, simulating scheduled runs.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from partkin.queries import DEFAULT_CATEGORY
from partkin.sources.replay import split_into_deliveries
from partkin.sources.scratch import new_scratch_path
from partkin.sources.store import SnapshotStore
from partkin.sources.tables import InputTables
from partkin.streaming import follow_ups, links, searches, sessions, spikes

DEFAULT_DELIVERIES = 3


def _simulate_deliveries(
    df: DataFrame, arrival_col: str, num_deliveries: int
) -> Iterator[str]:
    """Append each delivery to a new input directory, yielding its path after every write."""
    input_dir = new_scratch_path(df.sparkSession, "inbox")
    for delivery_df in split_into_deliveries(df, arrival_col, num_deliveries):
        delivery_df.write.mode("append").parquet(input_dir)
        yield input_dir


def stream_ingest_searches(
    spark: SparkSession, data_dir: str, *, deliveries: int = DEFAULT_DELIVERIES
) -> DataFrame:
    """Return the cleaned searches table, with each search ingested exactly once."""
    store = SnapshotStore(spark, new_scratch_path(spark, "searches"))
    for input_dir in _simulate_deliveries(
        InputTables(spark, data_dir).search_log, "logged_ts", deliveries
    ):
        searches.ingest_searches(spark, input_dir, store.path)
    return searches.read_searches(store)


def stream_unique_users_per_part(
    spark: SparkSession,
    data_dir: str,
    *,
    category: str = DEFAULT_CATEGORY,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Incrementally compute the exact distinct visitor count per part number in the category."""
    store = SnapshotStore(spark, new_scratch_path(spark, "part_users"))
    for input_dir in _simulate_deliveries(
        InputTables(spark, data_dir).search_log, "logged_ts", deliveries
    ):
        searches.count_unique_users(spark, input_dir, store.path, category=category)
    return searches.read_unique_users(store)


def stream_hourly_category_demand(
    spark: SparkSession, data_dir: str, *, deliveries: int = DEFAULT_DELIVERIES
) -> DataFrame:
    """Count searches, visitors and parts per hour and category, excluding late rows."""
    search_log_df = InputTables(spark, data_dir).search_log
    store = SnapshotStore(spark, new_scratch_path(spark, "hours"))
    for input_dir in _simulate_deliveries(search_log_df, "logged_ts", deliveries):
        searches.publish_hourly_demand(spark, input_dir, store.path)
    return searches.read_hourly_demand(store)


def stream_search_sessions(
    spark: SparkSession, data_dir: str, *, deliveries: int = DEFAULT_DELIVERIES
) -> DataFrame:
    """Return each visitor's sessions with their searches and parts."""
    store = SnapshotStore(spark, new_scratch_path(spark, "sessions"))
    for input_dir in _simulate_deliveries(
        InputTables(spark, data_dir).search_log, "logged_ts", deliveries
    ):
        sessions.track_sessions(spark, input_dir, store.path)
    return sessions.read_sessions(store)


def stream_equivalent_follow_ups(
    spark: SparkSession, data_dir: str, *, deliveries: int = DEFAULT_DELIVERIES
) -> DataFrame:
    """Return searches after which the same visitor searched for a known equivalent within 30 minutes."""
    tables = InputTables(spark, data_dir)
    store = SnapshotStore(spark, new_scratch_path(spark, "follow_ups"))
    for input_dir in _simulate_deliveries(tables.search_log, "logged_ts", deliveries):
        follow_ups.detect_follow_ups(
            spark, input_dir, tables.path("equivalence_pairs"), store.path
        )
    return follow_ups.read_follow_ups(store)


def stream_demand_spikes(
    spark: SparkSession, data_dir: str, *, deliveries: int = DEFAULT_DELIVERIES
) -> DataFrame:
    """Return the days on which a part had more visitors than in the entire preceding week."""
    search_log_df = InputTables(spark, data_dir).search_log
    store = SnapshotStore(spark, new_scratch_path(spark, "spikes"))
    for input_dir in _simulate_deliveries(search_log_df, "logged_ts", deliveries):
        spikes.alert_on_spikes(spark, input_dir, store.path)
    spikes.close_open_days(spark, store.path)
    return spikes.read_alerts(store)


def stream_label_related_lines(
    spark: SparkSession,
    data_dir: str,
    *,
    category: str = DEFAULT_CATEGORY,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Return the valid links within the category, labeled incrementally as their files arrive."""
    tables = InputTables(spark, data_dir)
    store = SnapshotStore(spark, new_scratch_path(spark, "labeled_lines"))
    equivalences_path = tables.path("equivalence_pairs")
    for input_dir in _simulate_deliveries(
        tables.related_lines, "delivery_date", deliveries
    ):
        links.label_arriving_links(
            spark,
            input_dir,
            equivalences_path,
            store.path,
            category1=category,
            category2=category,
        )
    return links.read_labeled_pairs(store)


def stream_two_hop_pairs(
    spark: SparkSession,
    data_dir: str,
    *,
    category: str = DEFAULT_CATEGORY,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Return each two-hop pair and bridge with the delivery date on which it first appeared."""
    store = SnapshotStore(spark, new_scratch_path(spark, "announced_pairs"))
    for input_dir in _simulate_deliveries(
        InputTables(spark, data_dir).related_lines, "delivery_date", deliveries
    ):
        links.announce_two_hop_pairs(spark, input_dir, store.path, category=category)
    return links.read_two_hop_pairs(store)
