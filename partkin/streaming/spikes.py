"""Alert on parts whose daily visitor count exceeds the total for the previous seven days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from partkin.functions.utc import MICROS_PER_DAY, utc_day_number
from partkin.functions.visitors import visitor_digest
from partkin.schemas import SEARCH_LOG
from partkin.sources.results import Report
from partkin.sources.store import LoadTransaction, SnapshotStore
from partkin.streaming import lateness, runner

BASELINE_DAYS = 7


def alert_on_spikes(
    spark: SparkSession,
    inbox: str,
    store: str,
    *,
    min_users: int = 5,
    slack_minutes: int = lateness.DEFAULT_SLACK_MINUTES,
    batch_bytes: int = 0,
    every: str | None = None,
) -> Report:
    """Store one alert for each part key and day with more visitors than the previous week's total.

    A day is finalized once the watermark passes its end, when no more on-time searches can arrive.
    """

    def process_batch(txn: LoadTransaction, batch_df: DataFrame) -> None:
        new_df, watermark = lateness.ingest_new_searches(txn, batch_df, slack_minutes)
        visits_df = new_df.select(
            "part_key", utc_day_number("search_ts").alias("day"), "visitor"
        )
        first_visits_df = lateness.first_seen(
            txn, "seen", visits_df, F.col("day") >= watermark // MICROS_PER_DAY
        )
        increments_df = first_visits_df.select(
            "part_key", "day", F.lit(1).cast("long").alias("users")
        )
        counts_df = increments_df.unionByName(
            txn.read("recent_days", like=increments_df)
        )
        txn.notes["min_users"] = min_users
        _finalize_closed_days(txn, counts_df, watermark // MICROS_PER_DAY)

    log_df = lateness.filter_on_time_searches(
        runner.read_inbox(spark, inbox, SEARCH_LOG, batch_bytes)
    )
    keyed_df = log_df.filter(F.col("part_key") != "")
    stream_df = keyed_df.select(
        "search_id", "search_ts", "logged_ts", "part_key", visitor_digest()
    )
    return runner.run(
        spark, runner.make_store_writer(stream_df, store, process_batch), every=every
    )


def close_open_days(spark: SparkSession, store: str) -> Report:
    """Finalize all open days and store their alerts. Call this once the log has ended."""
    snapshot_store = SnapshotStore(spark, store)
    counts_df = snapshot_store.read("recent_days")
    last_day = counts_df.agg(F.max("day")).first()[0]
    if last_day is None:
        return {}
    return snapshot_store.apply(
        f"end-{last_day}",
        lambda txn: _finalize_closed_days(txn, counts_df, last_day + 1),
    )


def read_alerts(store: SnapshotStore) -> DataFrame:
    """Read the alerts written by ``alert_on_spikes``."""
    return store.read("alerts")


def _finalize_closed_days(
    txn: LoadTransaction, counts_df: DataFrame, first_open_day: int
) -> None:
    """Write alerts for the days closed since the last load and retain a week of baseline counts."""
    prev_first_open_day = txn.notes.get(
        "first_open_day", lateness.MIN_WATERMARK // MICROS_PER_DAY
    )
    txn.notes["first_open_day"] = first_open_day = max(
        first_open_day, prev_first_open_day
    )
    txn.notes["horizon"] = max(txn.notes["horizon"], first_open_day * MICROS_PER_DAY)
    daily_df = counts_df.groupBy("part_key", "day").agg(F.sum("users").alias("users"))
    baseline_window = (
        Window.partitionBy("part_key").orderBy("day").rangeBetween(-BASELINE_DAYS, -1)
    )
    alerts_df = (
        daily_df.withColumn(
            "week_before", F.coalesce(F.sum("users").over(baseline_window), F.lit(0))
        )
        .filter(F.col("day").between(prev_first_open_day, first_open_day - 1))
        .filter(F.col("users") >= txn.notes["min_users"])
        .filter(F.col("users") > F.col("week_before"))
    )
    search_day = F.date_from_unix_date("day").alias("search_day")
    txn.append(
        "alerts", alerts_df.select("part_key", search_day, "users", "week_before")
    )
    txn.replace(
        "recent_days", daily_df.filter(F.col("day") >= first_open_day - BASELINE_DAYS)
    )
