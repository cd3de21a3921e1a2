"""Late-data detection and watermark tracking for the search stream.

Files are expected to arrive in ``logged_ts`` order. A job's *slack* is how far out of order they
may be. Only ``logged_ts`` advances the watermark, so a search from a client whose clock runs ahead
cannot finalize results early.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partkin.functions.utc import MICROS_PER_MINUTE
from partkin.incremental.redeliveries import deduplicate_searches
from partkin.plans.keyed import with_part_key
from partkin.sources.scratch import materialize, observe_metrics
from partkin.sources.store import LoadTransaction

LATE_AFTER_MINUTES = 60
DEFAULT_SLACK_MINUTES = 60

# Earlier than any timestamp, in microseconds.
MIN_WATERMARK = -(2**62)


class OutOfOrderError(RuntimeError):
    """Raised when on-time searches arrive after the results they belong to were finalized."""

    def __init__(self) -> None:
        super().__init__(
            "searches came too far out of order; rebuild the store with more slack"
        )


def _arrival_delay_micros() -> Column:
    return F.unix_micros("logged_ts") - F.unix_micros("search_ts")


def is_late() -> Column:
    """Return whether a search was logged more than an hour after its event time."""
    return _arrival_delay_micros() > LATE_AFTER_MINUTES * MICROS_PER_MINUTE


def filter_on_time_searches(log_df: DataFrame) -> DataFrame:
    """Drop late searches, replace null strings with empty strings and add ``part_key``."""
    return with_part_key(log_df.filter(~is_late()))


def _advance_watermark(
    txn: LoadTransaction, max_logged_micros: int | None, slack_minutes: int
) -> int:
    """Advance the store's watermark based on the latest ``logged_ts`` and return it.

    The watermark is the event time, in microseconds, before which all on-time searches have
    arrived. It is persisted in the ``horizon`` note.
    """
    watermark = txn.notes.get("horizon", MIN_WATERMARK)
    if max_logged_micros is not None:
        watermark = max(
            watermark,
            max_logged_micros
            - (LATE_AFTER_MINUTES + slack_minutes) * MICROS_PER_MINUTE,
        )
    txn.notes["horizon"] = watermark
    return watermark


def ingest_new_searches(
    txn: LoadTransaction, batch_df: DataFrame, slack_minutes: int
) -> tuple[DataFrame, int]:
    """Deduplicate a micro-batch against the store and return the new searches and new watermark.

    A new search older than the previous watermark would change finalized results, so it raises
    ``OutOfOrderError``. This happens before the load commits, so a restart replays the same batch.
    """
    new_df = deduplicate_searches(batch_df, txn, "search_ids")
    ids_df, observation = observe_metrics(
        new_df.select("search_id", "search_ts", "logged_ts"),
        overdue=F.count_if(
            F.unix_micros("search_ts") < txn.notes.get("horizon", MIN_WATERMARK)
        ),
        logged=F.max(F.unix_micros("logged_ts")),
    )
    txn.append("search_ids", ids_df.drop("logged_ts"))
    if observation.get["overdue"]:
        raise OutOfOrderError
    return new_df, _advance_watermark(txn, observation.get["logged"], slack_minutes)


def first_seen(
    txn: LoadTransaction, table: str, items: DataFrame, is_open: Column
) -> DataFrame:
    """Return the distinct ``items`` that are not yet in the state table ``table``.

    The table is overwritten with all existing and new items that satisfy ``is_open``.
    """
    state_df = txn.read(table, like=items).withColumn("is_new", F.lit(False))
    combined_df = items.withColumn("is_new", F.lit(True)).unionByName(state_df)
    combined_df = materialize(
        combined_df.groupBy(*items.columns).agg(F.bool_and("is_new").alias("is_new"))
    )
    txn.replace(table, combined_df.filter(is_open).drop("is_new"))
    return combined_df.filter("is_new").drop("is_new")
