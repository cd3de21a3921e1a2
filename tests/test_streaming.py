"""Tests for streaming jobs under restarts, failures and micro-batch boundary edge cases."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta, timezone
from itertools import count, permutations

import pytest
from pyspark.errors import StreamingQueryException

from partkin.jobs.stores import export_store
from partkin.schemas import EQUIVALENCE_PAIRS, SEARCH_LOG
from partkin.sources.store import SnapshotStore
from partkin.streaming import follow_ups, searches, sessions, spikes
from tests.support import assert_same_rows, to_tuples, write_parquet

START = datetime(2025, 3, 1, tzinfo=timezone.utc)
MINUTES_PER_DAY = 24 * 60


def at(minutes: float) -> datetime:
    return START + timedelta(minutes=minutes)


def search(
    search_id: int, minute: float, part: str = "A", delay: float = 0, agent: str = "x"
) -> tuple:
    return search_id, at(minute), at(minute + delay), part, "MCU", "192.0.2.1", agent


@pytest.fixture
def deliver(tmp_path):
    """Return a function that writes searches to a new inbox file and returns the inbox path."""
    file_ids = count()

    def write_batch(*rows):
        write_parquet(
            tmp_path / "inbox" / f"{next(file_ids)}.parquet", SEARCH_LOG, rows
        )
        return str(tmp_path / "inbox")

    return write_batch


@pytest.fixture
def store(spark, tmp_path):
    return SnapshotStore(spark, f"{tmp_path}/store")


def test_ingest_deduplicates_search_redelivered_a_year_later(spark, deliver, store):
    first_batch = [search(1, 0, delay=60), search(2, 0, "---")]
    for rows in (
        first_batch,
        [search(3, 365 * MINUTES_PER_DAY, delay=61)],
        first_batch,
    ):
        searches.ingest_searches(spark, deliver(*rows), store.path)
    ingested = searches.read_searches(store).select("search_id", "is_late")
    assert_same_rows(ingested, [(1, False), (3, True)])
    assert to_tuples(store.read("quarantine").select("search_id", "reason")) == [
        (2, "empty_key")
    ]


def test_hourly_demand_updates_across_batches_and_writes_late_rows_separately(
    spark, deliver, store
):
    batches = [
        [search(1, 59), search(2, 118)],
        [search(2, 118), search(3, 59, "b", delay=60), search(4, 59, "c", delay=61)],
    ]
    for rows in batches:
        searches.publish_hourly_demand(
            spark, deliver(*rows), store.path, slack_minutes=0
        )
    expected = [(at(0), "MCU", 2, 1, 2), (at(60), "MCU", 1, 1, 1)]
    assert_same_rows(searches.read_hourly_demand(store), expected)
    assert to_tuples(spark.read.parquet(f"{store.path}/late").select("search_id")) == [
        (4,)
    ]


@pytest.mark.parametrize(
    "job, read",
    [
        (searches.publish_hourly_demand, searches.read_hourly_demand),
        (sessions.track_sessions, sessions.read_sessions),
        (spikes.alert_on_spikes, lambda store: store.read("recent_days")),
    ],
)
def test_far_out_of_order_rows_fail_job_even_after_restart(
    spark, deliver, store, job, read
):
    job(spark, deliver(search(1, 9 * MINUTES_PER_DAY)), store.path)
    before = to_tuples(read(store))
    inbox = deliver(search(2, 0), search(3, 9 * MINUTES_PER_DAY, "b"))
    for _ in range(2):
        with pytest.raises(StreamingQueryException, match="out of order"):
            job(spark, inbox, store.path)
        assert to_tuples(read(store)) == before


def test_future_dated_search_does_not_drop_other_rows(spark, deliver, store, tmp_path):
    deliver(
        search(0, 5 * MINUTES_PER_DAY, "ahead", delay=-5 * MINUTES_PER_DAY),
        search(1, 1, agent="1"),
    )
    deliver(search(2, 2, agent="2"))
    inbox = deliver(*(search(n, n, agent=str(n)) for n in range(3, 9)))
    report = searches.publish_hourly_demand(spark, inbox, store.path, batch_bytes=1)
    assert report["last_batch"] == 2
    expected = [(at(0), "MCU", 8, 8, 1), (at(5 * MINUTES_PER_DAY), "MCU", 1, 1, 1)]
    assert_same_rows(searches.read_hourly_demand(store), expected)

    alert_store = SnapshotStore(spark, f"{tmp_path}/alerts")
    spikes.alert_on_spikes(spark, inbox, alert_store.path, batch_bytes=1)
    spikes.close_open_days(spark, alert_store.path)
    assert_same_rows(spikes.read_alerts(alert_store), [("A", at(0).date(), 8, 0)])


def test_delayed_search_merges_two_open_sessions(spark, deliver, store):
    def process_batch(*rows):
        sessions.track_sessions(spark, deliver(*rows), store.path, slack_minutes=0)
        return [row[2:] for row in to_tuples(sessions.read_sessions(store))]

    assert len(process_batch(search(1, 0), search(2, 60, "b", delay=30))) == 2
    merged = (at(0), at(60), 3, 2)
    assert_same_rows(
        process_batch(search(2, 60, "b", delay=30), search(3, 30, "-", 60)), [merged]
    )
    assert_same_rows(
        process_batch(search(4, MINUTES_PER_DAY)),
        [merged, (at(MINUTES_PER_DAY), at(MINUTES_PER_DAY), 1, 1)],
    )
    assert store.read("closed_sessions").count() == 1
    assert len(process_batch(search(1, 0))) == 2


def test_only_open_sessions_retain_part_keys_in_state(spark, deliver, store):
    closed_session_rows = [search(n, n, f"P{n}") for n in range(50)]
    inbox = deliver(
        *closed_session_rows,
        search(50, MINUTES_PER_DAY),
        search(51, MINUTES_PER_DAY, "b"),
    )
    sessions.track_sessions(spark, inbox, store.path)
    actual = [row[2:] for row in to_tuples(sessions.read_sessions(store))]
    assert_same_rows(
        actual,
        [(at(0), at(49), 50, 50), (at(MINUTES_PER_DAY), at(MINUTES_PER_DAY), 2, 2)],
    )
    assert store.read("pieces").count() == 3


def test_open_and_closed_sessions_handle_nulls_and_duplicates_consistently(
    spark, deliver, store
):
    def process_batch(*rows):
        sessions.track_sessions(spark, deliver(*rows), store.path)
        return [row[1:] for row in to_tuples(sessions.read_sessions(store))]

    dirty_rows = [
        search(n, n, part, agent=None)
        for n, part in enumerate([None, "---", "a-1", "A1"])
    ]
    assert process_batch(search(9, 0, delay=61)) == []
    assert_same_rows(
        process_batch(*dirty_rows, *dirty_rows), [("", at(0), at(3), 4, 1)]
    )
    actual = process_batch(
        dirty_rows[0], search(4, 33, "a1", agent=""), search(5, MINUTES_PER_DAY, None)
    )
    assert_same_rows(
        actual,
        [
            ("", at(0), at(33), 5, 1),
            ("x", at(MINUTES_PER_DAY), at(MINUTES_PER_DAY), 1, 0),
        ],
    )


def test_follow_ups_are_detected_across_batches_in_either_order(
    spark, deliver, store, tmp_path
):
    pairs_path = write_parquet(
        tmp_path / "listed.parquet", EQUIVALENCE_PAIRS, [("a", "b")]
    )
    batches = [
        [
            search(1, 0),
            search(2, 0, "b"),
            search(3, 31, "b"),
            search(4, 90, "b", agent="other"),
        ],
        [search(5, 30, "b", delay=60), search(6, 30.5, delay=60)],
    ]
    for rows in batches:
        follow_ups.detect_follow_ups(
            spark, deliver(*rows), pairs_path, store.path, slack_minutes=0
        )
    assert_same_rows(
        follow_ups.read_follow_ups(store), [(1, 5, "A", "B"), (6, 3, "A", "B")]
    )


@pytest.mark.parametrize("busy_slot", [0, 6, 1000])
def test_follow_ups_are_independent_of_busy_slot_threshold(spark, busy_slot):
    rng = random.Random(6)
    known_pairs = [("A", other) for other in "BCDEFGH"] + [("B", "A"), ("C", "D")]
    rows = [
        (
            rng.choice("vvvwx"),
            n,
            rng.choice("AAABCDE"),
            rng.randint(0, 60),
            rng.random() < 0.5,
        )
        for n in range(120)
    ]
    expected = [
        (a[1], b[1], a[2], b[2])
        for a, b in permutations(rows, 2)
        if a[0] == b[0]
        and (a[2], b[2]) in known_pairs
        and 0 < b[3] - a[3] <= 10
        and (a[4] or b[4])
    ]
    schema = (
        "visitor string, search_id long, part_key string, time long, is_new boolean"
    )
    dfs = spark.createDataFrame(rows, schema), spark.createDataFrame(
        known_pairs, EQUIVALENCE_PAIRS
    )
    assert_same_rows(follow_ups.match_follow_ups(*dfs, 10, busy_slot), expected)


def test_spike_alert_is_written_once_after_day_closes(spark, deliver, store):
    def process_batch(day, visitors):
        rows = [
            search(100 * day + n, day * MINUTES_PER_DAY + n, agent=str(n))
            for n in visitors
        ]
        spikes.alert_on_spikes(spark, deliver(*rows), store.path)
        return spikes.read_alerts(store)

    first_alert = ("A", at(0).date(), 6, 0)
    assert process_batch(0, range(5)).isEmpty()
    assert process_batch(0, range(4, 6)).isEmpty()
    assert_same_rows(process_batch(7, range(7)), [first_alert])
    for _ in range(2):
        spikes.close_open_days(spark, store.path)
    assert_same_rows(
        spikes.read_alerts(store),
        [first_alert, ("A", at(7 * MINUTES_PER_DAY).date(), 7, 6)],
    )


def test_streaming_job_leaves_spark_conf_unchanged(spark, deliver, store):
    original_conf = spark.conf.getAll
    searches.count_unique_users(spark, deliver(search(1, 0)), store.path)
    assert spark.conf.getAll == original_conf


def test_running_job_processes_new_files_on_arrival(spark, deliver, store, tmp_path):
    with ThreadPoolExecutor() as pool:
        inbox = deliver(search(1, 0))
        future = pool.submit(
            searches.count_unique_users, spark, inbox, store.path, every="1 second"
        )
        try:
            wait_for_load(store, "batch-0")
            deliver(search(2, 1), search(3, 1, agent="other"))
            wait_for_load(store, "batch-1")
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert future.result() == {"last_batch": 1}
    export_store(spark, store.path, f"{tmp_path}/out", content="unique-users")
    assert to_tuples(spark.read.parquet(f"{tmp_path}/out")) == [("A", 2)]


def wait_for_load(store: SnapshotStore, load_name: str) -> None:
    deadline = time.monotonic() + 60
    while not store.has_load(load_name):
        assert time.monotonic() < deadline
        time.sleep(0.1)
