"""Tests for building related-part links from synthetic search logs."""

from datetime import datetime, timezone

from partkin.operators import activity
from partkin.plans import cosearch
from partkin.queries import audience
from partkin.schemas import SEARCH_LOG
from tests.support import (
    assert_same_rows,
    get_expected_rows,
    settings,
    to_tuples,
    work_done,
)


def test_links_are_shuffled_once(spark):
    ts = datetime(2025, 1, 1, tzinfo=timezone.utc)
    log = [(n, ts, ts, f"P{n}", "A", "", f"agent {n // 50}") for n in range(500)]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}), work_done(
        spark
    ) as metrics:
        links = to_tuples(
            cosearch.build_related_parts(spark.createDataFrame(log, SEARCH_LOG))
        )
    assert len(links) == 500 * 49
    assert {link[2:] for link in links} == {(1, "A", "A")}
    assert 0 < metrics["shuffled"] < 1.5 * len(links)


def test_links_are_independent_of_visitor_skew_threshold(spark, data_dir, monkeypatch):
    monkeypatch.setattr(activity, "QUIET_PAIRS", 40)
    monkeypatch.setattr("partkin.operators.pairs.TILE_SIDE", 4)
    actual_df = audience.build_related_parts(spark, data_dir)
    assert_same_rows(actual_df, get_expected_rows(data_dir, "build_related_parts"))
