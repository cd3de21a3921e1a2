"""Check that recommendations are exact regardless of partitioning, using synthetic data."""

import random
from collections import Counter
from datetime import datetime, timedelta, timezone
from itertools import combinations

from partkin.learning import contenders, recommendations
from partkin.operators import activity
from partkin.schemas import VISITOR_COLUMNS
from tests.support import assert_same_rows, settings, work_done

KEYS = [f"K{n:03}" for n in range(200)]


def assert_top_k_by_summed_score(spark, monkeypatch, rules_by_key, keys_by_visitor):
    rules = [
        (key, *rule)
        for key, key_rules in rules_by_key.items()
        for rule in key_rules.items()
    ]
    rules_df = spark.createDataFrame(
        rules, "part_key string, next string, confidence long"
    )
    monkeypatch.setattr(recommendations, "association_rules", lambda *_: rules_df)
    visits = [
        (visitor, "", visitor, key)
        for visitor, keys in keys_by_visitor.items()
        for key in keys
    ]
    history = spark.createDataFrame(visits, ["visitor", *VISITOR_COLUMNS, "part_key"])
    popular = spark.createDataFrame([], "visitor string, part_key string, place int")
    expected = []
    for visitor, keys in keys_by_visitor.items():
        scores = Counter()
        for key in keys:
            scores.update(rules_by_key.get(key, {}))
        top_k = sorted(
            (-score, key) for key, score in scores.items() if key not in keys
        )[:10]
        expected += [("", visitor, rank, key) for rank, (_, key) in enumerate(top_k, 1)]
    assert_same_rows(recommendations.recommend(history, popular, 10), expected)


def test_recommend_avoids_shuffling_one_row_per_visitor_and_rule(spark, monkeypatch):
    rng = random.Random(1)
    rules_by_key = {
        key: {dst: rng.randrange(10**6) for dst in rng.sample(KEYS, 60)} for key in KEYS
    }
    keys_by_visitor = {f"v{n}": rng.sample(KEYS, 8) for n in range(500)}
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}), work_done(
        spark
    ) as metrics:
        assert_top_k_by_summed_score(spark, monkeypatch, rules_by_key, keys_by_visitor)
    assert 0 < metrics["shuffled"] < 500 * 8 * 60 / 2


def test_small_page_and_batch_sizes_preserve_ties_and_zero_scores(spark, monkeypatch):
    monkeypatch.setattr(contenders, "RULES_PER_PAGE", 16)
    monkeypatch.setattr(contenders, "PAGES_PER_BATCH", 12)
    rng = random.Random(2)
    rules_by_key = {
        key: {dst: int(rng.paretovariate(0.7)) - 1 for dst in rng.sample(KEYS, size)}
        for key, size in zip(KEYS, [3, 16, 17, 70, 190] * 36)
    }
    keys_by_visitor = {f"v{n}": rng.sample(KEYS, n % 4 + 1) for n in range(80)}
    keys_by_visitor |= {
        "robot": rng.sample(KEYS, 60),
        "no rules": KEYS[-2:],
        "everything": KEYS,
    }
    assert_top_k_by_summed_score(spark, monkeypatch, rules_by_key, keys_by_visitor)


def test_association_rules_are_exact_for_low_and_high_activity_visitors(
    spark, monkeypatch
):
    monkeypatch.setattr(activity, "QUIET_PAIRS", 12)
    rng = random.Random(3)
    start = datetime(2025, 1, 1, tzinfo=timezone.utc)
    rows, pair_counts = [], Counter()
    for visitor in range(40):
        events = sorted(
            (10 * rng.randrange(15), key) for key in rng.sample(KEYS[:15], visitor % 10)
        )
        rows += [
            (visitor, key, start + timedelta(minutes=minute)) for minute, key in events
        ]
        for (i, (time, key)), (j, (later_time, later_key)) in combinations(
            enumerate(events), 2
        ):
            if later_time - time <= 30 or j == i + 1:
                pair_counts.update([(key, later_key), (later_key, key)])
    user_counts = Counter(key for _, key, _ in rows)
    prior = recommendations.PRIOR_VISITORS
    expected = [
        (a, b, int(1e6 * (n / (user_counts[a] + prior))))
        for (a, b), n in pair_counts.items()
    ]
    history = spark.createDataFrame(
        rows, "visitor int, part_key string, first_searched timestamp"
    )
    assert_same_rows(recommendations.association_rules(history, 30), expected)
