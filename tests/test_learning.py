"""Tests for model output invariants on any dataset and model quality on held-out sample data."""

import zlib
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from partkin.jobs import models
from partkin.learning import recommendations
from partkin.queries import learning as queries
from partkin.schemas import VISITOR_COLUMNS
from partkin.sources.tables import InputTables
from tests.support import assert_same_rows, run_sql, to_tuples, write_tables

START = datetime(2025, 1, 6, tzinfo=timezone.utc)


def is_held_out(key: str) -> bool:
    return zlib.crc32(key.encode()) % 5 == 0


def compute_auc(pos_scores, neg_scores) -> float:
    ranks = pd.Series([*pos_scores, *neg_scores]).rank()
    return (ranks[: len(pos_scores)].mean() - (len(pos_scores) + 1) / 2) / len(
        neg_scores
    )


def record(number, maker="Acme", kind=None):
    return number, kind, None, None, maker, None, None, None


@pytest.fixture(scope="module")
def planted_dir(tmp_path_factory) -> str:
    """Write synthetic tables with one known pattern per model, plus a few invalid rows.

    There are 60 families of four parts across eight classes. Parts in a family are linked and
    equivalent, and are searched together by visitors who each search only one class.
    """
    families = [
        [f"{'ABCDEFGH'[n % 8] * 2}{n:03}-{suffix}" for suffix in "WXYZ"]
        for n in range(60)
    ]
    positive_pairs = [pair for family in families for pair in combinations(family, 2)]
    negative_pairs = [
        (a[n], b[n]) for a, b in zip(families, families[8:]) for n in range(2)
    ]
    links = [(a, b, None, a[0], b[0]) for a, b in positive_pairs + negative_pairs]
    catalog = [record(part, kind=part[0]) for family in families for part in family]
    searches = [
        (part, str(visitor))
        for visitor in range(32)
        for family in families[visitor % 8 :: 8]
        for part in family
        if part != families[visitor % 8][visitor // 8]
    ]
    timestamps = [START + timedelta(minutes=n) for n in range(len(searches))]
    log = [
        (n, t, t, s[0], s[0][0], None, s[1])
        for n, (t, s) in enumerate(zip(timestamps, searches))
    ]
    late_ts = START + timedelta(days=90)
    log += [
        log[0],
        (-1, START, START, "--", "", None, "0"),
        (-2, late_ts, late_ts, "x", None, "", ""),
    ]
    return write_tables(
        tmp_path_factory.mktemp("planted"),
        related_parts=[*links, links[0], (None,) * 5, ("--", "AA000-W", 1, "A", "A")],
        equivalence_pairs=[*positive_pairs, (None, "AA000-W")],
        catalog_raw=[*catalog, record(None), record('"<b>cc999-w</b>"', None, '""')],
        search_log=log,
    )


def test_equivalent_pairs_score_higher_than_non_equivalent_pairs(spark, planted_dir):
    held_out_pdf = (
        queries.predict_pair_equivalence(spark, planted_dir)
        .filter("held_out")
        .toPandas()
    )
    scores_by_label = held_out_pdf.groupby("is_equivalent").score
    assert scores_by_label.min()[True] > scores_by_label.max()[False]


def test_class_is_predicted_from_part_number_prefix(spark, planted_dir):
    rows = queries.predict_missing_class(spark, planted_dir).collect()
    predicted = {row.part_key: row.predicted_class for row in rows}
    assert "CC999W" in predicted
    assert predicted == {key: key[0] for key in predicted}


def test_unsearched_family_member_is_recommended_first(spark, planted_dir):
    top_ranked_df = queries.recommend_parts(spark, planted_dir).filter("place = 1")
    unsearched_keys = [
        f"{'ABCDEFGH'[n % 8] * 2}{n % 8:03}{'WXYZ'[n // 8]}" for n in range(32)
    ]
    assert_same_rows(
        top_ranked_df, [("", str(n), 1, key) for n, key in enumerate(unsearched_keys)]
    )


def test_embeddings_are_more_similar_within_family_than_across_classes(
    spark, planted_dir
):
    vectors = dict(to_tuples(queries.part_embeddings(spark, planted_dir)))
    similarities = {
        (a, b): np.dot(vectors[a], vectors[b]) for a, b in combinations(vectors, 2)
    }
    within_family = [value for (a, b), value in similarities.items() if a[:5] == b[:5]]
    assert min(within_family) > max(
        value for (a, b), value in similarities.items() if a[0] != b[0]
    )


def test_segmentation_finds_one_segment_per_visitor_class(spark, planted_dir):
    rows = queries.visitor_segments(spark, planted_dir).collect()
    assert len({row.segment for row in rows}) == 8
    assert [row.distance for row in rows] == pytest.approx([0] * 32, abs=1e-6)


def test_segmentation_handles_high_cardinality_categories(spark, tmp_path):
    """Four segments are dominated by the top four categories, and four by those 256 ranks lower."""
    dominant_categories = [
        [f"{rank:03}"] * 3000 for rank in (0, 1, 2, 3, 256, 257, 258, 259)
    ]
    other_categories = [f"{rank:03}" for rank in range(300) if rank % 256 > 3]
    searches = [
        (category, f"{segment}-{replica}")
        for segment in range(8)
        for replica in range(2)
        for category in dominant_categories[segment] + other_categories[segment::8]
    ]
    log = [
        (n, START, START, "p", category, "", agent)
        for n, (category, agent) in enumerate(searches)
    ]
    rows = queries.visitor_segments(
        spark, write_tables(tmp_path, search_log=log)
    ).collect()
    assert len({row.segment for row in rows}) == 8
    assert [row.distance for row in rows] == pytest.approx([0] * 16, abs=1e-6)


def test_recommends_parts_up_to_ten_searches_apart_in_session(spark, tmp_path):
    searches = [(minute, f"S{minute:02}", "thorough") for minute in range(11)] + [
        (0, "S00", "new")
    ]
    searches += [(0, f"A{n % 10}", f"casual {n}") for n in range(30)] + [
        (90_000, "late", "late")
    ]
    events = [
        (START + timedelta(minutes=minute), part, agent)
        for minute, part, agent in searches
    ]
    log = [
        (n, ts, ts, part, "", "", agent) for n, (ts, part, agent) in enumerate(events)
    ]
    recommended_df = queries.recommend_parts(
        spark, write_tables(tmp_path, search_log=log)
    )
    actual = {
        row.part_key for row in recommended_df.filter("ct_user_agent = 'new'").collect()
    }
    assert actual == {f"S{minute:02}" for minute in range(1, 11)}


def test_every_related_pair_is_scored(spark, awkward_dir):
    pairs_sql = """
        SELECT DISTINCT least(key1, key2), greatest(key1, key2), e.key1 IS NOT NULL
        FROM keyed_links LEFT JOIN equivalents e USING (key1, key2)
        WHERE key1 <> key2 AND category1 <> '' AND category1 = category2
    """
    expected = [
        (*row, is_held_out(f"{row[0]} {row[1]}"))
        for row in run_sql(awkward_dir, pairs_sql)
    ]
    scored_df = queries.predict_pair_equivalence(spark, awkward_dir)
    assert_same_rows(scored_df.drop("score"), expected)
    assert all(0 <= row.score <= 1 for row in scored_df.collect())


def test_equivalence_model_meets_held_out_auc_and_can_be_reloaded(
    spark, sample_dir, tmp_path
):
    table_names = ("equivalence_pairs", "related_parts", "catalog_raw")
    labels_path, *input_paths = map(InputTables(spark, sample_dir).path, table_names)
    report = models.train_equivalence_model(
        spark, labels_path, *input_paths, f"{tmp_path}/trained"
    )
    scores_df = spark.read.parquet(f"{tmp_path}/trained/scores")
    held_out_pdf = scores_df.filter("held_out").toPandas()
    scores_by_label = held_out_pdf.groupby("is_equivalent").score
    auc = compute_auc(scores_by_label.get_group(True), scores_by_label.get_group(False))
    assert auc > 0.85
    assert report["area_under_roc"] == pytest.approx(auc, abs=0.01)

    models.score_pairs(
        spark, f"{tmp_path}/trained/model", *input_paths, f"{tmp_path}/again"
    )
    rescored_df = spark.read.parquet(f"{tmp_path}/again")
    assert_same_rows(rescored_df, scores_df.select(*rescored_df.columns))


def test_classes_are_predicted_for_unlabeled_and_held_out_keys(spark, data_dir):
    known_classes_sql = """
        SELECT part_key, first(level1 ORDER BY n DESC, level1)
        FROM (SELECT part_key, level1, count(level1) AS n FROM keyed_catalog GROUP BY ALL)
        GROUP BY part_key
    """
    known_classes = run_sql(data_dir, known_classes_sql)
    expected = [
        (key, label)
        for key, label in known_classes
        if label is None or is_held_out(key)
    ]
    training_labels = {label for _, label in set(known_classes) - set(expected)}
    rows = to_tuples(queries.predict_missing_class(spark, data_dir))
    assert_same_rows([row[:2] for row in rows], expected)
    assert all(
        label in training_labels and 0 <= confidence <= 1
        for _, _, label, confidence in rows
    )


def test_class_prediction_meets_held_out_accuracy(spark, sample_dir, tmp_path):
    catalog_path = InputTables(spark, sample_dir).path("catalog_raw")
    report = models.predict_missing_classes(spark, catalog_path, f"{tmp_path}/out")
    result_pdf = spark.read.parquet(f"{tmp_path}/out").dropna().toPandas()
    assert (
        report["held_out_accuracy"]
        == (result_pdf.known_class == result_pdf.predicted_class).mean()
        > 0.9
    )


def test_predicted_class_is_null_without_training_data(spark, tmp_path):
    input_dir = write_tables(
        tmp_path, catalog_raw=[record("a-1"), record("A1", "Bolt")]
    )
    assert to_tuples(queries.predict_missing_class(spark, input_dir)) == [
        ("A1", None, None, None)
    ]


def load_search_histories(data_dir):
    searches_sql = """
        SELECT ct_remote_address, ct_user_agent, part_key,
               search_ts::DATE <= max(search_ts::DATE) OVER () - 60
        FROM keyed_searches
    """
    train_history = defaultdict(set)
    test_history = defaultdict(set)
    for address, agent, key, is_train in run_sql(data_dir, searches_sql):
        (train_history if is_train else test_history)[address, agent].add(key)
    return train_history, test_history


def test_recommends_up_to_ten_unseen_parts_per_visitor(spark, data_dir):
    train_history, _ = load_search_histories(data_dir)
    candidates = set().union(*train_history.values())
    ranks_by_visitor = defaultdict(dict)
    for address, agent, rank, key in to_tuples(
        queries.recommend_parts(spark, data_dir)
    ):
        ranks_by_visitor[address, agent][key] = rank
    for visitor, searched in train_history.items():
        ranks = ranks_by_visitor.pop(visitor, {})
        assert ranks.keys() <= candidates - searched
        assert sorted(ranks.values()) == list(
            range(1, min(10, len(candidates - searched)) + 1)
        )
    assert not ranks_by_visitor


def test_recommendations_are_ranked_by_total_rule_confidence(spark, monkeypatch):
    """The top part overall ranks last for each of its three antecedents. Other rules often tie."""
    rules = [(key, f"{key}{n:02}", 1000 - n) for key in "ABC" for n in range(60)]
    rules += [(key, "shared", 900) for key in "ABC"]
    rng = np.random.default_rng(0)
    keys = [f"K{n:03}" for n in range(120)]
    rules += [(a, b, int(rng.zipf(1.8)) % 500) for a in keys for b in keys if a != b]
    histories = {
        f"v{n}": rng.choice(keys, n % 6 + 1, replace=False).tolist() for n in range(30)
    }
    histories["broad"] = list("ABC")
    rules_df = spark.createDataFrame(
        rules, "part_key string, next string, confidence long"
    )
    monkeypatch.setattr(recommendations, "association_rules", lambda *_: rules_df)
    searches = [
        (visitor, "", visitor, key)
        for visitor, searched in histories.items()
        for key in searched
    ]
    history_df = spark.createDataFrame(
        searches, ["visitor", *VISITOR_COLUMNS, "part_key"]
    )
    popular_df = spark.createDataFrame([], "visitor string, part_key string, place int")

    expected = []
    for visitor, searched in histories.items():
        scores = Counter()
        for antecedent, consequent, confidence in rules:
            if antecedent in searched and consequent not in searched:
                scores[consequent] += confidence
        top_parts = sorted((-total, key) for key, total in scores.items())[:10]
        expected += [
            ("", visitor, rank, key) for rank, (_, key) in enumerate(top_parts, 1)
        ]
    assert ("", "broad", 1, "shared") in expected
    assert_same_rows(recommendations.recommend(history_df, popular_df, 10), expected)


def test_returns_fewer_recommendations_when_candidates_are_exhausted(spark, tmp_path):
    searches = [(0, "a", "all"), (0, "b", "all"), (0, "a", "one"), (60, "new", "late")]
    events = [
        (START + timedelta(days=day), part, agent) for day, part, agent in searches
    ]
    log = [
        (n, ts, ts, part, "", "", agent) for n, (ts, part, agent) in enumerate(events)
    ]
    recommended_df = queries.recommend_parts(
        spark, write_tables(tmp_path, search_log=log)
    )
    assert to_tuples(recommended_df) == [("", "one", 1, "B")]


def test_recommendations_outperform_popularity_baseline(spark, sample_dir, tmp_path):
    log_path = InputTables(spark, sample_dir).path("search_log")
    report = models.recommend_parts(spark, log_path, f"{tmp_path}/out")
    train_history, test_history = load_search_histories(sample_dir)
    visitor_counts = Counter(key for keys in train_history.values() for key in keys)
    ranking = sorted(visitor_counts, key=lambda key: (-visitor_counts[key], key))
    baseline_hits = sum(
        len(
            test_history[visitor].intersection(
                [key for key in ranking if key not in searched][:10]
            )
        )
        for visitor, searched in train_history.items()
    )
    hits = sum(
        row[3] in test_history[row[:2]]
        for row in to_tuples(spark.read.parquet(f"{tmp_path}/out"))
    )
    assert report == {"hits": hits, "most_popular_hits": baseline_hits}
    assert hits > 2 * baseline_hits


def test_every_linked_part_has_unit_norm_embedding(spark, awkward_dir):
    vectors = dict(to_tuples(queries.part_embeddings(spark, awkward_dir)))
    assert vectors.keys() == {
        key for key, _ in run_sql(awkward_dir, "SELECT * FROM neighbours")
    }
    matrix = np.array(list(vectors.values()))
    assert matrix.shape[1] == 32
    assert np.linalg.norm(matrix, axis=1) == pytest.approx(1)


def test_embeddings_are_more_similar_for_linked_than_unlinked_parts(spark, sample_dir):
    vectors = dict(to_tuples(queries.part_embeddings(spark, sample_dir)))
    linked = set(run_sql(sample_dir, "SELECT * FROM neighbours"))
    sampled_pairs = np.random.default_rng(1).choice(sorted(vectors), (5000, 2))
    unlinked = {(a, b) for a, b in sampled_pairs if a != b} - linked
    pos_scores, neg_scores = (
        [np.dot(vectors[a], vectors[b]) for a, b in pairs]
        for pairs in (linked, unlinked)
    )
    assert compute_auc(pos_scores, neg_scores) > 0.95


def compute_segment_distances(spark, data_dir):
    """Return the segment assignments, visitor profiles, and distances to every centroid."""
    counts_sql = """
        SELECT ct_remote_address, ct_user_agent, category, count(*) FROM searches
        WHERE category <> '' GROUP BY ALL
    """
    counts = pd.DataFrame(run_sql(data_dir, counts_sql)).pivot(
        index=[0, 1], columns=2, values=3
    )
    counts = counts[counts.sum(axis=1) >= 10].fillna(0)
    result = queries.visitor_segments(spark, data_dir).toPandas()
    assert len(result) == len(counts)
    result = result.set_index(["ct_remote_address", "ct_user_agent"]).loc[counts.index]
    assert list(result.searches) == list(counts.sum(axis=1))
    profiles = counts.div(counts.sum(axis=1), axis=0)
    centroids = profiles.groupby(result.segment.to_numpy()).mean()
    distances = {
        n: np.linalg.norm(profiles - centroid, axis=1)
        for n, centroid in centroids.iterrows()
    }
    return result, profiles, pd.DataFrame(distances)


def test_distance_is_measured_to_assigned_segment_centroid(spark, awkward_dir):
    result, _, distances = compute_segment_distances(spark, awkward_dir)
    assert set(result.segment) <= set(range(8))
    expected = [
        distances.at[row, segment] for row, segment in enumerate(result.segment)
    ]
    assert list(result.distance) == pytest.approx(expected, abs=1e-6)


def test_segments_converge_with_low_within_cluster_variance(spark, sample_dir):
    result, profiles, distances = compute_segment_distances(spark, sample_dir)
    assert (result.distance.to_numpy() <= distances.min(axis=1) + 1e-6).mean() >= 0.95
    assert (result.distance**2).sum() <= 0.7 * (
        (profiles - profiles.mean()) ** 2
    ).sum().sum()


def test_forecast_outperforms_seasonal_naive_baseline(spark, sample_dir):
    daily_sql = "SELECT category, search_ts::DATE, count(*) FROM searches GROUP BY ALL"
    counts = Counter(
        {(category, day): n for category, day, n in run_sql(sample_dir, daily_sql)}
    )
    holdout_start = max(day for _, day in counts) - timedelta(days=27)
    categories = {category for category, day in counts if day < holdout_start}
    days = [holdout_start + timedelta(days=n) for n in range(28)]
    rows = to_tuples(queries.forecast_category_demand(spark, sample_dir))
    actuals = [
        (category, day, counts[category, day])
        for category in categories
        for day in days
    ]
    assert_same_rows([row[:3] for row in rows], actuals)
    squared_error = baseline_squared_error = 0
    for category, day, actual, forecast in rows:
        squared_error += (actual - forecast) ** 2
        baseline_day = holdout_start + timedelta(
            days=(day - holdout_start).days % 7 - 7
        )
        baseline_squared_error += (actual - counts[category, baseline_day]) ** 2
    assert squared_error < 0.8 * baseline_squared_error


def test_forecast_captures_weekly_seasonality_without_holdout_leakage(spark, tmp_path):
    def run_forecast(name, held_out_days):
        days = [day for day in range(56) if day % 7 < 5] * 4 + held_out_days
        timestamps = [START + timedelta(days=day) for day in days]
        log = [(n, ts, ts, "a", None, "", "") for n, ts in enumerate(timestamps)]
        input_dir = write_tables(tmp_path / name, search_log=log)
        forecast_df = queries.forecast_category_demand(spark, input_dir)
        return [row.forecast for row in forecast_df.orderBy("search_day").collect()]

    expected = pytest.approx([4, 4, 4, 4, 4, 0, 0] * 4)
    assert run_forecast("quiet", [83]) == expected
    assert run_forecast("busy", [60] * 50 + [83]) == expected


def test_learns_manufacturer_numbering_scheme_and_parses_undelimited_numbers(
    spark, tmp_path
):
    acme = [
        "AB10-X1",
        "AB10-X1/T",
        "AB10-Y2/T",
        "AB20-X1/T",
        '"<b>ab30z9</b>"',
        "AB40-X1.5",
    ]
    bolt = [
        f"ZZ{family}{variant}" for family in (1000, 2000, 3000) for variant in "ABC"
    ]
    catalog = [
        *map(record, acme),
        *[record(n, "Bolt") for n in bolt],
        record(None),
        record("--"),
    ]
    same_family_pairs = [(a, b) for a in bolt for b in bolt if a < b and a[:6] == b[:6]]
    input_dir = write_tables(
        tmp_path, catalog_raw=catalog * 2, equivalence_pairs=same_family_pairs
    )
    parsed = {
        row[1]: row[2:]
        for row in to_tuples(queries.infer_part_families(spark, input_dir))
    }
    assert len(parsed) == len(acme) + len(bolt)
    assert parsed["AB10X1/T"] == ("AB10", "X1", "/T", "AB10X1", 2, 3)
    assert parsed["AB30Z9"] == ("AB30", "Z9", "", "AB30Z9", 1, 1)
    assert parsed["AB40X15"][:3] == ("AB40", "X15", "")
    assert parsed["ZZ2000B"] == ("ZZ2000", "B", "", "ZZ2000B", 1, 3)


def test_inferred_family_matches_prefix_before_hyphen(spark, sample_dir):
    prefixes_sql = """
        SELECT replace(mfrpartnumber, '-', ''), split_part(mfrpartnumber, '-', 1) FROM catalog_raw
        WHERE regexp_full_match(mfrpartnumber, '[A-Z0-9]+-[!-,.-Z]+')
    """
    family_by_part = {
        row[1]: row[2]
        for row in to_tuples(queries.infer_part_families(spark, sample_dir))
    }
    matches = [
        family_by_part.get(part) == prefix
        for part, prefix in run_sql(sample_dir, prefixes_sql)
    ]
    assert np.mean(matches) > 0.98
