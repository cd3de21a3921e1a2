"""Tests for relation levels on synthetic graphs and the number of graph scans they require."""

from partkin.queries.graph import relation_level_of_equivalents
from tests.support import assert_same_rows, settings, to_tuples, work_done, write_tables


def get_relation_levels(spark, directory, pairs, links):
    related_rows = [(*link, 1, "C", "C") for link in links]
    input_dir = write_tables(
        directory, equivalence_pairs=pairs, related_parts=related_rows
    )
    return to_tuples(relation_level_of_equivalents(spark, input_dir))


def test_graph_scans_are_reused_across_levels(spark, tmp_path):
    chain = [(f"P{n}", f"P{n + 1}") for n in range(2_000)]
    pairs = [("P0", f"P{n}") for n in range(1, 5)]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}), work_done(
        spark
    ) as metrics:
        actual = get_relation_levels(spark, tmp_path, pairs, chain)
    assert_same_rows(
        actual, [*[("P0", f"P{n}", n, 1) for n in (1, 2, 3)], ("P0", "P4", None, 0)]
    )
    assert 0 < metrics["read"] < 7 * len(chain)


def test_path_counts_ignore_nulls_duplicates_and_self_loops(spark, tmp_path):
    links = [*map(tuple, ["AB", "ba", "AB", "AC", "BD", "CD", "DE", "BB"])]
    links += [("A", None), (None, "E"), ("A", "---"), ("", "E")]
    pairs = [
        *map(tuple, ["AB", "AB", "da", "AE", "EA", "AZ", "AA"]),
        (None, "A"),
        ("-", "E"),
    ]
    expected = [
        ("A", "B", 1, 1),
        ("A", "D", 2, 2),
        ("A", "E", 3, 2),
        ("A", "Z", None, 0),
    ]
    assert_same_rows(get_relation_levels(spark, tmp_path, pairs, links), expected)


def test_handles_empty_links_or_pairs(spark, tmp_path):
    assert get_relation_levels(spark, tmp_path / "no-links", [("A", "B")], []) == [
        ("A", "B", None, 0)
    ]
    assert get_relation_levels(spark, tmp_path / "no-pairs", [], [("A", "B")]) == []
