"""Tests for taxonomy matching between related parts, using synthetic catalogs."""

from partkin.plans import evaluation
from partkin.queries.direct import equivalence_rate_by_taxonomy_match
from tests.support import assert_same_rows, settings, to_tuples, work_done, write_tables


def record(part_number, *taxonomy_path):
    return part_number, *taxonomy_path, None, None, None, None


def test_pairs_are_not_shuffled_once_per_taxonomy_node(spark, tmp_path):
    parts = [f"P{n}" for n in range(100)]
    links = [(a, b, 1, "", "") for a in parts for b in parts if a != b]
    catalog = [record(part, root, "B", "C") for part in parts for root in "XY"]
    input_dir = write_tables(tmp_path, related_parts=links, catalog_raw=catalog)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}), work_done(
        spark
    ) as metrics:
        rows = to_tuples(equivalence_rate_by_taxonomy_match(spark, input_dir))
    assert rows == [(3, len(links), 0, 0.0)]
    assert 0 < metrics["shuffled"] < 4 * len(links)


def test_all_taxonomy_paths_are_matched_when_key_exceeds_inline_limit(spark, tmp_path):
    roots = [f"K{n}" for n in range(2 * evaluation.MAX_INLINE_NODES)]
    catalog = [
        record(part, root, "B", "C") for root in roots for part in ("WIDE", root)
    ]
    catalog += [
        record("BROAD", root, "B" if root == "K9" else "other", "D") for root in roots
    ]
    catalog += [record("BLANK", None, "B", "C")]
    pairs = [("WIDE", other) for other in [*roots, "BROAD", "BLANK", "ABSENT"]] + [
        ("K9", "WIDE")
    ]
    input_dir = write_tables(
        tmp_path,
        related_parts=[(*pair, 1, "", "") for pair in pairs],
        equivalence_pairs=[("K9", "WIDE"), ("K9", "wide"), ("K1", "K2")],
        catalog_raw=catalog,
    )
    full_matches = len(roots) + 1
    expected = [
        (3, full_matches, 1, 1 / full_matches),
        (2, 1, 0, 0.0),
        (0, 1, 0, 0.0),
        (-1, 1, 0, 0.0),
    ]
    assert_same_rows(equivalence_rate_by_taxonomy_match(spark, input_dir), expected)
