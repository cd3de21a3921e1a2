"""Test reports on a small synthetic dataset against results computed by hand, independently of SQL."""

from datetime import date, datetime, timezone

import pytest

from partkin.queries import DEFAULT_CATEGORY, discover_queries
from tests.support import assert_same_rows, write_tables

NOON = datetime(2025, 1, 1, 12, tzinfo=timezone.utc)
WEEK_1 = date(2026, 1, 5)
WEEK_2 = date(2026, 1, 12)

# A, B and C form a triangle. C links to D, and D to E; A and B also link to the bridge part R.
LINKS = [
    ("a", "b", 50, DEFAULT_CATEGORY, DEFAULT_CATEGORY),
    ("b", "c", 20_000, DEFAULT_CATEGORY, DEFAULT_CATEGORY),
    ("c", "a", 50, DEFAULT_CATEGORY, DEFAULT_CATEGORY),
    ("c", "d", 5, DEFAULT_CATEGORY, DEFAULT_CATEGORY),
    ("d", "e", None, "Diodes", "Diodes"),
    ("a", "r", 1, DEFAULT_CATEGORY, "Resistors"),
    ("b", "r", 2, DEFAULT_CATEGORY, "Resistors"),
]
EQUIVALENCES = [("A", "B"), ("A", "D"), ("a", "e"), ("B", "Z")]
CATALOG = [
    ("a", "MCU", "8-bit", "OTP", "Acme", None, None, "retired"),
    ("<b>A</b>", "MCU", "8-bit", "", '"Acme"', None, None, "last orders"),
    ("b", "MCU", "8-bit", "OTP", "Acme", None, None, "active"),
    ("c", "MCU", "8-bit", "OTP", "Acme", None, None, "retired"),
    ("c", "MCU", "8-bit", "OTP", "Bolt", None, None, "retired"),
    ("d", "Diode", "Zener", "Small", "Bolt", None, None, "new"),
]
VISITS = [
    ("a", "one"),
    ("a-", "one"),
    ("a", "two"),
    ("b", "one"),
    ("d", "one"),
    ("d", "three"),
]
LINES = [
    (1, WEEK_1, "a\tb\t1\tx\ty"),
    (2, WEEK_1, "n\tm\t1\tx\ty"),
    (3, WEEK_1, "too\tshort"),
    (4, WEEK_2, "n\tm\t2\tx\ty"),
    (5, WEEK_2, "p\tq\tn/a\tx\ty"),
]

EXPECTED = {
    "link_delivery_report": [(WEEK_1, 3, 1, 0, 1, 1), (WEEK_2, 2, 0, 1, 0, 1)],
    "cross_class_equivalences": [("A", "D", "MCU", "Diode")],
    "obsolete_part_replacements": [("A", 2, 2, "D"), ("C", 0, 0, None)],
    "manufacturer_exit_impact": [("Acme", 3, 1, 1), ("Bolt", 2, 0, 0)],
    "single_source_parts": [("B", "Acme", 2, 1)],
    "run_metrics": [
        ("valid_categories", 4),
        ("direct_matches", 1),
        ("groups_processed", 1),
        ("over_weight_1", 1),
        ("over_weight_2", 0),
        ("two_hop_matches", 1),
    ],
    "part_triangles": [
        ("A", 3, 2, 2 / 3),
        ("B", 3, 2, 2 / 3),
        ("C", 3, 1, 1 / 3),
        ("D", 2, 0, 0.0),
        ("E", 1, 0, None),
        ("R", 2, 1, 1.0),
    ],
    "relation_level_of_equivalents": [
        ("A", "B", 1, 1),
        ("A", "D", 2, 1),
        ("A", "E", 3, 1),
        ("B", "Z", None, 0),
    ],
    "direct_versus_two_hop": [
        (True, True, True, 1),
        (True, False, False, 3),
        (False, True, False, 1),
        (False, False, True, 1),
    ],
    "catalog_master_record": [
        ("A", "MCU", "8-bit", "OTP", ["Acme"], 2, 2),
        ("B", "MCU", "8-bit", "OTP", ["Acme"], 1, 1),
        ("C", "MCU", "8-bit", "OTP", ["Acme", "Bolt"], 2, 1),
        ("D", "Diode", "Zener", "Small", ["Bolt"], 1, 1),
    ],
    "catalog_taxonomy_rollup": [
        (0, "", "", "", 6, 4, 2),
        (1, "MCU", "", "", 5, 3, 2),
        (2, "MCU", "8-bit", "", 5, 3, 2),
        (3, "MCU", "8-bit", "OTP", 4, 3, 2),
        (3, "MCU", "8-bit", "#####", 1, 1, 1),
        (1, "Diode", "", "", 1, 1, 1),
        (2, "Diode", "Zener", "", 1, 1, 1),
        (3, "Diode", "Zener", "Small", 1, 1, 1),
    ],
    "distinct_manufacturers": [
        ("A", "Acme", 2),
        ("B", "Acme", 1),
        ("C", "Acme", 1),
        ("C", "Bolt", 1),
        ("D", "Bolt", 1),
    ],
    "category_conflicts": [
        ("A", ["MCU", DEFAULT_CATEGORY], DEFAULT_CATEGORY, 5, 2),
        ("B", ["MCU", DEFAULT_CATEGORY], DEFAULT_CATEGORY, 4, 1),
        ("C", ["MCU", DEFAULT_CATEGORY], DEFAULT_CATEGORY, 5, 2),
        ("D", ["Diode", "Diodes", DEFAULT_CATEGORY], "Diode", 3, 2),
    ],
    "part_spelling_variants": [
        ("A", 6, 2, "a"),
        ("B", 4, 1, "b"),
        ("C", 3, 1, "c"),
        ("D", 4, 1, "d"),
        ("E", 1, 1, "e"),
        ("R", 2, 1, "r"),
    ],
    "unique_users_all_categories": [("a", 2), ("a-", 1), ("b", 1), ("d", 2)],
    "top_parts_per_category": [
        ("", 1, "A", 2, 2 / 3),
        ("", 2, "D", 2, 2 / 3),
        ("", 3, "B", 1, 1 / 3),
    ],
    "manufacturer_audience_share": [
        ("", "Acme", 2, 2, 2 / 3),
        ("", "Bolt", 2, 1, 2 / 3),
    ],
    "shared_audience_of_equivalents": [
        ("A", "B", 2, 1, 1, 1 / 2),
        ("A", "D", 2, 2, 1, 1 / 3),
        ("A", "E", 2, 0, 0, 0.0),
        ("B", "Z", 1, 0, 0, 0.0),
    ],
    "equivalence_rate_by_category_pair": [
        (DEFAULT_CATEGORY, DEFAULT_CATEGORY, 4, 4, 1, 1 / 4),
        (DEFAULT_CATEGORY, "Resistors", 2, 2, 0, 0.0),
        ("Diodes", "Diodes", 1, 1, 0, 0.0),
    ],
    "equivalence_rate_by_taxonomy_match": [
        (3, 3, 1, 1 / 3),
        (0, 1, 0, 0.0),
        (-1, 3, 0, 0.0),
    ],
    "weight_threshold_curve": [
        (5, 1, 0, 0.0, 0.0),
        (50, 3, 1, 1 / 3, 1.0),
        (20_000, 4, 1, 1 / 4, 1.0),
    ],
    "equivalence_pair_audit": [
        ("A", "B", 1, 1, False, "pair"),
        ("A", "D", 1, 1, False, "pair"),
        ("A", "E", 1, 0, False, "pair"),
        ("B", "Z", 1, 1, False, "pair"),
    ],
    "manufacturer_substitution_matrix": [
        ("Acme", "Acme", 2, 1, 100),
        ("Acme", "Bolt", 1, 0, 5),
        ("Bolt", "Acme", 1, 0, 50),
        ("Bolt", "Bolt", 1, 0, 5),
    ],
    "ranked_known_alternatives": [
        ("A", 1, "D", 2, ["Bolt"]),
        ("A", 2, "B", 1, ["Acme"]),
        ("A", 3, "E", 0, []),
        ("B", 1, "Z", 0, []),
    ],
    "top_substitute_candidates": [
        ("B", 1, "C", 20_000),
        ("C", 1, "A", 50),
        ("C", 2, "D", 5),
    ],
}


@pytest.fixture(scope="module")
def example_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("example"),
        related_parts=LINKS,
        related_lines=LINES,
        equivalence_pairs=EQUIVALENCES,
        equivalence_groups=[(1, "g1 tag\aa"), (2, "g2")],
        catalog_raw=CATALOG,
        search_log=[
            (n, NOON, NOON, part, "", "", user_agent)
            for n, (part, user_agent) in enumerate(VISITS)
        ],
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(spark, example_dir, name):
    assert_same_rows(discover_queries()[name](spark, example_dir), EXPECTED[name])


def test_second_threshold_counts_dropped_pair_once_per_part1_manufacturer(
    spark, example_dir
):
    metrics_df = discover_queries()["run_metrics"](
        spark, example_dir, max_weight=100, second_max_weight=10
    )
    assert dict(metrics_df.collect())["over_weight_2"] == 3


def test_empty_catalog_rollup_returns_grand_total_row(spark, tmp_path):
    rollup_df = discover_queries()["catalog_taxonomy_rollup"](
        spark, write_tables(tmp_path)
    )
    assert [dtype for _, dtype in rollup_df.dtypes] == [
        "int",
        *["string"] * 3,
        *["bigint"] * 3,
    ]
    assert_same_rows(rollup_df, [(0, "", "", "", 0, 0, 0)])
