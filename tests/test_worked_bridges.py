"""Test two-hop reports on a synthetic graph with three bridge parts against hand-computed results."""

from math import log

import pytest

from partkin.queries import DEFAULT_CATEGORY, discover_queries
from tests.support import assert_same_rows, write_tables

# A and B both link to R and S. C links to R above the weight threshold and is T's only neighbor.
LINKS = [
    ("a", "r", 1),
    ("a", "r", 4),
    ("b", "r", 2),
    ("c", "r", 20_000),
    ("a", "s", 7),
    ("b", "s", None),
    ("c", "t", 1),
]

EXPECTED = {
    "collapse_bridge_edges": [
        ("r", "a", 4, 2),
        ("r", "b", 2, 1),
        ("r", "c", 20_000, 1),
        ("s", "a", 7, 1),
        ("s", "b", None, 1),
        ("t", "c", 1, 1),
    ],
    "bridge_yield": [
        (DEFAULT_CATEGORY, "R", 3, 6, 1, 1 / 6),
        (DEFAULT_CATEGORY, "S", 2, 2, 1, 1 / 2),
    ],
    "two_hop_pair_evidence": [
        ("A", "B", 2, 2, 1 / log(3) + 1 / log(2), True),
        ("A", "C", 1, 4, 1 / log(3), False),
        ("B", "C", 1, 2, 1 / log(3), False),
    ],
    "two_hop_with_manufacturers": [
        ("A", "B", "Y", "Acme", "#####"),
        ("A", "B", "Y", "Bolt", "#####"),
        ("B", "A", "N", "#####", "Acme"),
        ("B", "A", "N", "#####", "Bolt"),
    ],
    "similar_parts_by_bridges": [(DEFAULT_CATEGORY, "A", "B", 1.0)],
}


@pytest.fixture(scope="module")
def example_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("bridges"),
        related_parts=[(*link, DEFAULT_CATEGORY, "Resistors") for link in LINKS],
        equivalence_pairs=[("A", "B")],
        catalog_raw=[
            ("a", "MCU", "", "", manufacturer) for manufacturer in ("Acme", "Bolt")
        ],
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(spark, example_dir, name):
    assert_same_rows(discover_queries()[name](spark, example_dir), EXPECTED[name])
