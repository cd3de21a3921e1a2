"""Test report boundary conditions on synthetic data against hand-computed results."""

from datetime import date, datetime, timezone
from math import sqrt

import pytest

from partkin.queries import DEFAULT_CATEGORY, discover_queries
from tests.support import assert_same_rows, write_tables


def at(month: int, day: int, hour: int = 12, minute: int = 0) -> datetime:
    return datetime(2025, month, day, hour, minute, tzinfo=timezone.utc)


# The first search event is duplicated. The next two follow gaps of 30 and 31 minutes, and the later
# ones fall just inside or outside the 7-day and 30-day windows. March has no searches.
SEARCHES = [
    (1, at(1, 1), "ab1", "one"),
    (1, at(1, 1), "ab1", "one"),
    (2, at(1, 1, 12, 30), "ab2", "one"),
    (3, at(1, 1, 13, 1), "ab", "one"),
    (4, at(1, 7), "AB-1", "two"),
    (5, at(1, 8), "ab3", "WebBot"),
    (6, at(2, 6), "ab1", "one"),
    (7, at(4, 1), "ab1", "three"),
]
LINKS = [("ab1", "ab2", 6), ("ab2", "ab1", 3), ("ab1", "x", 2)]
EQUIVALENCES = [("AB1", "AB2"), ("X", "AB2")]
GROUPS = [(1, "g t\aab1\at\aab-2"), (2, "g t\ay\at\az"), (3, "h t\aab1\at"), (4, "")]
MANUFACTURERS = [
    ("ab1", "Acme Inc"),
    ("ab-1", "Acme Inc"),
    ("ab.1", "ACME"),
    ("ab/2", "Acmé"),
]

EXPECTED = {
    "build_related_parts": [("AB1", "AB2", 1, DEFAULT_CATEGORY, DEFAULT_CATEGORY)],
    "monthly_part_trends": [
        ("AB", date(2025, 1, 1), 1, 1, 1),
        ("AB1", date(2025, 1, 1), 2, 2, 2),
        ("AB1", date(2025, 2, 1), 1, 0, -1),
        ("AB1", date(2025, 4, 1), 1, 1, 1),
        ("AB2", date(2025, 1, 1), 1, 1, 1),
        ("AB3", date(2025, 1, 1), 1, 1, 1),
    ],
    "rolling_category_audience": [
        (DEFAULT_CATEGORY, date(2025, 1, 1), 1, 1, 1),
        (DEFAULT_CATEGORY, date(2025, 1, 7), 1, 2, 2),
        (DEFAULT_CATEGORY, date(2025, 1, 8), 1, 2, 3),
        (DEFAULT_CATEGORY, date(2025, 2, 6), 1, 1, 2),
        (DEFAULT_CATEGORY, date(2025, 4, 1), 1, 1, 1),
    ],
    "unique_users_without_robots": [
        ("ab", 1, 0, 1, 0),
        ("ab1", 2, 0, 3, 0),
        ("AB-1", 1, 0, 1, 0),
        ("ab2", 1, 0, 1, 0),
        ("ab3", 0, 1, 0, 1),
    ],
    "complete_partial_numbers": [("AB", 1, 2, "AB1")],
    "correct_mistyped_searches": [("AB", 1, 2, "AB1"), ("AB3", 1, 2, "AB1")],
    "catalog_key_gap": [
        ("AB1", 1, 2, "partial"),
        ("AB2", 0, 1, "missed"),
        ("X", 0, 0, "unlisted"),
    ],
    "manufacturer_name_variants": [
        ("Acme Inc", "Acme Inc", 2),
        ("ACME", "Acme Inc", 1),
        ("Acmé", "Acmé", 1),
    ],
    "audience_normalized_weights": [
        ("AB1", "AB2", 6, 3, 1, 6 / sqrt(3), "Y"),
        ("AB2", "AB1", 3, 1, 3, 3 / sqrt(3), "N"),
        ("AB1", "X", 2, 3, 0, None, "N"),
    ],
    "label_direct_pairs_transitive": [
        ("AB1", "AB2", "listed", 1),
        ("AB2", "AB1", "reversed", 1),
        ("AB1", "X", "chained", 2),
    ],
    "parse_equivalence_groups": [
        (1, "g", "ok", ["AB1", "AB2"]),
        (2, "g", "ok", ["Y", "Z"]),
        (3, "h", "odd_tokens", []),
        (4, "", "no_members", []),
    ],
    "equivalence_group_audience": [(1, 2, 3, "AB1", 3), (2, 2, 0, None, 0)],
    "reconcile_pairs_with_groups": [
        ("AB2", "AB1", "groups"),
        ("Y", "Z", "groups"),
        ("Z", "Y", "groups"),
        ("X", "AB2", "pairs"),
    ],
    "equivalence_classes": [
        ("AB1", "AB1", 3),
        ("AB2", "AB1", 3),
        ("X", "AB1", 3),
        ("Y", "Y", 2),
        ("Z", "Y", 2),
    ],
    "relabel_after_group_update": [("AB2", "AB1", "N", "Y", 1)],
    "stream_equivalent_follow_ups": [(1, 2, "AB1", "AB2")],
    "stream_hourly_category_demand": [
        (at(1, 1), DEFAULT_CATEGORY, 2, 1, 2),
        (at(1, 1, 13), DEFAULT_CATEGORY, 1, 1, 1),
        (at(1, 7), DEFAULT_CATEGORY, 1, 1, 1),
        (at(1, 8), DEFAULT_CATEGORY, 1, 1, 1),
        (at(2, 6), DEFAULT_CATEGORY, 1, 1, 1),
        (at(4, 1), DEFAULT_CATEGORY, 1, 1, 1),
    ],
}


@pytest.fixture(scope="module")
def example_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("boundaries"),
        search_log=[
            (n, ts, ts, part, DEFAULT_CATEGORY, "", user_agent)
            for n, ts, part, user_agent in SEARCHES
        ],
        related_parts=[(*link, DEFAULT_CATEGORY, DEFAULT_CATEGORY) for link in LINKS],
        equivalence_pairs=EQUIVALENCES,
        equivalence_groups=GROUPS,
        catalog_raw=[
            (part_number, "MCU", "", "", manufacturer)
            for part_number, manufacturer in MANUFACTURERS
        ],
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(spark, example_dir, name):
    assert_same_rows(discover_queries()[name](spark, example_dir), EXPECTED[name])
