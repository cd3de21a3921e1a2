"""Generate small test tables dense with edge cases such as nulls, duplicates, ties and skew.

All data is synthetic, including the malformed lines and IP addresses.
"""

from __future__ import annotations

import random
from collections.abc import Sequence
from datetime import date, datetime, timedelta, timezone

from partkin.queries import DEFAULT_CATEGORY

PART_NUMBERS = [
    f"{prefix}{n}-{grade}"
    for prefix in ("AB", "QZ")
    for n in range(1, 13)
    for grade in "CD"
]
MALFORMED_PART_NUMBERS = [
    None,
    "",
    " ",
    "---",
    "#1",
    "A",
    "AB",
    "AB1",
    "AB1-X",
    "BA1-C",
    "AB11-CC",
    "AB1-C/T",
    'q"z\\1',
    "straße-1",
    "ÄB2-C",
    "\N{ZERO WIDTH NO-BREAK SPACE}AB3-C",
    "AB4-C\x00",
    "\N{GRINNING FACE}AB5-C",
    "\N{FULLWIDTH TILDE}AB5-C",
    "AB6" * 400,
]
CONTROL_CHAR_PART_NUMBERS = ["AB1\t-C", "AB2-\nC", "AB3-C\r"]
DIRTY_CATEGORIES = [DEFAULT_CATEGORY.lower(), DEFAULT_CATEGORY + " ", "", None]
CATEGORIES = [DEFAULT_CATEGORY] * 8 + ["Diodes"] * 3 + ["Sensors", *DIRTY_CATEGORIES]
WEIGHTS = [None, -(2**31), -5, 0, 1, 7, 7, 9, 10, 9999, 10000, 10001, 70000, 2**31 - 1]
RAW_WEIGHTS = [
    "007",
    "+7",
    "-0",
    " 7",
    "7 ",
    "7.0",
    "7:5",
    "n/a",
    "",
    "2147483648",
    "٧",
    "1e3",
]
MANUFACTURERS = [
    *[
        "Acme",
        "ACME Inc.",
        "acme, ltd",
        "Acme Co Ltd",
        "Acmé",
        "Bolt",
        '"Bolt"',
        "Core GmbH",
    ],
    *["Inc", "Co Inc", "???", "!!", "#####", " ", '""', "", None],
]
TAXONOMY_LEVELS = ["One", "One", '"One"', "Two", "one", " ", "#####", '""', "", None]
VISITORS = [
    *[(f"192.0.2.{n}", f"Browser/{n % 3}") for n in range(16)],
    *[
        ("192.0.2.1", "1x"),
        ("192.0.2.11", "x"),
        (None, "x"),
        ("", "x"),
        ("x", None),
        (None, None),
    ],
    *[
        ("192.0.2.7", "Friendly-BOT"),
        ("192.0.2.8", ' "quoted" \\ ü '),
        ("192.0.2.9", "a\tb"),
    ],
]
EXPORT_HEADER = "SubCategory\tManufacturer\tNote\tMfrPartNumber\tIhsCategory\tIhsClass\tSubCategory\tX"


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    return {
        "search_log": _generate_search_log(rng),
        "related_parts": _add_duplicates(
            rng, [_random_link(rng, CONTROL_CHAR_PART_NUMBERS) for _ in range(420)]
        ),
        "related_lines": _generate_related_lines(rng),
        "equivalence_groups": _generate_group_lines(rng),
        "equivalence_pairs": _generate_equivalence_pairs(rng),
        "catalog_raw": _add_duplicates(
            rng, [_random_catalog_record(rng) for _ in range(110)]
        ),
        "catalog_lines": _generate_export_lines(rng),
    }


def _random_part_number(
    rng: random.Random, extra_malformed: Sequence[str] = ()
) -> str | None:
    """Return a part number in a random format, skewed so one hot key gets about a third of rows."""
    if rng.random() < 0.15:
        return rng.choice([*MALFORMED_PART_NUMBERS, *extra_malformed])
    part_number = PART_NUMBERS[0] if rng.random() < 0.35 else rng.choice(PART_NUMBERS)
    return rng.choice(
        [
            part_number,
            part_number,
            part_number.lower(),
            part_number.replace("-", ""),
            f" {part_number}",
        ]
    )


def _add_duplicates(rng: random.Random, rows: list) -> list:
    return rows + rng.choices(rows, k=len(rows) // 10) + rows[:1] * 5


def _random_link(rng: random.Random, extra_malformed: Sequence[str] = ()) -> tuple:
    endpoints = _random_part_number(rng, extra_malformed), _random_part_number(
        rng, extra_malformed
    )
    return (
        *endpoints,
        rng.choice(WEIGHTS),
        rng.choice(CATEGORIES),
        rng.choice(CATEGORIES),
    )


def _random_line(rng: random.Random, fields: list) -> str:
    """Join fields into a TSV line, occasionally truncating it or adding an extra field."""
    values = ["" if field is None else str(field) for field in [*fields, "surplus"]]
    num_fields = len(fields) if rng.random() < 0.85 else rng.randint(0, len(values))
    return "\t".join(values[:num_fields])


def _generate_related_lines(rng: random.Random) -> list[tuple]:
    lines = []
    for _ in range(300):
        fields = list(_random_link(rng))
        if rng.random() < 0.2:
            fields[2] = rng.choice(RAW_WEIGHTS)
        lines.append(_random_line(rng, fields))
    dates = [date(2026, 1, 5) + timedelta(weeks=week) for week in range(6)]
    return [
        (n, rng.choice(dates), line)
        for n, line in enumerate(_add_duplicates(rng, lines))
    ]


def _generate_group_lines(rng: random.Random) -> list[tuple]:
    lines = [
        "",
        "g0",
        "g0 \a\a",
        " m\aAB1-C\am\aAB2-C",
        "g1\vm\a---\am\a??",
        "g2\tm\aQZ9-C\am",
    ]
    for _ in range(16):
        tokens = [
            token
            for _ in range(rng.randint(1, 4))
            for token in ("m", _random_part_number(rng) or "")
        ]
        suffix = rng.choice(["", "", "\a", " remark"])
        lines.append(
            f"g{rng.randint(1, 9)}" + rng.choice("\t ") + "\a".join(tokens) + suffix
        )
    return list(enumerate(_add_duplicates(rng, lines[::-1])))


def _generate_equivalence_pairs(rng: random.Random) -> list[tuple]:
    keys = [part_number.replace("-", "") for part_number in PART_NUMBERS[-14:]]
    random_pairs = [
        (_random_part_number(rng, CONTROL_CHAR_PART_NUMBERS), _random_part_number(rng))
        for _ in range(30)
    ]
    normalized_pairs = [
        ("AB1C", key) for key in ("AB1C", "AB2C", "AB2D", "AB3D", "")
    ] + [(None, "AB1C")]
    return _add_duplicates(
        rng, normalized_pairs + random_pairs + list(zip(keys, keys[1:]))
    )


def _random_catalog_record(rng: random.Random) -> tuple:
    part_number = rng.choice(
        [PART_NUMBERS[0], rng.choice(PART_NUMBERS[::2]), rng.choice(PART_NUMBERS[::3])]
    )
    templates = [
        "{}",
        "{}",
        '"{}"',
        "<b>{}</b>",
        '<a x="y-1">{}</a>',
        "\x01{} ",
        "{}/T",
        "#{}",
        "<{}",
    ]
    part_number = rng.choice(
        [rng.choice(templates).format(part_number)] * 12 + [None, "", "<i></i>", "ä-1"]
    )
    levels = [rng.choice(TAXONOMY_LEVELS) for _ in range(3)]
    description = rng.choice([None, "", "tiny timer", "fast diode " * 300])
    status = rng.choice(["flat", None]), rng.choice(
        ["active", "Retired", "last orders ", None]
    )
    return part_number, *levels, rng.choice(MANUFACTURERS), description, *status


def _generate_export_lines(rng: random.Random) -> list[tuple]:
    shards = {
        "export-0.gz": [EXPORT_HEADER],
        "export-1.gz": [],
        "export-2.gz": [EXPORT_HEADER],
    }
    for _ in range(110):
        part_number, level1, level2, level3, manufacturer = _random_catalog_record(rng)[
            :5
        ]
        fields = [
            "decoy",
            manufacturer,
            'a "note',
            part_number,
            level2,
            level1,
            level3,
            "",
        ]
        shards[rng.choice(sorted(shards))].append(_random_line(rng, fields))
    rows = [
        (name, n, line)
        for name, lines in shards.items()
        for n, line in enumerate(lines, 1)
    ]
    return rows[::-1]


def _generate_search_log(rng: random.Random) -> list[tuple]:
    """Generate search bursts around day and month boundaries, with gaps and delays at each threshold."""
    start = datetime(2025, 1, 31, 23, tzinfo=timezone.utc)
    microsecond = timedelta(microseconds=1)
    hour = timedelta(hours=1)
    delays = [timedelta(0)] * 8 + [
        hour,
        hour + microsecond,
        timedelta(days=4),
        timedelta(days=-3),
    ]
    searches = []
    for _ in range(1100):
        day_offset = timedelta(
            days=rng.choice([0, 0, 1, 7, 8, 30, 31, 89, 120, 121, 150])
        )
        event_time = (
            start
            + day_offset
            + rng.randint(0, 8) * hour / 4
            + rng.choice([0, 0, 0, 1]) * microsecond
        )
        part_number = rng.choice(
            [
                _random_part_number(rng, CONTROL_CHAR_PART_NUMBERS),
                rng.choice(PART_NUMBERS[:4]),
            ]
        )
        searches.append((event_time, part_number, rng.choice(VISITORS)))
    for scraper_ip, count in (("198.51.100.1", 25), ("198.51.100.2", 26)):
        searches += [
            (start, part_number, (scraper_ip, "Browser/1"))
            for part_number in PART_NUMBERS[:count]
        ]
    rows = [
        (
            n,
            event_time,
            event_time + rng.choice(delays),
            part_number,
            rng.choice(CATEGORIES),
            *visitor,
        )
        for n, (event_time, part_number, visitor) in enumerate(searches)
    ]
    return _add_duplicates(rng, rows)
