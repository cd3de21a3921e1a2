"""Tests for the read volume and results of incremental study loads, using synthetic data."""

from datetime import date

import pytest

from partkin import schemas
from partkin.incremental import study
from partkin.plans.catalog import EXPORT_COLUMN_MAPPING
from partkin.sources.store import SnapshotStore
from tests.support import assert_same_rows, work_done, write_parquet, write_text


@pytest.fixture
def store(spark, tmp_path):
    return SnapshotStore(spark, f"{tmp_path}/study")


@pytest.fixture
def table(spark, tmp_path):
    def create_table(name, schema, rows):
        return spark.read.parquet(
            write_parquet(tmp_path / f"{name}.parquet", schema, rows)
        )

    return create_table


@pytest.fixture
def start(store, table):
    def init_study(links, equivalence_pairs, manufacturers):
        catalog = [(part, "", "", "", mfr) for part, mfr in manufacturers]
        study.init_study(
            store,
            table("links", schemas.RELATED_PARTS, links),
            table("listed", schemas.EQUIVALENCE_PAIRS, equivalence_pairs),
            table("catalog", schemas.CATALOG, catalog),
            "C",
            9,
        )

    return init_study


@pytest.fixture
def deliver(store, table):
    def load_links(*lines):
        rows = [
            (line_number, date(2025, 1, 6), line)
            for line_number, line in enumerate(lines)
        ]
        return study.load_links(
            store, "links", table("lines", schemas.RELATED_LINES, rows)
        )

    return load_links


@pytest.fixture
def export(store, tmp_path):
    def load_catalog(*manufacturers):
        records = [
            tuple(EXPORT_COLUMN_MAPPING),
            *[(part, "", "", "", mfr) for part, mfr in manufacturers],
        ]
        study.load_catalog(
            store, "export", write_text(tmp_path / "export" / "0.txt", records)
        )

    return load_catalog


def test_incremental_loads_avoid_redundant_reads(spark, store, start, deliver, export):
    num_pairs = 5_000
    other_pairs = [(f"P{n}", f"Q{n}") for n in range(num_pairs)]
    links = [(*pair, 1, "Other", "Other") for pair in other_pairs]
    start([("A", "B", 1, "C", "C"), *links], [("A", "B"), *other_pairs], [("A", "Old")])
    with work_done(spark) as metrics:
        deliver(
            "A\tB\t2\tC\tC", *[f"P{n}\tQ{n}\t3\tOther\tOther" for n in range(num_pairs)]
        )
    assert 0 < metrics["read"] < 9.5 * num_pairs
    with work_done(spark) as metrics:
        export(("A", "New"))
    assert 0 < metrics["read"] < num_pairs / 10
    assert_same_rows(study.read_study(store), [("A", "B", 2, "Y", "New", "#####")])


def test_catalog_load_preserves_duplicates_self_links_and_empty_keys(
    store, start, deliver, export
):
    links = [
        ("a", "b", 1),
        ("A-", "B", 1),
        ("A", "B", 4),
        ("A", "A", 2),
        (None, "B", 3),
    ]
    links += [("a", "b", 1), ("A", "D", None), ("A", "E", 5), ("A", "E", 50)]
    manufacturers = [("A", "Old"), ("A", "Kept"), ("B", "Gone"), (None, "Nobody")]
    start(
        [(*link, "C", "C") for link in links], [("A", "B"), (None, "B")], manufacturers
    )
    assert deliver("A\tB\t5\tC\tC", "too short")["rejected_links"] == 1
    export(("A", "Kept"), ("", "Blank"))
    expected = [("A", "B", weight, "Y", "Kept", "#####") for weight in (1, 1, 5)]
    expected += [
        ("A", "A", 2, "N", "Kept", "Kept"),
        ("", "B", 3, "Y", "Blank", "#####"),
    ]
    assert_same_rows(study.read_study(store), expected)


def test_null_manufacturer_does_not_duplicate_link_after_compaction(
    store, start, deliver, export, monkeypatch
):
    monkeypatch.setattr("partkin.sources.store.COMPACT_AFTER", 1)
    start([("A", "B", 1, "C", "C")], [], [("A", None), ("A", "#####")])
    deliver("A\tB\t2\tC\tC")
    export(("A", "New"))
    assert_same_rows(study.read_study(store), [("A", "B", 2, "N", "New", "#####")])
