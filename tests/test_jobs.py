"""Tests for the file-to-file jobs on a small synthetic dataset with hand-computed results."""

import json
from datetime import datetime, timezone

import pytest
from pyspark.errors import PySparkException

from partkin import cli, schemas
from partkin.jobs import audience, catalog, direct, files, groups, studies, two_hop
from partkin.sources.quarantine import read_quarantine
from partkin.sources.text import read_tsv
from tests.support import (
    assert_same_rows,
    read_lines_by_file,
    read_sorted_lines,
    to_tuples,
    write_parquet,
    write_text,
)

LINKS = [
    ("ab-1", "ab-2", 5, "MCU", "MCU"),
    ("AB 1", "AB2", 5, "MCU", "MCU", "surplus"),
    ("ab-2", "ab-1", 100, "MCU", "MCU"),
    ("ab-1", "cd-3/t", 7, "MCU", "MCU"),
    ("ab-2", "cd-3/t", 101, "MCU", "MCU"),
    ("ab-1", "ab-2", 9, "mcu", "MCU"),
    ("ab-1", "r-1", 3, "MCU", "RES"),
    ("ab-2", "r-1", 9, "MCU", "RES"),
    ("ab-2", "r-1", 10, "MCU", "RES"),
    ("ab-1", "c-1", 3, "MCU", "CAP"),
    ("ab-2", "c-1", 10, "MCU", "CAP"),
    ("ab-1", "d-1", 1, "MCU", "DIO"),
    ("AB1", "d-1", 2, "MCU", "DIO"),
    ("ab-1", "x-1", 6, "MCU", "OSC"),
    ("cd-3/t", "x-1", 8, "MCU", "OSC"),
    ("cd-3/t", "R1", 9, "MCU", "RES"),
    ("r-1", "cd-3/t", 9, "RES", "MCU"),
    ("ab-1", "ab-2", "3:5", "MCU", "MCU"),
    ("ab-1", "ab-2"),
]
EQUIVALENCES = [
    ("AB1", "AB2"),
    ("AB1", "AB2", "surplus"),
    ("ab-1", "cd-3/t"),
    ("ZZ8", "ZZ9"),
]
GROUP_LINES = [
    "g1\tm1\aab-1\am2\aAB1\am3\aab-2",
    "g2 m1\asolo",
    "g3\tm1\aab-1\am2\aef 5\am3\alost",
    "g4\tm1\aab-1\am2",
]
EXPORT = [
    ("MfrPartNumber", "IhsClass", "IhsCategory", "SubCategory", "Manufacturer"),
    ('"<b>ab-1</b>"', "MCU", "8-bit", "", '"Acme"'),
    ("ab 1", "MCU", "8-bit", "OTP", "Acme"),
    ("AB1", "MCU", "8-bit", "OTP", "Bolt"),
    ("ab-2", '""', "", "OTP", "Core"),
    ("ab-2", "MCU", "8-bit", " ", ""),
    ("cd-3/t", "MCU", "8-bit", "OTP", "Dyna"),
    ("too", "short"),
]
LABELED_LINES = [
    "AB1\tAB2\t5\tMCU\tMCU\tY",
    "AB1\tAB2\t5\tMCU\tMCU\tY",
    "AB1\tCD3T\t7\tMCU\tMCU\tN",
    "AB2\tAB1\t100\tMCU\tMCU\tN",
    "AB2\tCD3T\t101\tMCU\tMCU\tN",
]
ENRICHED = [
    *[("AB1", "AB2", 5, "Y", a, b) for a in ("Acme", "Bolt") for b in ("Core", "#####")]
    * 2,
    *[
        ("AB2", "AB1", 100, "N", a, b)
        for a in ("Core", "#####")
        for b in ("Acme", "Bolt")
    ],
    *[("AB1", "CD3T", 7, "N", a, "#####") for a in ("Acme", "Bolt")],
]
LABELED_TWO_HOP_LINES = [
    "AB1\tAB1\t1:2\tN",
    "AB1\tAB1\t2:1\tN",
    "AB1\tAB2\t3:10\tY",
    "AB1\tAB2\t3:10\tY",
    "AB1\tCD3T\t6:8\tY",
    "AB2\tAB1\t10:3\tN",
    "AB2\tAB1\t10:3\tN",
    "CD3T\tAB1\t8:6\tN",
]
CATEGORY_SETTINGS = {"category1": "MCU", "category2": "MCU"}


@pytest.fixture
def at(tmp_path):
    """Write the four text inputs and return a function that resolves names under tmp_path."""
    write_text(tmp_path / "links" / "0.bz2", LINKS)
    write_text(tmp_path / "equivalences" / "0.txt", EQUIVALENCES)
    write_text(tmp_path / "groups" / "0.txt", GROUP_LINES)
    write_text(tmp_path / "export" / "0.gz", EXPORT[:3])
    write_text(tmp_path / "export" / "1.gz", EXPORT[3:])
    return lambda name: str(tmp_path / name)


def get_file_extensions(directory):
    return {name.rsplit(".", 1)[1] for name in read_lines_by_file(directory)}


def run_direct_study(spark, at, **overrides):
    paths = map(at, ("equivalences", "links", "export", "study"))
    return studies.direct_study(
        spark, *paths, **{**CATEGORY_SETTINGS, "max_weight": 100, **overrides}
    )


def test_direct_study_steps_produce_expected_outputs(spark, at):
    report = catalog.extract_catalog(spark, at("export"), at("catalog"))
    assert report == {
        "catalog_records": 6,
        "catalog_records_in_text": 6,
        "catalog_records_beside_text": 0,
        "rejected_export_lines": 1,
    }
    assert get_file_extensions(at("catalog")) == {"bz2"}
    assert "AB2\tMCU\t8-bit\t \t#####" in read_sorted_lines(at("catalog"))

    paths = map(at, ("equivalences", "links", "labeled"))
    report = direct.label_direct_pairs(spark, *paths, **CATEGORY_SETTINGS)
    assert (report["valid_categories"], report["direct_matches"]) == (5, 2)
    assert get_file_extensions(at("labeled")) == {"gz"}
    assert read_sorted_lines(at("labeled")) == LABELED_LINES
    assert_same_rows(
        read_quarantine(spark, at("labeled"), "links").select("reason", "raw_line"),
        [("bad_weight", "ab-1\tab-2\t3:5\tMCU\tMCU"), ("short_row", "ab-1\tab-2")],
    )

    direct.drop_categories(spark, at("labeled"), at("slim"), shards=2)
    assert read_sorted_lines(at("slim")) == [
        line.replace("MCU\t", "") for line in LABELED_LINES
    ]

    first_report = direct.attach_first_manufacturer(
        spark,
        at("catalog"),
        at("slim"),
        at("one"),
        max_weight=100,
        key_column=0,
        file_format="tsv",
    )
    second_report = direct.attach_second_manufacturer(
        spark, at("catalog"), at("one"), at("two"), max_weight=100, key_column=1
    )
    assert (
        first_report["enriched_pairs"],
        first_report["over_weight_1"],
        second_report["over_weight_2"],
    ) == (8, 1, 0)
    assert_same_rows(spark.read.parquet(at("two")), ENRICHED)


def test_pairs_with_missing_or_invalid_weight_are_quarantined(spark, at, tmp_path):
    catalog.extract_catalog(spark, at("export"), at("catalog"), file_format="parquet")
    pairs_path = write_text(
        tmp_path / "slim" / "0.txt", ["A\tB\t\tN", "A\tB\t3:4\tN", "A\tB\t1\tN"]
    )
    report = direct.attach_first_manufacturer(
        spark, at("catalog"), pairs_path, at("out"), max_weight=1, key_column=0
    )
    assert report == {"enriched_pairs": 1, "over_weight_1": 0, "rejected_pairs": 2}
    reasons_df = read_quarantine(spark, at("out"), "pairs").select("reason")
    assert_same_rows(reasons_df, [("no_weight",), ("bad_weight",)])


def test_drop_categories_fails_on_short_row(spark, at, tmp_path):
    labeled_path = write_text(tmp_path / "labeled" / "0.txt", ["A\tB\t1\tMCU\tMCU"])
    with pytest.raises(PySparkException, match="short_row"):
        direct.drop_categories(spark, labeled_path, at("out"))


def test_labeling_from_groups_matches_labeling_from_expanded_pairs(spark, at):
    report = groups.expand_equivalence_groups(spark, at("groups"), at("pairs"))
    assert report == {"pairs": 4, "groups_processed": 3, "rejected_groups": 1}
    assert read_sorted_lines(at("pairs")) == [
        "AB1\tAB2\tg1",
        "AB1\tEF\tg3",
        "AB2\tAB1\tg1",
        "EF\tAB1\tg3",
    ]
    direct.label_direct_pairs(
        spark, at("pairs"), at("links"), at("by_pairs"), **CATEGORY_SETTINGS
    )
    paths = map(at, ("groups", "links", "out"))
    report = direct.label_direct_pairs_from_groups(spark, *paths, **CATEGORY_SETTINGS)
    assert (report["groups_processed"], report["direct_matches"]) == (3, 3)
    assert read_sorted_lines(at("out")) == read_sorted_lines(at("by_pairs"))


def test_two_hop_study_retains_intermediate_unlabeled_pairs(spark, at, tmp_path):
    paths = map(at, ("equivalences", "links", "out"))
    report = studies.two_hop_study(spark, *paths, category="MCU")
    assert (report["two_hop_matches"], report["rejected_links"]) == (3, 2)
    assert read_sorted_lines(report["result"]) == LABELED_TWO_HOP_LINES
    (unlabeled_dir,) = (tmp_path / "out" / "two_hop_pairs").iterdir()
    assert "cd-3/t\tab-1\t8:6" in read_sorted_lines(unlabeled_dir)


def test_resumed_study_reuses_completed_steps_and_ignores_partial_output(
    spark, at, tmp_path, monkeypatch
):
    def interrupt_after_write(*_, **__):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(direct, "finish", interrupt_after_write)
        run_direct_study(spark, at)
    (partial_output_dir,) = (tmp_path / "study" / "labeled_pairs").iterdir()
    write_text(partial_output_dir / "stray.txt", ["X\tX\t1\tMCU\tMCU\tY"])

    report = run_direct_study(spark, at)
    assert_same_rows(spark.read.parquet(report["result"]), ENRICHED)
    assert [report[name] for name in ("valid_categories", "direct_matches")] == [5, 2]
    assert report["over_weight_1"] == 1
    assert len(list((tmp_path / "study" / "catalog").iterdir())) == 1
    assert run_direct_study(spark, at) == report


def test_study_reruns_only_steps_with_changed_inputs_or_settings(spark, at, tmp_path):
    def count_attempts():
        steps = ("catalog", "labeled_pairs", "enriched_pairs")
        return [len(list((tmp_path / "study" / step).iterdir())) for step in steps]

    run_direct_study(spark, at)
    assert run_direct_study(spark, at, max_weight=5)["enriched_pairs"] == 8
    assert count_attempts() == [1, 1, 2]
    write_text(tmp_path / "links" / "1.txt", [("new", "link", 1, "MCU", "MCU")])
    assert run_direct_study(spark, at, max_weight=5)["enriched_pairs"] == 9
    assert count_attempts() == [1, 2, 3]


def test_strict_job_fails_on_malformed_line_without_completion_marker(
    spark, at, tmp_path
):
    with pytest.raises(PySparkException, match="invalid input"):
        run_direct_study(spark, at, strict=True)
    with pytest.raises(PySparkException, match="invalid input"):
        files.load_related_lines(spark, at("links"), at("typed"), strict=True)
    assert not list(tmp_path.rglob("_FINISHED"))


@pytest.mark.parametrize(
    "settings",
    [
        {"category1": ""},
        {"category2": None},
        {"max_weight": "100"},
        {"file_format": "x"},
    ],
)
def test_study_validates_settings_before_running(spark, at, tmp_path, settings):
    with pytest.raises(ValueError, match=next(iter(settings))):
        run_direct_study(spark, at, **settings)
    assert not (tmp_path / "study").exists()


@pytest.mark.parametrize(
    "max_weight, key_column", [(None, 0), (1.5, 0), (1, "0"), (1, 4)]
)
def test_manufacturer_jobs_reject_invalid_numeric_arguments(
    spark, at, max_weight, key_column
):
    for job in (direct.attach_first_manufacturer, direct.attach_second_manufacturer):
        with pytest.raises(ValueError):
            job(
                spark,
                at("a"),
                at("b"),
                at("c"),
                max_weight=max_weight,
                key_column=key_column,
            )


def test_jobs_reject_missing_inputs_and_existing_outputs(spark, at):
    with pytest.raises(FileNotFoundError):
        two_hop.two_hop_pairs(spark, at("nowhere"), at("out"), category="MCU")
    with pytest.raises(FileExistsError):
        two_hop.two_hop_pairs(spark, at("links"), at("groups"), category="MCU")
    assert read_sorted_lines(at("groups")) == GROUP_LINES


def test_recompression_preserves_lines_and_source_files(spark, at, tmp_path):
    lines = sorted(["", "", ' "a"\t\t', "é\\", "\x00"])
    source_path = write_text(tmp_path / "source" / "0.bz2", lines)
    report = files.recompress_text(spark, source_path, at("out"))
    assert report == {"lines": 5, "lines_in_text": 5, "lines_beside_text": 0}
    assert get_file_extensions(at("out")) == {"gz"}
    assert read_sorted_lines(at("out")) == read_sorted_lines(source_path) == lines


def test_counts_unique_users_from_exported_log(spark, at, tmp_path):
    searches = [
        ("ab-1", "MCU", "192.0.2.1", "1x"),
        ("ab-1", "MCU", "192.0.2.1", "1x"),
        ("ab-1", "MCU", "192.0.2.11", "x"),
        ("ab-1", "RES", "192.0.2.2", None),
        ("AB1", "MCU", "192.0.2.1", "1x"),
        ("a\tb", "MCU", "192.0.2.1", "1x"),
    ]
    ts = datetime(2025, 1, 1, tzinfo=timezone.utc)
    rows = [(n, ts, ts, *search) for n, search in enumerate(searches)]
    log_path = write_parquet(tmp_path / "log.parquet", schemas.SEARCH_LOG, rows)
    assert files.export_search_log(spark, log_path, at("log")) == {
        "searches": 5,
        "rejected_searches": 1,
    }
    assert to_tuples(
        read_quarantine(spark, at("log"), "searches").select("search_id")
    ) == [(5,)]
    audience.unique_users_per_part(spark, at("log"), at("one"), category="MCU")
    audience.unique_users_per_part(spark, at("log"), at("all"))
    assert read_sorted_lines(at("one")) == ["AB1\t1", "ab-1\t2"]
    assert read_sorted_lines(at("all")) == ["AB1\t1", "ab-1\t3"]


def test_cli_runs_job_and_prints_report(spark, at, capsys):
    arguments = ["direct-study", *map(at, ("equivalences", "links", "export", "study"))]
    options = ["--category1", "MCU", "--max-weight", "100", "--category2"]
    assert cli.main([*arguments, *options, "MCU"], spark) == 0
    assert json.loads(capsys.readouterr().out)["enriched_pairs"] == len(ENRICHED)
    assert cli.main([*arguments, *options, ""], spark) == 2
    assert "category2 must be" in capsys.readouterr().err
    with pytest.raises(SystemExit):
        cli.main(arguments, spark)


def test_cli_writes_query_result(spark, awkward_dir, at):
    command = [
        "query",
        "top-parts-per-category",
        awkward_dir,
        at("out"),
        "--limit",
        "2",
    ]
    assert cli.main(command, spark) == 0
    assert {row.place for row in spark.read.parquet(at("out")).collect()} == {1, 2}


def test_tsv_unsafe_pairs_are_counted_and_preserved_or_fail_in_strict_mode(
    spark, at, tmp_path
):
    rows = [(part, "r", 1, "MCU", "RES") for part in ("a", "b", "c\td")]
    links_path = write_parquet(tmp_path / "typed.parquet", schemas.RELATED_PARTS, rows)
    report = two_hop.two_hop_pairs(spark, links_path, at("pairs"), category="MCU")
    assert (report["two_hop_pairs_in_text"], report["two_hop_pairs_beside_text"]) == (
        2,
        4,
    )
    assert (
        files.recompress_text(spark, at("pairs"), at("gzip"))["lines_beside_text"] == 4
    )
    assert read_tsv(spark, at("gzip"), schemas.TWO_HOP_PAIRS).count() == 6
    with pytest.raises(ValueError, match="cannot hold 4 rows"):
        two_hop.two_hop_pairs(
            spark, links_path, at("strict"), category="MCU", strict=True
        )
    assert not (tmp_path / "strict" / "_FINISHED").exists()


def test_jobs_read_files_with_different_column_layouts(spark, at, tmp_path):
    def write_two_layouts(directory, columns, row1, row2):
        write_text(tmp_path / directory / "0.txt", [columns, row1])
        write_text(
            tmp_path / directory / "1.txt",
            [("extra", *columns[::-1]), ("x", *row2[::-1])],
        )

    ts = "2025-01-01T00:00:00Z"
    searches = [(n, ts, ts, "P1", "MCU", f"192.0.2.{n}", "x") for n in (1, 2)]
    write_two_layouts("log", schemas.SEARCH_LOG.names, *searches)
    assert files.export_search_log(spark, at("log"), at("exported"))["searches"] == 2
    for log_name in ("log", "exported"):
        audience.unique_users_per_part(spark, at(log_name), at(f"{log_name}-users"))
        assert read_sorted_lines(at(f"{log_name}-users")) == ["P1\t2"]

    pairs = [("A", "AB1", 1, "N", "MA"), ("AB1", "B", 2, "Y", "MB")]
    write_two_layouts("one", schemas.PAIRS_WITH_FIRST_MANUFACTURER.names, *pairs)
    write_text(
        tmp_path / "makers" / "0.txt",
        [("manufacturer", "part_number"), ("Acme", "AB1")],
    )
    paths = map(at, ("makers", "one", "two"))
    direct.attach_second_manufacturer(spark, *paths, max_weight=9, key_column=1)
    assert_same_rows(
        spark.read.parquet(at("two")), [(*pairs[0], "Acme"), (*pairs[1], "#####")]
    )


def test_study_detects_input_shard_modified_in_place(spark, at, tmp_path):
    for other_part in "bc":
        write_text(
            tmp_path / "fixed" / "0.txt",
            [(part, "r", 1, "MCU", "") for part in ("a", other_part)],
        )
        paths = map(at, ("equivalences", "fixed", "out"))
        report = studies.two_hop_study(spark, *paths, category="MCU")
    assert read_sorted_lines(report["result"]) == ["A\tC\t1:1\tN", "C\tA\t1:1\tN"]
